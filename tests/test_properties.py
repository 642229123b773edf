"""Properties of the screening tiers, independence from partitioning, the bulk tape, and plan shapes."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import functions as F

from loanpool import jobs
from loanpool.plans import sanction_tape
from loanpool.sources.book import Book
from tests.compare import assert_same, rows_of_spark


@pytest.fixture(scope="module")
def screened(spark, book_dir):
    return jobs.screen_he_pool(spark, book_dir).cache()


def _eligible(c: str):
    return F.col(c) == "Eligible"


def test_tier_700_is_inside_tier_675(screened):
    for buyer in ("bajaj", "abfl"):
        assert screened.filter(_eligible(f"eligible_{buyer}_700") & ~_eligible(f"eligible_{buyer}_675")).count() == 0


def test_udyam_splits_partition_their_tier(screened):
    for tier in ("700", "675"):
        whole = _eligible(f"eligible_bajaj_{tier}")
        with_u, without_u = _eligible(f"eligible_bajaj_{tier}_with_udyam"), _eligible(f"eligible_bajaj_{tier}_no_udyam")
        assert screened.filter(whole != (with_u | without_u)).count() == 0
        assert screened.filter(with_u & without_u).count() == 0


def test_reason_is_na_exactly_when_hard_filters_pass(screened):
    for buyer in ("bajaj", "abfl"):
        passed = _eligible(f"{buyer}_hard_filter_pass")
        assert screened.filter(passed != (F.col(f"{buyer}_rejection_reason") == "NA")).count() == 0


def test_every_tier_is_non_empty_and_every_rule_fails_somewhere(screened):
    counts = screened.agg(*[F.count_if(_eligible(c)).alias(c) for c in screened.columns
                            if c.startswith("eligible_")]).collect()[0].asDict()
    assert all(v > 0 for v in counts.values()), counts
    reasons = {r for row in screened.select("bajaj_rejection_reason").distinct().collect()
               for r in row[0].split(", ") if r != "NA"}
    assert len(reasons) >= 8


@pytest.mark.parametrize("job", ["he_flag_report", "customer_npa_count", "dpd_history_string", "applicant_pivot"])
def test_results_do_not_depend_on_partition_count(spark, book_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of_spark(getattr(jobs, job)(spark, book_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = rows_of_spark(getattr(jobs, job)(spark, book_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same(few, many, job)


def test_bulk_tape_equals_listed_tape_over_the_universe(spark, book_dir):
    bulk = jobs.sanction_tape_bulk(spark, book_dir)
    universe = jobs.he_universe(spark, book_dir).filter(F.col("entity") == "CGHFL").select("sz_loan_account_no")
    listed = sanction_tape.sanction_tape_listed(Book(spark, book_dir), universe, jobs.DEFAULT_AS_OF)
    assert_same(rows_of_spark(bulk), rows_of_spark(listed), "sanction_tape")


# Jobs whose only unpartitioned window is bounded: a handful of report rows (one per subtype, check
# or month), or serial numbering, which runs per key-range bucket (a small book is one bucket).
SMALL_WINDOW_JOBS = {"borrower_profile_distribution", "pool_cash_flows", "tape_quality_report", "tape_serial_number",
                     "sanction_tape_bulk", "column_provenance"}
# Jobs that run a stream or write files as part of building their result.
SIDE_EFFECT_JOBS = {"book_load_report", "status_snapshot_upsert", "streaming_dpd_summary", "streaming_bounce_counts",
                    "split_by_pool", "screening_csv_export", "tape_quality_report", "tape_release", "pool_within_limits"}


def _plan_jobs():
    names = []
    for name, fn in vars(jobs).items():
        if not inspect.isfunction(fn) or fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "book_dir"] and "list_path" not in params and name not in SIDE_EFFECT_JOBS:
            names.append(name)
    return sorted(names)


@pytest.mark.parametrize("name", _plan_jobs())
def test_plan_has_no_python_evaluation_cartesian_product_or_global_window(spark, small_book_dir, name):
    plan = getattr(jobs, name)(spark, small_book_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "EvalPython" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    global_windows = [w for w in windows if not re.search(r"AS \w+#\d+L?\], \[(?!\])", w)]
    if name not in SMALL_WINDOW_JOBS:
        assert not global_windows, "window without a partition key"

"""Streams give the batch result whatever the arrival order, with late and repeated
rows, and after a stop and restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loanpool import jobs
from loanpool.functions.dates import ReportingDates
from loanpool.operators import history
from loanpool.sources.book import Book
from loanpool.streaming import features
from loanpool.streaming.upsert import ChangeLogTable
from tests.compare import assert_same, rows_of_spark

DATES = ReportingDates.for_run(jobs.DEFAULT_AS_OF)


def _write_parts(df, folder: str, parts: list) -> None:
    """Write each filter of ``df`` as its own file, in the given order (newest months first)."""
    for i, cond in enumerate(parts):
        df.filter(cond).coalesce(1).write.parquet(f"{folder}/part{i}")


def _arrivals(df, date_col: str):
    year = F.year(date_col)
    return [year >= 2026, (year == 2025), (year < 2025) & (year >= 2022), year < 2022,
            year >= 2025]  # the last file repeats rows that already arrived


@pytest.fixture(scope="module")
def scratch():
    return tempfile.mkdtemp(prefix="stream-test-")


def _run_in_two_stops(spark, scratch, name, table, runner):
    book = Book(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    src = book.table(table)
    date_col = "dt_businessdate" if table == "status_monthly" else "dt_installmentdue"
    parts = _arrivals(src, date_col)
    staging = f"{scratch}/{name}/staging"
    _write_parts(src, staging, parts)
    inbox = f"{scratch}/{name}/inbox"
    out = f"{scratch}/{name}/out"
    os.makedirs(inbox)
    files = []
    for i in range(len(parts)):
        for f in os.listdir(f"{staging}/part{i}"):
            if f.endswith(".parquet"):
                files.append((i, f"{staging}/part{i}/{f}"))
    # First run sees the first three arrivals, one file per micro-batch.
    for i, path in files[:3]:
        os.link(path, f"{inbox}/arrival{i}.parquet")
    runner(spark, inbox, out, 1).count()
    # The rest arrive after a stop; the restart resumes from the checkpoint.
    for i, path in files[3:]:
        os.link(path, f"{inbox}/arrival{i}.parquet")
    return src, runner(spark, inbox, out, 1)


def test_status_snapshot_upsert_restarts(spark, scratch):
    src, result = _run_in_two_stops(
        spark, scratch, "snapshot", "status_monthly",
        lambda s, p, o, n: features.status_snapshot_upsert(s, p, o, max_files_per_trigger=n))
    expected = features.latest_snapshot_state(src)
    assert_same(rows_of_spark(result), rows_of_spark(expected), "status_snapshot_upsert")


def test_streaming_dpd_summary_restarts(spark, scratch):
    src, result = _run_in_two_stops(
        spark, scratch, "dpd", "status_monthly",
        lambda s, p, o, n: features.streaming_dpd_summary(s, p, o, DATES, max_files_per_trigger=n))
    expected = history.dpd_summary(src, DATES).drop("overdue_principal_lm", "overdue_interest_lm")
    assert_same(rows_of_spark(result), rows_of_spark(expected), "streaming_dpd_summary")


def test_streaming_bounce_counts_restarts(spark, scratch):
    src, result = _run_in_two_stops(
        spark, scratch, "bounce", "presentations",
        lambda s, p, o, n: features.streaming_bounce_counts(s, p, o, DATES, max_files_per_trigger=n))
    expected = history.bounce_counts(src, DATES)
    assert_same(rows_of_spark(result), rows_of_spark(expected), "streaming_bounce_counts")


def _table(spark, root, merge_every=3):
    return ChangeLogTable(spark, root, ["k"], merge_every)


def _rows(table):
    return {r["k"]: r["v"] for r in table.read().collect()}


def test_a_batch_writes_only_its_changes_and_merging_changes_nothing(spark, tmp_path):
    table, batch = _table(spark, str(tmp_path)), lambda *rows: spark.createDataFrame(rows, "k int, v string")
    assert table.read() is None
    table.apply(batch((1, "a"), (2, "a"), (None, "a")), 0)
    table.apply(batch((2, "b")), 1)
    changes = sorted((tmp_path / "changes" / "-1").iterdir())
    assert [spark.read.parquet(str(c)).count() for c in changes] == [3, 1] and not (tmp_path / "merged").exists()
    assert _rows(table) == {1: "a", 2: "b", None: "a"}
    table.apply(batch((3, "c")), 2)
    assert len(list((tmp_path / "merged").iterdir())) == 1 and _rows(table) == {1: "a", 2: "b", 3: "c", None: "a"}
    table.apply(batch((1, None)), 3)
    assert _rows(table) == {1: None, 2: "b", 3: "c", None: "a"} and len(list((tmp_path / "changes" / "2").iterdir())) == 1


def test_repeated_and_interrupted_batches(spark, tmp_path):
    table, batch = _table(spark, str(tmp_path), 2), lambda *rows: spark.createDataFrame(rows, "k int, v string")
    table.apply(batch((1, "a")), 0)
    table.apply(batch((1, "a")), 0)  # repeated before the stream noted it
    assert len(list((tmp_path / "changes" / "-1").iterdir())) == 1
    half_written = tmp_path / "changes" / "-1" / "000000000001-stopped"
    batch((9, "x")).write.parquet(str(half_written))
    (half_written / "_SUCCESS").unlink()
    assert _rows(table) == {1: "a"}
    table.apply(batch((1, "b")), 1)
    assert _rows(table) == {1: "b"}
    for old in (0, 1):  # repeated after the merge
        table.apply(batch((1, "late")), old)
    assert _rows(table) == {1: "b"} and len(list((tmp_path / "merged").iterdir())) == 1

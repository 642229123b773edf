"""Release checks on small tapes made up for the test, and the counts of a screening run."""

from loanpool import jobs
from loanpool.operators.history import _three_digits
from loanpool.plans.tape_quality import bulk_tape_checks, party_tape_checks
from loanpool.sources import sinks
from pyspark.sql import functions as F

BULK = "sz_loan_account_no string, a1_name string, principal_outstanding double, current_roi double, foir double"
PARTY = "pool_type string, account_number string, customer_id string, name_of_customer string, pan string, mobile_number string"


def test_each_bulk_check_counts_its_defect(spark):
    good = [("A", " ", 0.0, 1.0, 0.0), ("B", "n", 5.0, 40.0, 1.0), ("C", "n", 5.0, 9.0, None)]
    bad = [("A", "n", -1.0, 9.0, 0.5), (None, None, None, None, 1.1), ("D", "n", 1.0, 41.0, -0.1)]
    assert all(r.passes and r.failing_rows == 0 for r in bulk_tape_checks(spark.createDataFrame(good, BULK)).collect())
    assert all(r.passes for r in bulk_tape_checks(spark.createDataFrame([], BULK)).collect())
    got = {r.check_name: r.failing_rows for r in bulk_tape_checks(spark.createDataFrame(good + bad, BULK)).collect()}
    assert got == {"loan_no_missing": 1, "name_missing": 1, "principal_missing": 1, "rate_missing": 1, "loan_no_repeated": 1,
                   "principal_negative": 1, "rate_out_of_range": 1, "foir_out_of_range": 2}


def test_party_checks_per_pool(spark):
    rows = [("HFLA", "A", "1", "n", "P", "9"), ("HFLA", "A", "1", " ", None, "9"), ("HFLA", None, "", "n", "P", "9")]
    tapes = {"applicant": spark.createDataFrame(rows, PARTY), "coapplicant": spark.createDataFrame([], PARTY)}
    got = {(r.pool_type, r.tape): tuple(r)[2:] for r in party_tape_checks(tapes).collect()}
    assert len(got) == 4 and got.pop(("HFLA", "applicant")) == (3, 1, 2, 1, 1, 1, 1, 0)
    assert set(got.values()) == {(0,) * 8}


def test_every_loan_is_counted_once(spark, book_dir, tmp_path):
    screened = jobs.screen_he_pool(spark, book_dir, out_dir=str(tmp_path / "run"))
    assert len(list((tmp_path / "run").glob("he_screening_*"))) == 1
    summary = {r.metric: r.value for r in jobs.pool_summary(spark, book_dir).collect()}
    assert summary["total_loans"] == screened.select("entity", "sz_loan_account_no").distinct().count()
    assert all(summary[f"{b}_passed"] + summary[f"{b}_rejected"] == summary["total_loans"] for b in ("bajaj", "abfl"))


def test_line_breaks_survive_a_delimited_file(spark, tmp_path):
    df = spark.createDataFrame([("one\ntwo", "x"), ("three", None)], "A string, B string")
    path = sinks.write_screening_csv(df, str(tmp_path), "he")
    assert sorted(r[0] for r in sinks.read_sheet(spark, path).collect()) == ["one\ntwo", "three"]


def test_blanks_at_the_ends_of_values_survive(spark, tmp_path):
    df = spark.createDataFrame([(" lead", "trail "), ("", " ")], "A string, B string")
    path = sinks.write_screening_csv(df, str(tmp_path), "he")
    assert sorted(map(tuple, sinks.read_sheet(spark, path).fillna("").collect())) == [("", " "), (" lead", "trail ")]


def test_long_delays_stay_whole(spark):
    df = spark.createDataFrame([(5,), (120,), (1000,)], "d int")
    assert [r[0] for r in df.select(_three_digits(F.col("d"))).collect()] == ["005", "120", "1000"]

"""Every tape row is written once, and a gap in any party's row holds back its whole loan."""

from pyspark.sql import functions as F

from loanpool import jobs
from loanpool.plans.tape_release import release_report
from loanpool.sources import sinks

ROWS = "pool_type string, account_number string, customer_id string, name_of_customer string, pan string, mobile_number string"


def test_a_gap_in_one_row_holds_back_the_loan(spark):
    """Made-up parties."""
    applicant = spark.createDataFrame([("HFLA", "1", "c", "n", "p", "m"), ("HFLA", "2", "c", "n", "p", "m"), ("HFLA", "2", "c", "n", "p", "m"),
                                       ("MSME", "1", "c", "n", " \t", None), ("HFLA", None, "c", "n", "p", "m")], ROWS)
    coapplicant = spark.createDataFrame([("HFLA", "2", "c", "", "p", "m"), ("HFLA", "2", None, "n", "p", "m"), ("MSME", "1", "c", "n", "p", None)], ROWS)
    found = {(r.pool_type, r.account_number): tuple(r)[2:] for r in release_report({"applicant": applicant, "coapplicant": coapplicant}).collect()}
    assert found == {("HFLA", "1"): (1, 0, [], True), ("HFLA", "2"): (2, 2, ["customer_id", "name_of_customer"], False),
                     ("MSME", "1"): (1, 1, ["mobile_number", "pan"], False), ("HFLA", None): (1, 0, ["account_number"], False)}


def test_released_and_held_back_rows_make_up_both_tapes(spark, book_dir, tmp_path):
    def rows_in(folder):  # an output without rows has no files
        return sinks.read_sheet(spark, str(folder)).count() if any(folder.rglob("part-*")) else 0

    report = jobs.tape_release(spark, book_dir, mode="all", out_dir=str(tmp_path))
    totals = report.groupBy("released").agg(F.sum("applicant_rows"), F.sum("coapplicant_rows")).collect()
    assert len(totals) == 2
    for released, *expected in totals:
        folder = tmp_path / ("released" if released else "held_back")
        assert [rows_in(folder / tape) for tape in ("applicant", "coapplicant")] == expected

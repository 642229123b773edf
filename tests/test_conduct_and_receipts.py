"""Sliding histories and receipts on small made-up rows, odd dates and amounts included."""

import datetime as dt
from decimal import Decimal

from loanpool.functions.dates import ReportingDates
from loanpool.operators.conduct import bounce_outcomes, rolling_dpd_peaks
from loanpool.operators.receipts import allocate_receipts, receipts_on_due_dates

DAY = dt.date.fromisoformat


def test_peaks_look_back_whole_months(spark):
    rows = [("E", "1", DAY(d), dpd) for d, dpd in (
        ("2025-10-29", 90), ("2025-10-30", 40), ("2025-10-31", 20), ("2026-04-30", None), ("2026-04-30", None), ("2026-08-31", 5))]
    status = spark.createDataFrame(rows, "entity string, sz_loan_account_no string, dt_businessdate date, i_dpd int")
    found = {str(r.dt_businessdate): (r.peak_6m, r.peak_12m, r.peak_18m) for r in rolling_dpd_peaks(status).collect()}
    assert len(found) == 5
    assert found["2026-04-30"] == (40, 90, 90)  # from the same day six months earlier
    assert found["2026-08-31"] == (5, 90, 90) and found["2025-10-29"] == (90, 90, 90)


def test_the_snapshot_before_a_bounce_and_the_peak_after_it(spark):
    status = spark.createDataFrame(
        [("E", "1", DAY(d), dpd, Decimal(p)) for d, dpd, p in (("2025-01-31", 10, 100), ("2025-02-28", 0, 90), ("2025-05-31", 35, 80), ("2025-06-30", 99, 70))]
        + [("E", "2", DAY("2025-02-28"), None, None)],
        "entity string, sz_loan_account_no string, dt_businessdate date, i_dpd int, total_principal_outstanding decimal(18,2)")
    bounce = ("BOUNCE", 0, "PRESENTED", "NO_HOLD")
    bounces = [("1", "2025-02-28"), ("1", "2025-02-28"), ("1", "2025-03-01"), ("1", "2025-01-31"), ("2", "2025-03-05"), ("3", "2025-03-05")]
    presented = spark.createDataFrame(
        [("E", loan, DAY(d), *bounce) for loan, d in bounces] + [("E", "1", DAY("2025-04-01"), "CLEAR", 0, "PRESENTED", "NO_HOLD")],
        "entity string, sz_loan_account_no string, dt_installmentdue date, bounce_status_same_day string, tech_bounce_ind int, "
        "not_presented_ind string, manual_hold_ind string")
    found = {(r.sz_loan_account_no, str(r.dt_installmentdue)): tuple(r)[3:] for r in bounce_outcomes(
        presented, status, ReportingDates.for_run("2026-05-06")).collect()}
    assert found == {
        ("1", "2025-01-31"): (None, None, None, 10, False),
        ("1", "2025-02-28"): (DAY("2025-01-31"), 10, Decimal(100), 0, False),  # looks ahead to 28 May
        ("1", "2025-03-01"): (DAY("2025-02-28"), 0, Decimal(90), 35, True),
        ("2", "2025-03-05"): (DAY("2025-02-28"), None, None, None, False),
        ("3", "2025-03-05"): (None, None, None, None, False)}


def test_receipts_serve_the_oldest_dues_first(spark):
    dues = spark.createDataFrame([("E", "1", n, DAY(f"2025-0{n}-05"), Decimal(100)) for n in (1, 2, 3, 4)] + [("E", "2", 1, DAY("2025-01-05"), Decimal(7))],
                                 "entity string, sz_loan_account_no string, i_installment_no int, due_date date, due_amount decimal(18,2)")
    receipts = spark.createDataFrame([("E", "1", DAY(d), Decimal(a)) for d, a in (("2025-01-20", 30), ("2025-02-20", 70), ("2025-03-20", 120))]
                                     + [("E", "3", DAY("2025-01-05"), Decimal(5))],
                                     "entity string, sz_loan_account_no string, receipt_date date, received decimal(18,2)")
    found = sorted((r.sz_loan_account_no, r.i_installment_no, str(r.receipt_date), int(r.paid), int(r.unpaid)) for r in allocate_receipts(dues, receipts).collect())
    assert found == [("1", 1, "2025-01-20", 30, 0), ("1", 1, "2025-02-20", 70, 0), ("1", 2, "2025-03-20", 100, 0),
                     ("1", 3, "2025-03-20", 20, 80), ("1", 4, "None", 0, 100), ("2", 1, "None", 0, 7)]


def test_receipts_stand_on_cleared_due_dates_and_no_table_is_sent_everywhere(spark, tmp_path):
    installments = spark.createDataFrame(
        [("E", "1", 1, DAY("2025-01-05"), Decimal(60), Decimal(40)), ("E", "1", 2, DAY("2025-01-05"), None, Decimal(5)),
         ("E", "1", 3, DAY("2025-02-05"), Decimal(60), Decimal(40)), ("E", None, 1, DAY("2025-01-05"), Decimal(9), None)],
        "entity string, sz_loan_account_no string, i_installment_no int, dt_installmentdue date, principal_amt decimal(18,2), interest_amt decimal(18,2)")
    spark.createDataFrame(
        [("E", "1", DAY("2025-01-05"), "CLEAR"), ("E", "1", DAY("2025-01-05"), "CLEAR"), ("E", "1", DAY("2025-02-05"), "BOUNCE"),
         ("E", None, DAY("2025-01-05"), "CLEAR")],
        "entity string, sz_loan_account_no string, dt_installmentdue date, bounce_status_same_month string").write.parquet(str(tmp_path / "presentations"))
    presentations = spark.read.parquet(str(tmp_path / "presentations"))  # Spark judges a table's size by its files
    dues, receipts = receipts_on_due_dates(installments, presentations, DAY("2025-12-31"))
    assert dues.count() == 4
    assert [tuple(r) for r in receipts.collect()] == [("E", "1", DAY("2025-01-05"), Decimal(105))]
    assert "Broadcast" not in receipts._jdf.queryExecution().executedPlan().toString()

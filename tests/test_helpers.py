"""Reading, excluding and aligning rows that were typed by hand."""

from pyspark.sql import functions as F

from loanpool.functions.fields import safe_number
from loanpool.operators.universe import exclude_accounts
from loanpool.plans.layouts import align_to_template
from loanpool.sources.book import normalize_columns
from loanpool.sources.sale_list import unsellable_entries


def test_headers_are_matched_exactly_then_without_case_and_blanks(spark):
    sheet = spark.createDataFrame([(1, 2, 3, 4)], ["Loan No.", "Name", "NAME", " City "])
    fitted = align_to_template(sheet, ["city", "NAME", "Name", "Loan No.", "Branch"])
    assert fitted.columns == ["city", "NAME", "Name", "Loan No.", "Branch"]
    assert tuple(fitted.first()) == (4, 3, 2, 1, None)


def test_column_names_are_trimmed_and_renamed(spark):
    frame = spark.createDataFrame([(1, 2)], [" Loan No ", "DPD"])
    assert normalize_columns(frame, {"loan no": "sz_loan_account_no"}).columns == ["sz_loan_account_no", "dpd"]


def test_excluded_accounts_and_rows_without_one_are_left_out(spark):
    borrowers = spark.createDataFrame([("1",), ("2 ",), ("3",), (None,)], "sz_loan_account_no string")
    listed = spark.createDataFrame([(" 2",), ("9",), (None,)], "account string")
    assert sorted(r[0] for r in exclude_accounts(borrowers, listed).collect()) == ["1", "3"]


def test_bad_numbers_become_the_default(spark):
    frame = spark.createDataFrame([("1.5",), ("x",), ("NaN",), (None,)], "v string")
    assert [r[0] for r in frame.select(safe_number("v", 0.0)).collect()] == [1.5, 0.0, 0.0, 0.0]


def test_entries_that_cannot_be_sold_keep_their_remarks(spark):
    supplied = spark.createDataFrame(
        [("A1", None), ("B2 ", "check"), ("B2", None), (" ", "empty"), (None, None)], "application_form_no string, remarks string")
    reconciled = spark.createDataFrame([("A1", "OK"), ("B2", "UNKNOWN"), ("", "BLANK")], "listed_no string, status string")
    found = unsellable_entries(supplied, reconciled).select(F.trim("application_form_no"), "remarks", "status").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [("B2", "check", "UNKNOWN"), ("B2", None, "UNKNOWN"), ("", "empty", "BLANK"), (None, None, "BLANK")], key=str)

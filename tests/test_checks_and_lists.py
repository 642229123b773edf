"""Tape quality checks fail on seeded defects; sale lists and names are cleaned as the tapes need."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from loanpool import jobs
from loanpool.functions import fields
from loanpool.plans import layouts, sanction_tape, tape_quality
from loanpool.sources.book import Book
from loanpool.sources.sale_list import loan_id_list

AS_OF = dt.date(2026, 5, 6)


@pytest.fixture(scope="module")
def written_tape(spark, small_book_dir):
    rows = sanction_tape.sanction_tape_rows(Book(spark, small_book_dir), None, AS_OF)
    layout = sanction_tape.tape_layout(bulk=True)
    path = tempfile.mkdtemp(prefix="tape-") + "/tape"
    layouts.render(rows, layout).write.parquet(path)
    return spark.read.parquet(path), layout, rows.columns


def _report(tape, layout, columns):
    rows = tape_quality.tape_quality_report(tape, layout, AS_OF, columns).collect()
    return {(r.column_number, r.check_name): r for r in rows}


# Each seeded defect (made-up bad values on the first loan) and the check it must fail.
DEFECTS = [
    ("a1_pan", ("ABC12", None), 19, "PAN Format (XXXXX9999X)"),
    ("originated_cibil_score", ("950", None), 106, "CIBIL Range (300-900)"),
    ("current_roi", (45.0, None), 81, "ROI Range (1-40%)"),
    ("current_ltv_asset", (180.0, None), 91, "Current LTV Range (0-150%)"),
    ("ltv_at_sanction", (120.0, None), 92, "Sanction LTV Range (0-100%)"),
    ("sanctioned_amount", (0, "decimal(18,2)"), 76, "Sanction Amount > 0"),
    ("principal_outstanding", (-5, "decimal(18,2)"), 82, "Principal O/s >= 0"),
    ("balance_tenure", (999, None), 79, "Balance <= Sanctioned Tenure"),
    ("sanctioned_tenure", (120, None), 79, "Balance <= Sanctioned Tenure"),
    ("financial_applicant_age", (12, None), 127, "Age Range (18-80 yrs)"),
    ("foir", (1.5, "decimal(15,4)"), 128, "FOIR Range (0-1)"),
    ("annual_income", (0, "decimal(21,2)"), 129, "Annual Income > 0"),
    ("bounce_dpd_str_12m", ("B-X", None), 123, "Bounce String Format (B/C pattern)"),
    ("max_ever_dpd", (-1, None), 126, "Max DPD >= 0"),
    ("overdue_principal_amt", (-1, "decimal(18,2)"), 83, "Overdue Amt >= 0"),
    ("a1_gender", ("Q", None), 7, "Gender Enum (M/F/O)"),
    ("fully_disbursed", ("Maybe", None), 74, "Fully Disbursed (Yes/No)"),
    ("restructured_flag", ("?", None), 115, "Restructured Flag (Yes/No)"),
    ("npa_since_origination", ("X", None), 119, "NPA Flag (Y/N)"),
    ("pdd_complete", ("P", None), 108, "PDD Complete (Y/N)"),
    ("pmay_flag", ("Y", None), 111, "PMAY Flag = 'N' (all HE)"),
    ("sanctioned_date", (dt.date(2030, 1, 1), None), 71, "Sanction Date (2010-today)"),
    ("first_disbursement_date", (dt.date(2035, 1, 1), None), 72, "First Disb <= Last Disb"),
    ("collateral_value", (0, "decimal(18,2)"), 98, "Collateral Value > 0"),
    ("current_emi", (0, "decimal(18,2)"), 89, "Current EMI > 0"),
    ("a1_name", (None, "string"), 6, "Primary Applicant Name not null"),
    ("current_sz_postal_code", ("12AB5", None), 18, "Pincode Format (6 digits)"),
    ("under_construction_flag", ("MAYBE", None), 96, "Under Construction (Y/N)"),
]


def test_each_check_fails_on_its_seeded_defect(written_tape):
    tape, layout, columns = written_tape
    clean = _report(tape, layout, columns)
    first = F.col("sl_no") == 1
    seeded = tape
    for column, (value, dtype), _, _ in DEFECTS:
        bad = F.lit(value).cast(dtype) if dtype else F.lit(value)
        seeded = seeded.withColumn(column, F.when(first, bad).otherwise(F.col(column)))
    report = _report(seeded, layout, columns)
    for column, _, col_no, check in DEFECTS:
        assert clean[(col_no, check)].status == "PASS", (column, clean[(col_no, check)].detail)
        assert report[(col_no, check)].status == "FAIL", (column, report[(col_no, check)].detail)


def test_duplicate_loan_and_low_coverage_fail(written_tape):
    tape, layout, columns = written_tape
    doubled = tape.unionByName(tape.filter(F.col("sl_no") == 1))
    assert _report(doubled, layout, columns)[(2, "No Duplicates")].status == "FAIL"
    emptied = tape.withColumn("sz_cersai_sec_int_id", F.lit(None).cast("string"))
    assert _report(emptied, layout, columns)[(131, "CERSAI ID fill rate (>=85%)")].status == "FAIL"


def test_report_lists_failures_first(written_tape):
    tape, layout, columns = written_tape
    rows = tape_quality.tape_quality_report(tape, layout, AS_OF, columns).collect()
    statuses = [r.status for r in rows]
    assert statuses == sorted(statuses, key=lambda s: s != "FAIL")
    assert [r.check_number for r in rows] == list(range(1, len(rows) + 1))
    fill = {r.column_number: r for r in rows if r.check_name == "Fill Rate"}
    assert len(fill) == 132
    assert fill[110].status == "PASS" and fill[110].detail.startswith("N/A")


def test_sale_list_is_cleaned(spark):
    # A made-up hand-typed list: the id column is found by its header, not its position.
    raw = spark.createDataFrame(
        [("Alpha", "  HL00000000000001 "), ("Beta", "HL00000000000001"), ("Gamma", "12345678901.0"),
         ("Delta", ""), ("Eps", None), ("Zeta", "1234"), ("Eta", "   "), ("Theta", "98765")],
        "`Customer Name` string, `Application Form No.` string")
    got = sorted(r[0] for r in loan_id_list(raw).collect())
    assert got == ["12345678901", "HL00000000000001"]
    digits = sorted(r[0] for r in loan_id_list(raw, min_length=10, digits_only=True).collect())
    assert digits == ["12345678901"]


@pytest.mark.parametrize("header", ["application_form_no", "Loan No", "LOAN-NO.", "Loan Account Number"])
def test_sale_list_column_is_found_in_any_position(spark, header):
    raw = spark.createDataFrame([("remark one", "HL00000000000001")], f"remarks string, `{header}` string")
    assert [r[0] for r in loan_id_list(raw).collect()] == ["HL00000000000001"]


def test_coapplicant_names_split_on_single_spaces(spark):
    df = spark.createDataFrame([("A",), ("A B",), ("A B C D",), (None,)], "person_name string")
    first, middle, last = fields.split_name("person_name")
    got = [tuple(r) for r in df.select(first, middle, last).collect()]
    assert got == [("A", "", ""), ("A", "", "B"), ("A", "B", "D"), ("", "", "")]


def test_upload_installment_round_trip(spark, book_dir):
    from loanpool.plans import uploads
    from loanpool.sources import sinks
    book = Book(spark, book_dir)
    ids = book.loans.filter(F.col("entity") == "CGHFL").select("sz_loan_account_no")
    sheet = uploads.upload_installment(book, ids)
    out = tempfile.mkdtemp(prefix="bundle-")
    manifest = sinks.write_bundle([("Upload Installment Plan", sheet, uploads.INSTALLMENT_LAYOUT)], out)
    back = sinks.read_sheet(spark, manifest.collect()[0].path)
    assert back.columns == [f.header for f in uploads.INSTALLMENT_LAYOUT]
    assert back.count() == sheet.count() == book.installments.filter(F.col("entity") == "CGHFL").count()


def test_screen_every_universe_loan(spark, book_dir):
    screened = jobs.screen_he_pool(spark, book_dir)
    universe = jobs.he_universe(spark, book_dir)
    assert screened.select("entity", "sz_loan_account_no").distinct().count() == universe.count()
    bad = screened.filter((F.col("bajaj_hard_filter_pass") == "Eligible") != (F.col("bajaj_rejection_reason") == "NA"))
    assert bad.count() == 0


def test_load_rejects_a_missing_or_retyped_column(spark):
    from loanpool.sources.book import SchemaMismatch
    from loanpool.sources.load import load_book
    from tests.book_builder import write_book
    folder = write_book(spark, tempfile.mkdtemp(prefix="book-"), {})
    good = load_book(spark, folder, tempfile.mkdtemp(prefix="copy-"))
    assert sorted(r.table_name for r in good.collect())[:2] == ["applicants", "applications"]
    broken = tempfile.mkdtemp(prefix="book-")
    write_book(spark, broken, {})
    loans = spark.read.parquet(f"{folder}/loans.parquet")
    loans.drop("i_tenor").write.mode("overwrite").parquet(f"{broken}/loans.parquet")
    with pytest.raises(SchemaMismatch, match="missing column i_tenor"):
        load_book(spark, broken, tempfile.mkdtemp(prefix="copy-"))
    retyped = tempfile.mkdtemp(prefix="book-")
    write_book(spark, retyped, {})
    loans.withColumn("i_tenor", F.col("i_tenor").cast("string")).write.mode("overwrite") \
        .parquet(f"{retyped}/loans.parquet")
    with pytest.raises(SchemaMismatch, match="i_tenor is string"):
        load_book(spark, retyped, tempfile.mkdtemp(prefix="copy-"))


def test_sale_list_jobs_read_a_supplied_file(spark, small_book_dir):
    folder = tempfile.mkdtemp(prefix="list-")
    loans = Book(spark, small_book_dir).loans.filter(F.col("entity") == "CGHFL")
    # A made-up sale list file with a leading name column and padded numbers.
    listed = loans.select(F.lit("Name").alias("Customer Name"),
                          F.concat(F.lit(" "), F.col("sz_loan_account_no")).alias("Application Form No."))
    listed.coalesce(1).write.option("header", True).csv(f"{folder}/sale_list.csv")
    tape = jobs.sanction_tape_for_list(spark, small_book_dir, f"{folder}/sale_list.csv", AS_OF)
    assert tape.count() == loans.join(Book(spark, small_book_dir).applications,
                                      ["entity", "sz_application_no"]).count()
    manifest = jobs.upload_bundle_for_list(spark, small_book_dir, f"{folder}/sale_list.csv", AS_OF,
                                           out_dir=f"{folder}/bundle")
    assert [r.sheet_position for r in manifest.collect()] == list(range(1, 13))


def test_jobs_read_the_partitioned_copy_the_same_way(spark, small_book_dir):
    from loanpool.sources.load import load_book
    from tests.compare import assert_same, rows_of_spark
    copy = tempfile.mkdtemp(prefix="copy-") + "/book"
    report = {r.table_name: r.rows_read for r in load_book(spark, small_book_dir, copy).collect()}
    original = Book(spark, small_book_dir)
    assert report["status_monthly"] == original.status_monthly.count()
    for job in (jobs.screen_he_pool, jobs.dpd_summary, jobs.collateral_summary):
        assert_same(rows_of_spark(job(spark, copy)), rows_of_spark(job(spark, small_book_dir)), job.__name__)


def test_screening_file_and_pool_split_round_trip(spark, small_book_dir):
    folder = tempfile.mkdtemp(prefix="export-")
    back = jobs.screening_csv_export(spark, small_book_dir, AS_OF, out_dir=f"{folder}/screening")
    for segment, job in (("he", jobs.screen_he_pool), ("msme", jobs.screen_msme_pool)):
        written = back.filter(F.col("SEGMENT") == segment)
        screened = job(spark, small_book_dir, AS_OF)
        assert written.count() == screened.count()
        assert sorted(r[0] for r in written.select("SZ_LOAN_ACCOUNT_NO").collect()) == \
            sorted(r[0] for r in screened.select("sz_loan_account_no").collect())
    pools = jobs.split_by_pool(spark, small_book_dir, AS_OF, mode="all", out_dir=f"{folder}/pools")
    tape = jobs.applicant_tape(spark, small_book_dir, AS_OF, mode="all")
    assert pools.count() == tape.count()
    assert {r.pool for r in pools.select("pool").distinct().collect()} <= {"he", "msme"}


def test_command_line_runs_a_job_and_refuses_to_replace_output(spark, small_book_dir):
    from loanpool.__main__ import main
    out = tempfile.mkdtemp(prefix="cli-") + "/dpd"
    assert main(["run", "dpd_summary", "--book", small_book_dir, "--out", out, "--as-of", "2026-05-06"]) == 0
    assert spark.read.parquet(out).count() == jobs.dpd_summary(spark, small_book_dir).count()
    with pytest.raises(Exception, match="already exists"):
        main(["run", "dpd_summary", "--book", small_book_dir, "--out", out])


def test_profiles_merge_and_values_are_rows(spark):
    """Made-up rows: two halves of a tape give the profile of the whole."""
    rows = spark.createDataFrame([(i, str(i % 50), "M" if i % 3 else "x") for i in range(300)], "sl_no int, rate string, sex string")
    layout = [layouts.take("Current ROI", "rate"), layouts.take("Gender for Primary", "sex")]
    checks = tape_quality.value_checks(layout, rows.columns, AS_OF)
    assert [c.name for c in checks] == ["ROI Range (1-40%)", "Gender Enum (M/F/O)"]
    whole = tape_quality.tape_profile(rows, checks)
    halves = tape_quality.tape_profile(rows.where("sl_no < 100"), checks).union(tape_quality.tape_profile(rows.where("sl_no >= 100"), checks))
    report = tape_quality.profile_report(whole, checks).collect()
    assert report == tape_quality.profile_report(halves, checks).collect()
    assert {r.column_number: r.detail for r in report} == {
        81: "60 of 300 rows fail, values from 0.0 to 49.0", 7: "100 of 300 rows fail, such as X"}
    assert sorted(tape_quality.value_counts(halves, checks).collect()) == [
        (7, "Gender Enum (M/F/O)", "M", 200, True), (7, "Gender Enum (M/F/O)", "X", 100, False)]

"""Upload sheets, the base row, tiers, summaries and provenance on made-up loans and on a whole book."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanpool import jobs
from loanpool.operators.quality import bundle_audit
from loanpool.plans import uploads
from loanpool.sources.book import Book
from loanpool.sources.schemas import OPTIONAL_SCHEMAS
from tests.book_builder import write_book
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def small_book(spark, tmp_path_factory):
    """One made-up home-equity loan with two tranches and a borrower with three accounts."""
    folder = str(tmp_path_factory.mktemp("book"))
    key = {"entity": "CGHFL", "sz_application_no": "A1"}
    loan = {**key, "sz_loan_account_no": "HL0001"}
    write_book(spark, folder, {
        "loans": [{**loan, "sz_customer_no": "C1", "loan_status": "APPROVED", "c_final_disb_yn": "Y", "sz_product_desc": "LAP"}],
        "applications": [key],
        "applicants": [{**key, "i_applicant_id": "I7", "sz_appl_type_code": "BORROWER", "sz_customer_no": "C1", "person_name": "Asha Rao", "c_gender": "F"},
                       {**key, "i_applicant_id": "8", "sz_appl_type_code": "COBORROWER"}],
        "contacts": [{**key, "i_applicant_id": "I7", "sz_mobile1": "9800000001", "current_city": "Pune"}],
        "disbursements": [{**loan, "i_tranch_srno": n, "dt_disb_date": f"2024-0{n}-10", "f_tranche_amt": 100 * n, "net_disb_amt": 90 * n,
                           "c_final_disb_yn": "NY"[n - 1]} for n in (1, 2)]})
    accounts = [{"entity": "CGHFL", "sz_application_no": "A1", "i_applicant_id": "7", "i_srno": n, "sz_account_no": f"00{n}", "sz_ifsc": f"IFSC{n}",
                 "c_use_for_repayment_yn": use} for n, use in ((1, None), (3, "Y"), (2, "y"))]
    schema = OPTIONAL_SCHEMAS["bank_accounts"]
    spark.createDataFrame([tuple(a.get(f.name) for f in schema) for a in accounts], schema).write.parquet(f"{folder}/bank_accounts.parquet")
    return folder


def test_sheets_carry_the_repayment_account(spark, small_book):
    ids = spark.createDataFrame([("HL0001",), ("HL0009",)], "sz_loan_account_no string")
    bank = uploads.upload_bank(Book(spark, small_book), ids).collect()
    assert len(bank) == 1 and {"HL0001", "002", "IFSC2"} <= {str(v) for v in bank[0]}
    tranches = uploads.upload_disbursal(Book(spark, small_book), ids).orderBy("disbursal_date").collect()
    assert [(r.application_form_no, r.disbursal_date, r.customer_id, r.disbursal_amount, r.net_amount, r.final_disbursal, r.payment_mode, r.bank_account, r.ifsc_code)
            for r in tranches] == [("HL0001", dt.date(2024, n, 10), "C1", Decimal(100 * n), Decimal(90 * n), "NY"[n - 1], "NACH", "002", "IFSC2") for n in (1, 2)]


def test_base_row_joins_the_borrower_and_its_contact(spark, small_book):
    rows = jobs.loan_base(spark, small_book).collect()
    assert len(rows) == 1 and {"HL0001", "A1", "Asha Rao", "F", "9800000001", "Pune"} <= {str(v) for v in rows[0]}


def test_audit_counts_missing_and_repeated_keys(spark):
    sheet = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", 4)], "k string, v int")
    row = bundle_audit({"Deal": sheet}, "k", expected=5).first()
    assert (row.sheet_name, row.row_count, row.distinct_keys, row.null_keys, row.duplicate_keys, row.expected_rows) == ("Deal", 4, 2, 1, 1, 5)


def test_small_business_tiers_and_summary(spark):
    book_dir = os.path.join(data_dir(), "sf0.1")  # smaller books have no loan in a tier
    tiers = jobs.legacy_buyer_tiers(spark, book_dir).collect()
    assert any(r.eligible_abfl_legacy_675 == "Eligible" for r in tiers)
    for r in tiers:
        for tier in (700, 675):
            free = r.cibil_score == -1 or (r.sz_appl_category_code or "").upper() in ("CO", "CORP", "TRUST", "HUF")
            expected = r.abfl_hard_filter_pass == "Eligible" and (free or (r.cibil_score or -10) >= tier)
            assert (r[f"eligible_abfl_legacy_{tier}"] == "Eligible") == expected, r
    summary = {r.measure: r.loans for r in jobs.msme_pool_summary(spark, book_dir).collect()}
    own = jobs.legacy_buyer_tiers(spark, book_dir).where("entity = 'CGCL'").groupBy("sz_loan_account_no").agg(
        F.max(F.col("abfl_hard_filter_pass") == "Eligible").alias("passed"))
    assert (summary["loans_screened"], summary["abfl_hard_pass"]) == own.agg(F.count("*"), F.count_if("passed")).first()


def test_provenance_and_fill_of_tape_columns(spark, book_dir):
    tape = jobs.sanction_tape_bulk(spark, book_dir)
    found = {r.column_name: r for r in jobs.column_provenance(spark, book_dir).collect()}
    assert set(found) == set(tape.columns) and {r.provenance for r in found.values()} == {"sourced", "derived", "constant", "unavailable"}
    names = ["a1_name", "current_roi", "foir", "sz_cersai_sec_int_id"]
    assert [found[n].filled for n in names] == list(tape.agg(*[F.count(n) for n in names]).first())
    assert all(r.filled == 0 for r in found.values() if r.provenance == "unavailable")

"""Documented quirks of the source rules, each on a tiny made-up book."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from loanpool.functions.dates import ReportingDates
from loanpool.operators import collateral, history, membership, parties
from loanpool.sources.book import Book
from loanpool.sources.schemas import OPTIONAL_SCHEMAS
from tests.book_builder import write_book

DATES = ReportingDates.for_run(dt.date(2026, 5, 6))


@pytest.fixture(scope="module")
def book(spark):
    # Every row below is made up for these tests.
    rows = {
        "loans": [
            {"entity": "CGHFL", "sz_loan_account_no": "L1", "sz_application_no": "A1", "loan_status": "APPROVED"},
            {"entity": "CGCL", "sz_loan_account_no": "L1", "sz_application_no": "A9", "loan_status": "APPROVED"},
        ],
        "applicants": [
            {"entity": "CGHFL", "sz_application_no": "A1", "i_applicant_id": "I42", "sz_appl_type_code": "BORROWER",
             "sz_customer_no": "C1"},
        ],
        "assets": [
            {"entity": "CGHFL", "sz_application_no": "A1", "i_asset_srno": 1, "property_type": "Residential",
             "a_i_tot_valuation": 2000000},
            {"entity": "CGHFL", "sz_application_no": "A1", "i_asset_srno": 2, "property_type": "Residential",
             "a_i_tot_valuation": 100000, "dt_cersai": "2025-01-15", "sz_cersai_sec_int_id": "CS-2"},
        ],
        "loan_documents": [
            {"entity": "CGHFL", "loan_acc_no": "L1", "sz_application_no": "A1", "otc_pdd": "PDD",
             "critical": "Non-Critical", "doc_receivd_flag": "NO", "document_name": "Sale Deed", "is_deleted": None},
        ],
        "status_monthly": [
            {"entity": "CGHFL", "sz_loan_account_no": "L1", "dt_businessdate": "2026-04-30", "i_dpd": 45},
        ],
        "presentations": [
            {"entity": "CGHFL", "sz_loan_account_no": "L1", "dt_installmentdue": "2026-03-05", "i_installment_no": 10,
             "bounce_status_same_day": "BOUNCE", "tech_bounce_ind": 1, "not_presented_ind": "PRESENTED",
             "manual_hold_ind": "NO_HOLD"},
        ],
    }
    folder = write_book(spark, tempfile.mkdtemp(prefix="quirks-"), rows)
    accounts = [("CGHFL", "A1", "42", 1, "Made-up Bank", "Main", "MADE0000001", "000111", "Y")]
    spark.createDataFrame(accounts, OPTIONAL_SCHEMAS["bank_accounts"]).write.parquet(f"{folder}/bank_accounts.parquet")
    return Book(spark, folder)


def test_summary_attributes_may_come_from_another_asset(book):
    summary = collateral.collateral_summary(book.assets).collect()[0]
    top = collateral.top_asset(book.assets).collect()[0]
    assert summary.dt_cersai == dt.date(2025, 1, 15) and summary.sz_cersai_sec_int_id == "CS-2"
    assert top.dt_cersai is None and top.i_asset_srno == 1


def test_non_critical_unreceived_document_is_pending_only_for_the_tape(book):
    status = membership.pdd_status(book.loan_documents).collect()[0]
    assert (status.pdd_complete, status.pending_docs) == ("N", "Sale Deed")
    assert membership.pending_pdd_applications(book.loan_documents).count() == 0


def test_same_loan_number_in_two_entities_never_crosses(book):
    dpd = {(r.entity, r.sz_loan_account_no): r.dpd_last_month
           for r in history.dpd_summary(book.status_monthly, DATES).collect()}
    assert dpd == {("CGHFL", "L1"): 45}


def test_technical_bounce_is_not_counted_but_shows_in_the_string(book):
    assert history.bounce_counts(book.presentations, DATES).count() == 0
    strings = history.bounce_history_strings(book.presentations, DATES).collect()[0]
    assert strings.bounce_string == "B"


def test_applicant_prefix_is_stripped_only_for_the_upload(book):
    borrowers = book.applicants.select("entity", "sz_application_no", "i_applicant_id")
    upload = parties.bank_lookup(borrowers, book.bank_accounts, strip_prefix=True).collect()[0]
    tape = parties.bank_lookup(borrowers, book.bank_accounts, strip_prefix=False, variant="tape").collect()[0]
    assert upload.sz_account_no == "000111"
    assert tape.sz_account_no is None


def test_restructuring_needs_the_exact_mapping(spark):
    df = spark.createDataFrame([("L1", "Restructuring"), ("L2", "restructuring"), ("L3", "Restructuring "),
                                ("L1", "Restructuring"), ("L4", None)], "loan_number string, universe_mapping_rest_saha string")
    assert [r.loan_number for r in membership.restructured_loans(df).collect()] == ["L1"]

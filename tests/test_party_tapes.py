"""Applicant and co-applicant tapes checked against a direct computation over the extracts."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from loanpool import jobs
from loanpool.functions.dates import ReportingDates
from loanpool.sources.book import Book

DATES = ReportingDates.for_run(jobs.DEFAULT_AS_OF)


@pytest.fixture(scope="module")
def frames(spark, book_dir):
    book = Book(spark, book_dir)
    return {name: book.table(name).toPandas() for name in
            ("loans", "applicants", "status_monthly", "presentations", "contacts")}


@pytest.fixture(scope="module")
def applicant(spark, book_dir):
    return jobs.applicant_tape(spark, book_dir, mode="all").toPandas()


def _pool_loans(loans: pd.DataFrame) -> pd.DataFrame:
    status_ok = (loans.loan_status == "APPROVED") & (loans.c_final_disb_yn.str.upper() == "Y")
    product = loans.sz_product_desc.fillna("").str.upper()
    portfolio = loans.sz_portfolio_desc.fillna("").str.upper()
    he = status_ok & (loans.entity == "CGHFL") & (product.str.contains("LAP|HOME EQUITY")
                                                   | portfolio.str.contains("HE|HOME EQUITY|HOUSING LOAN EQUITY"))
    msme = status_ok & (loans.entity == "CGCL") & (product.str.contains("MSME") | portfolio.str.contains("MSME"))
    return loans[he | msme]


def test_every_pool_loan_is_on_the_tape_with_its_pool(applicant, frames):
    pool = _pool_loans(frames["loans"])
    assert set(applicant.account_number) == set(pool.sz_loan_account_no)
    expected = {("HFLA" if e == "CGHFL" else "MSME") for e in pool.entity}
    assert set(applicant.pool_type) == expected
    assert (applicant.as_on_date == DATES.cutoff).all()


def test_history_strings_and_counts(applicant, frames):
    status, pres = frames["status_monthly"], frames["presentations"]
    lo, hi = DATES.start(12), DATES.cutoff
    entity_of = {"HFLA": "CGHFL", "MSME": "CGCL"}
    for _, row in applicant.drop_duplicates("account_number").head(80).iterrows():
        entity = entity_of[row.pool_type]
        s = status[(status.entity == entity) & (status.sz_loan_account_no == row.account_number)
                   & (status.dt_businessdate >= lo) & (status.dt_businessdate <= hi)].sort_values("dt_businessdate")
        dpd = "-".join(str(int(v)) if not pd.isna(v) else "0" for v in s.i_dpd) or "NO_DATA"
        assert row.dpd_string == dpd, row.account_number
        assert row.no_of_times_30p_in_l12m == int((s.i_dpd >= 30).sum())
        p = pres[(pres.entity == entity) & (pres.sz_loan_account_no == row.account_number)
                 & (pres.dt_installmentdue >= lo) & (pres.dt_installmentdue <= hi)]
        p = p.assign(n=p.i_installment_no.fillna(-1)).sort_values(["dt_installmentdue", "n"])
        codes = ["B" if str(v).upper() == "BOUNCE" else "NB" for v in p.bounce_status_same_day]
        got = row.bounce_string.split("-") if row.bounce_string != "NO_DATA" else []
        assert sorted(got) == sorted(codes), row.account_number


def test_active_loans_and_customer(applicant, frames):
    loans = frames["loans"]
    live = loans[(loans.loan_status == "APPROVED") & (loans.c_final_disb_yn.str.upper() == "Y")]
    counts = live.groupby(["entity", "sz_customer_no"]).sz_loan_account_no.nunique().to_dict()
    entity_of = {"HFLA": "CGHFL", "MSME": "CGCL"}
    for _, row in applicant.iterrows():
        expected = counts.get((entity_of[row.pool_type], row.customer_id), 1) if row.customer_id else 1
        assert row.number_of_active_loans == expected, row.account_number
        assert row.kyc_type == ("PAN" if row.pan is not None else "OTHER")


def test_coapplicant_rows_are_coborrowers_of_selected_loans(spark, book_dir, frames):
    tape = jobs.coapplicant_tape(spark, book_dir, mode="all").toPandas()
    apps = frames["applicants"]
    co = apps[apps.sz_appl_type_code == "COBORROWER"]
    pool = _pool_loans(frames["loans"])
    joined = pool.merge(co, on=["entity", "sz_application_no"], suffixes=("", "_co"))
    contacts = frames["contacts"].groupby(["entity", "sz_application_no", "i_applicant_id"]).size()
    expected = sum(int(contacts.get((r.entity, r.sz_application_no, r.i_applicant_id), 1))
                   for r in joined.itertuples())
    assert len(tape) == expected
    assert set(tape.account_number) == set(joined.sz_loan_account_no)

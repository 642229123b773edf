"""Sanction tape layout, numbering and history strings, checked against a direct computation."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanpool import jobs
from loanpool.functions.dates import add_months
from loanpool.operators.serial import serial_number
from loanpool.plans import sanction_tape
from loanpool.sources.book import Book


@pytest.fixture(scope="module")
def tape(spark, book_dir):
    return jobs.sanction_tape_bulk(spark, book_dir).toPandas()


def test_layout_has_132_columns_in_template_order():
    listed = sanction_tape.tape_layout(bulk=False)
    bulk = sanction_tape.tape_layout(bulk=True)
    assert len(listed) == len(bulk) == 132
    assert [f.header for f in listed][:3] == ["Sl. No.", "Loan No.", "Unique Cutomer ID No. "]
    assert listed[111].header != bulk[111].header
    assert [f.header for f in listed if f is not listed[111]] == [f.header for f in bulk if f is not bulk[111]]
    assert len({f.name for f in listed}) == 132


def test_one_row_per_universe_loan_numbered_without_gaps(spark, book_dir, tape):
    loans = Book(spark, book_dir).loans.toPandas()
    apps = Book(spark, book_dir).applications.toPandas()
    he = loans[(loans.entity == "CGHFL") & (loans.loan_status == "APPROVED")
               & (loans.c_final_disb_yn.str.upper() == "Y")
               & (loans.sz_product_desc.fillna("").str.upper().str.contains("LAP|HOME EQUITY")
                  | loans.sz_portfolio_desc.fillna("").str.upper().str.contains("HE|HOME EQUITY|HOUSING LOAN EQUITY"))]
    he = he.merge(apps[["entity", "sz_application_no"]], on=["entity", "sz_application_no"])
    assert sorted(tape.sz_loan_account_no) == sorted(he.sz_loan_account_no)
    ordered = tape.sort_values("sz_loan_account_no")
    assert list(ordered.sl_no) == list(range(1, len(tape) + 1))


def test_history_strings_match_direct_computation(spark, book_dir, tape):
    as_of = jobs.DEFAULT_AS_OF
    since = add_months(as_of, -12)
    status = Book(spark, book_dir).status_monthly.filter(F.col("entity") == "CGHFL").toPandas()
    pres = Book(spark, book_dir).presentations.filter(F.col("entity") == "CGHFL").toPandas()
    daily = Book(spark, book_dir).provisions.toPandas()
    for _, row in tape.sample(n=min(60, len(tape)), random_state=3).iterrows():
        loan = row.sz_loan_account_no
        s = status[(status.sz_loan_account_no == loan) & (status.dt_businessdate >= since)]
        s = s.sort_values("dt_businessdate", ascending=False).head(12)
        expected = "-".join(str(int(v)).zfill(3)[:3] if not pd.isna(v) else "000" for v in s.i_dpd) or None
        assert row.dpd_str_12m == expected, loan
        p = pres[(pres.sz_loan_account_no == loan) & pres.i_installment_no.notna()]
        codes = p.sort_values(["dt_installmentdue", "i_installment_no"], ascending=False)
        all_codes = ["B" if str(v).upper() == "BOUNCE" else "C" for v in codes.bounce_status_3_day]
        assert row.bounce_str_all == ("-".join(all_codes) or None), loan
        recent = codes[codes.dt_installmentdue >= since].head(12)
        recent_codes = ["B" if str(v).upper() == "BOUNCE" else "C" for v in recent.bounce_status_3_day]
        assert row.bounce_str_12m == ("-".join(recent_codes) or None), loan
        peak = pd.concat([t[t.sz_loan_account_no == loan].i_dpd for t in (status, daily)]).fillna(0)
        assert row.max_ever_dpd == (int(peak.max()) if len(peak) else 0), loan


def test_serial_numbers_across_many_buckets(spark):
    # Made-up keys, with gaps and a NULL, so the key range splits into many buckets.
    keys = [f"K{i * 7 % 1000:04d}" for i in range(1000)] + [None]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    out = serial_number(df, "k", buckets=27).toPandas()
    assert sorted(out.sl_no) == list(range(1, len(keys) + 1))
    ranked = out.dropna().sort_values("k")
    assert list(ranked.sl_no) == sorted(ranked.sl_no)
    assert out[out.k.isna()].sl_no.iloc[0] == 1


def test_listed_tape_keeps_only_listed_home_equity_loans(spark, book_dir):
    loans = Book(spark, book_dir).loans
    picked = loans.filter(F.col("entity") == "CGHFL").select("sz_loan_account_no").orderBy("sz_loan_account_no") \
        .limit(7)
    # A made-up number that matches no loan stays off the tape.
    ids = picked.union(spark.createDataFrame([("NO-SUCH-LOAN",)], "sz_loan_account_no string"))
    out = sanction_tape.sanction_tape_listed(Book(spark, book_dir), ids, dt.date(2026, 5, 6)).toPandas()
    assert set(out.sz_loan_account_no) <= {r[0] for r in picked.collect()}
    assert sorted(out.sl_no) == list(range(1, len(out) + 1))


TAPE_COLUMNS = ["sz_loan_account_no", "a1_name", "a1_pan", "a2_name", "a2_relation", "customer_address",
                "current_city", "current_sz_postal_code", "asset_id", "collateral_value", "property_type",
                "open_plot_flag", "under_construction_flag", "current_ltv_asset", "pdd_complete", "pdd_pending_docs",
                "advance_amt", "advance_installments", "emi_due_date", "constitution", "sanctioned_amount", "foir",
                "annual_income", "financial_applicant_age", "overdue_principal_amt"]


@pytest.mark.parametrize("book", ["sf0.01", "odd"])
def test_tape_columns_match_statement(spark, book):
    import os
    from loanpool.statements import statement
    from tests.compare import assert_same, duckdb_book, rows_of_spark, rows_of_sql
    from tests.conftest import data_dir
    path = os.path.join(data_dir(), book)
    if not os.path.isdir(path):
        pytest.skip(f"no {book} book")
    got = jobs.sanction_tape_bulk(spark, path).select(*TAPE_COLUMNS)
    sql = statement("sanction_tape_columns", jobs.DEFAULT_AS_OF)
    assert_same(rows_of_spark(got), rows_of_sql(duckdb_book(path), sql), "sanction_tape_bulk")

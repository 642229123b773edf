"""Jobs for a sale list against their SQL statements."""

import pytest

from loanpool import list_jobs, list_statements
from tests.compare import assert_same, duckdb_book, rows_of_spark, rows_of_sql

JOBS = ["loan_id_list", "upload_reference", "upload_management", "upload_disbursal_schedule", "upload_installment",
        "upload_deal", "upload_address", "upload_customer", "upload_asset", "coapplicant_kyc_tape",
        "sale_list_reconciliation"]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_its_statement(spark, book_dir, name):
    wanted = rows_of_sql(duckdb_book(book_dir), getattr(list_statements, name.upper()))
    assert_same(rows_of_spark(getattr(list_jobs, name)(spark, book_dir)), wanted, name)

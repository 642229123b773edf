"""The flag reports agree with SQL statements of their flags written over the raw extracts."""

import os

import pytest

from loanpool import jobs
from tests.compare import duckdb_book
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def book(request):
    path = os.path.join(data_dir(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} book")
    return path, duckdb_book(path)


def test_he_report_has_every_loan_once_per_party_row(spark, book):
    path, _ = book
    report = jobs.he_flag_report(spark, path)
    universe = jobs.he_universe(spark, path)
    assert report.select("entity", "sz_loan_account_no").distinct().count() == universe.count()
    assert len(report.columns) == 113

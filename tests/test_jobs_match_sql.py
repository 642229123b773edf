"""Every job that has a SQL statement returns exactly what the statement returns,
on a regular book and on a small book full of NULLs, repeated rows and repeated keys."""

import os

import pytest

from loanpool import jobs
from loanpool.statements import statement, statement_names
from tests.compare import assert_same, duckdb_book, rows_of_spark, rows_of_sql
from tests.conftest import data_dir

NAMES = [n for n in statement_names() if hasattr(jobs, n)]
BOOKS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=BOOKS)
def book(request):
    path = os.path.join(data_dir(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} book")
    return path, duckdb_book(path)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, book, name):
    path, con = book
    df = getattr(jobs, name)(spark, path)
    sql = statement(name, jobs.DEFAULT_AS_OF)
    assert_same(rows_of_spark(df), rows_of_sql(con, sql), name)

"""Every job that ships a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from earlyalert import jobs
from earlyalert.plans import sql_statement, sql_statement_names
from tests.compare import assert_same, duckdb_over


@pytest.mark.parametrize("name", sql_statement_names())
def test_job_matches_sql_statement(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, duckdb_over(sf001), sql_statement(name))


@pytest.mark.parametrize("name", sql_statement_names())
def test_job_matches_sql_statement_on_irregular_rows(spark, name):
    from tests.conftest import data_root
    import os

    odd = os.path.join(data_root(), "odd")
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, duckdb_over(odd), sql_statement(name))

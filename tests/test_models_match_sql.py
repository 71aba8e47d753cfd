"""Every job with a plain-SQL statement returns what DuckDB returns for it.

Runs on the sf0.01 tables and on the small odd tables (NULL keys, repeated
rows, repeated keys).
"""

from __future__ import annotations

import pytest

from ordermesh.operators import sql_statements
from ordermesh.plans import jobs
from tests.compare import assert_same_rows, duckdb_rows

# Streams whose final result equals a batch model's statement.
SAME_AS = {
    "order_milestones_stream": "order_milestones",
    "complaints_daily_stream": "complaints_daily",
    "campaign_monthly_stream": "report_campaign_monthly",
}

CHECKED = sorted(name for name in sql_statements.available() if hasattr(jobs, name)) + sorted(SAME_AS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_statement(spark, data_root, name, folder):
    location = str(data_root / folder)
    df = getattr(jobs, name)(spark, location)
    sql_columns, sql_rows = duckdb_rows(location, sql_statements.statement(SAME_AS.get(name, name)))
    assert_same_rows(df.columns, df.collect(), sql_columns, sql_rows, f"{name}@{folder}")


def test_adhoc_query_matches_statement(spark, data_root):
    location = str(data_root / "sf0.01")
    df = jobs.adhoc_query(spark, location)
    statement = "WITH " + sql_statements.body("detail_views") + "\n" + jobs.EXAMPLE_ADHOC_SQL
    sql_columns, sql_rows = duckdb_rows(location, statement)
    assert_same_rows(df.columns, df.collect(), sql_columns, sql_rows, "adhoc_query")

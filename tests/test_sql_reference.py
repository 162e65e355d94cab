"""Warehouse queries against their plain-SQL statements run by DuckDB.

The statements are kept beside the operators; DuckDB is an independent engine,
so agreement checks the Spark plans rather than restating them.
"""

from __future__ import annotations

import duckdb
import pytest

from spendscope import sql_reference
from spendscope.plans import jobs
from tests.compare import assert_same_rows

WAREHOUSE_TABLES = ("staff", "session_facts", "request_facts", "tool_facts", "prompt_facts", "error_facts")
STATEMENTS = sql_reference.by_query()


def _duckdb_rows(base: str, sql: str):
    con = duckdb.connect()
    for t in WAREHOUSE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    con.close()
    return cols, rows


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_query_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, base)
    cols, expected = _duckdb_rows(base, STATEMENTS[name])
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)

"""Every analysis with reference SQL returns the same rows as DuckDB, on clean and odd tables."""

from __future__ import annotations

import pytest

from ratelens.jobs import ingest, ratings, reviews, streams
from ratelens.oracle import reference_sql
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

SQL = reference_sql()
JOBS = {name: getattr(mod, name) for mod in (ingest, ratings, reviews, streams) for name in SQL if hasattr(mod, name)}


def test_every_sql_has_a_job():
    assert set(SQL) == set(JOBS)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, name, table_set):
    tables_dir = f"{data_root}/{table_set}"
    actual = spark_rows(JOBS[name](spark, tables_dir))
    expected = duckdb_rows(SQL[name], tables_dir)
    assert_same_rows(actual, expected, name)

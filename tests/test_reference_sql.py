"""Every query with a reference statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from riskmart.plans import queries
from riskmart.plans.reference import reference_names, reference_sql
from tests.conftest import as_rows

TABLES = ["landed_files", "score_records", "dim_demographics", "dim_interventions", "fact_student_scores",
          "at_risk_report"]


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", reference_names())
def test_query_matches_reference(spark, sf001, name):
    expected = as_rows(duckdb_rows(sf001, reference_sql(name)))
    got = as_rows(getattr(queries, name)(spark, sf001).collect())
    assert len(got) == len(expected)
    assert got == expected


@pytest.mark.parametrize("name", reference_names())
def test_query_matches_reference_on_odd_rows(spark, name):
    """The same on a copy of the tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    expected = as_rows(duckdb_rows(odd, reference_sql(name)))
    got = as_rows(getattr(queries, name)(spark, odd).collect())
    assert len(got) == len(expected)
    assert got == expected

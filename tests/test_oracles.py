"""Every query with a DuckDB statement returns exactly the rows of that statement."""

from __future__ import annotations

import pytest

from admart.oracles import duckdb_statements
from admart.plans import queries
from tests.helpers import assert_same_rows, rows_of_duck, rows_of_spark

ORACLES = duckdb_statements()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_duckdb_statement(spark, sf001, name):
    df = getattr(queries, name)(spark, sf001)
    actual = rows_of_spark(df)
    expected = rows_of_duck(sf001, ORACLES[name], df.columns)
    assert_same_rows(actual, expected, name)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_duckdb_statement_on_dirty_rows(spark, odd, name):
    """The same check on a copy of the tables with extra NULLs, repeated rows and repeated keys."""
    df = getattr(queries, name)(spark, odd)
    actual = rows_of_spark(df)
    expected = rows_of_duck(odd, ORACLES[name], df.columns)
    assert_same_rows(actual, expected, name)


@pytest.mark.parametrize("name", ["hourly_stage_counts", "late_row_report", "session_quality_report", "time_to_click"])
def test_statement_does_not_depend_on_duckdb_time_zone(spark, sf001, name):
    """Day and hour buckets are UTC in the statements whatever DuckDB's zone."""
    df = getattr(queries, name)(spark, sf001)
    utc = rows_of_duck(sf001, ORACLES[name], df.columns)
    other = rows_of_duck(sf001, ORACLES[name], df.columns, time_zone="America/Los_Angeles")
    assert_same_rows(other, utc, name)

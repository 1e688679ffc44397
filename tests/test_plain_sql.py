"""Test that every reference SQL file corresponds to a discovered query or a known intermediate query."""

from functools import cache

import pytest

from dealwright.cli import discover_queries
from dealwright.queries import sql
from tests.support.compare import DuckDbReference

QUERIES = {
    name: query for name, query in discover_queries().items() if name in sql.names()
}
INTERMEDIATE_QUERIES = {"stages", "deal_open_days", "forecast_days", "rep_test_chances"}

# These queries must return rows even when there is no data to aggregate.
NON_EMPTY_QUERIES = (
    "raw_key_checks",
    "quality_report",
    "rep_probability_metrics",
    "forecast_baselines",
    "new_deal_revenue_estimates",
)

get_duckdb_reference = cache(DuckDbReference)


def test_every_sql_file_belongs_to_a_query():
    assert set(sql.names()) == QUERIES.keys() | INTERMEDIATE_QUERIES

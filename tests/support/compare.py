"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same export."""

import math
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from dealwright.queries import sql
from dealwright.sources.schemas import COLUMNS


class DuckDbReference:
    """An in-process DuckDB that exposes the export as views and caches each named query's result on first use."""

    def __init__(self, export_dir: str):
        self.db = duckdb.connect()
        self.kept: set[str] = set()
        for table in COLUMNS:
            self.db.read_parquet(str(Path(export_dir, f"{table}.parquet"))).create_view(
                table
            )

    def run(
        self,
        statement: str,
        *dependencies: str,
        **tables: DataFrame | pa.Table | pd.DataFrame,
    ) -> pa.Table:
        """Run a SQL statement against the export, the named queries in `dependencies` and any extra `tables`."""
        for name in (
            required
            for query in dependencies
            for required in (*sql.resolve_dependencies(query), query)
        ):
            if name not in self.kept:
                self.db.execute(f"CREATE TABLE {name} AS {sql.text(name)}")
                self.kept.add(name)
        for name, data in tables.items():
            self.db.register(name, as_arrow(data))
        return self.db.sql(statement).to_arrow_table()

    def result(self, name: str) -> pa.Table:
        """Return the result of one of the library's SQL files."""
        return self.run(f"FROM {name}", name)


def as_arrow(data: DataFrame | pa.Table | pd.DataFrame) -> pa.Table:
    if isinstance(data, pd.DataFrame):
        return pa.Table.from_pandas(data, preserve_index=False)
    return data.toArrow() if isinstance(data, DataFrame) else data


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that schemas and rows match in any row order, with floats within a relative or absolute `tolerance`."""
    actual = as_arrow(actual)
    expected = as_arrow(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def is_close(actual: Any, expected: Any, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            is_close(actual[key], expected[key], tolerance) for key in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            is_close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    return False


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "nested" if pa.types.is_nested(field.type) else str(field.type))
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[dict]:
    sortable = [field for field in table.schema if not pa.types.is_nested(field.type)]
    floats_last = sorted(sortable, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by(
        [(field.name, "ascending") for field in floats_last]
    ).to_pylist()

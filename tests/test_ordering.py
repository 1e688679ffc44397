import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dealwright.operators.ordering import (
    compute_exact_quantiles,
    top,
    with_ranks,
    with_running_total,
)
from dealwright.sources.scratch import create_local_df
from tests.support.compare import assert_same_rows, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    groups = ["hot"] * 8 + ["a", "b", None]
    values = [0.0] * 20 + [None, -1e12, 1e12] + [rng.uniform(-5, 5) for _ in range(40)]
    return [
        (row_id, rng.choice(groups), rng.choice(values)) for row_id in range(500)
    ] + [(500, "single", 2.5)]


@pytest.fixture(scope="module")
def table(spark, rows):
    return create_local_df(spark, rows, "id int, team string, value double")


def test_ranks_match_window_row_number(table):
    order_by = [F.desc("value"), "id"]
    expected = table.withColumns(
        {
            "overall": F.row_number().over(Window.orderBy(*order_by)).cast("bigint"),
            "in_team": F.row_number()
            .over(Window.partitionBy("team").orderBy(*order_by))
            .cast("bigint"),
        }
    )
    assert_same_rows(
        with_ranks(table, order_by, {"overall": [], "in_team": ["team"]}), expected
    )


def test_running_totals_accumulate_across_partitions(table):
    expected = table.selectExpr(
        "*",
        "sum(id) OVER (PARTITION BY team ORDER BY id) - id AS total_before",
        "sum(id) OVER (PARTITION BY team) AS group_total",
    )
    assert_same_rows(
        with_running_total(table, ["team"], "id", "id").select(*expected.columns),
        expected,
    )


def test_quantiles_interpolate_and_skip_nulls(table, rows):
    quantiles = {"lowest": 0.0, "median": 0.5, "high": 0.93, "highest": 1.0}
    result = {
        row.team: row
        for row in compute_exact_quantiles(
            table, ["team"], "value", quantiles
        ).collect()
    }
    assert result.keys() == {"hot", "a", "b", "single", None}
    for team, row in result.items():
        values = [
            value for _, group, value in rows if group == team and value is not None
        ]
        assert [row[name] for name in quantiles] == pytest.approx(
            np.quantile(values, list(quantiles.values()))
        )


def test_quantile_of_all_null_column_is_null(table):
    assert collect_sorted_tuples(
        compute_exact_quantiles(
            table.filter("value IS NULL"), [], "value", {"median": 0.5}
        )
    ) == [(None,)]


def test_top_assigns_positions_and_allows_fewer_rows_than_limit(table):
    assert collect_sorted_tuples(top(table, [F.desc("id")], 2), "position", "id") == [
        (1, 500),
        (2, 499),
    ]
    assert collect_sorted_tuples(
        top(table.filter("team = 'single'"), ["id"], 5), "position", "id"
    ) == [(1, 500)]

import random

import pytest

from dealwright.operators.joins import as_of_join, lookup_join, combine_single_rows
from dealwright.sources.scratch import create_local_df
from tests.support.compare import collect_sorted_tuples
from tests.support.exports import day


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("left", [(1, 0, "zero"), (2, None, None), (3, 9, None)]),
        ("inner", [(1, 0, "zero")]),
        ("left_semi", [(1, 0)]),
        ("left_anti", [(2, None), (3, 9)]),
    ],
)
def test_lookup_join_does_not_match_null_key_to_zero(spark, how, expected):
    fact_df = create_local_df(spark, [(1, 0), (2, None), (3, 9)], "id int, key bigint")
    dimension_df = create_local_df(
        spark, [(0, "zero"), (5, "five")], "key bigint, name string"
    )
    assert (
        collect_sorted_tuples(lookup_join(fact_df, dimension_df, "key", how))
        == expected
    )


def test_as_of_join_matches_brute_force_lookup(spark):
    rng = random.Random(5)
    versions = {
        (rng.randrange(3), day(rng.randrange(-5, 90))): rng.choice([None, 1, 2, 3])
        for _ in range(25)
    }
    rows = [(key, day(days_ago)) for key in range(4) for days_ago in range(100)]

    def get_value_as_of(key, as_of):
        candidate_dates = [
            valid_from
            for version_key, valid_from in versions
            if version_key == key and valid_from <= as_of
        ]
        return versions[key, max(candidate_dates)] if candidate_dates else None

    joined_df = as_of_join(
        create_local_df(spark, rows, "key int, day date"),
        create_local_df(
            spark,
            [(*key, value) for key, value in versions.items()],
            "key int, day date, value int",
        ),
        "key",
        "day",
    )
    assert collect_sorted_tuples(joined_df) == [
        (key, as_of, get_value_as_of(key, as_of)) for key, as_of in sorted(rows)
    ]


def test_combine_single_rows_preserves_nulls_and_column_order(spark):
    combined_df = combine_single_rows(
        spark.sql("SELECT 1 AS b, double(NULL) AS a"), spark.sql("SELECT 'x' AS c")
    )
    assert [row.asDict() for row in combined_df.collect()] == [
        {"b": 1, "a": None, "c": "x"}
    ]
    assert combined_df.columns == ["b", "a", "c"]

"""Tests that scoring avoids in-memory join tables for low-cardinality categorical features."""

import math
from dataclasses import replace

import numpy as np
import pytest

from dealwright.models.design import DesignMatrixSpec, Solution
from dealwright.models.inputs import FeatureSpec
from dealwright.models.logistic import LogisticModel, score_by_key
from dealwright.sources.scratch import create_local_df

INPUTS = FeatureSpec(["colour", "town"], {"size": "size"})


def make_model(coefficients: dict[tuple[str, str], float]) -> LogisticModel:
    design = DesignMatrixSpec(INPUTS, list(coefficients))
    initial_solution = Solution.initial(design, np.zeros((4, design.width)))
    return LogisticModel(
        design,
        replace(
            initial_solution, coefficients=np.array([0.5, 0.25, *coefficients.values()])
        ),
    )


@pytest.mark.parametrize(("towns", "joins"), [(0, 0), (3, 0), (200, 1)])
def test_only_high_cardinality_features_use_join(spark, capsys, towns, joins):
    coefficients = [
        {("colour", "red"): 1.0, ("colour", "it's ${x}"): -2.0}
        | {("town", str(n)): n / 7 for n in range(towns)},
        {("town", str(n)): -n / 9 for n in range(2, towns)}
        | {("colour", ""): 0.3, ("colour", "red"): -0.7},
    ]
    colour_values = ("red", "it's ${x}", "", "unseen", None)
    town_values = ("1", "2", "150", "unseen", None)
    rows = [
        (key, colour, town, 2.0)
        for key in (0, 1)
        for colour in colour_values
        for town in town_values
    ]
    features_df = create_local_df(
        spark, rows, "key int, colour string, town string, size double"
    )
    single_model_df = make_model(coefficients[0]).score(features_df.filter("key = 0"))
    multi_model_df = score_by_key(
        features_df,
        {(key,): make_model(coefficients[key]) for key in (1, 0)},
        {"key": "int"},
    )
    for scored_df, expected_count, expected_joins in (
        (single_model_df, 25, joins),
        (multi_model_df, 50, joins + 1),
    ):
        scored_df.explain()
        assert capsys.readouterr().out.count("Join ") == expected_joins
        scored_rows = scored_df.collect()
        assert (scored_df.columns, len(scored_rows)) == (
            [*features_df.columns, "chance"],
            expected_count,
        )
        for row in scored_rows:
            log_odds = 1 + sum(
                coefficients[row.key].get((name, row[name]), 0)
                for name in INPUTS.categories
            )
            assert row.chance == pytest.approx(1 / (1 + math.exp(-log_odds)), abs=1e-12)

"""Test fitting multiple boosted models in shared passes over the data."""

import pytest
from pyspark import RDD

from dealwright.models.boosting import (
    TREE_DEPTH,
    ConstantModel,
    fit_boosted_models,
    fit_boosting,
)
from dealwright.models.design import Target
from dealwright.models.inputs import FeatureSpec
from dealwright.models.selection import BOOSTING, ModelChoice
from dealwright.operators import forecast
from dealwright.plans import deals, revenue
from tests.support.compare import collect_sorted_tuples
from tests.support.exports import day

INPUTS = FeatureSpec(["colour"], {"size": "size", "age": "age"})


@pytest.fixture(scope="module")
def snapshots(spark):
    """Twenty daily snapshots per entity. Sizes trend upward over time, so each cutoff date has different quantiles."""
    return spark.range(0, 12_000, numPartitions=2).selectExpr(
        "id",
        "id div 20 AS thing",
        "int(thing % 40 + id % 20) AS age",
        f"DATE'{day(60)}' + age AS snapshot_date",
        "string(thing % 3) AS colour",
        "thing % 40 + 30 * sin(thing) AS size",
        "int(pmod(hash(id), 100) < abs(size - 20) + age) AS won",
    )


def test_jointly_fitted_models_match_independent_fits(snapshots):
    targets = [
        Target("1 - won", day(25)),
        *(Target("won", day(ago)) for ago in range(5, 50, 3)),
    ]
    *joint_models, empty_model, single_class_model = fit_boosted_models(
        snapshots,
        INPUTS,
        "thing",
        [*targets, Target("won", day(99)), Target("1", day(5))],
        trees=8,
    )
    assert (empty_model, single_class_model) == (ConstantModel(0.0), ConstantModel(1.0))
    for i in (0, 1, -1):
        label = targets[i].label
        cutoff = targets[i].through
        train_df = snapshots.filter(f"snapshot_date <= '{cutoff}'").selectExpr(
            "*", f"{label} AS label", "1D AS weight"
        )
        independent = fit_boosting(train_df, INPUTS, "thing", trees=8)
        actual, expected = (
            collect_sorted_tuples(model.score(snapshots), "id", "chance")
            for model in (joint_models[i], independent)
        )
        assert actual == expected


def test_boosted_horizon_models_share_training_passes(shared_analysis, monkeypatch):
    original_tree_reduce, passes = RDD.treeReduce, []
    monkeypatch.setattr(
        RDD,
        "treeReduce",
        lambda *args: passes.append(original_tree_reduce(*args)) or passes[-1],
    )
    forecast_days = forecast.get_current_forecast_days(shared_analysis.as_of)
    revenue.fit_horizon_models(
        deals.labelled(shared_analysis), forecast_days, ModelChoice(BOOSTING, trees=1)
    )
    assert [len(forests) for forests in passes] == [len(forecast_days)] * TREE_DEPTH

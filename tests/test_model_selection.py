import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler

from dealwright.models import boosting
from dealwright.models.boosting import (
    LEARNING_RATE,
    MIN_LEAF_ROWS,
    TREE_DEPTH,
    BoostedModel,
    fit_boosting,
)
from dealwright.models.inputs import FeatureSpec
from dealwright.models.selection import (
    BASELINE,
    BOOSTING,
    LOGISTIC,
    ModelChoice,
    select_model_kind,
    compare_models,
)
from dealwright.plans import deals, leads, revenue
from dealwright.plans.analysis import Analysis
from dealwright.sources.metrics import save_metrics
from tests.support.compare import assert_same_rows, collect_sorted_tuples

INPUTS = FeatureSpec(["colour"], {"size": "size"})


@pytest.fixture(scope="module")
def backtest(spark):
    """Train/test data where mid-range sizes are mostly positive, which trees can learn but a linear model cannot."""
    return spark.range(2000).selectExpr(
        "id",
        "DATE'2025-01-01' AS snapshot_date",
        "if(id < 1500, 'train', 'test') AS split",
        "if(id < 1990, array('red', 'green')[pmod(hash(id, 1), 2)], 'unseen') AS colour",
        "pmod(hash(id, 2), 9) AS size",
        "int((size BETWEEN 3 AND 5) != (pmod(hash(id, 3), 6) = 0)) AS label",
        "1D AS weight",
    )


def test_selects_boosting_for_nonlinear_data(backtest):
    comparison = compare_models(backtest, INPUTS, "id", trees=12)
    metrics = {row.model: row for row in comparison.table("things").collect()}
    assert {kind: row.chosen for kind, row in metrics.items()} == {
        BASELINE: False,
        LOGISTIC: False,
        BOOSTING: True,
    }
    assert {(row.train_things, row.test_things) for row in metrics.values()} == {
        (1500, 500)
    }
    assert metrics[BASELINE].auc == pytest.approx(0.5)
    assert metrics[LOGISTIC].auc < 0.6 < 0.75 < metrics[BOOSTING].auc
    assert comparison.choice == ModelChoice(BOOSTING, trees=12)


def test_boosting_does_not_subsample_or_stop_early(backtest):
    noise_df = backtest.selectExpr("* EXCEPT (label)", "pmod(hash(id, 4), 2) AS label")
    trees = fit_boosting(noise_df, INPUTS, "id", trees=12).forest.trees
    assert [tree._java_obj.rootNode().impurityStats().rawCount() for tree in trees] == [
        noise_df.count()
    ] * 12


def test_each_additional_tree_costs_one_spark_job(spark, backtest):
    def count_jobs(num_trees: int) -> int:
        sc = spark.sparkContext
        job_group = f"growing {num_trees} trees"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            assert fit_boosting(backtest, INPUTS, "id", num_trees).trees == num_trees
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(22) - count_jobs(2) == pytest.approx(20, abs=3)


def test_concurrent_tree_training_matches_sequential_mllib_gbt(backtest):
    spec = FeatureSpec([], {"size": "size", "shape": "shape"})
    df = backtest.selectExpr(
        "* EXCEPT (weight)", "id % 2 AS shape", "1 / (1 + id % 3) AS weight"
    ).coalesce(1)
    mllib_model = GBTClassifier(
        maxIter=16,
        stepSize=LEARNING_RATE,
        maxDepth=TREE_DEPTH,
        minInstancesPerNode=MIN_LEAF_ROWS,
        weightCol="weight",
    ).fit(
        VectorAssembler(inputCols=list(spec.numbers), outputCol="features").transform(
            df
        )
    )
    expected, actual = (
        dict(model.score(df).select("id", "chance").collect())
        for model in (
            BoostedModel(spec, mllib_model),
            fit_boosting(df, spec, "id", trees=16),
        )
    )
    assert actual == pytest.approx(expected, abs=0.01)


def test_repeated_snapshots_keep_full_weight_regardless_of_partitioning(
    backtest, monkeypatch
):
    daily_df = backtest.selectExpr(
        "*", "explode(sequence(0, id % 4)) AS day"
    ).selectExpr("*", "4 * id + day AS own")
    contiguous_model = fit_boosting(daily_df, INPUTS, "id", trees=6)
    monkeypatch.setattr(boosting, "ROWS_PER_PARTITION", (1000, 1000))
    shuffled_model = fit_boosting(daily_df.orderBy("day"), INPUTS, "own", trees=6)
    assert collect_sorted_tuples(
        contiguous_model.score(backtest), "id", "chance"
    ) == collect_sorted_tuples(shuffled_model.score(backtest), "id", "chance")


def test_boosting_fits_small_dataset_with_high_cardinality_category(backtest):
    train_df = backtest.where("id < 100").selectExpr(
        "* EXCEPT (colour)", "string(id) AS colour"
    )
    scored_df = fit_boosting(train_df, INPUTS, "id", trees=2).score(train_df)
    assert scored_df.corr("label", "chance") > 0.3


def test_boosting_is_independent_of_input_partitioning(backtest):
    first, second = (
        fit_boosting(df, INPUTS, "id", trees=2)
        for df in (backtest, backtest.repartition(5))
    )
    assert first.trees == 2
    assert_same_rows(first.score(backtest), second.score(backtest))


@pytest.mark.parametrize(
    ("condition", "chance"), [("label = 1", 1.0), ("label = 0", 0.0), ("id < 0", 0.0)]
)
def test_boosting_predicts_constant_for_single_class_or_empty_data(
    backtest, condition, chance
):
    model = fit_boosting(backtest.where(condition), INPUTS, "id")
    assert collect_sorted_tuples(model.score(backtest).select("chance").distinct()) == [
        (chance,)
    ]


def test_selecting_boosting_requires_minimum_improvement():
    assert select_model_kind(0.5, 0.494) == BOOSTING
    assert select_model_kind(0.5, 0.496) == LOGISTIC
    assert select_model_kind(None, None) == LOGISTIC


def test_boosted_scores_use_logistic_model_reasons(shared_analysis):
    for plans, key_col, score_col in (
        (leads, "lead_id", "score"),
        (deals, "deal_id", "win_probability_pct"),
    ):
        logistic = plans.scores(shared_analysis).toArrow()
        boosted = plans.scores_by(
            shared_analysis, ModelChoice(BOOSTING, trees=1)
        ).toArrow()
        assert set(boosted["model"].to_pylist()) == {BOOSTING}
        assert 1 < len(boosted[score_col].unique()) <= 2**TREE_DEPTH
        assert_same_rows(
            boosted.select([key_col, "top_reasons"]),
            logistic.select([key_col, "top_reasons"]),
        )


def test_forecast_uses_model_choice_saved_by_deal_scoring(spark, awkward_export):
    analysis = Analysis.of(spark, awkward_export)
    assert revenue.load_model_choice(analysis) == ModelChoice(LOGISTIC)
    save_metrics(
        analysis.warehouse,
        "win_probability",
        analysis.as_of,
        {"chosen_model": BOOSTING, "boosted_trees": 1},
    )
    per_horizon = (
        revenue.close_forecast(analysis).toPandas().groupby("horizon_days").p_won
    )
    assert per_horizon.size().to_dict() == dict.fromkeys(
        (30, 90), deals.open_deals(analysis).count()
    )
    assert per_horizon.nunique().between(2, 2**TREE_DEPTH).all()


def test_boosted_test_predictions_are_reused_without_rescoring(backtest, capsys):
    comparison = compare_models(backtest, INPUTS, "id", trees=2)
    comparison.test_chances.explain()
    assert comparison.choice.kind == BOOSTING
    assert "UDF" not in capsys.readouterr().out
    model = fit_boosting(backtest.where("split = 'train'"), INPUTS, "id", trees=2)
    assert_same_rows(
        comparison.test_chances, model.score(backtest.where("split = 'test'"))
    )

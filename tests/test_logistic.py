import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from dealwright.models import batches, newton
from dealwright.models.design import DesignMatrixSpec, Target
from dealwright.models.inputs import ScoreFactor, FeatureSpec
from dealwright.models.logistic import fit_logistic, fit_logistic_models
from tests.support.brute_force import ReferenceLogisticRegression
from tests.support.exports import day

CATEGORIES = ["colour"]
NUMBERS = ["size", "burst", "constant"]
INPUTS = FeatureSpec(CATEGORIES, {name: name for name in NUMBERS})


@pytest.fixture(scope="module")
def examples() -> pd.DataFrame:
    """Training data with a constant feature, a heavy-tailed feature, and a category level found only in recent rows."""
    rng, num_rows = np.random.default_rng(0), 600
    pdf = pd.DataFrame(
        {
            "id": range(num_rows),
            "snapshot_date": [day(i % 60) for i in range(num_rows)],
            "colour": [
                "late" if i % 60 < 5 else rng.choice(["red", "it's ${x}", ""])
                for i in range(num_rows)
            ],
            "size": rng.normal(500, 20, num_rows),
            "burst": rng.pareto(1.0, num_rows),
            "constant": 0.3,
            "weight": rng.uniform(0.1, 2, num_rows),
        }
    )
    log_odds = (pdf["size"] - 505) / 15 + (pdf.colour == "red")
    return pdf.assign(label=(rng.logistic(size=num_rows) < log_odds).astype("int32"))


@pytest.fixture(scope="module")
def table(spark, examples):
    return spark.createDataFrame(pa.Table.from_pandas(examples)).repartition(4)


@pytest.fixture(scope="module")
def model(table):
    return fit_logistic(table, INPUTS)


def chances(fitted, table) -> np.ndarray:
    return fitted.score(table).orderBy("id").toArrow()["chance"].to_numpy()


def test_fit_matches_reference_model(model, table, examples):
    expected = ReferenceLogisticRegression(examples, CATEGORIES, NUMBERS)
    assert model.effects() == pytest.approx(expected.effects.to_dict(), abs=1e-4)
    assert chances(model, table) == pytest.approx(expected.chances(examples), abs=1e-4)


@pytest.mark.parametrize("shades", [36, 300])
def test_fit_matches_reference_model_with_high_cardinality_category(
    spark, examples, shades
):
    train_pdf = examples.assign(
        colour=[f"shade {row_id % shades}" for row_id in examples.id]
    )
    table = spark.createDataFrame(pa.Table.from_pandas(train_pdf)).coalesce(1)
    fitted, empty_model = fit_logistic_models(
        table, INPUTS, [Target(), Target(through=day(999))], weight="weight"
    )
    expected = ReferenceLogisticRegression(train_pdf, CATEGORIES, NUMBERS)
    assert fitted.design.width == 4 + shades
    assert fitted.effects() == pytest.approx(expected.effects.to_dict(), abs=1e-4)
    assert chances(fitted, table) == pytest.approx(
        expected.chances(train_pdf), abs=1e-4
    )
    assert fitted.solution.weighted_means[1] == pytest.approx(
        np.average(train_pdf["size"], weights=train_pdf.weight)
    )
    assert set(chances(empty_model, table)) == {0.0}


def test_converges_with_five_thousand_one_hot_columns(spark):
    df = spark.range(0, 30_000, numPartitions=2).selectExpr(
        "DATE'2025-01-01' AS snapshot_date",
        "string(id % 2503) AS colour",
        "string(pmod(hash(id), 2500)) AS town",
        "sin(id) AS size",
        "int(pmod(hash(id, 1), 100) < 30 + 20 * size + 30 * (id % 2503 % 2)) AS label",
        "1D AS weight",
    )
    fitted = fit_logistic(df, FeatureSpec(["colour", "town"], {"size": "size"}))
    scored = fitted.score(df).toArrow().to_pandas()
    effects = pd.Series(fitted.effects())
    residuals = scored.chance - scored.label
    assert fitted.design.width > 5000
    assert residuals.mean() == pytest.approx(0, abs=1e-4)
    for category in ("colour", "town"):
        gradient = residuals.groupby(
            f"{category}_" + scored[category]
        ).sum() + 2 * effects.filter(like=category)
        assert gradient.abs().max(skipna=False) < 5e-3


def test_rejects_too_many_category_levels(table, monkeypatch):
    monkeypatch.setattr(batches, "MAX_TEXT_VALUES", 3)
    with pytest.raises(ValueError, match="different values"):
        fit_logistic(table, INPUTS)


def test_labels_after_cutoff_do_not_leak_into_model(table):
    targets = [Target("label", day(30)), Target("label")]
    flipped_df = table.withColumn(
        "label", F.expr(f"if(snapshot_date > '{day(30)}', 1 - label, label)")
    )
    (early, late), (early_refit, late_refit) = (
        fit_logistic_models(df, INPUTS, targets) for df in (table, flipped_df)
    )
    assert early_refit.effects() == pytest.approx(early.effects(), abs=1e-12)
    assert late_refit.effects() != pytest.approx(late.effects(), abs=0.1)


def test_jointly_fitted_models_respect_their_own_cutoffs(table, examples):
    targets = [Target("label", day(30)), Target("1 - label", day(10))]
    early_model, flipped_model = fit_logistic_models(table, INPUTS, targets)
    unweighted = examples.assign(weight=1)
    for fitted, train_pdf in (
        (early_model, unweighted[unweighted.snapshot_date <= day(30)]),
        (
            flipped_model,
            unweighted[unweighted.snapshot_date <= day(10)].eval("label = 1 - label"),
        ),
    ):
        assert "late" not in set(train_pdf.colour)
        expected = ReferenceLogisticRegression(train_pdf, CATEGORIES, NUMBERS)
        assert chances(fitted, table) == pytest.approx(
            expected.chances(examples), abs=1e-4
        )


def test_walk_forward_models_reach_same_optima_with_shared_hessians(spark, monkeypatch):
    df = spark.range(0, 240_000, numPartitions=2).selectExpr(
        f"DATE'{day(0)}' - int(id % 60) AS snapshot_date",
        "string(pmod(hash(id), 70)) AS colour",
        "sin(id) AS size",
        "int(pmod(hash(id, 1), 100) < 30 + 20 * size + id % 60 / 6) AS label",
    )
    spec = FeatureSpec(["colour"], {"size": "size"})
    targets = [Target(through=day(ago)) for ago in (0, 30, 10, 20)]
    original_points, passes = newton._points, []
    monkeypatch.setattr(
        newton,
        "_points",
        lambda states: passes.append(list(original_points(states))) or passes[-1],
    )
    shared_models = fit_logistic_models(df, spec, targets)
    assert [[point.borrows for point in points] for points in passes[:3]] == [
        [False, True, True, True]
    ] * 3
    monkeypatch.setattr(newton, "MIN_LENDER_ROWS", np.inf)
    for fitted, independent in zip(
        shared_models, fit_logistic_models(df, spec, targets), strict=True
    ):
        assert fitted.effects() == pytest.approx(
            independent.effects(), abs=newton.ERROR_TOLERANCE
        )


def test_predicts_constant_for_single_class_or_empty_data(table):
    targets = [Target("1"), Target("0"), Target("1", through=day(999))]
    models = [
        *fit_logistic_models(table, INPUTS, targets),
        fit_logistic(table.where("id < 0"), INPUTS),
    ]
    assert [set(chances(fitted, table)) for fitted in models] == [
        {1.0},
        {0.0},
        {0.0},
        {0.0},
    ]
    assert {effect for fitted in models for effect in fitted.effects().values()} == {
        0.0
    }


def test_converges_on_perfectly_separable_labels(table, examples):
    [fitted] = fit_logistic_models(
        table, INPUTS, [Target("int(size > 500)")], weight="1000"
    )
    expected = ReferenceLogisticRegression(
        examples.assign(label=(examples["size"] > 500).astype(int), weight=1000),
        CATEGORIES,
        NUMBERS,
    )
    assert chances(fitted, table) == pytest.approx(expected.chances(examples), abs=1e-4)


@pytest.mark.parametrize("weighted", [False, True])
def test_reasons_are_the_largest_contributions(model, table, examples, weighted):
    factors = [
        ScoreFactor(name, [name], f"string({name})")
        for name in ("constant", "size", "burst", "colour")
    ]
    expected = ReferenceLogisticRegression(examples, CATEGORIES, NUMBERS)
    contributions = pd.DataFrame(
        {f.name: expected.contribution(examples, f.inputs, weighted) for f in factors}
    )
    for row in model.explain(table, factors, weighted).collect():
        by_factor = contributions.loc[row.id]
        assert [abs(r.contribution) for r in row.reasons] == pytest.approx(
            by_factor.abs().nlargest(3).tolist(), abs=1e-3
        )
        for reason in row.reasons:
            assert reason.contribution == pytest.approx(
                by_factor[reason.factor], abs=1e-3
            )
            assert reason.effect == ("raises" if reason.contribution > 0 else "lowers")
            assert type(row[reason.factor])(reason.detail) == row[reason.factor]


def test_cache_eviction_between_passes_does_not_change_fit(
    spark, model, table, monkeypatch
):
    jsc = spark.sparkContext._jsc
    original_add_up = batches.PackedBatches.add_up
    evicted_ids = []

    def evict_then_aggregate(*args):
        for rdd_id in jsc.getPersistentRDDs():
            jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
            evicted_ids.append(rdd_id)
        return original_add_up(*args)

    monkeypatch.setattr(batches.PackedBatches, "add_up", evict_then_aggregate)
    assert fit_logistic(table, INPUTS).effects() == pytest.approx(
        model.effects(), abs=1e-9
    )
    assert len(evicted_ids) > 3


def test_tree_aggregation_combines_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(batches, "FAN_IN", 2)
    with batches.cached_batches(spark.range(0, 6, numPartitions=9)) as cached:
        total = cached.add_up(
            lambda batch: np.array([batch.num_rows, batch["id"].to_numpy().sum()]), (2,)
        )
    assert total.tolist() == [6, 15]


def test_batch_caches_of_same_data_are_independent(spark):
    df = spark.range(5).selectExpr("id + 1")
    with batches.cached_batches(df.toDF("a")) as first, batches.cached_batches(
        df.toDF("b")
    ) as second:
        assert (
            first.add_up(lambda batch: batch["a"].to_numpy().sum(keepdims=True), (1,))
            == 15
        )
        assert (
            second.add_up(lambda batch: batch["b"].to_numpy().sum(keepdims=True), (1,))
            == 15
        )


def test_arrow_byte_limit_is_disabled_only_for_cached_batches(spark):
    def get_task_byte_limit(_) -> np.ndarray:
        return np.array(
            [
                int(
                    TaskContext.get().getLocalProperty(
                        "spark.sql.execution.arrow.maxBytesPerBatch"
                    )
                    or 0
                )
            ]
        )

    with batches.cached_batches(spark.newSession().range(1)) as cached:
        assert cached.add_up(get_task_byte_limit, (1,)) == 2**31 - 1
    assert spark.sparkContext.parallelize([0], 1).map(get_task_byte_limit).first() == 0


def test_categories_are_run_length_encoded_and_derivatives_ignore_row_order():
    rng, num_rows = np.random.default_rng(0), 6000
    columns = {
        "snapshot_date": [day(59 - i % 60) for i in range(num_rows)],
        "colour": pa.array([str(i // 60) for i in range(num_rows)]).dictionary_encode(),
        "size": rng.normal(size=num_rows),
        "weight": np.repeat(rng.uniform(size=num_rows // 30), 30),
        "label": rng.integers(2, size=num_rows),
    }
    design = DesignMatrixSpec(
        FeatureSpec(["colour"], {"size": "size"}),
        [("colour", str(i)) for i in range(100)],
    )
    ordered = pa.record_batch(columns)
    targets = [Target(through=day(30)), Target()]
    assert (
        sum(
            len(block.levels) for block in newton._iter_blocks(design, targets, ordered)
        )
        == 202
    )
    states = [
        newton._SolverState(target, rng.normal(size=design.width), False)
        for target in targets
    ]
    shuffled = ordered.take(rng.permutation(num_rows))
    assert newton._compute_derivatives(design, states, ordered) == pytest.approx(
        newton._compute_derivatives(design, states, shuffled)
    )


def test_only_runs_over_max_length_are_split():
    colours = pa.array(["red"] * 1100 + ["blue"] * 500).dictionary_encode()
    design = DesignMatrixSpec(
        FeatureSpec(["colour"], {}), [("colour", "red"), ("colour", "blue")]
    )
    boundaries, _ = newton._encode_runs(
        design, pa.record_batch({"colour": colours, "weight": np.ones(1600)}), []
    )
    assert boundaries.tolist() == [0, 512, 1024, 1100, 1600]


def test_small_batches_are_concatenated_without_losing_rows(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    with batches.cached_batches(
        spark.range(0, 95, numPartitions=1), min_rows=40
    ) as cached:
        total = cached.add_up(
            lambda batch: np.array([1, batch["id"].to_numpy().sum()]), (2,)
        )
    assert total.tolist() == [3, sum(range(95))]

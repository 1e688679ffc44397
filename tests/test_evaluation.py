import numpy as np
import pytest

from dealwright.models import evaluation
from dealwright.sources.scratch import create_local_df
from tests.support import brute_force
from tests.support.compare import collect_sorted_tuples

SCHEMA = "deal_id int, chance double, label int, weight double"


def test_quality_metrics_match_brute_force_reference(spark, many_partitions):
    rng = np.random.default_rng(2)
    probabilities = np.r_[0.0, 1.0, rng.uniform(size=298).round(2)]
    labels = np.r_[1, 0, rng.uniform(size=298) < probabilities[2:]]
    weights = rng.uniform(0.01, 1, size=300)
    predictions_df = create_local_df(
        spark, zip(range(300), probabilities, labels, weights, strict=True), SCHEMA
    )
    assert evaluation.quality(predictions_df).first().asDict() == pytest.approx(
        {
            "auc": brute_force.auc(labels, probabilities, weights),
            "log_loss": brute_force.log_loss(labels, probabilities, weights),
            "brier": np.average((probabilities - labels) ** 2, weights=weights),
            "mean_predicted": np.average(probabilities, weights=weights),
            "mean_actual": np.average(labels, weights=weights),
        }
    )


def test_auc_is_null_for_single_class(spark):
    metrics = evaluation.quality(
        create_local_df(spark, [(1, 0.5, 1, 1.0)], SCHEMA)
    ).first()
    assert (metrics.auc, metrics.brier) == (None, 0.25)


def test_calibration_band_includes_only_upper_bound(spark):
    predictions_df = create_local_df(
        spark,
        [(1, 0.0, 0, 1.0), (2, 0.1, 1, 0.5), (3, 0.1, 0, 1.5), (4, 1.0, 1, 1.0)],
        SCHEMA,
    )
    assert collect_sorted_tuples(
        evaluation.calibration(predictions_df, (0.0, 0.1, 0.3, 1.0), "deal")
    ) == [
        (1, 0.0, 0.1, 2, 2.0, 0.1, 0.25),
        (3, 0.3, 1.0, 1, 1.0, 1.0, 1.0),
    ]


def test_top_quintile_includes_all_ties(spark):
    rows = [
        (1, 0.1, 0, 1.0),
        (2, 0.2, 0, 1.0),
        (3, 0.7, 1, 1.0),
        (4, 0.7, 0, 1.0),
        (5, 0.7, 1, 1.0),
    ]
    lift = evaluation.compute_creation_day_lift(
        create_local_df(spark, rows, SCHEMA)
    ).first()
    assert tuple(lift) == pytest.approx((5, 0.4, 5 / 6, 0.7, 3, 2 / 3, 5 / 3))


def test_high_confidence_audit_counts_snapshots_and_deals(spark):
    rows = [
        (1, 0.9, 1, 0.25),
        (1, 1.0, 1, 0.25),
        (1, 0.2, 1, 0.5),
        (2, 0.95, 0, 1.0),
        (3, 0.89, 1, 1.0),
    ]
    audit = evaluation.audit_high_confidence_deals(
        create_local_df(spark, rows, SCHEMA)
    ).first()
    assert tuple(audit) == pytest.approx((5, 3, 3, 2, 1, 0.95, 1 / 3))


def test_empty_input_returns_zero_counts_and_null_metrics(spark):
    empty_df = create_local_df(spark, [], SCHEMA)
    assert collect_sorted_tuples(evaluation.compute_creation_day_lift(empty_df)) == [
        (0, None, None, None, 0, None, None)
    ]
    assert collect_sorted_tuples(evaluation.audit_high_confidence_deals(empty_df)) == [
        (0, 0, 0, 0, 0, None, None)
    ]
    benchmark_df = empty_df.selectExpr("deal_id", "chance AS probability")
    assert collect_sorted_tuples(
        evaluation.compare_with_benchmark(empty_df, benchmark_df, "deal_id")
    ) == [(0, 0, None, None)]


def test_benchmark_comparison_excludes_rows_without_benchmark_probability(spark):
    predictions_df = create_local_df(
        spark,
        [(1, 0.9, 1, 1.0), (2, 0.1, 0, 1.0), (3, 0.0, 1, 1.0), (4, 0.0, 1, 1.0)],
        SCHEMA,
    )
    benchmark_df = create_local_df(
        spark,
        [(1, 0.5), (2, 0.5), (4, None), (9, 0.1)],
        "deal_id int, probability double",
    )
    assert collect_sorted_tuples(
        evaluation.compare_with_benchmark(predictions_df, benchmark_df, "deal_id")
    ) == [(2, 1, 1.0, 0.5)]

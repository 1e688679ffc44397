"""Queries for the win probability model: features, labels, backtest, explanations and risk flags."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealwright.functions.text import split_list
from dealwright.jobs.scoring import compare_with_benchmark_file
from dealwright.models import evaluation
from dealwright.models.boosting import NUM_TREES
from dealwright.operators import deal_scores, labels
from dealwright.operators.deal_snapshots import KEY
from dealwright.plans import base, deals
from dealwright.plans.analysis import Analysis
from dealwright.sources.scratch import materialize

_LABELLED_COLUMNS = (*KEY, "created_date", "label", "weight")


def deal_features(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the 24 features used by the win and forecast models for every deal snapshot."""
    return deal_scores.INPUTS.select(
        deals.recorded_snapshots(Analysis.of(spark, export_dir)), *KEY
    )


def deal_training_labels(
    spark: SparkSession, export_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return snapshot labels and weights for deals at least 200 days old on the export date or an earlier `as_of`."""
    analysis = Analysis.of(spark, export_dir)
    labelled_df = labels.with_labels(
        base.deal_days(analysis), labels.DEAL_LABEL_RULE, as_of or analysis.as_of
    )
    return labels.select_training_rows(labelled_df).select(*_LABELLED_COLUMNS)


def deal_horizon_labels(
    spark: SparkSession, export_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return 30- and 90-day win labels for each snapshot, using outcomes known by the export date or `as_of`."""
    analysis = Analysis.of(spark, export_dir)
    return labels.horizon_labels(base.deal_days(analysis), as_of or analysis.as_of)


def deal_backtest_split(spark: SparkSession, export_dir: str) -> DataFrame:
    """Split deal snapshots into training data available 90 days ago and test data from the next 90 days of deals."""
    return labels.select_backtest_rows(
        deals.labelled_days(Analysis.of(spark, export_dir))
    ).select("split", *_LABELLED_COLUMNS)


def deal_win_chances(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the logistic model's win probability for every daily deal snapshot."""
    analysis = Analysis.of(spark, export_dir)
    scored_df = deal_scores.with_probabilities(
        deals.logistic_model(analysis).score(deals.labelled(analysis))
    )
    return scored_df.selectExpr(
        *KEY, "in_training", "chance AS win_chance", "win_probability_pct"
    )


def deal_model_comparison(
    spark: SparkSession, export_dir: str, trees: int = NUM_TREES
) -> DataFrame:
    """Compare backtest metrics for the base rate, logistic regression and boosted trees, and mark the selected model."""
    return deals.comparison(Analysis.of(spark, export_dir), trees).table("deals")


def deal_score_reasons(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the three factors with the largest effect on each open deal's win probability."""
    model, scoring_df = Analysis.of(spark, export_dir).together(
        deals.logistic_model, deals.rows_to_score
    )
    return (
        model.explain(scoring_df, deal_scores.FACTORS, weighted=True)
        .selectExpr("deal_id", f"posexplode({deal_scores.TOP_REASONS}) AS (place, it)")
        .selectExpr("deal_id", "place + 1 AS reason_rank", "it.*")
    )


def stuck_stage_thresholds(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute each stage's 90th percentile of days in stage over the snapshots of won deals."""
    return deal_scores.compute_stuck_thresholds(
        labels.select_training_rows(deals.labelled_days(Analysis.of(spark, export_dir)))
    )


def deal_risk_flags(spark: SparkSession, export_dir: str) -> DataFrame:
    """Flag open deals that are overdue, slipping, inactive, stuck, or rated far higher by the rep than by the model."""
    return deals.flagged(Analysis.of(spark, export_dir)).selectExpr(
        "deal_id",
        "stage",
        "rep_probability_pct",
        "win_probability_pct",
        *(f"is_{risk}" for risk in deal_scores.RISK_CONDITIONS),
        f"{split_list('risk_flags')} AS risk_flags",
    )


def deal_calibration(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute the observed win rate for each bin of predicted probability in the backtest."""
    predictions = deals.backtest_chances(Analysis.of(spark, export_dir))
    return evaluation.calibration(predictions, deal_scores.CALIBRATION_EDGES, "deal")


def deal_top_band_audit(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute the observed win rate of deals with a predicted probability of at least 90% in the backtest."""
    return evaluation.audit_high_confidence_deals(
        deals.backtest_chances(Analysis.of(spark, export_dir))
    )


def deal_outside_benchmark(
    spark: SparkSession, export_dir: str, benchmark_path: str
) -> DataFrame:
    """Compare backtest AUC on each deal's first snapshot against a Parquet benchmark of `deal_id` and `probability`."""
    predictions = deals.backtest_chances(Analysis.of(spark, export_dir))
    comparison = compare_with_benchmark_file(predictions, benchmark_path, "deal_id")
    return comparison.withColumnsRenamed({"cases": "deals", "successes": "won_deals"})


def rep_probability_metrics(spark: SparkSession, export_dir: str) -> DataFrame:
    """Evaluate rep-entered probabilities using the same test split and metrics as the model."""
    return evaluation.evaluate_with_counts(
        materialize(_get_rep_test_probabilities(spark, export_dir)), "deal"
    )


def rep_probability_calibration(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute the observed win rate for each bin of rep-entered probability."""
    return evaluation.calibration(
        _get_rep_test_probabilities(spark, export_dir),
        deal_scores.REP_CALIBRATION_EDGES,
        "deal",
    )


def _get_rep_test_probabilities(spark: SparkSession, export_dir: str) -> DataFrame:
    return deal_scores.rep_test_chances(
        labels.select_backtest_rows(deals.labelled_days(Analysis.of(spark, export_dir)))
    )

"""Lead scoring model queries: features, labels, backtest and explanations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealwright.jobs.scoring import compare_with_benchmark_file
from dealwright.models import evaluation
from dealwright.models.boosting import NUM_TREES
from dealwright.operators import labels, lead_scores
from dealwright.operators.lead_snapshots import KEY
from dealwright.plans import base, leads
from dealwright.plans.analysis import Analysis

_LABELLED_COLUMNS = (*KEY, "created_date", "label", "weight")


def lead_features(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the model's 14 features for every lead snapshot."""
    return lead_scores.INPUTS.select(
        base.lead_daily_snapshots(Analysis.of(spark, export_dir)), *KEY
    )


def lead_training_labels(
    spark: SparkSession, export_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return labels and weights for lead snapshots whose outcome is known by the export date or an earlier `as_of`."""
    analysis = Analysis.of(spark, export_dir)
    labelled_df = labels.with_labels(
        base.lead_days(analysis), labels.LEAD_LABEL_RULE, as_of or analysis.as_of
    )
    return labels.select_training_rows(labelled_df).select(*_LABELLED_COLUMNS)


def lead_backtest_split(spark: SparkSession, export_dir: str) -> DataFrame:
    """Split lead snapshots into a training set as of 120 days ago and a test set of leads created after that cutoff."""
    analysis = Analysis.of(spark, export_dir)
    labelled_df = labels.with_labels(
        base.lead_days(analysis), labels.LEAD_LABEL_RULE, analysis.as_of
    )
    return labels.select_backtest_rows(labelled_df).select("split", *_LABELLED_COLUMNS)


def lead_score_drivers(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each feature's effect on the log-odds of conversion in the logistic regression model."""
    return leads.effects(Analysis.of(spark, export_dir))


def lead_driver_highlights(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the top six positive and top six negative feature effects, with display labels."""
    return lead_scores.get_top_feature_effects(
        leads.effects(Analysis.of(spark, export_dir))
    )


def lead_model_comparison(
    spark: SparkSession, export_dir: str, trees: int = NUM_TREES
) -> DataFrame:
    """Backtest the average-rate baseline, logistic regression and boosted trees, and flag the selected model."""
    return leads.comparison(Analysis.of(spark, export_dir), trees).table("leads")


def lead_score_reasons(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the three factors that contribute most to each open lead's score."""
    explained_df = leads.explained(Analysis.of(spark, export_dir))
    reasons_df = explained_df.selectExpr(
        "lead_id", "posexplode(reasons) AS (place, it)"
    )
    return reasons_df.selectExpr("lead_id", "place + 1 AS reason_rank", "it.*")


def lead_calibration(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return observed lead conversions per predicted probability bin in the backtest."""
    predictions_df = leads.backtest_chances(Analysis.of(spark, export_dir))
    return evaluation.calibration(predictions_df, lead_scores.CALIBRATION_EDGES, "lead")


def lead_arrival_lift(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the model's backtest lift for leads scored on their creation date."""
    return evaluation.compute_creation_day_lift(
        evaluation.get_creation_day_snapshots(
            leads.backtest_chances(Analysis.of(spark, export_dir))
        )
    )


def lead_outside_benchmark(
    spark: SparkSession, export_dir: str, benchmark_path: str
) -> DataFrame:
    """Compare the model's creation-day backtest AUC with a benchmark Parquet file of `lead_id` and `probability`."""
    predictions_df = leads.backtest_chances(Analysis.of(spark, export_dir))
    comparison_df = compare_with_benchmark_file(
        predictions_df, benchmark_path, "lead_id"
    )
    return comparison_df.withColumnsRenamed(
        {"cases": "leads", "successes": "converted_leads"}
    )

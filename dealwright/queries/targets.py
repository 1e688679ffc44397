"""Sales performance queries: quota attainment and close-date forecast accuracy."""

from pyspark.sql import DataFrame, SparkSession

from dealwright.operators import commitments
from dealwright.plans import base
from dealwright.plans.analysis import Analysis


def rep_quota_attainment(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each active rep's quarter-to-date revenue against quota, and the open value that could close the gap."""
    analysis = Analysis.of(spark, export_dir)
    return commitments.compute_quota_attainment(
        analysis.raw("sales_reps"), base.tidy_deals(analysis), analysis.as_of
    )


def close_date_accuracy(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the slippage of won and lost deals against the close date expected at each stage."""
    analysis = Analysis.of(spark, export_dir)
    history_df = analysis.raw("deal_stage_history")
    return commitments.compute_close_date_accuracy(
        history_df, base.tidy_deals(analysis), analysis.as_of
    )

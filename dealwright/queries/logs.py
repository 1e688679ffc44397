"""Aggregations of the activity log and the change log. The streaming jobs keep these same tables up to date."""

from pyspark.sql import DataFrame, SparkSession

from dealwright.operators import change_log, engagement, silences
from dealwright.plans import base
from dealwright.plans.analysis import Analysis


def daily_activity_counts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count activities, rep touches, buyer responses and meetings per lead or deal for each day with activity."""
    return engagement.compute_daily_counts_by_object(
        base.activity_facts(Analysis.of(spark, export_dir), "lead_id", "deal_id")
    )


def deal_current_state(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each deal's latest state from the change log, with counts of changes and close-date pushes."""
    return change_log.get_current_state(
        base.clean_deal_history(Analysis.of(spark, export_dir))
    )


def account_engagement(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return 90-day counts and the latest occurrence of activities and buyer responses per account with activity."""
    analysis = Analysis.of(spark, export_dir)
    engagement_df = engagement.account_engagement(
        base.activity_facts(analysis, "account_id"), analysis.as_of
    )
    return engagement_df.join(analysis.raw("accounts"), "account_id", "left_semi")


def silent_deal_alerts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return an alert for each time an open deal went 21 days without a buyer response, with when the gap ended."""
    analysis = Analysis.of(spark, export_dir)
    responses_df = silences.response_days(
        engagement.select_activity_facts(analysis.raw("activities"), "deal_id")
    )
    return silences.build_silence_alerts(
        base.deal_lifetimes(analysis).join(responses_df, "deal_id", "left")
    )

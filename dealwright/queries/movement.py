"""Sales pipeline movement queries: lead funnel, stage transitions and open value bridge."""

from pyspark.sql import DataFrame, SparkSession

from dealwright.operators import change_log, deal_snapshots, engagement, flows
from dealwright.plans import base
from dealwright.plans.analysis import Analysis


def lead_to_revenue_funnel(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the funnel of first touch, response, conversion and won revenue by monthly lead cohort and source."""
    analysis = Analysis.of(spark, export_dir)
    facts_df = engagement.select_activity_facts(analysis.raw("activities"), "lead_id")
    return flows.build_lead_funnel(
        base.tidy_leads(analysis), facts_df, base.tidy_deals(analysis), analysis.as_of
    )


def stage_transitions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return deal transitions from each stage, with the time to transition and the number of deals eventually won."""
    analysis = Analysis.of(spark, export_dir)
    stage_intervals_df = change_log.stays(
        analysis.raw("deal_stage_history"), analysis.as_of
    )
    return flows.compute_stage_transitions(stage_intervals_df, analysis.raw("deals"))


def open_value_bridge(spark: SparkSession, export_dir: str) -> DataFrame:
    """Break down the monthly change in open pipeline value into new deals, amount changes, wins and losses."""
    analysis = Analysis.of(spark, export_dir)
    spans_df = deal_snapshots.build_state_spans(
        base.described_deals(analysis), base.deal_day_states(analysis)
    )
    return flows.build_open_value_bridge(spans_df, analysis.as_of)

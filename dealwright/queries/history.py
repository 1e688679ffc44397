"""Point-in-time daily snapshots of deals and leads."""

from pyspark.sql import DataFrame, SparkSession

from dealwright.operators import deal_snapshots, lead_snapshots, reports
from dealwright.plans import base
from dealwright.plans.analysis import Analysis


def deal_end_of_day_state(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the latest state per deal and change date, with cumulative close-date pushes and stage entry time."""
    return base.deal_day_states(Analysis.of(spark, export_dir))


def deal_daily_state(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each deal's stage, amount, probability, close date and owner for every day it was open."""
    analysis = Analysis.of(spark, export_dir)
    return deal_snapshots.build_daily_state(
        base.deal_lifetimes(analysis), base.deal_day_states(analysis)
    )


def deal_daily_engagement(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return rolling 7-day, 30-day and lifetime activity and buyer response counts per deal and open day."""
    analysis = Analysis.of(spark, export_dir)
    return deal_snapshots.build_daily_engagement(
        base.deal_lifetimes(analysis), base.activity_facts(analysis, "deal_id")
    )


def deal_daily_snapshots(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of each deal for every day it was open, with its final outcome."""
    return base.deal_daily_snapshots(Analysis.of(spark, export_dir))


def lead_daily_engagement(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return cumulative rep touch, buyer response and meeting counts per lead and open day."""
    analysis = Analysis.of(spark, export_dir)
    return lead_snapshots.daily_engagement(
        base.lead_lifetimes(analysis), base.activity_facts(analysis, "lead_id")
    )


def lead_daily_snapshots(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of each lead for every day it was open, with its final outcome."""
    return base.lead_daily_snapshots(Analysis.of(spark, export_dir))


def rep_track_record(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the owner's cumulative closed deals, won deals and win rate per deal and open day."""
    analysis = Analysis.of(spark, export_dir)
    return deal_snapshots.build_daily_snapshots(
        base.described_deals(analysis), base.recorded_day_states(analysis)
    ).select(
        *deal_snapshots.KEY,
        "owner_rep_id",
        "rep_closed_deals",
        "rep_won_deals",
        "rep_win_rate"
    )


def month_end_open_deals(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return open and overdue deal counts and pipeline value at the export date and recent month ends."""
    analysis = Analysis.of(spark, export_dir)
    snapshots_df = base.deal_days_on(
        analysis, deal_snapshots.month_ends_expr(analysis.as_of)
    )
    return deal_snapshots.compute_month_end_totals(snapshots_df, analysis.as_of)


def approx_stage_duration_quantiles(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return approximate quantiles of time in each stage for won, lost and open deals."""
    return reports.stage_durations(base.deal_days(Analysis.of(spark, export_dir)))

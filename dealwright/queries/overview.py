"""Standalone queries for the dashboard's metrics and top-N lists."""

from pyspark.sql import DataFrame, SparkSession

from dealwright.operators import lead_scores, reports
from dealwright.plans import base, deals, leads, summaries
from dealwright.plans.analysis import Analysis
from dealwright.sources.export import Export


def dashboard_kpis(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return one row of KPIs: open deals, their weighted value, 90-day bookings and win rate, and open leads."""
    return summaries.kpis(Analysis.of(spark, export_dir))


def monthly_bookings(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the count and revenue of won deals per calendar month."""
    return reports.monthly_bookings(base.tidy_deals(Analysis.of(spark, export_dir)))


def open_deals_by_stage(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the count and the unweighted, rep-weighted and model-weighted value of open deals per stage."""
    return reports.open_by_stage(deals.rated(Analysis.of(spark, export_dir)))


def biggest_open_deals(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the five largest open deals with their rep and model probabilities and risk flags."""
    analysis = Analysis.of(spark, export_dir)
    return reports.biggest_deals(deals.flagged(analysis), base.tidy_deals(analysis))


def top_deal_cards(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the 25 highest-priority deals with scores, risks, reasons, next action and any stored briefing."""
    return summaries.deal_cards(Analysis.of(spark, export_dir))


def top_leads(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the 15 open leads most likely to convert, with their owners and score reasons."""
    return summaries.top_leads(Analysis.of(spark, export_dir))


def lead_grade_counts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count open leads per grade."""
    return lead_scores.count_by_grade(leads.scores(Analysis.of(spark, export_dir)))


def approx_monthly_reach(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return approximate distinct counts of leads, deals and accounts with activity, per month and overall."""
    return reports.monthly_reach(Export(spark, export_dir).table("activities"))

"""Queries for stored briefings, their token usage and their refresh status."""

from pyspark.sql import DataFrame, SparkSession

from dealwright.operators import briefings
from dealwright.plans import base, briefing_store
from dealwright.plans.analysis import Analysis
from dealwright.sources.export import Export
from dealwright.writers.template import TemplateWriter


def briefing_store_read(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the latest parseable stored briefing for each deal, in either supported format."""
    return briefing_store.handed_in(Analysis.of(spark, export_dir)).drop(
        "input_tokens", "output_tokens"
    )


def briefing_requests(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the 20 highest-priority deals with the facts available to the briefing writer."""
    requests = briefing_store.requests(
        Analysis.of(spark, export_dir), TemplateWriter.version
    )
    return requests.drop("material_key", "rep_vs_model")


def briefing_fingerprints(spark: SparkSession, export_dir: str) -> DataFrame:
    """Fingerprint the material facts in each daily deal snapshot and flag the dates on which they changed."""
    return briefings.fingerprints(
        base.deal_daily_snapshots(Analysis.of(spark, export_dir))
    )


def briefing_refresh_plan(spark: SparkSession, export_dir: str) -> DataFrame:
    """Classify each open deal's stored briefing as missing, expired, invalidated by changes or up to date."""
    return briefing_store.refresh_plan(Analysis.of(spark, export_dir))


def briefing_token_usage(spark: SparkSession, export_dir: str) -> DataFrame:
    """Aggregate briefing counts and token usage by date and writer model."""
    return briefings.token_usage(
        Export(spark, export_dir).optional_table("stored_briefings")
    )

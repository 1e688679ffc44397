"""Queries for data quality checks and the rows that fail them."""

from pyspark.sql import DataFrame, SparkSession

from dealwright.operators import checks
from dealwright.plans import base, quality
from dealwright.plans.analysis import Analysis


def raw_key_checks(spark: SparkSession, export_dir: str) -> DataFrame:
    """Check that each raw table's primary key is unique and non-null."""
    return checks.check_primary_keys(quality.raw_tables(Analysis.of(spark, export_dir)))


def orphan_references(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find raw rows with a foreign key to a missing account, contact, lead, deal or deal owner."""
    return checks.find_foreign_key_violations(
        quality.raw_tables(Analysis.of(spark, export_dir))
    )


def unknown_reps(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find rows in any raw table that reference an unknown rep. Actions for these rows would have no recipient."""
    return checks.find_foreign_key_violations(
        quality.raw_tables(Analysis.of(spark, export_dir)), checks.REP_FOREIGN_KEYS
    )


def change_log_reconciliation(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find deals whose current state does not match their change log, and list the mismatched columns."""
    analysis = Analysis.of(spark, export_dir)
    return checks.find_change_log_mismatches(
        base.tidy_deals(analysis), analysis.raw("deal_stage_history")
    )


def open_set_reconciliation(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find deals and leads whose open status differs between the CRM and the export date's snapshots."""
    analysis = Analysis.of(spark, export_dir)
    return checks.find_open_set_mismatches(
        base.tidy_deals(analysis),
        base.deal_days_on(analysis, base.export_day(analysis)),
        base.tidy_leads(analysis),
        base.lead_days_on(analysis, base.export_day(analysis)),
        analysis.as_of,
    )


def data_checks_gate(
    spark: SparkSession, export_dir: str, enforce: bool = False
) -> DataFrame:
    """Run all 26 checks on the cleaned tables and snapshots. With `enforce`, raise afterwards if any failed."""
    check_results = quality.verdict(Analysis.of(spark, export_dir))
    if enforce:
        check_results.enforce()
    return check_results.table(spark)


def quality_report(spark: SparkSession, export_dir: str) -> DataFrame:
    """Report metrics for eight types of data quality issue that do not block the daily run."""
    return quality.known_mess(Analysis.of(spark, export_dir))

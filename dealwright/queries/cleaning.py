"""Queries for the cleaned tables."""

from pyspark.sql import DataFrame, SparkSession

from dealwright.plans import base
from dealwright.plans.analysis import Analysis


def contact_master_map(spark: SparkSession, export_dir: str) -> DataFrame:
    """Map each contact to its master record, the oldest one with the same name and account."""
    return base.contact_master_map(Analysis.of(spark, export_dir))


def clean_contacts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return one contact per person with a duplicate count and missing values filled from the duplicates."""
    return base.clean_contacts(Analysis.of(spark, export_dir))


def clean_reps(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return sales reps with their tenure in days, measured up to the departure date for former reps."""
    return base.clean_reps(Analysis.of(spark, export_dir))


def clean_accounts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return accounts with normalised names, non-null industry and size labels, and their first win date."""
    return base.clean_accounts(Analysis.of(spark, export_dir))


def clean_activities(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return deduplicated activities with their date, master contact and buyer response flag."""
    return base.clean_activities(Analysis.of(spark, export_dir))


def clean_leads(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return leads with their master contact, activity totals, and open and stale flags."""
    return base.clean_leads(Analysis.of(spark, export_dir))


def clean_deals(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return deals in a valid stage, with default labels, close-date pushes, latest engagement and an overdue flag."""
    return base.clean_deals(Analysis.of(spark, export_dir))


def clean_deal_history(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the deduplicated deal change log with the date of each change."""
    return base.clean_deal_history(Analysis.of(spark, export_dir))

"""Queries for customer profiles and segmentation."""

from pyspark.sql import DataFrame, SparkSession

from dealwright.plans import segments
from dealwright.plans.analysis import Analysis


def customer_360(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each customer's lifetime revenue, recency, recent engagement and model-weighted open pipeline."""
    return segments.customer_profiles(Analysis.of(spark, export_dir))


def customer_features(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each customer's eight clustering features as z-scores."""
    return segments.standardised(Analysis.of(spark, export_dir)).select(
        "account_id", *segments.FEATURE_COLUMNS
    )


def segment_profiles(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each segment's name and summary statistics."""
    return segments.segment_profiles(Analysis.of(spark, export_dir))


def segment_silhouette_sweep(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute k-means cost and mean silhouette score for three to seven customer segments."""
    return segments.silhouette_sweep(Analysis.of(spark, export_dir))

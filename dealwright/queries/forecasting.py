"""Queries for revenue forecast components on the export date and every backtest date."""

from pyspark.sql import DataFrame, SparkSession

from dealwright.operators import deal_snapshots, forecast
from dealwright.plans import base, revenue
from dealwright.plans.analysis import Analysis
from dealwright.sources.scratch import materialize


def forecast_baselines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the rep-weighted baseline, run-rate baseline and actual won revenue for each forecast."""
    analysis = Analysis.of(spark, export_dir)
    snapshots, forecast_days = _load_snapshots_and_forecast_days(
        analysis, "probability_pct", "expected_close_date"
    )
    return forecast.compute_baselines(
        snapshots, base.tidy_deals(analysis), forecast_days, analysis.as_of
    )


def new_deal_revenue_estimates(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each forecast's estimated revenue from deals not yet created, with the inputs to the estimate."""
    analysis = Analysis.of(spark, export_dir)
    start_date = deal_snapshots.get_first_snapshot_date(
        base.described_deals(analysis), base.deal_day_states(analysis)
    )
    return revenue.new_deal_estimates(analysis, start_date)


def deal_expected_amounts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the drift-adjusted amount per forecast and open deal, imputing missing amounts with the tier median."""
    analysis = Analysis.of(spark, export_dir)
    outcome_columns = (
        "outcome_is_won",
        "outcome_won_amount_usd",
        "outcome_days_until_close",
    )
    amounts = revenue.expected_amounts(
        analysis,
        *_load_snapshots_and_forecast_days(
            analysis, "deal_id", "product_tier", *outcome_columns
        )
    )
    return amounts.select(
        *forecast.KEY, "deal_id", "amount_ratio", "basis", "expected_amount"
    )


def deal_close_forecast(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each open deal's win probability and expected revenue for the 30- and 90-day horizons."""
    return revenue.close_forecast(Analysis.of(spark, export_dir))


def forecast_backtest(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return walk-forward forecasts at 14-day intervals alongside actual won revenue."""
    return revenue.backtest(Analysis.of(spark, export_dir))


def forecast_accuracy(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the backtest error, bias and 80% interval for the model, rep-weighted and run-rate forecasts."""
    return revenue.accuracy(Analysis.of(spark, export_dir))


def _load_snapshots_and_forecast_days(
    analysis: Analysis, *columns: str
) -> tuple[DataFrame, list[forecast.ForecastDay]]:
    """Materialize a projection of the deal snapshots and derive the forecast days from their date range."""
    snapshots = materialize(
        base.deal_days(analysis).select("snapshot_date", "amount_usd", *columns)
    )
    return snapshots, revenue.all_forecast_days(analysis, revenue.first_day(snapshots))

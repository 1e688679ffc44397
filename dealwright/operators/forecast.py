"""Revenue forecast components, each computed for any number of forecast dates in a single query plan.

A forecast only uses data available as of its date. The number of forecast dates is bounded by the calendar,
so tables derived solely from them are safe to broadcast.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwright.functions.crm import weighted_amount
from dealwright.functions.numbers import total
from dealwright.functions.sql import exprs, is_in, literal
from dealwright.operators.joins import lookup_join, union_all
from dealwright.operators.labels import HORIZONS, won_within
from dealwright.operators.ordering import compute_exact_quantiles
from dealwright.sources.scratch import materialize, create_local_df

MIN_TRAINING_DAYS = 180
BACKTEST_STEP_DAYS = 14

# Revenue per lead is measured over periods starting weekly across a six-month lookback. The CRM's first
# months are excluded because no deals were in progress yet.
PERIOD_STEP_DAYS = 7
LOOKBACK_DAYS = 180
WARM_UP_DAYS = 120

RANGE_QUANTILE = 0.8

# Forecast methods to compare, mapped to their prediction columns.
METHODS = {
    "model": "forecast_usd",
    "rep_weighted": "rep_weighted_usd",
    "run_rate": "run_rate_usd",
}

KEY = ["horizon_days", "forecast_date"]
KEY_TYPES = {"horizon_days": "int", "forecast_date": "date"}


class ForecastDay(NamedTuple):
    """A forecast made on `day` covering the next `horizon` days."""

    horizon: int
    day: date

    @property
    def last_labelled_day(self) -> date:
        """The latest snapshot date whose won-within-horizon label is known on the forecast date."""
        return self.day - timedelta(self.horizon)


def get_current_forecast_days(as_of: date) -> list[ForecastDay]:
    """Return one `ForecastDay` per horizon for the export date."""
    return [ForecastDay(horizon, as_of) for horizon in HORIZONS]


def backtest_days(start: date | None, as_of: date) -> list[ForecastDay]:
    """Return past forecast days with enough training history since `start` and a known outcome."""
    history_days = (as_of - start).days if start else 0
    return [
        ForecastDay(horizon, start + timedelta(offset))
        for horizon in HORIZONS
        for offset in range(
            MIN_TRAINING_DAYS + horizon, history_days - horizon + 1, BACKTEST_STEP_DAYS
        )
    ]


def open_deals(snapshots: DataFrame, days: Sequence[ForecastDay]) -> DataFrame:
    """Join each forecast to the deal snapshots for its forecast date."""
    filtered = snapshots.filter(
        is_in("snapshot_date", _distinct_forecast_dates(days))
    ).selectExpr("*", "snapshot_date AS forecast_date")
    return filtered.join(
        F.broadcast(_create_forecast_days_df(snapshots.sparkSession, days)),
        "forecast_date",
    )


def compute_baselines(
    snapshots: DataFrame, deals: DataFrame, days: Sequence[ForecastDay], as_of: date
) -> DataFrame:
    """Compute the rep-weighted baseline, previous-period run rate and actual won revenue per forecast."""
    forecasts = _create_forecast_days_df(deals.sparkSession, days)
    is_due = "expected_close_date > forecast_date AND expected_close_date <= forecast_date + horizon_days"
    rep_weighted = open_deals(snapshots, days).selectExpr(
        *KEY,
        "1 AS open_deals",
        f"if({is_due}, {weighted_amount('probability_pct')}, NULL) AS rep_weighted_usd",
    )
    daily_revenue = (
        deals.filter("is_won")
        .groupBy(F.col("closed_date").alias("day"))
        .agg(F.sum("amount_usd").alias("usd"))
    )
    period_revenue = daily_revenue.join(
        _explode_period_days(
            forecasts, "forecast_date - horizon_days", "2 * horizon_days"
        ),
        "day",
    )
    actual_revenue_expr = total("if(day > forecast_date, usd, NULL)")
    return (
        union_all([forecasts, rep_weighted, period_revenue])
        .groupBy(*KEY)
        .agg(
            *exprs(
                "forecast_date + horizon_days AS window_end",
                "count(open_deals) AS open_deals",
                f"{total('rep_weighted_usd')} AS rep_weighted_usd",
                f"{total('if(day <= forecast_date, usd, NULL)')} AS run_rate_usd",
                f"if(forecast_date < {literal(as_of)}, {actual_revenue_expr}, NULL) AS actual_usd",
            )
        )
    )


def estimate_new_deal_revenue(
    deals: DataFrame, leads: DataFrame, days: Sequence[ForecastDay], start: date | None
) -> DataFrame:
    """Estimate each forecast's revenue from deals not yet created: historical revenue per lead times recent leads.

    Each historical period is one horizon long and includes only deals both created and won within it.
    Deals and leads are pre-aggregated by day before being joined to the overlapping periods.
    """
    forecasts = _create_forecast_days_df(deals.sparkSession, days)
    periods = (
        forecasts.selectExpr(
            "*", f"explode(sequence(0, {LOOKBACK_DAYS}, {PERIOD_STEP_DAYS})) AS earlier"
        )
        .selectExpr(*KEY, "forecast_date - horizon_days - earlier AS period_start")
        .filter(f"period_start >= date_add({literal(start)}, {WARM_UP_DAYS})")
    )
    period_days = _explode_period_days(periods, "period_start", "horizon_days")
    recent_days = _explode_period_days(
        forecasts, "forecast_date - horizon_days", "horizon_days"
    )
    daily_leads = leads.groupBy(F.col("created_date").alias("day")).agg(
        F.expr("count(*) AS leads")
    )
    wins_within_horizon = (
        deals.filter(f"is_won AND closed_date < created_date + {max(HORIZONS)}")
        .groupBy("created_date", F.col("closed_date").alias("day"))
        .agg(F.sum("amount_usd").alias("won_usd"))
    )
    dfs = [
        forecasts,
        periods,
        wins_within_horizon.join(period_days, "day")
        .filter("created_date > period_start")
        .select(*KEY, "won_usd"),
        daily_leads.join(period_days, "day").selectExpr(*KEY, "leads AS period_leads"),
        daily_leads.join(recent_days, "day").selectExpr(*KEY, "leads AS recent_leads"),
    ]
    sum_exprs = (
        f"{total(column)} AS {column}"
        for column in ("won_usd", "period_leads", "recent_leads")
    )
    return (
        union_all(dfs)
        .groupBy(*KEY)
        .agg(*exprs("int(count(period_start)) AS periods", *sum_exprs))
        .selectExpr(
            "*",
            "coalesce(try_divide(won_usd, period_leads) * recent_leads, 0) AS new_deals_usd",
        )
    )


def compute_amount_ratios(
    snapshots: DataFrame, days: Sequence[ForecastDay]
) -> DataFrame:
    """Compute each forecast's final-to-recorded amount ratio from snapshots followed by a win within the horizon."""
    daily_amounts = (
        snapshots.filter("outcome_is_won AND amount_usd IS NOT NULL")
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, HORIZONS))})) AS horizon_days"
        )
        .filter(f"{won_within('horizon_days')} = 1")
        .groupBy("horizon_days", F.expr("snapshot_date + horizon_days AS known_on"))
        .agg(
            *exprs(
                f"{total('outcome_won_amount_usd')} AS final_usd",
                "sum(amount_usd) AS recorded_usd",
            )
        )
    )
    cumulative_window = "OVER (PARTITION BY horizon_days ORDER BY known_on)"
    return (
        union_all(
            [
                _create_forecast_days_df(snapshots.sparkSession, days).selectExpr(
                    "*", "forecast_date AS known_on"
                ),
                daily_amounts,
            ]
        )
        .selectExpr(
            *KEY,
            f"try_divide(sum(final_usd) {cumulative_window}, sum(recorded_usd) {cumulative_window}) AS amount_ratio",
        )
        .filter("forecast_date IS NOT NULL")
    )


def compute_tier_medians(deals: DataFrame, days: Sequence[ForecastDay]) -> DataFrame:
    """Compute the median won amount per product tier as of each forecast date.

    The result is materialized so Spark has size statistics before deciding whether to shuffle the open deals
    on these low-cardinality keys.
    """
    dates_expr = f"CAST(array({', '.join(map(literal, _distinct_forecast_dates(days)))}) AS ARRAY<DATE>)"
    wins_to_date = (
        deals.filter("is_won")
        .selectExpr(
            "product_tier",
            "amount_usd",
            "closed_date",
            f"explode({dates_expr}) AS forecast_date",
        )
        .filter("closed_date <= forecast_date")
    )
    medians = compute_exact_quantiles(
        wins_to_date,
        ["product_tier", "forecast_date"],
        "amount_usd",
        {"tier_median": 0.5},
    )
    return materialize(medians)


def with_expected_amount(
    open_deals_df: DataFrame, ratios: DataFrame, medians: DataFrame
) -> DataFrame:
    """Add the expected amount if won, and the `basis` of that estimate, to the output of `open_deals`."""
    adjusted_amount = "amount_usd * amount_ratio"
    return lookup_join(
        open_deals_df.join(F.broadcast(ratios), KEY),
        medians,
        ["product_tier", "forecast_date"],
    ).selectExpr(
        "*",
        f"if({adjusted_amount} IS NOT NULL, 'ratio', if(tier_median IS NOT NULL, 'tier_median', 'none')) AS basis",
        f"coalesce({adjusted_amount}, tier_median, 0) AS expected_amount",
    )


def compute_expected_revenue(scored_deals: DataFrame) -> DataFrame:
    """Multiply the probability of a win within the horizon by the expected amount, per forecast and open deal."""
    return scored_deals.selectExpr(
        *KEY,
        "deal_id",
        "chance AS p_won",
        "expected_amount",
        "chance * expected_amount AS expected_usd",
    )


def build_close_forecast(deal_forecasts: DataFrame, as_of: date) -> DataFrame:
    """Filter the output of `compute_expected_revenue` to the export date and format it for publishing."""
    return deal_forecasts.filter(f"forecast_date = {literal(as_of)}").selectExpr(
        "forecast_date AS as_of_date", "* EXCEPT (forecast_date)"
    )


def compute_forecast_totals(
    deal_forecasts: DataFrame, new_deals: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Total the revenue from open and new deals per forecast, alongside the baselines and actuals."""
    open_deal_revenue = deal_forecasts.groupBy(*KEY).agg(
        F.sum("expected_usd").alias("open_deals_usd")
    )
    return (
        baselines.join(F.broadcast(new_deals), KEY)
        .join(F.broadcast(open_deal_revenue), KEY, "left")
        .fillna({"open_deals_usd": 0.0})
        .selectExpr(
            *KEY,
            "window_end",
            "open_deals_usd",
            "new_deals_usd",
            "open_deals_usd + new_deals_usd AS forecast_usd",
            "rep_weighted_usd",
            "run_rate_usd",
            "actual_usd",
        )
    )


def compute_accuracy(backtest: DataFrame) -> DataFrame:
    """Compute MAPE, bias and the 80th percentile of absolute error relative to the forecast, per horizon and method."""
    stack_args = ", ".join(
        f"{literal(method)}, {column}" for method, column in METHODS.items()
    )
    errors = backtest.selectExpr(
        "horizon_days",
        "actual_usd",
        f"stack({len(METHODS)}, {stack_args}) AS (method, usd)",
    )
    errors = errors.selectExpr("*", "try_divide(usd - actual_usd, actual_usd) AS error")
    pairs = [(horizon, method) for horizon in HORIZONS for method in METHODS]
    all_combinations = create_local_df(
        backtest.sparkSession, pairs, "horizon_days int, method string"
    )
    return (
        union_all([all_combinations, errors])
        .groupBy("horizon_days", "method")
        .agg(
            *exprs(
                "count(usd) AS forecasts",
                "count(error) AS rated_forecasts",
                "avg(abs(error)) AS mape",
                "avg(error) AS bias",
                f"percentile(try_divide(abs(actual_usd - usd), usd), {RANGE_QUANTILE}) AS range_80",
            )
        )
    )


def with_prediction_interval(
    totals: DataFrame, accuracy: DataFrame, as_of: date
) -> DataFrame:
    """Return the export date's forecast totals with a prediction interval based on the model's backtest errors."""
    error_margins = accuracy.filter("method = 'model'").select(
        "horizon_days", "range_80"
    )
    return (
        totals.filter(f"forecast_date = {literal(as_of)}")
        .join(F.broadcast(error_margins), "horizon_days")
        .selectExpr(
            "forecast_date AS as_of_date",
            "horizon_days",
            "window_end",
            "open_deals_usd",
            "new_deals_usd",
            "forecast_usd",
            "forecast_usd * (1 - range_80) AS low_usd",
            "forecast_usd * (1 + range_80) AS high_usd",
            "rep_weighted_usd",
            "run_rate_usd",
        )
    )


def _create_forecast_days_df(
    spark: SparkSession, days: Sequence[ForecastDay]
) -> DataFrame:
    return create_local_df(spark, days, "horizon_days int, forecast_date date")


def _distinct_forecast_dates(days: Sequence[ForecastDay]) -> list[date]:
    return sorted({forecast.day for forecast in days})


def _explode_period_days(periods: DataFrame, start: str, length: str) -> DataFrame:
    """Explode each period into one row per `day`, turning a date range join into an equi-join."""
    exploded = periods.selectExpr("*", f"explode(sequence(1, {length})) AS day_no")
    return F.broadcast(
        exploded.selectExpr("* EXCEPT (day_no)", f"{start} + day_no AS day")
    )

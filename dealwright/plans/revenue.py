"""Revenue forecast as of the export date, and its walk-forward backtest."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.sql import literal
from dealwright.models.boosting import (
    NUM_TREES,
    BoostedModel,
    ConstantModel,
    fit_boosted_models,
)
from dealwright.models.design import Target
from dealwright.models.logistic import fit_logistic_models, score_by_key
from dealwright.models.selection import BOOSTING, LOGISTIC, ModelChoice
from dealwright.operators import forecast, labels
from dealwright.operators.deal_scores import INPUTS
from dealwright.operators.forecast import ForecastDay
from dealwright.operators.joins import union_all
from dealwright.plans import base, deals
from dealwright.plans.analysis import Analysis, Plan, derived
from dealwright.session import run_concurrently
from dealwright.sources.metrics import load_metrics
from dealwright.sources.scratch import materialize

Scorer = Callable[[DataFrame], DataFrame]

CLOSE_FORECAST_SOURCE = "source of the close forecast"


def load_model_choice(analysis: Analysis) -> ModelChoice:
    """Load the model type selected by deal scoring, defaulting to logistic regression if that step has not run."""
    metrics = load_metrics(analysis.warehouse).get("win_probability", {})
    return ModelChoice(
        metrics.get("chosen_model", LOGISTIC), metrics.get("boosted_trees") or NUM_TREES
    )


def first_day(snapshots: DataFrame) -> date | None:
    """Return the earliest snapshot date, which marks the start of the CRM history."""
    return snapshots.agg(F.min("snapshot_date")).first()[0]


def all_forecast_days(analysis: Analysis, start_date: date | None) -> list[ForecastDay]:
    """List the date and horizon of every backtest and current forecast."""
    return forecast.backtest_days(
        start_date, analysis.as_of
    ) + forecast.get_current_forecast_days(analysis.as_of)


def expected_amounts(
    analysis: Analysis,
    snapshots: DataFrame,
    forecast_days: Sequence[ForecastDay],
    snapshot_subset: DataFrame | None = None,
) -> DataFrame:
    """Return each forecast's open deals with their expected amounts.

    `snapshot_subset` is an optional smaller table that must contain every snapshot for the forecast dates.
    """
    return forecast.with_expected_amount(
        forecast.open_deals(
            snapshots if snapshot_subset is None else snapshot_subset, forecast_days
        ),
        forecast.compute_amount_ratios(snapshots, forecast_days),
        forecast.compute_tier_medians(base.tidy_deals(analysis), forecast_days),
    )


def new_deal_estimates(analysis: Analysis, start_date: date | None) -> DataFrame:
    """Estimate each forecast's revenue from deals created after the forecast date."""
    forecast_days = all_forecast_days(analysis, start_date)
    return forecast.estimate_new_deal_revenue(
        base.tidy_deals(analysis), base.tidy_leads(analysis), forecast_days, start_date
    )


def fit_horizon_models(
    snapshots: DataFrame, forecast_days: Sequence[ForecastDay], choice: ModelChoice
) -> Scorer:
    """Fit one model per forecast on the data available as of its date, and return a scorer for open deals.

    Rows are unweighted because each day a deal is open is a separate prediction.
    """
    targets = [
        Target(labels.won_within(day.horizon), day.last_labelled_day)
        for day in forecast_days
    ]
    training_df = snapshots.filter(
        f"snapshot_date <= {literal(max(target.through for target in targets))}"
    )
    if choice.kind == BOOSTING:
        boosted_models = fit_boosted_models(
            training_df, INPUTS, "deal_id", targets, trees=choice.trees
        )
        return partial(
            _score_with_trees, dict(zip(forecast_days, boosted_models, strict=True))
        )
    models = dict(
        zip(
            forecast_days,
            fit_logistic_models(training_df, INPUTS, targets),
            strict=True,
        )
    )
    return lambda open_deals: score_by_key(open_deals, models, forecast.KEY_TYPES)


def _score_with_trees(
    models: Mapping[ForecastDay, BoostedModel | ConstantModel], open_deals: DataFrame
) -> DataFrame:
    """Score each forecast in a separate Spark job, since every task deserializes all of its job's trees."""

    def score_forecast(day: ForecastDay) -> DataFrame:
        forecast_filter = (
            f"horizon_days = {day.horizon} AND forecast_date = {literal(day.day)}"
        )
        return materialize(models[day].score(open_deals.filter(forecast_filter)))

    return union_all(
        run_concurrently(
            open_deals.sparkSession, [partial(score_forecast, day) for day in models]
        )
    )


def _expected_revenue(
    analysis: Analysis,
    forecast_days: Sequence[ForecastDay],
    snapshot_plan: Plan[DataFrame],
) -> DataFrame:
    snapshots = deals.labelled(analysis)
    scorer, open_deals = run_concurrently(
        analysis.spark,
        [
            lambda: fit_horizon_models(
                snapshots, forecast_days, load_model_choice(analysis)
            ),
            lambda: materialize(
                expected_amounts(
                    analysis, snapshots, forecast_days, snapshot_plan(analysis)
                )
            ),
        ],
    )
    return forecast.compute_expected_revenue(scorer(open_deals))


@derived()
def history_start(analysis: Analysis) -> date | None:
    """Return the date of the earliest deal snapshot."""
    return first_day(deals.labelled(analysis))


@derived(stored_in="deal_close_forecast")
def close_forecast(analysis: Analysis) -> DataFrame:
    """Return each open deal's win probability and expected revenue per horizon."""
    source_plan = analysis.once(
        CLOSE_FORECAST_SOURCE, lambda: _current_expected_revenue
    )
    return forecast.build_close_forecast(source_plan(analysis), analysis.as_of)


def request_backtest(analysis: Analysis) -> None:
    """Mark the backtest as required so `close_forecast` reuses its fit, which includes the current models."""
    analysis.once(CLOSE_FORECAST_SOURCE, lambda: per_deal)


def _current_expected_revenue(analysis: Analysis) -> DataFrame:
    return _expected_revenue(
        analysis,
        forecast.get_current_forecast_days(analysis.as_of),
        deals.rows_to_score,
    )


@derived()
def per_deal(analysis: Analysis) -> DataFrame:
    """Compute expected revenue per open deal for every backtest and current forecast."""
    return _expected_revenue(
        analysis, all_forecast_days(analysis, history_start(analysis)), deals.labelled
    )


@derived()
def totals(analysis: Analysis) -> DataFrame:
    """Aggregate revenue to one row per backtest or current forecast."""
    start_date = history_start(analysis)
    forecast_days = all_forecast_days(analysis, start_date)
    baselines = forecast.compute_baselines(
        deals.labelled(analysis),
        base.tidy_deals(analysis),
        forecast_days,
        analysis.as_of,
    )
    components = run_concurrently(
        analysis.spark,
        [
            lambda: per_deal(analysis),
            lambda: materialize(new_deal_estimates(analysis, start_date)),
            lambda: materialize(baselines),
        ],
    )
    return materialize(forecast.compute_forecast_totals(*components))


@derived(stored_in="forecast_backtest")
def backtest(analysis: Analysis) -> DataFrame:
    """Return historical forecasts alongside actual won revenue."""
    return totals(analysis).filter(f"forecast_date < {literal(analysis.as_of)}")


@derived(stored_in="forecast_accuracy")
def accuracy(analysis: Analysis) -> DataFrame:
    """Compute backtest error metrics for each forecast method."""
    return forecast.compute_accuracy(backtest(analysis))


@derived(stored_in="revenue_forecast")
def current_forecast(analysis: Analysis) -> DataFrame:
    """Return the forecast and prediction interval for each horizon as of the export date."""
    return forecast.with_prediction_interval(
        totals(analysis), accuracy(analysis), analysis.as_of
    )

"""Point-in-time histories: the state of each lead or deal on every day of its lifetime.

Histories are computed as spans (date ranges in which an entity does not change) and exploded to daily rows
last, so the single shuffle and the sorts process events rather than entity-days. All inputs have at most one
row per entity per day, so window size is bounded by the number of days regardless of activity volume.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.sql import case_by_value
from dealwright.operators.joins import union_all

SELECTED_DAYS_COLUMN = "wanted_days"


@dataclass(frozen=True)
class WindowSum:
    """A rolling sum of the daily count `of` over `days`, including the current day. Cumulative if `days` is None."""

    name: str
    of: str
    days: int | None = None


@dataclass(frozen=True)
class MetricSpec:
    """Metrics to derive from daily counts: window sums and, by output name, the latest day with a positive count."""

    tallies: Sequence[WindowSum] = ()
    latest_days: Mapping[str, str] = field(default_factory=dict)


def build_spans(
    lifetimes: DataFrame,
    key: str,
    *,
    states: DataFrame | None = None,
    counts: DataFrame | None = None,
    measures: MetricSpec = MetricSpec(),
) -> DataFrame:
    """Split each lifetime into spans (`valid_from`, `valid_to`) with the state and metrics in effect.

    `lifetimes` has one row per `key` with `first_day` and `last_day`; its other columns are passed through.
    `states` has `key`, `day` and columns effective from that day, even if it precedes the lifetime. These
    are null before the first state. `counts` has `key`, `day` and the columns referenced by `measures`;
    counts outside the lifetime are ignored.
    """
    events = [
        _pack_into_struct(
            lifetimes, "_traits", key, "first_day", "last_day"
        ).selectExpr("*", "first_day AS day")
    ]
    forward_fill_cols = ["_traits"]
    if states is not None:
        events.append(_pack_into_struct(states, "_state", key, "day"))
        forward_fill_cols.append("_state")
    if counts is not None:
        events.append(counts)

    window_spec = f"PARTITION BY {key} ORDER BY _effective"
    cumulative_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    spans = _with_expiry_events(
        _filter_to_lifetimes(union_all(events), key, forward_fill_cols), measures
    ).selectExpr(
        key,
        "first_day",
        "greatest(_effective, first_day) AS valid_from",
        f"coalesce(lead(_effective) OVER ({window_spec}) - 1, last_day) AS valid_to",
        *(
            f"last({struct}, true) {cumulative_window} AS {struct}"
            for struct in forward_fill_cols
        ),
        *(
            f"coalesce(sum({_delta_expr(metric)}) {cumulative_window}, 0) AS {metric.name}"
            for metric in measures.tallies
        ),
        *(
            f"max(if({count_col} > 0, day, NULL)) {cumulative_window} AS {name}"
            for name, count_col in measures.latest_days.items()
        ),
    )
    return (
        spans.filter("valid_from <= valid_to")
        .select("*", *(f"{struct}.*" for struct in forward_fill_cols))
        .drop(*forward_fill_cols)
    )


def restrict_to_days(lifetimes: DataFrame, days_expr: str) -> DataFrame:
    """Keep lifetimes containing any date in the SQL array `days_expr`, and limit `explode_days` to those dates."""
    days_in_range = f"filter(array_distinct({days_expr}), wanted -> wanted >= first_day AND wanted <= last_day)"
    return lifetimes.selectExpr(
        "*", f"{days_in_range} AS {SELECTED_DAYS_COLUMN}"
    ).filter(f"size({SELECTED_DAYS_COLUMN}) > 0")


def get_date_range_columns(lifetimes: DataFrame) -> list[str]:
    """Return the columns of `lifetimes` that determine which snapshot dates are generated."""
    return [
        column
        for column in ("first_day", "last_day", SELECTED_DAYS_COLUMN)
        if column in lifetimes.columns
    ]


def explode_days(
    spans: DataFrame, start_col: str = "valid_from", end_col: str = "valid_to"
) -> DataFrame:
    """Explode spans into one row per `snapshot_date`, honouring `restrict_to_days`. Spans must be non-empty."""
    if SELECTED_DAYS_COLUMN in spans.columns:
        exploded = spans.selectExpr(
            f"explode({SELECTED_DAYS_COLUMN}) AS snapshot_date",
            f"* EXCEPT ({SELECTED_DAYS_COLUMN})",
        )
        return exploded.filter(
            f"snapshot_date >= {start_col} AND snapshot_date <= {end_col}"
        )
    return spans.selectExpr(
        "*", f"explode(sequence(0, datediff({end_col}, {start_col}))) AS _offset"
    ).selectExpr(
        f"date_add({start_col}, _offset) AS snapshot_date", "* EXCEPT (_offset)"
    )


def _pack_into_struct(df: DataFrame, name: str, *exclude_cols: str) -> DataFrame:
    """Pack all columns except `exclude_cols` into a struct, so that nulls are forward-filled like any other value."""
    return df.select(
        *exclude_cols, F.expr(f"struct(* EXCEPT ({', '.join(exclude_cols)})) AS {name}")
    )


def _filter_to_lifetimes(
    events: DataFrame, key: str, forward_fill_cols: Sequence[str]
) -> DataFrame:
    """Add each entity's first and last day to its events, and drop events that cannot affect that date range."""
    bounds = {
        bound: F.expr(f"max({bound}) OVER (PARTITION BY {key})")
        for bound in ("first_day", "last_day")
    }
    is_forward_filled = " OR ".join(
        f"{struct} IS NOT NULL" for struct in forward_fill_cols
    )
    return events.withColumns(bounds).filter(
        f"day <= last_day AND (day >= first_day OR {is_forward_filled})"
    )


def _with_expiry_events(events: DataFrame, measures: MetricSpec) -> DataFrame:
    """Add an expiry event on the day each count leaves a rolling window, so every sum becomes a running total."""
    rolling_metrics = [metric for metric in measures.tallies if metric.days]
    delays = ", ".join(
        map(str, sorted({0, *(metric.days for metric in rolling_metrics)}))
    )
    conditions = [
        "_delay = 0",
        *(f"_delay = {metric.days} AND {metric.of} > 0" for metric in rolling_metrics),
    ]
    return (
        events.selectExpr("*", f"explode(array({delays})) AS _delay")
        .selectExpr("*", "date_add(day, _delay) AS _effective")
        .filter(f"_effective <= last_day AND ({' OR '.join(conditions)})")
    )


def _delta_expr(metric: WindowSum) -> str:
    return case_by_value(
        "_delay",
        {0: metric.of} | ({metric.days: f"-{metric.of}"} if metric.days else {}),
    )

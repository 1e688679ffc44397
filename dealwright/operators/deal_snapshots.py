"""Point-in-time deal snapshots: one row per deal per open day, using only the data known on that day.

The `outcome_` columns are the exception: they describe how the deal ended and serve as labels, never as features.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.functions.crm import stage_order, weighted_amount
from dealwright.functions.dates import days_between
from dealwright.functions.numbers import sum_rounded_dollars
from dealwright.functions.sql import exprs, literal
from dealwright.operators import engagement
from dealwright.operators.joins import as_of_join, lookup_join
from dealwright.operators.timeline import (
    MetricSpec,
    WindowSum,
    build_spans,
    explode_days,
    get_date_range_columns,
)

# Smooth each rep's win rate with a prior of 3 wins in 10 deals, so that a few early results don't dominate it.
PRIOR_WINS = 3
PRIOR_DEALS = 10

MONTH_ENDS_SHOWN = 6
REP_SALT_BUCKETS = 16

ENGAGEMENT_METRICS = MetricSpec(
    tallies=(
        WindowSum("activities_7d", of="activities", days=7),
        WindowSum("activities_30d", of="activities", days=30),
        WindowSum("activities_total", of="activities"),
        WindowSum("buyer_responses_30d", of="buyer_responses", days=30),
        WindowSum("buyer_responses_total", of="buyer_responses"),
        WindowSum("meetings_total", of="meetings"),
    ),
    latest_days={
        "last_activity_day": "activities",
        "last_response_day": "buyer_responses",
    },
)

KEY = ("snapshot_date", "deal_id")

_STATIC_COLUMNS = (
    "account_id",
    "deal_type",
    "source",
    "product_tier",
    "industry",
    "size_band",
    "region",
)
_STATE_COLUMNS = (
    "owner_rep_id",
    "stage",
    "stage_order",
    "amount_usd",
    "probability_pct",
    "expected_close_date",
    "close_date_pushes",
)
_AGE = f"{days_between('first_day', 'snapshot_date')} AS days_since_created"
_DURATION_EXPRS = (
    f"{days_between('stage_entered_date', 'snapshot_date')} AS days_in_stage",
    f"{days_between('snapshot_date', 'expected_close_date')} AS days_to_expected_close",
    "expected_close_date < snapshot_date AS is_close_date_past",
)
_ENGAGEMENT_EXPRS = (
    *(f"int({metric.name}) AS {metric.name}" for metric in ENGAGEMENT_METRICS.tallies),
    f"{days_between('last_activity_day', 'snapshot_date')} AS days_since_last_activity",
    f"{days_between('last_response_day', 'snapshot_date')} AS days_since_buyer_response",
)
_REP_STATS_COLUMNS = ("rep_closed_deals", "rep_won_deals")
_WIN_RATE = f"(rep_won_deals + {PRIOR_WINS}) / (rep_closed_deals + {PRIOR_DEALS}) AS rep_win_rate"
_OUTCOME_EXPRS = (
    "is_closed AS outcome_is_closed",
    "is_won AS outcome_is_won",
    "closed_date AS outcome_closed_date",
    "won_amount_usd AS outcome_won_amount_usd",
    f"{days_between('snapshot_date', 'closed_date')} AS outcome_days_until_close",
)


def with_open_interval(deals: DataFrame, as_of: date) -> DataFrame:
    """Add the first and last date each cleaned deal was open at end of day, dropping deals with no such date."""
    return deals.selectExpr(
        "*",
        "created_date AS first_day",
        f"coalesce(closed_date - 1, {literal(as_of)}) AS last_day",
    ).filter("first_day <= last_day")


def build_daily_state(lifetimes: DataFrame, day_states: DataFrame) -> DataFrame:
    """Reconstruct each deal's state from the change log for every open day, excluding days with an unknown stage."""
    spans = build_spans(
        _select_lifetime_columns(lifetimes),
        "deal_id",
        states=_prepare_states(day_states),
    )
    return _explode_known_stage_spans(spans).selectExpr(
        *KEY, *_STATE_COLUMNS, *_DURATION_EXPRS
    )


def build_daily_engagement(lifetimes: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute each deal's rolling and cumulative activity counts for every open day."""
    spans = build_spans(
        _select_lifetime_columns(lifetimes),
        "deal_id",
        counts=_prepare_daily_counts(facts),
        measures=ENGAGEMENT_METRICS,
    )
    return explode_days(spans).selectExpr(*KEY, *_ENGAGEMENT_EXPRS)


def with_static_attributes(lifetimes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return deal lifetimes with their time-invariant attributes, dropping deals without a matching account."""
    account_attributes = accounts.select(
        "account_id", "industry", "size_band", "region"
    )
    return lookup_join(lifetimes, account_attributes, "account_id", "inner").selectExpr(
        "deal_id",
        *get_date_range_columns(lifetimes),
        *_STATIC_COLUMNS,
        "is_closed",
        "is_won",
        "closed_date",
        "if(is_won, amount_usd, NULL) AS won_amount_usd",
    )


def build_daily_snapshots(
    enriched_deals: DataFrame,
    day_states: DataFrame,
    facts: DataFrame | None = None,
    cutoff_dates: Sequence[date] = (),
) -> DataFrame:
    """Build daily snapshots (state, engagement, account attributes, outcome) from `with_static_attributes` output.

    Without `facts`, the columns derived from the activity log, by far the largest table, are omitted. States from
    `build_states_with_owner_stats` add the owner's stats. `cutoff_dates` adds `days_through`, a map from each cutoff
    to the deal's snapshot count through that date. The counts are summed over spans to avoid sorting daily rows.
    """
    return expand_to_snapshots(
        build_snapshot_spans(enriched_deals, day_states, facts, cutoff_dates)
    )


def build_snapshot_spans(
    enriched_deals: DataFrame,
    day_states: DataFrame,
    facts: DataFrame | None = None,
    cutoff_dates: Sequence[date] = (),
) -> DataFrame:
    """Build the spans (`valid_from`, `valid_to`) of constant state and metrics that `build_daily_snapshots` expands."""
    engagement_kwargs = (
        {}
        if facts is None
        else {"counts": _prepare_daily_counts(facts), "measures": ENGAGEMENT_METRICS}
    )
    spans = build_spans(
        enriched_deals,
        "deal_id",
        states=_prepare_states(day_states),
        **engagement_kwargs,
    )
    return (
        spans.withColumn("days_through", _day_counts_by_cutoff(cutoff_dates))
        if cutoff_dates
        else spans
    )


def expand_to_snapshots(spans: DataFrame) -> DataFrame:
    """Explode the output of `build_snapshot_spans` into daily snapshots without a shuffle."""
    engagement_columns = (
        _ENGAGEMENT_EXPRS if ENGAGEMENT_METRICS.tallies[0].name in spans.columns else ()
    )
    rep_stats_columns = (
        (*_REP_STATS_COLUMNS, _WIN_RATE)
        if _REP_STATS_COLUMNS[0] in spans.columns
        else ()
    )
    day_count_columns = ("days_through",) if "days_through" in spans.columns else ()
    return _explode_known_stage_spans(spans).selectExpr(
        *KEY,
        *_STATIC_COLUMNS,
        *_STATE_COLUMNS,
        _AGE,
        *_DURATION_EXPRS,
        *engagement_columns,
        *_OUTCOME_EXPRS,
        *rep_stats_columns,
        *day_count_columns,
    )


def build_state_spans(enriched_deals: DataFrame, day_states: DataFrame) -> DataFrame:
    """Build spans (`valid_from`, `valid_to`) of constant state covering the same days as `build_daily_snapshots`."""
    return build_spans(
        enriched_deals, "deal_id", states=_prepare_states(day_states)
    ).filter("stage_order IS NOT NULL")


def get_first_snapshot_date(
    enriched_deals: DataFrame, day_states: DataFrame
) -> date | None:
    """Return the earliest snapshot date without materializing the daily snapshots."""
    return (
        build_state_spans(_select_lifetime_columns(enriched_deals), day_states)
        .agg(F.min("valid_from"))
        .first()[0]
    )


def build_states_with_owner_stats(
    day_states: DataFrame, lifetimes: DataFrame, deals: DataFrame
) -> DataFrame:
    """Add the owner's cumulative closed and won deal counts to each state, emitting a new state whenever they change.

    Only each deal's few state rows are joined to the reps, on a salted key that Spark can split further. A rep's
    history is one array, bounded by the date range. Spark's size estimate ignores both the array elements and their
    salted copies, so a hint forces a sort-merge join: a broadcast would make every task hold all reps' histories.
    The `last_day` join has the same hint, since Spark estimates that side at a fraction of the deals' compressed size.
    """
    rep_histories = (
        _compute_cumulative_rep_stats(deals)
        .groupBy("owner_rep_id")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(closed_date AS day, {', '.join(_REP_STATS_COLUMNS)}))) AS records"
            )
        )
        .selectExpr("*", f"explode(sequence(0, {REP_SALT_BUCKETS - 1})) AS salt")
    )
    next_change = "lead(change_date) OVER (PARTITION BY deal_id ORDER BY change_date)"
    state_intervals = (
        day_states.selectExpr("*", f"{next_change} - 1 AS until")
        .join(lifetimes.select("deal_id", "last_day").hint("merge"), "deal_id")
        .selectExpr("* EXCEPT (until, last_day)", "least(until, last_day) AS until")
        .withColumn("salt", F.expr(f"pmod(hash(deal_id), {REP_SALT_BUCKETS})"))
    )
    initial_stats = f"struct(change_date AS day, {', '.join(f'coalesce(before.{name}, 0) AS {name}' for name in _REP_STATS_COLUMNS)})"
    stats_updates = "filter(records, it -> it.day > change_date AND it.day <= until)"
    return (
        lookup_join(
            state_intervals, rep_histories.hint("merge"), ["owner_rep_id", "salt"]
        )
        .selectExpr(
            "*",
            "try_element_at(filter(records, it -> it.day <= change_date), -1) AS before",
        )
        .selectExpr(
            "* EXCEPT (change_date, until, salt, records, before)",
            f"inline(concat(array({initial_stats}), coalesce({stats_updates}, array())))",
        )
        .withColumnRenamed("day", "change_date")
    )


def with_owner_stats(snapshots: DataFrame, states_with_stats: DataFrame) -> DataFrame:
    """Add the owner stats from `build_states_with_owner_stats` and the smoothed win rate to existing snapshots.

    The join key is the deal rather than the rep, which avoids skew from reps with many deals.
    """
    owner_stats = states_with_stats.selectExpr(
        "deal_id", "change_date AS snapshot_date", *_REP_STATS_COLUMNS
    )
    return as_of_join(snapshots, owner_stats, "deal_id", "snapshot_date").selectExpr(
        "*", _WIN_RATE
    )


def month_ends_expr(as_of: date) -> str:
    """Return a SQL array of the dates `compute_month_end_totals` needs per lifetime, for `restrict_to_days`."""
    months = "sequence(trunc(first_day, 'MONTH'), greatest(first_day, last_day), INTERVAL 1 MONTH)"
    return (
        f"array_append(transform({months}, month -> last_day(month)), {literal(as_of)})"
    )


def compute_month_end_totals(snapshots: DataFrame, as_of: date) -> DataFrame:
    """Compute the count and value of open deals at the most recent month ends and on `as_of`."""
    return (
        snapshots.filter(
            f"snapshot_date IN (last_day(snapshot_date), {literal(as_of)})"
        )
        .groupBy("snapshot_date")
        .agg(
            *exprs(
                "count(*) AS open_deals",
                f"{sum_rounded_dollars('amount_usd')} AS open_amount_usd",
                f"{sum_rounded_dollars(weighted_amount('probability_pct'))} AS rep_weighted_usd",
                "count_if(is_close_date_past) AS overdue_deals",
            )
        )
        .orderBy(F.desc("snapshot_date"))
        .limit(MONTH_ENDS_SHOWN)
    )


def _select_lifetime_columns(lifetimes: DataFrame) -> DataFrame:
    return lifetimes.select("deal_id", *get_date_range_columns(lifetimes))


def _compute_cumulative_rep_stats(deals: DataFrame) -> DataFrame:
    """Compute each rep's running totals of closed and won deals for every day on which they closed a deal."""
    cumulative_window = "OVER (PARTITION BY owner_rep_id ORDER BY closed_date)"
    return (
        deals.filter(
            "is_closed AND closed_date IS NOT NULL AND owner_rep_id IS NOT NULL"
        )
        .groupBy("owner_rep_id", "closed_date")
        .agg(*exprs("count(*) AS closed", "count_if(is_won) AS won"))
        .selectExpr(
            "owner_rep_id",
            "closed_date",
            f"sum(closed) {cumulative_window} AS rep_closed_deals",
            f"sum(won) {cumulative_window} AS rep_won_deals",
        )
    )


def _prepare_states(day_states: DataFrame) -> DataFrame:
    return day_states.selectExpr(
        "* EXCEPT (change_date, history_id)",
        "change_date AS day",
        f"{stage_order('stage')} AS stage_order",
    )


def _prepare_daily_counts(facts: DataFrame) -> DataFrame:
    return engagement.compute_daily_counts(facts, "deal_id").withColumnRenamed(
        "activity_date", "day"
    )


def _day_counts_by_cutoff(cutoff_dates: Sequence[date]) -> Column:
    span_length = "if(stage_order IS NULL, 0, greatest(0, datediff(least(valid_to, {0}), valid_from) + 1))"
    entry_template = f"{{0}}, sum({span_length}) OVER (PARTITION BY deal_id)"
    return F.expr(
        f"map({', '.join(entry_template.format(literal(cutoff)) for cutoff in cutoff_dates)})"
    )


def _explode_known_stage_spans(spans: DataFrame) -> DataFrame:
    return explode_days(spans.filter("stage_order IS NOT NULL"))

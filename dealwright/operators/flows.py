"""Sales flow metrics: the lead funnel, deal stage transitions and the monthly open pipeline bridge.

Medians are exact. `percentile` keeps one counter per distinct value, and the values are day counts, so its memory
use is bounded by the date range.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.dates import days_between, format_month, month_start
from dealwright.functions.numbers import total
from dealwright.functions.sql import exprs, case_when, literal
from dealwright.operators.joins import union_all

# Possible outcomes for an open deal within a month. 'other' is usually a transition to an unknown stage.
PERIOD_OUTCOMES = ("won", "lost", "other", "closing")


def build_lead_funnel(
    leads: DataFrame, facts: DataFrame, deals: DataFrame, as_of: date
) -> DataFrame:
    """Count the cleaned leads that were touched, responded, converted and led to a win, by creation month and source.

    Activities count from lead creation through `as_of`, and duplicates have no effect. A deal referenced by several
    converted leads is attributed to the lowest lead_id. A median is null if all of its durations are null.
    """
    cohorts = leads.selectExpr(
        "*",
        f"{format_month('created_date')} AS month",
        "status = 'Converted' AS is_converted",
    )
    return (
        union_all(
            [
                _get_first_engagement_dates(cohorts, facts, as_of),
                _attribute_wins_to_leads(cohorts, deals),
            ]
        )
        .groupBy("month", "source")
        .agg(
            *exprs(
                "count(lead_id) AS leads",
                "count(days_to_touch) AS touched_leads",
                "count_if(has_responded) AS responding_leads",
                "count_if(is_converted) AS converted_leads",
                "count(deal_id) AS won_deals",
                f"{total('amount_usd')} AS won_usd",
                f"{total('amount_usd')} / count(lead_id) AS revenue_per_lead_usd",
                "percentile(days_to_touch, 0.5) AS median_days_to_touch",
                "percentile(days_to_win, 0.5) AS median_days_to_win",
            )
        )
    )


def _get_first_engagement_dates(
    cohorts: DataFrame, facts: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per lead. Even for skewed leads, each task shuffles at most one entry per lead and day."""
    engagement_dates = (
        facts.filter(f"activity_date <= {literal(as_of)} AND (is_touch OR is_response)")
        .groupBy("lead_id")
        .agg(
            *exprs(
                "collect_set(activity_date) FILTER (WHERE is_touch) AS touch_days",
                "max(activity_date) FILTER (WHERE is_response) AS last_response_day",
            )
        )
    )
    first_touch = "array_min(filter(touch_days, day -> day >= created_date))"
    return cohorts.join(engagement_dates, "lead_id", "left").selectExpr(
        "month",
        "source",
        "lead_id",
        "is_converted",
        "last_response_day >= created_date AS has_responded",
        f"{days_between('created_date', first_touch)} AS days_to_touch",
    )


def _attribute_wins_to_leads(cohorts: DataFrame, deals: DataFrame) -> DataFrame:
    return (
        cohorts.filter("is_converted")
        .groupBy(F.col("converted_deal_id").alias("deal_id"))
        .agg(F.expr("min_by(struct(month, source, created_date), lead_id) AS origin"))
        .join(deals.filter("is_won"), "deal_id")
        .selectExpr(
            "origin.month",
            "origin.source",
            "deal_id",
            "amount_usd",
            f"{days_between('origin.created_date', 'closed_date')} AS days_to_win",
        )
    )


def compute_stage_transitions(
    stage_intervals: DataFrame, deals: DataFrame
) -> DataFrame:
    """Aggregate `change_log.stays` by stage and next stage: interval count, share, median duration and deal counts.

    A deal missing from the exported `deals` is counted, but not as won. A deal's identical intervals are
    pre-aggregated before the join, so even a deal that repeatedly switches stages contributes only a few rows.
    """
    is_first = (
        "row_number() OVER (PARTITION BY deal_id, stage, next_stage ORDER BY days) = 1"
    )
    return (
        stage_intervals.groupBy("deal_id", "stage", "next_stage", "days")
        .agg(F.expr("count(*) AS equal_stays"))
        .join(deals.filter("is_won").select("deal_id", "is_won"), "deal_id", "left")
        .selectExpr("*", f"{is_first} AS stands_for_deal")
        .groupBy("stage", "next_stage")
        .agg(
            *exprs(
                "sum(equal_stays) AS stays",
                "count_if(stands_for_deal) AS deals",
                "count_if(stands_for_deal AND is_won) AS won_deals",
                "percentile(days, 0.5, equal_stays) AS median_days",
            )
        )
        .selectExpr(
            "* EXCEPT (median_days)",
            "stays / sum(stays) OVER (PARTITION BY stage) AS share",
            "median_days",
        )
    )


def build_open_value_bridge(spans: DataFrame, as_of: date) -> DataFrame:
    """Reconcile monthly opening and closing pipeline value through `as_of` from `deal_snapshots.build_state_spans`.

    opening + added + raised - lowered - won - lost - other = closing. Each period starts on the last day of the
    previous month, so its opening balance equals that month's closing balance. Null amounts count as 0, and months
    with no open deals are zero-filled. No daily rows are materialized.
    """
    outcome_exprs = (
        agg_expr
        for outcome in PERIOD_OUTCOMES
        for agg_expr in _count_and_value_exprs(
            outcome, holds=f"fate = {literal(outcome)}", amount="last_usd"
        )
    )
    monthly_totals = (
        _aggregate_deal_months(spans, as_of)
        .groupBy("month")
        .agg(
            *exprs(
                *_count_and_value_exprs("added", holds="is_added", amount="first_usd"),
                "sum(greatest(last_usd - first_usd, 0)) AS raised_usd",
                "sum(greatest(first_usd - last_usd, 0)) AS lowered_usd",
                *outcome_exprs,
            )
        )
    )
    return _fill_missing_months(monthly_totals, as_of).selectExpr(
        f"{format_month('month')} AS month",
        *(
            f"lag(closing_{unit}, 1, 0) OVER (ORDER BY month) AS opening_{unit}"
            for unit in ("deals", "usd")
        ),
        "* EXCEPT (month)",
    )


def _count_and_value_exprs(prefix: str, holds: str, amount: str) -> list[str]:
    return [
        f"count_if({holds}) AS {prefix}_deals",
        f"sum(if({holds}, {amount}, 0)) AS {prefix}_usd",
    ]


def _aggregate_deal_months(spans: DataFrame, as_of: date) -> DataFrame:
    """Return the first and last amount, new-deal flag and outcome for each deal and period in which it was open."""
    as_of_literal = literal(as_of)
    last_month = month_start(f"least(valid_to + 1, {as_of_literal})")
    period_end = f"least(last_day(month), {as_of_literal})"
    outcome = case_when(
        [
            (f"open_until >= {period_end}", "'closing'"),
            (f"closed_date <= {period_end}", "if(is_won, 'won', 'lost')"),
        ],
        "'other'",
    )
    return (
        spans.filter(f"valid_from <= {as_of_literal}")
        .selectExpr(
            "*",
            f"explode(sequence({month_start('valid_from')}, {last_month}, INTERVAL 1 MONTH)) AS month",
        )
        .groupBy("deal_id", "is_won", "closed_date", "month")
        .agg(
            *exprs(
                "min(valid_from) AS open_since",
                "max(valid_to) AS open_until",
                "min_by(coalesce(amount_usd, 0), valid_from) AS first_usd",
                "max_by(coalesce(amount_usd, 0), valid_from) AS last_usd",
            )
        )
        .selectExpr(
            "month",
            "first_usd",
            "last_usd",
            "open_since >= month AS is_added",
            f"{outcome} AS fate",
        )
    )


def _fill_missing_months(monthly_totals: DataFrame, as_of: date) -> DataFrame:
    """Add a zero-filled row for each missing month from the first month through the month of `as_of`."""
    fill_end = f"coalesce(add_months(lead(month) OVER (ORDER BY month), -1), {month_start(literal(as_of))})"
    metric_columns = [column for column in monthly_totals.columns if column != "month"]
    return (
        monthly_totals.selectExpr(
            "month AS since", f"{fill_end} AS until", *metric_columns
        )
        .selectExpr("*", "explode(sequence(since, until, INTERVAL 1 MONTH)) AS month")
        .selectExpr(
            "month",
            *(
                f"if(month = since, {column}, 0) AS {column}"
                for column in metric_columns
            ),
        )
    )

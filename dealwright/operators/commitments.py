"""Compare rep commitments with actuals: quota attainment and close date accuracy."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.crm import CLOSED_STAGES, STAGE_ORDER
from dealwright.functions.dates import days_between
from dealwright.functions.sql import exprs, is_in, literal

OPEN_STAGES = tuple(stage for stage in STAGE_ORDER if stage not in CLOSED_STAGES)


def compute_quota_attainment(
    reps: DataFrame, deals: DataFrame, as_of: date
) -> DataFrame:
    """Compute each active rep's quota, attainment and pipeline coverage for the calendar quarter of `as_of`.

    The quota is a quarter of the annual quota, prorated by hire date. Normalised deals are attributed to their current
    owner. An open deal is due if it is expected to close between `as_of` and quarter end, which excludes overdue deals.
    `coverage` is the due amount divided by the quota gap. Metrics that need a quota or gap are null if there is none.
    """
    as_of_literal = literal(as_of)
    quarter_start = f"trunc({as_of_literal}, 'QUARTER')"
    next_quarter_start = f"add_months({quarter_start}, 3)"
    is_booked = f"(is_won AND closed_date BETWEEN {quarter_start} AND {as_of_literal})"
    is_due = f"(NOT is_closed AND NOT is_won AND expected_close_date >= {as_of_literal} AND expected_close_date < {next_quarter_start})"
    rep_totals = (
        deals.filter(f"{is_booked} OR {is_due}")
        .groupBy(F.col("owner_rep_id").alias("rep_id"))
        .agg(
            *exprs(
                "count_if(is_won) AS won_deals",
                "sum(amount_usd) FILTER (WHERE is_won) AS won_usd",
                "count_if(NOT is_won) AS due_deals",
                "sum(amount_usd) FILTER (WHERE NOT is_won) AS due_usd",
            )
        )
    )
    proration_factor = f"greatest(datediff({next_quarter_start}, greatest(hire_date, {quarter_start})), 0) / datediff({next_quarter_start}, {quarter_start})"
    return (
        reps.filter("is_active")
        .selectExpr(
            "rep_id",
            "name",
            "region",
            f"annual_quota_usd / 4 * ({proration_factor}) AS quota_usd",
        )
        .join(rep_totals, "rep_id", "left")
        .fillna(0, rep_totals.columns)
        .withColumn("attainment", F.expr("try_divide(won_usd, quota_usd)"))
        .withColumn("gap_usd", F.expr("quota_usd - least(won_usd, quota_usd)"))
        .withColumn("coverage", F.expr("try_divide(due_usd, gap_usd)"))
    )


def compute_close_date_accuracy(
    history: DataFrame, deals: DataFrame, as_of: date
) -> DataFrame:
    """Summarise how many days after the promised date normalised deals closed, per open stage and outcome.

    The promised date is the expected close date in a deal's first log row for the stage, so stage re-entries and
    duplicate rows have no effect. Log rows and closes after `as_of` are excluded. Early closes have negative delays.
    """
    promised_dates = (
        history.filter(
            f"{is_in('to_stage', OPEN_STAGES)} AND date(changed_at) <= {literal(as_of)}"
        )
        .groupBy("deal_id", F.col("to_stage").alias("stage"))
        .agg(F.min_by("expected_close_date", "history_id").alias("promised_date"))
    )
    closed_deals = deals.filter(
        f"is_closed AND closed_date <= {literal(as_of)}"
    ).select("deal_id", "is_won", "closed_date")
    # Exact `percentile` keeps one counter per distinct day count, so its memory use is bounded by the date range.
    return (
        promised_dates.join(closed_deals, "deal_id")
        .withColumn("days_late", F.expr(days_between("promised_date", "closed_date")))
        .groupBy("stage", "is_won")
        .agg(
            *exprs(
                "count(*) AS deals",
                "count_if(days_late <= 0) / count(*) AS on_time_share",
                "percentile(days_late, 0.5) AS median_days_late",
                "percentile(days_late, 0.9) AS p90_days_late",
            )
        )
    )

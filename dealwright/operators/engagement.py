"""Activity counts per lead, deal or account.

These are plain aggregations, so they work on both streaming and batch DataFrames, and map-side partial
aggregation reduces skewed keys before the shuffle.
"""

from datetime import date

from pyspark.sql import DataFrame

from dealwright.functions.crm import IS_BUYER_RESPONSE, IS_HELD_MEETING, IS_REP_TOUCH
from dealwright.functions.dates import days_before
from dealwright.functions.sql import exprs

RECENT_DAYS = 90


def select_activity_facts(activities: DataFrame, *keys: str) -> DataFrame:
    """Select the columns needed for counting from activities with at least one non-null key. Duplicates are kept."""
    return activities.filter(
        " OR ".join(f"{key} IS NOT NULL" for key in keys)
    ).selectExpr(
        "activity_id",
        *keys,
        "date(activity_at) AS activity_date",
        f"{IS_REP_TOUCH} AS is_touch",
        f"{IS_BUYER_RESPONSE} AS is_response",
        f"{IS_HELD_MEETING} AS is_meeting",
    )


def compute_daily_counts(facts: DataFrame, *keys: str) -> DataFrame:
    """Count activities, rep touches, buyer responses and held meetings per key and `activity_date`."""
    return facts.groupBy(*keys, "activity_date").agg(
        *exprs(
            "count(*) AS activities",
            "count_if(is_touch) AS touches",
            "count_if(is_response) AS buyer_responses",
            "count_if(is_meeting) AS meetings",
        )
    )


def compute_daily_counts_by_object(facts: DataFrame) -> DataFrame:
    """Compute daily counts for leads and deals in one table. An activity linked to both counts for each."""
    unpivoted = facts.selectExpr(
        "*", "stack(2, 'lead', lead_id, 'deal', deal_id) AS (object_type, object_id)"
    )
    return compute_daily_counts(
        unpivoted.filter("object_id IS NOT NULL"), "object_type", "object_id"
    )


def is_recent(as_of: date) -> str:
    """Return a SQL predicate matching activities in the 90 days through `as_of`. Later activities also match."""
    return f"activity_date > {days_before(as_of, RECENT_DAYS)}"


def totals(facts: DataFrame, key: str, as_of: date) -> DataFrame:
    """Compute all-time and recent activity counts and the latest activity and response dates per key."""
    return facts.groupBy(key).agg(
        *exprs(
            "count(*) AS activity_count",
            "count_if(is_response) AS buyer_responses",
            f"count_if({is_recent(as_of)}) AS activities_90d",
            f"count_if({is_recent(as_of)} AND is_response) AS buyer_responses_90d",
            "max(activity_date) AS last_activity_date",
            "max(activity_date) FILTER (WHERE is_response) AS last_buyer_response_date",
        )
    )


def account_engagement(facts: DataFrame, as_of: date) -> DataFrame:
    """Return the recent counts and latest dates from `totals` for each account."""
    return totals(facts, "account_id", as_of).drop("activity_count", "buyer_responses")

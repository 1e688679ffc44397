"""Point-in-time lead snapshots: one row per lead per open day, using only data available on that day.

The `outcome_` columns are the exception: they hold the final outcome and are used as labels, never as features.
Snapshots omit the owner because the CRM keeps no history of lead reassignments.
"""

from datetime import date

from pyspark.sql import DataFrame

from dealwright.functions.dates import days_between
from dealwright.functions.sql import literal
from dealwright.operators import engagement
from dealwright.operators.contacts import remap_to_master_contact
from dealwright.operators.joins import lookup_join
from dealwright.operators.timeline import (
    MetricSpec,
    WindowSum,
    build_spans,
    explode_days,
    get_date_range_columns,
)

ENGAGEMENT_METRICS = MetricSpec(
    tallies=(
        WindowSum("touches_total", of="touches"),
        WindowSum("buyer_responses_total", of="buyer_responses"),
        WindowSum("buyer_responses_7d", of="buyer_responses", days=7),
        WindowSum("meetings_total", of="meetings"),
    ),
    latest_days={"last_touch_day": "touches", "last_response_day": "buyer_responses"},
)

KEY = ("snapshot_date", "lead_id")

_STATIC_COLUMNS = (
    "account_id",
    "contact_id",
    "source",
    "industry",
    "size_band",
    "region",
    "seniority",
    "job_title_missing",
)
_AGE = f"{days_between('first_day', 'snapshot_date')} AS days_since_created"
_ENGAGEMENT_EXPRS = (
    *(f"int({metric.name}) AS {metric.name}" for metric in ENGAGEMENT_METRICS.tallies),
    f"{days_between('last_touch_day', 'snapshot_date')} AS days_since_last_touch",
    f"{days_between('last_response_day', 'snapshot_date')} AS days_since_buyer_response",
)
_OUTCOME_COLUMNS = ("outcome_is_resolved", "outcome_converted", "outcome_resolved_date")


def with_open_days(leads: DataFrame, as_of: date) -> DataFrame:
    """Add the open interval and outcome to cleaned leads, keeping those open at the end of at least one day."""
    return leads.selectExpr(
        "*",
        "created_date AS first_day",
        f"if(is_open, {literal(as_of)}, date(status_changed_at) - 1) AS last_day",
        "NOT is_open AS outcome_is_resolved",
        "status = 'Converted' AS outcome_converted",
        "if(is_open, NULL, date(status_changed_at)) AS outcome_resolved_date",
    ).filter("first_day <= last_day")


def daily_engagement(lifetimes: DataFrame, activity_facts: DataFrame) -> DataFrame:
    """Compute each lead's touch, response and meeting metrics as of every open day."""
    spans = build_snapshot_spans(
        lifetimes.select("lead_id", *get_date_range_columns(lifetimes)), activity_facts
    )
    return explode_days(spans).selectExpr(*KEY, *_ENGAGEMENT_EXPRS)


def with_traits(
    lifetimes: DataFrame,
    accounts: DataFrame,
    contact_map: DataFrame,
    merged_contacts: DataFrame,
) -> DataFrame:
    """Add static attributes to lead lifetimes, dropping leads whose account or contact is missing.

    `accounts` must be cleaned. `contact_map` maps each contact to its master record in `merged_contacts`.
    """
    account_attrs = accounts.select(
        "account_id", "industry", "size_band", "region", "customer_since"
    )
    contact_attrs = merged_contacts.selectExpr(
        "contact_id", "seniority", "job_title IS NULL AS job_title_missing"
    )
    with_contact = lookup_join(
        remap_to_master_contact(lifetimes, contact_map),
        contact_attrs,
        "contact_id",
        "inner",
    )
    enriched_leads = lookup_join(with_contact, account_attrs, "account_id", "inner")
    return enriched_leads.select(
        "lead_id",
        *get_date_range_columns(lifetimes),
        *_STATIC_COLUMNS,
        "customer_since",
        *_OUTCOME_COLUMNS,
    )


def daily_snapshots(enriched_leads: DataFrame, activity_facts: DataFrame) -> DataFrame:
    """Build daily snapshots of engagement, contact and account attributes, and outcome from `with_traits` output."""
    return expand_to_snapshots(build_snapshot_spans(enriched_leads, activity_facts))


def build_snapshot_spans(lifetimes: DataFrame, activity_facts: DataFrame) -> DataFrame:
    """Split lead lifetimes into spans (`valid_from`, `valid_to`) with constant engagement metrics."""
    counts = engagement.compute_daily_counts(
        activity_facts, "lead_id"
    ).withColumnRenamed("activity_date", "day")
    return build_spans(lifetimes, "lead_id", counts=counts, measures=ENGAGEMENT_METRICS)


def expand_to_snapshots(spans: DataFrame) -> DataFrame:
    """Expand `build_snapshot_spans` output to daily snapshots without a shuffle. Requires the `with_traits` columns."""
    return explode_days(spans).selectExpr(
        *KEY,
        *_STATIC_COLUMNS,
        "coalesce(customer_since <= snapshot_date, false) AS is_existing_customer",
        _AGE,
        *_ENGAGEMENT_EXPRS,
        *_OUTCOME_COLUMNS,
    )


def build_daily_outcomes(
    lifetimes: DataFrame, accounts: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Build the `daily_snapshots` rows with only age and outcome, which require no activities or merged contacts."""
    with_account = lookup_join(
        lifetimes, accounts.select("account_id"), "account_id", "left_semi"
    )
    with_contact = lookup_join(
        with_account, contacts.select("contact_id"), "contact_id", "left_semi"
    )
    return explode_days(with_contact, "first_day", "last_day").selectExpr(
        *KEY, _AGE, *_OUTCOME_COLUMNS
    )

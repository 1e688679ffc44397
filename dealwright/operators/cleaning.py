"""Clean the exported tables.

The `normalise_` functions apply row-level transformations. The `clean_` functions add enrichment from other tables,
so jobs that only need normalisation avoid the cost of the joins.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwright.functions.crm import (
    CLOSED_STAGES,
    IS_BUYER_RESPONSE,
    IS_OPEN_LEAD,
    STAGE_ORDER,
    stage_order,
)
from dealwright.functions.dates import days_before, days_between
from dealwright.functions.sql import case_when, is_in, literal
from dealwright.functions.text import normalize_text, trim_spaces
from dealwright.operators import change_log, engagement
from dealwright.operators.contacts import remap_to_master_contact
from dealwright.sources.scratch import create_local_df

STALE_LEAD_DAYS = 30
DEFAULT_REASON = "Not specified"

# Size bands by head count, for accounts that have no recorded band.
SIZE_BANDS = {
    "SMB": "employee_count < 200",
    "Mid-Market": "employee_count < 2000",
    "Enterprise": "employee_count >= 2000",
}


def stages(spark: SparkSession) -> DataFrame:
    """Return a lookup table of the known stages with their order and closed flag."""
    rows = [
        (stage, order, stage in CLOSED_STAGES) for stage, order in STAGE_ORDER.items()
    ]
    return create_local_df(
        spark, rows, "stage string, stage_order int, is_closed boolean"
    ).coalesce(1)


def clean_reps(sales_reps: DataFrame, as_of: date) -> DataFrame:
    """Add each rep's tenure in days, up to their termination date or `as_of` if they have none."""
    tenure = days_between("hire_date", f"coalesce(termination_date, {literal(as_of)})")
    return sales_reps.selectExpr("*", f"{tenure} AS tenure_days")


def normalise_accounts(accounts: DataFrame) -> DataFrame:
    """Trim account names, normalise domains and fill in missing industries and size bands."""
    fallback_band = case_when(
        ((condition, literal(band)) for band, condition in SIZE_BANDS.items()),
        "'Unknown'",
    )
    return accounts.withColumns(
        {
            "account_name": F.expr(trim_spaces("account_name")),
            "domain": F.expr(normalize_text("domain")),
            "industry": F.expr("coalesce(industry, 'Unknown')"),
            "size_band": F.expr(f"coalesce(size_band, {fallback_band})"),
        }
    )


def clean_accounts(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Normalise accounts and flag them as customers from their first win in the raw `deals`, regardless of stage."""
    first_wins = (
        deals.filter("is_won")
        .groupBy("account_id")
        .agg(F.expr("date(min(closed_at)) AS customer_since"))
    )
    return (
        normalise_accounts(accounts)
        .join(first_wins, "account_id", "left")
        .selectExpr("*", "customer_since IS NOT NULL AS is_customer")
    )


def clean_activities(
    distinct_activities: DataFrame, contact_mapping: DataFrame
) -> DataFrame:
    """Remap already deduplicated activities to master contacts and add the activity date and buyer response flag."""
    return remap_to_master_contact(distinct_activities, contact_mapping).selectExpr(
        "activity_id",
        "activity_at",
        "date(activity_at) AS activity_date",
        "activity_type",
        "direction",
        "outcome",
        "duration_min",
        "rep_id",
        "contact_id",
        "account_id",
        "lead_id",
        "deal_id",
        f"{IS_BUYER_RESPONSE} AS is_buyer_response",
    )


def clean_deal_history(history: DataFrame) -> DataFrame:
    """Deduplicate the change log and add `change_date`."""
    return history.distinct().selectExpr("*", "date(changed_at) AS change_date")


def normalise_leads(leads: DataFrame) -> DataFrame:
    """Add `created_date` and `is_open`, and populate `disqualify_reason` for disqualified leads only."""
    return leads.selectExpr(
        "lead_id",
        "created_at",
        "date(created_at) AS created_date",
        "source",
        "contact_id",
        "account_id",
        "owner_rep_id",
        "status",
        "status_changed_at",
        f"if(status = 'Disqualified', coalesce(disqualify_reason, {literal(DEFAULT_REASON)}), NULL) AS disqualify_reason",
        "converted_deal_id",
        f"{IS_OPEN_LEAD} AS is_open",
    )


def with_lead_engagement(
    leads: DataFrame, activity_facts: DataFrame, as_of: date
) -> DataFrame:
    """Add activity totals to normalised leads, and flag open leads with no recent activity as stale."""
    is_inactive = f"coalesce(last_activity_date, created_date) < {days_before(as_of, STALE_LEAD_DAYS)}"
    return leads.join(
        engagement.totals(activity_facts, "lead_id", as_of), "lead_id", "left"
    ).selectExpr(
        *leads.columns,
        "coalesce(activity_count, 0) AS activity_count",
        "coalesce(buyer_responses, 0) AS buyer_responses",
        "last_activity_date",
        f"is_open AND {is_inactive} AS is_stale",
    )


def clean_leads(
    leads: DataFrame, contact_mapping: DataFrame, activity_facts: DataFrame, as_of: date
) -> DataFrame:
    """Normalise leads, remap them to master contacts and add engagement metrics."""
    return with_lead_engagement(
        remap_to_master_contact(normalise_leads(leads), contact_mapping),
        activity_facts,
        as_of,
    )


def normalise_deals(deals: DataFrame) -> DataFrame:
    """Filter deals to known stages and add the stage order, dates, a default source and, if lost, a reason."""
    return deals.filter(is_in("stage", STAGE_ORDER)).selectExpr(
        "deal_id",
        "deal_name",
        "account_id",
        "primary_contact_id",
        "lead_id",
        "owner_rep_id",
        "deal_type",
        "coalesce(source, if(deal_type = 'Expansion', 'existing_customer', 'unknown')) AS source",
        "product_tier",
        "stage",
        f"{stage_order('stage')} AS stage_order",
        "amount_usd",
        "probability_pct",
        "expected_close_date",
        "created_at",
        "date(created_at) AS created_date",
        "stage_changed_at",
        "closed_at",
        "date(closed_at) AS closed_date",
        "is_closed",
        "is_won",
        f"if(is_closed AND NOT is_won, coalesce(lost_reason, {literal(DEFAULT_REASON)}), NULL) AS lost_reason",
    )


def with_deal_engagement(
    deals: DataFrame, activity_facts: DataFrame, as_of: date
) -> DataFrame:
    """Add the latest activity and buyer response dates to normalised deals, and flag overdue deals."""
    return deals.join(
        engagement.totals(activity_facts, "deal_id", as_of), "deal_id", "left"
    ).selectExpr(
        *deals.columns,
        "last_activity_date",
        "last_buyer_response_date",
        f"NOT is_closed AND expected_close_date < {literal(as_of)} AS is_close_date_past",
    )


def clean_deals(
    deals: DataFrame,
    contact_mapping: DataFrame,
    history: DataFrame,
    activity_facts: DataFrame,
    as_of: date,
) -> DataFrame:
    """Normalise deals, remap them to master contacts and add close date push counts and engagement metrics."""
    deals_with_pushes = (
        remap_to_master_contact(
            normalise_deals(deals), contact_mapping, "primary_contact_id"
        )
        .join(change_log.count_close_date_pushes(history), "deal_id", "left")
        .fillna({"close_date_pushes": 0})
    )
    return with_deal_engagement(deals_with_pushes, activity_facts, as_of)

"""Cleaned tables and daily snapshots that all downstream plans depend on."""

from datetime import timedelta

from pyspark.sql import DataFrame

from dealwright.functions.sql import literal
from dealwright.operators import (
    change_log,
    cleaning,
    contacts,
    deal_snapshots,
    engagement,
    lead_snapshots,
)
from dealwright.operators.timeline import restrict_to_days
from dealwright.plans.analysis import Analysis, derived
from dealwright.sources.scratch import materialize


def filter_to_export_day(analysis: Analysis, snapshots: DataFrame) -> DataFrame:
    """Filter snapshots to the export date, leaving one row per currently open lead or deal."""
    return snapshots.filter(f"snapshot_date = {literal(analysis.as_of)}")


def export_day(analysis: Analysis) -> str:
    """Return a SQL array expression containing only the export date."""
    return f"array({literal(analysis.as_of)})"


def recent_activity_facts(analysis: Analysis, *keys: str) -> DataFrame:
    """Return recent `activity_facts`, reading only the relevant months if the table is stored."""
    if "clean_activities" in analysis.stored:
        start_month = (analysis.as_of - timedelta(engagement.RECENT_DAYS)).replace(
            day=1
        )
        facts = engagement.select_activity_facts(
            analysis.warehouse.table("clean_activities").read_from(start_month), *keys
        )
    else:
        facts = activity_facts(analysis, *keys)
    return facts.filter(engagement.is_recent(analysis.as_of))


def activity_facts(analysis: Analysis, *keys: str) -> DataFrame:
    """Return one narrow fact row per activity where at least one of `keys` is non-null."""
    if "clean_activities" in analysis.stored:
        return engagement.select_activity_facts(clean_activities(analysis), *keys)
    return engagement.select_activity_facts(
        analysis.raw("activities"), *keys
    ).distinct()


@derived(stored_in="stages")
def stages(analysis: Analysis) -> DataFrame:
    """Return the deal stage lookup table."""
    return cleaning.stages(analysis.spark)


@derived(stored_in="contact_master_map")
def contact_master_map(analysis: Analysis) -> DataFrame:
    """Map each contact record to its master record."""
    return contacts.build_master_mapping(analysis.raw("contacts"))


@derived(stored_in="contact_master_map")
def kept_master_map(analysis: Analysis) -> DataFrame:
    """Materialize the contact master mapping for reuse across multiple joins."""
    return materialize(contact_master_map(analysis))


@derived(stored_in="clean_contacts")
def clean_contacts(analysis: Analysis) -> DataFrame:
    """Merge duplicate contacts into one record per person."""
    return contacts.merge_duplicates(analysis.raw("contacts"))


@derived(stored_in="clean_reps")
def clean_reps(analysis: Analysis) -> DataFrame:
    """Return cleaned sales reps with their tenure."""
    return cleaning.clean_reps(analysis.raw("sales_reps"), analysis.as_of)


@derived(stored_in="clean_accounts")
def tidy_accounts(analysis: Analysis) -> DataFrame:
    """Normalise accounts without computing the columns derived from deals."""
    return cleaning.normalise_accounts(analysis.raw("accounts"))


@derived(stored_in="clean_accounts")
def clean_accounts(analysis: Analysis) -> DataFrame:
    """Return cleaned accounts with category labels and the date each became a customer."""
    return cleaning.clean_accounts(analysis.raw("accounts"), analysis.raw("deals"))


@derived(stored_in="clean_activities")
def clean_activities(analysis: Analysis) -> DataFrame:
    """Deduplicate activities and map each to its master contact."""
    return cleaning.clean_activities(
        analysis.raw("activities").distinct(), contact_master_map(analysis)
    )


@derived(stored_in="clean_deal_history")
def clean_deal_history(analysis: Analysis) -> DataFrame:
    """Return the deduplicated deal change log."""
    return cleaning.clean_deal_history(analysis.raw("deal_stage_history"))


@derived(stored_in="clean_leads")
def tidy_leads(analysis: Analysis) -> DataFrame:
    """Normalise leads without computing the columns derived from other tables."""
    return cleaning.normalise_leads(analysis.raw("leads"))


@derived(stored_in="clean_leads")
def engaged_leads(analysis: Analysis) -> DataFrame:
    """Add engagement metrics to normalised leads, skipping the master contact lookup."""
    return cleaning.with_lead_engagement(
        tidy_leads(analysis), activity_facts(analysis, "lead_id"), analysis.as_of
    )


@derived(stored_in="clean_leads")
def lead_staleness(analysis: Analysis) -> DataFrame:
    """Flag stale leads. Only the latest activity matters, so activities need no deduplication."""
    facts = engagement.select_activity_facts(analysis.raw("activities"), "lead_id")
    return cleaning.with_lead_engagement(
        tidy_leads(analysis), facts, analysis.as_of
    ).select("lead_id", "is_stale")


@derived(stored_in="clean_leads")
def clean_leads(analysis: Analysis) -> DataFrame:
    """Return cleaned leads with their master contact and engagement metrics."""
    return cleaning.clean_leads(
        analysis.raw("leads"),
        contact_master_map(analysis),
        activity_facts(analysis, "lead_id"),
        analysis.as_of,
    )


@derived(stored_in="clean_deals")
def tidy_deals(analysis: Analysis) -> DataFrame:
    """Normalise deals without computing the columns derived from other tables."""
    return cleaning.normalise_deals(analysis.raw("deals"))


@derived(stored_in="clean_deals")
def engaged_deals(analysis: Analysis) -> DataFrame:
    """Add engagement metrics to normalised deals, skipping the master contact lookup and close-date pushes."""
    return cleaning.with_deal_engagement(
        tidy_deals(analysis), activity_facts(analysis, "deal_id"), analysis.as_of
    )


@derived(stored_in="clean_deals")
def clean_deals(analysis: Analysis) -> DataFrame:
    """Return deals in a valid stage with their master contact, close-date pushes and engagement metrics."""
    return cleaning.clean_deals(
        analysis.raw("deals"),
        contact_master_map(analysis),
        analysis.raw("deal_stage_history"),
        activity_facts(analysis, "deal_id"),
        analysis.as_of,
    )


@derived()
def deal_lifetimes(analysis: Analysis) -> DataFrame:
    """Return deals with the first and last dates on which they were open."""
    return deal_snapshots.with_open_interval(tidy_deals(analysis), analysis.as_of)


@derived()
def deal_day_states(analysis: Analysis) -> DataFrame:
    """Return each deal's end-of-day state for every date on which it changed."""
    return change_log.get_end_of_day_state(analysis.raw("deal_stage_history"))


@derived()
def described_deals(analysis: Analysis) -> DataFrame:
    """Return `deal_lifetimes` with the static attributes shared by all of a deal's snapshots."""
    return deal_snapshots.with_static_attributes(
        deal_lifetimes(analysis), tidy_accounts(analysis)
    )


@derived()
def recorded_day_states(analysis: Analysis) -> DataFrame:
    """Return end-of-day deal states with owner performance stats."""
    return deal_snapshots.build_states_with_owner_stats(
        deal_day_states(analysis), deal_lifetimes(analysis), tidy_deals(analysis)
    )


@derived(stored_in="deal_daily_snapshots")
def deal_daily_snapshots(analysis: Analysis) -> DataFrame:
    """Build one snapshot row per deal for each day it was open."""
    facts = activity_facts(analysis, "deal_id")
    return deal_snapshots.build_daily_snapshots(
        described_deals(analysis), deal_day_states(analysis), facts
    )


@derived(stored_in="deal_daily_snapshots")
def deal_days(analysis: Analysis) -> DataFrame:
    """Build daily deal snapshots without the engagement columns."""
    return deal_snapshots.build_daily_snapshots(
        described_deals(analysis), deal_day_states(analysis)
    )


def deal_days_on(analysis: Analysis, dates_expr: str) -> DataFrame:
    """Build `deal_days`, generating rows only for the dates in the SQL array `dates_expr`."""
    return deal_snapshots.build_daily_snapshots(
        restrict_to_days(described_deals(analysis), dates_expr),
        deal_day_states(analysis),
    )


@derived()
def lead_lifetimes(analysis: Analysis) -> DataFrame:
    """Return leads with the first and last dates on which they were open."""
    return lead_snapshots.with_open_days(tidy_leads(analysis), analysis.as_of)


@derived()
def described_leads(analysis: Analysis) -> DataFrame:
    """Return `lead_lifetimes` with the static attributes shared by all of a lead's snapshots."""
    return lead_snapshots.with_traits(
        lead_lifetimes(analysis),
        clean_accounts(analysis),
        contact_master_map(analysis),
        clean_contacts(analysis),
    )


@derived(stored_in="lead_daily_snapshots")
def lead_daily_snapshots(analysis: Analysis) -> DataFrame:
    """Build one snapshot row per lead for each day it was open."""
    return lead_snapshots.daily_snapshots(
        described_leads(analysis), activity_facts(analysis, "lead_id")
    )


@derived(stored_in="lead_daily_snapshots")
def lead_days(analysis: Analysis) -> DataFrame:
    """Build daily lead snapshots with only the age and outcome columns."""
    return lead_snapshots.build_daily_outcomes(
        lead_lifetimes(analysis), analysis.raw("accounts"), analysis.raw("contacts")
    )


def lead_days_on(analysis: Analysis, dates_expr: str) -> DataFrame:
    """Build `lead_days`, generating rows only for the dates in the SQL array `dates_expr`."""
    lifetimes = restrict_to_days(lead_lifetimes(analysis), dates_expr)
    return lead_snapshots.build_daily_outcomes(
        lifetimes, analysis.raw("accounts"), analysis.raw("contacts")
    )

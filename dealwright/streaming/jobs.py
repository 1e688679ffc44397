"""Streaming jobs. Each consumes the stream of one exported log and incrementally updates a target table.

Rows may be duplicated or arrive arbitrarily late, so there is no watermark: late data is never dropped, and
the result does not depend on arrival order or batch boundaries. Rows are deduplicated by id, which is evenly
distributed, and then partially aggregated within each task before the shuffle by key.

Contacts, accounts, deals and the export date are static inputs taken from the `Analysis` of an export.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dealwright.operators import change_log, cleaning, engagement, silences
from dealwright.plans import base
from dealwright.plans.analysis import Analysis
from dealwright.streaming.target import Target


class StreamingJob(NamedTuple):
    """A job's source table name and the function that starts its streaming query."""

    table: str
    start: Callable[[DataFrame, Target, Analysis], StreamingQuery]


def append_clean_activities(
    activities: DataFrame, target: Target, static: Analysis
) -> StreamingQuery:
    """Deduplicate and clean activities, map them to their master contacts and append them to the target."""
    master_map = base.kept_master_map(static)
    deduplicated = activities.dropDuplicates(["activity_id"])
    return target.append(
        deduplicated, lambda batch_df: cleaning.clean_activities(batch_df, master_map)
    )


def track_daily_activity(
    activities: DataFrame, target: Target, _static: Analysis
) -> StreamingQuery:
    """Upsert daily activity counts per lead and deal. Late rows update the counts for their activity date."""
    facts = engagement.select_activity_facts(
        activities, "lead_id", "deal_id"
    ).dropDuplicates(["activity_id"])
    key_columns = ("object_type", "object_id", "activity_date")
    return target.upsert(engagement.compute_daily_counts_by_object(facts), key_columns)


def track_deal_state(
    history: DataFrame, target: Target, _static: Analysis
) -> StreamingQuery:
    """Upsert each deal's latest state from the change log. A late row with a lower id does not overwrite it."""
    states = change_log.get_current_state(history.dropDuplicates(["history_id"]))
    return target.upsert(states, ["deal_id"])


def track_account_engagement(
    activities: DataFrame, target: Target, static: Analysis
) -> StreamingQuery:
    """Upsert each known account's last contact and its engagement since 90 days before the export date."""
    target.pin("export_day", static.as_of.isoformat())
    facts = engagement.select_activity_facts(activities, "account_id").dropDuplicates(
        ["activity_id"]
    )
    return target.upsert(
        engagement.account_engagement(facts, static.as_of),
        ["account_id"],
        lambda batch_df: batch_df.join(
            static.raw("accounts"), "account_id", "left_semi"
        ),
    )


def track_silent_deals(
    activities: DataFrame, target: Target, static: Analysis
) -> StreamingQuery:
    """Maintain an alert for every long period in which a deal's buyer did not respond.

    The state is each deal's set of response dates, so it is bounded by the date range and unaffected by duplicates.
    The table is initialised as if no buyer had responded; each response then recomputes the alerts for its deal.
    """
    target.pin("export_day", static.as_of.isoformat())
    lifetimes = base.deal_lifetimes(static)
    return target.upsert(
        silences.response_days(engagement.select_activity_facts(activities, "deal_id")),
        ["deal_id"],
        lambda batch_df: silences.build_silence_alerts(
            lifetimes.join(batch_df, "deal_id")
        ),
        initial=silences.build_silence_alerts(
            lifetimes.selectExpr("*", "CAST(NULL AS ARRAY<DATE>) AS response_days")
        ),
    )


JOBS = {
    "clean_activities": StreamingJob("activities", append_clean_activities),
    "daily_activity": StreamingJob("activities", track_daily_activity),
    "deal_state": StreamingJob("deal_stage_history", track_deal_state),
    "account_engagement": StreamingJob("activities", track_account_engagement),
    "silent_deals": StreamingJob("activities", track_silent_deals),
}

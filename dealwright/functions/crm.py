"""CRM domain definitions shared across jobs: stages, statuses, activity types and thresholds."""

from dealwright.functions.sql import is_in, map_constants

# Known deal stages and their order in the sales process.
STAGE_ORDER = {
    "Prospecting": 1,
    "Qualified": 2,
    "Demo": 3,
    "Proposal": 4,
    "Negotiation": 5,
    "Closed Won": 6,
    "Closed Lost": 6,
}
EARLY_STAGES = ("Prospecting", "Qualified")
CLOSED_STAGES = ("Closed Won", "Closed Lost")

# Deal risk thresholds: days without a buyer response, number of close date pushes, and percentage points
# by which the rep's win probability exceeds the model's.
NO_RESPONSE_THRESHOLD_DAYS = 21
SLIPPAGE_PUSH_THRESHOLD = 2
OPTIMISM_GAP_THRESHOLD = 25

IS_OPEN_LEAD = is_in("status", ("New", "Working"))

IS_BUYER_RESPONSE = "(direction = 'inbound' OR outcome IN ('connected', 'held'))"
IS_REP_TOUCH = "(direction = 'outbound')"
IS_HELD_MEETING = "(activity_type = 'meeting' AND outcome = 'held')"

# Fall back to days since creation when a snapshot has no prior response or activity.
DAYS_WITHOUT_RESPONSE = "coalesce(days_since_buyer_response, days_since_created)"
DAYS_WITHOUT_ACTIVITY = "coalesce(days_since_last_activity, days_since_created)"


def stage_order(stage: str) -> str:
    """Return the stage's position in the sales process, or null for an unknown stage."""
    return map_constants(stage, STAGE_ORDER)


def weighted_amount(probability_pct: str) -> str:
    """Return the deal amount weighted by a win probability given as a percentage."""
    return f"amount_usd * {probability_pct} / 100"

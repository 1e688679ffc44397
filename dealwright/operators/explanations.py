"""Human-readable explanations of risks and recommended actions for sales reps."""

from pyspark.sql import DataFrame

from dealwright.functions.crm import DAYS_WITHOUT_RESPONSE
from dealwright.functions.numbers import round_half_even
from dealwright.functions.sql import case_when, map_constants
from dealwright.functions.text import (
    join_clauses,
    format_count,
    format_dollars,
    format_template,
    split_list,
)
from dealwright.operators.deal_scores import RISK_CONDITIONS

ACTION_TITLES = {
    "call_today": "Phone this lead today",
    "nurture": "Keep this lead warm",
    "retire_lead": "Take this lead off the list",
    "close_as_lost": "Write the deal off",
    "re_engage": "Get back in touch with the buyer",
    "reset_close_date": "Settle a new close date",
    "close_plan": "Put the remaining steps in writing with the buyer",
    "requalify": "Go over budget, authority and timing again",
    "push_to_close": "Ask for the signature",
    "unstick": "Find out what is holding the deal up",
    "follow_up": "Contact the buyer this week",
    "decide": "Decide whether to go on with it",
    "qualify": "Establish budget, authority and timing",
    "keep_momentum": "Schedule the next meeting",
    "strengthen": "Win more support at the buyer",
    "onboarding": "See that the new customer is getting started",
    "pitch_expansion": "Propose a further purchase",
}

# The rep and the model agree if their probabilities differ by less than this many percentage points.
AGREEMENT_TOLERANCE_POINTS = 10

# Values at or above these caps are displayed as "at least <cap>".
MAX_PUSHES_SHOWN = 10
MAX_SILENT_DAYS_SHOWN = 120

_TITLE = f"{map_constants('action', ACTION_TITLES)} AS action_title"
_MODEL_WIN_PCT = round_half_even("win_probability_pct")
_PROBABILITY_GAP = f"rep_probability_pct - {_MODEL_WIN_PCT}"
_GAP_TEXT = format_count(f"abs({_PROBABILITY_GAP})", "point")

RISK_METRIC_EXPRS = (
    f"if(is_slipping, least(close_date_pushes, {MAX_PUSHES_SHOWN}), NULL) AS times_moved",
    f"if(is_silent, least({DAYS_WITHOUT_RESPONSE}, {MAX_SILENT_DAYS_SHOWN}), NULL) AS silent_days",
    "if(is_stuck, days_in_stage, NULL) AS stuck_days",
)


def _format_capped_count(cap: int, count_expr: str, noun: str) -> str:
    return format_template(
        "{}{}",
        f"if({count_expr} = {cap}, 'at least ', '')",
        format_count(count_expr, noun),
    )


RISK_TEXTS = {
    "overdue": format_template(
        "the close date passed {} ago", format_count("-days_to_expected_close", "day")
    ),
    "slipping": format_template(
        "the close date has moved {}",
        _format_capped_count(MAX_PUSHES_SHOWN, "times_moved", "time"),
    ),
    "silent": format_template(
        "nothing heard from the buyer in {}",
        _format_capped_count(MAX_SILENT_DAYS_SHOWN, "silent_days", "day"),
    ),
    "stuck": format_template(
        "{} in {}, longer than won deals usually need",
        format_count("stuck_days", "day"),
        "stage",
    ),
    "optimistic": format_template("the rep is {} above the model", _GAP_TEXT),
}


def build_deal_explanations(
    flagged_snapshots: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return each flagged snapshot's rep and model probabilities, risks and risk metrics, and action title and reason.

    `risk_texts` describes the `risk_flags` in the same order. A risk's metric is null unless its flag is set.
    """
    deal_actions = actions.filter("object_type = 'deal'").selectExpr(
        "object_id AS deal_id", "action", "reason"
    )
    risk_text_exprs = ", ".join(
        f"if(is_{risk}, {RISK_TEXTS[risk]}, NULL)" for risk in RISK_CONDITIONS
    )
    comparison = case_when(
        [
            (
                f"abs({_PROBABILITY_GAP}) < {AGREEMENT_TOLERANCE_POINTS}",
                "'they roughly agree'",
            ),
            (
                f"{_PROBABILITY_GAP} > 0",
                format_template("the rep is {} more hopeful", _GAP_TEXT),
            ),
        ],
        format_template("the rep is {} more cautious", _GAP_TEXT),
    )
    rep_vs_model = format_template(
        "The rep says {}% and the model {}%: {}.",
        "rep_probability_pct",
        _MODEL_WIN_PCT,
        comparison,
    )
    return (
        flagged_snapshots.selectExpr("*", *RISK_METRIC_EXPRS)
        .join(deal_actions, "deal_id")
        .selectExpr(
            "deal_id",
            "stage",
            "rep_probability_pct",
            "win_probability_pct",
            f"{rep_vs_model} AS rep_vs_model",
            f"{split_list('risk_flags')} AS risk_flags",
            "times_moved",
            "silent_days",
            "stuck_days",
            f"array_compact(array({risk_text_exprs})) AS risk_texts",
            "action",
            _TITLE,
            "reason",
        )
    )


def build_action_explanations(
    ranked_actions: DataFrame, customer_segments: DataFrame
) -> DataFrame:
    """Return each action with its title, key metric and reason. Expansion pitch reasons also name the segment."""
    pitch_segments = customer_segments.selectExpr(
        "account_id AS object_id", "'pitch_expansion' AS action", "segment_name"
    )
    return ranked_actions.join(
        pitch_segments, ["object_id", "action"], "left"
    ).selectExpr(
        "object_type",
        "object_id",
        "owner_rep_id",
        "owner_is_active",
        "rank_for_rep",
        "action",
        _TITLE,
        "figure",
        f"{join_clauses(format_template('in the segment {}', 'segment_name'), 'reason')} AS reason",
    )


def build_agenda(ranked_actions: DataFrame) -> DataFrame:
    """Return each revenue action with its title and a one-line summary."""
    company = "coalesce(account_name, 'unknown company')"
    line = format_template(
        "{} ({}, {} at stake): {}.",
        "action_title",
        company,
        format_dollars("value_usd"),
        "reason",
    )
    return ranked_actions.filter("category = 'revenue'").selectExpr(
        "owner_rep_id",
        "owner_name",
        "rank_for_rep",
        "object_type",
        "object_id",
        _TITLE,
        f"{line} AS line",
    )

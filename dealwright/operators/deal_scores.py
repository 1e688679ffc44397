"""Win model features and post-processing of predictions into percentages, risk flags and explanations."""

from datetime import date

from pyspark.sql import DataFrame

from dealwright.functions.crm import (
    DAYS_WITHOUT_ACTIVITY,
    DAYS_WITHOUT_RESPONSE,
    OPTIMISM_GAP_THRESHOLD,
    NO_RESPONSE_THRESHOLD_DAYS,
    SLIPPAGE_PUSH_THRESHOLD,
)
from dealwright.functions.numbers import clamp, log_scale, to_percent
from dealwright.functions.sql import exprs, literal, matching_condition_names
from dealwright.functions.text import (
    format_count,
    format_dollars,
    join_list,
    format_template,
    split_list,
)
from dealwright.models.inputs import ScoreFactor, FeatureSpec
from dealwright.operators.joins import lookup_join

# A deal is stuck once its days in stage exceed this quantile of won deals' daily snapshots in the same stage.
STUCK_QUANTILE = 0.9

CALIBRATION_EDGES = (0.0, 0.1, 0.2, 0.3, 0.45, 0.7, 0.9, 1.0)
REP_CALIBRATION_EDGES = (0.0, 0.15, 0.3, 0.5, 0.7, 1.0)

# The rep's own probability is deliberately excluded so that it can serve as a baseline for the model.
INPUTS = FeatureSpec(
    categories=(
        "deal_type",
        "source",
        "product_tier",
        "industry",
        "size_band",
        "region",
        "stage",
    ),
    numbers={
        "stage_order": "stage_order",
        "amount_log": log_scale("amount_usd"),
        "amount_missing": "int(amount_usd IS NULL)",
        "age_log": log_scale("least(days_since_created, 400)"),
        "days_in_stage_log": log_scale(
            "least(coalesce(days_in_stage, days_since_created), 300)"
        ),
        "days_to_close": f"int({clamp('days_to_expected_close', -120, 240)})",
        "is_close_date_past": "int(is_close_date_past)",
        "close_date_pushes": "int(least(close_date_pushes, 10))",
        "activities_7d": "activities_7d",
        "activities_30d": "activities_30d",
        "buyer_responses_30d": "buyer_responses_30d",
        "responses_total_log": log_scale("buyer_responses_total"),
        "meetings_total": "meetings_total",
        "days_since_activity": f"int(least({DAYS_WITHOUT_ACTIVITY}, 120))",
        "days_since_response": f"int(least({DAYS_WITHOUT_RESPONSE}, 120))",
        "rep_win_rate": "rep_win_rate",
        "rep_closed_log": log_scale("rep_closed_deals"),
    },
)

FACTORS = (
    ScoreFactor(
        "stage", ["stage", "stage_order"], format_template("has reached {}", "stage")
    ),
    ScoreFactor(
        "buyer_engagement",
        [
            "buyer_responses_30d",
            "responses_total_log",
            "meetings_total",
            "days_since_response",
        ],
        format_template(
            "{} in 30 days, {} so far, last heard from {} ago",
            format_count("buyer_responses_30d", "buyer response"),
            format_count("meetings_total", "meeting"),
            format_count("days_since_buyer_response", "day"),
            if_null="nothing heard from the buyer yet",
        ),
    ),
    ScoreFactor(
        "rep_activity",
        ["activities_7d", "activities_30d", "days_since_activity"],
        format_template(
            "{} in 30 days, {} in the last 7",
            format_count("activities_30d", "activity", "activities"),
            "activities_7d",
        ),
    ),
    ScoreFactor(
        "deal_age",
        ["age_log", "days_in_stage_log"],
        format_template(
            "{} old{}",
            format_count("days_since_created", "day"),
            format_template(
                ", {} in this stage", format_count("days_in_stage", "day"), if_null=""
            ),
        ),
    ),
    ScoreFactor(
        "close_date",
        ["days_to_close", "is_close_date_past", "close_date_pushes"],
        format_template(
            "close date is {} {}, moved {}",
            format_count("abs(days_to_expected_close)", "day"),
            "if(is_close_date_past, 'overdue', 'away')",
            format_count("close_date_pushes", "time"),
        ),
    ),
    ScoreFactor(
        "deal_size",
        ["amount_log", "amount_missing", "product_tier"],
        format_template(
            "{} tier, {}",
            "product_tier",
            format_template(
                "worth {}", format_dollars("amount_usd"), if_null="no amount yet"
            ),
        ),
    ),
    ScoreFactor(
        "company",
        ["industry", "size_band", "region"],
        format_template("{}, size {}, in {}", "industry", "size_band", "region"),
    ),
    ScoreFactor(
        "lead_source",
        ["source", "deal_type"],
        format_template("{} with source {}", "deal_type", "source"),
    ),
    ScoreFactor(
        "owner_record",
        ["rep_win_rate", "rep_closed_log"],
        format_template(
            "the owner has {} from {}",
            format_count("rep_won_deals", "win"),
            format_count("rep_closed_deals", "closed deal"),
        ),
    ),
)

TOP_REASONS = """transform(
    reasons, it -> struct(it.factor, it.effect, bround(abs(it.contribution), 2) AS strength, it.detail))"""
TOP_REASON_TEXTS = (
    "transform(top_reasons, it -> struct(it.factor, it.effect, it.detail))"
)

RISK_CONDITIONS = {
    "overdue": "is_close_date_past",
    "slipping": f"close_date_pushes >= {SLIPPAGE_PUSH_THRESHOLD}",
    "silent": f"{DAYS_WITHOUT_RESPONSE} >= {NO_RESPONSE_THRESHOLD_DAYS}",
    "stuck": "coalesce(days_in_stage > stuck_after_days, false)",
    "optimistic": f"rep_probability_pct - win_probability_pct >= {OPTIMISM_GAP_THRESHOLD}",
}


def has_risk(flag: str) -> str:
    """Return a SQL predicate that checks whether the `risk_flags` string lists `flag`."""
    return f"array_contains({split_list('risk_flags')}, {literal(flag)})"


def with_probabilities(predictions: DataFrame) -> DataFrame:
    """Add the predicted win probability (`chance`) and the rep's estimate as percentages."""
    return predictions.selectExpr(
        "*",
        "probability_pct AS rep_probability_pct",
        f"{to_percent('chance')} AS win_probability_pct",
    )


def rep_test_chances(backtest: DataFrame) -> DataFrame:
    """Return the 'test' split with the rep's probability as `chance`, clipped so one error can't dominate log loss."""
    return backtest.filter("split = 'test'").selectExpr(
        "deal_id",
        "label",
        "weight",
        f"{clamp('probability_pct / 100', 0.01, 0.99)} AS chance",
    )


def compute_stuck_thresholds(training_df: DataFrame) -> DataFrame:
    """Compute the `STUCK_QUANTILE` of `days_in_stage` per stage from the labelled snapshots of won deals.

    `percentile` keeps one counter per distinct value, so its memory use is bounded by the date range.
    """
    return (
        training_df.filter("label = 1 AND days_in_stage IS NOT NULL")
        .groupBy("stage")
        .agg(
            *exprs(
                "count(*) AS deal_days",
                "count(DISTINCT deal_id) AS won_deals",
                f"percentile(days_in_stage, {STUCK_QUANTILE}) AS stuck_after_days",
            )
        )
    )


def with_risk_flags(scored_snapshots: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add an `is_<risk>` column per risk to scored snapshots, and a `risk_flags` string listing the active ones."""
    return (
        lookup_join(
            scored_snapshots, thresholds.select("stage", "stuck_after_days"), "stage"
        )
        .selectExpr(
            "*",
            *(
                f"{condition} AS is_{risk}"
                for risk, condition in RISK_CONDITIONS.items()
            ),
        )
        .selectExpr(
            "*",
            f"{join_list(matching_condition_names({risk: f'is_{risk}' for risk in RISK_CONDITIONS}))} AS risk_flags",
        )
    )


def build_score_table(
    explained_scores: DataFrame,
    deals: DataFrame,
    accounts: DataFrame,
    reps: DataFrame,
    as_of: date,
    model_type: str,
) -> DataFrame:
    """Build the output table of open deal scores, risk flags and reasons, with deal, account and owner names."""
    enriched = explained_scores.join(
        deals.select("deal_id", "deal_name"), "deal_id", "left"
    )
    enriched = lookup_join(
        enriched, accounts.select("account_id", "account_name"), "account_id"
    )
    enriched = lookup_join(
        enriched,
        reps.selectExpr("rep_id AS owner_rep_id", "name AS owner_name"),
        "owner_rep_id",
    )
    return enriched.selectExpr(
        f"{literal(as_of)} AS as_of_date",
        "deal_id",
        "deal_name",
        "account_name",
        "owner_rep_id",
        "owner_name",
        "deal_type",
        "stage",
        "amount_usd",
        "expected_close_date",
        "rep_probability_pct",
        "win_probability_pct",
        "risk_flags",
        f"{TOP_REASONS} AS top_reasons",
        f"{literal(model_type)} AS model",
    )

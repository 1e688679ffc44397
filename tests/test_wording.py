"""Tests for explanation and briefing text on synthetic deals, and for which facts make a briefing stale."""

import pytest
from pyspark.sql import functions as F

from dealwright.operators import actions, deal_scores, explanations

format_reason_sql = (
    "array(struct('{}' AS factor, '{}' AS effect, '{}' AS detail))".format
)
HEALTHY_DEAL = {
    "deal_name": "'Renewal'",
    "account_name": "'Company'",
    "owner_rep_id": "1",
    "owner_name": "'Rep'",
    "stage": "'Demo'",
    "amount_usd": "12500D",
    "expected_close_date": "DATE'2025-07-10'",
    "days_to_expected_close": "10",
    "is_close_date_past": "false",
    "close_date_pushes": "0",
    "days_in_stage": "3",
    "days_since_created": "60",
    "days_since_last_activity": "2",
    "days_since_buyer_response": "2",
    "probability_pct": "50",
    "win_probability_pct": "47.6D",
    "top_reasons": format_reason_sql("deal_age", "raises", "60 days old"),
    "action": "'strengthen'",
    "reason": "'it is not safe'",
}
AT_RISK_OVERRIDES = {
    "amount_usd": "NULL",
    "days_to_expected_close": "-1",
    "is_close_date_past": "true",
    "close_date_pushes": "3",
    "days_in_stage": "41",
    "days_since_buyer_response": "25",
    "win_probability_pct": "12.2D",
    "action": "'re_engage'",
}


def make_snapshots_and_actions(spark, *deal_overrides: dict[str, str]):
    """Build risk-flagged snapshots and actions, one deal per set of HEALTHY_DEAL overrides, with IDs from 0."""
    columns = [
        f"array({', '.join(overrides.get(name, default) for overrides in deal_overrides)})[int(id)] AS {name}"
        for name, default in HEALTHY_DEAL.items()
    ]
    scored_df = spark.range(len(deal_overrides)).selectExpr(
        "id AS deal_id", *columns, "probability_pct AS rep_probability_pct"
    )
    flagged_df = deal_scores.with_risk_flags(
        scored_df, spark.sql("SELECT 'Demo' AS stage, 30.5D AS stuck_after_days")
    )
    literals = {
        "object_type": "deal",
        "category": "revenue",
        "value_usd": 1.0,
        "priority": 1.0,
    }
    actions_df = scored_df.selectExpr(
        "deal_id AS object_id", "owner_name", "action", "reason"
    )
    return flagged_df.drop("action", "reason"), actions_df.withColumns(
        {name: F.lit(value) for name, value in literals.items()}
    )


def test_every_action_has_a_title():
    assert explanations.ACTION_TITLES.keys() == {
        *actions.URGENCY_WEIGHTS,
        *actions.HYGIENE_ACTIONS,
    }


def test_explanations_include_supporting_values_for_risk_flags_and_action(spark):
    no_buyer_response = {
        "win_probability_pct": "80D",
        "days_since_buyer_response": "NULL",
    }
    explanations_df = explanations.build_deal_explanations(
        *make_snapshots_and_actions(spark, {}, AT_RISK_OVERRIDES, no_buyer_response)
    )
    healthy, at_risk, underestimated = sorted(explanations_df.collect())
    assert (healthy.risk_texts, healthy.rep_vs_model) == (
        [],
        "The rep says 50% and the model 48%: they roughly agree.",
    )
    assert (
        healthy.risk_flags,
        healthy.times_moved,
        healthy.silent_days,
        healthy.stuck_days,
    ) == ([], None, None, None)
    assert at_risk.risk_flags == [
        "overdue",
        "slipping",
        "silent",
        "stuck",
        "optimistic",
    ]
    assert (at_risk.times_moved, at_risk.silent_days, at_risk.stuck_days) == (3, 25, 41)
    assert at_risk.risk_texts == [
        "the close date passed 1 day ago",
        "the close date has moved 3 times",
        "nothing heard from the buyer in 25 days",
        "41 days in Demo, longer than won deals usually need",
        "the rep is 38 points above the model",
    ]
    assert (at_risk.action_title, at_risk.reason) == (
        "Get back in touch with the buyer",
        "it is not safe",
    )
    assert (
        at_risk.rep_vs_model
        == "The rep says 50% and the model 12%: the rep is 38 points more hopeful."
    )
    assert underestimated.risk_texts == ["nothing heard from the buyer in 60 days"]
    assert underestimated.rep_vs_model.endswith("the rep is 30 points more cautious.")


def test_explanations_cap_large_values_and_round_win_probability_half_to_even(spark):
    large_values = {"close_date_pushes": "14", "days_since_buyer_response": "300"}
    rounding_tie = {"probability_pct": "45", "win_probability_pct": "46.5D"}
    row = explanations.build_deal_explanations(
        *make_snapshots_and_actions(spark, large_values | rounding_tie)
    ).first()
    assert (row.times_moved, row.silent_days) == (10, 120)
    assert row.risk_texts == [
        "the close date has moved at least 10 times",
        "nothing heard from the buyer in at least 120 days",
    ]
    assert row.rep_vs_model.startswith("The rep says 45% and the model 46%")

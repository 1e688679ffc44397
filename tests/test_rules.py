"""Test business rules at their boundary values."""

import re

import pytest

from dealwright.operators import actions, customers, forecast, lead_scores
from dealwright.sources.scratch import create_local_df
from tests.support.compare import collect_sorted_tuples
from tests.support.exports import TODAY, day

HEALTHY_DEAL = {
    "stage string": "Proposal",
    "win double": 50.0,
    "rep bigint": 60,
    "soon double": 0.1,
    "flags string": "",
    "response bigint": 1,
    "activity bigint": 1,
    "age bigint": 10,
    "overdue boolean": False,
    "pushes bigint": 0,
    "amount double": 1000.0,
}

DEAL_CASES = [
    ({"response": 90}, "close_as_lost"),
    ({"response": None, "age": 500}, "close_as_lost"),
    ({"win": 1.9, "overdue": True}, "close_as_lost"),
    ({"response": 89}, "re_engage"),
    ({"response": 21, "overdue": True}, "re_engage"),
    ({"response": 20, "overdue": True, "pushes": 2}, "reset_close_date"),
    ({"pushes": 2, "rep": 90}, "close_plan"),
    ({"pushes": 1, "win": 70.0, "rep": 95, "soon": 0.7}, "requalify"),
    ({"win": 60.0, "soon": 0.9, "flags": "stuck"}, "push_to_close"),
    ({"win": 59.9, "soon": 0.9, "flags": "silent; stuck", "activity": 14}, "unstick"),
    ({"activity": None, "age": 14, "win": 5.0, "rep": 5}, "follow_up"),
    ({"activity": 13, "win": 2.0, "rep": 5, "stage": "Qualified"}, "decide"),
    ({"win": 10.0, "rep": 5, "stage": "Qualified"}, "qualify"),
    ({"stage": "Prospecting"}, "qualify"),
    ({"rep": 64}, "keep_momentum"),
    ({"rep": 65}, "strengthen"),
    ({"win": 49.9}, "strengthen"),
]

# Each case is (deal overrides, expected `figure` value, expected numbers in the reason text).
REASON_CASES = [
    ({"response": 95, "win": 12.5, "amount": 1234.5}, 95, ["95", "12.5", "1,234"]),
    ({"win": 1.0, "amount": None}, 1, ["1", "1.0"]),
    ({"response": 30}, 30, ["30"]),
    ({"pushes": 14}, 14, ["14"]),
    ({"rep": 90, "win": 20.5}, None, ["20", "90"]),
    ({"win": 70.0, "soon": 0.625}, 62.5, ["62", "30"]),
    ({"flags": "stuck", "age": 44}, 44, ["44"]),
    ({"activity": 17}, 17, ["17"]),
    ({"win": 7.5, "rep": 5}, 7.5, ["8"]),
    ({"stage": "Qualified"}, None, []),
    ({"win": 43.5}, 16.5, ["16"]),
    ({"win": 45.5}, 45.5, ["46"]),
]


def make_healthy_deal(overrides: dict) -> dict:
    return {
        column.split()[0]: value for column, value in HEALTHY_DEAL.items()
    } | overrides


def decide(spark, cases: list[dict]) -> list:
    deals_df = create_local_df(
        spark,
        [(*case.values(), i) for i, case in enumerate(cases)],
        ", ".join([*HEALTHY_DEAL, "deal_id int"]),
    )
    flagged_df = deals_df.selectExpr(
        "deal_id",
        "win AS win_probability_pct",
        "rep AS rep_probability_pct",
        "flags AS risk_flags",
    )
    snapshots_df = deals_df.selectExpr(
        "deal_id",
        "1 AS account_id",
        "1 AS owner_rep_id",
        "stage",
        "DATE'2025-01-01' AS expected_close_date",
        "age AS days_since_created",
        "age AS days_in_stage",
        "response AS days_since_buyer_response",
        "activity AS days_since_last_activity",
        "overdue AS is_close_date_past",
        "pushes AS close_date_pushes",
    )
    forecast_df = deals_df.selectExpr(
        "deal_id",
        "stack(2, 30, soon, 1D, 90, 1D, amount) AS (horizon_days, p_won, expected_amount)",
    )
    return (
        actions.build_deal_actions(flagged_df, snapshots_df, forecast_df)
        .orderBy("deal_id")
        .collect()
    )


def test_first_matching_deal_rule_takes_precedence(spark):
    cases = [make_healthy_deal(overrides) for overrides, _ in DEAL_CASES]
    action_rows = decide(spark, cases)
    assert [row.action for row in action_rows] == [action for _, action in DEAL_CASES]
    for row, case in zip(action_rows, cases, strict=True):
        expected = (
            ("hygiene", 0)
            if row.action == "close_as_lost"
            else ("revenue", pytest.approx(10 * case["win"]))
        )
        assert (row.category, row.value_usd) == expected
        assert row.reason


def test_reason_text_rounds_half_to_even_and_omits_nulls(spark):
    action_rows = decide(
        spark, [make_healthy_deal(overrides) for overrides, *_ in REASON_CASES]
    )
    actual = [
        (row.figure, re.findall(r"\d+(?:[.,]\d+)*", row.reason)) for row in action_rows
    ]
    assert actual == [case[1:] for case in REASON_CASES]


def test_every_action_is_hygiene_or_has_urgency_weight():
    rule_actions = {
        rule.action
        for rule in actions.LEAD_RULES + actions.DEAL_RULES + actions.CUSTOMER_RULES
    }
    assert sorted(rule_actions) == sorted(
        [*actions.URGENCY_WEIGHTS, *actions.HYGIENE_ACTIONS]
    )


def test_priority_uses_unrounded_value_and_rounds_half_to_even(spark):
    actions_df = create_local_df(
        spark,
        [(1, "call_today", 0.4), (2, "follow_up", 2.5), (3, "nurture", 7.0)],
        "id int, action string, value_usd double",
    ).selectExpr(
        "*",
        "1 AS account_id",
        "1 AS owner_rep_id",
        "'revenue' AS category",
        "'' AS reason",
        "0D AS figure",
    )
    result_df = actions.prioritise_actions(actions_df, "lead", "id")
    assert collect_sorted_tuples(result_df, "object_id", "value_usd", "priority") == [
        (1, 0.0, 1.0),
        (2, 2.0, 2.0),
        (3, 7.0, 4.0),
    ]


def test_grade_uses_rounded_score(spark):
    predictions_df = create_local_df(
        spark, [(0.39996,), (0.3994,), (0.25,), (0.12,), (0.1194,)], "chance double"
    )
    assert collect_sorted_tuples(lead_scores.with_grade(predictions_df)) == [
        (11.9, "D"),
        (12.0, "C"),
        (25.0, "B"),
        (39.9, "B"),
        (40.0, "A"),
    ]


def test_top_and_bottom_effects_do_not_overlap_with_few_features(spark):
    features = ["size_band_Micro_1", "source_", *list(lead_scores.INPUTS.numbers)[:6]]
    effects_df = create_local_df(
        spark,
        [(name, -i) for i, name in enumerate(features)],
        "feature string, effect double",
    )
    rows = lead_scores.get_top_feature_effects(effects_df).orderBy("position").collect()
    assert [(row.feature, row.side) for row in rows] == list(
        zip(features, ["top"] * 6 + ["bottom"] * 2, strict=True)
    )
    assert [row.label for row in rows[:3]] == [
        "Company size: Micro_1",
        "Lead source: ",
        "Company has bought before",
    ]


def test_segments_are_named_by_first_matching_rule_and_ranked_by_revenue(spark):
    schema = """cluster int, account_id int, lifetime_revenue_usd double, open_deals int, won_deals int,
        days_since_last_win bigint, activities_90d bigint"""
    one_customer_per_cluster = [
        (0, 1, 10.0, 0, 1, None, 0),
        (1, 2, 20.0, 1, 2, 5, 5),
        (2, 4, 30.0, 0, 2, 5, 4),
        (3, 3, 30.0, 0, 1, 90, 0),
        (4, 5, 50.0, 0, 1, 91, 0),
        *[
            (cluster, cluster + 1, 10.0 * cluster + 10, 0, 1, 91, 0)
            for cluster in range(5, 9)
        ],
    ]
    clustered_df = create_local_df(spark, one_customer_per_cluster, schema).selectExpr(
        "*", "'SMB' AS size_band"
    )
    assert collect_sorted_tuples(
        customers.segment_profiles(clustered_df), "segment_id", "segment_name"
    ) == [
        (1, "High-value - quiet"),
        (2, "High-value - quiet (2)"),
        (3, "High-value - quiet (3)"),
        (4, "High-value - quiet (4)"),
        (5, "Core - quiet"),
        (6, "New customers - quiet"),
        (7, "Repeat buyers - quiet"),
        (8, "Expanding - engaged"),
        (9, "Small - quiet"),
    ]


def test_backtest_days_require_training_history_and_known_outcome():
    assert forecast.backtest_days(None, TODAY) == []
    assert forecast.backtest_days(day(239), TODAY) == []
    assert forecast.backtest_days(day(254), TODAY) == [(30, day(44)), (30, day(30))]
    assert (90, day(90)) in forecast.backtest_days(day(360), TODAY)


def test_accuracy_skips_zero_denominators(spark):
    schema = "horizon_days int, forecast_usd double, rep_weighted_usd double, run_rate_usd double, actual_usd double"
    backtest_df = create_local_df(
        spark, [(30, 100.0, 0.0, 50.0, 0.0), (30, 100.0, 0.0, 400.0, 200.0)], schema
    )
    assert collect_sorted_tuples(forecast.compute_accuracy(backtest_df)) == [
        (30, "model", 2, 1, 0.5, -0.5, 1.0),
        (30, "rep_weighted", 2, 1, 1.0, -1.0, None),
        (30, "run_rate", 2, 1, 1.0, 1.0, pytest.approx(0.9)),
        *[
            (90, method, 0, 0, None, None, None)
            for method in ("model", "rep_weighted", "run_rate")
        ],
    ]

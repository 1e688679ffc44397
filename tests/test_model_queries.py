"""Compare queries that use a logistic model with a reference model fitted on the reference SQL features and labels."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from dealwright.queries import forecasting, lead_model, overview
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.textbook import ReferenceModels

# Map each score factor to its space-separated model features.
LEAD_FACTORS = {
    name: name for name in ("source", "industry", "size_band", "region", "seniority")
} | {
    "customer": "is_existing_customer",
    "job_title": "job_title_missing",
    "age": "age_log",
    "rep_effort": "touches_log days_since_touch",
    "engagement": "responses_log responses_7d_log days_since_response meetings_log",
}
DEAL_FACTORS = {
    "stage": "stage stage_order",
    "buyer_engagement": "buyer_responses_30d responses_total_log meetings_total days_since_response",
    "rep_activity": "activities_7d activities_30d days_since_activity",
    "deal_age": "age_log days_in_stage_log",
    "close_date": "days_to_close is_close_date_past close_date_pushes",
    "deal_size": "amount_log amount_missing product_tier",
    "company": "industry size_band region",
    "lead_source": "source deal_type",
    "owner_record": "rep_win_rate rep_closed_log",
}


@pytest.fixture(scope="module")
def leads(plain) -> ReferenceModels:
    return ReferenceModels(plain, "lead")


@pytest.fixture(scope="module")
def deals(plain) -> ReferenceModels:
    return ReferenceModels(plain, "deal")


def test_lead_effects_and_highlights_match_reference(ask, leads):
    assert dict(ask(lead_model.lead_score_drivers).collect()) == pytest.approx(
        leads.model.effects.to_dict(), abs=1e-3
    )

    highlights = ask(lead_model.lead_driver_highlights).orderBy("position").collect()
    ranked_features = leads.model.effects.sort_values(ascending=False).index.tolist()
    assert [row.feature for row in highlights] == ranked_features[:6] + ranked_features[
        -6:
    ]
    assert [(row.position, row.side) for row in highlights] == list(
        enumerate(["top"] * 6 + ["bottom"] * 6, start=1)
    )


def test_lead_reasons(ask, leads):
    expected = leads.contributions(LEAD_FACTORS, weighted=False)
    reasons = ask(lead_model.lead_score_reasons).collect()
    assert Counter(reason.lead_id for reason in reasons) == dict.fromkeys(
        expected.index, 3
    )
    for reason in reasons:
        by_factor = expected.loc[reason.lead_id]
        assert reason.contribution == pytest.approx(by_factor[reason.factor], abs=1e-3)
        assert abs(reason.contribution) == pytest.approx(
            by_factor.abs().nlargest(3).iloc[reason.reason_rank - 1], abs=1e-3
        )
        assert reason.detail
        assert ";" not in reason.detail


def test_top_leads_and_grades(ask, leads, plain):
    scores = pd.Series(100 * leads.model.chances(leads.today), leads.today.index).round(
        1
    )
    grades = pd.cut(scores, [0, 12, 25, 40, 101], right=False, labels=list("DCBA"))
    assert dict(ask(overview.lead_grade_counts).collect()) == Counter(grades)

    owned_ids = plain.run(
        "SELECT lead_id FROM leads JOIN sales_reps ON rep_id = owner_rep_id"
    )["lead_id"].to_pylist()
    expected = (
        scores[scores.index.isin(owned_ids)]
        .sort_index()
        .sort_values(ascending=False, kind="stable")[:15]
    )
    top_leads = ask(overview.top_leads).orderBy("position").collect()
    assert [(lead.lead_id, lead.score) for lead in top_leads] == list(expected.items())
    assert {len(lead.top_reasons) for lead in top_leads} == {3}
    assert {reason[:2] for lead in top_leads for reason in lead.top_reasons} == {
        "+ ",
        "- ",
    }


def test_arrival_lift(ask, leads):
    arrivals = leads.tested().query("snapshot_date == created_date")
    threshold = arrivals.chance.quantile(0.8)
    base_rate = arrivals.label.mean()
    top_labels = arrivals.label[arrivals.chance >= threshold]
    auc = brute_force.auc(arrivals.label, arrivals.chance)
    expected = (
        len(arrivals),
        base_rate,
        auc,
        threshold,
        len(top_labels),
        top_labels.mean(),
        top_labels.mean() / base_rate,
    )
    assert tuple(ask(lead_model.lead_arrival_lift).first()) == pytest.approx(
        expected, abs=1e-3
    )


def test_forecast_accuracy(ask, plain):
    reference_sql = """
        SELECT horizon_days, method, count(*) AS forecasts, count(nullif(actual_usd, 0)) AS rated_forecasts,
            avg(abs(usd / nullif(actual_usd, 0) - 1)) AS mape, avg(usd / nullif(actual_usd, 0) - 1) AS bias,
            quantile_cont(abs(actual_usd - usd) / nullif(usd, 0), 0.8) AS range_80
        FROM backtest
        UNPIVOT (usd FOR method IN (forecast_usd AS model, rep_weighted_usd AS rep_weighted, run_rate_usd AS run_rate))
        GROUP BY ALL"""
    backtest = ask(forecasting.forecast_backtest)
    assert_same_rows(
        ask(forecasting.forecast_accuracy), plain.run(reference_sql, backtest=backtest)
    )

"""Tests that run each step in isolation on its own analysis and compare it with reference values computed here."""

import json

import numpy as np
import pandas as pd
import pytest
from dealwright.queries import forecasting
from tests.support import brute_force
from tests.support.exports import TODAY, generate_edge_case_tables, day, write_export
from tests.support.textbook import ReferenceModels


@pytest.fixture(scope="module")
def textbooks(plain) -> dict[str, ReferenceModels]:
    return {entity: ReferenceModels(plain, entity) for entity in ("lead", "deal")}


def measures(predictions: pd.DataFrame) -> dict[str, float]:
    return {
        "auc": brute_force.auc(
            predictions.label, predictions.chance, predictions.weight
        ),
        "log_loss": brute_force.log_loss(
            predictions.label, predictions.chance, predictions.weight
        ),
        "brier": np.average(
            (predictions.chance - predictions.label) ** 2, weights=predictions.weight
        ),
    }


def predict_percentages(reference: ReferenceModels) -> pd.Series:
    return pd.Series(
        100 * reference.model.chances(reference.today), reference.today.index
    )


@pytest.fixture(scope="module")
def forecasts(plain, textbooks) -> dict[int, float]:
    """Return the expected revenue per horizon from today's open deals plus new deals."""
    amounts, new_deals = (
        plain.result(name)
        .to_pandas()
        .query("forecast_date == @TODAY")
        .set_index("horizon_days")
        for name in ("deal_expected_amounts", "new_deal_revenue_estimates")
    )
    return {
        horizon: textbooks["deal"]
        .chances_within(horizon, TODAY)[group.deal_id]
        .to_numpy()
        @ group.expected_amount
        + new_deals.new_deals_usd[horizon]
        for horizon, group in amounts.groupby("horizon_days")
    }


def test_future_outcomes_do_not_leak_into_earlier_forecasts(spark, ask, tmp_path):
    def to_indexed_pandas(backtest_df) -> pd.DataFrame:
        return (
            backtest_df.drop("window_end")
            .toPandas()
            .set_index(["forecast_date", "horizon_days"])
            .sort_index()
        )

    baseline = to_indexed_pandas(ask(forecasting.forecast_backtest))
    cutoff = baseline.index[len(baseline) // 2][0]
    tables = generate_edge_case_tables()
    for deal in tables["deals"]:
        if deal.get("closed_at") and deal["closed_at"].date() > cutoff:
            deal["is_won"] = not deal.get("is_won")
    flipped = to_indexed_pandas(
        forecasting.forecast_backtest(spark, write_export(tmp_path, **tables))
    )

    actual, expected = (
        pdf.loc[:cutoff].drop(columns="actual_usd").to_numpy()
        for pdf in (flipped, baseline)
    )
    assert actual == pytest.approx(expected, rel=1e-12)
    assert flipped.open_deals_usd.tolist() != pytest.approx(
        baseline.open_deals_usd.tolist()
    )

"""Tests for how the forecast reads open deals and joins them to typical deal amounts."""

from unittest.mock import patch

from dealwright.operators import forecast
from dealwright.plans import base, deals, revenue
from dealwright.sources.scratch import materialize


def test_open_deals_are_not_shuffled_by_tier_and_day(shared_analysis, capsys):
    snapshots_df = materialize(base.deal_days(shared_analysis))
    revenue.expected_amounts(
        shared_analysis,
        snapshots_df,
        forecast.get_current_forecast_days(shared_analysis.as_of),
    ).explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "hashpartitioning" in line
    ]
    assert not [line for line in shuffles if "product_tier" in line]


def test_current_forecast_reads_open_deals_from_export_date_snapshot(shared_analysis):
    with patch.object(
        forecast, "open_deals", wraps=forecast.open_deals
    ) as open_deals_spy:
        deal_revenue_df = revenue._current_expected_revenue(shared_analysis)
    open_deals_df = deals.rows_to_score(shared_analysis)
    assert set(open_deals_spy.call_args.args[0].inputFiles()) == set(
        open_deals_df.inputFiles()
    )
    assert deal_revenue_df.count() == 2 * open_deals_df.count() > 0

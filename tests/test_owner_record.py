"""Test that owner statistics are joined without a broadcast, so each task holds only its own partition of deals."""

from dealwright.plans import base
from dealwright.plans.analysis import Analysis
from tests.support.compare import collect_sorted_tuples
from tests.support.exports import timestamp_days_ago, day, write_export


def test_states_end_at_deal_close_and_plan_has_no_broadcast(spark, tmp_path, capsys):
    won_fields = {"stage": "Closed Won", "is_closed": True, "is_won": True}
    export = write_export(
        tmp_path,
        deals=[
            {"deal_id": 1, "closed_at": timestamp_days_ago(6), **won_fields},
            {"deal_id": 2, "closed_at": timestamp_days_ago(3), **won_fields},
            {"deal_id": 3},
        ],
        deal_stage_history=[
            {"history_id": deal_id, "deal_id": deal_id} for deal_id in (1, 2, 3)
        ],
    )
    states_df = base.recorded_day_states(Analysis.of(spark, export)).select(
        "deal_id", "change_date", "rep_won_deals"
    )
    assert collect_sorted_tuples(states_df) == [
        (1, day(10), 0),
        (2, day(10), 0),
        (2, day(6), 1),
        (3, day(10), 0),
        (3, day(6), 1),
        (3, day(3), 2),
    ]
    states_df.explain()
    assert "Broadcast" not in capsys.readouterr().out

"""Tests for the funnel, stage transitions and open value bridge against hand-calculated results."""

import random
from itertools import groupby, pairwise

import pytest

from dealwright.operators import change_log
from dealwright.queries import movement
from dealwright.sources.export import Export
from tests.support.compare import collect_sorted_tuples
from tests.support.exports import TODAY, timestamp_days_ago, write_export


def logged(*changes: tuple[int, int, str, float | None]) -> list[dict]:
    """Build stage history rows with sequential IDs from (deal_id, days_ago, stage, amount) tuples."""
    return [
        {
            "history_id": history_id,
            "deal_id": deal_id,
            "changed_at": timestamp_days_ago(days_ago),
            "to_stage": stage,
            "amount_usd": amount,
        }
        for history_id, (deal_id, days_ago, stage, amount) in enumerate(changes)
    ]


def closed(
    deal_id: int,
    created_days_ago: int,
    closed_days_ago: int,
    is_won: bool = True,
    **overrides
) -> dict:
    outcome = {
        "stage": "Closed Won" if is_won else "Closed Lost",
        "is_closed": True,
        "is_won": is_won,
    }
    return (
        {
            "deal_id": deal_id,
            "created_at": timestamp_days_ago(created_days_ago),
            "closed_at": timestamp_days_ago(closed_days_ago),
        }
        | outcome
        | overrides
    )


@pytest.mark.parametrize(
    "query",
    [
        movement.lead_to_revenue_funnel,
        movement.stage_transitions,
        movement.open_value_bridge,
    ],
)
def test_empty_export_returns_no_rows(spark, empty_export, query):
    assert query(spark, empty_export).isEmpty()


def test_funnel_attributes_deal_once_and_counts_only_activities_since_lead_creation(
    spark, tmp_path
):
    leads = [
        {"lead_id": 1, "status": "Nurture", "converted_deal_id": 7},
        {"lead_id": 2, "status": "Converted", "converted_deal_id": 7},
        {"lead_id": 3, "status": "Converted", "converted_deal_id": 8},
        {
            "lead_id": 4,
            "status": "Converted",
            "converted_deal_id": 7,
            "source": "event",
        },
    ]
    events = [
        (1, 11, "outbound"),
        (1, 7, "outbound"),
        (2, 10, "outbound"),
        (2, 0, "inbound"),
    ]
    out_of_range_events = [(3, 11, "inbound"), (4, -1, "outbound"), (4, -1, "inbound")]
    activities = [
        {
            "activity_id": activity_id,
            "lead_id": lead_id,
            "activity_at": timestamp_days_ago(days_ago),
            "direction": direction,
        }
        for activity_id, (lead_id, days_ago, direction) in enumerate(
            events + out_of_range_events
        )
    ]
    deals = [closed(7, 9, 3, amount_usd=900.0), closed(8, 20, 12)]
    export = write_export(tmp_path, leads=leads, activities=activities * 2, deals=deals)
    assert collect_sorted_tuples(movement.lead_to_revenue_funnel(spark, export)) == [
        ("2025-06", "event", 1, 0, 0, 1, 0, 0, 0, None, None),
        ("2025-06", "inbound", 3, 2, 1, 2, 2, 900, 300, 1.5, 2.5),
    ]


def test_stage_intervals_follow_log_order_and_end_on_export_date(spark, tmp_path):
    history = logged(
        (1, 20, "Demo", None),
        (1, 18, "Demo", None),
        (1, 15, "On Hold", None),
        (1, 17, "Demo", None),
        (1, 7, "On Hold", None),
        (1, -2, "Closed Won", None),
        (2, 4, "Demo", None),
    )
    export = write_export(
        tmp_path, deal_stage_history=history * 2, deals=[closed(1, 20, -2)]
    )
    assert collect_sorted_tuples(movement.stage_transitions(spark, export)) == [
        ("Demo", "Demo", 1, 1, 0, 1 / 3, 4),
        ("Demo", "On Hold", 2, 1, 1, 2 / 3, 7.5),
        ("On Hold", "Demo", 1, 1, 1, 0.5, 0),
        ("On Hold", "On Hold", 1, 1, 1, 0.5, 7),
    ]


@pytest.mark.parametrize("blocks", [1, 7, 90])
def test_stage_intervals_are_independent_of_log_partitioning(
    spark, tmp_path, many_partitions, blocks
):
    rng = random.Random(3)
    runs = [
        (rng.choice([1, 1, 1, 2, 3]), rng.choice("ABC"), rng.choice([1, 1, 1, 2, 25]))
        for _ in range(120)
    ]
    changes = [
        (deal_id, rng.randrange(60), stage, None)
        for deal_id, stage, length in runs
        for _ in range(length)
    ]
    expected = []
    for deal_id in (1, 2, 3):
        deal_changes = [
            (stage, days_ago)
            for change_deal_id, days_ago, stage, _ in changes
            if change_deal_id == deal_id
        ]
        stage_starts = [
            next(run) for _, run in groupby(deal_changes, key=lambda change: change[0])
        ]
        for (stage, days_ago), (next_stage, next_days_ago) in pairwise(
            [*stage_starts, (stage_starts[-1][0], 0)]
        ):
            expected.append(
                (deal_id, stage, next_stage, max(days_ago - next_days_ago, 0))
            )

    rows = logged(*changes)
    history_df = Export(
        spark, write_export(tmp_path, deal_stage_history=rows + rows[::5])
    ).table("deal_stage_history")
    assert collect_sorted_tuples(change_log.stays(history_df, TODAY, blocks)) == sorted(
        expected
    )


def test_bridge_carries_closing_balances_forward_and_includes_empty_months(
    spark, tmp_path
):
    deals = [
        closed(1, 160, 149),
        closed(2, 160, 155, is_won=False),
        {"deal_id": 3, "created_at": timestamp_days_ago(40)},
    ]
    history = logged(
        (1, 160, "Demo", None),
        (1, 152, "Demo", 100.0),
        (2, 160, "Demo", 50.0),
        (2, 157, "Demo", 20.0),
        (3, 40, "Demo", 7.0),
        (3, 5, "On Hold", 9.0),
    )
    export = write_export(
        tmp_path, accounts=[{"account_id": 1}], deals=deals, deal_stage_history=history
    )
    bridge_rows = movement.open_value_bridge(spark, export).orderBy("month").collect()
    assert [
        {name: value for name, value in row.asDict().items() if value}
        for row in bridge_rows
    ] == [
        {
            "month": "2025-01",
            "added_deals": 2,
            "added_usd": 50,
            "raised_usd": 100,
            "lowered_usd": 30,
        }
        | {"lost_deals": 1, "lost_usd": 20, "closing_deals": 1, "closing_usd": 100},
        {
            "month": "2025-02",
            "opening_deals": 1,
            "opening_usd": 100,
            "won_deals": 1,
            "won_usd": 100,
        },
        {"month": "2025-03"},
        {"month": "2025-04"},
        {
            "month": "2025-05",
            "added_deals": 1,
            "added_usd": 7,
            "closing_deals": 1,
            "closing_usd": 7,
        },
        {
            "month": "2025-06",
            "opening_deals": 1,
            "opening_usd": 7,
            "other_deals": 1,
            "other_usd": 7,
        },
    ]


def test_bridge_reconciles_opening_and_closing_balances(spark, awkward_export):
    for row in movement.open_value_bridge(spark, awkward_export).collect():
        gross_usd = row.opening_usd + row.added_usd + row.raised_usd
        assert gross_usd == pytest.approx(
            row.lowered_usd
            + row.won_usd
            + row.lost_usd
            + row.other_usd
            + row.closing_usd
        )
        exited_deals = row.won_deals + row.lost_deals + row.other_deals
        assert row.opening_deals + row.added_deals - exited_deals == row.closing_deals

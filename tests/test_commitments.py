"""Tests for quota attainment and close-date accuracy against hand-calculated results."""

from datetime import date, datetime

import pytest

from dealwright.queries import targets
from tests.support.compare import collect_sorted_tuples
from tests.support.exports import timestamp_days_ago, day, write_export

CLOSED_WON_FIELDS = {"stage": "Closed Won", "is_closed": True, "is_won": True}


@pytest.mark.parametrize(
    "query", [targets.rep_quota_attainment, targets.close_date_accuracy]
)
def test_empty_export_returns_no_rows(spark, empty_export, query):
    assert query(spark, empty_export).isEmpty()


def test_only_current_quarter_won_and_due_deals_count_towards_prorated_quota(
    spark, tmp_path
):
    reps = [
        {"rep_id": 1, "annual_quota_usd": 400.0},
        {"rep_id": 2, "annual_quota_usd": 400.0, "hire_date": date(2025, 2, 15)},
        {"rep_id": 3},
        {"rep_id": 4, "annual_quota_usd": 400.0, "is_active": False},
    ]
    deals = [
        CLOSED_WON_FIELDS | {"amount_usd": 60.0, "closed_at": datetime(2025, 1, 1)},
        CLOSED_WON_FIELDS
        | {"amount_usd": 1e6, "closed_at": datetime(2024, 12, 31, 23, 59)},
        CLOSED_WON_FIELDS | {"amount_usd": 1e6, "closed_at": datetime(2025, 3, 2)},
        CLOSED_WON_FIELDS
        | {
            "amount_usd": 75.0,
            "closed_at": datetime(2025, 3, 1, 23, 59),
            "owner_rep_id": 2,
        },
        {"amount_usd": 120.0, "expected_close_date": date(2025, 3, 31)},
        {"expected_close_date": date(2025, 3, 1)},
        {"amount_usd": 1e6, "expected_close_date": date(2025, 2, 28)},
        {"amount_usd": 1e6, "expected_close_date": date(2025, 4, 1)},
    ]
    export = write_export(
        tmp_path,
        export_info=[{"data_through": date(2025, 3, 1)}],
        sales_reps=reps,
        deals=[deal | {"deal_id": deal_id} for deal_id, deal in enumerate(deals)],
    )
    assert collect_sorted_tuples(
        targets.rep_quota_attainment(spark, export).drop("name", "region")
    ) == [
        (1, 100, 1, 60, 2, 120, 0.6, 40, 3),
        (2, 50, 1, 75, 0, 0, 1.5, 0, None),
        (3, None, 0, 0, 0, 0, None, None, None),
    ]


def test_compares_first_expected_close_date_per_stage_with_actual_close_date(
    spark, tmp_path
):
    estimates = [
        (1, "Demo", 12),
        (1, "Proposal", 2),
        (1, "Demo", 2),
        (1, "On Hold", 9),
        (2, "Demo", 2),
        (3, "Demo", 50),
    ]
    history = [
        {
            "history_id": history_id,
            "deal_id": deal_id,
            "to_stage": stage,
            "expected_close_date": day(days_ago),
        }
        for history_id, (deal_id, stage, days_ago) in enumerate(estimates)
    ]
    deals = [
        CLOSED_WON_FIELDS | {"deal_id": 1, "closed_at": timestamp_days_ago(2)},
        CLOSED_WON_FIELDS | {"deal_id": 2, "closed_at": timestamp_days_ago(2)},
        {"deal_id": 3},
    ]
    accuracy_df = targets.close_date_accuracy(
        spark, write_export(tmp_path, deals=deals, deal_stage_history=history * 2)
    )
    assert collect_sorted_tuples(accuracy_df) == [
        ("Demo", True, 2, 0.5, 5, pytest.approx(9)),
        ("Proposal", True, 1, 1, 0, 0),
    ]

"""Tests for the point-in-time tables, with manually computed expected values."""

import pytest

from dealwright import cli
from dealwright.operators import deal_scores, lead_scores
from dealwright.queries import history
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.exports import (
    TODAY,
    timestamp_days_ago,
    generate_edge_case_tables,
    day,
    write_export,
)


def index_by_days_ago(snapshots_df, *columns):
    return {
        (TODAY - row[0]).days: row[1:]
        for row in collect_sorted_tuples(snapshots_df, "snapshot_date", *columns)
    }


def test_rolling_counts_use_seven_and_thirty_day_windows(spark, tmp_path):
    reply = {
        "activity_id": 1,
        "deal_id": 1,
        "activity_at": timestamp_days_ago(35),
        "direction": "inbound",
    }
    before_creation = {
        "activity_id": 2,
        "deal_id": 1,
        "activity_at": timestamp_days_ago(41),
    }
    export = write_export(
        tmp_path,
        deals=[{"deal_id": 1, "created_at": timestamp_days_ago(40)}],
        activities=[reply, before_creation, reply],
    )
    columns = (
        "activities_7d",
        "activities_30d",
        "activities_total",
        "days_since_buyer_response",
    )
    engagement = index_by_days_ago(
        history.deal_daily_engagement(spark, export), *columns
    )
    assert len(engagement) == 41
    assert [engagement[days_ago] for days_ago in (40, 35, 29, 28, 6, 5)] == [
        (0, 0, 0, None),
        (1, 1, 1, 0),
        (1, 1, 1, 6),
        (0, 1, 1, 7),
        (0, 1, 1, 29),
        (0, 0, 1, 30),
    ]


def test_daily_state_handles_cleared_amounts_and_unknown_stages(spark, tmp_path):
    stage_history = [
        {"history_id": 1, "changed_at": timestamp_days_ago(9), "amount_usd": 500.0},
        {
            "history_id": 2,
            "changed_at": timestamp_days_ago(4),
            "change_type": "stage_change",
            "to_stage": "On Hold",
        },
        {
            "history_id": 3,
            "changed_at": timestamp_days_ago(3),
            "change_type": "close_date_change",
            "amount_usd": 700.0,
        },
        {
            "history_id": 4,
            "changed_at": timestamp_days_ago(3),
            "change_type": "stage_change",
            "to_stage": "Demo",
        },
        {"history_id": 5, "deal_id": 2, "changed_at": timestamp_days_ago(5)},
    ]
    deals = [
        {
            "deal_id": 1,
            "created_at": timestamp_days_ago(5),
            "closed_at": timestamp_days_ago(1),
        },
        {
            "deal_id": 2,
            "created_at": timestamp_days_ago(5),
            "closed_at": timestamp_days_ago(5),
        },
    ]
    state_df = history.deal_daily_state(
        spark, write_export(tmp_path, deals=deals, deal_stage_history=stage_history)
    )
    assert collect_sorted_tuples(
        state_df,
        "snapshot_date",
        "deal_id",
        "stage",
        "amount_usd",
        "close_date_pushes",
        "days_in_stage",
    ) == [
        (day(5), 1, "Prospecting", 500.0, 0, 4),
        (day(3), 1, "Demo", None, 1, 0),
        (day(2), 1, "Demo", None, 1, 1),
    ]


@pytest.mark.parametrize(
    "snapshots", [history.deal_daily_snapshots, history.lead_daily_snapshots]
)
def test_future_events_do_not_change_earlier_snapshots(
    spark, awkward_export, tmp_path, snapshots
):
    cutoff = day(150)
    tables = generate_edge_case_tables()
    for table, timestamp_col in (
        ("activities", "activity_at"),
        ("deal_stage_history", "changed_at"),
    ):
        tables[table] = [
            row for row in tables[table] if row[timestamp_col].date() <= cutoff
        ]
    # The two dropped columns are computed in change log order, where a backdated row may follow a later one.
    truncated_df, full_df = (
        snapshots(spark, export)
        .filter(f"snapshot_date <= '{cutoff}'")
        .drop("close_date_pushes", "days_in_stage")
        for export in (write_export(tmp_path, **tables), awkward_export)
    )
    assert_same_rows(truncated_df, full_df)


@pytest.mark.parametrize("inputs", [deal_scores.INPUTS, lead_scores.INPUTS])
def test_features_exclude_outcomes_and_rep_probability(inputs):
    feature_sql = " ".join([*inputs.categories, *inputs.numbers.values()])
    assert "outcome_" not in feature_sql
    assert "probability" not in feature_sql


@pytest.mark.parametrize("model", [deal_scores, lead_scores])
def test_every_feature_belongs_to_exactly_one_factor(model):
    factor_features = [name for factor in model.FACTORS for name in factor.inputs]
    assert sorted(factor_features) == sorted(
        [*model.INPUTS.categories, *model.INPUTS.numbers]
    )


def test_next_day_export_is_merged_into_existing_snapshots(spark, tmp_path, capsys):
    unchanged = {
        "accounts": [{"account_id": 1}],
        "contacts": [{"contact_id": 1}],
        "leads": [{"lead_id": 1}],
        "deal_stage_history": [{"history_id": 1}],
    }
    yesterday = {"export_info": [{"data_through": day(1)}], "deals": [{"deal_id": 1}]}
    today = {
        "deals": [
            {"deal_id": 1, "closed_at": timestamp_days_ago(3), "is_closed": True}
        ],
        "activities": [
            {"activity_id": 1, "lead_id": 1, "activity_at": timestamp_days_ago(2)}
        ],
    }
    for name, tables in (("yesterday", yesterday), ("today", today)):
        export = write_export(tmp_path / name, **unchanged, **tables)
        assert cli.main(["merge-snapshots", export, str(tmp_path / "output")]) == 0
    assert capsys.readouterr().out.splitlines() == [
        "deal_daily_snapshots: 10 inserted",
        "lead_daily_snapshots: 10 inserted",
        "deal_daily_snapshots: 3 deleted, 7 updated",
        "lead_daily_snapshots: 1 inserted, 2 updated",
    ]

"""Test the physical plan properties that let jobs scale to large, skewed tables."""

import re

import pytest

from dealwright.operators import change_log, contacts, deal_snapshots, labels
from dealwright.operators.joins import lookup_join
from dealwright.operators.ordering import with_ranks
from dealwright.queries import (
    briefing,
    checks,
    cleaning,
    deal_model,
    history,
    lead_model,
    movement,
    next_steps,
    overview,
)
from tests.support.exports import TODAY

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SMALL_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        size
        for _, size in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_lookup_join_to_aggregate_splits_hot_key_unlike_plain_join(spark, configure):
    configure(LARGE_DATA_CONF | SMALL_SKEW_THRESHOLDS)
    df = spark.range(0, 90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    min_df = df.groupBy("key").min("value").toDF("key", "lowest")
    assert max_partition_share(df.join(min_df, "key").filter("value >= lowest")) > 1 / 3
    assert (
        max_partition_share(
            lookup_join(df, min_df, "key", "inner").filter("value >= lowest")
        )
        < 0.1
    )


def test_contact_deduplication_avoids_skew_for_large_duplicate_group(spark, configure):
    configure(LARGE_DATA_CONF | {"spark.sql.adaptive.skewJoin.enabled": "false"})
    contacts_df = spark.range(9000).selectExpr(
        "id AS contact_id",
        "0L AS account_id",
        "if(id % 3 = 0, NULL, string(id)) AS first_name",
        "first_name AS last_name",
        "TIMESTAMP_NTZ'2025-01-01' AS created_at",
    )
    mapping_df = contacts.build_master_mapping(contacts_df)
    assert max_partition_share(mapping_df) < 0.1
    assert mapping_df.filter("master_contact_id = 0").count() == 3000


def test_change_log_blocks_avoid_skew_despite_outlier_id(spark, configure):
    configure(LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "64"})
    log_df = spark.range(9000).selectExpr(
        "if(id = 0, shiftleft(1L, 62), id) AS history_id",
        "if(id % 3 = 0, 0, id) AS deal_id",
        "TIMESTAMP_NTZ'2025-01-01' AS changed_at",
        *(
            f"'any' AS {column}"
            for column in ("change_type", "to_stage", *change_log.STATE_COLUMNS[1:])
        ),
    )
    assert max_partition_share(change_log.split_into_blocks(log_df)) < 0.1


def test_stage_intervals_avoid_skew_for_deal_with_many_transitions(spark, configure):
    configure(LARGE_DATA_CONF)
    log_df = spark.range(9000).selectExpr(
        "id AS history_id",
        "if(id % 3 = 0, 0, id) AS deal_id",
        "TIMESTAMP_NTZ'2025-01-01' AS changed_at",
        "string(id % 2) AS to_stage",
    )
    intervals_df = change_log.stays(log_df, TODAY)
    assert max_partition_share(intervals_df) < 0.1
    assert intervals_df.filter("stage != next_stage").count() == 2999


def test_owner_stats_join_avoids_skew_for_rep_with_many_deals(spark, configure):
    configure(LARGE_DATA_CONF | {"spark.sql.adaptive.skewJoin.enabled": "false"})
    deals_df = spark.range(9000).selectExpr(
        "id AS deal_id",
        "if(id % 3 = 0, 0, id) AS owner_rep_id",
        "true AS is_closed",
        "true AS is_won",
        *(
            f"DATE'2025-01-01' AS {column}"
            for column in ("change_date", "closed_date", "last_day")
        ),
    )
    states_df = deals_df.select("deal_id", "change_date", "owner_rep_id")
    assert (
        max_partition_share(
            deal_snapshots.build_states_with_owner_stats(states_df, deals_df, deals_df)
        )
        < 0.1
    )


def test_owner_stats_join_does_not_broadcast_rep_histories(spark, capsys):
    deals_df = spark.range(900).selectExpr(
        "id AS deal_id",
        "id % 9 AS owner_rep_id",
        "true AS is_closed",
        "true AS is_won",
        *(
            f"DATE'2025-01-01' + int(id DIV 9) AS {column}"
            for column in ("change_date", "closed_date", "last_day")
        ),
    )
    states_df = deals_df.select("deal_id", "change_date", "owner_rep_id")
    result_df = deal_snapshots.build_states_with_owner_stats(
        states_df, deals_df, deals_df
    )
    wins = {row.deal_id: row.rep_won_deals for row in result_df.collect()}
    assert wins == {deal_id: deal_id // 9 + 1 for deal_id in range(900)}
    result_df.explain()
    assert set(re.findall(r"(\w+Join) .*salt", capsys.readouterr().out)) == {
        "SortMergeJoin"
    }


def test_owner_stats_and_label_weights_share_one_shuffle(spark, configure, plan_of):
    configure(LARGE_DATA_CONF | {"spark.sql.adaptive.skewJoin.enabled": "false"})
    snapshots_df = spark.range(9000).selectExpr(
        "id DIV 10 AS deal_id",
        "0L AS owner_rep_id",
        "int(id % 10) AS days_since_created",
        "DATE'2024-01-01' + days_since_created AS snapshot_date",
        "true AS outcome_is_won",
        "DATE'2024-01-11' AS outcome_closed_date",
    )
    states_df = spark.range(900).selectExpr(
        "id AS deal_id",
        "DATE'2024-01-01' AS change_date",
        "10L AS rep_closed_deals",
        "7L AS rep_won_deals",
    )
    labelled_df = labels.with_labels(
        deal_snapshots.with_owner_stats(snapshots_df, states_df),
        labels.DEAL_LABEL_RULE,
        TODAY,
    )
    assert plan_of(labelled_df).count("hashpartitioning") == 1
    assert (
        max_partition_share(labelled_df.filter("rep_win_rate = 0.5 AND weight = 0.1"))
        < 0.1
    )


def test_ranking_avoids_skew_for_single_rep_with_tied_priorities(spark, configure):
    configure(LARGE_DATA_CONF)
    actions_df = spark.range(9000).selectExpr("id", "7 AS owner", "0D AS priority")
    ranked_df = with_ranks(actions_df, ["priority", "id"], {"rank": ["owner"]}).filter(
        "rank = id + 1"
    )
    assert max_partition_share(ranked_df) < 0.2
    assert ranked_df.count() == 9000


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_deals,
        deal_model.deal_features,
        lead_model.lead_features,
        checks.orphan_references,
    ],
)
def test_plan_has_no_cross_join_broadcast_single_partition_or_udf(
    spark, sample_export, configure, plan_of, query
):
    configure(LARGE_DATA_CONF)
    plan = plan_of(query(spark, sample_export)).split("===== Subqueries")[0]
    assert not re.findall("Cartesian|Broadcast|SinglePartition|Python|MapInArrow", plan)


@pytest.mark.parametrize(
    "query",
    [
        history.deal_daily_snapshots,
        history.lead_daily_snapshots,
        history.rep_track_record,
        deal_model.deal_features,
        deal_model.deal_training_labels,
    ],
)
def test_date_ranges_are_exploded_after_last_shuffle(
    spark, sample_export, configure, plan_of, query
):
    configure(LARGE_DATA_CONF)
    nodes_from_root = re.findall(
        "Generate|Exchange", plan_of(query(spark, sample_export))
    )
    assert nodes_from_root[0] == "Generate"


@pytest.mark.parametrize(
    "query",
    [
        history.month_end_open_deals,
        checks.open_set_reconciliation,
        briefing.briefing_refresh_plan,
        next_steps.customer_actions,
    ],
)
def test_point_in_time_queries_explode_only_requested_dates(
    spark, sample_export, plan_of, query
):
    plan = plan_of(query(spark, sample_export))
    assert "explode(wanted_days" in plan
    assert "explode(sequence(0" not in plan


def test_value_bridge_skips_daily_snapshots_and_scans_change_log_once(
    spark, sample_export, plan_of
):
    plan = plan_of(movement.open_value_bridge(spark, sample_export))
    assert "snapshot_date" not in plan
    assert plan.count("deal_stage_history.parquet") == 1


def test_queries_prune_scans_and_push_down_filters(spark, sample_export, plan_of):
    assert "activities.parquet" not in plan_of(
        history.month_end_open_deals(spark, sample_export)
    )
    bookings_plan = plan_of(overview.monthly_bookings(spark, sample_export))
    assert "EqualTo(is_won,true)" in bookings_plan
    assert (
        "struct<stage:string,amount_usd:double,closed_at:timestamp_ntz,is_won:boolean>"
        in bookings_plan
    )

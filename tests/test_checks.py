"""Tests that valid data passes the data quality checks and each type of violation fails the matching check."""

import pytest

from dealwright import cli
from dealwright.operators.checks import (
    DataChecksFailedError,
    CheckResults,
    run_quality_checks,
    check_primary_keys,
)
from dealwright.plans import base
from dealwright.plans.analysis import Analysis
from dealwright.sources.scratch import materialize, create_local_df
from tests.support.compare import collect_sorted_tuples
from tests.support.exports import write_export


@pytest.fixture(scope="module")
def sound_export(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("sound"),
        sales_reps=[{"rep_id": 1}],
        accounts=[{"account_id": 1}],
        contacts=[{"contact_id": 1}],
        leads=[{"lead_id": 1}],
        deals=[{"deal_id": 1}],
        deal_stage_history=[{"history_id": 1}],
        activities=[{"activity_id": 1, "deal_id": 1}] * 2,
    )


def test_valid_data_passes_all_checks(spark, sound_export, capsys):
    assert cli.main(["check", sound_export]) == 0
    assert capsys.readouterr().out.count("passed") == 26


def test_detects_violations_normally_removed_by_cleaning(spark, sound_export):
    analysis = Analysis.of(spark, sound_export)
    deal_days_df = materialize(base.deal_days(analysis))
    lead_days_df = materialize(base.lead_days(analysis))
    tables = {
        "sales_reps": analysis.raw("sales_reps"),
        "accounts": analysis.raw("accounts"),
        "contacts": analysis.raw("contacts").limit(0),
        "leads": base.tidy_leads(analysis),
        "deals": base.tidy_deals(analysis),
        "deal_stage_history": base.clean_deal_history(analysis),
        "activities": analysis.raw("activities").selectExpr(
            "*", "date(activity_at) AS activity_date"
        ),
    }
    shifted_leads_df = lead_days_df.withColumn(
        "snapshot_date", lead_days_df.snapshot_date + 2
    )
    assert run_quality_checks(
        tables, deal_days_df.union(deal_days_df), shifted_leads_df, analysis.as_of
    ).failures == {
        "key:activities": 1,
        "link:leads.contact_id": 1,
        "deal_snapshots_unique": 11,
        "lead_snapshots_open": 2,
    }


def test_null_key_counts_as_missing_and_not_distinct(spark):
    deals_df = create_local_df(spark, [(1,), (1,), (2,), (None,)], "deal_id bigint")
    assert collect_sorted_tuples(check_primary_keys({"deals": deals_df})) == [
        ("deals", "deal_id", 4, 2, 1, 3, False)
    ]


def test_counts_distinct_keys_across_full_bigint_range(spark):
    ids = [-(2**63), *range(-130, 130), 2**32, 2**63 - 1]
    [result] = check_primary_keys(
        {"deals": create_local_df(spark, zip(ids), "deal_id bigint")}
    ).collect()
    assert (result.distinct_keys, result.passed) == (len(ids), True)


def test_enforce_reports_every_failed_check():
    CheckResults({"future": 0}).enforce()
    with pytest.raises(
        DataChecksFailedError, match=r"^future \(2 rows\), change_log \(3 rows\)$"
    ):
        CheckResults({"future": 2, "key:deals": 0, "change_log": 3}).enforce()

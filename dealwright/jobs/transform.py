"""Step 2: write the cleaned tables and daily snapshots, then run data quality checks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from dealwright.jobs.reporting import report
from dealwright.operators import change_log, deal_snapshots, lead_snapshots
from dealwright.operators.checks import CheckResults
from dealwright.operators.engagement import select_activity_facts
from dealwright.plans import base, quality
from dealwright.plans.analysis import Analysis
from dealwright.session import run_concurrently
from dealwright.sources.merge import merge_changed
from dealwright.sources.scratch import materialize, create_local_df

SNAPSHOT_BUILDERS = {
    "deal_daily_snapshots": base.deal_daily_snapshots,
    "lead_daily_snapshots": base.lead_daily_snapshots,
}

# Tables within a stage are written concurrently and read the materialized output of earlier stages.
BUILD_STAGES = (
    {
        "contact_master_map": base.contact_master_map,
        "clean_contacts": base.clean_contacts,
        "clean_accounts": base.clean_accounts,
        "clean_deal_history": base.clean_deal_history,
        "clean_reps": base.clean_reps,
        "stages": base.stages,
    },
    {"clean_activities": base.clean_activities},
    {
        "clean_deals": base.clean_deals,
        "clean_leads": base.clean_leads,
        **SNAPSHOT_BUILDERS,
    },
)
TABLES = tuple(table for stage in BUILD_STAGES for table in stage)


@dataclass(frozen=True)
class TransformResult:
    """Row counts of the written tables, data quality check results, and the quality and month-end reports."""

    manifest: DataFrame
    verdict: CheckResults
    quality_report: list[Row]
    month_ends: list[Row]


def transform_export(analysis: Analysis) -> TransformResult:
    """Write all tables and reports, even if checks fail. The caller is responsible for enforcing the check results."""
    for stage in BUILD_STAGES:
        analysis.publish_all(stage)
    month_end_df = deal_snapshots.compute_month_end_totals(
        base.deal_daily_snapshots(analysis), analysis.as_of
    )
    _, quality_report, month_end_rows, *row_counts = run_concurrently(
        analysis.spark,
        [
            lambda: report(
                analysis, "data_checks", quality.verdict(analysis).table(analysis.spark)
            ),
            lambda: report(analysis, "quality_report", quality.known_mess(analysis)),
            lambda: report(analysis, "month_end_open_deals", month_end_df),
            *(analysis.read(table).count for table in TABLES),
        ],
    )
    check_results = quality.verdict(analysis)
    rows = [
        (table, count, len(check_results.failures))
        for table, count in zip(TABLES, row_counts, strict=True)
    ]
    manifest = create_local_df(
        analysis.spark, rows, "table_name string, row_count bigint, failed_checks int"
    )
    return TransformResult(manifest, check_results, quality_report, month_end_rows)


def merge_snapshots(analysis: Analysis, table: str) -> DataFrame:
    """Incrementally update a `SNAPSHOT_BUILDERS` table by rebuilding changed leads or deals, and return the changes.

    Inserts new days, corrects past days with late-arriving rows, and updates outcome columns for newly closed entities.
    `analysis` must derive its tables from the newer export rather than read them from the warehouse.
    """
    targets = (analysis.warehouse.table(table), analysis.warehouse.ledger(table))
    if table == "lead_daily_snapshots":
        inputs = [
            materialize(base.described_leads(analysis)),
            select_activity_facts(analysis.raw("activities"), "lead_id"),
        ]
        return merge_changed(
            *targets, lead_snapshots.KEY, inputs, _build_lead_snapshots
        )
    logs = [
        analysis.raw("deal_stage_history"),
        select_activity_facts(analysis.raw("activities"), "deal_id"),
    ]
    return merge_changed(
        *targets,
        deal_snapshots.KEY,
        [base.described_deals(analysis), *logs],
        _build_deal_snapshots
    )


def _build_lead_snapshots(described: DataFrame, facts: DataFrame) -> DataFrame:
    return lead_snapshots.daily_snapshots(described, facts.distinct())


def _build_deal_snapshots(
    described: DataFrame, history: DataFrame, facts: DataFrame
) -> DataFrame:
    return deal_snapshots.build_daily_snapshots(
        described, change_log.get_end_of_day_state(history), facts.distinct()
    )

"""Data quality checks that gate a run, and non-blocking metrics for known data issues."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwright.functions.crm import CLOSED_STAGES, NO_RESPONSE_THRESHOLD_DAYS
from dealwright.functions.dates import days_before
from dealwright.functions.numbers import total
from dealwright.functions.sql import (
    exprs,
    case_when,
    is_in,
    literal,
    map_constants,
    matching_condition_names,
)
from dealwright.operators.change_log import STATE_COLUMNS, get_current_state
from dealwright.operators.cleaning import DEFAULT_REASON
from dealwright.operators.joins import lookup_join, union_all
from dealwright.session import run_concurrently
from dealwright.sources.schemas import CRM_TABLES, get_primary_key
from dealwright.sources.scratch import create_local_df

Tables = Mapping[str, DataFrame]


class ForeignKey(NamedTuple):
    """A column of `child` that references the primary key of `parent`."""

    child: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("contacts", "account_id", "accounts"),
    ForeignKey("leads", "account_id", "accounts"),
    ForeignKey("deals", "account_id", "accounts"),
    ForeignKey("leads", "contact_id", "contacts"),
    ForeignKey("deals", "primary_contact_id", "contacts"),
    ForeignKey("activities", "contact_id", "contacts"),
    ForeignKey("leads", "converted_deal_id", "deals"),
    ForeignKey("activities", "deal_id", "deals"),
    ForeignKey("deal_stage_history", "deal_id", "deals"),
    ForeignKey("activities", "lead_id", "leads"),
    ForeignKey("deals", "owner_rep_id", "sales_reps"),
)

# All foreign keys to sales reps. Only the deal owner is a blocking check.
REP_FOREIGN_KEYS = (
    ForeignKey("accounts", "owner_rep_id", "sales_reps"),
    ForeignKey("leads", "owner_rep_id", "sales_reps"),
    ForeignKey("deals", "owner_rep_id", "sales_reps"),
    ForeignKey("deal_stage_history", "owner_rep_id", "sales_reps"),
    ForeignKey("activities", "rep_id", "sales_reps"),
)

EVENT_DATE_COLUMNS = {
    "activities": "activity_date",
    "deal_stage_history": "change_date",
    "leads": "created_date",
}

QUALITY_CHECKS = (
    *(f"key:{table}" for table in CRM_TABLES),
    *(f"link:{fk.child}.{fk.column}" for fk in FOREIGN_KEYS),
    "future",
    "change_log",
    *(
        f"{object_type}_snapshots_{check}"
        for object_type in ("deal", "lead")
        for check in ("unique", "open", "latest")
    ),
)


class DataChecksFailedError(RuntimeError):
    """Raised when at least one data quality check finds bad rows."""


@dataclass(frozen=True)
class CheckResults:
    """Bad row counts, keyed by check name."""

    bad_rows: Mapping[str, int]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per check."""
        rows = [(name, count, count == 0) for name, count in self.bad_rows.items()]
        return create_local_df(
            spark, rows, "check_name string, bad_rows bigint, passed boolean"
        )

    @property
    def failures(self) -> dict[str, int]:
        """Bad row counts for the checks that failed."""
        return {name: count for name, count in self.bad_rows.items() if count}

    def enforce(self) -> None:
        """Raise `DataChecksFailedError` listing the failed checks, if there are any."""
        if self.failures:
            raise DataChecksFailedError(
                ", ".join(
                    f"{name} ({count} rows)" for name, count in self.failures.items()
                )
            )


def _bitmap_bucket(int_expr: str) -> str:
    """Return SQL for an integer's 64-bit bitmap bucket, so distinct counts of dense ids or days shuffle few rows."""
    return f"shiftright({int_expr}, 6)"


def _bitmap_distinct_count(int_expr: str) -> str:
    return f"bit_count(bit_or(shiftleft(1L, int({int_expr} & 63))))"


def check_primary_keys(tables: Tables) -> DataFrame:
    """Return one row per table indicating whether its primary key is unique and non-null."""
    key_dfs = [
        df.selectExpr(
            f"{literal(name)} AS table_name",
            f"{get_primary_key(name)} AS key",
            "1 AS copies",
        )
        for name, df in tables.items()
    ]
    empty_table_placeholders = create_local_df(
        key_dfs[0].sparkSession,
        [(name, 0) for name in tables],
        "table_name string, copies int",
    )
    return (
        union_all([*key_dfs, empty_table_placeholders])
        .groupBy("table_name", F.expr(f"{_bitmap_bucket('key')} AS word"))
        .agg(
            *exprs(
                "sum(copies) AS copies",
                f"{_bitmap_distinct_count('key')} AS distinct_keys",
            )
        )
        .groupBy("table_name")
        .agg(
            *exprs(
                f"{map_constants('table_name', {name: get_primary_key(name) for name in tables})} AS key_column",
                "sum(copies) AS row_count",
                f"{total('distinct_keys')} AS distinct_keys",
                "sum(if(word IS NULL, copies, 0)) AS null_keys",
            )
        )
        .selectExpr("*", "row_count - distinct_keys + null_keys AS bad_rows")
        .selectExpr("*", "bad_rows = 0 AS passed")
    )


def find_foreign_key_violations(
    tables: Tables, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return one row per child row and non-null foreign key with no matching parent. Duplicate rows appear once."""
    children = dict.fromkeys(fk.child for fk in foreign_keys)
    parents = dict.fromkeys(fk.parent for fk in foreign_keys)
    references = union_all(
        _unpivot_foreign_keys(tables, child, foreign_keys) for child in children
    )
    parent_keys = union_all(
        tables[parent].selectExpr(
            f"{literal(parent)} AS parent_table",
            f"{get_primary_key(parent)} AS missing_id",
        )
        for parent in parents
    )
    return lookup_join(
        references.dropna(subset="missing_id"),
        parent_keys,
        ["missing_id", "parent_table"],
        "left_anti",
    ).distinct()


def _unpivot_foreign_keys(
    tables: Tables, child: str, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Unpivot `child` into one row per record and foreign key, in a single scan."""
    stack_args = [
        f"{literal(fk.column)}, {literal(fk.parent)}, {fk.column}"
        for fk in foreign_keys
        if fk.child == child
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (child_column, parent_table, missing_id)"
    return (
        tables[child]
        .selectExpr(
            f"{literal(child)} AS child_table",
            f"{get_primary_key(child)} AS child_id",
            stack_expr,
        )
        .select("child_table", "child_column", "child_id", "parent_table", "missing_id")
    )


def find_change_log_mismatches(deals: DataFrame, history: DataFrame) -> DataFrame:
    """Return the normalised deals that are missing from the change log or differ from their latest log row."""
    logged_state = get_current_state(history).selectExpr(
        "deal_id", "last_history_id", f"struct({', '.join(STATE_COLUMNS)}) AS logged"
    )
    differing_columns = matching_condition_names(
        {
            name: f"logged IS NOT NULL AND NOT {name} <=> logged.{name}"
            for name in STATE_COLUMNS
        }
    )
    return (
        deals.join(logged_state, "deal_id", "left")
        .selectExpr(
            "deal_id",
            "if(logged IS NULL, 'no_log', 'differs') AS problem",
            "last_history_id",
            f"{differing_columns} AS differing_columns",
        )
        .filter("problem = 'no_log' OR size(differing_columns) > 0")
    )


def find_open_set_mismatches(
    deals: DataFrame,
    deal_snapshots: DataFrame,
    leads: DataFrame,
    lead_snapshots: DataFrame,
    as_of: date,
) -> DataFrame:
    """Reconcile open deals and leads against the `as_of` snapshots and return the mismatches."""
    is_as_of_snapshot = f"snapshot_date = {literal(as_of)}"
    deal_state = "struct(stage, amount_usd, expected_close_date)"
    return _find_snapshot_mismatches(
        "deal",
        deals.filter("NOT is_closed"),
        deal_snapshots.filter(is_as_of_snapshot),
        deal_state,
    ).union(
        _find_snapshot_mismatches(
            "lead",
            leads.filter("is_open"),
            lead_snapshots.filter(is_as_of_snapshot),
            "true",
        )
    )


def _find_snapshot_mismatches(
    object_type: str, records: DataFrame, snapshots: DataFrame, state_expr: str
) -> DataFrame:
    key_expr = f"{object_type}_id AS object_id"
    mismatch_type = case_when(
        [
            ("snapshot IS NULL", "'no_snapshot'"),
            ("record IS NULL", "'not_open'"),
            ("record != snapshot", "'differs'"),
        ]
    )
    return (
        records.selectExpr(key_expr, f"{state_expr} AS record")
        .join(
            snapshots.selectExpr(key_expr, f"{state_expr} AS snapshot"),
            "object_id",
            "full",
        )
        .selectExpr(
            f"{literal(object_type)} AS object_type",
            "object_id",
            f"{mismatch_type} AS problem",
        )
        .filter("problem IS NOT NULL")
    )


def run_quality_checks(
    clean_tables: Tables,
    deal_snapshots: DataFrame,
    lead_snapshots: DataFrame,
    as_of: date,
) -> CheckResults:
    """Run all 26 checks. `clean_tables` maps each exported table name to its cleaned DataFrame."""
    deals = clean_tables["deals"]
    leads = clean_tables["leads"]
    history = clean_tables["deal_stage_history"]
    after_export = f"> {literal(as_of)}"
    event_dates = (
        clean_tables[table].selectExpr(f"{column} AS day")
        for table, column in EVENT_DATE_COLUMNS.items()
    )
    is_deal_closed = (
        f"{is_in('stage', CLOSED_STAGES)} OR snapshot_date >= outcome_closed_date"
    )
    is_lead_resolved = "snapshot_date >= outcome_resolved_date"
    open_set_mismatches = find_open_set_mismatches(
        deals, deal_snapshots, leads, lead_snapshots, as_of
    )
    check_dfs = [
        _count_by(
            find_foreign_key_violations(clean_tables),
            "concat('link:', child_table, '.', child_column)",
        ),
        check_primary_keys(clean_tables).selectExpr(
            "concat('key:', table_name)", "bad_rows"
        ),
        _count_snapshot_violations(
            "deal", deal_snapshots, f"snapshot_date {after_export} OR {is_deal_closed}"
        ),
        _count_snapshot_violations(
            "lead",
            lead_snapshots,
            f"snapshot_date {after_export} OR {is_lead_resolved}",
        ),
        _count_by(open_set_mismatches, "concat(object_type, '_snapshots_latest')"),
        _count_by(find_change_log_mismatches(deals, history), "'change_log'"),
        _count_by(union_all(event_dates).filter(f"day {after_export}"), "'future'"),
    ]
    bad_row_counts = dict.fromkeys(QUALITY_CHECKS, 0)
    for counts in run_concurrently(
        deals.sparkSession, [df.collect for df in check_dfs]
    ):
        bad_row_counts.update(counts)
    return CheckResults(bad_row_counts)


def _count_by(bad_rows: DataFrame, check_name_expr: str) -> DataFrame:
    return bad_rows.groupBy(F.expr(check_name_expr)).count()


def _count_snapshot_violations(
    object_type: str, snapshots: DataFrame, is_not_open: str
) -> DataFrame:
    """Count duplicate snapshots and snapshots dated when their entity was not open."""
    epoch_day = "unix_date(snapshot_date)"
    bucket_counts = snapshots.groupBy(
        f"{object_type}_id", F.expr(_bitmap_bucket(epoch_day))
    ).agg(
        *exprs(
            f"count(*) - {_bitmap_distinct_count(epoch_day)} AS repeated",
            f"count_if({is_not_open}) AS not_open",
        )
    )
    return _aggregate_to_rows(
        bucket_counts,
        {
            f"{object_type}_snapshots_unique": "sum(repeated)",
            f"{object_type}_snapshots_open": "sum(not_open)",
        },
    )


def quality_report(
    contacts: DataFrame,
    accounts: DataFrame,
    leads: DataFrame,
    deals: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return counts of eight non-blocking data quality issues that are handled or flagged in the clean tables."""
    is_unresponsive = f"coalesce(last_buyer_response_date, created_date) < {days_before(as_of, NO_RESPONSE_THRESHOLD_DAYS)}"
    account_metrics = {
        "unknown_industry": "count_if(industry = 'Unknown')",
        "unknown_size": "count_if(size_band = 'Unknown')",
    }
    deal_metrics = {
        "open_without_amount": "count_if(NOT is_closed AND amount_usd IS NULL)",
        "overdue_deals": "count_if(is_close_date_past)",
        "silent_deals": f"count_if(NOT is_closed AND {is_unresponsive})",
        "lost_without_reason": f"count_if(lost_reason = {literal(DEFAULT_REASON)})",
    }
    metric_dfs = (
        _aggregate_to_rows(contacts, {"duplicate_contacts": "sum(duplicates_merged)"}),
        _aggregate_to_rows(accounts, account_metrics),
        _aggregate_to_rows(leads, {"stale_leads": "count_if(is_stale)"}),
        _aggregate_to_rows(deals, deal_metrics),
    )
    return union_all(metric_dfs).toDF("metric", "value")


def _aggregate_to_rows(df: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    """Compute the named aggregates in a single pass over `df` and return one row per aggregate."""
    map_entries = ", ".join(
        f"{literal(name)}, coalesce({aggregate}, 0)"
        for name, aggregate in aggregates.items()
    )
    return df.selectExpr(f"map({map_entries}) AS totals").selectExpr(
        "explode(totals) AS (name, found)"
    )

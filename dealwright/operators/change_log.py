"""Derive deal state from the change log, where each row holds a deal's full state after one change.

The log is ordered by `history_id`. Dates may be out of order because late-arriving entries are backdated.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.dates import days_between
from dealwright.functions.sql import exprs, literal

STATE_COLUMNS = (
    "stage",
    "amount_usd",
    "probability_pct",
    "expected_close_date",
    "owner_rep_id",
)

IS_CLOSE_DATE_CHANGE = "change_type = 'close_date_change'"
IS_STAGE_ENTRY = "change_type IN ('created', 'stage_change')"


def count_close_date_pushes(history: DataFrame) -> DataFrame:
    """Count close date changes for each deal that has any. Duplicate rows count once."""
    return (
        history.filter(IS_CLOSE_DATE_CHANGE)
        .groupBy("deal_id")
        .agg(F.expr("count(DISTINCT history_id) AS close_date_pushes"))
    )


def get_current_state(history: DataFrame) -> DataFrame:
    """Return each deal's state as of its latest log row. Both counts assume the log is deduplicated."""
    state_struct = (
        f"struct(history_id AS last_history_id, changed_at, {', '.join(STATE_COLUMNS)})"
    )
    return (
        history.withColumnRenamed("to_stage", "stage")
        .groupBy("deal_id")
        .agg(
            *exprs(
                f"max_by({state_struct}, history_id) AS state",
                "count(*) AS changes",
                f"count_if({IS_CLOSE_DATE_CHANGE}) AS close_date_pushes",
                f"max_by(date(changed_at), if({IS_STAGE_ENTRY}, history_id, NULL)) AS stage_entered_date",
            )
        )
        .select(
            "deal_id", "state.*", "changes", "close_date_pushes", "stage_entered_date"
        )
    )


def split_into_blocks(history: DataFrame, num_blocks: int | None = None) -> DataFrame:
    """Deduplicate the log and add a `block` number that is non-decreasing within each deal's log.

    Blocks are range partitions on (deal_id, history_id), so they are evenly sized regardless of id distribution or
    per-deal skew. By default, Spark chooses the number of blocks as it would for any shuffle of the log.
    """
    changes = history.selectExpr(
        "deal_id",
        "history_id",
        "date(changed_at) AS change_date",
        "to_stage AS stage",
        *STATE_COLUMNS[1:],
        f"{IS_CLOSE_DATE_CHANGE} AS is_push",
        f"{IS_STAGE_ENTRY} AS enters_stage",
    )
    return _with_block(changes, num_blocks).distinct()


def _with_block(changes: DataFrame, num_blocks: int | None) -> DataFrame:
    range_partitioned = changes.repartitionByRange(
        *([num_blocks] if num_blocks else []), "deal_id", "history_id"
    )
    return range_partitioned.withColumn("block", F.spark_partition_id()).repartition(
        "deal_id", "block"
    )


def get_end_of_day_state(
    history: DataFrame, num_blocks: int | None = None
) -> DataFrame:
    """Return each deal's state as of the last log row of every day it changed. Duplicate rows count once.

    `close_date_pushes` and `stage_entered_date` are running aggregates. To handle skew, they are first computed per
    block, so no task sorts the entire log of a deal that a runaway integration keeps updating. A second step merges
    the blocks using only the last row per block and day. `num_blocks` does not affect the result.
    """
    block_window_spec = "PARTITION BY deal_id, block ORDER BY history_id"
    block_running_window = f"OVER ({block_window_spec} ROWS UNBOUNDED PRECEDING)"
    daily_block_states = (
        split_into_blocks(history, num_blocks)
        .selectExpr(
            "*",
            f"sum(int(is_push)) {block_running_window} AS block_pushes",
            f"last(if(enters_stage, change_date, NULL), true) {block_running_window} AS block_entered_date",
            f"lead(history_id) OVER ({block_window_spec}) IS NULL AS ends_block",
            "history_id = max(history_id) OVER (PARTITION BY deal_id, block, change_date) AS ends_day_in_block",
        )
        .filter("ends_day_in_block")
    )

    deal_running_window = (
        "OVER (PARTITION BY deal_id ORDER BY history_id ROWS UNBOUNDED PRECEDING)"
    )
    completed_block_pushes = (
        f"sum(if(ends_block, block_pushes, 0)) {deal_running_window}"
    )
    return (
        daily_block_states.selectExpr(
            "deal_id",
            "change_date",
            "history_id",
            *STATE_COLUMNS,
            f"{completed_block_pushes} + if(ends_block, 0, block_pushes) AS close_date_pushes",
            f"last(block_entered_date, true) {deal_running_window} AS stage_entered_date",
            "history_id = max(history_id) OVER (PARTITION BY deal_id, change_date) AS ends_day",
        )
        .filter("ends_day")
        .drop("ends_day")
    )


def stays(history: DataFrame, as_of: date, num_blocks: int | None = None) -> DataFrame:
    """Collapse a deal's consecutive log rows in the same stage into one interval: deal_id, stage, next_stage, days.

    Rows dated after `as_of` are excluded, and duplicate rows count once. A deal's last interval ends at `as_of` and
    uses its own stage as `next_stage`. The duration is 0 if the next interval is backdated to before the start.

    Intervals are first detected per block. Only a block's first and last intervals can cross its boundaries, so only
    those are merged with the deal's other blocks. `num_blocks` does not affect the result.
    """
    changes = history.selectExpr(
        "deal_id", "history_id", "to_stage AS stage", "date(changed_at) AS day"
    )
    block_window = "OVER (PARTITION BY deal_id, block ORDER BY history_id)"
    block_intervals = (
        _with_block(changes.filter(f"day <= {literal(as_of)}"), num_blocks)
        .selectExpr("*", f"lag(stage) {block_window} AS previous")
        .filter("NOT stage <=> previous")
        .selectExpr("*", f"lead(struct(stage, day)) {block_window} AS next")
        .selectExpr(
            "*", "if(previous IS NULL OR next IS NULL, NULL, block) AS enclosing_block"
        )
    )

    merge_window_spec = "PARTITION BY deal_id, enclosing_block ORDER BY history_id"
    start_date = f"last(if(stage = previous, NULL, day), true) OVER ({merge_window_spec} ROWS UNBOUNDED PRECEDING)"
    duration_days = days_between("start", f"coalesce(next.day, {literal(as_of)})")
    return (
        block_intervals.selectExpr(
            "* EXCEPT (previous, next)",
            f"coalesce(previous, lag(stage) OVER ({merge_window_spec})) AS previous",
            f"coalesce(next, lead(struct(stage, day)) OVER ({merge_window_spec})) AS next",
        )
        .selectExpr("*", f"{start_date} AS start")
        .filter("NOT stage <=> next.stage")
        .selectExpr(
            "deal_id",
            "stage",
            "coalesce(next.stage, stage) AS next_stage",
            f"greatest({duration_days}, 0) AS days",
        )
    )

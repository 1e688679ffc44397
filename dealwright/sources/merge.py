"""Incremental merges that use hash-based change detection to rewrite only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.sql import case_when
from dealwright.operators.joins import lookup_join, union_all
from dealwright.sources.scratch import materialize
from dealwright.sources.tables import Table


def merge_changed(
    table: Table,
    state_table: Table,
    key: Sequence[str],
    inputs: Sequence[DataFrame],
    build: Callable[..., DataFrame],
) -> DataFrame:
    """Sync `table` with `build(*inputs)` and return the keys that were 'inserted', 'updated' or 'deleted'.

    The last column of `key` identifies an entity. Every input must have this column, and an entity's output must
    depend only on its own input rows. `state_table` stores each entity's input and output hashes from the last merge,
    and only entities where either hash differs are rebuilt. Missing or stale state, or an interrupted merge,
    therefore only causes extra recomputation. Only changed partitions are rewritten; a row's partition must be
    derivable from its key.
    """
    entity_col = key[-1]
    row_hashes = {
        "inputs": union_all(_compute_row_hashes(df, entity_col) for df in inputs)
    }
    if table.exists():
        row_hashes["rows"] = _compute_row_hashes(table.read(), entity_col)
    hashes_df = materialize(_compute_entity_hashes(entity_col, **row_hashes))
    previous_hashes_df = (
        state_table.read() if state_table.exists() else hashes_df.limit(0)
    )
    stale_df = materialize(
        lookup_join(
            hashes_df, previous_hashes_df, hashes_df.columns, "left_anti"
        ).select(entity_col, "inputs")
    )

    def join_stale_keys(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return lookup_join(df, stale_df.select(entity_col), entity_col, how)

    source_df = materialize(build(*map(join_stale_keys, inputs)))
    target_df = (
        table.read().select(*source_df.columns)
        if table.exists()
        else source_df.limit(0)
    )
    changes_df = _apply_merge(
        table,
        source_df,
        join_stale_keys(target_df),
        join_stale_keys(target_df, "left_anti"),
        key,
    )
    new_hashes_df = _compute_entity_hashes(
        entity_col,
        inputs=stale_df.toDF(entity_col, "digest"),
        rows=_compute_row_hashes(source_df, entity_col),
    )
    state_table.replace(join_stale_keys(hashes_df, "left_anti").union(new_hashes_df))
    return changes_df


def with_merge_action(
    df: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add each merged row's `merge_action` from `merge_changed`, defaulting to 'unchanged'.

    Uses a union and window because a join on the full key would spread an entity's rows across partitions. These
    rows are nearly identical, so colocating them makes the shuffle data compress much better.
    """
    action_expr = f"coalesce(max(merge_action) OVER (PARTITION BY {', '.join(reversed(key))}), 'unchanged')"
    return (
        union_all([df, changes_df])
        .repartition(key[-1])
        .selectExpr("*", f"{action_expr} AS _action")
        .filter("merge_action IS NULL")
        .selectExpr(
            *key,
            *(column for column in df.columns if column not in key),
            "_action AS merge_action",
        )
    )


def _apply_merge(
    table: Table,
    source_df: DataFrame,
    stale_df: DataFrame,
    unchanged_df: DataFrame,
    key: Sequence[str],
) -> DataFrame:
    """Replace the stored rows in `stale_df` with `source_df`, preserve `unchanged_df` and return the changed keys."""
    action_expr = case_when(
        [("stored IS NULL", "'inserted'"), ("wanted IS NULL", "'deleted'")], "'updated'"
    )
    changes_df = materialize(
        source_df.selectExpr(*key, f"{_row_hash_expr(source_df)} AS wanted")
        .join(
            stale_df.selectExpr(*key, f"{_row_hash_expr(source_df)} AS stored"),
            list(key),
            "full",
        )
        .filter("NOT wanted <=> stored")
        .selectExpr(*key, f"{action_expr} AS merge_action")
    )
    partitions = table.partitions_of(changes_df)
    if partitions or not table.exists():
        table.replace(
            source_df.union(unchanged_df).filter(table.belongs_in(partitions)),
            partitions,
        )
    return changes_df


def _row_hash_expr(df: DataFrame) -> str:
    """Return a SQL expression that hashes all columns. Null indicators are included because xxhash64 skips nulls."""
    return (
        f"xxhash64({', '.join(f'{column} IS NULL, {column}' for column in df.columns)})"
    )


def _compute_row_hashes(df: DataFrame, entity_col: str) -> DataFrame:
    return df.selectExpr(
        entity_col, f"CAST({_row_hash_expr(df)} AS decimal(38, 0)) AS digest"
    )


def _compute_entity_hashes(entity_col: str, **row_hashes: DataFrame) -> DataFrame:
    """Sum the row hashes of `inputs` and of `rows` per entity, giving order-independent checksums."""
    tagged_df = union_all(
        hashes_df.withColumn("source", F.lit(name))
        for name, hashes_df in row_hashes.items()
    )
    sum_exprs = (
        F.expr(f"sum(digest) FILTER (WHERE source = '{name}') AS {name}")
        for name in ("inputs", "rows")
    )
    return tagged_df.groupBy(entity_col).agg(*sum_exprs)

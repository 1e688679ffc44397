"""Ranks, running totals and exact quantiles over groups of any size, plus top-N selection for small N.

A window function sorts each group in a single task. To avoid that, rows are first range-partitioned evenly by
the sort order. Each window then covers one partition of a group, offset by the totals of the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealwright.functions.sql import exprs, literal
from dealwright.operators.joins import lookup_join
from dealwright.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the first `n` rows with a 1-based `position`. Each task emits only its local top rows."""
    position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(n).select(position, "*")


def with_ranks(
    df: DataFrame, order_by: SortOrder, ranks: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a 1-based rank for each entry in `ranks` (output name to group columns). `order_by` must have no ties."""
    ranked = partitioned = _range_partition(df, order_by)
    for name, group_cols in ranks.items():
        local_rank = F.row_number().over(
            Window.partitionBy("_slice", *group_cols).orderBy(*order_by)
        )
        ranked = ranked.withColumn(f"_{name}", local_rank)
    for name, group_cols in ranks.items():
        ranked = lookup_join(
            ranked,
            _compute_partition_offsets(partitioned, group_cols, "1"),
            ["_slice", *group_cols],
        ).selectExpr(
            f"* EXCEPT (_{name}, _earlier, group_total)",
            f"_earlier + _{name} AS {name}",
        )
    return ranked.drop("_slice")


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_by: str, amount: str
) -> DataFrame:
    """Add `total_before` (the sum of `amount` over the group's preceding rows) and `group_total`.

    The values of `order_by` must be unique within each group.
    """
    partitioned = _range_partition(df, [*group_cols, order_by])
    local_sum = _preceding_sum_expr(amount, ["_slice", *group_cols], order_by)
    return lookup_join(
        partitioned.selectExpr("*", f"{local_sum} AS _within"),
        _compute_partition_offsets(partitioned, group_cols, amount),
        ["_slice", *group_cols],
    ).selectExpr(
        "* EXCEPT (_slice, _within, _earlier)", "_earlier + _within AS total_before"
    )


def compute_exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the named `quantiles` by linear interpolation, returning one row per group with a non-null value.

    Equivalent to Spark's `percentile`, but avoids holding all of a group's distinct values in a single task.
    """
    histogram = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, value_col)
        .agg(F.expr("count(*) AS _rows"))
    )
    return (
        with_running_total(histogram, group_cols, value_col, "_rows")
        .groupBy(*group_cols)
        .agg(
            *exprs(
                *(
                    f"{_interpolated_quantile_expr(value_col, quantile)} AS {name}"
                    for name, quantile in quantiles.items()
                )
            )
        )
    )


def _interpolated_quantile_expr(value_col: str, quantile: float) -> str:
    position = f"({literal(quantile)} * (group_total - 1))"
    lower = f"max(if(total_before <= floor({position}), {value_col}, NULL))"
    upper = f"max(if(total_before <= ceil({position}), {value_col}, NULL))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


def _range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition by `order_by`, add the partition ID as `_slice`, and materialize to pin the sampled boundaries."""
    return materialize(
        df.repartitionByRange(*order_by).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )


def _compute_partition_offsets(
    partitioned: DataFrame, group_cols: Sequence[str], amount: str
) -> DataFrame:
    return (
        partitioned.groupBy("_slice", *group_cols)
        .agg(F.expr(f"sum({amount}) AS _amount"))
        .selectExpr(
            "_slice",
            *group_cols,
            f"{_preceding_sum_expr('_amount', group_cols, '_slice')} AS _earlier",
            f"sum(_amount) OVER ({_partition_by_clause(group_cols)}) AS group_total",
        )
    )


def _preceding_sum_expr(amount: str, group_cols: Sequence[str], order_by: str) -> str:
    window_spec = f"{_partition_by_clause(group_cols)} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"coalesce(sum({amount}) OVER ({window_spec}), 0)"


def _partition_by_clause(group_cols: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""

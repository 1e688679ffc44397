"""Join helpers that tolerate skewed keys.

None of them uses a broadcast hint. Spark broadcasts a side that is below the broadcast threshold and
shuffles both sides otherwise.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to a `dimension` with one row per join key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from their
    own shuffle and nothing downstream relies on the join's partitioning. A regular join to an aggregate on the
    same key reuses the aggregate's partitioning, so it is never split. Null-safe keys are hashed differently
    from regular keys, which gives this join its own shuffles and keeps it eligible for skew join optimization.
    """
    join_keys = [on] if isinstance(on, str) else on
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(dimension.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Join each row to the latest version of its key on or before its date, with nulls if there is none.

    Both sides must have at most one row per `key` and `date_col`, so the work per key is bounded by the number of
    days. The result is partitioned by `key`, so subsequent windows on that key need no shuffle.
    """
    version_structs = versions.selectExpr(
        key, date_col, f"struct(* EXCEPT ({key}, {date_col})) AS _version"
    )
    window_spec = f"PARTITION BY {key} ORDER BY {date_col}, _version IS NULL ROWS UNBOUNDED PRECEDING"
    return (
        union_all([df, version_structs])
        .selectExpr("*", f"last(_version, true) OVER ({window_spec}) AS _in_force")
        .filter("_version IS NULL")
        .select(*df.columns, "_in_force.*")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with distinct column names into one row."""
    unioned = union_all(dfs)
    return unioned.selectExpr(
        *(f"max({column}) AS {column}" for column in unioned.columns)
    )

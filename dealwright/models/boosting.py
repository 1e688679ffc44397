"""Gradient-boosted trees: the challenger model, which can learn non-linear effects and feature interactions."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dealwright.functions.sql import exprs, case_when, literal
from dealwright.models.design import Target
from dealwright.models.forest import as_mllib_model
from dealwright.models.histograms import TrainingBlock, ForestTarget
from dealwright.models.inputs import FeatureSpec
from dealwright.models.trees import BINS, ForestParams, train_forests
from dealwright.operators.ordering import with_running_total
from dealwright.session import run_concurrently
from dealwright.sources.scratch import ship_package

NUM_TREES = 300
LEARNING_RATE = 0.05
TREE_DEPTH = 4
MIN_LEAF_ROWS = 20

ROWS_PER_PARTITION = (250_000, 4_000_000)
BLOCK_ROWS = 100_000
# The margins of this many models use as much memory as the training row itself.
MARGINS_PER_ROW = 8

BinEdges = Sequence[Sequence[float]]


@dataclass(frozen=True)
class ConstantModel:
    """Predicts the same probability for every row."""

    chance: float

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the predicted probability as the `chance` column."""
        return rows.selectExpr("*", f"{literal(self.chance)} AS chance")


@dataclass(frozen=True)
class BoostedModel:
    """A fitted tree ensemble and its feature spec."""

    inputs: FeatureSpec
    forest: GBTClassificationModel

    @property
    def trees(self) -> int:
        """The number of trees in the ensemble."""
        return self.forest.getNumTrees

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the predicted probability as the `chance` column."""
        features = array_to_vector(_features(self.inputs)).alias("features")
        scored_df = self.forest.transform(
            rows.select(F.struct("*").alias("_row"), features)
        )
        return scored_df.select(
            "_row.*", vector_to_array("probability")[1].alias("chance")
        )


def fit_boosting(
    rows: DataFrame, inputs: FeatureSpec, key: str, trees: int = NUM_TREES
) -> BoostedModel | ConstantModel:
    """Fit all `trees` trees on all snapshots. `rows` must have `label`, `weight` and the entity ID column `key`."""
    return fit_boosted_models(rows, inputs, key, [Target()], "weight", trees)[0]


def fit_boosted_models(
    rows: DataFrame,
    inputs: FeatureSpec,
    key: str,
    targets: Sequence[Target],
    weight: str = "1",
    trees: int = NUM_TREES,
) -> list[BoostedModel | ConstantModel]:
    """Fit one model per target, each on its own rows only, sharing the scans and passes of a single fit.

    A target without both classes gets a constant model that predicts the observed label, or 0 if it has no rows.
    """
    spark = rows.sparkSession
    labels = sorted({target.label for target in targets})
    cutoff_dates = sorted({target.through for target in targets})
    examples = rows.select(
        key,
        F.expr(f"{_build_period_expr(cutoff_dates)} AS period"),
        F.expr(f"array({', '.join(labels)}) AS labels"),
        F.expr(f"double({weight}) AS weight"),
        _features(inputs).alias("features"),
    ).filter("period IS NOT NULL")
    label_stats = (
        examples.groupBy("period", "labels")
        .agg(*exprs("count(*) AS n", "max(weight) AS most"))
        .collect()
    )

    models, trainable = {}, {}
    for target in targets:
        target_stats = [
            row for row in label_stats if cutoff_dates[row.period] <= target.through
        ]
        classes = {row.labels[labels.index(target.label)] for row in target_stats} - {
            None
        }
        if len(classes) < 2:
            models[target] = ConstantModel(float(max(classes, default=0)))
        else:
            trainable[target] = (
                sum(row.n for row in target_stats),
                max(row.most or 0 for row in target_stats),
            )
    if trainable:
        ship_package(spark)
        periods = [cutoff_dates.index(target.through) for target in trainable]
        edges = _compute_bin_edges(
            examples, len(inputs.categories) + len(inputs.numbers), sorted(set(periods))
        )
        shared_edges = [
            sorted(set().union(*feature_edges))
            for feature_edges in zip(*edges.values(), strict=True)
        ]
        bin_maps = {
            period: _map_shared_bins(period_edges, shared_edges)
            for period, period_edges in edges.items()
        }
        forest_targets = [
            ForestTarget(
                labels.index(target.label), bin_maps[period], count * max_weight
            )
            for period, (target, (count, max_weight)) in zip(
                periods, trainable.items(), strict=True
            )
        ]
        num_partitions = _choose_num_partitions(
            [count for count, _ in trainable.values()],
            spark.sparkContext.defaultParallelism,
        )
        layout = _build_record_dtype(shared_edges, len(labels))
        assigned_df = examples.selectExpr(
            f"* EXCEPT ({key})", f"pmod(hash({key}), {num_partitions}) AS task"
        )
        binned_df = assigned_df.mapInArrow(
            partial(_bin_batches, layout, shared_edges), "task int, payload binary"
        )
        blocks = binned_df.repartitionById(num_partitions, "task").rdd.mapPartitions(
            partial(_build_blocks, layout, shared_edges, periods)
        )
        forests = train_forests(
            blocks,
            forest_targets,
            ForestParams(trees, LEARNING_RATE, TREE_DEPTH, MIN_LEAF_ROWS),
        )
        loaders = [
            partial(as_mllib_model, spark, forest, edges[period])
            for forest, period in zip(forests, periods, strict=True)
        ]
        for target, gbt_model in zip(
            trainable, run_concurrently(spark, loaders), strict=True
        ):
            models[target] = BoostedModel(inputs, gbt_model)
    return [models[target] for target in targets]


def _build_period_expr(cutoff_dates: Sequence[date]) -> str:
    """Build SQL for the index of the first cutoff date on or after the snapshot date, or null if there is none."""
    conditions = (
        "true" if cutoff == date.max else f"snapshot_date <= {literal(cutoff)}"
        for cutoff in cutoff_dates
    )
    return case_when(
        (condition, str(index)) for index, condition in enumerate(conditions)
    )


def _choose_num_partitions(counts: Sequence[int], cores: int) -> int:
    """Choose the number of partitions from each model's row count."""
    (min_rows, max_rows), num_rows = ROWS_PER_PARTITION, max(counts)
    effective_rows = num_rows + (sum(counts) - num_rows) / MARGINS_PER_ROW
    return min(
        math.ceil(sum(counts) / min_rows),
        cores * math.ceil(effective_rows / (cores * max_rows)),
    )


def _features(inputs: FeatureSpec) -> Column:
    """Build the feature array. Categories are ordered by hash, so no vocabulary is needed at any cardinality."""
    feature_exprs = [
        *(f"hash({category})" for category in inputs.categories),
        *inputs.numbers.values(),
    ]
    return F.expr(f"array({', '.join(f'double({expr})' for expr in feature_exprs)})")


def _compute_bin_edges(
    examples: DataFrame, num_features: int, periods: Sequence[int]
) -> dict[int, BinEdges]:
    """Compute each feature's candidate split thresholds from the rows up to and including each period.

    Low-cardinality features split between distinct values; the others split at exact quantiles.
    """
    counts_df = (
        examples.select("period", "features")
        .mapInArrow(_count_values, "period int, input int, value double, n bigint")
        .groupBy("period", "input", "value")
        .agg(F.expr("sum(n) AS n"))
        .selectExpr("*", f"explode(array({', '.join(map(str, periods))})) AS through")
        .filter("period <= through")
        .groupBy("through", "input", "value")
        .agg(F.expr("sum(n) AS n"))
    )
    group_cols = ["through", "input"]
    cumulative_df = with_running_total(counts_df, group_cols, "value", "n")
    cardinality_df = cumulative_df.groupBy(*group_cols).agg(
        F.expr(f"count(*) <= {BINS} AS has_few")
    )
    bins_df = (
        cumulative_df.join(F.broadcast(cardinality_df), group_cols)
        .groupBy(
            *group_cols,
            F.expr(
                f"if(has_few, value, floor((total_before + n / 2) * {BINS} / group_total))"
            ),
        )
        .agg(*exprs("min(value) AS low", "max(value) AS high"))
        .select(*group_cols, "low", "high")
    )
    edges = {period: [[] for _ in range(num_features)] for period in periods}
    for lower_bin, upper_bin in pairwise(sorted(bins_df.collect())):
        if (lower_bin.through, lower_bin.input) == (upper_bin.through, upper_bin.input):
            midpoint = lower_bin.high / 2 + upper_bin.low / 2
            edges[lower_bin.through][lower_bin.input].append(
                midpoint if midpoint < upper_bin.low else lower_bin.high
            )
    return edges


def _count_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts by period, feature and value in each batch, so Spark need not explode the features."""
    for batch in batches:
        values = (
            batch["features"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(batch.num_rows, -1)
        )
        periods, parts = batch["period"].to_numpy(), []
        for period in np.unique(periods):
            sorted_values = np.sort(values[periods == period].T.copy())
            is_run_start = np.ones(sorted_values.shape, bool)
            is_run_start[:, 1:] = sorted_values[:, 1:] != sorted_values[:, :-1]
            run_starts = np.flatnonzero(is_run_start)
            columns = (run_starts // sorted_values.shape[1]).astype(np.int32)
            counts = np.diff(run_starts, append=sorted_values.size)
            parts.append(
                (
                    np.full(len(run_starts), period),
                    columns,
                    sorted_values.take(run_starts),
                    counts,
                )
            )
        value_counts = pa.record_batch(
            [*map(np.concatenate, zip(*parts, strict=True))],
            ["period", "input", "value", "n"],
        )
        yield value_counts.filter(~np.isnan(value_counts["value"].to_numpy()))


def _map_shared_bins(edges: BinEdges, shared_edges: BinEdges) -> list[np.ndarray]:
    """Build a lookup table per feature from each shared bin to the bin containing it under a model's `edges`."""
    return [
        np.r_[0, np.isin(all_edges, model_edges).cumsum()].astype(np.uint8)
        for model_edges, all_edges in zip(edges, shared_edges, strict=True)
    ]


def _build_record_dtype(edges: BinEdges, labels: int) -> np.dtype:
    bins_field = ("bins", np.min_scalar_type(max(map(len, edges))), (len(edges),))
    signs_field = ("signs", np.int8, (labels,))
    return np.dtype(
        [
            bins_field,
            signs_field,
            ("period", np.uint16),
            ("weight", np.float32),
            ("length", np.int32),
        ]
    )


def _bin_batches(
    layout: np.dtype, edges: BinEdges, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin each batch's features and serialise the records into one payload per destination partition (`task`).

    Consecutive identical daily records are run-length encoded, which greatly reduces the shuffle size.
    """
    for batch in batches:
        values = (
            batch["features"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(edges))
        )
        records = np.zeros(batch.num_rows, layout)
        for column, feature_edges in enumerate(edges):
            records["bins"][:, column] = np.searchsorted(
                feature_edges, values[:, column]
            )
        records["signs"] = (
            2 * batch["labels"].flatten().to_numpy().reshape(batch.num_rows, -1) - 1
        )
        records["period"], records["weight"] = (
            batch["period"].to_numpy(),
            batch["weight"].to_numpy(),
        )
        task_ids = batch["task"].to_numpy()
        run_starts = np.flatnonzero(
            np.r_[True, (records[1:] != records[:-1]) | (task_ids[1:] != task_ids[:-1])]
        )
        records["length"][run_starts] = np.diff(run_starts, append=len(records))
        sorted_starts = run_starts[task_ids[run_starts].argsort(kind="stable")]
        unique_task_ids, task_offsets = np.unique(
            task_ids[sorted_starts], return_index=True
        )
        payloads = [
            part.tobytes()
            for part in np.split(records.take(sorted_starts), task_offsets[1:])
        ]
        yield pa.record_batch(
            {"task": unique_task_ids, "payload": pa.array(payloads, pa.binary())}
        )


def _build_blocks(
    layout: np.dtype, edges: BinEdges, periods: Sequence[int], packets: Iterable[Row]
) -> Iterator[TrainingBlock]:
    """Combine payloads into training blocks of about `BLOCK_ROWS` records. `periods` holds each model's last period."""

    def decode_block(payload: bytearray) -> TrainingBlock:
        records = np.frombuffer(payload, layout)
        records = records.take(records["period"].argsort(kind="stable"))
        bins = [
            records["bins"][:, column].astype(np.min_scalar_type(len(feature_edges)))
            for column, feature_edges in enumerate(edges)
        ]
        margins = [
            np.zeros(count, np.float32)
            for count in records["period"].searchsorted(periods, "right")
        ]
        return TrainingBlock(
            bins,
            *(records[name].T.copy() for name in ("signs", "weight", "length")),
            margins,
        )

    buffer = bytearray()
    for packet in packets:
        buffer += packet.payload
        if len(buffer) >= BLOCK_ROWS * layout.itemsize:
            yield decode_block(buffer)
            buffer = bytearray()
    if buffer:
        yield decode_block(buffer)

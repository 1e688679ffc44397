"""Per-partition histograms for a boosting pass, aggregated by leaf, feature and bin."""

import gc
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

# Features are bundled into one histogram as long as their bin combinations don't exceed this limit.
MAX_COMBINATIONS = 1024
# A feature is slowly changing if its bin changes in at most this fraction of the rows.
STEADY_SHARE = 0.15

TreeSplits = Sequence[Sequence[tuple[int, int]]]
TreeUpdates = Sequence[tuple[TreeSplits, np.ndarray]]


class ForestTarget(NamedTuple):
    """A forest's label index, per-feature mapping from shared bins to its own, and upper bound on total weight."""

    label: int
    own_bins: Sequence[np.ndarray]
    weight_bound: float

    @property
    def sizes(self) -> list[int]:
        """The number of bins this forest uses for each feature."""
        return [int(bin_map[-1]) + 1 for bin_map in self.own_bins]


class TrainingBlock(NamedTuple):
    """Run-length encoded rows: shared bins per feature, -1 or 1 per label, weights, run lengths and margins.

    A margin is half the current log-odds. Each forest has its own `margins`, only for the leading runs it trains on.
    """

    bins: Sequence[np.ndarray]
    signs: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray
    margins: Sequence[np.ndarray]


def advanced(finished: Sequence[TreeUpdates], block: TrainingBlock) -> TrainingBlock:
    """Return the block with the `finished` trees' leaf values added to each forest's margins."""
    return block._replace(
        margins=[_compute_margins(block, *pair) for pair in enumerate(finished)]
    )


def summarise(
    goals: Sequence[ForestTarget],
    finished: Sequence[TreeUpdates],
    growing: Sequence[Sequence[TreeSplits]],
    blocks: Iterable[TrainingBlock],
) -> Iterator[list[np.ndarray]]:
    """For each forest, sum row counts, weights and weighted residuals by leaf of its growing trees and feature bin.

    Each row is accumulated once per feature bundle, keyed by its combination of leaves and bins. Most features stay
    constant over many days of a lead or deal, so those runs are pre-aggregated for slowly changing bundles.
    """
    _freeze_worker_gc()
    partition_blocks = list(blocks)
    change_rates = [
        _flag_run_starts([bins], len(bins)).mean()
        for block in partition_blocks[:1]
        for bins in block.bins
    ]
    slow_cols = [
        column for column, rate in enumerate(change_rates) if rate <= STEADY_SHARE
    ]
    fast_cols = [
        column for column in range(len(goals[0].own_bins)) if column not in slow_cols
    ]
    change_masks = [
        _flag_run_starts(
            [block.bins[column] for column in slow_cols], len(block.weights)
        )
        for block in partition_blocks
    ]
    is_weighted = any((block.weights != 1).any() for block in partition_blocks)

    def build_histogram(forest_index: int, target: ForestTarget) -> np.ndarray:
        leaf_counts = [2 ** len(splits) for splits in growing[forest_index]]
        slow_bundles, fast_bundles = (
            _FeatureBundles(target, columns, math.prod(leaf_counts), is_weighted)
            for columns in (slow_cols, fast_cols)
        )
        for block, change_mask in zip(partition_blocks, change_masks, strict=True):
            if num_rows := len(block.margins[forest_index]):
                cells = np.zeros(
                    num_rows,
                    np.min_scalar_type(math.prod(leaf_counts) * MAX_COMBINATIONS - 1),
                )
                for num_leaves, splits in zip(
                    leaf_counts, growing[forest_index], strict=True
                ):
                    cells = cells * num_leaves + _assign_leaves(
                        splits, block.bins, num_rows
                    )
                packed_stats = _pack_weights_and_residuals(
                    block,
                    target,
                    _compute_margins(block, forest_index, finished[forest_index]),
                )
                stats = (
                    [packed_stats, block.lengths[:num_rows]]
                    if is_weighted
                    else [packed_stats]
                )
                fast_bundles.enter(
                    cells,
                    {column: block.bins[column][:num_rows] for column in fast_cols},
                    stats,
                )
                run_starts = (
                    change_mask[:num_rows] | _flag_run_starts([cells], num_rows)
                ).nonzero()[0]
                bins = {
                    column: block.bins[column].take(run_starts) for column in slow_cols
                }
                slow_bundles.enter(
                    cells.take(run_starts),
                    bins,
                    [np.add.reduceat(values, run_starts) for values in stats],
                )
        by_feature = slow_bundles.by_input() | fast_bundles.by_input()
        by_leaves = np.hstack(
            [by_feature[column] for column in sorted(by_feature)]
        ).reshape(*leaf_counts, -1, 3)
        axes = range(len(leaf_counts))
        return np.vstack(
            [
                by_leaves.sum(axis=tuple(other for other in axes if other != axis))
                for axis in axes
            ]
        )

    yield [build_histogram(*pair) for pair in enumerate(goals)]


class _FeatureBundles:
    """Histograms of bundled features by cell (a combination of leaves). With unit weights, weight sums are row counts."""

    def __init__(
        self,
        target: ForestTarget,
        columns: Sequence[int],
        num_cells: int,
        is_weighted: bool,
    ):
        self.own_bins = target.own_bins
        self.sizes = target.sizes
        self.cells = num_cells
        self.bundles: list[list[int]] = []
        for column in sorted(columns, key=lambda column: -self.sizes[column]):
            for bundle in self.bundles:
                if self._combinations([*bundle, column]) <= MAX_COMBINATIONS:
                    bundle.append(column)
                    break
            else:
                self.bundles.append([column])
        dtypes = (complex, np.int32) if is_weighted else (complex,)
        self.tables = [
            [
                np.zeros(num_cells * self._combinations(bundle), dtype)
                for dtype in dtypes
            ]
            for bundle in self.bundles
        ]

    def enter(
        self,
        cells: np.ndarray,
        bins: Mapping[int, np.ndarray],
        stats: Sequence[np.ndarray],
    ) -> None:
        """Accumulate `_pack_weights_and_residuals` output, plus row counts if weighted, by cell and shared bin."""
        for bundle, tables in zip(self.bundles, self.tables, strict=True):
            indices = cells
            for column in bundle:
                indices = indices * self.sizes[column] + _remap_bins(
                    bins[column], self.own_bins[column]
                )
            indices = indices.astype(np.intp)
            for table, values in zip(tables, stats, strict=True):
                np.add.at(
                    table,
                    indices,
                    values.astype(table.dtype, copy=False).view(table.dtype),
                )

    def by_input(self) -> dict[int, np.ndarray]:
        """Return each feature's row counts, weight sums and residual sums by cell and bin."""
        histograms = {}
        for bundle, tables in zip(self.bundles, self.tables, strict=True):
            for column in bundle:
                tables = [
                    table.reshape(self.cells, self.sizes[column], -1)
                    for table in tables
                ]
                sums = [table.sum(axis=2) for table in tables]
                histograms[column] = np.stack(
                    [sums[-1].real, sums[0].real, sums[0].imag], axis=2
                )
                tables = [table.sum(axis=1) for table in tables]
        return histograms

    def _combinations(self, bundle: Sequence[int]) -> int:
        return math.prod(self.sizes[column] for column in bundle)


@cache
def _freeze_worker_gc() -> None:
    """Exempt imported modules from the garbage collection after each task, which takes as long as a short pass."""
    gc.freeze()


def _flag_run_starts(columns: Sequence[np.ndarray], num_rows: int) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(num_rows, bool)
    is_run_start[0] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def _remap_bins(shared_bins: np.ndarray, bin_map: np.ndarray) -> np.ndarray:
    if len(bin_map) == bin_map[-1] + 1:
        return shared_bins
    if shared_bins.itemsize == 1:
        return np.frombuffer(
            shared_bins.tobytes().translate(bin_map.tobytes().ljust(256)), np.uint8
        )
    return bin_map.take(shared_bins)


def _assign_leaves(
    splits: TreeSplits, bins: Sequence[np.ndarray], num_rows: int
) -> np.ndarray:
    """Return the leaf index, counted from the left, for each of the first `num_rows` rows."""
    positions = np.zeros(num_rows, np.uint8)
    for level in splits:
        goes_right = np.zeros(num_rows, bool)
        for node, (column, split_bin) in enumerate(level):
            goes_right |= (positions == node) & (bins[column][:num_rows] > split_bin)
        positions += positions + goes_right.view(np.uint8)
    return positions


def _compute_margins(
    block: TrainingBlock, forest_index: int, finished: TreeUpdates
) -> np.ndarray:
    margins = block.margins[forest_index]
    return sum(
        (
            leaf_values.take(_assign_leaves(splits, block.bins, len(margins)))
            for splits, leaf_values in finished
        ),
        margins,
    )


def _pack_weights_and_residuals(
    block: TrainingBlock, target: ForestTarget, margins: np.ndarray
) -> np.ndarray:
    """Pack each run's weight and weighted residual into a complex number, so one operation accumulates both.

    Adding and subtracting `rounding_offset` quantises the values so that their sums are exact and order-independent.
    """
    train_slice = slice(len(margins))
    rounding_offset = 2.0 ** math.ceil(math.log2(8 * target.weight_bound))
    signs = block.signs[target.label, train_slice]
    weights = block.weights[train_slice]
    packed = np.empty(len(margins), complex)
    residuals = np.exp(2 * signs * margins, dtype=float)
    residuals += 1
    np.divide(4 * signs * weights, residuals, out=residuals)
    for values, component in (
        (weights.astype(float), packed.real),
        (residuals, packed.imag),
    ):
        values += rounding_offset
        values -= rounding_offset
        np.multiply(values, block.lengths[train_slice], out=component)
    return packed

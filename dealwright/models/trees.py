"""Gradient-boosted regression trees, trained from histograms that each task aggregates over its binned rows.

Training trees sequentially takes one pass per level per tree. Here training is pipelined: each pass starts a tree and
adds a level to every unfinished tree, so it also completes one. A tree's final splits and leaves are fitted to the
exact residuals of all earlier trees; its upper splits are chosen while up to three of those are still growing.

Each pass trains any number of forests. They share one cached copy of the data, binned finely enough for all of
them, and each is identical to a forest trained separately on its own rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from dealwright.models.histograms import ForestTarget, TreeSplits, advanced, summarise

BINS = 32
# Sentinel threshold for an unsplit node. No bin exceeds it, so all rows go to the left child.
NO_SPLIT_BIN = BINS

# Number of completed trees shipped with the tasks before they are added to the cached margins.
TREES_PER_CACHE = 6
# Approximate number of task histograms merged per treeReduce node, lowered when tasks return many forests' histograms.
FAN_IN = 128
MIN_FAN_IN = 16


class ForestParams(NamedTuple):
    """Hyperparameters for training a forest of boosted trees."""

    trees: int
    learning_rate: float
    depth: int
    min_leaf_rows: int


@dataclass
class Tree:
    """A regression tree, indexed by level and node.

    `splits` holds the feature and the highest bin that goes left. `sums` holds the row count, weight and residual sums.
    """

    step: float
    splits: list[list[tuple[int, int]]] = field(default_factory=list)
    sums: list[np.ndarray] = field(default_factory=list)

    @property
    def leaf_steps(self) -> np.ndarray:
        """Each leaf's contribution to the margin."""
        _, weights, residuals = self.sums[-1].T
        return self.step * _safe_divide(residuals, weights)

    def add_level(self, histograms: np.ndarray, min_leaf_rows: int) -> None:
        """Split each leaf to minimise the squared error, given its histograms by feature and bin."""
        left = histograms.cumsum(axis=2).reshape(len(histograms), -1, 3)
        parent = left[:, -1:]
        right = parent - left
        gains = (
            _explained_sum_of_squares(left)
            + _explained_sum_of_squares(right)
            - _explained_sum_of_squares(parent)
        )
        is_valid = (np.minimum(left[..., 0], right[..., 0]) >= min_leaf_rows) & (
            gains > 1e-12 * _explained_sum_of_squares(parent)
        )
        splits, children = [], []
        for node, best in enumerate(
            np.where(is_valid, gains, 0).argmax(axis=1).tolist()
        ):
            splits.append(
                divmod(best, BINS) if is_valid[node, best] else (0, NO_SPLIT_BIN)
            )
            split_index = best if is_valid[node, best] else -1
            children += [left[node, split_index], right[node, split_index]]
        self.splits.append(splits)
        self.sums = [
            np.reshape(children, (2**level, -1, 3)).sum(axis=1)
            for level in range(len(self.splits) + 1)
        ]


def train_forests(
    blocks: RDD, targets: Sequence[ForestTarget], params: ForestParams
) -> list[list[Tree]]:
    """Train one forest per target, fitting every tree on all of that target's rows.

    The cached RDDs keep their lineage, so partitions on a lost executor are recomputed.
    """
    reduce_depth = max(
        1,
        math.ceil(
            math.log(blocks.getNumPartitions(), max(MIN_FAN_IN, FAN_IN // len(targets)))
        ),
    )
    forests: list[list[Tree]] = [[] for _ in targets]
    n_cached = n_finished = 0
    cached_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        while n_finished < params.trees:
            # The first tree fits the labels directly (half the initial residuals) and must finish before others start.
            if len(forests[0]) < (params.trees if n_finished else 1):
                for forest in forests:
                    forest.append(Tree(params.learning_rate if n_finished else 0.5))
            pending, growing = [], []
            for target, forest in zip(targets, forests, strict=True):
                pending.append(
                    [
                        (
                            _to_shared_bin_splits(target, tree),
                            tree.leaf_steps.astype(np.float32),
                        )
                        for tree in forest[n_cached:n_finished]
                    ]
                )
                growing.append(
                    [
                        _to_shared_bin_splits(target, tree)
                        for tree in forest[n_finished:]
                    ]
                )
            if n_finished - n_cached == TREES_PER_CACHE:
                cached_rdds.append(
                    cached_rdds[-1]
                    .map(partial(advanced, pending))
                    .persist(StorageLevel.MEMORY_AND_DISK)
                )
                n_cached, pending = n_finished, [[] for _ in targets]
            totals = (
                cached_rdds[-1]
                .mapPartitions(partial(summarise, targets, pending, growing))
                .treeReduce(_add_elementwise, reduce_depth)
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            for target, forest, sums in zip(targets, forests, totals, strict=True):
                _add_levels(forest[n_finished:], target, sums, params.min_leaf_rows)
            n_finished += len(forests[0][n_finished].splits) == params.depth
        return forests
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _to_shared_bin_splits(target: ForestTarget, tree: Tree) -> TreeSplits:
    """Convert the tree's split thresholds from the target's bins to the shared bins."""
    return [
        [
            (
                feature,
                int(target.own_bins[feature].searchsorted(threshold, "right")) - 1,
            )
            for feature, threshold in level
        ]
        for level in tree.splits
    ]


def _add_levels(
    trees: Sequence[Tree], target: ForestTarget, sums: np.ndarray, min_leaf_rows: int
) -> None:
    histograms = np.zeros((len(sums), len(target.sizes), BINS, 3))
    histograms[:, np.greater.outer(target.sizes, range(BINS))] = sums
    for tree in trees:
        tree_histograms, histograms = np.split(histograms, [2 ** len(tree.splits)])
        tree.add_level(tree_histograms, min_leaf_rows)


def _safe_divide(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.divide(values, weights, out=np.zeros_like(values), where=weights > 0)


def _explained_sum_of_squares(sums: np.ndarray) -> np.ndarray:
    return _safe_divide(sums[..., 2] ** 2, sums[..., 1])


def _add_elementwise(
    first: list[np.ndarray], second: list[np.ndarray]
) -> list[np.ndarray]:
    return list(map(np.add, first, second))

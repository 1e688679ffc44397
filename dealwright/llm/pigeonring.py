"""Hamming distance self-join on 64-bit fingerprints, using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into m = distance + 1 segments arranged in a ring. If two fingerprints differ in at most `distance`
bits, there is a start segment from which every chain of consecutive segments stays within its error budget: the
first l segments differ in at most l * distance / m bits, which rounds down to l - 1. A prefix of that chain is the
blocking key on which Spark shuffles candidates. The remaining segments prune candidates inside each task, and the
full Hamming distance is computed only for those that pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.llm.arrays import count_remaining, find_run_offsets
from dealwright.llm.components import EDGE_SCHEMA, contract
from dealwright.llm.tasks import Batches, map_batches
from dealwright.operators.joins import lookup_join
from dealwright.sources.scratch import materialize

FINGERPRINT_BITS = 64
# Comparing a fingerprint with this many others costs about as much as shuffling it once more.
MAX_RANDOM_CANDIDATES = 256
BLOCK_ROWS = 2048
TILE_COLUMNS = ("start", "key", "low_block", "high_block")


@dataclass(frozen=True)
class RingLayout:
    """Segment layout for a maximum Hamming distance. Each segment has two halves that keys can mask independently."""

    distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"the distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}"
            )

    @property
    def segments(self) -> int:
        """The number of segments in the ring."""
        return self.distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of `length` segments."""
        return length * self.distance // self.segments

    def chain_mask(self, start: int, length: int) -> int:
        """Return the bitmask covering `length` consecutive segments from `start`."""
        return sum(self._half(2 * start + half) for half in range(2 * length))

    def key_masks(self, length: int) -> list[tuple[int, int]]:
        """Return the (start, mask) pairs that define blocking keys for chains of `length` segments.

        Two fingerprints whose chain meets all its budgets are equal under at least one mask for that start. Each
        differing bit invalidates one half-segment. The n-th such bit cannot occur before the segment whose budget
        reaches n, so each mask excludes `length - 1` halves that satisfy this constraint.
        """
        excluded_halves = [
            halves
            for halves in combinations(range(2, 2 * length), length - 1)
            if all(half >= 2 * i for i, half in enumerate(halves, 1))
        ]
        return [
            (
                start,
                self.chain_mask(start, length)
                - sum(self._half(2 * start + half) for half in halves),
            )
            for start in range(self.segments)
            for halves in excluded_halves
        ]

    def key_length_for(self, num_fingerprints: int) -> int:
        """Return the shortest key length that keeps random collisions low. Key length does not affect recall."""
        for length in range(1, self.segments):
            key_bits = (length + 1) * FINGERPRINT_BITS / (2 * self.segments)
            if num_fingerprints <= MAX_RANDOM_CANDIDATES * 2**key_bits:
                return length
        return self.segments

    def within_budgets(
        self, diff_bits: np.ndarray, start: int, checked: int = 0
    ) -> np.ndarray:
        """Return indices of XORed pairs whose chains from `start` meet their budgets, excluding the full ring."""
        indices = np.arange(len(diff_bits))
        for length in range(checked + 1, self.segments):
            in_budget = np.bitwise_count(
                diff_bits & np.uint64(self.chain_mask(start, length))
            ) <= self.budget(length)
            indices = indices[in_budget]
            diff_bits = diff_bits[in_budget]
        return indices

    def _half(self, index: int) -> int:
        num_halves = 2 * self.segments
        index %= num_halves
        return (1 << (index + 1) * FINGERPRINT_BITS // num_halves) - (
            1 << index * FINGERPRINT_BITS // num_halves
        )


def find_spanning_edges(
    fingerprints: DataFrame,
    distance: int,
    key_length: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges (node, parent) with the same connected components as the graph of all pairs within `distance`.

    The nodes are distinct, non-null values of `fingerprint`. `key_length` is the number of segments in a blocking
    key and by default is derived from the row count. A hot key with more than `block_rows` fingerprints is split
    into blocks, and each pair of blocks (a tile) is compared separately. Both settings only affect how the work is
    distributed. Tasks emit star graphs, so a dense cluster never produces a quadratic number of edges.
    """
    ring = RingLayout(distance)
    key_length = key_length or ring.key_length_for(fingerprints.count())
    key_exprs = ", ".join(
        f"struct({start} AS start, xxhash64({mask_index}, fingerprint & {_to_signed_int64(mask)}L) AS key)"
        for mask_index, (start, mask) in enumerate(ring.key_masks(key_length))
    )
    keyed_df = fingerprints.selectExpr("fingerprint", f"inline(array({key_exprs}))")
    hot_keys_df = materialize(
        keyed_df.groupBy("key").count().filter(F.col("count") > block_rows)
    )
    tiles_df = (
        lookup_join(keyed_df, hot_keys_df, "key")
        .withColumn("blocks", F.expr(f"int(coalesce(ceil(count / {block_rows}), 1))"))
        .withColumn("own", F.expr("int(pmod(xxhash64(fingerprint), blocks))"))
        .withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
        .selectExpr(
            "start",
            "key",
            "least(own, other) AS low_block",
            "greatest(own, other) AS high_block",
            "fingerprint",
        )
        .repartition(*TILE_COLUMNS)
        .sortWithinPartitions(*TILE_COLUMNS)
    )
    return map_batches(
        tiles_df, partial(_build_tile_edges, ring, key_length), EDGE_SCHEMA
    )


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS)


def _build_tile_edges(ring: RingLayout, key_length: int, batches: Batches) -> Batches:
    return contract(
        edges
        for batch in _rebatch_by_tile(batches)
        for edges in _find_close_pairs(ring, key_length, batch)
    )


def _find_tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return find_run_offsets(*(batch[column].to_numpy() for column in TILE_COLUMNS))


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = _find_tile_offsets(combined)[-2]
        pending = [combined[last_tile_start:]]
        yield combined[:last_tile_start]
    yield from pending


def _find_close_pairs(
    ring: RingLayout, key_length: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield matching pairs by comparing each row with every later row in its tile, vectorised across tiles."""
    nodes = batch["fingerprint"].to_numpy()
    starts = batch["start"].to_numpy()
    bits = nodes.view(np.uint64)
    num_following = count_remaining(_find_tile_offsets(batch)) - 1
    for start in np.unique(starts).tolist():
        indices = np.flatnonzero(starts == start)
        for offset in range(1, num_following[indices].max() + 1):
            indices = indices[num_following[indices] >= offset]
            diff_bits = bits[indices] ^ bits[indices + offset]
            candidates = ring.within_budgets(diff_bits, start, checked=key_length)
            matches = indices[
                candidates[np.bitwise_count(diff_bits[candidates]) <= ring.distance]
            ]
            if len(matches):
                yield pa.record_batch(
                    {"node": nodes[matches], "parent": nodes[matches + offset]}
                )

"""Cached Arrow batches for iterative training, where each pass aggregates a table into a fixed-size NumPy array."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.sources.scratch import ship_package

# Partial sums are tree-aggregated with about this fan-in until the result is small enough to collect.
FAN_IN = 64
MAX_COLLECTED_VALUES = 2**24
# Cardinality limit: every distinct value gets a coefficient, and the solver holds them all in memory.
MAX_TEXT_VALUES = 100_000

# Unless this is set to the maximum integer, Spark recomputes the size of every column after appending each row.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

PACKED_SCHEMA = (
    "payload binary, texts array<struct<name: string, value: string, rows: bigint>>"
)

BatchAggregator = Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class PackedBatches:
    """A table stored as compressed Arrow batches, one per row of `packed`. String columns are dictionary-encoded."""

    packed: DataFrame
    partitions: int

    def text_values(self) -> list[tuple[str, str]]:
        """Return distinct (string column, value) pairs, most frequent first. Raise if over `MAX_TEXT_VALUES`."""
        counts_df = (
            self.packed.selectExpr("inline(texts)")
            .groupBy("name", "value")
            .agg(F.sum("rows").alias("rows"))
        )
        values = counts_df.orderBy(F.desc("rows"), "name", "value").take(
            MAX_TEXT_VALUES + 1
        )
        if len(values) > MAX_TEXT_VALUES:
            raise ValueError(
                f"the category columns hold over {MAX_TEXT_VALUES} different values; clean them first"
            )
        return [(row.name, row.value) for row in values]

    def add_up(self, aggregator: BatchAggregator, shape: tuple[int, ...]) -> np.ndarray:
        """Sum the results of `aggregator` over all batches. Return zeros if there are no batches."""

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _sum_arrays(
                aggregator(pa.ipc.open_stream(payload).read_next_batch())
                for payload in _iter_payloads(batches)
            )

        def merge_partial_sums(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _sum_arrays(
                np.frombuffer(payload) for payload in _iter_payloads(batches)
            )

        sums_df = self.packed.select("payload").mapInArrow(
            aggregate_partition, "payload binary"
        )
        num_partitions = self.partitions
        max_collect_partitions = max(
            1, min(FAN_IN, MAX_COLLECTED_VALUES // math.prod(shape))
        )
        while num_partitions > max_collect_partitions:
            num_partitions = math.ceil(num_partitions / FAN_IN)
            sums_df = sums_df.repartition(num_partitions).mapInArrow(
                merge_partial_sums, "payload binary"
            )
        return sum(
            (np.frombuffer(row.payload).reshape(shape) for row in sums_df.collect()),
            np.zeros(shape),
        )


@contextmanager
def cached_batches(rows: DataFrame, min_rows: int = 1) -> Iterator[PackedBatches]:
    """Cache `rows` for multiple passes. Rows are converted to Arrow once, so each pass only transfers bytes.

    The cache keeps its lineage, so partitions on a lost executor are recomputed. Because the rows are narrow, this
    thread's jobs limit batches by row count only, unless the session sets a byte limit. Each task coalesces its
    batches until they reach `min_rows`.
    """
    ship_package(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    previous_limit = sc.getLocalProperty(BATCH_BYTES_CONFIG_KEY)
    packed_df = rows.mapInArrow(partial(_pack_batches, min_rows), PACKED_SCHEMA)
    # Spark shares a cache entry between plans that differ only in column names; the token makes this plan unique.
    packed_df = packed_df.withColumn("token", F.lit(uuid4().hex)).persist()
    try:
        sc.setLocalProperty(BATCH_BYTES_CONFIG_KEY, str(2**31 - 1))
        yield PackedBatches(packed_df, packed_df.rdd.getNumPartitions())
    finally:
        sc.setLocalProperty(BATCH_BYTES_CONFIG_KEY, previous_limit)
        packed_df.unpersist()


def to_matrix(batch: pa.RecordBatch, columns: Iterable[str]) -> np.ndarray:
    """Convert the given numeric columns to a matrix of doubles with one row per record."""
    return np.array([batch.column(name).to_numpy() for name in columns], dtype=float).T


def _coalesce_batches(
    min_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer = []
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _pack_batches(
    min_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    value_counts_type = pa.list_(
        pa.struct({"name": pa.string(), "value": pa.string(), "rows": pa.int64()})
    )
    for batch in _coalesce_batches(min_rows, batches):
        columns, value_counts = (
            dict(zip(batch.column_names, batch.columns, strict=True)),
            [],
        )
        for name, column in columns.items():
            if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
                columns[name] = column.dictionary_encode()
                counts = np.bincount(columns[name].indices.to_numpy())
                value_counts += [
                    (name, *pair)
                    for pair in zip(
                        columns[name].dictionary.to_pylist(), counts, strict=True
                    )
                ]
        encoded = pa.record_batch(columns)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, encoded.schema, options=options) as writer:
            writer.write_batch(encoded)
        yield _wrap_payload(sink.getvalue().to_pybytes()).append_column(
            "texts", pa.array([value_counts], value_counts_type)
        )


def _wrap_payload(payload: bytes) -> pa.RecordBatch:
    return pa.record_batch({"payload": pa.array([payload], pa.binary())})


def _iter_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    return (payload.as_py() for batch in batches for payload in batch.column("payload"))


def _sum_arrays(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = sum(arrays)
    if isinstance(total, np.ndarray):
        yield _wrap_payload(total.astype(float).tobytes())

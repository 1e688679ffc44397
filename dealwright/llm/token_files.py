"""Store a corpus as a single token id stream, sorted by `doc_id`, in patched frame-of-reference (PFOR) blocks.

The stream is range-partitioned by `doc_id` into shards, and each shard is split into segments at document
boundaries. A segment holds its encoded blocks (see `pfor`), their start offsets, and its document ids and lengths.
Segments are stored as Parquet rows under `segments/`, so Spark can commit them atomically to any supported storage
and split and prune them on read. `shards/` records each shard's offset in the stream and is written last.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwright.llm import pfor
from dealwright.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    iter_bounded_slices,
)
from dealwright.llm.tasks import Batches, map_batches, iter_text_chunks, sanitize_text
from dealwright.llm.tokenizing import DocumentEncoder

SEGMENT_TOKENS = 1 << 19
# Segment rows are large, so flush row groups early to bound memory usage on read.
WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
SEGMENT_SCHEMA = (
    "shard int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "block_starts binary, blocks binary"
)
SHARD_SCHEMA = "shard int, shard_start long"
BLOCK_START_DTYPE = "<u4"


def write_token_files(
    documents: DataFrame,
    path: str,
    encoder: DocumentEncoder,
    percentile: float = pfor.DEFAULT_PERCENTILE,
) -> "TokenFiles":
    """Tokenize `documents` (doc_id, text) and write the result to a new directory at `path`.

    Each block's bit width covers `percentile` of its token ids; the rest are stored as exceptions. Every row is one
    document, including duplicates. Null or empty text encodes to just the end-of-document token, and long text is
    never truncated. Null ids sort first, and ties on `doc_id` are broken by a hash of the text. Other columns are
    ignored. Empty input produces files with no documents.
    """
    sort_keys = [F.col("doc_id"), F.col("text_hash")]
    sorted_documents = (
        documents.select(
            F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            F.spark_partition_id().alias("shard"),
            "doc_id",
            sanitize_text().alias("text"),
        )
    )
    token_files = TokenFiles(documents.sparkSession, path)
    segments = map_batches(
        sorted_documents, partial(_encode_shard, encoder, percentile), SEGMENT_SCHEMA
    )
    segments.write.options(**WRITE_OPTIONS).parquet(f"{path}/segments")
    (
        token_files.segments()
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .selectExpr(
            "shard", "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS shard_start"
        )
        .write.parquet(f"{path}/shards")
    )
    return token_files


@dataclass(frozen=True)
class TokenFiles:
    """Reader for `write_token_files` output. Token ids are returned as little-endian unsigned 32-bit integers."""

    spark: SparkSession
    path: str

    def segments(self) -> DataFrame:
        """Read the stored segments without decoding them."""
        return self.spark.read.schema(SEGMENT_SCHEMA).parquet(f"{self.path}/segments")

    def documents(self) -> DataFrame:
        """Return one row per document: doc_id, start (its token offset in the stream), n_tokens and ids."""
        return map_batches(
            self._placed(),
            _decode_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def token_range(self, first: int, stop: int) -> DataFrame:
        """Return the tokens at offsets [`first`, `stop`) as (start, ids) rows, decoding only the blocks needed."""
        overlaps = F.greatest("start", F.lit(first)) < F.least(
            F.col("start") + F.col("n_tokens"), F.lit(stop)
        )
        segments = self._placed().filter(overlaps).drop("doc_ids", "lengths")
        return map_batches(
            segments, partial(_decode_range, first, stop), "start long, ids binary"
        )

    def _placed(self) -> DataFrame:
        """Return segments with their global `start` offset. Spark broadcasts the shard table only if it fits."""
        shards = self.spark.read.schema(SHARD_SCHEMA).parquet(f"{self.path}/shards")
        return (
            self.segments()
            .join(shards, "shard")
            .withColumn("start", F.expr("shard_start + offset"))
        )


def _encode_shard(
    encoder: DocumentEncoder, percentile: float, batches: Batches
) -> Batches:
    chunk_offset = 0
    for chunk in iter_text_chunks(batches):
        ids, doc_offsets = encoder.encode(chunk["text"])
        lengths = np.diff(doc_offsets)
        for doc_slice in iter_bounded_slices(doc_offsets, SEGMENT_TOKENS):
            first = doc_offsets[doc_slice.start]
            stop = doc_offsets[doc_slice.stop]
            blocks, block_starts = pfor.encode(ids[first:stop], percentile)
            list_offsets = pa.array([0, doc_slice.stop - doc_slice.start], pa.int32())
            yield pa.record_batch(
                {
                    "shard": chunk["shard"][:1],
                    "offset": [chunk_offset + first],
                    "n_tokens": [stop - first],
                    "doc_ids": pa.ListArray.from_arrays(
                        list_offsets, chunk["doc_id"][doc_slice]
                    ),
                    "lengths": pa.ListArray.from_arrays(
                        list_offsets, lengths[doc_slice]
                    ),
                    "block_starts": [block_starts.astype(BLOCK_START_DTYPE).tobytes()],
                    "blocks": [blocks.tobytes()],
                }
            )
        chunk_offset += len(ids)


def _read_segment_buffers(segment: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    blocks = segment["blocks"].as_buffer()
    block_starts = segment["block_starts"].as_buffer()
    return np.frombuffer(blocks, np.uint8), np.frombuffer(
        block_starts, BLOCK_START_DTYPE
    )


def _decode_documents(batches: Batches) -> Batches:
    for batch in batches:
        for segment in batch.to_struct_array():
            lengths = segment["lengths"].values
            doc_offsets = lengths_to_offsets(lengths.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment["start"].as_py() + doc_offsets[:-1],
                    "n_tokens": lengths,
                    "ids": to_binary_array(
                        pfor.decode(*_read_segment_buffers(segment)), doc_offsets
                    ),
                }
            )


def _decode_range(first: int, stop: int, batches: Batches) -> Batches:
    for batch in batches:
        for segment in batch.to_struct_array():
            start = segment["start"].as_py()
            n_tokens = segment["n_tokens"].as_py()
            ids = pfor.decode_range(
                *_read_segment_buffers(segment),
                max(first - start, 0),
                min(stop - start, n_tokens),
            )
            yield pa.record_batch(
                {"start": [max(first, start)], "ids": [ids.tobytes()]}
            )

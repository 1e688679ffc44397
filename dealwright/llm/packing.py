"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", NeurIPS 2024).

Each document is split into as many maximum-length sequences as possible, and the remainder into descending powers
of two: 5,000 tokens become 2048 + 2048 + 512 + 256 + 128 + 8. Sequences are bucketed by length, so a batch drawn
from one bucket needs no padding, and no sequence crosses a document boundary. Packing does not shuffle tokens: each
task writes its own part of every bucket.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwright.llm.arrays import to_binary_array, lengths_to_offsets
from dealwright.llm.tasks import Batches, map_batches, iter_text_chunks, sanitize_text
from dealwright.llm.tokenizing import DocumentEncoder
from dealwright.sources.scratch import materialize

SEQUENCE_SCHEMA = "shard int, ordinal long, doc_id long, start long, doc_tokens long, ids binary, length long"
WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(32 << 20)}


def pack_documents(
    documents: DataFrame, path: str, encoder: DocumentEncoder, max_length: int = 2048
) -> DataFrame:
    """Write `documents` (doc_id, text) as sequences to the new directory `path` and return them via `read_sequences`.

    Each bucket is a partition directory `length=<tokens>`. Every input row is one document, including duplicates and
    rows with null ids. A null or empty text produces one sequence containing the end token, and every token of a long
    text appears in exactly one sequence. Other columns are ignored. Empty input produces no sequences.
    """
    if max_length.bit_count() != 1 or max_length < 1:
        raise ValueError("max_length must be a power of two")
    texts = documents.select(
        F.spark_partition_id().alias("shard"),
        F.col("doc_id").cast("long"),
        sanitize_text().alias("text"),
    )
    sequences = map_batches(
        texts,
        partial(_split_shard_into_sequences, encoder, max_length),
        SEQUENCE_SCHEMA,
    )
    sequences.write.options(**WRITE_OPTIONS).partitionBy("length").parquet(path)
    return read_sequences(documents.sparkSession, path)


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Read sequences as sequence_id, length, doc_id, start (token offset in the document), doc_tokens and ids.

    Sequence ids are consecutive from 0, ordered by descending length and then by input order, so each bucket covers
    a contiguous id range. Token ids are little-endian unsigned 32-bit integers. Filtering on `length` prunes
    partitions, so only that bucket's token ids are read.
    """
    sequences = spark.read.schema(SEQUENCE_SCHEMA).parquet(path)
    # One row per write task and bucket. Materialize it so Spark knows its size and broadcasts it only if it fits.
    id_offsets = materialize(
        sequences.groupBy("length", "shard")
        .count()
        .selectExpr(
            "length",
            "shard",
            "sum(count) OVER (ORDER BY length DESC, shard) - count AS first_id",
        )
    )
    return sequences.join(id_offsets, ["length", "shard"]).selectExpr(
        "first_id + ordinal AS sequence_id",
        "length",
        "doc_id",
        "start",
        "doc_tokens",
        "ids",
    )


def split_into_powers_of_two(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split document lengths into powers of two and return each sequence's document index and length, in order."""
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // lengths
    counts[:, 1:] %= 2
    doc_indices, bucket_indices = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), len(lengths)
    )
    return doc_indices, lengths[bucket_indices]


def _split_shard_into_sequences(
    encoder: DocumentEncoder, max_length: int, batches: Batches
) -> Batches:
    bucket_counts: dict[int, int] = {}
    for chunk in iter_text_chunks(batches):
        token_ids, doc_offsets = encoder.encode(chunk["text"])
        doc_lengths = np.diff(doc_offsets)
        doc_indices, lengths = split_into_powers_of_two(doc_lengths, max_length)
        sequence_offsets = lengths_to_offsets(lengths)
        ordinals = np.empty_like(lengths)
        for length, count in zip(*np.unique(lengths, return_counts=True), strict=True):
            ordinals[lengths == length] = bucket_counts.setdefault(
                length, 0
            ) + np.arange(count)
            bucket_counts[length] += count
        yield pa.record_batch(
            {
                "shard": chunk["shard"].take(doc_indices),
                "ordinal": ordinals,
                "doc_id": chunk["doc_id"].take(doc_indices),
                "start": sequence_offsets[:-1] - doc_offsets[doc_indices],
                "doc_tokens": doc_lengths[doc_indices],
                "ids": to_binary_array(token_ids, sequence_offsets),
                "length": lengths,
            }
        )

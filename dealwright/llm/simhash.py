"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, STOC 2002) and pigeonring filtering.

Each text is ASCII-lowercased and split on ASCII whitespace. Its shingles are all n-grams of `shingle_words` words,
including duplicates, joined by a single space; a shorter text is one shingle. A fingerprint bit is set if it is set in
more than half of the shingles' XXH64 hashes. Fingerprints that differ in at most `distance` bits share an edge, and
each connected component is a near-duplicate group.

Exact duplicates share a fingerprint and only distinct fingerprints are searched, so any number of copies adds just one
row to the search. Null and blank texts have fingerprint zero and are matched as usual. Long texts are not truncated.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dealwright.llm.components import find_connected_components
from dealwright.llm.pigeonring import FINGERPRINT_BITS, find_spanning_edges
from dealwright.llm.tasks import apply_text_udf
from dealwright.operators.joins import lookup_join
from dealwright.sources.scratch import materialize

SHINGLE_SIZE = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42
ROW_KEY_COLUMNS = ("id_or_zero", "row_hash")
# Bit counts are summed as uint16, so process at most this many shingles at a time to avoid overflow.
SHINGLES_PER_COUNT = 2**16 - 1


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint (signed) and component_id for each row of `documents` (doc_id, text).

    component_id is the minimum doc_id in the group. Duplicate rows are preserved. Rows are grouped by text alone,
    even if they share an id. Rows with a null id are included, and a group with only such rows has a null
    component_id. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints_df = _fingerprint_documents(documents, shingle_words)
    representatives_df = _find_group_representatives(
        fingerprints_df, F.col("doc_id"), distance
    )
    return lookup_join(fingerprints_df, representatives_df, "fingerprint").selectExpr(
        "doc_id", "fingerprint", "first AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, with all its columns, choosing the minimum doc_id (nulls last).

    Ties on doc_id are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept.
    """
    fingerprints_df = _fingerprint_documents(documents, shingle_words)
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), *ROW_KEY_COLUMNS)
    representatives_df = (
        _find_group_representatives(fingerprints_df, sort_key, distance)
        .filter("own_first = first")
        .select("first.*")
    )
    # Spark also applies the row_number limit before the shuffle, so heavily duplicated rows do not cause skew.
    row_number = F.row_number().over(
        Window.partitionBy(*ROW_KEY_COLUMNS).orderBy(*ROW_KEY_COLUMNS)
    )
    return (
        documents.select(*_build_row_key(), F.struct("*").alias("document"))
        .withColumn("nth_repeat", row_number)
        .filter("nth_repeat = 1")
        .join(representatives_df, list(ROW_KEY_COLUMNS), "left_semi")
        .select("document.*")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_SIZE) -> int:
    """Return the SimHash fingerprint of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(shingle_size)),
            strict=False
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        pa.int64(),
    )


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    fingerprint_col = apply_text_udf(
        documents.sparkSession, partial(_compute_fingerprints, shingle_words), "long"
    )
    return materialize(
        documents.select(
            F.col("doc_id").cast("long"),
            *_build_row_key(),
            fingerprint_col.alias("fingerprint")
        )
    )


def _build_row_key() -> list[Column]:
    """Build a non-null, two-column composite key that identifies rows with the same id and text."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(0)).alias(ROW_KEY_COLUMNS[0]),
        F.xxhash64(doc_id, "text").alias(ROW_KEY_COLUMNS[1]),
    ]


def _find_group_representatives(
    fingerprints_df: DataFrame, sort_key: Column, distance: int
) -> DataFrame:
    """Return each distinct fingerprint with the minimum `sort_key` of its rows (own_first) and its group (first)."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("own_first"))
    )
    components_df = find_connected_components(
        find_spanning_edges(distinct_df, distance)
    ).withColumnRenamed("node", "fingerprint")
    members_df = distinct_df.join(components_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    return lookup_join(
        members_df,
        members_df.groupBy("root").agg(F.min("own_first").alias("first")),
        "root",
    )

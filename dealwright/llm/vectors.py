"""Embedding table utilities and exact inner-product search over the vectors within a task."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealwright.llm.arrays import count_remaining, find_run_offsets
from dealwright.llm.tasks import Batches, map_batches

MATCH_SCHEMA = "query_id long, vec_id long, score double"
MAX_SCORES_PER_BLOCK = 1 << 21
# Matrix multiplication may round equal scores differently. Relative to the vector norms, the error is well below this.
ROUNDING_TOLERANCE = 1e-12


def clean_vectors(df: DataFrame) -> DataFrame:
    """Return (vec_id, embedding), dropping null ids and vectors that are null, all zero or not entirely finite.

    If an id has several valid vectors, the one that sorts last is kept.
    """
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_vectors = df.select(F.col("vec_id").cast("long"), "embedding").filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def to_padded_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert embeddings to a float64 matrix with one row per vector, zero-padded to `dimensions`."""
    matrix = np.zeros((len(embeddings), dimensions))
    has_value = (
        np.arange(dimensions) < pc.list_value_length(embeddings).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(embeddings).to_numpy()
    return matrix


def find_top_k_matches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    mask: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top `k` matches among the vectors allowed by `mask`, excluding its own id.

    Matrix multiplication selects candidates, which are then rescored by summing one dimension at a time. This gives
    a pair the same score in every task and makes identical vectors tie exactly. Ties go to the smaller id.
    """
    mask = mask & (query_ids[:, None] != vec_ids)
    approx_scores = np.where(mask, queries @ vectors.T, -np.inf)
    kth_idx = max(len(vec_ids) - k, 0)
    tolerance = (
        ROUNDING_TOLERANCE
        * np.linalg.norm(queries, axis=1)
        * np.linalg.norm(vectors, axis=1).max()
    )
    threshold = np.partition(approx_scores, kth_idx, axis=1)[:, kth_idx] - tolerance
    query_idx, vec_idx = np.nonzero(mask & ~(approx_scores < threshold[:, None]))
    scores = np.zeros(len(query_idx))
    for query_components, vector_components in zip(queries.T, vectors.T, strict=True):
        scores += query_components[query_idx] * vector_components[vec_idx]
    sort_order = np.lexsort((~vec_ids[vec_idx], scores, query_idx))
    top_k = sort_order[count_remaining(find_run_offsets(query_idx[sort_order])) <= k]
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": vec_ids[vec_idx[top_k]],
            "score": scores[top_k],
        }
    )


def merge_top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct (query_id, rank, vec_id, score) per query. Tasks shuffle only their local top `k`."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


def find_exact_neighbours(
    vectors: DataFrame, queries: pa.Table, dimensions: int, k: int
) -> DataFrame:
    """Find the exact `k` nearest neighbours by a brute-force scan of `vectors`. `queries` must fit in memory."""
    scan = partial(
        _scan_vector_blocks,
        queries["vec_id"].to_numpy(),
        to_padded_matrix(queries["embedding"], dimensions),
        k,
    )
    return merge_top_k_matches(map_batches(vectors, scan, MATCH_SCHEMA), k)


def _scan_vector_blocks(
    query_ids: np.ndarray, queries: np.ndarray, k: int, batches: Batches
) -> Batches:
    rows_per_block = max(1, MAX_SCORES_PER_BLOCK // max(len(queries), 1))
    for batch in batches:
        for start in range(0, batch.num_rows, rows_per_block):
            block = batch[start : start + rows_per_block]
            vectors = to_padded_matrix(block["embedding"], queries.shape[1])
            yield find_top_k_matches(
                query_ids, queries, block["vec_id"].to_numpy(), vectors, np.True_, k
            )

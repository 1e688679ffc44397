"""Approximate nearest neighbour search using shifted Hilbert curves (Liao, Lopez and Leutenegger, ICDE 2001).

Adding one dimension reduces maximum inner product search to nearest neighbour search. Each curve then projects the
vectors onto a few random high-variance directions, applies a random shift, and sorts them by Hilbert key. Spark
range-partitions the sorted keys. Each query is scored exactly against the window of vectors around its position on
each curve, and the top matches from all its windows are merged.

The window size is tuned on the data: it is the smallest at which a sample of the queries reaches the target recall.
Clustered vectors need only small windows. For unstructured vectors the windows grow to a fixed fraction of the
table, and the search costs as much as a blockwise brute-force search.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.llm.arrays import sigmoid
from dealwright.llm.hilbert import compute_hilbert_keys
from dealwright.llm.tasks import Batches, map_batches
from dealwright.llm.vectors import (
    MATCH_SCHEMA,
    MAX_SCORES_PER_BLOCK,
    find_top_k_matches,
    find_exact_neighbours,
    to_padded_matrix,
    merge_top_k_matches,
    clean_vectors,
)
from dealwright.operators.ordering import with_running_total
from dealwright.sources.scratch import materialize

# With this slope the logistic function approximates the normal CDF, so vectors are spread evenly across cells.
NORMAL_SLOPE = 1.7
MAX_RANGE_COMPONENTS = 1 << 22


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for approximate nearest neighbour search.

    The index uses `curves` curves, each with `axes` axes of `bits` bits, fitted on a sample of `fit_rows` vectors.
    `window` is the number of vectors searched on each side of a query. If unset, it is tuned so that `trial_queries`
    sampled queries reach `recall`. Each task scores one range of a curve against at most about `tile_queries` queries.
    """

    curves: int = 4
    axes: int = 8
    bits: int = 7
    fit_rows: int = 4096
    recall: float = 0.95
    trial_queries: int = 256
    window: int | None = None
    min_range_rows: int = 1024
    tile_queries: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class SearchResult:
    """Search matches and the window size used: the number of vectors on each side of a query, per curve."""

    matches: DataFrame
    window: int


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
) -> SearchResult:
    """Find the approximate top `k` `vectors` by inner product for each query. Both inputs are (vec_id, embedding).

    The match columns are query_id, rank (one-based), vec_id and score, the exact inner product in double precision.
    Ties go to the smaller vec_id. A query never matches its own id, and gets all candidates if there are fewer than
    `k`. Both inputs pass through `clean_vectors`, and shorter vectors are zero-padded. Other columns are ignored,
    and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    points = materialize(
        clean_vectors(vectors)
        .withColumn("indexed", F.lit(1))
        .unionByName(clean_vectors(queries).withColumn("indexed", F.lit(0)))
    )
    curves = _Curves.fit(points, config)
    positions = materialize(_compute_curve_positions(points, curves))
    window = max(
        k + 1,
        config.window
        or _tune_window_for_recall(points, positions, curves.dimensions, k, config),
    )
    rows_per_range = min(
        max(window, config.min_range_rows),
        max(1, MAX_RANGE_COMPONENTS // curves.dimensions),
    )

    def rerank(tile: pa.Table) -> pa.Table:
        return _rerank(tile, curves.dimensions, window, k)

    tiles = _assign_tiles(positions, window, rows_per_range, config.tile_queries).join(
        points, ["indexed", "vec_id"]
    )
    tile_matches = tiles.groupBy("curve", "range", "salt").applyInArrow(
        rerank, MATCH_SCHEMA
    )
    return SearchResult(merge_top_k_matches(tile_matches, k), window)


@dataclass(frozen=True)
class _Curves:
    """A fitted mapping from vectors to Hilbert keys. `projections` and `shifts` have one entry per curve."""

    dimensions: int
    longest: float
    bits: int
    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, points: DataFrame, config: SearchConfig) -> "_Curves":
        norm_expr = (
            "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x))"
        )
        dimensions, max_norm = points.selectExpr(
            "coalesce(max(size(embedding)), 1)",
            f"coalesce(max(if(indexed = 1, {norm_expr}, NULL)), 1D)",
        ).first()
        sample = (
            points.filter("indexed = 1")
            .orderBy(F.xxhash64("vec_id"))
            .limit(config.fit_rows)
            .toArrow()
        )
        unit_vectors = _project_to_unit_sphere(
            to_padded_matrix(sample["embedding"], dimensions), np.True_, max_norm
        )
        centre = unit_vectors.sum(axis=0) / max(len(unit_vectors), 1)
        covariance = (
            (unit_vectors - centre).T
            @ (unit_vectors - centre)
            / max(len(unit_vectors), 1)
        )

        rng = np.random.default_rng(config.seed)
        directions = np.linalg.qr(
            covariance @ rng.normal(size=(config.curves, dimensions + 1, config.axes))
        )[0]
        # All axes of a curve share one scale, so that a low-variance direction does not separate neighbours.
        max_std = np.sqrt(
            np.einsum(
                "cia,ij,cja->ca", directions, covariance, directions, optimize=True
            ).max(axis=1)
        )
        projections = (
            directions * NORMAL_SLOPE / np.maximum(max_std, 1e-9)[:, None, None]
        )
        shifts = rng.random((config.curves, directions.shape[2]))
        return cls(dimensions, max_norm, config.bits, centre, projections, shifts)

    def keys(self, batches: Batches) -> Batches:
        for batch in batches:
            vectors = to_padded_matrix(batch["embedding"], self.dimensions)
            centred = (
                _project_to_unit_sphere(
                    vectors, batch["indexed"].to_numpy() == 1, self.longest
                )
                - self.centre
            )
            for curve, (projection, shift) in enumerate(
                zip(self.projections, self.shifts, strict=True)
            ):
                cells = (sigmoid(centred @ projection) + shift) * (1 << self.bits - 1)
                yield pa.record_batch(
                    {
                        "curve": np.full(batch.num_rows, curve, np.int32),
                        "key": compute_hilbert_keys(cells, self.bits),
                        "indexed": batch["indexed"],
                        "vec_id": batch["vec_id"],
                    }
                )


def _project_to_unit_sphere(
    vectors: np.ndarray, is_indexed: np.ndarray, max_norm: float
) -> np.ndarray:
    """Return unit vectors with one extra dimension (0 for queries), so smaller distance means larger inner product."""
    scaled = np.nan_to_num(
        vectors
        / np.where(is_indexed, max_norm, np.linalg.norm(vectors, axis=1))[:, None]
    ).clip(-1, 1)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _compute_curve_positions(points: DataFrame, curves: _Curves) -> DataFrame:
    """Compute `place`, the number of indexed vectors before each point on each curve. Queries sort first on ties."""
    keys = materialize(
        map_batches(
            points, curves.keys, "curve int, key long, indexed int, vec_id long"
        )
    )
    sort_keys = keys.selectExpr("curve", "struct(key, indexed, vec_id) AS point")
    return with_running_total(
        sort_keys, ["curve"], "point", "point.indexed"
    ).selectExpr("curve", "point.indexed", "point.vec_id", "total_before AS place")


def _tune_window_for_recall(
    points: DataFrame,
    positions: DataFrame,
    dimensions: int,
    k: int,
    config: SearchConfig,
) -> int:
    """Return the smallest window at which sampled queries reach `config.recall`, counting hits on any curve."""
    sample_queries = (
        points.filter("indexed = 0")
        .orderBy(F.xxhash64("vec_id"))
        .limit(config.trial_queries)
        .toArrow()
    )
    ground_truth = find_exact_neighbours(
        points.filter("indexed = 1"), sample_queries, dimensions, k
    )
    query_positions = positions.filter("indexed = 0").selectExpr(
        "curve", "vec_id AS query_id", "place AS query_place"
    )
    # Both broadcasts are bounded by trial_queries * k * curves rows.
    expected_matches = query_positions.join(F.broadcast(ground_truth), "query_id")
    gaps = (
        positions.filter("indexed = 1")
        .join(F.broadcast(expected_matches), ["curve", "vec_id"])
        .groupBy("query_id", "vec_id")
        .agg(
            F.expr("min(greatest(place - query_place + 1, query_place - place)) AS gap")
        )
    )
    return gaps.select(F.ceil(F.percentile("gap", config.recall))).first()[0] or 0


def _assign_tiles(
    positions: DataFrame, window: int, rows_per_range: int, queries_per_tile: int
) -> DataFrame:
    """Assign each vector to the range that contains it, and each query to every range that its window overlaps.

    Skewed ranges are salted: their queries are split by `salt`, and their vectors are replicated for each salt.
    """
    ranges_expr = f"sequence(greatest(place - {window}, 0) DIV {rows_per_range}, (place + {window - 1}) DIV {rows_per_range})"
    query_ranges = positions.filter("indexed = 0").selectExpr(
        "*", f"explode({ranges_expr}) AS range"
    )
    vector_ranges = positions.filter("indexed = 1").selectExpr(
        "*", f"place DIV {rows_per_range} AS range"
    )
    salt_counts = query_ranges.groupBy("curve", "range").agg(
        F.expr(f"ceil(count(*) / {queries_per_tile}) AS salts")
    )
    salts_expr = (
        "if(indexed = 1, sequence(0, salts - 1), array(pmod(xxhash64(vec_id), salts)))"
    )
    return (
        query_ranges.unionByName(vector_ranges)
        .join(salt_counts, ["curve", "range"])
        .selectExpr("* EXCEPT (salts)", f"explode({salts_expr}) AS salt")
    )


def _rerank(tile: pa.Table, dimensions: int, window: int, k: int) -> pa.Table:
    """Return the top `k` matches for each query in a tile, among the tile's vectors within the query's window."""
    tile = tile.sort_by([("indexed", "ascending"), ("place", "ascending")])
    ids = tile["vec_id"].to_numpy()
    positions = tile["place"].to_numpy()
    vectors = to_padded_matrix(tile["embedding"], dimensions)
    num_queries = int(np.sum(tile["indexed"].to_numpy() == 0))
    queries_per_block = max(1, MAX_SCORES_PER_BLOCK // len(tile))
    match_batches = []
    for start in range(0, num_queries, queries_per_block):
        query_slice = slice(start, min(start + queries_per_block, num_queries))
        low = positions[query_slice, None] - window
        high = positions[query_slice, None] + window
        candidate_slice = slice(
            *(
                num_queries
                + np.searchsorted(positions[num_queries:], [low.min(), high.max()])
            )
        )
        if candidate_slice.start < candidate_slice.stop:
            in_window = (positions[candidate_slice] >= low) & (
                positions[candidate_slice] < high
            )
            match_batches.append(
                find_top_k_matches(
                    ids[query_slice],
                    vectors[query_slice],
                    ids[candidate_slice],
                    vectors[candidate_slice],
                    in_window,
                    k,
                )
            )
    return pa.Table.from_batches(
        match_batches,
        pa.schema({"query_id": "int64", "vec_id": "int64", "score": "double"}),
    )

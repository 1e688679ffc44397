from itertools import product

import numpy as np
import pytest

from dealwright.llm import queries
from dealwright.llm.hilbert import compute_hilbert_keys
from dealwright.llm.neighbours import SearchConfig, find_nearest_neighbours
from tests.llm.support import read_rows, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def find_exact_neighbours(
    vectors: dict[int, list[float]], query_ids, k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    matches = []
    for query_id in sorted(query_ids):
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_k = [
            index for index in np.lexsort((ids, -scores)) if ids[index] != query_id
        ][:k]
        matches += [
            (query_id, rank, ids[index], scores[index])
            for rank, index in enumerate(top_k, 1)
        ]
    return matches


def recall(actual: list, expected: list[tuple]) -> float:
    """Return the fraction of true neighbours that were retrieved with exactly the expected score."""
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (8, 1), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_sample_corpus(spark, sample_corpus):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_rows(sample_corpus, "embeddings")
    }
    matches = queries.nearest_embeddings(spark, sample_corpus)
    actual = sorted(matches.collect())
    expected = find_exact_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert matches.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert recall(actual, expected) >= 0.9


def test_small_window_achieves_high_recall_on_clustered_vectors_with_varying_norms(
    spark, spread
):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(60, 32))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    points = centres[rng.integers(60, size=3000)] + rng.normal(
        scale=0.02, size=(3000, 32)
    )
    vectors = dict(enumerate((points * rng.uniform(0.9, 1.1, (3000, 1))).tolist()))
    vectors_df = table(spark, list(vectors.items()), VECTOR_SCHEMA)
    config = SearchConfig(trial_queries=100, min_range_rows=200, tile_queries=20)
    result = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 10, config
    )
    assert (
        recall(
            result.matches.collect(),
            find_exact_neighbours(vectors, range(0, 3000, 10), 10),
        )
        >= 0.9
    )
    assert result.window < 0.03 * len(vectors)


def test_excludes_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid = {
        1: [1.0, 0.0],
        2: [-3.0, 0.5],
        3: [2.0, 0.0],
        **dict.fromkeys(range(10, 16), [1.0, 1.0]),
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        *(valid | {3: [2.0]}).items(),
        (1, [1.0, 0.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid, 20),
    ]
    vectors_df = table(
        spark, rows, VECTOR_SCHEMA, clashing="indexed curve place score rank query_id"
    )
    assert sorted(
        find_nearest_neighbours(vectors_df, vectors_df, 20).matches.collect()
    ) == find_exact_neighbours(valid, valid, 20)


def test_empty_input_returns_no_matches(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    assert (
        find_nearest_neighbours(
            empty_df, table(spark, [(1, [1.0])], VECTOR_SCHEMA), 5
        ).matches.collect()
        == []
    )

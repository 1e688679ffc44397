import random
import zlib

import numpy as np
import pytest

from dealwright.llm import quality, queries
from dealwright.llm.quality import FEATURE_NAMES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_rows,
    table,
    write_corpus,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_computes_statistics_for_short_text(spark):
    [row] = quality.compute_text_statistics(
        table(spark, [(1, "GO go go go 12,\nnow#")])
    ).collect()
    values = dict(zip(FEATURE_NAMES, row.statistics, strict=True))
    assert np.expm1(row.statistics[:3]) == pytest.approx([6, 3, 15 / 6])
    counts = {
        name: round(6 * values[name] ** 2) for name in FEATURE_NAMES[3:] if values[name]
    }
    expected_once = (
        "without_letter",
        "with_digit",
        "with_symbol",
        "capitalised",
        "shouted",
        "ending_clause",
    )
    assert counts == dict.fromkeys(expected_once, 1) | {
        "short": 5,
        "stuttered": 2,
        "repeated_1_grams": 2,
        "repeated_2_grams": 1,
    }


def test_bradley_terry_recovers_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(16)
    features = rng.normal(size=(300, len(FEATURE_NAMES)))
    true_weights = rng.normal(scale=0.3, size=len(FEATURE_NAMES))
    left, right = rng.integers(300, size=(2, 8000))
    left_wins = (
        rng.logistic(size=8000) < (features[left] - features[right]) @ true_weights
    )
    pairs = [
        *np.where(left_wins, [left, right], [right, left]).T.tolist(),
        (None, 1),
        (1, 999),
    ]
    statistics = table(
        spark,
        list(enumerate(features.tolist())),
        "doc_id long, statistics array<double>",
    )
    fitted_weights = quality.fit_bradley_terry(
        statistics, table(spark, pairs, "winner_id long, loser_id long")
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.07)


def test_preference_pairs_favour_higher_quality_and_scale_linearly(spark):
    pairs = quality.build_preference_pairs(
        spark.range(2000).selectExpr("id AS doc_id", "id % 3 AS quality"), 4
    ).collect()
    assert all(winner % 3 > loser % 3 for winner, loser in pairs)
    assert 2 * 2000 < len(pairs) == len(set(pairs)) <= 4 * 2000


def test_threshold_is_exact_quantile_and_includes_ties(spark, spread):
    strengths = [-900.0, 1.0, 2.0, 3.0, 3.0, 3.0, 4.0, 5.0, 900.0, None]
    scored = quality.with_score(
        table(spark, list(enumerate(strengths)), "doc_id long, strength double"),
        0.5,
        0.3,
    )
    scores = [row.score for row in sorted(scored.collect())]
    assert [score >= 0.3 for score in scores] == [False] * 3 + [True] * 6 + [False]
    assert scores[:-1] == sorted(scores[:-1])
    assert (scores[0], scores[4], scores[8], scores[9]) == pytest.approx((0, 0.3, 1, 0))


def test_scores_edge_case_rows_without_labels(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(17), 30_000)]),
        (None, "twice"),
        (None, "twice"),
    ]
    documents = table(spark, rows, clashing="score strength statistics quality")
    scored = quality.score_quality(
        documents, table(spark, [(4, None), (None, 1)], LABEL_SCHEMA)
    ).collect()
    assert sorted(row.score for row in scored) == [0] * 3 + [0.5] * (len(rows) - 3)


def test_empty_input_returns_no_scores(spark):
    assert (
        quality.score_quality(
            table(spark, []), table(spark, [], LABEL_SCHEMA)
        ).collect()
        == []
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_corpus, tmp_path):
    documents, labels = (
        read_rows(sample_corpus, name) for name in ("documents", "labels")
    )
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    poisoned_labels = [
        row | {"quality": 1 - row["quality"]} if row["doc_id"] in true_labels else row
        for row in labels
    ]
    rows = queries.quality_scores(
        spark, write_corpus(tmp_path, documents=documents, labels=poisoned_labels)
    ).collect()
    assert len(rows) == len(documents)
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out_rows = [row for row in rows if row.doc_id in true_labels]
    assert all(row.held_out for row in held_out_rows)
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.9
    )

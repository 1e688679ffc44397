"""The insults in these tests and their obfuscated variants are synthetic."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dealwright.llm import queries, toxicity
from dealwright.llm.sentences import Sentences
from dealwright.llm.string_kernel import Landmarks, SubsequenceKernel
from dealwright.llm.training import SampleLimits, sample_labelled
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    insert_words,
    write_corpus,
)

INSULTS = ["idiot", "moron", "stupid", "worthless"]


def generate_labelled_texts(
    rng: random.Random, num_texts: int, num_words: int
) -> tuple[list[str], np.ndarray]:
    labels = np.arange(num_texts) % 4 == 0
    insults_per_text = (
        rng.choices(INSULTS, k=is_toxic * (1 + num_words // 40)) for is_toxic in labels
    )
    return [
        insert_words(rng, generate_text(rng, num_words), insults)
        for insults in insults_per_text
    ], labels


def reference_kernel(left: str, right: str, kernel: SubsequenceKernel) -> float:
    def compute_subsequence_weights(word: str) -> Counter:
        padded, weights = f"<{word}>", Counter()
        for indices in combinations(range(len(padded)), kernel.length):
            gaps = indices[-1] - indices[0] + 1 - kernel.length
            if gaps <= kernel.max_gaps:
                weights["".join(padded[i] for i in indices)] += kernel.decay**gaps
        return weights

    left_weights = compute_subsequence_weights(left)
    right_weights = compute_subsequence_weights(right)
    dot_product = sum(
        weight * right_weights[subsequence]
        for subsequence, weight in left_weights.items()
    )
    return (
        dot_product
        / math.hypot(*left_weights.values())
        / math.hypot(*right_weights.values())
    ) ** kernel.degree


@pytest.fixture(scope="module")
def model() -> toxicity.ToxicityModel:
    texts, labels = generate_labelled_texts(random.Random(13), 400, 8)
    return toxicity.fit_to_texts(pa.array(texts), labels)


@pytest.mark.parametrize(
    "kernel",
    [SubsequenceKernel(), SubsequenceKernel(length=2, max_gaps=4, decay=0.5, degree=1)],
)
def test_kernel_matches_reference_and_nystrom_map_is_exact_on_landmarks(kernel):
    landmark_words = ["idiot", "banana", "é", "moron"]
    words = ["idxiot", "ananas", "é", "aaaa", "oxymoron"] * 120
    landmarks = Landmarks(pa.array(landmark_words), kernel)
    expected = np.array(
        [
            [reference_kernel(word, landmark, kernel) for landmark in landmark_words]
            for word in words
        ]
    )
    assert landmarks.kernel_values(pa.array(words)) == pytest.approx(expected, abs=1e-5)
    word_features, landmark_features = (
        landmarks.kernel_values(pa.array(batch)) @ landmarks.nystrom_map()
        for batch in (words, landmark_words)
    )
    assert word_features @ landmark_features.T == pytest.approx(expected, abs=1e-4)


def test_splits_sentences_and_merges_spelled_out_words():
    sentences = Sentences.of(
        pa.array(["You M.o-r*o.n! No no\nso", "", "x y", "z ...", "a b c"])
    )
    words = sentences.words
    sentence_words = [
        sorted(words.vocabulary.take(codes).to_pylist())
        for codes in np.split(words.codes, words.bounds[1:-1])
    ]
    assert sentence_words == [
        ["moron", "you"],
        ["no"],
        ["so"],
        ["x", "y"],
        ["z"],
        ["abc", "b", "c"],
    ]
    assert sentences.bounds.tolist() == [0, 3, 3, 4, 5, 6]


@pytest.mark.parametrize(
    "disguise",
    ["IDIOT", "idxiot", "morron", "stuupid", "wor7thless", "i.d.i.o.t", "m o r o n"],
)
def test_detects_obfuscated_insults(model, disguise):
    clean_score, toxic_score = model.predict(
        pa.array(["kama loni pute sa", f"kama loni {disguise} pute sa"])
    ).to_pylist()
    assert clean_score < 0.1
    assert toxic_score > 0.7


def test_detects_insults_at_end_of_long_text(model):
    text = generate_text(random.Random(14), 50_000)
    clean_score, toxic_score = model.predict(
        pa.array([text, f"{text} stupid. idiot. moron."])
    ).to_pylist()
    assert clean_score < 0.5 < toxic_score


def test_scores_and_filters_edge_case_rows(spark, model):
    documents = table(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (None, "kama idiot"), (None, "kama idiot")],
        clashing="score",
    )
    scored = model.score(documents).collect()
    assert [row.score for row in scored if row.doc_id in range(4)] == [0] * 4
    assert [row.text for row in scored if row.score >= 0.7] == ["kama idiot"] * 2
    assert sorted(model.accepted(documents, 0.7).collect()) == [
        (*row, "?") for row in enumerate(EDGE_CASE_TEXTS)
    ]


@pytest.mark.parametrize(
    "labels", [[], [(1, 1)], [(1, 0), (2, 1), (None, 1), (1, None)]]
)
def test_predicts_zero_when_training_data_is_missing_a_class(spark, labels):
    documents = table(spark, [(1, "some words"), (2, None)])
    fitted_model = toxicity.fit_toxicity_model(
        documents, table(spark, labels, "doc_id long, toxic int")
    )
    assert fitted_model.predict(pa.array(["some words"])).to_pylist() == [0]


def test_sample_respects_limits_and_preserves_minority_class(spark):
    documents = spark.range(3000).selectExpr(
        "id AS doc_id", "lpad(id, 10, '0') AS text", "int(id < 30) AS label"
    )
    label_counts = Counter(
        sample_labelled(documents, documents, SampleLimits(rows=100))[
            "label"
        ].to_pylist()
    )
    assert label_counts == {1: 30, 0: 70}
    assert (
        sample_labelled(documents, documents, SampleLimits(text_bytes=205)).num_rows
        == 20
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    texts, true_labels = generate_labelled_texts(random.Random(15), 300, 120)
    held_out = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(300)]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
        labels=[
            {"doc_id": doc_id, "toxic": int(label)}
            for doc_id, label in enumerate(true_labels ^ held_out)
        ],
    )
    rows = sorted(queries.toxicity_scores(spark, corpus_dir).collect())
    assert [row.held_out for row in rows] == held_out
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    assert (
        np.mean(
            [row.predicted == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )

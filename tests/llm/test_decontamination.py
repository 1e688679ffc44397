import random

import numpy as np

from dealwright.llm import queries
from dealwright.llm.alignment import AlignmentScoring, align
from dealwright.llm.arrays import lengths_to_offsets
from dealwright.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, read_rows, table
from tests.support.compare import collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEM = (
    "A train leaves the northern station at nine and travels south at sixty miles an hour. "
    "When does it meet a second train that left the southern station one hour earlier?"
)


def reference_alignment_score(
    item: list, passage: list, scoring: AlignmentScoring
) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, item_word in enumerate(item, 1):
        for column, passage_word in enumerate(passage, 1):
            diagonal = scores[row - 1, column - 1] + (
                scoring.match if item_word == passage_word else -scoring.mismatch
            )
            scores[row, column] = max(
                0,
                diagonal,
                max(scores[row - 1, column], scores[row, column - 1]) - scoring.gap,
            )
    return scores.max()


def test_alignment_matches_smith_waterman_reference():
    rng = random.Random(8)
    items, passages = (
        [rng.choices(range(4), k=rng.randint(1, max_len)) for _ in range(120)]
        for max_len in (12, 40)
    )
    packed = [
        (np.concatenate(seqs), lengths_to_offsets([len(seq) for seq in seqs]))
        for seqs in (items, passages)
    ]
    for scoring in (AlignmentScoring(), AlignmentScoring(match=3, mismatch=4, gap=2)):
        for item, passage, (score, start, stop) in zip(
            items, passages, align(*packed, scoring), strict=True
        ):
            assert (
                score
                == reference_alignment_score(item, passage, scoring)
                == reference_alignment_score(item, passage[start:stop], scoring)
            )
            assert score == 0 or score > reference_alignment_score(
                item, passage[start + 1 : stop], scoring
            )


def test_detects_exact_edited_and_heavily_duplicated_items_without_false_positives(
    spark, spread
):
    rng = random.Random(9)
    words = BENCHMARK_ITEM.split()
    long_item = generate_text(rng, 400, "bb")
    reworded = " ".join(
        "other" if index % 4 == 3 else word for index, word in enumerate(words)
    )
    texts = {
        1: f"{generate_text(rng, 30_000)} {BENCHMARK_ITEM}",
        2: f"{generate_text(rng, 50)} {BENCHMARK_ITEM.upper().replace(' ', ' -\n')} {generate_text(rng, 50)}",
        3: reworded,
        4: " ".join([*words[:8], "as", "we", "know", *words[8:20], *words[23:]]),
        5: " ".join(long_item.split()[200:260]),
        6: f"{generate_text(rng, 40)} {' '.join(words[:7])} {generate_text(rng, 40)}",
        7: " ".join(rng.sample(words, len(words))),
        **dict(enumerate(EDGE_CASE_TEXTS, 10)),
        **{
            doc_id: f"{generate_text(rng, 5)} {BENCHMARK_ITEM}"
            for doc_id in range(100, 200)
        },
    }
    documents = table(
        spark, list(texts.items()), clashing="score item_id gram passage offset"
    )
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, long_item),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    benchmark = table(spark, items, BENCHMARK_SCHEMA, clashing="doc_id")
    matches = {
        row[:2]: row for row in find_contamination(documents, benchmark).collect()
    }
    assert matches.keys() == {
        (5, 2),
        *((doc_id, 1) for doc_id in (1, 2, 3, 4, *range(100, 200))),
    }
    assert matches[1, 1][2:] == (2 * len(words), 1.0, 30_000, 30_000 + len(words))
    assert matches[2, 1].similarity == 1.0
    assert matches[3, 1].score == reference_alignment_score(
        words, reworded.split(), AlignmentScoring()
    )
    assert matches[4, 1].score == 2 * (len(words) - 3) - 6


def test_drops_contaminated_rows_by_text_regardless_of_id(spark):
    rows = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (1, "clean"),
        (1, "clean"),
        (None, BENCHMARK_ITEM),
        (None, None),
    ]
    documents = table(spark, rows, clashing="text_hash")
    clean_df = drop_contaminated(
        documents, table(spark, [(None, BENCHMARK_ITEM)], BENCHMARK_SCHEMA)
    )
    assert collect_sorted_tuples(clean_df) == [
        (None, None, "?"),
        (1, "clean", "?"),
        (1, "clean", "?"),
    ]


def test_benchmark_leaks_match_substring_search_on_sample_corpus(spark, sample_corpus):
    documents, items = (
        read_rows(sample_corpus, name) for name in ("documents", "benchmark")
    )
    expected = [
        (document["doc_id"], item["item_id"])
        for document in documents
        for item in items
        if " ".join(item["text"].split()) in " ".join(document["text"].split())
    ]
    assert expected
    assert sorted(
        row[:2] for row in queries.benchmark_leaks(spark, sample_corpus).collect()
    ) == sorted(expected)


def test_empty_benchmark_returns_no_matches(spark):
    assert (
        find_contamination(
            table(spark, [(1, BENCHMARK_ITEM)]), table(spark, [], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )

"""Detect benchmark items in training documents, including edited or partly paraphrased copies.

Texts are tokenized into lowercase alphanumeric words. The first scan counts the corpus frequency of each benchmark
n-gram and selects the rare ones as seeds. The second scan extracts the passages around those seeds. Passages are
joined to items on the seed n-gram, and each distinct pair is scored once with Smith-Waterman alignment, regardless
of how many documents contain the passage. Document texts are never shuffled, and the only benchmark data that either
scan needs is a Bloom filter of bounded size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealwright.llm.alignment import AlignmentScoring, align
from dealwright.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
    count_remaining,
    find_run_offsets,
)
from dealwright.llm.tasks import Batches, map_batches, iter_text_chunks, sanitize_text
from dealwright.llm.words import Words, hash_ngrams
from dealwright.operators.joins import lookup_join
from dealwright.sources.scratch import materialize

WORD_HASH_DTYPE = "<u4"
SLOTS_PER_NGRAM = 256
MAX_SLOT_BITS = 25
PROBE_SHIFTS = (39, 14)
# A passage extends at least this multiple of the item's length on each side of a seed.
SEED_WINDOW_FACTOR = 1.5


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for seed selection and alignment matching.

    An n-gram of `seed_words` words is a seed if its corpus frequency is at most `rare_uses` plus `rare_share` of the
    total n-gram count. Among an item's n-grams that occur in the corpus, the rarest in each window of `seed_window`
    is also a seed, as are those at most twice as frequent. A copy that preserves `seed_words + seed_window - 1`
    consecutive words is therefore aligned no matter how often it is duplicated.

    An alignment is a match if it reaches both `min_similarity` of the item's maximum score and the score of
    `min_words` matching words; shorter items must match in full. The score of `enough_words` matching words is
    sufficient for any longer item.
    """

    seed_words: int = 3
    seed_window: int = 3
    rare_uses: int = 10
    rare_share: float = 1e-7
    scoring: AlignmentScoring = AlignmentScoring()
    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 50


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching pair of document (doc_id, text) and `benchmark` item (item_id, text).

    The output columns are doc_id, item_id, and the best alignment's score, similarity (fraction of the maximum
    score), first_word and stop_word (zero-based offsets in the document). Ties go to the earliest alignment. Texts
    are searched in full. Null texts and texts shorter than a seed never match. Rows with the same id, including
    null, are reported as one. Other columns are ignored, and empty input returns no rows.
    """
    best_alignment = F.max(
        F.struct("score", -F.col("first_word"), "similarity", "first_word", "stop_word")
    )
    return (
        _find_matching_passages(documents, benchmark, matching)
        .groupBy("doc_id", "item_id")
        .agg(best_alignment.alias("best"))
        .select(
            "doc_id",
            "item_id",
            "best.score",
            "best.similarity",
            "best.first_word",
            "best.stop_word",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of `documents` whose text matches no benchmark item, regardless of id, with all columns."""
    contaminated = materialize(
        _find_matching_passages(documents, benchmark, matching)
        .select("doc_id", "text_hash")
        .distinct()
    )
    same_id = documents["doc_id"].cast("long").eqNullSafe(contaminated["doc_id"])
    return documents.join(
        contaminated,
        same_id & (F.xxhash64(documents["text"]) == contaminated["text_hash"]),
        "left_anti",
    )


def _find_matching_passages(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return one row per matching pair of document passage and benchmark item."""
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        sanitize_text().alias("text"),
    )
    items = materialize(_prepare_benchmark_items(benchmark, matching))
    seeds = materialize(_select_seed_ngrams(items, texts, matching))
    extract_passages = partial(
        _extract_candidate_passages, _Sieve.of(seeds), matching.seed_words
    )
    schema = (
        "doc_id long, text_hash long, offset long, passage binary, grams array<long>"
    )
    passages = materialize(
        map_batches(texts, extract_passages, schema).withColumn(
            "passage_key", F.unhex(F.md5("passage"))
        )
    )

    passage_ngrams = passages.select("passage_key", F.explode("grams").alias("gram"))
    candidates = (
        lookup_join(passage_ngrams, seeds, "gram", "inner")
        .select("passage_key", "item_key")
        .distinct()
    )
    distinct_passages = passages.select("passage_key", "passage").distinct()
    pairs = lookup_join(
        candidates.join(distinct_passages, "passage_key"), items, "item_key", "inner"
    )
    aligned = map_batches(
        pairs.select("passage_key", "item_id", "item", "passage").repartition(
            "passage_key", "item_id"
        ),
        partial(_filter_by_alignment, matching),
        "passage_key binary, item_id long, score long, similarity double, first long, stop long",
    )
    return lookup_join(
        passages.drop("passage", "grams"), aligned, "passage_key", "inner"
    ).withColumns(
        {"first_word": F.expr("offset + first"), "stop_word": F.expr("offset + stop")}
    )


def _prepare_benchmark_items(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    texts = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    keyed_texts = texts.withColumn("item_key", F.xxhash64("item_id", "text"))
    schema = (
        "item_key long, item_id long, item binary, grams array<long>, reach_bits int"
    )
    return map_batches(
        keyed_texts, partial(_tokenize_items, matching.seed_words), schema
    )


def _select_seed_ngrams(
    items: DataFrame, texts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return (item_key, gram, reach_bits) for n-grams that are rare in the corpus or the rarest in their window."""
    ngrams = items.select(
        "item_key", "reach_bits", F.posexplode("grams").alias("place", "gram")
    )
    partial_counts = map_batches(
        texts.select("text"),
        partial(_count_ngrams, _Sieve.of(ngrams), matching.seed_words),
        "gram long, uses long",
    )
    ngram_counts = materialize(
        partial_counts.groupBy("gram").agg(F.sum("uses").alias("uses"))
    )
    total_ngrams = (
        ngram_counts.filter("gram IS NULL").select(F.sum("uses")).first()[0] or 0
    )

    item_window = Window.partitionBy("item_key").orderBy("place")
    leading_window = item_window.rowsBetween(0, matching.seed_window - 1)
    trailing_window = item_window.rowsBetween(1 - matching.seed_window, 0)
    is_window_start = (F.count("*").over(leading_window) == matching.seed_window) | (
        F.row_number().over(item_window) == 1
    )
    return (
        ngrams.join(ngram_counts, "gram")
        .withColumn(
            "fewest_ahead", F.when(is_window_start, F.min("uses").over(leading_window))
        )
        .withColumn(
            "is_rarest",
            F.col("uses") <= 2 * F.max("fewest_ahead").over(trailing_window),
        )
        .filter(
            F.col("is_rarest")
            | (F.col("uses") <= matching.rare_uses + matching.rare_share * total_ngrams)
        )
        .select("item_key", "gram", "reach_bits")
        .distinct()
    )


@dataclass(frozen=True)
class _Sieve:
    """A Bloom filter of n-grams, limited to 2 ** `MAX_SLOT_BITS` bytes.

    Each slot stores the maximum `reach_bits` (log2 of the passage radius) of the n-grams hashed to it. False
    positives only affect performance, because hits are later joined to the actual n-grams.
    """

    slots: np.ndarray

    @classmethod
    def of(cls, ngrams: DataFrame) -> "_Sieve":
        slots = np.zeros(
            1 << min((SLOTS_PER_NGRAM * ngrams.count()).bit_length(), MAX_SLOT_BITS),
            np.int8,
        )
        probes = (
            F.shiftrightunsigned("gram", shift).bitwiseAND(len(slots) - 1).cast("int")
            for shift in PROBE_SHIFTS
        )
        occupied_slots = (
            ngrams.select(F.explode(F.array(*probes)).alias("slot"), "reach_bits")
            .groupBy("slot")
            .agg(F.max("reach_bits").cast("byte").alias("reach_bits"))
            .toArrow()
        )
        slots[occupied_slots["slot"].to_numpy()] = occupied_slots[
            "reach_bits"
        ].to_numpy()
        return cls(slots)

    def hits(
        self, ngrams: np.ndarray, text_offsets: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, text index and log2 radius of each filter hit that lies within a single text."""
        mask = len(self.slots) - 1
        positions = np.flatnonzero(self.slots[ngrams >> PROBE_SHIFTS[0] & mask])
        radius_bits = np.min(
            [self.slots[ngrams[positions] >> shift & mask] for shift in PROBE_SHIFTS],
            axis=0,
        )
        text_indices = np.searchsorted(text_offsets, positions, "right") - 1
        is_hit = (radius_bits > 0) & (
            positions + size <= text_offsets[text_indices + 1]
        )
        return (
            positions[is_hit],
            text_indices[is_hit],
            radius_bits[is_hit].astype(np.int64),
        )


def _hash_words_and_ngrams(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word hashes, the text offsets into them, and the hash of the `size`-word n-gram at each position."""
    # Scripts that are written without spaces are compared character by character.
    words = Words.split(texts).respelled(
        (r"[^\pL\pM\pN]+", " "), (r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 ")
    )
    hashes = words.hashes()[words.codes]
    return (
        hashes.astype(WORD_HASH_DTYPE),
        words.bounds,
        hash_ngrams(hashes, size).view(np.int64),
    )


def _tokenize_items(size: int, batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        word_hashes, offsets, ngrams = _hash_words_and_ngrams(chunk["text"], size)
        is_full_ngram = count_remaining(offsets) >= size
        yield pa.record_batch(
            {
                "item_key": chunk["item_key"],
                "item_id": chunk["item_id"],
                "item": to_binary_array(word_hashes, offsets),
                "grams": pa.ListArray.from_arrays(
                    lengths_to_offsets(is_full_ngram)[offsets],
                    ngrams[np.flatnonzero(is_full_ngram)],
                ),
                "reach_bits": np.frexp(np.diff(offsets) * SEED_WINDOW_FACTOR)[1].astype(
                    np.int32
                ),
            }
        )


def _count_ngrams(sieve: _Sieve, size: int, batches: Batches) -> Batches:
    """Yield per-chunk counts of n-grams that pass the Bloom filter, plus the count of all n-grams under a null key."""
    for chunk in iter_text_chunks(batches):
        _, offsets, ngrams = _hash_words_and_ngrams(chunk["text"], size)
        hit_ngrams, counts = np.unique(
            ngrams[sieve.hits(ngrams, offsets, size)[0]], return_counts=True
        )
        yield pa.record_batch({"gram": hit_ngrams, "uses": counts})
        total = np.maximum(np.diff(offsets) - size + 1, 0).sum()
        yield pa.record_batch({"gram": pa.nulls(1, pa.int64()), "uses": [total]})


def _extract_candidate_passages(sieve: _Sieve, size: int, batches: Batches) -> Batches:
    """Yield the passages around seed hits. Nearby seeds share a passage as long as they span less than their radius."""
    for chunk in iter_text_chunks(batches):
        word_hashes, offsets, ngrams = _hash_words_and_ngrams(chunk["text"], size)
        hits = sieve.hits(ngrams, offsets, size)
        positions, text_indices, radius_bits = (
            column[np.argsort(hits[2], kind="stable")] for column in hits
        )
        cluster_offsets = find_run_offsets(
            text_indices,
            radius_bits,
            np.cumsum(np.diff(positions, prepend=0) >> radius_bits != 0),
        )
        cluster_starts = np.repeat(
            positions[cluster_offsets[:-1]], np.diff(cluster_offsets)
        )
        run_offsets = find_run_offsets(
            radius_bits, cluster_starts, positions - cluster_starts >> radius_bits
        )
        first_hits = run_offsets[:-1]
        last_hits = run_offsets[1:] - 1
        row_indices = text_indices[first_hits]
        radii = 1 << radius_bits[first_hits]
        starts = np.maximum(positions[first_hits] - radii, offsets[row_indices])
        lengths = (
            np.minimum(positions[last_hits] + size + radii, offsets[row_indices + 1])
            - starts
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "text_hash": chunk["text_hash"].take(row_indices),
                "offset": starts - offsets[row_indices],
                "passage": to_binary_array(
                    word_hashes[concat_ranges(starts, lengths)],
                    lengths_to_offsets(lengths),
                ),
                "grams": pa.ListArray.from_arrays(run_offsets, ngrams[positions]),
            }
        )


def _filter_by_alignment(matching: MatchConfig, batches: Batches) -> Batches:
    for batch in batches:
        items = from_binary_array(batch["item"], WORD_HASH_DTYPE)
        score, start, stop = align(
            items,
            from_binary_array(batch["passage"], WORD_HASH_DTYPE),
            matching.scoring,
        ).T
        item_lengths = np.diff(items[1])
        required_words = np.clip(
            matching.min_similarity * item_lengths,
            matching.min_words,
            matching.enough_words,
        )
        yield pa.record_batch(
            {
                "passage_key": batch["passage_key"],
                "item_id": batch["item_id"],
                "score": score,
                "similarity": score / (matching.scoring.match * item_lengths),
                "first": start,
                "stop": stop,
            }
        ).filter(
            score >= matching.scoring.match * np.minimum(required_words, item_lengths)
        )

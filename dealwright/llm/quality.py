"""Document quality scoring with a Bradley-Terry model.

Each document's strength is a linear function of its text features, and one document is preferred to another with
probability sigmoid(strength difference). The coefficients are fitted by logistic regression of observed preferences
on feature differences. Strengths are only relative, so the threshold is a quantile of the strengths across the whole
corpus. Texts are read once; all later steps use the narrow feature table.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealwright.llm.arrays import (
    sum_lists,
    mix_hash64,
    get_parent_indices,
    count_remaining,
    find_run_offsets,
)
from dealwright.llm.tasks import apply_text_udf
from dealwright.llm.training import fit_logistic, compute_platt_targets
from dealwright.llm.words import Words, hash_ngrams
from dealwright.operators.joins import lookup_join
from dealwright.operators.ordering import compute_exact_quantiles
from dealwright.sources.scratch import materialize

# Each pattern defines a feature based on the fraction of a text's words that match it.
WORD_PATTERNS = {
    "short": r"^.{1,3}$",
    "very_long": r"^.{20}",
    "without_letter": r"^\PL*$",
    "with_digit": r"\pN",
    "with_symbol": r"""[^\pL\pM\pN.,;:'"()?-]""",
    "capitalised": r"^\p{Lu}",
    "shouted": r"\p{Lu}{2}",
    "ending_sentence": r"[.!?]$",
    "ending_clause": r"[,;:]$",
}
REPEATED_NGRAM_SIZES = (1, 2, 5)
FEATURE_NAMES = (
    "log_words",
    "log_words_per_line",
    "log_word_length",
    *WORD_PATTERNS,
    "stuttered",
    *(f"repeated_{size}_grams" for size in REPEATED_NGRAM_SIZES),
)
MAX_TRAINING_ROWS = 100_000
L2_PENALTY = 1.0
COMPARISONS_PER_DOCUMENT = 16
ROWS_PER_COMPARISON_GROUP = 256


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    drop_share: float | None = None,
    pass_mark: float = 0.5,
) -> DataFrame:
    """Train on `labels` (doc_id, quality 0/1) and return doc_id, strength and score for `documents` (doc_id, text).

    The lowest-ranked `drop_share` of the documents score below `pass_mark`. By default this is the low-quality
    fraction of the corpus, estimated from the labels. Identical texts get identical scores, and ties at the threshold
    pass. A null or blank text has a null strength and scores 0. Null labels are ignored, and unless both classes are
    present every text scores `pass_mark`. Other columns are ignored, and empty input returns no rows.
    """
    features_df = materialize(compute_text_statistics(documents))
    strengths_df = with_strength(
        features_df, fit_bradley_terry(features_df, build_preference_pairs(labels))
    )
    return with_score(
        strengths_df,
        (
            estimate_low_quality_fraction(strengths_df, labels)
            if drop_share is None
            else drop_share
        ),
        pass_mark,
    )


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return doc_id and `statistics`, the full text's features in `FEATURE_NAMES` order (null if it has no words)."""
    return documents.select(
        "doc_id",
        apply_text_udf(
            documents.sparkSession, _extract_features, "array<double>"
        ).alias("statistics"),
    )


def build_preference_pairs(
    labels: DataFrame, num_comparisons: int = COMPARISONS_PER_DOCUMENT
) -> DataFrame:
    """Build (winner_id, loser_id) pairs from labels (doc_id, quality) on any scale, using each id's highest label.

    Documents are hashed into small buckets and each is compared with the next `num_comparisons` in its bucket, so
    the number of pairs is linear in the number of labels. Ties produce no pair.
    """
    deduplicated_df = _deduplicate_labels(labels)
    num_buckets = max(1, labels.count() // ROWS_PER_COMPARISON_GROUP)
    window = Window.partitionBy(F.pmod(F.hash("doc_id"), F.lit(num_buckets))).orderBy(
        F.xxhash64("doc_id"), "doc_id"
    )
    candidates = F.collect_list(F.struct("doc_id", "quality")).over(
        window.rowsBetween(1, num_comparisons)
    )
    return (
        deduplicated_df.withColumn("met", candidates)
        .select("doc_id", "quality", F.explode("met").alias("other"))
        .filter("quality != other.quality")
        .selectExpr(
            "if(quality > other.quality, doc_id, other.doc_id) AS winner_id",
            "if(quality > other.quality, other.doc_id, doc_id) AS loser_id",
        )
    )


def fit_bradley_terry(
    features: DataFrame, pairs: DataFrame, max_pairs: int = MAX_TRAINING_ROWS
) -> list[float]:
    """Fit one coefficient per feature on a deterministic sample of up to `max_pairs` (winner_id, loser_id) pairs."""
    sampled_pairs_df = (
        pairs.select("winner_id", "loser_id")
        .orderBy(F.xxhash64("winner_id", "loser_id"))
        .limit(max_pairs)
    )
    exploded_ids = F.explode(F.array("winner_id", "loser_id"))
    pair_members_df = (
        sampled_pairs_df.groupBy("winner_id", "loser_id")
        .count()
        .withColumn("doc_id", exploded_ids)
    )
    sample = (
        features.join(F.broadcast(pair_members_df), "doc_id")
        .groupBy("winner_id", "loser_id", "count")
        .agg(
            F.expr("max(if(doc_id = winner_id, statistics, NULL)) AS winner"),
            F.expr("max(if(doc_id = loser_id, statistics, NULL)) AS loser"),
        )
        .filter("winner IS NOT NULL AND loser IS NOT NULL")
        .selectExpr(
            "winner_id",
            "loser_id",
            "count",
            "zip_with(winner, loser, (w, l) -> w - l) AS difference",
        )
        .toArrow()
        .sort_by([("winner_id", "ascending"), ("loser_id", "ascending")])
    )
    differences = (
        pc.list_flatten(sample["difference"]).to_numpy().reshape(-1, len(FEATURE_NAMES))
    )
    scale = np.sqrt((differences**2).sum(axis=0) / max(len(differences), 1)) + 1e-3
    targets = np.ones(len(differences))
    return (
        fit_logistic(
            differences / scale, targets, L2_PENALTY, sample["count"].to_numpy()
        )
        / scale
    ).tolist()


def with_strength(features: DataFrame, coefficients: Sequence[float]) -> DataFrame:
    """Return doc_id and `strength`, the dot product of the feature vector and `coefficients`."""
    terms = (
        F.col("statistics")[i] * coefficient
        for i, coefficient in enumerate(coefficients)
    )
    return features.select("doc_id", sum(terms, F.lit(0.0)).alias("strength"))


def estimate_low_quality_fraction(
    strengths_df: DataFrame, labels: DataFrame, max_labels: int = MAX_TRAINING_ROWS
) -> float:
    """Return the corpus-wide mean probability of label 0, calibrating strengths on up to `max_labels` labelled rows."""
    sample = (
        lookup_join(
            strengths_df.dropna(), _deduplicate_labels(labels), "doc_id", "inner"
        )
        .orderBy(F.xxhash64("doc_id"), "strength")
        .limit(max_labels)
        .selectExpr("strength", "double(quality) <= 0 AS poor")
        .toArrow()
    )
    strengths = sample["strength"].to_numpy()
    is_low_quality = sample["poor"].to_numpy().astype(bool)
    if is_low_quality.all() or not is_low_quality.any():
        return 0.0
    design_matrix = np.column_stack(
        [strengths - strengths.mean(), np.ones(len(is_low_quality))]
    )
    slope, intercept = fit_logistic(
        design_matrix, compute_platt_targets(is_low_quality), 1e-6
    ).tolist()
    log_odds = (F.col("strength") - float(strengths.mean())) * slope + intercept
    return strengths_df.select(F.avg(1 / (1 + F.exp(-log_odds)))).first()[0]


def with_score(
    strengths_df: DataFrame, drop_share: float, pass_mark: float = 0.5
) -> DataFrame:
    """Add `score`: the win probability against the exact `drop_share` quantile, rescaled so a tie is `pass_mark`."""
    if not 0 <= drop_share <= 1 or not 0 < pass_mark < 1:
        raise ValueError("drop_share must be from 0 to 1, and pass_mark between them")
    threshold = (
        compute_exact_quantiles(
            strengths_df, [], "strength", {"bar": float(drop_share)}
        ).first()["bar"]
        or 0.0
    )
    score = pass_mark / (1 + (1 - pass_mark) * F.expm1(threshold - F.col("strength")))
    return strengths_df.withColumn(
        "score", F.least(F.coalesce(score, F.lit(0.0)), F.lit(1.0))
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )


def _extract_features(texts: pa.Array) -> pa.Array:
    words = Words.split(texts)
    word_counts = np.maximum(np.diff(words.bounds), 1)
    line_counts = pc.count_substring(texts, "\n").to_numpy() + 1
    char_counts = words.totals(pc.utf8_length(words.vocabulary).to_numpy())
    remaining_words = count_remaining(words.bounds)
    is_adjacent_repeat = (words.codes == np.roll(words.codes, -1)) & (
        remaining_words > 1
    )
    feature_counts = [
        *(words.totals(words.matching(pattern)) for pattern in WORD_PATTERNS.values()),
        sum_lists(is_adjacent_repeat, words.bounds),
        *(
            _count_repeated_ngrams(words, remaining_words, size)
            for size in REPEATED_NGRAM_SIZES
        ),
    ]
    length_features = np.log1p(
        [word_counts, word_counts / line_counts, char_counts / word_counts]
    )
    values = np.vstack(
        [length_features, np.sqrt(np.array(feature_counts) / word_counts)]
    ).T.ravel()
    offsets = pa.array(np.arange(len(texts) + 1) * len(FEATURE_NAMES), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, values, mask=pa.array(np.diff(words.bounds) == 0)
    )


def _count_repeated_ngrams(
    words: Words, remaining_words: np.ndarray, size: int
) -> np.ndarray:
    """Count the n-grams of `size` words in each text that duplicate an earlier n-gram in that text."""
    starts = np.flatnonzero(remaining_words >= size)
    hashes = (hash_ngrams(mix_hash64(words.codes), size)[starts] >> np.uint64(24)).view(
        np.int64
    )
    keys = np.sort(get_parent_indices(words.bounds)[starts] << 40 | hashes)
    run_offsets = find_run_offsets(keys)
    return np.bincount(
        keys[run_offsets[:-1]] >> 40, np.diff(run_offsets) - 1, len(words.bounds) - 1
    )

"""Language identification from averaged hashed subword embeddings (Joulin et al., "Bag of Tricks", EACL 2017).

The character n-grams of each word are hashed to rows of an embedding table. A text is represented by the mean of
its n-gram embeddings, which a linear softmax layer maps to a probability per language. Both layers are trained by
stochastic gradient descent. A holdout set calibrates the softmax temperature and the two rejection thresholds:
minimum confidence and minimum fraction of n-grams seen in training.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.llm.arrays import (
    lengths_to_offsets,
    sum_lists,
    mix_hash64,
    get_parent_indices,
    concat_ranges,
    count_remaining,
    take_lists,
)
from dealwright.llm.tasks import apply_text_udf
from dealwright.llm.training import SampleLimits, sample_labelled
from dealwright.llm.words import Words, hash_ngrams, encode_with_boundary_markers

UNDETERMINED = "und"
PREDICTION_TYPE = "struct<lang_pred: string, score: double, rejected: boolean>"
SUBWORD_SIZES = (2, 3, 4)
NUM_HASH_BUCKETS = 1 << 18
CALIBRATION_STRIDE = 5
INVERSE_TEMPERATURE_GRID = np.geomspace(0.05, 20, 120)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and rejection thresholds.

    Each of the `steps` gradient updates uses `batch` random snippets of up to `snippet_words` words, so the model
    handles both short and long texts. A prediction is rejected if its probability is below `min_confidence` or its
    fraction of known n-grams is below `min_known`. Each threshold is lowered until it rejects at most a fraction
    `false_rejections` of the correctly classified calibration texts.
    """

    sample: SampleLimits = SampleLimits(rows=4000, text_bytes=6 << 20)
    dimensions: int = 16
    steps: int = 800
    batch: int = 32
    snippet_words: int = 24
    learning_rate: float = 4.0
    min_confidence: float = 0.5
    min_known: float = 0.5
    false_rejections: float = 0.005
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Its size is determined by the number of hash buckets and languages."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    min_confidence: float
    min_known: float

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add or replace the struct column `language` (lang_pred, score, rejected) on `documents` (text).

        Predictions use the full text and no other column, so duplicates get the same result. Ties go to the language
        that sorts first. Null texts and texts without letters get `und` with score 0 and are rejected. A model with
        no trained languages returns `und` and 0 for every text, but does not reject texts that contain letters.
        """
        return documents.withColumn(
            "language",
            apply_text_udf(documents.sparkSession, self.predict, PREDICTION_TYPE),
        )

    def accepted(self, documents: DataFrame) -> DataFrame:
        """Return the rows of `documents` that are not rejected, with their columns unchanged."""
        return documents.filter(
            ~apply_text_udf(documents.sparkSession, self.predict, PREDICTION_TYPE)[
                "rejected"
            ]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return a (lang_pred, score, rejected) struct for each text, as described in `identify`."""
        words = _tokenize_alphabetic(texts)
        logits, known_fraction = self._evidence(words)
        probabilities = _softmax(logits)
        has_letter = words.totals(words.matching(r"\pL")) > 0
        has_prediction = has_letter & bool(self.languages)
        predicted_class = np.where(
            has_prediction, probabilities.argmax(axis=1), len(self.languages)
        )
        score = np.where(has_prediction, probabilities.max(axis=1), 0.0)
        rejected = ~has_letter | has_prediction & (
            (score < self.min_confidence) | (known_fraction < self.min_known)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(predicted_class)
        return pa.StructArray.from_arrays(
            [labels, score, rejected], ["lang_pred", "score", "rejected"]
        )

    def _evidence(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logits and the fraction of its n-grams seen in training."""
        buckets, offsets = _hash_subwords(words.vocabulary)
        vectors = self.embeddings.take(buckets, axis=0)
        word_totals = [
            sum_lists(vectors, offsets, np.float32),
            sum_lists(vectors[:, 0] != 0, offsets),
            np.diff(offsets),
        ]
        text_totals = words.totals(np.column_stack(word_totals))
        means = text_totals[:, :-1] / np.maximum(text_totals[:, -1:], 1)
        return np.einsum("td,dl->tl", means[:, :-1], self.output), means[:, -1]


def fit_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on a sample of the labelled `documents` (doc_id, text, lang), limited by `config.sample`."""
    labels = documents.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = sample_labelled(documents, labels, config.sample)
    return fit_to_texts(
        sample["text"].combine_chunks(), sample["label"].to_pylist(), config
    )


def fit_to_texts(
    texts: pa.Array, labels: list[str], config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on 80% of each language's texts and calibrate on the rest. Texts without words are skipped."""
    words = _tokenize_alphabetic(texts)
    nonempty_indices = np.flatnonzero(np.diff(words.bounds))
    languages, classes = np.unique(
        np.array(labels, object)[nonempty_indices], return_inverse=True
    )
    class_order = np.argsort(classes, kind="stable")
    nonempty_indices, classes = nonempty_indices[class_order], classes[class_order]
    is_holdout = (
        count_remaining(lengths_to_offsets(np.bincount(classes))) % CALIBRATION_STRIDE
        == 0
    )

    def select_split(mask: np.ndarray) -> tuple[Words, np.ndarray]:
        return (
            Words(
                words.vocabulary,
                *take_lists(words.codes, words.bounds, nonempty_indices[mask])
            ),
            classes[mask],
        )

    layers = _run_gradient_descent(*select_split(~is_holdout), config)
    model = LanguageModel(
        tuple(languages), *layers, config.min_confidence, config.min_known
    )
    return (
        _calibrate_model(model, *select_split(is_holdout), config.false_rejections)
        if is_holdout.any()
        else model
    )


def _tokenize_alphabetic(texts: pa.Array) -> Words:
    return Words.split(texts).respelled((r"[^\pL\pM]+", " "))


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word's character n-grams, and the word offsets into them."""
    characters, offsets = encode_with_boundary_markers(vocabulary)
    buckets = np.zeros((len(characters), len(SUBWORD_SIZES)), np.int32)
    for column, size in enumerate(SUBWORD_SIZES):
        hashes = mix_hash64(hash_ngrams(characters, size))
        buckets[: len(hashes), column] = hashes & np.uint64(NUM_HASH_BUCKETS - 1)
    is_full_ngram = count_remaining(offsets)[:, None] >= np.array(SUBWORD_SIZES)
    return (
        buckets[is_full_ngram],
        lengths_to_offsets(is_full_ngram.sum(axis=1))[offsets],
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _run_gradient_descent(
    words: Words, classes: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Train with SGD and return the embeddings and output weights. The texts must be sorted by class."""
    rng = np.random.default_rng(config.seed)
    class_offsets = lengths_to_offsets(np.bincount(classes, minlength=1))
    num_classes = len(class_offsets) - 1
    # The rank of the product of the two layers cannot exceed the number of classes.
    dimensions = min(config.dimensions, num_classes)
    output_weights = np.linalg.qr(rng.normal(size=(num_classes, dimensions)))[
        0
    ].T * np.sqrt(num_classes)
    embeddings = np.zeros((NUM_HASH_BUCKETS, dimensions), np.float32)
    subwords = _hash_subwords(words.vocabulary)
    seen_buckets = np.unique(take_lists(*subwords, np.unique(words.codes))[0])
    embeddings[seen_buckets] = rng.normal(
        scale=1e-4, size=(len(seen_buckets), dimensions)
    )

    for step in range(config.steps if len(classes) else 0):
        targets = rng.integers(num_classes, size=config.batch)
        text_indices = rng.integers(class_offsets[targets], class_offsets[targets + 1])
        start = words.bounds[text_indices]
        stop = words.bounds[text_indices + 1]
        lengths = np.minimum(
            rng.integers(1, config.snippet_words + 1, config.batch), stop - start
        )
        codes = words.codes[
            concat_ranges(rng.integers(start, stop - lengths + 1), lengths)
        ]
        buckets, word_offsets = take_lists(*subwords, codes)
        snippet_offsets = word_offsets[lengths_to_offsets(lengths)]
        ngram_counts = np.diff(snippet_offsets)[:, None]

        hidden = (
            sum_lists(embeddings.take(buckets, axis=0), snippet_offsets) / ngram_counts
        )
        error = _softmax(hidden @ output_weights)
        error[np.arange(config.batch), targets] -= 1
        learning_rate = config.learning_rate * (1 - step / config.steps)
        updates = (
            (learning_rate * error @ output_weights.T / ngram_counts)
            .astype(np.float32)
            .take(get_parent_indices(snippet_offsets), axis=0)
        )
        flat_indices = buckets[:, None] * dimensions + np.arange(dimensions)
        np.subtract.at(embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        output_weights -= learning_rate * hidden.T @ error / ngram_counts.sum()
    return embeddings, output_weights


def _calibrate_model(
    model: LanguageModel, words: Words, classes: np.ndarray, false_rejection_rate: float
) -> LanguageModel:
    logits, known_fraction = model._evidence(words)
    # Label smoothing keeps the inverse temperature finite when every text is classified correctly.
    smoothing = 1 / (len(classes) + 2)
    targets = (1 - smoothing) * (
        classes[:, None] == np.arange(logits.shape[1])
    ) + smoothing / logits.shape[1]

    def compute_loss(inverse_temperature: float) -> float:
        scaled_logits = logits * inverse_temperature
        return np.sum(
            np.logaddexp.reduce(scaled_logits, axis=1)
            - (targets * scaled_logits).sum(axis=1)
        )

    inverse_temperature = min(INVERSE_TEMPERATURE_GRID, key=compute_loss)
    is_correct = logits.argmax(axis=1) == classes

    def calibrate_threshold(threshold: float, values: np.ndarray) -> float:
        return (
            min(
                threshold,
                np.quantile(values[is_correct], false_rejection_rate, method="lower"),
            )
            if is_correct.any()
            else threshold
        )

    return replace(
        model,
        output=model.output * inverse_temperature,
        min_confidence=calibrate_threshold(
            model.min_confidence, _softmax(logits * inverse_temperature).max(axis=1)
        ),
        min_known=calibrate_threshold(model.min_known, known_fraction),
    )

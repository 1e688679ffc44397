"""Toxicity scoring with a sentence-level support vector machine (SVM), a string kernel and Nyström landmarks.

The kernel between two sentences is the sum of the subsequence kernel (see `string_kernel`) over their word pairs.
It is approximated with landmark words (Williams and Seeger, NeurIPS 2000): half are associated with toxic texts,
and half are similar-looking clean words. A sentence's margin is therefore a sum over its words, and a task
evaluates the kernel once per distinct word.

A labelled text may be one sentence or a whole document, so training uses multiple-instance learning (Andrews et
al., NeurIPS 2002): every sentence of a clean text is clean, and a toxic text has at least one toxic sentence, which
training identifies. Logistic calibration combines a text's sentence margins into its score.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.llm.arrays import (
    sum_lists,
    mix_hash64,
    get_parent_indices,
    count_remaining,
    sigmoid,
    take_lists,
)
from dealwright.llm.sentences import Sentences
from dealwright.llm.string_kernel import Landmarks, SubsequenceKernel
from dealwright.llm.tasks import apply_text_udf
from dealwright.llm.training import (
    SampleLimits,
    fit_logistic,
    sample_labelled,
    compute_platt_targets,
)
from dealwright.llm.words import WordCache, Words, hash_ngrams

STEM_LENGTHS = (4, 6, 64)
# Roughly the log ratio of a word that appears in eight toxic texts and no clean ones.
TOXIC_LOG_RATIO_THRESHOLD = 2.4
TOP_K_SENTENCES = 3
NUM_OBFUSCATIONS = 12
MAX_SVM_ITERATIONS = 50


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Each of the `passes` fits the SVM on up to `sentences` toxic sentences and on the hard negatives (the
    highest-scoring clean sentences) mined so far. Hard negatives, and toxic sentences confirmed by the previous
    pass, are augmented with copies that have a character inserted into every word.
    """

    sample: SampleLimits = SampleLimits(rows=4000, text_bytes=6 << 20)
    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 384
    passes: int = 2
    sentences: int = 2000
    ridge: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class SvmModel:
    """A fitted SVM with one weight per landmark and a bias."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float

    def margins(self, sentences: Words) -> np.ndarray:
        """Return the margin of each sentence. Positive margins indicate toxicity."""
        cache = _get_word_cache(self.weights.tobytes())
        word_scores, _ = cache.recall(sentences.vocabulary, self._weigh)
        return sentences.totals(word_scores) + self.bias

    def _weigh(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self.landmarks.weigh(words, self.weights), np.ones(len(words), np.int64)


@lru_cache(maxsize=1)
def _get_word_cache(machine_key: bytes) -> WordCache:
    return WordCache(np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model whose size is set by the landmark count. `machine` is None if training lacked either class."""

    machine: SvmModel | None = None
    calibration: np.ndarray | None = None

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace the `score` column of `documents` (text) with the probability that the text is toxic.

        The score depends only on the full text, so duplicates score the same. Null texts and texts without letters
        score 0. All texts score 0 if the training data had no toxic examples or no clean examples.
        """
        return documents.withColumn(
            "score", apply_text_udf(documents.sparkSession, self.predict, "double")
        )

    def accepted(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the rows of `documents` that score below `threshold`, with the schema unchanged."""
        return documents.filter(
            apply_text_udf(documents.sparkSession, self.predict, "double") < threshold
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score of each text."""
        if self.machine is None:
            return pa.array(np.zeros(len(texts)))
        sentences = Sentences.of(texts)
        log_odds = (
            _build_calibration_features(
                self.machine.margins(sentences.words), sentences.bounds
            )
            * self.calibration
        ).sum(axis=1)
        return pa.array(np.where(np.diff(sentences.bounds) > 0, sigmoid(log_odds), 0.0))


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on `documents` (doc_id, text) and `labels` (doc_id, toxic), sampled within `config.sample`."""
    binary_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").alias("label")
    )
    sample = sample_labelled(documents, binary_labels, config.sample)
    is_toxic, class_sizes = (
        sample[column].to_numpy() for column in ("label", "class_size")
    )
    return fit_to_texts(
        sample["text"].combine_chunks(), is_toxic.astype(bool), config, class_sizes
    )


def fit_to_texts(
    texts: pa.Array,
    is_toxic: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
    class_sizes: np.ndarray | None = None,
) -> ToxicityModel:
    """Fit a model on labelled texts. Optional `class_sizes` holds each text's class size before sampling."""
    unique_indices = _deduplicate_by_minhash(texts, is_toxic)
    sentences = Sentences.of(texts.take(unique_indices))
    is_toxic = is_toxic[unique_indices]
    if len(np.unique(is_toxic[sentences.texts])) < 2:
        return ToxicityModel()

    svm = _train_sentence_classifier(sentences, is_toxic, config)
    weights = (
        np.ones(len(is_toxic))
        if class_sizes is None
        else class_sizes[unique_indices] / np.bincount(is_toxic)[is_toxic * 1]
    )
    features = _build_calibration_features(
        svm.margins(sentences.words), sentences.bounds
    )
    return ToxicityModel(
        svm,
        fit_logistic(
            features, compute_platt_targets(is_toxic), 0.1, weights / weights.mean()
        ),
    )


def _deduplicate_by_minhash(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return one text index per label and MinHash, so rare words in a heavily duplicated toxic text don't look toxic."""
    words = Words.split(texts)
    hashes = words.hashes()[words.codes]
    signatures = np.zeros(len(texts), np.uint64)
    for i, word_hashes in enumerate(np.split(hashes, words.bounds[1:])[:-1]):
        signatures[i] = mix_hash64(
            hash_ngrams(word_hashes, min(8, len(word_hashes)))
        ).min()
    return np.sort(np.unique(signatures + is_toxic, return_index=True)[1])


def _train_sentence_classifier(
    sentences: Sentences, is_toxic: np.ndarray, config: TrainingConfig
) -> SvmModel:
    rng = np.random.default_rng(config.seed)
    words = sentences.words
    in_toxic_text = is_toxic[sentences.texts]
    text_words = sentences.text_words()
    toxic_mask = is_toxic[get_parent_indices(text_words.bounds)]
    toxic_counts, clean_counts = (
        np.bincount(text_words.codes[mask], minlength=len(words.vocabulary))
        for mask in (toxic_mask, ~toxic_mask)
    )
    log_ratios = _compute_toxicity_log_ratios(
        words.vocabulary, toxic_counts, clean_counts
    )
    landmarks = _choose_landmarks(words.vocabulary, log_ratios, clean_counts, config)
    nystrom = landmarks.nystrom_map()

    # Initialise each sentence's margin from the highest log ratio among its words.
    margins = (
        np.maximum.reduceat(log_ratios[words.codes], words.bounds[:-1])
        - TOXIC_LOG_RATIO_THRESHOLD
    )
    clean_pool = np.flatnonzero(~in_toxic_text)
    clean_features = []
    for _ in range(config.passes):
        max_margins = _top_k_margins(margins, sentences.bounds, 1)[sentences.texts, 0]
        positive_indices = np.flatnonzero(
            in_toxic_text & ((margins > 0) | (margins == max_margins))
        )
        positives = _select_sentences(
            words, rng.permutation(positive_indices)[: config.sentences]
        )
        confirmed_indices = rng.permutation(
            np.repeat(positive_indices[margins[positive_indices] > 0], NUM_OBFUSCATIONS)
        )
        obfuscated = _obfuscate_sentences(
            _select_sentences(words, confirmed_indices[: config.sentences]), rng
        )
        toxic_features = [
            _features(subset, landmarks, nystrom) for subset in (positives, obfuscated)
        ]

        clean_pool = clean_pool[np.argsort(-margins[clean_pool], kind="stable")]
        hard_negatives, clean_pool = (
            _select_sentences(words, clean_pool[: config.sentences]),
            clean_pool[config.sentences :],
        )
        clean_features += [
            _features(subset, landmarks, nystrom)
            for subset in (hard_negatives, _obfuscate_sentences(hard_negatives, rng))
        ]

        coefficients = _fit_svm(toxic_features, clean_features, config.ridge)
        svm = SvmModel(landmarks, nystrom @ coefficients[:-1], coefficients[-1])
        margins = svm.margins(words)
    return svm


def _compute_toxicity_log_ratios(
    vocabulary: pa.Array, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Compute a conservative, smoothed log ratio of toxic to clean frequency for each word or its stem."""
    log_ratios = []
    for stem_length in STEM_LENGTHS:
        stems = (
            pc.utf8_slice_codeunits(vocabulary, 0, stem_length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        toxic_freq, clean_freq = (
            np.bincount(stems, counts)[stems] for counts in (toxic_counts, clean_counts)
        )
        expected = clean_freq * toxic_counts.sum() / clean_counts.sum()
        log_ratios.append(
            np.log(
                (toxic_freq - np.sqrt(toxic_freq) + 0.1 * np.sign(toxic_freq) + 0.01)
                / (expected + 1)
            )
        )
    return np.where(
        toxic_counts > 0,
        np.max(log_ratios, axis=0) + 0.5 * log_ratios[-1],
        np.max(log_ratios, axis=0) - 10,
    )


def _choose_landmarks(
    vocabulary: pa.Array,
    log_ratios: np.ndarray,
    clean_counts: np.ndarray,
    config: TrainingConfig,
) -> Landmarks:
    toxic_indices = np.argsort(-log_ratios, kind="stable")[: config.landmarks // 2]
    similarity = Landmarks(vocabulary.take(toxic_indices), config.kernel).weigh(
        vocabulary, np.ones(len(toxic_indices))
    )
    weighted_similarity = similarity * np.sqrt(clean_counts)
    weighted_similarity[toxic_indices] = 0
    similar_clean_indices = np.argsort(-weighted_similarity, kind="stable")[
        : config.landmarks - len(toxic_indices)
    ]
    return Landmarks(
        vocabulary.take(np.union1d(toxic_indices, similar_clean_indices)), config.kernel
    )


def _select_sentences(words: Words, indices: np.ndarray) -> Words:
    codes, offsets = take_lists(words.codes, words.bounds, indices)
    unique_codes, codes = np.unique(codes, return_inverse=True)
    return Words(words.vocabulary.take(unique_codes), codes, offsets)


def _obfuscate_sentences(sentences: Words, rng: np.random.Generator) -> Words:
    """Insert `*`, which no word otherwise contains, at a random position in each word."""
    words = sentences.vocabulary.take(sentences.codes).to_pylist()
    positions = rng.integers(1, [len(word) + 1 for word in words]) if words else []
    obfuscated_words = [
        f"{word[:pos]}*{word[pos:]}" for word, pos in zip(words, positions, strict=True)
    ]
    encoded = pa.array(obfuscated_words, pa.string()).dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), sentences.bounds)


def _features(
    sentences: Words, landmarks: Landmarks, nystrom: np.ndarray
) -> np.ndarray:
    """Sum the Nyström features of each sentence's words and append a constant 1 for the bias."""
    word_kernel_values = landmarks.kernel_values(sentences.vocabulary)
    sums = np.zeros((len(sentences.bounds) - 1, len(nystrom)), np.float32)
    lengths = np.diff(sentences.bounds)
    for pos in range(lengths.max(initial=0)):
        sums[lengths > pos] += word_kernel_values[
            sentences.codes[sentences.bounds[:-1][lengths > pos] + pos]
        ]
    return np.pad(
        sums @ nystrom.astype(np.float32), ((0, 0), (0, 1)), constant_values=1
    )


def _fit_svm(
    toxic_features: list[np.ndarray], clean_features: list[np.ndarray], ridge: float
) -> np.ndarray:
    """Minimise the squared hinge loss with Newton's method, stopping when the support vectors no longer change."""
    signed_features = np.concatenate(
        [*toxic_features, *(-features for features in clean_features)]
    )
    support_mask = np.ones(len(signed_features), bool)
    for _ in range(MAX_SVM_ITERATIONS):
        rows = signed_features[support_mask]
        coefficients = np.linalg.solve(
            rows.T @ rows + ridge * np.eye(rows.shape[1]), rows.sum(axis=0, dtype=float)
        )
        previous_mask = support_mask
        support_mask = signed_features @ coefficients.astype(np.float32) < 1
        if np.array_equal(previous_mask, support_mask):
            break
    return coefficients


def _top_k_margins(margins: np.ndarray, offsets: np.ndarray, k: int) -> np.ndarray:
    """Return the top `k` margins of each text, padded with its lowest margin if it has fewer sentences."""
    text_indices = get_parent_indices(offsets)
    sorted_margins = margins[np.lexsort((margins, text_indices))]
    rank = count_remaining(offsets) - 1
    top_margins = np.full((len(offsets) - 1, k), np.inf)
    top_margins[text_indices[rank < k], rank[rank < k]] = sorted_margins[rank < k]
    return np.where(
        np.diff(offsets)[:, None] > 0, np.minimum.accumulate(top_margins, axis=1), -1.0
    )


def _build_calibration_features(margins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build per-text calibration features from the top margins, toxic fraction and sentence count, plus an intercept."""
    counts = np.maximum(np.diff(offsets), 1)
    soft_toxic_counts = sum_lists(np.clip(margins + 0.5, 0, 1), offsets)
    top_margins = np.tanh(_top_k_margins(margins, offsets, TOP_K_SENTENCES))
    return np.column_stack(
        [
            top_margins,
            np.sqrt(soft_toxic_counts / counts),
            np.log(counts),
            np.ones(len(counts)),
        ]
    )

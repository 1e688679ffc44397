"""Shared training utilities for the text classifiers: bounded sampling of labelled texts and logistic regression."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealwright.llm.arrays import sigmoid
from dealwright.llm.tasks import sanitize_text
from dealwright.operators.joins import lookup_join

MAX_NEWTON_ITERATIONS = 100
NEWTON_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text bytes of a training sample."""

    rows: int = 6000
    text_bytes: int = 12 << 20


def sample_labelled(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> pa.Table:
    """Deterministically sample (text, label, class_size) from `documents` (doc_id, text) and `labels` (doc_id, label).

    Classes are balanced as far as their sizes allow, so minority classes stay represented. Texts are deduplicated
    and never truncated; any text larger than a quarter of the byte limit is skipped. Null ids and labels are
    dropped, and an id with several labels gets the maximum. Only the sampled ids are broadcast and joined to the
    documents, so the corpus is scanned once and not shuffled.
    """
    deduped_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    class_sizes = deduped_labels.groupBy("label").agg(F.count("*").alias("class_size"))
    sampled_labels = (
        lookup_join(deduped_labels, class_sizes, "label")
        .withColumn(
            "turn", F.expr("class_size * (xxhash64(doc_id) / pow(2, 64) + 0.5D)")
        )
        .orderBy("turn", "doc_id")
        .limit(limits.rows)
    )
    running_window = Window.orderBy("turn", "text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= limits.text_bytes // 4)
        .groupBy(sanitize_text().alias("text"), "label", "class_size")
        .agg(F.min("turn").alias("turn"))
        .withColumns(
            {
                "bytes": F.sum(F.octet_length("text")).over(running_window),
                "rows": F.count("*").over(running_window),
            }
        )
        .filter(f"bytes <= {limits.text_bytes} AND rows <= {limits.rows}")
        .select("text", "label", "class_size")
        .toArrow()
    )


def compute_platt_targets(is_positive: np.ndarray) -> np.ndarray:
    """Return smoothed 0/1 targets for Platt scaling, which keep the calibration finite for separable classes."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    ridge: float,
    weights: np.ndarray | float = 1,
) -> np.ndarray:
    """Fit logistic regression coefficients by damped Newton steps, penalising their squared L2 norm by `ridge` / 2."""

    def compute_loss(candidate: np.ndarray) -> float:
        log_odds = features @ candidate
        return (
            np.sum(weights * (np.logaddexp(0, log_odds) - targets * log_odds))
            + ridge / 2 * candidate @ candidate
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(MAX_NEWTON_ITERATIONS):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - targets)) + ridge * coefficients
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(coefficients)
        if gradient @ step <= NEWTON_TOLERANCE * (1 + current_loss):
            break
        while compute_loss(coefficients - step) > current_loss:
            step /= 2
        coefficients -= step
    return coefficients

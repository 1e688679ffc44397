"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from dataclasses import dataclass

import numpy as np

from dealwright.llm.arrays import (
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
    take_lists,
)

RaggedArray = tuple[np.ndarray, np.ndarray]

# Each dynamic programming (DP) cell packs the score in its high bits and the alignment's start index in its low bits.
START_BITS = 32
CELLS_PER_STEP = 1 << 15


@dataclass(frozen=True)
class AlignmentScoring:
    """Per-word match score, mismatch (substitution) penalty and gap (insertion or deletion) penalty."""

    match: int = 2
    mismatch: int = 1
    gap: int = 1


def align(
    items: RaggedArray, passages: RaggedArray, scoring: AlignmentScoring
) -> np.ndarray:
    """Return (score, start, stop) of the best alignment for each item-passage pair. Inputs are (values, offsets).

    `start` and `stop` are indices into the passage. Ties are broken by the earliest end position.
    """
    results = np.zeros((len(items[1]) - 1, 3), np.int64)
    # Batches are padded to a common size, so bucket pairs to keep both lengths within a factor of two.
    length_buckets = [np.frexp(np.diff(offsets))[1] for _, offsets in (items, passages)]
    order = np.lexsort(length_buckets)
    for group in np.split(
        order, find_run_offsets(*(buckets[order] for buckets in length_buckets))[1:]
    )[:-1]:
        batch_size = max(1, CELLS_PER_STEP >> length_buckets[1][group[0]])
        for start in range(0, len(group), batch_size):
            pairs = group[start : start + batch_size]
            results[pairs] = _align_padded(
                _pad_sequences(items, pairs, -1),
                _pad_sequences(passages, pairs, -2),
                scoring,
            )
    return results


def _pad_sequences(
    sequences: RaggedArray, indices: np.ndarray, pad_value: int
) -> np.ndarray:
    values, offsets = take_lists(*sequences, indices)
    lengths = np.diff(offsets)
    matrix = np.full((len(indices), lengths.max()), pad_value, np.int64)
    matrix[
        get_parent_indices(offsets), concat_ranges(np.zeros_like(lengths), lengths)
    ] = values
    return matrix


def _align_padded(
    items: np.ndarray, passages: np.ndarray, scoring: AlignmentScoring
) -> np.ndarray:
    """Fill the DP matrices row by row. With a linear gap penalty, horizontal gaps reduce to a cumulative maximum."""
    match, mismatch, gap = (
        weight << START_BITS
        for weight in (scoring.match, scoring.mismatch, scoring.gap)
    )
    zero_score_row = np.arange(passages.shape[1] + 1)
    gap_penalties = zero_score_row * gap
    row = np.tile(zero_score_row, (len(items), 1))
    best = row.copy()
    for words in items.T:
        diagonal = row[:, :-1] + np.where(passages == words[:, None], match, -mismatch)
        row -= gap
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        np.maximum(row, zero_score_row, out=row)
        row = np.maximum.accumulate(row + gap_penalties, axis=1) - gap_penalties
        np.maximum(best, row, out=best)
    stop = (best >> START_BITS).argmax(axis=1)
    return np.column_stack(
        [*np.divmod(best[np.arange(len(best)), stop], 1 << START_BITS), stop]
    )

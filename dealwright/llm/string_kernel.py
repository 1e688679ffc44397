"""The gap-weighted subsequence kernel between words and a fixed set of landmarks (Lodhi et al., JMLR 2002).

Each word is padded with boundary markers. Its features are its hashed subsequences of `length` characters that skip
at most `max_gaps` characters, each weighted by `decay` to the power of the number skipped. The kernel is the cosine
similarity of two feature vectors, raised to `degree`. Inserting a character into a word therefore only turns some of
its subsequences into gapped ones, and the word remains similar to the original.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from dealwright.llm.arrays import (
    lengths_to_offsets,
    mix_hash64,
    get_parent_indices,
    count_remaining,
    find_run_offsets,
)
from dealwright.llm.words import encode_with_boundary_markers

# Layout of the 32-bit sort key, from high to low bits: word index, subsequence hash, gap count.
WORD_BITS, HASH_BITS, GAP_BITS = 9, 20, 3
WORDS_PER_BLOCK = 1 << WORD_BITS

SubsequenceFeatures = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SubsequenceKernel:
    """Hyperparameters and feature extraction for the subsequence kernel."""

    length: int = 3
    max_gaps: int = 2
    decay: float = 0.7
    degree: int = 3

    def __post_init__(self) -> None:
        if self.length < 2 or self.degree < 1 or not 0 <= self.max_gaps < 1 << GAP_BITS:
            raise ValueError(
                f"length must be at least 2, degree at least 1, and max_gaps below {1 << GAP_BITS}"
            )

    def describe(self, words: pa.Array) -> Iterator[SubsequenceFeatures]:
        """Yield sparse features per block of words as (word index in block, subsequence hash, L2-normalised weight)."""
        all_characters, all_offsets = encode_with_boundary_markers(words)
        gap_weights = self.decay ** np.arange(self.max_gaps + 1)
        multipliers = mix_hash64(np.arange(1, self.length + 1)) | np.uint64(1)
        for start in range(0, len(words), WORDS_PER_BLOCK):
            offsets = all_offsets[start : start + WORDS_PER_BLOCK + 1]
            char_hashes = mix_hash64(all_characters[offsets[0] : offsets[-1]])
            key_parts = (
                multipliers[:, None] * char_hashes >> np.uint64(64 - HASH_BITS)
            ).astype(np.uint32) << GAP_BITS
            key_parts[0] |= (
                get_parent_indices(offsets).astype(np.uint32) << HASH_BITS + GAP_BITS
            )
            sorted_keys = np.sort(
                np.concatenate(
                    list(self._keys(key_parts, count_remaining(offsets - offsets[0])))
                )
            )
            run_offsets = find_run_offsets(sorted_keys >> GAP_BITS)
            weights = np.bincount(
                get_parent_indices(run_offsets),
                gap_weights.take(sorted_keys & (1 << GAP_BITS) - 1),
            )
            distinct_keys = (sorted_keys.take(run_offsets[:-1]) >> GAP_BITS).astype(
                np.int64
            )
            word_indices = distinct_keys >> HASH_BITS
            hashes = distinct_keys & (1 << HASH_BITS) - 1
            yield word_indices, hashes, weights / np.sqrt(
                np.bincount(word_indices, weights * weights)
            ).take(word_indices)

    def _keys(
        self, key_parts: np.ndarray, remaining_chars: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield sort keys per gap pattern. `key_parts[n]` holds each character's bits for subsequence position n."""
        for offsets in combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            count = max(len(remaining_chars) - offsets[-1], 0)
            keys = key_parts[0, :count] | offsets[-1] + 1 - self.length
            for position, offset in enumerate(offsets, 1):
                keys ^= key_parts[position, offset : offset + count]
            yield keys[remaining_chars[:count] > offsets[-1]]


class Landmarks:
    """Reference words for kernel evaluation, stored in an inverted index keyed by subsequence hash."""

    def __init__(self, words: pa.Array, kernel: SubsequenceKernel) -> None:
        self.words, self._kernel = words, kernel
        blocks = [
            (word_indices + i * WORDS_PER_BLOCK, *rest)
            for i, (word_indices, *rest) in enumerate(kernel.describe(words))
        ]
        landmark_indices, hashes, weights = map(
            np.concatenate, zip(*blocks, strict=True)
        )
        order = np.argsort(hashes, kind="stable")
        self._landmark = landmark_indices[order]
        self._weight = weights[order]
        self._bounds = lengths_to_offsets(
            np.bincount(hashes, minlength=1 << HASH_BITS)
        ).astype(np.int32)

    def kernel_values(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        kernel_matrix = np.empty((len(words), len(self.words)), np.float32)
        for i, block in enumerate(self._kernel_blocks(words)):
            kernel_matrix[i * WORDS_PER_BLOCK :][: len(block)] = block
        return kernel_matrix

    def weigh(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return each word's weighted sum of kernel values over the landmarks. Rounding is independent of batching."""
        weights = weights.astype(np.float32)
        sums = (
            np.einsum("wl,l->w", block, weights) for block in self._kernel_blocks(words)
        )
        return np.concatenate([weights[:0], *sums])

    def nystrom_map(self, tolerance: float = 1e-4) -> np.ndarray:
        """Return the Nystrom projection from kernel values to features whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel_values(self.words).astype(np.float64)
        )
        return eigenvectors[:, eigenvalues > tolerance] / np.sqrt(
            eigenvalues[eigenvalues > tolerance]
        )

    def _kernel_blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        for i, (word_indices, hashes, weights) in enumerate(
            self._kernel.describe(words)
        ):
            posting_starts = self._bounds.take(hashes)
            offsets = lengths_to_offsets(self._bounds.take(hashes + 1) - posting_starts)
            feature_indices = get_parent_indices(offsets)
            postings = (posting_starts - offsets[:-1]).take(
                feature_indices
            ) + np.arange(len(feature_indices))
            shape = (
                min(WORDS_PER_BLOCK, len(words) - i * WORDS_PER_BLOCK),
                len(self.words),
            )
            flat_indices = (word_indices * shape[1]).take(
                feature_indices
            ) + self._landmark.take(postings)
            products = weights.take(feature_indices) * self._weight.take(postings)
            cosines = (
                np.bincount(flat_indices, products, shape[0] * shape[1])
                .reshape(shape)
                .astype(np.float32)
            )
            kernel_block = cosines.copy()
            for _ in range(self._kernel.degree - 1):
                kernel_block *= cosines
            yield kernel_block

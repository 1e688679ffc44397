"""Tokenized text batches, dictionary-encoded so that per-word operations run once per distinct word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dealwright.llm.arrays import (
    lengths_to_offsets,
    sum_lists,
    mix_hash64,
    from_binary_array,
    get_parent_indices,
    count_remaining,
    find_run_offsets,
    take_lists,
)

# Odd multiplier for the rolling hash over consecutive words or characters.
ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
REMEMBERED_BYTES = 32 << 20


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts. Text i consists of the words `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. A blank text has no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        token_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = token_lists.values.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            token_lists.offsets.to_numpy().astype(np.int64),
        )

    def respelled(self, *replacements: tuple[str, str]) -> "Words":
        """Lowercase each word and apply regex (pattern, replacement) pairs, which may remove or split words."""
        normalised = pc.utf8_lower(self.vocabulary)
        for pattern, replacement in replacements:
            normalised = pc.replace_substring_regex(normalised, pattern, replacement)
        tokens = Words.split(normalised)
        codes, offsets = take_lists(tokens.codes, tokens.bounds, self.codes)
        return Words(tokens.vocabulary, codes, offsets[self.bounds])

    def distinct(self) -> "Words":
        """Deduplicate the words within each text. Word order is not preserved."""
        keys = np.sort(get_parent_indices(self.bounds) << 32 | self.codes)
        keys = keys[find_run_offsets(keys)[:-1]]
        return Words(
            self.vocabulary,
            keys & 0xFFFFFFFF,
            np.searchsorted(keys, np.arange(len(self.bounds)) << 32),
        )

    def matching(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of the vocabulary words that contain a match for the regex."""
        return pc.match_substring_regex(self.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, one scalar or row per vocabulary entry, over the words of each text."""
        return sum_lists(word_values.take(self.codes, axis=0), self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, stable across batches."""
        data, offsets = from_binary_array(self.vocabulary)
        return mix_hash64(
            sum_lists(
                mix_hash64(count_remaining(offsets) << 8 | data), offsets, np.uint64
            )
        )


class WordCache:
    """Caches a list of numbers per word across a worker's batches. Cleared when it exceeds `REMEMBERED_BYTES`."""

    def __init__(self, dtype: str | type) -> None:
        self._empty = (
            pa.array([], pa.large_string()),
            np.empty(0, dtype),
            np.zeros(1, np.int64),
        )
        self._content = self._empty

    def recall(
        self,
        words: pa.Array,
        compute: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the list values and offsets for `words`. `compute` supplies values and lengths for cache misses."""
        cached_words, values, offsets = self._content
        words = words.cast(pa.large_string())
        match_indices = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        slots = np.full(len(words), -1)
        slots[match_indices[match_indices >= 0]] = np.flatnonzero(match_indices >= 0)

        new_words = words.filter(slots < 0)
        slots[slots < 0] = len(cached_words) + np.arange(len(new_words))
        new_values, lengths = compute(new_words)
        values = np.append(values, new_values)
        offsets = np.append(offsets, offsets[-1] + np.cumsum(lengths))
        content = (pa.concat_arrays([cached_words, new_words]), values, offsets)
        self._content = (
            content
            if sum(part.nbytes for part in content) <= REMEMBERED_BYTES
            else self._empty
        )
        return take_lists(values, offsets, slots)


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a rolling hash of every full window of `size` consecutive values."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(size):
        ngram_hashes += hashes[offset : offset + num_ngrams]
        ngram_hashes *= ROLLING_HASH_MULTIPLIER
    return ngram_hashes


def encode_with_boundary_markers(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each word in `<` and `>`, and return the flattened code points and the word offsets."""
    marked = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    text = from_binary_array(marked)[0].tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    return code_points, lengths_to_offsets(pc.utf8_length(marked).to_numpy())

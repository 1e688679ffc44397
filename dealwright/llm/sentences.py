"""Sentence segmentation and word normalisation that reverses common obfuscations."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dealwright.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from dealwright.llm.words import Words

# Longer sentences are split, so text without punctuation is scored like any other text.
MAX_SENTENCE_WORDS = 32
MIN_SPELT_OUT_LETTERS = 3
SENTENCE_END_PATTERN = r"[.!?。！？][^\pL\pN]*$"


@dataclass(frozen=True)
class Sentences:
    """Segmented texts. `words` holds each sentence's distinct words; text i has sentences `bounds[i]:bounds[i + 1]`."""

    words: Words
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split at sentence ends and line breaks, keeping only letters: `I.d-i.o.t` and `i d i o t` become `idiot`."""
        raw_words = Words.split(pc.replace_substring(texts, "\n", " . "))
        sentence_ends = (
            np.flatnonzero(raw_words.matching(SENTENCE_END_PATTERN)[raw_words.codes])
            + 1
        )
        # Pass text and sentence offsets through normalisation together so both are adjusted for removed words.
        combined_offsets = np.concatenate([raw_words.bounds, sentence_ends])
        words = Words(
            raw_words.vocabulary, raw_words.codes, combined_offsets
        ).respelled((r"\pZ", " "), (r"[^\pL\pM ]+", ""))
        text_offsets = words.bounds[: len(raw_words.bounds)]
        sentence_offsets = _split_long_sentences(np.sort(words.bounds))
        vocabulary, codes = _merge_spelt_out_words(
            Words(words.vocabulary, words.codes, text_offsets)
        )
        return cls(
            Words(vocabulary, codes, sentence_offsets).distinct(),
            np.searchsorted(sentence_offsets, text_offsets),
        )

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each sentence belongs to."""
        return get_parent_indices(self.bounds)

    def text_words(self) -> Words:
        """Return the distinct words of each text."""
        return Words(
            self.words.vocabulary, self.words.codes, self.words.bounds[self.bounds]
        ).distinct()


def _split_long_sentences(offsets: np.ndarray) -> np.ndarray:
    """Update sorted offsets to drop empty sentences and split those longer than `MAX_SENTENCE_WORDS`."""
    num_chunks = -(-np.diff(offsets) // MAX_SENTENCE_WORDS)
    return np.append(
        np.repeat(offsets[:-1], num_chunks)
        + MAX_SENTENCE_WORDS * concat_ranges(np.zeros_like(num_chunks), num_chunks),
        offsets[-1],
    )


def _merge_spelt_out_words(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary and codes with the first token of each run of single letters replaced by the full word."""
    letter_indices = np.flatnonzero(
        (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.codes]
    )
    run_offsets = find_run_offsets(
        letter_indices - np.arange(len(letter_indices)),
        np.searchsorted(words.bounds, letter_indices, "right"),
    )
    meets_min_length = np.diff(run_offsets) >= MIN_SPELT_OUT_LETTERS
    starts = letter_indices[run_offsets[:-1][meets_min_length]]
    lengths = np.diff(run_offsets)[meets_min_length]
    letters = words.vocabulary.take(words.codes[concat_ranges(starts, lengths)])
    merged_words = pc.binary_join(
        pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), letters),
        pa.scalar("", letters.type),
    )
    codes = words.codes.copy()
    codes[starts] = len(words.vocabulary) + np.arange(len(starts))
    return pa.concat_arrays([words.vocabulary, merged_words]), codes

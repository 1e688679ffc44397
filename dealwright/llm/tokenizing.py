"""Tokenize text with a `tokenizers` file, caching the token ids of each distinct word.

A corpus consists mostly of repeated words. If a tokenizer already splits before every word and before its trailing
punctuation, text can be pre-tokenized at those boundaries: concatenating the ids of the pre-tokens gives the same
result as encoding the full text. Tokenizers that split differently fall back to encoding full texts.
"""

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from dealwright.llm.arrays import from_binary_array, iter_bounded_slices, take_lists
from dealwright.llm.words import WordCache

TOKEN_ID_DTYPE = "<u4"
BYTES_PER_CALL = 4 << 10

_BYTES = np.arange(256)
_IS_SPACE = np.isin(_BYTES, list(b" \t\n\r"))
_IS_LETTER = np.isin(_BYTES, list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(_BYTES, list(punctuation.encode()))
# In UTF-8, every non-ASCII whitespace character starts with byte C2, E1, E2 or E3.
_IS_NON_SPACE_START = (_BYTES > 0x20) & ~np.isin(_BYTES, (0xC2, 0xE1, 0xE2, 0xE3))
_PROBE_TEXT = f"It's one_of the  2048 \t words,\n\n  in Ünïcode.\nΟΔΟΣ 世界\r\n\ta{'b'.join(punctuation)} . . . so on  "


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory` (default: the TOKENIZER_DIR environment variable)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


@dataclass(frozen=True)
class DocumentEncoder:
    """A tokenizer definition and end-of-document token id, serialized to tasks so they do not need the file.

    The tokenizer adds no special tokens, and special token strings in the input are encoded as ordinary text.
    """

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "DocumentEncoder":
        """Load a tokenizer JSON file from the driver's local filesystem."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the per-text offsets."""
        ids, offsets = _get_caching_encoder(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _CachingEncoder:
    """Encoder that splits texts into pre-tokens and caches the token ids of each one."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._memory = WordCache(TOKEN_ID_DTYPE)
        self._at_words = _is_pretokenization_compatible(self._tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pretokens, text_offsets = _pretokenize(texts, self._at_words)
        dict_encoded = pretokens.dictionary_encode()
        pretoken_ids = self._memory.recall(dict_encoded.dictionary, self._encode_each)
        ids, id_offsets = take_lists(*pretoken_ids, dict_encoded.indices.to_numpy())
        return ids, id_offsets[text_offsets]

    def _encode_each(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.empty(0, TOKEN_ID_DTYPE)]
        lengths = np.empty(len(pretokens), np.int64)
        for batch_slice in iter_bounded_slices(
            from_binary_array(pretokens)[1], BYTES_PER_CALL
        ):
            words = pretokens[batch_slice].to_pylist()
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
            lengths[batch_slice] = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(words)
            )
        return np.concatenate(ids), lengths


def _pretokenize(texts: pa.Array, at_words: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pre-tokens and return them as a flat array with per-text offsets."""
    data, text_offsets = from_binary_array(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if at_words:
        positions = np.flatnonzero(data[:-1] < ord("A"))
        byte_values = data[positions]
        precedes_word = _IS_SPACE.take(byte_values) & _IS_NON_SPACE_START.take(
            data[positions + 1]
        )
        is_boundary[positions] = precedes_word | _IS_PUNCTUATION.take(
            byte_values
        ) & _IS_LETTER.take(data[positions - 1])
        is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pretokens = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pretokens, np.searchsorted(boundaries, text_offsets)


def _is_pretokenization_compatible(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer splits an edge-case probe text the same way with and without `_pretokenize`."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or not all(
        token.special for token in added_tokens
    ):
        return False

    def split_words(text: str) -> list[str]:
        normalized = (
            text
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(text)
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    pretokens = _pretokenize(pa.array([_PROBE_TEXT]), at_words=True)[0].to_pylist()
    return split_words(_PROBE_TEXT) == [
        word for pretoken in pretokens for word in split_words(pretoken)
    ]


_get_caching_encoder = lru_cache(maxsize=1)(_CachingEncoder)

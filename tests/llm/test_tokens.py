"""Tests for tokenization, PFOR block encoding, token files and sequence packing."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from dealwright.llm import pfor, queries, token_files, words
from dealwright.llm.packing import (
    split_into_powers_of_two,
    pack_documents,
    read_sequences,
)
from dealwright.llm.token_files import write_token_files
from dealwright.llm.tokenizing import DocumentEncoder, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    generate_text,
    read_rows,
    table,
)
from tests.support.compare import collect_sorted_tuples

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *"as'Z1.,!_ \t\n\r\x0b\x1c\x85\xa0\u2003\u3000\u0301é世Σİ😀",
    " ",
    " ",
    "'ll",
    "<|endoftext|>",
]
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def load_encoder(name: str, eos_id: int) -> DocumentEncoder:
    return DocumentEncoder.from_file(get_tokenizer_path(name), eos_id)


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = random.Random(1)
    rows = [
        (rng.randrange(-(2**62), 2**62), text)
        for text in [*EDGE_CASE_TEXTS, generate_text(rng, 6000, "bb")]
    ]
    return [
        *rows,
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
        (7, "same id, other text"),
    ]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_piecewise_encoding_matches_full_text_encoding(name):
    encoder = load_encoder(name, 9)

    @HYPOTHESIS_SETTINGS
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
            max_size=6,
        )
    )
    def check(texts):
        ids, offsets = encoder.encode(pa.array(["passed over ", *texts])[1:])
        assert [chunk.tolist() for chunk in np.split(ids, offsets[1:])[:-1]] == [
            reference_token_ids(name, text, 9) for text in texts
        ]

    check()


def test_falls_back_to_full_text_encoding_when_tokens_span_words():
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "new york": 1, "rome": 2}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(";")
    assert DocumentEncoder(tokenizer.to_str(), 5).encode(pa.array(["new york;rome"]))[
        0
    ].tolist() == [1, 2, 5]


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(words, "REMEMBERED_BYTES", 3000)
    rng = random.Random(2)
    encoder = load_encoder(WORD_BPE, 1)
    for text in (generate_text(rng, 60) for _ in range(8)):
        assert encoder.encode(pa.array([text]))[0].tolist() == reference_token_ids(
            WORD_BPE, text, 1
        )


@HYPOTHESIS_SETTINGS
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.sampled_from([1, 50, 90, 100]),
    st.randoms(),
)
def test_pfor_blocks_round_trip(count, typical_bits, outlier_bits, percentile, rng):
    np_rng = np.random.default_rng(rng.getrandbits(32))
    bit_widths = np.where(np_rng.random(count) < 0.07, outlier_bits, typical_bits)
    values = np_rng.integers(0, 2**bit_widths).astype("<u4")
    data, block_offsets = pfor.encode(values, percentile)
    assert pfor.decode(data, block_offsets)[:count].tolist() == values.tolist()
    start, stop = sorted(rng.randint(0, count) for _ in range(2))
    assert (
        pfor.decode_range(data, block_offsets, start, stop).tolist()
        == values[start:stop].tolist()
    )


def test_pfor_block_matches_documented_layout():
    values = np.array([1000, 1001, 1002, 1003] * 32, "<u4")
    values[5] = 1001 + (0x1234 << 2)
    data, block_offsets = pfor.encode(values)
    header = (1000).to_bytes(4, "little") + bytes([2, 1, 2])
    assert data.tobytes() == header + bytes([0b11100100] * 32) + bytes([5, 0x34, 0x12])
    assert block_offsets.tolist() == [0]
    assert len(pfor.encode(values, percentile=100)[0]) == 7 + 16 * 15


def test_token_files_round_trip_in_doc_id_order(spark, odd_rows, tmp_path, spread):
    documents = table(spark, odd_rows, clashing="shard start ids text_hash")
    token_store = write_token_files(
        documents, str(tmp_path / "tokens"), load_encoder(BYTE_BPE, 0)
    )
    rows = token_store.documents().orderBy("start").collect()
    expected = Counter(
        (doc_id, *reference_token_ids(BYTE_BPE, text, 0)) for doc_id, text in odd_rows
    )
    assert Counter((row.doc_id, *unpack_token_ids(row.ids)) for row in rows) == expected
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(doc_id for doc_id, _ in odd_rows if doc_id is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]

    stream = [token for row in rows for token in unpack_token_ids(row.ids)]
    chunks = sorted(token_store.token_range(3, len(stream) - 2).collect())
    assert chunks[0].start == 3
    assert [
        token for chunk in chunks for token in unpack_token_ids(chunk.ids)
    ] == stream[3:-2]


def test_shard_offsets_are_contiguous_across_segments_and_batches(monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_TOKENS", 4)
    batch = pa.record_batch(
        {"shard": [0] * 3, "doc_id": [1, 2, 3], "text": ["a", "a", "a b c d e"]}
    )
    segments = pa.Table.from_batches(
        token_files._encode_shard(load_encoder(BYTE_BPE, 0), 90, [batch, batch])
    )
    assert segments["offset"].to_pylist() == [0, 4, 10, 14]
    assert segments["lengths"].to_pylist() == [[2, 2], [6]] * 2


def test_token_file_digests_match_reference_on_sample_corpus(spark, sample_corpus):
    texts = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(sample_corpus, "documents")
    )
    expected, start = [], 0
    for doc_id, text in texts:
        ids = reference_token_ids(BYTE_BPE, text, 0)
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert (
        sorted(queries.token_file_digests(spark, sample_corpus).collect()) == expected
    )


def test_chunk_lengths_follow_binary_decomposition():
    doc_indices, lengths = split_into_powers_of_two(np.array([5000, 1, 2048, 7]), 2048)
    assert lengths.tolist() == [2048, 2048, 512, 256, 128, 8, 1, 2048, 4, 2, 1]
    assert doc_indices.tolist() == [0] * 6 + [1, 2, 3, 3, 3]


def test_packs_each_token_into_exactly_one_full_sequence(spark, odd_rows, tmp_path):
    documents = table(spark, odd_rows, clashing="shard length ordinal sequence_id")
    sequences = sorted(
        pack_documents(
            documents, str(tmp_path / "packed"), load_encoder(WORD_BPE, 1), 64
        ).collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert [row.length for row in sequences] == sorted(
        (len(unpack_token_ids(row.ids)) for row in sequences), reverse=True
    )
    assert {path.name for path in (tmp_path / "packed").glob("length=*")} == {
        f"length={2**n}" for n in range(7)
    }
    packed_tokens = Counter(
        (row.doc_id, row.doc_tokens, *token)
        for row in sequences
        for token in enumerate(unpack_token_ids(row.ids), row.start)
    )
    encoded = [
        (doc_id, reference_token_ids(WORD_BPE, text, 1)) for doc_id, text in odd_rows
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )


def test_reads_same_rows_when_index_exceeds_broadcast_threshold(
    spark, odd_rows, tmp_path, configure, capsys
):
    documents = table(spark, odd_rows)
    packed_path = str(tmp_path / "packed")
    token_store = write_token_files(
        documents, str(tmp_path / "tokens"), load_encoder(WORD_BPE, 1)
    )
    pack_documents(documents, packed_path, load_encoder(WORD_BPE, 1))
    results = []
    for threshold, expect_broadcast in (("10m", True), ("1b", False)):
        configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
        for df in (token_store.documents(), read_sequences(spark, packed_path)):
            df.explain()
            assert ("Broadcast" in capsys.readouterr().out) == expect_broadcast
            results.append(collect_sorted_tuples(df))
    assert results[:2] == results[2:]


def test_sequence_digests_match_reference_on_sample_corpus(spark, sample_corpus):
    ids_by_doc = {
        row["doc_id"]: reference_token_ids(WORD_BPE, row["text"], 1)
        for row in read_rows(sample_corpus, "documents")
    }
    tokens_seen = defaultdict(int)
    for row in sorted(queries.sequence_digests(spark, sample_corpus).collect()):
        assert (row.start, row.offset, row.doc_tokens) == (
            tokens_seen[row.doc_id],
            0,
            len(ids_by_doc[row.doc_id]),
        )
        assert row.ids_crc32 == checksum(
            ids_by_doc[row.doc_id][row.start : row.start + row.length]
        )
        assert row.length in {2**n for n in range(12)}
        tokens_seen[row.doc_id] += row.length
    assert tokens_seen == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}


def test_empty_input_returns_no_documents_or_sequences(spark, tmp_path):
    assert (
        collect_sorted_tuples(
            write_token_files(
                table(spark, []), str(tmp_path / "a"), load_encoder(WORD_BPE, 0)
            ).documents()
        )
        == []
    )
    assert (
        collect_sorted_tuples(
            pack_documents(
                table(spark, []), str(tmp_path / "b"), load_encoder(WORD_BPE, 1)
            )
        )
        == []
    )


def test_rejects_invalid_settings(spark, tmp_path):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            table(spark, []), str(tmp_path / "packed"), load_encoder(WORD_BPE, 1), 1000
        )
    with pytest.raises(ValueError, match="percentile"):
        pfor.encode(np.arange(3), 0)

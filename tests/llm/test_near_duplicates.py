import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from dealwright.llm import components, pigeonring, queries, simhash
from dealwright.llm.pigeonring import RingLayout, find_spanning_edges
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    insert_words,
    write_corpus,
)
from tests.support.compare import collect_sorted_tuples


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def is_within_hamming_distance(left: int, right: int, max_distance: int = 4) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= max_distance


def flip_random_bits(rng: random.Random, value: int, num_bits: int) -> int:
    return (
        (value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))) + 2**63
    ) % 2**64 - 2**63


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS[1:], "a b c d e", "same " * 70_000 + "end"],
    ids=lambda text: text[:9],
)
def test_fingerprint_matches_reference_simhash(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("distance", range(5))
def test_blocking_keys_and_chain_filter_have_no_false_negatives(distance):
    ring = RingLayout(distance)
    bits = [1 << bit for bit in range(64)]
    differences = np.fromiter(map(sum, combinations(bits, distance)), np.uint64)
    for key_length in range(1, ring.segments + 1):
        matched = np.zeros(len(differences), bool)
        for start, mask in ring.key_masks(key_length):
            candidates = np.flatnonzero(differences & np.uint64(mask) == 0)
            matched[candidates[ring.within_budgets(differences[candidates], start)]] = (
                True
            )
        assert matched.all()


def test_chain_filter_prunes_nearly_all_pairs_sharing_only_one_segment():
    ring = RingLayout(4)
    differences = np.random.default_rng(0).integers(
        2**64, size=100_000, dtype=np.uint64
    )
    assert (
        len(
            ring.within_budgets(
                differences & ~np.uint64(ring.chain_mask(3, 1)), start=3
            )
        )
        < 5
    )


def test_key_length_increases_with_corpus_size():
    assert [
        RingLayout(4).key_length_for(10**power) for power in (0, 6, 8, 9, 11)
    ] == [1, 1, 2, 3, 4]


@pytest.mark.parametrize(("key_length", "block_rows"), [(1, 16), (3, 2048)])
def test_spanning_edges_produce_same_components_as_brute_force(
    spark, spread, key_length, block_rows
):
    rng = random.Random(3)
    values = {
        0,
        -1,
        *(flip_random_bits(rng, 12345, rng.randint(2, 6)) for _ in range(300)),
    }
    for _ in range(100):
        base_value = flip_random_bits(rng, 0, 32)
        values |= {
            base_value,
            flip_random_bits(rng, base_value, 4),
            flip_random_bits(rng, base_value, 5),
        }
    fingerprints = table(spark, [(value,) for value in values], "fingerprint long")
    edges = find_spanning_edges(fingerprints, 4, key_length, block_rows).collect()
    similar_pairs = [
        pair for pair in combinations(values, 2) if is_within_hamming_distance(*pair)
    ]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, similar_pairs)


def test_dense_tile_across_batches_yields_star_edges_instead_of_all_pairs(monkeypatch):
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", 1000)
    values = [i << 20 for i in range(256)]
    tile = pa.record_batch(
        {"fingerprint": values}
        | {column: [0] * 256 for column in pigeonring.TILE_COLUMNS}
    )
    edges = pa.Table.from_batches(
        pigeonring._build_tile_edges(RingLayout(4), 1, [tile[:100], tile[100:]])
    )
    assert edges.to_pydict() == {"node": values[1:], "parent": [0] * 255}


def test_connected_components_of_shuffled_path_and_star_graphs(spark, spread):
    path = random.Random(4).sample(range(-30, 30), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = components.find_connected_components(
        table(spark, edges, components.EDGE_SCHEMA)
    )
    assert sorted(roots.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_near_duplicate_groups_match_brute_force(spark, tmp_path):
    rng = random.Random(5)
    originals = [generate_text(rng, 400) for _ in range(6)]
    edited = [
        insert_words(rng, rng.choice(originals), ["edit"] * rng.randint(1, 4))
        for _ in range(60)
    ]
    texts = [*EDGE_CASE_TEXTS, *originals, *edited, *[originals[0].upper()] * 30]
    rows = dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    corpus = write_corpus(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text, "root": 0} for doc_id, text in rows.items()
        ],
    )

    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows.items()}
    groups = reference_connected_components(
        rows,
        (
            pair
            for pair in combinations(rows, 2)
            if is_within_hamming_distance(*map(fingerprints.get, pair))
        ),
    )
    assert 10 < len(set(groups.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(rows)
    ]
    assert sorted(queries.near_duplicate_groups(spark, corpus).collect()) == expected


def test_handles_null_duplicate_and_conflicting_ids(spark):
    rows = [
        (3, "a"),
        (3, "a"),
        (None, "A"),
        (3, "b"),
        (1, "b"),
        (None, "c"),
        (None, "c"),
        (8, None),
        (9, ""),
    ]
    documents = table(
        spark, rows, clashing="fingerprint identity document nth_repeat first"
    )
    groups = (
        simhash.find_near_duplicate_groups(documents)
        .select("doc_id", "component_id")
        .collect()
    )
    assert Counter(groups) == Counter(
        zip([row[0] for row in rows], [3, 3, 3, 1, 1, None, None, 8, 8], strict=True)
    )
    deduplicated = simhash.drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert collect_sorted_tuples(deduplicated, "doc_id", "text") == [
        (None, "c"),
        (1, "b"),
        (3, "a"),
        (8, None),
    ]


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(table(spark, [])).collect() == []

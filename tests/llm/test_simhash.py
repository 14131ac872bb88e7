"""Tests for SimHash fingerprinting and the trie-based similarity self-join."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from orderlake.llm.hamming_trie import error_budget, find_spanning_edges
from orderlake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    passed_through,
    generate_text,
    split_words,
    with_clashing_columns,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def simhash_by_hand(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 4]).encode(), seed=42)
        for start in shingle_starts
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return signed(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_near_duplicate_groups_match_reference(spark):
    originals = [generate_text(seed, 400) for seed in range(12)]
    variants = [
        f"{text} Added{'!' * n} word" for text in originals[:8] for n in range(3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        *variants,
        originals[0].upper(),
        generate_text(99, 20_000),
    ]
    fingerprints = dict(enumerate(map(simhash_by_hand, texts)))
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)

    actual = find_near_duplicate_groups(documents(spark, enumerate(texts))).collect()
    assert {row.doc_id: row.fingerprint for row in actual} == fingerprints
    assert {
        row.doc_id: row.component_id for row in actual
    } == reference_connected_components(fingerprints, similar_pairs)


@pytest.mark.parametrize(
    "max_distance, task_size", [(4, 10_000), (4, 40), (7, 10_000), (0, 10)]
)
def test_spanning_edges_preserve_components_regardless_of_task_size(
    spark, max_distance, task_size
):
    rng = random.Random(max_distance)

    def flip_random_bits(bits: int, n_flips: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))

    base_hashes = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(300))]
    neighbors = [
        flip_random_bits(bits, max_distance + i % 2)
        for i, bits in enumerate(base_hashes)
    ]
    dense_cluster = [
        flip_random_bits(base_hashes[9], rng.randrange(1, 7)) for _ in range(300)
    ]
    fingerprints = sorted(set(map(signed, base_hashes + neighbors + dense_cluster)))
    fingerprints_df = spark.createDataFrame(zip(fingerprints), "fingerprint long")

    edges = find_spanning_edges(fingerprints_df, max_distance, task_size).collect()
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, similar_pairs)


def test_four_bit_errors_fit_error_budget_of_at_least_one_trie():
    start_bits = [64 * trie // 5 for trie in range(5)]
    boundary_bits = sorted(
        {(start + offset) % 64 for start in start_bits for offset in (-2, -1, 0, 1, 2)}
    )
    for error_bits in combinations(boundary_bits, 4):
        depths_per_trie = (
            sorted((bit - start) % 64 + 1 for bit in error_bits) for start in start_bits
        )
        assert any(
            all(
                count <= error_budget(depth, 4)
                for count, depth in enumerate(error_depths, 1)
            )
            for error_depths in depths_per_trie
        )


def test_keeps_one_row_per_group_with_edge_case_rows_and_column_collisions(spark):
    duplicate_text, unique_text, null_id_text = (
        generate_text(seed, 100) for seed in range(3)
    )
    rows = [(doc_id, duplicate_text) for doc_id in range(5, 300)]
    rows += [
        (5, duplicate_text),
        (None, duplicate_text),
        (1, unique_text),
        (None, null_id_text),
        (2, None),
        (3, ""),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    actual = deduped_df.collect()
    assert deduped_df.columns == docs.columns and all(map(passed_through, actual))
    assert Counter(row.doc_id for row in actual) == {5: 1, 1: 1, None: 1, 2: 1}
    assert find_near_duplicate_groups(docs.limit(0)).collect() == []

"""Tests for source mixing with a low-discrepancy schedule."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from orderlake.llm.mixing import MixPlan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    passed_through,
    get_plan_text,
    generate_text,
    split_words,
    with_clashing_columns,
)


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(3)
    sources = rng.choices(
        ["hot", "Z", "a", "é", "", None], [40, 1, 20, 9, 2, 20], k=600
    )
    rows = [
        (n, generate_text(n, rng.randrange(60)), source)
        for n, source in enumerate(sources)
    ]
    edge_case_rows = [(1_000 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        *edge_case_rows,
        (2_000, generate_text(0, 5_000), "hot"),
        (2_001, None, "silent"),
    ]


def reference_target_sizes(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights = dict(zip(names, cycle([5, 2, 1])))
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped_sources = [
            name
            for name, weight in uncapped_weights.items()
            if weight * scale > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | {
                name: weight * scale for name, weight in uncapped_weights.items()
            }
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del uncapped_weights[name]


@pytest.fixture(scope="module")
def mix(spark) -> MixPlan:
    return MixPlan(
        documents(spark, make_skewed_rows()), [5, 2, 1], 1.5, 2, block_words=32
    )


def test_source_usage_matches_water_filling_targets(mix):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in make_skewed_rows():
        sizes[source] += len(split_words(text))
    targets = reference_target_sizes(sizes)
    usage = mix.usage().collect()
    assert len(usage) == len(make_skewed_rows())
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[name] - target) <= 0.5 for name, target in targets.items()
    )


def test_schedule_prefixes_approximate_final_source_proportions(mix):
    slots = sorted(mix.schedule().collect())
    totals = Counter(row.source for row in slots)
    running_counts = Counter()
    for prefix_len, row in enumerate(slots, 1):
        assert row.block == running_counts[row.source]
        running_counts[row.source] += 1
        assert all(
            abs(running_counts[name] - prefix_len * totals[name] / len(slots)) < 5
            for name in totals
        )


def test_spans_are_contiguous_with_at_most_one_partial_block_per_source(mix):
    block_sizes = defaultdict(int)
    for span in sorted(mix.spans().collect(), key=lambda span: span.offset):
        assert span.offset == block_sizes[span.slot, span.source]
        block_sizes[span.slot, span.source] += span.n_words
    partial_block_counts = Counter(
        source for (_, source), n_words in block_sizes.items() if n_words != 32
    )
    assert len(block_sizes) == mix.schedule().count() and set(
        partial_block_counts.values()
    ) <= {1}


def test_document_repeat_counts_match_rounded_usage(mix):
    doc_counts = Counter(row.doc_id for row in mix.documents().collect())
    for row in mix.usage().collect():
        assert doc_counts[row.doc_id] == (row.size and int(row.taken / row.size + 0.5))


def test_documents_follow_schedule_order_without_range_partitioning(mix):
    sizes = {row.doc_id: row.size for row in mix.usage().collect()}
    sampled_words = Counter()
    for span in sorted(
        mix.spans().collect(), key=lambda span: (span.slot, span.offset)
    ):
        sampled_words[span.doc_id, span.epoch] += span.n_words
    expected = [
        doc_id
        for (doc_id, _), n_words in sampled_words.items()
        if 2 * n_words >= sizes[doc_id]
    ]
    assert [row.doc_id for row in mix.documents().collect()] == expected
    assert "rangepartitioning" not in get_plan_text(mix.documents())


def test_many_sources_are_weighted_in_name_order_and_capped_at_max_epochs(spark):
    rng = random.Random(8)
    sizes = {f"host-{i}": int(rng.lognormvariate(2, 1.5)) for i in range(5_000)}
    rows = [(doc_id, "word " * sizes[name], name) for doc_id, name in enumerate(sizes)]
    usage = (
        MixPlan(documents(spark, rows), [5, 2, 1], 1.5, 2, block_words=8)
        .usage()
        .collect()
    )
    assert {row.source: row.target for row in usage} == pytest.approx(
        reference_target_sizes(sizes)
    )
    assert all(abs(row.taken - row.target) <= 0.5 for row in usage)


def test_spans_are_independent_of_row_order(spark, mix):
    reordered_mix = MixPlan(
        documents(spark, make_skewed_rows()[::-1], 7), [5, 2, 1], 1.5, 2, block_words=32
    )
    assert set(reordered_mix.spans().collect()) == set(mix.spans().collect())


def test_named_weights_handle_edge_case_rows_and_column_collisions(spark):
    text = generate_text(1, 10)
    rows = [(1, text, "a"), (1, text, "a"), (None, text, None), (2, text, "unlisted")]
    docs = with_clashing_columns(documents(spark, rows))
    mixed_df = MixPlan(docs, {"a": 2, None: 1}, volume=9, max_epochs=2).documents()
    actual = mixed_df.collect()
    assert mixed_df.columns == docs.columns and all(map(passed_through, actual))
    assert Counter(row.doc_id for row in actual) == {1: 4, None: 2}


def test_empty_input_returns_empty_mix(spark):
    empty_mix = MixPlan(documents(spark, []), [1])
    assert empty_mix.usage().collect() == empty_mix.documents().collect() == []

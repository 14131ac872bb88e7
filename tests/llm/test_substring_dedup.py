"""Tests for substring deduplication using seed-and-extend matching."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from orderlake.llm.corpus import Corpus
from orderlake.llm.substring_dedup import find_repeats, remove_repeats
from orderlake.llm.winnowing import winnow
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    passed_through,
    generate_text,
    split_words,
    with_clashing_columns,
)


def reference_deduplicate_substrings(
    texts: list[str | None], min_words: int
) -> list[list[str]]:
    seen, deduped_docs = set(), []
    for words in map(split_words, texts):
        removed_positions = set()
        for start in range(len(words) - min_words + 1):
            window = tuple(words[start : start + min_words])
            if window in seen:
                removed_positions.update(range(start, start + min_words))
            seen.add(window)
        deduped_docs.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return deduped_docs


def make_overlapping_texts(seed: int, count: int) -> list[str]:
    """Generate texts by concatenating spans of earlier texts, with span lengths near the dedup threshold."""
    rng = random.Random(seed)
    texts = [split_words(generate_text(seed, 200, vocabulary=3))]
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(1, 7)):
            source = rng.choice(texts)
            start = rng.randrange(len(source))
            words += source[start : start + rng.randrange(10, 45)]
            words += rng.choices("abc", k=rng.randrange(3))
        texts.append(words)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("min_words, anchor_words", [(20, 8), (6, 1), (5, 5)])
def test_remove_repeats_matches_reference(spark, min_words, anchor_words):
    long_text = generate_text(7, 60_000)
    periodic_texts = ["x " * 19, "x " * 21, "x " * 5_000, "p q r " * 40]
    texts = [
        *EDGE_CASE_TEXTS,
        *make_overlapping_texts(min_words, 80),
        *periodic_texts,
        long_text,
        f"new {long_text[999:]} end",
    ]
    expected = reference_deduplicate_substrings(texts, min_words)
    actual = remove_repeats(
        documents(spark, enumerate(texts)), min_words, anchor_words
    ).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert split_words(row.text) == expected[row.doc_id]
        assert row.n_words == len(split_words(texts[row.doc_id]))
        assert row.n_removed == row.n_words - len(expected[row.doc_id])


def test_repeats_are_maximal_and_meet_minimum_length(spark):
    passage = split_words(generate_text(1, 70))
    rows = [
        (1, passage),
        (2, ["a", *passage, "b", *passage[5:25]]),
        (3, ["c", *passage[:19], "d"]),
    ]
    repeats_df = find_repeats(
        documents(spark, [(doc_id, " ".join(words)) for doc_id, words in rows])
    )
    spans_by_doc = {
        row.doc_id: list(map(tuple, row.repeats)) for row in repeats_df.collect()
    }
    assert spans_by_doc == {1: [], 2: [(1, 71), (72, 92)], 3: []}


def test_winnowing_selects_about_one_anchor_per_seven_words(spark):
    anchors_df = winnow(
        Corpus(documents(spark, [(1, generate_text(1, 14_000))])), 20, 8
    )
    assert 1_800 < anchors_df.count() < 2_200


def test_handles_edge_case_rows_and_column_collisions(spark):
    passage = generate_text(2, 25)
    wrapped_passage = f"Top\tline\n\n{passage}\nlast  line"
    rows = [
        (None, passage),
        (1, f" {passage} "),
        (1, f" {passage} "),
        (2, wrapped_passage),
        (2, wrapped_passage),
    ]
    docs = with_clashing_columns(documents(spark, [*rows, (3, None)]))
    actual = remove_repeats(docs).collect()
    assert all(map(passed_through, actual))
    assert Counter((row.doc_id, row.text) for row in actual) == {
        (None, ""): 1,
        (1, f" {passage} "): 2,
        (2, "Top\tline\n\nlast  line"): 2,
        (3, None): 1,
    }
    assert remove_repeats(docs.limit(0)).collect() == []

"""Tests for line-level cleaning followed by quality filtering. The noisy texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

from orderlake.llm.corpus import read_table
from orderlake.llm.quality_rules import (
    QualityRules,
    evaluate_documents,
    filter_by_quality,
)
from orderlake.llm.queries import quality_verdicts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    passed_through,
    get_plan_text,
    generate_text,
    split_words,
    with_clashing_columns,
)


def reference_quality_counts(text: str | None) -> dict:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_quality_counts_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A ", "c\n", "\n", " ", "<é> ", "a b\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(60)),
        "a a a a",
        "ab c d a bc d",
        generate_text(1, 60_000, vocabulary=60),
        "same " * 100_000,
    ]
    for row in evaluate_documents(documents(spark, enumerate(texts))).collect():
        expected = reference_quality_counts(texts[row.doc_id])
        assert {name: row[name] for name in expected} == expected
        assert not (row.kept and row.base_failed)


def test_line_rules_remove_noise_and_preserve_body_text(spark):
    body = generate_text(2, 200)
    noise_lines = [
        "Home | News | Sport | Weather",
        "  Read more »",
        "© 2020 Made-up Press. All Rights Reserved.",
        "a heading without an end",
        "BUY!! NOW!! $$$ WIN!!",
    ]
    text = "\n".join([*noise_lines[:2], body, "", *noise_lines[2:]])
    [row] = evaluate_documents(documents(spark, [(1, text)])).collect()
    assert row.text == body + "\n" and row.n_chars == len(body) + 1 and row.kept
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 1, 2)


def test_rejects_documents_only_above_max_lost_share(spark):
    rules = QualityRules(min_words=1, max_lost_share=0.5)
    rows = [(1, "It is so.\n" + "x" * 8), (2, "It is so.\n" + "x" * 9)]
    assert [
        row.doc_id for row in filter_by_quality(documents(spark, rows), rules).collect()
    ] == [1]


def test_handles_edge_case_rows_and_column_collisions(spark):
    body = generate_text(3, 80)
    docs = with_clashing_columns(
        documents(spark, [(None, body), (1, body), (1, body), (2, None)])
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {None: 1, 1: 2}

    evaluated_rows = evaluate_documents(docs.withColumn("KEPT", docs["lang"])).collect()
    assert all(passed_through(row) and "KEPT" not in row for row in evaluated_rows)
    assert [(row.text, row.kept) for row in evaluated_rows if row.doc_id == 2] == [
        (None, False)
    ]
    assert filter_by_quality(docs.limit(0)).collect() == []


def test_verdicts_match_labels_without_shuffle_or_python_udfs(spark, exports):
    verdicts_df = quality_verdicts(spark, f"{exports}/sf0.01")
    assert not any(
        node in get_plan_text(verdicts_df) for node in ("Exchange", "Python", "Arrow")
    )
    labels_df = read_table(spark, f"{exports}/sf0.01", "labels")
    labeled_rows = (
        verdicts_df.filter("n_words >= 50").join(labels_df, "doc_id").collect()
    )
    assert sum(row.kept == bool(row.quality) for row in labeled_rows) >= 0.97 * len(
        labeled_rows
    )

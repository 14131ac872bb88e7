"""Tests for line deduplication using an LSM-style index of sorted runs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import md5, unhex

from orderlake.llm.line_dedup import dedup_batch, dedup_lines
from orderlake.llm.line_index import LineIndex
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    passed_through,
    get_plan_text,
    with_clashing_columns,
)


def normalize_line(line: str) -> str:
    return re.sub(
        "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
    )


def reference_deduplicate_lines(rows: list[tuple]) -> dict:
    first_doc_by_line, result = {}, {}
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize_line(line)) < 10
            or first_doc_by_line.setdefault(normalize_line(line), doc_id) == doc_id
        ]
        result[doc_id] = (
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return result


def collect_results(df) -> dict:
    return {row.doc_id: (row.text, row.n_lines, row.n_dropped) for row in df.collect()}


def make_docs_with_shared_lines(count: int) -> list[tuple]:
    rng = random.Random(count)
    line_pool = [
        *(f"Line number {i}" for i in range(count)),
        *["  LINE NUMBER 1\r", "123456789", "1234567890", "🙂" * 9],
        *["École de rue", "école de rue", ""],
    ]
    return [
        (
            i * 7 - 20,
            "\n".join(["the footer of every page", *rng.choices(line_pool, k=6)]),
        )
        for i in range(count)
    ]


@pytest.mark.parametrize("batches", [1, 5])
def test_matches_reference_regardless_of_batch_count(spark, batches):
    long_text = "\n".join(f"Line number {i % 20_000}" for i in range(40_000))
    rows = make_docs_with_shared_lines(50) + list(
        enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text, long_text], 1_000)
    )
    actual = collect_results(dedup_lines(documents(spark, rows), batches=batches))
    assert actual == reference_deduplicate_lines(rows)


def test_incremental_dedup_compacts_index_and_is_idempotent(spark, tmp_path):
    rows = make_docs_with_shared_lines(25)
    index_dir = str(tmp_path / "it's an index")
    actual = {}
    for batch_id in range(5):
        docs = documents(spark, rows[batch_id * 5 : batch_id * 5 + 5])
        actual |= collect_results(
            dedup_batch(docs, LineIndex(spark, index_dir, 2, fanout=2), batch_id)
        )
    assert actual == reference_deduplicate_lines(rows)

    index = LineIndex(spark, index_dir, 2, fanout=2)
    assert [(run.level, run.first, run.last) for run in index.runs()] == [
        (2, 0, 3),
        (0, 4, 4),
    ]
    assert len(index.superseded()) == 6
    assert (
        collect_results(dedup_batch(documents(spark, rows[5:10]), index, 1)).items()
        <= actual.items()
    )
    assert len(index.runs()) == 2
    with pytest.raises(ValueError, match="next batch is 5"):
        dedup_batch(documents(spark, rows), index, 7)


def test_sort_merge_join_shuffles_only_new_batch(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), buckets=3)
    hashes_df = (
        spark.range(90).select(unhex(md5(F.hex("id"))), "id").toDF("line_hash", "doc")
    )
    index.add(0, hashes_df.filter("doc < 30"))
    index.add(1, hashes_df.filter("doc < 60"))
    (tmp_path / "level0-batches2to2-buckets3-unfinished").mkdir()
    unseen_df = index.unseen(hashes_df)
    assert (
        get_plan_text(unseen_df).count("SortMergeJoin") == 2
        and get_plan_text(unseen_df).count("Exchange") == 1
    )
    assert sorted(row.doc for row in unseen_df.collect()) == list(range(60, 90))


def test_handles_edge_case_rows_and_column_collisions(spark):
    line_a = "a line that is long enough"
    line_b = "another line that is long"
    rows = [
        (None, line_a),
        (1, line_a),
        (1, line_a),
        (2, f"{line_a}\n{line_b}"),
        (2, f"{line_b}\n{line_a}\nx"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = dedup_lines(docs, batches=2, counts=False)
    actual = deduped_df.collect()
    assert deduped_df.columns == docs.columns and all(map(passed_through, actual))
    assert Counter((row.doc_id, row.text, row.n_chars) for row in actual) == {
        (None, "", 0): 1,
        (1, line_a, len(line_a)): 2,
        (2, line_b, len(line_b)): 1,
        (2, f"{line_b}\nx", len(line_b) + 2): 1,
    }
    assert dedup_lines(docs.limit(0)).collect() == []

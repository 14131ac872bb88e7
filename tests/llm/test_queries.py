"""Tests for corpus queries against their SQL definitions and for each pipeline stage."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from orderlake.definitions import get_sql_definition
from orderlake.llm import queries
from orderlake.scratch import stored
from tests.compare import assert_matches_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    "query", [queries.deduplicated_lines, queries.deduplicated_passages]
)
def test_query_matches_sql_definition(spark, exports, query):
    data_dir = f"{exports}/sf0.01"
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
    )
    assert_matches_sql(
        query(spark, data_dir), connection, get_sql_definition(query.__name__)
    )


def test_each_stage_processes_previous_stage_output(spark):
    footer = "This sentence stands under two documents."
    first_text = generate_text(1, 100)
    second_text = generate_text(2, 100)
    long_text = generate_text(3, 20_000)
    rows = [
        (1, f"Home | News | Sport\n{first_text}\n{footer}", "a"),
        (2, f"{second_text}\n{footer}", None),
        (2, f"{second_text}\n{footer}", None),
        (3, second_text.replace("\n", " ").upper(), "a"),
        (None, long_text, "b"),
        *((doc_id, text, "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS, 10)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = stored(stage(spark, docs, ""), name)
        assert docs.dtypes == input_docs.dtypes or name == "packing"
        results[name] = docs.collect()

    def count_documents(stage_name: str) -> Counter:
        return Counter((row.doc_id, row.text) for row in results[stage_name])

    assert Counter(row.doc_id for row in results["quality_rules"]) == {
        1: 1,
        2: 2,
        3: 1,
        None: 1,
    }
    assert count_documents("line_dedup")[2, second_text] == 2
    expected_docs = [
        (1, f"{first_text}\n{footer}"),
        (2, second_text),
        (None, long_text),
    ]
    assert count_documents("simhash_near_dedup") == Counter(expected_docs)
    assert count_documents("source_mixing") == dict(zip(expected_docs, (2, 2, 1)))
    first_chunk_counts = Counter(
        row.doc_id for row in results["packing"] if row.start == 0
    )
    assert first_chunk_counts == {1: 2, 2: 2, None: 1}


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

"""Tests for sequence packing by power-of-two decomposition."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlake.llm.packing import pack_documents
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_plan_text,
    generate_text,
    with_clashing_columns,
)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_follow_binary_decomposition_and_round_trip(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "ÀÉÎõü ß ÿ, Þorn?! (x) 2×3 J\u030c",
        generate_text(1, 30_000),
    ]
    texts += [generate_text(seed, seed * 9) for seed in range(30)]
    packed_df = pack_documents(
        documents(spark, enumerate(texts)), tokenizer_file(name), 1, 64
    )
    chunks = sorted(packed_df.collect())
    assert [chunk.sequence_id for chunk in chunks] == list(range(len(chunks)))
    assert [chunk.length for chunk in chunks] == sorted(
        chunk.length for chunk in chunks
    )

    tokens_by_doc = defaultdict(list)
    chunk_lengths = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(tokens_by_doc[chunk.doc_id])
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
        chunk_lengths[chunk.doc_id].append(chunk.length)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    for doc_id, text in enumerate(texts):
        expected_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        remainder_lengths = [
            bit for bit in (32, 16, 8, 4, 2, 1) if len(expected_ids) & bit
        ]
        assert tokens_by_doc[doc_id] == expected_ids
        assert (
            chunk_lengths[doc_id]
            == [64] * (len(expected_ids) // 64) + remainder_lengths
        )
    assert all(chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id]) for chunk in chunks)


def test_handles_edge_case_rows_and_column_collisions(spark):
    docs = with_clashing_columns(
        documents(spark, [(None, "a"), (1, "a a"), (1, "a a"), (2, None)])
    )
    packed_df = pack_documents(docs, tokenizer_file(), 1)
    assert "hashpartitioning" not in get_plan_text(packed_df)
    actual = Counter(
        (chunk.doc_id, chunk.start, chunk.length) for chunk in packed_df.collect()
    )
    assert actual == {(None, 0, 2): 1, (1, 0, 2): 2, (1, 2, 1): 2, (2, 0, 1): 1}
    assert pack_documents(docs.limit(0), tokenizer_file(), 1).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(docs, tokenizer_file(), 1, max_length=1_000)

"""Packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split by the binary representation of its token count: full-length sequences first,
then one piece per set bit of the remainder. Pieces of equal length form a bucket, from which batches
are sampled. Every piece is its own sequence, so none spans documents or needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    shiftleft,
    shiftright,
    spark_partition_id,
)

from orderlake.llm.corpus import Corpus
from orderlake.llm.tokens import TextEncoder
from orderlake.operators.sequences import with_sequence_position
from orderlake.scratch import stored
from orderlake.session import setting

_BATCH_BYTES = 8 << 20
_ID_BYTES = 4
_TASK_BITS = 32
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, place long"
)

# Broadcast limit for the id offset table (16 bytes per row). Covers 100 TB read in 128 MB splits.
_MAX_BROADCAST_ROWS = 10_000_000


def pack_documents(
    docs: DataFrame, tokenizer_file: str, eos_token_id: int, max_length: int = 2_048
) -> DataFrame:
    """Return one row per sequence: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``.

    Each document is tokenized and terminated with ``eos_token_id``. ``ids`` holds a slice of its
    tokens as little-endian 32-bit integers. ``sequence_id`` is contiguous from 0, ordered by bucket
    (shortest first) and then by input order. Storage is partitioned by bucket, so a filter on
    ``length`` reads only one partition. The tokenizer file is read on the driver.

    A null or empty text yields only the EOS token. Every row is packed, including duplicates, and
    null ids are preserved. Extra columns are ignored, and empty input yields no sequences.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    corpus = Corpus(docs)
    tokenizer_broadcast = corpus.spark.sparkContext.broadcast(
        {"json": Path(tokenizer_file).read_text("utf-8")}
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Workers keep broadcast values across tasks, so the encoder and its word cache are reused.
        worker_cache = tokenizer_broadcast.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = TextEncoder(worker_cache["json"])
        bucket_sizes = np.zeros(max_length.bit_length(), np.int64)
        for batch in batches:
            token_ids, end_offsets = worker_cache["encoder"].encode(batch["text"])
            pa.default_memory_pool().release_unused()
            ids_with_eos = np.insert(token_ids, end_offsets, eos_token_id).astype("<u4")
            yield _split_into_pieces(
                batch["doc_id"],
                ids_with_eos,
                np.diff(end_offsets, prepend=0) + 1,
                bucket_sizes,
            )

    texts = corpus.rows.select(
        corpus["doc_id"].cast("long").alias("doc_id"), corpus.text.alias("text")
    )
    # "pile" identifies a (bucket, partition) group. Per-group id offsets avoid sorting the tokens.
    group_key = shiftleft("length", _TASK_BITS) + spark_partition_id()
    pieces = texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA).withColumn(
        "pile", group_key
    )
    with setting(
        corpus.spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
    ):
        pieces = stored(pieces, "buckets", ["length"])
    return pieces.join(_compute_first_ids(pieces), "pile").select(
        (col("first_id") + col("place")).alias("sequence_id"),
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
    )


def _split_into_pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_tokens: np.ndarray,
    bucket_sizes: np.ndarray,
) -> pa.RecordBatch:
    """Split the documents concatenated in ``token_ids``, updating ``bucket_sizes`` in place."""
    lengths = 1 << np.arange(len(bucket_sizes))[::-1]
    piece_counts = doc_tokens[:, None] // lengths
    piece_counts[:, 1:] %= 2
    doc_index, bucket = np.divmod(
        np.repeat(np.arange(piece_counts.size), piece_counts.ravel()), len(lengths)
    )

    positions = np.empty(len(bucket), np.int64)
    for index, count in enumerate(piece_counts.sum(axis=0)):
        positions[bucket == index] = bucket_sizes[index] + np.arange(count)
        bucket_sizes[index] += count

    offsets = np.append(0, np.cumsum(lengths[bucket]))
    buffers = [None, pa.py_buffer(offsets * _ID_BYTES), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "start": offsets[:-1] - (np.cumsum(doc_tokens) - doc_tokens)[doc_index],
            "length": lengths[bucket],
            "doc_tokens": doc_tokens[doc_index].astype(np.int64),
            "ids": pa.Array.from_buffers(pa.large_binary(), len(bucket), buffers).cast(
                pa.binary()
            ),
            "place": positions,
        }
    )


def _compute_first_ids(pieces: DataFrame) -> DataFrame:
    group_counts = pieces.groupBy("pile").count()
    offsets = with_sequence_position(
        group_counts, [], "pile", shiftright("pile", 12), weight=col("count")
    )
    first_ids = stored(
        offsets.select("pile", col("preceding").alias("first_id")), "piles"
    )
    return (
        broadcast(first_ids) if first_ids.count() <= _MAX_BROADCAST_ROWS else first_ids
    )

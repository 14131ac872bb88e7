"""Anchor selection by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window's anchor is its n-gram of ``anchor_words`` words with the minimum hash, taking the leftmost
on ties. This depends only on the window's contents, so equal windows have the same anchor at the
same offset. Adjacent windows usually share an anchor, so each document has few of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from orderlake.llm.batches import split_by_text_size, to_utf8_bytes
from orderlake.llm.corpus import ROW_KEY, Corpus

_CHUNK_BYTES = 256 << 10
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEED_SCHEMA = (
    "doc long, variant long, anchor long, start int, length int, lead int, stretch long,"
    " echo boolean"
)


def winnow(corpus: Corpus, window_words: int, anchor_words: int) -> DataFrame:
    """Return one seed for each position that is the ``anchor`` of at least one window.

    The windows that share the anchor span ``length`` words from ``start``. ``stretch`` is the hash
    of that span, and ``lead`` is the anchor's word offset within it.

    A seed whose span already occurred in the same document needs no join. It is flagged as ``echo``,
    and consecutive flagged seeds are merged into one row that covers them all.
    """

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches, _CHUNK_BYTES):
            yield _extract_seeds(batch, window_words, anchor_words)

    return corpus.rows.select(*ROW_KEY, corpus.text.alias("text")).mapInArrow(
        generate_seeds, _SEED_SCHEMA
    )


def _extract_seeds(
    batch: pa.RecordBatch, window_words: int, anchor_words: int
) -> pa.RecordBatch:
    hashes_per_doc = [
        _hash_items(text.split()) for text in to_utf8_bytes(batch["text"])
    ]
    doc_lengths = np.array([len(hashes) for hashes in hashes_per_doc])
    doc_ends = np.cumsum(doc_lengths)
    word_hashes = np.concatenate(
        [*hashes_per_doc, np.zeros(window_words - 1, np.uint64)]
    )
    word_to_doc = np.repeat(np.arange(len(doc_lengths)), doc_lengths)
    window_starts = np.flatnonzero(
        np.arange(len(word_to_doc)) + window_words <= doc_ends[word_to_doc]
    )

    ngram_hashes = _hash_ngrams(word_hashes, anchor_words)
    window_anchors = (
        window_starts
        + _sliding_argmin(ngram_hashes, window_words - anchor_words + 1)[window_starts]
    )
    is_first = np.diff(window_anchors, prepend=-1) != 0
    is_last = np.diff(window_anchors, append=-1) != 0
    anchors = window_anchors[is_first]
    starts = window_starts[is_first]
    ends = window_starts[is_last] + window_words

    doc_indices = word_to_doc[starts]
    spans = map(slice, starts.tolist(), ends.tolist())
    span_hashes = _hash_items(map(memoryview(word_hashes).__getitem__, spans))
    is_repeat = _flag_repeated_spans(doc_indices, span_hashes)
    is_first = ~(is_repeat & np.roll(is_repeat, 1))
    doc_indices, anchors, starts = (
        doc_indices[is_first],
        anchors[is_first],
        starts[is_first],
    )
    return pa.record_batch(
        {
            **{name: batch[name].take(doc_indices) for name in ROW_KEY},
            "anchor": ngram_hashes[anchors].view(np.int64),
            "start": (starts - (doc_ends - doc_lengths)[doc_indices]).astype(np.int32),
            "length": (ends[np.roll(is_first, -1)] - starts).astype(np.int32),
            "lead": (anchors - starts).astype(np.int32),
            "stretch": span_hashes[is_first].view(np.int64),
            "echo": is_repeat[is_first],
        }
    )


def _flag_repeated_spans(
    doc_indices: np.ndarray, span_hashes: np.ndarray
) -> np.ndarray:
    order = np.argsort(span_hashes, kind="stable")
    is_repeat = np.zeros(len(order), bool)
    is_repeat[order[1:]] = (np.diff(span_hashes[order]) == 0) & (
        np.diff(doc_indices[order]) == 0
    )
    return is_repeat


def _hash_items(items: Iterable[bytes | memoryview]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64)


def _hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    ngram_count = len(word_hashes) - ngram_size + 1
    hashes = np.zeros(ngram_count, np.uint64)
    for offset in range(ngram_size):
        hashes = (hashes ^ word_hashes[offset : offset + ngram_count]) * _ODD_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the offset of the leftmost minimum in each sliding window of ``width`` values."""
    window_count = len(values) - width + 1
    min_values = values[:window_count]
    min_offsets = np.zeros(window_count, np.int32)
    for offset in range(1, width):
        candidates = values[offset : offset + window_count]
        np.putmask(min_offsets, candidates < min_values, offset)
        min_values = np.minimum(min_values, candidates)
    return min_offsets

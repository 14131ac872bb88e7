"""Helpers for processing Arrow batches of text within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds at most ``target_bytes`` of ``text`` plus one document."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        slice_starts = np.flatnonzero(
            np.diff(cumulative_bytes // target_bytes, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert strings to UTF-8 bytes, whose ``split`` and ``lower`` methods are ASCII-only."""
    return texts.cast(pa.large_binary()).to_pylist()

"""Two feature views of a document for co-training: text content and page metadata.

The text view uses the body's characters and words. The page view excludes the body's wording:
it uses the source, language, declared length, line layout and title statistics.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from math import log1p
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    concat,
    lit,
    log,
    pmod,
    regexp_count,
    size,
    sqrt,
    substring_index,
    transform,
    xxhash64,
)

from orderlake.functions.binding import let
from orderlake.llm.batches import to_utf8_bytes
from orderlake.llm.expressions import WHITE_SPACE, lines, split_words

# Byte classes: lowercase or non-ASCII, uppercase, digits, whitespace, punctuation,
# exclamation and question marks, and separators. All other bytes are classed as symbols.
_BYTE_CLASSES = (
    ascii_lowercase.encode() + bytes(range(128, 256)),
    ascii_uppercase.encode(),
    digits.encode(),
    WHITE_SPACE.encode(),
    b".,;:'\"-()",
    b"!?",
    b"|/",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        _NUM_BYTE_CLASSES - 1,
    )
    for byte in range(256)
)
_CATEGORY_HASH_BUCKETS = 16
_TITLE_CHAR_PATTERNS = (r"\p{Lu}", r"\d", "[!?]", "[|/]", "[#*$%&<>]", "[.,;:]")


def text_view(text: Column) -> Column:
    """Build features from byte-class bigram frequencies and lexical diversity."""

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_text_features(text) for text in to_utf8_bytes(texts)],
            pa.list_(pa.float32()),
        )

    return extract_features(text)


def page_view(
    text: Column, categorical_cols: Sequence[Column], numeric_cols: Sequence[Column]
) -> Column:
    """Build features from line layout, the title (first line), hashed categories and sizes."""

    def extract_layout_features(lengths: Column) -> Column:
        longest = array_max(lengths)
        shortest = array_min(lengths)
        return array(*map(F.log1p, (size(lengths), longest, shortest)))

    def extract_title_features(title: Column) -> Column:
        length = F.length(title) + 1
        char_features = (
            sqrt(regexp_count(title, lit(pattern)) / length)
            for pattern in _TITLE_CHAR_PATTERNS
        )
        unique_word_ratio = let(
            split_words(title),
            lambda words: (size(array_distinct(words)) + 1) / (size(words) + 1),
        )
        return array(log(length), unique_word_ratio, *char_features)

    def one_hot_encode(category: Column) -> Column:
        bucket = pmod(xxhash64(category), lit(_CATEGORY_HASH_BUCKETS))
        buckets = lit(list(range(_CATEGORY_HASH_BUCKETS)))
        return transform(buckets, lambda index: (index == bucket).cast("double"))

    def log_scale(value: Column) -> Column:
        return array(coalesce(F.log1p(F.abs(value.try_cast("long") * 1.0)), lit(0.0)))

    return concat(
        let(
            transform(lines(text), lambda line: F.length(line)), extract_layout_features
        ),
        let(substring_index(text, "\n", 1), extract_title_features),
        *map(one_hot_encode, categorical_cols),
        *map(log_scale, numeric_cols),
    ).cast("array<float>")


def _text_features(text: bytes) -> np.ndarray:
    class_ids = np.frombuffer(text.translate(_BYTE_TO_CLASS), np.uint8)
    bigram_counts = np.bincount(
        class_ids[:-1] * _NUM_BYTE_CLASSES + class_ids[1:],
        minlength=_NUM_BYTE_CLASSES**2,
    )
    words = text.split()
    total = len(words) + 1
    frequencies = Counter(words)
    word_features = (
        log1p(len(words)),
        log1p(len(text) / total),
        len(frequencies) / total,
        max(frequencies.values(), default=0) / total,
        sum(map(bytes.__eq__, words, words[1:])) / total,
    )
    return np.append(np.sqrt(bigram_counts / (len(text) + 1)), word_features).astype(
        np.float32
    )

"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated first, so any number of exact duplicates becomes one leaf in the
tries and one node in the graph.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, struct
from xxhash import xxh64_intdigest

from orderlake.llm.batches import to_utf8_bytes
from orderlake.llm.corpus import ROW_KEY, Corpus
from orderlake.llm.hamming_trie import FINGERPRINT_BITS, find_spanning_edges
from orderlake.operators.components import connected_components
from orderlake.operators.lookup import join_lookup
from orderlake.scratch import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text, as a long.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, counting duplicates.
    A-Z are lowercased. A text shorter than a shingle is one shingle; a text with no words gives 0.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words) for text in to_utf8_bytes(texts)
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return compute_fingerprints(coalesce(text, lit("")))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each connected component
    takes its smallest document id. Null, empty and blank texts share fingerprint 0, which is matched
    like any other. Duplicate rows are preserved. A component with only null ids has a null id.
    Extra columns are ignored, and empty input yields no rows.
    """
    members, _ = _assign_components(Corpus(docs), shingle_words, max_distance)
    return members


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    Ties are broken by a hash of the text, and only one copy of a duplicate row is kept.
    """
    corpus = Corpus(docs)
    _, canonical_keys = _assign_components(corpus, shingle_words, max_distance)
    return corpus.result(
        corpus.rows.join(canonical_keys, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY)
    )


def _assign_components(
    corpus: Corpus, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their component id, and the smallest row key of each component."""
    fingerprint = simhash(corpus.text, shingle_words).alias("fingerprint")
    hashed_docs = corpus.rows.select(
        corpus["doc_id"].alias("doc_id"), *ROW_KEY, fingerprint
    )
    hashed_docs = stored(hashed_docs, "simhashes")
    edges = find_spanning_edges(
        hashed_docs.select("fingerprint").distinct(), max_distance
    )
    labels = connected_components(edges).toDF("fingerprint", "label")

    labelled = join_lookup(hashed_docs, labels, "fingerprint")
    labelled = labelled.withColumn("label", coalesce("label", "fingerprint"))
    components = labelled.groupBy("label").agg(
        F.min("doc_id").alias("component_id"), F.min(struct(*ROW_KEY)).alias("first")
    )
    members = join_lookup(labelled, components.select("label", "component_id"), "label")
    return members.select("doc_id", "fingerprint", "component_id"), components.select(
        "first.*"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()

"""Incremental line-level deduplication across documents.

A line's key is the line with surrounding whitespace trimmed and A-Z lowercased. Keys are compared
by a 128-bit hash. Each line's owner is chosen with a partial aggregation and joined back on hash
and document id, so a line shared by many documents never sends all its rows to a single task.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    transform,
    translate,
    unhex,
    when,
    zeroifnull,
)

from orderlake.functions.binding import let
from orderlake.llm.corpus import ROW_KEY, Corpus
from orderlake.llm.expressions import WHITE_SPACE, lines
from orderlake.llm.line_index import LineIndex
from orderlake.operators.ranges import compute_range_boundaries, range_index
from orderlake.scratch import create_session_dir, stored
from orderlake.session import get_shuffle_partitions

MIN_KEY_CHARS = 10


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_KEY_CHARS,
    batches: int = 4,
    counts: bool = True,
) -> DataFrame:
    """Deduplicate lines across a corpus, keeping each in the document with the smallest id.

    The corpus is split into ``batches`` id ranges, which are added to a new ``LineIndex`` in
    ascending order; the batch count does not affect the result. Lines with keys shorter than
    ``min_chars`` are always kept, as are duplicates within the document that owns the line. If
    ``counts`` is true, ``n_lines`` (before deduplication) and ``n_dropped`` columns are added.

    A null or empty text counts as one empty line and is left unchanged. Rows with the same id are
    treated as one document and are not deduplicated against each other. See ``corpus`` for how
    null ids and extra columns are handled.
    """
    corpus = Corpus(docs)
    boundaries = compute_range_boundaries(corpus.rows, "doc", batches)
    batched_rows = corpus.rows.withColumn("batch", range_index(col("doc"), boundaries))
    line_hashes = stored(
        _hash_lines(batched_rows, corpus.text, min_chars), "lines", ["batch"]
    )

    index_dir = create_session_dir(corpus.spark, "line-index")
    index = LineIndex(
        corpus.spark, index_dir, buckets=get_shuffle_partitions(corpus.spark)
    )
    for batch_id in range(len(boundaries) + 1):
        index.add(
            batch_id, _find_line_owners(line_hashes.filter(col("batch") == batch_id))
        )
    return _remove_duplicate_lines(corpus, line_hashes, index.owners(), counts)


def dedup_batch(
    docs: DataFrame, index: LineIndex, batch_id: int, min_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Like ``dedup_lines``, but for one incremental batch. Batch ids start at 0.

    Lines seen in an earlier batch are dropped regardless of document id. Document ids must not
    overlap between batches. Reruns are idempotent: same result, and no new index entries.
    """
    corpus = Corpus(docs)
    batched_rows = corpus.rows.withColumn("batch", lit(batch_id))
    line_hashes = stored(_hash_lines(batched_rows, corpus.text, min_chars), "lines")
    index.add(batch_id, _find_line_owners(line_hashes))
    return _remove_duplicate_lines(
        corpus, line_hashes, index.owners(batch_id), counts=True
    )


def _hash_lines(rows: DataFrame, text: Column, min_chars: int) -> DataFrame:
    exploded = rows.select(
        "batch", *ROW_KEY, posexplode(lines(text)).alias("number", "line")
    )
    stripped = btrim("line", lit(WHITE_SPACE))
    line_hash = unhex(md5(translate(stripped, ascii_uppercase, ascii_lowercase)))
    eligible_lines = exploded.filter(length(stripped) >= min_chars)
    return eligible_lines.select(
        line_hash.alias("line_hash"), *ROW_KEY, "number", "batch"
    )


def _find_line_owners(line_hashes: DataFrame) -> DataFrame:
    return line_hashes.groupBy("line_hash").agg(F.min("doc").alias("doc"))


def _remove_duplicate_lines(
    corpus: Corpus, line_hashes: DataFrame, owners: DataFrame, counts: bool
) -> DataFrame:
    duplicate_lines = (
        line_hashes.join(owners, ["line_hash", "doc"], "left_anti")
        .groupBy(*ROW_KEY)
        .agg(collect_set("number").alias("lost"))
    )

    def rebuild_text(text_lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(text_lines) - 1), "lost")
        return array_join(transform(retained_indices, lambda i: text_lines[i]), "\n")

    is_unchanged = col("lost").isNull()
    text = when(is_unchanged, corpus.text).otherwise(
        let(lines(corpus.text), rebuild_text)
    )
    count_columns = {
        "n_lines": size(lines(corpus.text)).cast("long"),
        "n_dropped": zeroifnull(array_size("lost")).cast("long"),
    }
    joined = corpus.rows.join(duplicate_lines, ROW_KEY, "left")
    return corpus.rewritten(joined, text, **(count_columns if counts else {}))

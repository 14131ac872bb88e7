"""Remove long duplicate substrings using seed-and-extend matching.

Documents are joined on their winnowed anchors. Each seed is paired only with the earliest seed whose
match can reach the length threshold, never with every seed that shares its anchor:

1. Inside a duplicated passage, the seed's entire span matches an earlier one, so one hash suffices.
2. At passage boundaries, the spans differ. For each split of the threshold into words left and
   right of the anchor, the seed is paired with the earliest seed that matches on that window. The
   match is then extended from the anchor word by word in both directions.

Overlapping matches are merged into maximal repeats. Every repeated window is found, because equal
windows have equal anchors. The earliest seed is computed with a partial aggregate and joined back
with a skew-tolerant join, so a passage may appear in any fraction of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    inline,
    length,
    lit,
    regexp_extract_all,
    reverse,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from orderlake.functions.binding import expand_struct_once, let
from orderlake.llm.corpus import ROW_KEY, Corpus
from orderlake.llm.expressions import WHITE_SPACE, word_count, split_words
from orderlake.llm.winnowing import winnow
from orderlake.operators.frames import union_all
from orderlake.operators.lookup import join_lookup
from orderlake.scratch import stored, written_once

MIN_WORDS = 20
ANCHOR_WORDS = 8
_POSITION_KEY = [*ROW_KEY, "start"]


def find_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Add ``repeats``: the maximal spans of repeated words, as half-open ``[start, end)`` ranges.

    A word is repeated if it is part of ``min_words`` consecutive words that also occur earlier: in a
    document with a smaller id, or earlier in the same one. Words are compared without normalisation.
    ``anchor_words`` affects performance only.

    Null, empty or too-short texts have no repeats. Different texts with the same id are ordered by
    hash, and rows with the same id and text count as one document. See ``corpus`` for details.
    """
    corpus = Corpus(docs)
    return corpus.result(
        _with_repeats(corpus, min_words, anchor_words), repeats=col("repeats")
    )


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Remove the ``repeats`` found by ``find_repeats``, and add ``n_words`` and ``n_removed``.

    Each word is removed along with its trailing whitespace. Texts without repeats are unchanged.
    """
    corpus = Corpus(docs)
    repeats = col("repeats")

    def build_deduplicated_text(words: Column) -> Column:
        starts = array_prepend(repeats["end"], 0)
        ends = array_append(repeats["start"], size(words))
        segments = zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return rtrim(array_join(flatten(segments), ""), lit(WHITE_SPACE))

    words_with_whitespace = regexp_extract_all(corpus.text, lit(r"\S+\s*"), 0)
    removed_count = aggregate(
        repeats, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return corpus.rewritten(
        _with_repeats(corpus, min_words, anchor_words),
        when(size(repeats) == 0, corpus.text).otherwise(
            let(words_with_whitespace, build_deduplicated_text)
        ),
        n_words=word_count(corpus.text),
        n_removed=removed_count.cast("long"),
        repeats=repeats,
    )


def _with_repeats(corpus: Corpus, min_words: int, anchor_words: int) -> DataFrame:
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be from 1 to min_words")
    span_columns = (*_POSITION_KEY, (col("start") + col("length")).alias("end"))
    with written_once(corpus.spark, winnow(corpus, min_words, anchor_words)) as [seeds]:
        intra_doc_matches = stored(seeds.filter("echo").select(*span_columns), "echoes")
        shared_seeds = stored(
            _filter_shared_anchors(seeds.filter("NOT echo").drop("echo")),
            "shared-seeds",
        )

    is_duplicate = col("earliest") != struct(*_POSITION_KEY)
    flagged_seeds = _with_earliest_seed(shared_seeds, "stretch").withColumn(
        "is_copy", is_duplicate
    )
    flagged_seeds = stored(flagged_seeds.drop("stretch", "earliest"), "traced-seeds")
    boundary_seeds = stored(
        _with_passages(
            _filter_shared_anchors(flagged_seeds.filter("NOT is_copy")), corpus
        ),
        "edges",
    )
    full_span_matches = flagged_seeds.filter("is_copy").select(*span_columns)
    matches = union_all(
        [intra_doc_matches, full_span_matches, _extend_seeds(boundary_seeds, min_words)]
    )

    joined = corpus.rows.join(
        stored(_merge_overlapping_matches(matches), "repeats"), ROW_KEY, "left"
    )
    return joined.withColumn("repeats", coalesce("repeats", array()))


def _filter_shared_anchors(seeds: DataFrame) -> DataFrame:
    shared_anchors = (
        seeds.groupBy("anchor").count().filter(col("count") > 1).select("anchor")
    )
    return join_lookup(seeds, shared_anchors, "anchor", "left_semi")


def _with_earliest_seed(seeds: DataFrame, context_column: str) -> DataFrame:
    """Add ``earliest``: the position of the first seed with the same anchor and context hash."""
    join_key = ["anchor", context_column]
    return join_lookup(
        seeds,
        seeds.groupBy(*join_key).agg(F.min(struct(*_POSITION_KEY)).alias("earliest")),
        join_key,
    )


def _with_passages(seeds: DataFrame, corpus: Corpus) -> DataFrame:
    """Add the text of each seed's span as ``passage``, splitting each document only once."""
    seeds_by_doc = seeds.groupBy(*ROW_KEY).agg(
        collect_set(struct("anchor", "start", "lead", "length")).alias("seeds")
    )

    def extract_passages(words: Column) -> Column:
        def attach_passage(seed: Column) -> Column:
            passage = array_join(F.slice(words, seed["start"] + 1, seed["length"]), " ")
            seed_fields = (
                seed[name].alias(name) for name in ("anchor", "start", "lead")
            )
            return struct(*seed_fields, passage.alias("passage"))

        return transform("seeds", attach_passage)

    texts = corpus.rows.select(*ROW_KEY, corpus.text.alias("text")).join(
        seeds_by_doc, ROW_KEY
    )
    passages = inline(let(split_words(col("text")), extract_passages))
    return texts.dropDuplicates(ROW_KEY).select(*ROW_KEY, passages)


def _extend_seeds(seeds: DataFrame, min_words: int) -> DataFrame:
    """Pair seeds with their earliest matches, extend in both directions and filter by length."""

    def hash_windows(words: Column) -> Column:
        starts = sequence(lit(1), size(words) - min_words + 1)
        return transform(
            starts, lambda start: xxhash64(F.slice(words, start, min_words))
        )

    window_hash = explode(let(split("passage", " "), hash_windows)).alias("window")
    pairs = (
        _with_earliest_seed(
            seeds.select(*_POSITION_KEY, "anchor", window_hash), "window"
        )
        .filter(col("earliest") != struct(*_POSITION_KEY))
        .select(*_POSITION_KEY, "earliest")
        .distinct()
    )
    seed_lookup = seeds.select(struct(*_POSITION_KEY), "lead", "passage")
    seed_lookup = seed_lookup.toDF("earliest", "other_lead", "other_passage")
    paired_seeds = join_lookup(
        pairs.join(seeds, _POSITION_KEY), seed_lookup, "earliest", "inner"
    )

    seed_left, seed_right = _split_at_anchor(col("passage"), col("lead"))
    other_left, other_right = _split_at_anchor(col("other_passage"), col("other_lead"))
    anchor_start = col("start") + col("lead")
    match = struct(
        (anchor_start - _common_prefix_length(seed_left, other_left)).alias("start"),
        (anchor_start + _common_prefix_length(seed_right, other_right)).alias("end"),
    )
    matches = paired_seeds.select(*ROW_KEY, expand_struct_once(match))
    return matches.filter(col("end") - col("start") >= min_words)


def _split_at_anchor(passage: Column, anchor_offset: Column) -> tuple[Column, Column]:
    """Return the words before the anchor in reverse order, and the words from the anchor onward."""
    words = split(passage, " ")
    return reverse(F.slice(words, 1, anchor_offset)), F.slice(
        words, anchor_offset + 1, length(passage)
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two word arrays."""
    is_equal = zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into a sorted ``repeats`` array."""
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.withColumn(
        "opens", coalesce(col("start") > previous_max_end, lit(True))
    )
    numbered = flagged.withColumn(
        "run", F.sum(col("opens").cast("int")).over(doc_window)
    )
    merged_spans = numbered.groupBy(*ROW_KEY, "run").agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("repeat")
    )
    return merged_spans.groupBy(*ROW_KEY).agg(
        sort_array(collect_list("repeat")).alias("repeats")
    )

"""Mix sources to target weights with a low-discrepancy schedule.

Each source is shuffled into one stream of words and split into fixed-length blocks. Slot ``t`` of
the mix takes the ``t``-th van der Corput point, which the cumulative weights map to a source.
The ``k``-th slot of a source is joined to its ``k``-th block. As a result, every contiguous range
of the mix approximates the target proportions.

Planning shuffles only ids and sizes. Ranks and running totals are computed in two stages, so no
single task has to sort a heavily skewed source or a very large number of sources.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property
from math import fsum, isqrt

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    conv,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    lpad,
    map_from_arrays,
    reverse,
    sequence,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from orderlake.llm.corpus import ROW_KEY, Corpus
from orderlake.llm.expressions import word_count
from orderlake.operators.lookup import join_lookup
from orderlake.operators.sequences import with_sequence_position, with_rank
from orderlake.scratch import stored
from orderlake.session import get_shuffle_partitions

Weights = Mapping[str | None, float] | Sequence[float]

_MIN_GRID_CELLS = 4_096
_SOURCES_PER_TASK = 65_536


class MixPlan:
    """A plan for sampling ``volume`` times a corpus's word count from its sources, by weight.

    ``weights`` maps source names to weights; unlisted sources get weight 0. A sequence of weights
    is instead assigned round-robin to the sources sorted by name, nulls last. No source is read
    more than ``max_epochs`` times; any shortfall is redistributed among the others by weight.
    Each source contributes exactly its target, rounded to a whole word.

    Null is treated as a separate source. A null or empty text has size 0 and is never sampled. Rows
    with the same id, text and source all count and are interchangeable. The plan is deterministic
    for given rows and ``seed``. See ``corpus`` for how extra columns are handled.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        volume: float = 1.0,
        max_epochs: int = 1,
        block_words: int = 2_048,
        seed: int = 0,
    ) -> None:
        if volume < 0 or max_epochs < 1 or block_words < 1:
            raise ValueError(
                "volume must be at least 0, max_epochs and block_words at least 1"
            )
        self._corpus = corpus = Corpus(docs)
        self._max_epochs = max_epochs
        self._block_words = block_words
        self._rows = corpus.rows.withColumn(
            "stream", _source_join_key(corpus["source"])
        )
        sizes = self._rows.select(
            *ROW_KEY,
            "stream",
            corpus["doc_id"].alias("doc_id"),
            corpus["source"].alias("source"),
            word_count(corpus.text).alias("size"),
        )
        sizes = stored(sizes, "mix-sizes")
        targets = _allocate_target_words(
            _assign_source_weights(sizes, weights), volume, max_epochs
        )
        self._sources = stored(_with_block_ranges(targets, block_words), "mix-sources")
        self._totals: Row = self._sources.agg(
            count("*").alias("sources"),
            zeroifnull(F.max("rows")).alias("most_rows"),
            zeroifnull(F.sum("blocks")).alias("blocks"),
        ).first()
        self._slot_bits = max(self._totals.blocks - 1, 1).bit_length()
        self._streams = stored(
            _with_shuffled_positions(sizes, self._totals.most_rows, seed), "mix-streams"
        )

    def schedule(self) -> DataFrame:
        """Return each ``slot`` with the ``source`` and ``block`` assigned to it.

        The first 2^m van der Corput points are a permutation of the multiples of 2^-m. Each source
        is assigned one point per block. Slots whose point is unassigned are skipped.
        """
        return self._schedule().select("slot", "source", "block")

    def spans(self) -> DataFrame:
        """Return the document and word range at each ``offset`` of each slot."""
        return self._spans.select(
            "slot", "offset", "doc_id", "source", "epoch", "first_word", "n_words"
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, source size, source target and words ``taken``."""
        join_keys = ["stream", "position", "size"]
        taken = self._spans.groupBy(*join_keys).agg(F.sum("n_words").alias("taken"))
        sources = self._sources.select("stream", "source_size", "target")
        usage = join_lookup(
            join_lookup(self._streams, taken, join_keys), sources, "stream"
        ).fillna({"taken": 0})
        return usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the sampled input rows in schedule order, once per epoch in which each is read.

        A source's target can truncate its last document, which is included if at least half of it
        is taken. Partitioning by equal slot ranges avoids sampling and roughly balances the words.
        """
        join_keys = [*ROW_KEY, "stream"]
        occurrences = (
            self._spans.groupBy(*join_keys, "position", "epoch", "size")
            .agg(
                F.min(struct("slot", "offset")).alias("place"),
                F.sum("n_words").alias("taken"),
            )
            .filter(2 * col("taken") >= col("size"))
        )
        mixed = self._rows.dropDuplicates(join_keys).join(
            occurrences.select(*join_keys, "place"), join_keys
        )
        num_partitions = get_shuffle_partitions(self._corpus.spark)
        partition_id = shiftright(
            col("place.slot") * num_partitions, self._slot_bits
        ).cast("int")
        return self._corpus.result(
            mixed.repartitionById(num_partitions, partition_id).sortWithinPartitions(
                "place"
            )
        )

    def _schedule(self) -> DataFrame:
        num_blocks = self._totals.blocks
        bits = self._slot_bits
        bit_reversed = conv(reverse(lpad(F.bin("slot"), bits, "0")), 2, 10).cast("long")
        points = (
            self._corpus.spark.range(1 << bits)
            .toDF("slot")
            .withColumn("point", bit_reversed)
        )

        # Bin the cumulative weights to turn the point-to-source range join into an equi-join.
        cell_width = num_blocks // max(self._totals.sources, _MIN_GRID_CELLS) + 1
        first = col("blocks_before")
        last = col("blocks_before") + col("blocks") - 1
        cells = explode(
            sequence(_div(first, cell_width), _div(last, cell_width))
        ).alias("cell")
        source_cells = self._sources.filter(col("blocks") > 0).select("*", cells)
        point_cells = points.filter(col("point") < num_blocks).withColumn(
            "cell", _div("point", cell_width)
        )
        matched = join_lookup(point_cells, source_cells, "cell", "inner").filter(
            col("point").between(first, last)
        )

        slots = matched.select("slot", "stream", "source")
        ranked = with_sequence_position(
            slots, ["stream"], "slot", shiftright("slot", bits // 2)
        )
        return ranked.select(*slots.columns, col("preceding").alias("block"))

    @cached_property
    def _spans(self) -> DataFrame:
        block_words = self._block_words
        sources = self._sources.select("stream", "source_size", "quota")
        epochs = explode(sequence(lit(0), lit(self._max_epochs - 1))).alias("epoch")
        occurrences = (
            join_lookup(self._streams.filter(col("size") > 0), sources, "stream")
            .select("*", epochs)
            .withColumn("begin", col("epoch") * col("source_size") + col("position"))
            .withColumn("end", least(col("begin") + col("size"), "quota"))
            .filter(col("begin") < col("end"))
        )
        block_ids = sequence(
            _div("begin", block_words), _div(col("end") - 1, block_words)
        )
        block_begin = col("block") * block_words
        span_begin = greatest("begin", block_begin)
        blocks = occurrences.withColumn("block", explode(block_ids)).select(
            *self._streams.columns,
            "epoch",
            "block",
            (span_begin - block_begin).alias("offset"),
            (span_begin - col("begin")).alias("first_word"),
            (least("end", block_begin + block_words) - span_begin).alias("n_words"),
        )
        return blocks.join(self._schedule().drop("source"), ["stream", "block"])


def _source_join_key(source: Column) -> Column:
    """Build a non-null join key that sorts by source name, nulls last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _div(dividend: Column | str, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    weight_array = lit([float(value) for value in values])
    if isinstance(weights, Mapping):
        source_keys = array(*(_source_join_key(lit(source)) for source in weights))
        return zeroifnull(
            try_element_at(map_from_arrays(source_keys, weight_array), "stream")
        )
    return weight_array[((col("rank") - 1) % len(values)).cast("int")]


def _assign_source_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    """Return one row per source with its word count, row count, ``rank`` by name and ``weight``."""
    weight = _weight(weights)
    sources = sizes.groupBy("stream", "source").agg(
        F.sum("size").alias("source_size"), count("*").alias("rows")
    )
    ranked = with_rank(sources, [], col("stream"))
    return stored(ranked.withColumn("weight", weight), "mix-weights")


def _allocate_target_words(
    sources: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Allocate targets by water-filling: weight times a shared level, capped at source capacity."""
    capacity = col("source_size") * max_epochs
    target_words = volume * sources.agg(zeroifnull(F.sum("source_size"))).first()[0]
    level = _solve_water_level(
        sources.filter(col("weight") > 0), capacity, target_words
    )
    return sources.withColumn(
        "target", least(capacity.cast("double"), col("weight") * level)
    )


def _solve_water_level(
    sources: DataFrame, capacity: Column, target_words: float
) -> float:
    """Solve for the words per unit of weight, iterating until no more sources are exhausted.

    This is Newton's method on a concave function, so it converges in a few passes. Each pass
    collects one row of integer aggregates per distinct weight, so the result is deterministic.
    """
    level = 0.0
    while True:
        is_exhausted = capacity <= col("weight") * level
        exhausted_words = zeroifnull(F.sum(when(is_exhausted, capacity))).alias("given")
        tiers = (
            sources.groupBy("weight")
            .agg(exhausted_words, count_if(~is_exhausted).alias("open"))
            .collect()
        )
        active_weight = fsum(tier.weight * tier.open for tier in tiers)
        remaining_words = target_words - sum(tier.given for tier in tiers)
        if not active_weight or remaining_words / active_weight <= level:
            return level
        level = remaining_words / active_weight


def _with_block_ranges(targets: DataFrame, block_words: int) -> DataFrame:
    block_counts = targets.withColumn(
        "quota", F.round("target").cast("long")
    ).withColumn("blocks", _div(col("quota") + block_words - 1, block_words))
    offsets = with_sequence_position(
        block_counts, [], "rank", _div("rank", _SOURCES_PER_TASK), col("blocks")
    )
    return offsets.select(
        *block_counts.columns, col("preceding").alias("blocks_before")
    )


def _with_shuffled_positions(
    sizes: DataFrame, max_source_rows: int, seed: int
) -> DataFrame:
    """Add the ``position`` of each document's first word in the shuffled stream of its source."""
    shuffle_hash = xxhash64(lit(seed), *ROW_KEY)
    keyed = sizes.withColumn("lot", struct(shuffle_hash, *ROW_KEY))
    bucket = shiftright(shuffle_hash, 63 - isqrt(max_source_rows).bit_length())
    offsets = with_sequence_position(
        keyed, ["stream"], "lot", bucket, weight=col("size")
    )
    return offsets.select(*sizes.columns, col("preceding").alias("position"))

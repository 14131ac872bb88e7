"""Size-balanced sharding using histogram sort (Kalé and Krishnan, 1993).

Sampling balances rows rather than bytes and is nondeterministic. Instead, each pass counts the
exact bytes below candidate boundaries, over a narrow table of keys. Only key ranges whose splitter
is still outside its tolerance are probed again. The texts themselves are shuffled once.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from math import ceil
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    lpad,
    octet_length,
    row_number,
    shiftright,
    substring,
    zeroifnull,
)

from orderlake.llm.corpus import MAX_DOC_ID, Corpus
from orderlake.operators.ranges import range_index
from orderlake.scratch import written_once
from orderlake.session import get_shuffle_partitions

_MAX_KEY_SENTINEL = "~"

# Splitters within a shard only balance sort tasks, so may be off by this fraction of a partition.
_PART_TOLERANCE = 0.25

# More sort partitions would only enlarge the histograms; beyond this, each task sorts more data.
_MAX_PARTS = 50_000


@dataclass(frozen=True, order=True)
class Splitter:
    """A key boundary, with the exact byte and row counts below it."""

    key: str
    size: int
    rows: int


@dataclass(frozen=True)
class _KeyRange:
    """The range between two splitters. Its keys have a common prefix of ``shared`` characters."""

    lower: Splitter
    upper: Splitter
    shared: int
    divisible: bool


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order_by: str | None = None,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``shard`` and a contiguous ``slot`` within the shard.

    Shards are consecutive ranges sorted by the string column ``order_by``, nulls first, then by id.
    Without it, rows are sorted by a hash of the text: a pseudorandom order in which identical texts
    are adjacent and share a shard unless the tolerance forces a boundary between them.

    Each boundary deviates from its ideal position by at most ``tolerance`` of a shard, or by half
    of the document that spans it. Rows with the same key and id are never separated. A null text
    has size 1, and small inputs may leave some shards empty. See ``corpus`` for how extra columns
    are handled.

    Each shard is sorted in several partitions, so no task handles a whole shard. The result does
    not depend on the number of partitions or on how the input is partitioned.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    corpus = Corpus(docs)
    size = octet_length(corpus.text).cast("long") + 1
    keyed = corpus.rows.withColumns({"key": _sort_key(corpus, order_by), "size": size})

    parts_per_shard = ceil(
        min(get_shuffle_partitions(corpus.spark), _MAX_PARTS) / num_shards
    )
    num_parts = num_shards * parts_per_shard
    targets = [
        (
            index / num_parts,
            (
                _PART_TOLERANCE / num_parts
                if index % parts_per_shard
                else tolerance / num_shards
            ),
        )
        for index in range(num_parts)
    ]
    with written_once(corpus.spark, keyed.select("key", "size")) as [keys]:
        splitters = find_splitters(keys, targets)

    shard_starts = sorted(splitters[::parts_per_shard])
    part_starts = sorted(splitters)
    part_to_shard = [bisect_right(shard_starts, start) - 1 for start in part_starts]
    slot_offsets = [
        start.rows - shard_starts[shard].rows
        for start, shard in zip(part_starts, part_to_shard)
    ]

    part_id = range_index(col("key"), [start.key for start in part_starts[1:]])
    repartitioned = keyed.withColumn("part", part_id).repartitionById(num_parts, "part")
    row_index = (
        row_number().over(Window.partitionBy("part").orderBy("key", "variant")) - 1
    )
    return corpus.result(
        repartitioned,
        size=col("size"),
        shard=lit(part_to_shard)[col("part")],
        slot=lit(slot_offsets)[col("part")].cast("long") + row_index,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, partitioned by shard and sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    keys: DataFrame, targets: list[tuple[float, float]]
) -> list[Splitter]:
    """Find a ``key`` boundary for each (fraction, tolerance) of the total ``size``.

    Each pass collects at most 17 histogram bins per unresolved splitter, regardless of the number
    of input rows.
    """
    total_size, num_rows = keys.agg(zeroifnull(F.sum("size")), count("*")).first()
    full_range = _KeyRange(
        Splitter("", 0, 0),
        Splitter(_MAX_KEY_SENTINEL, total_size, num_rows),
        0,
        num_rows > 1,
    )
    target_sizes = [fraction * total_size for fraction, _ in targets]
    pending = dict.fromkeys(range(len(targets)), full_range)
    resolved: dict[int, Splitter] = {}
    while True:
        for index, key_range in list(pending.items()):
            error, nearest = min(
                (abs(bound.size - target_sizes[index]), bound)
                for bound in (key_range.lower, key_range.upper)
            )
            if error <= targets[index][1] * total_size or not key_range.divisible:
                resolved[index] = nearest
                del pending[index]
        if not pending:
            return [resolved[index] for index in range(len(targets))]
        subranges = _split_key_ranges(
            keys, sorted(set(pending.values()), key=lambda key_range: key_range.lower)
        )
        starts = [subrange.lower.size for subrange in subranges]
        pending = {
            index: subranges[bisect_right(starts, target_sizes[index]) - 1]
            for index in pending
        }


def _split_key_ranges(keys: DataFrame, ranges: list[_KeyRange]) -> list[_KeyRange]:
    """Split sorted ranges on the first differing key character, counting bytes and rows in each."""
    bounds = [
        bound.key
        for key_range in ranges
        for bound in (key_range.lower, key_range.upper)
    ]
    bucketed = keys.withColumn("edges_below", range_index(col("key"), bounds))
    range_id = shiftright("edges_below", 1)
    digit = substring(
        "key", lit([key_range.shared + 1 for key_range in ranges])[range_id], 1
    )
    histogram = (
        bucketed.filter(col("edges_below") % 2 == 1)
        .groupBy(range_id.alias("number"), digit.alias("digit"))
        .agg(F.min("key"), F.max("key"), F.sum("size"), count("*"))
    )

    subranges = []
    lower_bounds = [key_range.lower for key_range in ranges]
    for range_id, _, min_key, max_key, size, num_rows in sorted(histogram.collect()):
        lower = lower_bounds[range_id]
        upper = lower_bounds[range_id] = Splitter(
            max_key + " ", lower.size + size, lower.rows + num_rows
        )
        subranges.append(
            _KeyRange(
                lower, upper, len(commonprefix([min_key, max_key])), min_key != max_key
            )
        )
    return subranges


def _sort_key(corpus: Corpus, order_by: str | None) -> Column:
    """Build a hex key ordered by the sort value, then by id. The dash sorts before any digit."""

    def to_sortable_hex(value: Column) -> Column:
        return lpad(F.hex(value.bitwiseXOR(~MAX_DOC_ID)), 16, "0")

    if order_by is None:
        prefix = to_sortable_hex(col("variant"))
    else:
        prefix = F.hex(coalesce(corpus[order_by].cast("string"), lit("")))
    return concat(prefix, lit("-"), to_sortable_hex(col("doc")))

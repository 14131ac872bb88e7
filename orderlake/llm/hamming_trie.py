"""A self-join of 64-bit fingerprints within a Hamming distance, over binary tries.

Two nodes of a trie are walked down together. The bits in which their paths differ add up, and the
pair is pruned as soon as they exceed the error budget.

With the whole budget allowed from the root, hardly anything is pruned near it. So for a distance k
the bits are read as k + 1 blocks in a ring. By the cycle lemma, any k errors leave some block from
which the first j blocks hold fewer than j errors, for every j. There is one trie for each starting
block, and its budget starts at 0 and rises by one with each block. No link is lost.

Joins walk the top of the tries until each node pair has few enough fingerprints for one task,
however densely they cluster. Tasks walk the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    count,
    count_if,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from orderlake.operators.frames import union_all
from orderlake.operators.lookup import join_lookup
from orderlake.scratch import stored
from orderlake.session import get_shuffle_partitions

FINGERPRINT_BITS = 64
_LEVELS_PER_JOIN = 4
_PAIRS_PER_STEP = 1 << 16
_NODE_PAIR_KEY = ["trie", "left", "right"]


def error_budget(depth: int, max_distance: int) -> int:
    """The differing bits that two paths of ``depth`` bits may have."""
    return (depth * (max_distance + 1) - 1) // FINGERPRINT_BITS


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, task_size: int = 200_000
) -> DataFrame:
    """Links (``fingerprint``, ``linked``) that connect exactly what the close pairs connect.

    ``fingerprints`` has one distinct long ``fingerprint`` per row. Each task reduces its close
    pairs to a forest, so a dense cluster gives links in proportion to its members, not to its
    pairs.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS or task_size < 2:
        raise ValueError("max_distance must be from 0 to 63, and task_size at least 2")
    tries = max_distance + 1
    turns = [
        _rotate_left(col("fingerprint"), FINGERPRINT_BITS * trie // tries)
        for trie in range(tries)
    ]
    paths = fingerprints.select(
        "fingerprint", posexplode(array(*turns)).alias("trie", "path")
    )

    depth = FINGERPRINT_BITS // tries
    roots = _compute_node_sizes(paths, depth).filter(col("size") > 1)
    pairs = roots.select("trie", "node", "node", "size").toDF(*_NODE_PAIR_KEY, "load")
    fits = col("load") <= task_size
    links = []
    while True:
        pairs = stored(pairs, "node-pairs")
        load, crowded = pairs.agg(
            F.sum(when(fits, col("load"))), count_if(~fits)
        ).first()
        bundles = max(
            get_shuffle_partitions(pairs.sparkSession), (load or 0) // task_size + 1
        )
        links.append(
            _link_node_pairs(pairs.filter(fits), paths, depth, max_distance, bundles)
        )
        if not crowded:
            return union_all(links)
        deeper = min(depth + _LEVELS_PER_JOIN, FINGERPRINT_BITS)
        pairs = _expand_node_pairs(
            pairs.filter(~fits), paths, depth, deeper, max_distance
        )
        depth = deeper


def _rotate_left(bits: Column, places: int) -> Column:
    if not places:
        return bits
    return shiftleft(bits, places).bitwiseOR(
        shiftrightunsigned(bits, FINGERPRINT_BITS - places)
    )


def _node_prefix(depth: int) -> Column:
    return shiftrightunsigned("path", FINGERPRINT_BITS - depth).alias("node")


def _compute_node_sizes(paths: DataFrame, depth: int) -> DataFrame:
    return paths.groupBy("trie", _node_prefix(depth)).agg(count("*").alias("size"))


def _expand_node_pairs(
    pairs: DataFrame, paths: DataFrame, depth: int, deeper: int, max_distance: int
) -> DataFrame:
    """Replace node pairs by the pairs of their descendants that are still within the budget."""
    parent = shiftrightunsigned("node", deeper - depth)
    children = _compute_node_sizes(paths, deeper).select("trie", parent, "node", "size")
    for side in ("left", "right"):
        named = children.toDF("trie", side, f"{side}_child", f"{side}_size")
        pairs = pairs.join(named, ["trie", side])

    left = col("left_child")
    right = col("right_child")
    load = col("left_size") + when(left != right, col("right_size")).otherwise(0)
    mirrored = (col("left") == col("right")) & (left > right)
    affordable = bit_count(left.bitwiseXOR(right)) <= error_budget(deeper, max_distance)
    alive = pairs.filter(affordable & ~mirrored & (load > 1))
    return alive.select("trie", left, right, load).toDF(*_NODE_PAIR_KEY, "load")


def _link_node_pairs(
    pairs: DataFrame, paths: DataFrame, depth: int, max_distance: int, bundles: int
) -> DataFrame:
    """Send each node pair with its fingerprints to a task, many small pairs in one bundle."""
    sides = posexplode(array_distinct(array("left", "right"))).alias("side", "node")
    bundle = pmod(xxhash64(*_NODE_PAIR_KEY), lit(bundles)).cast("int").alias("bundle")
    nodes = pairs.select(*_NODE_PAIR_KEY, bundle, sides)
    members = join_lookup(
        paths.select("*", _node_prefix(depth)), nodes, ["trie", "node"], "inner"
    ).drop("node")

    def link(rows: pa.Table) -> pa.Table:
        return _link_bundle(rows, depth, max_distance)

    dealt = members.repartitionById(
        get_shuffle_partitions(pairs.sparkSession), "bundle"
    )
    return dealt.groupBy("bundle").applyInArrow(link, "fingerprint long, linked long")


def _link_bundle(rows: pa.Table, depth: int, max_distance: int) -> pa.Table:
    names = [*_NODE_PAIR_KEY, "side", "path"]
    keys = np.array([rows[name].to_numpy() for name in names], np.int64).view(np.uint64)
    order = np.lexsort(keys[::-1])
    *_, side, paths = keys = keys[:, order]

    # In this order a node is a range of rows, and a right node directly follows its left one.
    starts = np.append(0, np.flatnonzero(np.diff(keys[:-1]).any(axis=0)) + 1)
    ends = np.append(starts[1:], len(paths))
    is_right = np.append(side[starts] == 1, False)
    left = np.flatnonzero(~is_right[:-1])
    right = left + is_right[left + 1]
    errors = np.bitwise_count(
        (paths[starts[left]] ^ paths[starts[right]]) >> (FINGERPRINT_BITS - depth)
    )
    pairs = np.array([starts[left], ends[left], starts[right], ends[right], errors])

    fingerprints, member = np.unique(
        rows["fingerprint"].to_numpy()[order], return_inverse=True
    )
    root = np.arange(len(fingerprints))
    for one, other in _find_close_leaf_pairs(paths, pairs, depth, max_distance):
        _union_sets(root, member[one], member[other])
    moved = root != np.arange(len(root))
    return pa.table(
        {"fingerprint": fingerprints[moved], "linked": fingerprints[root[moved]]}
    )


def _find_close_leaf_pairs(
    paths: np.ndarray, pairs: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk node pairs down to pairs of leaves, depth first in steps of bounded size.

    A column of ``pairs`` is two ranges of ``paths`` and the errors between their prefixes.
    """

    @cache
    def ones_before(level: int) -> np.ndarray:
        return np.append(
            0, np.cumsum((paths >> (FINGERPRINT_BITS - 1 - level)) & 1)
        ).astype(np.int32)

    stack = [(depth, pairs)]
    while stack:
        level, pairs = stack.pop()
        at_leaves = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        one = pairs[0, at_leaves]
        other = pairs[2, at_leaves]
        close = np.bitwise_count(paths[one] ^ paths[other]) <= max_distance
        yield one[close], other[close]
        if at_leaves.all():
            continue

        a_start, a_end, b_start, b_end, errors = pairs[:, ~at_leaves]
        ones = ones_before(level)
        a_fork = a_end - (ones[a_end] - ones[a_start])
        b_fork = b_end - (ones[b_end] - ones[b_start])
        children = np.hstack(
            [
                [a_start, a_fork, b_start, b_fork, errors],
                [a_start, a_fork, b_fork, b_end, errors + 1],
                [a_fork, a_end, b_start, b_fork, errors + 1],
                [a_fork, a_end, b_fork, b_end, errors],
            ]
        )
        a_start, a_end, b_start, b_end, errors = children
        occupied = (a_start < a_end) & (b_start < b_end)
        affordable = errors <= error_budget(level + 1, max_distance)
        children = children[:, occupied & affordable & (a_start <= b_start)]
        for first in range(0, children.shape[1], _PAIRS_PER_STEP):
            stack.append((level + 1, children[:, first : first + _PAIRS_PER_STEP]))


def _union_sets(root: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Merge the sets of each pair of members. ``root`` stays flat and is changed in place."""
    while (apart := root[one] != root[other]).any():
        one, other = root[one[apart]], root[other[apart]]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root[root] != root).any():
            root[:] = root[root]

"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into the node with the smallest hash in its neighbourhood. This removes
a constant fraction of the nodes, so even a chain needs only O(log n) iterations, each cheaper than
the last. The neighbourhood here spans two hops, which contracts a star graph in one iteration.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    min_by,
    struct,
    xxhash64,
)

from orderlake.operators.lookup import join_lookup
from orderlake.scratch import checkpoint, written_once


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with a ``component``, identified by a member node.

    ``edges`` has two ID columns. Nodes that have only self-loops are omitted.
    """
    with ExitStack() as stack:
        # A checkpoint would carry its size estimate into the next iteration. Joins multiply the
        # estimates, so after a dozen iterations big-integer arithmetic would dominate planning.
        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(written_once(edges.sparkSession, df))[0]

        directed_edges = materialize(_symmetrize_edges(edges.toDF("node", "neighbour")))
        mappings = []
        while not directed_edges.isEmpty():
            mappings.append(
                materialize(_find_merge_targets(directed_edges, seed=len(mappings)))
            )
            directed_edges = materialize(_contract_graph(directed_edges, mappings[-1]))

        labels = directed_edges.toDF("node", "component")
        for mapping in reversed(mappings):
            joined = join_lookup(mapping, labels.toDF("target", "component"), "target")
            labels = joined.select(
                "node", coalesce("component", "target").alias("component")
            )
        return checkpoint(labels)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("node", "neighbour")
    backward = struct(col("neighbour").alias("node"), col("node").alias("neighbour"))
    non_loop_edges = edges.filter(col("node") != col("neighbour"))
    return non_loop_edges.select(inline(array(forward, backward)))


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the ``target`` node with the smallest hash within two hops."""

    def min_by_hash(df: DataFrame, *columns: str) -> DataFrame:
        candidates = df.select("node", explode(array(*columns)).alias("target"))
        target = min_by("target", xxhash64(lit(seed), "target"))
        return candidates.groupBy("node").agg(target.alias("target"))

    one_hop = min_by_hash(edges, "node", "neighbour")
    return min_by_hash(
        join_lookup(edges, one_hop.toDF("neighbour", "target"), "neighbour"), "target"
    )


def _contract_graph(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    joined = join_lookup(edges, mapping.toDF("node", "from_target"), "node")
    joined = join_lookup(joined, mapping.toDF("neighbour", "to_target"), "neighbour")
    contracted = joined.select("from_target", "to_target").toDF("node", "neighbour")
    return contracted.filter(col("node") != col("neighbour")).distinct()

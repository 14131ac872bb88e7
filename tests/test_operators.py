"""Test generic operators against brute-force results and check their query plans under key skew."""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, floor, spark_partition_id, when

from orderlake.operators.components import connected_components
from orderlake.operators.frames import cached, create_small_dataframe
from orderlake.operators.latest import latest_per_key
from orderlake.operators.lookup import join_lookup
from orderlake.operators.ranges import compute_range_boundaries, range_index
from orderlake.operators.sequences import (
    replicate_rows,
    with_sequence_position,
    with_rank,
)
from orderlake.schemas import DOUBLE, LONG, schema
from tests.compare import get_final_plan, collect_tuples


def test_latest_per_key_ranks_null_lowest_and_nan_highest(spark):
    rows = [(1, None, 9.0), (1, 5, 1.0), (1, 5, 2.0), (2, None, None), (None, 1, 1.0)]
    rows += [(3, 1, float("inf")), (3, 1, float("nan"))]
    df = create_small_dataframe(
        spark, rows * 2, schema(key=LONG, time=LONG, value=DOUBLE)
    )
    latest_df = latest_per_key(df, ["key"], ["time", "value"]).replace(
        float("nan"), -1.0
    )
    assert collect_tuples(latest_df) == [
        (None, 1, 1.0),
        (1, 5, 2.0),
        (2, None, None),
        (3, 1, -1.0),
    ]


def test_latest_per_key_reduces_before_the_shuffle(spark):
    df = spark.range(1000).select((col("id") % 3).alias("key"), "id")
    assert "row_number(), 1, Partial" in get_final_plan(
        latest_per_key(df, ["key"], ["id"])
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_lookup_uses_skew_join_when_table_cannot_be_broadcast(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10KB"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10KB")
    skewed_key = when(col("id") % 4 > 0, 0).otherwise(col("id") % 1000)
    skewed_df = session.range(0, 100_000, numPartitions=8).withColumn("key", skewed_key)
    lookup_df = session.range(5000).groupBy((col("id") % 500).alias("key")).count()
    assert "skew=true" in get_final_plan(join_lookup(skewed_df, lookup_df, "key", how))


def test_join_lookup_broadcasts_small_table(spark):
    large_df = spark.range(3_000_000).select((col("id") % 10).alias("key"))
    lookup_df = spark.range(10).toDF("key")
    assert "BroadcastHashJoin" in get_final_plan(
        join_lookup(large_df, lookup_df, "key", "left_anti")
    )


def test_with_sequence_position_matches_running_total(spark):
    rng = random.Random(1)
    expected = []
    for key, length in ((1, 300), (2, 1), (3, 4)):
        positions = sorted(rng.sample(range(-500, 500), length))
        weights = [rng.randint(0, 5) for _ in positions]
        totals = accumulate(weights, initial=0)
        expected += [
            (key, *row)
            for row in zip(positions, weights, totals, [*positions[1:], None])
        ]
    shuffled = rng.sample([row[:3] for row in expected], len(expected))
    df = create_small_dataframe(
        spark, shuffled, schema(key=LONG, place=LONG, weight=LONG)
    )
    result_df = with_sequence_position(
        df, ["key"], "place", floor(col("place") / 40), col("weight")
    )
    assert collect_tuples(result_df) == expected


def test_with_rank_ranks_skewed_key_across_ranges(spark):
    df = spark.range(3000).withColumn("key", (col("id") >= 2990).cast("int"))
    ranked_df = with_rank(df, ["key"], -col("id"))
    expected = [(n, 2990 - n if n < 2990 else 3000 - n) for n in range(3000)]
    assert collect_tuples(ranked_df, "id", "rank") == expected


def test_replicate_rows_distributes_hot_key_across_all_partitions(spark):
    counts_df = create_small_dataframe(
        spark, [(1, 1_000), (2, 1)], schema(customer=LONG, ranks=LONG)
    )
    replicated_df = replicate_rows(counts_df, col("ranks"), "rank", block=64)
    actual = collect_tuples(
        replicated_df.select("customer", "rank", spark_partition_id())
    )
    assert [row[:2] for row in actual] == [
        *((1, rank) for rank in range(1, 1_001)),
        (2, 1),
    ]
    assert (
        len({partition_id for customer, _, partition_id in actual if customer == 1})
        == 8
    )


def test_range_index_matches_binary_search_of_quantile_boundaries(spark):
    squares_df = spark.range(600).select((col("id") * col("id")).alias("value"))
    boundaries = compute_range_boundaries(squares_df, "value", 6)
    assert [round(boundary**0.5, -1) for boundary in boundaries] == [
        100,
        200,
        300,
        400,
        500,
    ]
    indexed_rows = collect_tuples(
        squares_df.select("value", range_index(col("value"), boundaries))
    )
    assert all(
        index == bisect_right(boundaries, value) for value, index in indexed_rows
    )


def test_connected_components_handles_chains_stars_and_random_edges(spark):
    rng = random.Random(2)
    edges = list(pairwise(rng.sample(range(10_000, 40_000), 30_000)))
    edges += [(2000, leaf) for leaf in range(2001, 2400)]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)
    ]
    edges += [(-(2**63), 2**63 - 1), (2**63 - 1, -(2**63)), (5000, 5000)]

    neighbours = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    expected = set()
    while neighbours:
        visited = set()
        frontier = [next(iter(neighbours))]
        while frontier:
            visited.add(frontier[-1])
            frontier += neighbours.pop(frontier.pop(), ())
        expected.add(frozenset(visited))

    nodes_by_component: dict[int, set] = {}
    components_df = connected_components(
        create_small_dataframe(spark, edges, schema(a=LONG, b=LONG))
    )
    for node, component in collect_tuples(components_df):
        nodes_by_component.setdefault(component, set()).add(node)
    assert {frozenset(nodes) for nodes in nodes_by_component.values()} == expected


def test_cached_unpersists_only_dataframes_it_persisted(spark):
    precached_df = spark.range(3).persist()
    scoped_df = spark.range(4)
    with cached(precached_df, scoped_df):
        assert scoped_df.is_cached
    assert precached_df.is_cached and not scoped_df.is_cached
    precached_df.unpersist()

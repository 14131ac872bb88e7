"""Tests for sharding by histogram sort."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from orderlake.llm.sharding import assign_shards, find_splitters, write_shards
from orderlake.session import setting
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    passed_through,
    get_plan_text,
    generate_text,
    with_clashing_columns,
)


def group_by_shard(sharded_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        assert row.size == len((row.text or "").encode()) + 1
        shards[row.shard].append(row)
    return shards


def make_variable_length_rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    return [
        (i - 50, generate_text(i, int(rng.lognormvariate(2, 1)))) for i in range(count)
    ]


def test_shard_sizes_are_balanced_with_many_duplicates(spark):
    rows = make_variable_length_rows(2_000) + [
        (2**62 + i, generate_text(0, 20)) for i in range(1_000)
    ]
    sharded_df = assign_shards(documents(spark, rows), 8)
    shards = group_by_shard(sharded_df)
    sizes = [sum(row.size for row in shard) for shard in shards.values()]
    max_text_length = max(len(text) for _, text in rows)
    assert sorted(row.doc_id for shard in shards.values() for row in shard) == sorted(
        dict(rows)
    )
    assert len(sizes) == 8
    assert all(
        abs(size - sum(sizes) / 8) <= max(0.01 * sum(sizes) / 8, max_text_length)
        for size in sizes
    )


def test_splitters_report_exact_cumulative_size_and_row_count(spark):
    rng = random.Random(5)
    rows = [
        (f"{rng.getrandbits(20) ** 2:012X}", rng.randrange(1, 50)) for _ in range(3_000)
    ]
    total_size = sum(size for _, size in rows)
    targets = [(i / 5, 0.001) for i in range(5)]
    splitters = find_splitters(
        spark.createDataFrame(rows, "key string, size long"), targets
    )
    for (quantile, tolerance), splitter in zip(targets, splitters):
        preceding_sizes = [size for key, size in rows if key < splitter.key]
        assert (splitter.size, splitter.rows) == (
            sum(preceding_sizes),
            len(preceding_sizes),
        )
        assert abs(splitter.size - quantile * total_size) <= tolerance * total_size


def test_shards_are_range_partitioned_by_sort_column(spark):
    sources = [None, "a", "ab", "b", "é"]
    rows = [
        (doc_id, text, sources[doc_id % 5])
        for doc_id, text in make_variable_length_rows(400)
    ]
    shards = group_by_shard(assign_shards(documents(spark, rows), 3, order_by="source"))
    sort_keys = [
        (row.source or "", row.doc_id) for shard in shards.values() for row in shard
    ]
    assert sort_keys == sorted(sort_keys) and len(shards) == 3


def test_shard_assignment_is_independent_of_partitioning(spark):
    rows = make_variable_length_rows(500) + [(1_000, generate_text(1, 900))]
    expected = group_by_shard(assign_shards(documents(spark, rows, 1), 4))
    with setting(spark, "spark.sql.shuffle.partitions", "23"):
        assert (
            group_by_shard(assign_shards(documents(spark, rows[::-1], 5), 4))
            == expected
        )


def test_shards_use_one_shuffle_and_round_trip_through_parquet(spark, tmp_path):
    documents(spark, make_variable_length_rows(200)).write.parquet(
        str(tmp_path / "docs")
    )
    sharded_df = assign_shards(spark.read.parquet(str(tmp_path / "docs")), 2)
    assert get_plan_text(sharded_df).count("Exchange") == 1
    write_shards(sharded_df, str(tmp_path / "shards"))
    reloaded_df = spark.read.parquet(str(tmp_path / "shards")).select(
        sharded_df.columns
    )
    assert group_by_shard(reloaded_df) == group_by_shard(sharded_df)


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        (None, "x"),
        (4, "one"),
        (99, "long " * 200_000),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    sharded_rows = [
        row
        for shard in group_by_shard(assign_shards(docs, 8)).values()
        for row in shard
    ]
    assert len(sharded_rows) == len(rows) and all(map(passed_through, sharded_rows))
    assert all(0 <= row.shard < 8 for row in sharded_rows)
    assert assign_shards(docs.limit(0), 8).collect() == []
    with pytest.raises(ValueError):
        assign_shards(docs, 0)

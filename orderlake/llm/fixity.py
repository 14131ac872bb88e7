"""Fixity auditing of WARC replicas using Merkle trees.

Each file has its own tree. A leaf hashes the records that start within an offset range, and an
internal node hashes its children in order. Comparison starts at the roots and descends only into
mismatched nodes, down to individual records. Trees can be built where a replica is stored and then
persisted, so later audits do not need to rescan a trusted copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    unhex,
    when,
    zeroifnull,
)

from orderlake.llm.warc import scan_warc
from orderlake.operators.frames import union_all
from orderlake.scratch import create_session_dir, stored
from orderlake.session import run_concurrently

_NODE_KEY = ["file", "node"]
_RECORD_SCHEMA = (
    "file string, offset long, length long, digest binary, readable boolean,"
    " record_id string, url string"
)
_NODE_SCHEMA = (
    "file string, node long, digest binary, records long, unreadable long, level int"
)


@dataclass(frozen=True)
class MerkleForest:
    """The records and tree nodes of one replica, stored in ``folder``.

    ``range_bits`` holds log2 of the number of bytes a node covers at each level, from the leaves
    up: 64 KiB, 4 MiB and 256 MiB by default. Each file has a single root above these levels.
    """

    spark: SparkSession
    folder: str
    range_bits: tuple[int, ...] = (16, 22, 28)

    def build(self, archive_dir: str) -> MerkleForest:
        """Scan the WARC files under ``archive_dir`` once and persist their records and trees."""
        scan_warc(self.spark, archive_dir).write.parquet(f"{self.folder}/records")
        nodes = self.records().select(
            "file",
            col("offset").alias("node"),
            "digest",
            lit(1).alias("records"),
            (~col("readable")).cast("long").alias("unreadable"),
        )
        levels = []
        for level in range(self.height + 1):
            nodes = nodes.groupBy(
                "file", self.node_at(level, "node").alias("parent")
            ).agg(
                _hash_of_children().alias("digest"),
                F.sum("records").alias("records"),
                F.sum("unreadable").alias("unreadable"),
            )
            nodes = nodes.withColumnRenamed("parent", "node")
            levels.append(nodes.withColumn("level", lit(level)))
        union_all(levels).write.partitionBy("level").parquet(f"{self.folder}/nodes")
        return self

    @property
    def height(self) -> int:
        return len(self.range_bits)

    def records(self) -> DataFrame:
        return self.spark.read.schema(_RECORD_SCHEMA).parquet(f"{self.folder}/records")

    def level(self, level: int) -> DataFrame:
        """Return the nodes at ``level``, each identified by the start offset of its range."""
        nodes = self.spark.read.schema(_NODE_SCHEMA).parquet(f"{self.folder}/nodes")
        return nodes.filter(col("level") == level).drop("level")

    def node_at(self, level: int, offset_col: str) -> Column:
        """Return the id of the node at ``level`` that covers the offset in ``offset_col``."""
        mask = -1 << self.range_bits[level] if level < self.height else 0
        return col(offset_col).bitwiseAND(mask)


def audit_archives(
    spark: SparkSession, primary_dir: str, replica_dir: str
) -> DataFrame:
    """Build trees for two WARC directories in scratch space and run ``compare_replicas``."""

    def build_forest(archive_dir: str) -> MerkleForest:
        return MerkleForest(spark, create_session_dir(spark, "merkle")).build(
            archive_dir
        )

    return compare_replicas(
        *run_concurrently(spark, build_forest, [primary_dir, replica_dir])
    )


def compare_replicas(primary: MerkleForest, replica: MerkleForest) -> DataFrame:
    """Return one row per intact file and one per fault, each with both of the file's root hashes.

    ``finding`` is ``intact`` or describes how the replica differs at ``offset``: the bytes are
    unreadable (``corrupt``), or the record is ``altered``, ``missing`` or ``moved`` within the
    file. An ``unexpected`` record does not exist in the primary's file. A file that is missing or
    empty on one side has a null root on that side and one row per record.

    The primary is validated too. If its bytes are unreadable, the finding is ``primary_corrupt``,
    so that it is not used to repair the replica, or ``both_corrupt`` if the replica's bytes are
    also unreadable. This includes replicated corruption, even though the root hashes match.
    """
    if primary.range_bits != replica.range_bits:
        raise ValueError("the two forests must have the same range_bits")
    roots = stored(
        _side_by_side(primary.level(primary.height), replica.level(replica.height)),
        "roots",
    )
    leaves = find_mismatched_leaves(primary, replica, roots)
    records = (
        _filter_by_parent_nodes(leaves, forest, 0, forest.records(), "offset")
        for forest in (primary, replica)
    )
    return roots.join(_find_record_faults(*records), "file", "left").select(
        "file",
        coalesce("finding", lit("intact")).alias("finding"),
        "offset",
        "length",
        "record_id",
        "url",
        zeroifnull("records").alias("file_records"),
        lower(F.hex("digest")).alias("primary_root"),
        lower(F.hex("replica_digest")).alias("replica_root"),
    )


def find_mismatched_leaves(
    primary: MerkleForest, replica: MerkleForest, roots: DataFrame
) -> DataFrame:
    """Traverse the trees top-down, comparing only the children of mismatched nodes.

    A node that covers unreadable bytes counts as mismatched even if its digests are equal.
    """
    is_mismatch = ~col("digest").eqNullSafe(col("replica_digest")) | (
        col("unreadable") > 0
    )
    mismatched = roots.filter(is_mismatch).select(*_NODE_KEY)
    for level in range(primary.height, 0, -1):
        children = (
            _filter_by_parent_nodes(
                mismatched, forest, level, forest.level(level - 1), "node"
            )
            for forest in (primary, replica)
        )
        mismatched = stored(
            _side_by_side(*children).filter(is_mismatch).select(*_NODE_KEY), "suspects"
        )
    return mismatched


def _hash_of_children() -> Column:
    entry = concat(lpad(F.hex("node"), 16, "0"), F.hex("digest"))
    return unhex(sha2(array_join(sort_array(collect_list(entry)), ""), 256))


def _side_by_side(primary: DataFrame, replica: DataFrame) -> DataFrame:
    replica_digests = replica.select(*_NODE_KEY, col("digest").alias("replica_digest"))
    return primary.join(replica_digests, _NODE_KEY, "full")


def _filter_by_parent_nodes(
    parent_nodes: DataFrame,
    forest: MerkleForest,
    level: int,
    rows: DataFrame,
    offset_col: str,
) -> DataFrame:
    with_parent = rows.withColumn("parent", forest.node_at(level, offset_col))
    parent_keys = parent_nodes.toDF("file", "parent")
    return with_parent.join(parent_keys, parent_keys.columns, "left_semi").drop(
        "parent"
    )


def _find_record_faults(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Classify faults in mismatched leaves by comparing records by offset, then by digest."""

    def find_unmatched(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(
            right.filter("readable"), ["file", "offset", "digest"], "left_anti"
        )

    primary_only = find_unmatched(primary, replica)
    replica_only = find_unmatched(replica, primary)
    move_candidates = replica_only.select(
        "file", "digest", lit(True).alias("moved")
    ).distinct()
    expected = primary_only.join(move_candidates, ["file", "digest"], "left").alias(
        "expected"
    )
    found = replica_only.join(
        primary_only.filter("readable"), ["file", "digest"], "left_anti"
    ).alias("found")
    finding = (
        when(~col("expected.readable") & ~col("found.readable"), "both_corrupt")
        .when(~col("expected.readable"), "primary_corrupt")
        .when(~col("found.readable"), "corrupt")
        .when(col("expected.digest").isNull(), "unexpected")
        .when(col("found.readable"), "altered")
        .when(col("moved"), "moved")
        .otherwise("missing")
    )
    metadata_columns = (
        coalesce(f"expected.{name}", f"found.{name}").alias(name)
        for name in ("length", "record_id", "url")
    )
    joined = expected.join(found, ["file", "offset"], "full")
    return joined.select("file", "offset", finding.alias("finding"), *metadata_columns)

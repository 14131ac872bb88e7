"""Queries that run the corpus operators with production settings on the tables in a directory.

Each query returns a summary of its operator's output, such as a checksum in place of each text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, crc32, lit, lower, lpad, sha2

from orderlake.llm.corpus import read_table
from orderlake.llm.cotraining import score_quality
from orderlake.llm.expressions import split_words
from orderlake.llm.line_dedup import dedup_lines
from orderlake.llm.mixing import MixPlan
from orderlake.llm.packing import pack_documents
from orderlake.llm.quality_rules import LINE_RULES, evaluate_documents
from orderlake.llm.sharding import assign_shards
from orderlake.llm.simhash import find_near_duplicate_groups
from orderlake.llm.substring_dedup import remove_repeats

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
NUM_SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)


def training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with at most two epochs per source."""
    return MixPlan(docs, SOURCE_WEIGHTS, volume=1.5, max_epochs=2)


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return sequences of up to 2,048 tokens with checksums. Every piece starts at offset 0."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_path, EOS_TOKEN_ID).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the power-of-two pieces of every document."""
    return training_sequences(read_table(spark, data_dir)).drop("ids")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of eight shards of nearly equal byte size."""
    return assign_shards(read_table(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        "size",
        crc32(_text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in documents with smaller ids, returning line counts and a text checksum."""
    checksum = sha2(_text_or_empty(), 256).alias("kept_sha256")
    return dedup_lines(read_table(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", checksum
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the quality rules."""
    return evaluate_documents(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
        *(f"n_{rule}_lines" for rule in LINE_RULES),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix samples from each document."""
    return training_mix(read_table(spark, data_dir)).usage()


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate passages of 20 or more words, returning word counts and a text checksum."""
    checksum = sha2(array_join(split_words(_text_or_empty()), " "), 256).alias(
        "kept_sha256"
    )
    cleaned = remove_repeats(read_table(spark, data_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", checksum)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-train classifiers on the labels and return each document's probability of high quality."""
    return score_quality(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))

"""Build training sequences from raw documents: clean, deduplicate, mix and pack.

Each stage consumes the previous stage's output, and all but the last return document rows.
Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``; set ``TOKENIZER_DIR`` to the
directory containing the tokenizer file.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.corpus import read_table
from orderlake.llm.line_dedup import dedup_lines
from orderlake.llm.quality_rules import filter_by_quality
from orderlake.llm.queries import training_mix, training_sequences
from orderlake.llm.simhash import drop_near_duplicates
from orderlake.scratch import stored
from orderlake.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules."""
    return filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping each only in the document with the smallest id."""
    return dedup_lines(docs, counts=False)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, in schedule order."""
    return training_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document in the mix into sequences with power-of-two lengths."""
    return training_sequences(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="a new folder for the sequences, one subfolder a length"
    )
    options = parser.parse_args()
    sequences = run(build_session("corpus-pipeline"), options.data_dir)
    sequences.write.partitionBy("length").parquet(options.output_dir)

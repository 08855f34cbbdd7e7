"""From raw documents to tokens: select good texts, remove copies and benchmark leaks, encode.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which `run` writes as Parquet
and reads again as the next stage's `docs`. All stages but the last return the columns of `docs`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pitchlens.llm import byte_pairs, decontamination, exact_dedup, quality, shingle_join
from pitchlens.llm.storage import read_table, staged


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that the rating model grades as toxic or low quality."""
    return quality.select_good(docs, quality.train(quality.rated_documents(docs, read_table(spark, tables_dir, "labels"))))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return shingle_join.drop_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each remaining document."""
    return byte_pairs.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE))


STAGES = [
    ("select quality", select_quality),
    ("drop copies", drop_copies),
    ("drop near copies", drop_near_copies),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

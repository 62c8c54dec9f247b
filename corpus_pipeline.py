"""Corpus pipeline: from raw documents to packed training sequences.

Every stage takes (spark, docs, root) and returns a DataFrame. Its result is
written before the next stage reads it, so each stage starts from stored rows
and a failure repeats one stage only. ``root`` holds the stored tables; the
classifier reads its labels there.

Stages work on rows: ids may be missing or occur twice, and further columns stay
with their rows. Missing and empty texts fail the quality rules. Of equal rows and
near copies one stays. An empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from epiframe.llm import packing, quality_classifier, quality_rules, similarity_join
from epiframe.session import run_folder
from epiframe.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the classifier, fitted to the labelled ones, rejects."""
    labels = read_table(spark, root, "labels")
    return quality_classifier.keep_good(docs, quality_classifier.fit(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return similarity_join.keep_one_per_class(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenizes and packs what is left."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the stored documents and returns the last result."""
    docs = read_table(spark, root, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns what the next one reads. All
but the last return documents with unchanged columns. ``folder`` holds the tables
the stages look up.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import line_dedup, mixing, near_duplicates, packing, quality_rules
from marketlens.llm.storage import rewritten


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, with cutoffs certified on the labels."""
    return quality_rules.accepted_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def cut_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that recur across documents; what has no line left stands elsewhere and goes."""
    rest = line_dedup.without_recurring_lines(docs).filter("text <> ''")
    if "n_chars" not in docs.columns:
        return rest
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.distinct_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of each source, some repeatedly, up to its target number of words."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and pack them into sequences; needs TOKENIZER_DIR."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", cut_recurring_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each stage written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = rewritten(stage(spark, docs, folder))
    return docs

"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes ``(spark, docs, tables_dir)``: the documents that the stage
before it kept, and the folder of input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.llm.exact_dedup import drop_copies
from feedlake.llm.mixing import mix_sources
from feedlake.llm.ngram_join import drop_near_duplicates
from feedlake.llm.packing import pack_documents
from feedlake.llm.staging import table, written
from feedlake.llm.toxicity import drop_toxic


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    return drop_toxic(docs, table(spark, tables_dir, "labels"))


def dedup_exact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_copies(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of documents that share most of their word n-grams."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, in random order."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of equal length."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("exact dedup", dedup_exact),
    ("near duplicates", dedup_near),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed sequences."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

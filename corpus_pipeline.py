"""Prepare a text corpus for training: drop low quality, keep one of each group of near duplicates, drop documents that
hold benchmark passages, and pack the rest into sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the last return rows of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostar.llm.common import stored
from aerostar.llm.decontaminate import drop_contaminated
from aerostar.llm.near_duplicates import keep_one_per_class
from aerostar.llm.packing import pack_documents
from aerostar.llm.quality import drop_low_quality


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each class of near duplicates."""
    return keep_one_per_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequence and place in it of every part of every document."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's rows are written before the next reads them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

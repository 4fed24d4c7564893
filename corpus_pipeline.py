"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, source)`` and returns the documents that it keeps, with the
same columns; the last one returns the packed pieces.  ``run`` stores every stage's result
in the cluster's shared folder before the next one starts, so a lost executor costs at most
the stage under way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadtime.llm import grades, minhash, packing, repeats, rules
from leadtime.llm.scratch import Scratch


def select_by_grade(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop the documents that the classifier, fitted on the folder's labels, rejects."""
    return grades.selected_documents(docs, spark.read.parquet(f"{source}/labels.parquet"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop the documents that fail the newest rule policy."""
    return rules.kept_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return minhash.distinct_documents(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts."""
    return repeats.without_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality classifier", select_by_grade),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the folder's documents."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, source), f"stage-{number}")
    return docs

"""A training corpus from raw documents, stage by stage.

Each stage reads what the one before it kept.  Run it with
``run(spark, folder)``, where ``folder`` holds documents.parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.llm.exact_dedup import drop_exact_duplicates
from sellerflow.llm.jaccard_join import drop_near_duplicates
from sellerflow.llm.language_id import held_out, known_language_documents, learn_languages
from sellerflow.llm.mixing import mixed_documents
from sellerflow.llm.packing import pack_documents
from sellerflow.session import stage_table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told."""
    return known_language_documents(docs, learn_languages(docs.where(~held_out(F.col("doc_id")))))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every token of the mix in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language identification", known_languages),
    ("exact deduplication", distinct_texts),
    ("near deduplication", distinct_contents),
    ("source mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

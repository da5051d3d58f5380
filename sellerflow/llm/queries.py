"""The text operators bound to a folder of tables: each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.llm.exact_dedup import exact_duplicates
from sellerflow.llm.jaccard_join import near_duplicates
from sellerflow.llm.language_id import held_out, identify_languages, learn_languages
from sellerflow.llm.mixing import mix_sources
from sellerflow.llm.packing import pack_documents
from sellerflow.llm.quality import document_statistics, learn_quality, score_quality
from sellerflow.llm.secrets import scan_secrets
from sellerflow.llm.token_files import read_token_files, token_checksums, write_token_files
from sellerflow.llm.warc import read_archives, write_archives
from sellerflow.session import shared_dir, stage_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by known shapes and by novelty."""
    return scan_secrets(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150 % of all words takes of each document."""
    return mix_sources(documents(spark, folder))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one of its equals that stays."""
    return exact_duplicates(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labels."""
    docs = documents(spark, folder)
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and returns each one's place in them, read back."""
    path = shared_dir(spark, "token-files")
    write_token_files(documents(spark, folder), path)
    return token_checksums(read_token_files(spark, path))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents connected by shingle overlap of 80 % or more."""
    return near_duplicates(documents(spark, folder))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as web archives with repeated payloads once, and lists them, read back."""
    path = shared_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archives(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sequences of at most 1024 tokens."""
    return pack_documents(documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    kept_back = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    statistics = stage_table(document_statistics(documents(spark, folder)), "text-statistics")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    model = learn_quality(statistics.where(~kept_back).join(labels, "doc_id"))
    return score_quality(statistics, model).select("doc_id", kept_back.alias("held_out"), "score", "predicted")

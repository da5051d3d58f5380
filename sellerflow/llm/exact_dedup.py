"""Exact duplicates by a 128-bit content hash, confirmed byte by byte.

Texts are equal when they are identical after each run of white space is
replaced by one blank.  Everything is built-in column expressions.

Grouping goes by hash *and* bytes: texts that share a hash but differ stay
apart, and since copies are merged before the shuffle, a text that holds a
third of all rows reaches its group as one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The same result in DuckDB's SQL, over a view named documents.
EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY text)
"""


def normalised(text: Column) -> Column:
    """``text`` with runs of white space as one blank; null counts as empty."""
    return F.coalesce(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), F.lit(""))


def exact_duplicates(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``, kept or not.

    Returns doc_id, keep_id (the smallest doc_id of the equal texts), group_size,
    kept and text_sha256 (of the normalised text).  Null texts are equal to empty
    ones.  Null ids come after all others.  Rows that repeat an id and its text
    count separately in group_size and share their fate.  Other columns are not
    read."""
    rows = docs.select("doc_id", normalised(F.col("text")).alias("text")).select(
        "doc_id", "text", F.unhex(content_hash(F.col("text"))).alias("hash")
    )
    groups = rows.groupBy("hash", "text").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    digest = F.sha2("text", 256).alias("text_sha256")
    # The digest tells groups of one hash apart without moving their bytes again.
    return (
        rows.select("doc_id", "hash", digest)
        .join(groups.select("hash", digest, "keep_id", "group_size"), ["hash", "text_sha256"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts, all columns as they were.

    Rows without an id are dropped, since nothing tells which of them stays."""
    kept = exact_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")

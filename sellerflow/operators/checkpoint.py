"""Processed-order checkpoint: what was handled, what is new, what to record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerflow.operators.dimensions import DEFAULT_RULES, SalesRules, region_of
from sellerflow.operators.sales import DailySales
from sellerflow.session import stage_table
from sellerflow.sinks.history import table_exists, within_days

CHECKPOINT_KEY = ["snapshot_date", "scope", "order_id"]


def scan_checkpoint(processed: DataFrame, scope: str | None = None, snapshot_date: str | None = None) -> DataFrame:
    """Distinct checkpointed (snapshot_date, scope, order_id) with the first mark time.

    Scope and date filters reach the Parquet scan (and partition pruning when
    the checkpoint table is partitioned by snapshot_date)."""
    p = processed
    if scope is not None:
        p = p.where(F.upper("scope") == F.lit(scope.upper()))
    if snapshot_date is not None:
        p = p.where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
    return p.groupBy(*CHECKPOINT_KEY).agg(F.min("processed_at").alias("first_processed_at"))


def unprocessed(occurrences: DataFrame, processed: DataFrame) -> DataFrame:
    """Occurrences whose (snapshot_date, scope, order id) is not checkpointed."""
    done = processed.select("snapshot_date", "scope", F.col("order_id").alias("amazon_order_id"))
    return occurrences.join(done, ["snapshot_date", "scope", "amazon_order_id"], "left_anti")


def unprocessed_orders(sales: DailySales, processed: DataFrame) -> DataFrame:
    return unprocessed(sales.listing.kept, processed).select(
        "scope", "snapshot_date", "page_no", "pos", "amazon_order_id", "marketplace_id")


def mark_processed(sales: DailySales, processed: DataFrame, processed_at, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """New checkpoint rows for the non-failed groups' orders not yet checkpointed."""
    new = unprocessed(sales.good_occurrences, processed).select(
        "snapshot_date", "scope", F.col("amazon_order_id").alias("order_id")).distinct()
    return new.select("snapshot_date", "scope", region_of(F.col("scope"), rules).alias("region"), "order_id",
                      F.lit(processed_at).cast("timestamp").alias("processed_at"))


def append_processed(sales: DailySales, processed: DataFrame, processed_at, table: str) -> DataFrame:
    """Append the rows of ``mark_processed`` that the Parquet folder ``table`` lacks; returns them.

    The table is partitioned by day, and only the days that are landed are read from it."""
    spark = sales.listing.kept.sparkSession
    if table_exists(spark, table):
        processed = processed.unionByName(spark.read.schema(processed.schema).parquet(table))
    processed = within_days(processed, sales.listing.attempts)
    new = stage_table(mark_processed(sales, processed, processed_at), "new-checkpoint-rows")
    new.hint("rebalance", "snapshot_date").write.mode("append").partitionBy("snapshot_date").parquet(table)
    return new


def new_facts(sales: DailySales, processed: DataFrame) -> DataFrame:
    """Order x ASIN facts of orders not yet checkpointed (non-failed groups)."""
    done = processed.select("snapshot_date", "scope", "order_id")
    return sales.fact_order_asin.join(done, CHECKPOINT_KEY, "left_anti")


# DuckDB statements of scan_checkpoint over the table registered by name.
SCAN_CHECKPOINT_SQL = """
SELECT snapshot_date, scope, order_id, timezone('UTC', min(processed_at)) AS first_processed_at
FROM processed_orders GROUP BY 1, 2, 3
"""

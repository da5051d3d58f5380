"""Checkpointed incremental job: new orders to order x ASIN facts, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.operators.checkpoint import CHECKPOINT_KEY, mark_processed, new_facts
from sellerflow.operators.sales import DailySales
from sellerflow.session import stage_table
from sellerflow.sinks.history import read_history, table_exists, within_days
from sellerflow.sources.tables import SCHEMAS


def checkpoint_table(spark: SparkSession, processed: DataFrame | None, out_dir: str) -> DataFrame:
    """The checkpoint as given, plus the rows this folder appended."""
    parts = [processed] if processed is not None else []
    own = f"{out_dir}/processed_orders"
    if table_exists(spark, own):
        parts.append(read_history(spark, own, SCHEMAS["processed_orders"]))
    if not parts:
        return spark.createDataFrame([], SCHEMAS["processed_orders"])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def incremental_sales_run(
    spark: SparkSession, sales: DailySales, processed: DataFrame | None, out_dir: str, processed_at, ingested_at
) -> DataFrame:
    """Append facts for unprocessed orders, then their checkpoint rows.

    Facts are appended before checkpoint rows, and an order counts as done only
    with its checkpoint row.  After a stop at any point the restart appends just
    the facts that are missing, then the checkpoint rows.  Landed pages are parsed once
    for both.  Of the checkpoint and the stored facts, only the days that are landed are read."""
    sales.materialize(with_raw=False)
    ckpt = within_days(checkpoint_table(spark, processed, out_dir), sales.listing.attempts)
    facts_path = f"{out_dir}/fact_sales_order_asin"
    facts = new_facts(sales, ckpt)
    if table_exists(spark, facts_path):
        stored = within_days(read_history(spark, facts_path), sales.listing.attempts)
        facts = facts.join(stored, [*CHECKPOINT_KEY, "marketplace_id", "asin"], "left_anti")
    facts = stage_table(facts, "stage-new-facts")
    stamped = facts.withColumn("ingested_at", F.date_trunc("second", F.lit(ingested_at).cast("timestamp")))
    stamped.hint("rebalance", "snapshot_date").write.mode("append").partitionBy("snapshot_date").parquet(facts_path)
    marks = mark_processed(sales, ckpt, processed_at)
    marks.hint("rebalance", "snapshot_date").write.mode("append").partitionBy("snapshot_date").parquet(
        f"{out_dir}/processed_orders")
    return facts

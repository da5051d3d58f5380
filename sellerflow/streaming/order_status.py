"""The newest known state of every order, kept current while listing pages land.

An order is listed by the day it was created and again by each day it changed, and pages
arrive in any order.  So each micro-batch first lands what its pages say, as narrow rows
without bodies, and then derives the states anew wherever something changed:

* ``listed/bucket=<b>/batch_id=<n>``: the orders that each successful attempt at a page lists;
* ``attempts/batch_id=<n>``: those attempts.  The newest at a page counts, and what only an
  older one listed is gone, so orders of replaced attempts are derived again too;
* ``order_status/bucket=<b>``: one row per order.

An order's id decides its bucket.  A batch rewrites the buckets of its orders and no others.
Replayed batches replace their own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.functions.responses import is_ok
from sellerflow.operators.orders import classify, drop_keyless, scan_order_bodies
from sellerflow.operators.pages import SLOT_COLS, counted_rows, page_attempts, settle_slots, with_inner
from sellerflow.sinks.history import table_exists
from sellerflow.sources.tables import SCHEMAS
from sellerflow.streaming.jobs import _replace_groups, _run_stream

ORDER = ["scope", "amazon_order_id", "marketplace_id"]
STATE = ["order_status", "sales_channel", "purchase_date", "last_update_date", "is_valid_sale"]
STATUS_SCHEMA = (
    "scope string, amazon_order_id string, marketplace_id string, order_status string, sales_channel string, "
    "purchase_date timestamp, last_update_date timestamp, is_valid_sale boolean, first_listed date, last_listed date"
)


def listed_orders(attempts: DataFrame) -> DataFrame:
    """The orders with both keys that each successful attempt lists, with their states."""
    pages = with_inner(attempts.where(is_ok(F.col("status"))))
    return classify(drop_keyless(scan_order_bodies(pages, keep=["source", "page_id"]))).select(
        "source", "page_id", "snapshot_date", "filter_mode", "page_no", "pos", *ORDER, *STATE)


def newest_states(listed: DataFrame) -> DataFrame:
    """One row per order: its state where it was updated last, and the first and last day that list it.

    Listings of equal age go to the one by change day, then to the later day and place."""
    age = F.struct("last_update_date", F.col("filter_mode") == "LastUpdated", "snapshot_date", "page_no", "pos")
    return listed.groupBy(*ORDER).agg(
        F.max_by(F.struct(*STATE), age).alias("state"), F.min("snapshot_date").alias("first_listed"),
        F.max("snapshot_date").alias("last_listed")).select(*ORDER, "state.*", "first_listed", "last_listed")


def streaming_order_status(
    spark: SparkSession, order_pages_path: str, out_dir: str, max_files_per_trigger: int | None = None, buckets: int = 16
) -> DataFrame:
    """Process the order pages that landed since the last call; returns the current row of every order.

    ``out_dir`` holds the stream's progress and tables, so a later call goes on where this
    one stopped.  ``buckets`` must stay as it was at the first call; choose it so that the
    orders of one bucket make files of a few hundred MB."""
    listed_path, attempts_path, status_path = (f"{out_dir}/{name}" for name in ("listed", "attempts", "order_status"))
    reader = spark.readStream.schema(SCHEMAS["order_pages"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    bucket = F.pmod(F.xxhash64("amazon_order_id"), F.lit(buckets)).cast("int")

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempts = page_attempts(order_pages=batch)

        def land(rows: DataFrame, path: str, *parts: str) -> DataFrame:
            rows = rows.withColumn("batch_id", F.lit(batch_id))
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts, "batch_id").parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        answered = attempts.where(is_ok(F.col("status"))).select(*SLOT_COLS, "page_id", "status", "fetched_at")
        answered = land(answered, attempts_path)
        listed = land(listed_orders(attempts).withColumn("bucket", bucket), listed_path, "bucket")
        slots = settle_slots(answered)
        # Pages asked for again: their older attempts may have listed other orders.
        key = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in SLOT_COLS]
        new = answered.where(F.col("batch_id") == batch_id).select(*key).distinct()
        again = slots.where("attempts > 1").select(*key).join(new, SLOT_COLS, "left_semi")
        replaced = answered.select(*key, "page_id").join(again, SLOT_COLS, "left_semi").select("source", "page_id")
        touched = listed.where(F.col("batch_id") == batch_id).select("bucket").union(
            listed.join(replaced, ["source", "page_id"], "left_semi").select("bucket")).distinct()
        numbers = [row.bucket for row in touched.collect()]  # at most ``buckets``
        if numbers:
            current = counted_rows(listed.where(F.col("bucket").isin(numbers)), slots, ["pos"])
            _replace_groups(newest_states(current).withColumn("bucket", bucket), touched, status_path, ["bucket"])

    _run_stream(spark, reader.parquet(order_pages_path), handle, f"{out_dir}/_stream_checkpoint")
    if not table_exists(spark, status_path):
        return spark.createDataFrame([], STATUS_SCHEMA)
    return spark.read.schema(f"{STATUS_SCHEMA}, bucket int").parquet(status_path).drop("bucket")

"""Structured Streaming jobs over landed page folders.

Pages are read as file streams in any arrival order and batch size.  Each
micro-batch (``foreachBatch``):

1. appends its rows to a landing table under
   ``snapshot_date=<d>/batch_id=<n>`` with dynamic partition overwrite, so a
   replayed batch replaces its own rows (exactly once, also after a restart
   from the stream checkpoint);
2. finds the groups the batch touched (a small distinct of its keys);
3. recomputes each touched group in full from the landing partitions of its
   day, so the work per batch follows the days it touched, not the whole
   history, and replaces that group's partition of the output table.

The output therefore holds one current version per key, and the final result
equals the batch job over the whole landed tables.  A group that fails the group
rule, for instance until its item pages arrive, has no rows in the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.operators.inventory import INVENTORY_COLS, StockRuns
from sellerflow.operators.sales import DAILY_AGG_COLS, DailySales
from sellerflow.session import stage_table
from sellerflow.sinks.history import empty_partition, table_exists
from sellerflow.sources.tables import SCHEMAS

G = ["scope", "snapshot_date"]

DAILY_AGG_SCHEMA = (
    "scope string, snapshot_date date, country_code string, marketplace_id string, orders_count bigint, "
    "units_sold bigint, filter_mode string, excluded_canceled_orders bigint, excluded_non_amazon_orders bigint"
)

LANDING_SCHEMA = (
    "source string, page_id bigint, scope string, snapshot_date date, filter_mode string, kind string, "
    "request_key string, page_no int, status int, fetched_at timestamp, body string"
)


STOCK_LANDING_SCHEMA = (
    "page_id bigint, kind string, scope string, request_key string, snapshot_date date, page_no int, status int, "
    "fetched_at timestamp, body string, batch_id bigint"
)

INVENTORY_SCHEMA = (
    "scope string, snapshot_date date, programme string, inv_pool string, page_no int, pos int, asin string, "
    "marketplace_id string, qty_available bigint, qty_inbound bigint, qty_reserved_total bigint, "
    "qty_reserved_customer_orders bigint, qty_reserved_effective bigint, raw_json string"
)


def _landing_rows(df: DataFrame, source: str) -> DataFrame:
    cols = set(df.columns)

    def c(name: str, dtype: str) -> F.Column:
        return F.col(name) if name in cols else F.lit(None).cast(dtype).alias(name)
    return df.select(
        F.lit(source).alias("source"), "page_id", "scope", "snapshot_date", c("filter_mode", "string"),
        c("kind", "string"), c("request_key", "string"), "page_no", "status", "fetched_at", "body")


def _back_to(landed: DataFrame, source: str, table: str) -> DataFrame:
    return landed.where(F.col("source") == F.lit(source)).select(*[f.name for f in SCHEMAS[table].fields])


def _landed(spark: SparkSession, path: str, schema: str, touched: DataFrame) -> DataFrame:
    """Landed pages of the touched groups; only the partitions of their days are read."""
    days = [row.snapshot_date for row in touched.select("snapshot_date").distinct().collect()]
    landed = spark.read.schema(schema).parquet(path).where(F.col("snapshot_date").isin(days))
    return landed.join(touched, G, "left_semi").drop("batch_id")


def _replace_groups(result: DataFrame, touched: DataFrame, path: str, keys: list[str] = G) -> None:
    """Put ``result`` in place of the touched groups; those without a row become empty."""
    result = stage_table(result, "stream-groups")
    (result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))
    spark = result.sparkSession
    if table_exists(spark, path):
        stored = spark.read.schema(result.schema).parquet(path)
        stale = stored.select(*keys).distinct().join(touched, keys, "left_semi").join(
            result.select(*keys).distinct(), keys, "left_anti")
        for row in stale.collect():
            empty_partition(spark, path, result.schema, **row.asDict())


def _run_stream(spark: SparkSession, stream: DataFrame, handler, checkpoint_location: str) -> None:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_location)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def streaming_daily_sales(
    spark: SparkSession, order_pages_path: str, item_pages_path: str, marketplaces: DataFrame, out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the daily aggregate of every touched (scope, snapshot_date) current
    as order and item pages land; returns the current output table."""
    landing_path = f"{out_dir}/landing"
    output_path = f"{out_dir}/orders_daily_agg"

    def read(path: str, table: str) -> DataFrame:
        r = spark.readStream.schema(SCHEMAS[table])
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.parquet(path)

    stream = _landing_rows(read(order_pages_path, "order_pages"), "order").unionByName(
        _landing_rows(read(item_pages_path, "item_pages"), "item"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date", "batch_id").parquet(landing_path))
        touched = batch.select(*G).distinct()
        landed = _landed(spark, landing_path, LANDING_SCHEMA + ", batch_id bigint", touched)
        sales = DailySales(_back_to(landed, "order", "order_pages"), _back_to(landed, "item", "item_pages"),
                           marketplaces)
        _replace_groups(sales.daily_agg, touched, output_path)

    _run_stream(spark, stream, handle, f"{out_dir}/_stream_checkpoint")
    if not table_exists(spark, output_path):
        return spark.createDataFrame([], DAILY_AGG_SCHEMA)
    return spark.read.schema(DAILY_AGG_SCHEMA).parquet(output_path).select(*DAILY_AGG_COLS)


def streaming_inventory(
    spark: SparkSession, stock_pages_path: str, pool_routes: DataFrame, out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the stock rows of every touched inventory run current as stock
    pages land; returns the current output table."""
    landing_path = f"{out_dir}/landing"
    output_path = f"{out_dir}/inventory"
    r = spark.readStream.schema(SCHEMAS["stock_pages"])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = r.parquet(stock_pages_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date", "batch_id").parquet(landing_path))
        touched = batch.select(*G).distinct()
        landed = _landed(spark, landing_path, STOCK_LANDING_SCHEMA, touched)
        _replace_groups(StockRuns(landed, pool_routes).records, touched, output_path)

    _run_stream(spark, stream, handle, f"{out_dir}/_stream_checkpoint")
    if not table_exists(spark, output_path):
        return spark.createDataFrame([], INVENTORY_SCHEMA)
    return spark.read.schema(INVENTORY_SCHEMA).parquet(output_path).select(*INVENTORY_COLS)

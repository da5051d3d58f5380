"""Explicit schemas and readers for every input table.

Nothing is inferred: each table is read with its declared schema so that a
file with a drifting schema fails loudly instead of changing results, and so
that Parquet column pruning and filter pushdown apply to the declared columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # configuration: marketplace -> scope, country, zone, currency
    "marketplaces": _schema(
        ("marketplace_id", S), ("scope", S), ("country", S), ("time_zone", S), ("currency", S)
    ),
    # configuration: which stock pools an inventory run of a scope reads
    "pool_routes": _schema(("scope", S), ("inv_pool", S), ("marketplace_id", S), ("programme", S)),
    # landed order-listing fetch attempts
    "order_pages": _schema(
        ("page_id", L), ("scope", S), ("snapshot_date", D), ("filter_mode", S),
        ("page_no", I), ("status", I), ("fetched_at", TS), ("body", S),
    ),
    # landed order-item fetch attempts; request_key is the order id
    "item_pages": _schema(
        ("page_id", L), ("scope", S), ("snapshot_date", D), ("request_key", S),
        ("page_no", I), ("status", I), ("fetched_at", TS), ("body", S),
    ),
    # landed stock fetch attempts; request_key is the pool
    "stock_pages": _schema(
        ("page_id", L), ("kind", S), ("scope", S), ("request_key", S), ("snapshot_date", D),
        ("page_no", I), ("status", I), ("fetched_at", TS), ("body", S),
    ),
    # published daily aggregates, append-only
    "agg_history": _schema(
        ("run_id", S), ("ingested_at", TS), ("snapshot_date", D), ("scope", S),
        ("country_code", S), ("marketplace_id", S), ("orders_count", L), ("units_sold", L),
        ("filter_mode", S), ("excluded_canceled_orders", L), ("excluded_non_amazon_orders", L),
    ),
    # published order-item rows, append-only
    "item_history": _schema(
        ("run_id", S), ("ingested_at", TS), ("snapshot_date", D), ("scope", S),
        ("amazon_order_id", S), ("asin", S), ("seller_sku", S), ("quantity_ordered", L),
        ("item_status", S), ("raw_json_str", S), ("country", S), ("marketplace_id", S),
    ),
    # published ASIN daily rows, append-only (written before excluded_non_amazon_orders existed)
    "asin_history": _schema(
        ("run_id", S), ("scope", S), ("snapshot_date", D), ("country", S), ("marketplace_id", S),
        ("asin", S), ("orders_count", L), ("units_sold", L), ("canceled_orders", L),
        ("ingested_at", TS),
    ),
    # published stock rows
    "fba_history": _schema(
        ("run_id", S), ("ingested_at", TS), ("snapshot_date", D), ("inv_pool", S), ("asin", S), ("marketplace_id", S),
        ("qty_available", L), ("qty_inbound", L), ("qty_reserved_total", L), ("qty_reserved_customer_orders", L),
        ("qty_reserved_effective", L), ("raw_json_str", S)
    ),
    "awd_history": _schema(
        ("run_id", S), ("ingested_at", TS), ("snapshot_date", D), ("inv_pool", S), ("asin", S), ("qty_available", L),
        ("qty_inbound", L), ("raw_json_str", S)
    ),
    # checkpoint of orders already handled
    "processed_orders": _schema(
        ("snapshot_date", D), ("scope", S), ("region", S), ("order_id", S), ("processed_at", TS)
    ),
}


# Landed page tables hold the JSON bodies that every job parses.
PAGE_TABLES = ("order_pages", "item_pages", "stock_pages")


# Optional session setting for page files that cannot be split (one row group
# each): the number of partitions to deal their pages to before parsing.
PAGE_PARTITIONS = "spark.sellerflow.pagePartitions"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    partitions = spark.conf.get(PAGE_PARTITIONS, None) if name in PAGE_TABLES else None
    return df.repartition(int(partitions)) if partitions else df


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

"""Correction of published days after orders changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerflow.operators.audits import row_differences
from sellerflow.operators.orders import G, OrderListing, classify
from sellerflow.operators.sales import DAILY_AGG_COLS, DailySales
from sellerflow.session import stage_table
from sellerflow.sinks.history import append_run, stamp


def restated_sales(order_pages: DataFrame, item_pages: DataFrame, marketplaces: DataFrame) -> tuple[DailySales, DailySales]:
    """The creation-day sales as first listed, and with each order's newest status and lines.

    The newest listing of an order may come from either kind of listing; its newest
    item page from any day.  Which groups fail is decided by the original pages."""
    sales = DailySales(order_pages, item_pages, marketplaces)
    order = ["scope", "amazon_order_id", "marketplace_id"]
    recency = F.struct(  # a null last_update_date sorts lowest
        "last_update_date", F.col("filter_mode") == "LastUpdated", "snapshot_date", "page_no", "pos")
    newest = OrderListing(order_pages, None).kept.groupBy(*order).agg(
        F.max_by(F.struct("order_status", "sales_channel"), recency).alias("newest"))

    counted = F.col("counted")
    pages = sales.items.fact_slots.where(F.col("settled") & counted["has_items_key"])
    fetched = pages.groupBy("scope", F.col("request_key").alias("amazon_order_id")).agg(
        F.max_by(F.struct(counted["lines"].alias("lines"), counted["net_units"].alias("net_units")),
                 F.struct(counted["fetched_at"], "page_id")).alias("fetched"))

    staged = stage_table(sales.occurrences.drop("raw_json"), "first-listed")
    sales.__dict__["occurrences"] = staged
    changed = (
        staged.drop("order_status", "sales_channel", "is_canceled", "is_non_amazon", "is_valid_sale", "lines", "units_sold")
        .join(newest, order, "left")
        .join(fetched, ["scope", "amazon_order_id"], "left")
        .select("*", "newest.*", F.coalesce("fetched.lines", F.lit(0)).cast("bigint").alias("lines"))
    )
    units = F.when(F.col("is_valid_sale"), F.coalesce("fetched.net_units", F.lit(0))).otherwise(0).cast("bigint")
    restated = DailySales(order_pages, item_pages, marketplaces)
    restated.__dict__["occurrences"] = classify(changed, sales.rules).withColumn("units_sold", units).select(*staged.columns)
    return sales, restated


def restate_late_changes(
    order_pages: DataFrame, item_pages: DataFrame, marketplaces: DataFrame, out_dir: str, run_id: str, ingested_at
) -> DataFrame:
    """Every day's aggregate after late changes, with the change in orders and units.

    Days on which any row differs are published to ``<out_dir>/orders_daily_agg`` as a new run."""
    sales, restated = restated_sales(order_pages, item_pages, marketplaces)
    before = stage_table(sales.daily_agg, "aggregate-before")
    after = stage_table(restated.daily_agg, "aggregate-after")
    changed = row_differences(before, after, DAILY_AGG_COLS).where("only_left > 0 OR only_right > 0")
    append_run(stamp(after.join(changed, G, "left_semi"), run_id, ingested_at), f"{out_dir}/orders_daily_agg", run_id)
    key = [*G, "country_code"]
    old = before.select(*key, F.col("orders_count").alias("old_orders"), F.col("units_sold").alias("old_units"))
    return after.join(old, key, "left").select(
        *[after[c] for c in DAILY_AGG_COLS],
        (F.col("orders_count") - F.coalesce("old_orders", F.lit(0))).alias("orders_change"),
        (F.col("units_sold") - F.coalesce("old_units", F.lit(0))).alias("units_change"))

"""The daily load end to end: compute, publish, refresh the serving views, check."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.operators import quality
from sellerflow.operators.sales import DAILY_AGG_COLS, DailySales
from sellerflow.operators.snapshots import latest_country, latest_total, publish_views
from sellerflow.plans.daily_sales import materialize, record_items_present, write_sales_snapshot
from sellerflow.session import stage_table
from sellerflow.sinks.history import conform, published_groups, read_newest_runs, read_runs

G = ["scope", "snapshot_date"]
# Published table -> the history that it continues.
HISTORIES = {"orders_daily_agg": "agg_history", "order_items_raw": "item_history", "sales_asin_daily": "asin_history"}


def landed_part(pages: DataFrame, scope: str | None = None, snapshot_date: str | None = None) -> DataFrame:
    """The pages of one scope (any case) and day; both filters reach the scan."""
    if scope is not None:
        pages = pages.where(F.col("scope") == scope.upper())
    if snapshot_date is not None:
        pages = pages.where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
    return pages


def continued(
    spark: SparkSession, histories: dict[str, DataFrame], out_dir: str, tables: dict[str, str] = HISTORIES,
    read: Callable[[SparkSession, str], DataFrame | None] = read_runs,
) -> dict[str, DataFrame]:
    """The histories with what ``read`` finds in the tables in ``out_dir``; columns they lack are left out."""
    found = dict(histories)
    for table, history in tables.items():
        own = read(spark, f"{out_dir}/{table}")
        if own is not None:
            found[history] = found[history].unionByName(conform(own, found[history].schema)[0])
    return found


def publish(
    spark: SparkSession, order_pages: DataFrame, item_pages: DataFrame, marketplaces: DataFrame,
    histories: dict[str, DataFrame], out_dir: str, run_id: str, ingested_at: dt.datetime,
    scope: str | None, snapshot_date: str | None, filter_mode: str,
) -> tuple[DailySales, DataFrame]:
    """Checks the run's parameters, then publishes every group that does not fail.

    Returns the run's sales and the rows written per group and table."""
    if scope is not None and marketplaces.where(F.upper("scope") == scope.upper()).isEmpty():
        raise ValueError(f"unknown scope: {scope!r}")
    loads = {name: history.select("ingested_at") for name, history in histories.items()}
    for table, name in HISTORIES.items():
        loads[name] = loads[name].unionByName(published_groups(spark, f"{out_dir}/{table}").select("ingested_at"))
    for name, times in loads.items():
        newest = times.agg(F.max("ingested_at").cast("string")).first()[0]
        if newest is not None and newest >= str(ingested_at):
            raise ValueError(f"ingested_at {ingested_at} is not later than the newest load of {name}, {newest}")
    sales = DailySales(landed_part(order_pages, scope, snapshot_date), landed_part(item_pages, scope, snapshot_date),
                       marketplaces, filter_mode)
    materialize(spark, sales)
    return sales, write_sales_snapshot(spark, sales, out_dir, run_id, ingested_at)


def publish_and_validate(
    spark: SparkSession, order_pages: DataFrame, item_pages: DataFrame, marketplaces: DataFrame,
    histories: dict[str, DataFrame], out_dir: str, run_id: str, ingested_at: dt.datetime,
    scope: str | None = None, snapshot_date: str | None = None,
) -> DataFrame:
    """Publishes every group that does not fail and checks the histories as they are then.

    ``histories`` holds agg_history, item_history and asin_history, which the tables in
    ``out_dir`` continue.  ``ingested_at`` must be later than all of them, or the checks
    would judge an older load.  Returns a 'load' row per group of the run and the load
    checks of each published one."""
    sales, written = publish(spark, order_pages, item_pages, marketplaces, histories, out_dir, run_id, ingested_at,
                             scope, snapshot_date, "Created")
    published = continued(spark, histories, out_dir)["agg_history"]
    newest = continued(spark, histories, out_dir, read=read_newest_runs)
    publish_views(spark, published)
    rows = written.where("table_name = 'orders_daily_agg'").select(*G, F.col("rows_written").alias("observed"))
    load = stage_table(
        sales.groups.join(rows, G, "left").select(
            *G, F.lit("load").alias("check_name"), F.when(F.col("failed"), "FAIL").otherwise("PASS").alias("result"),
            F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed")),
        "load-results")
    checks = quality.load_validation(published, newest["item_history"], newest["asin_history"])
    return load.unionByName(checks.join(load.where("result = 'PASS'").select(*G), G, "left_semi").select(*load.columns))


def publish_late_changes(
    spark: SparkSession, order_pages: DataFrame, item_pages: DataFrame, marketplaces: DataFrame,
    histories: dict[str, DataFrame], out_dir: str, run_id: str, ingested_at: dt.datetime,
    scope: str | None = None, snapshot_date: str | None = None,
) -> DataFrame:
    """Publishes each day's sales from the orders updated on it, beside the figures served before.

    Parameters as for ``publish_and_validate``.  Groups with valid orders but no item lines
    are reported in ``<out_dir>/items_present``.  Returns the published daily rows with
    orders_before and units_before, which the serving views gave for the same day and
    country; NULL if they had no such row."""
    before = continued(spark, histories, out_dir)["agg_history"]
    served = latest_country(before).unionByName(latest_total(before)).select(
        *G, F.col("country").alias("country_code"), "marketplace_id",
        F.col("orders_count").alias("orders_before"), F.col("units_sold").alias("units_before"))
    served = stage_table(served, "served-before")
    sales, _ = publish(spark, order_pages, item_pages, marketplaces, histories, out_dir, run_id, ingested_at,
                       scope, snapshot_date, "LastUpdated")
    record_items_present(sales, out_dir, run_id, ingested_at)
    publish_views(spark, continued(spark, histories, out_dir)["agg_history"])
    return sales.daily_agg.join(served, [*G, "country_code", "marketplace_id"], "left").select(
        *DAILY_AGG_COLS, "orders_before", "units_before")

"""What changed each ASIN's stock between two inventory runs beside its sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerflow.operators.inventory import RUN, StockRuns
from sellerflow.operators.sales import DailySales
from sellerflow.operators.stock_cover import known_days, landed_pools, units_per_day
from sellerflow.session import stage_table


def stock_movements(stock: StockRuns, sales: DailySales, pools: dict[str, str] | None = None) -> DataFrame:
    """Per pool, ASIN and interval between two fully landed runs: stock at both ends, units
    sold from the first day up to the last (exclusive), and the change that sales don't explain.

    A positive ``other_change`` is stock received or returned, a negative one stock lost
    or moved away.  Sales of days without a published aggregate are unknown and end up in
    it as well; ``days_unknown`` counts them.  Stock reserved for customers counts as sold."""
    runs = Window.partitionBy("scope", "inv_pool").orderBy("snapshot_date")
    interval = ["scope", "inv_pool", "previous_date", "snapshot_date"]
    # A row per run and pool: small beside the records and sales that meet it by equality.
    intervals = stage_table(
        landed_pools(stock, pools).withColumn("previous_date", F.lag("snapshot_date").over(runs))
        .where("previous_date IS NOT NULL").select(*interval), "stock-intervals")

    level = F.col("qty_available") + F.col("qty_reserved_effective")
    records = stock.fba.where(F.col("asin") != "").groupBy(*RUN, "inv_pool", "asin").agg(F.sum(level).alias("level"))
    records = records.withColumnRenamed("snapshot_date", "counted_on")
    ends = intervals.select(*interval, F.explode(F.array("previous_date", "snapshot_date")).alias("counted_on"))
    at = lambda end: F.when(F.col("counted_on") == F.col(end), F.col("level")).otherwise(0)
    counted = records.join(ends, ["scope", "inv_pool", "counted_on"]).select(
        *interval, "asin", at("previous_date").alias("before"), at("snapshot_date").alias("after"), F.lit(0).alias("units"))

    last = F.date_sub("snapshot_date", 1)
    days = intervals.select(*interval, F.explode(F.sequence("previous_date", last)).alias("sold_on"))
    sold = units_per_day(sales).where("units > 0").join(days, ["scope", "sold_on"]).select(
        *interval, "asin", F.lit(0).alias("before"), F.lit(0).alias("after"), "units")
    unknown = days.join(known_days(sales), ["scope", "sold_on"], "left_anti").groupBy(*interval).agg(
        F.count(F.lit(1)).alias("days_unknown"))

    total = lambda name, alias: F.sum(name).cast("bigint").alias(alias)
    rows = counted.unionByName(sold).groupBy(*interval, "asin").agg(
        total("before", "stock_before"), total("after", "stock_after"), total("units", "units_sold"))
    return rows.join(unknown, interval, "left").select(
        "scope", "inv_pool", "asin", "previous_date", "snapshot_date", "stock_before", "stock_after", "units_sold",
        F.coalesce("days_unknown", F.lit(0)).cast("bigint").alias("days_unknown"),
        (F.col("stock_after") - F.col("stock_before") + F.col("units_sold")).alias("other_change"))

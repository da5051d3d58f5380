"""How many days the stock of each pool lasts at the recent rate of sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerflow.operators.inventory import RUN, StockRuns
from sellerflow.operators.sales import DailySales

# The pool that supplies each scope; its stock is read from that scope's own run.
SUPPLYING_POOLS = {"EU": "DE", "UK": "UK", "NA": "US"}

STOCK = ["qty_available", "qty_inbound", "qty_reserved_effective"]


def landed_pools(stock: StockRuns, pools: dict[str, str] | None = None) -> DataFrame:
    """scope, snapshot_date and inv_pool of each run that landed its scope's supplying pool in full."""
    supplied = [F.struct(F.lit(s).alias("scope"), F.lit(p).alias("inv_pool")) for s, p in (pools or SUPPLYING_POOLS).items()]
    return (
        stock.slots.where("kind = 'fba'")
        .groupBy(*RUN, F.col("request_key").alias("inv_pool"))
        .agg(F.min("settled").alias("complete"))
        .where(F.col("complete") & F.struct("scope", "inv_pool").isin(supplied))
        .select(*RUN, "inv_pool")
    )


def known_days(sales: DailySales) -> DataFrame:
    """scope and sold_on of the days whose sales are known."""
    return sales.daily_agg.select("scope", F.col("snapshot_date").alias("sold_on")).distinct()


def units_per_day(sales: DailySales) -> DataFrame:
    """Units sold per scope, day (sold_on) and ASIN, in all countries together."""
    return sales.sales_asin_daily.where(F.col("asin") != "").groupBy(
        "scope", F.col("snapshot_date").alias("sold_on"), "asin").agg(F.sum("units_sold").alias("units"))


def stock_cover(
    stock: StockRuns, sales: DailySales, days: int = 28, pools: dict[str, str] | None = None
) -> DataFrame:
    """Per fully landed run, pool and ASIN: stock, units sold in the ``days`` dates before
    the run, and how long the available stock lasts at that rate.

    Dates without a published aggregate are unknown, not days without sales, so the rate
    counts only ``days_known``.  An ASIN needs a stock record or sold units to appear."""
    key = [*RUN, "inv_pool"]
    landed = landed_pools(stock, pools)
    named = F.col("asin") != ""
    records = stock.fba.where(named).join(landed, key, "left_semi").groupBy(*key, "asin").agg(
        *[F.sum(c).alias(c) for c in STOCK])

    # Each run meets the dates of its window by equality, so no range join is needed.
    first, last = F.date_sub("snapshot_date", days), F.date_sub("snapshot_date", 1)
    window = landed.select(*key, F.explode(F.sequence(first, last)).alias("sold_on"))
    days_known = window.join(known_days(sales), ["scope", "sold_on"]).groupBy(*key).agg(F.count(F.lit(1)).alias("days_known"))
    sold = units_per_day(sales).where("units > 0").join(window, ["scope", "sold_on"]).groupBy(*key, "asin").agg(
        F.sum("units").alias("units_sold"))

    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    rows = records.join(sold, [*key, "asin"], "full").join(days_known, key, "left").select(
        *key, "asin", *[zero(c).alias(c) for c in [*STOCK, "units_sold", "days_known"]])
    cover = F.when(F.col("units_sold") != 0,
                   F.col("qty_available").cast("double") * F.col("days_known") / F.col("units_sold"))
    return rows.withColumn("days_of_cover", cover)

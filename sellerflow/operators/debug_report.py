"""The debug response of a sales run, as one row per entry of each of its sections.

A group's report is as long as its listing, so entries stay rows: nothing is
capped or gathered.  Only the order samples are a fixed number per group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerflow.operators import listing_reports as LR
from sellerflow.operators import run_reports as RR
from sellerflow.operators.sales import DailySales

G = ["scope", "snapshot_date"]


def debug_order_counts(sales: DailySales) -> DataFrame:
    """Orders parsed, per status, per marketplace before exclusions, and left after them.

    One row per group (failed ones included), section and name."""
    kept = sales.listing.kept

    def section(label: str, rows: DataFrame, name, value) -> DataFrame:
        return rows.select(*G, F.lit(label).alias("section"), name.alias("name"), value.cast("bigint").alias("value"))

    total, n = F.lit("total"), F.count(F.lit(1)).alias("n")
    parsed = sales.listing.groups.select(*G).join(kept.groupBy(*G).agg(n), G, "left")
    country_rows = sales.daily_agg.where(F.col("marketplace_id") != F.lit(sales.rules.total_marketplace))
    return reduce(DataFrame.unionByName, [
        section("parsed_orders", parsed, total, F.coalesce("n", F.lit(0))),
        section("parsed_status", LR.status_breakdown(sales.listing), F.col("status"), F.col("occurrences")),
        section("agg_pre", kept.groupBy(*G, "marketplace_id").agg(n), F.col("marketplace_id"), F.col("n")),
        section("agg_post", country_rows.groupBy(*G).agg(F.sum("orders_count").alias("n")), total, F.col("n")),
    ])


def run_debug_report(sales: DailySales, sample_orders: int = 5) -> DataFrame:
    """scope, snapshot_date, section, name and entry (JSON) of a run's debug report.

    Sections: totals, order_counts, page_profiles (every page), order_items_sample
    (the first ``sample_orders`` orders) and order_items_by_country."""

    def section(label: str, rows: DataFrame, name) -> DataFrame:
        entry = F.to_json(F.struct(*[c for c in rows.columns if c not in G]))
        return rows.select(*G, F.lit(label).alias("section"), name.cast("string").alias("name"), entry.alias("entry"))

    first = Window.partitionBy(*G).orderBy("page_no", "pos")
    samples = sales.occurrences.select(
        *G, F.row_number().over(first).alias("rank"), "amazon_order_id", "marketplace_id", "country", "order_status",
        "item_page_state", F.col("counted_status").alias("items_status"), F.col("lines").alias("items_len"), "units_sold",
    ).where(F.col("rank") <= sample_orders)
    counts = debug_order_counts(sales)
    return reduce(DataFrame.unionByName, [
        section("totals", RR.run_summary(sales), F.lit("total")),
        section("order_counts", counts, F.concat_ws(":", "section", "name")),
        section("page_profiles", LR.page_profile(sales.listing, compact=True), F.col("page_no")),
        section("order_items_sample", samples, F.col("rank")),
        section("order_items_by_country", RR.item_stats_by_country(sales), F.col("country")),
    ])

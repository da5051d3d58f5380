"""Listing-level reports: counters, status mix, caps, samples and late changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerflow.functions.time import day_window
from sellerflow.operators.dimensions import DEFAULT_RULES, SalesRules, dimension
from sellerflow.operators.orders import G, OrderListing, canceled_flag, has_keys, status_label
from sellerflow.operators.pages import profile_columns, with_inner


def ingest_counters(listing: OrderListing, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Per listed G: settled and failed page slots, raw, raw canceled and kept orders."""
    pages = listing.slots.groupBy(*G).agg(
        F.count_if("settled").cast("bigint").alias("pages"),
        F.count_if(~F.col("settled")).cast("bigint").alias("failed_pages"))
    occ = listing.occurrences.groupBy(*G).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders_raw_total"),
        F.count_if(F.coalesce(canceled_flag(F.col("order_status"), rules), F.lit(False))).cast("bigint")
        .alias("orders_canceled_raw"),
        F.count_if(has_keys()).cast("bigint").alias("orders_kept"))
    return pages.join(occ, G, "left").select(
        *G, "pages", "failed_pages",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["orders_raw_total", "orders_canceled_raw", "orders_kept"]])


def status_breakdown(listing: OrderListing) -> DataFrame:
    """Kept occurrences per trimmed status (case kept; blank is UNKNOWN)."""
    return listing.kept.groupBy(*G, status_label(F.col("order_status")).alias("status")).agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrences"))


def page_profile(listing: OrderListing, compact: bool = True) -> DataFrame:
    """Per page slot: the counted attempt, or the latest attempt of a failed slot, profiled.

    Attempts are profiled where they are read; their bodies are not shuffled."""
    profiled = with_inner(listing.attempts).select(
        "scope", "snapshot_date", "page_no", "page_id", "status", *profile_columns(F.col("inner"), F.col("body"), compact))
    shown = listing.slots.select(F.when(F.col("settled"), F.col("page_id")).otherwise(F.col("latest_page_id")).alias("page_id"))
    return profiled.join(shown, "page_id", "left_semi").dropDuplicates(["page_id"]).select(*profiled.columns)


def cap_orders(listing: OrderListing, max_pages: int = 50, max_orders: int = 5000) -> DataFrame:
    """The first ``max_pages`` settled pages and first ``max_orders`` kept orders
    of each listed G, in arrival order.

    Both rankings are ``row_number() <= k`` filters, which Spark plans with a
    per-task group limit before the shuffle, so a large G sends at most k rows
    per task."""
    w_pages = Window.partitionBy(*G).orderBy("page_no")
    used = listing.slots.where("settled").select(*G, "page_no").withColumn(
        "_page_rank", F.row_number().over(w_pages)).where(F.col("_page_rank") <= max_pages).drop("_page_rank")
    raw = listing.occurrences.join(used, [*G, "page_no"], "left_semi").groupBy(*G).agg(
        F.count(F.lit(1)).cast("bigint").alias("raw_orders_on_used_pages"))
    kept = listing.kept.join(used, [*G, "page_no"], "left_semi")
    w = Window.partitionBy(*G).orderBy("page_no", "pos")
    ranked = kept.select(*G, "page_no", "pos", "amazon_order_id", F.row_number().over(w).alias("rank")).where(
        F.col("rank") <= max_orders)
    return ranked.join(raw, G, "inner").select(
        *G, "page_no", "pos", "amazon_order_id", F.col("rank").cast("int").alias("rank"), "raw_orders_on_used_pages")


def sample_orders(listing: OrderListing, n: int = 5) -> DataFrame:
    """The kept-order count and the first ``n`` kept orders of each listed G."""
    counts = listing.kept.groupBy(*G).agg(F.count(F.lit(1)).cast("bigint").alias("order_count"))
    w = Window.partitionBy(*G).orderBy("page_no", "pos")
    first = listing.kept.select(*G, "amazon_order_id", "order_status", "raw_json",
                                F.row_number().over(w).alias("rank")).where(F.col("rank") <= n)
    return first.join(counts, G, "inner").select(
        *G, F.col("rank").cast("int").alias("rank"), "order_count", "amazon_order_id", "order_status", "raw_json")


def late_status_changes(created: OrderListing, updated: OrderListing, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Orders whose late-change listing shows a different status than their last
    creation-day listing."""
    key = ["scope", "amazon_order_id", "marketplace_id"]
    c = created.kept.groupBy(*key).agg(
        F.max_by(F.struct(F.col("snapshot_date").alias("d"), F.col("order_status").alias("s")),
                 F.struct("snapshot_date", "page_no", "pos")).alias("c"))
    u = updated.kept.groupBy(*key, "snapshot_date").agg(
        F.max_by("order_status", F.struct("page_no", "pos")).alias("updated_status"))
    j = c.join(u, key, "inner").where(F.col("c.s") != F.col("updated_status"))
    new_c = F.coalesce(canceled_flag(F.col("updated_status"), rules), F.lit(False))
    old_c = F.coalesce(canceled_flag(F.col("c.s"), rules), F.lit(False))
    return j.select(
        *key, F.col("c.d").alias("created_snapshot_date"), F.col("c.s").alias("created_status"),
        F.col("snapshot_date").alias("updated_snapshot_date"), "updated_status",
        (new_c & ~old_c).alias("became_canceled"))


def mode_family_is_last(mode: F.Column) -> F.Column:
    return F.lower(mode).startswith("last")


def filter_time_window(
    listing_all: OrderListing, zones: DataFrame, mode: str = "Created", start: str | None = None, end: str | None = None
) -> DataFrame:
    """Kept occurrences (all listings) whose creation or last-update time lies in
    [start, end), by default the local day of the row's scope and date."""
    last = mode.lower().startswith("last")
    occ = listing_all.kept.join(dimension(zones), "scope", "left")
    zone = F.coalesce(F.col("time_zone"), F.lit("UTC"))
    d_start, d_end = day_window(F.col("snapshot_date"), zone)
    lo = F.lit(start).cast("timestamp") if start is not None else d_start
    hi = F.lit(end).cast("timestamp") if end is not None else d_end
    t = F.col("last_update_date") if last else F.col("purchase_date")
    in_family = mode_family_is_last(F.col("filter_mode")) == F.lit(last)
    return occ.where(t.isNotNull() & (t >= lo) & (t < hi)).select(
        "scope", "snapshot_date", "filter_mode", "page_no", "pos", "amazon_order_id", t.alias("event_time"),
        in_family.alias("in_mode_listing"))


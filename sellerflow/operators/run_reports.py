"""Per-run diagnostics and the checks made before a sales run publishes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerflow.functions.responses import error_message, is_ok
from sellerflow.functions.time import day_window, iso_z
from sellerflow.operators.dimensions import dimension, scope_zones
from sellerflow.operators.items import ABSENT, FAILED, MISSING_KEY, OK
from sellerflow.operators.listing_reports import ingest_counters
from sellerflow.operators.sales import DailySales, arrival_rank

G = ["scope", "snapshot_date"]
SALES_TABLES = ["orders_raw", "order_items_raw", "sales_asin_daily", "orders_daily_agg"]

# first_error texts for item pages that are not 'ok'
MISSING_KEY_ERROR = "OrderItems missing in response payload"
ABSENT_ERROR = "item page absent"


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def item_failure_messages(sales: DailySales) -> DataFrame:
    """Per order whose item slot never settled: the latest attempt's error message.

    Only failed attempts are read, and their messages made before any shuffle."""
    items = sales.items
    failed = items.attempts.where(~is_ok(F.col("status"))).select(
        "scope", "snapshot_date", F.col("request_key").alias("amazon_order_id"), "page_id", "fetched_at",
        error_message(F.col("status"), F.col("body")).alias("message"))
    latest = items.slots.where(~F.col("settled")).select(F.col("latest_page_id").alias("page_id"))
    return failed.join(latest, "page_id", "left_semi").groupBy("scope", "snapshot_date", "amazon_order_id").agg(
        F.max_by("message", F.struct("fetched_at", "page_id")).alias("failed_message"))


def item_stats_by_country(sales: DailySales) -> DataFrame:
    """Per G (failed ones included) and country: orders, lines, valid units,
    first error, last status and the local-day window."""
    occ = sales.occurrences.withColumn("_rank", arrival_rank())
    msgs = item_failure_messages(sales)
    occ = occ.join(msgs, ["scope", "snapshot_date", "amazon_order_id"], "left")
    err = (F.when(F.col("item_page_state") == F.lit(MISSING_KEY), F.lit(MISSING_KEY_ERROR))
           .when(F.col("item_page_state") == F.lit(FAILED), F.col("failed_message"))
           .when(F.col("item_page_state") == F.lit(ABSENT), F.lit(ABSENT_ERROR)))
    agg = occ.groupBy(*G, "country").agg(
        F.min_by("marketplace_id", "_rank").alias("first_marketplace"),
        F.count(F.lit(1)).cast("bigint").alias("orders_in_batch"),
        F.sum("lines").cast("bigint").alias("items_fetched"),
        F.sum("units_sold").cast("bigint").alias("items_after_filter"),
        F.min_by(err, F.when(F.col("item_page_state") != F.lit(OK), F.col("_rank"))).alias("first_error"),
        F.max_by("counted_status", F.when(F.col("counted_status").isNotNull(), F.col("_rank"))).alias("last_status"),
    )
    dim = dimension(sales.marketplaces.select("scope", "country", F.col("marketplace_id").alias("configured")))
    configured = sales.listing.groups.select(*G).join(dim, "scope", "inner").select(*G, "country", "configured")
    rows = configured.join(agg, [*G, "country"], "full")
    zones = dimension(scope_zones(sales.marketplaces))
    rows = rows.join(zones, "scope", "left")
    start, end = day_window(F.col("snapshot_date"), F.coalesce("time_zone", F.lit("UTC")))
    return rows.select(
        *G, "country", F.coalesce("configured", "first_marketplace").alias("marketplace_id"),
        _zero("orders_in_batch").alias("orders_in_batch"), _zero("items_fetched").alias("items_fetched"),
        _zero("items_after_filter").alias("items_after_filter"), "first_error",
        F.col("last_status").cast("int").alias("last_status"),
        iso_z(start).alias("window_start"), iso_z(end).alias("window_end"),
    )


def group_row_counts(sales: DailySales) -> DataFrame:
    """Per non-failed G: rows each of the four sales tables gets."""
    occ = sales.good_occurrences.groupBy(*G).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders_raw"), F.sum("lines").cast("bigint").alias("order_items_raw"))
    asin = sales.sales_asin_daily.groupBy(*G).agg(F.count(F.lit(1)).cast("bigint").alias("sales_asin_daily"))
    daily = sales.daily_agg.groupBy(*G).agg(F.count(F.lit(1)).cast("bigint").alias("orders_daily_agg"))
    return sales.good_groups.join(occ, G, "left").join(asin, G, "left").join(daily, G, "left").select(
        *G, *[_zero(t).alias(t) for t in SALES_TABLES])


def written_row_counts(written: DataFrame) -> DataFrame:
    """``group_row_counts`` from the rows that ``write_sales_snapshot`` wrote."""
    return written.groupBy(*G).agg(*[
        F.sum(F.when(F.col("table_name") == t, F.col("rows_written")).otherwise(0)).cast("bigint").alias(t) for t in SALES_TABLES])


def run_summary(sales: DailySales, counts: DataFrame | None = None) -> DataFrame:
    """One row per G of the run (failed included): totals, breakdown, row counts, status.

    ``counts`` are those of the rows written, if the run wrote any; else the rows are counted."""
    totals = sales.scope_totals
    counters = ingest_counters(sales.listing).select(*G, "orders_raw_total", "orders_kept")
    entry = F.struct(F.col("country_code").alias("k"), F.struct(
        "marketplace_id", "orders_count", "units_sold").alias("v"))
    breakdown = sales.daily_agg.where(F.col("marketplace_id") != F.lit(sales.rules.total_marketplace)).groupBy(*G).agg(
        F.map_from_entries(F.collect_list(entry)).alias("breakdown"))
    counts = counts if counts is not None else group_row_counts(sales)
    empty_map = F.create_map().cast("map<string,struct<marketplace_id:string,orders_count:bigint,units_sold:bigint>>")
    j = (sales.groups.join(totals, G, "left").join(counters, G, "left").join(breakdown, G, "left")
         .join(counts, G, "left"))
    status = (F.when(F.col("failed"), F.lit("failed"))
              .when((F.col("orders_count") > 0) & (_zero("order_items_raw") == 0), F.lit("ORDER_ITEMS_EMPTY"))
              .otherwise(F.lit("ok")))
    return j.select(
        *G, "orders_count", "units_sold", "canceled_orders", "excluded_non_amazon_orders",
        _zero("orders_raw_total").alias("orders_raw_total"), _zero("orders_kept").alias("orders_kept"),
        F.coalesce("breakdown", empty_map).alias("breakdown"),
        _zero("orders_raw").alias("orders_rows_count"), _zero("order_items_raw").alias("items_rows_count"),
        _zero("sales_asin_daily").alias("asin_rows_count"), status.alias("status"),
    )


def rejected_item_rows(sales: DailySales) -> DataFrame:
    """order_items_raw lines whose QuantityOrdered cannot take BIGINT."""
    return sales.order_items_raw.where("quantity_unreadable").select(
        "scope", "snapshot_date", "page_no", "pos", "line_no", "amazon_order_id", "quantity_ordered_raw",
        F.concat(F.lit("quantity_ordered: "), F.col("quantity_ordered_raw")).alias("error"), "raw_json_str")


def rejected_rows_report(sales: DailySales, rejected: DataFrame | None = None) -> DataFrame:
    """Per non-failed G and sales table: rows, rejected rows and up to 3 sample errors."""
    rejected = rejected if rejected is not None else rejected_item_rows(sales)
    w = Window.partitionBy(*G).orderBy("page_no", "pos", "line_no")
    firsts = rejected.select(*G, "page_no", "pos", "line_no", "error", F.row_number().over(w).alias("_rn")).where(
        F.col("_rn") <= 3)
    samples = firsts.groupBy(*G).agg(F.sort_array(F.collect_list(F.struct("_rn", "error"))).alias("_s")).select(
        *G, F.transform("_s", lambda x: x["error"]).alias("sample_errors"))
    n_rej = rejected.groupBy(*G).agg(F.count(F.lit(1)).cast("bigint").alias("rows_rejected"))
    counts = group_row_counts(sales)
    per_table = counts.select(*G, F.explode(F.array(*[
        F.struct(F.lit(t).alias("table_name"), F.col(t).alias("rows_total")) for t in SALES_TABLES])).alias("t"))
    per_table = per_table.select(*G, "t.table_name", "t.rows_total")
    items = F.col("table_name") == F.lit("order_items_raw")
    j = per_table.join(n_rej, G, "left").join(samples, G, "left")
    return j.select(
        *G, "table_name", "rows_total",
        F.when(items, _zero("rows_rejected")).otherwise(F.lit(0).cast("bigint")).alias("rows_rejected"),
        F.when(items & F.col("sample_errors").isNotNull(), F.col("sample_errors"))
        .otherwise(F.array().cast("array<string>")).alias("sample_errors"),
        F.lit(False).alias("total_row_failed"),
    )


def check_items_present(sales: DailySales, dry: bool = False) -> DataFrame:
    """Per non-failed G: valid orders found but no item rows produced?"""
    counts = sales.good_occurrences.groupBy(*G).agg(F.sum("lines").alias("items_rows_count"))
    counts = sales.good_groups.join(counts, G, "left").select(*G, _zero("items_rows_count").alias("items_rows_count"))
    j = sales.scope_totals.select(*G, "orders_count").join(counts, G, "inner")
    bad = (F.col("orders_count") > 0) & (F.col("items_rows_count") == 0) & F.lit(not dry)
    status = F.when(bad, F.lit("ORDER_ITEMS_EMPTY")).otherwise(F.lit("ok"))
    return j.select(*G, "orders_count", "items_rows_count", status.alias("status"), (status == "ok").alias("passed"))


def check_item_payloads(sales: DailySales) -> DataFrame:
    """Kept orders whose item page failed, is absent, or lacks OrderItems."""
    bad = sales.occurrences.where(F.col("item_page_state") != F.lit(OK))
    return bad.groupBy(*G, "amazon_order_id").agg(
        F.max("item_page_state").alias("state"), F.max("last_status").cast("int").alias("last_status"))


def item_line_units(sales: DailySales) -> DataFrame:
    """Per G: net units summed from the item lines of its valid occurrences."""
    valid = sales.occurrences.where("is_valid_sale").groupBy(*G, F.col("amazon_order_id").alias("request_key")).agg(
        F.count(F.lit(1)).alias("listed"))
    lines = sales.items.lines.groupBy(*G, "request_key").agg(F.sum("net_units").alias("units"))
    return valid.join(lines, [*G, "request_key"]).groupBy(*G).agg(
        F.sum(F.col("listed") * F.col("units")).cast("bigint").alias("items_after_filter_total"))


def check_units_reconcile(sales: DailySales, stats: DataFrame | None = None) -> DataFrame:
    """Per non-failed G: total valid units against the units of its item lines, summed
    apart from the totals, and configured countries without a statistics row."""
    stats = stats if stats is not None else item_stats_by_country(sales)
    per_g = stats.groupBy(*G).agg(F.collect_set("country").alias("_have")).join(item_line_units(sales), G, "left")
    dim = sales.marketplaces.groupBy("scope").agg(F.collect_set("country").alias("_want"))
    j = sales.scope_totals.select(*G, "units_sold").join(per_g, G, "left").join(dimension(dim), "scope", "left")
    missing = F.array_sort(F.array_except(F.coalesce("_want", F.array().cast("array<string>")),
                                          F.coalesce("_have", F.array().cast("array<string>"))))
    return j.select(*G, "units_sold", _zero("items_after_filter_total").alias("items_after_filter_total"),
                    missing.alias("countries_missing")).select(
        "*", ((F.col("units_sold") == F.col("items_after_filter_total")) & (F.size("countries_missing") == 0)).alias("passed"))


def verify_run(sales: DailySales) -> DataFrame:
    """Per G (failed included): the failing stage, and which data assertions failed."""
    listing = sales.listing.groups
    item_bad = sales.occurrences.groupBy(*G).agg(F.max(F.col("item_page_state") != F.lit(OK)).alias("items_bad"))
    present = check_items_present(sales).select(*G, F.col("passed").alias("p_items"))
    reconcile = check_units_reconcile(sales).select(*G, F.col("passed").alias("p_units"))
    j = listing.join(item_bad, G, "left").join(present, G, "left").join(reconcile, G, "left")
    stage = (F.when(F.col("listing_failed"), F.lit("list_orders"))
             .when(F.coalesce("items_bad", F.lit(False)), F.lit("fetch_order_items")))
    checks = F.filter(F.array(
        F.when(~F.coalesce("p_items", F.lit(True)), F.lit("items_present")),
        F.when(~F.coalesce("p_units", F.lit(True)), F.lit("units_reconcile"))), lambda x: x.isNotNull())
    failed_checks = F.when(stage.isNull(), F.array_sort(checks)).otherwise(F.array().cast("array<string>"))
    return j.select(*G, stage.alias("stage"), failed_checks.alias("failed_checks")).select(
        "*", (F.col("stage").isNull() & (F.size("failed_checks") == 0)).alias("ok"))


def marketplace_counts(sales: DailySales) -> DataFrame:
    """Per non-failed G and marketplace: occurrences before exclusions, beside the
    summed country order counts after them."""
    pre = sales.good_occurrences.groupBy(*G, "marketplace_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrences_pre"))
    post = sales.daily_agg.where(F.col("marketplace_id") != F.lit(sales.rules.total_marketplace)).groupBy(*G).agg(
        F.sum("orders_count").cast("bigint").alias("orders_post_total"))
    return pre.join(post, G, "inner").select(*G, "marketplace_id", "occurrences_pre", "orders_post_total")

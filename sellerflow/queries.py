"""Ready-to-run queries over one folder of input tables.

Each function takes a SparkSession and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  They bind the
operators to the standard table names with default parameters; jobs that
publish tables write them under a new folder inside the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return their result rows.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerflow.functions.time import day_window, hours_between, iso_z, resolve_date
from sellerflow.operators import audits as AU
from sellerflow.operators import checkpoint as CK
from sellerflow.operators import debug_report as DR
from sellerflow.operators import listing_reports as LR
from sellerflow.operators import quality as QC
from sellerflow.operators import run_reports as RR
from sellerflow.operators import snapshots as SN
from sellerflow.operators.demand import forecast_demand as _forecast_demand
from sellerflow.operators.dimensions import dimension, scope_zones
from sellerflow.operators.inventory import StockRuns
from sellerflow.operators.items import ItemFetch
from sellerflow.operators.orders import OrderListing, classify, filter_scope as _filter_scope, lookup_country as _lookup
from sellerflow.operators.pages import page_attempts, settle_slots, unwrap_payload_table
from sellerflow.operators.pages import classify_responses as _classify_responses
from sellerflow.operators.sales import DailySales
from sellerflow.operators.stock_cover import stock_cover as _stock_cover
from sellerflow.operators.stock_movements import stock_movements as _stock_movements
from sellerflow.plans import daily_sales as DS
from sellerflow.plans import incremental as INC
from sellerflow.plans import inventory_job as INV
from sellerflow.plans import load as LD
from sellerflow.plans import restate as RS
from sellerflow.session import configure, shared_dir, stage_table
from sellerflow.sinks import history as H
from sellerflow.sources.tables import SCHEMAS, Tables
from sellerflow.streaming import jobs as ST
from sellerflow.streaming import order_status as OS

G = ["scope", "snapshot_date"]

# declared schema of the ASIN history table (excluded_non_amazon_orders added later)
ASIN_DECLARED = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("scope", T.StringType()),
    T.StructField("snapshot_date", T.DateType()), T.StructField("country", T.StringType()),
    T.StructField("marketplace_id", T.StringType()), T.StructField("asin", T.StringType()),
    T.StructField("orders_count", T.LongType()), T.StructField("units_sold", T.LongType()),
    T.StructField("canceled_orders", T.LongType()), T.StructField("excluded_non_amazon_orders", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    configure(spark)
    return Tables(spark, data_dir)


def _sales(spark: SparkSession, data_dir: str, filter_mode: str = "Created", scope: str | None = None,
           snapshot_date: str | None = None) -> DailySales:
    t = _tables(spark, data_dir)
    return DailySales(LD.landed_part(t.order_pages, scope, snapshot_date), LD.landed_part(t.item_pages, scope, snapshot_date),
                      t.marketplaces, filter_mode=filter_mode)


def _report_sales(spark: SparkSession, data_dir: str) -> DailySales:
    """Sales frames for reports that read several outputs: parsed once and
    checkpointed without raw JSON."""
    return DS.materialize(spark, _sales(spark, data_dir), with_raw=False)


def _listing(spark: SparkSession, data_dir: str, filter_mode: str | None = "Created") -> OrderListing:
    return OrderListing(_tables(spark, data_dir).order_pages, filter_mode)


def _stock(spark: SparkSession, data_dir: str) -> StockRuns:
    t = _tables(spark, data_dir)
    return StockRuns(t.stock_pages, t.pool_routes)


def _run_params(run_id: str | None = None, ingested_at: _dt.datetime | None = None) -> tuple[str, _dt.datetime]:
    """The given run columns, by default a new id and the present second."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    return run_id or f"run-{uuid.uuid4()}", ingested_at or now


# ------------------------------------------------------------------ pages
def settle_page_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome per page slot of all three landed tables."""
    t = _tables(spark, data_dir)
    slots = settle_slots(page_attempts(t.order_pages, t.item_pages, t.stock_pages))
    return slots.select("source", "scope", "snapshot_date", "filter_mode", "kind", "request_key", "page_no",
                        F.col("attempts").cast("bigint").alias("attempts"), "settled", "page_id",
                        F.col("final_status").cast("int").alias("final_status"))


def unwrap_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted page bodies with payload wrappers stripped."""
    t = _tables(spark, data_dir)
    attempts = page_attempts(t.order_pages, t.item_pages, t.stock_pages)
    return unwrap_payload_table(attempts, settle_slots(attempts))


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct fetch attempt: ok, retryable, error message."""
    t = _tables(spark, data_dir)
    return _classify_responses(page_attempts(t.order_pages, t.item_pages, t.stock_pages))


def page_profile(spark: SparkSession, data_dir: str, filter_mode: str = "Created", compact: bool = True) -> DataFrame:
    """Diagnostic profile of every order-listing page slot (compact bodies)."""
    return LR.page_profile(_listing(spark, data_dir, filter_mode), compact=compact)


def unreadable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages answered with success that cannot be read; with their bodies they go to a quarantine table."""
    t = _tables(spark, data_dir)
    attempts = page_attempts(t.order_pages, t.item_pages, t.stock_pages)
    return stage_table(AU.unreadable_pages(attempts, settle_slots(attempts)), "quarantined-pages").drop("body")


# ----------------------------------------------------------------- orders
def scan_orders(spark: SparkSession, data_dir: str, filter_mode: str = "Created") -> DataFrame:
    """Every listed order occurrence of one kind of listing, by default those by creation day."""
    occ = _listing(spark, data_dir, filter_mode).occurrences
    return occ.select("scope", "snapshot_date", "filter_mode", "page_no", "pos", "amazon_order_id", "marketplace_id",
                      "order_status", "sales_channel", "purchase_date", "last_update_date", "raw_json")


def drop_keyless_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences that carry both an order id and a marketplace id."""
    return _listing(spark, data_dir).kept.select(
        "scope", "snapshot_date", "page_no", "pos", "amazon_order_id", "marketplace_id", "order_status",
        "sales_channel", "raw_json")


def classify_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canceled, non-marketplace and valid-sale flags of each kept occurrence."""
    return classify(_listing(spark, data_dir).kept).select(
        "scope", "snapshot_date", "page_no", "pos", "amazon_order_id", "marketplace_id", "is_canceled",
        "is_non_amazon", "is_valid_sale")


def lookup_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country of each kept occurrence within its scope, else UNK."""
    t = _tables(spark, data_dir)
    occ = _lookup(OrderListing(t.order_pages).kept, t.marketplaces)
    return occ.select("scope", "snapshot_date", "page_no", "pos", "marketplace_id", "country", "known")


def filter_scope(spark: SparkSession, data_dir: str, scope: str = "EU", marketplace_id: str | None = None) -> DataFrame:
    """Kept occurrences restricted to one scope's marketplaces (EU by default); an unknown scope is an error."""
    t = _tables(spark, data_dir)
    return _filter_scope(OrderListing(t.order_pages).kept, t.marketplaces, scope, marketplace_id, strict=True).select(
        "scope", "snapshot_date", "page_no", "pos", "amazon_order_id", "marketplace_id")


def filter_time_window(spark: SparkSession, data_dir: str, mode: str = "Created", start: str | None = None,
                       end: str | None = None) -> DataFrame:
    """Kept occurrences (all listings) created within their local day, or between the given times (UTC)."""
    t = _tables(spark, data_dir)
    return LR.filter_time_window(OrderListing(t.order_pages, None), scope_zones(t.marketplaces), mode, start, end)


def day_window_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC bounds of each listed scope's local day."""
    t = _tables(spark, data_dir)
    days = t.order_pages.select(*G).distinct().join(dimension(scope_zones(t.marketplaces)), "scope", "left")
    start, end = day_window(F.col("snapshot_date"), F.coalesce("time_zone", F.lit("UTC")))
    return days.select(*G, start.alias("start_utc"), end.alias("end_utc"), iso_z(start).alias("start_iso"),
                       iso_z(end).alias("end_iso"), hours_between(start, end).alias("hours"))


def resolve_snapshot_date(spark: SparkSession, data_dir: str, now: _dt.datetime | None = None,
                          requested: str | None = None) -> DataFrame:
    """Snapshot date per scope: the requested date, else yesterday locally."""
    t = _tables(spark, data_dir)
    now = now or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    zones = scope_zones(t.marketplaces)
    d, given = resolve_date(F.lit(requested).cast("string"), F.lit(now).cast("timestamp"), F.col("time_zone"))
    return zones.select("scope", d.alias("snapshot_date"), given.alias("given"))


def ingest_counters(spark: SparkSession, data_dir: str, filter_mode: str = "Created") -> DataFrame:
    """Listing counters per scope and day."""
    return LR.ingest_counters(_listing(spark, data_dir, filter_mode))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept occurrences per trimmed status."""
    return LR.status_breakdown(_listing(spark, data_dir))


def cap_orders(spark: SparkSession, data_dir: str, max_pages: int = 50, max_orders: int = 5000) -> DataFrame:
    """Run size caps: first pages and first kept orders of each listing."""
    return LR.cap_orders(_listing(spark, data_dir), max_pages, max_orders)


def sample_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and the first five kept orders of each listing."""
    return LR.sample_orders(_listing(spark, data_dir), 5)


def late_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose late-change status differs from their creation-day status."""
    t = _tables(spark, data_dir)
    return LR.late_status_changes(OrderListing(t.order_pages, "Created"), OrderListing(t.order_pages, "LastUpdated"))


# ------------------------------------------------------------------ items
def scan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item line of the counted item pages."""
    lines = ItemFetch(_tables(spark, data_dir).item_pages).lines
    return lines.select("scope", "snapshot_date", "request_key", "line_no", "asin", "seller_sku",
                        "quantity_ordered_raw", "quantity_cancelled_raw", "item_price", "currency", "raw_json")


def item_net_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross and net units of each item line."""
    lines = ItemFetch(_tables(spark, data_dir).item_pages).lines
    return lines.select("scope", "snapshot_date", "request_key", "line_no", "quantity_ordered", "net_units")


def join_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept occurrences paired with their order's item lines."""
    return _sales(spark, data_dir).join_order_items


def order_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid net units of each kept occurrence."""
    return _sales(spark, data_dir).order_units


def order_asin_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net units per kept occurrence and ASIN."""
    return _sales(spark, data_dir).order_asin_units


# ------------------------------------------------------------------ sales
def orders_daily_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily valid orders and units per country, exclusions and the EU total row."""
    return _sales(spark, data_dir).daily_agg


def scope_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scope and day totals of the daily aggregate."""
    return _sales(spark, data_dir).scope_totals


def country_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country with valid sales: distinct orders and units."""
    return _sales(spark, data_dir).country_breakdown


def zero_fill_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every configured country of every group, zero-filled."""
    return _sales(spark, data_dir).zero_fill


def daily_agg_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily aggregate with repeated listings of an order counted once."""
    return _sales(spark, data_dir).daily_agg_deduped


def daily_sales_last_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily aggregate of the late-change listings."""
    return _sales(spark, data_dir, "LastUpdated").daily_agg


def sales_asin_daily_last_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """ASIN daily rows of the late-change listings (orders updated on each local day)."""
    return _sales(spark, data_dir, "LastUpdated").sales_asin_daily


def orders_raw_last_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows with valid units from the late-change listings."""
    return _sales(spark, data_dir, "LastUpdated").orders_raw()


def sales_asin_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, marketplace and ASIN: valid orders, units and canceled orders."""
    return _sales(spark, data_dir).sales_asin_daily


def order_items_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item lines of every kept occurrence with inherited status."""
    return _sales(spark, data_dir).order_items_raw.drop("quantity_unreadable", "quantity_ordered_raw")


def orders_raw(spark: SparkSession, data_dir: str, debug: bool = False) -> DataFrame:
    """Kept occurrences with country, status, valid units and raw JSON."""
    return _sales(spark, data_dir).orders_raw(debug=debug)


def fact_order_asin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order x ASIN facts with revenue and currency."""
    return _sales(spark, data_dir).fact_order_asin


def marketplace_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per marketplace before exclusions, beside counted orders after."""
    return RR.marketplace_counts(_report_sales(spark, data_dir))


def item_stats_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-fetch statistics per scope, day and country."""
    return RR.item_stats_by_country(_sales(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per scope and day of a sales run."""
    return RR.run_summary(_report_sales(spark, data_dir))


def rejected_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that cannot take their column types, per group and table; the
    rejected rows themselves are written to a reject table."""
    sales = DS.materialize(spark, _sales(spark, data_dir), with_raw=False, rejects_only=True)
    rejected = stage_table(RR.rejected_item_rows(sales), "rejected-rows")
    run_id, at = _run_params()
    H.append_run(H.stamp(rejected, run_id, at), f"{shared_dir(spark, 'rejects')}/rejected_rows", run_id)
    return RR.rejected_rows_report(sales, rejected)


def check_items_present(spark: SparkSession, data_dir: str, dry: bool = False) -> DataFrame:
    """Groups with valid orders but no item rows fail, except in a dry run."""
    return RR.check_items_present(_report_sales(spark, data_dir), dry)


def check_item_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept orders whose item page failed, is absent or lacks OrderItems."""
    return RR.check_item_payloads(_sales(spark, data_dir))


def check_units_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total valid units against summed per-country item units."""
    return RR.check_units_reconcile(_report_sales(spark, data_dir))


def verify_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing stage and failed data assertions per group."""
    return RR.verify_run(_report_sales(spark, data_dir))


def run_debug_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The debug report of a sales run, a row per entry."""
    return DR.run_debug_report(_report_sales(spark, data_dir))


def debug_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order counts of the debug report: parsed, per status, per marketplace, left after exclusions."""
    return DR.debug_order_counts(_sales(spark, data_dir))


def item_stats_last_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-fetch statistics of the late-change listings per scope, day and country."""
    return RR.item_stats_by_country(_sales(spark, data_dir, "LastUpdated"))


# ---------------------------------------------------------------- history
def latest_batch(spark: SparkSession, data_dir: str, scope: str | None = None, snapshot_date: str | None = None) -> DataFrame:
    """Rows of the newest daily aggregate load of each group, ties included."""
    return SN.latest_batch(_tables(spark, data_dir).agg_history, scope, snapshot_date)


def inventory_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving view: the newest published row of every stock record (published as a named view)."""
    t = _tables(spark, data_dir)
    SN.latest_stock(t.fba_history, t.awd_history).createOrReplaceTempView("inventory_latest_snapshot")
    return spark.table("inventory_latest_snapshot")


def latest_asin_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the newest ASIN daily load of each group, ties included."""
    return SN.latest_batch(_tables(spark, data_dir).asin_history)


def latest_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving view: newest country row per key (published as a named view)."""
    names = SN.publish_views(spark, _tables(spark, data_dir).agg_history)
    return spark.table(names["latest_country"])


def latest_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving view: newest EU total row per day and scope (published as a named view)."""
    names = SN.publish_views(spark, _tables(spark, data_dir).agg_history)
    return spark.table(names["latest_total"])


def serving_views_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both serving views and return their rows."""
    names = SN.publish_views(spark, _tables(spark, data_dir).agg_history)
    return SN.serving_rows(spark, names)


def check_item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return QC.check_item_keys(_tables(spark, data_dir).item_history)


def check_asin_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return QC.check_asin_keys(_tables(spark, data_dir).asin_history)


def check_agg_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return QC.check_agg_duplicates(_tables(spark, data_dir).agg_history)


def check_total_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return QC.check_total_row(_tables(spark, data_dir).agg_history)


def check_latest_total_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return QC.check_latest_total_view(_tables(spark, data_dir).agg_history)


def check_eu_total_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return QC.check_eu_total_sum(_tables(spark, data_dir).agg_history)


def check_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    return QC.check_idempotent(_tables(spark, data_dir).agg_history)


def load_validation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five load checks of every published group in one job."""
    t = _tables(spark, data_dir)
    return QC.load_validation(t.agg_history, t.item_history, t.asin_history)


# ------------------------------------------------------------- checkpoint
def scan_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return CK.scan_checkpoint(_tables(spark, data_dir).processed_orders)


def unprocessed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return CK.unprocessed_orders(DailySales(t.order_pages, t.item_pages, t.marketplaces), t.processed_orders)


def mark_processed(
    spark: SparkSession, data_dir: str, processed_at: _dt.datetime | None = None, table: str | None = None
) -> DataFrame:
    """Append the checkpoint rows of newly handled orders to ``table`` (default: a new one)."""
    t = _tables(spark, data_dir)
    at = processed_at or _run_params()[1]
    sales = DailySales(t.order_pages, t.item_pages, t.marketplaces)
    return CK.append_processed(sales, t.processed_orders, at, table or f"{shared_dir(spark, 'checkpoint')}/processed_orders")


def incremental_sales_run(
    spark: SparkSession, data_dir: str, processed_at: _dt.datetime | None = None,
    ingested_at: _dt.datetime | None = None, out_dir: str | None = None,
) -> DataFrame:
    """Facts of orders not yet processed, appended with their checkpoint rows."""
    t = _tables(spark, data_dir)
    _, at = _run_params(None, ingested_at)
    sales = DailySales(t.order_pages, t.item_pages, t.marketplaces)
    return INC.incremental_sales_run(spark, sales, t.processed_orders, out_dir or shared_dir(spark, "incremental"),
                                     processed_at or at, at)


# ----------------------------------------------------------------- writes
def write_sales_snapshot(
    spark: SparkSession, data_dir: str, dry: bool = False, run_id: str | None = None,
    ingested_at: _dt.datetime | None = None, out_dir: str | None = None, scope: str | None = None,
    snapshot_date: str | None = None,
) -> DataFrame:
    """Append the four sales outputs of one run; rows written per group and table.

    The folder and ``run_id`` of an earlier run replace what it published."""
    run_id, at = _run_params(run_id, ingested_at)
    sales = DS.materialize(spark, _sales(spark, data_dir, scope=scope, snapshot_date=snapshot_date))
    return DS.write_sales_snapshot(spark, sales, out_dir or shared_dir(spark, "sales-history"), run_id, at, dry=dry)


def daily_sales_run(
    spark: SparkSession, data_dir: str, dry: bool = False, debug: bool = False, run_id: str | None = None,
    ingested_at: _dt.datetime | None = None, out_dir: str | None = None, scope: str | None = None,
    snapshot_date: str | None = None,
) -> DataFrame:
    """The whole daily sales job, for one scope and day or all; returns the published daily aggregate rows."""
    run_id, at = _run_params(run_id, ingested_at)
    sales = _sales(spark, data_dir, scope=scope, snapshot_date=snapshot_date)
    return DS.daily_sales_run(spark, sales, out_dir or shared_dir(spark, "sales-history"), run_id, at, dry, debug).daily


def resume_unpublished_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and publish only the groups never published."""
    t = _tables(spark, data_dir)
    run_id, at = _run_params()
    return DS.resume_unpublished_days(spark, t.order_pages, t.item_pages, t.marketplaces, t.agg_history,
                                      shared_dir(spark, "sales-history"), run_id, at)


def publish_and_validate(
    spark: SparkSession, data_dir: str, scope: str | None = None, snapshot_date: str | None = None,
    run_id: str | None = None, ingested_at: _dt.datetime | None = None, out_dir: str | None = None,
) -> DataFrame:
    """The daily load for one scope and day or all: publish, refresh the views, check what is published."""
    t = _tables(spark, data_dir)
    new_id, now = _run_params()
    histories = {"agg_history": t.agg_history, "item_history": t.item_history, "asin_history": t.asin_history}
    return LD.publish_and_validate(spark, t.order_pages, t.item_pages, t.marketplaces, histories,
                                   out_dir or shared_dir(spark, "load"), run_id or new_id, ingested_at or now,
                                   scope, snapshot_date)


def restate_late_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Creation-day sales with each order's newest status and lines; changed days are published."""
    t = _tables(spark, data_dir)
    run_id, at = _run_params()
    return RS.restate_late_changes(t.order_pages, t.item_pages, t.marketplaces,
                                   out_dir or shared_dir(spark, "restated"), run_id, at)


def reproduce_published_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest published run of each group against the landed pages."""
    return AU.reproduce_published_days(_tables(spark, data_dir).agg_history, _sales(spark, data_dir),
                                       _sales(spark, data_dir, "LastUpdated"))


def publish_late_changes(
    spark: SparkSession, data_dir: str, scope: str | None = None, snapshot_date: str | None = None,
    run_id: str | None = None, ingested_at: _dt.datetime | None = None, out_dir: str | None = None,
) -> DataFrame:
    """Each day's sales from the orders updated on it, published, beside the figures that were served before."""
    t = _tables(spark, data_dir)
    run_id, at = _run_params(run_id, ingested_at)
    histories = {"agg_history": t.agg_history, "item_history": t.item_history, "asin_history": t.asin_history}
    return LD.publish_late_changes(spark, t.order_pages, t.item_pages, t.marketplaces, histories,
                                   out_dir or shared_dir(spark, "load"), run_id, at, scope, snapshot_date)


def audit_published_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published runs that stopped half way or whose tables name different products."""
    t = _tables(spark, data_dir)
    return AU.audit_published_runs(t.agg_history, t.item_history, t.asin_history)


def append_conformed(
    spark: SparkSession, data_dir: str, strict: bool = False, run_id: str | None = None,
    ingested_at: _dt.datetime | None = None, table: str | None = None,
) -> DataFrame:
    """Insert stamped ASIN daily rows into a table with the columns of the ASIN history,
    which lacks one of theirs; one report row.

    ``table`` names a catalog table; by default a new one is made to continue the history."""
    target = table or H.history_table(spark, H.new_table_name("asin_history"), SCHEMAS["asin_history"],
                                      shared_dir(spark, "asin-history"))
    source = H.stamp(_sales(spark, data_dir).sales_asin_daily, *_run_params(run_id, ingested_at))
    dropped, refused, n = H.append_conformed(source, target, strict)
    return spark.createDataFrame(
        [("asin_history", dropped, refused, n)],
        "target_table string, dropped_columns array<string>, refused boolean, rows_appended bigint")


def migrate_schema(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Bring the ASIN history to its declared schema, where it lies: no file of it is written.

    ``table`` names its catalog table; by default a new one is put over the files."""
    configure(spark)
    name = H.history_table(spark, table or H.new_table_name("asin_history"), SCHEMAS["asin_history"], f"{data_dir}/asin_history.parquet")
    return H.migrate_schema(spark, name, ASIN_DECLARED)


def write_inventory_snapshot(
    spark: SparkSession, data_dir: str, dry: bool = False, run_id: str | None = None,
    ingested_at: _dt.datetime | None = None, out_dir: str | None = None,
) -> DataFrame:
    """Append the stock rows of every inventory run; rows written per run and table."""
    return INV.write_inventory_snapshot(spark, _stock(spark, data_dir), out_dir or shared_dir(spark, "inventory-history"),
                                        *_run_params(run_id, ingested_at), dry=dry)


def inventory_run(
    spark: SparkSession, data_dir: str, dry: bool = False, run_id: str | None = None,
    ingested_at: _dt.datetime | None = None, out_dir: str | None = None, scope: str | None = None,
    snapshot_date: str | None = None,
) -> DataFrame:
    """The whole inventory job, for one scope and day or all; returns every stock record."""
    t = _tables(spark, data_dir)
    runs = StockRuns(LD.landed_part(t.stock_pages, scope, snapshot_date), t.pool_routes)
    return INV.inventory_run(spark, runs, out_dir or shared_dir(spark, "inventory-history"),
                             *_run_params(run_id, ingested_at), dry=dry)


def publish_inventory(
    spark: SparkSession, data_dir: str, scope: str | None = None, snapshot_date: str | None = None,
    run_id: str | None = None, ingested_at: _dt.datetime | None = None, out_dir: str | None = None,
) -> DataFrame:
    """The inventory load for one scope and day or all: publish whole runs, refresh the stock view, report per pool."""
    t = _tables(spark, data_dir)
    run_id, at = _run_params(run_id, ingested_at)
    return INV.publish_inventory(spark, t.stock_pages, t.pool_routes, {"fba_history": t.fba_history, "awd_history": t.awd_history},
                                 out_dir or shared_dir(spark, "inventory-load"), run_id, at, scope, snapshot_date)


# -------------------------------------------------------------- inventory
def scan_fba_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stock(spark, data_dir).fba


def scan_awd_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stock(spark, data_dir).awd


def fba_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stock(spark, data_dir).fba.select(
        "scope", "snapshot_date", "inv_pool", "page_no", "pos", "qty_available", "qty_inbound", "qty_reserved_total",
        "qty_reserved_customer_orders", "qty_reserved_effective")


def route_inventory_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stock(spark, data_dir).pools


def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stock(spark, data_dir).summary


def stock_cover(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Days that each pool's stock lasts at the unit sales of the last ``days`` days."""
    return _stock_cover(_stock(spark, data_dir), _report_sales(spark, data_dir), days)


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of each ASIN's stock between inventory runs that its sales don't explain."""
    return _stock_movements(_stock(spark, data_dir), _report_sales(spark, data_dir))


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily unit sales of each ASIN forecast for the coming week, and for the last known one to compare."""
    return _forecast_demand(_report_sales(spark, data_dir))


# -------------------------------------------------------------- streaming
def streaming_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily aggregate kept current by a stream over the landed page files."""
    t = _tables(spark, data_dir)
    return ST.streaming_daily_sales(spark, f"{data_dir}/order_pages*.parquet", f"{data_dir}/item_pages*.parquet",
                                    t.marketplaces, shared_dir(spark, "stream-sales"))


def streaming_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock rows kept current by a stream over the landed stock page files."""
    t = _tables(spark, data_dir)
    return ST.streaming_inventory(spark, f"{data_dir}/stock_pages*.parquet", t.pool_routes,
                                  shared_dir(spark, "stream-inventory"))


def streaming_order_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The newest state of every order, kept current by a stream over the landed order page files."""
    configure(spark)
    return OS.streaming_order_status(spark, f"{data_dir}/order_pages*.parquet", out_dir or shared_dir(spark, "stream-orders"))

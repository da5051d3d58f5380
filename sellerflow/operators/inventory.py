"""Stock pages: FBA and AWD records per pool, with derived quantities.

An inventory *run* is (scope, snapshot_date) of stock_pages.  The pools a run
reads come from the ``pool_routes`` dimension; the EU and UK runs both read the
UK pool and each reports it under its own scope.  Records are not summed, so
an ASIN with two SKUs gives two rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerflow.functions import json as J
from sellerflow.operators.dimensions import dimension
from sellerflow.functions.responses import is_ok
from sellerflow.operators.pages import counted_rows, page_attempts, settle_slots, with_inner

RUN = ["scope", "snapshot_date"]

INVENTORY_COLS = [
    "scope", "snapshot_date", "programme", "inv_pool", "page_no", "pos", "asin", "marketplace_id",
    "qty_available", "qty_inbound", "qty_reserved_total", "qty_reserved_customer_orders",
    "qty_reserved_effective", "raw_json",
]


def fba_quantity_columns(rec: Column) -> list[Column]:
    """The five FBA quantities of a stock record; null, missing or unreadable is 0."""
    d = "$.inventoryDetails"
    available = J.loose_int_or_zero(rec, f"{d}.fulfillableQuantity")
    inbound = (
        J.loose_int_or_zero(rec, f"{d}.inboundWorkingQuantity")
        + J.loose_int_or_zero(rec, f"{d}.inboundShippedQuantity")
        + J.loose_int_or_zero(rec, f"{d}.inboundReceivingQuantity")
    )
    total = J.loose_int_or_zero(rec, f"{d}.reservedQuantity.totalReservedQuantity")
    customer = J.loose_int_or_zero(rec, f"{d}.reservedQuantity.pendingCustomerOrderQuantity")
    return [
        available.alias("qty_available"),
        inbound.alias("qty_inbound"),
        total.alias("qty_reserved_total"),
        customer.alias("qty_reserved_customer_orders"),
        F.greatest(total - customer, F.lit(0).cast("bigint")).alias("qty_reserved_effective"),
    ]


class StockRuns:
    """Counted stock pages of every inventory run, routed to their pools."""

    def __init__(self, stock_pages: DataFrame, pool_routes: DataFrame):
        self.pages = stock_pages
        self.routes = pool_routes

    @cached_property
    def attempts(self) -> DataFrame:
        return page_attempts(stock_pages=self.pages)

    @cached_property
    def slots(self) -> DataFrame:
        return settle_slots(self.attempts)

    def _routed(self, kind: str, programme: str) -> DataFrame:
        """2xx attempts of ``kind`` on a routed pool, parsed where they are read."""
        routes = dimension(self.routes.where(F.col("programme") == F.lit(programme)).select(
            "scope", F.col("inv_pool").alias("request_key"), F.col("marketplace_id").alias("route_marketplace_id")
        ).distinct())
        ok = self.attempts.where(is_ok(F.col("status")) & (F.col("kind") == F.lit(kind)))
        return with_inner(ok.join(routes, ["scope", "request_key"], "inner"))

    @cached_property
    def fba(self) -> DataFrame:
        """One row per ``inventorySummaries`` element of routed FBA pages."""
        b = self._routed("fba", "FBA").select(
            "source", "page_id", "scope", "snapshot_date", "request_key", "route_marketplace_id", "page_no",
            F.posexplode(J.array_of(F.col("inner"), "$.inventorySummaries")).alias("pos", "rec"))
        rec = F.col("rec")
        rows = b.select(
            "source", "page_id", "scope", "snapshot_date", F.col("request_key").alias("inv_pool"), "page_no",
            F.col("pos").cast("int").alias("pos"), J.member_text(rec, "$.asin").alias("asin"),
            F.col("route_marketplace_id").alias("marketplace_id"), *fba_quantity_columns(rec),
            F.to_json(rec).alias("raw_json"),
        )
        return counted_rows(rows, self.slots, ["pos"]).drop("source", "page_id")

    @cached_property
    def awd(self) -> DataFrame:
        """One row per ``listingInventory`` element of routed AWD pages."""
        b = self._routed("awd", "AWD").select(
            "source", "page_id", "scope", "snapshot_date", "request_key", "page_no",
            F.posexplode(J.array_of(F.col("inner"), "$.listingInventory")).alias("pos", "rec"))
        rec = F.col("rec")
        rows = b.select(
            "source", "page_id", "scope", "snapshot_date", F.col("request_key").alias("inv_pool"), "page_no",
            F.col("pos").cast("int").alias("pos"), J.member_text(rec, "$.asin").alias("asin"),
            J.loose_int_or_zero(rec, "$.availableQuantity").alias("qty_available"),
            F.lit(0).cast("bigint").alias("qty_inbound"), F.to_json(rec).alias("raw_json"),
        )
        return counted_rows(rows, self.slots, ["pos"]).drop("source", "page_id")

    @cached_property
    def records(self) -> DataFrame:
        """FBA and AWD records in one shape (AWD has no marketplace or reserved figures)."""
        fba = self.fba.select(
            "scope", "snapshot_date", F.lit("FBA").alias("programme"), "inv_pool", "page_no", "pos", "asin",
            "marketplace_id", "qty_available", "qty_inbound", "qty_reserved_total",
            "qty_reserved_customer_orders", "qty_reserved_effective", "raw_json")
        nb = F.lit(None).cast("bigint")
        awd = self.awd.select(
            "scope", "snapshot_date", F.lit("AWD").alias("programme"), "inv_pool", "page_no", "pos", "asin",
            F.lit(None).cast("string").alias("marketplace_id"), "qty_available", "qty_inbound",
            nb.alias("qty_reserved_total"), nb.alias("qty_reserved_customer_orders"),
            nb.alias("qty_reserved_effective"), "raw_json")
        return fba.unionByName(awd)

    @cached_property
    def runs(self) -> DataFrame:
        """(scope, snapshot_date) of every inventory run, with its failed page slots."""
        return self.slots.groupBy(*RUN).agg(F.count_if(~F.col("settled")).cast("bigint").alias("failed_pages"))

    @cached_property
    def pools(self) -> DataFrame:
        """Per run and routed pool: marketplace, programme and whether it was landed."""
        routes = dimension(self.routes.select(
            F.upper("scope").alias("_scope"), "inv_pool", "marketplace_id", "programme").distinct())
        runs = self.runs.select(*RUN).withColumn("_scope", F.upper("scope"))
        landed = self.slots.where("settled").select(*RUN, F.col("request_key").alias("inv_pool")).distinct() \
            .withColumn("landed", F.lit(True))
        return runs.join(routes, "_scope", "inner").join(landed, [*RUN, "inv_pool"], "left").select(
            *RUN, "inv_pool", "marketplace_id", "programme", F.coalesce("landed", F.lit(False)).alias("landed"))

    @cached_property
    def summary(self) -> DataFrame:
        """Per run: FBA and AWD record counts, failed page slots and ok."""
        counts = self.records.groupBy(*RUN).agg(
            F.count_if(F.col("programme") == "FBA").cast("bigint").alias("fba_rows_count"),
            F.count_if(F.col("programme") == "AWD").cast("bigint").alias("awd_rows_count"))
        return self.runs.join(counts, RUN, "left").select(
            *RUN, F.coalesce("fba_rows_count", F.lit(0)).cast("bigint").alias("fba_rows_count"),
            F.coalesce("awd_rows_count", F.lit(0)).cast("bigint").alias("awd_rows_count"),
            "failed_pages", (F.col("failed_pages") == 0).alias("ok"))

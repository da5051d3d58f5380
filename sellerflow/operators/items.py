"""Order-item pages: item lines, net units and the per-order item state.

Item pages are aggregated to one row per order (and per order and ASIN)
*before* they meet the order occurrences, so the join is one-to-one per
occurrence and a hot ASIN or a large order is combined map-side.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerflow.functions import json as J
from sellerflow.functions.responses import is_ok
from sellerflow.operators.pages import counted_rows, page_attempts, settle_slots, with_inner
from sellerflow.session import stage_table

ORDER_KEY = ["scope", "snapshot_date", "request_key"]

# item_page_state values
OK, MISSING_KEY, FAILED, ABSENT = "ok", "missing_key", "failed", "absent"


def net_units(line: Column) -> Column:
    """max(0, QuantityOrdered - QuantityCancelled) with the loose integer reading;
    0 if the difference is no 64-bit integer."""
    ordered, cancelled = (J.loose_int_or_zero(line, f"$.Quantity{k}") for k in ("Ordered", "Cancelled"))
    return F.greatest(F.try_subtract(ordered, cancelled), F.lit(0).cast("bigint"))


def quantity_ordered(line: Column) -> Column:
    """Gross ordered quantity: NULL when present but unreadable, 0 when null or missing."""
    return F.when(J.unreadable_int(line, "$.QuantityOrdered"), F.lit(None).cast("bigint")).otherwise(
        J.loose_int_or_zero(line, "$.QuantityOrdered")
    )


class ItemFetch:
    """Counted item pages and what they say about each requested order."""

    def __init__(self, item_pages: DataFrame):
        self.pages = item_pages

    @cached_property
    def attempts(self) -> DataFrame:
        return page_attempts(item_pages=self.pages)

    @cached_property
    def slots(self) -> DataFrame:
        return settle_slots(self.attempts)

    @cached_property
    def lines(self) -> DataFrame:
        """One row per OrderItems element of the counted pages.

        Lines are exploded where each 2xx attempt is read; only the extracted
        line rows (raw JSON included only when a query selects it) are
        shuffled to keep the counted attempt's lines."""
        return self._line_rows(F.posexplode).drop("source", "page_id", "has_items_key")

    def _line_rows(self, explode: Callable[[Column], Column], rejects_only: bool = False) -> DataFrame:
        """The line rows of the counted pages; with ``posexplode_outer``, a page without lines has one with line_no NULL.

        With ``rejects_only``, raw JSON is made only of lines whose quantity is unreadable."""
        ok_attempts = with_inner(self.attempts.where(is_ok(F.col("status"))))
        exploded = ok_attempts.select(
            "source", "page_id", "scope", "snapshot_date", "request_key", "page_no",
            J.has_member(F.col("inner"), "$.OrderItems").alias("has_items_key"),
            explode(J.array_of(F.col("inner"), "$.OrderItems")).alias("line_no", "it"),
        )
        it = F.col("it")
        unreadable, raw = J.unreadable_int(it, "$.QuantityOrdered"), F.to_json(it)
        rows = exploded.select(
            "source", "page_id", "scope", "snapshot_date", "request_key", F.col("line_no").cast("int").alias("line_no"),
            J.member_text(it, "$.ASIN").alias("asin"),
            J.member_text(it, "$.SellerSKU").alias("seller_sku"),
            J.member_json(it, "$.QuantityOrdered").alias("quantity_ordered_raw"),
            J.member_json(it, "$.QuantityCancelled").alias("quantity_cancelled_raw"),
            F.try_variant_get(it, "$.ItemPrice.Amount", "decimal(18,2)").alias("item_price"),
            J.member_text(it, "$.ItemPrice.CurrencyCode").alias("currency"),
            (F.when(unreadable, raw) if rejects_only else raw).alias("raw_json"),
            quantity_ordered(it).alias("quantity_ordered"),
            net_units(it).alias("net_units"),
            unreadable.alias("quantity_unreadable"),
            "has_items_key",
        )
        return counted_rows(rows, self.slots, ["line_no"])

    def materialize(self, with_raw: bool = True, rejects_only: bool = False) -> None:
        """Write the lines once as a table; they and ``order_summary`` are then read from it, so a body is parsed once."""
        rows = self._line_rows(F.posexplode_outer, rejects_only)
        staged = stage_table(rows if with_raw or rejects_only else rows.drop("raw_json"), "stage-item-lines")
        found = staged.groupBy("page_id").agg(
            F.max("has_items_key").alias("has_items_key"), F.count("line_no").alias("lines"),
            F.sum(F.when(F.col("line_no").isNotNull(), F.col("net_units"))).alias("net_units"))
        slots = settle_slots(self.attempts, ["status"]).join(found, "page_id", "left")
        facts = F.struct("counted.status", "has_items_key", "lines", "net_units")
        self.__dict__["order_summary"] = self._summary(slots.withColumn("counted", facts))
        self.__dict__["lines"] = staged.where("line_no IS NOT NULL").drop("source", "page_id", "has_items_key")
        self.__dict__.pop("asin_units", None)

    @cached_property
    def fact_slots(self) -> DataFrame:
        """Item page slots with the counted page's facts, extracted where each
        attempt was read: OrderItems present, line count, summed net units."""
        arr = J.array_of(F.col("inner"), "$.OrderItems")
        units = F.aggregate(F.transform(arr, net_units), F.lit(0).cast("bigint"), lambda a, b: a + b)
        ok = is_ok(F.col("status"))
        facts = with_inner(self.attempts.withColumn("body", F.when(ok, F.col("body")))).select(
            "*",
            J.has_member(F.col("inner"), "$.OrderItems").alias("has_items_key"),
            J.size_or_zero(arr).alias("lines"),
            F.coalesce(units, F.lit(0).cast("bigint")).alias("net_units"),
        )
        return settle_slots(facts, ["status", "fetched_at", "has_items_key", "lines", "net_units"])

    @cached_property
    def order_summary(self) -> DataFrame:
        """Per requested order: item_page_state ('ok', 'missing_key', 'failed'),
        counted page status, latest attempt status, lines and summed net units."""
        return self._summary(self.fact_slots)

    @staticmethod
    def _summary(slots: DataFrame) -> DataFrame:
        c = F.col("counted")
        return slots.groupBy(*ORDER_KEY).agg(
            F.max(~F.col("settled")).alias("_failed"),
            F.max(F.col("settled") & ~F.coalesce(c["has_items_key"], F.lit(False))).alias("_missing"),
            F.max(c["status"]).alias("counted_status"),
            F.max("final_status").alias("last_status"),
            F.coalesce(F.sum(c["lines"]), F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce(F.sum(c["net_units"]), F.lit(0)).cast("bigint").alias("net_units"),
        ).select(
            *ORDER_KEY,
            F.when(F.col("_failed"), F.lit(FAILED)).when(F.col("_missing"), F.lit(MISSING_KEY))
            .otherwise(F.lit(OK)).alias("item_page_state"),
            "counted_status", "last_status", "lines", "net_units",
        )

    @cached_property
    def asin_units(self) -> DataFrame:
        """Per requested order and non-empty ASIN: net units, revenue and first currency."""
        with_asin = self.lines.where(F.col("asin").isNotNull() & (F.col("asin") != F.lit("")))
        return with_asin.groupBy(*ORDER_KEY, "asin").agg(
            F.sum("net_units").alias("units"),
            F.sum("item_price").alias("item_revenue"),
            F.min_by("currency", F.when(F.col("currency").isNotNull(), F.col("line_no"))).alias("currency"),
        )

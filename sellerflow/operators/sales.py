"""Daily sales: per-occurrence units, group failure, and the published outputs.

A group G is (scope, snapshot_date) of one listing mode.  G *fails* when one of
its listing page slots never settled or one of its kept orders has an item page
that is not 'ok'; a failed G is withheld from every published output.

Counting rules: order counts (and the canceled count) are distinct on
(order id, marketplace); units, non-marketplace counts, ASIN counts and raw
rows count every occurrence, so a repeated order doubles its units.  All
group-level figures are computed from one pre-aggregate per
(G, order id, marketplace), which keeps the heavy shuffle keyed on a
high-cardinality key even when one day holds a large share of all orders.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerflow.functions import json as J
from sellerflow.operators.dimensions import DEFAULT_RULES, SalesRules, dimension, region_of
from sellerflow.operators.items import ABSENT, OK, ItemFetch
from sellerflow.operators.orders import G, OrderListing, classify, drop_keyless, lookup_country
from sellerflow.session import stage_table

PAIR = ["amazon_order_id", "marketplace_id"]

DAILY_AGG_COLS = [
    "scope", "snapshot_date", "country_code", "marketplace_id", "orders_count", "units_sold",
    "filter_mode", "excluded_canceled_orders", "excluded_non_amazon_orders",
]


def arrival_rank() -> F.Column:
    """(page_no, pos) packed into one BIGINT that sorts in arrival order."""
    return F.col("page_no").cast("bigint") * F.lit(2147483648) + F.col("pos").cast("bigint")


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


class DailySales:
    """All sales figures of one listing mode over every scope and day."""

    def __init__(
        self,
        order_pages: DataFrame,
        item_pages: DataFrame,
        marketplaces: DataFrame,
        filter_mode: str = "Created",
        rules: SalesRules = DEFAULT_RULES,
    ):
        self.filter_mode = filter_mode
        self.rules = rules
        self.marketplaces = marketplaces
        self.listing = OrderListing(order_pages, filter_mode)
        self.items = ItemFetch(item_pages)

    def materialize(self, with_raw: bool = True, rejects_only: bool = False) -> "DailySales":
        """Write the enriched occurrences and the item lines once as tables in
        the shared checkpoint folder, so every output read after this shares
        them (and their lineage is cut: a lost executor never re-parses landed
        JSON).  Without ``with_raw`` the raw JSON columns are left out, for
        reports that never read them; ``rejects_only`` then keeps that of item
        lines whose quantity is unreadable.  Listed elements without keys are stored
        too, since the listing's own counts include them."""
        self.items.materialize(with_raw, rejects_only)
        unread = [] if with_raw else ["raw_json", "purchase_date", "last_update_date"]
        listed = self.listing.occurrences.drop(*unread)
        staged = stage_table(self._enriched(listed), "stage-occurrences")
        self.listing.__dict__["occurrences"] = staged.select(*listed.columns)
        self.listing.__dict__.pop("kept", None)
        self.__dict__["occurrences"] = drop_keyless(staged)
        for derived in ("per_country", "per_group", "groups", "good_groups", "good_occurrences", "daily_agg",
                        "daily_agg_deduped", "scope_totals", "country_breakdown", "zero_fill", "sales_asin_daily",
                        "order_asin_units", "order_items_raw", "fact_order_asin", "join_order_items", "order_units"):
            self.__dict__.pop(derived, None)
        # A row per page slot and one per group: which pages were read, and which groups failed.
        self.listing.__dict__["read_slots"] = stage_table(self.listing.read_slots, "stage-slots")
        self.listing.__dict__.pop("groups", None)
        self.__dict__["groups"] = stage_table(self.groups, "stage-groups")
        return self

    # ------------------------------------------------------------ occurrences
    @cached_property
    def occurrences(self) -> DataFrame:
        """Kept occurrences with flags, country, item state, lines and units_sold."""
        return self._enriched(self.listing.kept)

    def _enriched(self, listed: DataFrame) -> DataFrame:
        occ = lookup_country(classify(listed, self.rules), self.marketplaces, self.rules)
        summary = self.items.order_summary.withColumnRenamed("request_key", "amazon_order_id")
        joined = occ.join(summary, ["scope", "snapshot_date", "amazon_order_id"], "left")
        return joined.select(
            *[c for c in occ.columns],
            F.coalesce("item_page_state", F.lit(ABSENT)).alias("item_page_state"),
            "counted_status", "last_status",
            _zero("lines").alias("lines"),
            F.when(F.col("is_valid_sale"), _zero("net_units")).otherwise(F.lit(0).cast("bigint")).alias("units_sold"),
        )

    # ------------------------------------------------------- pre-aggregation
    def _order_keys(self, dedupe: bool) -> DataFrame:
        """One row per (G, order id, marketplace) over all groups, with ``bad``
        when one of its occurrences has an item page that is not 'ok'."""
        occ = self.occurrences.withColumn("_bad", F.col("item_page_state") != F.lit(OK))
        first = arrival_rank()
        if dedupe:
            firsts = F.min_by(F.struct("is_valid_sale", "is_canceled", "is_non_amazon", "units_sold"), first)
            agg = occ.groupBy(*G, *PAIR, "country").agg(
                firsts.alias("f"), F.min(first).alias("first_pos"), F.max("_bad").alias("bad"))
            return agg.select(
                *G, *PAIR, "country",
                F.col("f.is_valid_sale").alias("valid"), F.col("f.is_canceled").alias("canceled"),
                F.col("f.units_sold").cast("bigint").alias("units"),
                F.col("f.is_non_amazon").cast("bigint").alias("non_amazon"),
                F.when(F.col("f.is_valid_sale"), F.col("first_pos")).alias("first_valid"), "bad",
            )
        return occ.groupBy(*G, *PAIR, "country").agg(
            F.max("is_valid_sale").alias("valid"),
            F.max("is_canceled").alias("canceled"),
            F.sum("units_sold").cast("bigint").alias("units"),
            F.count_if("is_non_amazon").cast("bigint").alias("non_amazon"),
            F.min(F.when(F.col("is_valid_sale"), first)).alias("first_valid"),
            F.max("_bad").alias("bad"),
        )

    def _per_country(self, keys: DataFrame) -> DataFrame:
        """One row per (G, country) of every G: configured countries of the scope
        (zero-filled), plus every other country seen; ``bad`` marks a failed G."""
        dim = dimension(self.marketplaces.select(
            "scope", "country", F.col("marketplace_id").alias("configured_marketplace")))
        zero = self.listing.groups.join(dim, "scope", "left").select(
            *G, "country", "configured_marketplace",
            F.lit(None).cast("string").alias("marketplace_id"),
            F.lit(None).cast("bigint").alias("first_valid"),
            F.lit(0).cast("bigint").alias("valid"), F.lit(0).cast("bigint").alias("units"),
            F.lit(0).cast("bigint").alias("canceled"), F.lit(0).cast("bigint").alias("non_amazon"),
            F.col("listing_failed").alias("bad"),
        )
        contrib = keys.select(
            *G, "country", F.lit(None).cast("string").alias("configured_marketplace"), "marketplace_id",
            "first_valid", F.col("valid").cast("bigint").alias("valid"), "units",
            F.col("canceled").cast("bigint").alias("canceled"), "non_amazon", "bad",
        )
        return zero.unionByName(contrib).groupBy(*G, "country").agg(
            F.max("configured_marketplace").alias("configured_marketplace"),
            F.min_by("marketplace_id", "first_valid").alias("first_valid_marketplace"),
            F.sum("valid").cast("bigint").alias("orders_count"),
            F.sum("units").cast("bigint").alias("units_sold"),
            F.sum("canceled").cast("bigint").alias("canceled_orders"),
            F.sum("non_amazon").cast("bigint").alias("excluded_non_amazon_orders"),
            F.max("bad").alias("bad"),
        )

    @staticmethod
    def _per_group(per_country: DataFrame) -> DataFrame:
        return per_country.groupBy(*G).agg(
            F.sum("orders_count").cast("bigint").alias("orders_count"),
            F.sum("units_sold").cast("bigint").alias("units_sold"),
            F.sum("canceled_orders").cast("bigint").alias("canceled_orders"),
            F.sum("excluded_non_amazon_orders").cast("bigint").alias("excluded_non_amazon_orders"),
            F.max("bad").alias("failed"),
        )

    @cached_property
    def per_country(self) -> DataFrame:
        return self._per_country(self._order_keys(dedupe=False))

    @cached_property
    def per_group(self) -> DataFrame:
        return self._per_group(self.per_country)

    @cached_property
    def groups(self) -> DataFrame:
        """Every G of the listing with ``failed``."""
        return self.per_group.select(*G, F.coalesce("failed", F.lit(False)).alias("failed"))

    @cached_property
    def good_groups(self) -> DataFrame:
        return self.groups.where(~F.col("failed")).select(*G)

    @cached_property
    def good_occurrences(self) -> DataFrame:
        """The occurrences of non-failed groups, found by their pages: orders are never
        shuffled on scope and day, of which one can hold a large share of them."""
        pages = self.listing.read_slots.where("read").select(*G, "page_no").join(self.good_groups, G, "left_semi")
        return self.occurrences.join(pages, [*G, "page_no"], "left_semi")

    # ---------------------------------------------------------------- totals
    @cached_property
    def scope_totals(self) -> DataFrame:
        """Per non-failed G: distinct valid orders, valid units, distinct canceled
        orders and non-marketplace occurrences."""
        return self.per_group.where(~F.col("failed")).select(
            *G, "orders_count", "units_sold", "canceled_orders", "excluded_non_amazon_orders")

    @staticmethod
    def _with_group_figures(per_country: DataFrame) -> DataFrame:
        """Add the G-level sums and failure flag to every (G, country) row.

        A window over G reads the small per-country frame once, so its (large)
        input is computed once; a G has at most one row per country."""
        w = Window.partitionBy(*G)
        first = Window.partitionBy(*G).orderBy(F.col("country").asc_nulls_first())
        return per_country.select(
            "*",
            F.sum("orders_count").over(w).alias("g_orders_count"),
            F.sum("units_sold").over(w).alias("g_units_sold"),
            F.sum("canceled_orders").over(w).alias("g_canceled_orders"),
            F.sum("excluded_non_amazon_orders").over(w).alias("g_excluded_non_amazon_orders"),
            F.max("bad").over(w).alias("g_failed"),
            (F.row_number().over(first) == 1).alias("g_first"),
        )

    def _good_countries(self, per_country: DataFrame) -> DataFrame:
        return self._with_group_figures(per_country).where(~F.col("g_failed"))

    @cached_property
    def country_breakdown(self) -> DataFrame:
        """Per non-failed G and country with a valid sale: orders and units."""
        rows = self._good_countries(self.per_country).where(
            (F.col("orders_count") > 0) & F.col("country").isNotNull())
        return rows.select(
            *G, "country", F.coalesce("configured_marketplace", "first_valid_marketplace").alias("marketplace_id"),
            "orders_count", "units_sold",
        )

    @cached_property
    def zero_fill(self) -> DataFrame:
        """Every configured country of every non-failed G, zeros where nothing sold."""
        rows = self._good_countries(self.per_country).where(F.col("configured_marketplace").isNotNull())
        return rows.select(*G, "country", F.col("configured_marketplace").alias("marketplace_id"),
                           "orders_count", "units_sold")

    def _daily_agg(self, per_country: DataFrame) -> DataFrame:
        pc = self._good_countries(per_country)
        is_row = F.col("configured_marketplace").isNotNull() | (
            (F.col("country") == F.lit(self.rules.unknown_country)) & (F.col("orders_count") > 0))
        country_row = F.struct(
            is_row.alias("keep"), F.col("country").alias("country_code"),
            F.coalesce("configured_marketplace", "first_valid_marketplace").alias("marketplace_id"),
            F.col("orders_count").alias("orders_count"), F.col("units_sold").alias("units_sold"))
        total_row = F.struct(
            (F.col("g_first") & F.col("scope").isin(*self.rules.total_scopes)).alias("keep"),
            F.lit(self.rules.total_country).alias("country_code"),
            F.lit(self.rules.total_marketplace).alias("marketplace_id"),
            F.col("g_orders_count").cast("bigint").alias("orders_count"),
            F.col("g_units_sold").cast("bigint").alias("units_sold"))
        out = pc.select(*G, "g_canceled_orders", "g_excluded_non_amazon_orders",
                        F.explode(F.array(country_row, total_row)).alias("r")).where("r.keep")
        return out.select(
            "scope", "snapshot_date", F.col("r.country_code").alias("country_code"),
            F.col("r.marketplace_id").alias("marketplace_id"), F.col("r.orders_count").alias("orders_count"),
            F.col("r.units_sold").alias("units_sold"), F.lit(self.filter_mode).alias("filter_mode"),
            F.col("g_canceled_orders").cast("bigint").alias("excluded_canceled_orders"),
            F.col("g_excluded_non_amazon_orders").cast("bigint").alias("excluded_non_amazon_orders"),
        )

    @cached_property
    def daily_agg(self) -> DataFrame:
        """Country rows (zero-filled), the UNK row and the total row per non-failed G."""
        return self._daily_agg(self.per_country)

    @cached_property
    def daily_agg_deduped(self) -> DataFrame:
        """As ``daily_agg`` with each (G, order id, marketplace) counted once, by
        its first occurrence."""
        return self._daily_agg(self._per_country(self._order_keys(dedupe=True)))

    # --------------------------------------------------------- item pairing
    @cached_property
    def join_order_items(self) -> DataFrame:
        """Each kept occurrence with the lines of its order (one row with
        line_no NULL when it has none) and its item page state."""
        occ = self.occurrences.select("scope", "snapshot_date", "page_no", "pos", "amazon_order_id", "item_page_state")
        lines = self.items.lines.select(
            "scope", "snapshot_date", F.col("request_key").alias("amazon_order_id"), "line_no", "asin")
        return occ.join(lines, ["scope", "snapshot_date", "amazon_order_id"], "left").select(
            "scope", "snapshot_date", "page_no", "pos", "amazon_order_id", "line_no", "asin", "item_page_state")

    @cached_property
    def order_units(self) -> DataFrame:
        """Per kept occurrence: valid-sale flag, line count and valid net units."""
        return self.occurrences.select(
            "scope", "snapshot_date", "page_no", "pos", "amazon_order_id", "is_valid_sale", "lines", "units_sold")

    # ------------------------------------------------------------- ASIN level
    @cached_property
    def order_asin_units(self) -> DataFrame:
        """Per kept occurrence (all groups) and non-empty ASIN: summed net units."""
        asin = self.items.asin_units.withColumnRenamed("request_key", "amazon_order_id")
        return self.occurrences.select("scope", "snapshot_date", "page_no", "pos", "amazon_order_id").join(
            asin.select("scope", "snapshot_date", "amazon_order_id", "asin", "units"),
            ["scope", "snapshot_date", "amazon_order_id"], "inner",
        ).select("scope", "snapshot_date", "page_no", "pos", "amazon_order_id", "asin",
                 F.col("units").cast("bigint").alias("units"))

    @cached_property
    def sales_asin_daily(self) -> DataFrame:
        """Per non-failed G, country, marketplace and ASIN: valid orders and units,
        canceled orders.  Occurrences are counted per flag combination first, so
        the join to the per-order ASIN units is one row per order and ASIN."""
        occ = self.good_occurrences.groupBy(
            *G, "amazon_order_id", "marketplace_id", "country", "is_canceled", "is_non_amazon"
        ).agg(F.count(F.lit(1)).alias("n"))
        asin = self.items.asin_units.withColumnRenamed("request_key", "amazon_order_id").select(
            "scope", "snapshot_date", "amazon_order_id", "asin", "units")
        j = occ.join(asin, ["scope", "snapshot_date", "amazon_order_id"], "inner")
        valid = ~F.col("is_canceled") & ~F.col("is_non_amazon")
        return j.groupBy(*G, "country", "marketplace_id", "asin").agg(
            F.sum(F.when(valid, F.col("n")).otherwise(0)).cast("bigint").alias("orders_count"),
            F.sum(F.when(valid, F.col("n") * F.col("units")).otherwise(0)).cast("bigint").alias("units_sold"),
            F.sum(F.when(F.col("is_canceled"), F.col("n")).otherwise(0)).cast("bigint").alias("canceled_orders"),
        ).select(*G, "country", "marketplace_id", "asin", "orders_count", "units_sold", "canceled_orders",
                 F.lit(None).cast("bigint").alias("excluded_non_amazon_orders"))

    # ------------------------------------------------------------- raw rows
    def orders_raw(self, debug: bool = False) -> DataFrame:
        """One row per kept occurrence of non-failed groups."""
        raw = F.col("raw_json")
        if debug:
            raw = J.splice_members(raw, [
                ("_debug_units_sold", F.col("units_sold").cast("string")),
                ("_debug_valid", F.when(F.col("is_valid_sale"), F.lit("true")).otherwise(F.lit("false"))),
            ])
        return self.good_occurrences.select(
            "scope", "snapshot_date", "page_no", "pos", "amazon_order_id", "marketplace_id", "country",
            "order_status", "units_sold", raw.alias("raw_json_str"),
        )

    @cached_property
    def order_items_raw(self) -> DataFrame:
        """One row per (kept occurrence, item line) of non-failed groups."""
        lines = self.items.lines.withColumnRenamed("request_key", "amazon_order_id")
        occ = self.good_occurrences.select("scope", "snapshot_date", "page_no", "pos", "amazon_order_id",
                                           "order_status", "country", "marketplace_id")
        j = occ.join(lines, ["scope", "snapshot_date", "amazon_order_id"], "inner")
        return j.select(
            "scope", "snapshot_date", "page_no", "pos", "line_no", "amazon_order_id", "asin", "seller_sku",
            "quantity_ordered", F.col("order_status").alias("item_status"), F.col("raw_json").alias("raw_json_str"),
            "country", "marketplace_id", "quantity_unreadable", "quantity_ordered_raw",
        )

    @cached_property
    def fact_order_asin(self) -> DataFrame:
        """Order x ASIN facts of non-failed groups; a repeated order counts once."""
        orders = self.good_occurrences.select(*G, "amazon_order_id", "marketplace_id").distinct()
        asin = self.items.asin_units.withColumnRenamed("request_key", "amazon_order_id")
        j = orders.join(asin, ["scope", "snapshot_date", "amazon_order_id"], "inner")
        return j.select(
            "snapshot_date", "scope", region_of(F.col("scope"), self.rules).alias("region"), "marketplace_id",
            F.col("amazon_order_id").alias("order_id"), "asin", F.col("units").cast("bigint").alias("ordered_units"),
            F.col("item_revenue").cast("decimal(18,2)").alias("item_revenue"), "currency",
        )

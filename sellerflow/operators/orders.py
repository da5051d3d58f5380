"""Order listings: scan, keep, classify and locate order occurrences.

An *occurrence* is one element of a listing page's ``Orders`` array, located
by (scope, snapshot_date, page_no, pos); a repeated order gives repeated
occurrences.  (page_no, pos) is arrival order within a listing.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerflow.functions import json as J
from sellerflow.operators.dimensions import DEFAULT_RULES, SalesRules, dimension
from sellerflow.functions.responses import is_ok
from sellerflow.operators.pages import counted_rows, page_attempts, settle_slots, unwrapped_bodies, with_inner

G = ["scope", "snapshot_date"]
OCC = ["scope", "snapshot_date", "page_no", "pos"]


class OrderListing:
    """The order listing of one filter mode (or of all modes when ``None``)."""

    def __init__(self, order_pages: DataFrame, filter_mode: str | None = "Created",
                 created_path: str = "$.PurchaseDate", updated_path: str = "$.LastUpdateDate"):
        self.filter_mode = filter_mode
        self.time_paths = (created_path, updated_path)
        self.pages = order_pages if filter_mode is None else order_pages.where(F.col("filter_mode") == F.lit(filter_mode))

    @cached_property
    def attempts(self) -> DataFrame:
        return page_attempts(order_pages=self.pages)

    @cached_property
    def slots(self) -> DataFrame:
        return settle_slots(self.attempts)

    @cached_property
    def bodies(self) -> DataFrame:
        return unwrapped_bodies(self.attempts, self.slots)

    @cached_property
    def occurrences(self) -> DataFrame:
        """Every listed element of the counted pages, keyless ones included.

        Orders are exploded where each 2xx attempt is read, and only the
        extracted order rows are shuffled to keep the counted attempts; a query
        that does not select ``raw_json`` never re-serialises it."""
        ok_attempts = with_inner(self.attempts.where(is_ok(F.col("status"))))
        rows = scan_order_bodies(ok_attempts, keep=["source", "page_id"], time_paths=self.time_paths)
        return counted_rows(rows, self.slots, ["pos"]).drop("source", "page_id")

    @cached_property
    def kept(self) -> DataFrame:
        return drop_keyless(self.occurrences)

    @cached_property
    def read_slots(self) -> DataFrame:
        """Each page slot and whether its orders are known: it settled, and its counted page is a JSON object."""
        body = F.when(is_ok(F.col("status")), F.col("body"))
        judged = settle_slots(self.attempts.withColumn("readable", J.is_object(body)), ["readable"])
        return judged.select(*G, "page_no", (F.col("settled") & F.coalesce(F.col("counted.readable"), F.lit(False))).alias("read"))

    @cached_property
    def groups(self) -> DataFrame:
        """(scope, snapshot_date) listed in this mode, and whether a page slot never
        settled or its counted page is no JSON object, so that its orders are unknown."""
        return self.read_slots.groupBy(*G).agg(F.max(~F.col("read")).alias("listing_failed"))


def scan_order_bodies(
    bodies: DataFrame, keep: list[str] | None = None,
    time_paths: tuple[str, str] = ("$.PurchaseDate", "$.LastUpdateDate"),
) -> DataFrame:
    """Explode unwrapped listing bodies into one row per ``Orders`` element.

    ``time_paths`` name the JSON members read as the creation and last-update
    times (UTC timestamps; NULL when missing or unparsable)."""
    keep = keep or []
    exploded = bodies.select(
        *keep, "scope", "snapshot_date", "filter_mode", "page_no",
        F.posexplode(J.array_of(F.col("inner"), "$.Orders")).alias("pos", "o"),
    )
    o = F.col("o")
    return exploded.select(
        *keep, "scope", "snapshot_date", "filter_mode", "page_no", F.col("pos").cast("int").alias("pos"),
        J.member_text(o, "$.AmazonOrderId").alias("amazon_order_id"),
        J.member_text(o, "$.MarketplaceId").alias("marketplace_id"),
        F.coalesce(J.member_text(o, "$.OrderStatus"), F.lit("")).alias("order_status"),
        F.coalesce(J.member_text(o, "$.SalesChannel"), F.lit("")).alias("sales_channel"),
        F.try_variant_get(o, time_paths[0], "timestamp").alias("purchase_date"),
        F.try_variant_get(o, time_paths[1], "timestamp").alias("last_update_date"),
        F.to_json(o).alias("raw_json"),
    )


def has_keys() -> Column:
    return (
        F.col("amazon_order_id").isNotNull() & (F.col("amazon_order_id") != F.lit(""))
        & F.col("marketplace_id").isNotNull() & (F.col("marketplace_id") != F.lit(""))
    )


def drop_keyless(occurrences: DataFrame) -> DataFrame:
    """Keep occurrences with a non-empty order id and marketplace id (untrimmed)."""
    return occurrences.where(has_keys())


def canceled_flag(status: Column, rules: SalesRules = DEFAULT_RULES) -> Column:
    return F.lower(status).isin(*rules.canceled_statuses)


def non_marketplace_flag(channel: Column, rules: SalesRules = DEFAULT_RULES) -> Column:
    ch = F.lower(F.regexp_replace(channel, r"(?U)^\s+|\s+$", ""))
    return (ch != F.lit("")) & ~ch.startswith(rules.marketplace_channel_prefix)


def classify(kept: DataFrame, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Add is_canceled, is_non_amazon and is_valid_sale (flags may overlap)."""
    canceled = F.coalesce(canceled_flag(F.col("order_status"), rules), F.lit(False))
    non_amazon = F.coalesce(non_marketplace_flag(F.col("sales_channel"), rules), F.lit(False))
    return kept.select(
        "*", canceled.alias("is_canceled"), non_amazon.alias("is_non_amazon"),
        (~canceled & ~non_amazon).alias("is_valid_sale"),
    )


def lookup_country(occ: DataFrame, marketplaces: DataFrame, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Add ``country`` (within the occurrence's own scope, else UNK) and ``known``."""
    dim = dimension(
        marketplaces.select("scope", "marketplace_id", F.col("country").alias("_country"))
    )
    joined = occ.join(dim, ["scope", "marketplace_id"], "left")
    return joined.withColumn("country", F.coalesce("_country", F.lit(rules.unknown_country))).withColumn(
        "known", F.col("_country").isNotNull()
    ).drop("_country")


def filter_scope(
    kept: DataFrame, marketplaces: DataFrame, scope: str, marketplace_id: str | None = None, strict: bool = False
) -> DataFrame:
    """Kept occurrences of ``scope`` on its marketplaces (or one of them).

    ``scope`` is case-insensitive.  A scope absent from ``marketplaces`` gives
    no rows, or raises ``ValueError`` when ``strict``.
    """
    dim = marketplaces.where(F.upper("scope") == F.lit(scope.upper()))
    if strict and dim.limit(1).count() == 0:
        raise ValueError(f"unknown scope: {scope!r}")
    if marketplace_id is not None:
        dim = dim.where(F.col("marketplace_id") == F.lit(marketplace_id))
    ids = dimension(dim.select("scope", "marketplace_id"))
    return kept.where(F.upper("scope") == F.lit(scope.upper())).join(ids, ["scope", "marketplace_id"], "left_semi")


def status_label(status: Column) -> Column:
    """Status trimmed of white space, case kept; blank becomes UNKNOWN."""
    t = F.regexp_replace(status, r"(?U)^\s+|\s+$", "")
    return F.when(F.coalesce(t, F.lit("")) == F.lit(""), F.lit("UNKNOWN")).otherwise(t)

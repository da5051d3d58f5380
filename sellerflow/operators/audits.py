"""Audits of what was landed and published: unreadable pages, reproducible runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerflow.functions import json as J
from sellerflow.functions.responses import is_ok
from sellerflow.operators.sales import DAILY_AGG_COLS, DailySales

G = ["scope", "snapshot_date"]


def with_single_value(pages: DataFrame) -> DataFrame:
    """Add ``value``: the body as a Variant if it is exactly one JSON value, else NULL.

    The parser ignores what follows the first value, so the body is read as the only
    element of an array and must also fit as the member of an object: text that closes one
    of them early is no valid part of the other."""
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]"))), "$", "array<variant>")
    member = F.json_object_keys(F.concat(F.lit('{"v":'), F.col("body"), F.lit("}")))
    return pages.withColumn("listed", listed).withColumn(
        "value", F.when((F.size("listed") == 1) & member.isNotNull(), F.get("listed", 0))).drop("listed")


def unreadable_pages(attempts: DataFrame, slots: DataFrame) -> DataFrame:
    """Counted attempts whose 2xx body cannot be read, with the first reason and the body.

    Bodies are judged where they are read, so only faulty ones are shuffled.  A body
    beyond the JSON parser's limits (a text member of some 20 million characters)
    counts as not_json, since no operator can read its rows."""
    members = {"order": "Orders", "item": "OrderItems", "fba": "inventorySummaries", "awd": "listingInventory"}
    kind = F.coalesce("kind", "source")
    pages = J.with_unwrapped(with_single_value(attempts.where(is_ok(F.col("status")))), parsed=F.col("value"))
    lacks = absent = F.lit(False)
    for name, member in members.items():
        found = F.try_variant_get("inner", f"$.{member}", "variant")
        no_list = ~F.is_variant_null(found) & J.array_of(F.col("inner"), f"$.{member}").isNull()
        lacks = F.when(kind == name, found.isNull()).otherwise(lacks)
        absent = F.when(kind == name, F.coalesce(no_list, F.lit(False))).otherwise(absent)
    reason = (
        F.when(F.col("value").isNull(), "not_json")
        .when(F.try_variant_get("value", "$", "struct<>").isNull(), "not_object")
        .when(lacks, "missing_list")
        .when(absent, "not_list")
    )
    # Exploding keeps the rows with a reason.  A filter would be moved below the parsing steps
    # and repeat them for each of its many references to their results.
    columns = ["source", "page_id", "scope", "snapshot_date", "request_key", "page_no"]
    judged = pages.select(*columns, reason.alias("judgement"), "body")
    faulty = judged.select(*columns, F.explode(F.array_compact(F.array("judgement"))).alias("reason"), "body")
    counted = slots.where("settled").select("source", "page_id")
    return faulty.join(counted, ["source", "page_id"], "left_semi").dropDuplicates(["source", "page_id"])


def audit_published_runs(agg_history: DataFrame, item_history: DataFrame, asin_history: DataFrame) -> DataFrame:
    """Whether each published run has all its tables, and whether they name the same products.

    Rows of all three tables are counted per run and ASIN key first, so only counts are
    compared.  result is NO_AGGREGATE, NO_ITEMS (although orders were counted),
    ASINS_DIFFER or COMPLETE."""
    run, key = ["run_id", *G], ["country", "marketplace_id", "asin"]

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*run, *key).agg(F.count(F.lit(1)).alias("n")).select(*run, *key, "n", F.lit(name).alias("of"))

    lines = item_history.withColumn("asin", F.nullif("asin", F.lit("")))
    both = counted(lines, "item").unionByName(counted(asin_history, "asin"))
    rows = lambda name: F.sum(F.when(F.col("of") == name, F.col("n")).otherwise(0))
    products = both.groupBy(*run, *key).agg(rows("item").alias("items"), rows("asin").alias("asins"))
    named = F.col("asin").isNotNull()
    details = products.groupBy(*run).agg(
        F.sum("items").alias("item_rows"), F.sum("asins").alias("asin_rows"),
        F.count_if(named & (F.col("asins") == 0)).alias("asins_missing"),
        F.count_if(named & (F.col("items") == 0)).alias("asins_extra"))
    totals = agg_history.groupBy(*run).agg(F.count(F.lit(1)).alias("agg_rows"), F.max("orders_count").alias("_orders"))
    counts = ["agg_rows", "item_rows", "asin_rows", "asins_missing", "asins_extra"]
    found = totals.join(details, run, "full").select(
        *run, "_orders", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    result = (
        F.when(F.col("agg_rows") == 0, "NO_AGGREGATE")
        .when((F.col("item_rows") == 0) & (F.col("_orders") > 0), "NO_ITEMS")
        .when((F.col("asins_missing") > 0) | (F.col("asins_extra") > 0), "ASINS_DIFFER")
        .otherwise("COMPLETE")
    )
    return found.select(*run, *counts, result.alias("result"))


def row_differences(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Per G of either side: rows without a partner on the other (only_left, only_right),
    comparing ``columns`` as multisets, and the rows of the right side."""
    sides = left.select(*columns, F.lit(1).alias("l"), F.lit(0).alias("r")).unionByName(
        right.select(*columns, F.lit(0).alias("l"), F.lit(1).alias("r")))
    surplus = sides.groupBy(*columns).agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    return surplus.groupBy(*G).agg(
        F.sum(F.greatest(F.col("l") - F.col("r"), F.lit(0))).alias("only_left"),
        F.sum(F.greatest(F.col("r") - F.col("l"), F.lit(0))).alias("only_right"),
        F.sum("r").alias("right_rows"))


def reproduce_published_days(agg_history: DataFrame, created: DailySales, updated: DailySales) -> DataFrame:
    """Each group's newest published run against the same rows recomputed from the pages.

    result is NO_INPUT if nothing could be recomputed, else REPRODUCED or DIFFERS."""
    newest = agg_history.groupBy(*G).agg(F.max(F.struct("ingested_at", "run_id")).alias("run")).select(*G, "run.*")
    published = agg_history.join(newest, [*G, "run_id", "ingested_at"], "left_semi")
    modes = published.select(*G, "filter_mode").distinct()
    recomputed = created.daily_agg.unionByName(updated.daily_agg).join(modes, [*G, "filter_mode"], "left_semi")
    counts = row_differences(published, recomputed, DAILY_AGG_COLS)
    result = (
        F.when(F.col("right_rows") == 0, "NO_INPUT")
        .when((F.col("only_left") == 0) & (F.col("only_right") == 0), "REPRODUCED")
        .otherwise("DIFFERS")
    )
    return newest.join(counts, G).select(
        *G, "run_id", F.col("only_left").alias("rows_only_published"),
        F.col("only_right").alias("rows_only_recomputed"), result.alias("result"))

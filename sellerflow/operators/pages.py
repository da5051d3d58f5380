"""Fetch attempts, page slots and body unwrapping.

Every landed table holds fetch *attempts*.  A page *slot* is what was asked
for: (source, scope, snapshot_date, filter_mode, kind, request_key, page_no).
Only one attempt per slot counts - the latest 2xx attempt - and a slot with no
2xx attempt never settled.  Slot settling reads only the narrow metadata
columns; the bodies are shuffled once, when the counted attempts are joined
back by page id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerflow.functions import json as J
from sellerflow.functions.responses import error_message, is_ok, is_retryable

SLOT_COLS = ["source", "scope", "snapshot_date", "filter_mode", "kind", "request_key", "page_no"]
ATTEMPT_COLS = SLOT_COLS + ["page_id", "status", "fetched_at", "body"]


def _null_s() -> Column:
    return F.lit(None).cast("string")


def page_attempts(
    order_pages: DataFrame | None = None,
    item_pages: DataFrame | None = None,
    stock_pages: DataFrame | None = None,
) -> DataFrame:
    """All fetch attempts of the given landed tables in one shape.

    ``source`` is 'order', 'item' or 'stock'; columns a table lacks are NULL.
    """
    parts = []
    if order_pages is not None:
        parts.append(order_pages.select(
            F.lit("order").alias("source"), "scope", "snapshot_date", "filter_mode",
            _null_s().alias("kind"), _null_s().alias("request_key"), "page_no",
            "page_id", "status", "fetched_at", "body"))
    if item_pages is not None:
        parts.append(item_pages.select(
            F.lit("item").alias("source"), "scope", "snapshot_date", _null_s().alias("filter_mode"),
            _null_s().alias("kind"), "request_key", "page_no",
            "page_id", "status", "fetched_at", "body"))
    if stock_pages is not None:
        parts.append(stock_pages.select(
            F.lit("stock").alias("source"), "scope", "snapshot_date", _null_s().alias("filter_mode"),
            "kind", "request_key", "page_no",
            "page_id", "status", "fetched_at", "body"))
    if not parts:
        raise ValueError("at least one landed table is required")
    return reduce(lambda a, b: a.unionByName(b), parts)


def settle_slots(attempts: DataFrame, facts: list[str] | None = None) -> DataFrame:
    """One row per page slot: attempts, settled, counted page_id, final_status
    and the latest attempt's page id.

    Exact repeated rows share their page id and count once.  The counted
    attempt is the 2xx one with the latest ``fetched_at`` (ties to the larger
    page id); ``final_status`` is the status of the latest attempt overall.

    ``facts`` names columns already extracted from each attempt's body (where
    the attempt was read); the counted attempt's values come along in the
    ``counted`` struct, so bodies never have to be shuffled to settle slots.
    """
    ok = is_ok(F.col("status"))
    order = F.struct("fetched_at", "page_id")
    cols = [*SLOT_COLS, "page_id", "status", "fetched_at", *(facts or [])]
    aggs = [
        F.count_distinct("page_id").alias("attempts"),
        F.max(ok).alias("settled"),
        F.max_by("page_id", F.when(ok, order)).alias("page_id"),
        F.max_by("status", order).alias("final_status"),
        F.max_by("page_id", order).alias("latest_page_id"),
    ]
    if facts:
        aggs.append(F.max_by(F.struct(*facts), F.when(ok, order)).alias("counted"))
    return attempts.select(*cols).groupBy(*SLOT_COLS).agg(*aggs)


def counted_rows(rows: DataFrame, slots: DataFrame, unique: list[str]) -> DataFrame:
    """Keep rows extracted from counted attempts (matched on source and page id).

    ``rows`` were extracted where the attempts were read; only these narrow
    rows are shuffled.  Copies of one attempt (same page id) are collapsed on
    ``unique``.  Rows are dealt by page id first, which serves both steps: else each
    reading task would sort all its rows, raw JSON included, to look for copies.  The page
    ids are hashed, so that the join does not sort the rows as well."""
    chosen = slots.where("settled").select("source", "page_id").hint("shuffle_hash")
    return rows.repartition("page_id").join(chosen, ["source", "page_id"], "left_semi").dropDuplicates(
        ["source", "page_id", *unique])


def latest_attempts(attempts: DataFrame, slots: DataFrame, only_unsettled: bool = False) -> DataFrame:
    """The latest attempt of every slot (or of every unsettled slot), with its body."""
    chosen = slots.where(~F.col("settled")) if only_unsettled else slots
    chosen = chosen.select("source", F.col("latest_page_id").alias("page_id"))
    return attempts.join(chosen, ["source", "page_id"], "left_semi").dropDuplicates(["source", "page_id"])


def counted_attempts(attempts: DataFrame, slots: DataFrame) -> DataFrame:
    """The counted attempt of every settled slot, with its body."""
    chosen = slots.where("settled").select("source", "page_id")
    return (
        attempts.join(chosen, ["source", "page_id"], "left_semi")
        .dropDuplicates(["source", "page_id"])
    )


def with_inner(pages: DataFrame, body: str = "body") -> DataFrame:
    """Add ``inner`` (Variant, payload wrappers stripped) and ``depth``."""
    return J.with_unwrapped(pages, body)


def unwrapped_bodies(attempts: DataFrame, slots: DataFrame) -> DataFrame:
    """Counted attempts with their unwrapped inner body."""
    return with_inner(counted_attempts(attempts, slots))


def unwrap_payload_table(attempts: DataFrame, slots: DataFrame) -> DataFrame:
    """source, page_id, depth and the inner object as JSON text."""
    return unwrapped_bodies(attempts, slots).select(
        "source", "page_id", F.col("depth").cast("int").alias("depth"),
        F.to_json("inner").alias("inner"),
    )


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """Attempts with exact repeats removed (copies share a page id)."""
    return attempts.dropDuplicates(["source", "page_id"])


def classify_responses(attempts: DataFrame) -> DataFrame:
    """Each distinct attempt: ok, retryable and the reported error message, made where
    the attempt is read so that no body is shuffled."""
    return distinct_attempts(attempts.select(
        "source", "page_id", "status",
        is_ok(F.col("status")).alias("ok"),
        is_retryable(F.col("status")).alias("retryable"),
        error_message(F.col("status"), F.col("body")).alias("message"),
    ))


def profile_columns(inner: Column, body: Column, compact: bool) -> list[Column]:
    """Diagnostic columns of an order page body."""
    orders = J.array_of(inner, "$.Orders")
    token = J.member_text(inner, "$.NextToken")
    token_is_text = F.try_variant_get(inner, "$.NextToken", "variant")
    keys = F.coalesce(F.array_sort(F.map_keys(F.try_variant_get(inner, "$", "map<string,variant>"))),
                      F.array().cast("array<string>"))
    is_string = F.coalesce(F.schema_of_variant(token_is_text) == F.lit("STRING"), F.lit(False))
    return [
        J.size_or_zero(orders).alias("order_count"),
        (is_string & F.coalesce(token != F.lit(""), F.lit(False))).alias("has_next_token"),
        keys.alias("payload_keys"),
        F.substring(body, 1, 2000 if compact else 200000).alias("body_excerpt"),
        F.substring(token, 1, 60).alias("next_token_excerpt"),
    ]

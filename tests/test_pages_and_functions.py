"""Page settling, payload unwrapping, response messages and local-day windows.

Page bodies, ids and error texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sellerflow.functions.time import day_window, hours_between, iso_z, resolve_date
from sellerflow.operators.pages import classify_responses, page_attempts, settle_slots, unwrap_payload_table
from sellerflow.operators import listing_reports as LR
from sellerflow.operators.orders import OrderListing
from tests.builders import T0, df, order, order_page

DAY = "2026-01-17"


def test_settle_counts_latest_success_and_repeats_once(spark):
    a = order_page("EU", DAY, [], status=503, body="{}", at=T0)
    b = order_page("EU", DAY, [order("O1")], at=T0 + dt.timedelta(minutes=1))
    c = order_page("EU", DAY, [order("O2")], at=T0 + dt.timedelta(minutes=2))
    d = order_page("EU", DAY, [], page_no=1, status=429, body="{}", at=T0)
    pages = df(spark, "order_pages", [a, b, c, c, d])
    slots = {r["page_no"]: r for r in settle_slots(page_attempts(order_pages=pages)).collect()}
    assert (slots[0]["attempts"], slots[0]["settled"], slots[0]["page_id"], slots[0]["final_status"]) == (3, True, c[0], 200)
    assert (slots[1]["settled"], slots[1]["page_id"], slots[1]["final_status"]) == (False, None, 429)


@pytest.mark.parametrize("body,depth,inner", [
    ('{"a": 1}', 0, {"a": 1}),
    ('{"payload": {"payload": {"Orders": []}}}', 2, {"Orders": []}),
    ('{"payload": "text", "b": 2}', 0, {"payload": "text", "b": 2}),
    ('{"payload": null}', 0, {"payload": None}),
    ('{"payload": [1]}', 0, {"payload": [1]}),
    ("[1, 2]", 0, None),
    ("<html>", 0, None),
])
def test_unwrap_payload(spark, body, depth, inner):
    pages = df(spark, "order_pages", [order_page("EU", DAY, None, body=body)])
    attempts = page_attempts(order_pages=pages)
    row = unwrap_payload_table(attempts, settle_slots(attempts)).collect()[0]
    assert row["depth"] == depth
    assert (json.loads(row["inner"]) if row["inner"] is not None else None) == inner


def test_unwrap_is_idempotent(spark):
    pages = df(spark, "order_pages", [order_page("EU", DAY, [order("O1")], wrap=3)])
    attempts = page_attempts(order_pages=pages)
    inner = unwrap_payload_table(attempts, settle_slots(attempts)).collect()[0]["inner"]
    again = df(spark, "order_pages", [order_page("EU", DAY, None, body=inner)])
    a2 = page_attempts(order_pages=again)
    row = unwrap_payload_table(a2, settle_slots(a2)).collect()[0]
    assert row["depth"] == 0 and json.loads(row["inner"]) == json.loads(inner)


@pytest.mark.parametrize("status,body,message", [
    (200, '{"hello": "world"}', None),
    (403, '{"errors": [{"message": "Forbidden", "code": "Unauthorized"}]}', "HTTP 403: Unauthorized - Forbidden"),
    (404, "<html><body>Not here</body></html>", "HTTP 404: <html><body>Not here</body></html>"),
    (504, "", "HTTP 504: (empty response)"),
    (400, '{"message": "Invalid input", "error": "InvalidInput"}', "HTTP 400: Invalid input"),
    (500, '{"error": "boom"}', "HTTP 500: boom"),
    (429, '{"errors": [{"code": "", "message": "", "details": "later"}]}', "HTTP 429: later"),
    (503, '{"errors": [], "message": "m"}', "HTTP 503: m"),
])
def test_error_messages(spark, status, body, message):
    pages = df(spark, "order_pages", [order_page("EU", DAY, None, status=status, body=body)])
    row = classify_responses(page_attempts(order_pages=pages)).collect()[0]
    assert row["message"] == message
    assert row["ok"] == (200 <= status < 300)
    assert row["retryable"] == (status in (429, 503, 504))


def test_long_body_message_is_cut(spark):
    body = "x" * 900
    pages = df(spark, "order_pages", [order_page("EU", DAY, None, status=500, body=body)])
    msg = classify_responses(page_attempts(order_pages=pages)).collect()[0]["message"]
    assert msg == "HTTP 500: " + "x" * 500


@pytest.mark.parametrize("zone,day,start,end,hours", [
    ("America/Los_Angeles", "2026-01-15", "2026-01-15T08:00:00Z", "2026-01-16T08:00:00Z", 24),
    ("Europe/Berlin", "2026-03-29", "2026-03-28T23:00:00Z", "2026-03-29T22:00:00Z", 23),
    ("Europe/Berlin", "2026-10-25", "2026-10-24T22:00:00Z", "2026-10-25T23:00:00Z", 25),
    ("Europe/Berlin", "2025-10-26", "2025-10-25T22:00:00Z", "2025-10-26T23:00:00Z", 25),
    ("UTC", "2026-01-01", "2026-01-01T00:00:00Z", "2026-01-02T00:00:00Z", 24),
])
def test_day_window(spark, zone, day, start, end, hours):
    d = spark.createDataFrame([(dt.date.fromisoformat(day), zone)], "d date, z string")
    s, e = day_window(F.col("d"), F.col("z"))
    row = d.select(iso_z(s).alias("s"), iso_z(e).alias("e"), hours_between(s, e).alias("h")).collect()[0]
    assert (row["s"], row["e"], row["h"]) == (start, end, hours)


def test_resolve_date(spark):
    now = dt.datetime(2026, 1, 16, 7, 30, 0)
    d = spark.createDataFrame([("NA", "America/Los_Angeles"), ("EU", "Europe/Berlin")], "scope string, z string")
    for req, expect_na, given in [(None, "2026-01-14", False), ("2026-01-01", "2026-01-01", True),
                                  ("2026-13-01", "2026-01-14", False), ("20260101", "2026-01-14", False)]:
        day, g = resolve_date(F.lit(req).cast("string"), F.lit(now).cast("timestamp"), F.col("z"))
        rows = {r["scope"]: (str(r["d"]), r["g"]) for r in d.select("scope", day.alias("d"), g.alias("g")).collect()}
        assert rows["NA"] == (expect_na, given)
        if req is None:
            assert rows["EU"] == ("2026-01-15", False)


def test_page_profile_and_counters(spark):
    pages = df(spark, "order_pages", [
        order_page("EU", DAY, None, body='{"payload": {"Orders": [{}], "NextToken": "X"}}'),
        order_page("EU", DAY, None, page_no=1, status=503, body='{"errors": []}'),
    ])
    lst = OrderListing(pages)
    prof = {r["page_no"]: r for r in LR.page_profile(lst).collect()}
    assert prof[0]["order_count"] == 1 and prof[0]["has_next_token"] and prof[0]["payload_keys"] == ["NextToken", "Orders"]
    assert prof[0]["next_token_excerpt"] == "X"
    assert prof[1]["status"] == 503 and prof[1]["order_count"] == 0
    c = LR.ingest_counters(lst).collect()[0]
    assert (c["pages"], c["failed_pages"], c["orders_raw_total"], c["orders_kept"]) == (1, 1, 1, 0)


def test_cap_orders(spark):
    pages = df(spark, "order_pages", [order_page("EU", DAY, [order("O1"), order("O2"), {}])])
    rows = LR.cap_orders(OrderListing(pages), max_pages=50, max_orders=2).collect()
    assert [r["amazon_order_id"] for r in sorted(rows, key=lambda r: r["rank"])] == ["O1", "O2"]
    assert {r["raw_orders_on_used_pages"] for r in rows} == {3}


def test_status_breakdown_and_late_changes(spark):
    pages = df(spark, "order_pages", [
        order_page("EU", DAY, [order("O1", status=" Canceled"), order("O2", status="Canceled"), order("O3", status="")]),
        order_page("EU", "2026-01-19", [order("O2", status="Canceled"), order("O1", status="Canceled")], mode="LastUpdated"),
    ])
    sb = {r["status"]: r["occurrences"] for r in LR.status_breakdown(OrderListing(pages)).collect()}
    assert sb == {"Canceled": 2, "UNKNOWN": 1}
    late = LR.late_status_changes(OrderListing(pages, "Created"), OrderListing(pages, "LastUpdated")).collect()
    assert [(r["amazon_order_id"], r["created_status"], r["updated_status"], r["became_canceled"]) for r in late] == [
        ("O1", " Canceled", "Canceled", True)]


def test_page_profile_names_members_without_writing_the_page_as_text(spark):
    pages = df(spark, "order_pages", [order_page("EU", DAY, [order("O1")], wrap=2)])
    profile = LR.page_profile(OrderListing(pages), compact=True)
    assert profile.first()["payload_keys"] == ["NextToken", "Orders"]
    assert "json_object_keys" not in profile._jdf.queryExecution().optimizedPlan().toString()

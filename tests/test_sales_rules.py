"""Counting rules of the daily sales outputs on small made-up listings.

Orders, marketplaces and item lines below are made up for the tests.
"""

from __future__ import annotations

import json

import pytest

from sellerflow.operators.orders import OrderListing
from sellerflow.operators.sales import DailySales
from sellerflow.operators import run_reports as RR
from tests.builders import df, dims, item_page, line, order, order_page

DAY = "2026-01-17"


def sales(spark, pages, items, mode="Created"):
    mp, _ = dims(spark)
    return DailySales(df(spark, "order_pages", pages), df(spark, "item_pages", items), mp, filter_mode=mode)


def by_country(d):
    return {r["country_code"]: r.asDict() for r in d.collect()}


def test_two_orders_one_canceled(spark):
    pages = [order_page("EU", DAY, [order("O1", "MDE", "Shipped", "Amazon"), order("O2", "MFR", "Canceled", "Amazon")])]
    items = [item_page("EU", DAY, "O1", [line("B000TEST", "SKU1", 2)]),
             item_page("EU", DAY, "O2", [line("B000TEST", "SKU1", 2)])]
    s = sales(spark, pages, items)
    rows = by_country(s.daily_agg)
    assert len(rows) == 8
    assert rows["EU"]["orders_count"] == 1 and rows["EU"]["units_sold"] == 2
    assert all(r["excluded_canceled_orders"] == 1 for r in rows.values())
    assert s.order_items_raw.count() == 2
    asin = {r["country"]: (r["orders_count"], r["units_sold"], r["canceled_orders"]) for r in s.sales_asin_daily.collect()}
    assert asin == {"DE": (1, 2, 0), "FR": (0, 0, 1)}


def test_empty_order_object_gives_zero_rows(spark):
    pages = [order_page("EU", DAY, None, body='{"payload": {"Orders": [{}], "NextToken": "X"}}')]
    s = sales(spark, pages, [])
    rows = by_country(s.daily_agg)
    assert len(rows) == 8 and all(r["orders_count"] == 0 and r["units_sold"] == 0 for r in rows.values())
    assert s.listing.occurrences.count() == 1 and s.listing.kept.count() == 0


def test_repeated_listing_counts_order_once_units_twice(spark):
    o = order("O1")
    pages = [order_page("EU", DAY, [o, o])]
    items = [item_page("EU", DAY, "O1", [line("B1", "S1", 2)])]
    s = sales(spark, pages, items)
    de = by_country(s.daily_agg)["DE"]
    assert (de["orders_count"], de["units_sold"]) == (1, 4)
    a = s.sales_asin_daily.collect()[0]
    assert (a["orders_count"], a["units_sold"]) == (2, 4)
    dd = by_country(s.daily_agg_deduped)["DE"]
    assert (dd["orders_count"], dd["units_sold"]) == (1, 2)


def test_overlapping_flags_and_untrimmed_status(spark):
    pages = [order_page("EU", DAY, [order("O1", status="CANCELLED", channel="Retail"),
                                    order("O2", status=" Canceled", channel=None)])]
    items = [item_page("EU", DAY, "O1", [line("B1")]), item_page("EU", DAY, "O2", [line("B2", qty=3)])]
    s = sales(spark, pages, items)
    eu = by_country(s.daily_agg)["EU"]
    assert eu["excluded_canceled_orders"] == 1 and eu["excluded_non_amazon_orders"] == 1
    assert (eu["orders_count"], eu["units_sold"]) == (1, 3)
    asin = {r["asin"]: (r["orders_count"], r["units_sold"], r["canceled_orders"]) for r in s.sales_asin_daily.collect()}
    assert asin == {"B1": (0, 0, 1), "B2": (1, 3, 0)}


def test_asin_rows_before_exclusion_and_zero_units(spark):
    pages = [order_page("EU", DAY, [order("O1", channel="Non-Amazon"), order("O2")])]
    items = [item_page("EU", DAY, "O1", [line("B1", qty=4)]), item_page("EU", DAY, "O2", [line("B2", qty=1, cancelled=3)])]
    s = sales(spark, pages, items)
    asin = {r["asin"]: (r["orders_count"], r["units_sold"], r["canceled_orders"]) for r in s.sales_asin_daily.collect()}
    assert asin == {"B1": (0, 0, 0), "B2": (1, 0, 0)}
    assert all(r["excluded_non_amazon_orders"] is None for r in s.sales_asin_daily.collect())


def test_missing_asin_counts_units_but_no_asin_row(spark):
    pages = [order_page("EU", DAY, [order("O1")])]
    items = [item_page("EU", DAY, "O1", [line(None, qty=5)])]
    s = sales(spark, pages, items)
    assert by_country(s.daily_agg)["DE"]["units_sold"] == 5
    assert s.sales_asin_daily.count() == 0
    stats = {r["country"]: r for r in RR.item_stats_by_country(s).collect()}
    assert stats["DE"]["items_fetched"] == 1 and stats["DE"]["items_after_filter"] == 5


def test_exclusions_scope_wide_and_no_total_outside_eu(spark):
    pages = [order_page("NA", DAY, [order("O1", "MUS", "Canceled", "Amazon.com")])]
    items = [item_page("NA", DAY, "O1", [line("B1")])]
    rows = by_country(sales(spark, pages, items).daily_agg)
    assert sorted(rows) == ["CA", "MX", "US"]
    assert all(r["excluded_canceled_orders"] == 1 for r in rows.values())


def test_unknown_marketplaces_merge_into_first(spark):
    pages = [order_page("EU", DAY, [order("O1", "X1"), order("O2", "X2"), order("O3", "MUS")])]
    items = [item_page("EU", DAY, o, [line("B1")]) for o in ("O1", "O2", "O3")]
    rows = by_country(sales(spark, pages, items).daily_agg)
    assert rows["UNK"]["marketplace_id"] == "X1" and rows["UNK"]["orders_count"] == 3
    assert rows["EU"]["orders_count"] == 3


@pytest.mark.parametrize("cancelled,units", [("3", 2), (2.7, 3), ("2.7", 5), (None, 5), (True, 4), (" 1 ", 4)])
def test_loose_integer_reading(spark, cancelled, units):
    pages = [order_page("EU", DAY, [order("O1")])]
    items = [item_page("EU", DAY, "O1", [line("B1", qty=5, cancelled=cancelled)])]
    assert by_country(sales(spark, pages, items).daily_agg)["DE"]["units_sold"] == units


def test_unreadable_quantity_is_rejected_not_fatal(spark):
    pages = [order_page("EU", DAY, [order("O1")])]
    items = [item_page("EU", DAY, "O1", [line("B1", qty="2.7"), line("B2", qty=2)])]
    s = sales(spark, pages, items)
    raw = {r["asin"]: r["quantity_ordered"] for r in s.order_items_raw.collect()}
    assert raw == {"B1": None, "B2": 2}
    rep = {r["table_name"]: r for r in RR.rejected_rows_report(s).collect()}
    assert rep["order_items_raw"]["rows_rejected"] == 1
    assert rep["order_items_raw"]["sample_errors"] == ['quantity_ordered: "2.7"']
    assert rep["orders_raw"]["rows_rejected"] == 0


def test_stored_for_rejects_only_unreadable_lines_keep_their_json(spark):
    pages = [order_page("EU", DAY, [order("O1")])]
    items = [item_page("EU", DAY, "O1", [line("B1", qty="2.7"), line("B2", qty=2)])]
    s = sales(spark, pages, items).materialize(with_raw=False, rejects_only=True)
    assert {r["asin"]: r["raw_json"] is not None for r in s.items.lines.collect()} == {"B1": True, "B2": False}
    [rejected] = RR.rejected_item_rows(s).collect()
    assert json.loads(rejected["raw_json_str"]) == line("B1", qty="2.7")


def test_failed_listing_slot_withholds_group_and_retry_counts(spark):
    failed = order_page("EU", DAY, [], page_no=1, status=503, body='{"errors": []}')
    retried = [order_page("UK", DAY, [], status=429, body="{}"), order_page("UK", DAY, [order("O9", "MUK")])]
    pages = [order_page("EU", DAY, [order("O1")]), failed] + retried
    items = [item_page("EU", DAY, "O1", [line()]), item_page("UK", DAY, "O9", [line(qty=7)])]
    s = sales(spark, pages, items)
    got = {(r["scope"], r["country_code"]): r["units_sold"] for r in s.daily_agg.collect()}
    assert got == {("UK", "UK"): 7}
    assert {r["scope"]: r["failed"] for r in s.groups.collect()} == {"EU": True, "UK": False}


def test_item_payload_states(spark):
    pages = [order_page("EU", DAY, [order("O1"), order("O2"), order("O3"), order("O4")])]
    items = [item_page("EU", DAY, "O1", body="{}"), item_page("EU", DAY, "O2", body='{"OrderItems": []}'),
             item_page("EU", DAY, "O3", status=503, body='{"errors": [{"code": "X", "message": "down"}]}')]
    s = sales(spark, pages, items)
    bad = {r["amazon_order_id"]: r["state"] for r in RR.check_item_payloads(s).collect()}
    assert bad == {"O1": "missing_key", "O3": "failed", "O4": "absent"}
    assert s.daily_agg.count() == 0
    stats = {r["country"]: r["first_error"] for r in RR.item_stats_by_country(s).collect()}
    assert stats["DE"] == "OrderItems missing in response payload"


def test_empty_items_list_fails_presence_check(spark):
    pages = [order_page("EU", DAY, [order("O2")])]
    items = [item_page("EU", DAY, "O2", body='{"OrderItems": []}')]
    s = sales(spark, pages, items)
    row = RR.check_items_present(s).collect()[0]
    assert (row["orders_count"], row["items_rows_count"], row["status"]) == (1, 0, "ORDER_ITEMS_EMPTY")
    assert RR.check_items_present(s, dry=True).collect()[0]["status"] == "ok"
    assert RR.run_summary(s).collect()[0]["status"] == "ORDER_ITEMS_EMPTY"


def test_raw_json_keeps_unknown_members_and_debug_annotation(spark):
    import json
    pages = [order_page("EU", DAY, [order("O1", Nested={"deep": [1, {"x": "ü"}]})])]
    items = [item_page("EU", DAY, "O1", [line("B1", qty=2, Extra={"k": None})])]
    s = sales(spark, pages, items)
    raw = json.loads(s.orders_raw(debug=True).collect()[0]["raw_json_str"])
    assert raw["Nested"] == {"deep": [1, {"x": "ü"}]}
    assert raw["_debug_units_sold"] == 2 and raw["_debug_valid"] is True
    item = json.loads(s.order_items_raw.collect()[0]["raw_json_str"])
    assert item["Extra"] == {"k": None}


def test_repartitioned_input_gives_same_rows(spark):
    pages = [order_page("EU", DAY, [order(f"O{i}", ["MDE", "MFR", "X1"][i % 3]) for i in range(30)], page_no=p)
             for p in range(3)]
    items = [item_page("EU", DAY, f"O{i}", [line(f"B{i % 4}", qty=i % 5)]) for i in range(30)]
    mp, _ = dims(spark)
    op, ip = df(spark, "order_pages", pages), df(spark, "item_pages", items)
    a = DailySales(op, ip, mp).daily_agg.collect()
    b = DailySales(op.repartition(7), ip.repartition(5), mp).daily_agg.collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_country_rows_sum_to_total(spark):
    pages = [order_page("EU", DAY, [order(f"O{i}", ["MDE", "MFR", "X1", "MPL"][i % 4]) for i in range(20)])]
    items = [item_page("EU", DAY, f"O{i}", [line("B1", qty=i)]) for i in range(20)]
    rows = by_country(sales(spark, pages, items).daily_agg)
    total = rows.pop("EU")
    assert sum(r["orders_count"] for r in rows.values()) == total["orders_count"]
    assert sum(r["units_sold"] for r in rows.values()) == total["units_sold"]


def test_listing_keeps_keyless_out(spark):
    pages = [order_page("EU", DAY, [order("", "MDE"), order("O1", None), order(" ", "MDE"), {}])]
    lst = OrderListing(df(spark, "order_pages", pages))
    assert lst.occurrences.count() == 4
    assert [r["amazon_order_id"] for r in lst.kept.collect()] == [" "]

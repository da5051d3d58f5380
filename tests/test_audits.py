"""Unreadable pages, reproduced runs, stock cover, restated days and the checked load.

All pages, orders and published rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from sellerflow.operators import audits as AU
from sellerflow.operators import run_reports as RR
from sellerflow.operators.inventory import StockRuns
from sellerflow.operators.listing_reports import ingest_counters
from sellerflow.operators.orders import OrderListing
from sellerflow.operators.pages import page_attempts, settle_slots
from sellerflow.operators.sales import DailySales
from sellerflow.operators.stock_cover import stock_cover
from sellerflow.plans.incremental import incremental_sales_run
from sellerflow.plans.load import publish_and_validate, publish_late_changes
from sellerflow.plans.restate import restate_late_changes
from sellerflow.sinks.history import conform, read_runs, stamp
from sellerflow.sources.tables import SCHEMAS
from tests.builders import df, dims, item_page, line, order, order_page, stock_page

DAY, DAY2 = "2026-01-17", "2026-01-18"
T1, T2 = dt.datetime(2026, 1, 19, 1), dt.datetime(2026, 1, 19, 2)


def test_unreadable_pages_and_their_reasons(spark):
    bodies = {
        "<html>busy</html>": "not_json", " ": "not_json", "{} {}": "not_json", '{"Orders": []}], [1': "not_json",
        '{"Orders": []}, "v": 1': "not_json", "[1]": "not_object", "null": "not_object", '{"payload": {}}': "missing_list",
        '{"orders": []}': "missing_list", '{"Orders": {}}': "not_list", '{"Orders": null}': None, '{"Orders": []}': None,
        '{"Orders": 1, "Orders": []}': None,
    }
    pages = [order_page("EU", DAY, [], page_no=i, body=body) for i, body in enumerate(bodies)]
    pages.append(order_page("EU", DAY, [], page_no=99, status=503, body="<html>"))  # never answered with success
    stock = [stock_page("awd", "NA", "US_AWD", DAY, []), stock_page("fba", "NA", "US", DAY, "none")]
    attempts = page_attempts(df(spark, "order_pages", pages), None, df(spark, "stock_pages", stock))
    found = AU.unreadable_pages(attempts, settle_slots(attempts)).collect()
    orders = {r.body: r.reason for r in found if r.source == "order"}
    assert orders == {body: reason for body, reason in bodies.items() if reason}
    assert [(r.request_key, r.reason) for r in found if r.source == "stock"] == [("US", "not_list")]


def test_each_page_body_is_parsed_once_to_judge_it(spark, capsys):
    attempts = page_attempts(df(spark, "order_pages", [order_page("EU", DAY, [])]))
    AU.unreadable_pages(attempts, settle_slots(attempts)).explain()
    assert capsys.readouterr().out.count("parseJson") == 1


def sales_of(spark, orders, items, mode="Created"):
    return DailySales(df(spark, "order_pages", orders), df(spark, "item_pages", items), dims(spark)[0], mode)


def test_rows_are_dealt_by_page_before_copies_are_sorted_out(spark, capsys):
    page = order_page("EU", DAY, [order("O1"), order("O1")])
    listing = OrderListing(df(spark, "order_pages", [page, page]))
    assert listing.occurrences.count() == 2
    listing.occurrences.select("raw_json").explain()
    plan = capsys.readouterr().out
    assert plan.rindex("partial_first(raw_json") < plan.index("Exchange hashpartitioning(page_id"), plan


def test_stored_sales_answer_every_count_without_parsing_again(spark, capsys):
    orders = [order_page("UK", DAY, [order("O1", "MUK"), order("O2", "MUK"), order("O3", "MUK"), {}])]
    items = [item_page("UK", DAY, "O1", [line(qty=2), line(qty=1)]), item_page("UK", DAY, "O2"), item_page("UK", DAY, "O3", body="{}")]
    sales = sales_of(spark, orders, items).materialize()
    counters = ingest_counters(sales.listing)
    assert counters.select("orders_raw_total", "orders_kept").collect() == [(4, 3)]
    found = sales.occurrences.select("amazon_order_id", "item_page_state", "lines", "units_sold")
    assert sorted(found.collect()) == [("O1", "ok", 2, 3), ("O2", "ok", 0, 0), ("O3", "missing_key", 0, 0)]
    counters.explain()
    assert "parseJson" not in capsys.readouterr().out


def test_incremental_run_parses_the_pages_once(spark, capsys, tmp_path):
    sales = sales_of(spark, [order_page("UK", DAY, [order("O1", "MUK")])], [item_page("UK", DAY, "O1", [line(qty=2)])])
    assert incremental_sales_run(spark, sales, None, str(tmp_path), T1, T1).count() == 1
    sales.fact_order_asin.explain()
    assert "parseJson" not in capsys.readouterr().out


def test_reproduced_differing_and_missing_days(spark):
    orders = [order_page("UK", DAY, [order("O1", "MUK")]), order_page("UK", DAY2, [order("O2", "MUK")])]
    items = [item_page("UK", DAY, "O1", [line(qty=2)]), item_page("UK", DAY2, "O2", [line(qty=3)])]
    created, updated = sales_of(spark, orders, items), sales_of(spark, orders, items, "LastUpdated")
    run = stamp(created.daily_agg, "r1", T1)
    wrong = stamp(created.daily_agg.where(F.col("snapshot_date") == DAY2).withColumn("units_sold", F.lit(9)), "r2", T2)
    gone = run.where(F.col("snapshot_date") == DAY).withColumn("scope", F.lit("NA"))  # nothing landed for it
    history = [conform(part, SCHEMAS["agg_history"])[0] for part in (run, wrong, gone)]
    found = AU.reproduce_published_days(history[0].unionByName(history[1]).unionByName(history[2]), created, updated)
    assert {(r[0], str(r[1]), *r[2:]) for r in found.collect()} == {
        ("UK", DAY, "r1", 0, 0, "REPRODUCED"), ("UK", DAY2, "r2", 1, 1, "DIFFERS"), ("NA", DAY, "r1", 1, 0, "NO_INPUT")}


def test_stock_cover_counts_known_days_before_the_run(spark):
    orders = [order_page("EU", d, [order(f"O{d}")]) for d in (DAY, DAY2)]
    items = [item_page("EU", DAY, f"O{DAY}", [line("B1", qty=4), line("B2", qty=1)]),
             item_page("EU", DAY2, f"O{DAY2}", [line("B1", qty=50)])]  # the day of the run itself is no part of its window
    record = lambda asin, n: {"asin": asin, "inventoryDetails": {"fulfillableQuantity": n}}
    stock = [stock_page("fba", "EU", "DE", DAY2, [record("B1", 5), record("B1", 3), record("B3", 1), record("", 1)]),
             stock_page("fba", "EU", "UK", DAY2, [record("B1", 7)]),  # read from the UK's own run instead
             stock_page("fba", "UK", "UK", DAY2, [record("B1", 7)]),
             stock_page("fba", "UK", "UK", DAY2, [], status=503, page_no=1)]  # so this pool is not complete
    found = stock_cover(StockRuns(df(spark, "stock_pages", stock), dims(spark)[1]), sales_of(spark, orders, items))
    rows = {(r.inv_pool, r.asin): (r.qty_available, r.units_sold, r.days_known, r.days_of_cover) for r in found.collect()}
    assert rows == {("DE", "B1"): (8, 4, 1, 2.0), ("DE", "B2"): (0, 1, 1, 0.0), ("DE", "B3"): (1, 0, 1, None)}


def test_restated_days_take_newest_status_and_lines(spark):
    early, late = {"LastUpdateDate": "2026-01-17T10:00:00Z"}, {"LastUpdateDate": "2026-01-18T10:00:00Z"}
    orders = [order_page("UK", DAY, [order("O1", "MUK", **early), order("O2", "MUK", **early)]),
              order_page("UK", DAY2, [order("O3", "MUK", **late)]),
              order_page("UK", DAY2, [order("O1", "MUK", "Canceled", **late), order("O9", "MUK", **late)], mode="LastUpdated")]
    items = [item_page("UK", DAY, "O1", [line(qty=2)]), item_page("UK", DAY, "O2", [line(qty=2)]),
             item_page("UK", DAY2, "O3", [line(qty=1)]), item_page("UK", DAY2, "O2", [line(qty=5)])]
    out = tempfile.mkdtemp(prefix="sellerflow-test-out-")
    found = restate_late_changes(df(spark, "order_pages", orders), df(spark, "item_pages", items), dims(spark)[0], out, "r1", T1)
    rows = {str(r.snapshot_date): (r.orders_count, r.units_sold, r.excluded_canceled_orders, r.orders_change, r.units_change)
            for r in found.collect()}
    assert rows == {DAY: (1, 5, 1, -1, 1), DAY2: (1, 1, 0, 0, 0)}
    assert [str(r.snapshot_date) for r in read_runs(spark, f"{out}/orders_daily_agg").collect()] == [DAY]


def test_load_of_one_scope_publishes_and_checks(spark):
    orders = df(spark, "order_pages", [order_page("EU", DAY, [order("O1")]), order_page("EU", DAY2, [order("O2")]),
                                       order_page("UK", DAY, [order("O3", "MUK")])])
    items = df(spark, "item_pages", [item_page("EU", DAY, "O1", [line()]), item_page("UK", DAY, "O3", [line()])])
    histories = {name: df(spark, name, []) for name in ("agg_history", "item_history", "asin_history")}
    out = tempfile.mkdtemp(prefix="sellerflow-test-out-")

    def load(run_id, at, scope="eu"):
        found = publish_and_validate(spark, orders, items, dims(spark)[0], histories, out, run_id, at, scope)
        return {(r.scope, str(r.snapshot_date), r.check_name): (r.result, r.observed) for r in found.collect()}

    first = load("r1", T1)
    assert first["EU", DAY, "load"] == ("PASS", 8) and first["EU", DAY2, "load"] == ("FAIL", 0)  # O2 has no item page
    assert {key[2] for key in first if key[1] == DAY} == {
        "load", "item_keys", "asin_keys", "agg_duplicates", "total_row", "latest_total_view"}
    assert {result for key, (result, _) in first.items() if key[1] == DAY} == {"PASS"} and len(first) == 7
    assert load("r2", T2) == first
    assert spark.table("latest_total").first().run_id == "r2"
    with pytest.raises(ValueError, match="not later"):
        load("r3", T1)
    with pytest.raises(ValueError, match="unknown scope"):
        load("r4", T2 + dt.timedelta(hours=1), "XX")
    later = T2 + dt.timedelta(hours=2)
    for day, expected in ((DAY2, [("EU", "load", "FAIL", 0)]), ("2020-01-01", [])):  # nothing to publish
        found = publish_and_validate(spark, orders, items, dims(spark)[0], histories, tempfile.mkdtemp(), "7", later, "EU", day)
        assert [(r.scope, r.check_name, r.result, r.observed) for r in found.collect()] == expected


def test_pages_that_are_no_object_fail_their_group(spark):
    # Bodies made up for the test: text for people, cut JSON, two values, and a text too long to read.
    bodies = ["<html>busy</html>", '{"Orders": [', '{"Orders": []} {}', "[]", json.dumps({"Orders": [{"BuyerNote": "x" * 21_000_000}]})]
    days = [f"2026-01-{i + 1:02}" for i in range(len(bodies) + 1)]
    pages = [order_page("UK", d, [], body=b) for d, b in zip(days, bodies)] + [order_page("UK", days[-1], [], wrap=2)]
    sales = sales_of(spark, pages, [])
    assert {str(r.snapshot_date) for r in sales.daily_agg.collect()} == {days[-1]}
    assert {r.stage for r in RR.verify_run(sales).where("NOT ok").collect()} == {"list_orders"}


def test_late_changes_show_what_they_replace(spark):
    orders = df(spark, "order_pages", [order_page("UK", DAY, [order("O1", "MUK"), order("O2", "MUK")], mode="LastUpdated")])
    items = df(spark, "item_pages", [item_page("UK", DAY, o, [line(qty=2)]) for o in ("O1", "O2")])
    histories = {name: df(spark, name, []) for name in ("item_history", "asin_history")}
    day = dt.date.fromisoformat(DAY)
    old = ("r0", T1 - dt.timedelta(days=1), day, "UK", "UK", "MUK", 5, 6, "Created", 0, 0)
    histories["agg_history"] = df(spark, "agg_history", [old])
    out, found = tempfile.mkdtemp(prefix="sellerflow-test-out-"), []
    for run_id, at in (("r1", T1), ("r2", T2)):
        rows = publish_late_changes(spark, orders, items, dims(spark)[0], histories, out, run_id, at, "uk", DAY).collect()
        found += [(r.country_code, r.orders_count, r.units_sold, r.orders_before, r.units_before) for r in rows]
        assert [(r.run_id, r.orders_count) for r in spark.table("latest_country").collect()] == [(run_id, 2)]
    assert found == [("UK", 2, 4, 5, 6), ("UK", 2, 4, 2, 4)]


def test_audit_names_what_a_stopped_run_lacks(spark):
    day = dt.date.fromisoformat(DAY)
    agg = [(r, T1, day, "UK", "UK", "MUK", n, n, "Created", 0, 0) for r, n in (("whole", 1), ("empty", 0), ("no items", 1), ("differs", 1))]
    item = lambda r, asin: (r, T1, day, "UK", "O1", asin, "S1", 1, "Shipped", "{}", "UK", "MUK")
    asin = lambda r, a: (r, "UK", day, "UK", "MUK", a, 1, 1, 0, T1)
    items = [item("whole", "A"), item("whole", "A"), item("whole", None), item("whole", ""), item("differs", "A"), item("late", "A")]
    asins = [asin("whole", "A"), asin("differs", "B"), asin("differs", "C"), asin("late", "A")]
    found = AU.audit_published_runs(df(spark, "agg_history", agg), df(spark, "item_history", items), df(spark, "asin_history", asins))
    assert {r.run_id: tuple(r)[3:] for r in found.collect()} == {
        "whole": (1, 4, 1, 0, 0, "COMPLETE"), "empty": (1, 0, 0, 0, 0, "COMPLETE"), "no items": (1, 0, 0, 0, 0, "NO_ITEMS"),
        "differs": (1, 1, 2, 1, 2, "ASINS_DIFFER"), "late": (0, 1, 1, 0, 0, "NO_AGGREGATE")}


def test_units_reconcile_passes_and_fails(spark):
    orders, items = [order_page("UK", DAY, [order("O1", "MUK")] * 2)], [item_page("UK", DAY, "O1", [line(qty=2), line(None)])]
    sales = sales_of(spark, orders, items)
    assert [r[2:] for r in RR.check_units_reconcile(sales).collect()] == [(6, 6, [], True)]
    sales.items.__dict__["lines"] = sales.items.lines.where("line_no = 0")  # a line was lost
    assert [r[2:] for r in RR.check_units_reconcile(sales).collect()] == [(6, 4, [], False)]
    assert [r.failed_checks for r in RR.verify_run(sales).collect()] == [["units_reconcile"]]

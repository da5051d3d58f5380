"""Stock records, serving views and load checks on small made-up tables.

Stock records, runs and history rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from sellerflow.operators import quality as QC
from sellerflow.operators import snapshots as SN
from sellerflow.operators.inventory import StockRuns
from tests.builders import df, dims, stock_page

WEEK = "2026-01-14"


def fba_rec(asin, details=...):
    r = {"asin": asin, "sellerSku": f"{asin}-S"}
    if details is not ...:
        r["inventoryDetails"] = details
    return r


def test_fba_quantities_wrapped_and_clamped(spark):
    _, routes = dims(spark)
    details = {"fulfillableQuantity": "7", "inboundWorkingQuantity": 1, "inboundShippedQuantity": None,
               "inboundReceivingQuantity": 4,
               "reservedQuantity": {"totalReservedQuantity": 3, "pendingCustomerOrderQuantity": 5}}
    pages = [stock_page("fba", "EU", "DE", WEEK, [fba_rec("A1", details), fba_rec("A1", {}), fba_rec(None)], wrap=1)]
    runs = StockRuns(df(spark, "stock_pages", pages), routes)
    rows = sorted(runs.fba.collect(), key=lambda r: r["pos"])
    q = rows[0]
    assert (q["qty_available"], q["qty_inbound"], q["qty_reserved_total"], q["qty_reserved_customer_orders"],
            q["qty_reserved_effective"]) == (7, 5, 3, 5, 0)
    assert q["marketplace_id"] == "MDE" and q["inv_pool"] == "DE"
    assert all(r["qty_available"] == 0 and r["qty_reserved_effective"] == 0 for r in rows[1:])
    assert rows[2]["asin"] is None


def test_routing_awd_and_shared_uk_pool(spark):
    _, routes = dims(spark)
    pages = [
        stock_page("fba", "EU", "UK", WEEK, [fba_rec("A1")]), stock_page("fba", "UK", "UK", WEEK, [fba_rec("A1")]),
        stock_page("awd", "NA", "US_AWD", WEEK, [{"asin": "A2", "availableQuantity": "4", "totalQuantity": 8}]),
        stock_page("awd", "EU", "US_AWD", WEEK, [{"asin": "A3", "availableQuantity": 1}]),
        stock_page("fba", "NA", "US", WEEK, [], status=503),
    ]
    runs = StockRuns(df(spark, "stock_pages", pages), routes)
    recs = runs.records.collect()
    assert sorted((r["scope"], r["programme"], r["inv_pool"]) for r in recs) == [
        ("EU", "FBA", "UK"), ("NA", "AWD", "US_AWD"), ("UK", "FBA", "UK")]
    awd = [r for r in recs if r["programme"] == "AWD"][0]
    assert (awd["qty_available"], awd["qty_inbound"], awd["marketplace_id"], awd["qty_reserved_total"]) == (4, 0, None, None)
    pools = {(r["scope"], r["inv_pool"]): r["landed"] for r in runs.pools.collect()}
    assert pools == {("EU", "DE"): False, ("EU", "UK"): True, ("UK", "UK"): True, ("NA", "US"): False,
                     ("NA", "US_AWD"): True}
    summ = {r["scope"]: (r["fba_rows_count"], r["awd_rows_count"], r["failed_pages"], r["ok"]) for r in runs.summary.collect()}
    assert summ == {"EU": (1, 0, 0, True), "UK": (1, 0, 0, True), "NA": (0, 1, 1, False)}


def _agg(run, at, country, mid="MDE", orders=1, units=1, scope="EU", day="2026-01-17", mode="Created"):
    return (run, at, dt.date.fromisoformat(day), scope, country, mid, orders, units, mode, 0, 0)


def test_views_and_batches(spark):
    t1, t2 = dt.datetime(2026, 1, 18, 1, 0, 0), dt.datetime(2026, 1, 18, 2, 0, 0)
    hist = df(spark, "agg_history", [
        _agg("A", t1, "DE", orders=1), _agg("A", t1, "UNK", "X1"), _agg("A", t1, "EU", "__ALL__", orders=2),
        _agg("B", t2, "DE", orders=5), _agg("B", t2, "EU", "__ALL__", orders=5),
    ])
    country = {(r["country"], r["marketplace_id"]): r["run_id"] for r in SN.latest_country(hist).collect()}
    assert country == {("DE", "MDE"): "B", ("UNK", "X1"): "A"}
    assert [r["run_id"] for r in SN.latest_total(hist).collect()] == ["B"]
    assert {r["run_id"] for r in SN.latest_batch(hist).collect()} == {"B"}
    eu = {r["run_id"]: r["passed"] for r in QC.check_eu_total_sum(hist).collect()}
    assert eu == {"A": False, "B": True}


def test_double_load_in_one_second(spark):
    t = dt.datetime(2026, 1, 18, 1, 0, 0)
    hist = df(spark, "agg_history", [
        _agg("A", t, "DE"), _agg("A", t, "EU", "__ALL__"), _agg("B", t, "DE"), _agg("B", t, "EU", "__ALL__")])
    assert QC.check_agg_duplicates(hist).collect()[0]["result"] == "FAIL"
    tr = QC.check_total_row(hist).collect()[0]
    assert (tr["result"], tr["summary_rows"]) == ("FAIL", 2)
    assert QC.check_latest_total_view(hist).collect()[0]["result"] == "PASS"
    assert [r["run_id"] for r in SN.latest_total(hist).collect()] == ["B"]
    idem = QC.check_idempotent(hist).collect()[0]
    assert (idem["newest_run_id"], idem["previous_run_id"], idem["identical"]) == ("B", "A", True)


def test_key_checks(spark):
    t = dt.datetime(2026, 1, 18, 1, 0, 0)
    rows = [("R", t, dt.date(2026, 1, 17), "EU", "O1", "B1", sku, 1, "Shipped", "{}", "DE", "MDE") for sku in ("S1", "S2")]
    rows.append(("R", t, dt.date(2026, 1, 17), "EU", "O2", None, "S3", 1, "Shipped", "{}", "DE", "MDE"))
    r = QC.check_item_keys(df(spark, "item_history", rows)).collect()[0]
    assert (r["row_count"], r["distinct_key_count"], r["passed"]) == (3, 1, False)

"""The inventory load, stock movements and demand forecasts.

Stock records, orders and runs below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from sellerflow.operators.demand import forecast_demand
from sellerflow.operators.inventory import StockRuns
from sellerflow.operators.sales import DailySales
from sellerflow.operators.stock_movements import stock_movements
from sellerflow.plans.inventory_job import publish_inventory
from sellerflow.sinks.history import read_runs
from tests.builders import df, dims, item_page, line, order, order_page, stock_page

AT = dt.datetime(2026, 1, 20, 3, 0, 0)


def record(asin, units, reserved=0):
    return {"asin": asin, "sellerSku": f"{asin}-S", "inventoryDetails": {
        "fulfillableQuantity": units, "reservedQuantity": {"totalReservedQuantity": reserved}}}


def published(spark, pages, out_dir, run_id="load", at=AT, **which):
    _, routes = dims(spark)
    histories = {name: df(spark, name, []) for name in ("fba_history", "awd_history")}
    rows = publish_inventory(spark, df(spark, "stock_pages", pages), routes, histories, out_dir, run_id, at, **which)
    return {(r.scope, str(r.snapshot_date), r.inv_pool): (r.result, r.rows_published, r.rows_served) for r in rows.collect()}


def test_broken_runs_are_withheld_whole(spark, tmp_path):
    broken = list(stock_page("fba", "EU", "UK", "2026-01-14", []))
    broken[-1] = "<html>busy</html>"
    pages = [
        stock_page("fba", "EU", "DE", "2026-01-07", [record("A1", 3)]),
        stock_page("fba", "EU", "UK", "2026-01-07", [record("A1", 1), record("A2", 1)]),
        stock_page("fba", "EU", "DE", "2026-01-14", [record("A1", 9)]), tuple(broken),
        stock_page("fba", "UK", "UK", "2026-01-07", [record("A1", 1)]),
        stock_page("fba", "NA", "US", "2026-01-07", [record("A1", 1)]),  # the AWD pool was never asked for
    ]
    out = str(tmp_path / "stock")
    assert published(spark, pages, out) == {
        ("EU", "2026-01-07", "DE"): ("PASS", 1, 1), ("EU", "2026-01-07", "UK"): ("PASS", 2, 1),
        ("EU", "2026-01-14", "DE"): ("FAIL", 0, 0), ("EU", "2026-01-14", "UK"): ("FAIL", 0, 0),
        ("UK", "2026-01-07", "UK"): ("PASS", 1, 1),
        ("NA", "2026-01-07", "US"): ("FAIL", 0, 0), ("NA", "2026-01-07", "US_AWD"): ("FAIL", 0, 0),
    }
    loads = read_runs(spark, f"{out}/inventory_fba").select("run_id", "ingested_at").distinct().orderBy("ingested_at").collect()
    assert [r.run_id for r in loads] == ["load-EU-2026-01-07", "load-UK-2026-01-07"]
    assert loads[0].ingested_at < loads[1].ingested_at == AT

    # A later load of the mended page is served at once, even with an earlier clock.
    mended = [*pages, stock_page("fba", "EU", "UK", "2026-01-14", [record("A1", 5)])]
    assert published(spark, mended, out, "again", AT - dt.timedelta(days=1), scope="eu", snapshot_date="2026-01-14") == {
        ("EU", "2026-01-14", "DE"): ("PASS", 1, 1), ("EU", "2026-01-14", "UK"): ("PASS", 1, 1)}


def test_inventory_load_of_nothing(spark, tmp_path):
    assert published(spark, [], str(tmp_path / "empty")) == {}
    with pytest.raises(ValueError, match="unknown scope"):
        published(spark, [], str(tmp_path / "unknown"), scope="JP")


def sales_of(spark, units):
    """Sales in Germany with ``units`` {(day, asin): units}; a day without units lists no order."""
    orders, items = [], []
    days = sorted({day for day, _ in units})
    for day in days:
        listed = [(f"O-{day}-{asin}", asin, n) for (d, asin), n in units.items() if d == day and n]
        orders.append(order_page("EU", day, [order(oid) for oid, _, _ in listed]))
        items += [item_page("EU", day, oid, [line(asin, qty=n)]) for oid, asin, n in listed]
    marketplaces, _ = dims(spark)
    return DailySales(df(spark, "order_pages", orders), df(spark, "item_pages", items), marketplaces).materialize()


def test_stock_movements_balance(spark):
    sales = sales_of(spark, {("2026-01-01", "A1"): 2, ("2026-01-02", "A1"): 1, ("2026-01-02", "A2"): 4,
                             ("2026-01-03", "A1"): 5, ("2026-01-05", "A1"): 7})
    pages = [
        stock_page("fba", "EU", "DE", "2026-01-01", [record("A1", 10), record("A1", 1), record(None, 8), record("", 8)]),
        stock_page("fba", "EU", "DE", "2026-01-02", [], status=503),  # no end of an interval
        stock_page("fba", "EU", "DE", "2026-01-03", [record("A1", 6, reserved=3), record("A3", 1)]),
        stock_page("fba", "EU", "DE", "2026-01-06", [record("A1", 20)]),
    ]
    _, routes = dims(spark)
    rows = stock_movements(StockRuns(df(spark, "stock_pages", pages), routes), sales).collect()
    found = {(r.asin, r.previous_date.day, r.snapshot_date.day): tuple(r)[5:] for r in rows}
    assert found == {
        ("A1", 1, 3): (11, 9, 3, 0, 1), ("A2", 1, 3): (0, 0, 4, 0, 4), ("A3", 1, 3): (0, 1, 0, 0, 1),
        ("A1", 3, 6): (9, 20, 12, 1, 23), ("A3", 3, 6): (1, 0, 0, 1, -1),
    }


def test_forecasts_follow_level_and_weekday(spark):
    # Five weeks of 2 units a day and 9 on Saturdays; another product sells once, on the last day.
    first = dt.date(2025, 12, 1)
    days = [first + dt.timedelta(days=i) for i in range(35)]
    units = {(str(d), "A1"): 9 if d.weekday() == 5 else 2 for d in days if d != days[30]}
    units[str(days[-1]), "A2"] = 3
    rows = forecast_demand(sales_of(spark, units)).collect()
    assert len(rows) == 28 and all(r.units_forecast >= 0 for r in rows)
    by_day = {(r.asin, r.snapshot_date): r for r in rows}
    for (asin, day), r in by_day.items():
        sold = units.get((str(day), asin), 0) if day in days and day != days[30] else None
        assert r.units_sold == sold
        if asin == "A1":
            assert abs(r.units_forecast - (9 if day.weekday() == 5 else 2)) < 2
        elif day <= days[-1]:
            assert r.units_forecast == 0  # made before its only sale
        else:
            assert r.units_forecast > 0


def test_forecasts_of_first_days(spark):
    rows = forecast_demand(sales_of(spark, {("2026-01-01", "A1"): 3})).collect()
    assert len(rows) == 14
    assert {r.units_forecast for r in rows if r.snapshot_date <= dt.date(2026, 1, 1)} == {0.0}
    assert all(r.units_forecast > 0 for r in rows if r.snapshot_date > dt.date(2026, 1, 1))

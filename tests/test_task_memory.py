"""Tasks hold a bounded part of the rows, also in sessions set up for small inputs."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from sellerflow import queries as Q
from sellerflow.operators.sales import DailySales
from sellerflow.plans.daily_sales import write_sales_snapshot
from sellerflow.session import INITIAL_PARTITIONS
from sellerflow.sinks import history
from tests import builders as B

QUERIES = [
    Q.scan_orders,
    Q.scan_order_items,
    Q.drop_keyless_orders,
    Q.order_items_raw,
    Q.orders_raw,
    Q.orders_raw_last_updated,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("pages"))
    pages = {
        "order_pages": [B.order_page("EU", "2026-01-17", [B.order("O1"), B.order("O2")])],
        "item_pages": [B.item_page("EU", "2026-01-17", "O1", [B.line()]), B.item_page("EU", "2026-01-17", "O2", [B.line()])],
        "marketplaces": B.MARKETPLACES,
    }
    for name, rows in pages.items():
        B.df(spark, name, rows).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_rows_with_raw_json_are_dealt_to_many_tasks_and_not_sorted_to_be_joined(spark, folder, query):
    few = spark.newSession()
    few.conf.unset(INITIAL_PARTITIONS)
    few.conf.set("spark.sql.shuffle.partitions", "2")
    few.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = query(few, folder)._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\(page_id#\d+L?, (\d+)\)", plan)) == {"200"}
    assert re.search(r"ShuffledHashJoin \[[^]]*page_id#", plan)
    assert not re.search(r"SortMergeJoin \[[^]]*page_id#", plan)


@pytest.mark.parametrize("mode", ["Created", "LastUpdated"])
def test_published_rows_are_counted_before_their_run_is_matched(spark, tmp_path, monkeypatch, mode):
    """A join on run_id brings every row of a run to one task, so only counts may get there."""
    real, counted = history.count_attempt, []
    monkeypatch.setattr(history, "count_attempt", lambda *args: counted.append(real(*args)) or counted[-1])
    orders = B.df(spark, "order_pages", [B.order_page("UK", "2026-01-17", [B.order("O1", "MUK"), B.order("O2", "MUK")], mode=mode)])
    items = B.df(spark, "item_pages", [B.item_page("UK", "2026-01-17", o, [B.line(), B.line("B2")]) for o in ("O1", "O2")])
    sales = DailySales(orders, items, B.dims(spark)[0], mode)
    written = write_sales_snapshot(spark, sales, str(tmp_path), "run-1", dt.datetime(2026, 1, 19)).collect()
    assert {r.table_name: r.rows_written for r in written} == {
        "orders_raw": 2, "order_items_raw": 4, "sales_asin_daily": 2, "orders_daily_agg": 1}
    assert len(counted) == 4
    for counts in counted:
        plan = counts._jdf.queryExecution().executedPlan().toString()
        assert 0 < plan.index("Join") < plan.index("HashAggregate"), plan
        assert re.search(r"PartitionFilters: \[[^]]*\(attempt#", plan), plan

"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from sellerflow import queries as Q


def plan_of(df) -> str:
    """The text ``explain`` prints (parsed, analysed, optimised and physical plans)."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("extended")
    return buf.getvalue()


@pytest.mark.parametrize("query", [Q.orders_daily_agg, Q.sales_asin_daily, Q.order_items_raw, Q.inventory_summary,
                                   Q.classify_responses, Q.run_summary, Q.load_validation_run])
def test_no_python_in_plans(spark, sf0001, query):
    p = plan_of(query(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in p


def test_dimension_joins_broadcast_and_filters_pushed(spark, sf0001):
    p = plan_of(Q.orders_daily_agg(spark, sf0001))
    assert "BroadcastHashJoin" in p
    assert "EqualTo(filter_mode,Created)" in p


def test_history_scans_read_only_needed_columns(spark, sf0001):
    df = Q.check_total_row(spark, sf0001)
    p = plan_of(df)
    scan = [line for line in p.splitlines() if "FileScan parquet" in line and "agg_history" in line]
    assert scan and all("units_sold" not in line.split("ReadSchema:")[1] for line in scan)


@pytest.mark.parametrize("query", [Q.sample_orders, Q.latest_country])
def test_top_k_windows_are_limited_per_task(spark, sf0001, query):
    df = query(spark, sf0001)
    assert "WindowGroupLimit" in plan_of(df)


@pytest.mark.parametrize("query", [Q.orders_raw, Q.order_items_raw, Q.sales_asin_daily, Q.fact_order_asin])
def test_orders_are_not_shuffled_by_day(spark, sf0001, query):
    """Without broadcasts, what is dealt by scope and day alone is counts and page slots, never orders."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = plan.splitlines()
    by_day = [i for i, l in enumerate(lines) if re.search(r"Exchange hashpartitioning\(scope#\d+, snapshot_date#\d+, \d+\)", l)]
    assert by_day
    for i in by_day:
        below = lines[i + 1]
        assert "HashAggregate" in below or "SortAggregate" in below or ("Project" in below and "amazon_order_id" not in below), below


@pytest.mark.parametrize("query", [Q.check_item_keys, Q.check_asin_keys])
def test_key_checks_read_the_history_once(spark, sf0001, query):
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1

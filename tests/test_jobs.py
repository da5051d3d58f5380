"""Publishing jobs, checkpointed increments, resume and streams, on made-up pages.

All pages, runs and checkpoint rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from sellerflow.operators import quality as QC
from sellerflow.operators import snapshots as SN
from sellerflow.operators.inventory import StockRuns
from sellerflow.operators.sales import DAILY_AGG_COLS, DailySales
from sellerflow.plans import daily_sales as DS
from sellerflow.plans import incremental as INC
from sellerflow.plans import inventory_job as INV
from sellerflow.sinks import history as H
from sellerflow.sources.tables import SCHEMAS
from sellerflow.streaming import jobs as ST
from tests.builders import df, dims, item_page, line, order, order_page, stock_page

DAY, DAY2 = "2026-01-17", "2026-01-18"
T1, T2 = dt.datetime(2026, 1, 19, 1, 0, 0), dt.datetime(2026, 1, 19, 2, 0, 0)


def landed(spark):
    pages = [order_page("EU", DAY, [order("O1"), order("O2", "MFR", "Canceled")]),
             order_page("UK", DAY, [order("O3", "MUK")]),
             order_page("EU", DAY2, [order("O4", "MDE")]),
             order_page("NA", DAY, [order("O5", "MUS")])]
    items = [item_page("EU", DAY, "O1", [line("B1", qty=2), line("B2", qty="x")]),
             item_page("EU", DAY, "O2", [line("B1")]),
             item_page("UK", DAY, "O3", [line("B3", qty=3)]),
             item_page("EU", DAY2, "O4", [line("B1", qty=1)])]
    mp, _ = dims(spark)
    return df(spark, "order_pages", pages), df(spark, "item_pages", items), mp


def fresh():
    return tempfile.mkdtemp(prefix="sellerflow-test-out-")


def _views(spark, out):
    hist = H.read_runs(spark, f"{out}/orders_daily_agg").select(*[f.name for f in SCHEMAS["agg_history"].fields])
    rows = SN.latest_country(hist).unionByName(SN.latest_total(hist)).drop("run_id", "ingested_at")
    return sorted(map(tuple, rows.collect()), key=str), hist


def test_daily_sales_run_publishes_and_rerun_is_identical(spark):
    op, ip, mp = landed(spark)
    out = fresh()
    r1 = DS.daily_sales_run(spark, DailySales(op, ip, mp), out, "run-1", T1)
    daily = {(r["scope"], r["snapshot_date"].isoformat(), r["country_code"]) for r in r1.daily.collect()}
    assert ("NA", DAY, "US") not in daily  # NA's order has no item page, so the group is withheld
    assert ("EU", DAY, "EU") in daily and ("UK", DAY, "UK") in daily
    summary = {r["scope"] + r["snapshot_date"].isoformat(): r["status"] for r in r1.summary.collect()}
    assert summary["NA" + DAY] == "failed"
    views_1, _ = _views(spark, out)
    DS.daily_sales_run(spark, DailySales(op, ip, mp), out, "run-2", T2)
    views_2, hist = _views(spark, out)
    assert views_1 == views_2
    idem = QC.check_idempotent(hist).collect()
    assert idem and all(r["identical"] for r in idem)
    back = hist.where(F.col("run_id") == "run-1").select(*DAILY_AGG_COLS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, r1.daily.select(*DAILY_AGG_COLS).collect()))
    items = H.read_runs(spark, f"{out}/order_items_raw").where(F.col("run_id") == "run-1")
    assert items.count() == 5
    assert H.read_runs(spark, f"{out}/rejected_rows").where(F.col("run_id") == "run-1").count() == 1
    sums = H.read_runs(spark, f"{out}/run_summary").where(F.col("run_id") == "run-1")
    assert sums.count() == 4


def test_retried_run_id_replaces_its_rows(spark):
    op, ip, mp = landed(spark)
    out = fresh()
    DS.write_sales_snapshot(spark, DailySales(op, ip, mp), out, "run-1", T1)
    n = H.read_runs(spark, f"{out}/orders_daily_agg").count()
    DS.write_sales_snapshot(spark, DailySales(op, ip, mp), out, "run-1", T1)
    assert H.read_runs(spark, f"{out}/orders_daily_agg").count() == n
    dry = DS.write_sales_snapshot(spark, DailySales(op, ip, mp), fresh(), "run-x", T1, dry=True)
    assert {r["rows_written"] for r in dry.collect()} == {0}


def test_resume_publishes_only_missing_groups(spark):
    op, ip, mp = landed(spark)
    out = fresh()
    hist = df(spark, "agg_history", [("old", T1, dt.date.fromisoformat(DAY), "EU", "DE", "MDE", 1, 1, "Created", 0, 0)])
    first = DS.resume_unpublished_days(spark, op, ip, mp, hist, out, "run-r1", T2).collect()
    assert {(r["scope"], r["snapshot_date"].isoformat()) for r in first} == {("UK", DAY), ("EU", DAY2)}
    again = DS.resume_unpublished_days(spark, op, ip, mp, hist, out, "run-r2", T2)
    assert again.count() == 0


def test_incremental_replay_and_restart(spark):
    op, ip, mp = landed(spark)
    out = fresh()
    done = df(spark, "processed_orders", [(dt.date.fromisoformat(DAY), "EU", "EU", "O2", T1)])
    first = INC.incremental_sales_run(spark, DailySales(op, ip, mp), done, out, T2, T2).collect()
    assert {(r["order_id"], r["asin"]) for r in first} == {("O1", "B1"), ("O1", "B2"), ("O3", "B3"), ("O4", "B1")}
    assert INC.incremental_sales_run(spark, DailySales(op, ip, mp), done, out, T2, T2).count() == 0
    facts = spark.read.parquet(f"{out}/fact_sales_order_asin")
    assert facts.count() == 4
    # a stop after the facts were appended but before the checkpoint rows: the restart adds no fact twice
    out2 = fresh()
    INC.incremental_sales_run(spark, DailySales(op, ip, mp), done, out2, T2, T2)
    spark.read.parquet(f"{out2}/fact_sales_order_asin").write.parquet(f"{out2}/facts_copy")
    out3 = fresh()
    spark.read.parquet(f"{out2}/facts_copy").write.partitionBy("snapshot_date").parquet(f"{out3}/fact_sales_order_asin")
    INC.incremental_sales_run(spark, DailySales(op, ip, mp), done, out3, T2, T2)
    assert spark.read.parquet(f"{out3}/fact_sales_order_asin").count() == 4
    marks = spark.read.parquet(f"{out3}/processed_orders")
    assert {r["order_id"] for r in marks.collect()} == {"O1", "O3", "O4"}


def test_conform_and_migrate(spark):
    src = spark.createDataFrame([(1, "a", 2)], "orders_count bigint, ASIN string, extra bigint")
    from sellerflow.queries import ASIN_DECLARED

    target = SCHEMAS["asin_history"]
    rows, dropped = H.conform(src, target)
    assert dropped == ["extra"] and rows.columns == [f.name for f in target.fields]
    seed = spark.createDataFrame([("r", "EU", dt.date(2026, 1, 1), "DE", "MDE", "B1", 1, 1, 0, T1)] * 2, target)
    folder = f"{fresh()}/it's old"
    seed.write.parquet(folder)
    files = {f: os.stat(f"{folder}/{f}").st_mtime_ns for f in os.listdir(folder)}
    table = H.history_table(spark, H.new_table_name("asin"), target, folder)
    for _ in range(2):  # the second time there is nothing to add
        rows = H.migrate_schema(spark, table, ASIN_DECLARED)
        assert rows.columns == [f.name for f in ASIN_DECLARED.fields] and rows.count() == 2
        assert rows.where(F.col("excluded_non_amazon_orders").isNull()).count() == 2
    assert {f: os.stat(f"{folder}/{f}").st_mtime_ns for f in os.listdir(folder)} == files
    assert H.append_conformed(src, table, strict=True) == (["extra"], True, 0) and spark.table(table).count() == 2
    assert H.append_conformed(src, table) == (["extra"], False, 1)
    assert spark.table(table).where("run_id IS NULL AND asin = 'a' AND orders_count = 1").count() == 1
    assert {f: os.stat(f"{folder}/{f}").st_mtime_ns for f in files if f.startswith("part")}.items() <= files.items()


def test_inventory_job_skips_empty_sets(spark):
    _, routes = dims(spark)
    pages = df(spark, "stock_pages", [stock_page("fba", "UK", "UK", "2026-01-14", [{"asin": "A1"}])])
    out = fresh()
    res = INV.write_inventory_snapshot(spark, StockRuns(pages, routes), out, "inv-1", T1).collect()
    assert [(r["table_name"], r["rows_written"]) for r in res] == [("inventory_fba", 1)]
    assert os.path.isdir(f"{out}/inventory_fba") and not os.path.exists(f"{out}/inventory_awd")


def _split_files(spark, frame, path, parts):
    frame.repartition(parts).write.parquet(path)
    return path


def test_streaming_sales_equals_batch_in_small_batches(spark):
    op, ip, mp = landed(spark)
    base = fresh()
    _split_files(spark, op, f"{base}/orders", 3)
    _split_files(spark, ip, f"{base}/items", 3)
    out = f"{base}/out"
    got = ST.streaming_daily_sales(spark, f"{base}/orders", f"{base}/items", mp, out, max_files_per_trigger=1)
    want = DailySales(op, ip, mp).daily_agg
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*DAILY_AGG_COLS).collect()))
    again = ST.streaming_daily_sales(spark, f"{base}/orders", f"{base}/items", mp, out, max_files_per_trigger=1)
    assert again.count() == want.count()


def test_streaming_inventory_exactly_once(spark):
    _, routes = dims(spark)
    pages = df(spark, "stock_pages", [
        stock_page("fba", "UK", "UK", "2026-01-14", [{"asin": "A1"}], status=503),
        stock_page("fba", "UK", "UK", "2026-01-14", [{"asin": "A1"}, {"asin": "A2"}]),
        stock_page("awd", "NA", "US_AWD", "2026-01-14", [{"asin": "A3", "availableQuantity": 2}]),
    ])
    base = fresh()
    pages.repartition(3).write.parquet(f"{base}/stock")
    got = ST.streaming_inventory(spark, f"{base}/stock", routes, f"{base}/out", max_files_per_trigger=1)
    want = StockRuns(pages, routes).records
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_retry_that_publishes_fewer_days_leaves_no_old_rows(spark):
    op, ip, mp = landed(spark)
    out = fresh()
    DS.write_sales_snapshot(spark, DailySales(op, ip, mp), out, "run:1", T1)
    DS.write_sales_snapshot(spark, DailySales(op, ip, mp), out, "run-2", T1)
    less = op.where(F.col("snapshot_date") == F.lit(DAY))
    DS.write_sales_snapshot(spark, DailySales(less, ip, mp), out, "run:1", T2)
    for table in DS.SALES_TABLES:
        days = {(r.run_id, str(r.snapshot_date)) for r in H.read_runs(spark, f"{out}/{table}").collect()}
        assert days == {("run:1", DAY), ("run-2", DAY), ("run-2", DAY2)}, table


def test_restart_completes_a_half_written_order(spark):
    op, ip, mp = landed(spark)
    sales = DailySales(op, ip, mp)
    whole, broken = fresh(), fresh()
    INC.incremental_sales_run(spark, sales, None, whole, T1, T1)
    facts = spark.read.parquet(f"{whole}/fact_sales_order_asin")
    half = facts.where("asin <> 'B2'")  # one of the two facts of an order never arrived
    half.write.partitionBy("snapshot_date").parquet(f"{broken}/fact_sales_order_asin")
    INC.incremental_sales_run(spark, sales, None, broken, T2, T2)
    key = ["order_id", "asin", "ordered_units"]
    again = spark.read.parquet(f"{broken}/fact_sales_order_asin").select(*key)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, facts.select(*key).collect()))


def test_stream_withdraws_a_group_that_fails_later(spark):
    op, ip, mp = landed(spark)
    base = fresh()
    op.write.parquet(f"{base}/orders")
    ip.write.parquet(f"{base}/items")
    run = lambda: ST.streaming_daily_sales(spark, f"{base}/orders", f"{base}/items", mp, f"{base}/out")
    assert run().where("scope = 'UK'").count() > 0
    late = df(spark, "order_pages", [order_page("UK", DAY, [], page_no=7, status=503, body="busy")])
    late.write.mode("append").parquet(f"{base}/orders")
    want = DailySales(op.unionByName(late), ip, mp).daily_agg
    got = run()
    assert got.where("scope = 'UK'").count() == 0 and got.count() == want.count() > 0


def test_stream_forgets_stock_that_a_newer_page_no_longer_lists(spark):
    _, routes = dims(spark)
    base = fresh()
    page = lambda records: df(spark, "stock_pages", [stock_page("fba", "UK", "UK", "2026-01-14", records)])
    page([{"asin": "A1"}]).write.parquet(f"{base}/stock")
    assert ST.streaming_inventory(spark, f"{base}/stock", routes, f"{base}/out").count() == 1
    page([]).write.mode("append").parquet(f"{base}/stock")
    assert ST.streaming_inventory(spark, f"{base}/stock", routes, f"{base}/out").count() == 0


def test_checkpoint_rows_are_appended_once(spark):
    from sellerflow.operators.checkpoint import append_processed

    sales, table = DailySales(*landed(spark)), f"{fresh()}/processed"
    none = spark.createDataFrame([], SCHEMAS["processed_orders"])
    assert append_processed(sales, none, T1, table).count() == 4
    assert append_processed(sales, none, T2, table).count() == 0 and spark.read.parquet(table).count() == 4


def test_debug_report_holds_every_page(spark):
    from sellerflow.operators.debug_report import debug_order_counts, run_debug_report

    mp, _ = dims(spark)
    pages = [order_page("EU", DAY, [order(f"P{i}")], page_no=i) for i in range(60)]
    items = [item_page("EU", DAY, f"P{i}", [line("B1")]) for i in range(60)]
    sales = DailySales(df(spark, "order_pages", pages), df(spark, "item_pages", items), mp)
    assert run_debug_report(sales).where("section = 'page_profiles'").count() == 60
    counts = {(r.section, r.name): r.value for r in debug_order_counts(sales).collect()}
    assert counts == {("parsed_orders", "total"): 60, ("parsed_status", "Shipped"): 60, ("agg_pre", "MDE"): 60, ("agg_post", "total"): 60}


def test_latest_stock_row_of_each_record(spark):
    day = dt.date(2026, 1, 14)
    fba = [("r1", T1, day, "UK", "A1", "MUK", 1, 0, 0, 0, 0, '{"sellerSku": "S1"}'),
           ("r2", T2, day, "UK", None, "MUK", 5, 0, 0, 0, 0, '{"sellerSku": "S1"}'),
           ("r1", T1, day, "UK", "A1", "MUK", 2, 0, 0, 0, 0, '{"sellerSku": ""}')]
    awd = [("r1", T1, day, "US_AWD", None, 7, 0, "{}"), ("r1", T1, day, "US_AWD", None, 7, 0, "{}")]
    rows = SN.latest_stock(df(spark, "fba_history", fba), df(spark, "awd_history", awd)).collect()
    assert sorted((r.programme, str(r.sku), r.qty_available) for r in rows) == [("AWD", "None", 7), ("FBA", "None", 2), ("FBA", "S1", 5)]


def test_a_stop_in_the_middle_of_a_retry_leaves_the_old_rows(spark):
    op, ip, mp = landed(spark)
    out = fresh()
    rows = lambda: sorted(map(str, H.read_runs(spark, f"{out}/orders_raw").drop("ingested_at").collect()))
    DS.write_sales_snapshot(spark, DailySales(op, ip, mp), out, "007", T1)
    before = rows()
    more = op.unionByName(df(spark, "order_pages", [order_page("UK", DAY2, [order("O8", "MUK")])]))
    items = ip.unionByName(df(spark, "item_pages", [item_page("UK", DAY2, "O8", [line("B9")])]))
    # all rows of the retry are written, but the job ends before the attempt is complete
    stored = DailySales(more, items, mp).orders_raw().withColumn("attempt", F.lit(5))
    H.stamp(stored, "007", T2).write.mode("append").partitionBy("snapshot_date", "run_id", "attempt").parquet(f"{out}/orders_raw")
    assert rows() == before
    DS.write_sales_snapshot(spark, DailySales(more, items, mp), out, "007", T2)
    assert len(rows()) == len(before) + 1
    DS.write_sales_snapshot(spark, DailySales(op, ip, mp), out, "nightly-b", T2)  # ids stay text
    assert {r.run_id for r in H.read_runs(spark, f"{out}/orders_raw").collect()} == {"007", "nightly-b"}


def test_newest_runs_are_found_in_the_log_and_read_alone(spark, capsys):
    table = f"{fresh()}/daily"
    assert H.read_newest_runs(spark, table) is None
    for run, at, scopes in (("a", T1, ("EU", "UK")), ("b", T2, ("UK",)), ("c", T2, ("UK",)), ("c", T2, ("UK",))):  # a tie and its retry
        rows = spark.createDataFrame([(s, dt.date.fromisoformat(d), 1) for s in scopes for d in (DAY, DAY2)],
                                     "scope string, snapshot_date date, units bigint")
        H.append_run(H.stamp(rows, run, at), table, run)
    newest = H.read_newest_runs(spark, table)
    expected = SN.latest_batch(H.read_runs(spark, table)).select(*newest.columns)
    assert sorted(map(str, newest.collect())) == sorted(map(str, expected.collect()))
    assert sorted((r.scope, r.run_id) for r in newest.collect()) == [
        (s, r) for s, r in (("EU", "a"), ("UK", "b"), ("UK", "c")) for _ in range(2)]
    newest.explain("formatted")
    assert re.search(r"PartitionFilters: .*run_id#\d+ IN dynamicpruning", capsys.readouterr().out)


def test_only_landed_days_of_the_checkpoint_are_read(spark):
    op, ip, mp = landed(spark)
    sales = DailySales(op, ip, mp)
    day = dt.date.fromisoformat(DAY)
    rows = [(day + dt.timedelta(days=i), "EU", "EU", "O2", T1) for i in range(-30, 30)]
    folder = f"{fresh()}/done"
    df(spark, "processed_orders", rows).write.partitionBy("snapshot_date").parquet(folder)
    near = H.within_days(spark.read.parquet(folder), sales.listing.attempts)
    assert {r.snapshot_date for r in near.collect()} == {
        day + dt.timedelta(days=i) for i in range((dt.date.fromisoformat(DAY2) - day).days + 1)}
    assert H.within_days(spark.read.parquet(folder), sales.listing.attempts.limit(0)).count() == 0


def test_run_without_a_row_to_publish(spark):
    op, ip, mp = landed(spark)
    out = fresh()
    failing = DailySales(op.where("scope = 'NA'"), ip, mp)
    assert DS.write_sales_snapshot(spark, failing, out, "1", T1).count() == 0
    assert DS.write_sales_snapshot(spark, DailySales(op.where("scope = 'UK'"), ip, mp), out, "1", T1).count() == 4
    assert DS.write_sales_snapshot(spark, failing, out, "1", T2).count() == 0
    assert H.read_runs(spark, f"{out}/orders_daily_agg").count() == 0  # the retry has no rows, so none are left

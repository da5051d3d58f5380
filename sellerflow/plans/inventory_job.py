"""The inventory job: stock pages to stock rows per pool, published per run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerflow.operators.audits import unreadable_pages
from sellerflow.operators.inventory import StockRuns
from sellerflow.operators.snapshots import publish_stock_view
from sellerflow.plans.load import continued, landed_part
from sellerflow.session import stage_table
from sellerflow.sinks.history import append_run, append_runs, stamp, table_exists

RUN = ["scope", "snapshot_date"]

FBA_COLS = ["scope", "inv_pool", "asin", "marketplace_id", "qty_available", "qty_inbound", "qty_reserved_total",
            "qty_reserved_customer_orders", "qty_reserved_effective", "raw_json_str", "snapshot_date"]
AWD_COLS = ["scope", "inv_pool", "asin", "qty_available", "qty_inbound", "raw_json_str", "snapshot_date"]

# Published table -> the history that it continues.
HISTORIES = {"inventory_fba": "fba_history", "inventory_awd": "awd_history"}


def write_inventory_snapshot(
    spark: SparkSession, runs: StockRuns, out_dir: str, run_id: str, ingested_at, dry: bool = False
) -> DataFrame:
    """Stamp and append FBA and AWD stock rows; empty sets are skipped.
    Returns rows written per (run, table) for the tables a run has rows for.
    The records are stored first, so that the pages are parsed once for all that follows."""
    runs.__dict__["records"] = stage_table(runs.records, "stage-stock")
    stock = runs.records.withColumnRenamed("raw_json", "raw_json_str")
    fba = stock.where("programme = 'FBA'").select(*FBA_COLS)
    awd = stock.where("programme = 'AWD'").select(*AWD_COLS)
    counts = runs.records.groupBy(*RUN, "programme").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    if not dry:
        for name, df in (("inventory_fba", fba), ("inventory_awd", awd)):
            if not df.isEmpty() or table_exists(spark, f"{out_dir}/{name}"):
                append_run(stamp(df, run_id, ingested_at), f"{out_dir}/{name}", run_id)
    return counts.select(
        *RUN, F.when(F.col("programme") == "FBA", F.lit("inventory_fba")).otherwise(F.lit("inventory_awd"))
        .alias("table_name"), F.lit(run_id).alias("run_id"),
        (F.col("n") if not dry else F.lit(0)).cast("bigint").alias("rows_written"))


def inventory_run(
    spark: SparkSession, runs: StockRuns, out_dir: str, run_id: str, ingested_at, dry: bool = False
) -> DataFrame:
    """Route runs to pools, publish both stock tables and the per-run summary,
    and return every stock record."""
    write_inventory_snapshot(spark, runs, out_dir, run_id, ingested_at, dry=dry)
    if not dry:
        append_run(stamp(runs.summary, run_id, ingested_at), f"{out_dir}/inventory_summary", run_id)
    return runs.records


def judged_pools(runs: StockRuns) -> DataFrame:
    """Every run's pools, and whether the run is whole: each pool was asked for, all its pages
    settled, and their bodies can be read.  A body without the list of records is an empty page."""
    pool = [*RUN, F.col("request_key").alias("inv_pool")]
    settled = runs.slots.groupBy(*pool).agg(F.min("settled").alias("settled"))
    faulty = unreadable_pages(runs.attempts, runs.slots).where("reason <> 'missing_list'")
    faulty = faulty.select(*pool).distinct().withColumn("faulty", F.lit(True))
    judged = runs.pools.join(settled, [*RUN, "inv_pool"], "left").join(faulty, [*RUN, "inv_pool"], "left")
    sound = F.coalesce("settled", F.lit(False)) & F.col("faulty").isNull()
    return judged.select(*RUN, "inv_pool", F.min(sound).over(Window.partitionBy(*RUN)).alias("whole"))


def publish_inventory(
    spark: SparkSession, stock_pages: DataFrame, pool_routes: DataFrame, histories: dict[str, DataFrame], out_dir: str,
    run_id: str, ingested_at: dt.datetime, scope: str | None = None, snapshot_date: str | None = None,
) -> DataFrame:
    """Publishes the stock of every whole run, refreshes the newest stock rows and reports per pool.

    ``histories`` holds fba_history and awd_history, which the tables in ``out_dir``
    continue.  A run with a broken pool is withheld with all its pools, so that no pool
    looks sold out because its pages failed.  Runs are published under
    ``<run_id>-<scope>-<day>``, a second apart and after everything published before, by
    day and scope, so that the newest day is served; the last one is loaded at
    ``ingested_at`` if that is late enough.

    Returns per run and pool 'PASS' or 'FAIL', the rows published, and how many of them
    are served now.  The EU and UK runs both bring the UK pool, and one of them serves it."""
    if scope is not None and pool_routes.where(F.upper("scope") == scope.upper()).isEmpty():
        raise ValueError(f"unknown scope: {scope!r}")
    runs = StockRuns(landed_part(stock_pages, scope, snapshot_date), pool_routes)
    pools = stage_table(judged_pools(runs), "judged-pools")

    # A row per scope and day with stock pages, a few each week: one task can number them.
    whole = pools.where("whole").select(*RUN).distinct()
    number = F.row_number().over(Window.orderBy("snapshot_date", "scope"))
    newest = [rows.agg(F.max("ingested_at")).first()[0] for rows in continued(spark, histories, out_dir, HISTORIES).values()]
    start = max([ingested_at.replace(microsecond=0) - dt.timedelta(seconds=whole.count()), *filter(None, newest)])
    loads = stage_table(
        whole.select(
            *RUN, F.concat_ws("-", F.lit(run_id), "scope", F.col("snapshot_date").cast("string")).alias("run_id"),
            F.timestamp_seconds(F.unix_seconds(F.lit(start).cast("timestamp")) + number).alias("ingested_at")),
        "inventory-loads")

    stock = stage_table(runs.records.withColumnRenamed("raw_json", "raw_json_str").join(loads, RUN), "stage-stock")
    for table, programme, columns in (("inventory_fba", "FBA", FBA_COLS), ("inventory_awd", "AWD", AWD_COLS)):
        rows = stock.where(F.col("programme") == programme).select(*columns, "run_id", "ingested_at")
        append_runs(rows, f"{out_dir}/{table}", loads.select("run_id"))

    now = continued(spark, histories, out_dir, HISTORIES)
    view = publish_stock_view(spark, now["fba_history"], now["awd_history"])
    counted = lambda rows, name: rows.groupBy("run_id", "inv_pool").agg(F.count(F.lit(1)).alias(name))
    found = pools.join(loads.select(*RUN, "run_id"), RUN, "left").join(
        counted(stock, "published"), ["run_id", "inv_pool"], "left").join(
        counted(spark.table(view), "served"), ["run_id", "inv_pool"], "left")
    return found.select(
        *RUN, "inv_pool", F.when(F.col("whole"), "PASS").otherwise("FAIL").alias("result"),
        F.coalesce("published", F.lit(0)).cast("bigint").alias("rows_published"),
        F.coalesce("served", F.lit(0)).cast("bigint").alias("rows_served"))

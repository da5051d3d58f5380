"""The daily sales job and its variants (snapshot writer, resume after a stop).

One job covers every scope and day found in the landed pages.  The parsed
order occurrences and item lines are checkpointed once to the shared
checkpoint folder, which both cuts their lineage (a lost executor never
re-parses landed JSON) and lets the four outputs, the checks and the run
summary read them without recomputation.  Failing groups are withheld; the
others are published.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.operators import run_reports as R
from sellerflow.operators.sales import DailySales
from sellerflow.session import ensure_checkpoint_dir
from sellerflow.sinks.history import append_run, read_runs, stamp

G = ["scope", "snapshot_date"]
SALES_TABLES = ("orders_raw", "order_items_raw", "sales_asin_daily", "orders_daily_agg")


def materialize(spark: SparkSession, sales: DailySales, with_raw: bool = True, rejects_only: bool = False) -> DailySales:
    """Checkpoint the parsed occurrences and item lines (reliable, shared folder)."""
    ensure_checkpoint_dir(spark)
    return sales.materialize(with_raw, rejects_only)


def sales_outputs(sales: DailySales, debug: bool = False) -> dict[str, DataFrame]:
    """The four published sales tables, in publishing order (daily aggregate last)."""
    items = sales.order_items_raw.drop("quantity_unreadable", "quantity_ordered_raw")
    return {
        "orders_raw": sales.orders_raw(debug=debug),
        "order_items_raw": items,
        "sales_asin_daily": sales.sales_asin_daily,
        "orders_daily_agg": sales.daily_agg,
    }


@dataclass
class SalesRunResult:
    daily: DataFrame
    written: DataFrame
    summary: DataFrame
    rejected: DataFrame


def write_sales_snapshot(
    spark: SparkSession, sales: DailySales, out_dir: str, run_id: str, ingested_at, dry: bool = False,
    debug: bool = False,
) -> DataFrame:
    """Stamp and append the four outputs of every non-failed group; returns
    rows written per (group, table).  A dry run writes nothing."""
    outputs = sales_outputs(sales, debug)
    none = spark.createDataFrame([], "scope string, snapshot_date date, table_name string, row_count bigint")
    counts = none
    for name in () if dry else SALES_TABLES:
        written = append_run(stamp(outputs[name], run_id, ingested_at), f"{out_dir}/{name}", run_id)
        counts = counts.unionByName(written.withColumn("table_name", F.lit(name)))
    tables = F.explode(F.array(*map(F.lit, SALES_TABLES))).alias("table_name")
    return sales.good_groups.select(*G, tables).join(counts, [*G, "table_name"], "left").select(
        *G, "table_name", F.lit(run_id).alias("run_id"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("rows_written"), F.lit(not dry).alias("written"))


def record_items_present(sales: DailySales, out_dir: str, run_id: str, ingested_at) -> None:
    """Add to the log ``<out_dir>/items_present`` which groups have valid orders but no item lines."""
    stamp(R.check_items_present(sales), run_id, ingested_at).write.mode("append").parquet(f"{out_dir}/items_present")


def daily_sales_run(
    spark: SparkSession, sales: DailySales, out_dir: str, run_id: str, ingested_at, dry: bool = False,
    debug: bool = False,
) -> SalesRunResult:
    """The whole daily sales job over every landed scope and day.

    Checks come first (item payloads and the group failure rule are part of
    ``DailySales``; whether valid orders have item rows goes to ``items_present``),
    so only failing groups are withheld.  Outputs: orders_raw, order_items_raw, sales_asin_daily, then orders_daily_agg;
    rejected rows to ``rejected_rows``; one ``run_summary`` row per group.
    """
    materialize(spark, sales)
    if not dry:
        record_items_present(sales, out_dir, run_id, ingested_at)
    written = write_sales_snapshot(spark, sales, out_dir, run_id, ingested_at, dry=dry, debug=debug)
    rejected = R.rejected_item_rows(sales)
    summary = R.run_summary(sales, None if dry else R.written_row_counts(written))
    if not dry:
        append_run(stamp(rejected, run_id, ingested_at), f"{out_dir}/rejected_rows", run_id)
        append_run(stamp(summary, run_id, ingested_at), f"{out_dir}/run_summary", run_id)
    daily = stamp(sales.daily_agg, run_id, ingested_at)
    return SalesRunResult(daily=daily, written=written, summary=summary, rejected=rejected)


def published_groups(spark: SparkSession, agg_history: DataFrame | None, out_dir: str) -> DataFrame | None:
    """(scope, snapshot_date) already published with listing mode 'Created', from
    the given history and from this folder's own daily aggregate table."""
    parts = []
    if agg_history is not None:
        parts.append(agg_history.where(F.col("filter_mode") == F.lit("Created")).select(*G))
    own = read_runs(spark, f"{out_dir}/orders_daily_agg")
    if own is not None:
        parts.append(own.where(F.col("filter_mode") == F.lit("Created")).select(*G))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def resume_unpublished_days(
    spark: SparkSession, order_pages: DataFrame, item_pages: DataFrame, marketplaces: DataFrame,
    agg_history: DataFrame | None, out_dir: str, run_id: str, ingested_at,
) -> DataFrame:
    """Compute and publish only the groups whose daily aggregate was never
    published.  Published groups are removed from the landed pages before any
    parsing, so a resume reads only what it has to."""
    done = published_groups(spark, agg_history, out_dir)
    if done is not None:
        order_pages = order_pages.join(done, G, "left_anti")
        item_pages = item_pages.join(done, G, "left_anti")
    sales = DailySales(order_pages, item_pages, marketplaces)
    materialize(spark, sales)
    write_sales_snapshot(spark, sales, out_dir, run_id, ingested_at)
    return sales.daily_agg

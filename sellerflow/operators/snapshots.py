"""Latest snapshots over append-only run history.

Two meanings of "latest" coexist on purpose:

* the *latest batch* of a (scope, snapshot_date) is every row loaded at the
  group's maximum ``ingested_at`` - ties included, which is how the load
  checks detect two runs loaded in the same second;
* the serving *views* pick the newest row per key (ties broken by the larger
  ``run_id``), so a key absent from a newer run keeps its older row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

G = ["scope", "snapshot_date"]

VIEW_COLS = [
    "ingested_at", "run_id", "scope", "snapshot_date", "country", "marketplace_id", "orders_count",
    "units_sold", "filter_mode", "excluded_canceled_orders", "excluded_non_amazon_orders",
]


def latest_batch(history: DataFrame, scope: str | None = None, snapshot_date: str | None = None) -> DataFrame:
    """All rows of each group's newest load (max ``ingested_at``), ties included.

    The group maxima are one small row per group; joining them back is a
    broadcast when small, an ordinary shuffle join otherwise (chosen by AQE).
    """
    h = history
    if scope is not None:
        h = h.where(F.col("scope") == F.lit(scope))
    if snapshot_date is not None:
        h = h.where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
    newest = h.groupBy(*G).agg(F.max("ingested_at").alias("_newest"))
    return h.join(newest, G, "inner").where(F.col("ingested_at") == F.col("_newest")).drop("_newest").select(
        *history.columns)


# Order of preference among rows of one key: newest load, then larger run id;
# the remaining columns only make the choice between a run's own repeated
# rows deterministic.
TIE_BREAK = ["ingested_at", "run_id", "orders_count", "units_sold", "filter_mode", "excluded_canceled_orders",
             "excluded_non_amazon_orders"]


def _newest_per_key(rows: DataFrame, key: list[str]) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in TIE_BREAK])
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_country(agg_history: DataFrame) -> DataFrame:
    """Newest row per (snapshot_date, scope, country, marketplace), total rows excluded."""
    rows = agg_history.where((F.col("country_code") != F.lit("EU")) & (F.col("marketplace_id") != F.lit("__ALL__")))
    rows = rows.withColumnRenamed("country_code", "country")
    return _newest_per_key(rows, ["snapshot_date", "scope", "country", "marketplace_id"]).select(*VIEW_COLS)


def latest_total(agg_history: DataFrame) -> DataFrame:
    """Newest EU total row per (snapshot_date, scope)."""
    rows = agg_history.where((F.col("country_code") == F.lit("EU")) & (F.col("marketplace_id") == F.lit("__ALL__")))
    rows = rows.withColumnRenamed("country_code", "country")
    return _newest_per_key(rows, ["snapshot_date", "scope"]).select(*VIEW_COLS)


def latest_stock(fba_history: DataFrame, awd_history: DataFrame) -> DataFrame:
    """Newest published row of every stock record: a SKU of a pool, or an ASIN where
    the record names no SKU."""
    reserved = ["qty_reserved_total", "qty_reserved_customer_orders", "qty_reserved_effective"]
    awd = awd_history.select("*", F.lit(None).cast("string").alias("marketplace_id"),
                             *[F.lit(None).cast("bigint").alias(c) for c in reserved])
    quantities = ["marketplace_id", "qty_available", "qty_inbound", *reserved]

    def records(rows: DataFrame, programme: str, member: str) -> DataFrame:
        sku = F.try_variant_get(F.try_parse_json("raw_json_str"), f"$.{member}", "string")
        return rows.select(F.lit(programme).alias("programme"), "inv_pool", F.nullif(sku, F.lit("")).alias("sku"), "asin",
                           *quantities, "snapshot_date", "ingested_at", "run_id", "raw_json_str")

    both = records(fba_history, "FBA", "sellerSku").unionByName(records(awd, "AWD", "sku"))
    record = ["programme", "inv_pool", "sku", F.when(F.col("sku").isNull(), F.col("asin"))]
    newest = Window.partitionBy(*record).orderBy(*[F.col(c).desc() for c in ("ingested_at", "run_id", "raw_json_str")])
    return both.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").drop("_rn", "raw_json_str")


LATEST_COUNTRY_VIEW = "latest_country"
LATEST_TOTAL_VIEW = "latest_total"
LATEST_STOCK_VIEW = "inventory_latest_snapshot"


def publish_views(spark: SparkSession, agg_history: DataFrame, prefix: str = "") -> dict[str, str]:
    """Register both serving views as named temporary views; returns their names."""
    names = {"latest_country": prefix + LATEST_COUNTRY_VIEW, "latest_total": prefix + LATEST_TOTAL_VIEW}
    latest_country(agg_history).createOrReplaceTempView(names["latest_country"])
    latest_total(agg_history).createOrReplaceTempView(names["latest_total"])
    return names


def publish_stock_view(spark: SparkSession, fba_history: DataFrame, awd_history: DataFrame) -> str:
    """Register the newest stock rows as a named temporary view; returns its name."""
    latest_stock(fba_history, awd_history).createOrReplaceTempView(LATEST_STOCK_VIEW)
    return LATEST_STOCK_VIEW


def serving_rows(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """Rows of both published views, labelled by view."""
    c = spark.table(names["latest_country"]).select(F.lit("latest_country").alias("view"), *VIEW_COLS)
    t = spark.table(names["latest_total"]).select(F.lit("latest_total").alias("view"), *VIEW_COLS)
    return c.unionByName(t)


# DuckDB statements of the queries above, over tables registered by name.
LATEST_BATCH_SQL = """
SELECT h.* REPLACE (timezone('UTC', h.ingested_at) AS ingested_at) FROM agg_history h
JOIN (SELECT scope, snapshot_date, max(ingested_at) AS newest FROM agg_history GROUP BY scope, snapshot_date) g
  ON h.scope = g.scope AND h.snapshot_date = g.snapshot_date AND h.ingested_at = g.newest
"""

LATEST_ASIN_SNAPSHOT_SQL = """
SELECT h.* REPLACE (timezone('UTC', h.ingested_at) AS ingested_at) FROM asin_history h
JOIN (SELECT scope, snapshot_date, max(ingested_at) AS newest FROM asin_history GROUP BY scope, snapshot_date) g
  ON h.scope = g.scope AND h.snapshot_date = g.snapshot_date AND h.ingested_at = g.newest
"""

_VIEW_SELECT = """
SELECT timezone('UTC', ingested_at) AS ingested_at, run_id, scope, snapshot_date, country_code AS country, marketplace_id, orders_count,
       units_sold, filter_mode, excluded_canceled_orders, excluded_non_amazon_orders
FROM agg_history
"""

_TIE_ORDER = ("ingested_at DESC NULLS LAST, run_id DESC NULLS LAST, orders_count DESC NULLS LAST, "
              "units_sold DESC NULLS LAST, filter_mode DESC NULLS LAST, excluded_canceled_orders DESC NULLS LAST, "
              "excluded_non_amazon_orders DESC NULLS LAST")

LATEST_COUNTRY_SQL = _VIEW_SELECT + f"""
WHERE country_code <> 'EU' AND marketplace_id <> '__ALL__'
QUALIFY row_number() OVER (PARTITION BY snapshot_date, scope, country_code, marketplace_id ORDER BY {_TIE_ORDER}) = 1
"""

LATEST_TOTAL_SQL = _VIEW_SELECT + f"""
WHERE country_code = 'EU' AND marketplace_id = '__ALL__'
QUALIFY row_number() OVER (PARTITION BY snapshot_date, scope ORDER BY {_TIE_ORDER}) = 1
"""

SERVING_VIEWS_REFRESH_SQL = f"""
SELECT 'latest_country' AS view, * FROM ({LATEST_COUNTRY_SQL})
UNION ALL
SELECT 'latest_total' AS view, * FROM ({LATEST_TOTAL_SQL})
"""

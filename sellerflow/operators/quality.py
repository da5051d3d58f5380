"""Load checks over the published history, one row per (scope, snapshot_date)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerflow.operators.snapshots import latest_batch, latest_total

G = ["scope", "snapshot_date"]


def _pass(ok) -> F.Column:
    return F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL"))


def key_check(history: DataFrame, key_parts: list[str]) -> DataFrame:
    """Rows of each latest batch against distinct ``a|b|...`` keys (a NULL part
    makes the key NULL, and NULL keys are not counted).

    Rows are counted per load time and key, then per load time, of which the newest is
    picked: the history is read once, and only counts are shuffled on the group."""
    key = F.concat(*[x for p in key_parts for x in (F.col(p), F.lit("|"))][:-1])
    keys = history.groupBy(*G, "ingested_at", key.alias("_key")).agg(F.count(F.lit(1)).alias("n"))
    loads = keys.groupBy(*G, "ingested_at").agg(
        F.sum("n").cast("bigint").alias("row_count"), F.count("_key").cast("bigint").alias("distinct_key_count"))
    newest = loads.groupBy(*G).agg(F.max(F.struct("ingested_at", "row_count", "distinct_key_count")).alias("l"))
    return newest.select(
        *G, F.col("l.ingested_at").alias("latest_ingested_at"), "l.row_count", "l.distinct_key_count",
        (F.col("l.row_count") == F.col("l.distinct_key_count")).alias("passed"))


def check_item_keys(item_history: DataFrame) -> DataFrame:
    return key_check(item_history, ["amazon_order_id", "asin", "marketplace_id", "country"])


def check_asin_keys(asin_history: DataFrame) -> DataFrame:
    return key_check(asin_history, ["country", "marketplace_id", "asin"])


def check_agg_duplicates(agg_history: DataFrame) -> DataFrame:
    """PASS when no (country_code, marketplace_id) repeats in the latest batch."""
    pairs = latest_batch(agg_history).groupBy(*G, "country_code", "marketplace_id").agg(
        F.count(F.lit(1)).alias("n"))
    dup = pairs.groupBy(*G).agg(F.count_if(F.col("n") > 1).cast("bigint").alias("duplicate_group_count"))
    return dup.select(*G, _pass(F.col("duplicate_group_count") == 0).alias("result"), "duplicate_group_count")


def _is_total() -> F.Column:
    return (F.col("country_code") == F.lit("EU")) & (F.col("marketplace_id") == F.lit("__ALL__"))


def check_total_row(agg_history: DataFrame) -> DataFrame:
    """PASS when the latest batch holds exactly one EU total row."""
    c = latest_batch(agg_history).groupBy(*G).agg(F.count_if(_is_total()).cast("bigint").alias("summary_rows"))
    return c.select(*G, _pass(F.col("summary_rows") == 1).alias("result"), "summary_rows")


def check_latest_total_view(agg_history: DataFrame) -> DataFrame:
    """PASS when the latest total view has exactly one row for the group."""
    groups = agg_history.select(*G).distinct()
    view = latest_total(agg_history).groupBy(*G).agg(F.count(F.lit(1)).alias("n"))
    j = groups.join(view, G, "left").select(*G, F.coalesce("n", F.lit(0)).cast("bigint").alias("summary_rows"))
    return j.select(*G, _pass(F.col("summary_rows") == 1).alias("result"), "summary_rows")


def check_eu_total_sum(agg_history: DataFrame) -> DataFrame:
    """Per run with a total row: do its other rows sum to the total?"""
    t = _is_total()
    per_run = agg_history.groupBy("run_id").agg(
        F.min(F.when(t, F.col("scope"))).alias("scope"),
        F.min(F.when(t, F.col("snapshot_date"))).alias("snapshot_date"),
        F.count_if(t).alias("total_rows"),
        F.sum(F.when(t, F.col("orders_count"))).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum(F.when(~t, F.col("orders_count"))), F.lit(0)).cast("bigint").alias("sum_orders"),
        F.sum(F.when(t, F.col("units_sold"))).cast("bigint").alias("total_units"),
        F.coalesce(F.sum(F.when(~t, F.col("units_sold"))), F.lit(0)).cast("bigint").alias("sum_units"),
    ).where(F.col("total_rows") > 0)
    return per_run.select(
        "run_id", "scope", "snapshot_date", "total_orders", "sum_orders", "total_units", "sum_units",
        ((F.col("total_orders") == F.col("sum_orders")) & (F.col("total_units") == F.col("sum_units"))).alias("passed"),
    )


def check_idempotent(agg_history: DataFrame) -> DataFrame:
    """Compare the two newest runs of each group as multisets, run columns aside.

    Rows are counted per (group, run, row value); the two runs' counts are
    then compared per row value, so no group is ever collected in one place."""
    runs = agg_history.select(*G, "run_id", "ingested_at").distinct()
    w = Window.partitionBy(*G).orderBy(F.col("ingested_at").desc(), F.col("run_id").desc())
    ranked = runs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 2)
    pair = ranked.groupBy(*G).agg(
        F.max(F.when(F.col("rank") == 1, F.col("run_id"))).alias("newest_run_id"),
        F.max(F.when(F.col("rank") == 2, F.col("run_id"))).alias("previous_run_id"),
        F.count(F.lit(1)).alias("runs"),
    ).where(F.col("runs") == 2).drop("runs")
    value_cols = [c for c in agg_history.columns if c not in ("run_id", "ingested_at", *G)]
    tagged = agg_history.join(ranked.select(*G, "run_id", "ingested_at", "rank"), [*G, "run_id", "ingested_at"])
    counts = tagged.groupBy(*G, *value_cols).agg(
        F.count_if(F.col("rank") == 1).alias("n_new"), F.count_if(F.col("rank") == 2).alias("n_prev"))
    diff = counts.groupBy(*G).agg(
        F.sum(F.greatest(F.col("n_new") - F.col("n_prev"), F.lit(0))).cast("bigint").alias("rows_only_newest"),
        F.sum(F.greatest(F.col("n_prev") - F.col("n_new"), F.lit(0))).cast("bigint").alias("rows_only_previous"),
    )
    return pair.join(diff, G, "left").select(
        *G, "newest_run_id", "previous_run_id",
        F.coalesce("rows_only_newest", F.lit(0)).cast("bigint").alias("rows_only_newest"),
        F.coalesce("rows_only_previous", F.lit(0)).cast("bigint").alias("rows_only_previous"),
        ((F.coalesce("rows_only_newest", F.lit(0)) == 0) & (F.coalesce("rows_only_previous", F.lit(0)) == 0)).alias("identical"),
    )


def load_validation(agg_history: DataFrame, item_history: DataFrame, asin_history: DataFrame) -> DataFrame:
    """The five load checks of every group in one long table."""
    def keys(df: DataFrame, name: str) -> DataFrame:
        return df.select(*G, F.lit(name).alias("check_name"), _pass(F.col("passed")).alias("result"),
                         (F.col("row_count") - F.col("distinct_key_count")).cast("bigint").alias("observed"))
    parts = [
        keys(check_item_keys(item_history), "item_keys"),
        keys(check_asin_keys(asin_history), "asin_keys"),
        check_agg_duplicates(agg_history).select(*G, F.lit("agg_duplicates").alias("check_name"), "result",
                                                 F.col("duplicate_group_count").alias("observed")),
        check_total_row(agg_history).select(*G, F.lit("total_row").alias("check_name"), "result",
                                            F.col("summary_rows").alias("observed")),
        check_latest_total_view(agg_history).select(*G, F.lit("latest_total_view").alias("check_name"), "result",
                                                    F.col("summary_rows").alias("observed")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statements of the checks above, over tables registered by name.
def _key_check_sql(table: str, key: str) -> str:
    return f"""
WITH newest AS (SELECT scope, snapshot_date, max(ingested_at) AS latest_ingested_at FROM {table} GROUP BY 1, 2),
latest AS (SELECT h.* FROM {table} h JOIN newest n USING (scope, snapshot_date) WHERE h.ingested_at = n.latest_ingested_at)
SELECT n.scope, n.snapshot_date, timezone('UTC', n.latest_ingested_at) AS latest_ingested_at,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT {key}) AS BIGINT) AS distinct_key_count,
       count(*) = count(DISTINCT {key}) AS passed
FROM newest n JOIN latest l USING (scope, snapshot_date)
GROUP BY n.scope, n.snapshot_date, n.latest_ingested_at
"""


CHECK_ITEM_KEYS_SQL = _key_check_sql(
    "item_history", "amazon_order_id || '|' || asin || '|' || marketplace_id || '|' || country")
CHECK_ASIN_KEYS_SQL = _key_check_sql("asin_history", "country || '|' || marketplace_id || '|' || asin")

_LATEST_AGG = """
WITH newest AS (SELECT scope, snapshot_date, max(ingested_at) AS m FROM agg_history GROUP BY 1, 2),
latest AS (SELECT h.* FROM agg_history h JOIN newest n USING (scope, snapshot_date) WHERE h.ingested_at = n.m)
"""

CHECK_AGG_DUPLICATES_SQL = _LATEST_AGG + """
, pairs AS (SELECT scope, snapshot_date, country_code, marketplace_id, count(*) AS n FROM latest GROUP BY 1, 2, 3, 4)
SELECT scope, snapshot_date, CASE WHEN count(*) FILTER (WHERE n > 1) = 0 THEN 'PASS' ELSE 'FAIL' END AS result,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_group_count
FROM pairs GROUP BY 1, 2
"""

CHECK_TOTAL_ROW_SQL = _LATEST_AGG + """
SELECT scope, snapshot_date,
       CASE WHEN count(*) FILTER (WHERE country_code = 'EU' AND marketplace_id = '__ALL__') = 1
            THEN 'PASS' ELSE 'FAIL' END AS result,
       CAST(count(*) FILTER (WHERE country_code = 'EU' AND marketplace_id = '__ALL__') AS BIGINT) AS summary_rows
FROM latest GROUP BY 1, 2
"""

CHECK_LATEST_TOTAL_VIEW_SQL = """
WITH groups AS (SELECT DISTINCT scope, snapshot_date FROM agg_history),
view AS (SELECT DISTINCT scope, snapshot_date FROM agg_history WHERE country_code = 'EU' AND marketplace_id = '__ALL__')
SELECT g.scope, g.snapshot_date, CASE WHEN v.scope IS NOT NULL THEN 'PASS' ELSE 'FAIL' END AS result,
       CAST(CASE WHEN v.scope IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS summary_rows
FROM groups g LEFT JOIN view v USING (scope, snapshot_date)
"""

CHECK_EU_TOTAL_SUM_SQL = """
WITH t AS (SELECT *, country_code = 'EU' AND marketplace_id = '__ALL__' AS is_total FROM agg_history)
SELECT run_id, min(scope) FILTER (WHERE is_total) AS scope, min(snapshot_date) FILTER (WHERE is_total) AS snapshot_date,
       CAST(sum(orders_count) FILTER (WHERE is_total) AS BIGINT) AS total_orders,
       CAST(coalesce(sum(orders_count) FILTER (WHERE NOT is_total), 0) AS BIGINT) AS sum_orders,
       CAST(sum(units_sold) FILTER (WHERE is_total) AS BIGINT) AS total_units,
       CAST(coalesce(sum(units_sold) FILTER (WHERE NOT is_total), 0) AS BIGINT) AS sum_units,
       sum(orders_count) FILTER (WHERE is_total) = coalesce(sum(orders_count) FILTER (WHERE NOT is_total), 0)
         AND sum(units_sold) FILTER (WHERE is_total) = coalesce(sum(units_sold) FILTER (WHERE NOT is_total), 0) AS passed
FROM t GROUP BY run_id HAVING count(*) FILTER (WHERE is_total) > 0
"""

CHECK_IDEMPOTENT_SQL = """
WITH runs AS (SELECT DISTINCT scope, snapshot_date, run_id, ingested_at FROM agg_history),
ranked AS (SELECT *, row_number() OVER (PARTITION BY scope, snapshot_date ORDER BY ingested_at DESC, run_id DESC) AS rk
           FROM runs),
pair AS (SELECT scope, snapshot_date, max(run_id) FILTER (WHERE rk = 1) AS newest_run_id,
                max(run_id) FILTER (WHERE rk = 2) AS previous_run_id
         FROM ranked WHERE rk <= 2 GROUP BY 1, 2 HAVING count(*) = 2),
tagged AS (SELECT h.*, r.rk FROM agg_history h JOIN ranked r USING (scope, snapshot_date, run_id, ingested_at)
           WHERE r.rk <= 2),
counts AS (SELECT scope, snapshot_date, country_code, marketplace_id, orders_count, units_sold, filter_mode,
                  excluded_canceled_orders, excluded_non_amazon_orders,
                  count(*) FILTER (WHERE rk = 1) AS n_new, count(*) FILTER (WHERE rk = 2) AS n_prev
           FROM tagged GROUP BY ALL),
diff AS (SELECT scope, snapshot_date, sum(greatest(n_new - n_prev, 0)) AS a, sum(greatest(n_prev - n_new, 0)) AS b
         FROM counts GROUP BY 1, 2)
SELECT p.scope, p.snapshot_date, p.newest_run_id, p.previous_run_id,
       CAST(coalesce(d.a, 0) AS BIGINT) AS rows_only_newest, CAST(coalesce(d.b, 0) AS BIGINT) AS rows_only_previous,
       coalesce(d.a, 0) = 0 AND coalesce(d.b, 0) = 0 AS identical
FROM pair p LEFT JOIN diff d USING (scope, snapshot_date)
"""

LOAD_VALIDATION_RUN_SQL = f"""
SELECT scope, snapshot_date, 'item_keys' AS check_name, CASE WHEN passed THEN 'PASS' ELSE 'FAIL' END AS result,
       row_count - distinct_key_count AS observed FROM ({CHECK_ITEM_KEYS_SQL})
UNION ALL
SELECT scope, snapshot_date, 'asin_keys', CASE WHEN passed THEN 'PASS' ELSE 'FAIL' END,
       row_count - distinct_key_count FROM ({CHECK_ASIN_KEYS_SQL})
UNION ALL
SELECT scope, snapshot_date, 'agg_duplicates', result, duplicate_group_count FROM ({CHECK_AGG_DUPLICATES_SQL})
UNION ALL
SELECT scope, snapshot_date, 'total_row', result, summary_rows FROM ({CHECK_TOTAL_ROW_SQL})
UNION ALL
SELECT scope, snapshot_date, 'latest_total_view', result, summary_rows FROM ({CHECK_LATEST_TOTAL_VIEW_SQL})
"""

"""DuckDB statements of the sales-side queries, used by the tests as
independent statements of what the Spark operators return.

The shared steps (counted pages, unwrapped bodies, kept and classified orders,
item states and units, non-failed groups, per-country and per-group figures)
are in ``daily_sales_base.sql``; each statement appends its final SELECT.
"""

from __future__ import annotations

from pathlib import Path

_DAILY_SALES_BASE_SQL = Path(__file__).with_name("daily_sales_base.sql").read_text()


def _daily_sales_sql(mode: str, final: str) -> str:
    return _DAILY_SALES_BASE_SQL.replace("{mode}", mode).rstrip() + final.replace("{mode}", mode)


_DAILY_AGG_FINAL = """,
rows AS (
    SELECT g.scope, g.snapshot_date, m.country AS country_code, m.marketplace_id,
           coalesce(p.orders_count, 0) AS orders_count, coalesce(p.units_sold, 0) AS units_sold
    FROM good g JOIN marketplaces m ON m.scope = g.scope
    LEFT JOIN per_country p ON p.scope = g.scope AND p.snapshot_date = g.snapshot_date AND p.country = m.country
    UNION ALL
    SELECT scope, snapshot_date, 'UNK', first_marketplace, orders_count, units_sold
    FROM per_country WHERE country = 'UNK'
    UNION ALL
    SELECT scope, snapshot_date, 'EU', '__ALL__', orders_count, units_sold FROM totals WHERE scope = 'EU')
SELECT r.scope, r.snapshot_date, r.country_code, r.marketplace_id,
       CAST(r.orders_count AS BIGINT) AS orders_count, CAST(r.units_sold AS BIGINT) AS units_sold,
       '{mode}' AS filter_mode, CAST(t.canceled AS BIGINT) AS excluded_canceled_orders,
       CAST(t.non_amazon AS BIGINT) AS excluded_non_amazon_orders
FROM rows r JOIN totals t USING (scope, snapshot_date)
"""

ORDERS_DAILY_AGG_SQL = _daily_sales_sql("Created", _DAILY_AGG_FINAL)
DAILY_SALES_LAST_UPDATED_SQL = _daily_sales_sql("LastUpdated", _DAILY_AGG_FINAL)

SCOPE_TOTALS_SQL = _daily_sales_sql("Created", """
SELECT scope, snapshot_date, CAST(orders_count AS BIGINT) AS orders_count, CAST(units_sold AS BIGINT) AS units_sold,
       CAST(canceled AS BIGINT) AS canceled_orders, CAST(non_amazon AS BIGINT) AS excluded_non_amazon_orders
FROM totals
""")

COUNTRY_BREAKDOWN_SQL = _daily_sales_sql("Created", """
SELECT p.scope, p.snapshot_date, p.country, coalesce(m.marketplace_id, p.first_marketplace) AS marketplace_id,
       CAST(p.orders_count AS BIGINT) AS orders_count, CAST(p.units_sold AS BIGINT) AS units_sold
FROM per_country p LEFT JOIN marketplaces m ON m.scope = p.scope AND m.country = p.country
""")

ZERO_FILL_COUNTRIES_SQL = _daily_sales_sql("Created", """
SELECT g.scope, g.snapshot_date, m.country, m.marketplace_id,
       CAST(coalesce(p.orders_count, 0) AS BIGINT) AS orders_count, CAST(coalesce(p.units_sold, 0) AS BIGINT) AS units_sold
FROM good g JOIN marketplaces m ON m.scope = g.scope
LEFT JOIN per_country p ON p.scope = g.scope AND p.snapshot_date = g.snapshot_date AND p.country = m.country
""")

CLASSIFY_ORDERS_SQL = _daily_sales_sql("Created", """
SELECT scope, snapshot_date, page_no, pos, amazon_order_id, marketplace_id, is_canceled, is_non_amazon,
       NOT is_canceled AND NOT is_non_amazon AS is_valid_sale
FROM flagged
""")

LOOKUP_COUNTRY_SQL = _daily_sales_sql("Created", """
SELECT scope, snapshot_date, page_no, pos, marketplace_id, country, country <> 'UNK' AS known FROM flagged
""")

ORDER_UNITS_SQL = _daily_sales_sql("Created", """,
nlines AS (SELECT scope, snapshot_date, request_key, count(*) AS n FROM iline GROUP BY 1, 2, 3)
SELECT o.scope, o.snapshot_date, o.page_no, o.pos, o.amazon_order_id,
       NOT o.is_canceled AND NOT o.is_non_amazon AS is_valid_sale,
       CAST(coalesce(l.n, 0) AS BIGINT) AS lines, CAST(o.units_sold AS BIGINT) AS units_sold
FROM occ_units o LEFT JOIN nlines l
  ON l.scope = o.scope AND l.snapshot_date = o.snapshot_date AND l.request_key = o.amazon_order_id
""")

STATUS_BREAKDOWN_SQL = _daily_sales_sql("Created", """
SELECT scope, snapshot_date,
       CASE WHEN regexp_replace(order_status, '^\\s+|\\s+$', '', 'g') = '' THEN 'UNKNOWN'
            ELSE regexp_replace(order_status, '^\\s+|\\s+$', '', 'g') END AS status,
       CAST(count(*) AS BIGINT) AS occurrences
FROM flagged GROUP BY 1, 2, 3
""")

INGEST_COUNTERS_SQL = _daily_sales_sql("Created", """,
pg AS (SELECT scope, snapshot_date, count(*) FILTER (WHERE settled) AS pages,
              count(*) FILTER (WHERE NOT settled) AS failed_pages FROM oslot GROUP BY 1, 2),
oc AS (SELECT scope, snapshot_date, count(*) AS orders_raw_total,
              count(*) FILTER (WHERE lower(order_status) IN ('canceled', 'cancelled')) AS orders_canceled_raw,
              count(*) FILTER (WHERE amazon_order_id IS NOT NULL AND amazon_order_id <> ''
                               AND marketplace_id IS NOT NULL AND marketplace_id <> '') AS orders_kept
       FROM kept GROUP BY 1, 2)
SELECT p.scope, p.snapshot_date, CAST(p.pages AS BIGINT) AS pages, CAST(p.failed_pages AS BIGINT) AS failed_pages,
       CAST(coalesce(oc.orders_raw_total, 0) AS BIGINT) AS orders_raw_total,
       CAST(coalesce(oc.orders_canceled_raw, 0) AS BIGINT) AS orders_canceled_raw,
       CAST(coalesce(oc.orders_kept, 0) AS BIGINT) AS orders_kept
FROM pg p LEFT JOIN oc USING (scope, snapshot_date)
""")

SALES_ASIN_DAILY_SQL = _daily_sales_sql("Created", """,
asin_units AS (
    SELECT scope, snapshot_date, request_key, asin, sum(greatest(q_ord - q_can, 0)) AS units
    FROM iread WHERE asin IS NOT NULL AND asin <> '' GROUP BY 1, 2, 3, 4)
SELECT o.scope, o.snapshot_date, o.country, o.marketplace_id, a.asin,
       CAST(sum(CASE WHEN NOT o.is_canceled AND NOT o.is_non_amazon THEN 1 ELSE 0 END) AS BIGINT) AS orders_count,
       CAST(sum(CASE WHEN NOT o.is_canceled AND NOT o.is_non_amazon THEN a.units ELSE 0 END) AS BIGINT) AS units_sold,
       CAST(sum(CASE WHEN o.is_canceled THEN 1 ELSE 0 END) AS BIGINT) AS canceled_orders,
       CAST(NULL AS BIGINT) AS excluded_non_amazon_orders
FROM occ_units o JOIN good USING (scope, snapshot_date)
JOIN asin_units a ON a.scope = o.scope AND a.snapshot_date = o.snapshot_date AND a.request_key = o.amazon_order_id
GROUP BY 1, 2, 3, 4, 5
""")

SETTLE_PAGE_ATTEMPTS_SQL = """
WITH a AS (
    SELECT DISTINCT 'order' AS source, scope, snapshot_date, filter_mode, CAST(NULL AS VARCHAR) AS kind,
           CAST(NULL AS VARCHAR) AS request_key, page_no, page_id, status, fetched_at FROM order_pages
    UNION ALL
    SELECT DISTINCT 'item', scope, snapshot_date, NULL, NULL, request_key, page_no, page_id, status, fetched_at
    FROM item_pages
    UNION ALL
    SELECT DISTINCT 'stock', scope, snapshot_date, NULL, kind, request_key, page_no, page_id, status, fetched_at
    FROM stock_pages),
r AS (
    SELECT *, status BETWEEN 200 AND 299 AS ok,
           row_number() OVER (PARTITION BY source, scope, snapshot_date, filter_mode, kind, request_key, page_no
                              ORDER BY fetched_at DESC, page_id DESC) AS rn_all,
           row_number() OVER (PARTITION BY source, scope, snapshot_date, filter_mode, kind, request_key, page_no,
                                           status BETWEEN 200 AND 299
                              ORDER BY fetched_at DESC, page_id DESC) AS rn_ok
    FROM a)
SELECT source, scope, snapshot_date, filter_mode, kind, request_key, page_no,
       CAST(count(DISTINCT page_id) AS BIGINT) AS attempts, bool_or(ok) AS settled,
       max(page_id) FILTER (WHERE ok AND rn_ok = 1) AS page_id,
       max(status) FILTER (WHERE rn_all = 1) AS final_status
FROM r GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

CHECK_ITEM_PAYLOADS_SQL = _daily_sales_sql("Created", """,
latest_item AS (
    SELECT scope, snapshot_date, request_key, arg_max(status, (fetched_at, page_id)) AS last_status
    FROM ip GROUP BY 1, 2, 3)
SELECT DISTINCT o.scope, o.snapshot_date, o.amazon_order_id, o.state, CAST(l.last_status AS INT) AS last_status
FROM occ_units o LEFT JOIN latest_item l
  ON l.scope = o.scope AND l.snapshot_date = o.snapshot_date AND l.request_key = o.amazon_order_id
WHERE o.state <> 'ok'
""")

UNPROCESSED_ORDERS_SQL = _daily_sales_sql("Created", """
SELECT f.scope, f.snapshot_date, f.page_no, f.pos, f.amazon_order_id, f.marketplace_id
FROM flagged f
WHERE NOT EXISTS (SELECT 1 FROM processed_orders p
                  WHERE p.snapshot_date = f.snapshot_date AND p.scope = f.scope AND p.order_id = f.amazon_order_id)
""")

CAP_ORDERS_SQL = _daily_sales_sql("Created", """,
used AS (
    SELECT scope, snapshot_date, page_no FROM (
        SELECT *, row_number() OVER (PARTITION BY scope, snapshot_date ORDER BY page_no) AS rk
        FROM oslot WHERE settled) WHERE rk <= 50),
raw AS (
    SELECT k.scope, k.snapshot_date, count(*) AS raw_orders_on_used_pages
    FROM kept k JOIN used u USING (scope, snapshot_date, page_no) GROUP BY 1, 2),
ranked AS (
    SELECT f.scope, f.snapshot_date, f.page_no, f.pos, f.amazon_order_id,
           row_number() OVER (PARTITION BY f.scope, f.snapshot_date ORDER BY f.page_no, f.pos) AS rk
    FROM flagged f JOIN used u USING (scope, snapshot_date, page_no))
SELECT r.scope, r.snapshot_date, r.page_no, r.pos, r.amazon_order_id, CAST(r.rk AS INT) AS rank,
       CAST(w.raw_orders_on_used_pages AS BIGINT) AS raw_orders_on_used_pages
FROM ranked r JOIN raw w USING (scope, snapshot_date) WHERE r.rk <= 5000
""")

DAY_WINDOW_UTC_SQL = """
WITH days AS (SELECT DISTINCT scope, snapshot_date FROM order_pages),
zones AS (SELECT scope, min(time_zone) AS time_zone FROM marketplaces GROUP BY scope),
b AS (
    SELECT d.scope, d.snapshot_date,
           timezone(coalesce(z.time_zone, 'UTC'), CAST(d.snapshot_date AS TIMESTAMP)) AS s,
           timezone(coalesce(z.time_zone, 'UTC'), CAST(d.snapshot_date + INTERVAL 1 DAY AS TIMESTAMP)) AS e
    FROM days d LEFT JOIN zones z USING (scope))
SELECT scope, snapshot_date, timezone('UTC', s) AS start_utc, timezone('UTC', e) AS end_utc,
       strftime(timezone('UTC', s), '%Y-%m-%dT%H:%M:%SZ') AS start_iso,
       strftime(timezone('UTC', e), '%Y-%m-%dT%H:%M:%SZ') AS end_iso,
       CAST((epoch(e) - epoch(s)) / 3600 AS INT) AS hours
FROM b
"""

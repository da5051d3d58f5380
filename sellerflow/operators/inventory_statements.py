"""DuckDB statements of the inventory queries, used by the tests as
independent statements of what the Spark operators return."""

from __future__ import annotations

_LOOSE = """coalesce(CASE json_type({x})
    WHEN 'BIGINT' THEN TRY_CAST({x} AS BIGINT) WHEN 'UBIGINT' THEN TRY_CAST({x} AS BIGINT)
    WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST({x} AS DOUBLE)) AS BIGINT)
    WHEN 'VARCHAR' THEN CASE WHEN regexp_matches({x} ->> '$', '^\\s*[+-]?[0-9]+\\s*$')
                             THEN TRY_CAST(trim({x} ->> '$') AS BIGINT) END
    WHEN 'BOOLEAN' THEN CASE WHEN CAST({x} AS BOOLEAN) THEN 1 ELSE 0 END END, 0)"""


def _q(path: str) -> str:
    return _LOOSE.format(x=f"json_extract(rec, '{path}')")


_STOCK_BASE = """
WITH RECURSIVE
sp AS (SELECT DISTINCT * FROM stock_pages),
slot AS (
    SELECT scope, snapshot_date, kind, request_key, page_no, bool_or(status BETWEEN 200 AND 299) AS settled
    FROM sp GROUP BY ALL),
counted AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY scope, snapshot_date, kind, request_key, page_no
                                     ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM sp WHERE status BETWEEN 200 AND 299) WHERE rn = 1),
unwrap(page_id, v, depth) AS (
    SELECT page_id, CAST(body AS JSON), 0 FROM counted
    WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
    UNION ALL
    SELECT page_id, json_extract(v, '$.payload'), depth + 1 FROM unwrap
    WHERE json_type(json_extract(v, '$.payload')) = 'OBJECT'),
inner_body AS (SELECT page_id, arg_max(v, depth) AS inner FROM unwrap GROUP BY page_id),
fba_pages AS (
    SELECT c.scope, c.snapshot_date, c.request_key AS inv_pool, c.page_no, r.marketplace_id,
           json_extract(i.inner, '$.inventorySummaries') AS arr
    FROM counted c JOIN inner_body i USING (page_id)
    JOIN (SELECT DISTINCT scope, inv_pool, marketplace_id FROM pool_routes WHERE programme = 'FBA') r
      ON r.scope = c.scope AND r.inv_pool = c.request_key
    WHERE c.kind = 'fba' AND json_type(json_extract(i.inner, '$.inventorySummaries')) = 'ARRAY'),
fba_recs AS (
    SELECT p.scope, p.snapshot_date, p.inv_pool, p.page_no, r.pos, p.marketplace_id,
           json_extract(p.arr, '$[' || r.pos || ']') AS rec
    FROM fba_pages p, LATERAL (SELECT unnest(range(CAST(json_array_length(p.arr) AS BIGINT))) AS pos) r),
awd_pages AS (
    SELECT c.scope, c.snapshot_date, c.request_key AS inv_pool, c.page_no,
           json_extract(i.inner, '$.listingInventory') AS arr
    FROM counted c JOIN inner_body i USING (page_id)
    JOIN (SELECT DISTINCT scope, inv_pool FROM pool_routes WHERE programme = 'AWD') r
      ON r.scope = c.scope AND r.inv_pool = c.request_key
    WHERE c.kind = 'awd' AND json_type(json_extract(i.inner, '$.listingInventory')) = 'ARRAY'),
awd_recs AS (
    SELECT p.scope, p.snapshot_date, p.inv_pool, p.page_no, r.pos
    FROM awd_pages p, LATERAL (SELECT unnest(range(CAST(json_array_length(p.arr) AS BIGINT))) AS pos) r)
"""

FBA_QUANTITIES_SQL = _STOCK_BASE + f"""
SELECT scope, snapshot_date, inv_pool, page_no, CAST(pos AS INT) AS pos,
       {_q('$.inventoryDetails.fulfillableQuantity')} AS qty_available,
       {_q('$.inventoryDetails.inboundWorkingQuantity')} + {_q('$.inventoryDetails.inboundShippedQuantity')}
         + {_q('$.inventoryDetails.inboundReceivingQuantity')} AS qty_inbound,
       {_q('$.inventoryDetails.reservedQuantity.totalReservedQuantity')} AS qty_reserved_total,
       {_q('$.inventoryDetails.reservedQuantity.pendingCustomerOrderQuantity')} AS qty_reserved_customer_orders,
       greatest({_q('$.inventoryDetails.reservedQuantity.totalReservedQuantity')}
                - {_q('$.inventoryDetails.reservedQuantity.pendingCustomerOrderQuantity')}, 0)
         AS qty_reserved_effective
FROM fba_recs
"""

INVENTORY_SUMMARY_SQL = _STOCK_BASE + """
, runs AS (SELECT scope, snapshot_date, count(*) FILTER (WHERE NOT settled) AS failed_pages FROM slot GROUP BY 1, 2),
f AS (SELECT scope, snapshot_date, count(*) AS n FROM fba_recs GROUP BY 1, 2),
a AS (SELECT scope, snapshot_date, count(*) AS n FROM awd_recs GROUP BY 1, 2)
SELECT r.scope, r.snapshot_date, CAST(coalesce(f.n, 0) AS BIGINT) AS fba_rows_count,
       CAST(coalesce(a.n, 0) AS BIGINT) AS awd_rows_count, CAST(r.failed_pages AS BIGINT) AS failed_pages,
       r.failed_pages = 0 AS ok
FROM runs r LEFT JOIN f USING (scope, snapshot_date) LEFT JOIN a USING (scope, snapshot_date)
"""

ROUTE_INVENTORY_POOLS_SQL = """
WITH runs AS (SELECT DISTINCT scope, snapshot_date FROM stock_pages),
routes AS (SELECT DISTINCT upper(scope) AS uscope, inv_pool, marketplace_id, programme FROM pool_routes),
landed AS (SELECT DISTINCT scope, snapshot_date, request_key AS inv_pool FROM stock_pages
           WHERE status BETWEEN 200 AND 299)
SELECT r.scope, r.snapshot_date, p.inv_pool, p.marketplace_id, p.programme, l.inv_pool IS NOT NULL AS landed
FROM runs r JOIN routes p ON p.uscope = upper(r.scope)
LEFT JOIN landed l ON l.scope = r.scope AND l.snapshot_date = r.snapshot_date AND l.inv_pool = p.inv_pool
"""

-- Shared steps of the daily sales statements in DuckDB SQL, over the landed
-- tables registered by name: counted pages, unwrapped bodies, kept and
-- classified orders, item states and units, non-failed groups, per-country
-- and per-group figures.  {mode} is the listing mode.  Each statement in
-- sales.py appends its final SELECT to these steps.
WITH RECURSIVE
op AS (SELECT DISTINCT * FROM order_pages WHERE filter_mode = '{mode}'),
oslot AS (
    SELECT scope, snapshot_date, page_no, bool_or(status BETWEEN 200 AND 299) AS settled
    FROM op GROUP BY scope, snapshot_date, page_no),
groups AS (SELECT scope, snapshot_date, bool_or(NOT settled) AS listing_failed FROM oslot GROUP BY 1, 2),
ocounted AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY scope, snapshot_date, page_no
                                     ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM op WHERE status BETWEEN 200 AND 299) WHERE rn = 1),
ounwrap(page_id, v, depth) AS (
    SELECT page_id, CAST(body AS JSON), 0 FROM ocounted
    WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
    UNION ALL
    SELECT page_id, json_extract(v, '$.payload'), depth + 1 FROM ounwrap
    WHERE json_type(json_extract(v, '$.payload')) = 'OBJECT'),
oinner AS (SELECT page_id, arg_max(v, depth) AS inner FROM ounwrap GROUP BY page_id),
oarr AS (
    SELECT c.scope, c.snapshot_date, c.page_no, json_extract(i.inner, '$.Orders') AS arr
    FROM ocounted c JOIN oinner i USING (page_id)
    WHERE json_type(json_extract(i.inner, '$.Orders')) = 'ARRAY'),
occ AS (
    SELECT a.scope, a.snapshot_date, a.page_no, r.pos, json_extract(a.arr, '$[' || r.pos || ']') AS o
    FROM oarr a, LATERAL (SELECT unnest(range(CAST(json_array_length(a.arr) AS BIGINT))) AS pos) r),
kept AS (
    SELECT scope, snapshot_date, page_no, pos,
           json_extract_string(o, '$.AmazonOrderId') AS amazon_order_id,
           json_extract_string(o, '$.MarketplaceId') AS marketplace_id,
           coalesce(json_extract_string(o, '$.OrderStatus'), '') AS order_status,
           coalesce(json_extract_string(o, '$.SalesChannel'), '') AS sales_channel
    FROM occ),
flagged AS (
    SELECT k.*,
           lower(order_status) IN ('canceled', 'cancelled') AS is_canceled,
           lower(regexp_replace(sales_channel, '^\s+|\s+$', '', 'g')) <> ''
             AND NOT starts_with(lower(regexp_replace(sales_channel, '^\s+|\s+$', '', 'g')), 'amazon') AS is_non_amazon,
           coalesce(m.country, 'UNK') AS country
    FROM kept k LEFT JOIN marketplaces m ON m.scope = k.scope AND m.marketplace_id = k.marketplace_id
    WHERE k.amazon_order_id IS NOT NULL AND k.amazon_order_id <> ''
      AND k.marketplace_id IS NOT NULL AND k.marketplace_id <> ''),
ip AS (SELECT DISTINCT * FROM item_pages),
islot AS (
    SELECT scope, snapshot_date, request_key, page_no, bool_or(status BETWEEN 200 AND 299) AS settled
    FROM ip GROUP BY ALL),
icounted AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY scope, snapshot_date, request_key, page_no
                                     ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM ip WHERE status BETWEEN 200 AND 299) WHERE rn = 1),
iunwrap(page_id, v, depth) AS (
    SELECT page_id, CAST(body AS JSON), 0 FROM icounted
    WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
    UNION ALL
    SELECT page_id, json_extract(v, '$.payload'), depth + 1 FROM iunwrap
    WHERE json_type(json_extract(v, '$.payload')) = 'OBJECT'),
iinner AS (SELECT page_id, arg_max(v, depth) AS inner FROM iunwrap GROUP BY page_id),
ipage AS (
    SELECT c.scope, c.snapshot_date, c.request_key, c.page_no,
           json_extract(i.inner, '$.OrderItems') IS NOT NULL AS has_key,
           CASE WHEN json_type(json_extract(i.inner, '$.OrderItems')) = 'ARRAY'
                THEN json_extract(i.inner, '$.OrderItems') END AS arr
    FROM icounted c LEFT JOIN iinner i USING (page_id)),
iline AS (
    SELECT p.scope, p.snapshot_date, p.request_key, json_extract(p.arr, '$[' || r.n || ']') AS it
    FROM ipage p, LATERAL (SELECT unnest(range(CAST(json_array_length(p.arr) AS BIGINT))) AS n) r
    WHERE p.arr IS NOT NULL),
iqty AS (
    SELECT scope, snapshot_date, request_key, json_extract_string(it, '$.ASIN') AS asin,
           json_extract(it, '$.QuantityOrdered') AS qo, json_extract(it, '$.QuantityCancelled') AS qc FROM iline),
iread AS (
    SELECT scope, snapshot_date, request_key, asin,
           coalesce(CASE json_type(qo)
               WHEN 'BIGINT' THEN TRY_CAST(qo AS BIGINT) WHEN 'UBIGINT' THEN TRY_CAST(qo AS BIGINT)
               WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(qo AS DOUBLE)) AS BIGINT)
               WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(qo ->> '$', '^\s*[+-]?[0-9]+\s*$')
                                        THEN TRY_CAST(trim(qo ->> '$') AS BIGINT) END
               WHEN 'BOOLEAN' THEN CASE WHEN CAST(qo AS BOOLEAN) THEN 1 ELSE 0 END END, 0) AS q_ord,
           coalesce(CASE json_type(qc)
               WHEN 'BIGINT' THEN TRY_CAST(qc AS BIGINT) WHEN 'UBIGINT' THEN TRY_CAST(qc AS BIGINT)
               WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(qc AS DOUBLE)) AS BIGINT)
               WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(qc ->> '$', '^\s*[+-]?[0-9]+\s*$')
                                        THEN TRY_CAST(trim(qc ->> '$') AS BIGINT) END
               WHEN 'BOOLEAN' THEN CASE WHEN CAST(qc AS BOOLEAN) THEN 1 ELSE 0 END END, 0) AS q_can
    FROM iqty),
iunits AS (
    SELECT scope, snapshot_date, request_key, sum(greatest(q_ord - q_can, 0)) AS net_units
    FROM iread GROUP BY scope, snapshot_date, request_key),
istate AS (
    SELECT s.scope, s.snapshot_date, s.request_key,
           CASE WHEN bool_or(NOT s.settled) THEN 'failed'
                WHEN bool_or(s.settled AND NOT coalesce(p.has_key, false)) THEN 'missing_key'
                ELSE 'ok' END AS state
    FROM islot s LEFT JOIN ipage p USING (scope, snapshot_date, request_key, page_no)
    GROUP BY ALL),
occ_units AS (
    SELECT f.*, coalesce(st.state, 'absent') AS state,
           CASE WHEN NOT f.is_canceled AND NOT f.is_non_amazon THEN coalesce(u.net_units, 0) ELSE 0 END AS units_sold
    FROM flagged f
    LEFT JOIN istate st ON st.scope = f.scope AND st.snapshot_date = f.snapshot_date AND st.request_key = f.amazon_order_id
    LEFT JOIN iunits u ON u.scope = f.scope AND u.snapshot_date = f.snapshot_date AND u.request_key = f.amazon_order_id),
good AS (
    SELECT g.scope, g.snapshot_date FROM groups g
    WHERE NOT g.listing_failed
      AND NOT EXISTS (SELECT 1 FROM occ_units o WHERE o.scope = g.scope AND o.snapshot_date = g.snapshot_date
                      AND o.state <> 'ok')),
valid AS (
    SELECT o.* FROM occ_units o JOIN good USING (scope, snapshot_date)
    WHERE NOT o.is_canceled AND NOT o.is_non_amazon),
per_country AS (
    SELECT scope, snapshot_date, country, count(DISTINCT (amazon_order_id, marketplace_id)) AS orders_count,
           sum(units_sold) AS units_sold, arg_min(marketplace_id, page_no * 2147483648 + pos) AS first_marketplace
    FROM valid GROUP BY ALL),
totals AS (
    SELECT g.scope, g.snapshot_date,
           (SELECT count(DISTINCT (amazon_order_id, marketplace_id)) FROM valid v
             WHERE v.scope = g.scope AND v.snapshot_date = g.snapshot_date) AS orders_count,
           (SELECT coalesce(sum(units_sold), 0) FROM valid v
             WHERE v.scope = g.scope AND v.snapshot_date = g.snapshot_date) AS units_sold,
           (SELECT count(DISTINCT (amazon_order_id, marketplace_id)) FROM occ_units o
             WHERE o.scope = g.scope AND o.snapshot_date = g.snapshot_date AND o.is_canceled) AS canceled,
           (SELECT count(*) FROM occ_units o
             WHERE o.scope = g.scope AND o.snapshot_date = g.snapshot_date AND o.is_non_amazon) AS non_amazon
    FROM good g)

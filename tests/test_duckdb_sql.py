"""Each query against its DuckDB statement, over the sf0.01 tables."""

from __future__ import annotations

import pytest

from sellerflow import queries as Q
from sellerflow.operators import checkpoint as CK
from sellerflow.operators import inventory_statements as IS
from sellerflow.operators import quality as QC
from sellerflow.operators import sales_statements as SA
from sellerflow.operators import snapshots as SN
from tests.compare import assert_same, duck

CASES = [
    (Q.orders_daily_agg, SA.ORDERS_DAILY_AGG_SQL),
    (Q.daily_sales_last_updated, SA.DAILY_SALES_LAST_UPDATED_SQL),
    (Q.scope_totals, SA.SCOPE_TOTALS_SQL),
    (Q.country_breakdown, SA.COUNTRY_BREAKDOWN_SQL),
    (Q.zero_fill_countries, SA.ZERO_FILL_COUNTRIES_SQL),
    (Q.classify_orders, SA.CLASSIFY_ORDERS_SQL),
    (Q.lookup_country, SA.LOOKUP_COUNTRY_SQL),
    (Q.order_units, SA.ORDER_UNITS_SQL),
    (Q.status_breakdown, SA.STATUS_BREAKDOWN_SQL),
    (Q.ingest_counters, SA.INGEST_COUNTERS_SQL),
    (Q.sales_asin_daily, SA.SALES_ASIN_DAILY_SQL),
    (Q.settle_page_attempts, SA.SETTLE_PAGE_ATTEMPTS_SQL),
    (Q.check_item_payloads, SA.CHECK_ITEM_PAYLOADS_SQL),
    (Q.unprocessed_orders, SA.UNPROCESSED_ORDERS_SQL),
    (Q.cap_orders, SA.CAP_ORDERS_SQL),
    (Q.day_window_utc, SA.DAY_WINDOW_UTC_SQL),
    (Q.latest_batch, SN.LATEST_BATCH_SQL),
    (Q.latest_asin_snapshot, SN.LATEST_ASIN_SNAPSHOT_SQL),
    (Q.latest_country, SN.LATEST_COUNTRY_SQL),
    (Q.latest_total, SN.LATEST_TOTAL_SQL),
    (Q.serving_views_refresh, SN.SERVING_VIEWS_REFRESH_SQL),
    (Q.check_item_keys, QC.CHECK_ITEM_KEYS_SQL),
    (Q.check_asin_keys, QC.CHECK_ASIN_KEYS_SQL),
    (Q.check_agg_duplicates, QC.CHECK_AGG_DUPLICATES_SQL),
    (Q.check_total_row, QC.CHECK_TOTAL_ROW_SQL),
    (Q.check_latest_total_view, QC.CHECK_LATEST_TOTAL_VIEW_SQL),
    (Q.check_eu_total_sum, QC.CHECK_EU_TOTAL_SUM_SQL),
    (Q.check_idempotent, QC.CHECK_IDEMPOTENT_SQL),
    (Q.load_validation_run, QC.LOAD_VALIDATION_RUN_SQL),
    (Q.scan_checkpoint, CK.SCAN_CHECKPOINT_SQL),
    (Q.fba_quantities, IS.FBA_QUANTITIES_SQL),
    (Q.inventory_summary, IS.INVENTORY_SUMMARY_SQL),
    (Q.route_inventory_pools, IS.ROUTE_INVENTORY_POOLS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_daily_agg_matches_sql_on_other_folders(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(Q.orders_daily_agg(spark, d), duck(d, SA.ORDERS_DAILY_AGG_SQL))

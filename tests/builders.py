"""Builders for small landed-page tables used by the tests.

Every id, marketplace and body here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json

from sellerflow.sources.tables import SCHEMAS

MARKETPLACES = [
    ("MDE", "EU", "DE", "Europe/Berlin", "EUR"), ("MFR", "EU", "FR", "Europe/Berlin", "EUR"),
    ("MIT", "EU", "IT", "Europe/Berlin", "EUR"), ("MES", "EU", "ES", "Europe/Berlin", "EUR"),
    ("MNL", "EU", "NL", "Europe/Berlin", "EUR"), ("MSE", "EU", "SE", "Europe/Berlin", "SEK"),
    ("MPL", "EU", "PL", "Europe/Berlin", "PLN"), ("MUK", "UK", "UK", "Europe/London", "GBP"),
    ("MUS", "NA", "US", "America/Los_Angeles", "USD"), ("MCA", "NA", "CA", "America/Los_Angeles", "CAD"),
    ("MMX", "NA", "MX", "America/Los_Angeles", "MXN"),
]

POOL_ROUTES = [("EU", "DE", "MDE", "FBA"), ("EU", "UK", "MUK", "FBA"), ("UK", "UK", "MUK", "FBA"),
               ("NA", "US", "MUS", "FBA"), ("NA", "US_AWD", None, "AWD")]

_ids = itertools.count(1)
T0 = dt.datetime(2026, 1, 18, 2, 0, 0)


def order(oid, mid="MDE", status="Shipped", channel="Amazon.de", **extra):
    o = {"AmazonOrderId": oid, "MarketplaceId": mid, "OrderStatus": status, "SalesChannel": channel}
    o.update(extra)
    return {k: v for k, v in o.items() if v is not ...}


def line(asin="B1", sku="S1", qty=1, cancelled=..., **extra):
    it = {"ASIN": asin, "SellerSKU": sku, "QuantityOrdered": qty}
    if cancelled is not ...:
        it["QuantityCancelled"] = cancelled
    it.update(extra)
    return it


def order_page(scope, day, orders, page_no=0, status=200, mode="Created", wrap=0, body=None, at=None):
    if body is None:
        body_obj = {"Orders": orders, "NextToken": None}
        for _ in range(wrap):
            body_obj = {"payload": body_obj}
        body = json.dumps(body_obj)
    return (next(_ids), scope, dt.date.fromisoformat(day), mode, page_no, status, at or T0 + dt.timedelta(seconds=next(_ids)), body)


def item_page(scope, day, oid, lines=None, status=200, wrap=1, body=None, at=None):
    if body is None:
        body_obj = {"AmazonOrderId": oid, "OrderItems": lines if lines is not None else []}
        for _ in range(wrap):
            body_obj = {"payload": body_obj}
        body = json.dumps(body_obj)
    return (next(_ids), scope, dt.date.fromisoformat(day), oid, 0, status, at or T0 + dt.timedelta(seconds=next(_ids)), body)


def stock_page(kind, scope, pool, day, records, status=200, wrap=0, page_no=0):
    key = "inventorySummaries" if kind == "fba" else "listingInventory"
    body_obj = {key: records}
    for _ in range(wrap):
        body_obj = {"payload": body_obj}
    return (next(_ids), kind, scope, pool, dt.date.fromisoformat(day), page_no, status,
            T0 + dt.timedelta(seconds=next(_ids)), json.dumps(body_obj))


def df(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def dims(spark):
    return df(spark, "marketplaces", MARKETPLACES), df(spark, "pool_routes", POOL_ROUTES)

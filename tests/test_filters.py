"""Scope and local-day time filters on made-up listings.

Orders, marketplaces and timestamps below are made up for the tests.
"""

from __future__ import annotations

import pytest

from sellerflow.operators import listing_reports as LR
from sellerflow.operators.dimensions import scope_zones
from sellerflow.operators.orders import OrderListing, filter_scope
from tests.builders import df, dims, order, order_page


def test_filter_scope_case_insensitive_and_one_marketplace(spark):
    mp, _ = dims(spark)
    pages = df(spark, "order_pages", [order_page("EU", "2026-01-17", [order("O1", "MDE"), order("O2", "MFR"),
                                                                     order("O3", "MUS")])])
    kept = OrderListing(pages).kept
    assert sorted(r["amazon_order_id"] for r in filter_scope(kept, mp, "eu").collect()) == ["O1", "O2"]
    assert [r["amazon_order_id"] for r in filter_scope(kept, mp, "EU", "MFR").collect()] == ["O2"]
    assert filter_scope(kept, mp, "EU", "MUS").count() == 0
    assert filter_scope(kept, mp, "XX").count() == 0
    with pytest.raises(ValueError):
        filter_scope(kept, mp, "XX", strict=True)


def test_time_window_bounds_and_modes(spark):
    mp, _ = dims(spark)
    # Berlin day 2026-01-17 runs from 2026-01-16T23:00Z to 2026-01-17T23:00Z
    orders = [order("A", PurchaseDate="2026-01-16T22:59:59Z", LastUpdateDate="2026-01-17T10:00:00Z"),
              order("B", PurchaseDate="2026-01-16T23:00:00Z"),
              order("C", PurchaseDate="2026-01-17T22:59:59Z"),
              order("D", PurchaseDate="2026-01-17T23:00:00Z"),
              order("E", PurchaseDate="not a date")]
    pages = df(spark, "order_pages", [order_page("EU", "2026-01-17", orders),
                                      order_page("EU", "2026-01-17", [order("F", LastUpdateDate="2026-01-17T01:00:00Z")],
                                                 mode="LastUpdated")])
    listing = OrderListing(pages, None)
    created = {r["amazon_order_id"]: r["in_mode_listing"]
               for r in LR.filter_time_window(listing, scope_zones(mp), "Created").collect()}
    assert created == {"B": True, "C": True}
    updated = {r["amazon_order_id"]: r["in_mode_listing"]
               for r in LR.filter_time_window(listing, scope_zones(mp), "lastupdated").collect()}
    assert updated == {"A": False, "F": True}
    wide = LR.filter_time_window(listing, scope_zones(mp), "Created", start="2026-01-01 00:00:00",
                                 end="2026-02-01 00:00:00")
    assert sorted(r["amazon_order_id"] for r in wide.collect()) == ["A", "B", "C", "D"]

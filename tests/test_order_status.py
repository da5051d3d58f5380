"""The stream of order states, against a plain computation over all pages.

Orders and pages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from sellerflow.streaming.order_status import streaming_order_status
from tests.builders import df, order, order_page


def expected(pages):
    """{(scope, order, marketplace): (status, first day, last day)} of the newest attempt at each page."""
    newest = {}
    for page in pages:
        page_id, scope, day, mode, page_no, status, at, _ = page
        if 200 <= status < 300:
            slot = scope, day, mode, page_no
            newest[slot] = max(newest.get(slot, page), page, key=lambda p: (p[6], p[0]))
    seen = {}
    for (scope, day, mode, page_no), page in newest.items():
        for pos, o in enumerate(json.loads(page[7])["Orders"]):
            if o.get("AmazonOrderId") and o.get("MarketplaceId"):
                age = (o.get("LastUpdateDate") or "", mode == "LastUpdated", day, page_no, pos)
                seen.setdefault((scope, o["AmazonOrderId"], o["MarketplaceId"]), []).append((age, o["OrderStatus"], day))
    return {key: (max(rows)[1], min(r[2] for r in rows), max(r[2] for r in rows)) for key, rows in seen.items()}


def made_up_pages(rng):
    pages = []
    for n in range(24):
        day = f"2026-01-{rng.randint(10, 13)}"
        listed = []
        for _ in range(rng.randint(0, 5)):
            changed = rng.choice([..., None, f"2026-01-{rng.randint(10, 12)}T08:00:00Z"])
            listed.append(order(rng.choice(["O1", "O2", "O3", "O4", "O5", ""]), status=f"S{n}", LastUpdateDate=changed))
        pages.append(order_page(rng.choice(["EU", "UK"]), day, listed, page_no=rng.randint(0, 1),
                                mode=rng.choice(["Created", "LastUpdated"]), status=rng.choice([200, 200, 200, 503])))
    return pages


def result(rows):
    found = {(r.scope, r.amazon_order_id, r.marketplace_id): (r.order_status, r.first_listed, r.last_listed) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_any_arrival_order_with_restarts(spark, tmp_path, seed):
    rng = random.Random(seed)
    pages = made_up_pages(rng)
    landed, arrived = pages + rng.sample(pages, 4), []  # some are delivered twice
    rng.shuffle(landed)
    for start in range(0, len(landed), 10):
        for row in (landed[start : start + 5], landed[start + 5 : start + 10]):
            df(spark, "order_pages", row).coalesce(1).write.mode("append").parquet(str(tmp_path / "pages"))
            arrived += row
        rows = streaming_order_status(spark, str(tmp_path / "pages"), str(tmp_path / "out"), max_files_per_trigger=1, buckets=3)
        assert result(rows.collect()) == expected(arrived)


def test_a_newer_attempt_that_lists_nothing_removes_orders(spark, tmp_path):
    first = order_page("EU", "2026-01-10", [order("O1", PurchaseDate="2026-01-10T01:00:00Z")])
    run = lambda: streaming_order_status(spark, str(tmp_path / "pages"), str(tmp_path / "out")).collect()
    df(spark, "order_pages", [first]).write.parquet(str(tmp_path / "pages"))
    (row,) = run()
    assert row.is_valid_sale and row.purchase_date == dt.datetime(2026, 1, 10, 1) and row.last_update_date is None
    df(spark, "order_pages", [order_page("EU", "2026-01-10", [])]).write.mode("append").parquet(str(tmp_path / "pages"))
    assert run() == []

"""Monthly account, supplier trend and order drafts against direct calculations over the wide views."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockroom import jobs
from stockroom.plans.load import write_order_draft
from stockroom.plans.star import Star
from stockroom.session import stored
from stockroom.sources.landing import SENT


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def views(spark, root):
    star = jobs.star(spark, root)
    return star, star.daily_stock.collect(), star.received_po.collect()


def test_account_adds_up_by_hand(spark, root, views):
    star, stock, received = views
    days, prices, value = sorted({r.FullDate for r in stock}), defaultdict(list), defaultdict(Decimal)
    for r in sorted(stock, key=lambda r: r.FullDate):
        prices[r.SKU].append((r.FullDate, r.CostPrice))
        value[r.ProductType, r.FullDate] += r.StockValueAtCost
    closings = [max(d for d in days if d.strftime("%Y-%m") == month) for month in sorted({d.strftime("%Y-%m") for d in days})]
    expected = {}
    for opening, closing in zip([days[0], *closings], closings):
        for kind in {r.ProductType for r in stock}:
            bought = Decimal(0)
            for r in received:
                if r.ProductType == kind and r.LocationName == star.stock_location and opening < r.ReceivedDate <= closing:
                    cost = [c for d, c in prices[r.SKU] if d <= r.ReceivedDate]
                    bought += r.ReceivedQty * (cost[-1] if cost else prices[r.SKU][0][1])
            first, last = value[kind, opening], value[kind, closing]
            expected[closing.strftime("%Y-%m"), kind] = (opening, closing, first, bought, last, first + bought - last)
    found = {(r[0], r[1]): tuple(r[2:]) for r in jobs.monthly_stock_account(spark, root).collect()}
    assert found == expected


def test_trend_equals_windows_over_the_lines(spark, root, views):
    received, expected = views[2], {}
    for supplier, day in {(r.SupplierName, r.ReceivedDate) for r in received}:
        lines = [r for r in received if r.SupplierName == supplier and day - timedelta(28) < r.ReceivedDate <= day]
        leads = sorted(r.LeadTimeDays for r in lines)
        quantiles = [leads[math.ceil(p * len(lines) / 100) - 1] for p in (50, 90)]
        expected[supplier, day] = (len(lines), *quantiles, len({r.SKU for r in lines}))
    rows = jobs.supplier_lead_time_trend(spark, root).select(
        "SupplierName", "ReceivedDate", "Lines", "P50LeadDays", "P90LeadDays", "DistinctSKUs"
    )
    assert {(r[0], r[1]): tuple(r[2:]) for r in rows.collect()} == expected


def test_a_delivered_draft_is_accepted_and_leaves_nothing_to_order(spark, root, views):
    star, stock, _ = views
    minimums = stored(jobs.minimum_level_proposal(spark, root), "minimums")
    draft = write_order_draft(star, minimums)
    lines = draft.collect()
    assert lines and len({r.ProductSKU for r in lines}) == len(lines)
    assert len({(r.SupplierName, r.PurchaseOrderCode) for r in lines}) == len({r.SupplierName for r in lines})
    landing, day = star.landing, star.latest_stock_date
    # Deliver the written file as the sent-order feed of the day.
    text = spark.table("stockroom.purchase_order_draft")
    raw = text.select(F.lit(10**9).cast("long"), *[F.col(c).cast("string") for c in text.columns]).toDF(*landing.sent_order_lines.columns)
    arrived = F.lit("2030-01-01").cast("timestamp_ntz")
    file = spark.range(1).select(F.lit(10**9).cast("long"), F.lit("draft"), F.lit(SENT), F.lit(day), arrived)
    delivered = Star(landing.replace(
        sent_order_lines=stored(landing.sent_order_lines.union(raw), "sent"), feed_files=landing.feed_files.union(file)
    ))
    assert delivered.sent_po.count() == star.sent_po.count() + len(lines)
    assert write_order_draft(delivered, minimums).count() == 0

"""Stock flow, ageing, minimum levels and transfers against step-by-step calculations over the wide views."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from stockroom import jobs
from stockroom.operators import stock_flow


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def views(spark, root):
    star = jobs.star(spark, root)
    history, receipts = defaultdict(dict), Counter()
    for r in star.daily_stock.collect():
        history[r.SKU][r.FullDate] = r
    central = star.stock_location
    for r in star.received_po.filter(star.received_po.LocationName == central).collect():
        receipts[r.SKU, r.ReceivedDate] += r.ReceivedQty
    return history, receipts


def between(receipts, sku, after, until):
    days = (after + timedelta(n) for n in range(1, (until - after).days + 1))
    return sum(receipts[sku, day] for day in days)


def test_flow_balances_every_pair_of_snapshots(spark, root, views):
    history, receipts = views
    expected = set()
    for sku, rows in history.items():
        dates = sorted(rows)
        for before, day in zip(dates, dates[1:]):
            was, level = rows[before].CurrentStockLevel, rows[day].CurrentStockLevel
            got = between(receipts, sku, before, day)
            balance = was + got - level
            expected.add((day, sku, before, was, got, level, max(balance, 0), max(-balance, 0)))
    found = [tuple(r) for r in jobs.stock_flow_reconciliation(spark, root).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_ageing_takes_the_last_units_received(spark, root, views):
    history, receipts = views
    latest = max(max(rows) for rows in history.values())
    by_product = defaultdict(list)
    for (sku, day), units in receipts.items():
        if day <= latest:
            by_product[sku].append((day, units))
    expected = set()
    for sku, rows in history.items():
        left = rows[latest].CurrentStockLevel if latest in rows else 0
        for day, units in sorted(by_product[sku], reverse=True):
            if min(units, left):
                expected.add((sku, day, (latest - day).days, min(units, left), min(units, left) * rows[latest].CostPrice))
            left -= min(units, left)
        if left:
            expected.add((sku, None, None, left, left * rows[latest].CostPrice))
    found = [tuple(r) for r in jobs.stock_ageing(spark, root).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_minimum_level_is_the_need_over_lead_times(spark, root, views):
    history, _ = views
    leads = {r.SupplierName: r.P90LeadDays for r in jobs.supplier_scorecard(spark, root).collect()}
    expected = {}
    for sku, rows in history.items():
        first, last = min(rows), max(rows)
        levels = []
        for n in range((last - first).days + 1):
            row = rows.get(first + timedelta(n))
            levels.append(row.CurrentStockLevel if row else levels[-1])
        usage = [max(a - b, 0) for a, b in zip(levels, levels[1:])]
        lead = leads[rows[last].SupplierName]
        lead = lead if lead is None else max(lead, 1)
        needs = sorted(sum(usage[i:i + lead]) for i in range(len(usage) - lead + 1)) if lead else []
        proposal = needs[math.ceil(95 * len(needs) / 100) - 1] if needs else None
        expected[sku] = (rows[last].SupplierName, 2, lead, len(needs), proposal)
    found = {r[0]: tuple(r[1:]) for r in jobs.minimum_level_proposal(spark, root).collect()}
    assert found == expected


def test_suppliers_without_receipts_give_no_proposal(spark):
    # Product, supplier and stock are made up for this test.
    products = spark.createDataFrame([("A", "Nord", 2)], "SKU string, SupplierName string, MinStockLevel int")
    stock = spark.createDataFrame([("A", f"2024-01-0{d}", 9 - d) for d in range(1, 9)], "SKU string, day string, CurrentStockLevel int")
    stock = stock.select("SKU", stock.day.cast("date").alias("FullDate"), "CurrentStockLevel")
    scores = spark.createDataFrame([("Nord", None)], "SupplierName string, P90LeadDays int")
    found = stock_flow.minimum_level_proposal(products, stock, scores).collect()
    assert [tuple(r) for r in found] == [("A", "Nord", 2, None, 0, None)]


def test_emptiest_outlets_are_served_first(spark):
    # Products and outlets are made up for this test.
    stock = spark.createDataFrame([("A", 2, 4), ("B", 2, 0), ("C", 2, 9)], "SKU string, MinStockLevel int, CurrentStockLevel int")
    outlets = spark.createDataFrame(
        [("A", "North", 1), ("A", "East", 1), ("A", "West", 0), ("A", "South", 3), ("B", "North", 2)],
        "SKU string, LocationName string, CurrentStockLevel int",
    )
    found = sorted(map(tuple, stock_flow.outlet_replenishment(stock, outlets).collect()))
    assert found == [("A", "East", 1, 1, 1), ("A", "North", 1, 0, 2), ("A", "West", 0, 3, 0), ("B", "North", 2, 0, 1)]


def test_transfers_never_exceed_the_central_stock(spark, root, views):
    history, _ = views
    latest = max(max(rows) for rows in history.values())
    sent, short = Counter(), Counter()
    for r in jobs.outlet_replenishment(spark, root).collect():
        sent[r.SKU] += r.TransferQty
        short[r.SKU] += r.ShortQty
    assert sent
    for sku, units in sent.items():
        held = history[sku][latest].CurrentStockLevel
        assert units == held if short[sku] else units <= held

"""Analyses checked against plain-Python versions computed on the small test tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from stockroom import jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def stock_rows(spark, root):
    rows = jobs.daily_stock_view(spark, root).select("SKU", "FullDate", "CurrentStockLevel", "StockValueAtRetail").collect()
    by_sku = defaultdict(list)
    for r in rows:
        by_sku[r["SKU"]].append((r["FullDate"], r["CurrentStockLevel"], r["StockValueAtRetail"]))
    for series in by_sku.values():
        series.sort()
    return by_sku


def test_supplier_components_match_union_find(spark, root):
    products = jobs.star(spark, root).products.select("SupplierName", "Brand").collect()
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    first_of_brand: dict[str, str] = {}
    for r in products:
        find(r["SupplierName"])
        other = first_of_brand.setdefault(r["Brand"], r["SupplierName"])
        a, b = find(r["SupplierName"]), find(other)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for s in parent:
        groups[find(s)].append(s)
    expected = {s: (min(g), len(g)) for g in groups.values() for s in g}
    got = {r["SupplierName"]: (r["ComponentId"], r["Suppliers"]) for r in jobs.supplier_brand_components(spark, root).collect()}
    assert got == expected


def test_gap_fill_carries_the_last_level(spark, root, stock_rows):
    got = {(r["SKU"], r["Day"]): (r["CurrentStockLevel"], r["SourceDate"], r["Filled"])
           for r in jobs.stock_level_gap_fill(spark, root).collect()}
    expected = {}
    for sku, series in stock_rows.items():
        known = {d: lvl for d, lvl, _ in series}
        day, last = series[0][0], None
        while day <= series[-1][0]:
            if day in known:
                last = (known[day], day)
            expected[(sku, day)] = (last[0], last[1], day not in known)
            day += dt.timedelta(days=1)
    assert got == expected


def test_stockout_runs(spark, root, stock_rows):
    got = {r["SKU"]: tuple(r[1:]) for r in jobs.stockout_days(spark, root).collect()}
    for sku, series in stock_rows.items():
        zeros = [d for d, lvl, _ in series if lvl == 0]
        longest = run = 0
        for _, lvl, _ in series:
            run = run + 1 if lvl == 0 else 0
            longest = max(longest, run)
        assert got[sku] == (len(series), len(zeros), min(zeros) if zeros else None, longest)


def test_abc_classes(spark, root, stock_rows):
    last = max(d for series in stock_rows.values() for d, _, _ in series)
    day = sorted(((v, sku) for sku, series in stock_rows.items() for d, _, v in series if d == last),
                 key=lambda t: (-t[0], t[1]))
    total = sum(v for v, _ in day)
    running, expected = 0, {}
    for v, sku in day:
        running += v
        share = float(running) / float(total)
        expected[sku] = "A" if share <= 0.8 else "B" if share <= 0.95 else "C"
    got = {r["SKU"]: r["Class"] for r in jobs.abc_stock_classes(spark, root).collect()}
    assert got == expected


def test_price_periods_cover_every_line_once(spark, root):
    lines = jobs.clean_product_snapshots(spark, root).select("SKU", "SnapshotDate", "CostPrice", "RetailPrice").collect()
    by_sku = defaultdict(list)
    for r in lines:
        by_sku[r["SKU"]].append((r["SnapshotDate"], r["CostPrice"], r["RetailPrice"]))
    expected = []
    for sku, series in by_sku.items():
        series.sort()
        start = 0
        for i in range(1, len(series) + 1):
            if i == len(series) or series[i][1:] != series[i - 1][1:]:
                expected.append((sku, series[start][0], series[i - 1][0], *series[start][1:], i - start))
                start = i
    got = [tuple(r) for r in jobs.product_price_history(spark, root).collect()]
    assert sorted(got) == sorted(expected)


def test_snapshot_gaps(spark, root):
    lines = jobs.clean_product_snapshots(spark, root).select("SKU", "SnapshotDate").collect()
    dates = sorted({r["SnapshotDate"] for r in lines})
    seen = defaultdict(set)
    for r in lines:
        seen[r["SKU"]].add(r["SnapshotDate"])
    expected = set()
    for sku, days in seen.items():
        prev = None
        for d in dates:
            if min(days) <= d <= max(days):
                if d in days:
                    prev = d
                else:
                    expected.add((sku, d, (d - prev).days))
    got = {tuple(r) for r in jobs.product_snapshot_gaps(spark, root).collect()}
    assert got == expected


def test_distinct_estimates_within_five_percent(spark, root):
    sent = jobs.sent_po_view(spark, root).select("SupplierName", "SKU", "PurchaseOrderCode").collect()
    skus, orders = defaultdict(set), defaultdict(set)
    for r in sent:
        skus[r["SupplierName"]].add(r["SKU"])
        orders[r["SupplierName"]].add(r["PurchaseOrderCode"])
    for r in jobs.approx_distinct_skus_by_supplier(spark, root).collect():
        assert math.isclose(r["DistinctSKUs"], len(skus[r["SupplierName"]]), rel_tol=0.05)
        assert math.isclose(r["DistinctOrders"], len(orders[r["SupplierName"]]), rel_tol=0.05)


def test_days_of_cover(spark, root, stock_rows):
    last = max(d for series in stock_rows.values() for d, _, _ in series)
    got = {r["SKU"]: (r["Usage"], r["DaysOfCover"]) for r in jobs.days_of_cover(spark, root).collect()}
    for sku, series in stock_rows.items():
        if series[-1][0] != last:
            assert sku not in got
            continue
        usage = sum(
            prev[1] - cur[1]
            for prev, cur in zip(series, series[1:])
            if cur[1] < prev[1] and last - dt.timedelta(days=28) < cur[0] <= last
        )
        cover = series[-1][1] / (usage / 28.0) if usage else None
        assert got[sku][0] == usage
        assert (got[sku][1] is None and cover is None) or math.isclose(got[sku][1], cover)


def test_restatements_compare_before_and_after_the_cutoff(spark, root):
    from pyspark.sql import functions as F

    from stockroom.plans.star import Star

    after = jobs.star(spark, root)
    files = after.landing.feed_files
    latest = files.filter(F.col("feed_kind") == "received_orders").agg(F.max("business_date")).first()[0]
    cutoff = dt.datetime.combine(latest, dt.time())
    late_files = {
        r["file_id"]
        for r in files.filter((F.col("feed_kind") == "received_orders") & (F.col("delivered_at") > F.lit(cutoff))).collect()
    }
    before = Star(after.landing.replace(feed_files=files.filter(~F.col("file_id").isin(list(late_files)) if late_files else F.lit(True))))

    def daily(star):
        out = defaultdict(lambda: [0, 0])
        for r in star.received_po.select("ReceivedDate", "ReceivedQty").collect():
            out[r["ReceivedDate"]][0] += 1
            out[r["ReceivedDate"]][1] += r["ReceivedQty"]
        return out

    b, a = daily(before), daily(after)
    expected = {
        d: (b[d][0], a[d][0], b[d][1], a[d][1])
        for d in set(a) | set(b)
        if b[d] != a[d]
    }
    got = {r["ReceivedDate"]: tuple(r[1:]) for r in jobs.received_daily_restatements(spark, root).collect()}
    assert got == expected

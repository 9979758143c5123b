"""Settlement, product versions, suggested corrections and joint purchases against direct calculations."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import uuid
from collections import Counter, defaultdict

import pytest

from stockroom.operators.baskets import _with_one_more, products_ordered_together
from stockroom.operators.product_history import VERSIONED
from stockroom.operators.settlement import settle_purchase_orders
from stockroom.operators.suggestions import suggest_reference_corrections
from stockroom.plans.load import load_product_history

# All orders, products and names below are made up for these tests.
START = dt.date(2024, 1, 1)


def day(n: int) -> dt.date:
    return START + dt.timedelta(n)


def test_each_received_unit_fills_the_next_ordered_one(spark):
    draw = random.Random(1)
    sent = [(k, f"PO{draw.randrange(6)}", draw.choice("AB"), day(draw.randrange(5)), draw.randrange(1, 5)) for k in range(60)]
    received = [(k, f"PO{draw.randrange(7)}", draw.choice("AB"), day(draw.randrange(5)), draw.randrange(5)) for k in range(70)]

    def units(lines):
        queues = defaultdict(list)
        for key, code, sku, date, quantity in sorted(lines, key=lambda r: (r[3], r[0])):
            queues[code, sku] += [(key, date)] * quantity
        return queues

    ordered, arrived, expected = units(sent), units(received), Counter()
    for item in {*ordered, *arrived}:
        for a, b in itertools.zip_longest(ordered[item], arrived[item], fillvalue=(None, None)):
            expected[a[0], b[0], *item, a[1], b[1]] += 1
    columns = "PurchaseOrderCode string, SKU string"
    found = settle_purchase_orders(
        spark.createDataFrame(sent, f"SentPOFactKey long, {columns}, SentDate date, OrderedQty int"),
        spark.createDataFrame(received, f"ReceivedPOFactKey long, {columns}, ReceivedDate date, ReceivedQty int"),
    ).collect()
    assert len(found) == len(expected) and {tuple(r)[:-1]: r["Units"] for r in found} == expected


def test_order_lines_meet_the_product_of_their_day(spark):
    draw = random.Random(2)
    seen = {(sku, n): draw.choice(["Nord", "Sued", None]) for sku in "ABC" for n in range(0, 150, 3) if draw.random() < 0.8}
    schema = "SKU string, SnapshotDate date, ProductName string, Condition string, ProductType string, Brand string, " \
        "SupplierName string, CostPrice decimal(10,2), RetailPrice decimal(10,2), IsActive int"
    snapshots = spark.createDataFrame([(sku, day(n), "P", "New", "T", "B", s, None, None, 1) for (sku, n), s in seen.items()], schema)
    versions = {}
    for sku in "ABC":
        days = sorted(n for s, n in seen if s == sku)
        starts = [n for i, n in enumerate(days) if i == 0 or seen[sku, n] != seen[sku, days[i - 1]]]
        for start, following in zip(starts, [*starts[1:], None]):
            versions[sku, day(start)] = [following and day(following - 1), seen[sku, start], 0, 0]
    dates = [(draw.choice("AAAB"), day(draw.randrange(-60, 220))) for _ in range(300)]
    for position, lines in ((2, dates), (3, dates[:100])):
        for sku, date in lines:
            starts = [start for s, start in versions if s == sku]
            versions[sku, max((s for s in starts if s <= date), default=min(starts))][position] += 1
    sent = spark.createDataFrame(dates, "SKU string, SentDate date")
    received = spark.createDataFrame(dates[:100], "SKU string, ReceivedDate date")
    database = f"history_{uuid.uuid4().hex[:8]}"
    found = load_product_history(snapshots, sent, received, database)
    assert found.columns == ["SKU", "ValidFrom", "ValidTo", *VERSIONED, "SentLines", "ReceivedLines"]
    rows = found.select("SKU", "ValidFrom", "ValidTo", "SupplierName", "SentLines", "ReceivedLines").collect()
    assert {(r[0], r[1]): list(r[2:]) for r in rows} == versions
    assert spark.table(f"{database}.fact_sent_purchase_orders").count() == 300


@pytest.mark.parametrize("least", [0.25, 0.4, 1.0])
def test_suggestions_equal_a_comparison_of_all_pairs(spark, least):
    draw = random.Random(3)
    names = sorted({"".join(draw.choices("abcAB ", k=draw.randrange(1, 9))) for _ in range(150)})
    known = [(draw.choice(["sku", "outlet"]), n) for n in names[::2]]
    unknown = [("sku", n, 1) for n in names[1::2]] + [("sku", " Abc ", 2), ("sku", "aBC", 3), ("sku", " Abc ", 4), ("outlet", "", 1)]

    def groups(text):
        text = text.strip().lower()
        return {text[i : i + 3] for i in range(max(1, len(text) - 2))}

    expected = {}
    for kind, raw, _ in unknown:
        scores = [(-len(groups(raw) & groups(n)) / len(groups(raw) | groups(n)), n) for k, n in known if k == kind]
        far, value = min(scores)
        lines = sum(n for k, r, n in unknown if (k, r) == (kind, raw))
        expected[kind, raw] = (lines, value, -far) if -far >= least else (lines, None, None)
    found = suggest_reference_corrections(
        spark.createDataFrame(unknown, "Kind string, RawValue string, Lines long"),
        spark.createDataFrame(known, "Kind string, Text string"),
        least,
    )
    assert {(r[0], r[1]): tuple(r[2:]) for r in found.collect()} == expected


def test_joint_purchases_equal_direct_counts(spark):
    draw = random.Random(4)
    orders = {f"PO{i}": {s for s in "ABCDEf" if draw.random() < 0.45} for i in range(40)}
    lines = [(code, sku) for code, skus in orders.items() for sku in [*skus, *skus]]
    sent = spark.createDataFrame(lines, "PurchaseOrderCode string, SKU string")
    for least in (2, 7, 41):
        expected = {}
        for size in range(2, 7):
            for skus in itertools.combinations("ABCDEf", size):
                whole = sum(set(skus) <= held for held in orders.values())
                if whole >= least:
                    expected[skus] = (whole, whole / sum(bool(set(skus) & held) for held in orders.values()))
        found = products_ordered_together(sent, least).collect()
        assert {tuple(r[0]): tuple(r[1:]) for r in found} == expected


def test_sets_of_an_order_grow_by_one_product_from_frequent_sets_only(spark):
    held = [("PO1", ["A", "B"]), ("PO1", ["A", "C"]), ("PO1", ["B", "D"]), ("PO2", ["A", "D"]), ("PO2", ["A", "B"])]
    larger = _with_one_more(spark.createDataFrame(held, "PurchaseOrderCode string, SKUs array<string>"))
    assert sorted(map(tuple, larger.collect())) == [("PO1", ["A", "B", "C"]), ("PO2", ["A", "B", "D"])]

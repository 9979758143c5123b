"""Management summaries against plain SQL over the wide views and the raw outlet lines."""

from __future__ import annotations

import os

import duckdb
import pytest

from stockroom import jobs

SPEND = """
SELECT r.SupplierName, strftime(ReceivedDate, '%Y-%m'), count(*), sum(ReceivedQty), sum(ReceivedQty * cost),
       coalesce(sum(ReceivedQty) FILTER (cost = 0), 0)
FROM (SELECT *, coalesce(
        (SELECT arg_max(CostPrice, FullDate) FROM stock s WHERE s.SKU = r.SKU AND s.FullDate <= r.ReceivedDate),
        (SELECT arg_min(CostPrice, FullDate) FROM stock s WHERE s.SKU = r.SKU)) AS cost FROM received r) r
GROUP BY ALL"""
SCORES = """
SELECT SupplierName, count(*), sum(OrderedQty), sum(ReceivedQty), sum(ReceivedQty) / sum(OrderedQty),
       list_sort(list(LeadTimeDays))[ceil(count(*) * 0.5)::int], list_sort(list(LeadTimeDays))[ceil(count(*) * 0.9)::int],
       avg((ReceivedQty < OrderedQty)::int)
FROM received GROUP BY ALL"""
WEEKS = """
SELECT isoyear(d), weekofyear(d), sum(s), sum(r), sum(l) FROM (
  SELECT SentDate d, OrderedQty s, 0 r, 0 l FROM sent UNION ALL SELECT ReceivedDate, 0, ReceivedQty, 0 FROM received
  UNION ALL SELECT FullDate, 0, 0, (BelowMinStock = 'YES')::int FROM stock) GROUP BY ALL"""
OUTLETS = """
WITH line AS (
  SELECT business_date d, product_sku k, trim(outlet_name) o, trim(stock_level)::int n
  FROM lines JOIN (SELECT arg_max(file_id, (delivered_at, file_id)) file_id, arg_max(business_date, (delivered_at, file_id)) business_date
                   FROM files WHERE feed_kind = 'products' GROUP BY file_name) USING (file_id)
  WHERE regexp_full_match(trim(stock_level), '[0-9]+')
    AND trim(outlet_name) IN (SELECT rtrim(outlet_name) FROM outlets)
    AND trim(outlet_name) NOT IN (SELECT LocationName FROM stock)),
one AS (SELECT d, k, o, min(n) n FROM line GROUP BY ALL HAVING min(n) = max(n))
SELECT d, o, sum(n), sum(n * CostPrice), count(*) FROM one JOIN stock ON d = FullDate AND k = SKU GROUP BY ALL
UNION ALL SELECT FullDate, LocationName, sum(CurrentStockLevel), sum(StockValueAtCost), count(*) FROM stock GROUP BY ALL"""


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def views(spark, root):
    star, db = jobs.star(spark, root), duckdb.connect()
    for name, df in (("stock", star.daily_stock), ("sent", star.sent_po), ("received", star.received_po)):
        db.register(name, df.toArrow())
    for name, table in (("lines", "outlet_stock_lines"), ("files", "feed_files"), ("outlets", "outlet_list")):
        db.sql(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{table}.parquet'")
    return db


def rows(found):
    plain = [[round(float(v), 6) if isinstance(v, float) or hasattr(v, "as_tuple") else v for v in r] for r in found]
    return sorted(plain, key=str)


@pytest.mark.parametrize(
    ("job", "columns", "sql"),
    [
        (jobs.purchase_spend, None, SPEND),
        (
            jobs.supplier_scorecard,
            ["SupplierName", "OrderLines", "TotalOrdered", "TotalReceived", "FillRate", "P50LeadDays", "P90LeadDays", "ShortLineShare"],
            SCORES,
        ),
        (jobs.iso_week_summary, ["IsoYear", "IsoWeek", "SentQty", "ReceivedQty", "LowStockProductDays"], WEEKS),
        (jobs.stock_by_location, ["FullDate", "LocationName", "TotalUnits", "TotalCostValue", "ProductLines"], OUTLETS),
    ],
)
def test_summary_equals_sql(spark, root, views, job, columns, sql):
    found = job(spark, root)
    if "OrderLines" in found.columns:
        found = found.filter("OrderLines > 0")
    assert rows(map(tuple, found.select(*(columns or found.columns)).collect())) == rows(views.sql(sql).fetchall())

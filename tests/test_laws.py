"""Laws that tie reports, views, facts and rejects together, on whole tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockroom import jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def totals(df):
    return df.agg(F.sum("TotalUnits"), F.sum("TotalCostValue"), F.sum("TotalRetailValue"), F.sum("ProductLines")).first()


def test_snapshot_reports_share_totals(spark, root):
    brand = totals(jobs.stock_by_brand(spark, root))
    assert brand == totals(jobs.stock_by_type(spark, root)) == totals(jobs.stock_by_supplier(spark, root))
    rollup = jobs.stock_totals_rollup(spark, root)
    grand = rollup.filter("Dimension = 'all'").select("TotalUnits", "TotalCostValue", "TotalRetailValue", "ProductLines").first()
    assert tuple(grand) == tuple(brand)


def test_weekly_summary_counts_detail_rows(spark, root):
    detail = jobs.weekly_low_stock_detail(spark, root).count()
    assert jobs.weekly_low_stock_summary(spark, root).agg(F.sum("ProductsBelowMin")).first()[0] == detail


def test_received_quantities_balance(spark, root):
    row = jobs.received_daily(spark, root).agg(
        F.sum("TotalQtyOrdered"), F.sum("TotalQtyReceived"), F.sum("TotalUnfulfilled")
    ).first()
    assert row[0] == row[1] + row[2]
    weekly = jobs.received_weekly(spark, root).agg(F.sum("TotalQtyOrdered")).first()[0]
    assert weekly == row[0]


def test_views_have_their_facts_row_counts(spark, root):
    audit = {r["Name"]: r["Rows"] for r in jobs.load_audit(spark, root).collect()}
    assert audit["daily_stock"] == audit["fact_daily_stock"]
    assert audit["sent_po"] == audit["fact_sent_purchase_orders"]
    assert audit["received_po"] == audit["fact_received_purchase_orders"]
    assert jobs.build_fact_daily_stock(spark, root).count() == audit["fact_daily_stock"]


def test_product_lines_accepted_plus_rejected(spark, data_dir):
    root = f"{data_dir}/odd"
    star = jobs.star(spark, root)
    from stockroom.sources.landing import PRODUCT_COLUMNS

    lines = star.product_rows.filter("NOT sku <=> 'SKU'")
    distinct = lines.select("business_date", "file_id", *PRODUCT_COLUMNS).distinct().count()
    assert star.accepted_snapshots.count() + star.snapshots.rejects.count() == distinct


def test_unmatched_and_matched_receipts_make_up_the_view(spark, root):
    matched = jobs.order_receipt_matching(spark, root).agg(F.sum("ReceiptLines")).first()[0]
    unmatched = jobs.unmatched_receipts(spark, root).count()
    assert matched + unmatched == jobs.received_po_view(spark, root).count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loaded_star_meets_every_declared_rule(spark, data_dir, folder):
    violations = jobs.star_constraint_check(spark, f"{data_dir}/{folder}").filter("Violations > 0").collect()
    assert violations == []


def test_batches_give_the_full_load(spark, root):
    batch = jobs.append_stock_batch(spark, root).select("SnapshotDate", "SKU", "CurrentStockLevel", "StockValueAtRetail")
    full = jobs.daily_stock_view(spark, root).select(
        F.col("FullDate").alias("SnapshotDate"), "SKU", "CurrentStockLevel", "StockValueAtRetail"
    )
    assert batch.exceptAll(full).count() == 0 and full.exceptAll(batch).count() == 0
    keys = jobs.append_stock_batch(spark, root).select("StockFactKey")
    assert keys.distinct().count() == keys.count()


def test_sample_has_exact_counts_per_type(spark, root):
    sample = jobs.sample_stock_count(spark, root, fraction=0.1, seed=3)
    day = jobs.stock_by_type(spark, root).select("ProductType", "ProductLines").collect()
    import math

    expected = {r["ProductType"]: math.ceil(0.1 * r["ProductLines"]) for r in day}
    got = {r["ProductType"]: r["count"] for r in sample.groupBy("ProductType").count().collect()}
    assert got == expected
    again = jobs.sample_stock_count(spark, root, fraction=0.1, seed=3)
    assert sorted(r["SKU"] for r in again.collect()) == sorted(r["SKU"] for r in sample.collect())


def test_approximate_quantiles_are_exact_on_small_groups(spark, root):
    received = jobs.received_po_view(spark, root)
    import math

    exact = {}
    for r in received.groupBy("SupplierName").agg(F.sort_array(F.collect_list("LeadTimeDays")).alias("v")).collect():
        v = r["v"]
        exact[r["SupplierName"]] = tuple(v[max(math.ceil(q * len(v)), 1) - 1] for q in (0.5, 0.9, 0.99))
    got = {r["SupplierName"]: (r["P50"], r["P90"], r["P99"]) for r in jobs.approx_lead_time_quantiles(spark, root).collect()}
    assert got == exact


def test_views_from_stored_tables_equal_the_lazy_views(spark, root):
    from stockroom.operators.views import views_from_tables
    from stockroom.plans.load import load_star_schema, publish_stored_reports, read_star

    star = jobs.star(spark, root)
    load_star_schema(star, "stored_views_test")
    stored = views_from_tables(read_star(spark, "stored_views_test"))
    lazy = {"daily_stock": star.daily_stock, "sent_po": star.sent_po, "received_po": star.received_po}
    for name, view in stored.items():
        assert view.columns == lazy[name].columns
        assert view.exceptAll(lazy[name]).count() == 0 and lazy[name].exceptAll(view).count() == 0
    published = {r["ReportName"]: r["Rows"] for r in publish_stored_reports(spark, "stored_views_test", "stored_reports_test").collect()}
    assert published["daily_stock_levels"] == lazy["daily_stock"].count()
    assert published["supplier_lead_times"] == jobs.supplier_lead_times(spark, root).count()


def test_merged_product_dimension_equals_the_full_build(spark, root):
    merged = jobs.upsert_dim_product(spark, root)
    full = jobs.star(spark, root).products
    columns = ["SKU", "SupplierName", "ProductName", "ProductType", "Brand", "CostPrice", "RetailPrice",
               "MinStockLevel", "IsActive", "LastSnapshotDate"]
    assert merged.select(*columns).exceptAll(full.select(*columns)).count() == 0
    assert full.select(*columns).exceptAll(merged.select(*columns)).count() == 0
    keys = merged.select("ProductKey")
    assert keys.distinct().count() == keys.count() == full.count()

"""Each job against an independent SQL statement of its result, on whole landing tables."""

from __future__ import annotations

import pytest

from compare import differences, duckdb_rows
from stockroom import jobs
from stockroom.operators.report_sql import REPORT_SQL

ORDERED = {
    "daily_stock_levels", "weekly_low_stock_detail", "weekly_low_stock_summary", "stock_by_brand", "stock_by_type",
    "stock_by_supplier", "stock_below_min", "stock_value_by_type_supplier", "sent_daily", "sent_weekly",
    "received_daily", "received_monthly", "received_by_supplier", "received_by_month", "received_by_supplier_month",
    "supplier_lead_times",
}
ODD_SAMPLE = ["clean_product_snapshots", "received_po_view", "sent_po_view", "stock_by_supplier",
              "order_receipt_matching", "resolve_feed_deliveries", "unresolved_references", "build_dim_product",
              "order_line_rejects", "product_feed_rejects"]


def check(spark, root: str, name: str) -> None:
    df = getattr(jobs, name)(spark, root)
    rows = df.collect()
    columns, sql_rows = duckdb_rows(root, REPORT_SQL[name])
    assert df.columns == columns
    extra, missing = differences(rows, sql_rows)
    assert not extra and not missing, (extra, missing)
    if name in ORDERED:
        extra, missing = differences(rows, sql_rows, ordered=True)
        assert not extra and not missing, ("order", extra, missing)


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_job_matches_sql(spark, data_dir, name):
    check(spark, f"{data_dir}/sf0.001", name)


@pytest.mark.parametrize("name", ODD_SAMPLE)
def test_job_matches_sql_on_odd_rows(spark, data_dir, name):
    check(spark, f"{data_dir}/odd", name)

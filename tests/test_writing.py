"""What the writing jobs leave behind: nothing on a failed load, files kept by external tables, sorted reports."""

from __future__ import annotations

import csv
import glob
import os

import pytest

from stockroom import jobs
from stockroom.plans.load import LoadRejected, build_table, load_star_schema, table_location


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def _local(path: str) -> str:
    return path.removeprefix("file:")


def test_failing_load_writes_nothing(spark, root):
    with pytest.raises(LoadRejected):
        load_star_schema(jobs.star(spark, root), "fail_load_test", on_error="fail")
    assert not spark.catalog.databaseExists("fail_load_test") or not spark.catalog.listTables("fail_load_test")


def test_dropping_external_tables_keeps_the_files(spark, root):
    registered = {r["TableName"]: r for r in jobs.register_external_tables(spark, root, "external_test").collect()}
    location = _local(registered["sent_po"]["Location"])
    spark.sql("DROP TABLE stockroom_external.sent_po")
    assert glob.glob(os.path.join(location, "part-*"))
    assert registered["sent_po"]["Rows"] == jobs.sent_po_view(spark, root).count()


def test_published_reports_are_written_in_report_order(spark, root):
    published = {r["ReportName"]: r["Rows"] for r in jobs.publish_reports(spark, root, "publish_test").collect()}
    assert len(published) == 16
    for name, key in (("daily_stock_levels", lambda r: (r[0], r[1])), ("sent_daily", lambda r: r[0])):
        folder = _local(table_location(spark, f"publish_test.{name}"))
        rows = []
        for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
            with open(part, newline="", encoding="utf-8") as handle:
                rows.extend(csv.reader(handle))
        assert len(rows) == published[name]
        assert rows == sorted(rows, key=key)


def test_building_a_table_judges_no_lines_of_other_tables(spark, root):
    star = jobs.star(spark, root)
    build_table(star, "dim_location", "build_one_test")
    assert "snapshots" not in vars(star) and "received" not in vars(star)


def test_order_facts_number_products_without_building_their_dimension(spark, root):
    star = jobs.star(spark, root)
    build_table(star, "fact_sent_purchase_orders", "build_fact_test")
    assert "dim_product" not in vars(star) and "products" not in vars(star)

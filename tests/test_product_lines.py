"""What product lines need to meet by SKU: few columns, and a hash that tells all different lines apart."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from stockroom import jobs
from stockroom.operators.products import clean_product_snapshots
from stockroom.sources.landing import PRODUCT_COLUMNS


def test_only_columns_that_are_read_are_shuffled(spark, data_dir, capsys):
    levels = jobs.star(spark, f"{data_dir}/sf0.001").accepted_snapshots.select("SKU", "SnapshotDate", "CurrentStockLevel")
    levels.explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    lines = [columns.lower() for columns in shuffled if "sku" in columns]
    assert lines
    assert not any(column in columns for columns in lines for column in ("description", "product_name", "tags"))


def test_lines_that_differ_only_in_where_a_value_stands_contradict_each_other(spark):
    # Lines made up for this test.
    good = dict(zip(PRODUCT_COLUMNS, ("A1", "Lens", "x", "New", "LENS", "B", "Sup", None, "1", "2", "3", "01/01/1900", "01/01/1900", "1")))
    moved = good | {"description": None, "tags": "x"}
    rows = [(1, *good.values()), (2, *good.values()), (1, *(good | {"sku": "A2"}).values()), (2, *(moved | {"sku": "A2"}).values())]
    lines = spark.createDataFrame(rows, "file_id long, " + ", ".join(f"{c} string" for c in PRODUCT_COLUMNS))
    lines = lines.withColumns({"business_date": F.lit("2024-01-01").cast("date"), "delivered_at": F.lit("2024-01-02").cast("timestamp_ntz")})
    cleaned = clean_product_snapshots(lines, spark.createDataFrame([("sup", "Sup")], "match_key string, SupplierName string"))
    assert [(r.SKU, r.file_id) for r in cleaned.accepted.collect()] == [("A1", 1)]
    assert sorted((r.SKU, r.FileId, r.Rules) for r in cleaned.rejects.collect()) == [
        ("A2", 1, ["duplicate_key"]), ("A2", 2, ["duplicate_key"])
    ]
    kept = cleaned.kept("CurrentStockLevel")
    assert [tuple(r) for r in kept.accepted.select("SKU", "CurrentStockLevel").collect()] == [("A1", 3)]
    assert sorted(map(tuple, kept.rejects.collect())) == sorted(map(tuple, cleaned.rejects.collect()))
    # The contradicted pairs come from the stored rows; the lines are not judged again for them.
    assert "Aggregate" not in kept.contradicted._jdf.queryExecution().optimizedPlan().toString()


def test_stored_stock_lines_name_the_products_of_order_lines(spark, data_dir):
    star = jobs.star(spark, f"{data_dir}/sf0.001")
    expected = sorted(map(tuple, star.order_products.collect()))
    star.keep_stock()
    assert sorted(map(tuple, star.order_products.collect())) == expected
    plan = star.sent.accepted._jdf.queryExecution().optimizedPlan().toString()
    assert "current_stock_level" not in plan


def test_a_load_that_keeps_lines_reads_the_product_feed_no_more_for_order_lines(spark, data_dir):
    star = jobs.star(spark, f"{data_dir}/sf0.001")
    star.keep_lines()
    for lines in (star.sent.rejects, star.received.rejects, star.products):
        assert "current_stock_level" not in lines._jdf.queryExecution().optimizedPlan().toString()


def test_products_kept_for_order_lines_move_no_other_attributes(spark, data_dir, monkeypatch):
    plans = []
    monkeypatch.setattr("stockroom.plans.star.stored", lambda df, name: plans.append(df) or df)
    jobs.star(spark, f"{data_dir}/sf0.001").keep_order_products()
    plan = plans[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "first(Brand" in plan and "first(Description" not in plan

"""Cleaning and calendar rules on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stockroom.functions.calendar import calendar_columns
from stockroom.functions.parsing import breaks_any, day_first_date, digits_int, money, rule_list
from stockroom.operators.products import clean_product_snapshots
from stockroom.operators.suppliers import conform_supplier_names, master_names
from stockroom.sources.landing import PRODUCT_COLUMNS


def test_number_and_date_parsing(spark):
    values = ["4", " 4", "0", "-1", "x", "", None, "2.0", "3.0", "1,299.00", "20.4", "57.98", "0.001", "31/02/2024",
              "2024-01-05", "29/02/2024", "01/12/2023"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {
        r["v"]: (r["i"], r["m"], r["d"])
        for r in df.select("v", digits_int("v").alias("i"), money("v").alias("m"), day_first_date("v").alias("d")).collect()
    }
    assert got[" 4"][0] == 4 and got["0"][0] == 0
    assert got["-1"][0] is None and got["x"][0] is None and got["2.0"][0] is None and got[""][0] is None
    assert got["20.4"][1] == Decimal("20.40") and got["57.98"][1] == Decimal("57.98")
    assert got["1,299.00"][1] is None and got["0.001"][1] is None and got["-1"][1] is None
    assert got["31/02/2024"][2] is None and got["2024-01-05"][2] is None
    assert got["29/02/2024"][2] == dt.date(2024, 2, 29) and got["01/12/2023"][2] == dt.date(2023, 12, 1)


def test_calendar_weeks_start_on_sunday(spark):
    dates = [dt.date(2016, 11, 5), dt.date(2016, 11, 6), dt.date(2016, 11, 7), dt.date(2023, 12, 31),
             dt.date(2024, 1, 1), dt.date(2024, 2, 29)]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    rows = {r["FullDate"]: r for r in df.select(*[c.alias(n) for n, c in calendar_columns("d").items()]).collect()}
    assert rows[dt.date(2016, 11, 5)]["WeekOfYear"] == 44
    assert rows[dt.date(2016, 11, 6)]["WeekOfYear"] == 45
    assert rows[dt.date(2016, 11, 6)]["DayOfWeek"] == 1
    assert rows[dt.date(2016, 11, 6)]["DayNameOfWeek"] == "Sunday"
    assert rows[dt.date(2016, 11, 6)]["MonthName"] == "November"
    assert rows[dt.date(2023, 12, 31)]["CalendarYear"] == 2023 and rows[dt.date(2023, 12, 31)]["WeekOfYear"] == 1
    assert rows[dt.date(2024, 2, 29)]["DateKey"] == 20240229 and rows[dt.date(2024, 2, 29)]["DateName"] == "2024/02/29"


def _suppliers(spark):
    names = ["KORVEX", "Kalmo ", "NULL", "Dupe", "DUPE"]
    return spark.createDataFrame([(1, n) for n in names], "file_id bigint, supplier_name string")


def test_supplier_spellings_conform_to_master(spark):
    masters = master_names(_suppliers(spark))
    raw = spark.createDataFrame(
        [(n,) for n in [" KORVEX", "korvex", "Korvex ", "kalmo", "dupe", "Unlisted X", "SupplierName", None]],
        "supplier_name string",
    )
    got = {r["RawName"]: (r["SupplierName"], r["Occurrences"]) for r in conform_supplier_names(raw, masters).collect()}
    assert got[" KORVEX"][0] == got["korvex"][0] == got["Korvex "][0] == "KORVEX"
    assert got["kalmo"][0] == "Kalmo"
    assert got["dupe"][0] is None and got["Unlisted X"][0] is None
    assert "SupplierName" not in got and None not in got


def _line(**overrides):
    base = {
        "sku": "AB0001", "product_name": "Lens Hood  ", "description": "NULL", "condition": "New",
        "product_type": "LENS", "brand": "Acme", "supplier_name": "korvex", "tags": "Discontinued, FILTERS",
        "cost_price": "20.4", "retail_price": "57.98", "current_stock_level": " 7",
        "date_created_at": "10/05/2015", "date_discontinued_at": "01/01/1900", "is_active": "1",
    }
    base.update(overrides)
    return tuple(base[c] for c in PRODUCT_COLUMNS)


def test_product_lines_are_accepted_or_rejected_with_every_rule(spark):
    day = dt.date(2024, 1, 5)
    lines = [
        _line(),
        _line(),  # an exact repeat counts once
        _line(sku="SKU"),  # a header line inside the file is dropped
        _line(sku="AB0002", current_stock_level="x", is_active="2"),
        _line(sku="AB0003", cost_price="NULL", supplier_name="Unlisted"),
        _line(sku="AB0004", date_created_at="31/02/2016"),
        _line(sku="AB0005", product_name="N" * 300),
        _line(sku="AB0006", current_stock_level="3"),
        _line(sku="AB0006", current_stock_level="4"),
        _line(sku=None),
    ]
    schema = ", ".join(f"{c} string" for c in PRODUCT_COLUMNS)
    rows = spark.createDataFrame(lines, schema).withColumns(
        {"file_id": F.lit(7).cast("bigint"), "business_date": F.lit(day), "delivered_at": F.lit(dt.datetime(2024, 1, 6))}
    )
    result = clean_product_snapshots(rows, master_names(_suppliers(spark)))
    accepted = result.accepted.collect()
    assert len(accepted) == 1
    good = accepted[0]
    assert good["SKU"] == "AB0001" and good["ProductName"] == "Lens Hood" and good["Description"] is None
    assert good["SupplierName"] == "KORVEX" and good["CostPrice"] == Decimal("20.40") and good["CurrentStockLevel"] == 7
    assert good["DateDiscontinuedAt"] is None and good["Tags"] == "Discontinued, FILTERS" and good["IsActive"] == 1
    rules = {(r["SKU"], r["raw_current_stock_level"]): r["Rules"] for r in result.rejects.collect()}
    assert rules[("AB0002", "x")] == ["flag", "number"]
    assert rules[("AB0003", " 7")] == ["required", "supplier"]
    assert rules[("AB0004", " 7")] == ["date"]
    assert rules[("AB0005", " 7")] == ["length"]
    assert rules[("AB0006", "3")] == ["duplicate_key"] and rules[("AB0006", "4")] == ["duplicate_key"]
    assert rules[(None, " 7")] == ["required"]
    # accepted plus rejected equals the distinct non-header lines
    assert len(accepted) + len(rules) == 8


def test_equal_rejects_are_listed_for_each_file_of_a_date(spark):
    schema = "file_id long, business_date date, delivered_at timestamp_ntz, " + ", ".join(f"{c} string" for c in PRODUCT_COLUMNS)
    day, arrived = dt.date(2024, 1, 5), dt.datetime(2024, 1, 6)
    lines = [_line(), _line(sku=None), _line(sku="AB0002", is_active="2")]
    rows = spark.createDataFrame([(i, day, arrived, *line) for i in (1, 2, 2) for line in lines], schema)
    result = clean_product_snapshots(rows, master_names(_suppliers(spark)))
    found = {(r["FileId"], r["SKU"]) for r in result.rejects.collect()}
    assert found == {(1, None), (1, "AB0002"), (2, None), (2, "AB0002")}
    assert result.rejects.count() == 4 and result.accepted.count() == 1


def test_omitted_columns_take_defaults_but_explicit_nulls_stay(spark):
    day = dt.date(2024, 1, 5)
    columns = [c for c in PRODUCT_COLUMNS if c not in ("is_active", "cost_price")]
    row = dict(zip(PRODUCT_COLUMNS, _line(sku="AB0009")))
    rows = spark.createDataFrame([tuple(row[c] for c in columns)], ", ".join(f"{c} string" for c in columns))
    rows = rows.withColumns(
        {"file_id": F.lit(1).cast("bigint"), "business_date": F.lit(day), "delivered_at": F.lit(dt.datetime(2024, 1, 6))}
    )
    accepted = clean_product_snapshots(rows, master_names(_suppliers(spark))).accepted.collect()
    assert accepted[0]["IsActive"] == 1 and accepted[0]["CostPrice"] == Decimal("0.00")
    explicit = rows.withColumn("is_active", F.lit(None).cast("string")).withColumn("cost_price", F.lit("1"))
    result = clean_product_snapshots(explicit, master_names(_suppliers(spark)))
    assert result.accepted.count() == 0 and result.rejects.first()["Rules"] == ["number"]


def test_views_are_registered_by_name(spark, data_dir):
    from stockroom import jobs

    jobs.daily_stock_view(spark, f"{data_dir}/sf0.001")
    assert spark.sql("SELECT count(*) FROM received_po").first()[0] == jobs.received_po_view(
        spark, f"{data_dir}/sf0.001"
    ).count()


def test_rules_are_named_without_functions_that_keep_lines_from_being_compiled(spark, capsys):
    number = F.col("id")
    rules = {"zero": number == 0, "even": number % 2 == 0, "unknown": F.when(number == 3, F.lit(True))}
    named = spark.range(4).select("id", rule_list(rules).alias("Rules"), breaks_any(rules).alias("broken"))
    named.explain()
    assert "lambda" not in capsys.readouterr().out
    assert {r["id"]: (r["Rules"], r["broken"]) for r in named.collect()} == {
        0: (["even", "zero"], True), 1: ([], False), 2: (["even"], True), 3: (["unknown"], True)
    }

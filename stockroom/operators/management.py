"""Summaries for management reviews: suppliers, spend, weeks and stock by outlet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.parsing import digits_int

LEAD_PERCENTILES = (50, 90, 99)
OUTLET_HEADER_SKU = "ProductSKU"


def supplier_scorecard(suppliers: DataFrame, received: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per supplier: fill rate, lead-time percentiles, and shares of short and of late-filed lines.

    Percentiles are exact. They are read off the number of lines per supplier and lead time, so a supplier with
    very many lines costs no more than one with few.
    """
    late_files = deliveries.filter("Late").select(F.col("FileId").alias("file_id"), F.lit(1).alias("_late"))
    per_lead = (
        received.join(late_files, "file_id", "left")
        .groupBy("SupplierName", "LeadTimeDays")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("OrderedQty").alias("ordered"),
            F.sum("ReceivedQty").alias("received"),
            F.count_if(F.col("ReceivedQty") < F.col("OrderedQty")).alias("short"),
            F.count("_late").alias("late"),
        )
    )
    by_supplier = Window.partitionBy("SupplierName")
    up_to = F.sum("lines").over(by_supplier.orderBy("LeadTimeDays"))
    ranked = per_lead.withColumns({"up_to": up_to, "all": F.sum("lines").over(by_supplier)})

    def percentile(p: int) -> Column:
        reached = F.col("up_to") >= F.ceil(F.col("all") * p / 100)
        return F.min(F.when(reached, F.col("LeadTimeDays"))).alias(f"P{p}LeadDays")

    totals = ranked.groupBy("SupplierName").agg(
        *[F.sum(c).alias(c) for c in ("lines", "ordered", "received", "short", "late")],
        *[percentile(p) for p in LEAD_PERCENTILES],
    )
    joined = suppliers.select("SupplierName").join(totals, "SupplierName", "left")
    count = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("lines", "ordered", "received")}
    return joined.select(
        "SupplierName",
        count["lines"].alias("OrderLines"),
        count["ordered"].alias("TotalOrdered"),
        count["received"].alias("TotalReceived"),
        F.when(F.col("ordered") > 0, F.col("received") / F.col("ordered")).alias("FillRate"),
        *[f"P{p}LeadDays" for p in LEAD_PERCENTILES],
        (F.col("short") / F.col("lines")).alias("ShortLineShare"),
        (F.col("late") / F.col("lines")).alias("LateFileShare"),
    )


def priced_receipts(received: DataFrame, stock: DataFrame, *groups: str) -> DataFrame:
    """Goods received per product, day and ``groups``, with the product's cost price on that day.

    The price is that of the latest snapshot up to the receipt, or of the earliest one if all are later. Receipts are
    totalled first, so a product has few rows however often it is received. Stock lines and totals of a product are
    then put in one order and the price is carried forward.
    """
    prices = stock.select("SKU", F.col("FullDate").alias("Day"), F.lit(0).alias("kind"), "CostPrice")
    totals = received.groupBy("SKU", F.col("ReceivedDate").alias("Day"), *groups).agg(
        F.lit(1).alias("kind"), F.count(F.lit(1)).alias("OrderLines"), F.sum("ReceivedQty").alias("ReceivedQty")
    )
    product = Window.partitionBy("SKU")
    so_far = F.last("CostPrice", ignorenulls=True).over(product.orderBy("Day", "kind"))
    earliest = F.min_by("CostPrice", F.when(F.col("kind") == 0, F.col("Day"))).over(product)
    rows = prices.unionByName(totals, allowMissingColumns=True).withColumn("Cost", F.coalesce(so_far, earliest))
    return rows.filter("kind = 1").drop("kind", "CostPrice")


def purchase_spend(received: DataFrame, stock: DataFrame) -> DataFrame:
    """Goods received per supplier and month, valued at the product's cost price on the day of receipt."""
    priced = priced_receipts(received, stock, "SupplierName")
    return priced.groupBy("SupplierName", F.date_format("Day", "yyyy-MM").alias("YearMonth")).agg(
        F.sum("OrderLines").alias("OrderLines"),
        F.sum("ReceivedQty").alias("TotalReceived"),
        F.sum(F.col("ReceivedQty") * F.col("Cost")).cast("decimal(31,2)").alias("SpendAtCost"),
        F.coalesce(F.sum(F.when(F.col("Cost") == 0, F.col("ReceivedQty"))), F.lit(0)).alias("ZeroCostQty"),
    )


def monthly_stock_account(stock: DataFrame, received: DataFrame) -> DataFrame:
    """Opening stock, purchases, closing stock and the cost of what left, per month and product type.

    ``received`` holds the receipts of the place the stock stands at. A month runs from the last snapshot of the month
    before to its own last one. The months, a few dozen, are the only rows collected.
    """
    closings = [r[0] for r in stock.groupBy(F.trunc("FullDate", "month")).agg(F.max("FullDate").alias("d")).select("d").orderBy("d").collect()]
    schema = "YearMonth string, ProductType string, OpeningDate date, ClosingDate date, OpeningValue decimal(31,2), " \
        "Purchases decimal(31,2), ClosingValue decimal(31,2), CostOfGoodsOut decimal(31,2)"
    if not closings:
        return stock.sparkSession.createDataFrame([], schema)
    openings = [stock.agg(F.min("FullDate")).first()[0], *closings[:-1]]
    months = F.array(*[F.struct(F.lit(a).alias("OpeningDate"), F.lit(b).alias("ClosingDate")) for a, b in zip(openings, closings)])
    dated = stock.filter(F.col("FullDate").isin({*openings, *closings}))
    values = dated.groupBy("ProductType", "FullDate").agg(F.sum("StockValueAtCost").cast("decimal(31,2)").alias("Value"))
    priced = priced_receipts(received, stock, "ProductType")
    within = F.filter(months, lambda m: (F.col("Day") > m["OpeningDate"]) & (F.col("Day") <= m["ClosingDate"]))
    bought = priced.withColumn("ClosingDate", F.get(within, F.lit(0)).getField("ClosingDate")).groupBy("ProductType", "ClosingDate").agg(
        F.sum(F.col("ReceivedQty") * F.col("Cost")).cast("decimal(31,2)").alias("Purchases")
    )
    grid = stock.select("ProductType").distinct().select("ProductType", F.inline(months))
    for side in ("Opening", "Closing"):
        grid = grid.join(values.withColumnsRenamed({"FullDate": f"{side}Date", "Value": f"{side}Value"}), ["ProductType", f"{side}Date"], "left")
    account = grid.join(bought, ["ProductType", "ClosingDate"], "left").withColumns(
        {c: F.coalesce(c, F.lit(0)).cast("decimal(31,2)") for c in ("OpeningValue", "Purchases", "ClosingValue")}
    )
    left = (F.col("OpeningValue") + F.col("Purchases") - F.col("ClosingValue")).cast("decimal(31,2)")
    account = account.withColumns({"YearMonth": F.date_format("ClosingDate", "yyyy-MM"), "CostOfGoodsOut": left})
    return account.select(*[part.split()[0] for part in schema.split(", ")])


def iso_week_summary(stock: DataFrame, sent: DataFrame, received: DataFrame) -> DataFrame:
    """Orders sent, goods received, low-stock days and closing stock per ISO week (Monday to Sunday)."""

    def week(day: str) -> Column:
        return F.date_trunc("week", day).cast("date").alias("WeekStart")

    sent_weeks = sent.groupBy(week("SentDate")).agg(
        F.count(F.lit(1)).alias("SentLines"), F.sum("OrderedQty").alias("SentQty")
    )
    received_weeks = received.groupBy(week("ReceivedDate")).agg(
        F.count(F.lit(1)).alias("ReceivedLines"),
        F.sum("ReceivedQty").alias("ReceivedQty"),
        F.sum("UnfulfilledQty").alias("UnfulfilledQty"),
    )
    days = stock.groupBy("FullDate").agg(
        F.count_if(F.col("BelowMinStock") == "YES").alias("low"),
        F.sum("CurrentStockLevel").alias("units"),
        F.sum("StockValueAtRetail").cast("decimal(31,2)").alias("value"),
    )
    stock_weeks = days.groupBy(week("FullDate")).agg(
        F.sum("low").alias("LowStockProductDays"), F.max(F.struct("FullDate", "units", "value")).alias("closing")
    )
    joined = sent_weeks.join(received_weeks, "WeekStart", "full").join(stock_weeks, "WeekStart", "full")
    counts = ("SentLines", "SentQty", "ReceivedLines", "ReceivedQty", "UnfulfilledQty", "LowStockProductDays")
    return joined.select(
        F.year(F.date_add("WeekStart", 3)).alias("IsoYear"),  # a week belongs to the year of its Thursday
        F.weekofyear("WeekStart").alias("IsoWeek"),
        "WeekStart",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.col("closing.FullDate").alias("ClosingDate"),
        F.col("closing.units").alias("ClosingUnits"),
        F.col("closing.value").alias("ClosingRetailValue"),
    ).orderBy("WeekStart")


def accepted_outlet_stock(stock: DataFrame, outlet_lines: DataFrame, locations: DataFrame, central: str) -> DataFrame:
    """Stock rows of the outlets other than the central warehouse.

    ``outlet_lines`` are text lines with their ``business_date``. A line counts if its level is a number, its outlet
    is known and the central stock lists the product on that date, whose prices value it. Lines that contradict each
    other all go.
    """
    others = locations.filter(F.col("LocationName") != central).select("LocationName")
    lines = outlet_lines.filter(~F.col("product_sku").eqNullSafe(OUTLET_HEADER_SKU)).select(
        F.col("business_date").alias("FullDate"),
        F.col("product_sku").alias("SKU"),
        F.trim("outlet_name").alias("LocationName"),
        digits_int("stock_level").alias("level"),
    )
    agreed = (
        lines.filter("level IS NOT NULL")
        .join(others, "LocationName", "left_semi")
        .groupBy("FullDate", "SKU", "LocationName")
        .agg(F.min("level").alias("CurrentStockLevel"), F.max("level").alias("_most"))
        .filter("CurrentStockLevel = _most")
        .drop("_most")
    )
    return agreed.join(stock.select("FullDate", "SKU", "CostPrice", "RetailPrice"), ["FullDate", "SKU"])


def stock_by_location(stock: DataFrame, outlet_stock: DataFrame) -> DataFrame:
    """Stock units and value per date and outlet, from the central warehouse's and the other outlets' rows."""
    columns = ["FullDate", "LocationName", "CurrentStockLevel", "CostPrice", "RetailPrice"]
    level = F.col("CurrentStockLevel")
    return (
        stock.select(*columns)
        .unionByName(outlet_stock.select(*columns))
        .groupBy("FullDate", "LocationName")
        .agg(
            F.sum(level).alias("TotalUnits"),
            F.sum(level * F.col("CostPrice")).cast("decimal(31,2)").alias("TotalCostValue"),
            F.sum(level * F.col("RetailPrice")).cast("decimal(31,2)").alias("TotalRetailValue"),
            F.count(F.lit(1)).alias("ProductLines"),
        )
    )

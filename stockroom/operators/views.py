"""Wide views: each fact line with the attributes of its date, product, supplier and location.

The date dimension's attributes are a pure function of the date, so the
views compute them from the date instead of joining the date dimension;
the result is the same row for row, and the fact is not shuffled for it.
Product attributes arrive through one join on SKU, which the planner turns
into a broadcast while the product list is small and a sort-merge join on
SKU beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.calendar import calendar_columns
from stockroom.operators.products import DEFAULT_MIN_STOCK_LEVEL

DAILY_STOCK_COLUMNS = (
    "FullDate", "WeekOfYear", "MonthName", "CalendarYear", "SKU", "ProductName", "ProductType",
    "Brand", "MinStockLevel", "SupplierName", "LocationName", "CurrentStockLevel", "CostPrice",
    "RetailPrice", "StockValueAtCost", "StockValueAtRetail", "BelowMinStock",
)
RECEIVED_PO_COLUMNS = (
    "SentDate", "ReceivedDate", "SKU", "ProductName", "ProductType", "Brand", "SupplierName",
    "LocationName", "PurchaseOrderCode", "OrderedQty", "ReceivedQty", "UnfulfilledQty", "LeadTimeDays",
)
SENT_PO_COLUMNS = (
    "SentDate", "WeekOfYear", "MonthName", "CalendarYear", "SKU", "ProductName", "ProductType", "Brand",
    "SupplierName", "LocationName", "PurchaseOrderCode", "OrderedQty",
)
DIM_DATE_COLUMNS = (
    "DateKey", "FullDate", "DateName", "DayOfWeek", "DayNameOfWeek", "DayOfYear", "WeekOfYear", "MonthName",
    "MonthOfYear", "CalendarQuarter", "CalendarYear",
)


def below_min_flag(level: str = "CurrentStockLevel", minimum: str = "MinStockLevel"):
    """'YES' when stock is at or below the minimum, else 'NO'."""
    return F.when(F.col(level) <= F.col(minimum), F.lit("YES")).otherwise(F.lit("NO"))


def stock_rows(accepted_snapshots: DataFrame, location_name) -> DataFrame:
    """Stock lines with their product's latest attributes and stock values.

    A line inherits its product's latest supplier, name, type and brand; level
    and prices are the line's own. The latest attributes come from a window
    over the product's lines: the lines arrive partitioned by SKU, so this
    needs no shuffle and no second pass over the feed. Values are exact
    decimals: int x decimal(10,2) is decimal(21,2).
    """
    latest = F.max_by(F.struct("ProductName", "ProductType", "Brand", "SupplierName"), "SnapshotDate").over(
        Window.partitionBy("SKU")
    )
    lines = accepted_snapshots.select(
        F.col("SnapshotDate").alias("FullDate"), "SKU", "CurrentStockLevel", "CostPrice", "RetailPrice",
        "file_id", "delivered_at", latest.alias("_product"),
    )
    return lines.select(
        "FullDate", "SKU", "CurrentStockLevel", "CostPrice", "RetailPrice", "file_id", "delivered_at",
        F.col("_product.ProductName").alias("ProductName"),
        F.col("_product.ProductType").alias("ProductType"),
        F.col("_product.Brand").alias("Brand"),
        F.lit(DEFAULT_MIN_STOCK_LEVEL).alias("MinStockLevel"),
        F.col("_product.SupplierName").alias("SupplierName"),
        location_name.alias("LocationName"),
        (F.col("CurrentStockLevel") * F.col("CostPrice")).cast("decimal(21,2)").alias("StockValueAtCost"),
        (F.col("CurrentStockLevel") * F.col("RetailPrice")).cast("decimal(21,2)").alias("StockValueAtRetail"),
    )


def daily_stock_view(stock: DataFrame) -> DataFrame:
    cal = calendar_columns("FullDate")
    return stock.select(
        "FullDate",
        cal["WeekOfYear"].alias("WeekOfYear"),
        cal["MonthName"].alias("MonthName"),
        cal["CalendarYear"].alias("CalendarYear"),
        "SKU", "ProductName", "ProductType", "Brand", "MinStockLevel", "SupplierName", "LocationName",
        "CurrentStockLevel", "CostPrice", "RetailPrice", "StockValueAtCost", "StockValueAtRetail",
        below_min_flag().alias("BelowMinStock"),
    )


def sent_po_view(sent_lines: DataFrame) -> DataFrame:
    cal = calendar_columns("SentDate")
    return sent_lines.select(
        "SentDate",
        cal["WeekOfYear"].alias("WeekOfYear"),
        cal["MonthName"].alias("MonthName"),
        cal["CalendarYear"].alias("CalendarYear"),
        "SKU", "ProductName", "ProductType", "Brand", "SupplierName", "LocationName",
        "PurchaseOrderCode", "OrderedQty",
    )


def received_po_view(received_lines: DataFrame) -> DataFrame:
    return received_lines.select(*RECEIVED_PO_COLUMNS)


def dim_date(*dates: DataFrame) -> DataFrame:
    """Date dimension for every date in the given one-column frames."""
    frames = [d.select(d.columns[0]).toDF("d") for d in dates]
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    distinct = union.filter(F.col("d").isNotNull()).distinct()
    return distinct.select(*[c.alias(n) for n, c in calendar_columns("d").items()])


def views_from_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three wide views joined from stored star tables.

    Facts keep every row (left joins), so each view has its fact's row count.
    The date, supplier and location dimensions are small and bounded (one
    row per calendar day, supplier or outlet), so the planner broadcasts
    them; the product dimension is joined on its key and is broadcast only
    while it stays under the broadcast threshold.
    """
    dates = tables["dim_date"].select("DateKey", "FullDate", "WeekOfYear", "MonthName", "CalendarYear")
    products = tables["dim_product"].select(
        "ProductKey", "SKU", F.rtrim("ProductName").alias("ProductName"), "ProductType", "Brand", "MinStockLevel"
    )
    suppliers = tables["dim_supplier"].select("SupplierKey", "SupplierName")
    locations = tables["dim_location"].select("LocationKey", "LocationName")

    def described(fact: DataFrame) -> DataFrame:
        return (
            fact.join(products, "ProductKey", "left")
            .join(suppliers, "SupplierKey", "left")
            .join(locations, "LocationKey", "left")
        )

    stock = described(tables["fact_daily_stock"]).join(dates, "DateKey", "left")
    daily_stock = stock.select(*DAILY_STOCK_COLUMNS[:-1], below_min_flag().alias("BelowMinStock"))

    sent_dates = dates.withColumnRenamed("DateKey", "SentDateKey").withColumnRenamed("FullDate", "SentDate")
    sent = described(tables["fact_sent_purchase_orders"]).join(sent_dates, "SentDateKey", "left")
    sent_po = sent.select(*SENT_PO_COLUMNS)

    sent_day = dates.select(F.col("DateKey").alias("SentDateKey"), F.col("FullDate").alias("SentDate"))
    received_day = dates.select(F.col("DateKey").alias("ReceivedDateKey"), F.col("FullDate").alias("ReceivedDate"))
    received = (
        described(tables["fact_received_purchase_orders"])
        .join(sent_day, "SentDateKey", "left")
        .join(received_day, "ReceivedDateKey", "left")
    )
    received_po = received.select(*RECEIVED_PO_COLUMNS)
    return {"daily_stock": daily_stock, "sent_po": sent_po, "received_po": received_po}

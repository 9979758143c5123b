"""The report set over the wide views.

Every report is a grouping or a projection of one view followed by a total
order. Aggregates are algebraic (count, sum, min, max, mean), so Spark
combines them map-side before the shuffle; a supplier or outlet that holds
a large share of all lines costs no more than any other after the partial
aggregation. Stock is semi-additive: the snapshot reports first keep a
single date, latest by default. Money is summed as exact decimals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.calendar import week_of_year, year_month


def _latest(df: DataFrame, date_col: str) -> Column:
    """The latest date of a view as a literal (one value through the driver)."""
    value = df.agg(F.max(date_col)).first()[0]
    return F.lit(value).cast("date")


def as_of_date(df: DataFrame, date_col: str, as_of: dt.date | str | Column | None) -> Column:
    """The given date as a column, or the latest date of the view when none is given."""
    if as_of is None:
        return _latest(df, date_col)
    return date_value(as_of)


def date_value(value: dt.date | str | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("date")


def snapshot(stock: DataFrame, as_of: dt.date | str | Column | None = None) -> DataFrame:
    """The daily-stock rows of one date, latest by default."""
    return stock.filter(F.col("FullDate") == as_of_date(stock, "FullDate", as_of))


def latest_groups(daily: DataFrame, date_col: str = "FullDate") -> DataFrame:
    """Rows of the latest date from a result already totalled per (date, group).

    The maximum is taken with a window over that whole result, which is
    bounded by dates x groups (never fact lines). A join back to a separately
    computed maximum would make Spark compute the view below it twice.
    """
    latest = F.max(date_col).over(Window.partitionBy())
    return daily.withColumn("_latest", latest).filter(F.col(date_col) == F.col("_latest")).drop("_latest", date_col)


def snapshot_totals(stock: DataFrame, keys: list[str], as_of=None) -> DataFrame:
    """Stock measures per group on one date, latest by default, in one pass over the view.

    For the latest date the rows are first totalled per (date, group), which
    Spark combines map-side, and the latest date is picked from that small result.
    """
    if as_of is not None:
        return snapshot(stock, as_of).groupBy(*keys).agg(*stock_measures())
    return latest_groups(stock.groupBy("FullDate", *keys).agg(*stock_measures()))


def trailing_months(df: DataFrame, date_col: str, last_months: int | None, as_of=None) -> DataFrame:
    """Rows after as_of minus n calendar months, up to as_of; all rows when n is None."""
    if last_months is None:
        return df
    end = as_of_date(df, date_col, as_of)
    return df.filter((F.col(date_col) > F.add_months(end, -last_months)) & (F.col(date_col) <= end))


def trailing_weeks(df: DataFrame, date_col: str, last_weeks: int | None, as_of=None) -> DataFrame:
    """Rows after as_of minus 7n days, up to as_of; all rows when n is None."""
    if last_weeks is None:
        return df
    end = as_of_date(df, date_col, as_of)
    return df.filter((F.col(date_col) > F.date_sub(end, 7 * last_weeks)) & (F.col(date_col) <= end))


def stock_measures() -> list[Column]:
    return [
        F.sum("CurrentStockLevel").cast("bigint").alias("TotalUnits"),
        F.sum("StockValueAtCost").cast("decimal(31,2)").alias("TotalCostValue"),
        F.sum("StockValueAtRetail").cast("decimal(31,2)").alias("TotalRetailValue"),
        F.count(F.lit(1)).alias("ProductLines"),
    ]


def sent_measures() -> list[Column]:
    return [F.count(F.lit(1)).alias("OrderLines"), F.sum("OrderedQty").cast("bigint").alias("TotalQtyOrdered")]


def flow_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("OrderLines"),
        F.sum("OrderedQty").cast("bigint").alias("TotalQtyOrdered"),
        F.sum("ReceivedQty").cast("bigint").alias("TotalQtyReceived"),
        F.sum("UnfulfilledQty").cast("bigint").alias("TotalUnfulfilled"),
    ]


def fill_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("OrderLines"),
        F.sum("OrderedQty").cast("bigint").alias("TotalOrdered"),
        F.sum("ReceivedQty").cast("bigint").alias("TotalReceived"),
        F.sum("UnfulfilledQty").cast("bigint").alias("TotalUnfulfilled"),
    ]


def lead_measures() -> list[Column]:
    return [
        F.min("LeadTimeDays").cast("int").alias("MinLeadDays"),
        F.max("LeadTimeDays").cast("int").alias("MaxLeadDays"),
        F.avg("LeadTimeDays").cast("double").alias("AvgLeadDays"),
    ]


# -- stock -------------------------------------------------------------------
def daily_stock_levels(stock: DataFrame, last_months: int | None = None, as_of=None) -> DataFrame:
    rows = trailing_months(stock, "FullDate", last_months, as_of)
    return rows.select(
        "FullDate", "SKU", "ProductName", "ProductType", "Brand", "SupplierName", "MinStockLevel",
        "CurrentStockLevel", "StockValueAtRetail", "BelowMinStock",
    ).orderBy("FullDate", "SKU")


def stock_last_month(stock: DataFrame) -> DataFrame:
    return daily_stock_levels(stock, last_months=1)


def low_stock(stock: DataFrame) -> DataFrame:
    return stock.filter(F.col("BelowMinStock") == "YES")


def weekly_low_stock_detail(stock: DataFrame) -> DataFrame:
    return low_stock(stock).select(
        "CalendarYear", "WeekOfYear", "FullDate", "SKU", "ProductName", "Brand", "SupplierName",
        "MinStockLevel", "CurrentStockLevel",
    ).orderBy("CalendarYear", "WeekOfYear", "SKU", "FullDate")


def weekly_low_stock_summary(stock: DataFrame) -> DataFrame:
    return (
        low_stock(stock)
        .groupBy("CalendarYear", "WeekOfYear")
        .agg(F.count(F.lit(1)).alias("ProductsBelowMin"))
        .orderBy("CalendarYear", "WeekOfYear")
    )


def _stock_by(stock: DataFrame, key: str, as_of) -> DataFrame:
    return snapshot_totals(stock, [key], as_of).orderBy(F.desc("TotalRetailValue"), key)


def stock_by_brand(stock: DataFrame, as_of=None) -> DataFrame:
    return _stock_by(stock, "Brand", as_of)


def stock_by_type(stock: DataFrame, as_of=None) -> DataFrame:
    return _stock_by(stock, "ProductType", as_of)


def stock_by_supplier(stock: DataFrame, as_of=None) -> DataFrame:
    return _stock_by(stock, "SupplierName", as_of)


def stock_below_min(stock: DataFrame, as_of=None) -> DataFrame:
    return (
        low_stock(snapshot(stock, as_of))
        .select(
            "SKU", "ProductName", "ProductType", "SupplierName", "MinStockLevel", "CurrentStockLevel",
            "StockValueAtRetail",
        )
        .orderBy("SupplierName", "SKU")
    )


def stock_value_by_type_supplier(stock: DataFrame, as_of=None) -> DataFrame:
    return (
        snapshot_totals(stock, ["ProductType", "SupplierName"], as_of)
        .select("ProductType", "SupplierName", "TotalCostValue", "TotalRetailValue", "TotalUnits", "ProductLines")
        .orderBy("ProductType", F.desc("TotalRetailValue"), "SupplierName")
    )


# -- sent orders ---------------------------------------------------------------
def sent_daily(sent: DataFrame, last_weeks: int | None = None, as_of=None) -> DataFrame:
    rows = trailing_weeks(sent, "SentDate", last_weeks, as_of)
    return rows.groupBy("SentDate").agg(*sent_measures()).orderBy("SentDate")


def sent_weekly(sent: DataFrame, last_weeks: int | None = None, as_of=None) -> DataFrame:
    rows = trailing_weeks(sent, "SentDate", last_weeks, as_of)
    return (
        rows.groupBy("CalendarYear", "WeekOfYear")
        .agg(*sent_measures())
        .orderBy("CalendarYear", "WeekOfYear")
    )


def sent_last_four_weeks(sent: DataFrame) -> DataFrame:
    return sent_daily(sent, last_weeks=4)


# -- received orders -----------------------------------------------------------
def received_daily(received: DataFrame, last_weeks: int | None = None, as_of=None) -> DataFrame:
    rows = trailing_weeks(received, "ReceivedDate", last_weeks, as_of)
    return rows.groupBy("ReceivedDate").agg(*flow_measures()).orderBy("ReceivedDate")


def received_last_four_weeks(received: DataFrame) -> DataFrame:
    return received_daily(received, last_weeks=4)


def received_monthly(received: DataFrame, last_weeks: int | None = None, as_of=None) -> DataFrame:
    rows = trailing_weeks(received, "ReceivedDate", last_weeks, as_of)
    return (
        rows.groupBy(year_month("ReceivedDate").alias("YearMonth"))
        .agg(*flow_measures())
        .orderBy("YearMonth")
    )


def received_weekly(received: DataFrame, last_weeks: int | None = None, as_of=None) -> DataFrame:
    rows = trailing_weeks(received, "ReceivedDate", last_weeks, as_of)
    return (
        rows.groupBy(
            F.year("ReceivedDate").cast("int").alias("CalendarYear"),
            week_of_year("ReceivedDate").alias("WeekOfYear"),
        )
        .agg(*flow_measures())
        .orderBy("CalendarYear", "WeekOfYear")
    )


def received_by_supplier(received: DataFrame) -> DataFrame:
    return (
        received.groupBy("SupplierName")
        .agg(*fill_measures(), *lead_measures())
        .orderBy("SupplierName")
    )


def received_by_month(received: DataFrame) -> DataFrame:
    return (
        received.groupBy(year_month("ReceivedDate").alias("YearMonth"))
        .agg(*fill_measures())
        .orderBy("YearMonth")
    )


def received_by_supplier_month(received: DataFrame) -> DataFrame:
    return (
        received.groupBy("SupplierName", year_month("ReceivedDate").alias("YearMonth"))
        .agg(*fill_measures(), F.avg("LeadTimeDays").cast("double").alias("AvgLeadDays"))
        .orderBy("SupplierName", "YearMonth")
    )


def supplier_lead_times(received: DataFrame) -> DataFrame:
    return (
        received.groupBy("SupplierName")
        .agg(*fill_measures(), *lead_measures())
        .select(
            "SupplierName", "OrderLines", "MinLeadDays", "MaxLeadDays", "AvgLeadDays", "TotalOrdered",
            "TotalReceived", "TotalUnfulfilled",
        )
        .orderBy("AvgLeadDays", "SupplierName")
    )


# Report name -> (view it reads, function with default parameters).
REPORTS = {
    "daily_stock_levels": ("daily_stock", daily_stock_levels),
    "weekly_low_stock_detail": ("daily_stock", weekly_low_stock_detail),
    "weekly_low_stock_summary": ("daily_stock", weekly_low_stock_summary),
    "stock_by_brand": ("daily_stock", stock_by_brand),
    "stock_by_type": ("daily_stock", stock_by_type),
    "stock_by_supplier": ("daily_stock", stock_by_supplier),
    "sent_daily": ("sent_po", sent_daily),
    "sent_weekly": ("sent_po", sent_weekly),
    "received_daily": ("received_po", received_daily),
    "received_monthly": ("received_po", received_monthly),
    "received_by_supplier": ("received_po", received_by_supplier),
    "received_by_month": ("received_po", received_by_month),
    "received_by_supplier_month": ("received_po", received_by_supplier_month),
    "stock_below_min": ("daily_stock", stock_below_min),
    "stock_value_by_type_supplier": ("daily_stock", stock_value_by_type_supplier),
    "supplier_lead_times": ("received_po", supplier_lead_times),
}

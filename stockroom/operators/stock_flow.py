"""Where stock came from, where it went, and where it should go next.

All questions are asked per product. A product has one stock row a day, one total of receipts a day and one row per
outlet, so windows partitioned by SKU stay small however many order lines a product has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.operators.reports import date_value
from stockroom.operators.stock_analysis import stock_level_gap_fill


def daily_receipts(received: DataFrame) -> DataFrame:
    """Units received per product, outlet and day."""
    return received.groupBy("SKU", "LocationName", "ReceivedDate").agg(F.sum("ReceivedQty").alias("Received"))


def stock_flow_reconciliation(stock: DataFrame, received: DataFrame) -> DataFrame:
    """Compare each product's stock with its previous snapshot and the goods received since.

    Missing units were sold or moved on; surplus units are stock that no receipt explains. Snapshots are taken at the
    end of the day, so a day's receipts come before its snapshot.
    """
    product = Window.partitionBy("SKU", "LocationName")
    snapshots = stock.select("SKU", "LocationName", F.col("FullDate").alias("day"), F.lit(1).alias("kind"), "CurrentStockLevel")
    receipts = daily_receipts(received).withColumnRenamed("ReceivedDate", "day").withColumn("kind", F.lit(0))
    so_far = F.coalesce(F.sum("Received").over(product.orderBy("day", "kind")), F.lit(0))
    counted = snapshots.unionByName(receipts, allowMissingColumns=True).withColumn("so_far", so_far).filter("kind = 1")

    def previous(column: str):
        return F.lag(column).over(product.orderBy("day"))

    moves = counted.select(
        F.col("day").alias("FullDate"),
        "SKU",
        previous("day").alias("PrevDate"),
        previous("CurrentStockLevel").alias("PrevLevel"),
        (F.col("so_far") - previous("so_far")).alias("ReceivedQty"),
        "CurrentStockLevel",
    ).filter("PrevDate IS NOT NULL")
    balance = F.col("PrevLevel") + F.col("ReceivedQty") - F.col("CurrentStockLevel")
    return moves.withColumns(
        {"UnitsOut": F.greatest(balance, F.lit(0)), "UnexplainedUnits": F.greatest(-balance, F.lit(0))}
    )


def stock_ageing(stock: DataFrame, received: DataFrame, as_of) -> DataFrame:
    """Split the stock of one date by the days on which it was received.

    Units leave in order of arrival, so those on hand are the last ones received. What no receipt accounts for has
    no date. ``stock`` holds the rows of ``as_of`` alone.
    """
    end = date_value(as_of)
    on_hand = stock.select("SKU", "LocationName", "CurrentStockLevel", "CostPrice")
    receipts = daily_receipts(received.filter(F.col("ReceivedDate") <= end))
    undated = on_hand.withColumns({"ReceivedDate": F.lit(None).cast("date"), "Received": F.col("CurrentStockLevel").cast("bigint")})
    sources = on_hand.join(receipts, ["SKU", "LocationName"]).unionByName(undated)
    newest_first = Window.partitionBy("SKU", "LocationName").orderBy(F.desc_nulls_last("ReceivedDate"))
    later = F.coalesce(F.sum("Received").over(newest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    units = F.least(F.col("Received"), F.col("CurrentStockLevel") - later).cast("bigint")
    return sources.withColumn("Units", units).filter("Units > 0").select(
        "SKU",
        "ReceivedDate",
        F.datediff(end, "ReceivedDate").alias("AgeDays"),
        "Units",
        (F.col("Units") * F.col("CostPrice")).cast("decimal(31,2)").alias("ValueAtCost"),
    )


def minimum_level_proposal(
    products: DataFrame, stock: DataFrame, scorecard: DataFrame, coverage: int = 95
) -> DataFrame:
    """Propose the stock level that outlasts the supplier's lead time in ``coverage`` percent of past cases.

    The cases are all runs of as many days as nine in ten deliveries of the supplier take. A product's days are put
    in one array, one number a day, so that runs of any length are differences of two elements.
    """
    if not 1 <= coverage <= 100:
        raise ValueError("coverage is a percentage from 1 to 100")
    days = Window.partitionBy("SKU").orderBy("Day")
    fall = F.greatest(F.lag("CurrentStockLevel").over(days) - F.col("CurrentStockLevel"), F.lit(0))
    used = stock_level_gap_fill(stock).select("SKU", "Day", F.coalesce(fall, F.lit(0)).alias("usage"))
    totals = (
        used.withColumn("used", F.sum("usage").over(days))
        .groupBy("SKU")
        .agg(F.sort_array(F.collect_list(F.struct("Day", "used"))).getField("used").alias("used"))
    )
    # The greater of null and 1 would be 1; a supplier without receipts has no lead time.
    days_needed = F.when(F.col("P90LeadDays").isNotNull(), F.greatest("P90LeadDays", F.lit(1)))
    lead = scorecard.select("SupplierName", days_needed.alias("LeadDays"))
    rows = products.select("SKU", "SupplierName", "MinStockLevel").join(totals, "SKU", "left").join(lead, "SupplierName", "left")
    windows = F.when(F.col("LeadDays").isNull() | F.col("used").isNull(), 0).otherwise(
        F.greatest(F.size("used") - F.col("LeadDays"), F.lit(0))
    )
    ends = F.slice("used", F.col("LeadDays") + 1, F.col("Windows"))
    needs = F.array_sort(F.transform(ends, lambda end, i: end - F.get("used", i)))
    rank = F.ceil(F.col("Windows") * coverage / 100).cast("int")
    return rows.withColumn("Windows", windows).select(
        "SKU",
        "SupplierName",
        "MinStockLevel",
        F.col("LeadDays").cast("int").alias("LeadDays"),
        F.col("Windows").cast("bigint").alias("Windows"),
        F.when(F.col("Windows") > 0, F.get(needs, rank - 1)).cast("bigint").alias("ProposedMinLevel"),
    )


def outlet_replenishment(stock: DataFrame, outlet_stock: DataFrame) -> DataFrame:
    """Share the central stock of each product among the outlets that are low on it, the emptiest first.

    An outlet needs enough units to be one above the minimum. ``stock`` and ``outlet_stock`` hold one date's rows.
    """
    central = stock.select("SKU", "MinStockLevel", F.col("CurrentStockLevel").alias("available"))
    low = (
        outlet_stock.select("SKU", "LocationName", F.col("CurrentStockLevel").alias("OutletLevel"))
        .join(central, "SKU")
        .filter("OutletLevel <= MinStockLevel")
        .withColumn("need", F.col("MinStockLevel") + 1 - F.col("OutletLevel"))
    )
    in_turn = Window.partitionBy("SKU").orderBy("OutletLevel", "LocationName").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("available") - F.coalesce(F.sum("need").over(in_turn), F.lit(0))
    given = F.greatest(F.least(F.col("need"), left), F.lit(0)).cast("int")
    return low.withColumn("TransferQty", given).select(
        "SKU", "LocationName", "OutletLevel", "TransferQty", (F.col("need") - F.col("TransferQty")).alias("ShortQty")
    )

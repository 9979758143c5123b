"""Purchase orders settled unit by unit: which received units filled which sent order line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ITEM = ("PurchaseOrderCode", "SKU")


def _ends(lines: DataFrame, side: str, quantity: str) -> DataFrame:
    """Lines with units, each with the running total of its item's units up to its last one."""
    date, key = f"{side}Date", f"{side}POFactKey"
    so_far = Window.partitionBy(*ITEM).orderBy(date, key).rowsBetween(Window.unboundedPreceding, 0)
    return lines.filter(F.col(quantity) > 0).select(
        *ITEM, F.sum(quantity).over(so_far).alias("End"), F.lit(side).alias("Side"), F.struct(key, date).alias(side)
    )


def settle_purchase_orders(sent: DataFrame, received: DataFrame) -> DataFrame:
    """One row per sent and received line that share units, and per line for units that are missing or unordered.

    Within an order code and product, the n-th received unit fills the n-th ordered one. On each side the lines cover
    the units without gaps, so the ends of all lines cut them into pieces, and each piece belongs to the next line of
    either side that ends there or later. Both sides pass one sort together; no pairs of lines are formed.
    """
    ends = _ends(sent, "Sent", "OrderedQty").unionByName(_ends(received, "Received", "ReceivedQty"), allowMissingColumns=True)
    order = Window.partitionBy(*ITEM).orderBy("End", "Side")
    # From the last end backwards, so that each row only adds itself to what the rows after it have found.
    backwards = Window.partitionBy(*ITEM).orderBy(F.desc("End"), F.desc("Side")).rowsBetween(Window.unboundedPreceding, 0)

    def line(side: str) -> Column:
        return F.last(side, ignorenulls=True).over(backwards).alias(side)

    units = F.col("End") - F.coalesce(F.lag("End").over(order), F.lit(0))
    pieces = ends.select(*ITEM, line("Sent"), line("Received"), units.cast("bigint").alias("Units"))
    return pieces.filter("Units > 0").select(
        "Sent.SentPOFactKey", "Received.ReceivedPOFactKey", *ITEM, "Sent.SentDate", "Received.ReceivedDate", "Units"
    )

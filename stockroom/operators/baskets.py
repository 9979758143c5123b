"""Products that are regularly bought in the same purchase order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import stored

ORDER = "PurchaseOrderCode"


def products_ordered_together(sent: DataFrame, min_orders: int = 5) -> DataFrame:
    """Every set of two or more products that at least ``min_orders`` orders hold completely.

    ``TogetherShare`` is the share of these orders among all that hold any product of the set.

    Sets grow by one product at a time, from frequent sets only, as every part of a frequent set is frequent. Each
    step is a join within the orders and a count, so no task holds more than it can spill.
    """
    if min_orders < 2:
        raise ValueError("min_orders must be at least 2")
    lines = stored(sent.select(ORDER, "SKU").distinct(), "ordered-products")
    frequent = lines.groupBy("SKU").count().filter(F.col("count") >= min_orders).select("SKU")
    lines = stored(lines.join(frequent, "SKU"), "frequent-products")
    held = lines.select(ORDER, F.array("SKU").alias("SKUs"))
    sets = lines.sparkSession.createDataFrame([], "SKUs array<string>, Orders bigint")
    while True:
        larger = _with_one_more(held)
        counted = larger.groupBy("SKUs").agg(F.count(F.lit(1)).alias("Orders")).filter(F.col("Orders") >= min_orders)
        counted = stored(counted, "product-sets")
        if counted.isEmpty():
            break
        sets = sets.union(counted)
        held = stored(larger.join(counted.select("SKUs"), "SKUs"), "sets-in-orders")
    holding = sets.select("SKUs", F.explode("SKUs").alias("SKU")).join(lines, "SKU")
    any_of_them = holding.groupBy("SKUs").agg(F.count_distinct(ORDER).alias("Any"))
    return sets.join(any_of_them, "SKUs").select("SKUs", "Orders", (F.col("Orders") / F.col("Any")).alias("TogetherShare"))


def _with_one_more(held: DataFrame) -> DataFrame:
    """Each order's sets of one more product: two of its sets that differ in their last product alone make one."""
    last = F.element_at("SKUs", -1)
    sets = held.select(ORDER, "SKUs", F.slice("SKUs", F.lit(1), F.size("SKUs") - 1).alias("_shared"))
    others = sets.select(ORDER, "_shared", last.alias("_next"))
    pairs = sets.join(others, [ORDER, "_shared"]).filter(last < F.col("_next"))
    return pairs.select(ORDER, F.concat("SKUs", F.array("_next")).alias("SKUs"))

"""Supplier lead times and range of products over rolling windows, from one stored summary per supplier and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW_DAYS = 28
PERCENTILES = (50, 90)
#: Sketches of this size estimate distinct numbers within about 1 %.
LOG_SKETCH_SIZE = 13


def day_summaries(received: DataFrame) -> DataFrame:
    """One row per supplier and day of receipt: lines per lead time, and a sketch of the products.

    Lead times are whole days, so their counts are small, exact and can be added up over any days.
    """
    day = ["SupplierName", "ReceivedDate"]
    counts = received.groupBy(*day, "LeadTimeDays").agg(
        F.count(F.lit(1)).alias("Lines"), F.hll_sketch_agg("SKU", F.lit(LOG_SKETCH_SIZE)).alias("SKUs")
    )
    return counts.groupBy(*day).agg(
        F.collect_list(F.struct("LeadTimeDays", "Lines")).alias("LeadTimes"), F.hll_union_agg("SKUs").alias("SKUs")
    )


def supplier_lead_time_trend(summaries: DataFrame) -> DataFrame:
    """For every supplier and day with receipts, median and 90th percentile lead time and distinct products of 28 days.

    Percentiles are exact: the smallest lead time that the wanted share of lines does not exceed.
    """
    day = ["SupplierName", "ReceivedDate"]
    # Each day's summary goes to all windows it belongs to; windows that end on a day without receipts are not asked for.
    ends = F.sequence("ReceivedDate", F.date_add("ReceivedDate", WINDOW_DAYS - 1))
    spread = summaries.select("SupplierName", F.explode(ends).alias("ReceivedDate"), "LeadTimes", "SKUs")
    spread = spread.join(summaries.select(*day), day, "left_semi")
    distinct = spread.groupBy(*day).agg(F.hll_sketch_estimate(F.hll_union_agg("SKUs")).alias("DistinctSKUs"))
    lines = spread.select(*day, F.inline("LeadTimes")).groupBy(*day, "LeadTimeDays").agg(F.sum("Lines").alias("Lines"))
    window = Window.partitionBy(*day)
    so_far, total = F.sum("Lines").over(window.orderBy("LeadTimeDays")), F.sum("Lines").over(window)
    ranked = lines.withColumns({"SoFar": so_far, "Total": total})
    quantiles = [
        F.min(F.when(F.col("SoFar") * 100 >= F.col("Total") * p, F.col("LeadTimeDays"))).alias(f"P{p}LeadDays") for p in PERCENTILES
    ]
    found = ranked.groupBy(*day).agg(F.sum("Lines").alias("Lines"), *quantiles)
    return found.join(distinct, day)

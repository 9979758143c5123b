"""Approximate per-supplier statistics from mergeable sketches.

Quantiles use Spark's Greenwald-Khanna summaries and distinct counts use
HyperLogLog++; both are partial aggregates, so each task sketches its own
rows and only the small sketches cross the shuffle, however many lines one
supplier has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank error of the quantile sketch: 1 / accuracy of the line count.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_lead_time_quantiles(received: DataFrame) -> DataFrame:
    quantiles = F.percentile_approx("LeadTimeDays", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    grouped = received.groupBy("SupplierName").agg(F.count(F.lit(1)).alias("Lines"), quantiles.alias("_q"))
    return grouped.select(
        "SupplierName",
        "Lines",
        F.col("_q")[0].cast("int").alias("P50"),
        F.col("_q")[1].cast("int").alias("P90"),
        F.col("_q")[2].cast("int").alias("P99"),
    )


def approx_distinct_skus_by_supplier(sent: DataFrame) -> DataFrame:
    return sent.groupBy("SupplierName").agg(
        F.count(F.lit(1)).alias("OrderLines"),
        F.approx_count_distinct("SKU", DISTINCT_RSD).alias("DistinctSKUs"),
        F.approx_count_distinct("PurchaseOrderCode", DISTINCT_RSD).alias("DistinctOrders"),
    )

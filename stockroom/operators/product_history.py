"""The product dimension with its history: what a product looked like on any day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A new version begins when one of these changes.
VERSIONED = ("ProductName", "Condition", "ProductType", "Brand", "SupplierName", "CostPrice", "RetailPrice", "IsActive")


def product_versions(snapshots: DataFrame) -> DataFrame:
    """One row per product and unbroken run of snapshots with equal attributes, from its first day on.

    A version ends the day before the next one begins; the last one has no end. Attributes that return after a change
    open a new version.
    """
    days = Window.partitionBy("SKU").orderBy("SnapshotDate")
    values = F.struct(*VERSIONED)
    same = F.lag(values).over(days).eqNullSafe(values)
    starts = snapshots.select("SKU", "SnapshotDate", *VERSIONED, same.alias("_same")).filter("NOT _same")
    return starts.select(
        "SKU",
        F.col("SnapshotDate").alias("ValidFrom"),
        F.date_sub(F.lead("SnapshotDate").over(days), 1).alias("ValidTo"),
        *VERSIONED,
    )


def with_version(lines: DataFrame, versions: DataFrame, date: str, key: str) -> DataFrame:
    """``lines`` with the ``key`` of their product's version on ``date``; older lines belong to the first version.

    Versions are listed for every month they cover, and lines meet them by product and month, so the many lines of a
    popular product spread over the months and none is compared with more than the versions of one month.
    """
    first, last = versions.agg(F.min("ValidFrom"), F.max("ValidFrom")).first()
    earliest, latest = F.lit(first).cast("date"), F.lit(last).cast("date")
    is_first = F.row_number().over(Window.partitionBy("SKU").orderBy("ValidFrom")) == 1
    spans = versions.select(
        "SKU",
        key,
        F.when(is_first, earliest).otherwise(F.col("ValidFrom")).alias("_from"),
        F.coalesce("ValidTo", latest).alias("_to"),
    )

    def month(day: Column) -> Column:
        return F.trunc(day, "month")

    months = F.sequence(month(F.col("_from")), month(F.greatest("_from", "_to")), F.expr("INTERVAL 1 MONTH"))
    listed = spans.withColumn("_month", F.explode(months))
    # After the last change of any product, every day has the same versions; before the first snapshot, too.
    day = F.least(F.greatest(F.col(date), earliest), latest)
    dated = lines.withColumn("_day", day).withColumn("_month", month(F.col("_day")))
    inside = F.col("_day").between(F.col("_from"), F.col("_to"))
    return dated.join(listed, ["SKU", "_month"]).filter(inside).select(*lines.columns, key)

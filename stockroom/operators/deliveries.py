"""Which delivery of each feed file counts.

A file delivered again keeps its name and gets a new id. The latest arrival
of a name supersedes every earlier one as a whole: rows of superseded
deliveries are ignored, never merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_feed_deliveries(feed_files: DataFrame) -> DataFrame:
    """One row per (feed kind, file name): the effective delivery and how often and late it came.

    The effective delivery is the one with the latest ``delivered_at``; equal
    times are broken by the larger ``file_id``. ``LagDays`` measures the first
    arrival's calendar date against the business date; ``Late`` flags more
    than one day.
    """
    latest = F.max_by(
        F.struct("file_id", "business_date", "delivered_at"),
        F.struct("delivered_at", "file_id"),
    )
    grouped = feed_files.groupBy("feed_kind", "file_name").agg(
        latest.alias("latest"),
        F.count(F.lit(1)).alias("Deliveries"),
        F.min("delivered_at").alias("first_arrival"),
    )
    lag = F.datediff(F.to_date("first_arrival"), F.col("latest.business_date")).cast("int")
    return grouped.select(
        F.col("feed_kind").alias("FeedKind"),
        F.col("file_name").alias("FileName"),
        F.col("latest.file_id").alias("FileId"),
        F.col("latest.business_date").alias("BusinessDate"),
        F.col("latest.delivered_at").alias("DeliveredAt"),
        F.col("Deliveries"),
        lag.alias("LagDays"),
        (lag > 1).alias("Late"),
    )


def effective_deliveries(feed_files: DataFrame, feed_kind: str) -> DataFrame:
    """``file_id, business_date, delivered_at`` of the effective deliveries of one feed kind."""
    resolved = resolve_feed_deliveries(feed_files.filter(F.col("feed_kind") == feed_kind))
    return resolved.select(
        F.col("FileId").alias("file_id"),
        F.col("BusinessDate").alias("business_date"),
        F.col("DeliveredAt").alias("delivered_at"),
    )


def effective_rows(feed: DataFrame, feed_files: DataFrame, feed_kind: str) -> DataFrame:
    """Rows of a feed table that belong to effective deliveries, with the delivery's dates.

    The delivery table has one row per file, so the planner broadcasts it
    while it stays under the broadcast threshold and falls back to a
    shuffled join beyond it.
    """
    return feed.join(effective_deliveries(feed_files, feed_kind), "file_id")

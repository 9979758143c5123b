"""Running totals within groups of any size, in the order of a hash key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 8192


def ranges_for(rows: int) -> int:
    """Leading bits of the key that give ranges of about ROWS_PER_RANGE rows."""
    return max(0, (rows // ROWS_PER_RANGE).bit_length())


def add_running_total(
    df: DataFrame, group: str, key: str, value: Column, out: str, rows: int, ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group that come earlier in ``key`` order.

    ``key`` is a 64-bit hash, so its leading bits cut every group into ranges of even size. Rows are summed
    within their range, and one small table of range totals gives each range its start. A group that holds
    a third of all rows is thus spread over as many ranges as it needs. ``group`` must not be null; ``rows``
    is the number of rows of ``df`` and only sets how fine the ranges are. A column named ``out`` is replaced.
    """
    df = df.drop(out)
    bits = ranges_for(rows)
    ranged = df.withColumn("_range", F.shiftright(F.col(key), 64 - bits) if bits else F.lit(0).cast("long"))
    ranged = ranged.withColumn("_value", value)
    before = Window.unboundedPreceding, -1
    within = Window.partitionBy(group, "_range").orderBy(key, *ties).rowsBetween(*before)
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(*before)
    starts = (
        ranged.groupBy(group, "_range")
        .agg(F.sum("_value").alias("_total"))
        .select(group, "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    )
    return (
        ranged.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .join(starts, [group, "_range"])
        .withColumn(out, F.col("_start") + F.col("_within"))
        .select(*df.columns, out)
    )

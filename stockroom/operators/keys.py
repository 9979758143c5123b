"""Surrogate keys: 1, 2, 3, ... in a stated order, computed without a single-task window.

A global row number over one unpartitioned window would pull a whole table
into one task. Instead the table is range-sorted across the cluster, each
row is tagged with its partition and position, the tagged table is
stored (the range bounds are sampled, so the tagging must be fixed
before it is read twice), and one small table of per-partition row counts
gives each partition its starting offset. That table has one row per
partition, so broadcasting it is bounded by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import stored

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _tagged(df: DataFrame, order_by: Sequence[str | Column], is_stored: bool = False) -> DataFrame:
    """The rows, sorted across the cluster, with their partition and position as ``_row_id``.

    A range sort reads its input twice, first for its bounds, so the input is stored before, unless it is already:
    reading it again is cheap, making it again is not.
    """
    rows = df if is_stored else stored(df, "unsorted")
    return stored(rows.orderBy(*order_by).withColumn("_row_id", F.monotonically_increasing_id()), "sorted")


def assign_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[str | Column],
    start: int | Column = 0,
    is_stored: bool = False,
) -> DataFrame:
    """Add ``key`` numbering the rows start+1, start+2, ... in ``order_by`` order.

    The key column comes first in the result. Rows equal in every ordering
    column get consecutive keys in no fixed order, which matters only for
    rows that are equal in every column. ``is_stored`` tells that ``df`` only reads stored rows.
    """
    tagged = _tagged(df, order_by, is_stored)
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part")).withColumn(
        key,
        (start_col + F.col("_offset") + F.col("_row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1).cast(
            "bigint"
        ),
    )
    return numbered.select(key, *[c for c in df.columns if c != key])


def running_total(df: DataFrame, value: str, order_by: Sequence[str | Column], out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to and including this one in ``order_by`` order.

    Like ``assign_keys``, the order is a cluster-wide range sort; each
    partition adds the total of the partitions before it, taken from a
    one-row-per-partition table.
    """
    tagged = _tagged(df, order_by).withColumn("_part", F.shiftright(F.col("_row_id"), _ROW_BITS))
    sums = tagged.groupBy("_part").agg(F.sum(value).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy("_row_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_offset") + F.sum(value).over(within))
        .drop("_part", "_row_id", "_offset")
    )


def rank_within_groups(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[str | Column], out: str, size: str
) -> DataFrame:
    """Add ``out``, each row's 1-based rank within its group in ``order_by`` order, and ``size``, the group's rows.

    A window partitioned by the group would sort a whole group in one task,
    so a group holding a third of all rows would become one hot task.
    Instead the rows are range-sorted on (group, order) across the cluster,
    which splits a large group over many partitions, and a table of row
    counts per (partition, group) gives each partition its offset within the
    group. That table has at most partitions x groups rows.
    """
    tagged = _tagged(df, [*groups, *order_by]).withColumn("_part", F.shiftright(F.col("_row_id"), _ROW_BITS))
    counts = tagged.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first")
    )
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *groups, "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy(*groups)).alias(size),
    )
    joined = tagged.join(offsets, ["_part", *groups])
    return joined.withColumn(out, F.col("_offset") + F.col("_row_id") - F.col("_first") + 1).drop(
        "_part", "_row_id", "_first", "_offset"
    )

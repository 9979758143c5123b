"""Remove passages of lines that already occurred elsewhere, found by windows of three consecutive lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def remove_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """Return ``docs`` with repeated passages cut from ``text``, plus ``n_lines`` and ``n_removed``.

    Every ``window`` consecutive lines, trimmed of surrounding blanks, are hashed. Of equal windows the first
    (smallest id, then position) stays; the lines of all others go, overlapping windows merging into one
    passage. Where a window repeats itself within its own lines, the lines of its first occurrence stay.
    Windows of blank lines alone don't count. Texts with fewer lines than a window, empty texts and nulls stay
    as they are. Ids must be unique and not null.
    """
    lines = F.split(F.col(text), "\n")
    blank = " \t\r\f\x0b"
    trimmed = F.transform(lines, lambda line: F.trim(line, F.lit(blank)))
    exploded = docs.select(F.col(id_column).alias("_id"), trimmed.alias("_lines")).select(
        "_id", "_lines", F.posexplode("_lines").alias("_at", "_line")
    )
    members = [F.get("_lines", F.col("_at") + i) for i in range(window)]
    windows = (
        exploded.filter(F.col("_at") + window <= F.size("_lines"))
        .filter(F.length(F.concat(*members)) > 0)
        .select("_id", "_at", F.xxhash64(F.lit(window), *members).alias("_hash"))
    )
    first = (
        windows.groupBy("_hash")
        .agg(F.min(F.struct("_id", "_at")).alias("_first"), F.count(F.lit(1)).alias("_times"))
        .filter("_times > 1")
        .select("_hash", "_first")
    )
    start = F.when(
        F.col("_first._id") == F.col("_id"), F.greatest("_at", F.col("_first._at") + window)
    ).otherwise(F.col("_at"))
    covered = (
        windows.join(first, "_hash")
        .filter((F.col("_first._id") != F.col("_id")) | (F.col("_first._at") != F.col("_at")))
        .select("_id", F.explode(F.sequence(start, F.col("_at") + window - 1)).alias("_gone"))
        .groupBy("_id")
        .agg(F.collect_set("_gone").alias("_gone"))
    )
    # Split before the join: the planner would otherwise split the text again for every kept line.
    split = docs.withColumn("_lines", lines).drop(text)
    joined = split.join(covered.withColumnRenamed("_id", id_column), id_column, "left")
    every = F.sequence(F.lit(0), F.size("_lines") - 1)
    kept = F.transform(F.array_except(every, F.col("_gone")), lambda i: F.get("_lines", i))
    cleaned = F.when(F.col("_gone").isNull(), F.array_join("_lines", "\n")).otherwise(F.array_join(kept, "\n"))
    return joined.select(
        *[cleaned.alias(text) if c == text else F.col(c) for c in docs.columns],
        F.coalesce(F.size("_lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed"),
    )

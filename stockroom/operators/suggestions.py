"""Suggested corrections for names and codes in the feeds that resolve to nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.operators.suppliers import match_key

GROUP = 3


def letter_groups(text: Column) -> Column:
    """The distinct runs of three characters of a text, or the whole of a shorter one."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - GROUP + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.substr(text, at, F.lit(GROUP))))


def most_similar(unknown: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """For each text of ``unknown`` the most similar one of ``known`` with the same ``Kind``, if similar enough.

    Both have the columns ``Kind`` and ``Text``; similarity is the share of common letter groups. Two texts can only
    reach ``least`` if they share one of the rarest groups of each, as many as are left when that share is taken away.
    So texts meet by their rarest groups alone, and common groups bring nothing together. ``Text`` of the result is the
    compared form, trimmed and in lower case.
    """
    sides = {"unknown": unknown.select("Kind", match_key(F.col("Text")).alias("Text")).distinct().withColumn("Value", F.lit(None).cast("string")),
             "known": known.select("Kind", match_key(F.col("Text")).alias("Text"), F.col("Text").alias("Value"))}
    texts = None
    for name, side in sides.items():
        side = side.withColumns({"Side": F.lit(name), "Groups": letter_groups(F.col("Text"))})
        texts = side if texts is None else texts.unionByName(side)
    counts = texts.select("Kind", F.explode("Groups").alias("Group")).groupBy("Kind", "Group").agg(F.count(F.lit(1)).alias("Times"))
    rarest_first = F.array_sort(F.collect_list(F.struct("Times", "Group")))
    ranked = (
        texts.select("Side", "Kind", "Text", "Value", F.explode("Groups").alias("Group"))
        .join(counts, ["Kind", "Group"])
        .groupBy("Side", "Kind", "Text", "Value")
        .agg(F.transform(rarest_first, lambda g: g["Group"]).alias("Groups"))
    )
    size = F.size("Groups")
    # One group more than may be missing; a little slack keeps rounding from leaving one out.
    prefix = F.slice("Groups", 1, (size - F.ceil(size * F.lit(least) - 1e-9) + 1).cast("int"))
    met = ranked.withColumn("Group", F.explode(prefix))
    left = met.filter("Side = 'unknown'").select("Kind", "Group", "Text", F.col("Groups").alias("_a"))
    right = met.filter("Side = 'known'").select("Kind", "Group", "Value", F.col("Groups").alias("_b"))
    common = F.size(F.array_intersect("_a", "_b"))
    similarity = common / (F.size("_a") + F.size("_b") - common)
    pairs = left.join(right, ["Kind", "Group"]).withColumn("Similarity", similarity).filter(F.col("Similarity") >= least)
    best = F.min(F.struct((-F.col("Similarity")).alias("far"), "Value"))
    return pairs.groupBy("Kind", "Text").agg(best.alias("best")).select(
        "Kind", "Text", F.col("best.Value").alias("Suggestion"), (-F.col("best.far")).alias("Similarity")
    )


def suggest_reference_corrections(unresolved: DataFrame, known: DataFrame, min_similarity: float = 0.4) -> DataFrame:
    """Every unresolved value with the known product code, supplier or outlet it most resembles.

    ``known`` has one row per ``Kind`` and ``Text``. Ties go to the smallest value; both result columns are null where
    nothing is similar enough.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    values = unresolved.groupBy("Kind", "RawValue").agg(F.sum("Lines").cast("bigint").alias("Lines"))
    found = most_similar(values.select("Kind", F.col("RawValue").alias("Text")), known, min_similarity)
    return values.withColumn("Text", match_key(F.col("RawValue"))).join(found, ["Kind", "Text"], "left").select(
        "Kind", "RawValue", "Lines", "Suggestion", "Similarity"
    )

"""Mix sources to target weights, cutting each source at its exact budget of words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.prefix_sums import add_running_total
from stockroom.session import stored

MAX_EPOCHS = 3


def source_targets(sized: DataFrame, weights: Sequence[float], max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: ``source``, ``source_no``, ``source_size`` and ``target``.

    Sources in code-point order, null last, take ``weights`` in turn and share the size of all of them. No
    target exceeds ``max_epochs`` times its source; what is above goes to the others by weight. A source stops
    at its limit exactly if its limit per weight is below the level that the rest would share, so one pass over
    the sources in order of limit per weight finds that level. The windows run over one row per source.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(ordered) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limited = sizes.withColumns({"source_no": turn, "weight": weight}).withColumn(
        "limit", F.col("source_size") * max_epochs
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    earlier, later = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    level = left / F.sum("weight").over(later)
    # The first source whose limit lies above the level sets it for itself and all later ones.
    free = limited.withColumn("level", level).withColumn("free", F.col("limit") >= F.col("level") * F.col("weight"))
    shared = F.min(F.when(F.col("free"), F.struct(F.col("limit") / F.col("weight"), "source_no", "level"))).over(everything)
    return free.withColumn("shared", shared["level"]).select(
        "source",
        "source_no",
        "source_size",
        F.least(F.col("limit").cast("double"), F.col("shared") * F.col("weight")).alias("target"),
    )


def mixing_key(id_column: str, seed: int) -> Column:
    """Random place of a document within its source, the same in every run."""
    return F.xxhash64(F.lit(seed), F.col(id_column))


def mix_sources(
    sized: DataFrame,
    weights: Sequence[float],
    rows: int,
    seed: int = 0,
    max_epochs: int = MAX_EPOCHS,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add ``source_size``, ``target``, ``epochs`` and ``part`` to documents with ``source`` and ``size``.

    The mix takes every document ``epochs`` times in whole, and then the first ``part`` of its words. Within a
    source, documents stand in the order of a random hash of their id, and the last, incomplete pass over the
    source ends where the running total of sizes reaches the budget. The hash makes reruns agree. ``rows`` is
    the number of documents. Documents without words are in the mix as often as the whole passes. Columns of
    ``sized`` with the names of the new ones are replaced.
    """
    sized = sized.drop("source_no", "source_size", "target", "epochs", "part")
    targets = source_targets(sized.select("source", "size"), weights, max_epochs)
    both: Column = F.col("d.source").eqNullSafe(F.col("t.source"))
    joined = sized.alias("d").join(targets.alias("t"), both).select("d.*", "source_no", "source_size", "target")
    joined = joined.withColumn("_key", mixing_key(id_column, seed))
    placed = add_running_total(joined, "source_no", "_key", F.col("size"), "_before", rows, (id_column, "size"))
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - F.col("epochs") * F.col("source_size") - F.col("_before")
    return (
        placed.withColumn("epochs", whole)
        .withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), rest)).cast("long"))
        .drop("_key", "_before", "source_no")
    )


def draw_mix(
    docs: DataFrame, sized: DataFrame, weights: Sequence[float], seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix takes it, in whole documents.

    ``sized`` holds id, source and size of ``docs`` and is a stored table. The document at which a source's
    budget ends is taken if at least half of it fits. As documents are taken in the order of their random keys,
    the last key taken from each source says it all, and the texts need no shuffle.
    """
    plan = mix_sources(sized, weights, sized.count(), seed, id_column=id_column)
    taken = (F.col("part") > 0) & (2 * F.col("part") >= F.col("size"))
    cuts = stored(
        plan.groupBy(F.col("source").alias("_source")).agg(
            F.max("epochs").alias("_epochs"), F.max(F.when(taken, mixing_key(id_column, seed))).alias("_last")
        ),
        "mix",
    )
    more = F.coalesce(mixing_key(id_column, seed) <= F.col("_last"), F.lit(False)).cast("int")
    copies = F.array_repeat(F.lit(0), (F.col("_epochs") + more).cast("int"))
    joined = docs.join(cuts, F.col("source").eqNullSafe(F.col("_source")))
    return joined.withColumn("_copy", F.explode(copies)).select(*docs.columns)

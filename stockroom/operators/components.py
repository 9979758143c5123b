"""Connected groups in graphs of any size, and groups of suppliers that share brands.

Groups are found by contraction. In each round every node merges into the neighbour (or itself) that comes
first in a random order drawn anew for the round, and the links are redrawn between what remains. The random
order removes a constant share of the nodes each round whatever the shape of the graph, long chains included,
so the number of rounds grows only with the logarithm of its size. At the end the merges are followed from the
last round back to the first. Each round is grouped minima and equi-joins on stored tables; only the question
whether links remain reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import stored


def connected_groups(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row per linked value: ``node`` and ``root``, which all nodes of its group share.

    ``left`` and ``right`` must be of one type and not null. The root is some member of the group. Nodes that
    are linked to themselves alone, or to nothing, are left out.
    """
    edges = stored(
        links.select(F.least(left, right).alias("a"), F.greatest(left, right).alias("b")).filter("a <> b").distinct(),
        "links",
    )
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        rank = F.struct(F.xxhash64(F.lit(len(merges)), "other"), F.col("other"))
        both = edges.select(
            F.explode(
                F.array(
                    F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                    F.struct(F.col("b").alias("node"), F.col("a").alias("other")),
                    F.struct(F.col("a").alias("node"), F.col("a").alias("other")),
                    F.struct(F.col("b").alias("node"), F.col("b").alias("other")),
                )
            ).alias("pair")
        ).select("pair.*")
        merged = stored(both.groupBy("node").agg(F.min(rank)["other"].alias("root")), "merges")
        merges.append(merged)
        first, second = (merged.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab")
        redrawn = edges.join(first, "a").join(second, "b").filter("root_a <> root_b")
        edges = stored(
            redrawn.select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct(),
            "links",
        )
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = merges.pop()
    while merges:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = stored(
            merges.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root")), "roots"
        )
    return roots


def supplier_brand_components(products: DataFrame) -> DataFrame:
    """One row per supplier with products: the smallest supplier name of its group and the group size.

    Suppliers and brands form a two-sided graph, in which a prefix keeps equal names of the two kinds apart.
    """
    pairs = products.filter(F.col("SupplierName").isNotNull() & F.col("Brand").isNotNull()).select(
        F.concat(F.lit("s"), "SupplierName").alias("supplier"), F.concat(F.lit("b"), "Brand").alias("brand")
    )
    groups = connected_groups(pairs, "supplier", "brand").filter(F.col("node").startswith("s"))
    named = groups.select(F.expr("substring(node, 2)").alias("SupplierName"), "root")
    sizes = named.groupBy("root").agg(F.min("SupplierName").alias("ComponentId"), F.count(F.lit(1)).alias("Suppliers"))
    return named.join(sizes, "root").select("SupplierName", "ComponentId", "Suppliers")

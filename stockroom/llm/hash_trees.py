"""Hash trees over a data set: one root that vouches for every row, and proofs that single rows belong to it.

Every source has a tree of its own, and the subroots of all sources form the tree above them. Rows are cut into
aligned blocks that tasks work on alone. Within a block, nodes are appended one after the other; each closed run of
siblings extends the witnesses of the nodes below it, and the roots of all blocks are appended in the same way one
level up. On the way back, every block takes the finished witness of its root and completes those of its own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.operators.keys import rank_within_groups
from stockroom.session import stored

#: Nodes that become one node of the next level.
FAN = 16
#: Levels that a task closes at once; a block of 4,096 nodes.
BLOCK_LEVELS = 3

#: Siblings of one level, joined: those before a node and those after it.
Step = tuple[str, str]
PATH = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the values, each as its length in UTF-8 bytes, a colon and its text, or ``-`` where it is null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def joined(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels_above(nodes: int) -> int:
    """Levels until a single node remains."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FAN), levels + 1
    return levels


def append_nodes(digests: Sequence[str], levels: int) -> tuple[str, list[list[Step]]]:
    """Append nodes to an empty tree of ``levels`` levels; return its root and each node's witness."""
    witnesses: list[list[Step]] = [[] for _ in digests]
    #: By level, the nodes that still wait for siblings: digest and the first appended node below it.
    waiting: list[list[tuple[str, int]]] = [[] for _ in range(levels + 1)]

    def close(level: int, end: int) -> None:
        run = waiting[level]
        below = [first for _, first in run] + [end]
        names = [digest for digest, _ in run]
        for i in range(len(run)):
            step = "".join(names[:i]), "".join(names[i + 1 :])
            for witness in witnesses[below[i] : below[i + 1]]:
                witness.append(step)
        waiting[level] = []
        waiting[level + 1].append((joined(*names), below[0]))

    for at, digest in enumerate(digests):
        waiting[0].append((digest, at))
        for level in range(levels):
            if len(waiting[level]) == FAN:
                close(level, at + 1)
    for level in range(levels):
        if waiting[level]:
            close(level, len(digests))
    return waiting[levels][0][0], witnesses


def grown(table: pa.Table, block_levels: int) -> tuple[pa.Table, str, list[list[Step]]]:
    """The nodes of one block in order, the block's root, and the witnesses up to it."""
    table = table.sort_by("position")
    size = table["size"][0].as_py()
    levels = min(block_levels, levels_above(size))
    return table, *append_nodes(table["digest"].to_pylist(), levels)


def block_roots(nodes: DataFrame, block_levels: int) -> DataFrame:
    """One node for each block of ``nodes`` (``tree``, ``position``, ``size`` of the tree, ``digest``)."""

    block = FAN**block_levels

    def root(table: pa.Table) -> pa.Table:
        table, digest, _ = grown(table, block_levels)
        first = table.slice(0, 1).to_pylist()[0]
        size = -(-first["size"] // block)
        return pa.table({"tree": [first["tree"]], "position": [first["position"] // block], "size": [size], "digest": [digest]})

    return nodes.groupBy("tree", (F.col("position") / block).cast("long").alias("block")).applyInArrow(root, "tree string, position long, size long, digest string")


def raise_trees(leaves: DataFrame, block_levels: int) -> list[DataFrame]:
    """The leaves and the block roots above them, until every tree has one node."""
    levels = [leaves]
    while len(levels) == 1 or (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        levels.append(stored(block_roots(levels[-1], block_levels), "tree-nodes"))
    return levels


Finish = Callable[[pa.Table, list[list[Step]], dict], pa.Table]


def hand_down(nodes: DataFrame, parents: DataFrame, block_levels: int, finish: Finish, schema: str) -> DataFrame:
    """Complete the witnesses of ``nodes`` with those of their blocks' roots in ``parents``."""

    def complete(table: pa.Table, above: pa.Table) -> pa.Table:
        parent = above.to_pylist()[0]
        upper = [(step["before"], step["after"]) for step in parent["path"]]
        table, _, witnesses = grown(table, block_levels)
        return finish(table, [witness + upper for witness in witnesses], parent)

    blocks = nodes.withColumn("block", (F.col("position") / FAN**block_levels).cast("long")).groupBy("tree", "block")
    return blocks.cogroup(parents.groupBy("tree", "position")).applyInArrow(complete, schema)


WITNESSED = "tree string, position long, path array<struct<before: string, after: string>>, subroot string, root string"


def with_path(table: pa.Table, witnesses: list[list[Step]], parent: dict) -> pa.Table:
    paths = [[{"before": before, "after": after} for before, after in witness] for witness in witnesses]
    given = {name: pa.repeat(pa.scalar(parent[name], pa.string()), len(table)) for name in ("subroot", "root")}
    return pa.table({"tree": table["tree"], "position": table["position"], "path": pa.array(paths, PATH), **given})


def checked_rows(table: pa.Table, witnesses: list[list[Step]], parent: dict) -> pa.Table:
    """Proof of every row, and the root that follows from its ``checked`` digest and its siblings."""
    proofs, folded = [], []
    for digest, witness in zip(table["checked"].to_pylist(), witnesses, strict=True):
        for before, after in witness:
            digest = joined(before, digest, after)
        folded.append(digest)
        proofs.append(joined(*(siblings for step in witness for siblings in step)))
    given = {name: pa.repeat(parent[name], len(table)) for name in ("subroot", "root")}
    return pa.table({"id": table["id"], "leaf": table["digest"], **given, "proof_sha256": proofs, "folded_root": folded})


def manifest(
    docs: DataFrame,
    leaf: Column,
    checked: Column,
    id_column: str = "doc_id",
    source: str = "source",
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """Digests that tie every row to one root, and whether the digest ``checked`` leads to the same root.

    ``leaf`` is the digest a row has in the tree, ``checked`` the digest of the row as it is found later; equal digests
    prove the row unchanged. In each source, rows stand in ascending order of their id (null first), rows with one id in
    that of their digests. Every 16 consecutive nodes become one, the last run with fewer or even one, until one node
    remains: the source's ``subroot``. The subroots, ordered by the bytes of the source's name (null first), likewise
    give the ``root``. A single node is its own root. ``proof_sha256`` digests all siblings on the way to the root,
    ``folded_root`` is what ``checked`` and these siblings give, and ``verified`` tells whether that is the root.
    An empty table has no rows and no root. ``block_levels`` sets how many levels a task closes at once, not the result.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("tree"),
        leaf.alias("digest"),
        checked.alias("checked"),
    )
    numbered = rank_within_groups(stored(rows, "row-digests"), ["tree"], ["id", "digest"], "position", "size")
    leaves = stored(numbered.withColumn("position", F.col("position") - 1), "leaves")
    levels = raise_trees(leaves, block_levels)
    # One tree over the subroots; its leaves stand for the trees below.
    subroots = levels[-1].select(F.col("tree").alias("source"), "digest", F.lit("").alias("tree"))
    top = rank_within_groups(subroots, ["tree"], ["source"], "position", "size")
    top = stored(top.withColumn("position", F.col("position") - 1), "subroots")
    top_levels = raise_trees(top, block_levels)
    no_steps = F.array().cast("array<struct<before: string, after: string>>").alias("path")
    root = F.col("digest").alias("root")
    above = top_levels[-1].select("tree", "position", no_steps, F.lit(None).cast("string").alias("subroot"), root)
    for nodes in reversed(top_levels[:-1]):
        above = stored(hand_down(nodes.select("tree", "position", "size", "digest"), above, block_levels, with_path, WITNESSED), "witnesses")
    paths = above.select("position", "path", "root").join(top, "position")
    above = paths.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("position"), "path", F.col("digest").alias("subroot"), "root")
    for nodes in reversed(levels[1:-1]):
        above = stored(hand_down(nodes, above, block_levels, with_path, WITNESSED), "witnesses")
    schema = f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    found = hand_down(leaves, above, block_levels, checked_rows, schema).withColumn("verified", F.col("folded_root") == F.col("root"))
    return found.withColumnRenamed("id", id_column)

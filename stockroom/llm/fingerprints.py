"""Near-duplicate documents by SimHash fingerprints and a join of binary tries.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's shingles. Two fingerprints link if
they differ in few bits. All links are found by descending a binary trie of the distinct fingerprints in pairs
of nodes, adding up the bits in which their paths differ and giving up a pair beyond the limit.

The descent is spread over the cluster by its upper nodes. Of two fingerprints that differ in at most three bits, at
least one of four quarters is equal; so four tries are joined with themselves, each starting with another quarter, and
in each only values below the same upper node have to meet. That is four copies of a fingerprint, however many there
are. A node with very many values is cut into slices that are joined in pairs. A task returns no more links than are
needed to hold its groups together, so a large group of alike documents costs no square of links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.operators.components import connected_groups
from stockroom.session import stored

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints that a task joins at once, where upper nodes are small, and where a single one is large.
NODE_ROWS = 1 << 13
SLICE_ROWS = 1 << 20
BLOCK_PAIRS = 1 << 19
ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text, unsigned; zero for a text without words."""
    words = (text or "").encode().translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.concatenate(([0], np.cumsum(lengths)))
    width = min(shingle_words, len(words))
    first, last = starts[: len(words) - width + 1].tolist(), (starts[width:] - 1).tolist()
    votes = np.zeros(64, np.int64)
    for at in range(0, len(first), 65536):
        spans = zip(first[at : at + 65536], last[at : at + 65536], strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(first)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` as a signed 64-bit integer. A null text counts as one without words."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return docs.withColumn("fingerprint", of(F.col(text)))


class Groups:
    """Groups of positions that links have joined so far; the smallest position stands for its group."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def root(self, at: np.ndarray) -> np.ndarray:
        up = self.parent[at]
        while (self.parent[up] != up).any():
            up = self.parent[up]
        return up

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        a, b = self.root(a), self.root(b)
        while (apart := a != b).any():
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))
            a, b = self.root(a), self.root(b)


def join_tries(left: np.ndarray, right: np.ndarray, depth: int, max_bits: int) -> Iterator[tuple]:
    """Positions in ``left`` and ``right`` (sorted, unsigned) of values at most ``max_bits`` apart, in blocks.

    Only values with equal first ``depth`` bits are compared.
    """
    below = np.uint64((1 << (64 - depth)) - 1)
    tops = np.unique(left & ~below)
    # A pair of nodes: start and end in each side, and the bits in which the paths differ so far.
    sides = [np.searchsorted(side, top, at) for side in (left, right) for top, at in ((tops, "left"), (tops | below, "right"))]
    pairs = np.column_stack((*sides, np.zeros(len(tops), np.int64)))
    stack = [(depth, pairs[pairs[:, 3] > pairs[:, 2]])]
    while stack:
        depth, pairs = stack.pop()
        if not len(pairs):
            continue
        if len(pairs) > BLOCK_PAIRS:
            half = len(pairs) // 2
            stack += [(depth, pairs[half:]), (depth, pairs[:half])]
            continue
        rows = pairs[:, 1] - pairs[:, 0]
        columns = pairs[:, 3] - pairs[:, 2]
        small = rows * columns <= 8
        if small.any():  # compared directly
            counts = (rows * columns)[small]
            each = np.repeat(np.flatnonzero(small), counts)
            offset = np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)
            a, b = pairs[each, 0] + offset // columns[each], pairs[each, 2] + offset % columns[each]
            near = np.bitwise_count(left[a] ^ right[b]) <= max_bits
            yield a[near], b[near]
        pairs = pairs[~small]
        if not len(pairs):
            continue
        if depth == 64:  # nodes of one value each, as values are distinct: never larger than the direct limit
            continue
        bit = np.uint64(1 << (63 - depth))
        above = ~((bit << np.uint64(1)) - np.uint64(1)) if depth else np.uint64(0)
        cut_left = np.searchsorted(left, (left[pairs[:, 0]] & above) | bit)
        cut_right = np.searchsorted(right, (right[pairs[:, 2]] & above) | bit)
        halves_left = ((pairs[:, 0], cut_left), (cut_left, pairs[:, 1]))
        halves_right = ((pairs[:, 2], cut_right), (cut_right, pairs[:, 3]))
        below = np.concatenate(
            [
                np.column_stack((*halves_left[i], *halves_right[j], pairs[:, 4] + (i != j)))
                for i in (0, 1)
                for j in (0, 1)
            ]
        )
        alive = (below[:, 1] > below[:, 0]) & (below[:, 3] > below[:, 2]) & (below[:, 4] <= max_bits)
        if alive.any():
            stack.append((depth + 1, below[alive]))


def linked_groups(left: np.ndarray, right: np.ndarray, depth: int, max_bits: int) -> tuple:
    """Links that join the values of two sides into groups: each grouped value and its group's first."""
    same = left is right
    values = left if same else np.concatenate((left, right))
    groups = Groups(len(values))
    for a, b in join_tries(left, right, depth, max_bits):
        groups.join(a, b if same else b + len(left))
    root = groups.root(np.arange(len(values)))
    linked = root != np.arange(len(values))
    return values[linked], values[root[linked]]


def turned(value: Column, bits: int) -> Column:
    """The 64 bits of ``value`` with the first ``bits`` moved to the end."""
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits)) if bits else value


def fingerprint_links(distinct: DataFrame, rows: int, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``max_bits`` apart, directly or by others.

    ``max_bits`` is at most 31. ``rows`` is about the number of fingerprints; it sets the size of tasks alone.
    """
    width = 64 // (max_bits + 1)
    batch = min(width, max(1, (rows // NODE_ROWS).bit_length()))
    values = [turned(F.col("fingerprint"), i * width) for i in range(max_bits + 1)]
    turns = [F.struct(F.lit(i).alias("turn"), value.alias("value")) for i, value in enumerate(values)]
    spread = distinct.select(F.inline(F.array(*turns))).withColumn("node", F.shiftrightunsigned("value", 64 - width))
    crowded = (
        spread.groupBy("turn", "node")
        .agg(F.ceil(F.count(F.lit(1)) / SLICE_ROWS).cast("int").alias("slices"))
        .filter("slices > 1")
    )
    # Small nodes share a task; a crowded one has its own.
    shared = F.shiftrightunsigned("value", 64 - batch)
    sliced = (
        spread.join(stored(crowded, "crowded-nodes"), ["turn", "node"], "left")
        .withColumn("slice", F.coalesce(F.pmod(F.xxhash64("value"), "slices").cast("int"), F.lit(0)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1)))
        .select(
            "turn",
            F.when(F.col("slices").isNull(), shared).otherwise(-1 - F.col("node")).alias("nodes"),
            F.least("slice", "other").alias("low"),
            F.greatest("slice", "other").alias("high"),
            "slice",
            "value",
        )
    )

    def links(key: tuple, table: pa.Table) -> pa.Table:
        turn, _, low, high = (k.as_py() for k in key)
        values, slices = table["value"].to_numpy().view(np.uint64), table["slice"].to_numpy()
        left = np.sort(values[slices == low])
        right = left if low == high else np.sort(values[slices == high])
        found = linked_groups(left, right, width, max_bits)
        back = turn * width
        if back:
            found = [(v >> np.uint64(back)) | (v << np.uint64(64 - back)) for v in found]
        return pa.table({"a": found[0].view(np.int64), "b": found[1].view(np.int64)})

    return sliced.groupBy("turn", "nodes", "low", "high").applyInArrow(links, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links, the document's own included. Equal
    fingerprints always link, those of texts without words too. Ids must not be null.
    """
    marked = stored(with_fingerprints(docs.select(id_column, text), text, shingle_words).drop(text), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(id_column).alias("_first")), "distinct-fingerprints")
    groups = connected_groups(fingerprint_links(distinct, distinct.count(), max_bits), "a", "b")
    rooted = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "_first", F.coalesce("root", "fingerprint").alias("_root")
    )
    smallest = rooted.groupBy("_root").agg(F.min("_first").alias("component_id"))
    labels = rooted.join(smallest, "_root").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select(id_column, "fingerprint", "component_id")

"""Contiguous shards of near-equal size that keep equal texts together.

Documents with the same text form one atomic group. Groups are ordered by the hash of their text, and the
smallest shard capacity that still fits all groups into the wanted number of shards is found by binary
search, each candidate being checked by filling shards greedily.

The groups themselves are never brought together. The search runs on a histogram of bytes over the leading
bits of the hash. A range of the histogram can be seen in two ways: as one unbreakable block, which gives a
capacity that is surely enough, or as freely divisible, which gives one that nothing can beat. Only ranges in
which a cut may fall are split further, by the next bits, until both views agree. Each step reads a bounded
number of ranges, whatever the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.prefix_sums import add_running_total

STEP_BITS = 10


@dataclass
class Range:
    """Consecutive text hashes from ``first`` on; ``atomic`` if all rows share one hash."""

    first: int
    size: int
    atomic: bool
    prefix: int


class Ranges:
    """Ranges in hash order, with their cumulative sizes."""

    def __init__(self, ranges: list[Range]):
        self.ranges = sorted(ranges, key=lambda r: r.first)
        self.ends = [0]
        for r in self.ranges:
            self.ends.append(self.ends[-1] + r.size)
        self.total = self.ends[-1]

    def start_of_shard(self, end: int, capacity: int, divisible: bool) -> int:
        """Where a shard that ends at ``end`` starts when it is filled up to ``capacity``."""
        wanted = end - capacity
        if wanted <= 0:
            return 0
        at = bisect_left(self.ends, wanted)
        if divisible and self.ends[at] != wanted and not self.ranges[at - 1].atomic:
            return wanted
        return self.ends[at]

    def fill(self, capacity: int, shards: int, divisible: bool) -> list[int]:
        """Starts of the last, last but one, ... shard, filled greedily from the end."""
        starts, end = [], self.total
        for _ in range(shards):
            end = self.start_of_shard(end, capacity, divisible)
            starts.append(end)
        return starts

    def capacity(self, shards: int, divisible: bool) -> int:
        """Smallest capacity with which the greedy filling reaches the front."""
        low, high = -(-self.total // shards), self.total
        while low < high:
            middle = (low + high) // 2
            if self.fill(middle, shards, divisible)[-1] == 0:
                high = middle
            else:
                low = middle + 1
        return low

    def undecided(self, shards: int) -> list[Range]:
        """Divisible ranges in which a cut of the best filling may fall."""
        low, high = self.capacity(shards, True), self.capacity(shards, False)
        found: dict[int, Range] = {}
        for first, last in zip(self.fill(high, shards, True), self.fill(low, shards, False), strict=True):
            for i in range(max(0, bisect_right(self.ends, first) - 1), bisect_left(self.ends, last)):
                if not self.ranges[i].atomic:
                    found[i] = self.ranges[i]
        return list(found.values())

    def cuts(self, shards: int) -> list[int]:
        """Hashes at which shards 1, 2, ... start.

        No shard exceeds the smallest feasible capacity. Within that, each shard takes an even part of what
        is left, so that a group larger than an even part does not leave the last shards empty.
        """
        capacity = self.capacity(shards, False)
        earliest = self.fill(capacity, shards, False)[-2::-1]
        cuts, start = [], 0
        for i, least in enumerate(earliest):
            even = start + (self.total - start) / (shards - i)
            after = bisect_left(self.ends, even)
            near = min(self.ends[max(0, after - 1) : after + 1], key=lambda end: abs(end - even))
            most = self.ends[bisect_right(self.ends, start + capacity) - 1]
            start = max(least, min(near, most))
            if start < self.total:
                cuts.append(self.ranges[bisect_left(self.ends, start + 1) - 1].first)
        return cuts


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``text_crc32`` and ``text_key``; a null text counts as an empty one."""
    content = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns(
        {
            "size": F.octet_length(content).cast("long") + 1,
            "text_crc32": F.crc32(content.cast("binary")),
            "text_key": F.xxhash64(content),
        }
    )


def shard_starts(sized: DataFrame, shards: int) -> list[int]:
    """Text hashes at which the shards after the first start."""

    def histogram(rows: DataFrame, bits: int) -> list[Range]:
        found = (
            rows.groupBy(F.shiftright("text_key", 64 - bits).alias("prefix"))
            .agg(F.min("text_key").alias("first"), F.max("text_key").alias("last"), F.sum("size").alias("size"))
            .collect()
        )
        return [Range(r["first"], r["size"], r["first"] == r["last"], r["prefix"]) for r in found]

    bits = STEP_BITS
    ranges = Ranges(histogram(sized, bits))
    while ranges.total and (split := ranges.undecided(shards)):
        gone = {r.first for r in split}
        inside = F.shiftright("text_key", 64 - bits).isin([r.prefix for r in split])
        bits = min(64, bits + STEP_BITS)
        ranges = Ranges([r for r in ranges.ranges if r.first not in gone] + histogram(sized.filter(inside), bits))
    return ranges.cuts(shards) if ranges.total else []


def shard_by_bytes(sized: DataFrame, shards: int, id_column: str = "doc_id") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, 2, ... within the shard).

    ``sized`` comes from ``measured``. Equal texts share a shard, so a text that makes up more than an even
    part fills one alone. With fewer different texts than shards, some shards stay empty. Rows equal in id and
    text get their slots in any order. An empty table gives an empty result. Columns of the same names are
    replaced.
    """
    starts = shard_starts(sized.select("text_key", "size"), shards)
    shard = reduce(add, [(F.col("text_key") >= start).cast("int") for start in starts], F.lit(0))
    placed = sized.withColumn("shard", shard).withColumn("_order", F.xxhash64(F.col(id_column), F.col("text_key")))
    return add_running_total(
        placed, "shard", "_order", F.lit(1).cast("long"), "slot", placed.count(), (id_column,)
    ).drop("_order")

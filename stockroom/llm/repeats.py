"""Remove every byte that a long string covers which also occurs elsewhere in the corpus.

Each string of ``length`` bytes is represented by an anchor: the position within it whose next ANCHOR_BYTES
bytes have the smallest hash. Equal strings have their anchors in the same place, so strings need comparing only
if their anchors are equal, and neighbouring strings mostly share one. Nearly all text is settled by that alone:

1. The strings of one anchor form a stretch of text. A stretch whose anchor occurs once repeats nowhere; one that
   occurs as a whole elsewhere is repeated throughout.
2. Only where stretches agree in the anchor but not in whole, at the edges of a repeated passage, the hashes of
   all single strings are compared, once for each different stretch.

All comparisons are grouped by hashes. The strings of an anchor are split by the place of the anchor in them, and those
of a hot anchor by their own hashes, into as many parts as their number asks for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import stored

LENGTH = 400
ANCHOR_BYTES = 64
POSITION_BITS = 31
OFFSET_BLOCK = 32
STRINGS_PER_GROUP = 1 << 20
STRINGS_PER_PART = 1 << 18
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of neighbouring strings put together."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed += right * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from every position on, put together from strings of doubling length."""
    power, hashes, done, covered = 1, BYTE_VALUES[data], None, 0
    while True:
        if length & power:
            if done is None:
                done = hashes
            else:
                ends = hashes[covered:]
                done = join_hashes(done[: len(ends)], ends)
            covered += power
        if covered == length:
            return done[: max(0, len(data) - length + 1)]
        hashes = join_hashes(hashes[:-power], hashes[power:])
        power *= 2


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` consecutive ones."""
    power, found = 1, values
    while 2 * power <= width:
        found = np.minimum(found[:-power], found[power:])
        power *= 2
    count = len(values) - width + 1
    return np.minimum(found[:count], found[width - power :][:count])


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last start of the strings of each anchor, the anchor's position and its hash."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 4
    hashes = string_hashes(data, ANCHOR_BYTES)
    low = np.uint64((1 << POSITION_BITS) - 1)
    keys = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)  # of equal hashes, the first counts
    anchor = (smallest_within(keys, length - ANCHOR_BYTES + 1) & low).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(anchor)) - 1
    return first, last, anchor[first], hashes[anchor[first]].view(np.int64)


def bytes_of(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.empty(0, np.uint8)


def packed(texts: DataFrame) -> DataFrame:
    """``doc`` and ``text``, the text compressed: twice whole texts are shuffled, and this makes them a third smaller
    than Spark's own compression does."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            found = [compressor.compress(bytes_of(text)) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(found, pa.binary())], ["doc", "text"])

    kind = texts.schema["doc"].dataType.simpleString()
    return texts.select("doc", "text").mapInArrow(rows, f"doc {kind}, text binary")


def unpacked(text: pa.Scalar) -> bytes:
    return zstandard.ZstdDecompressor().decompress(text.as_buffer())


def with_stretches(texts: DataFrame, length: int) -> DataFrame:
    """One row per anchor of every text.

    ``doc``; ``first``, where its strings start; ``more``, how many start after the first; ``reach``, how far
    behind the first the anchor lies; ``anchor``, its hash, and ``whole``, that of the stretch and the reach.
    Distances rather than positions keep the rows small when they are shuffled.
    """
    names = ["doc", "first", "more", "reach", "anchor", "whole"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch["doc"], batch["text"], strict=True):
                data = bytes_of(text)
                first, last, at, anchor = stretches(data, length)
                if len(first):
                    raw = memoryview(data)
                    spans = zip(first.tolist(), last.tolist(), at.tolist(), strict=True)
                    whole = [xxhash.xxh64_intdigest(raw[a : b + length], p - a) for a, b, p in spans]
                    columns = [first, last - first, at - first, anchor, np.array(whole, np.uint64).view(np.int64)]
                    docs = pa.repeat(doc, len(first))
                    yield pa.RecordBatch.from_arrays([docs, *map(pa.array, columns)], names)

    kind = texts.schema["doc"].dataType.simpleString()
    return texts.select("doc", "text").mapInArrow(
        rows, f"doc {kind}, first long, more long, reach long, anchor long, whole long"
    )


def strings_of(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Hashes of the single strings of the stretches in ``wanted``.

    One row per stretch and block of distances between string and anchor: ``anchor``, ``block``, ``doc``,
    ``first`` and ``hashes``. Equal strings are equally far from equal anchors, so blocks can be compared apart.
    Where ``parts`` is more than 1, ``block`` is drawn from each string's own hash instead, and a row holds
    neighbouring strings of the same block.
    """
    asked = wanted.groupBy("doc").agg(F.collect_list(F.struct("first", "more", "reach", "anchor", "parts")).alias("asked"))
    names = ["anchor", "block", "doc", "first", "hashes"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, asked in zip(batch["doc"], batch["text"], batch["asked"], strict=True):
                hashes, out = string_hashes(np.frombuffer(unpacked(text), np.uint8), length), []
                for stretch in asked.as_py():
                    start = stretch["first"]
                    last, at = start + stretch["more"], start + stretch["reach"]
                    if stretch["parts"] > 1:
                        own = ((hashes[start : last + 1] >> np.uint64(32)) % np.uint64(stretch["parts"])).astype(np.int64)
                        edges = [*np.flatnonzero(np.diff(own, prepend=-1)).tolist(), len(own)]
                        for a, b in zip(edges, edges[1:]):
                            out.append((stretch["anchor"], int(own[a]), start + a, hashes[start + a : start + b].tobytes()))
                        continue
                    while start <= last:
                        block = (at - start) // OFFSET_BLOCK
                        end = min(last, at - block * OFFSET_BLOCK) + 1
                        out.append((stretch["anchor"], block, start, hashes[start:end].tobytes()))
                        start = end
                anchor, block, first, parts = zip(*out, strict=True)
                columns = [pa.array(anchor), pa.array(block, pa.int32()), pa.repeat(doc, len(out)), pa.array(first), pa.array(parts)]
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = texts.schema["doc"].dataType.simpleString()
    return packed(texts).join(asked, "doc").select("doc", "text", "asked").mapInArrow(
        rows, f"anchor long, block int, doc {kind}, first long, hashes binary"
    )


def repeated_strings(strings: DataFrame, groups: int, length: int) -> DataFrame:
    """Spans ``doc``, ``start``, ``end`` covered by strings that occur more than once in ``strings``."""
    kind = strings.schema["doc"].dataType.simpleString()

    def spans(table: pa.Table) -> pa.Table:
        parts = table["hashes"].combine_chunks()
        edges = np.frombuffer(parts.buffers()[1], np.int32)[parts.offset : parts.offset + len(parts) + 1].astype(np.int64)
        sizes = np.diff(edges) // 8
        hashes = np.frombuffer(parts.buffers()[2], np.uint64, sizes.sum(), edges[0])
        order = np.argsort(hashes)
        same = np.diff(hashes[order]) == 0
        repeated = np.zeros(len(hashes), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        # Runs of repeated strings, ending with their row.
        row = np.repeat(np.arange(len(parts)), sizes)
        new_row = np.diff(row, prepend=-1) > 0
        begins = repeated & (new_row | ~np.concatenate(([False], repeated[:-1])))
        ends = repeated & np.concatenate((new_row[1:] | ~repeated[1:], [True]))
        begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
        start = table["first"].to_numpy()[row[begin]] + begin - (np.cumsum(sizes) - sizes)[row[begin]]
        doc = table["doc"].combine_chunks().take(pa.array(row[begin]))
        return pa.table({"doc": doc, "start": start, "end": start + end - begin + length})

    grouped = strings.withColumn("_group", F.pmod(F.xxhash64("anchor", "block"), F.lit(groups)))
    return grouped.groupBy("_group").applyInArrow(spans, f"doc {kind}, start long, end long")


def repeated_spans(docs: DataFrame, id_column: str, text: str, length: int = LENGTH) -> DataFrame:
    """Spans of bytes, possibly overlapping, that repeated strings cover: ``doc``, ``start``, ``end``."""
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text).alias("text"))
    found = stored(with_stretches(texts, length), "stretches")
    kinds = found.groupBy("whole").agg(
        F.min("anchor").alias("anchor"),
        F.count(F.lit(1)).alias("times"),
        F.min(F.struct("doc", "first", "more", "reach")).alias("sample"),
    )
    # Anchors that occur once, by far the most, end here.
    shared = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    kinds = stored(kinds.join(shared, "anchor"), "stretch-kinds")
    complete = (
        found.select("whole", "doc", "first", "more")
        .join(kinds.filter("times > 1").select("whole"), "whole")
        .select("doc", F.col("first").alias("start"), (F.col("first") + F.col("more") + length).alias("end"))
    )
    # Different stretches around one anchor are compared string by string, unless all of them are repeated anyway.
    partial = kinds.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("times").alias("least"),
        F.ceil(F.sum(F.col("sample.more") + 1) / STRINGS_PER_PART).alias("parts"),
    )
    partial = partial.filter("n > 1 and least = 1").select("anchor", "parts")
    wanted = stored(kinds.join(partial, "anchor").select("anchor", "parts", "sample.*"), "edges")
    count = wanted.agg(F.sum(F.col("more") + 1)).first()[0] or 0
    strings = strings_of(texts, wanted, length)
    return complete.union(repeated_strings(strings, count // STRINGS_PER_GROUP + 1, length))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: its id, ``n_bytes``, the removed ``spans`` and the remaining bytes ``kept``.

    Every byte of the text in UTF-8 goes that lies in a string of ``length`` bytes which also starts anywhere
    else, in the same document or another. All occurrences go, the first too, and all are judged on the input.
    ``spans`` are the longest runs of removed bytes as (start, end), in order. A cut may fall within a character,
    so ``kept`` is binary. Null and short texts lose nothing. Ids must be unique and not null.
    """
    covered = repeated_spans(docs, id_column, text, length)
    listed = covered.groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_found"))
    kind = docs.schema[id_column].dataType.simpleString()
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    names = [id_column, "n_bytes", "spans", "kept"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, sizes, spans, kept = batch.slice(at, 256), [], [], []
                for text, found in zip(part["_text"], part["_found"], strict=True):
                    data = unpacked(text)
                    merged: list[dict[str, int]] = []
                    for each in found.as_py() or ():
                        if merged and each["start"] <= merged[-1]["end"]:
                            merged[-1]["end"] = max(merged[-1]["end"], each["end"])
                        else:
                            merged.append(each)
                    edges = [0, *(edge for s in merged for edge in (s["start"], s["end"])), len(data)]
                    sizes.append(len(data))
                    spans.append(merged)
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                columns = [part["_id"], pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names)

    texts = packed(docs.select(F.col(id_column).alias("doc"), F.col(text).alias("text")))
    joined = texts.join(listed, "doc", "left").select(F.col("doc").alias("_id"), F.col("text").alias("_text"), "_found")
    return joined.mapInArrow(
        rows, f"`{id_column}` {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )

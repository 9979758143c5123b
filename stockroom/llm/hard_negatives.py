"""Hard negatives for contrastive training: rows of another label that score almost as high as a true match.

Anchors are scored against all rows in blocks: every task holds one block of anchors and runs through its rows
once. Of the scores, only those that can matter leave a task: first its best matches of each anchor's own label, then,
with the final matches known, its best rows below each of them. What is left is shuffled by anchor and sorted by
falling score within each partition, so one pass opens a window at every positive and fills it from the negatives
that follow. No anchor's rows are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import stored

#: Anchors a task holds at once; at 64 components they take 32 MB. More anchors take more passes over the rows.
ANCHORS_PER_PASS = 65_536
#: Scores computed at once.
SCORES_AT_ONCE = 2_000_000
#: A negative scores at least this percentage of the positive before it.
SHARE = 80

SORTED = ["anchor_id", "falling", "is_negative", "id"]
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of doubles; missing components at the end are zero, those beyond ``width`` are left out."""
    sizes = np.asarray(vectors.value_lengths())
    values = np.asarray(vectors.flatten(), np.float64)
    width = max(sizes, default=0) if width is None else width
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    row, start = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
    column = np.arange(len(values)) - start[row]
    out[row[column < width], column[column < width]] = values[column < width]
    return out


def first_of_each(group: np.ndarray, score: np.ndarray, vec: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` best rows of every group: highest score first, ties by smaller id."""
    order = np.lexsort((vec, -score, group))
    group = group[order]
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    rank = np.arange(len(group)) - np.repeat(starts, np.diff(starts, append=len(group)))
    return order[rank < most]


def best_in(scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every score that may be among the ``most`` best of its row; -inf never is."""
    width = scores.shape[1]
    least = np.partition(scores, width - most, axis=1)[:, width - most, None] if width > most else -np.inf
    return np.nonzero((scores >= least) & (scores > -np.inf))


class AnchorBlock:
    """Anchors with their quantized vectors and, once known, the scores of their positives."""

    def __init__(self, rows: pa.Table, scale: float):
        rows = rows.combine_chunks()
        self.ids, self.labels = (np.asarray(rows[name], np.int64) for name in ("id", "label"))
        self.vectors = np.floor(matrix(rows["vector"].combine_chunks()) * scale)
        self.scale, self.scores_at_once = scale, SCORES_AT_ONCE
        #: One column for each positive; NaN where an anchor has fewer.
        self.positives: np.ndarray | None = None

    def scored(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """First anchor, scores, and whether labels and ids are equal, for some anchors and all rows of a batch."""
        vectors = np.floor(matrix(batch["vector"], self.vectors.shape[1]) * self.scale)
        ids, labels = (np.asarray(batch[name], np.int64) for name in ("id", "label"))
        step = max(1, self.scores_at_once // max(1, len(ids)))
        for at in range(0, len(self.ids), step):
            some = slice(at, at + step)
            yield at, self.vectors[some] @ vectors.T, self.labels[some, None] == labels, self.ids[some, None] == ids

    def candidates(self, batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
        """What these rows may contribute: positives while they are unknown, then negatives below each of them."""
        kept = [np.empty(0, t) for t in (np.int64, np.int64, np.float64, np.int64, np.int64)]
        seen = 0
        for batch in batches:
            if not len(batch):
                continue
            ids, found = np.asarray(batch["id"], np.int64), [kept]
            for at, scores, same_label, same_id in self.scored(batch):
                if self.positives is None:
                    windows = [same_label & ~same_id]
                else:
                    tops = self.positives[at : at + len(scores)].T[:, :, None]
                    windows = [~same_label & self.within(scores, top) for top in tops]
                for slot, window in enumerate(windows):
                    anchor, row = best_in(np.where(window, scores, -np.inf), most)
                    found.append([anchor + at, np.full(len(row), slot), scores[anchor, row], ids[row], row + seen])
            kept = [np.concatenate(parts) for parts in zip(*found, strict=True)]
            slots = 1 if self.positives is None else self.positives.shape[1]
            best = first_of_each(kept[0] * slots + kept[1], kept[2], kept[3], most)
            kept = [values[best] for values in kept]
            seen += len(ids)
        # A row below several positives of an anchor leaves once.
        anchor, _, score, vec, row = kept
        once = np.unique(np.stack([anchor, row]), axis=1, return_index=True)[1]
        limit = float(2**63 - 1024)
        columns = [self.ids[anchor[once]], np.clip(score[once], -limit, limit).astype(np.int64), vec[once]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "score", "id"])

    @staticmethod
    def within(scores: np.ndarray, top: np.ndarray) -> np.ndarray:
        return (scores <= top) & (100 * scores >= SHARE * top)


def fill_windows(batches: Iterator[pa.RecordBatch], positives: int, negatives: int) -> Iterator[pa.RecordBatch]:
    """Mined rows from candidates sorted by anchor, falling score, positives first, and id."""
    anchor, windows, opened = None, [], 0
    for batch in batches:
        out = []
        for this, score, is_negative, vec in zip(*(batch[c].to_pylist() for c in SORTED), strict=True):
            if this != anchor:
                anchor, windows, opened = this, [], 0
            if not is_negative:
                if opened < positives:
                    opened += 1
                    windows.append([vec, score, 0])
                continue
            # Scores fall, so a window that is full or has been left never takes a row again.
            windows = [w for w in windows if w[2] < negatives and 100 * score >= SHARE * w[1]]
            for window in windows:
                window[2] += 1
                out.append((anchor, window[0], window[2], vec, window[1], score))
        columns = zip(*out, strict=True) if out else [[]] * 6
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, [part.split()[0] for part in MINED.split(", ")])


def candidate_pairs(rows: DataFrame, anchors: DataFrame, scale: float, positives: int, negatives: int) -> DataFrame:
    """Positives of one block of anchors, and the rows that may be their negatives."""
    block = AnchorBlock(anchors.toArrow(), scale)
    schema = "anchor_id long, score long, id long"
    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    matches = rows.mapInArrow(lambda batches: block.candidates(batches, positives), schema)
    matches = matches.withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= positives)
    matches = stored(matches, "positives")
    known = matches.select("anchor_id", "place", "score").toArrow()
    order = np.argsort(block.ids)
    at = order[np.searchsorted(block.ids, np.asarray(known["anchor_id"]), sorter=order)]
    scores = np.full((len(block.ids), positives), np.nan)
    scores[at, np.asarray(known["place"]) - 1] = np.asarray(known["score"])
    block.positives = scores
    below = rows.mapInArrow(lambda batches: block.candidates(batches, negatives), schema)
    return stored(
        matches.select("anchor_id", "score", F.lit(False).alias("is_negative"), "id").union(
            below.select("anchor_id", "score", F.lit(True), "id")
        ),
        "candidates",
    )


def mine(
    rows: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    scale: float = 256,
) -> DataFrame:
    """For every anchor and each of its best matches, the rows of other labels that score just below that match.

    Components are multiplied by ``scale`` and rounded down, and a row's score is the inner product with the anchor,
    exact up to 2^53. An anchor's positives are its ``positives`` best rows of the same label, ties by smaller id; a
    positive's negatives are the first ``negatives`` rows of another label from its own score down to 80 % of it.

    Rows with a null id, label or vector, or any null or non-finite component, take no part. Shorter vectors count as
    if filled up with zeros. Rows that repeat an id count as often as they occur, but never as partners of
    an anchor of that id, and an anchor is taken once, by its smallest label and vector. Other columns are ignored.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    valid = F.col(id_column).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False))
    columns = [F.col(id_column).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")]
    taking_part = rows.filter(valid).select(*columns)
    anchors = rows.filter(valid & is_anchor).select(*columns).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a"))
    anchors = stored(anchors.select("id", "a.*"), "anchors")
    passes = -(-anchors.count() // ANCHORS_PER_PASS)
    block = F.pmod(F.xxhash64("id"), F.lit(max(1, passes)))
    pairs = None
    for number in range(max(1, passes)):
        some = candidate_pairs(taking_part, anchors.filter(block == number), scale, positives, negatives)
        pairs = some if pairs is None else pairs.union(some)
    # Score and kind form one key with the anchor: the shuffle brings an anchor together, the sort orders its rows.
    keyed = pairs.select("anchor_id", F.col("score").alias("falling"), "is_negative", "id").repartition("anchor_id")
    ordered = keyed.sortWithinPartitions("anchor_id", F.desc("falling"), "is_negative", "id")
    return ordered.mapInArrow(lambda batches: fill_windows(batches, positives, negatives), MINED)

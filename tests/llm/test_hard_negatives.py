from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from stockroom.llm import hard_negatives, jobs


def brute_force(rows, is_anchor, positives=5, negatives=5):
    """All scores of every anchor, sorted and read off directly."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, vector, label in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in rows if i != anchor)
        for top, positive, _ in [s for s in scored if s[2] == label][:positives]:
            below = [(-s, i) for s, i, other in scored if other != label and 80 * -top <= 100 * -s <= 100 * -top]
            out |= {(anchor, positive, n + 1, i, -top, s) for n, (s, i) in enumerate(below[:negatives])}
    return out


def test_equals_all_scores_sorted(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SCORES_AT_ONCE", 700)
    draw = random.Random(3)
    same = [0.25] * 6
    rows = [(i, same if i % 3 == 0 else [draw.uniform(-0.2, 0.9) for _ in range(6)], draw.randrange(3)) for i in range(400)]
    inf = float("inf")
    rows += [(1000, None, 1), (1001, same, None), (1002, [inf] * 6, 1), (1003, [None] * 6, 1), (1010, [float("nan")] * 6, 2),
             (1004, [-0.5] * 6, 0), (1005, [0.0] * 6, 0), (1006, [], 1)]
    schema = "vec_id long, embedding array<float>, label int, id string, score string"
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], schema).repartition(3)
    exact = [(r["vec_id"], r["embedding"], r["label"]) for r in df.collect()]
    expected = brute_force(exact, lambda i: i % 5 == 0)
    assert len(expected) > 500
    for anchors_per_pass in (1_000, 30):
        monkeypatch.setattr(hard_negatives, "ANCHORS_PER_PASS", anchors_per_pass)
        found = hard_negatives.mine(df, F.col("vec_id") % 5 == 0).collect()
        assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert hard_negatives.mine(df.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(df, F.lit(False)).count() == 0


def test_repeated_rows_are_candidates_of_their_own(spark):
    rows = [(1, [1.0], 1), (1, [1.0], 1), (2, [1.0], 1), (2, [1.0], 1), (3, [0.9], 2), (3, [0.9], 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = hard_negatives.mine(df, F.col("vec_id") == 1).collect()
    assert sorted(map(tuple, found)) == sorted((1, 2, n, 3, 65536, 58880) for n in (1, 2) for _ in range(2))


def test_job_on_stored_vectors(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    rows = [(r[0], r[1], (r[2] + 1) % 10 if r[0] % 7 == 0 and r[2] is not None else r[2]) for r in rows]
    found = jobs.mine_hard_negatives(spark, root).collect()
    assert set(map(tuple, found)) == brute_force(rows, lambda i: i % 100 == 0) and found

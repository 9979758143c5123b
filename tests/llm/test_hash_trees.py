from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stockroom.llm import hash_trees, jobs


def joined(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[list[str]]]]:
    """Root of a whole level-by-level tree in memory, and for every node its runs of siblings with a gap for itself."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 16, len(nodes))) for a in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    paths[leaf].append(["" if j == i else nodes[j] for j in run])
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [joined(nodes[i] for i in run) for run in runs]
    return nodes[0], paths


def brute_force(rows: list[tuple]) -> dict:
    """Expected output for (doc_id, source, lang, n_chars, text) rows, by the plain definition."""

    def leaf(row):
        return joined("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)

    sources: dict = {}
    for row in sorted(rows):
        sources.setdefault(row[1], []).append(row)
    ordered = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r) for r in sources[s]]) for s in ordered}
    root, tops = tree([trees[s][0] for s in ordered])
    out = {}
    for source, top in zip(ordered, tops):
        for row, path in zip(sources[source], trees[source][1]):
            seen = row
            if zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None:
                seen = (*row[:4], "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4]))
            digest = leaf(seen)
            for run in path + top:
                digest = joined(n if n else digest for n in run)
            proof = joined(n for run in path + top for n in run)
            out[row[0]] = (row[0], leaf(row), trees[source][0], root, proof, digest, digest == root)
    return out


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


@pytest.mark.parametrize("levels", [1, 3])
def test_equals_a_tree_in_memory(spark, tmp_path, levels):
    sizes = {None: 1, "": 16, "a": 17, "ä": 300, "b": 257, "B": 2}
    sizes.update({f"s{i}": 1 + i % 2 for i in range(30)})
    names = [s for s, n in sizes.items() for _ in range(n)]
    texts = [None, "", "Text ÄB", "lower", "A\nB"]
    rows = [(i * 7919 % 1_000_003, s, None if i % 4 else "en", i if i % 3 else None, texts[i % 5]) for i, s in enumerate(names)]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([(*r, "x") for r in rows], f"{SCHEMA}, tree string").repartition(3).write.parquet(path)
    found = jobs.prove_documents(spark, str(tmp_path), levels).collect()
    expected = brute_force(rows)
    assert len(found) == len(rows)
    assert all(tuple(r) == expected[r["doc_id"]] for r in found)
    assert {r["verified"] for r in found} == {True, False}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, None)], "doc_id long, source string")
    leaf = hash_trees.row_digest("doc_id", "source")
    found = hash_trees.manifest(docs, leaf, leaf).collect()
    assert len(found) == 4 and all(r["verified"] for r in found)
    assert hash_trees.manifest(docs.limit(0), leaf, leaf).count() == 0


def test_job_on_stored_documents(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()
    found = jobs.prove_documents(spark, f"{data_dir}/odd").filter(F.lit(True)).collect()
    assert {r["doc_id"]: tuple(r) for r in found} == brute_force([tuple(r) for r in rows])

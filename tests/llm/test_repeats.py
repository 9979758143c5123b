from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from stockroom.llm import fingerprints, line_windows, repeats


def lines_left(texts):
    """Brute force: visit all windows in order and keep the first of each kind."""
    first, gone = {}, set()
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        for at in range(len(lines) - 2):
            window = tuple(line.strip() for line in lines[at : at + 3])
            if any(window):
                start = first.setdefault(window, (i, at))
                if start != (i, at):
                    gone |= {(i, k) for k in range(at, at + 3) if start[0] != i or k >= start[1] + 3}
    return [
        None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in gone)
        for i, t in enumerate(texts)
    ]


def test_repeated_lines_go(odd_docs, odd_texts):
    found = line_windows.remove_repeated_lines(odd_docs).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == lines_left(odd_texts)
    assert found[0].asDict().keys() >= set(odd_docs.columns)
    assert line_windows.remove_repeated_lines(odd_docs.limit(0)).count() == 0


def bytes_left(texts, length):
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    left = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if times[d[i : i + length]] > 1:
                gone[i : i + length] = True
        left.append(bytes(np.frombuffer(d, np.uint8)[~gone]))
    return left


def test_repeated_strings_go(spark):
    random.seed(3)
    letters = lambda n: "".join(random.choices("abcdé ", k=n))
    shared = letters(300)
    # Made-up texts: passages shared in whole and in part, runs of one letter, and texts just long enough.
    texts = [letters(200) + shared + letters(90), shared[40:250] + letters(50), letters(70) + shared[100:], "a" * 400]
    texts += ["ab" * 90, None, "", letters(80), shared[:80], shared[:79], letters(500)]
    texts += [shared[:150] + "#" + shared[151:], shared[:60] + "#" + shared[61:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = repeats.remove_repeats(docs, length=80).orderBy("doc_id").collect()
    assert [bytes(r["kept"]) for r in found] == bytes_left(texts, 80)
    assert all(r["n_bytes"] - len(r["kept"]) == sum(s["end"] - s["start"] for s in r["spans"]) for r in found)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_strings_around_a_common_line_are_spread(spark, monkeypatch):
    random.seed(6)
    letters = lambda n: "".join(random.choices("abcdé ", k=n))
    line = letters(70)
    # Made-up texts around one line; some share more than the line.
    texts = [letters(40) + line + letters(40) for _ in range(200)]
    texts += [letters(30) + texts[i][35:100] + texts[i][100 : 100 + i] + letters(30) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    compared, compare = [], repeats.repeated_strings
    monkeypatch.setattr(repeats, "repeated_strings", lambda strings, *rest: compared.append(strings) or compare(strings, *rest))
    monkeypatch.setattr(repeats, "STRINGS_PER_PART", 100)
    found = repeats.remove_repeats(docs, length=100).orderBy("doc_id").collect()
    assert [bytes(r["kept"]) for r in found] == bytes_left(texts, 100)
    sizes = Counter()
    for row in compared[0].collect():
        sizes[row["anchor"], row["block"]] += len(row["hashes"]) // 8
    assert sum(sizes.values()) > 3000 and max(sizes.values()) < 300


def test_fingerprints_are_majority_votes(odd_texts):
    for text in [t for t in odd_texts if t and t.split() and len(t) < 10_000]:
        words = "".join(c.lower() if c.isascii() else c for c in text).split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert fingerprints.fingerprint(text) == expected


@pytest.mark.parametrize("slice_rows", [fingerprints.SLICE_ROWS, 2])
def test_near_copies_form_groups(spark, odd_docs, monkeypatch, slice_rows):
    monkeypatch.setattr(fingerprints, "NODE_ROWS", 16)
    monkeypatch.setattr(fingerprints, "SLICE_ROWS", slice_rows)
    random.seed(5)
    values = [random.getrandbits(64) for _ in range(150)]
    values += [v ^ (1 << random.randrange(64)) ^ (1 << random.randrange(64)) for v in values for _ in range(2)]
    values = sorted(set(values))
    signed = [(int(np.uint64(v).view(np.int64)),) for v in values]
    links = fingerprints.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), len(values)).collect()

    def groups(pairs):
        root = {v: v for v in values}

        def top(v):
            while root[v] != v:
                v = root[v]
            return v

        for a, b in pairs:
            root[max(top(a), top(b))] = min(top(a), top(b))
        return [top(v) for v in values]

    near = [(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if (a ^ b).bit_count() <= 3]
    assert groups([(r["a"] % 2**64, r["b"] % 2**64) for r in links]) == groups(near)
    found = {r["doc_id"]: r for r in fingerprints.near_duplicate_groups(odd_docs).collect()}
    assert found[0]["fingerprint"] == 0 and [found[i]["component_id"] for i in (0, 1, 2, 3)] == [0] * 4
    assert all(found[i + 4]["component_id"] == found[i]["component_id"] for i in (4, 5, 6, 7))
    assert fingerprints.near_duplicate_groups(odd_docs.limit(0)).count() == 0

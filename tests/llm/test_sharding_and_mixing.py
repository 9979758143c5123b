from __future__ import annotations

from collections import Counter, defaultdict

from stockroom.llm import mixing, sharding


def smallest_capacity(sizes, shards):
    def fits(capacity):
        used, room = 0, 0
        for size in sizes:
            if size > capacity:
                return False
            if size > room:
                used, room = used + 1, capacity
            room -= size
        return used <= shards

    return next(c for c in range(max(sizes), sum(sizes) + 1) if fits(c))


def check_shards(docs, shards):
    sized = sharding.measured(docs)
    rows = sharding.shard_by_bytes(sized, shards).collect()
    groups, loads, slots, places = Counter(), Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        groups[r["text_key"]] += r["size"]
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        places[r["text"] or ""].add(r["shard"])
    assert len(rows) == docs.count() and set(loads) <= set(range(shards))
    assert all(len(found) == 1 for found in places.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    if rows:
        assert max(loads.values()) == smallest_capacity([groups[k] for k in sorted(groups)], shards)
    return loads


def test_shards_have_the_smallest_feasible_capacity(spark, odd_docs):
    check_shards(odd_docs, 3)
    check_shards(odd_docs.filter("length(text) < 1000"), 5)
    check_shards(odd_docs.limit(0), 4)
    many = spark.range(3000).selectExpr("id doc_id", "repeat(cast(id % 2500 as string), cast(id % 13 as int)) text")
    loads = check_shards(many, 16)
    assert max(loads.values()) < 1.2 * min(loads.values())


def test_mix_meets_its_targets(odd_docs, spark):
    rows = [(i, s, n) for i, (s, n) in enumerate([("a", 10), ("a", 5), ("b", 100), (None, 40), ("c", 0), ("b", 60)])]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.mix_sources(sized, (5, 2, 1), len(rows)).collect()
    again = mixing.mix_sources(sized.repartition(4), (5, 2, 1), len(rows)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    taken, targets = Counter(), {}
    for r in found:
        taken[r["source"]] += r["epochs"] * r["size"] + r["part"]
        targets[r["source"]] = r["target"]
        assert r["epochs"] * r["size"] + r["part"] <= 3 * r["size"]
    # Weights 5, 2, 1, 5 over a, b, c, null; a stops at 45, c at 0 and null at 120, which leaves 50 for b.
    assert targets == {"a": 45.0, "b": 50.0, "c": 0.0, None: 120.0}
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    drawn = mixing.draw_mix(sized, sized, (5, 2, 1)).collect()
    assert Counter(r["doc_id"] for r in drawn if r["source"] == "a") == {0: 3, 1: 3}
    assert mixing.draw_mix(sized.limit(0), sized.limit(0), (5, 2, 1)).count() == 0

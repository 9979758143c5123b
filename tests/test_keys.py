"""Surrogate keys and running totals against brute-force versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockroom.operators.keys import assign_keys, rank_within_groups, running_total


def test_keys_number_rows_in_order_across_partitions(spark):
    names = [f"K{i:04d}" if i % 3 else f"k{i:04d}" for i in range(500)]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(7)
    keyed = assign_keys(df, "Key", ["name"], start=10).collect()
    expected = {n: 11 + i for i, n in enumerate(sorted(names))}
    assert {r["name"]: r["Key"] for r in keyed} == expected


def test_keys_on_repeated_rows_are_unique(spark):
    df = spark.createDataFrame([("a",)] * 50 + [("b",)] * 30, "v string").repartition(5)
    keys = [r["Key"] for r in assign_keys(df, "Key", ["v"]).collect()]
    assert sorted(keys) == list(range(1, 81))


def test_running_total_matches_brute_force(spark):
    values = [(f"S{i:03d}", (i * 37) % 101) for i in range(300)]
    df = spark.createDataFrame(values, "sku string, v int").repartition(6)
    got = {r["sku"]: r["cum"] for r in running_total(df, "v", [F.desc("v"), F.asc("sku")], "cum").collect()}
    total = 0
    for sku, v in sorted(values, key=lambda t: (-t[1], t[0])):
        total += v
        assert got[sku] == total


def test_ranks_within_a_hot_group_match_brute_force(spark):
    # One group holds most rows, as a hot product type would.
    rows = [("hot", f"S{i:04d}", (i * 7919) % 1009) for i in range(900)] + [
        (f"g{i % 5}", f"T{i:04d}", (i * 31) % 97) for i in range(100)
    ]
    df = spark.createDataFrame(rows, "grp string, sku string, v int").repartition(6)
    got = {(r["grp"], r["sku"]): (r["rank"], r["n"]) for r in rank_within_groups(df, ["grp"], ["v", "sku"], "rank", "n").collect()}
    expected = {}
    for grp in {g for g, _, _ in rows}:
        members = sorted((v, sku) for g, sku, v in rows if g == grp)
        for i, (_, sku) in enumerate(members, start=1):
            expected[(grp, sku)] = (i, len(members))
    assert got == expected

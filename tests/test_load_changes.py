"""Differences between two loads, against a comparison of the tables row by row and column by column."""

from __future__ import annotations

from stockroom import jobs

CUTOFF = "2024-02-20"


def test_equal_loads_do_not_differ(spark, data_dir):
    assert jobs.compare_loads(spark, f"{data_dir}/odd", CUTOFF, CUTOFF).isEmpty()

"""Exclusive prefix aggregates agree with a brute-force scan, whatever the key spread."""

from __future__ import annotations

import random

import pytest

from kudos.operators.prefix import exclusive_prefix


@pytest.mark.parametrize("how", ["sum", "max"])
def test_prefix_matches_brute_force(spark, how):
    rng = random.Random(1)
    rows = []
    for p in range(3):
        keys = set()
        while len(keys) < 300:
            keys.add(
                rng.choice(
                    [
                        rng.randint(-(2**62), 2**62),  # sparse keys: every level is used
                        rng.randint(-100_000, 100_000),
                        rng.randint(0, 70_000),  # dense keys around a group boundary
                    ]
                )
            )
        rows += [(p, k, rng.randint(-5, 50)) for k in keys]
    df = spark.createDataFrame(rows, "p int, k long, v long")
    got = {(r.p, r.k): r.prefix for r in exclusive_prefix(df, "k", "v", how, ["p"]).collect()}
    assert len(got) == len(rows)
    for p, k, _ in rows:
        smaller = [v for (pp, kk, v) in rows if pp == p and kk < k]
        if how == "sum":
            assert got[(p, k)] == sum(smaller)
        else:
            assert got[(p, k)] == (max(smaller) if smaller else None)


def test_prefix_without_partition_columns(spark):
    rows = [(k, 1) for k in range(-70_000, 70_000, 7)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: r.prefix for r in exclusive_prefix(df, "k", "v", "sum").collect()}
    assert all(got[k] == i for i, (k, _) in enumerate(rows))

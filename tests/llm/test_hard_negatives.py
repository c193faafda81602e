"""Hard negatives against comparing every anchor with every row."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kudos.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, rank int"


@pytest.mark.parametrize("dimensions,bits", [(1, 5), (2, 4), (3, 3), (5, 2)])
def test_neighbours_on_the_curve_touch(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * dimensions), -1).reshape(-1, dimensions)
    places = hn.curve_positions(cells, bits)
    assert sorted(places.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def _whole(vector, scale=256):
    return [math.floor(scale * float(np.float32(x))) for x in vector]


def _mined(rows, positives, negatives):
    """All anchors (ids divisible by 5) against all rows."""
    usable = [
        (i, label, _whole(vector))
        for i, label, vector, _ in rows
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    ]
    found = []
    for i, label, vector in usable:
        if i % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), j, tag) for j, tag, other in usable if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            found += [(i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(fitting, 1)]
    return sorted(found)


@pytest.mark.parametrize("dimensions,at_once", [(2, 2048), (7, 9)])
def test_matches_comparing_all(spark, monkeypatch, dimensions, at_once):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", at_once)
    rng = random.Random(dimensions)
    vector = lambda: [rng.gauss(0, 0.3) for _ in range(dimensions)]
    copied = vector()
    rows = [(i, rng.randint(0, 3), copied if i % 3 == 0 else vector(), 0) for i in range(240)]
    rows += [(1000, None, vector(), 0), (1005, 1, None, 0), (1010, 1, [float("nan")] * dimensions, 0)]
    rows += [(1015, 1, [None] * dimensions, 0), (1020, 2, [float("-inf")] * dimensions, 0), (1025, 2, vector()[:1], 0)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hn.hard_negatives(table, F.col("vec_id") % 5 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, got.collect())) == _mined(rows, 3, 4)


def test_zones_spare_blocks(spark, monkeypatch):
    """Four tight groups of vectors, far apart: a window near one needs no block of the others."""
    monkeypatch.setattr(hn, "BLOCK_ROWS", 25)
    rng = random.Random(4)
    centres = [(9, 0), (0, 9), (-9, 0), (0, -9)]
    rows = [(i, 0, [c * 100.0 + rng.randint(0, 9) for c in centres[i % 4]]) for i in range(400)]
    blocks = hn.store_blocks(spark.createDataFrame(rows, "id long, label int, vector array<double>").coalesce(1), 2)
    low, high = (np.array([r[end] for r in blocks.collect()]) for end in ("low", "high"))
    one = np.array([[900.0, 0.0]])
    search = hn.Search(np.array([0]), np.array([0]), one, np.array([0]), np.array([500_000.0]), np.array([1e7]), 3, True)
    needed = search.needed(low, high, search.low)[0]
    assert 0 < needed.sum() <= len(needed) / 3
    least, most = hn.score_bounds(one, low, high)
    for block, smallest, largest in zip(blocks.collect(), least[0], most[0]):
        scores = np.reshape(block.vectors, (-1, 2)) @ one[0]
        assert smallest <= scores.min() and scores.max() <= largest


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(empty, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, 1, [1.0], 0), (1, 1, [1.0], 0)], SCHEMA)
    assert hn.hard_negatives(one, F.lit(True)).count() == 0
    assert hn.hard_negatives(one, F.lit(False)).count() == 0

"""Waves of posts and repost alerts against plain Python, with times at the ends of the number range."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from kudos.operators.waves import photo_waves
from kudos.streaming import jobs as sj

SCHEMA = "photo_id long, unix_time long, title string, board string, upvotes long, downvotes long, comments long"


def _posts(seed: int, span: int) -> list[tuple]:
    """One photo has a third of all posts."""
    rng = random.Random(seed)
    rows = [
        (0 if i % 3 == 0 else rng.randint(1, 9), rng.choice([None, 0, *[rng.randint(-span, span)] * 20]), "t", "b", rng.randint(0, 9), -1, i % 5 or None)
        for i in range(900)
    ]
    return rows + rows[:50] + [(77, -(2**63), "t", "b", 1, 0, 0), (77, 2**63 - 1, "t", "b", 1, 0, 0)]


@pytest.mark.parametrize("gap,span", [(100, 20_000), (1, 300), (0, 200), (604_800, 10**7)])
def test_waves(spark, gap, span):
    rows = _posts(gap, span)
    times = defaultdict(list)
    for photo, time, _, _, up, down, comments in rows:
        if time is not None and comments is not None:
            times[photo].append((time, up + down + comments))
    expected = set()
    for photo, posts in times.items():
        found = []
        for time, impact in sorted(posts):
            if not found or time - found[-1][-1][0] > gap:
                found.append([])
            found[-1].append((time, impact))
        expected |= {(photo, n, w[0][0], w[-1][0], len(w), sum(i for _, i in w)) for n, w in enumerate(found, 1)}
    got = photo_waves(spark.createDataFrame(rows, SCHEMA).repartition(5), gap).collect()
    assert set(map(tuple, got)) == expected and len(got) == len(expected)


def test_alerts_in_any_order_and_after_a_restart(spark, scratch):
    window = 50
    rows = _posts(3, 6000)[:-2]
    random.Random(8).shuffle(rows)
    times = defaultdict(set)
    for row in rows:
        if row[1] is not None:
            times[row[0]].add(row[1])
    expected = {
        (photo, b, a) for photo, known in times.items() for a, b in zip(sorted(known), sorted(known)[1:]) if b - a <= window
    }
    landing, out, progress = (os.path.join(scratch, name) for name in ("in", "out", "progress"))
    seen = set()
    for part in (rows[:500], rows[500:]):
        spark.createDataFrame(part, SCHEMA).repartition(3).write.mode("append").parquet(landing)
        stream = sj.stream_files(spark, landing, spark.createDataFrame(part, SCHEMA).schema, max_files_per_trigger=1)
        sj.start_repost_alerts(stream, out, progress, window, available_now=True).awaitTermination()
        got = sj.read_repost_alerts(spark, out).collect()
        assert len(got) == len({r[:2] for r in got}) and seen <= {r[:2] for r in got}
        seen = {r[:2] for r in got}
    assert set(map(tuple, got)) == expected

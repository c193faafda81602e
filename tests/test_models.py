"""Intervals, effects, forecasts and graph distances against exact computations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kudos.operators.effects import posting_effects
from kudos.operators.forecast import NEW_YEAR_2024, YEAR, photo_post_forecast
from kudos.operators.graph_algos import distances
from kudos.operators.intervals import movie_average_interval

POSTS = "photo_id long, unix_time long, title string, board string, upvotes long, downvotes long, comments long"
RATINGS = "movie_id long, customer_id long, rating double, rated_on date"


def _mean_distribution(values: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """All means of a resample in halves of a star, and the probability to stay at or below each."""
    low, steps = min(values), [int(2 * (v - min(values))) for v in values]
    one = np.bincount(steps) / len(values)
    total = np.ones(1)
    for _ in values:
        total = np.convolve(total, one)
    return low + np.arange(len(total)) / 2 / len(values), np.cumsum(total)


def test_intervals_lie_at_the_tails(spark):
    rng = random.Random(6)
    movies = {m: [rng.choice([1, 2, 3.5, 4, 5, 5, 10]) for _ in range(rng.choice([1, 2, 3, 8, 40, 300]))] for m in range(120)}
    movies |= {500: [4.5] * 30, -7: [1.0] * 50 + [5.0]}
    rows = [(m, i, float(v), None) for m, values in movies.items() for i, v in enumerate(values)] + [(900, 1, None, None)]
    table = spark.createDataFrame(rows, RATINGS)
    got = movie_average_interval(table.repartition(4)).collect()
    assert {r.movie_id for r in got} == set(movies)
    for row in got:
        values = movies[row.movie_id]
        assert row.rating_count == len(values) and row.avg_rating == pytest.approx(np.mean(values), abs=1e-12)
        if len(set(values)) == 1:
            assert row.low == row.high == row.avg_rating
            continue
        means, reached = _mean_distribution(values)
        point = lambda p: means[np.argmax(reached >= p - 1e-12)]
        assert point(0.005) - 1e-9 <= row.low <= point(0.05) + 1e-9
        assert point(0.95) - 1e-9 <= row.high <= point(0.995) + 1e-9
    again = movie_average_interval(table.orderBy(F.rand(3)).repartition(7))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got))


def test_effects_solve_least_squares(spark):
    """Made-up posts with known effects; one photo has a third of them."""
    rng = random.Random(2)
    boards, hours = {f"b{i}": rng.gauss(0, 1) for i in range(6)}, {h: rng.gauss(0, 0.5) for h in range(24)}
    rows = []
    for i in range(3000):
        photo, board, hour = (0 if i % 3 == 0 else rng.randint(1, 300)), rng.choice([*boards]), rng.randint(0, 23)
        y = 5 + photo % 7 / 3 + boards[board] + hours[hour] + rng.gauss(0, 0.1)
        # 2023-01-01 00:00 in New York.
        rows.append((photo, 1_672_549_200 + 86_400 * rng.randint(0, 50) + 3600 * hour, "t", f" {board.upper()}", round(np.exp(y)), 0, 0))
    rows += [(1, None, "t", "b1", 1, 1, 1), (1, 5, "t", None, 1, 1, 1), (1, 5, "t", "b1", None, 1, 1)]
    got = posting_effects(spark.createDataFrame(rows, POSTS).repartition(3)).collect()
    effect = {(r.factor, r.value): r.effect for r in got}
    count = {(r.factor, r.value): r.posts for r in got}
    kept = [(r[0], str((r[1] - 1_672_549_200) // 3600 % 24), r[3].strip().lower(), np.log1p(r[4])) for r in rows[:3000]]
    assert count == Counter(("hour", k[1]) for k in kept) + Counter(("board", k[2]) for k in kept)
    rest = [y - effect["hour", h] - effect["board", b] for _, h, b, y in kept]
    by_photo, by_level = defaultdict(list), defaultdict(list)
    for (photo, *_), d in zip(kept, rest):
        by_photo[photo].append(d)
    for (photo, h, b, _), d in zip(kept, rest):
        by_level["hour", h].append(d - np.mean(by_photo[photo]))
        by_level["board", b].append(d - np.mean(by_photo[photo]))
    assert max(abs(np.mean(v)) for v in by_level.values()) < 1e-6
    for factor in ("hour", "board"):
        assert abs(sum(effect[k] * n for k, n in count.items() if k[0] == factor)) / 3000 < 1e-9
    assert abs((effect["board", "b1"] - effect["board", "b2"]) - (boards["b1"] - boards["b2"])) < 0.05
    assert posting_effects(spark.createDataFrame([], POSTS)).count() == 0


def test_forecast_learns_from_the_past_alone(spark):
    """Made-up photos, each with its own rate of posts over three years."""
    rng = np.random.default_rng(4)
    rows = [
        (photo, int(NEW_YEAR_2024 - 2 * YEAR + rng.integers(3 * YEAR)), None, None, None, None, None)
        for photo in range(2500)
        for _ in range(rng.poisson(rng.gamma(0.8, 3)))
    ]
    posts = spark.createDataFrame(rows + [(1, None, None, None, None, None, None)], POSTS)
    got = photo_post_forecast(posts).toPandas()
    past = Counter(r[0] for r in rows if r[1] < NEW_YEAR_2024)
    new = Counter(r[0] for r in rows if r[1] >= NEW_YEAR_2024)
    assert dict(zip(got.photo_id, got.past_posts)) == past and len(got) == len(past)
    assert all(new[p] == n for p, n in zip(got.photo_id, got.posts)) and (got.prediction >= 0).all()
    error = lambda guess: np.sqrt(np.mean((np.log1p(guess) - np.log1p(got.posts)) ** 2))
    assert error(got.prediction) < 0.98 * error(got.past_posts / 2)
    without = photo_post_forecast(posts.where(F.col("unix_time") < NEW_YEAR_2024)).toPandas()
    merged = got.merge(without, on="photo_id")
    assert len(merged) == len(got) and np.allclose(merged.prediction_x, merged.prediction_y, atol=1e-9)
    assert photo_post_forecast(posts.limit(0)).count() == 0


def test_distances(spark):
    rng = random.Random(9)
    edges = {tuple(sorted(rng.sample(range(60), 2))) for _ in range(50)} | {(0, i) for i in range(100, 140)} | {(i, i + 1) for i in range(200, 212)}
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    table = spark.createDataFrame([(a, b, 2) for a, b in edges], "src long, dst long, weight long")
    for start in (None, 205, 999):
        first = min(near, key=lambda n: (-len(near[n]), n)) if start is None else start
        steps, last = ({first: 0}, {first}) if first in near else ({}, set())
        while last:
            last = {n for node in last for n in near[node]} - set(steps)
            steps |= dict.fromkeys(last, max(steps.values()) + 1)
        got = distances(table, start)
        assert {r.customer_id: r.steps for r in got.collect()} == steps
        assert dict(got.dtypes) == {"customer_id": "bigint", "steps": "int"}
    assert distances(table.limit(0)).count() == 0

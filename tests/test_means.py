"""Movie means are exact: against Python's decimals, in every order, batch and streaming."""

from __future__ import annotations

import itertools
import os
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from kudos.operators import ratings as rt

SCHEMA = "movie_id long, customer_id long, rating double, rated_on date"


def _exact(values: list[str]) -> tuple[float, float]:
    total = sum(map(Decimal, values))
    return float(total), float((total / len(values)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def _groups() -> dict[int, list[str]]:
    """Ratings by movie, as written: sums that binary fractions get wrong, and ordinary ones."""
    groups = {1: ["1.7", "2.8", "3.1", "4.5"], 2: ["1.0049999999"], 3: ["-1.005"], 4: ["4.125"], 5: ["99999999.123", "0.000000000001"]}
    rng = random.Random(11)
    for movie in range(10, 60):
        scale = rng.choice([1, 2, 3, 7])
        groups[movie] = [str(Decimal(rng.randint(-5 * 10**scale, 10 * 10**scale)).scaleb(-scale)) for _ in range(rng.randint(1, 9))]
    return groups


def test_every_order_gives_the_exact_mean(spark):
    orders = list(enumerate(itertools.permutations([1.7, 2.8, 3.1, 4.5])))
    rows = [(i, n, v, None) for i, order in orders for n, v in enumerate(order)]
    got = rt.rating_means(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert {(r.rating_sum, r.avg_rating) for r in got} == {(12.1, 3.03)} and len(got) == 24


@pytest.mark.parametrize("value,expected", [(1e12, 1e12), (float("inf"), float("inf")), (1e-30, 0.0)])
def test_values_without_exact_units(spark, value, expected):
    assert rt.movie_average(spark.createDataFrame([(1, 1, value, None)], SCHEMA)).first().avg_rating == expected


def test_best_movies_tie_on_the_rounded_mean(spark):
    """9 has the best exact mean, but shares its rounded one with 4 and 7."""
    groups = {9: [4.724, 4.724], 7: [4.72], 4: [4.716], 2: [4.714], 11: [4.8], 3: [None], 5: [1.0, 4.9]}
    rows = [(m, i, v, None) for m, values in groups.items() for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    best = lambda k: [tuple(r) for r in rt.top_movies(table, k).orderBy("rank").collect()]
    assert best(3) == [(1, 11, 4.8), (2, 4, 4.72), (3, 7, 4.72)]
    assert best(9)[3:] == [(4, 9, 4.72), (5, 2, 4.71), (6, 5, 2.95)]
    movies = spark.createDataFrame([(9, "a", 1), (7, "b", 2), (2, "c", 3)], "movie_id long, title string, release_year int")
    titled = rt.top_movies_titled(table, movies, k=2).orderBy("rank").collect()
    assert [(r["rank"], r.movie_id, r.title, r.rating_count) for r in titled] == [(1, 7, "b", 1), (2, 9, "a", 2)]

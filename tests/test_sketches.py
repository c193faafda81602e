"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kudos.operators import sketches
from kudos.sources.tables import read_table
from tests.conftest import scale_folder


@pytest.fixture(scope="module")
def posts(spark):
    return read_table(spark, scale_folder("sf0.01"), "photo_posts")


def _within(estimates: dict, exact: dict, close: float = 0.05, never: float = 0.15):
    assert set(estimates) == set(exact)
    errors = [abs(estimates[k] - exact[k]) / exact[k] for k in exact]
    assert sum(e <= close for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= never


def test_distinct_customers_per_movie(spark):
    ratings = read_table(spark, scale_folder("sf0.01"), "movie_ratings")
    est = {r.movie_id: r.customers for r in sketches.approx_movie_customers(ratings).collect()}
    exact = {
        r.movie_id: r.n
        for r in ratings.groupBy("movie_id").agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    _within(est, exact)


def test_distinct_photos_per_board(posts):
    est = {r.board: r.photos for r in sketches.approx_board_photos(posts).collect()}
    board = F.lower(F.regexp_replace("board", r"^\s+|\s+$", ""))
    exact = {
        r.board: r.n
        for r in posts.where(F.col("board").isNotNull())
        .groupBy(board.alias("board"))
        .agg(F.count_distinct("photo_id").alias("n"))
        .collect()
    }
    _within(est, exact)


def test_quantiles_rank_error(posts):
    got = {r.board: r for r in sketches.approx_impact_quantiles(posts).collect()}
    pdf = posts.toPandas()
    pdf["impact"] = pdf.upvotes + pdf.downvotes + pdf.comments
    pdf = pdf.dropna(subset=["impact", "board"])
    pdf["b"] = pdf.board.str.strip().str.lower()
    for board, grp in pdf.groupby("b"):
        v = sorted(grp.impact.astype("int64"))
        n = len(v)
        assert got[board].n == n
        e = math.ceil(0.01 * n)
        for q, value in ((0.5, got[board].p50), (0.9, got[board].p90)):
            r = math.ceil(q * n)
            assert v[max(1, r - e) - 1] <= value <= v[min(n, r + e) - 1]


def test_heavy_hitters_on_skewed_rows(spark):
    # Made-up item stream: one item holds a third of the rows, a few hold 1-2%.
    items = [1] * 30000 + [2] * 2000 + [3] * 1000 + [4] * 850 + list(range(100, 66250))
    df = spark.createDataFrame(pd.DataFrame({"photo_id": items})).repartition(7)
    got = {r.photo_id: r.submissions for r in sketches.approx_top_photos(df).collect()}
    n = len(items)
    assert {1, 2, 3} <= set(got) <= {1, 2, 3, 4}
    counts = {1: 30000, 2: 2000, 3: 1000, 4: 850}
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * n


def test_top_photos_against_exact(posts):
    got = {r.photo_id: r.submissions for r in sketches.approx_top_photos(posts).collect()}
    n = posts.count()
    exact = {r.photo_id: r["count"] for r in posts.groupBy("photo_id").count().collect()}
    must = {p for p, c in exact.items() if c >= 0.01 * n}
    may = {p for p, c in exact.items() if c >= 0.009 * n}
    assert must <= set(got) <= may
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * n

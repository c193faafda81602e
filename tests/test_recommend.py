"""Rating model quality on held-out rows, model persistence and recommendations."""

from __future__ import annotations

import math
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kudos.operators import recommend
from kudos.sources.tables import read_table
from tests.conftest import scale_folder


@pytest.fixture(scope="module")
def movie_ratings(spark):
    return read_table(spark, scale_folder("sf0.1"), "movie_ratings")


def test_prediction_beats_movie_mean(spark, movie_ratings, tmp_path):
    model_path = str(tmp_path / "model")
    pred = recommend.rating_prediction(movie_ratings, model_path=model_path)
    usable = movie_ratings.where(F.col("rating").between(1, 5))
    train = usable.where(~recommend.is_test_row())
    test = usable.where(recommend.is_test_row())
    assert pred.count() == test.count()
    assert pred.where(~F.col("prediction").between(1, 5) | F.isnan("prediction") | F.isnull("prediction")).isEmpty()
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("mean"))
    seen = (
        pred.join(means, "movie_id")
        .join(train.select("customer_id").distinct(), "customer_id", "left_semi")
    )
    row = seen.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("mean") - F.col("rating")) ** 2)).alias("baseline"),
    ).first()
    assert row["model"] <= 0.97 * row["baseline"], tuple(row)
    loaded = recommend.RatingModel.load(spark, model_path)
    again = loaded.predict(test.select("customer_id", "movie_id").limit(50))
    assert again.where(F.col("prediction").isNull()).count() == 0
    assert os.path.isdir(os.path.join(model_path, "factors"))


def test_recommendations_are_unrated_catalogue_movies(spark):
    folder = scale_folder("sf0.01")
    ratings = read_table(spark, folder, "movie_ratings")
    movies = read_table(spark, folder, "movies")
    recs = recommend.movie_recommendations(ratings, movies).cache()
    rated = ratings.select("customer_id", "movie_id").distinct()
    assert recs.join(rated, ["customer_id", "movie_id"], "left_semi").count() == 0
    assert recs.join(movies, "movie_id", "left_anti").count() == 0
    per = recs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("r"))
    assert per.where((F.col("n") != 10) | (F.col("r") != 10)).count() == 0
    assert not math.isnan(recs.agg(F.sum("score")).first()[0])


def test_customers_without_usable_ratings_get_the_best_means(spark):
    """Customer 9 rated movies 1 and 2 out of range, so the next best means are left; ties go to the smaller id."""
    rows = [(c, m, float(r)) for c in (1, 2, 3) for m, r in ((1, 5), (2, 5), (3, 4), (4, 4), (5, 1))]
    ratings = spark.createDataFrame([*rows, (9, 1, 0.0), (9, 2, None), (9, 1, 99.0)], "customer_id long, movie_id long, rating double")
    movies = spark.createDataFrame([(m,) for m in range(1, 7)], "movie_id long")
    got = recommend.movie_recommendations(ratings, movies, k=3).where("customer_id = 9").orderBy("rank").collect()
    assert [(r.rank, r.movie_id) for r in got] == [(1, 3), (2, 4), (3, 6)]
    assert got[2].score == 3.0


FAR = 5_000_000_000  # ids above this need 64 bits


def _far_ratings(spark):
    # Made-up ratings.
    rows = [(c + FAR, m + FAR, float(1 + (c * m) % 5)) for c in range(1, 31) for m in range(1, 21) if (c + 3 * m) % 4]
    return spark.createDataFrame(rows, "customer_id long, movie_id long, rating double")


def test_prediction_takes_ids_beyond_32_bits(spark):
    ratings = _far_ratings(spark)
    predicted = recommend.rating_prediction(ratings).collect()
    assert len(predicted) == ratings.where(recommend.is_test_row()).count()
    assert all(1 <= r.prediction <= 5 for r in predicted)


def test_recommendations_take_ids_beyond_32_bits(spark):
    ratings = _far_ratings(spark)
    found = recommend.movie_recommendations(ratings, ratings.select("movie_id").distinct(), k=3).collect()
    rated = {(r.customer_id, r.movie_id) for r in ratings.collect()}
    assert len(found) == 30 * 3
    assert all(r.movie_id > FAR and (r.customer_id, r.movie_id) not in rated for r in found)


def test_few_candidates_are_made_for_busy_customers(spark):
    """Made-up tastes: customer 1 likes movies of small numbers and has rated all but the last 12 of 100."""
    factors = lambda rows: spark.createDataFrame(rows, "id int, features array<float>")
    model = SimpleNamespace(
        userFactors=factors([(1, [1.0, 0.0]), (2, [0.0, 1.0])]),
        itemFactors=factors([(m, [float(-m), float(m)]) for m in range(100)]),
    )
    listed = spark.createDataFrame([(1, m) for m in range(88)] + [(2, 99), (2, 99)], "customer_no int, movie_no int")
    for block_size, most in ((1000, 6), (30, 30)):
        rows = recommend.best_unrated(model, listed, 3, block_size).collect()
        assert len(rows) <= most
        best = {c: sorted((-r.score, r.movie_no) for r in rows if r.customer_no == c)[:3] for c in (1, 2)}
        assert best == {1: [(88, 88), (89, 89), (90, 90)], 2: [(-98, 98), (-97, 97), (-96, 96)]}

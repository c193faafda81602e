"""Rating prediction and recommendations: a bias model plus ALS factors.

The model predicts ``mu + b_movie + b_customer + x_customer . y_movie``:

* ``mu`` is the mean training rating;
* ``b_movie`` and ``b_customer`` are shrunk mean residuals (a sum divided by
  ``count + shrinkage``), computed with two grouped aggregations;
* the factors come from Spark ML's alternating least squares fitted to what
  the biases leave unexplained.

Everything is distributed: biases are aggregates and ALS is blocked by
Spark ML.  ALS takes 32-bit ids only, so where larger ones occur, customers and
movies are numbered for it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kudos.operators.common import join_small
from kudos.operators.prefix import exclusive_prefix
from kudos.session import cut_lineage

MIN_RATING = 1.0
MAX_RATING = 5.0


@dataclass
class RatingModel:
    """A fitted model; ``save``/``load`` keep it for scoring new pairs later."""

    mu: float
    movie_bias: DataFrame  # movie_id, b_movie, movie_no
    customer_bias: DataFrame  # customer_id, b_customer, customer_no
    factors: ALSModel | None

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` (within 1..5) to rows holding customer_id and movie_id."""
        scored = pairs.join(self.movie_bias, "movie_id", "left").join(
            self.customer_bias, "customer_id", "left"
        )
        raw = (
            F.lit(self.mu)
            + F.coalesce("b_movie", F.lit(0.0))
            + F.coalesce("b_customer", F.lit(0.0))
        )
        if self.factors is not None:
            known = F.col("movie_no").isNotNull() & F.col("customer_no").isNotNull()
            numbered = scored.withColumn("known", known).fillna(0, ["movie_no", "customer_no"])
            scored = self.factors.transform(numbered)
            raw = raw + F.when(F.col("known") & ~F.isnan("als"), F.col("als")).otherwise(F.lit(0.0))
        out = scored.withColumn(
            "prediction", F.least(F.lit(MAX_RATING), F.greatest(F.lit(MIN_RATING), raw))
        )
        return out.drop("b_movie", "b_customer", "movie_no", "customer_no", "known", "als")

    def save(self, path: str) -> None:
        spark = self.movie_bias.sparkSession
        root = path.rstrip("/")
        spark.createDataFrame([(self.mu,)], "mu double").write.mode("overwrite").parquet(
            f"{root}/mean"
        )
        self.movie_bias.write.mode("overwrite").parquet(f"{root}/movie_bias")
        self.customer_bias.write.mode("overwrite").parquet(f"{root}/customer_bias")
        if self.factors is not None:
            self.factors.write().overwrite().save(f"{root}/factors")

    @staticmethod
    def load(spark: SparkSession, path: str, with_factors: bool = True) -> "RatingModel":
        root = path.rstrip("/")
        mu = spark.read.parquet(f"{root}/mean").first()["mu"]
        factors = ALSModel.load(f"{root}/factors") if with_factors else None
        return RatingModel(
            mu,
            spark.read.parquet(f"{root}/movie_bias"),
            spark.read.parquet(f"{root}/customer_bias"),
            factors,
        )


def numbered(facts: DataFrame, id_col: str, number: str) -> DataFrame:
    """``facts``, one row per id, with a 32-bit ``number`` of each id in the order of the ids.

    It is the id itself where all ids fit.
    """
    facts = cut_lineage(facts)
    low, high = facts.agg(F.min(id_col), F.max(id_col)).first()
    if low is None or (low >= -(2**31) and high < 2**31):
        return facts.withColumn(number, F.col(id_col).cast("int"))
    counted = exclusive_prefix(facts.withColumn("one", F.lit(1)), id_col, "one")
    return cut_lineage(counted.select(*facts.columns, F.col("prefix").cast("int").alias(number)))


def fit_rating_model(
    train: DataFrame,
    shrinkage: float = 5.0,
    rank: int = 8,
    reg: float = 0.3,
    iterations: int = 10,
    seed: int = 7,
    use_factors: bool = True,
) -> RatingModel:
    """Fit biases and residual factors on rows (customer_id, movie_id, rating)."""
    train = train.select("customer_id", "movie_id", "rating")
    mu = train.agg(F.avg("rating")).first()[0]
    movie_bias = train.groupBy("movie_id").agg(
        (F.sum(F.col("rating") - F.lit(mu)) / (F.count(F.lit(1)) + F.lit(shrinkage))).alias(
            "b_movie"
        )
    )
    movie_bias = numbered(movie_bias, "movie_id", "movie_no")
    with_movie = train.join(movie_bias, "movie_id")
    customer_bias = with_movie.groupBy("customer_id").agg(
        (
            F.sum(F.col("rating") - F.lit(mu) - F.col("b_movie"))
            / (F.count(F.lit(1)) + F.lit(shrinkage))
        ).alias("b_customer")
    )
    customer_bias = numbered(customer_bias, "customer_id", "customer_no")
    factors = None
    if use_factors:
        residual = with_movie.join(customer_bias, "customer_id").select(
            "customer_no",
            "movie_no",
            (F.col("rating") - F.lit(mu) - F.col("b_movie") - F.col("b_customer")).alias(
                "residual"
            ),
        )
        als = ALS(
            userCol="customer_no",
            itemCol="movie_no",
            ratingCol="residual",
            rank=rank,
            regParam=reg,
            maxIter=iterations,
            seed=seed,
            coldStartStrategy="nan",
            nonnegative=False,
        )
        factors = als.setPredictionCol("als").fit(residual)
    return RatingModel(mu, movie_bias, customer_bias, factors)


def in_rating_range(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating").between(MIN_RATING, MAX_RATING))


def is_test_row() -> F.Column:
    """Held-out rule: (customer_id + movie_id) mod 10 == 0, so a pair stays on one side."""
    return F.pmod(F.col("customer_id") + F.col("movie_id"), F.lit(10)) == 0


def rating_prediction(
    ratings: DataFrame, model_path: str | None = None, **fit_options
) -> DataFrame:
    """Fit on training rows, predict every held-out row (repeats included)."""
    usable = in_rating_range(ratings).select("customer_id", "movie_id", "rating")
    model = fit_rating_model(usable.where(~is_test_row()), **fit_options)
    if model_path:
        model.save(model_path)
    test = usable.where(is_test_row())
    return model.predict(test).select("customer_id", "movie_id", "rating", "prediction")


def movie_recommendations(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = 10,
    rank: int = 10,
    reg: float = 0.1,
    iterations: int = 10,
    seed: int = 7,
) -> DataFrame:
    """Top ``k`` catalogue movies per customer that the customer has not rated.

    ALS is fitted to the in-range ratings of catalogue movies and recommends by
    predicted rating.  Customers without a usable rating get the movies of the best mean.
    """
    catalog = numbered(
        movies.select("movie_id").where(F.col("movie_id").isNotNull()).distinct(), "movie_id", "movie_no"
    )
    customers = numbered(
        ratings.select("customer_id").where(F.col("customer_id").isNotNull()).distinct(), "customer_id", "customer_no"
    )
    listed = cut_lineage(
        ratings.join(catalog, "movie_id")
        .join(customers, "customer_id")
        .select("customer_id", "movie_id", "rating", "customer_no", "movie_no")
    )
    usable = in_rating_range(listed)
    model = ALS(
        userCol="customer_no",
        itemCol="movie_no",
        ratingCol="rating",
        rank=rank,
        regParam=reg,
        maxIter=iterations,
        seed=seed,
        coldStartStrategy="drop",
    ).setPredictionCol("score").fit(
        usable.select("customer_no", "movie_no", "rating")
    )
    rated = listed.select("customer_id", "movie_id").distinct()
    others = ratings.select("customer_id").distinct().join(usable.select("customer_id").distinct(), "customer_id", "left_anti")
    counts = others.join(rated, "customer_id", "left").groupBy("customer_id").agg(F.count("movie_id").alias("rated"))
    size = F.ceil(F.log2(F.col("rated") + 1)).cast("int").alias("size")
    popular = _popular_movies(cut_lineage(counts.select("customer_id", size)), usable, catalog, k)
    fresh = popular.join(rated, ["customer_id", "movie_id"], "left_anti").unionByName(
        best_unrated(model, listed, k)
        .join(customers, "customer_no")
        .join(catalog, "movie_no")
        .select("customer_id", "movie_id", "score")
    )
    w = Window.partitionBy("customer_id").orderBy(F.desc("score"), F.asc("movie_id"))
    return (
        fresh.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("customer_id", "rank", "movie_id", "score")
    )


def best_unrated(model: ALSModel, listed: DataFrame, k: int, block_size: int = 4096) -> DataFrame:
    """``(customer_no, movie_no, score)``: the ``k`` best-scored movies that each customer of ``model`` has not rated.

    Customers and movies meet in blocks.  Rated movies (the rows of ``listed``) are left
    out before the best are chosen, so a customer has about ``k`` rows per block of
    movies, however many they have rated.  Movies that tie with the last one are kept.
    """
    rated = listed.groupBy("customer_no").agg(F.collect_set("movie_no").alias("rated"))
    customers = model.userFactors.join(rated.withColumnRenamed("customer_no", "id"), "id")

    def blocks(facts: DataFrame, name: str) -> DataFrame:
        facts = cut_lineage(facts)
        n = max(1, math.ceil(facts.count() / block_size))
        lists = facts.groupBy(F.pmod(F.xxhash64("id"), F.lit(n))).agg(F.collect_list(F.struct(*facts.columns)).alias(name))
        return lists.select(name).repartition(n)

    meetings = blocks(customers, "customers").crossJoin(F.broadcast(blocks(model.itemFactors, "movies")))
    return meetings.mapInArrow(_best_of_blocks(k), "customer_no int, movie_no int, score float")


def _best_of_blocks(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def parts(block: pa.ListArray) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
        rows = block.flatten()
        ids, factors = rows.field("id").to_numpy(), rows.field("features").flatten().to_numpy()
        return ids, factors.reshape(len(ids), -1), rows

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            customers, tastes, rows = parts(row.column("customers"))
            movies, traits, _ = parts(row.column("movies"))
            scores = tastes @ traits.T
            rated = rows.field("rated")
            who, what = np.repeat(np.arange(len(customers)), rated.value_lengths().to_numpy()), rated.flatten().to_numpy()
            order = np.argsort(movies)
            at = order[np.minimum(np.searchsorted(movies, what, sorter=order), len(movies) - 1)]
            here = movies[at] == what
            scores[who[here], at[here]] = -np.inf
            last = max(0, len(movies) - k)
            least = np.partition(scores, last, axis=1)[:, last]
            # The last digits of a product of matrices vary with its size, so those of the rows kept are added up in order.
            who, what = np.nonzero((scores >= least[:, None] - 1e-5 * np.abs(least[:, None])) & (scores > -np.inf))
            exact = np.cumsum(tastes[who] * traits[what], axis=1)[:, -1]
            yield pa.RecordBatch.from_arrays([customers[who], movies[what], exact], ["customer_no", "movie_no", "score"])

    return best


def _popular_movies(users: DataFrame, usable: DataFrame, catalog: DataFrame, k: int) -> DataFrame:
    """The movies of the best mean for each of ``users``, enough that ``k`` unrated ones remain.

    Means are shrunk towards 3 stars, so that a single vote does not win.
    """
    mean = ((F.sum("rating") + 30) / (F.count("rating") + 10)).cast("float")
    scores = (
        catalog.join(usable.select("movie_id", "rating"), "movie_id", "left")
        .groupBy("movie_id", "movie_no")
        .agg(F.coalesce(mean, F.lit(3.0).cast("float")).alias("score"))
    )
    # Scores from 1 to 5 are whole multiples of 2**-23, so this key sorts by falling score, then movie.
    falling = (F.lit(5.0) - F.col("score").cast("double")) * 2**23
    key = F.shiftleft(falling.cast("long"), 32) + F.col("movie_no") + 2**31
    ordered = exclusive_prefix(cut_lineage(scores.select("*", key.alias("key"), F.lit(1).alias("one"))), "key", "one")
    ranked = ordered.select("movie_id", "score", (F.col("prefix") + 1).alias("place"))
    places = F.sequence(F.lit(1).cast("long"), F.pow(F.lit(2), F.col("size")).cast("long") + k)
    wanted = users.select("customer_id", F.explode(places).alias("place"))
    return join_small(wanted, ranked, "place").select("customer_id", "movie_id", "score")

"""Rating aggregates over typed rating rows (``movie_ratings`` schema).

Rows with a null rating take no part.  Means per movie are exact quotients of a
sum and a count computed by one partial + final hash aggregate, so the result
never depends on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kudos.functions.exact import exact_sums, exact_total, rounded_mean
from kudos.operators.common import join_small

# Largest catalogue that is broadcast to rating rows without a shuffle.
CATALOG_BROADCAST_ROWS = 5_000_000


def counted(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating").isNotNull())


def rating_means(rows: DataFrame, rating: Column | None = None, written: Column | None = None) -> DataFrame:
    """Per ``movie_id``: ``rating_count``, exact ``rating_sum`` and ``avg_rating``.

    ``avg_rating`` is the exact quotient rounded half up to two decimals.  ``written``
    is the text of the ratings, if they come from text.  ``rows`` may be a stream.
    """
    units, rough = exact_sums(F.col("rating") if rating is None else rating, written)
    sums = rows.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"), units.alias("units"), rough.alias("rough")
    )
    parts = F.col("units"), F.col("rough")
    return sums.select(
        "movie_id",
        "rating_count",
        exact_total(*parts).alias("rating_sum"),
        rounded_mean(*parts, F.col("rating_count")).alias("avg_rating"),
    )


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: rating count, rating sum and their unrounded quotient."""
    return rating_means(counted(ratings)).select(
        "movie_id", "rating_count", "rating_sum", (F.col("rating_sum") / F.col("rating_count")).alias("mean_rating")
    )


def movie_average(ratings: DataFrame) -> DataFrame:
    """True mean rating per movie, rounded half up to two decimals."""
    return rating_means(counted(ratings)).select("movie_id", "avg_rating")


def top_movies(ratings: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best movies by rounded mean, ties to the smaller id, ranked 1..k."""
    order = [F.desc("avg_rating"), F.asc("movie_id")]
    best = movie_average(ratings).orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "movie_id", "avg_rating"
    )


def top_movies_titled(
    ratings: DataFrame, movies: DataFrame, k: int = 10, min_count: int = 1
) -> DataFrame:
    """The ``k`` best catalogue movies with title, release year and rating count."""
    catalog = movies.select("movie_id", "title", "release_year")
    known = join_small(
        counted(ratings), catalog.select("movie_id"), "movie_id", "left_semi", max_rows=CATALOG_BROADCAST_ROWS
    )
    stats = rating_means(known).where(F.col("rating_count") >= min_count)
    order = [F.desc("avg_rating"), F.asc("movie_id")]
    best = stats.orderBy(*order).limit(k)
    return (
        best.join(catalog, "movie_id")
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        .select("rank", "movie_id", "title", "release_year", "rating_count", "avg_rating")
    )


def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    """How many rows gave each movie each rating value."""
    return counted(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))


def customer_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per customer: ratings, distinct movies, mean rating, first and last day."""
    return (
        counted(ratings)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.count_distinct("movie_id").alias("movies"),
            F.avg("rating").alias("mean_rating"),
            F.min("rated_on").alias("first_day"),
            F.max("rated_on").alias("last_day"),
        )
    )


def _latest_key() -> F.Column:
    """Ordering of a customer's ratings of one movie: later day wins, a null
    day loses to any day, and ties go to the larger rating."""
    return F.struct(
        F.col("rated_on").isNotNull().alias("has_day"),
        F.col("rated_on").alias("day"),
        F.col("rating").alias("rating"),
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each customer's current rating of each movie (a max aggregate, order free)."""
    best = (
        counted(ratings)
        .groupBy("customer_id", "movie_id")
        .agg(F.max(_latest_key()).alias("best"))
    )
    return best.select(
        "customer_id",
        "movie_id",
        F.col("best.rating").alias("rating"),
        F.col("best.day").alias("rated_on"),
    )


def movie_average_latest(ratings: DataFrame) -> DataFrame:
    """Mean per movie counting only each customer's current rating of it."""
    return rating_means(latest_ratings(ratings)).select(
        "movie_id", F.col("rating_count").alias("customers"), "avg_rating"
    )


def movie_monthly_average(ratings: DataFrame) -> DataFrame:
    """Rating count and mean per movie per calendar month of the rating day."""
    return (
        counted(ratings)
        .where(F.col("rated_on").isNotNull())
        .groupBy("movie_id", F.trunc("rated_on", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
    )


def movie_rating_trend(ratings: DataFrame) -> DataFrame:
    """Rating count and mean rating per movie per calendar year of the rating day."""
    return (
        counted(ratings)
        .where(F.col("rated_on").isNotNull())
        .groupBy("movie_id", F.year("rated_on").alias("year"))
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
    )


def movie_median_rating(ratings: DataFrame) -> DataFrame:
    """Exact median rating per movie.

    Rows are first reduced to a per-(movie, rating value) histogram, so the
    window that accumulates counts holds one row per distinct rating value of
    a movie, never one row per rating.
    """
    hist = movie_rating_histogram(ratings)
    by_movie = Window.partitionBy("movie_id")
    upto = by_movie.orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.select(
        "movie_id",
        "rating",
        (F.sum("n").over(upto) - F.col("n")).alias("before"),
        F.sum("n").over(upto).alias("through"),
        F.sum("n").over(by_movie).alias("total"),
    )
    lo = F.floor((F.col("total") + 1) / 2)
    hi = F.floor(F.col("total") / 2) + 1

    def covers(pos: F.Column) -> F.Column:
        return (F.col("before") < pos) & (pos <= F.col("through"))

    return (
        cum.groupBy("movie_id")
        .agg(
            F.first("total").alias("ratings"),
            F.max(F.when(covers(lo), F.col("rating"))).alias("v_lo"),
            F.max(F.when(covers(hi), F.col("rating"))).alias("v_hi"),
        )
        .select("movie_id", "ratings", ((F.col("v_lo") + F.col("v_hi")) / 2).alias("median_rating"))
    )


def decade_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings, distinct movies and mean rating by release decade of the movie."""
    catalog = movies.select(
        "movie_id", (F.floor(F.col("release_year") / 10) * 10).cast("int").alias("decade")
    )
    rated = join_small(counted(ratings), catalog, "movie_id", max_rows=CATALOG_BROADCAST_ROWS)
    return rated.groupBy("decade").agg(
        F.count_distinct("movie_id").alias("movies"),
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
    )

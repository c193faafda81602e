"""Checks of typed rating rows against the rating domain and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudos.operators.common import join_small
from kudos.operators.ratings import CATALOG_BROADCAST_ROWS

RATING_COLUMNS = ("movie_id", "customer_id", "rating", "rated_on")


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating rows (null ratings and repeats included) whose movie is not in the catalogue."""
    return join_small(
        ratings.select(*RATING_COLUMNS),
        movies.select("movie_id").distinct(),
        "movie_id",
        "left_anti",
        max_rows=CATALOG_BROADCAST_ROWS,
    ).select(*RATING_COLUMNS)


def validate_movie_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows breaking the rating domain, with the first failing check.

    Checks in order: ``null_rating``, ``out_of_range`` (outside 1..5),
    ``not_half_step`` (rating * 2 not whole), ``unknown_movie``, ``null_day``.
    """
    known = movies.select("movie_id").distinct().withColumn("known", F.lit(True))
    flagged = join_small(
        ratings.select(*RATING_COLUMNS), known, "movie_id", "left",
        max_rows=CATALOG_BROADCAST_ROWS,
    )
    r = F.col("rating")
    reason = (
        F.when(r.isNull(), F.lit("null_rating"))
        .when((r < 1) | (r > 5), F.lit("out_of_range"))
        .when(r * 2 != F.floor(r * 2), F.lit("not_half_step"))
        .when(F.col("known").isNull(), F.lit("unknown_movie"))
        .when(F.col("rated_on").isNull(), F.lit("null_day"))
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*RATING_COLUMNS, "reason")
    )

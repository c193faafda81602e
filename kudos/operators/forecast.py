"""How often each known image will be posted in the coming year."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudos.session import cut_lineage

NEW_YEAR_2024 = 1_704_067_200
YEAR = 31_536_000
FEATURES = ("level", "late_level", "known_for")


def photo_history(posts: DataFrame, until: int, span: int) -> DataFrame:
    """Per photo posted before ``until``: ``past_posts`` and the features of the forecast.

    These are the logarithms of the numbers of posts, in all and in the last half of
    the ``span`` seconds before ``until``, and the part of the span since the first post.
    """
    late = F.count(F.when(F.col("unix_time") >= until - span // 2, 1))
    known_for = F.least(F.lit(1.0), (until - F.greatest(F.min("unix_time"), F.lit(until - span))) / span)
    return posts.where(F.col("unix_time") < until).groupBy("photo_id").agg(
        F.count(F.lit(1)).alias("past_posts"),
        F.log1p(F.count(F.lit(1)).cast("double")).alias("level"),
        F.log1p(late.cast("double")).alias("late_level"),
        known_for.alias("known_for"),
    )


def photo_post_forecast(posts: DataFrame, new_from: int = NEW_YEAR_2024, years: int = 2) -> DataFrame:
    """``photo_id, past_posts, posts, prediction`` per photo posted before ``new_from``.

    ``prediction`` is the expected number of posts in the year from ``new_from`` on and
    ``posts`` is the number there was.  The model learns from the past alone: from the
    first two thirds of the last ``years`` years it forecasts the last third, half as
    long, as the coming year is half of two.  Without any such history, half of the
    past posts are expected.  Rows without a time take no part.
    """
    timed = posts.where(F.col("unix_time").isNotNull()).select("photo_id", "unix_time")
    span = years * YEAR
    split = new_from - span // (years + 1)

    def later(start: int, end: int | None) -> DataFrame:
        known = timed.where(F.col("unix_time") >= start)
        known = known.where(F.col("unix_time") < end) if end else known
        return known.groupBy("photo_id").agg(F.count(F.lit(1)).alias("posts"))

    def with_posts(history: DataFrame, counts: DataFrame) -> DataFrame:
        return history.join(counts, "photo_id", "left").fillna(0, ["posts"])

    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    learning = photo_history(timed, split, split - (new_from - span))
    learning = cut_lineage(with_posts(learning, later(split, new_from)).withColumn("target", F.log1p("posts")))
    history = with_posts(photo_history(timed, new_from, span), later(new_from, None))
    if learning.isEmpty():
        return history.select("photo_id", "past_posts", "posts", (F.col("past_posts") / years).alias("prediction"))
    model = LinearRegression(labelCol="target", regParam=0.001).fit(vector.transform(learning))
    return model.transform(vector.transform(history)).select(
        "photo_id", "past_posts", "posts", F.greatest(F.lit(0.0), F.expm1("prediction")).alias("prediction")
    )

"""Waves of posts: when an image went around, how long and with how much impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kudos.operators.engagement import scored

WEEK = 604_800


def photo_waves(posts: DataFrame, max_gap: int = WEEK) -> DataFrame:
    """Split each photo's posts into waves, which end where no post follows within ``max_gap`` seconds.

    Returns ``photo_id, wave, first_time, last_time, posts, impact``, with waves
    numbered by time.  Rows need a time and all counters.

    Posts in the same ``max_gap`` seconds of the calendar are always in one wave.
    They are added up first, so the window over a photo has one row for every such
    stretch of time and not one for every post.
    """
    stretch = F.call_function("div", F.col("unix_time"), F.lit(max(max_gap, 1)))
    # Whole division rounds towards zero; the sign keeps the two stretches around zero apart.
    stretches = (
        scored(posts)
        .where(F.col("unix_time").isNotNull())
        .groupBy("photo_id", stretch.alias("stretch"), (F.col("unix_time") < 0).alias("early"))
        .agg(
            F.min("unix_time").alias("first_time"),
            F.max("unix_time").alias("last_time"),
            F.count(F.lit(1)).alias("posts"),
            F.sum("impact").alias("impact"),
        )
    )
    in_order = Window.partitionBy("photo_id").orderBy("first_time")
    # A gap too long for a 64-bit number is null.
    gap = F.try_subtract(F.col("first_time"), F.lag("last_time").over(in_order))
    opens = F.when(gap <= max_gap, 0).otherwise(1)
    numbered = stretches.withColumn("opens", opens).withColumn("wave", F.sum("opens").over(in_order))
    return numbered.groupBy("photo_id", "wave").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("posts").alias("posts"),
        F.sum("impact").alias("impact"),
    )

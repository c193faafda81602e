"""Engagement totals over typed post rows (``photo_posts`` schema).

A submission's impact is upvotes + downvotes + comments (see
:func:`kudos.functions.impact`).  Rows with a null counter take no part in
totals; repeated rows count every time.  Every aggregate here is a hash
aggregate with a map-side partial step, so a hot photo or board is reduced
inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kudos.functions.columns import (
    NEW_YORK,
    impact,
    local_date,
    local_hour,
    local_weekday,
    normalize_board,
)
from kudos.operators.common import join_per_key
from kudos.operators.prefix import exclusive_prefix


def scored(posts: DataFrame) -> DataFrame:
    """Posts whose three counters are present, with an ``impact`` column."""
    return posts.withColumn("impact", impact()).where(F.col("impact").isNotNull())


def post_impact(posts: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Every post row scored with impact (null if a counter is null) and local hour."""
    return posts.select(
        "photo_id",
        "unix_time",
        impact().alias("impact"),
        local_hour("unix_time", zone).alias("local_hour"),
    )


def photo_impact(posts: DataFrame) -> DataFrame:
    """Total impact per photo."""
    return scored(posts).groupBy("photo_id").agg(F.sum("impact").alias("impact"))


def sorted_photo_impact(posts: DataFrame) -> DataFrame:
    """Photo totals in ascending photo order (range-partitioned global sort)."""
    return photo_impact(posts).orderBy("photo_id")


def hour_impact(posts: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Total impact per local hour of day; hours without posts are absent."""
    return (
        scored(posts)
        .where(F.col("unix_time").isNotNull())
        .groupBy(local_hour("unix_time", zone).alias("hour"))
        .agg(F.sum("impact").alias("impact"))
    )


def top_photos(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` photos with the largest impact, ties to the smaller id, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most k rows per partition, so no task sees more than its own share.
    """
    best = photo_impact(posts).orderBy(F.desc("impact"), F.asc("photo_id")).limit(k)
    return rank_rows(best, [F.desc("impact"), F.asc("photo_id")]).select(
        "rank", "photo_id", "impact"
    )


def top_photo(posts: DataFrame) -> DataFrame:
    """The single photo with the most impact (ties to the smallest photo id)."""
    return (
        photo_impact(posts)
        .orderBy(F.desc("impact"), F.asc("photo_id"))
        .limit(1)
        .select("photo_id", "impact")
    )


def top_hour(posts: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """The local hour with the most impact (ties to the smaller hour)."""
    return hour_impact(posts, zone).orderBy(F.desc("impact"), F.asc("hour")).limit(1)


def rank_rows(df: DataFrame, order) -> DataFrame:
    """Number the rows of an already limited (k-row) result 1..k."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def dedup_posts(posts: DataFrame) -> DataFrame:
    """Distinct post rows; nulls compare equal and text is compared exactly."""
    return posts.select(
        "photo_id", "unix_time", "title", "board", "upvotes", "downvotes", "comments"
    ).distinct()


def photo_impact_dedup(posts: DataFrame) -> DataFrame:
    """Total impact per photo over distinct rows."""
    return photo_impact(dedup_posts(posts))


def board_impact(posts: DataFrame) -> DataFrame:
    """Posts and impact per normalized board (null boards form one group)."""
    return (
        scored(posts)
        .groupBy(normalize_board("board").alias("board"))
        .agg(F.count(F.lit(1)).alias("posts"), F.sum("impact").alias("impact"))
    )


def top_photos_per_board(posts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` photos with most impact within each normalized board.

    The filter on ``row_number() <= k`` lets Spark insert a partial
    group-limit before the shuffle, so a board with millions of photos sends
    only its local top ``k`` per task.
    """
    per_photo = (
        scored(posts)
        .where(F.col("board").isNotNull())
        .groupBy(normalize_board("board").alias("board"), "photo_id")
        .agg(F.sum("impact").alias("impact"))
    )
    w = Window.partitionBy("board").orderBy(F.desc("impact"), F.asc("photo_id"))
    return (
        per_photo.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("board", "rank", "photo_id", "impact")
    )


def photo_hour_impact(posts: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Total impact per photo and local hour of day."""
    return (
        scored(posts)
        .where(F.col("unix_time").isNotNull())
        .groupBy("photo_id", local_hour("unix_time", zone).alias("hour"))
        .agg(F.sum("impact").alias("impact"))
    )


def daily_impact(posts: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Posts and impact per local calendar day."""
    return (
        scored(posts)
        .where(F.col("unix_time").isNotNull())
        .groupBy(local_date("unix_time", zone).alias("day"))
        .agg(F.count(F.lit(1)).alias("posts"), F.sum("impact").alias("impact"))
    )


def weekday_hour_impact(posts: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Posts and impact on the local week grid (weekday 1 = Monday, hour 0-23)."""
    return (
        scored(posts)
        .where(F.col("unix_time").isNotNull())
        .groupBy(
            local_weekday("unix_time", zone).alias("weekday"),
            local_hour("unix_time", zone).alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("posts"), F.sum("impact").alias("impact"))
    )


def board_hour_impact(posts: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Posts and impact per normalized board and local hour of day."""
    return (
        scored(posts)
        .where(F.col("unix_time").isNotNull() & F.col("board").isNotNull())
        .groupBy(
            normalize_board("board").alias("board"),
            local_hour("unix_time", zone).alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("posts"), F.sum("impact").alias("impact"))
    )


def board_monthly_photos(posts: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Per normalized board and local calendar month: posts, distinct photos, impact.

    Rows need a board and a time; impact sums the rows whose counters are
    all present.  The distinct count is exact (a partial aggregate on
    (board, month, photo) first, so a hot board is spread over tasks).
    """
    month = F.trunc(local_date("unix_time", zone), "month")
    return (
        posts.where(F.col("board").isNotNull() & F.col("unix_time").isNotNull())
        .groupBy(normalize_board("board").alias("board"), month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_distinct("photo_id").alias("photos"),
            F.sum(impact()).alias("impact"),
        )
    )


def hour_impact_share(posts: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Each local hour's impact and its share of the total (null if the total is 0).

    The total is taken over the at most 24 hour rows, so the window without a
    partition key handles a bounded, tiny input.
    """
    hours = hour_impact(posts, zone)
    total = F.sum("impact").over(Window.partitionBy())
    return hours.select(
        "hour",
        "impact",
        F.when(total != 0, F.col("impact").cast("double") / total.cast("double")).alias("share"),
    )


def impact_rank(posts: DataFrame) -> DataFrame:
    """Dense rank of every photo by total impact, largest first.

    A photo's rank is 1 + the number of distinct totals above its own.  That
    count is an exclusive prefix count over the distinct totals in descending
    order, computed by :func:`exclusive_prefix` in bounded windows instead of
    one global window.
    """
    photos = photo_impact(posts)
    totals = photos.groupBy("impact").agg(F.count(F.lit(1)).alias("photos")).select(
        "impact",
        "photos",
        F.bitwise_not("impact").alias("desc_key"),
        F.lit(1).cast("long").alias("one"),
    )
    ranks = exclusive_prefix(totals, key="desc_key", value="one", how="sum").select(
        "impact", "photos", (F.col("prefix") + 1).alias("rank")
    )
    # Many photos share small totals, so the join back is split by hot value.
    return join_per_key(photos, ranks, "impact", "photos").select("photo_id", "impact", "rank")

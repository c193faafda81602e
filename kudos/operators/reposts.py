"""How images are resubmitted: first appearance, repeats, lags and decay.

One image may hold a large share of all rows, so nothing here uses a window
over all rows of a photo.  Per-photo facts are aggregates (partial and final
hash aggregation) joined back to rows, and "how many earlier submissions"
style questions are answered from a per-(photo, instant) table with
:func:`kudos.operators.prefix.exclusive_prefix`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudos.functions.columns import normalize_board
from kudos.operators.common import join_per_key
from kudos.operators.engagement import scored
from kudos.operators.prefix import exclusive_prefix


def photo_repost_stats(posts: DataFrame) -> DataFrame:
    """Per photo: submissions, distinct normalized boards, first/last time, span in days."""
    stats = posts.groupBy("photo_id").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_distinct(normalize_board("board")).alias("boards"),
        F.min("unix_time").alias("first_time"),
        F.max("unix_time").alias("last_time"),
    )
    return stats.withColumn(
        "span_days", (F.col("last_time") - F.col("first_time")).cast("double") / F.lit(86400.0)
    )


def original_posts(posts: DataFrame) -> DataFrame:
    """Each photo's earliest submission: time, board and title of that row.

    Ties on time go to the smallest board, then the smallest title (code point
    order, nulls last).  ``min`` over a struct is an ordinary partial
    aggregate, so a hot photo is reduced inside every task.
    """
    first = (
        posts.where(F.col("unix_time").isNotNull())
        .groupBy("photo_id")
        .agg(
            F.min(
                F.struct(
                    F.col("unix_time").alias("t"),
                    F.col("board").isNull().alias("board_null"),
                    F.col("board").alias("board"),
                    F.col("title").isNull().alias("title_null"),
                    F.col("title").alias("title"),
                )
            ).alias("first")
        )
    )
    return first.select(
        "photo_id",
        F.col("first.t").alias("unix_time"),
        F.col("first.board").alias("board"),
        F.col("first.title").alias("title"),
    )


def _per_instant(posts: DataFrame) -> DataFrame:
    """Counted rows per (photo, unix_time): number of rows and impact total."""
    return (
        scored(posts)
        .where(F.col("unix_time").isNotNull())
        .groupBy("photo_id", "unix_time")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("impact").alias("impact_sum"))
    )


def photo_running_impact(posts: DataFrame) -> DataFrame:
    """Every counted row with the photo's cumulative impact up to its instant.

    Rows of one photo at the same instant share the running total.
    """
    instants = exclusive_prefix(
        _per_instant(posts), key="unix_time", value="impact_sum", how="sum",
        partition_cols=["photo_id"],
    ).select(
        "photo_id", "unix_time", (F.col("prefix") + F.col("impact_sum")).alias("running_impact")
    )
    rows = scored(posts).where(F.col("unix_time").isNotNull()).select(
        "photo_id", "unix_time", "impact"
    )
    return rows.join(instants, ["photo_id", "unix_time"]).select(
        "photo_id", "unix_time", "impact", "running_impact"
    )


def repost_decay(posts: DataFrame) -> DataFrame:
    """Mean impact by submission number (1 + earlier counted rows of the photo)."""
    numbered = exclusive_prefix(
        _per_instant(posts), key="unix_time", value="rows", how="sum",
        partition_cols=["photo_id"],
    ).withColumn("submission_no", F.col("prefix") + 1)
    return (
        numbered.groupBy("submission_no")
        .agg(F.sum("rows").alias("posts"), F.sum("impact_sum").alias("total_impact"))
        .withColumn("mean_impact", F.col("total_impact").cast("double") / F.col("posts"))
    )


def repost_lag(posts: DataFrame) -> DataFrame:
    """Each resubmission with the seconds since its photo first appeared."""
    timed = posts.where(F.col("unix_time").isNotNull())
    first = timed.groupBy("photo_id").agg(
        F.min("unix_time").alias("first_time"), F.count(F.lit(1)).alias("rows")
    )
    return (
        join_per_key(timed, first, "photo_id", "rows")
        .where(F.col("unix_time") > F.col("first_time"))
        .select(
            "photo_id",
            "unix_time",
            (F.col("unix_time") - F.col("first_time")).alias("lag_seconds"),
            "board",
        )
    )

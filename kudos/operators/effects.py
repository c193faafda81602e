"""When and where to post: effects of hour and board, with the image held fixed.

The model is ``ln(1 + impact) = photo + hour + board``, fitted by least squares.
Photos are as many as the data has, so their effects are eliminated first: what
remains is one equation for each hour and board.  Their coefficients are sums over
photos, which Spark takes; only the small system is solved on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudos.functions.columns import NEW_YORK, local_hour, normalize_board
from kudos.operators.engagement import scored
from kudos.session import cut_lineage

# Hours and boards together; the system to solve has the square of it as entries.
MOST_LEVELS = 5000


def posting_effects(posts: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """``factor, value, posts, effect`` of every local hour and normalized board.

    Rows need a board, a time and all counters; an impact below 0 counts as 0.  Over
    all counted rows, the effects of hours average 0, and so do those of boards.
    """
    spark = posts.sparkSession
    counted = scored(posts).where(F.col("board").isNotNull() & F.col("unix_time").isNotNull())
    levels = {"hour": local_hour("unix_time", zone).cast("string"), "board": normalize_board("board")}
    y = F.log1p(F.greatest("impact", F.lit(0)).cast("double"))
    cells = cut_lineage(
        counted.groupBy("photo_id", *(value.alias(factor) for factor, value in levels.items())).agg(
            F.count(F.lit(1)).alias("n"), F.sum(y).alias("y")
        )
    )
    pair = F.array(*(F.struct(F.lit(factor).alias("factor"), F.col(factor).alias("value")) for factor in levels))
    by_level = cells.select("photo_id", "n", "y", F.explode(pair).alias("level"))
    totals = by_level.groupBy("level").agg(F.sum("n").alias("posts"), F.sum("y").alias("y")).orderBy("level").collect()
    schema = "factor string, value string, posts long, effect double"
    if not totals:
        return spark.createDataFrame([], schema)
    if len(totals) > MOST_LEVELS:
        raise ValueError(f"{len(totals)} hours and boards are more than the {MOST_LEVELS} that can be fitted at once")
    place = {row.level: i for i, row in enumerate(totals)}
    size = len(totals)
    matrix, right = np.zeros((size, size)), np.array([row.y for row in totals])
    for i, row in enumerate(totals):
        matrix[i, i] = row.posts
    for row in cells.groupBy("hour", "board").agg(F.sum("n").alias("n")).collect():
        hour, board = place["hour", row.hour], place["board", row.board]
        matrix[hour, board] += row.n
        matrix[board, hour] += row.n
    # What the photos' own effects explain; a photo has at most one entry for each level.
    photos = (
        by_level.groupBy("photo_id", "level")
        .agg(F.sum("n").alias("n"), F.sum("y").alias("y"))
        .groupBy("photo_id")
        .agg((F.sum("n") / len(levels)).alias("all_n"), (F.sum("y") / len(levels)).alias("all_y"), F.collect_list(F.struct("level", "n")).alias("held"))
    )
    one = photos.select("all_n", "all_y", "held", F.explode("held").alias("a"))
    for row in one.groupBy("a.level").agg(F.sum(F.col("a.n") * F.col("all_y") / F.col("all_n")).alias("y")).collect():
        right[place[row.level]] -= row.y
    two = one.select("all_n", "a", F.explode("held").alias("b"))
    shared = F.sum(F.col("a.n") * F.col("b.n") / F.col("all_n")).alias("n")
    for row in two.groupBy(F.col("a.level").alias("a"), F.col("b.level").alias("b")).agg(shared).collect():
        matrix[place[row.a], place[row.b]] -= row.n
    effect = np.linalg.lstsq(matrix, right, rcond=1e-10)[0]
    posted = np.array([row.posts for row in totals])
    factor = np.array([row.level.factor for row in totals])
    for name in levels:
        effect[factor == name] -= np.average(effect[factor == name], weights=posted[factor == name])
    rows = [(*row.level, row.posts, float(value)) for row, value in zip(totals, effect)]
    return spark.createDataFrame(rows, schema)

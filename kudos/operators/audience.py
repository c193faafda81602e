"""What drives the impact of a post: its image, its title words and its time on each board."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kudos.functions.columns import normalize_board
from kudos.operators.common import join_per_key
from kudos.operators.engagement import scored
from kudos.operators.pairs import group_pairs
from kudos.session import cut_lineage

WORD = r"[\p{L}\p{M}\p{N}]+"
NEW_FROM = 1_704_067_200  # 2024-01-01 UTC


def title_word_lift(posts: DataFrame) -> DataFrame:
    """Per title word, the mean impact of its posts against what their images usually have.

    Words are runs of letters, marks and digits of the lower-cased title.  Rows are
    summed up per image and word first, so the usual impact of an image is joined
    to its words and not to its posts.
    """
    counted = scored(posts)
    usual = counted.groupBy("photo_id").agg(F.avg("impact").alias("usual"), F.count(F.lit(1)).alias("photo_posts"))
    title_words = F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(WORD), F.lit(0)))
    words = (
        counted.select("photo_id", "impact", F.explode(title_words).alias("word"))
        .groupBy("photo_id", "word")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("impact").alias("total"))
    )
    sums = join_per_key(words, usual, "photo_id", "photo_posts").groupBy("word").agg(
        F.sum("n").alias("posts"), F.sum("total").alias("total"), F.sum(F.col("n") * F.col("usual")).alias("usual")
    )
    return sums.select(
        "word",
        "posts",
        (F.col("total") / F.col("posts")).alias("mean_impact"),
        (F.col("usual") / F.col("posts")).alias("expected_impact"),
        F.when(F.col("usual") != 0, F.col("total") / F.col("usual")).alias("lift"),
    )


def board_image_flow(posts: DataFrame) -> DataFrame:
    """Images per ordered pair of boards that reached ``from_board`` before ``to_board``.

    An image reaches a board with its first post there.  Pairs are made from one row
    per image and board, and an image on very many boards is split among tasks.
    """
    reached = (
        posts.where(F.col("board").isNotNull() & F.col("unix_time").isNotNull())
        .groupBy("photo_id", normalize_board("board").alias("board"))
        .agg(F.min("unix_time").alias("reached"))
    )
    # Of two visits of an image, ``src`` is the earlier one.
    visits = cut_lineage(reached.select("photo_id", F.struct("reached", "board").alias("visit")))
    return (
        group_pairs(visits, ["photo_id"], "visit")
        .where("src.reached < dst.reached")
        .groupBy(F.col("src.board").alias("from_board"), F.col("dst.board").alias("to_board"))
        .agg(F.count(F.lit(1)).alias("images"))
    )


def fit_impact_model(posts: DataFrame, path: str, shrinkage: float = 20.0) -> None:
    """Learn the impact to expect of each image from ``posts`` and save it at ``path``.

    Impacts are averaged as ``ln(1 + impact)``.  The mean of an image is drawn to the
    overall mean as if it had ``shrinkage`` more posts of that; the row without a
    photo id holds the overall mean, which stands for images not seen yet.
    """
    known = scored(posts).select("photo_id", F.log1p(F.greatest("impact", F.lit(0))).alias("value"))
    sums = cut_lineage(known.groupBy("photo_id").agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("posts")))
    mean = sums.agg(F.sum("total") / F.sum("posts")).first()[0] or 0.0
    expected = (F.col("total") + shrinkage * mean) / (F.col("posts") + shrinkage)
    overall = posts.sparkSession.createDataFrame([(None, 0, mean)], "photo_id long, posts long, expected double")
    sums.select("photo_id", "posts", expected.alias("expected")).unionByName(overall).write.parquet(path)


def predict_impact(spark: SparkSession, posts: DataFrame, path: str) -> DataFrame:
    """``posts`` with a ``prediction`` of their impact by the model saved at ``path``."""
    model = spark.read.parquet(path)
    mean = model.where(F.col("photo_id").isNull()).first()["expected"]
    images = model.where(F.col("photo_id").isNotNull())
    rows = join_per_key(posts, images, "photo_id", "posts", how="left")
    return rows.withColumn("prediction", F.expm1(F.coalesce("expected", F.lit(mean)))).drop("posts", "expected")


def post_impact_prediction(posts: DataFrame, model_path: str, new_from: int = NEW_FROM) -> DataFrame:
    """Learn from the posts before ``new_from`` and predict the impact of the later ones.

    Posts without a time or a counter take no part.
    """
    dated = scored(posts).where(F.col("unix_time").isNotNull())
    fit_impact_model(dated.where(F.col("unix_time") < new_from), model_path)
    new = dated.where(F.col("unix_time") >= new_from).select("photo_id", "unix_time", "impact")
    return predict_impact(posts.sparkSession, new, model_path)

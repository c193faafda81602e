"""Impact prediction beats the overall mean, and small cases of words, boards and neighbours."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kudos.operators import audience
from kudos.sources.tables import read_table
from tests.conftest import scale_folder

POST = "photo_id long, unix_time long, title string, board string, upvotes long, downvotes long, comments long"


def test_prediction_beats_overall_mean(spark, tmp_path):
    posts = read_table(spark, scale_folder("sf0.01"), "photo_posts")
    predicted = audience.post_impact_prediction(posts, str(tmp_path / "model")).cache()
    log = lambda c: F.log1p(F.greatest(F.col(c), F.lit(0)))
    dated = audience.scored(posts).where("unix_time IS NOT NULL")
    new = F.col("unix_time") >= audience.NEW_FROM
    mean = dated.where(~new).agg(F.avg(log("impact"))).first()[0]
    assert predicted.count() == dated.where(new).count()
    assert predicted.where("prediction IS NULL OR isnan(prediction) OR prediction < 0").isEmpty()
    model, constant = predicted.agg(
        F.sqrt(F.avg((log("impact") - log("prediction")) ** 2)), F.sqrt(F.avg((log("impact") - mean) ** 2))
    ).first()
    assert model <= 0.97 * constant


def test_new_images_get_the_overall_mean(spark, tmp_path):
    rows = [(1, 10, None, None, 7, 0, 0), (2, audience.NEW_FROM, "x", "b", 1, 1, 1), (2, None, "x", "b", 1, 1, 1)]
    got = audience.post_impact_prediction(spark.createDataFrame(rows, POST), str(tmp_path / "model")).collect()
    assert [(r.photo_id, r.impact, round(r.prediction, 6)) for r in got] == [(2, 3, 7.0)]


def test_title_words_are_compared_with_their_images(spark):
    rows = [
        (1, 0, "Cat, cat: ÉTÉ 2", "a", 6, 0, 0),
        (1, 0, None, "a", 2, 0, 0),
        (2, 0, "cat", "a", 0, 0, 0),
        (2, 0, "cat", "a", None, 0, 0),
        (3, 0, "zero", "a", 0, 0, 0),
    ]
    got = {r.word: tuple(r)[1:] for r in audience.title_word_lift(spark.createDataFrame(rows, POST)).collect()}
    assert got == {
        "cat": (2, 3.0, 2.0, 1.5), "été": (1, 6.0, 4.0, 1.5), "2": (1, 6.0, 4.0, 1.5), "zero": (1, 0.0, 0.0, None),
    }


def test_images_flow_from_the_board_they_reached_first(spark):
    rows = [(1, 5, "", " A ", 0, 0, 0), (1, 3, "", "b", 0, 0, 0), (1, 4, "", "a", 0, 0, 0), (1, 4, "", "c", 0, 0, 0),
            (2, 0, "", "a", 0, 0, 0), (2, 9, "", "B", 0, 0, 0), (2, None, "", "c", 0, 0, 0), (2, 1, "", None, 0, 0, 0)]
    got = audience.board_image_flow(spark.createDataFrame(rows, POST)).collect()
    assert sorted(map(tuple, got)) == [("a", "b", 1), ("b", "a", 1), ("b", "c", 1)]


def test_flow_of_an_image_on_very_many_boards(spark):
    """One image reaches 1,500 boards, one after the other but for the last two."""
    rows = [(1, min(i, 1498), "", f"b{i}", 0, 0, 0) for i in range(1500)] + [(2, i, "", f"b{i}", 0, 0, 0) for i in range(2)]
    got = audience.board_image_flow(spark.createDataFrame(rows, POST))
    assert got.agg(F.count("*"), F.sum("images")).first() == (1500 * 1499 // 2 - 1, 1500 * 1499 // 2)
    assert got.where("from_board = 'b0' AND to_board = 'b1'").first().images == 2

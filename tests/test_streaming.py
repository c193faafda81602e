"""Streaming jobs: batch boundaries, stop/restart and replays change nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kudos.operators import engagement, ratings
from kudos.sources import ingest as ing
from kudos.sources.tables import read_table
from kudos.streaming import jobs as sj
from kudos.streaming.sinks import MergedTable, write_batch
from tests.compare import assert_same_rows
from tests.conftest import scale_folder


def _land(df, folder: str, parts: int) -> None:
    """Split a table into ``parts`` files landing in ``folder``."""
    df.repartition(parts).write.parquet(folder)


def _run_in_two_sessions(start, source_df, landing, out, ckpt):
    """Land half of the rows, run and stop; land the rest, restart on the same checkpoint."""
    spark = source_df.sparkSession
    first, second = source_df.randomSplit([1.0, 1.0], seed=2)
    first.repartition(3).write.parquet(landing)
    stream = sj.stream_files(spark, landing, source_df.schema, max_files_per_trigger=2)
    start(stream, out, ckpt, available_now=True).awaitTermination()
    second.repartition(3).write.mode("append").parquet(landing)
    stream = sj.stream_files(spark, landing, source_df.schema, max_files_per_trigger=2)
    q = start(stream, out, ckpt, available_now=True)
    q.awaitTermination()
    assert q.exception() is None


@pytest.fixture(scope="module")
def posts(spark):
    return read_table(spark, scale_folder("sf0.01"), "photo_posts")


@pytest.fixture(scope="module")
def movie_ratings(spark):
    return read_table(spark, scale_folder("sf0.01"), "movie_ratings")


def test_photo_impact_survives_restart(spark, posts, scratch):
    landing = os.path.join(scratch, "landing")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _run_in_two_sessions(sj.start_photo_impact, posts, landing, out, ckpt)
    assert_same_rows(
        sj.read_photo_impact(spark, out).toPandas(),
        engagement.photo_impact(posts).toPandas(),
    )


def test_movie_average_and_top_photos_any_batches(spark, posts, movie_ratings, scratch):
    landing = os.path.join(scratch, "r")
    _land(movie_ratings, landing, 5)
    stream = sj.stream_files(spark, landing, movie_ratings.schema, max_files_per_trigger=1)
    out, ckpt = os.path.join(scratch, "avg"), os.path.join(scratch, "avg_ckpt")
    sj.start_movie_average(stream, out, ckpt, available_now=True).awaitTermination()
    got = sj.read_movie_average(spark, out).select("movie_id", "avg_rating").toPandas()
    assert_same_rows(got, ratings.movie_average(movie_ratings).toPandas())

    planding = os.path.join(scratch, "p")
    _land(posts, planding, 4)
    stream = sj.stream_files(spark, planding, posts.schema, max_files_per_trigger=1)
    out, ckpt = os.path.join(scratch, "top"), os.path.join(scratch, "top_ckpt")
    sj.start_top_photos(stream, out, ckpt, available_now=True).awaitTermination()
    assert_same_rows(
        sj.read_top_photos(spark, out).toPandas(), engagement.top_photos(posts).toPandas()
    )


def test_dedup_and_ingest_streams(spark, movie_ratings, scratch):
    landing = os.path.join(scratch, "r")
    _land(movie_ratings, landing, 4)
    stream = sj.stream_files(spark, landing, movie_ratings.schema, max_files_per_trigger=1)
    out, ckpt = os.path.join(scratch, "d"), os.path.join(scratch, "d_ckpt")
    sj.start_dedup_ratings(stream, out, ckpt, available_now=True).awaitTermination()
    assert_same_rows(
        sj.read_dedup_ratings(spark, out).toPandas(),
        movie_ratings.distinct().toPandas(),
    )

    lines = read_table(spark, scale_folder("sf0.01"), "post_lines")
    llanding = os.path.join(scratch, "lines")
    _land(lines, llanding, 3)
    stream = sj.stream_files(spark, llanding, lines.schema, max_files_per_trigger=1)
    rows, quarantine = os.path.join(scratch, "rows"), os.path.join(scratch, "q")
    q = sj.start_ingest_post_lines(stream, rows, quarantine, os.path.join(scratch, "l_ckpt"), available_now=True)
    q.awaitTermination()
    assert_same_rows(sj.read_all(spark, rows).toPandas(), ing.ingest_post_lines(lines).toPandas())
    assert_same_rows(
        sj.read_all(spark, quarantine).toPandas(), ing.quarantine_post_lines(lines).toPandas()
    )


def test_upsert_is_order_free_and_idempotent(spark, movie_ratings, scratch):
    table = MergedTable(os.path.join(scratch, "latest"))
    parts = movie_ratings.randomSplit([1.0, 1.0, 1.0], seed=4)
    for part in (parts[2], parts[1], parts[0], parts[1]):  # out of order, and one batch again
        sj.merge_latest_ratings(part, table)
    expected = ratings.latest_ratings(movie_ratings).toPandas()
    assert_same_rows(spark.read.parquet(table.current(spark)).toPandas(), expected)
    assert sorted(os.listdir(os.path.join(scratch, "latest"))) == ["version=2", "version=3"]


def test_upsert_target_has_one_row_per_key_after_a_restart(spark, movie_ratings, scratch):
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("in", "out", "ckpt"))
    _run_in_two_sessions(sj.start_upsert_latest_ratings, movie_ratings, landing, out, ckpt)
    expected = ratings.latest_ratings(movie_ratings).toPandas()
    assert_same_rows(spark.read.parquet(MergedTable(out).current(spark)).toPandas(), expected)


def test_failed_version_of_a_merged_table_is_not_read(spark, scratch):
    table = MergedTable(os.path.join(scratch, "t"))
    assert table.read(spark) is None
    table.replace(spark.range(3))
    os.makedirs(os.path.join(scratch, "t", "version=1", "_temporary"))
    assert table.read(spark).count() == 3
    table.replace(table.read(spark).union(spark.range(3)))
    assert table.current(spark).endswith("version=2") and table.read(spark).count() == 6


def test_replayed_batch_overwrites_its_own_output(spark, scratch):
    table = os.path.join(scratch, "t")
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    write_batch(df, table, 0)
    write_batch(df, table, 0)
    assert spark.read.parquet(table).count() == 5


def test_ingest_raw_text_stream_numbers_lines(spark, scratch):
    landing = os.path.join(scratch, "text")
    os.makedirs(landing)
    # Made-up landed files arriving one after another.
    files = {
        "a.csv": ["1,100,t,b,1,2,3", "", "2,200,\"x, y\",b,4,5,6"],
        "b.csv": ["photo,posted,title,board,ups,downs,comments", "3,300,t,c,7,8,9"],
    }
    rows, quarantine = os.path.join(scratch, "rows"), os.path.join(scratch, "q")
    ckpt = os.path.join(scratch, "ckpt")
    for name, lines in files.items():
        with open(os.path.join(landing, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        stream = sj.stream_text_files(spark, landing, max_files_per_trigger=1)
        sj.start_ingest_post_lines(stream, rows, quarantine, ckpt, available_now=True).awaitTermination()
    got = sorted((r.file_name, r.line_no, r.photo_id, r.title) for r in sj.read_all(spark, rows).collect())
    assert got == [("a.csv", 1, 1, "t"), ("a.csv", 3, 2, "x, y"), ("b.csv", 2, 3, "t")]
    bad = sorted((r.file_name, r.line_no, r.reason) for r in sj.read_all(spark, quarantine).collect())
    assert bad == [("a.csv", 2, "too_few_fields"), ("b.csv", 1, "bad_number")]


def test_compaction_keeps_the_current_state(spark, posts, scratch):
    from kudos.streaming.sinks import compact_latest, read_latest

    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    ckpt, snaps = os.path.join(scratch, "ckpt"), os.path.join(scratch, "snapshots")
    parts = posts.randomSplit([1.0] * 4, seed=8)
    parts[0].write.parquet(landing)
    for i, part in enumerate(parts):
        if i:
            part.write.mode("append").parquet(landing)
        stream = sj.stream_files(spark, landing, posts.schema)
        sj.start_photo_impact(stream, out, ckpt, available_now=True).awaitTermination()
        if i in (1, 2):
            last = spark.read.parquet(out).agg(F.max("batch_id")).first()[0]
            compact_latest(spark, out, ["photo_id"], snaps, last)
    expected = engagement.photo_impact(posts).toPandas()
    assert_same_rows(read_latest(spark, out, ["photo_id"], snaps).toPandas(), expected)
    assert_same_rows(read_latest(spark, out, ["photo_id"]).toPandas(), expected)

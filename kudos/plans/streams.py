"""Streaming jobs run to completion over a folder of tables.

Each ``(spark, folder)`` function streams a table of ``folder`` through its
streaming query with an available-now trigger (every file present is
processed, in as many micro-batches as the source limits allow), then reads
the result table back.  Outputs and progress live in a fresh folder under
the session's checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kudos.session import checkpoint_dir
from kudos.sources.tables import table_path
from kudos.streaming import jobs as sj


def _workspace(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/kudos-streams/{name}-{uuid.uuid4().hex}"


def _source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    schema = spark.read.parquet(table_path(folder, table)).schema
    # As a pattern the path may name one file or a folder of part files.
    return sj.stream_files(spark, f"{table_path(folder, table)[:-1]}[t]", schema)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_photo_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Running photo totals."""
    ws = _workspace(spark, "photo_impact")
    _run(
        sj.start_photo_impact(
            _source(spark, folder, "photo_posts"),
            f"{ws}/out",
            f"{ws}/ckpt",
            available_now=True,
        )
    )
    return sj.read_photo_impact(spark, f"{ws}/out")


def stream_hour_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Running hour-of-day totals."""
    ws = _workspace(spark, "hour_impact")
    _run(
        sj.start_hour_impact(
            _source(spark, folder, "photo_posts"),
            f"{ws}/out",
            f"{ws}/ckpt",
            available_now=True,
        )
    )
    return sj.read_hour_impact(spark, f"{ws}/out")


def stream_movie_average(spark: SparkSession, folder: str) -> DataFrame:
    """Running movie means."""
    ws = _workspace(spark, "movie_average")
    _run(
        sj.start_movie_average(
            _source(spark, folder, "movie_ratings"),
            f"{ws}/out",
            f"{ws}/ckpt",
            available_now=True,
        )
    )
    return sj.read_movie_average(spark, f"{ws}/out")


def stream_hourly_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and impact per one-hour event-time window."""
    ws = _workspace(spark, "hourly_windows")
    _run(
        sj.start_hourly_windows(
            _source(spark, folder, "photo_posts"),
            f"{ws}/out",
            f"{ws}/ckpt",
            available_now=True,
        )
    )
    return sj.read_hourly_windows(spark, f"{ws}/out")


def stream_top_photos(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten photos republished after each batch."""
    ws = _workspace(spark, "top_photos")
    _run(
        sj.start_top_photos(
            _source(spark, folder, "photo_posts"),
            f"{ws}/out",
            f"{ws}/ckpt",
            available_now=True,
        )
    )
    return sj.read_top_photos(spark, f"{ws}/out")


def stream_repost_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for images posted again within an hour."""
    ws = _workspace(spark, "repost_alerts")
    _run(
        sj.start_repost_alerts(
            _source(spark, folder, "photo_posts"),
            f"{ws}/out",
            f"{ws}/ckpt",
            available_now=True,
        )
    )
    return sj.read_repost_alerts(spark, f"{ws}/out")


def stream_dedup_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct rating event passed on once."""
    ws = _workspace(spark, "dedup_ratings")
    _run(
        sj.start_dedup_ratings(
            _source(spark, folder, "movie_ratings"),
            f"{ws}/out",
            f"{ws}/ckpt",
            available_now=True,
        )
    )
    return sj.read_dedup_ratings(spark, f"{ws}/out")


def stream_ingest_post_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming ingest of post lines with quarantine."""
    ws = _workspace(spark, "ingest_post_lines")
    _run(
        sj.start_ingest_post_lines(
            _source(spark, folder, "post_lines"),
            f"{ws}/rows",
            f"{ws}/quarantine",
            f"{ws}/ckpt",
            available_now=True,
        )
    )
    return sj.read_all(spark, f"{ws}/rows")


def stream_ingest_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming ingest of rating lines with quarantine."""
    ws = _workspace(spark, "ingest_rating_lines")
    _run(
        sj.start_ingest_rating_lines(
            _source(spark, folder, "rating_lines"),
            f"{ws}/rows",
            f"{ws}/quarantine",
            f"{ws}/ckpt",
            available_now=True,
        )
    )
    return sj.read_all(spark, f"{ws}/rows")


def upsert_latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Batches of ratings merged into the current-ratings table."""
    ws = _workspace(spark, "latest_ratings")
    _run(
        sj.start_upsert_latest_ratings(
            _source(spark, folder, "movie_ratings"),
            f"{ws}/table",
            f"{ws}/ckpt",
            available_now=True,
        )
    )
    return sj.read_latest_ratings(spark, f"{ws}/table")

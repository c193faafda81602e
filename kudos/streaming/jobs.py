"""Structured Streaming versions of the incremental jobs.

Each ``start_*`` function starts a streaming query reading Parquet files as
they land in ``source`` and returns the :class:`StreamingQuery`.  Progress is
kept in ``checkpoint``; stopping and restarting a query with the same
checkpoint resumes where it stopped, with nothing lost or counted twice.
Results go to ``output`` (see :mod:`kudos.streaming.sinks`) and are read
back with the matching ``read_*`` function.

Aggregations run without a watermark on purpose: late rows must still
count, so state is kept for every key.  The state per key is one row
(a sum and a count), so it grows with the number of keys, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kudos.functions.columns import NEW_YORK, local_hour
from kudos.operators.engagement import rank_rows, scored
from kudos.operators.ratings import counted, latest_ratings, rating_means
from kudos.sources import ingest as ing
from kudos.sources.lines import number_lines, with_file_columns
from kudos.streaming.sinks import (
    MergedTable,
    batch_writer,
    read_all,
    read_last_batch,
    read_latest,
    write_batch,
)


def stream_files(
    spark: SparkSession,
    source: str,
    schema,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """Stream of rows from Parquet files landing in the folder ``source``.

    ``file_pattern`` (a glob on file names) restricts the files picked up;
    ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(source)


def stream_text_files(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of raw text lines from files landing in ``source``, with the
    file columns needed to number lines inside each micro-batch."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_file_columns(reader.text(source))


def _start(df: DataFrame, write, checkpoint: str, mode: str, available_now: bool, name: str):
    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds"
    )
    return writer.start()


# --- running aggregates --------------------------------------------------------


def start_photo_impact(
    posts: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Per-photo impact totals, updated after each batch."""
    totals = scored(posts).groupBy("photo_id").agg(F.sum("impact").alias("impact"))
    return _start(totals, batch_writer(output), checkpoint, "update", available_now, "photo_impact")


def read_photo_impact(spark: SparkSession, output: str) -> DataFrame:
    return read_latest(spark, output, ["photo_id"])


def start_hour_impact(
    posts: DataFrame,
    output: str,
    checkpoint: str,
    zone: str = NEW_YORK,
    available_now: bool = False,
) -> StreamingQuery:
    """Impact per local hour of day, updated after each batch."""
    totals = (
        scored(posts)
        .where(F.col("unix_time").isNotNull())
        .groupBy(local_hour("unix_time", zone).alias("hour"))
        .agg(F.sum("impact").alias("impact"))
    )
    return _start(totals, batch_writer(output), checkpoint, "update", available_now, "hour_impact")


def read_hour_impact(spark: SparkSession, output: str) -> DataFrame:
    return read_latest(spark, output, ["hour"])


def start_movie_average(
    ratings: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Per-movie rating count, sum and rounded mean, updated after each batch."""
    stats = rating_means(counted(ratings))
    return _start(stats, batch_writer(output), checkpoint, "update", available_now, "movie_average")


def read_movie_average(spark: SparkSession, output: str) -> DataFrame:
    return read_latest(spark, output, ["movie_id"])


def start_hourly_windows(
    posts: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Posts and impact per one-hour tumbling event-time window (UTC hours)."""
    # Whole hours of the number itself, which also holds for times without a timestamp.
    start = F.try_subtract(F.col("unix_time"), F.pmod("unix_time", F.lit(3600)))
    totals = (
        scored(posts)
        .where(F.col("unix_time").isNotNull())
        .groupBy(start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("posts"), F.sum("impact").alias("impact"))
    )
    return _start(totals, batch_writer(output), checkpoint, "update", available_now, "hourly_windows")


def read_hourly_windows(spark: SparkSession, output: str) -> DataFrame:
    return read_latest(spark, output, ["window_start"])


def start_top_photos(
    posts: DataFrame, output: str, checkpoint: str, k: int = 10, available_now: bool = False
) -> StreamingQuery:
    """The ``k`` most impactful photos, republished after each batch.

    Impacts may be negative, so a photo can leave the list without being
    updated; the list is therefore recomputed from all running totals
    (complete mode) with a distributed top-k each batch.
    """
    totals = scored(posts).groupBy("photo_id").agg(F.sum("impact").alias("impact"))

    def publish(df: DataFrame, batch_id: int) -> None:
        order = [F.desc("impact"), F.asc("photo_id")]
        best = rank_rows(df.orderBy(*order).limit(k), order).select(
            "rank", "photo_id", "impact"
        )
        write_batch(best, output, batch_id)

    return _start(totals, publish, checkpoint, "complete", available_now, "top_photos")


def read_top_photos(spark: SparkSession, output: str) -> DataFrame:
    return read_last_batch(spark, output)


# --- alerts --------------------------------------------------------------------


def start_repost_alerts(
    posts: DataFrame, output: str, checkpoint: str, window: int = 3600, available_now: bool = False
) -> StreamingQuery:
    """Alert for each time at which a photo is posted again within ``window`` seconds.

    Time is cut into stretches of ``window`` seconds.  A post can only follow one in
    its own stretch or in the one before, so each post is sent to its stretch and to
    the next, and the state of a stretch is its distinct times: at most two windows
    of seconds, however often the photo is posted.  Stretches are kept for good,
    because posts count however late they arrive.
    """
    time = F.col("unix_time")
    # Rounded down, also before 1970.
    own = F.call_function("div", time, F.lit(window)) - F.when((time < 0) & (time % window != 0), 1).otherwise(0)
    times = (
        posts.where(time.isNotNull())
        .select("photo_id", "unix_time", F.explode(F.array(own, own + 1)).alias("stretch"), own.alias("own"))
        .groupBy("photo_id", "stretch")
        .agg(F.sort_array(F.collect_set(F.struct("unix_time", "own"))).alias("times"))
    )

    def publish(changed: DataFrame, batch_id: int) -> None:
        earlier = "get(times, i - 1).unix_time AS previous_time"
        follows = F.expr(f"transform(times, (t, i) -> struct(t.unix_time AS unix_time, t.own AS own, {earlier}))")
        pairs = changed.select("photo_id", "stretch", F.explode(follows).alias("t")).select("photo_id", "stretch", "t.*")
        soon = F.try_subtract("unix_time", "previous_time") <= window
        alerts = pairs.where((F.col("own") == F.col("stretch")) & soon)
        write_batch(alerts.select("photo_id", "unix_time", "previous_time"), output, batch_id)

    return _start(times, publish, checkpoint, "update", available_now, "repost_alerts")


def read_repost_alerts(spark: SparkSession, output: str) -> DataFrame:
    """One row per alert; ``previous_time`` is the latest earlier post known so far."""
    return read_latest(spark, output, ["photo_id", "unix_time"])


# --- appends -------------------------------------------------------------------

RATING_COLUMNS = ("movie_id", "customer_id", "rating", "rated_on")


def start_dedup_ratings(
    ratings: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Each distinct rating row once, when its first copy arrives.

    Without a watermark the deduplication state remembers every distinct row,
    which is what dropping copies "however late" requires.
    """
    distinct = ratings.select(*RATING_COLUMNS).dropDuplicates(list(RATING_COLUMNS))
    return _start(distinct, batch_writer(output), checkpoint, "append", available_now, "dedup_ratings")


def read_dedup_ratings(spark: SparkSession, output: str) -> DataFrame:
    return read_all(spark, output)


def _ingest_writer(rows_table: str, quarantine_table: str, classify, typed):
    def write(lines: DataFrame, batch_id: int) -> None:
        if "line_no" not in lines.columns:
            # Raw text: a micro-batch holds whole files, so lines are numbered here.
            lines = number_lines(lines)
        classified = classify(lines.select("file_name", "line_no", "value"))
        write_batch(typed(ing.well_formed(classified)), rows_table, batch_id)
        write_batch(ing.quarantine(classified), quarantine_table, batch_id)

    return write


def start_ingest_post_lines(
    lines: DataFrame,
    rows_table: str,
    quarantine_table: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Parse arriving post lines into typed rows and quarantined lines.

    ``lines`` is a stream of a lines table (file_name, line_no, value) or of
    raw text files from :func:`stream_text_files`.
    """
    write = _ingest_writer(rows_table, quarantine_table, ing.classify_post_lines, ing.typed_posts)
    return _start(lines, write, checkpoint, "append", available_now, "ingest_post_lines")


def start_ingest_rating_lines(
    lines: DataFrame,
    rows_table: str,
    quarantine_table: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Parse arriving rating lines into typed rows and quarantined lines."""
    write = _ingest_writer(
        rows_table, quarantine_table, ing.classify_rating_lines, ing.typed_ratings
    )
    return _start(lines, write, checkpoint, "append", available_now, "ingest_rating_lines")


# --- upsert --------------------------------------------------------------------


def merge_latest_ratings(batch: DataFrame, target: MergedTable) -> None:
    """Merge a batch of rating events into the current-ratings table ``target``.

    The table holds one row per (customer, movie): the winner of the stored and the
    arriving rows.  The winner is a maximum, so batches may come in any order and
    merging the same batch again changes nothing.
    """
    best = latest_ratings(batch)
    stored = target.read(batch.sparkSession)
    target.replace(best if stored is None else latest_ratings(stored.unionByName(best)))


def read_latest_ratings(spark: SparkSession, target: str) -> DataFrame:
    """The current rating per (customer_id, movie_id), as stored."""
    return MergedTable(target).read(spark)


def start_upsert_latest_ratings(
    ratings: DataFrame, target: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Merge every arriving batch of rating events into ``target``."""
    table = MergedTable(target)

    def merge(df: DataFrame, batch_id: int) -> None:
        merge_latest_ratings(df, table)

    return _start(ratings, merge, checkpoint, "append", available_now, "upsert_latest_ratings")

"""Engagement jobs over the typed ``photo_posts`` table in a folder.

Each ``(spark, folder)`` function reads ``<folder>/photo_posts.parquet`` and
returns the result DataFrame.  The ``*_SQL`` constants state the same
results in plain SQL over a view named ``photo_posts`` (DuckDB dialect) and
serve as independent checks in the tests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kudos.operators import audience, effects, forecast, reposts, sketches, waves
from kudos.operators import engagement as eng
from kudos.session import checkpoint_dir
from kudos.sources.tables import read_table


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "photo_posts")


def post_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Every post scored with impact and New York local hour."""
    return eng.post_impact(_posts(spark, folder))


def photo_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Total impact per photo."""
    return eng.photo_impact(_posts(spark, folder))


def sorted_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Photo totals in ascending photo order (a range-partitioned global sort)."""
    return eng.sorted_photo_impact(_posts(spark, folder))


def hour_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Total impact per New York hour of day."""
    return eng.hour_impact(_posts(spark, folder))


def top_photo(spark: SparkSession, folder: str) -> DataFrame:
    """The photo with the most impact."""
    return eng.top_photo(_posts(spark, folder))


def top_photos(spark: SparkSession, folder: str) -> DataFrame:
    """The ten photos with the most impact, ranked."""
    return eng.top_photos(_posts(spark, folder), k=10)


def top_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The hour of day with the most impact."""
    return eng.top_hour(_posts(spark, folder))


def dedup_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct post rows (re-crawls removed)."""
    return eng.dedup_posts(_posts(spark, folder))


def photo_impact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Total impact per photo over distinct rows."""
    return eng.photo_impact_dedup(_posts(spark, folder))


def board_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and impact per normalized board."""
    return eng.board_impact(_posts(spark, folder))


def top_photos_per_board(spark: SparkSession, folder: str) -> DataFrame:
    """Three most impactful photos per board."""
    return eng.top_photos_per_board(_posts(spark, folder), k=3)


def photo_hour_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Impact per photo and hour of day."""
    return eng.photo_hour_impact(_posts(spark, folder))


def daily_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and impact per New York calendar day."""
    return eng.daily_impact(_posts(spark, folder))


def weekday_hour_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and impact on the weekday x hour grid."""
    return eng.weekday_hour_impact(_posts(spark, folder))


def board_hour_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and impact per board and hour of day."""
    return eng.board_hour_impact(_posts(spark, folder))


def board_monthly_photos(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, distinct photos and impact per board and month."""
    return eng.board_monthly_photos(_posts(spark, folder))


def hour_impact_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each hour's share of all impact."""
    return eng.hour_impact_share(_posts(spark, folder))


def impact_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank of every photo by impact."""
    return eng.impact_rank(_posts(spark, folder))


def photo_repost_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions, boards and active period per photo."""
    return reposts.photo_repost_stats(_posts(spark, folder))


def original_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Each photo's first submission."""
    return reposts.original_posts(_posts(spark, folder))


def photo_running_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative impact of each photo at each submission."""
    return reposts.photo_running_impact(_posts(spark, folder))


def repost_decay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean impact by submission number."""
    return reposts.repost_decay(_posts(spark, folder))


def repost_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from a photo's first appearance to each resubmission."""
    return reposts.repost_lag(_posts(spark, folder))


def approx_board_photos(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct photos per board (HyperLogLog++)."""
    return sketches.approx_board_photos(_posts(spark, folder))


def approx_impact_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of impact per board."""
    return sketches.approx_impact_quantiles(_posts(spark, folder))


def approx_top_photos(spark: SparkSession, folder: str) -> DataFrame:
    """Photos making up at least 1% of submissions, found in one pass."""
    return sketches.approx_top_photos(_posts(spark, folder))


def title_word_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Per title word, its posts' mean impact against the usual impact of their images."""
    return audience.title_word_lift(_posts(spark, folder))


def board_image_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Images that appeared on one board before they reached another."""
    return audience.board_image_flow(_posts(spark, folder))


def post_impact_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted impact of posts from 2024 on; the model is saved under the checkpoint folder."""
    model_path = f"{checkpoint_dir(spark).rstrip('/')}/kudos-models/impact-{uuid.uuid4().hex}"
    return audience.post_impact_prediction(_posts(spark, folder), model_path)


def photo_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Each photo's waves of posts, which end after a week without one."""
    return waves.photo_waves(_posts(spark, folder))


def posting_effects(spark: SparkSession, folder: str) -> DataFrame:
    """How much each New York hour and each board add to the impact of the same images."""
    return effects.posting_effects(_posts(spark, folder))


def photo_post_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected posts of each photo in 2024, learned from earlier years."""
    return forecast.photo_post_forecast(_posts(spark, folder))


# --- SQL statements of the exact results -------------------------------------

_IMPACT = "(upvotes + downvotes + comments)"
_NY_CLOCK = "timezone('America/New_York', to_timestamp(unix_time))"
_BOARD = r"lower(regexp_replace(board, '^\s+|\s+$', '', 'g'))"
_COUNTED = f"{_IMPACT} IS NOT NULL"

POST_IMPACT_SQL = f"""
SELECT photo_id, unix_time, {_IMPACT} AS impact,
       CAST(hour({_NY_CLOCK}) AS INTEGER) AS local_hour
FROM photo_posts
"""

PHOTO_IMPACT_SQL = f"""
SELECT photo_id, CAST(sum({_IMPACT}) AS BIGINT) AS impact
FROM photo_posts WHERE {_COUNTED} GROUP BY photo_id
"""

SORTED_TOTALS_SQL = f"""
SELECT photo_id, impact FROM ({PHOTO_IMPACT_SQL}) ORDER BY photo_id
"""

HOUR_IMPACT_SQL = f"""
SELECT CAST(hour({_NY_CLOCK}) AS INTEGER) AS hour, CAST(sum({_IMPACT}) AS BIGINT) AS impact
FROM photo_posts WHERE {_COUNTED} AND unix_time IS NOT NULL GROUP BY 1
"""

TOP_PHOTO_SQL = f"""
SELECT photo_id, impact FROM ({PHOTO_IMPACT_SQL})
ORDER BY impact DESC, photo_id LIMIT 1
"""

TOP_PHOTOS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY impact DESC, photo_id) AS INTEGER) AS rank,
       photo_id, impact
FROM ({PHOTO_IMPACT_SQL}) QUALIFY rank <= 10
"""

TOP_HOUR_SQL = f"""
SELECT hour, impact FROM ({HOUR_IMPACT_SQL}) ORDER BY impact DESC, hour LIMIT 1
"""

DEDUP_POSTS_SQL = """
SELECT DISTINCT photo_id, unix_time, title, board, upvotes, downvotes, comments FROM photo_posts
"""

PHOTO_IMPACT_DEDUP_SQL = f"""
SELECT photo_id, CAST(sum({_IMPACT}) AS BIGINT) AS impact
FROM ({DEDUP_POSTS_SQL}) WHERE {_COUNTED} GROUP BY photo_id
"""

BOARD_IMPACT_SQL = f"""
SELECT {_BOARD} AS board, count(*) AS posts, CAST(sum({_IMPACT}) AS BIGINT) AS impact
FROM photo_posts WHERE {_COUNTED} GROUP BY 1
"""

TOP_PHOTOS_PER_BOARD_SQL = f"""
SELECT board, CAST(row_number() OVER (PARTITION BY board ORDER BY impact DESC, photo_id)
                   AS INTEGER) AS rank, photo_id, impact
FROM (SELECT {_BOARD} AS board, photo_id, CAST(sum({_IMPACT}) AS BIGINT) AS impact
      FROM photo_posts WHERE {_COUNTED} AND board IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 3
"""

PHOTO_HOUR_IMPACT_SQL = f"""
SELECT photo_id, CAST(hour({_NY_CLOCK}) AS INTEGER) AS hour,
       CAST(sum({_IMPACT}) AS BIGINT) AS impact
FROM photo_posts WHERE {_COUNTED} AND unix_time IS NOT NULL GROUP BY 1, 2
"""

DAILY_IMPACT_SQL = f"""
SELECT CAST({_NY_CLOCK} AS DATE) AS day, count(*) AS posts,
       CAST(sum({_IMPACT}) AS BIGINT) AS impact
FROM photo_posts WHERE {_COUNTED} AND unix_time IS NOT NULL GROUP BY 1
"""

WEEKDAY_HOUR_IMPACT_SQL = f"""
SELECT CAST(isodow({_NY_CLOCK}) AS INTEGER) AS weekday,
       CAST(hour({_NY_CLOCK}) AS INTEGER) AS hour,
       count(*) AS posts, CAST(sum({_IMPACT}) AS BIGINT) AS impact
FROM photo_posts WHERE {_COUNTED} AND unix_time IS NOT NULL GROUP BY 1, 2
"""

BOARD_HOUR_IMPACT_SQL = f"""
SELECT {_BOARD} AS board, CAST(hour({_NY_CLOCK}) AS INTEGER) AS hour,
       count(*) AS posts, CAST(sum({_IMPACT}) AS BIGINT) AS impact
FROM photo_posts
WHERE {_COUNTED} AND unix_time IS NOT NULL AND board IS NOT NULL GROUP BY 1, 2
"""

HOUR_IMPACT_SHARE_SQL = f"""
SELECT hour, impact,
       CASE WHEN sum(impact) OVER () <> 0
            THEN impact / CAST(sum(impact) OVER () AS DOUBLE) END AS share
FROM ({HOUR_IMPACT_SQL})
"""

IMPACT_RANK_SQL = f"""
SELECT photo_id, impact, dense_rank() OVER (ORDER BY impact DESC) AS rank
FROM ({PHOTO_IMPACT_SQL})
"""

PHOTO_REPOST_STATS_SQL = f"""
SELECT photo_id, count(*) AS submissions, count(DISTINCT {_BOARD}) AS boards,
       min(unix_time) AS first_time, max(unix_time) AS last_time,
       (max(unix_time) - min(unix_time)) / 86400.0 AS span_days
FROM photo_posts GROUP BY photo_id
"""

ORIGINAL_POSTS_SQL = """
SELECT photo_id, unix_time, board, title FROM photo_posts WHERE unix_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY photo_id
        ORDER BY unix_time, board NULLS LAST, title NULLS LAST) = 1
"""

PHOTO_RUNNING_IMPACT_SQL = f"""
SELECT photo_id, unix_time, {_IMPACT} AS impact,
       CAST(sum({_IMPACT}) OVER (PARTITION BY photo_id ORDER BY unix_time
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_impact
FROM photo_posts WHERE {_COUNTED} AND unix_time IS NOT NULL
"""

REPOST_DECAY_SQL = f"""
SELECT submission_no, count(*) AS posts, CAST(sum(impact) AS BIGINT) AS total_impact,
       sum(impact) / CAST(count(*) AS DOUBLE) AS mean_impact
FROM (SELECT {_IMPACT} AS impact,
             rank() OVER (PARTITION BY photo_id ORDER BY unix_time) AS submission_no
      FROM photo_posts WHERE {_COUNTED} AND unix_time IS NOT NULL)
GROUP BY submission_no
"""

REPOST_LAG_SQL = """
SELECT photo_id, unix_time, unix_time - first_time AS lag_seconds, board
FROM (SELECT *, min(unix_time) OVER (PARTITION BY photo_id) AS first_time
      FROM photo_posts WHERE unix_time IS NOT NULL)
WHERE unix_time > first_time
"""

HOURLY_WINDOWS_SQL = f"""
SELECT unix_time - (unix_time % 3600 + 3600) % 3600 AS window_start,
       count(*) AS posts, CAST(sum({_IMPACT}) AS BIGINT) AS impact
FROM photo_posts WHERE {_COUNTED} AND unix_time IS NOT NULL GROUP BY 1
"""

BOARD_MONTHLY_PHOTOS_SQL = f"""
SELECT {_BOARD} AS board, CAST(date_trunc('month', {_NY_CLOCK}) AS DATE) AS month,
       count(*) AS posts, count(DISTINCT photo_id) AS photos,
       CAST(sum({_IMPACT}) AS BIGINT) AS impact
FROM photo_posts WHERE board IS NOT NULL AND unix_time IS NOT NULL GROUP BY 1, 2
"""

TITLE_WORD_LIFT_SQL = rf"""
WITH counted AS (SELECT *, {_IMPACT} AS impact FROM photo_posts WHERE {_COUNTED}),
     usual AS (SELECT photo_id, avg(impact) AS usual FROM counted GROUP BY photo_id),
     words AS (SELECT photo_id, impact,
                      unnest(list_distinct(regexp_extract_all(lower(title), '[\p{{L}}\p{{M}}\p{{N}}]+'))) AS word
               FROM counted)
SELECT word, count(*) AS posts, avg(impact) AS mean_impact, avg(usual) AS expected_impact,
       CASE WHEN avg(usual) <> 0 THEN avg(impact) / avg(usual) END AS lift
FROM words JOIN usual USING (photo_id) GROUP BY word
"""

BOARD_IMAGE_FLOW_SQL = f"""
WITH reached AS (SELECT photo_id, {_BOARD} AS board, min(unix_time) AS at
                 FROM photo_posts WHERE board IS NOT NULL AND unix_time IS NOT NULL GROUP BY ALL)
SELECT a.board AS from_board, b.board AS to_board, count(*) AS images
FROM reached a JOIN reached b ON a.photo_id = b.photo_id AND a.at < b.at GROUP BY ALL
"""

PHOTO_WAVES_SQL = f"""
SELECT photo_id, wave, min(unix_time) AS first_time, max(unix_time) AS last_time,
       count(*) AS posts, CAST(sum(impact) AS BIGINT) AS impact
FROM (SELECT photo_id, unix_time, impact,
             CAST(sum(opens) OVER (PARTITION BY photo_id ORDER BY unix_time) AS BIGINT) AS wave
      FROM (SELECT photo_id, unix_time, {_IMPACT} AS impact,
                   CASE WHEN unix_time - lag(unix_time) OVER (PARTITION BY photo_id ORDER BY unix_time) <= 604800
                        THEN 0 ELSE 1 END AS opens
            FROM photo_posts WHERE {_COUNTED} AND unix_time IS NOT NULL))
GROUP BY photo_id, wave
"""

STREAM_REPOST_ALERTS_SQL = """
SELECT * FROM (SELECT photo_id, unix_time,
                      lag(unix_time) OVER (PARTITION BY photo_id ORDER BY unix_time) AS previous_time
               FROM (SELECT DISTINCT photo_id, unix_time FROM photo_posts WHERE unix_time IS NOT NULL))
WHERE unix_time - previous_time <= 3600
"""

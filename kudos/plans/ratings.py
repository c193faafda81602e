"""Rating jobs over the typed ``movie_ratings`` and ``movies`` tables in a folder.

The ``*_SQL`` constants state the exact results in plain SQL over views
named ``movie_ratings`` and ``movies`` (DuckDB dialect).  Rounding half up
to two decimals is written with integer arithmetic on the exact quotient
``floor((200 * sum + n) / (2 * n)) / 100``, which is exact for ratings on a
grid of 0.005.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kudos.operators import intervals, quality, ratings as rt, recommend, sketches, taste
from kudos.session import checkpoint_dir
from kudos.sources.tables import read_table


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_ratings")


def _movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies")


def movie_average(spark: SparkSession, folder: str) -> DataFrame:
    """True mean rating per movie, rounded half up to two decimals."""
    return rt.movie_average(_ratings(spark, folder))


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rating count, sum and unrounded mean per movie."""
    return rt.movie_rating_stats(_ratings(spark, folder))


def top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The three best movies by rounded mean."""
    return rt.top_movies(_ratings(spark, folder), k=3)


def top_movies_titled(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best catalogue movies with titles and counts."""
    return rt.top_movies_titled(_ratings(spark, folder), _movies(spark, folder), k=10, min_count=1)


def movie_rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count of each rating value per movie."""
    return rt.movie_rating_histogram(_ratings(spark, folder))


def customer_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Activity, mean rating and active period per customer."""
    return rt.customer_rating_stats(_ratings(spark, folder))


def latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's current rating of each movie."""
    return rt.latest_ratings(_ratings(spark, folder))


def movie_average_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per movie over current ratings only."""
    return rt.movie_average_latest(_ratings(spark, folder))


def movie_monthly_average(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and mean per movie per month."""
    return rt.movie_monthly_average(_ratings(spark, folder))


def movie_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and mean per movie per year."""
    return rt.movie_rating_trend(_ratings(spark, folder))


def movie_median_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median rating per movie."""
    return rt.movie_median_rating(_ratings(spark, folder))


def decade_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and mean by release decade."""
    return rt.decade_ratings(_ratings(spark, folder), _movies(spark, folder))


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of movies missing from the catalogue."""
    return quality.orphan_ratings(_ratings(spark, folder), _movies(spark, folder))


def validate_movie_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings breaking the rating domain, with the first failing check."""
    return quality.validate_movie_ratings(_ratings(spark, folder), _movies(spark, folder))


def approx_movie_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per movie."""
    return sketches.approx_movie_customers(_ratings(spark, folder))


def rating_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions; the fitted model is saved under the checkpoint folder."""
    model_path = f"{checkpoint_dir(spark).rstrip('/')}/kudos-models/rating-{uuid.uuid4().hex}"
    return recommend.rating_prediction(_ratings(spark, folder), model_path=model_path)


def movie_average_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per movie with a 95% bootstrap interval."""
    return intervals.movie_average_interval(_ratings(spark, folder))


def movie_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten unrated catalogue movies per customer."""
    return recommend.movie_recommendations(_ratings(spark, folder), _movies(spark, folder))


def also_liked_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie, the ten movies most alike in who liked them."""
    return taste.also_liked_movies(_ratings(spark, folder))


def customer_co_rating_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Movies that each customer's five closest co-rating neighbours like and they never rated."""
    return taste.neighbor_recommendations(_ratings(spark, folder))


# --- SQL statements of the exact results -------------------------------------


def _round2(total: str, n: str) -> str:
    return f"floor((200 * {total} + {n}) / (2.0 * {n})) / 100.0"


MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(*) AS rating_count, sum(rating) AS rating_sum,
       sum(rating) / count(*) AS mean_rating
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""

MOVIE_AVERAGE_SQL = f"""
SELECT movie_id, {_round2('sum(rating)', 'count(*)')} AS avg_rating
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""

TOP_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank,
       movie_id, avg_rating
FROM ({MOVIE_AVERAGE_SQL}) QUALIFY rank <= 3
"""

TOP_MOVIES_TITLED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, s.movie_id) AS INTEGER) AS rank,
       s.movie_id, m.title, m.release_year, s.rating_count, s.avg_rating
FROM (SELECT r.movie_id, count(*) AS rating_count,
             {_round2('sum(r.rating)', 'count(*)')} AS avg_rating
      FROM movie_ratings r WHERE r.rating IS NOT NULL
        AND r.movie_id IN (SELECT movie_id FROM movies)
      GROUP BY r.movie_id) s
JOIN movies m ON m.movie_id = s.movie_id
QUALIFY rank <= 10
"""

MOVIE_RATING_HISTOGRAM_SQL = """
SELECT movie_id, rating, count(*) AS n FROM movie_ratings
WHERE rating IS NOT NULL GROUP BY movie_id, rating
"""

CUSTOMER_RATING_STATS_SQL = """
SELECT customer_id, count(*) AS ratings, count(DISTINCT movie_id) AS movies,
       avg(rating) AS mean_rating, min(rated_on) AS first_day, max(rated_on) AS last_day
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY customer_id
"""

LATEST_RATINGS_SQL = """
SELECT customer_id, movie_id, rating, rated_on FROM movie_ratings WHERE rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, movie_id
                           ORDER BY rated_on DESC NULLS LAST, rating DESC) = 1
"""

MOVIE_AVERAGE_LATEST_SQL = f"""
SELECT movie_id, count(*) AS customers, {_round2('sum(rating)', 'count(*)')} AS avg_rating
FROM ({LATEST_RATINGS_SQL}) GROUP BY movie_id
"""

MOVIE_MONTHLY_AVERAGE_SQL = """
SELECT movie_id, CAST(date_trunc('month', rated_on) AS DATE) AS month,
       count(*) AS ratings, avg(rating) AS mean_rating
FROM movie_ratings WHERE rating IS NOT NULL AND rated_on IS NOT NULL GROUP BY 1, 2
"""

MOVIE_MEDIAN_RATING_SQL = """
SELECT movie_id, count(*) AS ratings, median(rating) AS median_rating
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""

DECADE_RATINGS_SQL = """
SELECT CAST(floor(m.release_year / 10) * 10 AS INTEGER) AS decade,
       count(DISTINCT r.movie_id) AS movies, count(*) AS ratings, avg(r.rating) AS mean_rating
FROM movie_ratings r JOIN movies m ON m.movie_id = r.movie_id
WHERE r.rating IS NOT NULL GROUP BY 1
"""

ORPHAN_RATINGS_SQL = """
SELECT movie_id, customer_id, rating, rated_on FROM movie_ratings r
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
"""

VALIDATE_MOVIE_RATINGS_SQL = """
SELECT * FROM (
  SELECT r.movie_id, r.customer_id, r.rating, r.rated_on,
    CASE WHEN r.rating IS NULL THEN 'null_rating'
         WHEN r.rating < 1 OR r.rating > 5 THEN 'out_of_range'
         WHEN r.rating * 2 <> floor(r.rating * 2) THEN 'not_half_step'
         WHEN NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
              THEN 'unknown_movie'
         WHEN r.rated_on IS NULL THEN 'null_day' END AS reason
  FROM movie_ratings r)
WHERE reason IS NOT NULL
"""

STREAM_MOVIE_AVERAGE_SQL = f"""
SELECT movie_id, count(*) AS rating_count, sum(rating) AS rating_sum,
       {_round2('sum(rating)', 'count(*)')} AS avg_rating
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""

DEDUP_RATINGS_SQL = """
SELECT DISTINCT movie_id, customer_id, rating, rated_on FROM movie_ratings
"""

MOVIE_RATING_TREND_SQL = """
SELECT movie_id, CAST(year(rated_on) AS INTEGER) AS year, count(*) AS ratings,
       avg(rating) AS mean_rating
FROM movie_ratings WHERE rating IS NOT NULL AND rated_on IS NOT NULL GROUP BY 1, 2
"""

_LIKES = "(SELECT DISTINCT customer_id, movie_id FROM movie_ratings WHERE rating BETWEEN 4 AND 5)"

ALSO_LIKED_MOVIES_SQL = f"""
WITH sizes AS (SELECT movie_id, count(*) AS n FROM {_LIKES} GROUP BY movie_id),
     both_like AS (SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS customers
                   FROM {_LIKES} a JOIN {_LIKES} b ON a.customer_id = b.customer_id AND a.movie_id <> b.movie_id
                   GROUP BY ALL HAVING count(*) >= 2),
     alike AS (SELECT p.*, customers / CAST(a.n + b.n - customers AS DOUBLE) AS similarity
               FROM both_like p JOIN sizes a ON a.movie_id = p.movie_id JOIN sizes b ON b.movie_id = other_movie_id)
SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id) AS INTEGER) AS rank,
       other_movie_id, customers, similarity
FROM alike QUALIFY rank <= 10
"""

CUSTOMER_CO_RATING_RECOMMENDATIONS_SQL = f"""
WITH t AS (SELECT DISTINCT movie_id, rating, customer_id FROM movie_ratings WHERE rating IS NOT NULL),
     links AS (SELECT a.customer_id, b.customer_id AS neighbor_id, count(*) AS weight
               FROM t a JOIN t b ON a.movie_id = b.movie_id AND a.rating = b.rating AND a.customer_id <> b.customer_id
               GROUP BY a.customer_id, b.customer_id HAVING count(*) >= 2
               QUALIFY row_number() OVER (PARTITION BY a.customer_id ORDER BY count(*) DESC, b.customer_id) <= 5)
SELECT l.customer_id, m.movie_id, count(*) AS neighbors, CAST(sum(weight) AS BIGINT) AS weight,
       CAST(row_number() OVER (PARTITION BY l.customer_id ORDER BY sum(weight) DESC, m.movie_id) AS INTEGER) AS rank
FROM links l JOIN {_LIKES} m ON m.customer_id = l.neighbor_id
     ANTI JOIN movie_ratings r ON r.customer_id = l.customer_id AND r.movie_id = m.movie_id
GROUP BY l.customer_id, m.movie_id
"""

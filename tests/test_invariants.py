"""Cross-query invariants that hold whatever the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kudos.operators import engagement, graph, ratings
from kudos.sources.tables import read_table
from tests.conftest import scale_folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return scale_folder(request.param)


def _total(df, col="impact"):
    return df.agg(F.sum(col)).first()[0] or 0


def test_photo_and_hour_totals_agree(spark, folder):
    posts = read_table(spark, folder, "photo_posts")
    untimed = engagement.scored(posts).where(F.col("unix_time").isNull())
    assert _total(engagement.photo_impact(posts)) == _total(
        engagement.hour_impact(posts)
    ) + _total(untimed)
    assert _total(engagement.photo_hour_impact(posts)) == _total(engagement.hour_impact(posts))
    assert _total(engagement.daily_impact(posts)) == _total(engagement.hour_impact(posts))


def test_results_ignore_partitioning(spark, folder):
    r = read_table(spark, folder, "movie_ratings")
    a = sorted(map(tuple, ratings.movie_average(r.repartition(1)).collect()))
    b = sorted(map(tuple, ratings.movie_average(r.repartition(13, "customer_id")).collect()))
    assert a == b


def test_stats_round_to_average(spark, folder):
    r = read_table(spark, folder, "movie_ratings")
    stats = ratings.movie_rating_stats(r).select(
        "movie_id", F.round("mean_rating", 2).alias("avg_rating")
    )
    assert stats.exceptAll(ratings.movie_average(r)).count() == 0


def test_co_rating_weights_sum_to_pairs_per_bucket(spark, folder):
    r = read_table(spark, folder, "movie_ratings")
    n = graph.rating_triples(r).groupBy("movie_id", "rating").count()
    expected = n.agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0] or 0
    assert _total(graph.co_rating_weights(r), "weight") == expected


def test_dedup_never_grows(spark, folder):
    posts = read_table(spark, folder, "photo_posts")
    assert engagement.photo_impact_dedup(posts).count() <= engagement.photo_impact(posts).count()
    assert engagement.dedup_posts(posts).count() == posts.distinct().count()


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata", "Pacific/Chatham"])
def test_local_clock_ignores_session_zone(spark, zone):
    from kudos.functions.columns import local_date, local_hour, local_weekday

    # Instants around the 2024 New York clock changes and the epoch itself.
    instants = [0, 1710053999, 1710054000, 1730611800, 1730615400, 1704067200, -1]
    df = spark.createDataFrame([(t,) for t in instants], "t long")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = [
            (r.h, str(r.d), r.w)
            for r in df.select(
                local_hour("t").alias("h"), local_date("t").alias("d"), local_weekday("t").alias("w")
            ).collect()
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [
        (19, "1969-12-31", 3),
        (1, "2024-03-10", 7),
        (3, "2024-03-10", 7),
        (1, "2024-11-03", 7),
        (1, "2024-11-03", 7),
        (19, "2023-12-31", 7),
        (18, "1969-12-31", 3),
    ]


def test_far_instants_follow_the_calendar_cycle(spark):
    from datetime import datetime
    from zoneinfo import ZoneInfo

    from kudos.functions.columns import local_hour, local_weekday

    late, early, near = 9_000_000_000_001, -(2**62), 1710054000
    same_date = late % (146_097 * 86_400) + 146_097 * 86_400
    late_hour = datetime.fromtimestamp(same_date, ZoneInfo("America/New_York")).hour
    early_hour = (early - 17_762) % 86_400 // 3600  # local mean time, 4:56:02 behind
    df = spark.createDataFrame([(late,), (early,), (near,)], "t long")
    assert [r.h for r in df.select(local_hour("t").alias("h")).collect()] == [late_hour, early_hour, 3]
    late_day = datetime.fromtimestamp(same_date, ZoneInfo("America/New_York")).isoweekday()
    early_day = ((early - 17_762) // 86_400 + 3) % 7 + 1  # 1970-01-01 was a Thursday
    assert [r.d for r in df.select(local_weekday("t").alias("d")).collect()] == [late_day, early_day, 7]


def test_median_even_odd_and_repeats(spark):
    import statistics

    from kudos.operators.ratings import movie_median_rating

    groups = {1: [4.0], 2: [1.0, 5.0], 3: [3.5, 3.5, 1.0, 5.0, 2.0], 4: [2.0, 2.0, 2.0, 10.0]}
    rows = [(m, i, v, None) for m, vs in groups.items() for i, v in enumerate(vs)]
    rows.append((5, 1, None, None))  # a null rating takes no part
    df = spark.createDataFrame(rows, "movie_id long, customer_id long, rating double, rated_on date")
    got = {r.movie_id: (r.ratings, r.median_rating) for r in movie_median_rating(df).collect()}
    assert got == {m: (len(vs), statistics.median(vs)) for m, vs in groups.items()}


def test_latest_rating_and_first_post_tie_rules(spark):
    import datetime as dt

    from kudos.operators.ratings import latest_ratings
    from kudos.operators.reposts import original_posts

    d1, d2 = dt.date(2021, 1, 1), dt.date(2022, 1, 1)
    ratings_rows = [
        (1, 10, 5.0, None),  # a null day loses to any day
        (1, 10, 2.0, d1),
        (2, 10, 3.0, d2),  # same day: the larger rating wins
        (2, 10, 4.0, d2),
        (3, 10, 1.0, None),
        (3, 10, 2.5, None),
    ]
    df = spark.createDataFrame(ratings_rows, "movie_id long, customer_id long, rating double, rated_on date")
    got = {r.movie_id: (r.rating, r.rated_on) for r in latest_ratings(df).collect()}
    assert got == {1: (2.0, d1), 2: (4.0, d2), 3: (2.5, None)}

    posts_rows = [
        (7, 100, "t1", None, 1, 1, 1),  # null board sorts last
        (7, 100, "t2", "b", 1, 1, 1),
        (7, 100, "t0", "b", 1, 1, 1),
        (7, None, "early?", "a", 1, 1, 1),  # no time: never chosen
        (8, None, "x", "a", 1, 1, 1),
    ]
    posts = spark.createDataFrame(
        posts_rows,
        "photo_id long, unix_time long, title string, board string, "
        "upvotes long, downvotes long, comments long",
    )
    assert [tuple(r) for r in original_posts(posts).collect()] == [(7, 100, "b", "t0")]

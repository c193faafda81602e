"""Exact edge cases, and runs that see data landed since an earlier run in the same session."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kudos.functions.columns import local_hour
from kudos.functions.fields import is_decimal_text, is_integer_text
from kudos.operators import graph_algos
from kudos.operators.quality import orphan_ratings
from kudos.operators.recommend import movie_recommendations
from kudos.plans import streams
from kudos.sources.lines import read_text_lines

POSTS = {"a.csv": ["1,1704067200,t,b,1,2,3"], "b.csv": ["2,1704067200,t,b,1,1,1", "1,1704067200,t,b,4,0,0"]}
RATINGS = {"a.csv": ["1,10,5", "1,20,5", "2,10,4"], "b.csv": ["2,20,4", "3,30,1", "3,40,1", "4,40,2", "4,30,2"]}


def _land(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as file:
        file.write("\n".join(lines) + "\n")


def test_table_joins_see_new_rows(spark, scratch):
    path = f"{scratch}/movies"
    ratings = spark.createDataFrame([(1, 1, 3.0), (2, 1, 3.0)], "movie_id long, customer_id long, rating double")
    ratings = ratings.withColumn("rated_on", F.current_date())
    for movies, orphans in (([1], 1), ([2], 0)):
        spark.createDataFrame([(m,) for m in movies], "movie_id long").write.mode("append").parquet(path)
        assert orphan_ratings(ratings, spark.read.parquet(path)).count() == orphans


def test_files_of_the_same_name_stay_apart(spark, scratch):
    _land(f"{scratch}/in/d 1", "x.csv", ["a", "b"])
    _land(f"{scratch}/in/d2", "x.csv", ["c"])
    _land(f"{scratch}/in", "x.csv", ["d"])
    rows = {(r.file_name.replace("%20", " "), r.line_no): r.value for r in read_text_lines(spark, f"{scratch}/in").collect()}
    assert rows == {("d 1/x.csv", 1): "a", ("d 1/x.csv", 2): "b", ("d2/x.csv", 1): "c", ("x.csv", 1): "d"}


def test_line_terminators_are_no_part_of_numbers(spark):
    texts = ["3", "3\r", "3\n", "3 ", "3.5\u0085", "-3", " 3 "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = rows.select(is_integer_text(F.col("t")), is_decimal_text(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(t.strip(" ") in ("3", "-3"),) * 2 for t in texts]


def test_every_time_has_an_hour(spark):
    low, high = -(2**63), 2**63 - 1
    cycle = 146_097 * 86_400
    july = 1_721_044_800  # noon UTC in July 2024, 8 in New York
    times = [low, high, july, july + cycle * 10**6, 0, None]
    rows = spark.createDataFrame([(t,) for t in times], "t long")
    hours = [r[0] for r in rows.select(local_hour("t")).collect()]
    assert hours[2:] == [8, 8, 19, None] and all(0 <= h <= 23 for h in hours[:2])


def test_streams_read_folders_of_parts(spark, scratch):
    table = spark.range(100).selectExpr(
        "id % 7 as photo_id", "id * 3600 as unix_time", "'t' as title", "'b' as board",
        "id as upvotes", "1L as downvotes", "0L as comments",
    )
    table.repartition(5).write.parquet(f"{scratch}/photo_posts.parquet")
    got = {tuple(r) for r in streams.stream_photo_impact(spark, scratch).collect()}
    assert got == {(p, sum(i + 1 for i in range(100) if i % 7 == p)) for p in range(7)}


def test_everyone_gets_recommendations(spark):
    """Heavy raters, raters of unlisted movies and customers without a usable rating."""
    rows = [(c, m, float(1 + (c + m) % 5)) for c in range(1, 31) for m in range(1, 41) if (c * m) % 3]
    rows += [(c, 1000 + m, 5.0) for c in range(1, 31) for m in range(60)]
    rows += [(100, 1, None), (101, 2, 9.0), (102, 2000, 4.0)]
    ratings = spark.createDataFrame(rows, "customer_id long, movie_id long, rating double")
    movies = spark.createDataFrame([(m,) for m in range(1, 61)], "movie_id long")
    got = movie_recommendations(ratings, movies, k=10).collect()
    seen = {(c, m) for c, m, _ in rows}
    for customer in {c for c, *_ in rows}:
        own = [r.movie_id for r in got if r.customer_id == customer]
        open_ = [m for m in {m for _, m, r in rows if m <= 60} if (customer, m) not in seen]
        assert len(own) == min(10, len(open_)) or customer >= 100 and len(own) == 10
        assert all(m <= 60 and (customer, m) not in seen for m in own)


def test_communities_settle(spark):
    path = spark.range(1, 41).selectExpr("id as src", "id + 1 as dst", "2L as weight")
    labels = {r.customer_id: r.community_id for r in graph_algos.label_propagation(path).collect()}
    for node, label in labels.items():
        near = [labels[n] for n in (node - 1, node + 1) if n in labels]
        assert label in near

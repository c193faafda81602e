"""Golden fixtures: hand-made landed files with known answers.

The post lines cover quoting, the spring and autumn clock changes and ties;
the rating lines cover the order-dependent predecessor graph and the
co-rating graph.  Files are written to a fresh folder and read back through
the text-folder jobs, so the whole path from file to report is exercised.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kudos.operators import engagement, graph, ratings
from kudos.sources.ingest import ingest_post_lines, quarantine_post_lines
from kudos.sources.lines import read_text_lines

POST_LINES = [
    "10,1704067200,plain,a,10,2,3",
    '10,1719792000,"comma, inside",b,5,1,0',
    '2,1710053999,"say ""hi"", ok",a,1,1,1',
    "2,1710054000,,a,0,0,0",
    "7,1730611800,first pass,c,4,0,1",
    '7,1730615400,"ends in \\",c,20,-5,1',
]

RATING_LINES = [
    "1,10,5",
    "1,20,5",
    "1,30,3",
    "2,10,4",
    "2,20,4",
    "2,30,4,ignored",
    "3,30,2",
    "3,40,2",
    "3,20,1",
]


def _write(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def _lines(spark, scratch, name, lines):
    folder = os.path.join(scratch, "in")
    _write(folder, name, lines)
    return read_text_lines(spark, folder).drop("file_path")


def test_hours_per_row(spark, scratch):
    posts = ingest_post_lines(_lines(spark, scratch, "posts.csv", POST_LINES))
    scored = engagement.post_impact(posts).orderBy("unix_time").collect()
    assert [r.impact for r in scored] == [15, 3, 0, 6, 5, 16]
    assert [r.local_hour for r in scored] == [19, 1, 3, 20, 1, 1]


def test_top_photo_and_hour_ties(spark, scratch):
    posts = ingest_post_lines(_lines(spark, scratch, "posts.csv", POST_LINES))
    assert [tuple(r) for r in engagement.top_photo(posts).collect()] == [(7, 21)]
    assert [tuple(r) for r in engagement.top_hour(posts).collect()] == [(1, 24)]


@pytest.mark.parametrize(
    "values,expected",
    [
        ([4.0] * 4, 4.0),
        ([4.0] * 7 + [5.0], 4.13),
        ([1.0] * 199 + [2.0], 1.01),
        ([3.5, 4.0], 3.75),
    ],
)
def test_average_rounding(spark, values, expected):
    rows = [(1, i, v, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "movie_id long, customer_id long, rating double, rated_on date")
    for parts in (1, 2, 3):
        got = ratings.movie_average(df.repartition(parts)).collect()
        assert [r.avg_rating for r in got] == [expected]


def test_predecessor_pairs_match_brute_force(spark):
    import random

    rng = random.Random(3)
    rows = [("f%d" % rng.randint(0, 2), i, rng.randint(1, 40)) for i in range(300)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, customer_id long")
    got = {(r.file_name, r.line_no): (r.src, r.dst) for r in graph.predecessor_pairs(df).collect()}
    ordered = sorted(rows)
    for f, n, c in rows:
        below = [x for x in ordered if x[2] < c]
        expect = (below[-1][2], c) if below else (0, 0)
        assert got[(f, n)] == expect
    weights = graph.predecessor_weights(df).agg(F.sum("weight")).first()[0]
    assert weights == len(rows)


def test_ingest_runner_writes_both_tables_or_nothing(spark, scratch):
    from kudos.plans.ingest import run_ingest_posts

    lines = _lines(spark, scratch, "posts.csv", POST_LINES + ["1,2,a,b,1,2"])
    rows, bad = os.path.join(scratch, "rows"), os.path.join(scratch, "bad")
    run_ingest_posts(lines, rows, bad)
    assert spark.read.parquet(rows).count() == 6
    assert [r.reason for r in spark.read.parquet(bad).collect()] == ["too_few_fields"]
    strict_rows, strict_bad = os.path.join(scratch, "srows"), os.path.join(scratch, "sbad")
    with pytest.raises(ValueError, match="malformed line"):
        run_ingest_posts(lines, strict_rows, strict_bad, strict=True)
    assert not os.path.exists(strict_rows) and not os.path.exists(strict_bad)

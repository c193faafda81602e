"""Plan shape: filters reach the scan, columns are pruned, no Python and no
cartesian products on the hot paths, partial top-k limits before shuffles."""

from __future__ import annotations

import pytest

from kudos.plans import engagement, graphs, ingest, ratings
from tests.conftest import scale_folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        engagement.photo_impact,
        engagement.hour_impact,
        engagement.top_photos_per_board,
        engagement.impact_rank,
        engagement.repost_decay,
        ratings.movie_average,
        ratings.latest_ratings,
        graphs.co_rating_graph,
        graphs.predecessor_weights,
        ingest.ingest_post_lines,
    ],
)
def test_no_python_or_cartesian(spark, query):
    plan = _plan(query(spark, scale_folder("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark):
    df = engagement.hour_impact(spark, scale_folder("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "title" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "photo_id" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_null_filter_pushed_to_scan(spark):
    df = engagement.repost_lag(spark, scale_folder("sf0.01"))
    df.collect()
    assert "IsNotNull(unix_time)" in _plan(df)


def test_per_board_top_k_limits_before_shuffle(spark):
    df = engagement.top_photos_per_board(spark, scale_folder("sf0.01"))
    assert "WindowGroupLimit" in _plan(df)


def test_sorted_totals_come_back_in_order(spark):
    rows = engagement.sorted_totals(spark, scale_folder("sf0.01")).collect()
    ids = [r.photo_id for r in rows]
    assert ids == sorted(ids) and len(ids) == len(set(ids))


def test_checked_broadcast_falls_back_to_shuffle_join(spark):
    from kudos.operators.common import join_small

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(0, 1000, 3).withColumnRenamed("id", "k")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        over = join_small(big, small, "k", max_rows=10)
        under = join_small(big, small, "k", max_rows=10_000)
        assert "BroadcastExchange" not in over._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in under._jdf.queryExecution().sparkPlan().toString()
        assert over.count() == under.count() == 334
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_per_key_join_splits_hot_keys(spark):
    from pyspark.sql import functions as F

    from kudos.operators.common import join_per_key

    # One key holds a third of the rows; the rest are spread thinly.
    rows = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id")).alias("k"),
        F.col("id").alias("row"),
    )
    facts = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    got = join_per_key(rows, facts, "k", "n")
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan
    expected = rows.join(facts, "k")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert got.where(F.col("k") == -1).count() == 10_000

"""Approximate aggregates: distinct counts, quantiles and frequent items.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna sketch
built into Spark; both merge partial sketches, so a hot group never gathers
its rows in one place.  Frequent items use mergeable Misra-Gries summaries
built per partition with pandas and merged by an ordinary aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudos.session import cut_lineage

from kudos.functions.columns import normalize_board
from kudos.operators.engagement import scored

# Relative standard deviation of the distinct-count sketch: about 1% keeps
# nearly every estimate within a few percent.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy; rank error is about n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_movie_customers(ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct customers per movie (null ratings included)."""
    return ratings.groupBy("movie_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers")
    )


def approx_board_photos(posts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct photos per normalized board."""
    return (
        posts.where(F.col("board").isNotNull())
        .groupBy(normalize_board("board").alias("board"))
        .agg(F.approx_count_distinct("photo_id", rsd).cast("double").alias("photos"))
    )


def approx_impact_quantiles(posts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per normalized board: exact row count and approximate p50 and p90 of impact."""
    q = F.percentile_approx("impact", [0.5, 0.9], accuracy)
    return (
        scored(posts)
        .where(F.col("board").isNotNull())
        .groupBy(normalize_board("board").alias("board"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("board", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary of ``item`` with ``counters`` slots.

    Batches are folded in with the mergeable-summary rule: add the batch's
    exact counts, then if more than ``counters`` items remain, subtract the
    (counters+1)-th largest count from all and drop the non-positive ones.
    Each item's count is under-estimated by at most rows / (counters + 1).
    A final row with a null item carries the partition's row count.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            counts = batch["item"].value_counts()
            summary = summary.add(counts, fill_value=0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        out = pd.DataFrame(
            {"item": summary.index.astype("int64"), "count": summary.values.astype("int64")}
        )
        total = pd.DataFrame({"item": pd.array([None], dtype="Int64"), "count": [rows]})
        yield pd.concat([out.astype({"item": "Int64"}), total], ignore_index=True)

    return summarize


def heavy_hitters(
    df: DataFrame, item: str, support: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Items making up at least ``support`` of all rows, found in one pass.

    Returns ``(item, estimate)`` where the estimate is within ``error`` * N
    below the true count.  Every item at or above ``support`` is returned,
    and nothing below ``support - error``.
    """
    counters = int(1 / error) + 1
    summaries = df.select(F.col(item).cast("long").alias("item")).mapInPandas(
        _misra_gries(counters), "item long, count long"
    )
    # Written once, so that the total and the candidates come from one pass over the rows.
    merged = cut_lineage(summaries.groupBy("item").agg(F.sum("count").alias("count")))
    total = merged.where(F.col("item").isNull()).select(
        F.lit(0).alias("one"), F.col("count").alias("total")
    )
    candidates = merged.where(F.col("item").isNotNull()).withColumn("one", F.lit(0))
    # ``total`` is exactly one row (the merged row count), so it is broadcast.
    return (
        candidates.join(F.broadcast(total), "one")
        .where(F.col("count") >= (support - error) * F.col("total"))
        .select("item", F.col("count").cast("double").alias("estimate"))
    )


def approx_top_photos(posts: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Photos submitted in at least ``support`` of all rows, with estimated counts."""
    return heavy_hitters(posts.where(F.col("photo_id").isNotNull()), "photo_id", support, error / 2).select(
        F.col("item").alias("photo_id"), F.col("estimate").alias("submissions")
    )

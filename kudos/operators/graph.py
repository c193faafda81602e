"""Customer graphs built from ratings.

Two graphs are offered:

* the co-rating graph: customers ``src < dst`` linked with weight = number of
  distinct ``(movie, rating)`` values both gave;
* the predecessor graph, which the established customer-graph report is
  built on: every rating line of customer ``c`` pairs ``c`` with the
  customer ``p`` on the last line (in input order) whose id is below ``c``,
  or with the sentinel ``(0, 0)`` when there is none.  Movie and rating play
  no part there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudos.operators.common import join_per_key
from kudos.operators.pairs import DEFAULT_BLOCK_SIZE, group_pair_counts, group_pairs
from kudos.operators.prefix import exclusive_prefix
from kudos.session import cut_lineage


# --- co-rating graph -------------------------------------------------------


def rating_triples(ratings: DataFrame) -> DataFrame:
    """Distinct ``(movie_id, rating, customer_id)`` of non-null ratings."""
    return (
        ratings.where(F.col("rating").isNotNull())
        .select("movie_id", "rating", "customer_id")
        .distinct()
    )


def co_rating_pairs(ratings: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """One row per shared ``(movie_id, rating)`` and customer pair ``src < dst``."""
    return group_pairs(rating_triples(ratings), ["movie_id", "rating"], "customer_id", block_size)


def co_rating_weights(ratings: DataFrame, min_weight: int = 1) -> DataFrame:
    """Weight of every customer pair sharing at least ``min_weight`` ``(movie, rating)`` values."""
    triples = cut_lineage(rating_triples(ratings))
    counts = group_pair_counts(triples, ["movie_id", "rating"], "customer_id", min_weight)
    return counts.withColumnRenamed("count", "weight")


def co_rating_graph(ratings: DataFrame, min_weight: int = 2) -> DataFrame:
    """Edges ``(src, dst, weight)`` of the co-rating graph with weight >= ``min_weight``."""
    return co_rating_weights(ratings, min_weight)


# --- predecessor graph -----------------------------------------------------


def predecessor_of_customers(lines: DataFrame) -> DataFrame:
    """Per customer: its line count ``n`` and its predecessor ``p`` (null if none).

    ``lines`` holds one row per well-formed line with ``file_name``,
    ``line_no`` and ``customer_id``; input order is ``(file_name, line_no)``.
    The predecessor of ``c`` is the customer whose last line is latest among
    all customers below ``c``: an exclusive prefix max over customers, where
    each customer contributes ``(its last position, its id)``.
    """
    per_customer = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct("file_name", "line_no")).alias("last_pos"),
    )
    valued = per_customer.withColumn(
        "last", F.struct(F.col("last_pos").alias("pos"), F.col("customer_id").alias("who"))
    )
    return exclusive_prefix(valued, key="customer_id", value="last", how="max").select(
        "customer_id", "n", F.col("prefix.who").alias("p")
    )


def predecessor_pairs(lines: DataFrame) -> DataFrame:
    """One row per well-formed line: file_name, line_no, customer_id, src, dst."""
    pred = predecessor_of_customers(lines).select("customer_id", "p", "n")
    rows = lines.select("file_name", "line_no", "customer_id")
    return join_per_key(rows, pred, "customer_id", "n").select(
        "file_name",
        "line_no",
        "customer_id",
        F.coalesce("p", F.lit(0)).cast("long").alias("src"),
        F.when(F.col("p").isNull(), F.lit(0)).otherwise(F.col("customer_id")).cast("long").alias("dst"),
    )


def predecessor_weights(lines: DataFrame) -> DataFrame:
    """Unfiltered weights of the predecessor graph.

    Every line of customer ``c`` yields the same pair, and different customers
    yield different pairs, so the weight of ``(p, c)`` is ``c``'s line count;
    no per-line join is needed.
    """
    pred = predecessor_of_customers(lines)
    return pred.select(
        F.coalesce("p", F.lit(0)).cast("long").alias("src"),
        F.when(F.col("p").isNull(), F.lit(0)).otherwise(F.col("customer_id")).cast("long").alias("dst"),
        F.col("n").alias("weight"),
    )


def predecessor_graph(lines: DataFrame, min_weight: int = 2) -> DataFrame:
    """Predecessor pairs yielded by at least ``min_weight`` lines (sentinel included)."""
    return predecessor_weights(lines).where(F.col("weight") >= min_weight)

"""Token totals that follow a changing corpus.

Totals are kept per source, language and tokenizer version as a table of signed
changes: an insert adds a document and its tokens, a delete takes them away, and
a revised count is both.  Changes come in named batches, and a batch counts
once however often it is committed.  The table is only appended to, so
committing a batch costs as much as the batch and never a read of the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ("source", "lang", "tokenizer")
SUMS_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"
DELTA_SCHEMA = f"{SUMS_SCHEMA}, batch string, attempt string, attempt_rows long"


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add the documents of ``counts`` (``GROUP`` columns and ``n_tokens``)."""
    return counts.select(*GROUP, F.lit(1).alias("sign"), "n_tokens")


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take documents away; ``counts`` has what was counted for them."""
    return counts.select(*GROUP, F.lit(-1).alias("sign"), "n_tokens")


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace earlier counts of documents by new ones."""
    return deleted(before).unionByName(inserted(after))


def _complete_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """One complete attempt of each batch: a failed one has fewer rows than it names."""
    deltas = spark.read.schema(DELTA_SCHEMA).parquet(folder)
    attempts = deltas.groupBy("batch", "attempt", "attempt_rows").agg(F.count(F.lit(1)).alias("rows"))
    return (
        attempts.where(F.col("rows") == F.col("attempt_rows"))
        .groupBy("batch")
        .agg(F.min("attempt").alias("attempt"))
    )


def commit(changes: DataFrame, folder: str, batch: str) -> bool:
    """Add a batch of changes to the table in ``folder``; False if it already has the batch.

    A repeated or restarted commit, or two at a time, leave the totals right: each
    attempt is marked, and only one complete attempt of a batch is ever counted.
    Null counts add no tokens, null sources and languages are groups of their own,
    and further columns of ``changes`` are ignored.
    """
    spark = changes.sparkSession
    spark.createDataFrame([], DELTA_SCHEMA).write.mode("append").parquet(folder)
    if not _complete_attempts(spark, folder).where(F.col("batch") == batch).isEmpty():
        return False
    sums = changes.groupBy(*GROUP).agg(
        F.sum("sign").cast("long").alias("documents"),
        F.coalesce(F.sum(F.col("sign") * F.col("n_tokens")), F.lit(0)).cast("long").alias("tokens"),
    )
    # An empty group marks the batch, so that one without changes is known as well.
    mark = spark.createDataFrame([(None, None, None, 0, 0)], SUMS_SCHEMA)
    sums = sums.unionByName(mark).persist()
    try:
        sums.select(
            "*",
            F.lit(batch).alias("batch"),
            F.lit(uuid.uuid4().hex).alias("attempt"),
            F.lit(sums.count()).cast("long").alias("attempt_rows"),
        ).coalesce(1).write.mode("append").parquet(folder)
    finally:
        sums.unpersist()
    return True


def totals(
    spark: SparkSession, folder: str, by: Sequence[str] = GROUP, without: Sequence[str] = ()
) -> DataFrame:
    """Current ``documents`` and ``tokens`` per group, over all committed batches but those ``without``."""
    deltas = spark.read.schema(DELTA_SCHEMA).parquet(folder).where(~F.col("batch").isin(*without))
    counted = deltas.join(_complete_attempts(spark, folder), ["batch", "attempt"], "left_semi")
    sums = counted.groupBy(*by).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents != 0 OR tokens != 0")

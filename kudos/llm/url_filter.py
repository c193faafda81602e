"""Allow or block page addresses by rules and a learned model.

A rule names a host and a path prefix and also covers the host's subdomains; the
longest rule that fits decides.  Addresses without a rule are judged by a
logistic regression on hashed character n-grams of host and path, trained from a
small table of labelled addresses.  Everything runs as Spark expressions and
Spark ML stages.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18
GRAM_SIZES = (3, 4, 5)


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null or an address without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _grams(size: int) -> Column:
    """All runs of ``size`` characters of ``address``; the whole address if it is shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.length("address") - size + 1, F.lit(1)))
    return F.transform(starts, lambda at: F.substring("address", at, F.lit(size)))


def _featurize(addresses: DataFrame) -> DataFrame:
    """Hashed character n-grams of host and path as ``features``.

    Numbers count as one character, since page numbers say nothing about a page.
    """
    text = F.regexp_replace(F.concat(F.lit("^"), "host", F.lit("$"), "path"), "[0-9]+", "0")
    grams = F.concat(*map(_grams, GRAM_SIZES))
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    return hashed.transform(addresses.withColumn("address", text).withColumn("grams", grams)).drop("address", "grams")


def train(labelled: DataFrame, regularization: float = 0.0001) -> LogisticRegressionModel:
    """Fit the model on ``(host, path, label)`` rows, a table small enough for one partition.

    Features are not standardized: that would favour n-grams seen once, which
    single out addresses of the table and say nothing about others.
    """
    model = LogisticRegression(regParam=regularization, standardization=False, probabilityCol="chances")
    return model.fit(_featurize(labelled.coalesce(1)))


def judge(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: LogisticRegressionModel,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """``(id_col, host, path, rule, verdict, block_score)`` for every row of ``pages``.

    ``rule`` is the rule that decided, or null where the model did; the model
    blocks at a ``block_score`` of 0.5 or more.  An address without a host is
    scored like any other text.  Other columns are neither read nor returned.
    """
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):  # the longest comes first in the expression
        fits = ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    scored = model.transform(_featurize(parts)).withColumn("block_score", vector_to_array("chances")[1])
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        rule.alias("rule"),
        F.coalesce(verdict, learned).alias("verdict"),
        "block_score",
    )

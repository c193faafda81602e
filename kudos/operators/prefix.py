"""Exclusive prefix aggregates over a sorted 64-bit key, without a global window.

For each row of a table with distinct ``(partition columns, key)`` the prefix
is the sum (or max) of ``value`` over the rows with the same partition
columns and a smaller key.  A plain ``Window.orderBy(key)`` would move every
row of a partition into one task.  Instead the key space is cut into groups
of ``2**bits`` consecutive keys and the work is done level by level:

* level 0 takes a window prefix inside each group (at most ``2**bits`` rows,
  because keys are distinct integers);
* each group is reduced to one row keyed by ``key >> bits``, which forms the
  next level, and so on until the keys fit in one group;
* prefixes are then pushed back down: a row's prefix combines its in-group
  prefix with the prefix of its group at the level above.

Every window partition holds at most ``2**bits`` rows whatever the data, and
the upper levels are tiny when keys are dense.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "max": F.max}


def _combine(how: str, a: Column, b: Column) -> Column:
    if how == "sum":
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    return F.greatest(a, b)  # greatest ignores nulls


def exclusive_prefix(
    df: DataFrame,
    key: str,
    value: str,
    how: str = "sum",
    partition_cols: Sequence[str] = (),
    bits: int = 16,
) -> DataFrame:
    """Return ``df`` with a ``prefix`` column.

    ``key`` must be a 64-bit integer column, distinct within the partition
    columns.  ``how`` is ``"sum"`` (prefix 0 when no smaller key exists) or
    ``"max"`` (prefix null then; any orderable value, such as a struct, works).
    """
    agg = _AGGS[how]
    parts = list(partition_cols)
    levels = -(-64 // bits)

    def group_of(level: int) -> Column:
        if level == levels - 1:
            return F.lit(0).cast("long")
        return F.shiftright("__k", bits)

    # Level 0 carries every input column; upper levels hold one row per group.
    tables = [df.withColumn("__k", F.col(key)).withColumn("__v", F.col(value))]
    tables[0] = tables[0].withColumn("__g", group_of(0))
    for level in range(1, levels):
        prev = tables[-1]
        nxt = prev.groupBy(*parts, F.col("__g").alias("__k")).agg(agg("__v").alias("__v"))
        tables.append(nxt.withColumn("__g", group_of(level)))

    def in_group(t: DataFrame) -> DataFrame:
        w = Window.partitionBy(*parts, "__g").orderBy("__k").rowsBetween(
            Window.unboundedPreceding, -1
        )
        return t.withColumn("__e", agg("__v").over(w))

    top = in_group(tables[-1])
    above = top.select(*parts, F.col("__k").alias("__g"), F.col("__e").alias("__p"))
    for level in range(levels - 2, -1, -1):
        inner = in_group(tables[level]).join(above, [*parts, "__g"], "left")
        prefix = _combine(how, F.col("__e"), F.col("__p"))
        if level == 0:
            return inner.withColumn("prefix", prefix).drop("__k", "__v", "__g", "__e", "__p")
        above = inner.select(*parts, F.col("__k").alias("__g"), prefix.alias("__p"))
    raise AssertionError("unreachable")

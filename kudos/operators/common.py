"""Small plan helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudos.session import cut_lineage


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = 1_000_000,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only after checking its size.

    The small side is written once to the checkpoint folder, so the count and the
    join share one computation, and every call sees the data as it is then.
    Within ``max_rows`` it is broadcast and the big side is not shuffled; beyond
    it a shuffle join is planned and adaptive execution handles skew.
    """
    small = cut_lineage(small)
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


def join_per_key(
    rows: DataFrame,
    facts: DataFrame,
    key: str | Sequence[str],
    count_col: str,
    hot_fraction: float = 0.001,
    how: str = "inner",
) -> DataFrame:
    """Attach per-key facts to rows without sending a hot key to one task.

    ``facts`` holds one row per key with ``count_col``, the number of rows of
    that key.  Keys holding more than ``hot_fraction`` of all rows are hot;
    there are at most ``1 / hot_fraction`` of them, a proven bound, so their
    facts are broadcast and hot rows join in place without any shuffle.  The
    remaining rows take an ordinary shuffle join, in which no key is large.
    ``facts`` is written once to the checkpoint folder for both joins.  ``how`` may
    be ``left`` to keep rows without facts.
    """
    keys = [key] if isinstance(key, str) else list(key)
    facts = cut_lineage(facts)
    total = facts.agg(F.sum(count_col)).first()[0] or 0
    hot = facts.where(F.col(count_col) > F.lit(hot_fraction * total))
    hot_rows = rows.join(F.broadcast(hot), keys)
    cold_rows = rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti").join(
        facts.where(F.col(count_col) <= F.lit(hot_fraction * total)), keys, how
    )
    return hot_rows.unionByName(cold_rows)

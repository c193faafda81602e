"""All pairs of members within each group, as a skew-proof equi-join.

A group of ``n`` members yields ``n(n-1)/2`` pairs.  A plain self-join on
the group key sends every pair of a hot group to one task.  Here each group
is split into ``s = ceil(n / block_size)`` blocks by a hash of the member, and
the pairs of the group are produced in cells ``(i, j)`` with ``i <= j``: the left
side of cell ``(i, j)`` holds block ``i`` and the right side block ``j``.
Each member is replicated ``s + 1`` times in all, and each cell joins at most
about ``block_size**2`` candidate pairs, spread over the cluster by the
shuffle on ``(group, i, j)``.  Small groups have ``s = 1`` and cost no
replication.  Every unordered pair ``a < b`` appears in exactly one cell.

Where only the number of groups that two members share is wanted, the pairs
themselves need not travel.  :func:`group_pair_counts` cuts the members, not the
groups, into blocks, and brings all groups of two blocks to one task, which counts
their pairs alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudos.operators.common import join_small
from kudos.session import cut_lineage

DEFAULT_BLOCK_SIZE = 512
# A task that counts pairs holds this many at once, besides those of one member.
PAIRS_AT_ONCE = 2_000_000
# Every row is sent once per block, so blocks beyond those that keep a cluster busy only cost disk.
USUAL_BLOCKS = 16


def group_pairs(
    members: DataFrame,
    group_cols: Sequence[str],
    member: str,
    block_size: int = DEFAULT_BLOCK_SIZE,
    max_broadcast_groups: int = 2_000_000,
) -> DataFrame:
    """Return ``(group_cols..., src, dst)`` for every pair ``src < dst`` within a group.

    ``members`` must hold distinct ``(group_cols, member)`` rows.
    """
    groups = list(group_cols)
    # Null keys never pair.  Filtering them here also makes both sides of the
    # self-join the same plan, so Spark reuses one exchange for both.
    present = F.col(member).isNotNull()
    for g in groups:
        present = present & F.col(g).isNotNull()
    members = members.where(present)
    sizes = members.groupBy(*groups).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(block_size)).cast("int").alias("blocks")
    )
    blocked = join_small(members, sizes, groups, max_rows=max_broadcast_groups).withColumn(
        "block", F.pmod(F.xxhash64(F.col(member)), F.col("blocks")).cast("int")
    )
    left = blocked.select(
        *groups,
        F.col(member).alias("a"),
        F.col("block").alias("cell_i"),
        F.explode(F.sequence(F.col("block"), F.col("blocks") - 1)).alias("cell_j"),
    )
    right = blocked.select(
        *groups,
        F.col(member).alias("b"),
        F.explode(F.sequence(F.lit(0), F.col("block"))).alias("cell_i"),
        F.col("block").alias("cell_j"),
    )
    return (
        left.join(right, [*groups, "cell_i", "cell_j"])
        .where((F.col("cell_i") < F.col("cell_j")) | (F.col("a") < F.col("b")))
        .select(*groups, F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
    )


def group_pair_counts(
    members: DataFrame,
    group_cols: Sequence[str],
    member: str,
    min_count: int = 1,
    pairs_per_tile: int = 4_000_000,
    rows_per_block: int = 4_000_000,
    max_broadcast_groups: int = 2_000_000,
) -> DataFrame:
    """Return ``(src, dst, count)``: the number of groups that hold both members ``src < dst``.

    ``members`` must hold distinct ``(group_cols, member)`` rows and whole numbers as
    members.  Pairs that share fewer than ``min_count`` groups are left out.

    Members are hashed into blocks, and each tile of two blocks is counted by one
    task.  A row is sent once per block, however large its group is.  More than
    ``USUAL_BLOCKS`` are made only where a block would hold over ``rows_per_block`` rows.
    """
    groups = list(group_cols)
    members = members.where(F.col(member).isNotNull())
    sizes = members.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.min(member).alias("low"), F.max(member).alias("high"))
    shared = cut_lineage(sizes.where(F.col("n") > 1).withColumn("group", F.monotonically_increasing_id()))
    n = F.col("n").cast("double")
    rows, squares, low, high = shared.agg(
        *(F.coalesce(x, F.lit(0)) for x in (F.sum(n), F.sum(n * n), F.min("low"), F.max("high")))
    ).first()
    # Half as wide numbers take half the room on their way to the tasks.
    kind = "int" if low >= -(2**31) and high < 2**31 else "long"
    blocks = max(1, math.ceil(min(USUAL_BLOCKS, math.sqrt(squares / pairs_per_tile))), math.ceil(rows / rows_per_block))
    lists = (
        join_small(members, shared.select("group", *groups), groups, max_rows=max_broadcast_groups)
        .select("group", F.col(member).cast(kind).alias("member"))
        .groupBy("group", F.pmod(F.xxhash64("member"), F.lit(blocks)).cast("int").alias("block"))
        .agg(F.collect_list("member").alias("members"))
    )
    tile = F.least("block", "other") * blocks + F.greatest("block", "other")
    return (
        lists.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .select(tile.alias("tile"), (F.col("block") - F.col("other")).alias("side"), "group", "members")
        .repartition(blocks * (blocks + 1) // 2, "tile")
        .groupBy("tile")
        .applyInArrow(_tile_counter(min_count), "src long, dst long, count long")
    )


def _tile_counter(min_count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the pairs between two blocks; ``side`` is 0 where a block meets itself."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches)).combine_chunks()
        side = rows["side"].to_numpy()

        def entries(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            lists = rows.filter(pa.array(chosen)).combine_chunks()
            lengths = lists["members"].combine_chunks().value_lengths().to_numpy()
            found = lists["members"].combine_chunks().flatten().to_numpy()
            return np.repeat(lists["group"].to_numpy(), lengths), found.astype(np.int64)

        left_group, left = entries(side <= 0)
        right_group, right = entries(side >= 0)
        ids, right = np.unique(right, return_inverse=True)
        order = np.argsort(right_group, kind="stable")
        right_group, right = right_group[order], right[order].astype(np.int32)
        order = np.argsort(left, kind="stable")
        left_group, left = left_group[order], left[order]
        start = np.searchsorted(right_group, left_group)
        partners = np.searchsorted(right_group, left_group, side="right") - start
        ends = np.cumsum(partners)
        at = 0
        while at < len(left):
            # All rows of a member are counted together.
            last = np.searchsorted(ends, ends[at] + PAIRS_AT_ONCE, side="right") - 1
            stop = np.searchsorted(left, left[last], side="right")
            (here, own), n = np.unique(left[at:stop], return_inverse=True), partners[at:stop]
            # Half as wide numbers are sorted more than twice as fast.
            kind = np.int32 if max(len(here) * len(ids), n.sum()) < 2**31 else np.int64
            shift = (start[at:stop] - np.cumsum(n) + n).astype(kind)
            near = right[np.arange(n.sum(), dtype=kind) + np.repeat(shift, n)].astype(kind, copy=False)
            pairs = np.repeat((own * len(ids)).astype(kind), n) + near
            if side[0] == 0:
                pairs = pairs[np.repeat(np.searchsorted(ids, left[at:stop]).astype(kind), n) < near]
            pairs.sort()
            first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])[: len(pairs)])
            counts = np.diff(first, append=len(pairs))
            first, counts = first[counts >= min_count], counts[counts >= min_count]
            a, b = here[pairs[first] // len(ids)], ids[pairs[first] % len(ids)]
            yield pa.RecordBatch.from_arrays([np.minimum(a, b), np.maximum(a, b), counts], ["src", "dst", "count"])
            at = stop

    return count

"""Mixing sources to target weights under a token budget.

Sources form a tree, for example domain, language, source.  The budget goes
down the tree in proportion to the weights.  A branch that has fewer tokens
than its share gives the rest to its siblings, and only what all siblings
together cannot supply goes back to the level above.

Each leaf then supplies its budget in epochs: whole passes over its documents
and a token-prefix of one more pass in a seeded random order.  The prefix is
found as a cutoff of the order, so choosing documents is a plain filter: the
texts are neither sorted nor shuffled, even if one source holds most rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kudos.session import cut_lineage

ORDER_BUCKETS = 1 << 12
MOST_LEAVES = 1_000_000

Path = tuple[str, ...]


def share_out(budget: int, supplies: Mapping[str, int], weights: Mapping[str, float]) -> dict[str, int]:
    """Split ``budget`` by weight; what a full member cannot take goes to the others."""
    given: dict[str, int] = {}
    open_ = {k: weights[k] for k, supply in supplies.items() if supply and weights[k] > 0}
    while open_:
        total = sum(open_.values())
        full = [k for k, w in open_.items() if supplies[k] <= budget * w / total]
        if not full:
            shares = {k: int(budget * w / total) for k, w in open_.items()}
            for k in sorted(open_)[: budget - sum(shares.values())]:  # what rounding left over
                shares[k] += 1
            return {k: 0 for k in supplies} | given | shares
        for k in full:
            given[k] = supplies[k]
            budget -= supplies[k]
            del open_[k]
    return {k: 0 for k in supplies} | given


def leaf_budgets(
    supplies: Mapping[Path, int], weights: Mapping[Path, float], budget: int, default_weight: float = 1.0
) -> dict[Path, int]:
    """Token budget of every leaf.

    ``supplies`` has the most tokens each leaf can give.  ``weights`` maps nodes
    of the tree, such as ``("web",)`` or ``("web", "de")``, to weights that count
    among siblings; nodes that it leaves out have ``default_weight``.
    """

    def down(budget: int, supplies: Mapping[Path, int], at: Path) -> dict[Path, int]:
        if set(supplies) == {at}:
            return {at: min(budget, supplies[at])}
        branches: dict[str, dict[Path, int]] = defaultdict(dict)
        for path, supply in supplies.items():
            branches[path[len(at)]][path] = supply
        shares = share_out(
            budget,
            {k: sum(leaves.values()) for k, leaves in branches.items()},
            {k: weights.get((*at, k), default_weight) for k in branches},
        )
        return {p: n for k, leaves in branches.items() for p, n in down(shares[k], leaves, (*at, k)).items()}

    return down(budget, supplies, ()) if supplies else {}


def _level(name: str) -> Column:
    """A level's value; null is a branch of its own, named by the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _order(id_col: str, epoch: Column, seed: int) -> Column:
    """Place of a document in the random order of an epoch."""
    return F.xxhash64(F.lit(seed), epoch, F.col(id_col))


def mixture(
    counted: DataFrame,
    levels: Sequence[str],
    weights: Mapping[Path, float],
    share: float,
    max_epochs: int = 4,
    seed: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """How to draw from every leaf: ``(leaf, epochs, cutoff)``.

    ``counted`` has the id, the ``levels`` and ``n_tokens`` of every document.  The
    budget is ``share`` times all tokens, and a leaf is read ``max_epochs`` times at
    most.  A leaf gives ``epochs`` whole passes, and of one more pass the documents
    whose place in its order is not after ``cutoff`` (null: none).  That prefix
    never exceeds the leaf's budget; rows that repeat an id go together.
    """
    leaf = F.array(*map(_level, levels)).alias("leaf")
    counted = counted.select(F.col(id_col).alias("id"), leaf, F.col("n_tokens").alias("n"))
    totals = counted.groupBy("leaf").agg(F.sum("n").alias("tokens")).limit(MOST_LEAVES + 1).collect()
    if len(totals) > MOST_LEAVES:
        raise ValueError(f"a mixture has at most {MOST_LEAVES} leaves; join rare sources into one first")
    tokens = {tuple(r["leaf"]): r["tokens"] or 0 for r in totals}
    budgets = leaf_budgets({k: n * max_epochs for k, n in tokens.items()}, weights, int(share * sum(tokens.values())))
    plan = [(list(k), budgets[k] // n, budgets[k] % n) for k, n in tokens.items() if n]
    leaves = counted.sparkSession.createDataFrame(plan, "leaf array<string>, epochs int, rest long")

    placed = counted.join(F.broadcast(leaves), "leaf").withColumn("place", _order("id", F.col("epochs"), seed))
    bucket = F.shiftrightunsigned("place", 52).bitwiseXOR(F.lit(ORDER_BUCKETS // 2))
    placed = placed.withColumn("bucket", bucket)
    sums = placed.groupBy("leaf", "bucket", "rest").agg(F.sum("n").alias("n"))
    so_far = Window.partitionBy("leaf").orderBy("bucket")  # at most ORDER_BUCKETS rows a leaf
    ends = sums.withColumn("end", F.sum("n").over(so_far)).where(F.col("end") > F.col("rest"))
    # The bucket in which a leaf's budget ends; only its rows are put in order.
    before = (F.col("end") - F.col("n")).alias("before")
    first = ends.groupBy("leaf").agg(F.min(F.struct("bucket", before)).alias("at"))
    last = cut_lineage(first.select("leaf", "at.bucket", "at.before"))
    in_order = Window.partitionBy("leaf").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    cut = (
        placed.join(F.broadcast(last), ["leaf", "bucket"])
        .withColumn("end", F.col("before") + F.sum("n").over(in_order))
        .where(F.col("end") <= F.col("rest"))
        .groupBy("leaf")
        .agg(F.max("place").alias("cutoff"))
    )
    # With no row of that bucket inside the budget, the prefix ends with the bucket before.
    bucket_start = F.shiftleft(F.col("bucket").bitwiseXOR(F.lit(ORDER_BUCKETS // 2)).cast("long"), 52)
    cutoff = F.coalesce("cutoff", F.when(F.col("bucket") > 0, bucket_start - 1))
    return cut_lineage(
        leaves.join(last, "leaf", "left").join(cut, "leaf", "left").select("leaf", "epochs", cutoff.alias("cutoff"))
    )


def draw(docs: DataFrame, plan: DataFrame, levels: Sequence[str], seed: int = 0, id_col: str = "doc_id") -> DataFrame:
    """The drawn rows of ``docs``, one per epoch, with all their columns and ``epoch``.

    ``plan`` comes from :func:`mixture`, with the same ``levels`` and ``seed``.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "epoch"]
    place = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    rows = docs.select(place.alias("doc"), F.array(*map(_level, levels)).alias("leaf"), F.col(id_col).alias("id"))
    partial = F.coalesce(_order("id", F.col("epochs"), seed) <= F.col("cutoff"), F.lit(False))
    passes = F.col("epochs") + partial.cast("int")
    drawn = rows.join(F.broadcast(plan), "leaf").where(passes > 0)
    epoch = F.explode(F.sequence(F.lit(0), passes - 1)).alias("mix_epoch")
    return drawn.select("doc.*", epoch).select(*kept, F.col("mix_epoch").alias("epoch"))

"""Algorithms over an undirected weighted edge list ``(src, dst, weight)``.

Edges are held as a DataFrame with ``src < dst``; nodes are the customers on
an edge.  Iterative algorithms run one distributed round per loop and cut
their lineage each round in the shared checkpoint folder, so a lost executor
costs one round.  Convergence checks are single aggregate values returned to
the driver - never the graph itself.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kudos.operators.common import join_small
from kudos.session import Rounds, checkpoint_dir, cut_lineage


def both_directions(edges: DataFrame) -> DataFrame:
    """Adjacency rows ``(node, neighbor, weight)``, each edge in both directions."""
    # One pass: a union would compute the edges twice.
    forth = F.struct(F.col("src").alias("node"), F.col("dst").alias("neighbor"))
    back = F.struct(F.col("dst").alias("node"), F.col("src").alias("neighbor"))
    return edges.select(F.explode(F.array(forth, back)).alias("link"), "weight").select("link.*", "weight")


def nodes_of(edges: DataFrame) -> DataFrame:
    return both_directions(edges).select(F.col("node").alias("customer_id")).distinct()


def degree(edges: DataFrame) -> DataFrame:
    """Per node: number of edges touching it and the sum of their weights."""
    return both_directions(edges).groupBy(F.col("node").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("degree"), F.sum("weight").alias("strength")
    )


def top_neighbors(edges: DataFrame, k: int = 5) -> DataFrame:
    """Per node, its ``k`` heaviest neighbors (ties to the smaller id), ranked.

    Each task first drops the edges that cannot be among the ``k`` of either end,
    so only few rows per node and task are sorted and shuffled.
    """
    w = Window.partitionBy("node").orderBy(F.desc("weight"), F.asc("neighbor"))
    return (
        heaviest_by_task(edges, k)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            F.col("node").alias("customer_id"),
            "rank",
            F.col("neighbor").alias("neighbor_id"),
            "weight",
        )
    )


def heaviest_by_task(edges: DataFrame, k: int, rows_at_once: int = 1_000_000) -> DataFrame:
    """Adjacency rows ``(node, neighbor, weight)``: of the edges in each task, the ``k`` heaviest of every node.

    A task holds about ``rows_at_once`` rows besides those it keeps.  If it keeps more
    than four times as many, it passes them on and starts anew.
    """
    ends = both_directions(edges.select("src", "dst", "weight"))
    return edges.select("src", "dst", "weight").mapInArrow(_heaviest(k, rows_at_once), ends.schema)


def _heaviest(
    k: int, rows_at_once: int = 1_000_000, turned: bool = True
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the ``k`` heaviest rows of every node; if ``turned``, a row counts for both of its ends."""
    names = ["node", "neighbor", "weight"]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[list[np.ndarray]] = []
        kept = rows = 0
        last: list[np.ndarray] = []

        def chosen() -> list[np.ndarray]:
            """The best ``k`` of each node; ``last`` gets the row at place ``k`` where there is one."""
            node, near, weight = map(np.concatenate, zip(*waiting))
            order = np.lexsort((near, -weight, node))
            node, near, weight = node[order], near[order], weight[order]
            first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
            place = np.arange(len(node)) - np.repeat(first, np.diff(first, append=len(node)))
            last[:] = [x[place == k - 1] for x in (node, near, weight)]
            return [x[place < k] for x in (node, near, weight)]

        for batch in batches:
            src, dst, weight = batch.columns
            if src.null_count or dst.null_count or weight.null_count:
                yield pa.RecordBatch.from_arrays([src, dst, weight], names)
                if turned:
                    yield pa.RecordBatch.from_arrays([dst, src, weight], names)
                continue
            src, dst, weight = (x.to_numpy(zero_copy_only=False) for x in (src, dst, weight))
            node, near = src, dst
            if turned:
                node, near, weight = np.append(src, dst), np.append(dst, src), np.append(weight, weight)
            if last and len(last[0]):
                at = np.minimum(np.searchsorted(last[0], node), len(last[0]) - 1)
                beaten = (weight < last[2][at]) | ((weight == last[2][at]) & (near > last[1][at]))
                open_ = ~(beaten & (last[0][at] == node))
                node, near, weight = node[open_], near[open_], weight[open_]
            waiting.append([node, near, weight])
            rows += len(node)
            if rows > max(rows_at_once, 2 * kept):
                waiting = [chosen()]
                kept = rows = len(waiting[0][0])
                if kept > 4 * rows_at_once:
                    yield pa.RecordBatch.from_arrays(waiting[0], names)
                    waiting, kept, rows = [], 0, 0
                    last.clear()
        if rows:
            yield pa.RecordBatch.from_arrays(chosen(), names)

    return keep


def triangles(edges: DataFrame, block_size: int = 40_000) -> DataFrame:
    """Per node, the number of triangles through it (0 when none).

    Pairs of neighbors grow much faster than edges, so none of them leaves a task.
    Nodes are hashed into blocks of about ``block_size`` (at most 60,000), and each task
    gets all edges among three blocks.  It holds the edges between two of them as a
    table of bits, and counts for each node of the third how many join two neighbors.
    An edge is sent once per block, so the shuffle grows with edges times blocks.
    """
    links = cut_lineage(edges.select("src", "dst"))
    nodes = cut_lineage(degree(links.withColumn("weight", F.lit(1))))
    blocks = max(4, math.ceil(nodes.count() / min(block_size, 60_000)))
    # The busiest nodes of a block get adjacent bits, so that most neighbors share few words.
    order = Window.partitionBy("block").orderBy(F.desc("degree"), "customer_id")
    places = cut_lineage(
        nodes.withColumn("block", F.pmod(F.xxhash64("customer_id"), F.lit(blocks)).cast("int"))
        .select("customer_id", "block", (F.row_number().over(order) - 1).alias("place"))
    )
    placed = join_small(links, places.toDF("src", "i", "a"), "src")
    placed = join_small(placed, places.toDF("dst", "j", "b"), "dst").select("i", "a", "j", "b")
    found = (
        placed.mapInArrow(_packed_links, "i int, j int, cells binary")
        .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .select(F.array_sort(F.array("i", "j", "k")).alias("trio"), "i", "j", "cells")
        .repartition(min(2 * math.comb(blocks + 2, 3), 1000), "trio")
        .groupBy("trio")
        .applyInArrow(_count_triangles, "block int, place int, triangles long")
        .groupBy("block", "place")
        .agg(F.sum("triangles").alias("triangles"))
    )
    return places.join(found, ["block", "place"], "left").select(
        "customer_id", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")
    )


def _packed_links(batches: Iterator[pa.RecordBatch], rows_at_once: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Per pair of blocks ``i <= j``, its links as steps between sorted cells ``a * 2**16 + b``.

    Steps are mostly small.  Their bytes are stored by rank, as long runs of zeros take no room.
    """

    def packed(waiting: list[np.ndarray]) -> pa.RecordBatch:
        i, a, j, b = np.concatenate(waiting, axis=1)
        swap = i > j
        i, a, j, b = np.where(swap, j, i), np.where(swap, b, a), np.where(swap, i, j), np.where(swap, a, b)
        links = np.sort((i << 48) | (j << 32) | (a << 16) | b)
        tiles, starts = np.unique(links >> 32, return_index=True)
        cells = [
            np.diff(x & 0xFFFFFFFF, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
            for x in np.split(links, starts[1:])
        ]
        columns = [pa.array(tiles >> 16, pa.int32()), pa.array(tiles & 0xFFFF, pa.int32()), pa.array(cells, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["i", "j", "cells"])

    waiting, rows = [], 0
    for batch in batches:
        waiting.append(np.array([x.to_numpy() for x in batch.columns], dtype=np.int64))
        rows += len(batch)
        if rows >= rows_at_once:
            yield packed(waiting)
            waiting, rows = [], 0
    if rows:
        yield packed(waiting)


def _count_triangles(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per node of three blocks, its triangles with one corner in each; a block may come twice or three times."""
    trio = key[0].as_py()
    parts: dict[tuple[int, int], list[np.ndarray]] = {}
    for batch in batches:
        for i, j, cells in zip(*(batch[name] for name in ("i", "j", "cells"))):
            steps = np.frombuffer(cells.as_buffer(), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
            parts.setdefault((i.as_py(), j.as_py()), []).append(np.cumsum(steps, dtype=np.uint32))

    def links(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        """Nodes of block ``i`` and their neighbors in ``j``, both ascending."""
        cells = np.concatenate(parts.get((min(i, j), max(i, j)), [np.empty(0, np.uint32)]))
        turned = (cells << 16) | (cells >> 16)
        cells = np.sort(np.concatenate([cells, turned]) if i == j else turned if i > j else cells)
        return (cells >> 16).astype(np.uint16), cells.astype(np.uint16)

    def words(node: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same as bits: nodes, places of words that are not zero, and these words."""
        at = node.astype(np.int32) * 1024 + (near >> 6)
        first = np.flatnonzero(np.diff(at, prepend=np.int32(-1)))
        bits = np.bitwise_or.reduceat(np.uint64(1) << (near & 63).astype(np.uint64), first)
        return (at[first] >> 10).astype(np.uint16), at[first] & 1023, bits

    for own in sorted(set(trio)):
        at = trio.index(own)
        y, z = trio[:at] + trio[at + 1 :]  # the other two
        (node, near), (far_node, far) = links(own, y), links(own, z)
        if not (len(node) and len(far) and (min(y, z), max(y, z)) in parts):
            continue
        row, column, bits = words(*links(y, z))
        width = int(column.max()) + 1
        table = np.zeros((int(max(row.max(), near.max())) + 1) * width, np.uint64)
        table[row.astype(np.int64) * width + column] = bits
        del row, column, bits
        far_node, far, mask = words(far_node, far)
        known = far < width
        far_node, far, mask = far_node[known], far[known], mask[known]
        nodes = np.intersect1d(node, far_node)
        counts = np.zeros(len(nodes), np.int64)
        spans = (np.searchsorted(x, nodes, side) for x in (node, far_node) for side in ("left", "right"))
        for k, (start, stop, far_start, far_stop) in enumerate(zip(*spans)):
            lines = near[start:stop, None].astype(np.int64) * width
            here, wanted = far[far_start:far_stop], mask[far_start:far_stop]
            # A piece of the table that fits the processor's cache is looked up at once.
            step = max(1, 65_536 // len(here))
            for first in range(0, len(lines), step):
                both = table.take(lines[first : first + step] + here) & wanted
                counts[k] += np.bitwise_count(both).sum(dtype=np.int64)
        # Between neighbors of one block, each edge was met from both ends.
        counts //= 2 if y == z else 1
        columns = [pa.array(np.full(len(nodes), own), pa.int32()), pa.array(nodes, pa.int32()), pa.array(counts)]
        yield pa.RecordBatch.from_arrays(columns, ["block", "place", "triangles"])


def jaccard(edges: DataFrame, set_sizes: DataFrame) -> DataFrame:
    """Jaccard similarity of the endpoint sets: weight / (|S_src| + |S_dst| - weight).

    ``set_sizes`` holds ``(customer_id, size)``.
    """
    s = cut_lineage(set_sizes.select("customer_id", "size"))
    with_src = join_small(edges, s.toDF("src", "s_src"), "src")
    return (
        join_small(with_src, s.toDF("dst", "s_dst"), "dst")
        .select(
            "src",
            "dst",
            "weight",
            (
                F.col("weight").cast("double")
                / (F.col("s_src") + F.col("s_dst") - F.col("weight")).cast("double")
            ).alias("jaccard"),
        )
    )


# --- distances -------------------------------------------------------------


def distances(edges: DataFrame, start: int | None = None) -> DataFrame:
    """``(customer_id, steps)``: fewest edges from ``start`` to every node that a path reaches.

    By default ``start`` is the node with the most edges, ties to the smallest id.
    Each round goes one step further from the nodes reached last and writes those
    that are new, so a round costs a pass over the edges and never repeats the others.
    The edges are stored once and turned around as they are read.
    """
    spark = edges.sparkSession
    links = cut_lineage(edges.select("src", "dst"))
    neighbors = both_directions(links.withColumn("weight", F.lit(1))).select("node", "neighbor")
    if start is None:
        busiest = neighbors.groupBy("node").count().orderBy(F.desc("count"), "node").first()
        start = busiest.node if busiest else None
    home = f"{checkpoint_dir(spark).rstrip('/')}/kudos-rounds/{uuid.uuid4().hex}"
    kind = neighbors.schema["node"].dataType.simpleString()

    def reached(steps: str = "*") -> DataFrame:
        written = spark.read.schema(f"node {kind}, steps int").option("basePath", home)
        return written.parquet(f"{home}/steps={steps}")

    first = neighbors.where(F.col("node") == F.lit(start)).select("node").limit(1)
    first.write.parquet(f"{home}/steps=0")
    steps = 0
    while not reached(str(steps)).isEmpty():
        last = reached(str(steps)).select("node")
        near = join_small(neighbors, last, "node", "left_semi", max_rows=10_000_000).select(F.col("neighbor").alias("node")).distinct()
        near.join(reached().select("node"), "node", "left_anti").write.parquet(f"{home}/steps={steps + 1}")
        steps += 1
    return reached().select(F.col("node").alias("customer_id"), "steps")


# --- connected components --------------------------------------------------


def component_roots(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Per node on an edge ``(src, dst)``: ``(node, root)``, one root per component.

    Local contraction (Lacki et al., "Connected Components at Scale via Local
    Contractions", 2018): every node moves to the node of its closed
    neighbourhood that comes first in a random order, edges follow their
    endpoints, and loops vanish.  The graph shrinks by a constant factor per
    round whatever its diameter.  The order is drawn anew each round from a
    hash, and the root is an arbitrary node of its component.

    A hub or a giant component is one key of many rows.  Minima are taken
    with partial aggregation, and every join reads written tables on both
    sides, so adaptive execution can split its hot keys over many tasks.
    """
    rounds = Rounds(edges.sparkSession)
    links = rounds.write(
        "links",
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")),
    )
    moves: list[DataFrame] = []
    while not links.isEmpty():
        if len(moves) == max_rounds:
            raise RuntimeError("connected components did not converge")
        salt = F.lit(len(moves))

        def place(node: str) -> Column:
            return F.xxhash64(F.col(node), salt)

        ends = links.select("src", "dst").union(links.select("dst", "src")).toDF("node", "near")
        first = ends.groupBy("node").agg(F.min_by("near", place("near")).alias("best"))
        move = rounds.write(
            f"moves{len(moves)}",
            first.select("node", F.when(place("best") < place("node"), F.col("best")).otherwise(F.col("node")).alias("root")),
        )
        moves.append(move)
        src = move.toDF("src", "a")
        dst = move.toDF("dst", "b")
        links = rounds.write(
            "links",
            links.join(src, "src")
            .join(dst, "dst")
            .where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct(),
        )
    if not moves:
        return links.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    roots = moves[-1]
    for move in reversed(moves[:-1]):
        later = roots.toDF("root", "last")
        roots = cut_lineage(
            move.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
        )
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node: ``component_id`` (smallest node of its component) and ``component_size``."""
    roots = component_roots(edges)
    sizes = cut_lineage(
        roots.groupBy("root").agg(
            F.min("node").alias("component_id"), F.count(F.lit(1)).alias("component_size")
        )
    )
    return roots.join(sizes, "root").select(
        F.col("node").alias("customer_id"), "component_id", "component_size"
    )


# --- PageRank ----------------------------------------------------------------


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-5, max_rounds: int = 500
) -> DataFrame:
    """Weighted PageRank of the undirected graph; ranks sum to 1.

    Power iteration of rank(v) = (1 - d)/N + d * sum_u rank(u) w(u,v) / s(u),
    stopped when the largest relative change of a round is below ``tol``;
    the remaining error is then below about ``tol * d / (1 - d)``.
    Every node has an edge, so no rank mass is lost to dangling nodes.  Two
    power steps run per written round, halving the lineage-cut writes.
    """
    written = Rounds(edges.sparkSession)
    adj = both_directions(cut_lineage(edges))
    strength = cut_lineage(adj.groupBy("node").agg(F.sum("weight").alias("s")))
    n_nodes = strength.count()
    base = (1.0 - damping) / n_nodes
    ranks = strength.select("node", F.lit(1.0 / n_nodes).alias("rank"), "s")

    def per_node(facts: DataFrame) -> DataFrame:
        # Up to a million nodes are sent to the edges, which then stay where they are.
        return F.broadcast(facts) if n_nodes <= 1_000_000 else facts

    def power_step(r: DataFrame) -> DataFrame:
        contrib = (
            adj.join(per_node(r.select("node", (F.col("rank") / F.col("s")).alias("p"))), "node")
            .groupBy(F.col("neighbor").alias("node"))
            .agg(F.sum(F.col("weight") * F.col("p")).alias("c"))
        )
        return contrib.join(per_node(strength), "node").select(
            "node", (F.lit(base) + F.lit(damping) * F.col("c")).alias("rank"), "s"
        )

    for _ in range(max_rounds):
        first = power_step(ranks)
        step = written.write(
            "ranks", power_step(first).join(first.select("node", F.col("rank").alias("old")), "node")
        )
        change = step.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old")).alias("d")
        ).first()["d"]
        ranks = step.select("node", "rank", "s")
        if change is None or change < tol:
            break
    else:
        raise RuntimeError("pagerank did not converge")
    return ranks.select(F.col("node").alias("customer_id"), "rank")


# --- k-core ----------------------------------------------------------------


def core_numbers(edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Core number of every node.

    Starts from each node's degree and repeatedly replaces it by the h-index
    of its neighbors' current values (Lu et al., "The H-index of a network
    node and its relation to degree and coreness", 2016); the values fall
    monotonically and settle exactly on the core numbers.  The h-index of a
    node is the largest ``h`` with at least ``h`` neighbors valued ``>= h``;
    it is computed from per-(node, value) counts.  What a neighbor's value lacks of the
    node's own is first rounded down to a power of two, so a node of any degree has
    few counts.  A value may then fall in more rounds, but never below the core
    number, and it rests only where the exact h-index would.
    """
    written = Rounds(edges.sparkSession)
    adj = cut_lineage(both_directions(edges).select("node", "neighbor"))
    core = cut_lineage(adj.groupBy("node").agg(F.count(F.lit(1)).alias("core")))
    for _ in range(max_rounds):
        lacks = F.col("own") - F.col("core")
        rounded = F.when(lacks > 0, F.col("own") - F.pow(F.lit(2), F.floor(F.log2(lacks))).cast("long"))
        seen = (
            adj.join(core.toDF("neighbor", "core"), "neighbor")
            .join(core.toDF("node", "own"), "node")
            .groupBy("node", F.coalesce(rounded, "own").alias("value"))
            .agg(F.count(F.lit(1)).alias("cnt"))
        )
        at_least = Window.partitionBy("node").orderBy(F.desc("value")).rowsBetween(
            Window.unboundedPreceding, 0
        )
        h = (
            seen.withColumn("ge", F.sum("cnt").over(at_least))
            .groupBy("node")
            .agg(F.max(F.least("value", "ge")).alias("h"))
        )
        step = written.write(
            "core",
            core.join(h, "node").select(
                "node", F.least("core", "h").alias("core"), F.col("core").alias("old")
            ),
        )
        changed = step.where(F.col("core") != F.col("old")).limit(1).count()
        core = step.select("node", "core")
        if changed == 0:
            break
    else:
        raise RuntimeError("core numbers did not converge")
    return core.select(F.col("node").alias("customer_id"), F.col("core").cast("long").alias("core"))


# --- communities -------------------------------------------------------------


def label_votes(adj: DataFrame, labels: DataFrame) -> DataFrame:
    """``(node, label, score)``: the edge weight that each label has among a node's neighbors.

    A label that only one node holds gets no further votes.  Each task passes on just the best
    of these per node, so there are far fewer votes than edges even while most labels differ.
    """
    holders = labels.groupBy("label").agg((F.count(F.lit(1)) > 1).alias("shared"))
    known = labels.join(holders, "label").select(F.col("node").alias("neighbor"), "label", "shared")
    heard = join_small(adj, known, "neighbor")
    single = heard.where(~F.col("shared")).select("node", "label", "weight")
    shared = heard.where("shared").groupBy("node", "label").agg(F.sum("weight").alias("score"))
    return shared.union(single.mapInArrow(_heaviest(1, turned=False), adj.schema))


def label_propagation(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Communities by weighted label propagation.

    Every node starts in its own community.  In each round half of the nodes
    (drawn anew by a hash, which prevents the two-cycle oscillations of fully
    synchronous updates) adopt the label carrying the most edge weight among
    their neighbors, keeping their current label when it ties with the best and
    otherwise preferring the smaller label, so the result is deterministic.
    Stops once no node prefers another label, and fails if that never happens.
    Returns ``customer_id, community_id, community_size``.
    """
    written = Rounds(edges.sparkSession)
    adj = both_directions(cut_lineage(edges))
    labels = cut_lineage(adj.select(F.col("node")).distinct().withColumn("label", F.col("node")))
    for step_no in range(max_rounds):
        votes = label_votes(adj, labels)
        key = F.struct(
            F.col("score"),
            (F.col("label") == F.col("own")).alias("is_own"),
            (-F.col("label")).alias("neg_label"),
        )
        best = (
            votes.join(labels.withColumnRenamed("label", "own"), "node")
            .groupBy("node")
            .agg(F.max(key).alias("best"))
        )
        turn = F.pmod(F.xxhash64("node", F.lit(step_no)), F.lit(2)) == 0
        wish = -F.col("best.neg_label")
        step = written.write(
            "labels",
            labels.join(best, "node", "left").select(
                "node",
                F.when(turn, wish).otherwise(F.col("label")).alias("label"),
                (wish != F.col("label")).alias("unsettled"),
            ),
        )
        labels = step.select("node", "label")
        if step.where("unsettled").isEmpty():
            break
    else:
        raise RuntimeError("communities did not settle")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("customer_id"), F.col("label").alias("community_id"), "community_size"
    )

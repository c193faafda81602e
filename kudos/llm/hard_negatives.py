"""Hard negatives for contrastive training: rows of another label that score close to a positive.

For each anchor the best rows of its own label are its positives.  A negative of a
positive has another label and a score within a window below the positive's score,
such as 30 to 90 per cent of it.  Scores are inner products.

The rows are stored in blocks along a Hilbert curve, so that a block holds vectors
that lie close together, with the smallest and largest value of every dimension
(its zone).  Interval arithmetic on a zone gives bounds for the scores of the whole
block, which choose the blocks that each anchor's windows have to read.  Anchors are
searched so many at a time, and each search is exact.

Components are scaled and rounded down to whole numbers, so scores are exact whole
numbers up to 2**53 and ties do not depend on the order of sums.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kudos.session import checkpoint_dir, cut_lineage

BLOCK_ROWS = 512
ANCHORS_AT_ONCE = 2048
CURVE_BITS = 63


def curve_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of cell numbers, each of ``bits`` bits.

    Skilling's method: undo the turns of the curve from the coarsest level to the
    finest, take the Gray code, and interleave the bits.
    """
    axes = list(cells.T.astype(np.int64))
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> level) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ np.where(upper, low, swapped)
            axes[i] = axes[i] ^ swapped if i else axes[0]
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    place = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            place = (place << 1) | (((axis ^ turn) >> level) & 1)
    return place


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)


def _along_curve(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` with ``place``, the position of their leading dimensions along the curve."""
    used = min(width, CURVE_BITS)
    bits = max(1, CURVE_BITS // max(used, 1))
    ends = rows.agg(*(end(F.col("vector")[i]) for end in (F.min, F.max) for i in range(used))).first()
    low, high = np.array(ends, np.float64).reshape(2, used)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading = _matrix(batch.column("vector"))[:, :used]
            cells = (leading - low) / np.maximum(high - low, 1) * (2**bits - 1) + 0.5
            yield batch.append_column("place", pa.array(curve_positions(cells.astype(np.int64), bits)))

    return rows.mapInArrow(run, rows.withColumn("place", F.lit(0).cast("long")).schema)


def store_blocks(rows: DataFrame, width: int) -> DataFrame:
    """Write ``rows`` (``id``, ``label``, ``vector``) as blocks along the curve, one block a row.

    A block has its zone (``low``, ``high``) and the ``ids``, ``labels`` and ``vectors``
    of at most ``BLOCK_ROWS`` rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                matrix = _matrix(block.column("vector"))
                values = [matrix.min(axis=0), matrix.max(axis=0), block.column("id"), block.column("label"), matrix.ravel()]
                lists = [pa.ListArray.from_arrays([0, len(v)], v if isinstance(v, pa.Array) else pa.array(v)) for v in values]
                yield pa.RecordBatch.from_arrays(lists, ["low", "high", "ids", "labels", "vectors"])

    kind = rows.schema["label"].dataType.simpleString()
    schema = f"low array<double>, high array<double>, ids array<long>, labels array<{kind}>, vectors array<double>"
    ordered = _along_curve(rows, width).orderBy("place", "id")
    return cut_lineage(ordered.mapInArrow(run, schema).withColumn("block", F.monotonically_increasing_id()))


def score_bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest score that each vector can have with any within each zone."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


@dataclass
class Search:
    """Windows to fill: each asks for the ``count`` best rows scoring ``low`` to ``high`` with an anchor.

    ``anchor`` is the place of a window's anchor in ``ids``, ``labels`` and ``vectors``.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    count: int
    same_label: bool

    def needed(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """For each window and zone, whether the zone may hold a score of ``least`` to ``high``."""
        smallest, largest = score_bounds(self.vectors, low, high)
        return (largest[self.anchor] >= least[:, None]) & (smallest[self.anchor] <= self.high[:, None])

    def choose(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The blocks that any window has to read, from their zones alone."""
        for batch in batches:
            needed = self.needed(_matrix(batch.column("low")), _matrix(batch.column("high")), self.low)
            yield pa.RecordBatch.from_arrays([batch.column("block").filter(pa.array(needed.any(axis=0)))], ["block"])

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best rows of each window among all blocks of a task."""
        # Kept rows, as window, negative score and id, in this order.
        kept = np.empty((3, 0), np.int64)
        least = self.low.copy()
        for batch in batches:
            for block in batch.to_pylist():
                zone = (np.array([block[end]]) for end in ("low", "high"))
                windows = np.flatnonzero(self.needed(*zone, least)[:, 0])
                if not windows.size:
                    continue
                ids, labels = np.array(block["ids"]), np.array(block["labels"])
                anchor = self.anchor[windows]
                present, row = np.unique(anchor, return_inverse=True)
                scores = (self.vectors[present] @ np.reshape(block["vectors"], (len(ids), -1)).T)[row]
                fits = (scores >= least[windows, None]) & (scores <= self.high[windows, None])
                fits &= (labels == self.labels[anchor, None]) == self.same_label
                fits &= ids != self.ids[anchor, None]
                window, column = np.nonzero(fits)
                if not window.size:
                    continue
                found = np.stack([windows[window], -scores[window, column].astype(np.int64), ids[column]])
                kept = _best(np.concatenate([kept, found], axis=1), self.count)
                full = np.flatnonzero(np.bincount(kept[0], minlength=len(least)) == self.count)
                last = np.searchsorted(kept[0], full, side="right") - 1
                least[full] = -kept[1, last]
        window, score, found = kept
        yield pa.RecordBatch.from_arrays([pa.array(window), pa.array(-score), pa.array(found)], ["window", "score", "id"])


def _best(rows: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` of each window among (window, negative score, id) columns, sorted."""
    rows = rows[:, np.lexsort(rows[::-1])]
    place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
    return rows[:, place < count]


def _search(blocks: DataFrame, search: Search) -> DataFrame:
    """``(window, rank, id, score)`` over all blocks."""
    sent = blocks.sparkSession.sparkContext.broadcast(search)
    zones = blocks.select("block", "low", "high")
    chosen = cut_lineage(zones.mapInArrow(lambda batches: sent.value.choose(batches), "block long"))
    found = blocks.join(chosen, "block", "left_semi").mapInArrow(
        lambda batches: sent.value.run(batches), "window long, score long, id long"
    )
    best = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= search.count)
    return ranked.select("window", "rank", "id", "score")


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``anchors`` says which rows are anchors.  Each has the ``positives`` best rows of
    its label, and each of those the ``negatives`` best rows of other labels that
    score ``low_percent`` to ``high_percent`` of the positive; fewer, if there are no
    more.  Higher scores come first, ties by smaller id, and ids are whole numbers.

    Rows without a label or a vector, or with a null or non-finite component, take no
    part.  A shorter vector counts as continued with zeros.  Rows that repeat an id
    are found one by one, but never for an anchor of that id.  An empty table gives
    an empty result, and other columns are not read.
    """
    spark = rows.sparkSession
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(scale * x.cast("double")).cast("double"))
    counted = cut_lineage(
        rows.where(F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
            F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), whole.alias("vector"), anchors.alias("anchor")
        )
    )
    width = counted.agg(F.max(F.size("vector"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))
    counted = counted.withColumn("vector", F.concat("vector", zeros))
    out = f"{checkpoint_dir(spark).rstrip('/')}/hard-negatives/{uuid.uuid4().hex}"
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(out)
    asked = counted.where("anchor")
    parts = -(-asked.count() // ANCHORS_AT_ONCE) if width else 0
    blocks = store_blocks(counted.drop("anchor"), width) if parts else None
    for part in range(parts):
        some = asked.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).select("id", "label", "vector").toArrow()
        if not len(some):
            continue
        some = some.combine_chunks()
        ids, labels = (np.array(some.column(name).to_pylist()) for name in ("id", "label"))
        vectors = _matrix(some.column("vector").combine_chunks())
        every = np.arange(len(ids))
        anywhere = np.full(len(ids), np.inf)
        near = _search(blocks, Search(ids, labels, vectors, every, -anywhere, anywhere, positives, True)).toArrow()
        anchor, score = near.column("window").to_numpy(), near.column("score").to_numpy()
        low, high = -(-low_percent * score // 100), high_percent * score // 100
        search = Search(ids, labels, vectors, anchor, low.astype(float), high.astype(float), negatives, False)
        windows = spark.createDataFrame(
            pa.table({"window": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": near.column("id"), "positive_score": score})
        )
        found = _search(blocks, search).join(F.broadcast(windows), "window")
        found.select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(out)
    return spark.read.schema(schema).parquet(out)

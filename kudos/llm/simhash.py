"""Near-duplicate documents by SimHash fingerprints.

Each text gets a 64-bit fingerprint in which similar texts differ by few
bits.  Documents whose fingerprints differ by at most ``radius`` bits are
linked, and linked documents form groups.

The comparison is exact.  Distinct fingerprints are put into tiles by the
population counts of their four 16-bit parts.  Two fingerprints cannot differ
by ``d`` bits if those counts differ by more than ``d`` in total, so only pairs
of tiles whose counts lie within the radius are compared, with numpy
exclusive-or and bit counts.  Tiles are bounded: a crowded one is dealt out
into several.  A pair of tiles returns a spanning forest of its links and not
every link, so a large group of near copies stays linear in its size.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kudos.operators.graph_algos import component_roots
from kudos.session import cut_lineage

PARTS = 4
PART_BITS = 16
HASHES_AT_ONCE = 1 << 16


def text_fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """Majority bits of the XXH64 hashes of all word shingles of ``text`` (UTF-8).

    A-Z are lower-cased and words are split at ASCII white space.  A text with
    fewer words than a shingle is hashed whole; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(seed))
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        size = min(HASHES_AT_ONCE, total - start)
        block = np.fromiter(itertools.islice(hashes, size), "<u8", size)
        bits = np.unpackbits(block.view(np.uint8).reshape(size, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > total, bitorder="little")
    return int.from_bytes(majority.tobytes(), "little")


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """``(id_col, fingerprint)`` per row; the fingerprint is the signed form of 64 bits.

    A null text counts as empty.  Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_fingerprint(t or b"", shingle_words, seed) for t in batch.column(1).to_pylist()]
            signed = np.array(values, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], [id_col, "fingerprint"])

    narrow = docs.select(id_col, F.col(text_col).cast("binary").alias("text"))
    kind = narrow.schema[0].dataType.simpleString()
    return narrow.mapInArrow(run, f"`{id_col}` {kind}, fingerprint long")


def _part_count(part: int) -> Column:
    return F.bit_count(F.shiftrightunsigned("fingerprint", part * PART_BITS).bitwiseAND(2**PART_BITS - 1))


def _cell(counts: list[Column]) -> Column:
    """One number for the population counts of the parts, each 0 to 16."""
    total = F.lit(0)
    for count in counts:
        total = total * (PART_BITS + 1) + count
    return total.cast("int")


def _steps(radius: int) -> list[tuple[int, ...]]:
    """Differences of part counts within the radius, one of each opposite pair."""
    span = range(-radius, radius + 1)
    return [s for s in itertools.product(span, repeat=PARTS) if sum(map(abs, s)) <= radius and s >= (0,) * PARTS]


def spanning_links(near: np.ndarray) -> list[tuple[int, int]]:
    """A spanning forest of a boolean rows x columns link matrix.

    Nodes are rows ``0..r-1`` and columns ``r..r+c-1``; each node that is reached
    from a tree's first row is returned with that row.
    """
    rows, cols = near.shape
    new_row, new_col = near.any(axis=1), near.any(axis=0)
    found = []
    for start in np.flatnonzero(new_row):
        if not new_row[start]:
            continue
        new_row[start] = False
        reached = np.array([start])
        while reached.size:
            columns = np.flatnonzero(near[reached].any(axis=0) & new_col)
            new_col[columns] = False
            reached = np.flatnonzero(near[:, columns].any(axis=1) & new_row)
            new_row[reached] = False
            found += [(int(start), rows + int(c)) for c in columns]
            found += [(int(start), int(r)) for r in reached]
    return found


def _compare(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(0), batch.column(1)
            a_all, b_all = (x.flatten().to_numpy().view(np.uint64) for x in (left, right))
            a_ends, b_ends = (np.cumsum(x.value_lengths().to_numpy()) for x in (left, right))
            src, dst, a0, b0 = [], [], 0, 0
            for a1, b1 in zip(a_ends.tolist(), b_ends.tolist()):
                a, b = a_all[a0:a1], b_all[b0:b1]
                a0, b0 = a1, b1
                near = np.bitwise_count(a[:, None] ^ b[None, :]) <= radius
                if near.any():
                    both = np.concatenate([a, b]).view(np.int64)
                    links = np.array(spanning_links(near))
                    u, v = both[links[:, 0]], both[links[:, 1]]
                    src.append(u[u != v])
                    dst.append(v[u != v])
            if src:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))], ["src", "dst"]
                )

    return run


def fingerprint_links(distinct: DataFrame, radius: int = 3, tile_size: int = 2048) -> DataFrame:
    """Links ``(src, dst)`` that connect all distinct fingerprints within ``radius`` bits.

    Fingerprints that a chain of such pairs joins are joined by the returned
    links; pairs that add no connection within their tiles are left out.
    """
    parts = [f"p{i}" for i in range(PARTS)]
    placed = distinct.select("fingerprint", *(_part_count(i).alias(p) for i, p in enumerate(parts)))
    cells = placed.groupBy(*parts).agg(F.ceil(F.count(F.lit(1)) / tile_size).alias("tiles"))
    # There are at most 17**4 = 83,521 cells, however many fingerprints.
    cells = cut_lineage(cells)
    tiles = cut_lineage(
        placed.join(F.broadcast(cells), parts)
        .groupBy(*parts, F.pmod(F.xxhash64("fingerprint"), "tiles").cast("int").alias("tile"))
        .agg(F.collect_list("fingerprint").alias("prints"))
    )
    steps = F.explode(F.array(*(F.array(*map(F.lit, s)) for s in _steps(radius)))).alias("step")
    near_cells = (
        cells.select(*parts, steps)
        .select(*parts, _cell([F.col(p) + F.col("step")[i] for i, p in enumerate(parts)]).alias("cell"),
                F.array(*(F.col(p) + F.col("step")[i] for i, p in enumerate(parts))).alias("at"))
        .where(F.forall("at", lambda n: n.between(0, PART_BITS)))
        .drop("at")
    )
    taken = cells.select(_cell([F.col(p) for p in parts]).alias("cell"))
    near_cells = cut_lineage(near_cells.join(F.broadcast(taken), "cell", "left_semi"))
    own = _cell([F.col(p) for p in parts])
    right = tiles.select(own.alias("cell"), F.col("tile").alias("b_tile"), F.col("prints").alias("b"))
    left = tiles.select(*parts, own.alias("own"), F.col("tile").alias("a_tile"), F.col("prints").alias("a"))
    pairs = (
        left.join(near_cells, parts)
        .join(right, "cell")
        .where((F.col("own") != F.col("cell")) | (F.col("a_tile") <= F.col("b_tile")))
        .select("a", "b")
    )
    return pairs.mapInArrow(_compare(radius), "src long, dst long")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
    seed: int = 42,
) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` per document.

    ``component_id`` is the smallest id that a chain of links reaches, a row's
    own id included.  Null and wordless texts have fingerprint 0 and are linked
    like any other.  Repeated rows are returned as often as they occur, an empty
    table gives an empty result, and other columns are neither read nor returned.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words, seed))
    first = cut_lineage(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    links = fingerprint_links(first.select("fingerprint"), radius)
    roots = component_roots(links).toDF("fingerprint", "root")
    members = first.join(roots, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = cut_lineage(members.join(lowest, "root").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")

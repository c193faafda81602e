"""Drawing documents whose words are spread like those of a target corpus.

Every run of up to ``longest`` neighbouring words is a feature, hashed into a
bucket.  A bucket that holds a larger share of the target's features than of the
raw documents' has a positive gain, and a document weighs the mean gain of its
features.  Gumbel noise is added to the weights, so that the highest sums are a
random draw without replacement in proportion to the exponentials of the weights.

Texts are hashed by the batch: they are joined with a separator that no word can
hold, one pass of a regular expression finds all words, and runs of words that
reach over the end of a text are masked out before anything is counted.

Weights and scores are whole numbers, in thousandths of a natural logarithm, so
that results never depend on the order of sums.
"""

from __future__ import annotations

import itertools
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kudos.session import cut_lineage

BUCKETS = 10_000
LONGEST = 2

# Digits, letters and everything beyond ASCII, in texts with A-Z lower-cased.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = b"\n"
# Texts are joined up to about so many bytes; a longer text is a batch of its own.
BYTES_AT_ONCE = 1 << 22


def text_features(texts: list[bytes], longest: int = LONGEST, buckets: int = BUCKETS) -> tuple[np.ndarray, ...]:
    """``(words, text, bucket)``: the words in each text, and each feature's text and bucket.

    A feature's bucket is the CRC-32 of its words, joined by one space.
    """
    joined = SEPARATOR.join(texts).lower()
    spans = [match.span() for match in _WORD.finditer(joined)]
    words = [joined[start:end] for start, end in spans]
    text_ends = np.cumsum([len(text) + len(SEPARATOR) for text in texts])
    text = np.searchsorted(text_ends, np.array([start for start, _ in spans], np.int64), side="right")
    sums = list(map(zlib.crc32, words))
    found = [(text, np.array(sums, np.int64))]
    for length in range(2, longest + 1):
        # The checksum of a longer run goes on from that of the run without its last word.
        spaced = map(zlib.crc32, itertools.repeat(b" "), sums)
        sums = list(map(zlib.crc32, words[length - 1 :], spaced))
        first, last = text[: len(sums)], text[length - 1 :]
        inside = first == last
        found.append((first[inside], np.array(sums, np.int64)[inside]))
    owner, checksum = (np.concatenate(part) for part in zip(*found))
    return np.bincount(text, minlength=len(texts)), owner, checksum % buckets


def _batches(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``BYTES_AT_ONCE`` bytes; null is empty."""
    batch, size = [], 0
    for text in texts:
        batch.append(text or b"")
        size += len(batch[-1])
        if size >= BYTES_AT_ONCE:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def bucket_counts(
    docs: DataFrame, text_col: str = "text", longest: int = LONGEST, buckets: int = BUCKETS
) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Tasks count for themselves, so at most ``buckets`` numbers a task are shuffled.
    A null text has no features.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in _batches(batch.column(0).to_pylist()):
                counts += np.bincount(text_features(texts, longest, buckets)[2], minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    per_task = docs.select(F.col(text_col).cast("binary")).mapInArrow(run, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in per_task.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in ``target`` over that in ``raw``.

    Each bucket counts one more than it holds, and gains are rounded down.
    """
    raw_total, target_total = int(raw.sum()) + len(raw), int(target.sum()) + len(target)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * raw_total / ((s + 1) * target_total)))
            for s, t in zip(raw.tolist(), target.tolist())
        ],
        np.int64,
    )


def weigh(
    docs: DataFrame,
    gains: Broadcast,
    id_col: str = "doc_id",
    text_col: str = "text",
    longest: int = LONGEST,
) -> DataFrame:
    """``(id_col, n_words, n_features, weight)``: the mean gain of each text's features, rounded down.

    A text without words weighs 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = gains.value
        for batch in batches:
            found = []
            for texts in _batches(batch.column(1).to_pylist()):
                words, owner, bucket = text_features(texts, longest, len(gain))
                features = np.bincount(owner, minlength=len(texts))
                # Sums of whole numbers are exact in doubles up to 2**53.
                total = np.bincount(owner, gain[bucket], len(texts)).astype(np.int64)
                found.append((words, features, total // np.maximum(features, 1)))
            columns = [pa.array(np.concatenate(part).astype(np.int64)) for part in zip(*found)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *columns], [id_col, "n_words", "n_features", "weight"]
                )

    narrow = docs.select(id_col, F.col(text_col).cast("binary"))
    kind = narrow.schema[0].dataType.simpleString()
    return narrow.mapInArrow(run, f"`{id_col}` {kind}, n_words long, n_features long, weight long")


def with_noise(weighed: DataFrame, seed: int, id_col: str = "doc_id") -> DataFrame:
    """``weighed`` with ``score``: the weight and Gumbel noise that only seed and id decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``rank``: 1, 2, 3 and so on in the given order over the whole table.

    Rows are sorted over all tasks and written; each row's rank is its place in its
    part and the number of rows in earlier parts.
    """
    written = cut_lineage(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()))
    numbered = written.withColumn("part", F.shiftright("place", 33))
    # One row per task of the sort.
    sizes = sorted(numbered.groupBy("part").count().collect())
    earlier = itertools.accumulate((n for _, n in sizes), initial=0)
    offsets = rows.sparkSession.createDataFrame(
        [(part, n) for (part, _), n in zip(sizes, earlier)], "part long, earlier long"
    )
    rank = F.col("earlier") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return numbered.join(F.broadcast(offsets), "part").select(*rows.columns, rank.alias("rank"))


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: float,
    min_words: int = 0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    longest: int = LONGEST,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Draw ``share`` of the documents with ``min_words`` words or more, to resemble ``target``.

    Returns ``(id_col, n_words, n_features, weight, score, rank)`` for every row of
    ``docs``; those drawn are ranked from 1 by descending score, ties to the smaller
    id, and the others have a null rank.  Null texts count as empty.  Rows that
    repeat an id get the same noise and are drawn one by one; a null id comes before
    others at a tie.  An empty table gives an empty result, and an empty target only
    lowers the gains of frequent features.  Other columns are not read.
    """
    counts = (bucket_counts(table, text_col, longest, buckets) for table in (docs, target))
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(*counts))
    scored = cut_lineage(with_noise(weigh(docs, gains, id_col, text_col, longest), seed, id_col))
    eligible = F.col("n_words") >= min_words
    drawn = math.floor(share * scored.where(eligible).count())
    order = ranked(scored.where(eligible), F.desc("score"), F.asc(id_col))
    kept_rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    return order.select(*scored.columns, kept_rank).unionByName(scored.where(~eligible), allowMissingColumns=True)

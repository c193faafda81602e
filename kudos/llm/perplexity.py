"""Quality rules: text statistics and bands of n-gram perplexity per language.

The model is a character n-gram model with modified Kneser-Ney smoothing (Chen
and Goodman, 1999).  Spark counts the n-grams of all documents and works out the
probabilities.  Up to ``MOST_GRAMS`` n-grams are then held in arrays sorted by hash;
a larger model stays a table, which is joined to the distinct words.  Words are
scored one by one, so a frequent word is scored once.
A document is rejected if its perplexity lies outside the band of its language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, MapType

from kudos.llm.language_model import END as TEXT_END
from kudos.llm.language_model import count_words
from kudos.operators.common import join_per_key
from kudos.session import cut_lineage

ORDER = 5
START, END = "\x02", "\x03"
MOST_GRAMS = 1 << 23
# Odd numbers without a pattern, one per place in an n-gram.
FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB],
    np.uint64,
)
KNOWN_WORDS = 1 << 18
TEXTS_AT_ONCE = 256
WORDS_AT_ONCE = 1024
QUANTILES = 1000
PLAIN_IDS = 1 << 20
SYMBOLS = b"#*$%&|<>"


def _characters(words: list[str], order: int) -> tuple[str, np.ndarray, np.ndarray]:
    """All words in one string, each after ``order - 1`` starts and before an end.

    Also its code points and the positions of the characters to predict: those of
    the words and the ends.
    """
    start = START * (order - 1)
    joined = start + (END + start).join(words) + END
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return joined, codes, np.flatnonzero(codes != ord(START))


def _partial_hashes(codes: np.ndarray, last: np.ndarray, order: int) -> list[np.ndarray]:
    """Sums that grow by one character to the left, for the n-grams that end at ``last``."""
    sums = [np.zeros(len(last), np.uint64)]
    for back in range(order):
        sums.append(sums[-1] + (codes[last - back].astype(np.uint64) + np.uint64(1)) * FACTORS[back])
    return sums


def gram_hashes(grams: list[str]) -> np.ndarray:
    """64-bit hash of each n-gram."""
    hashes = np.zeros(len(grams), np.uint64)
    lengths = np.fromiter(map(len, grams), np.int64, len(grams))
    for size in np.unique(lengths[lengths > 0]).tolist():
        chosen = np.flatnonzero(lengths == size)
        codes = np.frombuffer("".join(grams[i] for i in chosen.tolist()).encode("utf-32-le"), "<u4")
        hashes[chosen] = _partial_hashes(codes, np.arange(size - 1, len(codes), size), size)[-1]
    return hashes.view(np.int64)


def count_grams(docs: DataFrame, text_col: str = "text", order: int = ORDER) -> DataFrame:
    """``(gram, n)`` over all words of all texts; A-Z count as a-z."""

    def grams_of(words: Counter) -> pa.RecordBatch:
        joined, codes, last = _characters([w.decode() for w in words], order)
        hashes = _partial_hashes(codes, last, order)[-1]
        weights = np.repeat(list(words.values()), [n for n in np.diff(np.flatnonzero(codes[last] == ord(END)), prepend=-1)])
        _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
        ends = (last[first] + 1).tolist()
        grams = [joined[end - order : end] for end in ends]
        counts = np.bincount(group, weights, len(first)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(grams, pa.string()), pa.array(counts)], ["gram", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words.update((text or b"").lower().split())
                if len(words) > KNOWN_WORDS:
                    yield grams_of(words)
                    words.clear()
        if words:
            yield grams_of(words)

    counted = docs.select(F.col(text_col).cast("binary")).mapInArrow(run, "gram string, n long")
    return counted.groupBy("gram").agg(F.sum("n").alias("n"))


def discounts(ones: int, twos: int, threes: int, fours: int) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of 1, 2 and 3 or more, from counts of counts."""
    if not (ones and twos and threes):
        return 0.5, 0.5, 0.5
    y = ones / (ones + 2 * twos)
    found = 1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes
    return tuple(min(max(d, 0.1), c - 0.1) for d, c in zip(found, (1, 2, 3)))


def kneser_ney(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """``(gram, log_p, log_backoff)`` for n-grams of every order seen, in log10.

    ``counts`` is the output of :func:`count_grams`.  ``log_p`` is the smoothed
    probability of the last character after the others; ``log_backoff`` is the
    weight of the shorter context where an n-gram is not in the table.
    """
    levels = [cut_lineage(counts)]
    for size in range(order - 1, 0, -1):  # lower orders count the characters that can come before
        shorter = F.substring("gram", 2, size).alias("gram")
        levels.append(levels[-1].groupBy(shorter).agg(F.count(F.lit(1)).alias("n")))
    lower = None
    tables = []
    for size, level in enumerate(reversed(levels), start=1):
        seen = [F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]
        d1, d2, d3 = discounts(*level.agg(*seen).first())
        discount = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        context = F.substring("gram", 1, size - 1)
        contexts = level.groupBy(context.alias("context")).agg(
            F.sum("n").alias("total"), (F.sum(discount) / F.sum("n")).alias("backoff")
        )
        table = level.select("gram", context.alias("context"), (F.col("n") - discount).alias("mass")).join(contexts, "context")
        if lower is None:
            below = F.lit(1.0) / (level.count() + 1)  # every character, and one never seen
        else:
            table = table.withColumn("rest", F.substring("gram", 2, size - 1)).join(
                lower.select(F.col("gram").alias("rest"), F.col("p").alias("p_rest")), "rest"
            )
            below = F.col("p_rest")
        p = F.col("mass") / F.col("total") + F.col("backoff") * below
        lower = cut_lineage(table.select("gram", p.alias("p")))
        tables.append((lower.select("gram", F.log10("p").alias("log_p")), contexts))
    grams = tables[0][0]
    weights = tables[0][1]
    for more, contexts in tables[1:]:
        grams, weights = grams.unionByName(more), weights.unionByName(contexts)
    weights = weights.select(F.col("context").alias("gram"), F.log10("backoff").alias("log_backoff"))
    return grams.join(weights, "gram", "full")


@dataclass
class GramModel:
    """The model in arrays sorted by the hashes of the n-grams."""

    hashes: np.ndarray
    log_p: np.ndarray
    log_backoff: np.ndarray
    log_unseen: float
    order: int

    def _find(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of n-grams in the arrays, and whether they are there."""
        hashes = sums.view(np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def score_words(self, words: list[str]) -> list[float]:
        """Log10 probability of each word, its end included."""
        if not words:
            return []
        _, codes, last = _characters(words, self.order)
        total = np.full(len(last), self.log_unseen)
        if len(self.hashes):
            grams = _partial_hashes(codes, last, self.order)
            contexts = _partial_hashes(codes, last - 1, self.order - 1)
            left, lost = np.arange(len(last)), np.zeros(len(last))
            for size in range(self.order, 0, -1):
                at, found = self._find(grams[size][left])
                found &= np.isfinite(self.log_p[at])
                total[left[found]] = lost[found] + self.log_p[at[found]]
                left, lost = left[~found], lost[~found]
                if size > 1 and len(left):
                    at, found = self._find(contexts[size - 1][left])
                    lost = lost + np.where(found, np.nan_to_num(self.log_backoff[at]), 0.0)
            total[left] += lost
        ends = np.flatnonzero(codes[last] == ord(END))
        return np.add.reduceat(total, np.concatenate([[0], ends[:-1] + 1])).tolist()


@dataclass
class StoredModel:
    """A model too large for arrays: ``grams`` has ``(hash, log_p, log_backoff)``."""

    grams: DataFrame
    log_unseen: float
    order: int


def _in_arrays(columns: list[pa.Array], log_unseen: float, order: int) -> GramModel:
    """A model of the n-grams in ``hash, log_p, log_backoff`` columns."""
    hashes, log_p, log_backoff = (c.to_numpy(zero_copy_only=False) for c in columns)
    by_hash = np.argsort(hashes)
    return GramModel(hashes[by_hash], log_p[by_hash], log_backoff[by_hash], log_unseen, order)


def train(docs: DataFrame, text_col: str = "text", order: int = ORDER) -> GramModel | StoredModel:
    """Count the n-grams of all ``docs`` and smooth them; above ``MOST_GRAMS`` they stay a table."""
    table = cut_lineage(kneser_ney(count_grams(docs, text_col, order), order))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = pa.array(gram_hashes(batch.column(0).to_pylist()))
            yield pa.RecordBatch.from_arrays([hashes, *batch.columns[1:]], ["hash", "log_p", "log_backoff"])

    grams = (
        table.where(F.col("gram") != "")
        .mapInArrow(place, "hash long, log_p double, log_backoff double")
        .select("hash", F.col("log_p").cast("float"), F.col("log_backoff").cast("float"))
    )
    characters = table.where(F.length("gram") == 1).count()
    whole = table.where(F.col("gram") == "").first()
    unseen = float(-np.log10(characters + 1) + (whole.log_backoff if whole else 0.0))
    if table.count() > MOST_GRAMS:
        return StoredModel(cut_lineage(grams), unseen, order)
    return _in_arrays([c.combine_chunks() for c in grams.toArrow().columns], unseen, order)


def needed_grams(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram that can count for a word, once: positions in ``words`` and hashes."""
    _, codes, last = _characters(words, order)
    sums = _partial_hashes(codes, last, order)[1:] + _partial_hashes(codes, last - 1, order - 1)[1:]
    ends = codes[last] == ord(END)
    owner = np.tile(np.cumsum(ends) - ends, len(sums))
    hashes = np.concatenate(sums).view(np.int64)
    by_word = np.lexsort((hashes, owner))
    owner, hashes = owner[by_word], hashes[by_word]
    first = np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1]))
    return owner[first], hashes[first]


def score_by_join(words: DataFrame, model: StoredModel) -> DataFrame:
    """``(word, word_log_p)`` of distinct binary words, each scored with the n-grams it needs."""
    log_unseen, order = model.log_unseen, model.order

    def needs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, WORDS_AT_ONCE):
                some = batch.column(0).slice(start, WORDS_AT_ONCE)
                owner, hashes = needed_grams([w.decode() for w in some.to_pylist()], order)
                yield pa.RecordBatch.from_arrays([some.take(pa.array(owner)), pa.array(hashes)], ["word", "hash"])

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            machine = _in_arrays(batch.column(1).flatten().flatten(), log_unseen, order)
            found = machine.score_words([w.decode() for w in batch.column(0).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["word", "word_log_p"])

    needed = cut_lineage(words.select("word").mapInArrow(needs, "word binary, hash long"))
    facts = needed.groupBy("hash").agg(F.count(F.lit(1)).alias("uses")).join(model.grams, "hash")
    grams = join_per_key(needed, facts, "hash", "uses").groupBy("word")
    # The end of a word is an n-gram of every model, so no word is lost.
    listed = grams.agg(F.collect_list(F.struct("hash", "log_p", "log_backoff")).alias("grams"))
    return listed.mapInArrow(scores, "word binary, word_log_p double")


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words inside a window of words that occurs twice or more, its first occurrence included."""
    if len(words) <= window:
        return 0
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for w in words])
    windows = ids[: len(ids) - window + 1]
    for shift in range(1, window):
        pairs = windows * len(known) + ids[shift : len(ids) - window + 1 + shift]
        if len(known) < PLAIN_IDS and shift + 1 < window:
            windows = pairs  # still far from the largest integer
        else:
            _, windows, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[windows] > 1)
    inside = np.zeros(len(words) + 1, int)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + window, -1)
    return int((np.cumsum(inside) > 0).sum())


def text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words of a UTF-8 text."""
    words = text.split()
    solid = b"".join(words)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(solid.decode()),
        sum(solid.count(SYMBOLS[i : i + 1]) for i in range(len(SYMBOLS))),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(
    docs: DataFrame, model: GramModel | StoredModel, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``(id_col, lang_col, text_hash, *STATISTICS, log_perplexity)`` per row of ``docs``.

    ``log_perplexity`` is the log10 perplexity per word, null without words.
    ``text_hash`` is equal for equal texts.
    """
    text = F.col(text_col).cast("binary")
    stored = isinstance(model, StoredModel)
    frequent: dict[bytes, float] = {}
    if stored:
        counts = cut_lineage(count_words(docs.select(text.alias("text"))).where(F.col("word") != TEXT_END))
        least = (counts.agg(F.sum("n")).first()[0] or 0) / KNOWN_WORDS  # so few words can hold more than that
        scores = cut_lineage(score_by_join(counts, model))
        often = scores.join(F.broadcast(counts.where(F.col("n") > least).select("word")), "word", "left_semi").toArrow()
        frequent = dict(zip(often.column("word").to_pylist(), often.column("word_log_p").to_pylist()))
    shared = docs.sparkSession.sparkContext.broadcast((None if stored else model, frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, known = shared.value[0], dict(shared.value[1])

        def log_ps(texts: list[bytes]) -> Iterator[tuple[float, list[tuple[bytes, int]]]]:
            """Of each text, the log10 probability of the words known here, and its other words."""
            split = [text.lower().split() for text in texts]
            if machine is None:
                for words in split:
                    yield sum(known.get(w, 0.0) for w in words), list(Counter(w for w in words if w not in known).items())
                return
            if len(known) > KNOWN_WORDS:
                known.clear()
            new = list(set().union(*split) - known.keys())
            known.update(zip(new, machine.score_words([w.decode() for w in new])))
            for words in split:
                yield sum(map(known.__getitem__, words)), []

        for batch in batches:
            texts = [t or b"" for t in batch.column(4).to_pylist()]
            statistics = [text_statistics(t) for t in texts]
            scored: list[tuple[float, list[tuple[bytes, int]]]] = []
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                scored += log_ps(texts[start : start + TEXTS_AT_ONCE])
            columns = [pa.array(c, pa.int64()) for c in zip(*statistics)] if statistics else [pa.array([], pa.int64())] * 5
            sums = pa.array([s for s, _ in scored], pa.float64())
            rare = pa.array([r for _, r in scored], pa.map_(pa.binary(), pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], *columns, sums, rare], ["row", id_col, lang_col, "text_hash", *STATISTICS, "log_p", "rare"]
            )

    row = F.monotonically_increasing_id().alias("row")
    narrow = docs.select(row, id_col, lang_col, F.xxhash64(text).alias("text_hash"), text.alias("text"))
    schema = narrow.drop("text").schema
    for name in STATISTICS:
        schema = schema.add(name, "long")
    measured = narrow.mapInArrow(run, schema.add("log_p", "double").add("rare", MapType(BinaryType(), LongType())))
    log_p = F.col("log_p")
    if stored:
        measured = cut_lineage(measured)
        rest = measured.select("row", F.explode("rare").alias("word", "times")).join(scores, "word").groupBy("row")
        measured = measured.join(rest.agg(F.sum(F.col("times") * F.col("word_log_p")).alias("rest_log_p")), "row", "left")
        log_p = log_p + F.coalesce("rest_log_p", F.lit(0.0))
    per_word = F.when(F.col("n_words") > 0, -log_p / F.col("n_words")).alias("log_perplexity")
    return measured.select(id_col, lang_col, "text_hash", *STATISTICS, per_word)


def usual_range(ranks: np.ndarray, count: int, reach: float, least_width: float) -> tuple[float, float]:
    """The range around the densest half of ``count`` values, given their evenly spaced quantiles.

    The length of the shortest interval with half of the values gives the standard
    deviation (Rousseeuw and Leroy, 1988), and values beyond ``reach`` of them are
    left out until none remains.  So up to half of the values can lie anywhere.
    """
    inside = ranks
    while True:
        values = max(1.0, count * len(inside) / len(ranks))
        size = min(len(inside), int(len(inside) * (values // 2 + 1) / values))
        lengths = inside[size - 1 :] - inside[: len(inside) - size + 1]
        first = int(lengths.argmin())
        middle = (inside[first] + inside[first + size - 1]) / 2
        deviation = 1.4826 * (1 + 5 / max(1.0, values - 1)) * lengths[first] / 2  # exact for normal values
        width = max(reach * deviation, least_width)
        rest = inside[np.abs(inside - middle) <= width]
        if len(rest) == len(inside):
            return float(middle - width), float(middle + width)
        inside = rest


def perplexity_bands(
    measured: DataFrame, lang_col: str = "lang", reach: float = 4.0, least_width: float = 0.25
) -> DataFrame:
    """``(lang_col, low, high)``: the range of usual log10 perplexities of each language.

    It reaches ``reach`` standard deviations of the usual texts to each side, and
    ``least_width`` at least.  Each distinct text counts once.
    """
    texts = measured.where(F.col("log_perplexity").isNotNull()).groupBy(lang_col, "text_hash")
    at = F.percentile_approx("log_perplexity", [i / QUANTILES for i in range(QUANTILES + 1)], 10_000)
    ranks = (
        texts.agg(F.min("log_perplexity").alias("log_perplexity"))
        .groupBy(lang_col)
        .agg(F.count(F.lit(1)).alias("n"), at.alias("at"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            ranges = [usual_range(np.array(at), n, reach, least_width) for n, at in rows]
            ends = [pa.array([r[i] for r in ranges], pa.float64()) for i in range(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *ends], [lang_col, "low", "high"])

    return ranks.mapInArrow(run, ranks.select(lang_col).schema.add("low", "double").add("high", "double"))


def within_bands(measured: DataFrame, bands: DataFrame, lang_col: str = "lang") -> DataFrame:
    """``measured`` with ``usual``: whether the perplexity lies in the language's band.

    A null language is a language of its own; a text without words is not usual.
    """
    ranges = bands.select(F.col(lang_col).alias("band_lang"), "low", "high")
    joined = measured.join(ranges, F.col(lang_col).eqNullSafe(F.col("band_lang")), "left")
    usual = F.coalesce(F.col("log_perplexity").between(F.col("low"), F.col("high")), F.lit(False))
    return joined.withColumn("usual", usual).drop("band_lang", "low", "high")

"""Log-probabilities of texts under a log-bilinear neural language model.

Words are grouped into symbols: frequent words are symbols of their own, and the
others share one by their last letters, which tell much about language and
grammar.  The model predicts a symbol from the one before it: the score is the
product of the predicted and the actual symbol's vectors (Mnih and Hinton, 2007).
It is trained in numpy by noise-contrastive estimation on the symbol pairs of the
whole training corpus, counted with Spark.  Matrix products then give the
normalised probabilities of all symbols after each other, and a word's share of
its symbol follows from its exact count, so probabilities sum to 1 over all words.

Counts of frequent words are broadcast; there can only be ``KNOWN_WORDS`` words that
hold more than that fraction of the corpus.  The others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, MapType

from kudos.session import cut_lineage

END = b"\n"  # closes every text; words have no white space, so it is none of them
ENDING_SYMBOLS = 1 << 9
WORD_SYMBOLS = 1 << 10
ENDING_BYTES = 3
KNOWN_WORDS = 1 << 18
WORDS_AT_ONCE = 1 << 20


def ending_symbol(word: bytes) -> int:
    """Symbol, from 0, that a word without its own shares with others of the same ending."""
    return xxhash.xxh32_intdigest(word[-ENDING_BYTES:]) % ENDING_SYMBOLS


def _words(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, ending, n)`` over a table of binary texts, the end of each text included."""

    def batch_of(words: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [
                pa.array(list(words), pa.binary()),
                pa.array(list(map(ending_symbol, words)), pa.int32()),
                pa.array(list(words.values()), pa.int64()),
            ],
            ["word", "ending", "n"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words.update(_words(text))
                if len(words) > WORDS_AT_ONCE:
                    yield batch_of(words)
                    words.clear()
        yield batch_of(words)

    return texts.mapInArrow(run, "word binary, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """Frequent words with their counts, and log10 probabilities of symbols after each other.

    Symbols below ``ENDING_SYMBOLS`` stand for all words of an ending, the others
    for one word each.
    """

    total: int
    distinct: int
    words: list[bytes]
    symbols: np.ndarray  # of each of the words
    counts: np.ndarray  # of each of the words
    log_sizes: np.ndarray  # of each symbol: smoothed number of tokens, in log10
    log_pairs: np.ndarray


class _Reader(dict):
    """Positions of known words; other words have ``-1 - ending symbol``."""

    def __init__(self, model: LanguageModel):
        super().__init__(zip(model.words, range(len(model.words))))
        self._symbols = np.append(model.symbols, 0)
        self._end = self[END] if END in self else self.__missing__(END)
        self.first = int(self.symbols(np.array([self._end]))[0])

    def __missing__(self, word: bytes) -> int:
        return -1 - ending_symbol(word)

    def positions(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def symbols(self, positions: np.ndarray) -> np.ndarray:
        return np.where(positions >= 0, self._symbols[np.maximum(positions, -1)], -1 - positions)

    def before(self, symbols: np.ndarray) -> np.ndarray:
        """The symbol before each one; a text follows the end of another."""
        return np.concatenate([[self.first], symbols[:-1]])


def fit_pairs(
    pairs: np.ndarray, factors: int = 24, rounds: int = 120, noise: float = 10.0, rate: float = 0.05, seed: int = 0
) -> np.ndarray:
    """Normalised log10 probabilities of each symbol (column) after each other (row).

    ``pairs`` counts how often they follow each other.  Noise-contrastive
    estimation tells real successors from ``noise`` times as many drawn by
    frequency; since all pairs are counted, expectations replace the draws.
    """
    rng = np.random.default_rng(seed)
    size = len(pairs)
    real = (pairs / max(1.0, pairs.sum())).astype(np.float32)
    frequency = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * size)
    drawn = np.outer(real.sum(axis=1), noise * frequency).astype(np.float32)
    log_noise = np.log(noise * frequency).astype(np.float32)
    start = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    vectors, context = start(size, factors), np.eye(factors, dtype=np.float32) + start(factors, factors) * 0.1
    bias = np.log(frequency).astype(np.float32)
    weights = [vectors, context, bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, rounds + 1):
        predicted = vectors @ context
        odds = predicted @ vectors.T + (bias - log_noise)
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        pull = (real + drawn) * chance - real
        by_prediction = pull @ vectors
        slopes = [
            by_prediction @ context.T + pull.T @ predicted + 1e-7 * vectors,
            vectors.T @ by_prediction,
            pull.sum(axis=0),
        ]
        for weight, slope, mean, square in zip(weights, slopes, means, squares):  # Adam
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weight -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    scores = vectors @ context @ vectors.T + bias
    scores -= scores.max(axis=1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
    return (scores / np.log(10)).astype(np.float32)


def train(docs: DataFrame, text_col: str = "text") -> tuple[LanguageModel, DataFrame]:
    """Fit the model to all ``docs``; also returns their exact word counts ``(word, n)``."""
    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    counts = cut_lineage(count_words(texts))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = counts.where(F.col("n") > total / KNOWN_WORDS).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    words, known = frequent.column("word").to_pylist(), frequent.column("n").to_numpy()
    symbols = frequent.column("ending").to_numpy().astype(np.int64)
    own = int((known > total / WORD_SYMBOLS).sum())
    size = ENDING_SYMBOLS + own
    tokens, members = np.zeros(size), np.zeros(size)
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        tokens[r.ending], members[r.ending] = r.n, r.words
    np.subtract.at(tokens, symbols[:own], known[:own])
    np.subtract.at(members, symbols[:own], 1)
    symbols[:own] = np.arange(ENDING_SYMBOLS, size)
    # Each ending keeps room for one unseen word.
    log_sizes = np.log10(tokens + 0.5 * (members + 1))
    model = LanguageModel(total, distinct, words, symbols, known, log_sizes, np.zeros((0, 0)))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(shared.value)
        pairs = np.zeros(size * size, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                after = reader.symbols(reader.positions(_words(text)))
                np.add.at(pairs, reader.before(after) * size + after, 1)
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen])], ["pair", "n"])

    sums = texts.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[sums.column("pair").to_numpy()] = sums.column("n").to_numpy()
    shared.unpersist()
    return replace(model, log_pairs=fit_pairs(pairs.reshape(size, size))), counts.select("word", "n")


def score(
    docs: DataFrame, model: LanguageModel, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, n_tokens, n_known, base_score, score)`` per row of ``docs``.

    ``n_known`` tokens were seen in training.  ``score`` is the model's log10
    probability of the text and its end, ``base_score`` that of independent words
    with 0.5 added to each count.  A null text counts as empty.  Rows that repeat
    are scored each; other columns are neither read nor returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared.value
        reader = _Reader(machine)
        log_counts = np.append(np.log10(machine.counts + 0.5), 0.0)
        log_all = np.log10(machine.total + 0.5 * (machine.distinct + 1))
        for batch in batches:
            rows = []
            for text in batch.column(2).to_pylist():
                words = _words(text)
                positions = reader.positions(words)
                symbols = reader.symbols(positions)
                shares = log_counts[np.maximum(positions, -1)]
                shares[positions < 0] = 0.0  # added later, from the joined counts
                ending = symbols < ENDING_SYMBOLS
                pairs = machine.log_pairs[reader.before(symbols), symbols].sum(dtype=np.float64)
                rows.append((
                    len(words),
                    int((positions >= 0).sum()),
                    float(shares.sum() - len(words) * log_all),
                    float(pairs + (shares - machine.log_sizes[symbols])[ending].sum()),
                    list(Counter(words[i] for i in np.flatnonzero(positions < 0).tolist()).items()),
                ))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(columns[0], pa.int64()),
                    pa.array(columns[1], pa.int64()),
                    pa.array(columns[2], pa.float64()),
                    pa.array(columns[3], pa.float64()),
                    pa.array(columns[4], pa.map_(pa.binary(), pa.int64())),
                ],
                ["row", id_col, "n_tokens", "n_known", "base_score", "score", "rare"],
            )

    row = F.monotonically_increasing_id().alias("row")
    narrow = docs.select(row, id_col, F.col(text_col).cast("binary").alias("text"))
    schema = narrow.drop("text").schema.add("n_tokens", "long").add("n_known", "long")
    schema = schema.add("base_score", "double").add("score", "double").add("rare", MapType(BinaryType(), LongType()))
    scored = cut_lineage(narrow.mapInArrow(run, schema))
    rest = counts.where(F.col("n") <= model.total / KNOWN_WORDS).withColumnRenamed("n", "count")
    seen = F.coalesce(F.col("count"), F.lit(0))
    sums = (
        scored.select("row", F.explode("rare").alias("word", "times"))
        .join(rest, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.col("times") * F.log10(seen + 0.5)).alias("log_counts"),
            F.sum(F.when(seen > 0, F.col("times")).otherwise(0)).alias("more_known"),
        )
    )

    def plus(column: str, more: str) -> Column:
        return (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)

    return scored.drop("rare").join(sums, "row", "left").select(
        id_col,
        "n_tokens",
        plus("n_known", "more_known"),
        plus("base_score", "log_counts"),
        plus("score", "log_counts"),
    )

"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its words and their first letters, so that inflected
forms share a term.  The machine weighs each term and, through a short vector
per term, each pair of terms, such as an insult with the mention of a group.

Terms are chosen before training: those that tell something alone, and words that
tell nothing alone but do so close to another word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudos.session import cut_lineage

WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = (4, 5, 6)
TERM_BUCKETS = 1 << 22
KNOWN_WORDS = 1 << 18


def _term(form: str) -> int:
    return xxhash.xxh64_intdigest(form) % TERM_BUCKETS


def word_terms(word: str) -> set[int]:
    """Hashed terms of one lower-case word: itself and its stems."""
    return {_term(f"={word}")} | {_term(word[:n]) for n in STEM_LENGTHS if len(word) >= n}


class _Terms(dict):
    """Terms of each word that are in ``wanted``, worked out when first asked for."""

    def __init__(self, wanted: dict[int, int] | None):
        super().__init__()
        self._wanted = wanted

    def __missing__(self, word: str) -> tuple[int, ...]:
        terms = word_terms(word)
        if self._wanted is not None:
            terms = {self._wanted[t] for t in terms if t in self._wanted}
        if len(self) > KNOWN_WORDS:
            self.clear()
        self[word] = tuple(terms)
        return self[word]

    def of(self, text: str) -> list[int]:
        """Distinct terms of a whole text, in order."""
        return sorted(set().union(*map(self.__getitem__, set(WORD.findall(text.lower())))))


@dataclass
class FactorizationMachine:
    """Weights of the terms in ``terms`` (a sorted array of hashes)."""

    terms: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def scores(self, rows: list[list[int]]) -> np.ndarray:
        """Chance of label 1 for rows of positions in ``terms``."""
        return 1 / (1 + np.exp(-self._forward(*_flat(rows))[0]))

    def _forward(self, items: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logits, the sum of factors per row and the value each item has in its row."""
        # Values shrink with the number of terms for pairs alone: their number grows with its square.
        value = 1 / np.sqrt(np.maximum(1, np.bincount(row, minlength=size)))[row]
        moved = self.factors[items] * value[:, None]
        sums = np.stack([np.bincount(row, m, size) for m in moved.T], axis=1)
        squares = np.bincount(row, (moved**2).sum(axis=1), size)
        linear = np.bincount(row, self.linear[items], size)
        return np.clip(self.bias + linear + ((sums**2).sum(axis=1) - squares) / 2, -30, 30), sums, value


def _flat(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray, int]:
    items = np.fromiter((i for r in rows for i in r), np.int64)
    return items, np.repeat(np.arange(len(rows)), [len(r) for r in rows]), len(rows)


def fit(
    rows: list[list[int]],
    labels: np.ndarray,
    terms: np.ndarray,
    factors: int = 8,
    epochs: int = 12,
    batch: int = 256,
    rate: float = 0.1,
    decay: float = 1e-4,
    seed: int = 0,
) -> FactorizationMachine:
    """Train on rows of positions in ``terms`` by AdaGrad over small batches."""
    rng = np.random.default_rng(seed)
    chance = np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3)
    model = FactorizationMachine(
        terms, float(np.log(chance / (1 - chance))), np.zeros(len(terms)), rng.normal(0, 0.01, (len(terms), factors))
    )
    seen_linear, seen_factors = np.full(len(terms), 1e-6), np.full((len(terms), factors), 1e-6)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(rows), batch):
            chosen = order[start : start + batch]
            items, row, size = _flat([rows[i] for i in chosen])
            logits, sums, value = model._forward(items, row, size)
            error = (1 / (1 + np.exp(-logits)) - labels[chosen]) / size
            model.bias -= rate * error.sum()
            used, at = np.unique(items, return_inverse=True)
            slope = np.bincount(at, error[row], len(used)) + decay * model.linear[used]
            seen_linear[used] += slope**2
            model.linear[used] -= rate * slope / np.sqrt(seen_linear[used])
            pull = (error[row] * value)[:, None] * (sums[row] - model.factors[items] * value[:, None])
            slopes = np.stack([np.bincount(at, p, len(used)) for p in pull.T], axis=1) + decay * model.factors[used]
            seen_factors[used] += slopes**2
            model.factors[used] -= rate / 4 * slopes / np.sqrt(seen_factors[used])
    return model


def _term_lists(docs: DataFrame) -> DataFrame:
    """``(label, terms, words)`` of ``(label, text)`` rows: distinct terms, and the term of each word in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, whole = _Terms(None), {}
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            words = [WORD.findall(t.lower()) for t in texts]
            whole = {w: whole.get(w) or _term(f"={w}") for w in set().union(*words)}
            lists = [[terms.of(t) for t in texts], [[whole[w] for w in row] for row in words]]
            columns = [pa.array(found, pa.list_(pa.int32())) for found in lists]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["label", "terms", "words"])

    return docs.mapInArrow(run, "label int, terms array<int>, words array<int>")


def near_pairs(words: np.ndarray, wanted: np.ndarray, distance: int) -> np.ndarray:
    """Distinct pairs of different terms at most ``distance`` words apart, each as one number.

    ``wanted`` says for every possible term whether its pairs count.
    """
    words = np.where(wanted[words], words, -1).astype(np.int64)
    keys = [np.zeros(0, np.int64)]
    for apart in range(1, distance + 1):
        left, right = words[:-apart], words[apart:]
        fits = (left >= 0) & (right >= 0) & (left != right)
        keys.append((np.minimum(left, right) * TERM_BUCKETS + np.maximum(left, right))[fits])
    return np.unique(np.concatenate(keys))


def _pair_counts(lists: DataFrame, frequent: np.ndarray, distance: int, among: np.ndarray | None = None) -> DataFrame:
    """``(pair, n)``: the number of texts with each near pair, or with each of ``among``."""
    sent = lists.sparkSession.sparkContext.broadcast((frequent, among))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, among = sent.value
        wanted = np.zeros(TERM_BUCKETS, bool)
        wanted[frequent] = True
        for batch in batches:
            found = [near_pairs(words.values.to_numpy(), wanted, distance) for words in batch.column(0)]
            pairs, n = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
            if among is not None:
                known = np.isin(pairs, among)
                pairs, n = pairs[known], n[known]
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    return lists.select("words").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def paired_terms(
    lists: DataFrame, terms: np.ndarray, shares: np.ndarray, share: float, distance: int, least_documents: int, least_signal: float
) -> np.ndarray:
    """Terms of near pairs whose texts have label 1 more often than the two terms explain.

    ``shares`` has the share of label 1 for each of the sorted ``terms``, and ``share``
    that of all texts.  Pairs are counted in the texts of label 1 first, and only those
    in ``least_documents`` of them are counted elsewhere.
    """
    with_one = _pair_counts(lists.where("label = 1"), terms, distance).where(F.col("n") >= least_documents).orderBy("pair").toArrow()
    pairs, ones = (with_one.column(name).to_numpy() for name in ("pair", "n"))
    others = _pair_counts(lists.where("label = 0"), terms, distance, pairs).toArrow()
    n = ones.copy()
    n[np.searchsorted(pairs, others.column("pair").to_numpy())] += others.column("n").to_numpy()
    members = np.stack(np.divmod(pairs, TERM_BUCKETS))
    apart = shares[np.searchsorted(terms, members)]
    explained = np.clip(apart[0] * apart[1] / max(share, 1e-9), share, 1)
    error = np.sqrt(np.maximum(explained * (1 - explained), max(share * (1 - share), 1e-9)) / n)
    return np.unique(members[:, ones / n - explained >= least_signal * error])


def train(
    docs: DataFrame,
    labels: DataFrame,
    most_rows: int = 12_000,
    least_documents: int = 8,
    least_signal: float = 4.0,
    pair_distance: int = 8,
    least_pair_signal: float = 8.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> FactorizationMachine:
    """Fit the machine on the ``docs`` that have a row ``(id_col, label)`` in ``labels``.

    Rows with a null label are left out.  At most ``most_rows`` labels are used, drawn
    at random before any text is read.  Terms count if they occur in
    ``least_documents`` of the texts and their share of label 1 is off the average by
    ``least_signal`` standard errors, which leaves out chance.  Words that tell nothing
    alone count too if, at most ``pair_distance`` words from another one, label 1 is
    more frequent than both explain by ``least_pair_signal`` standard errors; that is
    more, as there are many more pairs than terms.
    """
    known = labels.where(F.col("label").isNotNull()).select(F.col(id_col).alias("id"), F.col("label").cast("int"))
    # A first cut by hash leaves little more than the sample for the exact limit.
    part = min(1.0, 1.2 * most_rows / max(1, known.count()))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 30)) <= int(part * (1 << 30))
    sample = cut_lineage(known.where(drawn).limit(most_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(sample), "id")
    lists = cut_lineage(_term_lists(sample.select("label", "text")))
    count, positive = lists.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = positive / max(1, count)
    counted = (
        lists.select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("ones"))
        .where(F.col("n") >= least_documents)
        .orderBy("term")
        .toArrow()
    )  # at most TERM_BUCKETS rows
    frequent, n, ones = (counted.column(name).to_numpy() for name in ("term", "n", "ones"))
    error = np.sqrt(max(share * (1 - share), 1e-9) / n)
    telling = frequent[np.abs(ones / n - share) >= least_signal * error]
    paired = paired_terms(lists, frequent, ones / n, share, pair_distance, least_documents, least_pair_signal)
    terms = np.union1d(telling, paired).astype(np.int64)

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.flatnonzero(np.isin(terms, t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int64()))], ["label", "terms"])

    rows = lists.select("label", "terms").mapInArrow(positions, "label int, terms array<long>").collect()
    return fit([r.terms for r in rows], np.array([r.label for r in rows], float), terms, seed=seed)


def score(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, toxicity)`` per row: the chance, 0 to 1, that the text is toxic.

    Whole texts are read.  A null or empty text, or one without any known term,
    gets the score of the bias alone.  Other columns are neither read nor returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared.value
        terms = _Terms({t: i for i, t in enumerate(machine.terms.tolist())})
        for batch in batches:
            rows = [terms.of(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(machine.scores(rows))], [id_col, "toxicity"])

    narrow = docs.select(id_col, text_col)
    kind = narrow.schema[0].dataType.simpleString()
    return narrow.mapInArrow(run, f"`{id_col}` {kind}, toxicity double")

"""Personal data in texts: strict patterns, and weakly supervised further finds.

E-mail addresses, IP addresses, payment cards and international phone numbers are
found by strict patterns.  Looser patterns propose more candidates, such as phone
numbers without a country code or written-out addresses.  Simple labelers vote on
every candidate: how well formed it is, whether its domain, issuer or country code is
on a list of those in use, whether it is a placeholder, and which words stand next to
it.  Expectation-maximisation weighs the labelers by how they agree, without any
labelled data.  A logistic classifier trained on the weighed votes decides about each
candidate.  It sees the shape of the candidate and the words around it, not the votes
on those words, so it also knows words that often stand beside personal data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudos.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")

# The patterns are written so that a long run of characters is read once: a match
# can only start where a run starts, and a run is not given back piece by piece.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = re.compile("[0-9]")
_DOTTED = re.compile(r"[0-9][0-9.]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A text without the hint of a loose pattern is not searched for it.
_LOOSE = (
    ("email", re.compile(r"[(\[{](?:at|dot)[)\]}]| dot ", re.I), re.compile(
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:\(at\)|\[at\]|\{at\}| at ) ?"
        r"[A-Za-z0-9-]{1,63}+(?: ?(?:\.|\(dot\)|\[dot\]|\{dot\}| dot ) ?[A-Za-z0-9-]{2,63}+){1,3}", re.I)),
    ("ip", re.compile(r":[0-9A-Fa-f]{1,4}:"), re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])")),
    ("card", re.compile("[0-9]{4}"), re.compile(r"(?<![0-9.])[0-9]{4}(?:[./_][0-9]{4}){3}(?![0-9./_])")),
    ("phone", re.compile("[0-9]{4}"), re.compile(
        r"(?<![0-9+().-])(?:00[1-9][0-9]{0,2}[ .-])?(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ .-])"
        r"[0-9]{3,4}[ .-][0-9]{4}(?![0-9]|[.-][0-9])")),
)

CONTEXT_CHARS = 40
CONTEXT_WORDS = {
    "email": "mail email e-mail contact write correo escribir courriel kontakt schreiben adresse",
    "ip": "ip address host server client login adresse servidor serveur",
    "card": "card credit debit visa mastercard amex payment karte carte tarjeta pago kreditkarte",
    "phone": "phone call tel telephone mobile fax cell contact telefon anrufen handy appelez móvil teléfono llame",
}
NUMBER_WORDS = "order invoice isbn serial part version page id ref no nr item bestellung commande pedido".split()
PLACEHOLDERS = ("example", "localhost", "noreply", "no-reply", "test", "foo", "0000", "1234 5678", "123-4567")
LABELERS = ("form", "listed", "placeholder", "context", "other_number")
# Labelers whose votes rest on the candidate itself; the classifier sees those too.
OWN_LABELERS = 3
FEATURE_BUCKETS = 1 << 14

# Generic top-level domains in wide use; any two letters stand for a country.
TOP_DOMAINS = frozenset("""
com org net edu gov mil int info biz name pro mobi app dev online shop site store tech blog cloud email
""".split())
# First digits of card numbers by issuing network: Visa, Mastercard, American Express, Discover, JCB, Diners Club, UnionPay, Maestro.
CARD_ISSUERS = tuple("""
4 51 52 53 54 55 22 23 24 25 26 27 34 37 6011 644 645 646 647 648 649 65 35
36 38 39 300 301 302 303 304 305 62 50 56 57 58 63 67
""".split())
# Country calling codes of one or two digits, then the first two digits of those with three.
CALLING_CODES = tuple("""
1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66
81 82 84 86 90 91 92 93 94 95 98
21 22 23 24 25 26 29 35 37 38 42 50 59 67 68 69 80 85 87 88 96 97 99
""".split())


class Span(NamedTuple):
    start: int
    end: int
    kind: int


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter("0123456789".__contains__, text))


def _emails(text: str) -> Iterator[Span]:
    end = 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > end and text[start - 1] in _LOCAL_CHARS:
                start -= 1
            if start < at:
                end = domain.end()
                yield Span(start, end, 0)
        at = text.find("@", max(at + 1, end))


def _addresses(text: str) -> Iterator[Span]:
    for run in _DOTTED.finditer(text):
        if run[0].count(".") >= 3:
            for m in _IP.finditer(text, run.start(), run.end()):
                parts = [part.lstrip("0") for part in m[0].split(".")]
                if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
                    yield Span(m.start(), m.end(), 1)


def strict_spans(text: str) -> list[Span]:
    """Spans of the four kinds by the strict patterns, in order of start and kind.

    Matches of one kind do not overlap; the leftmost wins.  A match whose check
    fails (parts of an IP address over 255, length or check digit of a card, number
    of digits of a phone number) is dropped, and its characters are not tried again.
    """
    found = list(_emails(text))
    if not _DIGIT.search(text):
        return found
    found += _addresses(text)
    for m in _CARD.finditer(text):
        if 12 <= len(number := _digits(m[0])) <= 19 and passes_luhn(number):
            found.append(Span(m.start(), m.end(), 2))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append(Span(m.start(), m.end(), 3))
    return sorted(found, key=lambda s: (s.start, s.kind))


def _listed(name: str, value: str) -> int:
    """Vote of the lists of domains, card issuers, calling codes and address ranges in use."""
    if name == "email":
        top = re.split(r"[^a-z0-9-]+", value.rstrip(")]} "))[-1]
        return 1 if top in TOP_DOMAINS or (len(top) == 2 and top.isalpha()) else -1
    if name == "card":
        return 1 if value.startswith(CARD_ISSUERS) else -1
    if name == "ip":  # global addresses start with 2 or 3, and 2001:db8 is for documentation
        return 1 if re.match("[23][0-9a-f]{3}:", value) and not re.match("2001:0?db8:", value) else -1
    if value.startswith("00"):
        return 1 if value[2:].startswith(CALLING_CODES) else -1
    return 0


def _features(name: str, value: str, words: set[str], votes: tuple[int, ...]) -> list[int]:
    """Hashed features of a candidate: kind, shape, words around it and votes on its own form."""
    shape = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]", "9", value)) if name != "email" else ""
    named = [name, f"{name} shape {shape}", *(f"{name} near {w}" for w in words)]
    named += [f"{name} {labeler} {vote}" for labeler, vote in zip(LABELERS[:OWN_LABELERS], votes)]
    return sorted({xxhash.xxh64_intdigest(f) % FEATURE_BUCKETS for f in named})


def candidates(text: str, strict: list[Span]) -> list[tuple[Span, tuple[int, ...], list[int]]]:
    """Spans of the looser patterns that touch no strict one, with the labelers' votes and the features.

    A vote is 1 (personal), -1 (not) or 0 (no opinion), in the order of ``LABELERS``.
    """
    found = []
    for name, hint, pattern in _LOOSE:
        if not hint.search(text):
            continue
        kind = KINDS.index(name)
        for m in pattern.finditer(text):
            if any(s.start < m.end() and m.start() < s.end for s in strict):
                continue
            value = m[0].lower()
            near = text[max(0, m.start() - CONTEXT_CHARS) : m.start()].lower() + " " + text[m.end() : m.end() + CONTEXT_CHARS].lower()
            words = set(re.findall(r"[^\W\d_]+(?:-[^\W\d_]+)*", near))
            if name == "card":
                form = 1 if passes_luhn(_digits(value)) else -1
            elif name == "email":
                form = 1 if re.search(r"[(\[{]at[)\]}]| dot |[(\[{]dot[)\]}]", value) else -1
            elif name == "phone":
                form = 1 if "(" in value or value.startswith("00") else 0  # bare digits may be anything
            else:
                form = 1
            votes = (
                form,
                _listed(name, value),
                -1 if any(p in value for p in PLACEHOLDERS) else 0,
                1 if words & set(CONTEXT_WORDS[name].split()) else 0,
                -1 if words & set(NUMBER_WORDS) else 0,
            )
            found.append((Span(m.start(), m.end(), kind), votes, _features(name, value, words, votes)))
    return found


def label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 50, prior: float = 0.5) -> np.ndarray:
    """Chance that each row of ``votes`` is personal data, by expectation-maximisation.

    ``votes`` has the distinct vote patterns and ``counts`` how often each occurred.
    Every labeler has a chance of each vote under either truth.  They start out
    trusted to be right more often than not, and are smoothed by that belief.
    """
    values = np.array([-1, 0, 1])
    seen = votes[:, :, None] == values  # pattern, labeler, vote
    belief = np.array([[2.0, 2.0, 1.0], [1.0, 2.0, 2.0]])  # truth, vote
    rates = np.repeat((belief / belief.sum(1, keepdims=True))[:, None, :], votes.shape[1], axis=1)
    for _ in range(rounds):
        logs = np.einsum("plv,tlv->pt", seen, np.log(rates)) + np.log([1 - prior, prior])
        chance = np.exp(logs - np.logaddexp(logs[:, :1], logs[:, 1:]))
        weight = chance * counts[:, None]
        totals = np.einsum("pt,plv->tlv", weight, seen) + 5 * belief[:, None, :]
        rates = totals / totals.sum(2, keepdims=True)
        prior = (weight[:, 1].sum() + 1) / (weight.sum() + 2)
    return chance[:, 1]


def train(rows: list[list[int]], chances: np.ndarray, rounds: int = 300, rate: float = 0.3, ridge: float = 1e-4) -> np.ndarray:
    """Weights of the span classifier, the last one its bias, from features and the label model's chances.

    Without any rows, no candidate is accepted.
    """
    weights = np.zeros(FEATURE_BUCKETS + 1)
    if not rows:
        return weights - 1
    rows = [[*features, FEATURE_BUCKETS] for features in rows]
    items = np.concatenate(rows)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    seen = np.full(len(weights), 1e-12)
    for _ in range(rounds):  # AdaGrad over all rows
        chance = 1 / (1 + np.exp(-np.bincount(row, weights[items], len(rows))))
        slope = np.bincount(items, (chance - chances)[row], len(weights)) / len(rows) + ridge * weights
        seen += slope**2
        weights -= rate * slope / np.sqrt(seen)
    return weights


# In this order spans sort by start, then kind.
_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
_FOUND = pa.struct([*_SPAN, ("votes", pa.list_(pa.int32())), ("features", pa.list_(pa.int32()))])
_SPAN_TYPE = "struct<start:int,kind:int,end:int>"
_FOUND_TYPE = "struct<start:int,kind:int,end:int,votes:array<int>,features:array<int>>"


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_candidates: int = 20_000
) -> DataFrame:
    """``(id_col, strict, learned)`` per row: two lists of spans, each by start and kind.

    A span has ``start`` and ``end`` (code points, end exclusive) and ``kind``, a
    position in ``KINDS``.  ``learned`` holds the accepted candidates, none of
    which overlaps a strict span.  A null text has no spans.  Other columns are
    neither read nor returned.

    The labelers are weighed over all candidates; the classifier is then fitted to at
    most ``most_candidates`` of them, drawn by hash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strict, loose = [], []
            for text in batch.column(1).to_pylist():
                strict.append(strict_spans(text or ""))
                proposed = candidates(text or "", strict[-1])
                loose.append([s._asdict() | {"votes": votes, "features": features} for s, votes, features in proposed])
            spans = pa.array([[s._asdict() for s in found] for found in strict], pa.list_(_SPAN))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), spans, pa.array(loose, pa.list_(_FOUND))], [id_col, "strict", "loose"]
            )

    narrow = docs.select(id_col, text_col)
    kind = narrow.schema[0].dataType.simpleString()
    found = cut_lineage(
        narrow.mapInArrow(run, f"`{id_col}` {kind}, strict array<{_SPAN_TYPE}>, loose array<{_FOUND_TYPE}>")
    )
    spans = found.select(id_col, F.explode("loose").alias("span"))
    # At most 3 ** len(LABELERS) patterns, whatever the corpus.
    patterns = spans.groupBy("span.votes").agg(F.count(F.lit(1)).alias("n")).orderBy("votes").collect()
    votes = np.array([r.votes for r in patterns], int).reshape(-1, len(LABELERS))
    chances = label_model(votes, np.array([r.n for r in patterns], float))
    chance_of = {tuple(r.votes): chance for r, chance in zip(patterns, chances)}
    order = (F.xxhash64(id_col, "span.start", "span.kind"), "span.votes", "span.features")
    sample = spans.orderBy(*order).limit(most_candidates).select("span.votes", "span.features").collect()
    weights = train([r.features for r in sample], np.array([chance_of[tuple(r.votes)] for r in sample]))
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = sent.value
        for batch in batches:
            accepted = [
                [{k: s[k] for k in Span._fields} for s in loose if weights[s["features"]].sum() + weights[-1] > 0]
                for loose in batch.column(2).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(accepted, pa.list_(_SPAN))], [id_col, "strict", "learned"]
            )

    decided = found.mapInArrow(decide, f"`{id_col}` {kind}, strict array<{_SPAN_TYPE}>, learned array<{_SPAN_TYPE}>")
    return decided.select(id_col, "strict", F.array_sort("learned").alias("learned"))

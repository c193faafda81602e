"""Tokens, packing, mixing and token totals on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kudos.llm import mixing, packing, queries, token_counts
from kudos.llm.tokens import VOCABULARY, Encoder, with_token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = [
    "", " ", "  ", "   x", "a b", "a  b", "a   b", "a \n b", "\n \nb", "b \n", "b  ", "b\n ", "it's  we'll ",
    "éü ñ¿ 12345 ½²  x   y", "<|endoftext|> a", "日本 語\t\tx", "\x1c \x1f a\u0085 b", "x" * 5000 + " " + "y" * 100,
]


@pytest.fixture(scope="module")
def encode():
    with open(os.path.join(FOLDER, f"{VOCABULARY}.tiktoken"), "rb") as file:
        return Encoder(file.read()).ids


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, f"{VOCABULARY}.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def expected_with_marker():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, f"{VOCABULARY}.json"))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_ids_match_the_tokenizer(encode, expected, text):
    assert np.frombuffer(encode(text), "<u4").tolist() == expected(text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from(" \n\t'abs.,9é½ 　A日|"), max_size=30))
def test_ids_match_for_any_spacing(encode, expected, text):
    assert np.frombuffer(encode(text), "<u4").tolist() == expected(text)


def test_pieces_and_sequences_round_trip(spark, expected_with_marker):
    expected = expected_with_marker
    markers = ["<|endoftext|>", " <|endoftext|> <|endoftext|><|endoftext|>\n\n x", "<|endoftext|", "a  <|endoftext|>  b"]
    texts = [None, *ODD_TEXTS, *markers, *("word " * n for n in (6, 7, 8, 15, 16, 17, 200))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    pieces = packing.token_pieces(docs, capacity=8, end_id=0)
    packed = packing.pack_pieces(pieces.selectExpr("*", "octet_length(ids) / 4 as n").selectExpr(
        "doc_id", "piece", "start", "ids", "cast(n as long) as length"), capacity=8).cache()
    back = defaultdict(list)
    for row in packed.orderBy("doc_id", "piece").collect():
        assert (row.piece, row.start) == (row.piece, len(back[row.doc_id]))
        assert row.length == 8 or row.piece == 0
        back[row.doc_id] += np.frombuffer(bytes(row.ids), "<u4").tolist()
    assert back == {i: [*expected(t or ""), 0] for i, t in enumerate(texts)}
    sequences = {r.sequence_id: r for r in packing.training_sequences(packed).collect()}
    assert all(r.n_tokens * 4 == len(r.ids) <= 32 for r in sequences.values())
    for row in packed.collect():
        assert sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length] == row.ids
    assert packing.token_pieces(docs.limit(0)).count() == 0
    assert packing.pack_pieces(packed.limit(0)).count() == 0


def _fewest_bins(lengths, capacity):
    """Fewest bins by trying every place of every piece."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= lengths[i]:
                rest = list(rooms)
                rest[rest.index(room)] -= lengths[i]
                place(i + 1, rest)
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_bin_completion_beats_best_fit():
    rng = random.Random(3)
    better = 0
    for _ in range(150):
        capacity = rng.choice([10, 20, 30])
        lengths = sorted((rng.randint(1, capacity * 2 // 3) for _ in range(rng.randint(0, 9))), reverse=True)
        bins = packing.complete_bins(Counter(lengths), capacity)
        assert sorted(sum(bins, []), reverse=True) == lengths and all(sum(b) <= capacity for b in bins)
        fewest = _fewest_bins(lengths, capacity)
        assert packing.fewest_possible(Counter(lengths), capacity) <= fewest if lengths else not bins
        better += len(packing.best_fit(Counter(lengths), capacity)) - len(bins)
        assert len(bins) == fewest
    lengths = Counter({44: 1, 24: 2, 22: 1, 21: 1, 17: 2, 8: 1, 6: 2, 7: 2})
    assert len(packing.complete_bins(lengths, 61)) <= len(packing.best_fit(lengths, 61))
    # 60 + 25 + 15, 58 + 30 + 12 and 57 + 33 + 10: no bin of the answer takes the largest piece that fits first.
    assert len(packing.complete_bins(Counter([60, 58, 57, 33, 30, 25, 15, 12, 10]), 100)) == 3


def test_budgets_go_to_siblings_first():
    supplies = {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 1000}
    assert mixing.leaf_budgets(supplies, {}, 200) == {("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 100}
    assert mixing.leaf_budgets(supplies, {}, 600) == {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 490}
    assert mixing.leaf_budgets(supplies, {("b",): 3.0}, 100) == {("a", "x"): 10, ("a", "y"): 15, ("b", "x"): 75}
    assert sum(mixing.leaf_budgets(supplies, {}, 5000).values()) == 1110
    assert mixing.leaf_budgets({}, {}, 5) == {}


def test_mixture_draws_prefixes(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["p", "q", None]) if i % 3 else "p", rng.randint(0, 40), "clash") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n_tokens long, leaf string")
    total = sum(r[2] for r in rows)
    weights = {("p",): 1.0, ("q",): 2.0, ("",): 0.0}
    plan = mixing.mixture(docs, ["source"], weights, share=1.0, max_epochs=3, seed=7)
    got = mixing.draw(docs, plan, ["source"], seed=7).collect()
    drawn = defaultdict(int)
    for row in got:
        drawn[row.source] += row.n_tokens
    supply = {s: sum(r[2] for r in rows if r[1] == s) for s in ("p", "q")}
    want = {"q": min(total * 2 // 3, 3 * supply["q"])}
    want["p"] = total - want["q"]
    assert set(drawn) == {"p", "q"}
    assert all(want[s] - 41 <= drawn[s] <= want[s] for s in want)
    assert max(Counter((r.doc_id, r.epoch) for r in got).values()) == 1
    assert all((r.doc_id, r.epoch - 1) in {(x.doc_id, x.epoch) for x in got} for r in got[:200] if r.epoch)
    other = mixing.mixture(docs, ["source"], weights, share=0.3, max_epochs=3, seed=8)
    assert mixing.draw(docs, other, ["source"], seed=8).count() < len(got)
    empty = docs.limit(0)
    assert mixing.draw(empty, mixing.mixture(empty, ["source"], weights, 1.0), ["source"]).count() == 0


def test_totals_follow_changes(spark, scratch):
    schema = "source string, lang string, tokenizer string, n_tokens long, batch string"
    one = spark.createDataFrame([("s", "en", "v1", 10, ""), ("s", "en", "v1", 5, ""), (None, None, "v1", None, "")], schema)
    new = spark.createDataFrame([("s", "en", "v2", 7, "")], schema)
    table = f"{scratch}/totals"
    got = lambda: {tuple(r) for r in token_counts.totals(spark, table).collect()}
    assert token_counts.commit(token_counts.inserted(one), table, "a")
    first = {("s", "en", "v1", 2, 15), (None, None, "v1", 1, 0)}
    assert got() == first
    assert not token_counts.commit(token_counts.inserted(one), table, "a")
    assert token_counts.commit(token_counts.inserted(one.limit(0)), table, "nothing")
    # An attempt that broke off half-way left some of its rows.
    broken = spark.createDataFrame([("s", "en", "v1", 9, 9, "b", "0", 3)], token_counts.DELTA_SCHEMA)
    broken.write.mode("append").parquet(table)
    assert got() == first
    change = token_counts.revised(one.where("n_tokens = 5"), new)
    assert token_counts.commit(change, table, "b") and not token_counts.commit(change, table, "b")
    assert got() == {("s", "en", "v1", 1, 10), ("s", "en", "v2", 1, 7), (None, None, "v1", 1, 0)}
    assert {tuple(r) for r in token_counts.totals(spark, table, ["source"]).collect()} == {("s", 2, 17), (None, 1, 0)}


def test_total_query_counts_every_document(spark, scratch, encode):
    texts = ["a b c", "a b c", "a b c", None, "", "other text"]
    groups = [("s", "en"), ("s", "en"), ("t", "en"), (None, None), (None, None), ("s", "de")]
    rows = [(i, text, lang, source) for i, (text, (source, lang)) in enumerate(zip(texts, groups))]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    n = lambda text: len(encode(text)) // 4
    assert {tuple(r) for r in queries.token_totals(spark, scratch).collect()} == {
        ("s", "en", VOCABULARY, 2, 2 * n("a b c"), 0, 0),
        ("t", "en", VOCABULARY, 1, n("a b c"), 1, n("a b c")),
        (None, None, VOCABULARY, 2, 0, 1, 0),
        ("s", "de", VOCABULARY, 1, n("other text"), 1, n("other text")),
    }


def test_mixing_keeps_clashing_columns(spark):
    rows = [(i, "a b c", "en", "src1", f"domain {i}", i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, domain string, epoch int")
    kept = queries.mixed_sources(spark, docs, "")
    assert kept.columns == docs.columns and set(map(tuple, kept.collect())) < set(rows) and kept.count() == 36


def test_counts_ignore_other_columns(spark):
    docs = spark.createDataFrame([(1, "a b c", 9), (2, None, 9)], "doc_id long, text string, n_tokens long")
    assert [tuple(r) for r in with_token_counts(docs).collect()] == [(1, 3), (2, 0)]

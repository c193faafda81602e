"""Language model, perplexity rules and personal data on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kudos.llm import language_model, perplexity, personal_data, queries
from kudos.llm.personal_data import KINDS, Span

ODD_TEXTS = [None, "", " \n", "one", "É é É", "x" * 100_000, "a b " * 20_000, "the end\nthe end\n\nthe end"]


def _made_up_texts(n, seed=0):
    rng = random.Random(seed)
    nouns, verbs = ["cat", "dog", "bird", "fish"], ["sees", "likes", "eats"]
    return [" ".join(f"the {rng.choice(nouns)} {rng.choice(verbs)}" for _ in range(rng.randint(1, 20))) for _ in range(n)]


def test_language_model(spark):
    texts = _made_up_texts(400) + ODD_TEXTS
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    model, counts = language_model.train(docs)
    np.testing.assert_allclose((10.0**model.log_pairs).sum(axis=1), 1, rtol=1e-3)
    tokens = [[*(t or "").encode().lower().split(), b"\n"] for t in texts]
    known = Counter(w for ws in tokens for w in ws)
    total = sum(known.values())
    new = spark.createDataFrame([(-1, "the cat sees a zebra", 0.0), (-1, "sees cat the", 0.0)], docs.schema)
    got = language_model.score(docs.union(new), model, counts).collect()
    assert len(got) == len(texts) + 2
    tokens = dict(enumerate(tokens)) | {-1: None}
    for row in got:
        if row.doc_id >= 0:
            words = tokens[row.doc_id]
            base = sum(math.log10((known[w] + 0.5) / (total + 0.5 * (len(known) + 1))) for w in words)
            assert (row.n_tokens, row.n_known) == (len(words), len(words))
            assert row.base_score == pytest.approx(base)
    assert {(r.n_tokens, r.n_known) for r in got if r.doc_id == -1} == {(6, 5), (4, 4)}
    real = [r for r in got if 0 <= r.doc_id < 400]
    assert sum(r.score for r in real) > sum(r.base_score for r in real) * 0.8
    assert language_model.score(docs.limit(0), model, counts).count() == 0


def test_rare_words_are_joined(spark, monkeypatch):
    """With few words known to the executors, scores are the same."""
    docs = spark.createDataFrame(list(enumerate(_made_up_texts(50, 1))), "doc_id long, text string")
    model, counts = language_model.train(docs)
    before = {r.doc_id: r for r in language_model.score(docs, model, counts).collect()}
    monkeypatch.setattr(language_model, "KNOWN_WORDS", 4)
    few = [i for i, n in enumerate(model.counts) if n > model.total / 4]
    symbols = model.symbols[few]
    assert 0 < len(few) < len(model.words)
    small = language_model.replace(model, words=[model.words[i] for i in few], symbols=symbols, counts=model.counts[few])
    after = {r.doc_id: r for r in language_model.score(docs, small, counts).collect()}
    for i, row in before.items():
        assert (after[i].n_known, after[i].base_score) == (row.n_known, pytest.approx(row.base_score))


def test_gram_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([(t,) for t in _made_up_texts(60)], "text string")
    table = perplexity.kneser_ney(perplexity.count_grams(docs)).collect()
    p = {r.gram: 10**r.log_p for r in table if r.log_p is not None}
    backoff = {r.gram: 10**r.log_backoff for r in table if r.log_backoff is not None}
    letters = [g for g in p if len(g) == 1]

    def chance(gram):
        if gram in p:
            return p[gram]
        return backoff.get(gram[:-1], 1.0) * chance(gram[1:])

    for context in ("", "c", "ca", "he", "\x02\x02\x02c", "\x02the"):
        unseen = 1 / (len(letters) + 1)
        for size in range(len(context) + 1):
            unseen *= backoff.get(context[len(context) - size :], 1.0)
        assert sum(chance(context + x) for x in letters) + unseen == pytest.approx(1, abs=1e-6)
    model = perplexity.train(docs)
    word = sum(math.log10(chance(g)) for g in ("\x02\x02\x02\x02c", "\x02\x02\x02ca", "\x02\x02cat", "\x02cats", "cats\x03"))
    assert model.score_words(["cat", "cats"])[1] == pytest.approx(word, rel=1e-3)


def test_unseen_grams_are_told_apart(spark):
    """Words of four characters that no text holds are equally likely, whatever the model holds."""
    model = perplexity.train(spark.createDataFrame([(t,) for t in _made_up_texts(60)], "text string"))
    rng = random.Random(5)
    words = ["".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(4)) for _ in range(50_000)]
    assert np.ptp(model.score_words(words)) < 1e-6


def test_large_model_gives_the_same_perplexities(spark, monkeypatch):
    texts = _made_up_texts(100) + ["zebras eat éé", *ODD_TEXTS]
    docs = spark.createDataFrame([(i // 2, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    results = []
    for most, known in ((perplexity.MOST_GRAMS, perplexity.KNOWN_WORDS), (10, 8)):
        monkeypatch.setattr(perplexity, "MOST_GRAMS", most)
        monkeypatch.setattr(perplexity, "KNOWN_WORDS", known)
        model = perplexity.train(docs.limit(100))
        assert isinstance(model, perplexity.StoredModel) == (most == 10)
        rows = perplexity.measure(docs, model).collect()
        results.append(sorted((r.doc_id, r.text_hash, r.n_words, r.log_perplexity or 0.0) for r in rows))
    assert len(results[0]) == len(texts)
    np.testing.assert_allclose(np.array(results[0])[:, [0, 2, 3]], np.array(results[1])[:, [0, 2, 3]], rtol=1e-6)


def test_odd_words_are_less_likely(spark):
    texts = _made_up_texts(300)
    junk = ["q%%z zq&& xx## " * 10, *ODD_TEXTS]
    rows = [(i, t, "en" if i % 2 else None, 0) for i, t in enumerate(texts + junk)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int")
    measured = perplexity.measure(docs, perplexity.train(docs.limit(300)))
    judged = perplexity.within_bands(measured, perplexity.perplexity_bands(measured)).collect()
    usual = {r.doc_id: r.usual for r in judged}
    assert len(judged) == len(rows) and all(usual[i] for i in range(300)) and not usual[300]
    assert not usual[301] and not usual[302]  # no words
    empty = docs.limit(0)
    assert perplexity.measure(empty, perplexity.train(empty)).count() == 0


def test_junk_does_not_widen_the_range(spark, scratch):
    """Made-up texts of which a third is junk, next to copies that fail the other rules."""
    rng = random.Random(3)
    syllables = ["ka", "lo", "mi", "ten", "sur", "pa", "de", "rin"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 3)))
    junk_word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz#%&", k=rng.randint(3, 9)))
    texts = [" ".join(word() for _ in range(rng.randint(60, 200))) for _ in range(400)]
    texts += [" ".join(junk_word() for _ in range(rng.randint(60, 200))) for _ in range(200)]
    texts += ["short #%& text"] * 300
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = {r.doc_id for r in queries.quality_rules(spark, scratch).where("kept").collect()}
    assert len(kept & set(range(400))) >= 396 and not kept - set(range(400))


def test_copies_do_not_make_junk_likely(spark, scratch):
    """Made-up texts, and one junk text with more copies than there are others."""
    rng = random.Random(5)
    syllables = ["ka", "lo", "mi", "ten", "sur", "pa", "de", "rin"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 3)))
    texts = [" ".join(word() for _ in range(rng.randint(60, 200))) for _ in range(300)]
    junk = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz#%&", k=7)) for _ in range(150))
    rows = [(i, t, "xx") for i, t in enumerate(texts + [junk] * 500)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    kept = {r.doc_id for r in queries.quality_rules(spark, scratch).where("kept").collect()}
    assert len(kept) >= 296 and kept <= set(range(300))


@pytest.mark.parametrize("junk", [0, 500])
def test_usual_range(junk):
    values = np.sort(np.append(np.random.default_rng(0).normal(5, 0.1, 1000), np.random.default_rng(1).normal(9, 0.01, junk)))
    low, high = perplexity.usual_range(values, len(values), 4.0, 0.0)
    assert (low, high) == (pytest.approx(4.6, abs=0.1), pytest.approx(5.4, abs=0.1))
    assert perplexity.usual_range(np.array([3.0]), 1, 4.0, 0.25) == (2.75, 3.25)


def test_copies_do_not_move_the_range(spark):
    rng = random.Random(0)
    rows = [("xx", i, rng.gauss(5, 0.1)) for i in range(300)] + [("xx", -1, 9.0)] * 900
    measured = spark.createDataFrame(rows, "lang string, text_hash long, log_perplexity double")
    [band] = perplexity.perplexity_bands(measured).collect()
    assert 4.4 < band.low < 4.7 and 5.3 < band.high < 5.6


def _slow_repeats(words):
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return len(inside)


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab \n\té#$"), max_size=40))
def test_text_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
    assert perplexity.text_statistics(text.encode()) == (*want, _slow_repeats(words))


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain_spans(text):
    """The strict patterns in their plain form, which is slow on long runs."""
    checks = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 12 <= len(re.sub(r"\D", "", m)) <= 19 and personal_data.passes_luhn(re.sub(r"\D", "", m)),
        "phone": lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15,
    }
    found = [
        Span(m.start(), m.end(), KINDS.index(k)) for k, p in PLAIN.items() for m in re.finditer(p, text) if checks[k](m[0])
    ]
    return sorted(found, key=lambda s: (s.start, s.kind))


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet=st.sampled_from("a.@-+0125 ("), max_size=40))
def test_strict_spans_match_the_plain_patterns(text):
    assert personal_data.strict_spans(text) == _plain_spans(text)


def test_luhn():
    # Well-known test numbers of card schemes, not real cards.
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")


def test_label_model_trusts_labelers_that_agree():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.5
    good = [np.where(rng.random(4000) < 0.9, truth, ~truth) for _ in range(3)]
    noise = rng.random(4000) < 0.5
    votes = np.array([*good, noise]).T * 2 - 1
    patterns, at, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    chance = personal_data.label_model(patterns, counts.astype(float))
    assert ((chance[at] > 0.5) == truth).mean() > 0.95


def test_learned_finds(spark):
    """Made-up contact details in loose notation, next to numbers that are something else."""
    rng = random.Random(1)
    number = lambda: f"{rng.randint(200, 999)}-{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    yes = [f"please call me, phone {number()} today" for _ in range(40)] + ["write to jo (at) mail dot org, my email"] * 20
    no = [f"invoice ref {rng.randint(200, 999)} {rng.randint(200, 999)} {rng.randint(1000, 9999)} item" for _ in range(40)]
    rows = list(enumerate(yes + no + ODD_TEXTS + ["a@b.c " * 3 + "9" * 50_000 + " +1 (200) 555-0100"]))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, strict string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert len(got) == len(rows)
    assert sum(len(got[i].learned) == 1 for i in range(60)) >= 55
    assert sum(len(got[i].learned) for i in range(60, 100)) <= 2
    assert [s.kind for s in got[len(rows) - 1].strict] == [0, 0, 0, 3]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_span_classifier_knows_words_beside_personal_data(spark):
    """Made-up numbers: "quixel" stands beside phone numbers, "zorgle" beside part numbers."""
    rows = []
    for i in range(400):
        number = f"{200 + i % 700} {300 + 7 * i % 600} {1000 + 13 * i % 9000}"
        clue = ("call", "part") if i % 8 > 1 else ("", "")  # a quarter of the texts hold no word that a labeler knows
        rows.append((i, f"{clue[0]} quixel {number} vum" if i % 2 else f"{clue[1]} zorgle {number} vum"))
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 400
    assert all((len(r.learned) == 1) == bool(r.doc_id % 2) for r in found)


def test_lists_of_values_in_use():
    votes = lambda text: [(personal_data.KINDS[s.kind], v[1]) for s, v, _ in personal_data.candidates(text, [])]
    assert votes("ann (at) site (dot) com") == [("email", 1)]
    assert votes("ann (at) site (dot) zorgle") == [("email", -1)]
    assert votes("2001:0db8:0:0:0:0:0:1 or 2a00:1450:1:2:3:4:5:6") == [("ip", -1), ("ip", 1)]
    assert votes("4111.1111.1111.1111 9111.1111.1111.1111") == [("card", 1), ("card", -1)]
    assert votes("0049 (30) 1234 5678") == [("phone", 1)]

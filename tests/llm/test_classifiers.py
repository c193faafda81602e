"""URL rules and the learned filters on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from kudos.llm import toxicity, url_filter

RULES = (
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("a.net", "/en/", "allow"),
    url_filter.Rule("org", "/fr/", "allow"),
)


@pytest.fixture(scope="module")
def url_model(spark):
    """A model of made-up addresses: those with a word starting in "zorg" are to be blocked."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefghijklm", k=rng.randint(4, 9)))
    plain = [(f"{word()}.{word()}.com", f"/{word()}", 0) for _ in range(400)]
    blocked = [(f"{word()}-zorg{word()}.com", f"/{word()}", 1) for _ in range(50)]
    blocked += [(f"{word()}.com", f"/{word()}/zorg{word()}", 1) for _ in range(50)]
    return url_filter.train(spark.createDataFrame(plain + blocked, "host string, path string, label int"))


def test_rules_and_parts(spark, url_model):
    cases = {
        "http://A.NET/en/1?x": ("a.net", "/en/1", "a.net/en/", "allow"),
        "http://www.a.net/EN/1": ("www.a.net", "/EN/1", "net/", "block"),
        "http://ba.net/en/": ("ba.net", "/en/", "net/", "block"),
        "x://É.net#/en/": ("É.net", "", None, None),
        "http://a.net?q=://b.org/fr/": ("a.net", "", None, None),
        "line\nbreak://b.org/fr/\nx": ("b.org", "/fr/\nx", "org/fr/", "allow"),
        "no scheme a.net/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
        "http://" + "long" * 5000 + ".net/": ("long" * 5000 + ".net", "/", "net/", "block"),
    }
    rows = [(i, u, "clash", "clash", 0.0) for i, u in enumerate(cases)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, features string, id double")
    got = {r.page_id: r for r in url_filter.judge(pages, RULES, url_model).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == (verdict or ("block" if got[i].block_score >= 0.5 else "allow"))
    assert url_filter.judge(pages.limit(0), RULES, url_model).count() == 0


def test_url_model_on_unseen_addresses(spark, url_model):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghijklm", k=rng.randint(4, 9)))
    forms = ("http://{0}.{1}.com/{2}", "http://{0}-zorg{1}.com/{2}", "http://{0}.com/{1}/zorg{2}?q")
    urls = [(i, forms[i % 3].format(word(), word(), word())) for i in range(300)]
    judged = url_filter.judge(spark.createDataFrame(urls, "page_id long, url string"), (), url_model).collect()
    right = [(r.verdict == "block") == (r.page_id % 3 > 0) for r in judged]
    assert len(right) == 300 and sum(right) >= 285


def test_machine_learns_pairs():
    """Label 1 needs two terms together, which no sum of single weights can express."""
    rng = random.Random(0)
    rows = [sorted(rng.sample(range(4), 2)) for _ in range(3000)]
    labels = np.array([float(r in ([0, 1], [2, 3])) for r in rows])
    model = toxicity.fit(rows[:2500], labels[:2500], np.arange(4), epochs=40)
    assert ((model.scores(rows[2500:]) >= 0.5) == labels[2500:]).mean() > 0.95


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 7)))
    rows = []
    for i in range(1500):
        words = [word() for _ in range(rng.randint(5, 60))]
        label = i % 5 == 0
        if label:  # a made-up insult with changing endings
            words[rng.randrange(len(words))] = "zorgle" + rng.choice(["", "s", "ing", "d"])
        rows.append((i, int(label), " ".join(words)))
    known = spark.createDataFrame([*rows[:1000], (5000, None, "zorgle"), (5001, 0, None)], "doc_id long, label int, text string")
    labels = known.select("doc_id", "label")
    model = toxicity.train(known, labels)
    odd = [(9000, 0, None), (9001, 0, ""), (9002, 1, "word " * 30_000 + "Zorgles!"), (9002, 1, "zorgle")]
    docs = spark.createDataFrame([*rows[1000:], *odd], "doc_id long, toxicity int, text string")
    scores = toxicity.score(docs, model).collect()
    wrong = [r.doc_id for r in scores if (r.toxicity >= 0.5) != (r.doc_id % 5 == 0 if r.doc_id < 9000 else r.doc_id == 9002)]
    assert len(scores) == 504 and len(wrong) <= 5 and not {9000, 9001} & set(wrong)
    assert toxicity.score(docs.limit(0), model).count() == 0
    assert toxicity.score(docs.limit(2), toxicity.train(known, labels.limit(0))).count() == 2


def test_pairs_of_harmless_words_are_learned_from_texts(spark):
    """Label 1 needs two made-up words together, each of which is as common in other texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 7)))
    rows = []
    for i in range(3000):
        chosen = sorted(rng.sample(["zorgle", "quixels", "vorpal", "wumpus"], 2))
        words = [word() for _ in range(rng.randint(5, 60))]
        at = rng.randrange(len(words))
        words[at : at + 1] = [chosen[0], word(), chosen[1]]
        rows.append((i, int(chosen in (["quixels", "zorgle"], ["vorpal", "wumpus"])), " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, label int, text string")
    model = toxicity.train(docs.where("doc_id < 2500"), docs.select("doc_id", "label"))
    scores = toxicity.score(docs.where("doc_id >= 2500"), model).collect()
    right = [(r.toxicity >= 0.5) == bool(rows[r.doc_id][1]) for r in scores]
    assert len(right) == 500 and sum(right) >= 475

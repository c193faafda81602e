"""Importance resampling against a plain computation over small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kudos.llm import importance


def _features(text, longest):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), runs


def _resampled(docs, target, share, min_words, seed, longest, buckets):
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    raw, aim = (Counter(bucket(f) for text in texts for f in _features(text, longest)[1]) for texts in (dict(docs).values(), target))
    gain = {
        b: math.floor(1000 * math.log((aim[b] + 1) * (raw.total() + buckets) / ((raw[b] + 1) * (aim.total() + buckets))))
        for b in range(buckets)
    }
    found = {}
    for doc_id, text in docs:
        words, runs = _features(text, longest)
        weight = sum(gain[bucket(f)] for f in runs) // len(runs) if runs else 0
        noise = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))
        found[doc_id] = [words, len(runs), weight, score, None]
    order = sorted((i for i in found if found[i][0] >= min_words), key=lambda i: (-found[i][3], i))
    for rank, doc_id in enumerate(order[: math.floor(share * len(order))], 1):
        found[doc_id][4] = rank
    return {(doc_id, *values) for doc_id, values in found.items()}


@pytest.mark.parametrize("longest,buckets,at_once", [(2, 10_000, 1 << 22), (1, 7, 40), (3, 50, 1)])
def test_matches_plain_computation(spark, monkeypatch, longest, buckets, at_once):
    monkeypatch.setattr(importance, "BYTES_AT_ONCE", at_once)
    rng = random.Random(5)
    words = ["Ab", "c", "É", "日本", "x9", "don't", "a-b", "\x00", "\n", "...", "K"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 12))) for _ in range(300)]
    docs = list(enumerate([None, "", "\n\n", "word " * 3000, *texts, *texts[:40]]))
    target = [None, "c É É", "x9 c x9 c", *texts[:5]]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int").repartition(5)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.resample(table, aim, 0.25, 3, 7, longest=longest, buckets=buckets)
    assert {tuple(r) for r in got.collect()} == _resampled(docs, target, 0.25, 3, 7, longest, buckets)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert importance.resample(docs.limit(0), docs, 0.5).count() == 0
    got = importance.resample(docs, docs.limit(0), share=1.0).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3]


def test_draws_texts_like_the_target(spark):
    """Texts on two made-up topics; the target has one of them."""
    rng = random.Random(1)
    topic = lambda t: " ".join(f"{t}{rng.randint(0, 30)}" for _ in range(30))
    docs = spark.createDataFrame([(i, topic("ab"[i % 2])) for i in range(400)], "doc_id long, text string")
    aim = spark.createDataFrame([(topic("a"),) for _ in range(40)], "text string")
    drawn = importance.resample(docs, aim, share=0.25, longest=1).where("rank IS NOT NULL")
    assert drawn.count() == 100 and drawn.where("doc_id % 2 = 0").count() >= 95


def test_ranks_over_many_tasks(spark):
    rows = spark.range(1000).select("id", (F.col("id") % 3).alias("tie")).repartition(7)
    got = importance.ranked(rows, F.desc("tie"), F.asc("id")).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 1001))
    assert [(r.tie, r.id) for r in got] == sorted(((i % 3, i) for i in range(1000)), key=lambda r: (-r[0], r[1]))
    assert np.all(np.diff([r["rank"] for r in got]) == 1)

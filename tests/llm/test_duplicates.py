"""Exact and near duplicates against brute-force computations on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash

from kudos.llm.exact_dedup import exact_duplicates
from kudos.llm.simhash import fingerprint_links, near_duplicate_groups, spanning_links, text_fingerprint

ODD_TEXTS = [
    None, "", "", " \n\t", "one", "One", "one", "a b", "a b", "a b c", "A B C", "x" * 70_000, "x" * 70_000,
    "é b c d", "é b c d", "same words " * 400, "same words " * 400 + "end",
]


def _components(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def _slow_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def test_exact_duplicates(spark):
    rows = [(i, t, "clash", "clash", i % 2) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string, text_hash string, id int")
    got = {r.doc_id: r for r in exact_duplicates(docs, prefix_chars=2).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        group = [j for j, other, *_ in rows if (other or "") == (text or "")]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(group), len(group), i == max(group))
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        assert got[i].text_hash == digest if len(group) > 1 else got[i].text_hash in (None, digest)
    assert exact_duplicates(docs.limit(0)).count() == 0
    hashed = [(None, "a"), (None, "b"), (3, "a"), (3, "c"), (3, None)]
    every = exact_duplicates(spark.createDataFrame(hashed, "doc_id long, text string"), hash_all=True).collect()
    assert sorted(r.text_hash for r in every) == sorted(hashlib.sha256((t or "").encode()).hexdigest() for _, t in hashed)


@pytest.mark.parametrize("text", [t or "" for t in ODD_TEXTS[:-2]])
def test_fingerprint(text):
    assert text_fingerprint(text.encode()) == _slow_fingerprint(text)


def test_links_keep_every_connection(spark):
    rng = random.Random(5)
    prints = {0, 2**64 - 1} | {rng.getrandbits(64) for _ in range(150)}
    for base in rng.sample(sorted(prints), 40):  # chains of near fingerprints
        for _ in range(6):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                base ^= 1 << bit
            prints.add(base)
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    got = [tuple(r) for r in fingerprint_links(table, radius=3, tile_size=2).collect()]
    want = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 64 and a != b for a, b in got)
    assert _components(got, signed) == _components(want, signed)


def test_spanning_links_are_few():
    assert len(spanning_links(np.ones((300, 200), bool))) == 499
    assert spanning_links(np.zeros((3, 2), bool)) == []


def test_near_duplicate_groups(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = list(ODD_TEXTS)
    for _ in range(12):
        words = [word() for _ in range(300)]
        for _ in range(4):
            words[rng.randrange(300)] = word()
            texts.append(" ".join(words))
    docs = spark.createDataFrame(
        [(i, t, i) for i, t in enumerate(texts)] + [(3, texts[3], 0)], "doc_id long, text string, root int"
    )
    prints = {i: _slow_fingerprint(t or "") for i, t in enumerate(texts)}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = _components(links, prints)
    got = near_duplicate_groups(docs).collect()
    assert len(got) == len(texts) + 1
    assert {r.doc_id: (r.fingerprint & (2**64 - 1), r.component_id) for r in got} == {
        i: (prints[i], want[i]) for i in prints
    }
    assert near_duplicate_groups(docs.limit(0)).count() == 0

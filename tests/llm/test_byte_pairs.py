"""Byte-pair encoding against tiktoken, and decoding as its exact inverse."""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kudos.llm import byte_pairs
from kudos.llm.byte_pairs import BytePairs, PerfectHash
from kudos.llm.tokens import SPLIT_PATTERN, VOCABULARY


@pytest.fixture(scope="module")
def rank_lines():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], f"{VOCABULARY}.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def codec(rank_lines):
    return BytePairs.parse(rank_lines).codec


@pytest.fixture(scope="module")
def expected(rank_lines):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_lines.splitlines())}
    own = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: np.array(own.encode_ordinary(text), "<u4").tobytes()


def test_every_character(codec, expected):
    """Each character alone, inside a word and after a space and a digit."""
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = []
    for start in range(0, len(characters), 4096):
        some = characters[start : start + 4096]
        texts += ["a".join(some), " ".join(some), " 1".join(some)]
    ids = codec.encode(texts)
    assert ids == [expected(text) for text in texts]
    assert [codec.decode(i).decode() for i in ids] == texts


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(" \n\t'stabcde.,9é½ 　A日|") | st.characters(exclude_categories=["Cs"])), max_size=5))
def test_any_texts(codec, expected, texts):
    ids = codec.encode(texts)
    assert ids == [expected(text) for text in texts]
    assert [codec.decode(i).decode() for i in ids] == texts


def test_long_words_and_texts(codec, expected, monkeypatch):
    texts = ["xqz" * 5000, "a" * 3000, "", "it's  <|endoftext|> we'll \n\n  go " * 50, "日本" * 500 + "  "]
    assert codec.encode(texts) == [expected(text) for text in texts]
    monkeypatch.setattr(byte_pairs, "CHARS_AT_ONCE", 5)
    monkeypatch.setattr(byte_pairs, "REMEMBERED_WORDS", 3)
    assert codec.encode(texts) == [expected(text) for text in texts]


@pytest.mark.parametrize("n", [1, 2, 3, 500])
def test_perfect_hash_gives_each_key_its_own_slot(n):
    keys = pa.array([str(i * i).encode() for i in range(n)])
    table, slots = PerfectHash.build(keys)
    assert sorted(slots.tolist()) == list(range(n))
    assert table.slots(keys, n).tolist() == slots.tolist()
    assert set(table.slots(pa.array([b"", b"other", b"\xff" * 99]), n).tolist()) <= set(range(n))


def test_tables(spark, expected):
    rows = [(1, "a b", "x", "y"), (1, "a b", "x", "y"), (2, None, "x", "y"), (None, "", None, None), (3, "qq zz" * 9, "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, bytes string")
    pairs = byte_pairs.vocabulary(spark)
    encoded = byte_pairs.encode(docs, pairs)
    assert encoded.columns == ["doc_id", "bytes", "ids"]
    decoded = byte_pairs.decode(encoded, pairs)
    key = lambda row: (row[0] is None, row)
    assert sorted([(r.doc_id, bytes(r.ids), bytes(r.bytes)) for r in decoded.collect()], key=key) == sorted(
        [(r[0], expected(r[1] or ""), (r[1] or "").encode()) for r in rows], key=key
    )
    assert byte_pairs.decode(byte_pairs.encode(docs.limit(0), pairs), pairs).count() == 0

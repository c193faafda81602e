"""Token ids of texts under a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

VOCABULARY = "byte_bpe_50k"

# The published split pattern of this vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Runs of white space that the word-by-word path below would split differently.
_LONG_SPACE = re.compile(r"\s\s\s|\s\s\Z")

# The vocabulary's one special token.
MARKER = "<|endoftext|>"
MARKER_ID = np.array([50256], "<u4").tobytes()

KNOWN_WORDS = 1 << 18
LONGEST_KNOWN = 64


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit token ids.

    No token of this vocabulary crosses the start of a space-led word, so words
    are encoded one by one and the ids of frequent ones are remembered.
    Strings that look like special tokens are ordinary text.
    """

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_lines.splitlines())}
        self._bpe = tiktoken.Encoding(
            VOCABULARY, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._words = _Words(self._encode)

    def _encode(self, text: str) -> bytes:
        return np.array(self._bpe.encode_ordinary(text), "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        if _LONG_SPACE.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        if len(self._words) > KNOWN_WORDS:
            self._words.clear()
        return self._encode(first) + b"".join(map(self._words.__getitem__, rest))


class _Words(dict):
    """Ids of a word with the space before it, encoded when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(" " + word)
        if len(word) <= LONGEST_KNOWN:
            self[word] = ids
        return ids


def ids_with_marker(encoder: Encoder, text: str) -> bytes:
    """Ids of ``text``, in which each end-of-text marker is a token of its own."""
    return MARKER_ID.join(map(encoder.ids, text.split(MARKER)))


@functools.lru_cache(maxsize=1)
def encoder(rank_lines: bytes) -> Encoder:
    """The encoder of a vocabulary, built once per Python worker."""
    return Encoder(rank_lines)


def vocabulary(spark: SparkSession, tokenizer_dir: str | None = None) -> Broadcast:
    """The vocabulary's rank file (under 1 MB) for all executors.

    ``tokenizer_dir`` defaults to the folder in ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def with_token_counts(docs: DataFrame, text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` in place of the text; a null text has no tokens."""
    ranks = vocabulary(docs.sparkSession, tokenizer_dir)
    others = [c for c in docs.columns if c not in (text_col, "n_tokens")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value).ids
        for batch in batches:
            counts = [len(encode(t or "")) // 4 for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(counts, pa.int64())], [*others, "n_tokens"]
            )

    narrow = docs.select(text_col, *others)
    schema = narrow.drop(text_col).schema.add("n_tokens", "long")
    return narrow.mapInArrow(run, schema)

"""Byte-pair encoding and decoding of whole texts.

Texts are split by the vocabulary's pattern, and the distinct words of a batch
are encoded once, in two tiers.  A minimal perfect hash of all tokens answers at
once for every word that is a token itself, which most are.  The others start as
single bytes in a linked list, and a heap hands out the neighbours to join next.
"""

from __future__ import annotations

import base64
import functools
import heapq
import itertools
import os
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from kudos.llm.tokens import SPLIT_PATTERN, VOCABULARY

_SPLIT = regex.compile(SPLIT_PATTERN)
# No match of the pattern goes on from a visible character to white space.
_WORD_END = regex.compile(r"(?<=\S)\s")

# Words are resolved for so many characters of text at a time.
CHARS_AT_ONCE = 1 << 20
REMEMBERED_WORDS = 1 << 18
REMEMBERED_LENGTH = 64
KEYS_PER_BUCKET = 4
SHIFTS_AT_ONCE = 256


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all 64-bit numbers."""
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return numbers ^ (numbers >> np.uint64(29))


def _content(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the strings in a row, and where in them each string ends."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], offsets[1:] - offsets[0]


def _hashes(words: pa.BinaryArray, factor: int) -> np.ndarray:
    """64-bit hash of each of the byte strings."""
    data, ends = _content(words)
    lengths = np.diff(ends, prepend=0)
    data = data.astype(np.uint64) + np.uint64(1)
    place = np.arange(len(data)) - np.repeat(ends - lengths, lengths)
    powers = np.cumprod(np.full(int(lengths.max(initial=0)) + 1, factor, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * powers[place])])
    return _mixed(sums[ends] - sums[ends - lengths])


def _slot(hashes: np.ndarray, shifts: np.ndarray, n: int) -> np.ndarray:
    """One of ``n`` slots for each hash, another one for every shift."""
    moved = hashes + shifts.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    return (_mixed(moved) % np.uint64(n)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Sends each of n known byte strings to a slot of its own among n slots.

    Keys are spread over buckets, and each bucket has the first shift that moves
    its keys to free slots.  A bucket with one key names its slot outright, as a
    negative shift.
    """

    factor: int
    shifts: np.ndarray

    @classmethod
    def build(cls, keys: pa.BinaryArray) -> tuple[PerfectHash, np.ndarray]:
        """The hash of distinct ``keys`` and the slot of each of them."""
        n = len(keys)
        factor = 0x2545F4914F6CDD1D
        while len(np.unique(hashes := _hashes(keys, factor))) < n:
            factor += 2
        table = cls(factor, np.zeros(n // KEYS_PER_BUCKET + 1, np.int64))
        buckets = hashes % np.uint64(len(table.shifts))
        order = np.argsort(buckets, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1)
        free, slots, singles = np.ones(n, bool), np.empty(n, np.int64), []
        for members in sorted(groups, key=len, reverse=True):
            if len(members) == 1:
                singles.append(members[0])
                continue
            for first in itertools.count(0, SHIFTS_AT_ONCE):
                tried = _slot(hashes[members], np.arange(first, first + SHIFTS_AT_ONCE)[:, None], n)
                apart = (np.diff(np.sort(tried, axis=1), axis=1) > 0).all(axis=1)
                if (good := np.flatnonzero(apart & free[tried].all(axis=1))).size:
                    break
            slots[members] = tried[good[0]]
            free[slots[members]] = False
            table.shifts[buckets[members[0]]] = first + good[0]
        slots[singles] = np.flatnonzero(free)
        table.shifts[buckets[singles]] = -1 - slots[singles]
        return table, slots

    def slots(self, words: pa.BinaryArray, n: int) -> np.ndarray:
        """The slot that each word has if it is one of the ``n`` keys; any slot otherwise."""
        hashes = _hashes(words, self.factor)
        shifts = self.shifts[hashes % np.uint64(len(self.shifts))]
        return np.where(shifts < 0, -1 - shifts, _slot(hashes, shifts, n))


@dataclass(frozen=True)
class BytePairs:
    """A byte-level vocabulary: its tokens by id, and by slot of their perfect hash."""

    tokens: pa.BinaryArray
    by_slot: pa.BinaryArray
    id_of_slot: np.ndarray
    hash: PerfectHash

    @classmethod
    def parse(cls, rank_lines: bytes) -> BytePairs:
        """Read the lines of a rank file; ranks are ids and run from 0 without gaps."""
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, rank_lines.splitlines()))
        tokens = pa.array([token for _, token in ranked], pa.binary())
        table, slots = PerfectHash.build(tokens)
        id_of_slot = np.argsort(slots)
        return cls(tokens, tokens.take(pa.array(id_of_slot)), id_of_slot, table)

    @functools.cached_property
    def codec(self) -> Codec:
        """The codec of this vocabulary, built once per Python worker."""
        return Codec(self)


class _Remembered(dict):
    """Results of a function; all are forgotten when there are too many."""

    def __init__(self, function: Callable[[bytes], bytes]):
        super().__init__()
        self._function = function

    def __missing__(self, word: bytes) -> bytes:
        ids = self._function(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class Codec:
    """Encodes and decodes with a :class:`BytePairs` vocabulary."""

    def __init__(self, pairs: BytePairs):
        self._pairs = pairs
        self._ranks = {token: rank for rank, token in enumerate(pairs.tokens.to_pylist())}
        self._longest = max(map(len, self._ranks))
        self._joined = _Remembered(self.join_bytes)

    def join_bytes(self, word: bytes) -> bytes:
        """Ids of ``word``: while any two neighbours form a token, those of the lowest rank join.

        Of equal pairs the leftmost goes first.
        """
        rank_of, end = self._ranks.get, len(word)
        before, following = list(range(-1, end)), list(range(1, end + 2))
        # The rank of the pair that starts at each byte; -1 if it forms no token.
        pair = [rank_of(word[left : left + 2], -1) for left in range(end - 1)] + [-1]
        heap = [(rank << 32) + left for left, rank in enumerate(pair) if rank >= 0]
        heapq.heapify(heap)
        while heap:
            first = heapq.heappop(heap)
            left = first & 0xFFFFFFFF
            if pair[left] != first >> 32:
                continue  # One of the two has since joined another neighbour.
            middle = following[left]
            stop = following[middle]
            following[left], before[stop], pair[middle] = stop, left, -1
            if stop < end:
                pair[left] = rank = rank_of(word[left : following[stop]], -1)
                if rank >= 0:
                    heapq.heappush(heap, (rank << 32) + left)
            else:
                pair[left] = -1
            if left:
                left = before[left]
                pair[left] = rank = rank_of(word[left:stop], -1)
                if rank >= 0:
                    heapq.heappush(heap, (rank << 32) + left)
        ids, left = array("I"), 0
        while left < end:
            ids.append(self._ranks[word[left : following[left]]])
            left = following[left]
        return ids.tobytes()

    def _word_ids(self, words: pa.BinaryArray) -> pa.ListArray:
        """The ids of each word."""
        short = pc.less_equal(pc.binary_length(words), self._longest)
        slots = self._pairs.hash.slots(pc.if_else(short, words, b""), len(self._pairs.tokens))
        known = pc.equal(words, self._pairs.by_slot.take(pa.array(slots))).to_numpy(zero_copy_only=False)
        joined = [self._joined[word] for word in words.filter(pa.array(~known)).to_pylist()]
        counts = np.ones(len(words), np.int64)
        counts[~known] = np.fromiter(map(len, joined), np.int64, len(joined)) // 4
        ids = np.empty(counts.sum(), np.uint32)
        whole = np.repeat(known, counts)
        ids[whole] = self._pairs.id_of_slot[slots[known]]
        ids[~whole] = np.frombuffer(b"".join(joined), np.uint32)
        offsets = np.concatenate([[0], np.cumsum(counts)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        words, ends = [], []
        for part in parts:
            words += _SPLIT.findall(part)
            ends.append(len(words))
        if not words:
            return [b""] * len(parts)
        coded = pa.array(words, pa.string()).dictionary_encode()
        per_word = self._word_ids(coded.dictionary.cast(pa.binary())).take(coded.indices)
        ids = memoryview(per_word.flatten().to_numpy().astype("<u4", copy=False)).cast("B")
        stops = (4 * per_word.offsets.to_numpy()[ends]).tolist()
        return [bytes(ids[a:b]) for a, b in zip([0, *stops], stops)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; special tokens are ordinary text."""
        found: list[list[bytes]] = [[] for _ in texts]
        for owners, parts in _portions(texts):
            for owner, ids in zip(owners, self._encode_parts(parts)):
                found[owner].append(ids)
        return [b"".join(ids) for ids in found]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return _content(self._pairs.tokens.take(pa.array(np.frombuffer(ids, "<u4"))))[0].tobytes()


def _portions(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """All texts in order, in lists of about ``CHARS_AT_ONCE`` characters, with their places.

    A longer text is cut where a word ends, which leaves its ids as they are.
    """
    owners, parts, room = [], [], CHARS_AT_ONCE
    for owner, text in enumerate(texts):
        start = 0
        while start < len(text):
            cut = _WORD_END.search(text, start + room) if len(text) - start > room else None
            end = cut.start() if cut else len(text)
            owners.append(owner)
            parts.append(text[start:end])
            room -= end - start
            start = end
            if room <= 0:
                yield owners, parts
                owners, parts, room = [], [], CHARS_AT_ONCE
    if parts:
        yield owners, parts


def vocabulary(spark: SparkSession, tokenizer_dir: str | None = None) -> Broadcast:
    """The vocabulary and its perfect hash (a few MB) for all executors.

    ``tokenizer_dir`` defaults to the folder in ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as file:
        return spark.sparkContext.broadcast(BytePairs.parse(file.read()))


def encode(docs: DataFrame, pairs: Broadcast, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` in place of the text: little-endian unsigned 32-bit token ids.

    A null text has no ids, like an empty one.  Repeated rows are encoded each, an
    empty table gives an empty result, and an ``ids`` column that was there is replaced.
    """
    return _each_value(docs, text_col, "string", "ids", lambda texts: pairs.value.codec.encode([t or "" for t in texts]))


def decode(encoded: DataFrame, pairs: Broadcast, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a ``bytes`` column beside its ids: what they stand for, as UTF-8.

    Null ids give no bytes.  A ``bytes`` column that was there is replaced.
    """
    kept = encoded.withColumn("bytes", encoded[ids_col])
    return _each_value(kept, "bytes", "binary", "bytes", lambda ids: [pairs.value.codec.decode(i or b"") for i in ids])


def _each_value(df: DataFrame, read: str, kind: str, written: str, change: Callable[[list], list[bytes]]) -> DataFrame:
    """``df`` with the binary column ``written`` made from ``read``, batch by batch."""
    others = [c for c in df.columns if c not in (read, written)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(change(batch.column(0).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], values], [*others, written])

    narrow = df.select(df[read].cast(kind), *others)
    return narrow.mapInArrow(run, narrow.drop(read).schema.add(written, "binary"))

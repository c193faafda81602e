"""Packing documents into as few training sequences as possible.

Documents are tokenized and cut into pieces that fit a sequence.  Pieces are
dealt out evenly to groups of bounded size, and each group is packed by bin
completion: the largest piece left opens a sequence, the undominated fillings of
its free room are enumerated, and a branch is given up as soon as its waste rules
out fewer sequences than the best packing known, which at the start is the
best-fit one.
"""

from __future__ import annotations

import bisect
import functools
import itertools
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kudos.llm.tokens import encoder, ids_with_marker, vocabulary
from kudos.session import cut_lineage

GROUP_PIECES = 8192
FILLINGS_TRIED = 64
BRANCHES_TRIED = 20_000


def token_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """``(id_col, piece, start, ids)``: every document's tokens, cut to fit a sequence.

    A document is its token ids and then ``end_id``; a null text counts as empty.
    The vocabulary's end-of-text marker is one token where a text holds it.
    A document of more than ``capacity`` tokens is cut into pieces of exactly
    that many, except for the first, which takes the remainder.  ``ids`` holds
    little-endian unsigned 32-bit numbers and ``start`` is the number of the
    document's tokens before the piece.
    """
    ranks = vocabulary(docs.sparkSession, tokenizer_dir)
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = functools.partial(ids_with_marker, encoder(ranks.value))
        for batch in batches:
            rows, number, start, pieces = [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = encode(text or "") + end
                cuts = [0, *range((len(ids) - 1) % width + 1, len(ids) + 1, width)]
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    number.append(i)
                    start.append(a // 4)
                    pieces.append(ids[a:b])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(number, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(pieces, pa.binary()),
                ],
                [id_col, "piece", "start", "ids"],
            )

    narrow = docs.select(id_col, text_col)
    kind = narrow.schema[0].dataType.simpleString()
    return narrow.mapInArrow(run, f"`{id_col}` {kind}, piece int, start long, ids binary")


class _Shelf:
    """The lengths still to be packed, with how many pieces have each."""

    def __init__(self, lengths: Counter):
        self.counts = lengths.copy()
        self._present = sum(1 << n for n in lengths)

    def largest(self, room: int) -> int:
        """The largest length left that fits into ``room``; 0 if none does."""
        return max(0, (self._present & ((2 << room) - 1)).bit_length() - 1)

    def take(self, length: int) -> None:
        self.counts[length] -= 1
        if not self.counts[length]:
            self._present ^= 1 << length

    def give_back(self, length: int) -> None:
        if not self.counts[length]:
            self._present ^= 1 << length
        self.counts[length] += 1

    def fill(self, room: int) -> tuple[int, ...]:
        """The filling that always adds the largest length that fits."""
        taken = []
        while length := self.largest(room):
            self.take(length)
            taken.append(length)
            room -= length
        for length in taken:
            self.give_back(length)
        return tuple(taken)

    def likely_fillings(self, room: int, waste: int) -> Iterator[tuple[int, ...]]:
        """Promising fillings of ``room`` that waste at most ``waste``, least waste first.

        Each starts with a different largest length and leaves no room for another
        piece.  One is left out if another with fewer pieces wastes no more, because
        small pieces are easier to place later.
        """
        found, first = [], self.largest(room)
        for _ in range(FILLINGS_TRIED):
            if not first:
                break
            self.take(first)
            rest = self.fill(room - first)
            self.give_back(first)
            found.append((room - first - sum(rest), 1 + len(rest), (first, *rest)))
            if not found[-1][0]:
                break
            first = self.largest(first - 1)
        fewest = float("inf")
        for wasted, pieces, filling in sorted(found) or [(room, 0, ())]:
            if wasted <= waste and pieces < fewest:
                yield filling
                fewest = pieces

    def all_fillings(self, room: int, waste: int) -> Iterator[tuple[int, ...] | None]:
        """Every undominated filling of ``room`` that wastes at most ``waste``; None for a try that gave none.

        A filling is dominated if its waste has room for another piece, or for
        changing one of its pieces for a larger one.  Then that filling is as good.
        """
        lengths = sorted((n for n, count in self.counts.items() if count and n <= room), reverse=True)
        counts = [self.counts[n] for n in lengths]
        smaller = list(itertools.accumulate((n * c for n, c in zip(lengths[::-1], counts[::-1])), initial=0))[::-1]
        tries: list[tuple[int, int, tuple[int, ...]]] = [(0, room, ())]
        while tries:
            i, left, filling = tries.pop()
            while i < len(lengths) and lengths[i] > left:
                i += 1
            if left - smaller[i] > waste:
                yield None
            elif i < len(lengths):
                for copies in range(min(counts[i], left // lengths[i]) + 1):
                    tries.append((i + 1, left - copies * lengths[i], filling + (lengths[i],) * copies))
            else:
                free = sorted(n for n, c in zip(lengths, counts) if c > filling.count(n))
                larger = ((n, bisect.bisect_right(free, n)) for n in {0, *filling})
                dominated = any(at < len(free) and free[at] <= n + left for n, at in larger)
                yield None if dominated else filling


def fewest_possible(lengths: Counter, capacity: int) -> int:
    """A lower bound on the sequences needed (Martello and Toth's second bound)."""
    sizes = np.repeat(list(lengths), list(lengths.values()))
    best = -(-int(sizes.sum()) // capacity)
    for small in [n for n in lengths if 2 * n <= capacity]:
        large = sizes[sizes > capacity - small]
        middle = sizes[(sizes <= capacity - small) & (2 * sizes > capacity)]
        rest = int(sizes[(2 * sizes <= capacity) & (sizes >= small)].sum())
        over = rest - (len(middle) * capacity - int(middle.sum()))
        best = max(best, len(large) + len(middle) + max(0, -(-over // capacity)))
    return max(best, sum(n for length, n in lengths.items() if 2 * length > capacity))


def best_fit(lengths: Counter, capacity: int) -> list[list[int]]:
    """Each piece, largest first, goes to the fullest sequence with room for it."""
    by_room: dict[int, list[list[int]]] = defaultdict(list)
    rooms = 0
    bins = []
    for length in sorted(lengths.elements(), reverse=True):
        fitting = rooms >> length
        room = length + (fitting & -fitting).bit_length() - 1 if fitting else capacity
        if fitting:
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            chosen = []
            bins.append(chosen)
        chosen.append(length)
        if room > length:
            if not by_room[room - length]:
                rooms |= 1 << (room - length)
            by_room[room - length].append(chosen)
    return bins


@dataclass
class _Branch:
    """A sequence on the search path: its largest piece, the fillings left to try and the current one."""

    opener: int
    options: Iterator[tuple[int, ...] | None]
    filling: tuple[int, ...] = ()
    waste: int = 0


def complete_bins(lengths: Counter, capacity: int) -> list[list[int]]:
    """Pack all ``lengths`` (1 to ``capacity``) into few bins by bin completion.

    The best-fit packing is improved by a search of the likely fillings, and then by
    one of all undominated fillings.  Each takes at most ``BRANCHES_TRIED`` steps more
    than there are bins; if the second ends before that, no packing has fewer bins.
    """
    best = best_fit(lengths, capacity)
    target = fewest_possible(lengths, capacity)
    for fillings in (_Shelf.likely_fillings, _Shelf.all_fillings):
        if len(best) > target:
            best = _improved(best, target, lengths, capacity, fillings)
    return best


def _improved(
    best: list[list[int]],
    target: int,
    lengths: Counter,
    capacity: int,
    fillings: Callable[[_Shelf, int, int], Iterator[tuple[int, ...] | None]],
) -> list[list[int]]:
    """The best packing that a branch-and-bound search over ``fillings`` finds, or ``best``."""
    total = sum(lengths.elements())
    shelf, path, waste, deeper = _Shelf(lengths), [], 0, True
    for _ in range(BRANCHES_TRIED + len(best)):
        if len(best) <= target:
            break
        spare = (len(best) - 1) * capacity - total - waste
        if deeper:
            opener = shelf.largest(capacity)
            if not opener:
                best = [[branch.opener, *branch.filling] for branch in path]
                deeper = False
                continue
            shelf.take(opener)
            path.append(_Branch(opener, fillings(shelf, capacity - opener, spare)))
        elif not path:
            break
        branch = path[-1]
        for length in branch.filling:
            shelf.give_back(length)
        waste -= branch.waste
        branch.filling, branch.waste, deeper = (), 0, False
        try:
            filling = next(branch.options)
        except StopIteration:
            shelf.give_back(branch.opener)
            path.pop()
            continue
        if filling is None:
            continue
        wasted = capacity - branch.opener - sum(filling)
        # The bound may have become tighter since the options were listed.
        deeper = waste + wasted <= (len(best) - 1) * capacity - total
        if deeper:
            branch.filling, branch.waste = filling, wasted
            waste += wasted
            for length in filling:
                shelf.take(length)
    return best


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed into few sequences.

    ``pieces`` has a ``length`` of 1 to ``capacity`` per row; its other columns are
    returned as they are.  Every row gets its own place, repeated rows too, and
    the pieces of a sequence follow each other without gaps from offset 0.
    """
    pieces = cut_lineage(pieces.drop("sequence_id", "offset"))
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    columns = pieces.columns

    def run(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        rows = defaultdict(list)
        for row, length in enumerate(lengths.tolist()):
            rows[length].append(row)
        sequence = np.empty(len(lengths), np.int64)
        offset = np.empty(len(lengths), np.int64)
        first = table.column("pack_group")[0].as_py() << 32
        for number, members in enumerate(complete_bins(Counter(lengths.tolist()), capacity)):
            place = 0
            for length in members:
                row = rows[length].pop()
                sequence[row], offset[row] = first + number, place
                place += length
        return (
            table.select(columns)
            .append_column("sequence_id", pa.array(sequence))
            .append_column("offset", pa.array(offset))
        )

    dealt = pieces.withColumn("pack_group", F.pmod(F.monotonically_increasing_id(), groups))
    schema = StructType(pieces.schema.fields).add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy("pack_group").applyInArrow(run, schema)


def training_sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, n_tokens, ids)``: the token ids of every packed sequence.

    ``packed`` is the output of :func:`pack_pieces` over rows that carry ``ids``.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.reduce(parts, F.lit(b""), lambda joined, part: F.concat(joined, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), ids.alias("ids"))

"""Packing token sequences: best fit, then local search by swaps.

Documents are encoded where they are read; only the lengths of their pieces
are shuffled.  Pieces are dealt at random to groups of about equal size, and
each group is packed on its own: a group of thousands of pieces loses at most
about one sequence against packing everything together.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerflow.llm.encoder import Encoder, tokenizer_definition
from sellerflow.session import stage_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECE_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
ROWS = 1000  # documents whose texts and ids a task holds at once as Python objects


def piece_lengths(total: int, capacity: int) -> list[int]:
    """Lengths of the pieces of ``total`` tokens: full ones, led by what is over."""
    over = total % capacity
    return ([over] if over else []) + [capacity] * (total // capacity)


def document_pieces(docs: DataFrame, capacity: int, end_id: int, definition: str) -> DataFrame:
    """The pieces of each document of ``docs(doc_id, text)``, with ``end_id`` at its end."""
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(definition))
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (batch.slice(i, ROWS) for batch in batches for i in range(0, len(batch), ROWS)):
            rows = []
            texts = encoder.value.encode_all(some["text"].to_pylist())
            for doc_id, ids in zip(some["doc_id"].to_pylist(), texts, strict=True):
                ids, start = ids + end, 0
                for piece, length in enumerate(piece_lengths(len(ids) // 4, capacity)):
                    crc = zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)])
                    rows.append((doc_id, piece, start, length, crc))
                    start += length
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), PIECE_SCHEMA.types)], schema=PIECE_SCHEMA)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


class Bins:
    """Sequences of at most ``capacity`` tokens, found by their free space."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.items: list[list[int]] = []  # bin -> its items
        self.free: list[int] = []
        self.with_free: list[set[int]] = [set() for _ in range(capacity + 1)]
        self.spaces = 0  # bit f is set if some bin has f free

    def set_free(self, b: int, free: int) -> None:
        old = self.with_free[self.free[b]]
        old.discard(b)
        if not old:
            self.spaces &= ~(1 << self.free[b])
        self.free[b] = free
        self.with_free[free].add(b)
        self.spaces |= 1 << free

    def tightest(self, size: int) -> int | None:
        """A bin with the least free space that holds ``size`` more."""
        fitting = self.spaces >> size
        if not fitting:
            return None
        return next(iter(self.with_free[size + (fitting & -fitting).bit_length() - 1]))

    def open(self) -> int:
        self.items.append([])
        self.free.append(self.capacity)
        self.with_free[self.capacity].add(len(self.free) - 1)
        self.spaces |= 1 << self.capacity
        return len(self.free) - 1


def best_fit(sizes: list[int], capacity: int) -> Bins:
    """Largest first, each into the fullest bin that still holds it."""
    bins = Bins(capacity)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        b = bins.tightest(sizes[item])
        b = bins.open() if b is None else b
        bins.items[b].append(item)
        bins.set_free(b, bins.free[b] - sizes[item])
    return bins


class Partners:
    """Underfull bins, found by their free space and the sizes of their items.

    Each also counts as holding size 0, so that a move is an exchange for nothing."""

    def __init__(self, capacity: int):
        self.holders: dict[tuple[int, int], set[int]] = {}  # (free space, size) -> bins
        self.held = [0] * (capacity + 1)  # free space -> bit s is set if such a bin holds size s
        self.taken: dict[int, int] = {}  # free space -> bit s is set if such a bin takes s for a smaller size
        self.spaces = 0  # bit f is set if some bin has f free

    def add(self, b: int, free: int, own: list[int]) -> None:
        if not free:
            return
        for size in {0, *own}:
            self.holders.setdefault((free, size), set()).add(b)
            self.held[free] |= 1 << size
        self.taken.pop(free, None)
        self.spaces |= 1 << free

    def remove(self, b: int, free: int, own: list[int]) -> None:
        if not free:
            return
        for size in {0, *own}:
            holders = self.holders[free, size]
            holders.remove(b)
            if not holders:
                del self.holders[free, size]
                self.held[free] ^= 1 << size
        self.taken.pop(free, None)
        if not self.held[free]:
            self.spaces ^= 1 << free

    def _takes(self, free: int) -> int:
        if free not in self.taken:
            mask, done = self.held[free] << 1, 1
            while done < free:  # each size, raised by 1 to ``free``
                more = min(done, free - done)
                mask, done = mask | mask << more, done + more
            self.taken[free] = mask
        return self.taken[free]

    def exchange(self, offered: int, most: int) -> tuple[int, int, int] | None:
        """(free space of the partner, size it takes, smaller size it gives back).

        Bit s of ``offered`` is set if size s is on offer; partners have at most
        ``most`` free.  An exchange that fills its partner comes before others."""
        spaces, left = [], self.spaces & ((2 << most) - 1)
        while left:
            spaces.append(left.bit_length() - 1)
            left ^= 1 << spaces[-1]
        for free in spaces:
            if filling := offered & self.held[free] << free:
                size = filling.bit_length() - 1
                return free, size, size - free
        for free in spaces:
            if fitting := offered & self._takes(free):
                size = fitting.bit_length() - 1
                least = max(size - free, 0)
                back = self.held[free] >> least
                return free, size, least + (back & -back).bit_length() - 1
        return None


def _offers(own: list[int]) -> dict[int, tuple[int, ...]]:
    """Each total of one or two of the sizes ``own``, with the sizes that make it."""
    counts = Counter(own)
    pairs = {x + y: (x, y) for x in counts for y in counts if x < y or (x == y and counts[x] > 1)}
    return pairs | {x: (x,) for x in counts}


def local_search(bins: Bins, sizes: list[int]) -> None:
    """Empties the least filled bins by moving single documents and by exchanging
    one or two of them for one of any other underfull bin.

    Tokens only go to bins at least as full, so each step raises the sum of squared
    fill.  Stops when the number of bins meets its lower bound or no bin has a step left."""
    least = -(-sum(sizes) // bins.capacity)
    used = sum(1 for items in bins.items if items)
    own = [[sizes[i] for i in items] for items in bins.items]
    partners = Partners(bins.capacity)
    for b, held in enumerate(own):
        partners.add(b, bins.free[b], held)
    moving = True
    while moving and used > least:
        moving = False
        for b in sorted(range(len(own)), key=lambda b: -bins.free[b]):
            if used == least:
                break
            if not own[b] or not bins.free[b]:
                continue
            partners.remove(b, bins.free[b], own[b])
            while own[b]:
                offers = _offers(own[b])
                found = partners.exchange(sum(1 << size for size in offers), bins.free[b])
                if found is None:
                    break
                free, size, back = found
                other = next(iter(partners.holders[free, back]))
                partners.remove(other, free, own[other])
                _trade(bins, sizes, b, offers[size], other, back)
                for changed in (b, other):
                    own[changed] = [sizes[i] for i in bins.items[changed]]
                partners.add(other, bins.free[other], own[other])
                moving = True
            if own[b]:
                partners.add(b, bins.free[b], own[b])
            else:
                used -= 1


def _trade(bins: Bins, sizes: list[int], b: int, out: tuple[int, ...], other: int, back: int) -> None:
    """Moves items of the sizes ``out`` from bin ``b`` to ``other``, and one of size ``back``, if any, the other way."""
    mine, theirs = bins.items[b], bins.items[other]
    moved = [mine.pop(next(n for n, i in enumerate(mine) if sizes[i] == size)) for size in out]
    if back:
        mine.append(theirs.pop(next(n for n, i in enumerate(theirs) if sizes[i] == back)))
    theirs += moved
    bins.set_free(b, bins.free[b] + sum(out) - back)
    bins.set_free(other, bins.free[other] - sum(out) + back)


def pack_sizes(sizes: list[int], capacity: int) -> list[tuple[int, int]]:
    """(bin, offset in it) of each size; bins are gapless."""
    bins = best_fit(sizes, capacity)
    local_search(bins, sizes)
    places = [(0, 0)] * len(sizes)
    for b, items in enumerate(bins.items):
        offset = 0
        for item in items:
            places[item] = (b, offset)
            offset += sizes[item]
    return places


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    definition: str | None = None,
    group_size: int = 20_000,
) -> DataFrame:
    """Places every token of ``docs(doc_id, text)`` in a sequence of at most ``capacity``.

    Each text is encoded and ``end_id`` added; a null or empty text is that one
    id.  Only documents longer than ``capacity`` are cut, into full pieces after
    a first one that may be shorter.  Returns a row per piece: doc_id, piece, start
    (in the document's ids), length, ids_crc32, sequence_id and offset.  Repeated
    rows and null ids are packed like any others; other columns are not read."""
    pieces = stage_table(
        document_pieces(docs, capacity, end_id, definition or tokenizer_definition()), "pack-pieces"
    )
    groups = max(1, round(pieces.count() / group_size))
    columns = [field.split()[0] for field in PIECES.split(", ")]

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=False, ignore_index=True)
        places = np.array(pack_sizes(group["length"].tolist(), capacity), np.int64)
        return group[columns].assign(
            sequence_id=(group["_group"].to_numpy() << 32) + places[:, 0], offset=places[:, 1]
        )

    return (
        pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
        .groupBy("_group")
        .applyInPandas(pack, f"{PIECES}, sequence_id long, offset long")
    )

"""Packs documents whole into as few training sequences as it can.

Sequences are filled by length alone. An index of the lengths at hand tells which gaps one, two or
three more pieces close exactly; such sequences have no padding. Each task fills sequences from its
own documents. Pieces of sequences that would need padding are few as a rule; they are mixed and
tried again in fewer tasks, and only the last of these tasks accept padding. So most texts stay
where they are read, and a sequence is always written by one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.bpe import ByteEncoder
from feedlake.llm.components import written
from feedlake.session import ship_package

#: A task fills sequences whenever it holds this many tokens. A piece takes the memory of at least PIECE_TOKENS.
BATCH_TOKENS, PIECE_TOKENS = 1 << 22, 16

PIECES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
PIECE_SCHEMA = pa.schema([(c.split()[0], kind) for c, kind in zip(PIECES.split(", "), PIECE_TYPES, strict=True)])


class LengthIndex:
    """How many pieces there are of each length, and which sums one, two or three of them give."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.counts = np.bincount(lengths, minlength=capacity + 1)
        self.at_hand = np.zeros(capacity + 1, bool)
        self.pair_sums = np.zeros(capacity + 1, np.int64)  # pairs of lengths at hand with each sum
        for length in np.flatnonzero(self.counts):
            self._toggle(length, True)

    def _toggle(self, length: int, present: bool) -> None:
        self.at_hand[length] |= present
        self.pair_sums[length:] += self.at_hand[: len(self.at_hand) - length] * (1 if present else -1)
        self.at_hand[length] = present

    def take(self, pattern: list[int], times: int) -> None:
        for length in pattern:
            self.counts[length] -= times
        for length in set(pattern):
            if self.counts[length] == 0:
                self._toggle(length, False)

    def times(self, pattern: list[int]) -> int:
        """How often the pieces at hand give the pattern."""
        return min(self.counts[length] // pattern.count(length) for length in set(pattern))

    def longest(self, pattern: list[int], room: int) -> int | None:
        """The longest piece within `room` that is left when the pattern is taken."""
        fitting = np.flatnonzero(self.at_hand[: room + 1])[::-1]
        return next((int(length) for length in fitting if self.times([*pattern, int(length)])), None)

    def complement(self, pattern: list[int], gap: int) -> list[int] | None:
        """One to three lengths that close the gap exactly, long ones first."""
        if self.at_hand[gap] and self.times([*pattern, gap]):
            return [gap]
        pair = self._pair(pattern, gap)
        if pair:
            return pair
        for first in np.flatnonzero(self.at_hand[: gap + 1] & (self.pair_sums[gap::-1] > 0))[::-1].tolist():
            pair = self._pair([*pattern, first], gap - first)
            if pair:
                return [first, *pair]
        return None

    def _pair(self, pattern: list[int], gap: int) -> list[int] | None:
        if not self.pair_sums[gap]:
            return None
        firsts = np.flatnonzero(self.at_hand[: gap + 1] & self.at_hand[gap::-1])[::-1]
        for first in firsts[: (len(firsts) + 1) // 2].tolist():
            if self.times([*pattern, first, gap - first]):
                return [first, gap - first]
        return None


def fill(lengths: np.ndarray, capacity: int) -> Iterator[tuple[list[int], int]]:
    """Patterns of lengths, and how many sequences are filled by each.

    A sequence starts with the longest piece at hand and takes the longest that fit until up to
    three pieces close it exactly, or nothing fits.
    """
    index = LengthIndex(lengths, capacity)
    while (longest := index.longest([], capacity)) is not None:
        pattern, gap = [longest], capacity - longest
        while gap:
            rest = index.complement(pattern, gap) or [index.longest(pattern, gap)]
            if rest == [None]:
                break
            pattern += rest
            gap -= sum(rest)
        times = int(index.times(pattern))
        index.take(pattern, times)
        yield pattern, times


def place(lengths: np.ndarray, capacity: int, close: bool) -> tuple[np.ndarray, np.ndarray, int]:
    """Each piece's sequence and offset there, and the number of sequences.

    Both are -1 for pieces of sequences that would need padding, unless `close` is set.
    """
    order = np.argsort(lengths, kind="stable")
    following = np.searchsorted(lengths[order], np.arange(capacity + 1))
    sequence, offset = np.full(len(lengths), -1), np.full(len(lengths), -1)
    count = 0
    for pattern, times in fill(lengths, capacity):
        placed, end = close or sum(pattern) == capacity, 0
        for length in pattern:
            members = order[following[length] : following[length] + times]
            if placed:
                sequence[members], offset[members] = np.arange(count, count + times), end
            following[length] += times
            end += length
        count += times * placed
    return sequence, offset, count


def _gathered(tables: Iterator[pa.Table], most_tokens: float) -> Iterator[pa.Table]:
    """Pieces of a task in batches; many short ones end a batch too."""
    held, tokens, pieces = [PIECE_SCHEMA.empty_table()], 0, 0
    for table in tables:
        held.append(table)
        tokens += int(table["length"].to_numpy().sum())
        pieces += table.num_rows
        if max(tokens, pieces * PIECE_TOKENS) >= most_tokens:
            yield pa.concat_tables(held)
            held, tokens, pieces = [PIECE_SCHEMA.empty_table()], 0, 0
    yield pa.concat_tables(held)


def _pack(tables: Iterator[pa.Table], capacity: int, batch_tokens: int, close: bool, next_sequence: int) -> Iterator[pa.RecordBatch]:
    """Places the pieces of one task. Those left over have no sequence, unless `close` is set: then all are placed at once."""
    for table in _gathered(tables, math.inf if close else batch_tokens):
        sequence, offset, count = place(table["length"].to_numpy(), capacity, close)
        table = table.set_column(5, "sequence_id", pa.array(sequence + next_sequence, pa.int64(), mask=sequence < 0))
        yield from table.set_column(6, "offset", pa.array(offset, pa.int64(), mask=sequence < 0)).to_batches()
        next_sequence += count


def cut(ids: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Pieces of at most `capacity` ids; only the first may be shorter."""
    first = len(ids) % capacity or min(len(ids), capacity)
    return [ids[:first], *(ids[start : start + capacity] for start in range(first, len(ids), capacity))]


def pack_whole_documents(docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 2, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Packs documents into few sequences of at most `capacity` tokens, and cuts only longer ones.

    docs needs doc_id and text; other columns are ignored. A document's tokens are those of its
    text and then end_id; a null or empty text is end_id alone. One that is longer than a sequence
    is cut into pieces of `capacity` tokens, of which the first may be shorter. Each row is one
    piece: its document, number and start there, length, ids as little-endian unsigned 32-bit
    integers, its sequence and its offset in it. Repeated rows and null ids are packed like any
    other; an empty table gives no rows. Every executor must be able to read ranks_file.
    """
    ship_package(docs.sparkSession)

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        encode = ByteEncoder(ranks_file).marked
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                start = 0
                for number, ids in enumerate(cut(np.append(encode(text.as_py() or ""), np.uint32(end_id)), capacity)):
                    rows.append((doc_id, number, start, len(ids), ids.astype("<u4").tobytes(), None, None))
                    start += len(ids)
            columns = zip(*rows, strict=True) if rows else [()] * len(PIECE_TYPES)
            yield pa.table([pa.array(c, kind) for c, kind in zip(columns, PIECE_TYPES, strict=True)], schema=PIECE_SCHEMA)

    def stored(df: DataFrame, read: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Table]], number: int, close: bool) -> DataFrame:
        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _pack(read(batches), capacity, batch_tokens, close, number << 56 | TaskContext.get().partitionId() << 36)

        return written(df.mapInArrow(packed, PIECES), "packed")

    def read_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        return (pa.Table.from_batches([batch]).cast(PIECE_SCHEMA) for batch in batches)

    packed = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), tokenized, 0, close=False)
    rounds, before = [packed], math.inf
    while True:
        left = rounds[-1].where("sequence_id is null")
        tokens, pieces = left.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count("*")).first()
        tasks = max(1, math.ceil(max(tokens, pieces * PIECE_TOKENS) / (4 * batch_tokens)))
        close = tasks == 1 or tokens > before / 2
        rounds.append(stored(left.repartition(tasks), read_pieces, len(rounds), close))
        if close:
            break
        before = tokens
    done = rounds[0]
    for more in rounds[1:]:
        done = done.unionByName(more)
    return done.where("sequence_id is not null")

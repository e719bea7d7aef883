"""Packs tokenized documents into training sequences of nearly equal attention cost.

Each task tokenizes its documents and packs them as they come, a batch of sequences at a time,
so no text or token crosses the network and memory does not grow with the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.bpe import ByteEncoder
from feedlake.session import ship_package

#: Tokens that a task holds before it packs them.
BATCH_TOKENS = 1 << 20
#: Cost of a token by itself, and of each pair of tokens that attend to each other.
LINEAR_COST, PAIR_COST = 1.0, 1.0 / 512

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def cost(lengths):
    """Linear plus quadratic cost of pieces; tokens attend only within their own piece."""
    return LINEAR_COST * lengths + PAIR_COST * lengths * lengths


def balance(lengths: np.ndarray, capacity: int) -> tuple[list[tuple[int, int, int, int]], list[tuple[int, int, int]]]:
    """Fills whole sequences with pieces of the given lengths, each at most `capacity`.

    Pieces go, longest first, to the sequence of lowest cost that has room. Those that no
    sequence has room for are cut over the gaps that are left, so that every sequence is full.
    Returns (sequence, piece, start in the piece, length), and (piece, start, length) of the
    less than `capacity` tokens that are over.
    """
    count = int(lengths.sum()) // capacity
    room, spent = np.full(count, capacity), np.zeros(count)
    placed, waiting = [], []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[piece])
        target = int(np.where(room >= size, spent, np.inf).argmin()) if count else -1
        if target < 0 or room[target] < size:
            waiting.append((piece, 0, size))
            continue
        placed.append((target, piece, 0, size))
        room[target] -= size
        spent[target] += cost(size)
    gaps = np.flatnonzero(room)
    gaps = gaps[np.argsort(spent[gaps], kind="stable")].tolist()
    while gaps:
        piece, start, size = waiting.pop(0)
        target = gaps[0]
        taken = min(size, int(room[target]))
        placed.append((target, piece, start, taken))
        room[target] -= taken
        if room[target] == 0:
            gaps.pop(0)
        if taken < size:
            waiting.insert(0, (piece, start + taken, size - taken))
    return placed, waiting


class Packer:
    """Packs the documents of one task; pieces that don't fill a sequence wait for the next batch."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next_sequence = capacity, first_sequence
        self.pieces: list[tuple[int | None, int, np.ndarray, int]] = []
        self.tokens = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self._emit([(doc_id, start, ids[start : start + self.capacity], len(ids))])
        if whole < len(ids):
            self.pieces.append((doc_id, whole, ids[whole:], len(ids)))
            self.tokens += len(ids) - whole

    def pack(self) -> None:
        placed, rest = balance(np.array([len(p[2]) for p in self.pieces], np.int64), self.capacity)
        cut = lambda piece, start, size: (piece[0], piece[1] + start, piece[2][start : start + size], piece[3])
        sequences: dict[int, list] = {}
        for sequence, piece, start, size in placed:
            sequences.setdefault(sequence, []).append(cut(self.pieces[piece], start, size))
        for members in sequences.values():
            self._emit(members)
        self.pieces = [cut(self.pieces[piece], start, size) for piece, start, size in rest]
        self.tokens = sum(len(p[2]) for p in self.pieces)

    def finish(self) -> None:
        """The last tokens go to sequences whose lengths are powers of two, which need no padding."""
        self.pack()
        waiting = self.pieces[::-1]
        while self.tokens:
            room = 1 << (self.tokens.bit_length() - 1)
            self.tokens -= room
            members = []
            while room:
                doc_id, start, ids, total = waiting.pop()
                members.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    waiting.append((doc_id, start + room, ids[room:], total))
                room -= min(room, len(ids))
            self._emit(members)
        self.pieces = []

    def _emit(self, members: list[tuple[int | None, int, np.ndarray, int]]) -> None:
        offset = 0
        for doc_id, start, ids, total in members:
            self.rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, self.next_sequence, offset))
            offset += len(ids)
        self.next_sequence += 1

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [()] * 7
        self.rows = []
        kinds = [pa.binary() if name == "ids" else pa.int64() for name in PIECE_NAMES]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=PIECE_NAMES)


PIECE_NAMES = [column.split()[0] for column in PIECES.split(", ")]


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Packs every document into sequences of at most `capacity` tokens (a power of two).

    docs needs doc_id and text; other columns are ignored. A document's tokens are those of its
    text and then end_id; a null or empty text is end_id alone. Documents longer than a
    sequence fill whole sequences; what is left of them is packed with the others and cut where
    that closes a gap. Each row is one piece: its document, start and length there, ids as
    little-endian unsigned 32-bit integers, the document's tokens, its sequence and its offset
    in it. All sequences are full but the last few of a task, whose lengths are smaller powers
    of two. Repeated rows are packed once each; an empty table gives no rows. Every executor
    must be able to read ranks_file.

    A sequence holds documents of one task only, so a task that runs again replaces all of it.
    """
    ship_package(docs.sparkSession)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ByteEncoder(ranks_file).marked
        packer = Packer(capacity, TaskContext.get().partitionId() << 36)
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id))
                packer.add(doc_id, ids)
                held += len(ids)
                if held >= BATCH_TOKENS:
                    packer.pack()
                    held = packer.tokens
                    yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(packed, PIECES)

"""Compares how two tokenizers cut the same texts, and how usual each pairing of their tokens is.

Texts are cut into groups where both tokenizers end a token. The two tokens that end there are
linked. For every pair of linked ids an inverted list says which documents hold it: a compressed
bitmap of the documents, and one more bitmap for each binary digit of the number of links that a
document has. Counting set bits gives the documents and links of a pair, and the same bitmaps
carry the pair's score back to its documents.

Documents are numbered in blocks, each written by one task, so bitmaps of one pair never overlap
between blocks and their counts add up. A block is small enough for one task, however common a pair is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.bpe import ByteEncoder, read_ranks
from feedlake.llm.components import broadcast_if_small, written
from feedlake.session import ship_package

#: A block ends with the document that fills one of these. A place in it takes 14 bits.
BLOCK_DOCS, BLOCK_LINKS = 1 << 14, 1 << 20
#: Bitmap words that are unpacked at a time.
UNPACKED_WORDS = 1 << 18

DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
#: A row describes a document, or else the bitmap of an id pair: `words` are its 64-bit words that
#: hold a document, `places` their numbers in the block. `weight` is 0 if the bitmap shows which
#: documents have the pair, else the value of the binary digit that it shows.
ALIGNED = f"block long, place int, {DOCUMENT}, a int, b int, weight long, places binary, words binary"
SCORED = f"{DOCUMENT}, n_best long, count_sum long, n_lone long"


@dataclass(frozen=True)
class Alignment:
    """One row per document, and one per pair of ids that are linked anywhere."""

    documents: DataFrame
    pairs: DataFrame


class TokenizerPair:
    """Tokens of a text by both vocabularies, with the byte offsets where they end."""

    def __init__(self, ranks_file: str, piece_model: str):
        import sentencepiece

        self.encoder = ByteEncoder(ranks_file)
        ranks = read_ranks(ranks_file)
        self.a_bytes = np.zeros(len(ranks) + 1, np.int64)
        for token, rank in ranks.items():
            self.a_bytes[rank] = len(token)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        self.b_tokens = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.b_bytes = np.array([len(token) for token in self.b_tokens], np.int64)
        size = max(len(self.a_bytes), len(self.b_bytes))
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(size)]
        self.name_block = size

    def _piece_bytes(self, piece_id: int) -> bytes:
        piece = self.pieces.id_to_piece(piece_id)
        if self.pieces.is_byte(piece_id):
            return bytes([int(piece[3:-1], 16)])
        return piece.replace("▁", " ").encode()

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids by both vocabularies; none if a vocabulary can't give the text back."""
        spaced = " " + text
        b = self.pieces.encode(text) if text else []
        if not text or b"".join(map(self.b_tokens.__getitem__, b)) != spaced.encode():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return self.encoder.plain(spaced).astype(np.int64), np.array(b, np.int64)

    def shared_ends(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token of either side whether a token of the other side ends with it."""
        a_ends, b_ends = np.cumsum(self.a_bytes[a]), np.cumsum(self.b_bytes[b])
        ends = np.zeros((2, int(a_ends[-1]) + 1 if len(a) else 1), bool)
        ends[0, a_ends] = True
        ends[1, b_ends] = True
        return ends[1, a_ends], ends[0, b_ends]

    def listed(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> str:
        """All groups as text: `a1,a2|b1;a3|b2,b3`."""
        a_through, b_through = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + np.concatenate([[0], b_through])[a_group]] = a + self.name_block * a_last
        names[np.arange(len(b)) + a_through[b_group]] = b + 2 * self.name_block * b_last
        return "".join(map(self.names.__getitem__, names.tolist()))[:-1]


class Block:
    """Documents of a task until their bitmaps are written."""

    def __init__(self, number: int, b_size: int, most_documents: int):
        self.number, self.b_size, self.most_documents = number, b_size, most_documents
        self.documents: list[tuple] = []
        self.links: list[np.ndarray] = []
        self.n_links = 0

    def add(self, document: tuple, pairs: np.ndarray) -> None:
        self.links.append(pairs << 14 | len(self.documents))
        self.n_links += len(pairs)
        self.documents.append(document)

    def full(self) -> bool:
        return len(self.documents) >= self.most_documents or self.n_links >= BLOCK_LINKS

    def batches(self) -> Iterator[pa.RecordBatch]:
        if not self.documents:
            return
        names = [column.split()[0] for column in DOCUMENT.split(", ")]
        documents = dict(zip(names, zip(*self.documents, strict=True), strict=True))
        yield aligned_rows(len(self.documents), block=self.number, place=np.arange(len(self.documents)), **documents)
        held, times = np.unique(np.concatenate(self.links), return_counts=True)
        bits = np.uint64(1) << (held & 63).astype(np.uint64)
        for digit in range(-1, int(times.max(initial=0)).bit_length()):
            chosen = slice(None) if digit < 0 else (times >> digit & 1).astype(bool)
            yield self._bitmaps(held[chosen] >> 6, bits[chosen], 0 if digit < 0 else 1 << digit)

    def _bitmaps(self, word_of: np.ndarray, bits: np.ndarray, weight: int) -> pa.RecordBatch:
        """Merges the bits of each word, and gathers the words of each pair."""
        starts = np.flatnonzero(np.diff(word_of, prepend=-1))
        words = np.bitwise_or.reduceat(bits, starts) if len(starts) else bits
        pair, place = word_of[starts] >> 8, (word_of[starts] & 255).astype(np.uint8)
        firsts = np.flatnonzero(np.diff(pair, prepend=-1))
        bounds = np.append(firsts, len(pair)).astype(np.int32)
        binary = lambda data, size: pa.Array.from_buffers(
            pa.binary(), len(firsts), [None, pa.py_buffer((bounds * size).astype(np.int32)), pa.py_buffer(data.tobytes())]
        )
        a, b = np.divmod(pair[firsts], self.b_size)
        return aligned_rows(len(firsts), block=self.number, a=a, b=b, weight=weight, places=binary(place, 1), words=binary(words, 8))


ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}


def aligned_rows(count: int, **columns) -> pa.RecordBatch:
    """Rows of the ALIGNED schema; a single number fills its column, columns not given are null."""
    arrays, names = [], []
    for name, kind in map(str.split, ALIGNED.split(", ")):
        values, kind = columns.get(name), ARROW_TYPES[kind]
        if values is None:
            values = pa.nulls(count, kind)
        elif isinstance(values, int):
            values = pa.array(np.full(count, values), kind)
        arrays.append(values if isinstance(values, pa.Array) else pa.array(values, kind))
        names.append(name)
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _score(rows: pa.Table) -> pa.Table:
    """Adds the scores of a block's pairs to its documents."""
    documents = rows.filter(rows["place"].is_valid()).sort_by("place")
    bitmaps = rows.filter(rows["place"].is_null())
    sums = np.zeros((3, len(documents)), np.int64)
    column = lambda name: bitmaps[name].to_numpy()
    words = np.frombuffer(b"".join(bitmaps["words"].to_pylist()), "<u8")
    places = np.frombuffer(b"".join(bitmaps["places"].to_pylist()), np.uint8).astype(np.int64)
    row_of = np.repeat(np.arange(len(bitmaps)), [len(p) for p in bitmaps["places"].to_pylist()])
    weight = column("weight")
    scores = [weight * column(name) for name in ("best", "links", "lone")]
    for start in range(0, len(words), UNPACKED_WORDS):
        part = slice(start, start + UNPACKED_WORDS)
        bits = np.flatnonzero(np.unpackbits(words[part].view(np.uint8), bitorder="little"))
        place = places[part][bits >> 6] * 64 + (bits & 63)
        row = row_of[part][bits >> 6]
        for total, score in zip(sums, scores, strict=True):
            np.add.at(total, place, score[row])
    out = documents.select([column.split()[0] for column in DOCUMENT.split(", ")])
    for name, total in zip(("n_best", "count_sum", "n_lone"), sums, strict=True):
        out = out.append_column(name, pa.array(total))
    return out


def align_tokenizers(docs: DataFrame, ranks_file: str, piece_model: str, block_docs: int = BLOCK_DOCS) -> Alignment:
    """Aligns the tokens of a byte-level vocabulary (A) with those of a sentence-piece model (B).

    docs needs doc_id and text; other columns are ignored. Both tokenizers encode a space and the
    text; names of special tokens inside a text are ordinary text. Every executor must be able to
    read both files. A block holds at most `block_docs` documents, of which there may be 2^14.

    `documents` has a row for each row of docs, repeated rows and null ids included: n_a and n_b
    tokens, n_groups, n_links, and the SHA-256 of all groups written as `a1,a2|b1;a3|b2,b3`. n_best
    counts links whose pair has the most links of all pairs of its B id (ties all count),
    count_sum adds up the corpus-wide links of each link's pair, and n_lone counts links whose pair
    no other document has. A text that is null or empty, or that a vocabulary can't give back byte by
    byte, has no tokens: all counts are 0 and the digest is empty. `pairs` has each pair's a, b,
    documents and links. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(ranks_file, piece_model)
        b_size = len(pair.b_tokens)
        block = Block(TaskContext.get().partitionId() << 32, b_size, block_docs)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                a, b = pair.tokens(text.as_py() or "")
                a_last, b_last = pair.shared_ends(a, b)
                links = a[a_last] * b_size + b[b_last]
                digest = hashlib.sha256(pair.listed(a, b, a_last, b_last).encode()).hexdigest() if len(a) else ""
                block.add((doc_id, len(a), len(b), len(links), len(links), digest), links)
                if block.full():
                    yield from block.batches()
                    block = Block(block.number + 1, b_size, block_docs)
        yield from block.batches()

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    aligned = written(texts.mapInArrow(align, ALIGNED), "alignment")
    bitmaps = aligned.where("weight is not null").select("block", "a", "b", "weight", "places", "words")
    held = F.expr("bitmap_count(words)")
    pairs = bitmaps.groupBy("a", "b").agg(
        F.sum(F.when(F.col("weight") == 0, held).otherwise(0)).alias("documents"), F.sum(F.col("weight") * held).alias("links")
    )
    pairs = written(pairs, "token-pairs")
    most = pairs.groupBy("b").agg(F.max("links").alias("most"))
    flag = lambda condition: condition.cast("long")
    scores = pairs.join(most, "b").select(
        "a", "b", "links", flag(F.col("links") == F.col("most")).alias("best"), flag(F.col("documents") == 1).alias("lone")
    )
    scored = bitmaps.where("weight > 0").join(broadcast_if_small(scores, "pair-scores"), ["a", "b"]).drop("a", "b")
    documents = aligned.where("place is not null").select("block", "place", *(c.split()[0] for c in DOCUMENT.split(", ")))
    blocks = documents.unionByName(scored, allowMissingColumns=True)
    return Alignment(blocks.groupBy("block").applyInArrow(_score, SCORED), pairs)

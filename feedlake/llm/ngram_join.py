"""Groups documents whose word n-gram sets have a high Jaccard similarity.

The join is exact up to 64-bit hashing: every pair at or above the threshold is found.

1. *Blocks.* A document's shingles are dealt by hash into blocks, more than similar sets can
   differ in, so that these agree in all shingles of some blocks. Each document is filed under
   just so many of its rarest blocks that one of those is among them. Of a few documents filed
   under an equal block, each pair is checked by counts of shingles in bins, since ordinary phrases
   make blocks agree by chance, ever more of them as a corpus grows. Pairs that may be similar, and
   all documents under a block of many, form families. Most documents go no further.
2. *Signature trees.* Within a family each set gets a token bitmap. Sets of similar size are
   grouped into nodes that hold the OR of their bitmaps and their range of sizes. A dual
   traversal from the root drops every pair of nodes whose largest possible overlap is below the
   smallest overlap that the threshold allows. What is left is compared shingle by shingle.
3. *Components.* Links are joined into groups of documents that reach each other.

A family larger than one task should hold is cut into parts, and each pair of parts is
traversed on its own, so that no task holds more than two parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.components import broadcast_if_small, connected_components, written
from feedlake.llm.tokens import WordHashes, mix, shingle_set
from feedlake.session import ship_package

#: Blocks for each one that similar sets may differ in: with more of them, a document can leave
#: out its most common ones, which say little.
BLOCKS_PER_DIFFERENCE = 1.3
#: Sets under an equal block that are checked pair by pair; more are chained unchecked.
PAIRED_SETS = 16
#: Shingles that one part of a family may hold (8 bytes each).
PART_SHINGLES = 2_000_000
#: Families whose members are looked up by broadcast; more are joined by a shuffle.
BROADCAST_MEMBERS = 2_000_000
LEAF_SETS = 32
FAN_OUT = 4


@dataclass(frozen=True)
class Threshold:
    """A Jaccard similarity of at least `percent` / 100."""

    percent: int

    def holds(self, common, left, right):
        return 100 * common >= self.percent * (left + right - common)

    def least_common(self, left, right):
        """The smallest overlap that two sets of these sizes need."""
        return -(-(self.percent * (left + right)) // (100 + self.percent))

    def largest_partner(self, size: int) -> int:
        return size * 100 // self.percent

    def most_different(self, left: int, right: int) -> int:
        """Shingles in one of two similar sets of these sizes but not in both."""
        return (left + right) * (100 - self.percent) // (100 + self.percent)

    def level(self, size: int) -> int:
        """Sizes are cut into levels so wide that a partner is at most one level away."""
        return int(math.log(size) / math.log(self._ratio) + 1e-9)

    def top(self, level: int) -> int:
        """A size that no set of the level exceeds."""
        return int(self._ratio ** (level + 1)) + 1

    def blocks(self, level: int) -> int:
        top = self.top(level)
        return math.ceil(BLOCKS_PER_DIFFERENCE * (self.most_different(top, top) + 1))

    def spare_blocks(self, level: int) -> int:
        """Blocks beyond those that tell similar sets of the level from others."""
        top = self.top(level)
        return self.blocks(level) - self.most_different(top, top) - 1

    @property
    def _ratio(self) -> float:
        return 115 / self.percent


def set_id(shingles: np.ndarray) -> int:
    """One signed 64-bit hash of a whole set."""
    total = mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))
    return int(total.view(np.int64)[0])


def _levels(size: int, threshold: Threshold) -> list[int]:
    """The levels at which a set is compared: its own and that of its largest partner, if any set but its equals is similar."""
    partner = threshold.largest_partner(size)
    if size == 0 or threshold.most_different(size, partner) == 0:
        return []
    return sorted({threshold.level(size), threshold.level(partner)})


def block_keys(shingles: np.ndarray, threshold: Threshold) -> np.ndarray:
    """Hashes of a set's fullest blocks at each of its levels; those of odd levels are odd.

    If a set can differ from its partners in d blocks, it gives d + 1 and the level's spare ones.
    Two similar sets both give the fullest of the blocks in which they agree, one more than the
    spare ones: at most d blocks don't agree. So each can still leave out its most common keys, as many
    as are spare, and both keep the rarest of these blocks.
    """
    size = len(shingles)
    out = [np.empty(0, np.uint64)]
    mixed = mix(shingles ^ np.uint64(0x5BD1E995))
    for level in _levels(size, threshold):
        count = threshold.blocks(level)
        block = (mixed % np.uint64(count)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mixed[order], dtype=np.uint64)))
        ends = np.searchsorted(block[order], np.arange(count + 1))
        totals = sums[ends[1:]] - sums[ends[:-1]]
        place = np.arange(count, dtype=np.uint64) + np.uint64(level << 32)
        keys = mix(totals + mix(place)) & ~np.uint64(1) | np.uint64(level & 1)
        differ = threshold.most_different(size, min(threshold.largest_partner(size), threshold.top(level)))
        fullest = np.lexsort((keys, ends[:-1] - ends[1:]))[: differ + 1 + threshold.spare_blocks(level)]
        out.append(keys[fullest])
    return np.concatenate(out).view(np.int64)


def spare_blocks(size: int, threshold: Threshold) -> list[int]:
    """How many of its block keys a set can leave out at its even and at its odd level."""
    spare = {level & 1: threshold.spare_blocks(level) for level in _levels(size, threshold)}
    return [spare.get(0, 0), spare.get(1, 0)]


def bin_counts(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each bin, a few on average: sets differ at least as much as these counts do."""
    bins = 1 << max(4, (len(shingles) // 4).bit_length())
    return np.minimum(np.bincount((shingles & np.uint64(bins - 1)).astype(np.int64), minlength=bins), 255).astype(np.uint8).tobytes()


def least_different(left: bytes, right: bytes) -> int:
    """A number of shingles in which two sets differ at least, by their bin counts."""
    few, many = sorted((np.frombuffer(left, np.uint8), np.frombuffer(right, np.uint8)), key=len)
    many = np.minimum(many.reshape(-1, len(few)).sum(axis=0, dtype=np.int64), 255)
    return int(np.abs(many - few).sum())


def _keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text and row_key, which tells rows apart that have no id or share one."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.withColumn("row_key", F.xxhash64("doc_id", "text"))


def shingle_features(docs: DataFrame, width: int, threshold: Threshold) -> DataFrame:
    """doc_id, row_key (of id and text), n_shingles, set_id (null for an empty set), and the set's block keys, spare blocks and bin counts.

    A task gives the keys of a repeated set once: its copies already share the set's id.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            sizes, ids, keys, spare, bins = [], [], [], [], []
            for text in texts:
                shingles = shingle_set(text.as_py(), width, hashes)
                own = set_id(shingles) if len(shingles) else None
                sizes.append(len(shingles))
                ids.append(own)
                keys.append([] if own is None or own in seen else block_keys(shingles, threshold))
                spare.append(spare_blocks(len(shingles), threshold))
                bins.append(bin_counts(shingles) if len(keys[-1]) else None)
                if len(seen) < WordHashes.LIMIT:
                    seen.add(own)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                    pa.array(keys, pa.list_(pa.int64())), pa.array(spare, pa.list_(pa.int32())), pa.array(bins, pa.binary()),
                ],
                names=["doc_id", "row_key", "n_shingles", "set_id", "keys", "spare", "bins"],
            )

    return _keyed(docs).mapInArrow(
        features, "doc_id long, row_key long, n_shingles long, set_id long, keys array<long>, spare array<int>, bins binary"
    )


def chain_equal_keys(keyed: DataFrame) -> DataFrame:
    """Links (a, b) that chain all sets with an equal key; keyed has the columns key, set_id.

    Rows are range-partitioned by key and set, so a key shared by very many sets spans many
    tasks. Each task links neighbouring rows and hands on its first and last row, with which
    the pieces of such a key are chained.
    """

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            keys, sets = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            if last is None:
                first = (keys[0], sets[0])
            else:
                keys, sets = np.append(last[0], keys), np.append(last[1], sets)
            last = (keys[-1], sets[-1])
            same = (keys[1:] == keys[:-1]) & (sets[1:] != sets[:-1])
            yield _link_batch(sets[:-1][same], sets[1:][same], None)
        if last is not None:
            ends = np.array([first, last], np.int64)
            yield _link_batch(ends[:, 1], ends[:, 1], ends[:, 0])

    found = written(
        keyed.select("key", "set_id")
        .repartitionByRange("key", "set_id")
        .sortWithinPartitions("key", "set_id")
        .mapInArrow(neighbours, "a long, b long, edge_key long"),
        "block-links",
    )
    ends = found.where("edge_key is not null")  # two rows for each task
    seams = ends.groupBy("edge_key").agg(F.min("a").alias("low")).join(ends, "edge_key").select("low", "b")
    return found.where("edge_key is null").select("a", "b").unionByName(seams.toDF("a", "b")).where("a != b").distinct()


def _link_batch(a: np.ndarray, b: np.ndarray, keys: np.ndarray | None) -> pa.RecordBatch:
    edge = pa.nulls(len(a), pa.int64()) if keys is None else pa.array(keys, pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), edge], names=["a", "b", "edge_key"])


def equal_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows (key, set_id, ...) beside one with an equal key and another set, some twice, and a task's first and last row."""
    last = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks().to_batches()[0]
            keys, sets = rows.column(0).to_numpy(), rows.column(1).to_numpy()
            same = (keys[1:] == keys[:-1]) & (sets[1:] != sets[:-1])
            wanted = np.append(last is None, same) | np.append(same, False)
            last = rows.slice(rows.num_rows - 1)
            yield rows.filter(pa.array(wanted))
    if last is not None:
        yield last


def shared_blocks(features: DataFrame) -> DataFrame:
    """key and set_id of blocks that several sets have, without the most common ones that a set can spare."""
    odd = F.col("key").bitwiseAND(F.lit(1))
    filed = features.select(F.explode("keys").alias("key"), "set_id", "spare").select("key", "set_id", F.get("spare", odd).alias("spare"))
    ordered = filed.repartitionByRange("key", "set_id").sortWithinPartitions("key", "set_id")
    found = written(ordered.mapInArrow(equal_neighbours, filed.schema), "equal-blocks").distinct()
    common_first = Window.partitionBy("set_id", odd).orderBy(F.desc("sets"), "key")  # at most a document's own blocks
    ranked = _with_sets(found).withColumn("place", F.row_number().over(common_first))
    return ranked.where("place > spare").select("key", "set_id")


def _with_sets(filed: DataFrame) -> DataFrame:
    """Rows of keys that several sets have, with the number of these sets."""
    return filed.join(filed.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1"), "key")


def related_sets(features: DataFrame, threshold: Threshold) -> DataFrame:
    """Links (a, b) over which all similar sets reach each other, and few others do."""
    filed = _with_sets(written(shared_blocks(features), "shared-blocks"))
    few = filed.where(F.col("sets") <= PAIRED_SETS).select("key", "set_id")
    pairs = few.toDF("key", "a").join(few.toDF("key", "b"), "key").where("a < b").select("a", "b").distinct()

    @F.pandas_udf("boolean")
    def may_be_similar(size_a: pd.Series, bins_a: pd.Series, size_b: pd.Series, bins_b: pd.Series) -> pd.Series:
        differ = [least_different(a, b) for a, b in zip(bins_a, bins_b, strict=True)]
        return pd.Series(differ, dtype="int64") <= threshold.most_different(size_a, size_b)

    sets = features.where("bins is not null").select("set_id", "n_shingles", "bins").dropDuplicates(["set_id"])
    checked = pairs.join(sets.toDF("a", "size_a", "bins_a"), "a").join(sets.toDF("b", "size_b", "bins_b"), "b")
    checked = checked.where(may_be_similar("size_a", "bins_a", "size_b", "bins_b")).select("a", "b")
    return checked.unionByName(chain_equal_keys(filed.where(F.col("sets") > PAIRED_SETS)))


class SignatureTree:
    """Token bitmaps and size ranges over sets of shingles, the smallest sets first."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets], np.int64)
        bits = 1 << min(16, max(10, int(self.sizes.max() * 8 - 1).bit_length()))
        maps = np.zeros((len(sets), bits // 8), np.uint8)
        for row, shingles in zip(maps, sets, strict=True):
            at = np.zeros(bits, bool)
            at[(shingles & np.uint64(bits - 1)).astype(np.int64)] = True
            row[:] = np.packbits(at)
        self.bitmaps = maps.view(np.uint64)
        # A bitmap shows at least this many shingles fewer than the set has.
        self.hidden = self.sizes - np.bitwise_count(self.bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [self._nodes(self.bitmaps, self.sizes, self.sizes, self.hidden, LEAF_SETS)]
        while len(self.levels[-1][0]) > 1:
            self.levels.append(self._nodes(*self.levels[-1], FAN_OUT))

    @staticmethod
    def _nodes(bitmaps, low, high, hidden, width):
        starts = np.arange(0, len(bitmaps), width)
        return (
            np.bitwise_or.reduceat(bitmaps, starts, axis=0),
            np.minimum.reduceat(low, starts),
            np.maximum.reduceat(high, starts),
            np.maximum.reduceat(hidden, starts),
        )

    def leaf_pairs(self, threshold: Threshold) -> list[tuple[int, int]]:
        """Pairs of leaves that may hold similar sets, by dual traversal from the root."""
        pairs = [(0, 0)]
        for depth in range(len(self.levels) - 1, -1, -1):
            bitmaps, low, high, hidden = self.levels[depth]
            kept = []
            for i, j in pairs:
                if threshold.largest_partner(int(high[i])) < low[j] or threshold.largest_partner(int(high[j])) < low[i]:
                    continue
                shared = int(np.bitwise_count(bitmaps[i] & bitmaps[j]).sum()) + min(int(hidden[i]), int(hidden[j]))
                if min(shared, int(high[i]), int(high[j])) >= threshold.least_common(int(low[i]), int(low[j])):
                    kept.append((i, j))
            if depth == 0:
                return kept
            below = len(self.levels[depth - 1][0])
            pairs = [
                (a, b)
                for i, j in kept
                for a in range(i * FAN_OUT, min((i + 1) * FAN_OUT, below))
                for b in range(max(a, j * FAN_OUT), min((j + 1) * FAN_OUT, below))
            ]
        return pairs

    def candidates(self, threshold: Threshold) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of sets whose bitmaps allow the needed overlap, leaf pair by leaf pair."""
        for i, j in self.leaf_pairs(threshold):
            a = np.arange(i * LEAF_SETS, min((i + 1) * LEAF_SETS, len(self.sets)))
            b = np.arange(j * LEAF_SETS, min((j + 1) * LEAF_SETS, len(self.sets)))
            shared = np.zeros((len(a), len(b)), np.int64)
            for row, k in enumerate(a):
                shared[row] = np.bitwise_count(self.bitmaps[k] & self.bitmaps[b]).sum(axis=1)
            most = shared + np.minimum(self.hidden[a][:, None], self.hidden[b][None, :])
            allowed = most >= threshold.least_common(self.sizes[a][:, None], self.sizes[b][None, :])
            rows, columns = np.nonzero(allowed & (a[:, None] < b[None, :]))
            if len(rows):
                yield a[rows], b[columns]


def similar_groups(sets: list[np.ndarray], threshold: Threshold) -> np.ndarray:
    """For each set the first index of its group; pairs already in one group aren't compared."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    tree = SignatureTree([sets[i] for i in order])
    root = np.arange(len(sets))
    for left, right in tree.candidates(threshold):
        for a, b in zip(left[open_ := root[left] != root[right]], right[open_], strict=True):
            if root[a] != root[b]:
                x, y = tree.sets[a], tree.sets[b]
                common = len(x) + len(y) - len(np.union1d(x, y))
                if threshold.holds(common, len(x), len(y)):
                    low, high = sorted((root[a], root[b]))
                    root[root == high] = low
    groups = np.empty(len(sets), np.int64)
    groups[order] = order[root]
    return groups


def _family_links(families: DataFrame, width: int, threshold: Threshold) -> DataFrame:
    """Links (a, b) between the similar sets of each family; families: family, set_id, n_shingles, text."""
    sizes = families.groupBy("family").agg(F.sum("n_shingles").alias("total"))
    parts = F.ceil(F.col("total") / PART_SHINGLES).cast("int")
    dealt = families.join(sizes, "family").select("family", "set_id", "text", parts.alias("parts"), F.pmod(F.xxhash64("set_id"), parts).cast("int").alias("part"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    paired = dealt.select("*", other.alias("other")).select(
        "family", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "set_id", "text"
    )

    def links(frame: pd.DataFrame) -> pd.DataFrame:
        hashes = WordHashes()
        frame = frame.drop_duplicates("set_id")
        ids = frame["set_id"].to_numpy()
        groups = similar_groups([shingle_set(t.encode(), width, hashes) for t in frame["text"]], threshold)
        linked = groups != np.arange(len(ids))
        return pd.DataFrame({"a": ids[linked], "b": ids[groups[linked]]})

    return paired.groupBy("family", "low", "high").applyInPandas(links, "a long, b long")


def ngram_jaccard_groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Groups of documents linked by word n-gram sets with a Jaccard similarity of percent / 100 or more.

    docs needs the columns doc_id and text; others are ignored. Returns for every row doc_id,
    n_shingles (distinct n-grams; a text with fewer words is one n-gram as a whole) and
    component_id, the smallest doc_id that it reaches over links. A null text or one without
    words has no n-grams, is linked with nothing and forms its own group. Rows with equal
    n-grams are linked, repeated rows included. A null doc_id never names a group unless no
    member has another.
    """
    spark = docs.sparkSession
    ship_package(spark)
    threshold = Threshold(percent)
    features = written(shingle_features(docs, width, threshold), "shingles")
    families = written(connected_components(related_sets(features, threshold), "a", "b"), "families").toDF("set_id", "family")

    chosen = features.join(families, "set_id").groupBy("family", "set_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "n_shingles")).alias("row"))
    members = broadcast_if_small(chosen.select("family", "set_id", "row.row_key", "row.n_shingles"), "family-members", BROADCAST_MEMBERS)
    texts = _keyed(docs).where("text is not null").select("row_key", "text")
    links = written(_family_links(texts.join(members, "row_key"), width, threshold), "similar")

    groups = connected_components(links, "a", "b").toDF("set_id", "group_id")
    rows = features.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left")
    rows = rows.withColumn("group_id", F.coalesce("group_id", "set_id"))
    firsts = rows.where("group_id is not null").groupBy("group_id").agg(F.min("doc_id").alias("first_id"))
    return rows.join(firsts, "group_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id")
    )

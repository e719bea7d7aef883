"""Finds near-duplicate vectors by hashing them to points of the E8 lattice.

Each of several tables projects the unit vectors at random to blocks of eight dimensions and rounds
each block to the nearest point of the E8 lattice, the densest packing there. The points together
are a vector's cell. It is filed under its own cell and the nearest neighbouring ones; vectors that
meet are compared by their exact cosine. Equal vectors are compared once for all their copies.

Cells shrink as a label grows: with each further block, unlike vectors meet about a hundred times
less often and near ones half as often, which more tables make up for. So the number of comparisons
per vector stays about level.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.components import connected_components, written
from feedlake.llm.tokens import mix
from feedlake.session import ship_package

#: Vectors of a label up to which one block is enough, and how many times more each further one serves.
ONE_BLOCK, BLOCK_FACTOR = 700, 70
#: Neighbouring cells in which a vector is also looked up.
PROBES = 2
#: Length of a unit vector's projection, on average; cells have an inner radius of 0.71.
REACH = 1.4
#: Vectors of one cell that are compared with as many others, and rows of different cells that are compared in turn.
BLOCK, BATCH_ROWS = 2048, 8192


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice to each row of eight numbers, doubled to integers.

    E8 is the integer points with an even sum, and the same shifted by one half in each place.
    """

    def nearest_d8(x: np.ndarray) -> np.ndarray:
        near = np.rint(x)
        odd = near.sum(axis=1) % 2 != 0
        off = x - near
        worst = np.abs(off).argmax(axis=1)
        rows = np.flatnonzero(odd)
        near[rows, worst[rows]] += np.where(off[rows, worst[rows]] >= 0, 1, -1)
        return near

    whole, half = nearest_d8(points), nearest_d8(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(axis=1) < ((points - whole) ** 2).sum(axis=1)
    return np.rint(np.where(closer[:, None], half, whole) * 2).astype(np.int64)


def lattice_directions() -> np.ndarray:
    """The 240 shortest points of E8: the steps to all neighbouring cells."""
    steps = []
    for i in range(8):
        for j in range(i + 1, 8):
            for a in (-1, 1):
                for b in (-1, 1):
                    step = np.zeros(8)
                    step[i], step[j] = a, b
                    steps.append(step)
    signs = np.array(np.meshgrid(*[[-0.5, 0.5]] * 8)).reshape(8, -1).T
    return np.vstack([steps, signs[(signs < 0).sum(axis=1) % 2 == 0]])


def blocks_and_tables(members: int) -> tuple[int, int]:
    """Blocks of a cell and number of tables for labels of up to so many vectors.

    Pairs with a cosine of 0.93 meet in one table with a probability of 0.9, 0.48 and 0.23 for one
    to three blocks, so that 98 % or more meet in some table.
    """
    blocks = 1 + max(0, math.ceil(math.log(max(members, 1) / ONE_BLOCK, BLOCK_FACTOR)))
    return blocks, math.ceil(3 * 2.3 ** (blocks - 1))


def cell_keys(units: np.ndarray, labels: np.ndarray, seed: int, blocks: int, tables: int) -> np.ndarray:
    """Keys of each vector's cells: shape (vectors, tables, 1 + PROBES), its own cell first."""
    rng = np.random.default_rng(seed)
    steps = lattice_directions()
    moves = np.rint(steps * 2).astype(np.int64)
    keys = np.empty((len(units), tables, 1 + PROBES), np.uint64)
    for table in range(tables):
        cells, nearness = [], []
        for _ in range(blocks):
            projection = rng.standard_normal((units.shape[1], 8)) * (REACH / np.sqrt(8))
            points = units @ projection + rng.uniform(0, 1, 8)
            cells.append(nearest_e8(points))
            nearness.append((points - cells[-1] / 2) @ steps.T)  # the neighbours are all equally long steps away
        probes = np.argpartition(-np.concatenate(nearness, axis=1), PROBES, axis=1)[:, :PROBES]
        around = np.repeat(np.stack(cells, axis=1)[:, None], 1 + PROBES, axis=1)
        for probe in range(PROBES):
            block, step = np.divmod(probes[:, probe], len(steps))
            around[np.arange(len(units)), probe + 1, block] += moves[step]
        key = np.full(around.shape[:2], table + 1, np.uint64) + mix(labels.astype(np.int64).view(np.uint64))[:, None]
        for place in np.moveaxis(around.reshape(len(units), 1 + PROBES, -1), 2, 0):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + np.ascontiguousarray(place).view(np.uint64))
        keys[:, table] = key
    return keys


def _unit_rows(vectors: list) -> tuple[np.ndarray, np.ndarray]:
    """Rows that have a direction, and their unit vectors."""
    usable = [i for i, v in enumerate(vectors) if v is not None and len(v) and None not in v]
    if not usable:
        return np.empty(0, np.int64), np.empty((0, 1))
    rows = np.array([vectors[i] for i in usable], np.float64)
    largest = np.abs(rows).max(axis=1)
    good = np.isfinite(largest) & (largest > 0)
    rows = rows[good] / largest[good][:, None]
    return np.array(usable, np.int64)[good], rows / np.linalg.norm(rows, axis=1)[:, None]


def _cells(vectors: DataFrame, seed: int, blocks: int, tables: int) -> DataFrame:
    """Distinct vectors (rep, copies, embedding, label) with their unit vector and cells; none for unusable ones."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            embeddings, labels = batch.column(2).to_pylist(), batch.column(3).to_numpy(zero_copy_only=False)
            for width in {len(v) for v in embeddings if v is not None}:
                rows, units = _unit_rows([v if v is not None and len(v) == width else None for v in embeddings])
                if len(rows):
                    keys = cell_keys(units, labels[rows], seed, blocks, tables).reshape(len(rows), -1).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), pa.array(list(units)), pa.array(list(keys))],
                        names=["rep", "copies", "unit", "cells"],
                    )

    return vectors.select("rep", "copies", "embedding", "label").mapInArrow(cells, "rep long, copies long, unit array<double>, cells array<long>")


def _group_labels(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of `size` nodes the smallest node that it reaches over the links (a, b)."""
    label = np.arange(size)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _first_meeting(cells: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest cell that the vectors of each pair (a, b) have in common."""
    first = np.full(len(a), np.iinfo(np.int64).max)
    for table in range(0, cells.shape[1], 1 + PROBES):
        columns = range(table, table + 1 + PROBES)
        others = [cells[:, column][b] for column in columns]
        for column in columns:
            own = cells[:, column][a]
            for other in others:
                np.minimum(first, own, out=first, where=own == other)
    return first


def _links_in_cells(vectors: DataFrame, cosine: float) -> DataFrame:
    """rep, other and n for each cell: n copies of vectors linked with rep, which reaches other.

    A pair that meets in several cells is counted in the first of them only. The vectors of a
    full cell are dealt into blocks, and each pair of blocks is compared on its own. Only ids are
    filed; vectors are fetched for cells where some meet.
    """
    filed = vectors.select("rep", F.explode(F.array_distinct("cells")).alias("cell"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    counts = filed.groupBy("cell").agg(F.count("*").alias("members")).where("members > 1").withColumn("blocks", blocks)
    counts = written(counts, "full-cells")
    batches = math.ceil((counts.agg(F.sum(F.col("members") * F.col("blocks"))).first()[0] or 1) / BATCH_ROWS)
    dealt = filed.join(counts, "cell").withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "rep"
    )
    paired = paired.withColumn("batch", F.pmod(F.xxhash64("cell", "low", "high"), F.lit(batches)))
    paired = paired.join(vectors.select("rep", "copies", "unit", "cells"), "rep")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["cell", "low", "high", "rep"], ignore_index=True)
        places = frame[["cell", "low", "high"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (places[1:] != places[:-1]).any(axis=1)])
        reps, copies, block = (frame[c].to_numpy() for c in ("rep", "copies", "block"))
        units, cells = frame["unit"].to_numpy(), frame["cells"].to_numpy()
        found = [np.empty((3, 0), np.int64)]
        for start, end in zip(starts, [*starts[1:], len(frame)], strict=True):
            cell, low, high = places[start]
            sides = [np.flatnonzero(block[start:end] == side) for side in (low, high)]
            if not all(map(len, sides)) or len({len(u) for u in units[start:end]}) > 1:
                continue
            a, b = _near_pairs(np.stack(units[start:end]), *sides, low == high, cosine)
            if not len(a):
                continue
            first = _first_meeting(np.stack(cells[start:end]), a, b) == cell
            a, b = a[first], b[first]
            linked = np.zeros(end - start, np.int64)
            np.add.at(linked, a, copies[start:end][b])
            np.add.at(linked, b, copies[start:end][a])
            kept = linked > 0
            own = reps[start:end]
            found.append(np.stack([own[kept], own[_group_labels(end - start, a, b)][kept], linked[kept]]))
        return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["rep", "other", "n"])

    return paired.groupBy("batch").applyInPandas(compare, "rep long, other long, n long")


def _near_pairs(unit: np.ndarray, left: np.ndarray, right: np.ndarray, same: bool, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row of the left and one of the right side with the cosine or more; each once if the sides are the same."""
    found = []
    for start in range(0, len(left), 512):
        part = left[start : start + 512]
        near = unit[part] @ unit[right].T >= cosine
        if same:
            near &= part[:, None] < right[None, :]
        a, b = np.nonzero(near)
        found.append((part[a], right[b]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def link_vectors(vectors: DataFrame, cosine: float, seed: int = 5) -> DataFrame:
    """Links vectors of the same label whose cosine, in double precision, is `cosine` or more.

    vectors needs vec_id, embedding and label; others are ignored. Returns for every row vec_id,
    n_links (other vectors linked with it directly), component_id (the smallest vec_id that it
    reaches, itself included) and kept (whether it is that one). No pair below the cosine is
    linked; a pair at or above it is missed only if it meets in no cell of any table. Vectors
    without a label, null, zero, or with null or non-finite components link with nothing, and
    neither do vectors of different length. Repeated rows are vectors of their own, linked with
    each other.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("long"))
    comparable = F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.col("vec_id").isNotNull()
    # Equal vectors have equal digests and are one node, whatever their ids.
    digest = F.when(comparable, F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.array_join("embedding", ",", "null")), 256))
    rows = rows.withColumn("rep", F.when(digest.isNotNull(), F.xxhash64(digest)))
    distinct = written(
        rows.where("rep is not null").groupBy("rep")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.first("embedding").alias("embedding"), F.first("label").alias("label")),
        "vectors",
    )
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
    filed = written(_cells(distinct, seed, *blocks_and_tables(largest or 0)), "cells")
    links = written(_links_in_cells(filed, cosine), "cosine-links")
    groups = connected_components(links, "rep", "other").toDF("rep", "group_id")
    totals = links.groupBy("rep").agg(F.sum("n").alias("n"))
    known = filed.select("rep").join(distinct.select("rep", "copies", "first_id"), "rep").join(totals, "rep", "left").join(groups, "rep", "left")
    known = known.withColumn("group_id", F.coalesce("group_id", "rep"))
    firsts = known.groupBy("group_id").agg(F.min("first_id").alias("component_id"))
    known = known.join(firsts, "group_id").select("rep", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "rep").join(known, "rep", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )

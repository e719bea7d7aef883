import itertools

import numpy as np
import pytest

from feedlake.llm.lattice_dedup import blocks_and_tables, cell_keys, lattice_directions, link_vectors, nearest_e8
from made_texts import components


def test_nearest_lattice_point_is_the_nearest():
    rng = np.random.default_rng(1)
    points = rng.uniform(-2, 2, (200, 8))
    own = nearest_e8(points) / 2
    distance = ((points - own) ** 2).sum(axis=1)
    assert (own.sum(axis=1) % 2 == 0).all() and distance.max() <= 1 + 1e-9
    steps = lattice_directions()
    assert len(steps) == 240 and np.allclose((steps**2).sum(axis=1), 2)
    around = ((points[:, None] - own[:, None] - steps[None]) ** 2).sum(axis=2)
    assert (around.min(axis=1) >= distance - 1e-9).all()


def test_links_against_brute_force(spark):
    rng = np.random.default_rng(2)
    centers = rng.standard_normal((150, 32))
    vectors = [(centers[i % 150] + rng.standard_normal(32) * rng.choice([0.05, 0.15, 0.25])).astype("float32").tolist() for i in range(900)]
    rows = [(i, v, i % 150 % 4) for i, v in enumerate(vectors)]
    rows += [(2000 + i, vectors[0], 0) for i in range(30)]  # copies
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] * 32, [None] * 32]
    rows += [(3000 + i, v, 0) for i, v in enumerate(odd)] + [(4000, vectors[0], None), (4001, vectors[0][:16], 0)]
    usable = [r for r in rows if r[0] < 3000]
    units = np.array([r[1] for r in usable], np.float64)
    units /= np.linalg.norm(units, axis=1)[:, None]
    similar = units @ units.T >= 0.93
    links = [(i, j) for i, j in itertools.combinations(range(len(usable)), 2) if similar[i, j] and usable[i][2] == usable[j][2]]
    degree = np.bincount(np.array(links).ravel(), minlength=len(usable))
    groups = components(len(usable), links)

    docs = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, rep int")
    found = {r.vec_id: r for r in link_vectors(docs, 0.93).collect()}
    assert len(found) == len(rows)
    counted = np.array([found[r[0]].n_links for r in usable])
    assert (counted <= degree).all() and counted.sum() >= 0.98 * degree.sum()
    assert sum(found[r[0]].component_id == usable[g][0] for r, g in zip(usable, groups, strict=True)) >= 0.98 * len(usable)
    assert all(found[r[0]][1:] == (0, r[0], True) for r in rows if r[0] >= 3000)


def test_full_cells_are_compared_block_by_block(spark, monkeypatch):
    rng = np.random.default_rng(3)
    center = rng.standard_normal(16)
    rows = [(i, (center + rng.standard_normal(16) * 0.02).tolist(), 1) for i in range(300)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    monkeypatch.setattr("feedlake.llm.lattice_dedup.BLOCK", 50)
    assert {tuple(r)[1:3] for r in link_vectors(docs, 0.93).collect()} == {(299, 0)}
    assert link_vectors(docs.limit(0), 0.93).count() == 0


@pytest.mark.parametrize("members", [500, 20_000, 100_000])
def test_near_vectors_meet_and_others_hardly_do(members):
    """Random vectors, each with one whose cosine to it is 0.935; comparisons are scaled to a label of `members`."""
    rng = np.random.default_rng(members)
    unit = lambda x: x / np.linalg.norm(x, axis=1)[:, None]
    base = unit(rng.standard_normal((4000, 64)))
    side = rng.standard_normal(base.shape)
    side = unit(side - (side * base).sum(axis=1)[:, None] * base)
    near = 0.935 * base + np.sqrt(1 - 0.935**2) * side
    blocks, tables = blocks_and_tables(members)
    cells = [cell_keys(x, np.zeros(len(x)), 5, blocks, tables) for x in (base, near)]
    met = (cells[0][:, :, :, None] == cells[1][:, :, None, :]).any(axis=(1, 2, 3))
    assert met.mean() >= 0.95
    _, sizes = np.unique(cells[0], return_counts=True)
    compared = (sizes * (sizes - 1)).sum() / len(base) / (len(base) - 1) * members
    assert compared < 100

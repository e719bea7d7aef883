import random
import re

import pytest

from feedlake.llm.source_mix import mix_sources
from made_texts import prose


def shared_targets(sizes: dict, weights: list[int], most: int) -> dict:
    """Shares all words by weight, cuts at the limits and shares the excess until none is left."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, excess, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while excess > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += excess * weight[s] / total
        excess = sum(max(0.0, target[s] - most * sizes[s]) for s in names)
        target = {s: min(t, float(most * sizes[s])) for s, t in target.items()}
        open_ = {s for s in names if target[s] < most * sizes[s]}
    return target


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(11)
    sizes = {"a": 900, "b": 40, "É": 30, "z": 200, None: 60, "empty": 0}
    rows = [(s, "" if s == "empty" else prose(rng, min(900, int(rng.paretovariate(1.2) * 20)))) for s, n in sizes.items() for _ in range(n or 3)]
    return [(i, text, source, 0) for i, (source, text) in enumerate(rows)]


def test_mix_meets_its_targets(spark, documents):
    docs = spark.createDataFrame(documents, "doc_id long, text string, source string, ticket int")
    rows = mix_sources(docs, [1, 2, 3]).collect()
    source_of = {d[0]: d[2] for d in documents}
    words = {d[0]: len(re.findall(r"[^\x20\x09-\x0D]+", d[1])) for d in documents}
    sizes: dict = {}
    for doc_id, source in source_of.items():
        sizes[source] = sizes.get(source, 0) + words[doc_id]
    targets, taken = shared_targets(sizes, [1, 2, 3], 3), dict.fromkeys(sizes, 0)
    for row in rows:
        source = source_of[row.doc_id]
        assert (row.size, row.source_size) == (words[row.doc_id], sizes[source])
        assert row.target == pytest.approx(targets[source]) and 0 <= row.copies <= 3
        taken[source] += row.copies * row.size
    assert len(rows) == len(documents)
    for source, size in sizes.items():
        assert abs(taken[source] - targets[source]) <= max(25, 0.01 * size), source


def test_mix_does_not_depend_on_order_or_partitions(spark, documents):
    shuffled = random.Random(1).sample(documents, len(documents))
    schema = "doc_id long, text string, source string, ticket int"
    first, second = (sorted(mix_sources(spark.createDataFrame(d, schema).repartition(n), [1, 2, 3]).collect()) for d, n in ((documents, 1), (shuffled, 7)))
    assert first == second


def test_odd_rows(odd_docs):
    assert mix_sources(odd_docs, [1, 2, 3]).count() == odd_docs.count()
    assert mix_sources(odd_docs.limit(0), [1, 2, 3]).count() == 0

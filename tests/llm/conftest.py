"""Small made-up documents with the oddities that real tables have."""

from __future__ import annotations

import random

import pytest

from made_texts import edited, prose

def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    base, other = prose(rng, 240), prose(rng, 60)
    texts = [None, None, "", " \t\n\x0b\x0c\r ", "one", "ONE", "one two", "one two", "a b c", "A  b\nc", base, base, base.upper()]
    texts += [edited(rng, base, n) for n in (1, 1, 2, 2, 3, 4, 5, 6, 8, 12)]
    texts += [edited(rng, other, n) for n in (0, 0, 1, 1, 1, 2)]
    texts += [prose(rng, n) for n in (3, 9, 12, 20, 40, 80, 3000)]
    texts += [base + " " + prose(rng, 30), prose(rng, 30) + " " + base, "\n".join([other, other, "", other]), "the " * 500]
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark):
    """doc_id, text, lang, source and columns whose names the operators use inside; one id is null, one row repeats."""
    rows = [(i * 3 % 101, text, ["en", "de", None][i % 3], ["a", "b", None, "É"][i % 4], i, "x") for i, text in enumerate(odd_texts())]
    rows += [rows[11], (None, "a row without an id", "en", "a", 0, "x")]
    schema = "doc_id long, text string, lang string, source string, size int, spans string"
    return spark.createDataFrame(rows, schema).repartition(3)

import random
import re
from math import comb

from feedlake.llm.quality_rules import SYMBOLS, apply_quality_rules, most_rejections
from made_texts import prose


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen: dict[tuple, int] = {}
    for window in windows:
        seen[window] = seen.get(window, 0) + 1
    repeated = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), sum(c in SYMBOLS for c in text), len(lines) - len(set(lines)), len(repeated)


def test_measures_and_base_rules_equal_brute_force(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = apply_quality_rules(odd_docs, labels).collect()
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = sorted(((r.doc_id, *(r[c] for c in columns), r.base_failed, r.kept) for r in found), key=str)
    expected = []
    for row in odd_docs.collect():
        m = measures(row.text)
        failed = m[0] < 20 or 100 * m[4] > 30 * m[0]
        expected.append((row.doc_id, *m, failed, not failed))
    assert got == sorted(expected, key=str)


def test_most_rejections_is_the_exact_binomial_bound():
    tail = lambda n, k, p: sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    for good, limit, error in [(10, 0.1, 0.05), (100, 0.05, 0.05), (400, 0.02, 0.01), (900, 0.01, 0.001)]:
        k = most_rejections(good, limit, error)
        assert k == -1 or tail(good, k, limit) <= error
        assert tail(good, k + 1, limit) > error


def test_certified_rules_reject_poor_texts_and_spare_good_ones(spark):
    """Made-up texts: poor ones are full of signs. Only English has the labels to certify a rule."""
    rng = random.Random(8)
    noisy = lambda text: " ".join(w + "###" * (i % 2) for i, w in enumerate(text.split()))
    rows = [(i, noisy(prose(rng, 40)) if i % 10 == 0 else prose(rng, 40), "en" if i % 50 else "de") for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(0, 9000) if i % 3], "doc_id long, quality int")
    verdicts = {r.doc_id: r.kept for r in apply_quality_rules(docs, labels).collect()}
    good = [i for i, _, lang in rows if i % 10 and lang == "en"]
    assert sum(verdicts[i] for i in good) >= 0.99 * len(good)
    assert not any(verdicts[i] for i, _, lang in rows if i % 10 == 0 and lang == "en")
    assert all(verdicts[i] for i, _, lang in rows if lang == "de")


def test_rules_that_only_repeat_the_base_rules_reject_nothing(spark):
    """Made-up texts: all poor ones repeat themselves enough for the base rules, a few good ones repeat a little."""
    rng = random.Random(9)

    def text(i: int) -> str:
        phrase = prose(rng, 9)
        if i % 10 == 0:
            return " ".join([phrase] * 6)
        return f"{phrase} {prose(rng, 60)} {phrase}" if i % 1000 == 1 else prose(rng, 60)

    docs = spark.createDataFrame([(i, text(i), "en") for i in range(9000)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(9000)], "doc_id long, quality int")
    assert all(r.kept != r.base_failed for r in apply_quality_rules(docs, labels).collect())


def test_a_rule_gets_no_credit_for_what_earlier_rules_find(spark):
    """Made-up texts: poor ones are full of signs, which also makes their words long, as in a few good ones."""
    rng = random.Random(10)
    noisy = lambda text: " ".join(w + "###" for w in text.split())
    long = lambda text: " ".join(w + w for w in text.split())
    rows = [(i, noisy(prose(rng, 40)) if i % 10 == 0 else long(prose(rng, 40)) if i % 1000 == 1 else prose(rng, 40), "en") for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(9000)], "doc_id long, quality int")
    assert all(r.kept == (r.doc_id % 10 != 0) for r in apply_quality_rules(docs, labels).collect())

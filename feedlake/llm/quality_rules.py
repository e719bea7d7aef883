"""Quality rules whose cutoffs are certified to reject few good documents.

Each rule rejects documents whose value lies above a cutoff. Cutoffs are chosen for each stratum
from labelled documents, among those for which an exact binomial test shows that at most the
allowed share of good documents is rejected. Cutoffs of a rule are tested from the loosest on and
the first failure ends the search, so they need no correction among themselves; over all rules
and strata the error level is divided by their number. Of a rule's certified cutoffs, the one is
taken that rejects the most poor documents which earlier rules miss, less the good ones. A
stratum with too few labels to certify anything keeps all its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.components import written
from feedlake.llm.tokens import WordHashes, window_hashes, words_of
from feedlake.session import ship_package

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
#: Values are compared in steps of 1 / STEPS; cutoffs lie between steps.
STEPS = 200

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def text_measures(docs: DataFrame, passed: list[str]) -> DataFrame:
    """The `passed` columns of docs and, as longs, the measures of each whole text (null counts as empty).

    n_words; word_chars, characters in words; n_symbols, characters of `#*$%&|<>`; n_lines, lines
    with a word; n_dup_lines, those equal to an earlier one; n_repeat_words, words that lie in
    an eight-word window found twice or more in the text.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = [_measures(text.as_py() or "", hashes) for text in batch.column(0)]
            columns = np.array(rows, np.int64).reshape(-1, len(MEASURES)).T
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *map(pa.array, columns)], names=[*passed, *MEASURES])

    types = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in passed), *(f"{m} long" for m in MEASURES)])
    return docs.select(F.col("text").cast("string"), *passed).mapInArrow(measure, schema)


def _measures(text: str, hashes: WordHashes) -> tuple[int, ...]:
    words = words_of(text.encode(), lower=False)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\v\f")]
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\r\v\f")),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words, hashes),
    )


def repeated_words(words: list[bytes], hashes: WordHashes, width: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of `width` words found twice or more, the first time included."""
    if len(words) <= width:
        return 0
    windows = window_hashes(words, width, hashes)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    steps = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate((order[1:][same], order[:-1][same])))
    steps[starts] += 1
    steps[starts + width] -= 1
    return int((np.cumsum(steps) > 0).sum())


def rule_values() -> dict[str, Column]:
    """What the rules look at; all shares of the document, high in poor ones."""
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return {
        "symbols": share("n_symbols", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "long_words": F.least(F.lit(1.0), share("word_chars", F.col("n_words") * 40)),
    }


def most_rejections(good: int, limit: float, error: float) -> int:
    """The most rejections among `good` labelled documents that certify a false rejection rate of `limit`.

    At a rate of `limit` or more, that few have a probability of at most `error`. -1 if even
    none proves nothing.
    """
    total, count = 0.0, -1
    while count < good:
        k = count + 1
        total += exp(lgamma(good + 1) - lgamma(k + 1) - lgamma(good - k + 1) + k * log(limit) + (good - k) * log1p(-limit))
        if total > error:
            break
        count = k
    return count


def certified_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str, limit: float, error: float) -> DataFrame:
    """One row a stratum, with a column for each rule: the largest step that is kept.

    labels: doc_id and quality (1 for good, 0 for poor). The allowed share of false rejections
    is split evenly over the rules. A rule that rejects no more poor documents, missed by those
    before it, than good ones stays without a cutoff.
    """
    rules = rule_values()
    known = labels.where("doc_id is not null and quality in (0, 1)").select(F.col("doc_id").cast("long"), (F.col("quality") == 1).alias("good")).distinct()
    steps = [F.floor(value * STEPS).cast("int").alias(name) for name, value in rules.items()]
    labelled = written(measured.join(known, "doc_id").select(F.col(stratum).alias("stratum"), "good", *steps), "labelled-steps")
    tests = max(1, len(rules) * labelled.select("stratum").distinct().count())
    rule_limit, rule_error = limit / len(rules), error / tests

    @F.pandas_udf("long")
    def allowed(good: pd.Series) -> pd.Series:
        known = {n: most_rejections(int(n), rule_limit, rule_error) for n in good.unique()}
        return good.map(known)

    of_stratum = Window.partitionBy("stratum")  # at most one row a step
    above = of_stratum.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    rejected = lambda kind: F.coalesce(F.sum(kind).over(above), F.lit(0))
    judged = labelled.withColumn("caught", F.lit(False))
    for name in rules:
        counts = judged.groupBy("stratum", F.col(name).alias("step")).agg(
            F.count_if("good").alias("good"), F.count_if(~F.col("good") & ~F.col("caught")).alias("poor")
        )
        certified = (
            counts.select("stratum", "step", F.sum("good").over(of_stratum).alias("labelled"), rejected("good").alias("lost"), rejected("poor").alias("found"))
            .where((F.col("lost") <= allowed("labelled")) & (F.col("lost") < F.col("found")))
        )
        best = F.max_by("step", F.struct(F.col("found") - F.col("lost"), "step"))
        chosen = written(certified.groupBy(F.col("stratum").alias("of")).agg(best.alias(f"{name}_cutoff")), "cutoffs")
        judged = judged.join(chosen, F.col("stratum").eqNullSafe(F.col("of")), "left").drop("of")
        judged = judged.withColumn("caught", F.col("caught") | F.coalesce(F.col(name) > F.col(f"{name}_cutoff"), F.lit(False)))
    return judged.groupBy("stratum").agg(*(F.max(f"{name}_cutoff").alias(name) for name in rules))


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", limit: float = 0.02, error: float = 0.05
) -> DataFrame:
    """The measures of each document, base_failed and kept.

    docs needs doc_id, text and the stratum's column; others are ignored. base_failed: fewer
    than 20 words, or over 30 % of them in repeated windows. Others are kept unless a certified
    rule rejects them; with probability 1 - error, no stratum loses over `limit` of its good
    documents to these rules. They are certified on documents that the base rules pass, so
    that a rule must find poor documents which those miss. Null texts count as empty. Null strata form one stratum. Repeated
    rows are judged once each; without labels only the base rules hold.
    """
    ship_package(docs.sparkSession)
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = written(text_measures(docs.withColumn("doc_id", F.col("doc_id").cast("long")), ["doc_id", stratum]), "measures")
    cutoffs = written(certified_cutoffs(measured.where(~base_failed), labels, stratum, limit, error), "cutoffs")
    judged = measured.join(cutoffs, F.col(stratum).eqNullSafe(F.col("stratum")), "left")
    broken = [F.coalesce(F.floor(value * STEPS) > F.col(name), F.lit(False)) for name, value in rule_values().items()]
    return judged.select(
        "doc_id",
        *MEASURES,
        base_failed.alias("base_failed"),
        (~base_failed & ~F.greatest(*broken)).alias("kept"),
        F.filter(F.array(*(F.when(b, F.lit(name)) for b, name in zip(broken, rule_values(), strict=True))), lambda x: x.isNotNull()).alias("broken_rules"),
    )

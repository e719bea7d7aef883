"""Filters URLs by rules and, where no rule fits, by two character models.

One model is learned from URLs that a rule allows, one from those that a rule blocks. Both
predict each character from up to ORDER characters before it, longer contexts backing off
smoothly to shorter ones. Counts are exact and kept in a table that grows with the URLs; only the
contexts of URLs to judge are looked up in it. A URL is blocked if its log-likelihood under the first model, less
that under the second, falls per character below a cutoff. That is zero, or as far below it as
needed for few of the allowed URLs held out of the learning to be blocked.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.components import broadcast_if_small, written
from feedlake.session import ship_package

#: Characters of context at most.
ORDER = 5
#: Bits of a symbol: 0 before the text, 1 to 256 for a byte, 257 for the end. A gram of up to ORDER + 1
#: symbols is one number, with its length above the symbols, so that different grams never share a count.
SYMBOL_BITS, END = 9, 257
#: Weight of the shorter context's prediction, as a number of seen characters.
BACK_OFF = 2.0
#: One in so many rule-judged URLs is held out to set the cutoff.
HELD_OUT = 5
#: Steps of a score in which held-out URLs are counted.
SCORE_STEP = 0.01


@dataclass(frozen=True)
class UrlRule:
    """Fits `host` and its subdomains, for paths that start with `path`."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        own = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return own & F.col("path").startswith(self.path)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty without a scheme."""
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), upper, lower), F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def text_grams(texts: pd.Series) -> pd.Series:
    """For each byte of a text and its end, the gram of ORDER symbols before it and itself."""
    grams = []
    for text in texts:
        symbols = np.zeros(ORDER + len(text.encode()) + 1, np.int64)
        symbols[ORDER:-1] = np.frombuffer(text.encode(), np.uint8)
        symbols[ORDER:-1] += 1
        symbols[-1] = END
        windows = np.lib.stride_tricks.sliding_window_view(symbols, ORDER + 1)
        grams.append((windows << np.arange(ORDER, -1, -1) * SYMBOL_BITS).sum(axis=1))
    return pd.Series(grams)


def each_order(grams: DataFrame) -> DataFrame:
    """Rows of grams of all symbols, once for each length of context: ``key`` ends in the character, ``context`` lacks it."""
    orders = grams.withColumn("order", F.explode(F.array(*map(F.lit, range(ORDER + 1)))))
    symbols = f"(gram & (shiftleft(1L, (order + 1) * {SYMBOL_BITS}) - 1))"
    length = f"shiftleft(order + 1L, {(ORDER + 1) * SYMBOL_BITS})"
    return orders.withColumns({"key": F.expr(f"{length} | {symbols}"), "context": F.expr(f"{length} | shiftright({symbols}, {SYMBOL_BITS})")})


def gram_scores(learned: DataFrame, wanted: DataFrame) -> DataFrame:
    """Predictions for each wanted gram: ``allowed`` and ``blocked``, the probability of its last character after the others.

    learned has gram, allow and times, for each character of the URLs to learn from; wanted has gram, without repeats.
    """
    times = lambda allow: F.sum(F.when(F.col("allow") == allow, F.col("times")).otherwise(0))
    counted = learned.groupBy("gram").agg(times(True).alias("n_allowed"), times(False).alias("n_blocked"))
    counted = written(each_order(counted), "url-grams")
    added = lambda column: counted.groupBy(column).agg(F.sum("n_allowed").alias(f"{column}_allowed"), F.sum("n_blocked").alias(f"{column}_blocked"))
    seen = each_order(wanted)
    for column in ("key", "context"):
        seen = seen.join(broadcast_if_small(added(column), "url-counts"), column, "left")
    names = [f"{column}_{side}" for column in ("key", "context") for side in ("allowed", "blocked")]
    steps = F.array_sort(F.collect_list(F.struct("order", *(F.coalesce(n, F.lit(0)).alias(n) for n in names)))).alias("steps")

    def predicted(side: str) -> Column:
        smoothed = lambda shorter, step: (step[f"key_{side}"] + BACK_OFF * shorter) / (step[f"context_{side}"] + BACK_OFF)
        return F.aggregate("steps", F.lit(1.0 / END), smoothed).alias(side)

    return seen.groupBy("gram").agg(steps).select("gram", predicted("allowed"), predicted("blocked"))


def filter_urls(pages: DataFrame, rules: list[UrlRule], false_blocks: float = 0.01) -> DataFrame:
    """Judges every URL by the longest rule that fits, else by the character models.

    pages needs page_id and url; others are ignored. Returns for every row page_id, host, path,
    rule (its host and path; null if none fits), score (mean log-likelihood difference, null if
    a rule fits) and allow. At most about false_blocks of the URLs that rules allow would be
    blocked by the models. A null URL or one without a scheme has an empty host and path. If
    rules allow no URL at all, there is nothing to compare with and all others are allowed. The
    rules are written into the plan, so they should be few.
    """
    ship_package(pages.sparkSession)
    host, path = url_parts(F.col("url").cast("string"))
    parts = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
    longest_first = sorted(rules, key=lambda r: (-len(r.name), r.name))
    first = F.coalesce(*(F.when(r.fits(), F.struct(F.lit(r.name).alias("name"), F.lit(r.allow).alias("allow"))) for r in longest_first))
    judged = parts.withColumn("rule", first).withColumn("text", F.concat("host", "path"))

    # Equal texts are learned from as often as they occur, but scored once.
    held_out = F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0
    texts = judged.groupBy("text").agg(F.first("rule").alias("rule"), F.count("*").alias("times"))
    texts = written(texts.withColumns({"held_out": held_out, "grams": F.pandas_udf(text_grams, "array<long>")("text")}), "url-texts")
    known = texts.where("rule is not null and not held_out").select(F.explode("grams").alias("gram"), F.col("rule.allow").alias("allow"), "times")
    scored = texts.where("rule is null or (held_out and rule.allow)").select("text", "rule", "times", F.explode("grams").alias("gram"))
    scores = broadcast_if_small(gram_scores(known, scored.select("gram").distinct()), "gram-scores")
    difference = F.avg(F.log("allowed") - F.log("blocked")).alias("score")
    scored = written(scored.join(scores, "gram").groupBy("text").agg(difference, F.first("rule").alias("rule"), F.first("times").alias("times")), "url-scores")

    steps = (
        scored.where("rule is not null").groupBy(F.floor(F.col("score") / SCORE_STEP).alias("step")).agg(F.sum("times").alias("n"))
        .orderBy("step").collect()
    )  # one row for each step between the least and largest score
    cutoff, budget = 0.0 if steps else -math.inf, false_blocks * sum(row.n for row in steps)
    for row in steps:
        budget -= row.n
        if budget < 0:
            cutoff = min(cutoff, row.step * SCORE_STEP)
            break
    found = judged.join(scored.where("rule is null").select("text", "score"), "text", "left")
    allow = F.coalesce("rule.allow", F.col("score") >= F.lit(float(cutoff)))
    return found.select("page_id", "host", "path", F.col("rule.name").alias("rule"), "score", allow.alias("allow"))

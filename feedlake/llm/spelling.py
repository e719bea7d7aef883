"""Groups spelling variants: words that one inserted, deleted or replaced letter turns into another.

All words, and all words written backwards, are put into a trie whose edges are rows of a table. It
is walked level by level. A node is a prefix that several words share and after which they differ;
what an edge skips between two nodes is the same for all words below it. At every node a word goes
on along the edge of its own next letter. Along all other edges it leaves with one edit, and from
there the rest of the word must match letter by letter. Where it ends together with a stored word,
the two are neighbours.

Two words that are one edit apart share the first or the last half of their letters. So a word
leaves only in its second half: forwards for late edits, backwards for early ones. That spares the
nodes near the root, where every word meets every letter.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.components import broadcast_if_small, written
from feedlake.session import ship_package

#: Letters of a word: the basic Latin ones, and those of the Latin-1 range.
WORD_PATTERN = r"[A-Za-z\u00C0-\u00FF]+"
#: Nodes are named by their prefix, after a mark for words as they are or written backwards.
FORWARDS, BACKWARDS = ">", "<"


def lower_ascii(text: str) -> F.Column:
    """The column with A-Z in lower case and all other letters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Words of at least `min_length` letters and how often (n) all texts hold them, if at least `min_count` times."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col("text"), F.lit(WORD_PATTERN), F.lit(0))).alias("word"))
    counted = runs.where(F.length("word") >= min_length).select(lower_ascii("word").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= min_count)


def shared_start(low: pd.Series, high: pd.Series) -> pd.Series:
    """How many letters two words have in common at their start."""
    return pd.Series([len(os.path.commonprefix(pair)) for pair in zip(low, high, strict=True)], dtype="int32")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near) that are exactly one edit apart, each in both orders.

    words needs a column `word` without nulls or repeats.
    """
    shared = F.pandas_udf(shared_start, "int")
    forwards = words.select(F.lit(FORWARDS).alias("node"), F.col("word").alias("spelling"))
    backwards = words.select(F.lit(BACKWARDS).alias("node"), F.reverse("word").alias("spelling"))
    depth = "(length(node) - 1)"
    own_letter = F.expr(f"substring(spelling, {depth} + 1, 1)")

    inside = written(forwards.unionByName(backwards), "trie-words")
    edited, found = None, None
    while not inside.isEmpty():
        below = inside.groupBy("node", own_letter.alias("letter")).agg(
            F.min("spelling").alias("low"), F.max("spelling").alias("high"), F.count("*").alias("words")
        )
        below = below.withColumn("child_depth", shared("low", "high"))
        child = F.expr("concat(substring(node, 1, 1), substring(low, 1, child_depth))")
        edges = broadcast_if_small(below.select("node", "letter", "low", "words", "child_depth", child.alias("child")), "trie-edges")

        # With one edit: a letter replaced, so that the word goes on after its own letter, or one put in before it.
        leaving = inside.where(f"{depth} >= length(spelling) div 2").withColumn("own", own_letter).join(edges, "node")
        after = f"substring(spelling, {depth} + 2)"
        rests = F.expr(f"if(own = '', array(''), array({after}, concat(own, {after})))")
        moved = leaving.where("letter != own and letter != ''").select(
            "spelling", F.explode(rests).alias("rest"), F.expr(f"{depth} + 1").alias("at"), "low", "words", "child_depth", "child"
        )
        if edited is not None:
            onward = edited.withColumn("letter", F.expr("substring(rest, 1, 1)")).join(edges, ["node", "letter"])
            moved = moved.unionByName(onward.withColumn("at", F.expr(depth)).drop("node", "letter"))
        skipped = "substring(low, at + 1, child_depth - at)"
        moved = moved.where(f"if(words = 1, rest = {skipped}, startswith(rest, {skipped}))")
        moved = moved.withColumn("rest", F.expr("substring(rest, child_depth - at + 1)"))
        moved = written(moved.select("spelling", "rest", "low", "words", F.col("child").alias("node")), "trie-edits")

        ends = moved.where("words = 1").select("node", "spelling", "low")
        found = ends if found is None else found.unionByName(ends)
        edited = moved.where("words > 1").select("node", "spelling", "rest")
        own = inside.withColumn("letter", own_letter).join(edges.where("words > 1").select("node", "letter", "child"), ["node", "letter"])
        inside = written(own.select(F.col("child").alias("node"), "spelling"), "trie-words")

    if found is None:
        return words.select("word", F.col("word").alias("near"))
    unturned = lambda column: F.when(F.col("node").startswith(BACKWARDS), F.reverse(column)).otherwise(F.col(column))
    pairs = found.select(unturned("spelling").alias("word"), unturned("low").alias("near"))
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """Where each word arrives (root) that follows forms until there is none; forms has word and form, without circles."""
    steps = written(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = steps.join(ahead, "root", "left")
        steps = written(joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")


def group_spellings(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The usual form of each word in the texts of docs, and the word at the root of its group.

    docs needs a column text; other columns are ignored. Words are runs of Latin letters with A-Z
    lower-cased, of at least `min_length` letters and `min_count` occurrences (n). Two words are near
    if one inserted, deleted or replaced letter turns one into the other. A word's form is its near
    word of largest n (ties: the first in code-point order), if that has at least `ratio` times its
    own n, else null; `ratio` must exceed 1. The root is where the forms lead to in the end, or the
    word itself. n_near counts near words, and form_n is the form's n.

    Null and empty texts hold no words, repeated rows count each time, and an empty table gives no
    rows. Words may have any length: the walk takes a level only where words differ.
    """
    ship_package(docs.sparkSession)
    words = written(count_words(docs, min_length, min_count), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), "n"), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("order"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("usual", -F.col("best.order") >= ratio * F.col("n"))
    grouped = written(
        found.select(
            "word",
            F.when(F.col("usual"), F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(F.col("usual"), -F.col("best.order")).alias("form_n"),
        ),
        "spellings",
    )
    roots = last_forms(grouped.where("form is not null"))
    return grouped.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Mixes sources to target weights by thresholds on a document hash, without sorting.

A source that should give more than it has is repeated whole, and the rest of its budget is
taken from the documents whose hash lies below a threshold. The threshold comes from a histogram
of words by source and hash bucket; only the bucket in which the budget runs out is divided
further. What is then left is less than the next document, so the same is done for the
documents small enough to fit in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.components import written

#: Buckets of a histogram; two histograms tell this number squared of hash values apart.
BUCKETS = 4096
#: Times that the rest of a budget is filled with smaller documents.
FILLS = 3
#: A document's words: runs of anything but white space.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: list[int], most: int) -> DataFrame:
    """source, source_no, source_size and target, for sizes with source and size.

    Sources in code point order, null last, have the weights in turn and share all words by
    them. No target is over `most` times its source's size: what is over is shared again among
    the others. That ends where each target is the smaller of its limit and its weight times
    one common level, which is found from the sources in order of limit to weight.
    """
    cycle = F.array(*map(F.lit, weights))
    in_order, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    by_limit = Window.orderBy("ratio", "source_no")
    before, on = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(on)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(in_order))
        .withColumn("weight", F.element_at(cycle, (F.col("source_no") - 1) % len(weights) + 1))
        .withColumn("most", F.col("source_size") * most)
        .withColumn("ratio", F.col("most") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "source_no", "level"))).over(everything)["level"])
        .select("source", "source_no", "source_size", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def _boundary(rows: DataFrame, budgets: DataFrame, bucket: Column) -> DataFrame:
    """budgets (source_no, budget) with the first bucket that it can't pay, and what is left before it."""
    counted = rows.groupBy("source_no", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
    so_far = Window.partitionBy("source_no").orderBy("bucket")  # at most BUCKETS rows
    over = (
        counted.withColumn("upto", F.sum("size").over(so_far))
        .join(budgets, "source_no")
        .where("upto > budget")
        .groupBy("source_no")
        .agg(F.min(F.struct("bucket", F.expr("budget - upto + size").alias("left"))).alias("at"))
    )
    paid = counted.groupBy("source_no").agg(F.sum("size").alias("all"))
    return (
        budgets.join(over, "source_no", "left")
        .join(paid, "source_no", "left")
        .select(
            "source_no",
            F.coalesce("at.bucket", F.lit(BUCKETS)).alias("bucket"),
            F.coalesce("at.left", F.col("budget") - F.coalesce("all", F.lit(0))).alias("left"),
        )
    )


def _threshold(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """source_no, ticket (rows below it are taken) and budget (what they leave of it)."""
    coarse = written(_boundary(rows, budgets, F.floor(F.col("ticket") / BUCKETS)), "coarse").toDF("source_no", "outer", "budget")
    inside = rows.join(coarse, "source_no").where(F.floor(F.col("ticket") / BUCKETS) == F.col("outer")).select(*rows.columns)
    fine = _boundary(inside, coarse.select("source_no", "budget"), F.col("ticket") % BUCKETS)
    fine = fine.join(coarse.select("source_no", "outer"), "source_no")
    # Without a boundary the outer bucket lies behind all tickets, and the inner one adds nothing.
    inner = F.when(F.col("outer") < BUCKETS, F.col("bucket")).otherwise(0)
    return fine.select("source_no", (F.col("outer") * BUCKETS + inner).alias("ticket"), F.col("left").alias("budget"))


def mix_sources(docs: DataFrame, weights: list[int], most: int = 3, seed: int = 17) -> DataFrame:
    """How often each document is taken so that sources share all words by weight.

    docs needs doc_id, text and source; other columns are ignored. Returns for every row
    doc_id, size (words; 0 for a null text), source_size, target (of its source) and copies, from 0
    to `most`. The same documents give the same mix, in any order and partitioning. Rows with
    the same doc_id share their fate. A null source is a source of its own, a null doc_id a
    document like any other.
    """
    ticket = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")), F.lit(BUCKETS * BUCKETS))
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)).cast("long"), F.lit(0).cast("long"))
    sizes = written(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size"), ticket.alias("ticket")), "sizes")
    targets = written(source_targets(sizes, weights, most), "targets")

    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    budgets = targets.select("source_no", whole.alias("whole"), (F.col("target") - whole * F.col("source_size")).alias("budget"))
    numbered = sizes.join(targets.select("source", "source_no", "source_size", "target"), sizes.source.eqNullSafe(targets.source))
    rows = numbered.where("size > 0").select("source_no", "size", "ticket")
    plan, left = budgets.select("source_no", "whole"), budgets.select("source_no", "budget")
    taken = F.lit(False)
    for fill in range(FILLS):
        fits = F.col("size") <= F.col(f"room_{fill}")
        open_rows = rows.join(left, "source_no").where(F.col("size") <= F.col("budget")).select(*rows.columns)
        if fill:
            open_rows = open_rows.join(plan, "source_no").where(~taken).select(*rows.columns)
        found = written(_threshold(open_rows, left), "thresholds")
        room = left.select("source_no", F.col("budget").alias(f"room_{fill}"))
        plan = written(plan.join(room, "source_no").join(found.select("source_no", F.col("ticket").alias(f"below_{fill}")), "source_no"), "plan")
        left = found.select("source_no", "budget")
        taken = taken | (fits & (F.col("ticket") < F.col(f"below_{fill}")))
    copies = F.col("whole") + F.when(taken & (F.col("size") > 0), 1).otherwise(0)
    return numbered.join(plan, "source_no").select("doc_id", "size", "source_size", "target", copies.alias("copies"))

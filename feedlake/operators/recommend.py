"""Daily recommendations: the oldest distinct lake items of every integration.

The pick is a top-k per integration. ``dense_rank`` over an ordering that
covers every lake column ranks distinct rows, so exact repeats share a rank and
the plan needs no full ``distinct`` shuffle: Spark inserts a partial
``WindowGroupLimit`` before the exchange, so a hot integration sends at most k
ranks (plus their repeats) per input partition. The pick runs twice: first among
the rows of some input partitions each, which spreads the repeats of one row over
many tasks and collapses them there, then among the picks of these.

The pick of all dates sends most of the lake through its shuffle, as most groups
are small. It therefore runs once, after collapsing only the rows repeated very often.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.columns import date_literal
from feedlake.schemas import LAKE_COLUMNS

PICK_COLUMNS = ["integration", "rank", "topic", "title", "description", "url", "for_date", "content_type"]
# Tasks that the repeats of one row are spread over at most.
REPEAT_TASKS = 1024
# Copies of one row that a pick can take into one task.
FEW_COPIES = 10_000
# Buckets that rows are counted in to find frequent repeats, however many rows there are.
REPEAT_BUCKETS = 16_384


def for_date(items: DataFrame, date: dt.date | str) -> DataFrame:
    """Items pulled on ``date``, whatever their publication date (prunes partitions)."""
    return items.where(F.col("pulled_date") == date_literal(date))


def dedupe(items: DataFrame) -> DataFrame:
    """Distinct over all eight lake columns; null equals null, null differs from ''."""
    return items.select(*LAKE_COLUMNS).distinct()


def collapse_frequent_repeats(items: DataFrame) -> DataFrame:
    """The same distinct rows, but none with very many copies.

    All copies of a row fall into one bucket, so only buckets with over ``FEW_COPIES`` rows more
    than twice the average can hold a frequent one. Their rows are made distinct, which merges copies
    before the shuffle; all others stay as they are.
    """
    bucket = F.pmod(F.xxhash64("pulled_date", "integration", "published_at", "url"), F.lit(REPEAT_BUCKETS))
    counts = items.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_rows"))
    # A window over all buckets is one small task: their number is fixed.
    average = F.sum("_rows").over(Window.partitionBy()) / REPEAT_BUCKETS
    crowded = counts.withColumn("_average", average).where(F.col("_rows") > FEW_COPIES + 2 * F.col("_average"))
    crowded = F.broadcast(crowded.select("_bucket"))
    others = items.join(crowded, bucket == F.col("_bucket"), "left_anti")
    return others.unionByName(items.join(crowded, bucket == F.col("_bucket"), "left_semi").distinct())


def pick_order(newest_first: bool = False) -> list[Column]:
    """Whole seconds first, then every other column, so that distinct rows never tie."""
    second = F.date_trunc("second", F.col("published_at"))
    return [
        second.desc_nulls_first() if newest_first else second.asc_nulls_first(),
        F.col("url").asc_nulls_first(),
        F.col("title").asc_nulls_first(),
        F.col("topic").asc_nulls_first(),
        F.col("description").asc_nulls_first(),
        F.col("content_type").asc_nulls_first(),
        F.col("published_at").asc_nulls_first(),
    ]


def top_items(
    items: DataFrame,
    k: int = 5,
    newest_first: bool = False,
    within: tuple[str, ...] = ("pulled_date", "integration"),
    spread_repeats: bool = True,
) -> DataFrame:
    """Ranks 1..k of distinct items per (pulled_date, integration), or per the columns ``within``.

    Without ``spread_repeats``, all copies of a picked row meet in one task: for items without frequent repeats.
    """

    def picked(rows: DataFrame, group: list[str]) -> DataFrame:
        w = Window.partitionBy(*group).orderBy(*pick_order(newest_first))
        ranked = rows.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= k)
        # Rows sharing a rank are exact repeats; keep one. The window's partitioning
        # already clusters by the key, so this adds no exchange.
        return ranked.dropDuplicates([*group, "rank"])

    if not spread_repeats:
        return picked(items, list(within))
    parts = items.withColumn("_part", F.spark_partition_id() % REPEAT_TASKS)
    return picked(picked(parts, [*within, "_part"]).drop("rank", "_part"), list(within))


def recommend(items: DataFrame, date: dt.date | str, k: int = 5, newest_first: bool = False) -> DataFrame:
    """The k oldest distinct items per integration pulled on ``date``; null description becomes ''."""
    picks = top_items(for_date(items, date), k, newest_first)
    return picks.select(
        "integration",
        "rank",
        "topic",
        "title",
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        "url",
        F.col("pulled_date").alias("for_date"),
        "content_type",
    )


def recommend_all_dates(items: DataFrame, k: int = 5, newest_first: bool = False) -> DataFrame:
    """Backfill: the daily pick for every pull date of the lake in one job."""
    picks = top_items(collapse_frequent_repeats(items), k, newest_first, spread_repeats=False)
    return picks.select(
        F.col("pulled_date").alias("for_date"),
        "integration",
        "rank",
        "topic",
        "title",
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        "url",
        "content_type",
    )

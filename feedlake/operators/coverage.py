"""What the lake and the daily picks hold for the topics that subscribers follow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.recommend import dedupe, recommend_all_dates


def topic_coverage(topics: DataFrame, items: DataFrame, integrations: DataFrame) -> DataFrame:
    """Per topic: distinct lake items, the days they were pulled, and how often a daily pick took one.

    Picks of integrations that no longer exist don't count. Topics without items stay, with 0.
    """
    # A digest stands for the description, so that finding repeats does not shuffle long texts.
    narrow = items.where(F.col("topic").isNotNull()).withColumn("description", F.sha2("description", 256))
    days = dedupe(narrow).groupBy("topic", "pulled_date").agg(
        F.count(F.lit(1)).alias("items"), F.max("published_at").alias("last_published")
    )
    held = days.groupBy("topic").agg(
        F.sum("items").alias("items"), F.count(F.lit(1)).alias("pull_days"), F.max("last_published").alias("last_published")
    )
    existing = integrations.select(F.col("id").alias("integration"))
    picks = recommend_all_dates(items).join(existing, "integration", "left_semi").groupBy("topic").agg(
        F.count(F.lit(1)).alias("picked"), F.max("for_date").alias("last_picked")
    )
    followed = topics.select(F.col("id").alias("topic_id"), "owner", F.col("id").alias("topic"))
    return (
        followed.join(held, "topic", "left")
        .join(picks, "topic", "left")
        .fillna(0, ["items", "pull_days", "picked"])
        .select("topic_id", "owner", "items", "pull_days", "last_published", "picked", "last_picked")
    )

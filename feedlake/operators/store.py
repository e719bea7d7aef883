"""Storing picks: owners, recommendation headers, items and per-integration results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import key_uuid

HEADER_KEY = ["owner", "integration", "for_date"]


def owned_integrations(integrations: DataFrame, subscribers: DataFrame) -> DataFrame:
    """(integration, owner) for integrations whose owner still exists."""
    return integrations.select(F.col("id").alias("integration"), F.col("subscriber").alias("owner")).join(
        subscribers.select(F.col("id").alias("owner")), "owner", "left_semi"
    )


def with_owner(picks: DataFrame, integrations: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Attach each pick's owner; picks of missing integrations or owners are dropped."""
    return picks.join(owned_integrations(integrations, subscribers), "integration", "inner")


def new_headers(headers: DataFrame, owned_picks: DataFrame) -> DataFrame:
    """Headers to create: keys of the picks that have none yet, with a key-derived id."""
    keys = owned_picks.select(*HEADER_KEY).distinct()
    missing = keys.join(headers.select(*HEADER_KEY), HEADER_KEY, "left_anti")
    return missing.select(key_uuid(*HEADER_KEY).alias("id"), *HEADER_KEY)


def ensure_headers(headers: DataFrame, owned_picks: DataFrame) -> DataFrame:
    """Get or create one header per (owner, integration, date), reusing existing ids."""
    return headers.select("id", *HEADER_KEY).unionByName(new_headers(headers, owned_picks))


def append_items(owned_picks: DataFrame, headers: DataFrame) -> DataFrame:
    """Item rows for the picks under their header; no check against earlier items."""
    return owned_picks.join(headers.select(F.col("id").alias("recommendation"), *HEADER_KEY), HEADER_KEY, "inner").select(
        "recommendation", "rank", "topic", "title", "description", "url", "content_type"
    )


def processing_results(picks: DataFrame, stored: DataFrame, date) -> DataFrame:
    """Rows inserted per picked integration; an integration without owner reports 0."""
    inserted = stored.groupBy("integration").agg(F.count(F.lit(1)).alias("inserted"))
    return (
        picks.select("integration")
        .distinct()
        .join(inserted, "integration", "left")
        .select(
            "integration",
            F.lit(str(date)).cast("date").alias("date"),
            F.coalesce(F.col("inserted"), F.lit(0)).cast("long").alias("inserted"),
        )
    )

"""Catalog reads: integrations, topics, subscribers, cursors and their checks.

The catalog's JSON documents are parsed once with a fixed superset schema;
filters on the provider type run on ``get_json_object`` without a full parse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import (
    CURSOR,
    INTEGRATION_DETAILS,
    json_type,
    language_code,
    local_ts,
    micros,
    ts_literal,
)


def integrations_of_type(integrations: DataFrame, kind: str) -> DataFrame:
    """Integrations whose JSON ``type`` equals ``kind`` exactly."""
    return integrations.where(json_type("integration") == F.lit(kind))


def cursors(states: DataFrame) -> DataFrame:
    """(integration, type, last_processed_at) from the cursor JSON; local time read as UTC."""
    parsed = F.from_json("value", CURSOR)
    return states.select(
        "integration",
        parsed["type"].alias("type"),
        local_ts(parsed["last_processed_at"]).alias("last_processed_at"),
    )


def cursors_of_type(states: DataFrame, kind: str) -> DataFrame:
    """Last processed time per integration for cursors of one provider type."""
    return cursors(states).where(F.col("type") == F.lit(kind)).select("integration", "last_processed_at")


def lookup(table: DataFrame, ids: DataFrame, key: str = "id", id_col: str = "id") -> DataFrame:
    """Rows of ``table`` whose key is among ``ids``; each row once however often it is asked for.

    The requested ids are made distinct first, which aggregates a hot id on the
    map side before the shuffle.
    """
    wanted = ids.select(F.col(id_col).alias(key)).distinct()
    return table.join(wanted, key, "left_semi").select(*table.columns)


def owned_by(table: DataFrame, subscribers: DataFrame | None = None, owner_col: str = "owner") -> DataFrame:
    """Rows owned by a set of subscribers; ``None`` means all, an empty set means none."""
    if subscribers is None:
        return table
    owners = subscribers.select(F.col("id").alias(owner_col)).distinct()
    return table.join(owners, owner_col, "left_semi").select(*table.columns)


def has_settings(subscribers: DataFrame) -> DataFrame:
    return subscribers.where(F.col("timezone").isNotNull())


def subscriber_profiles(subscribers: DataFrame, telegram_ids: DataFrame) -> DataFrame:
    """Subscribers with settings, looked up by chat user id."""
    wanted = telegram_ids.select("telegram_id").distinct()
    return has_settings(subscribers).join(wanted, "telegram_id", "left_semi").select(*subscribers.columns)


def publish_window(now: dt.datetime, delta_minutes: int = 15) -> tuple[int, int]:
    """[start, end) in seconds after midnight for a tick at ``now``."""
    end = now.hour * 3600 + now.minute * 60 + now.second
    return end - delta_minutes * 60, end


def due_subscribers(subscribers: DataFrame, now: dt.datetime, delta_minutes: int = 15, wrap_midnight: bool = False) -> DataFrame:
    """Subscribers whose publish time falls in the minutes before ``now``, ignoring timezone.

    A window that would span midnight is empty unless ``wrap_midnight`` is set.
    """
    start, end = publish_window(now, delta_minutes)
    with_settings = has_settings(subscribers)
    p = F.col("publish_at")
    if start >= 0:
        cond = (p >= start) & (p < end)
    elif wrap_midnight:
        cond = (p >= start + 86400) | (p < end)
    else:
        cond = F.lit(False)
    return with_settings.where(cond)


def integrations_by_type(integrations: DataFrame) -> DataFrame:
    """Each subscriber's integration ids, ascending, per provider type."""
    return (
        integrations.select("subscriber", json_type("integration").alias("type"), "id")
        .groupBy("subscriber", "type")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )


def flatten_integrations(integrations: DataFrame) -> DataFrame:
    """Typed columns of either provider from the tagged JSON details."""
    d = F.from_json("integration", INTEGRATION_DETAILS)
    return integrations.select(
        "id",
        "subscriber",
        d["type"].alias("type"),
        d["token"].alias("token"),
        d["access_token"].alias("access_token"),
        d["refresh_token"].alias("refresh_token"),
        local_ts(d["exchanged_at"]).alias("exchanged_at"),
        d["expires_in_seconds"].alias("expires_in_seconds"),
    )


def integration_json(flat: DataFrame) -> DataFrame:
    """The typed columns written back as tagged JSON (the inverse of ``flatten_integrations``)."""
    youtube = F.to_json(
        F.struct(
            F.col("type"),
            F.col("access_token"),
            F.col("refresh_token"),
            F.date_format("exchanged_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("exchanged_at"),
            F.col("expires_in_seconds"),
        )
    )
    news = F.to_json(F.struct(F.col("type"), F.col("token")))
    return flat.select("id", "subscriber", F.when(F.col("type") == "youtube", youtube).otherwise(news).alias("integration"))


def flatten_topics(topics: DataFrame) -> DataFrame:
    """Topics with the language code of their language name, read case-insensitively."""
    return topics.select("id", "owner", "topic", language_code("lang").alias("language"))


def tokens_due(integrations: DataFrame, now: dt.datetime, threshold_seconds: int = 300) -> DataFrame:
    """Video integrations whose token expires within ``threshold_seconds`` of ``now`` (strictly)."""
    flat = flatten_integrations(integrations_of_type(integrations, "youtube"))
    deadline = micros("exchanged_at") + (F.col("expires_in_seconds") - threshold_seconds) * F.lit(1_000_000)
    return flat.where(micros(ts_literal(now)) > deadline).select(
        F.col("id").alias("integration"), "subscriber", "exchanged_at", "expires_in_seconds", "refresh_token"
    )


def constraint_violations(subscribers: DataFrame, integrations: DataFrame, topics: DataFrame, states: DataFrame) -> DataFrame:
    """Rows breaking the catalog's keys, owner references, NOT NULL columns or length limits."""

    def duplicates(df: DataFrame, table: str, key: str) -> DataFrame:
        return (
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .count()
            .where(F.col("count") > 1)
            .select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("rule"), F.col(key).cast("string").alias("row_key"))
        )

    def not_null(df: DataFrame, table: str, key: str, required: list[str]) -> DataFrame:
        broken = None
        for c in required:
            broken = F.col(c).isNull() if broken is None else broken | F.col(c).isNull()
        return df.where(broken).select(
            F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"), F.col(key).cast("string").alias("row_key")
        )

    owners = subscribers.select(F.col("id").alias("owner_id")).where(F.col("owner_id").isNotNull()).distinct()

    def missing_owner(df: DataFrame, table: str, owner: str) -> DataFrame:
        return (
            df.where(F.col(owner).isNotNull())
            .join(owners, F.col(owner) == F.col("owner_id"), "left_anti")
            .select(F.lit(table).alias("table_name"), F.lit("missing_owner").alias("rule"), F.col("id").cast("string").alias("row_key"))
        )

    too_long = topics.where((F.length("topic") > 256) | (F.length("lang") > 128)).select(
        F.lit("feed_topic").alias("table_name"), F.lit("too_long").alias("rule"), F.col("id").alias("row_key")
    )
    parts = [
        duplicates(subscribers, "subscriber", "id"),
        duplicates(subscribers, "subscriber", "telegram_id"),
        duplicates(integrations, "feed_integration", "id"),
        duplicates(topics, "feed_topic", "id"),
        duplicates(states, "puller_state", "integration"),
        missing_owner(integrations, "feed_integration", "subscriber"),
        missing_owner(topics, "feed_topic", "owner"),
        not_null(subscribers, "subscriber", "id", ["id", "registered_at", "telegram_id", "telegram_chat_id"]),
        not_null(integrations, "feed_integration", "id", ["id", "subscriber", "integration"]),
        not_null(topics, "feed_topic", "id", ["id", "owner", "topic", "lang"]),
        not_null(states, "puller_state", "integration", ["integration", "value"]),
        too_long,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()

"""Feed views and digest messages built from stored recommendations.

One plan serves every subscriber: headers join their integration, items are
nested per header in rank order, feeds are nested per (subscriber, date), and
the outbox is one row per message. Feeds and digests carry only the
integration id and type, never provider tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.columns import json_type
from feedlake.operators.catalog import has_settings
from feedlake.operators.recommend import top_items
from feedlake.schemas import FEED, FEED_ITEM, LAKE_COLUMNS

# Provider labels of the feed message heading; each ends in U+FE0F.
KIND_YOUTUBE = "Youtube ▶️"
KIND_NEWS = "NewsApi ℹ️"



def empty_items() -> Column:
    return F.array().cast(T.ArrayType(FEED_ITEM))


def empty_feeds() -> Column:
    return F.array().cast(T.ArrayType(FEED))


def feed_views(headers: DataFrame, items: DataFrame, integrations: DataFrame, date=None) -> DataFrame:
    """One row per header whose integration exists: owner, integration, type, date, ranked items.

    ``items`` has (recommendation, rank, topic, title, description, url,
    content_type). A header without items gets an empty list, never null.
    """
    h = headers
    if date is not None:
        h = h.where(F.col("for_date") == F.lit(str(date)).cast("date"))
    kinds = integrations.select(F.col("id").alias("integration"), json_type("integration").alias("type"))
    h = h.join(kinds, "integration", "inner")
    nested = items.groupBy("recommendation").agg(
        F.sort_array(
            F.collect_list(F.struct("rank", "topic", "title", "description", "url", "content_type"))
        ).alias("items")
    )
    return h.join(nested, h["id"] == nested["recommendation"], "left").select(
        "owner", "integration", "type", "for_date", F.coalesce(F.col("items"), empty_items()).alias("items")
    )


def number_items(feeds: DataFrame) -> DataFrame:
    """Position from 1 of every item within its feed, following the stored rank."""
    return feeds.select("integration", "for_date", F.posexplode("items").alias("pos", "item")).select(
        "integration",
        "for_date",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("item.title").alias("title"),
        F.col("item.url").alias("url"),
    )


def subscriber_feeds(requests: DataFrame, feeds: DataFrame) -> DataFrame:
    """Attach to each request row (subscriber, for_date, ...) its feeds ordered by integration id.

    A request without feeds keeps its row with an empty list, so that it still
    gets a message.
    """
    nested = feeds.groupBy(F.col("owner").alias("subscriber"), "for_date").agg(
        F.sort_array(F.collect_list(F.struct("integration", "type", "items"))).alias("feeds")
    )
    return requests.join(nested, ["subscriber", "for_date"], "left").withColumn(
        "feeds", F.coalesce(F.col("feeds"), empty_feeds())
    )


def feed_totals(sub_feeds: DataFrame) -> DataFrame:
    """Number of feeds and of items per subscriber."""
    return sub_feeds.select(
        "subscriber",
        F.size("feeds").cast("long").alias("feeds"),
        F.aggregate("feeds", F.lit(0).cast("long"), lambda acc, f: acc + F.size(f["items"])).alias("items"),
    )


def feed_message(feed: Column) -> Column:
    """``<b>#ID</b> - <b>KIND</b>:`` then the numbered items, or a not-available note."""
    kind = F.when(feed["type"] == "youtube", F.lit(KIND_YOUTUBE)).otherwise(F.lit(KIND_NEWS))
    heading = F.concat(F.lit("<b>#"), feed["integration"].cast("string"), F.lit("</b> - <b>"), kind, F.lit("</b>:\n"))
    rendered = F.array_join(
        F.transform(
            feed["items"],
            lambda x, i: F.concat(
                F.lit("\n<b>#"),
                (i + 1).cast("string"),
                F.lit("</b> "),
                x["title"],
                F.lit('.\n<a href="'),
                x["url"],
                F.lit('">More</a>\n'),
            ),
        ),
        "\n",
    )
    body = F.when(F.size(feed["items"]) == 0, F.lit("Data is not available yet...")).otherwise(rendered)
    return F.concat(heading, body)


def render_digests(sub_feeds: DataFrame, keys: list[str]) -> DataFrame:
    """Outbox rows (keys..., seq, message): a heading at seq 0, then one message per feed."""
    day = F.date_format("for_date", "yyyy-MM-dd")
    heading = sub_feeds.select(
        *keys,
        F.lit(0).alias("seq"),
        F.when(F.size("feeds") == 0, F.concat(F.lit("Nothing to show for "), day, F.lit("...")))
        .otherwise(F.concat(F.lit("Here is your recommendations for "), day, F.lit(":")))
        .alias("message"),
    )
    per_feed = sub_feeds.select(*keys, F.posexplode("feeds").alias("pos", "feed")).select(
        *keys, (F.col("pos") + 1).cast("int").alias("seq"), feed_message(F.col("feed")).alias("message")
    )
    return heading.unionByName(per_feed)


def delivery_ticks(subscribers: DataFrame, day, delta_minutes: int = 15) -> DataFrame:
    """(subscriber, chat_id, for_date, tick): the tick of ``day`` at which each subscriber's digest is due.

    Ticks run every ``delta_minutes`` from midnight, and a tick delivers to the
    subscribers whose publish time of day falls in the minutes before it, as
    ``due_subscribers`` decides for one tick. So each subscriber's tick follows
    from its publish time alone, without pairing subscribers with ticks. A
    publish time in the last minutes before midnight belongs to the next
    midnight tick, whose window spans midnight and is empty: no delivery.
    """
    step = delta_minutes * 60
    tick_s = ((F.floor(F.col("publish_at") / F.lit(step)) + 1) * F.lit(step)).cast("long")
    midnight = F.lit(str(day)).cast("date").cast("timestamp")
    return (
        subscribers.where(F.col("publish_at").isNotNull())
        .select(
            F.col("id").alias("subscriber"),
            F.col("telegram_chat_id").alias("chat_id"),
            F.lit(str(day)).cast("date").alias("for_date"),
            tick_s.alias("_tick_s"),
        )
        .where(F.col("_tick_s") < 86400)
        .select("subscriber", "chat_id", "for_date", F.timestamp_seconds(F.unix_timestamp(midnight) + F.col("_tick_s")).alias("tick"))
    )


def replay_deliveries(
    items: DataFrame, pulls: DataFrame, integrations: DataFrame, subscribers: DataFrame, k: int = 5, delta_minutes: int = 15
) -> DataFrame:
    """Every item sent to a subscriber, given what had been pulled by their publish time.

    ``items`` are lake rows with their pull_id, ``pulls`` tell when each pull had landed
    (``landed_at``). At each tick the rows landed since the previous one, if pulled that day, add
    their ``k`` picks per integration to the day's feed; then the subscribers due are sent it. So
    a feed holds at most ``k`` items per tick of its day, and what lands after a subscriber's tick
    is never sent.
    """
    step = delta_minutes * 60
    tick = F.timestamp_seconds((F.floor(F.unix_timestamp("landed_at") / F.lit(step)) + 1) * F.lit(step))
    batches = pulls.select("pull_id", tick.alias("tick"), F.to_date(tick).alias("day"))
    fresh = items.join(batches, "pull_id").where(F.col("pulled_date") == F.col("day")).select(*LAKE_COLUMNS, "tick")
    picks = top_items(fresh, k, within=("pulled_date", "integration", "tick"))
    feed = Window.partitionBy("pulled_date", "integration").orderBy("tick", "rank")
    placed = picks.withColumn("position", F.row_number().over(feed).cast("int"))

    due_s = (F.floor(F.col("publish_at") / F.lit(step)) + 1) * F.lit(step)
    # Publish times in the last minutes before midnight are never due, as in delivery_ticks.
    due = has_settings(subscribers).select(F.col("id").alias("subscriber"), due_s.alias("due_s")).where("due_s < 86400")
    readers = integrations.select(F.col("id").alias("integration"), "subscriber").join(due, "subscriber")
    sent_at = F.timestamp_seconds(F.unix_timestamp(F.col("pulled_date").cast("timestamp")) + F.col("due_s"))
    return (
        placed.join(readers, "integration")
        .withColumn("sent_at", sent_at)
        .where(F.col("tick") <= F.col("sent_at"))
        .withColumn("description", F.coalesce("description", F.lit("")))
        .select("sent_at", "subscriber", "integration", "position", "topic", "title", "description", "url", "content_type")
    )


def delivery_stats(sub_feeds: DataFrame) -> DataFrame:
    """Per day and tick: subscribers due, digests with feeds, nothing-to-show digests, feed messages and items sent."""
    feeds = F.size("feeds")
    items = F.aggregate("feeds", F.lit(0).cast("long"), lambda acc, f: acc + F.size(f["items"]))
    return sub_feeds.groupBy(F.col("for_date").alias("day"), "tick").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count(F.when(feeds > 0, True)).alias("digests_with_feeds"),
        F.count(F.when(feeds == 0, True)).alias("nothing_to_show"),
        F.sum(feeds).cast("long").alias("feed_messages"),
        F.sum(items).cast("long").alias("items"),
    )

"""Ingest of landed provider pages into lake rows.

A fetcher lands every provider response as one row (pull, kind, key, page,
body). These operators parse the bodies with fixed schemas, cut each paged
listing where the provider loop would have stopped, pick the top channels of a
video pull, and turn articles and videos into lake rows. Paging runs per
listing with window functions over (pull, key) ordered by page; the listings
are small, and everything else is a per-row expression or an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.columns import local_ts, utc_ts
from feedlake.operators.catalog import cursors
from feedlake.sources.tables import stored

WATCH_URL = "https://www.youtube.com/watch?v="

CORRUPT = "_corrupt_record"
JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}

ARTICLE = T.StructType(
    [
        T.StructField("source", T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

NEWS_BODY = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("totalResults", T.LongType()),
        T.StructField("articles", T.ArrayType(ARTICLE)),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

PROVIDER_ERROR = T.StructType(
    [
        T.StructField("code", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("errors", T.ArrayType(T.StructType([T.StructField("reason", T.StringType())]))),
    ]
)

SUBSCRIPTION_BODY = T.StructType(
    [
        T.StructField("nextPageToken", T.StringType()),
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "snippet",
                            T.StructType(
                                [
                                    T.StructField("title", T.StringType()),
                                    T.StructField("resourceId", T.StructType([T.StructField("channelId", T.StringType())])),
                                ]
                            ),
                        ),
                        T.StructField("contentDetails", T.StructType([T.StructField("totalItemCount", T.LongType())])),
                    ]
                )
            ),
        ),
        T.StructField("error", PROVIDER_ERROR),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

SEARCH_BODY = T.StructType(
    [
        T.StructField("nextPageToken", T.StringType()),
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StructType([T.StructField("videoId", T.StringType())])),
                        T.StructField(
                            "snippet",
                            T.StructType(
                                [
                                    T.StructField("title", T.StringType()),
                                    T.StructField("description", T.StringType()),
                                    T.StructField("publishedAt", T.StringType()),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
        T.StructField("error", PROVIDER_ERROR),
        T.StructField(CORRUPT, T.StringType()),
    ]
)
PAGING_BODY = T.StructType([SEARCH_BODY[name] for name in ("nextPageToken", "error", CORRUPT)])


def _latest_landing(pages: DataFrame, listing: list[str]) -> DataFrame:
    """A page landed more than once counts once, by its largest landing id."""
    w = Window.partitionBy(*listing, "page").orderBy(F.col("landing_id").desc())
    return pages.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def pull_starts(pages: DataFrame) -> DataFrame:
    """(pull_id, integration, started_at): a pull starts at its first fetch."""
    return pages.groupBy("pull_id").agg(F.max("integration").alias("integration"), F.min("fetched_at").alias("started_at"))


# News -------------------------------------------------------------------------------------------


def news_status(body: Column) -> Column:
    """ok; empty for maximumResultsReached; failed for any other error or a body that is not JSON."""
    return (
        F.when(body["status"] == "ok", F.lit("ok"))
        .when((body["status"] == "error") & (body["code"] == "maximumResultsReached"), F.lit("empty"))
        .otherwise(F.lit("failed"))
    )


def parse_news_pages(pages: DataFrame) -> DataFrame:
    """One row per article position of an ok page; a page that is not ok or has no articles gives one row."""
    news = pages.where(F.col("kind") == "news").withColumn("b", F.from_json("body", NEWS_BODY, JSON_OPTIONS))
    news = news.withColumn("status", news_status(F.col("b")))
    exploded = news.select(
        "landing_id",
        "pull_id",
        "integration",
        F.col("key").alias("topic"),
        "page",
        "status",
        F.posexplode_outer(F.when(F.col("status") == "ok", F.col("b.articles"))).alias("position", "a"),
    )
    return exploded.select(
        "landing_id",
        "pull_id",
        "integration",
        "topic",
        "page",
        "status",
        F.col("position").cast("int").alias("position"),
        F.col("a.title").alias("title"),
        F.col("a.description").alias("description"),
        F.col("a.url").alias("url"),
        F.col("a.publishedAt").alias("published_text"),
        F.col("a.author").alias("author"),
        F.col("a.source.name").alias("source_name"),
    )


def news_page_flags(pages: DataFrame) -> DataFrame:
    """Per landed news page: whether it stops paging and whether that stop is a failure."""
    news = pages.where(F.col("kind") == "news").withColumn("b", F.from_json("body", NEWS_BODY, JSON_OPTIONS))
    status = news_status(F.col("b"))
    has_title = F.coalesce(F.exists("b.articles", lambda a: a["title"].isNotNull()), F.lit(False))
    return news.select(
        "landing_id",
        "pull_id",
        "integration",
        "key",
        "page",
        "fetched_at",
        "b",
        ((status != "ok") | ~has_title).alias("stops"),
        (status == "failed").alias("failed_page"),
    )


def latest_news_flags(pages: DataFrame) -> DataFrame:
    """News page flags with the parsed body, a page landed twice counted once."""
    return _latest_landing(news_page_flags(pages), ["pull_id", "key"])


def cut_news_pages(pages: DataFrame) -> DataFrame:
    """Per (pull, topic), pages in order from 1 while no page so far is failed, empty or titleless.

    Adds the group's ``failed`` flag: its first stopping page is an error
    other than maximumResultsReached, or is not JSON.
    """
    return cut_news_flags(latest_news_flags(pages))


def cut_news_flags(flags: DataFrame) -> DataFrame:
    """``cut_news_pages`` over already parsed and deduplicated page flags."""
    w = Window.partitionBy("pull_id", "key").orderBy("page")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = flags.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_stopped", F.max(F.col("stops").cast("int")).over(running)
    )
    # A window, not a join: a pull without topics has a null key, which a join would lose.
    failed = _first_stop_failed().over(Window.partitionBy("pull_id", "key"))
    marked = marked.withColumn("failed", F.coalesce(failed, F.lit(False)))
    return marked.where((F.col("page") == F.col("_rn")) & (F.col("_stopped") == 0))


def _first_stop_failed() -> Column:
    """Whether the first stopping page of a group is a failure; null if none stops."""
    return F.min_by("failed_page", F.when(F.col("stops"), F.col("page")))


def news_failures_from_flags(flags: DataFrame) -> DataFrame:
    """(pull_id, failed): whether any topic of a news pull met a failing page."""
    return (
        flags.groupBy("pull_id", "key")
        .agg(_first_stop_failed().alias("failed"))
        .groupBy("pull_id")
        .agg(F.coalesce(F.max("failed"), F.lit(False)).alias("failed"))
    )


def article_rows(pages_with_body: DataFrame, pulled_date: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lake rows from articles: null titles dropped, empty ones kept, offsets discarded.

    ``keep`` names page columns carried along (such as ``pull_id``).
    """
    arts = pages_with_body.select(
        *keep, "integration", F.col("key").alias("topic"), pulled_date.alias("pulled_date"), F.explode("b.articles").alias("a")
    )
    rows = arts.select(
        *keep,
        "pulled_date",
        "integration",
        "topic",
        F.col("a.title").alias("title"),
        F.col("a.description").alias("description"),
        F.col("a.url").alias("url"),
        local_ts(F.col("a.publishedAt")).alias("published_at"),
        F.lit("Text").alias("content_type"),
    )
    return rows.where(F.col("title").isNotNull() & F.col("published_at").isNotNull())


def normalize_articles(pages: DataFrame) -> DataFrame:
    """Every article of every ok news page (no paging cut) as a lake row dated by its page's fetch."""
    news = pages.where(F.col("kind") == "news").withColumn("b", F.from_json("body", NEWS_BODY, JSON_OPTIONS))
    ok = news.where(F.col("b.status") == "ok")
    return article_rows(ok, F.to_date("fetched_at"))


def ingest_news(pages: DataFrame) -> DataFrame:
    """Lake rows of a news ingest: articles of kept pages of topic listings, dated by the pull's start."""
    news = pages.where(F.col("kind") == "news")
    return news_rows_by_pull(latest_news_flags(news), pull_starts(news)).drop("pull_id")


def news_rows_by_pull(flags: DataFrame, starts: DataFrame) -> DataFrame:
    """News lake rows with their ``pull_id``, from parsed page flags and pull starts."""
    kept = cut_news_flags(flags.where(F.col("key").isNotNull()))
    dated = starts.select("pull_id", F.to_date("started_at").alias("pull_date"))
    return article_rows(kept.join(dated, "pull_id"), F.col("pull_date"), keep=("pull_id",))


def pull_report(starts: DataFrame, rows_by_pull: DataFrame, failures: DataFrame, kind: str) -> DataFrame:
    """Per pull of one kind: integration, lake rows yielded (0 if none), failure and start."""
    counts = rows_by_pull.groupBy("pull_id").agg(F.count(F.lit(1)).alias("processed"))
    return starts.join(counts, "pull_id", "left").join(failures, "pull_id", "left").select(
        "pull_id",
        "integration",
        F.lit(kind).alias("kind"),
        F.coalesce("processed", F.lit(0)).cast("long").alias("processed"),
        F.coalesce("failed", F.lit(False)).alias("failed"),
        "started_at",
        *[c for c in failures.columns if c not in ("pull_id", "failed")],
    )


# Video ------------------------------------------------------------------------------------------


def parse_subscription_pages(pages: DataFrame) -> DataFrame:
    """Channels of every subscription page: id, name, item count, position and whether a next page exists."""
    subs = pages.where(F.col("kind") == "subscriptions").withColumn("b", F.from_json("body", SUBSCRIPTION_BODY, JSON_OPTIONS))
    ok = subs.where(F.col("b.error").isNull() & F.col(f"b.{CORRUPT}").isNull())
    return ok.select(
        "landing_id", "pull_id", "integration", "page", F.col("b.nextPageToken").isNotNull().alias("has_next"),
        F.posexplode("b.items").alias("position", "it"),
    ).select(
        "landing_id",
        "pull_id",
        "integration",
        "page",
        F.col("position").cast("int").alias("position"),
        F.col("it.snippet.resourceId.channelId").alias("channel_id"),
        F.col("it.snippet.title").alias("channel_name"),
        F.col("it.contentDetails.totalItemCount").alias("total_item_count"),
        "has_next",
    )


def parse_video_pages(pages: DataFrame) -> DataFrame:
    """Videos of every search page with UTC publication time, or one row with the page's error reason."""
    search = with_listing_body(pages.where(F.col("kind") == "search")).withColumn("b", F.col("listing_body"))
    valid = search.where(F.col(f"b.{CORRUPT}").isNull())
    base = ["landing_id", "pull_id", "integration", F.col("key").alias("channel_id"), "page"]
    videos = valid.where(F.col("b.error").isNull()).select(
        *base, F.col("b.nextPageToken").isNotNull().alias("has_next"), F.posexplode("b.items").alias("position", "it")
    ).select(
        "landing_id",
        "pull_id",
        "integration",
        "channel_id",
        "page",
        F.col("position").cast("int").alias("position"),
        F.col("it.id.videoId").alias("video_id"),
        F.col("it.snippet.title").alias("title"),
        F.col("it.snippet.description").alias("description"),
        utc_ts(F.col("it.snippet.publishedAt")).alias("published_at"),
        "has_next",
        F.lit(None).cast("string").alias("error_reason"),
    )
    errors = valid.where(F.col("b.error").isNotNull()).select(
        *base,
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("video_id"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("timestamp").alias("published_at"),
        F.col("b.nextPageToken").isNotNull().alias("has_next"),
        F.col("b.error.errors")[0]["reason"].alias("error_reason"),
    )
    return videos.unionByName(errors)


def with_listing_body(pages: DataFrame) -> DataFrame:
    """Pages with ``listing_body``, the body of search pages parsed (once, if not done yet).

    Paging flags and search videos read this one parse, so a job that persists
    the result parses each body once for both.
    """
    if "listing_body" in pages.columns:
        return pages
    searched = F.when(F.col("kind") == "search", F.col("body"))
    return pages.withColumn("listing_body", F.from_json(searched, SEARCH_BODY, JSON_OPTIONS))


def token_page_flags(pages: DataFrame) -> DataFrame:
    """Per landed subscription or search page: next token, error reason, and whether it is readable."""
    listed = pages.where(F.col("kind").isin("subscriptions", "search"))
    # The items of the two kinds differ in form (a subscription's id is a text), but not what paging needs.
    subscribed = F.from_json(F.when(F.col("kind") == "subscriptions", F.col("body")), PAGING_BODY, JSON_OPTIONS)
    searched = F.struct(*(F.col(f"listing_body.{name}").alias(name) for name in PAGING_BODY.fieldNames()))
    with_body = with_listing_body(listed).withColumn("b", F.when(F.col("kind") == "search", searched).otherwise(subscribed))
    invalid = F.col(f"b.{CORRUPT}").isNotNull()
    return with_body.select(
        "landing_id",
        "pull_id",
        "integration",
        "kind",
        "key",
        "page",
        "fetched_at",
        F.col("b.nextPageToken").isNotNull().alias("has_next"),
        (F.col("b.error").isNotNull() | invalid).alias("is_error"),
        F.when(invalid, F.lit(None)).otherwise(F.col("b.error.errors")[0]["reason"]).alias("reason"),
    )


def cut_token_pages(pages: DataFrame) -> DataFrame:
    """Per listing (pull, kind, key), pages kept through the first one without a next token.

    An error page is never kept; quotaExceeded marks the listing truncated, any
    other error (or an unreadable body) marks it failed.
    """
    listing = ["pull_id", "kind", "key"]
    flags = _latest_landing(token_page_flags(pages), listing)
    w = Window.partitionBy(*listing).orderBy("page")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    blocks = (~F.col("has_next") | F.col("is_error")).cast("int")
    marked = flags.withColumn("_rn", F.row_number().over(w)).withColumn("_blocked", F.coalesce(F.max(blocks).over(before), F.lit(0)))
    reached = marked.where((F.col("page") == F.col("_rn")) & (F.col("_blocked") == 0))
    quota = F.col("is_error") & (F.col("reason") == "quotaExceeded")
    outcome = reached.groupBy(*listing).agg(
        F.coalesce(F.max(quota), F.lit(False)).alias("truncated"),
        F.coalesce(F.max(F.col("is_error") & ~F.coalesce(quota, F.lit(False))), F.lit(False)).alias("failed"),
    )
    kept = reached.where(~F.col("is_error"))
    # Null keys (subscription listings) are equal to each other.
    on = [F.col(f"k.{c}").eqNullSafe(F.col(f"o.{c}")) for c in listing]
    return kept.alias("k").join(outcome.alias("o"), on, "inner").select("k.*", "o.truncated", "o.failed")


def listing_outcomes(pages: DataFrame) -> DataFrame:
    """(pull_id, truncated, failed) over every subscription and search listing of a pull."""
    listing = ["pull_id", "kind", "key"]
    flags = _latest_landing(token_page_flags(pages), listing)
    w = Window.partitionBy(*listing).orderBy("page")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    blocks = (~F.col("has_next") | F.col("is_error")).cast("int")
    reached = (
        flags.withColumn("_rn", F.row_number().over(w))
        .withColumn("_blocked", F.coalesce(F.max(blocks).over(before), F.lit(0)))
        .where((F.col("page") == F.col("_rn")) & (F.col("_blocked") == 0))
    )
    quota = F.coalesce(F.col("is_error") & (F.col("reason") == "quotaExceeded"), F.lit(False))
    return reached.groupBy("pull_id").agg(
        F.max(quota).alias("truncated"), F.max(F.col("is_error") & ~quota).alias("failed")
    )


def top_channels(pages: DataFrame, k: int = 5) -> DataFrame:
    """The k channels with most items per pull, ties by listing order; a missing count is 0."""
    kept = cut_token_pages(pages.where(F.col("kind") == "subscriptions")).select("landing_id")
    channels = parse_subscription_pages(pages).join(kept, "landing_id", "left_semi")
    count = F.coalesce(F.col("total_item_count"), F.lit(0))
    w = Window.partitionBy("pull_id").orderBy(count.desc(), F.col("page").asc(), F.col("position").asc())
    return (
        channels.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("pull_id", F.col("rank").cast("int").alias("rank"), "integration", "channel_id", count.alias("total_item_count"))
    )


def pull_lower_bounds(pages: DataFrame, states: DataFrame) -> DataFrame:
    """(pull_id, integration, started_at, min_date): cursor time, else midnight starting the day before the pull."""
    cur = cursors(states).select("integration", "last_processed_at")
    starts = pull_starts(pages)
    yesterday = F.date_sub(F.to_date("started_at"), 1).cast("timestamp")
    return starts.join(cur, "integration", "left").select(
        "pull_id", "integration", "started_at", F.coalesce("last_processed_at", yesterday).alias("min_date")
    )


def channel_videos(pages: DataFrame, states: DataFrame, k: int = 5) -> DataFrame:
    """Videos of each pull's top channels published at or after the pull's lower bound."""
    return videos_since(pages, pull_lower_bounds(pages, states).select("pull_id", "min_date"), k)


def videos_since(pages: DataFrame, bounds: DataFrame, k: int = 5) -> DataFrame:
    """``channel_videos`` of the pulls in ``bounds`` (pull_id, min_date)."""
    top = top_channels(pages, k).select("pull_id", "channel_id").distinct()
    kept = cut_token_pages(pages.where(F.col("kind") == "search")).select("landing_id")
    videos = parse_video_pages(pages).where(F.col("video_id").isNotNull()).join(kept, "landing_id", "left_semi")
    return (
        videos.join(top, ["pull_id", "channel_id"], "inner")
        .join(bounds, "pull_id", "inner")
        .where(F.col("published_at") >= F.col("min_date"))
        .select("pull_id", "integration", "channel_id", "video_id", "title", "description", "published_at")
    )


def video_rows(videos: DataFrame, pulled_date: Column, base_url: str = WATCH_URL, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lake rows from videos; ``keep`` names columns carried along."""
    return videos.select(
        *keep,
        pulled_date.alias("pulled_date"),
        "integration",
        F.lit(None).cast("string").alias("topic"),
        "title",
        "description",
        F.concat(F.lit(base_url), F.col("video_id")).alias("url"),
        "published_at",
        F.lit("Video").alias("content_type"),
    )


def normalize_videos(pages: DataFrame, base_url: str = WATCH_URL) -> DataFrame:
    """Every video of every readable, non-error search page (no paging cut) as a lake row."""
    videos = parse_video_pages(pages).where(F.col("video_id").isNotNull())
    fetched = pages.select("landing_id", "fetched_at")
    return video_rows(videos.join(fetched, "landing_id"), F.to_date("fetched_at"), base_url)


def ingest_videos(pages: DataFrame, states: DataFrame, k: int = 5, base_url: str = WATCH_URL) -> DataFrame:
    """Lake rows of a video ingest, dated by the pull's start."""
    videos = channel_videos(pages, states, k)
    starts = pull_starts(pages).select("pull_id", F.to_date("started_at").alias("pull_date"))
    return video_rows(videos.join(starts, "pull_id"), F.col("pull_date"), base_url)


def merge_content_sources(articles: DataFrame, videos: DataFrame) -> DataFrame:
    """Bag union of article and video lake rows, matched by column name."""
    return articles.unionByName(videos)


def parse_once(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """News page flags with their parsed bodies, and listing pages with theirs, stored for several readers.

    Only subscription pages keep their text, which is read again for their channels.
    """
    listings = with_listing_body(pages.where(F.col("kind").isin("subscriptions", "search")))
    listings = listings.withColumn("body", F.when(F.col("kind") == "subscriptions", F.col("body")))
    return stored(latest_news_flags(pages), "news-pages"), stored(listings, "listings")


def pull_outcomes(pages: DataFrame, news_flags: DataFrame, listed: DataFrame) -> DataFrame:
    """Per pull: integration, kind, first and last fetch, and whether a listing failed or was cut by quota."""
    spans = pages.groupBy("pull_id").agg(
        F.max("integration").alias("integration"),
        F.when(F.max(F.col("kind") == "news"), "news").otherwise("video").alias("kind"),
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("landed_at"),
    )
    news = news_failures_from_flags(news_flags).withColumn("truncated", F.lit(False))
    listings = news.unionByName(listing_outcomes(listed)).groupBy("pull_id").agg(
        F.max("failed").alias("failed"), F.max("truncated").alias("truncated")
    )
    return spans.join(listings, "pull_id", "left").fillna(False, ["failed", "truncated"])


def pull_totals(pages: DataFrame, states: DataFrame) -> DataFrame:
    """Per pull: integration, kind, lake rows yielded (repeats counted, 0 if none) and failure."""
    news_flags, listed = parse_once(pages)
    outcomes = pull_outcomes(pages, news_flags, listed)
    rows = news_rows_by_pull(news_flags, outcomes).select("pull_id", F.lit("news").alias("kind"))
    rows = rows.unionByName(channel_videos(listed, states).select("pull_id", F.lit("video").alias("kind")))
    counts = rows.groupBy("pull_id", "kind").agg(F.count(F.lit(1)).alias("processed"))
    return outcomes.join(counts, ["pull_id", "kind"], "left").fillna(0, ["processed"]).select(
        "pull_id", "integration", "kind", "processed", "failed", "started_at"
    )


def integration_pull_health(report: DataFrame) -> DataFrame:
    """Per integration and provider kind: pulls, failed pulls, rows stored and the latest pulls."""
    return report.groupBy("integration", "kind").agg(
        F.count(F.lit(1)).alias("pulls"),
        F.count(F.when(F.col("failed"), 1)).alias("failed_pulls"),
        F.sum("processed").cast("long").alias("processed"),
        F.max(F.when(~F.col("failed"), F.col("started_at"))).alias("last_success_at"),
        F.max("started_at").alias("last_pull_at"),
    )

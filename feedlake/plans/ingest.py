"""Ingest jobs: landed provider pages to lake rows, pull outcomes and cursors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import ingest as ing
from feedlake.operators import pulls, scheduled_pulls
from feedlake.operators.catalog import cursors
from feedlake.schemas import LAKE_COLUMNS, PULLER_STATE
from feedlake.session import fresh_dir
from feedlake.sources.lake import read_whole_lake, write_lake
from feedlake.sources.tables import read_table, stored, table_stream_path

def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_page")


def parse_news_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed news bodies as one row per page status and article position."""
    return ing.parse_news_pages(_pages(spark, data_dir))


def parse_subscription_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed subscription listings as channels with counts and positions."""
    return ing.parse_subscription_pages(_pages(spark, data_dir))


def parse_video_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed search bodies as videos, or the page's error reason."""
    return ing.parse_video_pages(_pages(spark, data_dir))


def cut_news_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """News pages kept per pull and topic before the first failed or empty page."""
    return ing.cut_news_pages(_pages(spark, data_dir)).select(
        "pull_id", F.col("key").alias("topic"), "page", "landing_id", "integration", "failed"
    )


def cut_token_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription and search pages kept through the first page without a next token."""
    return ing.cut_token_pages(_pages(spark, data_dir)).select(
        "pull_id", "kind", "key", "page", "landing_id", "truncated", "failed"
    )


def top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest subscribed channels of every video pull."""
    return ing.top_channels(_pages(spark, data_dir))


def channel_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos of each pull's top channels from the pull's lower bound on."""
    return ing.channel_videos(_pages(spark, data_dir), read_table(spark, data_dir, "puller_state"))


def normalize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles of every ok news page as lake rows."""
    return ing.normalize_articles(_pages(spark, data_dir))


def normalize_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos of every readable search page as lake rows."""
    return ing.normalize_videos(_pages(spark, data_dir))


def merge_content_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized articles and videos under the one lake schema."""
    pages = _pages(spark, data_dir)
    return ing.merge_content_sources(ing.normalize_articles(pages), ing.normalize_videos(pages))


def _pull_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.pull_totals(_pages(spark, data_dir), read_table(spark, data_dir, "puller_state"))


def ingest_news_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """News ingest: lake rows appended to a fresh lake, with the pull report beside it; the lake read back."""
    root = fresh_dir(spark, "news-ingest")
    news = _pages(spark, data_dir).where(F.col("kind") == "news")
    starts = ing.pull_starts(news)
    flags = stored(ing.latest_news_flags(news), "news-pages")
    rows = stored(ing.news_rows_by_pull(flags, starts), "news-rows")
    write_lake(rows.drop("pull_id"), f"{root}/lake")
    ing.pull_report(starts, rows, ing.news_failures_from_flags(flags), "news").write.parquet(f"{root}/pulls")
    return read_whole_lake(spark, f"{root}/lake")


def ingest_video_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video ingest: lake rows appended to a fresh lake, with truncated pulls reported; the lake read back."""
    root = fresh_dir(spark, "video-ingest")
    pages = _pages(spark, data_dir).where(F.col("kind").isin("subscriptions", "search"))
    starts = ing.pull_starts(pages)
    listed = stored(ing.with_listing_body(pages), "listings")
    videos = stored(ing.channel_videos(listed, read_table(spark, data_dir, "puller_state")), "videos")
    dated = videos.join(starts.select("pull_id", F.to_date("started_at").alias("pull_date")), "pull_id")
    write_lake(ing.video_rows(dated, F.col("pull_date")), f"{root}/lake")
    outcomes = ing.listing_outcomes(listed).select("pull_id", "failed", "truncated")
    ing.pull_report(starts, videos, outcomes, "video").write.parquet(f"{root}/pulls")
    return read_whole_lake(spark, f"{root}/lake")


def pull_store(spark: SparkSession, data_dir: str) -> str:
    """The root of a fresh pull store that has handled all landed pages."""
    root = fresh_dir(spark, "pulls")
    landed = table_stream_path(data_dir, "landed_page")
    scheduled_pulls.run_new_files(spark, landed, read_table(spark, data_dir, "puller_state"), root)
    return root


def run_scheduled_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake after the pull job has handled all landed pages."""
    return scheduled_pulls.stored_items(spark, pull_store(spark, data_dir)).select(*LAKE_COLUMNS)


def pull_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake rows per pull over all its topics, channels and pages, with its failure flag."""
    return _pull_report(spark, data_dir).select("pull_id", "integration", "kind", "processed", "failed")


def advance_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cursors moved to the start of each integration's latest successful pull, written to a fresh table."""
    outcomes = _pull_report(spark, data_dir).select("pull_id", "integration", "started_at", "failed")
    moved = pulls.advance_cursors(
        read_table(spark, data_dir, "puller_state"), outcomes, read_table(spark, data_dir, "feed_integration")
    )
    path = fresh_dir(spark, "cursors")
    pulls.cursor_states(moved).write.parquet(path)
    return cursors(spark.read.schema(PULLER_STATE).parquet(path))


def integration_pull_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull counts, failures, stored rows and latest successful pull per integration."""
    return ing.integration_pull_health(_pull_report(spark, data_dir))

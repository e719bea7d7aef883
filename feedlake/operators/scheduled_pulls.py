"""The pull job: newly landed pulls into one lasting lake, then their cursors.

A store keeps four tables below one root:

* ``lake``: the items, partitioned by pull date and integration, each with its pull and attempt;
* ``pulls``: one report row per handled pull;
* ``cursors``: the cursor table, of which a run rewrites only the parts that it moves;
* ``commits``: one row per finished run with its version of the cursors, written last as a single file.

A run takes the pulls that no finished run has reported. Readers only see what a finished run
wrote, so a run that crashed at any point is repeated by the next one and adds nothing twice.
Runs of one store must not overlap. ``run_new_files`` also keeps which files it has read, below
``checkpoint``, and never opens them again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.operators import ingest as ing
from feedlake.operators.catalog import cursors
from feedlake.operators.pulls import cursor_json, upsert_cursors
from feedlake.operators.running import Running, running_aggregates
from feedlake.schemas import LAKE, LAKE_COLUMNS, LANDED_PAGE, PULLER_STATE
from feedlake.sources.keyed_table import KeyedTable
from feedlake.sources.lake import PARTITION_COLUMNS
from feedlake.sources.tables import append_to_folders, read_or_empty, stored
from feedlake.streaming.segments import file_stream, run_batches

ATTEMPT = T.StructField("attempt", T.StringType())
PULL = T.StructField("pull_id", T.LongType())
COMMITS = T.StructType([T.StructField("run", T.LongType()), T.StructField("cursors", T.IntegerType()), ATTEMPT])
STORED_ITEMS = T.StructType([PULL, *LAKE.fields, ATTEMPT])
PULL_REPORT = T.StructType(
    [
        PULL,
        T.StructField("integration", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("failed", T.BooleanType()),
        T.StructField("truncated", T.BooleanType()),
        T.StructField("stored", T.LongType()),
        ATTEMPT,
    ]
)


def _finished(spark: SparkSession, root: str, table: str, schema: T.StructType, **options) -> DataFrame:
    """Rows of a store's table that finished runs wrote; the commits hold one row per run."""
    commits = read_or_empty(spark, f"{root}/commits", COMMITS).select("attempt")
    rows = read_or_empty(spark, f"{root}/{table}", schema, **options)
    return rows.join(F.broadcast(commits), "attempt", "left_semi")


def stored_items(spark: SparkSession, root: str) -> DataFrame:
    """The lake of a store: pull_id and the lake's columns."""
    return _finished(spark, root, "lake", STORED_ITEMS, whole_by=PARTITION_COLUMNS).select("pull_id", *LAKE_COLUMNS)


def pull_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every handled pull: its start and end, rows stored, failure and truncation."""
    return _finished(spark, root, "pulls", PULL_REPORT).drop("attempt")


def current_cursors(spark: SparkSession, root: str, first: DataFrame) -> DataFrame:
    """The cursor table after the last finished run, or ``first`` before any."""
    last = _last_commit(spark, root)
    return first if last is None else _cursor_table(root).read(spark, last.cursors)


def _cursor_table(root: str) -> KeyedTable:
    return KeyedTable(f"{root}/cursors", PULLER_STATE, "integration")


def _last_commit(spark: SparkSession, root: str) -> T.Row | None:
    return read_or_empty(spark, f"{root}/commits", COMMITS).orderBy(F.desc("run")).first()


def video_bounds(outcomes: DataFrame, states: DataFrame) -> DataFrame:
    """(pull_id, min_date) of video pulls that did not fail: their integration's cursor when they started.

    That is the start of the last successful pull before them, else the stored cursor, else
    midnight starting the day before.
    """
    success = F.when(~F.col("failed"), F.col("started_at"))
    ordered = running_aggregates(
        outcomes, ["integration"], ["started_at", "pull_id"], [Running("previous_at", "last", success, inclusive=False)]
    )
    stored_at = cursors(states).select("integration", "last_processed_at")
    yesterday = F.date_sub(F.to_date("started_at"), 1).cast("timestamp")
    return (
        ordered.where((F.col("kind") == "video") & ~F.col("failed"))
        .join(stored_at, "integration", "left")
        .select("pull_id", F.coalesce("previous_at", "last_processed_at", yesterday).alias("min_date"))
    )


def pulled_items(news_flags: DataFrame, listed: DataFrame, outcomes: DataFrame, states: DataFrame) -> DataFrame:
    """Lake rows of all pulls with their pull_id; a failed video pull gives none, a failed news pull keeps its own."""
    dates = outcomes.select("pull_id", F.to_date("started_at").alias("pull_date"))
    videos = ing.videos_since(listed, video_bounds(outcomes, states)).join(dates, "pull_id")
    return ing.news_rows_by_pull(news_flags, outcomes).unionByName(
        ing.video_rows(videos, F.col("pull_date"), keep=("pull_id",))
    )


def run_pulls(spark: SparkSession, pages: DataFrame, first_cursors: DataFrame, root: str) -> bool:
    """Handle the pulls of ``pages`` that no finished run has; False if there are none.

    ``first_cursors`` counts before the first run only. Each pull must have landed whole.
    """
    last = _last_commit(spark, root)
    pages = pages.join(pull_reports(spark, root).select("pull_id"), "pull_id", "left_anti")
    if pages.isEmpty():
        return False
    states = current_cursors(spark, root, first_cursors)
    attempt = F.lit(f"run-{uuid.uuid4().hex}").alias("attempt")

    news_flags, listed = ing.parse_once(pages)
    outcomes = stored(ing.pull_outcomes(pages, news_flags, listed), "pull-outcomes")

    items = stored(pulled_items(news_flags, listed, outcomes, states).select("pull_id", *LAKE_COLUMNS, attempt), "pull-items")
    append_to_folders(items, f"{root}/lake", PARTITION_COLUMNS)

    counts = items.groupBy("pull_id").agg(F.count(F.lit(1)).alias("stored"))
    report = outcomes.join(counts, "pull_id", "left").fillna(0, ["stored"]).withColumn("attempt", attempt)
    report.select(*PULL_REPORT.names).write.mode("append").parquet(f"{root}/pulls")

    provider = F.when(F.col("kind") == "news", "news_api").otherwise("youtube")
    moved = outcomes.where(~F.col("failed")).groupBy("integration").agg(
        F.max(F.struct("started_at", "pull_id", provider.alias("type"))).alias("pull")
    )
    updates = moved.select("integration", cursor_json(F.col("pull.type"), F.col("pull.started_at")).alias("value"))
    table = _cursor_table(root)
    before = table.create(first_cursors) if last is None else last.cursors
    after = table.change(updates, lambda rows: upsert_cursors(rows, updates), before)

    run = 1 if last is None else last.run + 1
    commit = spark.range(1).select(F.lit(run).cast("long").alias("run"), F.lit(after).alias("cursors"), attempt)
    commit.coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return True


def run_new_files(spark: SparkSession, landed: str, first_cursors: DataFrame, root: str) -> None:
    """Handle the pulls in those files of a folder (or glob) of landed pages that no earlier call has read.

    All new files form one run, so each pull must have landed whole by then. A run that broke off
    reads its files again.
    """
    run_batches(file_stream(spark, landed, LANDED_PAGE), root, lambda pages, _: run_pulls(spark, pages, first_cursors, root))

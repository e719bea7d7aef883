"""Recommendation jobs over a data folder holding the lake and catalog tables.

Each function takes a Spark session and the folder of the tables and returns
the job's result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import coverage
from feedlake.operators import recommend as rec
from feedlake.operators import store as st
from feedlake.session import fresh_dir
from feedlake.sources.lake import compact_lake, read_lake, read_whole_lake, write_lake
from feedlake.sources.lake import lake_partition_stats as lake_stats
from feedlake.sources.reports import read_run_report, write_run_report
from feedlake.sources.tables import read_table, table_path
from feedlake.streaming.recommend_job import BATCH_COUNTS, RecommendationStore, run_incremental
from feedlake import schemas

DAY = dt.date(2024, 1, 15)
RUN_ID = "run-1"

# The five oldest distinct items per integration for one pull date.
FIVE_OLDEST_ITEMS_SQL = """
WITH day AS (
  SELECT DISTINCT * FROM content_item WHERE pulled_date = DATE '2024-01-15'
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY integration
      ORDER BY date_trunc('second', published_at) ASC NULLS FIRST, url ASC NULLS FIRST,
               title ASC NULLS FIRST, topic ASC NULLS FIRST, description ASC NULLS FIRST,
               content_type ASC NULLS FIRST, published_at ASC NULLS FIRST) AS rank
  FROM day
)
SELECT integration, CAST(rank AS INTEGER) AS rank, topic, title, coalesce(description, '') AS description,
       url, pulled_date AS for_date, content_type
FROM ranked WHERE rank <= 5
"""

ITEMS_PULLED_ON_DAY_SQL = "SELECT * FROM content_item WHERE pulled_date = DATE '2024-01-15'"

DISTINCT_ITEMS_SQL = "SELECT DISTINCT * FROM content_item"

WHOLE_LAKE_SQL = "SELECT * FROM content_item"

# Picks whose integration and owner both exist, with the owner attached.
OWNED_PICKS_SQL = f"""
WITH picks AS ({FIVE_OLDEST_ITEMS_SQL})
SELECT f.subscriber AS owner, p.integration, p.rank, p.topic, p.title, p.description, p.url, p.for_date, p.content_type
FROM picks p JOIN feed_integration f ON f.id = p.integration
WHERE f.subscriber IN (SELECT id FROM subscriber)
"""

# Inserted rows per picked integration; zero without an owner.
INSERTED_PER_INTEGRATION_SQL = f"""
WITH picks AS ({FIVE_OLDEST_ITEMS_SQL}), owned AS ({OWNED_PICKS_SQL})
SELECT p.integration, DATE '2024-01-15' AS date,
       CAST(count(o.rank) AS BIGINT) AS inserted
FROM (SELECT DISTINCT integration FROM picks) p
LEFT JOIN owned o ON o.integration = p.integration
GROUP BY p.integration
"""

REPORTED_RESULTS_SQL = f"""
SELECT 'run-1' AS run_id, integration, date, inserted FROM ({INSERTED_PER_INTEGRATION_SQL})
"""

# One header per owner, integration and date over the picks of two days.
HEADER_KEYS_SQL = """
WITH day AS (
  SELECT DISTINCT * FROM content_item WHERE pulled_date IN (DATE '2024-01-14', DATE '2024-01-15')
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY pulled_date, integration
      ORDER BY date_trunc('second', published_at) ASC NULLS FIRST, url ASC NULLS FIRST,
               title ASC NULLS FIRST, topic ASC NULLS FIRST, description ASC NULLS FIRST,
               content_type ASC NULLS FIRST, published_at ASC NULLS FIRST) AS rank
  FROM day
)
SELECT DISTINCT f.subscriber AS owner, r.integration, r.pulled_date AS for_date
FROM ranked r JOIN feed_integration f ON f.id = r.integration
WHERE r.rank <= 5 AND f.subscriber IN (SELECT id FROM subscriber)
"""

DOUBLE_APPEND_SQL = f"""
WITH owned AS ({OWNED_PICKS_SQL})
SELECT CAST(r.run AS INTEGER) AS run, owner, integration, for_date, rank, topic, title, description, url, content_type
FROM owned, (VALUES (1), (2)) r(run)
"""

STORED_BY_RUN_SQL = f"""
SELECT owner, integration, for_date, rank, topic, title, description, url, content_type FROM ({OWNED_PICKS_SQL})
"""

BATCH_COUNTS_SQL = f"""
SELECT CAST(0 AS BIGINT) AS batch_id, (SELECT count(*) FROM content_item) AS input_rows,
       (SELECT count(*) FROM ({FIVE_OLDEST_ITEMS_SQL})) AS recommendations
"""

EVERY_DAY_PICKS_SQL = """
WITH d AS (SELECT DISTINCT * FROM content_item), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY pulled_date, integration
      ORDER BY date_trunc('second', published_at) ASC NULLS FIRST, url ASC NULLS FIRST,
               title ASC NULLS FIRST, topic ASC NULLS FIRST, description ASC NULLS FIRST,
               content_type ASC NULLS FIRST, published_at ASC NULLS FIRST) AS rank
  FROM d
)
SELECT pulled_date AS for_date, integration, CAST(rank AS INTEGER) AS rank, topic, title,
       coalesce(description, '') AS description, url, content_type
FROM ranked WHERE rank <= 5
"""


def lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lake(spark, table_path(data_dir, "content_item"))


def recommend_for_date(spark: SparkSession, data_dir: str, date: dt.date = DAY) -> DataFrame:
    """The five oldest distinct items of each integration pulled on the day."""
    return rec.recommend(lake(spark, data_dir), date)


def items_for_date(spark: SparkSession, data_dir: str, date: dt.date = DAY) -> DataFrame:
    """Every lake row pulled on the day, repeats kept."""
    return rec.for_date(lake(spark, data_dir), date)


def dedupe_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lake rows over all eight columns."""
    return rec.dedupe(lake(spark, data_dir))


def items_with_owner(spark: SparkSession, data_dir: str, date: dt.date = DAY) -> DataFrame:
    """The day's picks with their owner; picks without an existing owner are dropped."""
    picks = rec.recommend(lake(spark, data_dir), date)
    owned = st.with_owner(picks, read_table(spark, data_dir, "feed_integration"), read_table(spark, data_dir, "subscriber"))
    return owned.select("owner", *rec.PICK_COLUMNS)


def _owned_picks(spark: SparkSession, data_dir: str, date) -> DataFrame:
    picks = rec.recommend(lake(spark, data_dir), date)
    return st.with_owner(picks, read_table(spark, data_dir, "feed_integration"), read_table(spark, data_dir, "subscriber"))


def ensure_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headers after applying the picks of the 14th, the 15th and the 15th again.

    Each application writes the next header snapshot to a fresh folder, so no
    path is overwritten while it is read.
    """
    headers = spark.createDataFrame([], schemas.HEADER)
    root = fresh_dir(spark, "headers")
    for step, date in enumerate([dt.date(2024, 1, 14), DAY, DAY]):
        path = f"{root}/v{step}"
        st.ensure_headers(headers, _owned_picks(spark, data_dir, date)).write.parquet(path)
        headers = spark.read.schema(schemas.HEADER).parquet(path)
    return headers


def append_recommendation_items(spark: SparkSession, data_dir: str, date: dt.date = DAY) -> DataFrame:
    """The day's owned picks applied in two runs: each pick stored twice under one header."""
    root = fresh_dir(spark, "append")
    headers = spark.createDataFrame([], schemas.HEADER)
    for run in (1, 2):
        owned = _owned_picks(spark, data_dir, date)
        st.ensure_headers(headers, owned).write.parquet(f"{root}/headers/v{run}")
        headers = spark.read.schema(schemas.HEADER).parquet(f"{root}/headers/v{run}")
        st.append_items(owned, headers).write.parquet(f"{root}/items/run={run}")
    items = spark.read.parquet(f"{root}/items")
    return items.join(headers.withColumnRenamed("id", "recommendation"), "recommendation").select(
        F.col("run").cast("int").alias("run"),
        "owner",
        "integration",
        "for_date",
        "rank",
        "topic",
        "title",
        "description",
        "url",
        "content_type",
    )


def processing_results(spark: SparkSession, data_dir: str, date: dt.date = DAY) -> DataFrame:
    """Rows inserted per picked integration for the day; zero without an owner."""
    picks = rec.recommend(lake(spark, data_dir), date)
    owned = st.with_owner(picks, read_table(spark, data_dir, "feed_integration"), read_table(spark, data_dir, "subscriber"))
    return st.processing_results(picks, owned, date)


def run_report_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the day's results as the report of run-1, then read run-1 and the absent run-2."""
    root = fresh_dir(spark, "reports")
    write_run_report(processing_results(spark, data_dir), root, RUN_ID)
    return read_run_report(spark, root, RUN_ID).unionByName(read_run_report(spark, root, "run-2"))


def batch_counts(spark: SparkSession, data_dir: str, date: dt.date = DAY) -> DataFrame:
    """Input rows and recommendations of the lake read as one batch, counted during the write."""
    seen, picked = Observation("input"), Observation("picks")
    items = lake(spark, data_dir).observe(seen, F.count(F.lit(1)).alias("rows"))
    path = fresh_dir(spark, "picks")
    rec.recommend(items, date).observe(picked, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return spark.createDataFrame([(0, seen.get["rows"], picked.get["rows"])], BATCH_COUNTS)


def recommendation_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily picks of every pull date in the lake, in one job."""
    return rec.recommend_all_dates(lake(spark, data_dir))


# What the lake and the daily picks hold for each topic.
TOPIC_COVERAGE_SQL = f"""
WITH held AS (
  SELECT topic, count(*) AS items, count(DISTINCT pulled_date) AS pull_days, max(published_at) AS last_published
  FROM (SELECT DISTINCT * FROM content_item) GROUP BY topic
), picks AS (
  SELECT topic, count(*) AS picked, max(for_date) AS last_picked FROM ({EVERY_DAY_PICKS_SQL})
  WHERE integration IN (SELECT id FROM feed_integration) GROUP BY topic
)
SELECT t.id AS topic_id, t.owner, coalesce(items, 0) AS items, coalesce(pull_days, 0) AS pull_days, last_published,
       coalesce(picked, 0) AS picked, last_picked
FROM feed_topic t LEFT JOIN held ON held.topic = t.id LEFT JOIN picks ON picks.topic = t.id
"""


def topic_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per followed topic, what the lake holds and how often a daily pick took it."""
    return coverage.topic_coverage(
        read_table(spark, data_dir, "feed_topic"), lake(spark, data_dir), read_table(spark, data_dir, "feed_integration")
    )


def lake_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake as stored, with typed partition columns; nothing filtered or deduplicated."""
    return lake(spark, data_dir)


def lake_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows up to the 15th form the lake; later rows are appended once; the whole lake is read back."""
    root = fresh_dir(spark, "lake")
    items = lake(spark, data_dir)
    cut = F.lit("2024-01-16").cast("date")
    write_lake(items.where(F.col("pulled_date") < cut), root)
    write_lake(items.where(~(F.col("pulled_date") < cut)), root)
    return read_whole_lake(spark, root)


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored lake rewritten into large files at a fresh location; rows unchanged."""
    return compact_lake(spark, table_path(data_dir, "content_item"), fresh_dir(spark, "lake-compacted"))


def lake_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, files and bytes of each partition of the stored lake."""
    return lake_stats(spark, table_path(data_dir, "content_item"))


def run_store(spark: SparkSession, data_dir: str, date=DAY, run_id: str = RUN_ID) -> RecommendationStore:
    """Run the incremental job over the lake into a fresh store and checkpoint."""
    root = fresh_dir(spark, "recommendations")
    return run_incremental(
        spark,
        table_path(data_dir, "content_item"),
        read_table(spark, data_dir, "feed_integration"),
        read_table(spark, data_dir, "subscriber"),
        store_root=f"{root}/store",
        checkpoint=f"{root}/checkpoint",
        date=date,
        run_id=run_id,
        timeout_seconds=None,
    )


def recommend_run(spark: SparkSession, data_dir: str, date: dt.date = DAY, run_id: str = RUN_ID) -> DataFrame:
    """The incremental job for the day: the items it stored, with owner, date and rank."""
    store = run_store(spark, data_dir, date, run_id)
    return store.stored_items(spark).select(
        "owner", "integration", "for_date", "rank", "topic", "title", "description", "url", "content_type"
    )

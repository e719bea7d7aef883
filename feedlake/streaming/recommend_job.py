"""The incremental recommendation job.

Unseen lake files are read as a stream. Each micro-batch picks five items per
integration for the job's date, creates or reuses the owners' headers, appends
the items and writes a per-integration JSON report. Every write of a batch goes
to a folder keyed by the stream's id, which its checkpoint keeps, and the batch
id. It is an overwrite, so a retried batch replaces its own output and adds
nothing, while several checkpoints can share one store.

Layout below ``store``::

    headers/for_date=D/stream=S/batch=N/   header rows created by batch N of stream S
    items/for_date=D/stream=S/batch=N/     item rows stored by it
    feeds/for_date=D/                      feed views of the day, for whoever delivers them
    counts/stream=S/batch=N/               its input rows and recommendations
    reports/<run_id>/stream=S/batch=N/*.json

A batch and a delivery read the folders of their own date only.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import threading

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import schemas
from feedlake.operators import digest
from feedlake.operators import recommend as rec
from feedlake.operators import store as st
from feedlake.sources.lake import read_lake
from feedlake.sources.reports import read_run_report, write_run_report
from feedlake.sources.tables import read_or_empty

BATCH_KEY = [T.StructField("stream", T.StringType()), T.StructField("batch", T.LongType())]
BATCHED_HEADER = T.StructType(schemas.HEADER.fields + BATCH_KEY)
BATCHED_ITEM = T.StructType([*schemas.ITEM.fields, schemas.HEADER["for_date"], *BATCH_KEY])
FEED_VIEW = T.StructType([schemas.HEADER["owner"], *schemas.FEED.fields, schemas.HEADER["for_date"]])
BATCH_COUNTS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("input_rows", T.LongType()),
        T.StructField("recommendations", T.LongType()),
    ]
)


@dataclasses.dataclass(frozen=True)
class RecommendationStore:
    """Paths of the stored headers, items, batch counts and run reports.

    ``finished`` tells whether the run that returned the store processed every file.
    """

    root: str
    finished: bool = True

    @property
    def headers_path(self) -> str:
        return f"{self.root}/headers"

    @property
    def items_path(self) -> str:
        return f"{self.root}/items"

    @property
    def counts_path(self) -> str:
        return f"{self.root}/counts"

    @property
    def reports_path(self) -> str:
        return f"{self.root}/reports"

    @property
    def feeds_path(self) -> str:
        return f"{self.root}/feeds"

    def headers(self, spark: SparkSession, date: dt.date | str | None = None) -> DataFrame:
        """Headers of one date, or of all."""
        return _of_date(read_or_empty(spark, self.headers_path, BATCHED_HEADER), date)

    def items(self, spark: SparkSession, date: dt.date | str | None = None) -> DataFrame:
        """Items stored under the headers of one date, or of all."""
        return _of_date(read_or_empty(spark, self.items_path, BATCHED_ITEM), date).drop("for_date")

    def feeds(self, spark: SparkSession, date: dt.date | str | None = None) -> DataFrame:
        """Feed views of one date, or of all, as they were last refreshed."""
        views = _of_date(read_or_empty(spark, self.feeds_path, FEED_VIEW), date)
        return views.select("owner", "integration", "type", "for_date", "items")

    def refresh_feeds(self, spark: SparkSession, integrations: DataFrame, date: dt.date | str) -> None:
        """Rewrite the feed views of one date from its headers and items; those of other dates stay."""
        views = digest.feed_views(self.headers(spark, date), self.items(spark, date), integrations)
        views.drop("for_date").write.mode("overwrite").parquet(f"{self.feeds_path}/for_date={date}")

    def counts(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.counts_path, BATCH_COUNTS)

    def report(self, spark: SparkSession, run_id: str) -> DataFrame:
        return read_run_report(spark, self.reports_path, run_id)

    def stored_items(self, spark: SparkSession) -> DataFrame:
        """Items with their header's owner, integration and date."""
        headers = self.headers(spark).select(F.col("id").alias("recommendation"), *st.HEADER_KEY)
        return self.items(spark).join(headers, "recommendation", "inner")


def _of_date(rows: DataFrame, date: dt.date | str | None) -> DataFrame:
    return rows if date is None else rows.where(F.col("for_date") == F.lit(str(date)).cast("date"))


def process_batch(
    batch: DataFrame,
    batch_id: int,
    stream_id: str,
    store: RecommendationStore,
    integrations: DataFrame,
    subscribers: DataFrame,
    date: dt.date | str,
    run_id: str,
    k: int = 5,
) -> None:
    """Pick, store and report one batch; an overwrite per batch folder makes retries harmless."""
    spark = batch.sparkSession
    # Both counts ride along the one write of the picks: no extra pass.
    seen = Observation(f"input_{batch_id}")
    picked = Observation(f"picks_{batch_id}")
    observed = batch.observe(seen, F.count(F.lit(1)).alias("rows"))
    part = f"stream={stream_id}/batch={batch_id}"
    picks_path = f"{store.root}/picks/{part}"
    rec.recommend(observed, date, k).observe(picked, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
        picks_path
    )
    input_rows = seen.get.get("rows", 0)
    recommendations = picked.get.get("rows", 0)
    picks = spark.read.parquet(picks_path)

    owned = st.with_owner(picks, integrations, subscribers)
    day = f"for_date={date}/{part}"
    earlier = store.headers(spark, date).where((F.col("stream") != stream_id) | (F.col("batch") < batch_id))
    created = st.new_headers(earlier, owned)
    created.drop("for_date").write.mode("overwrite").parquet(f"{store.headers_path}/{day}")
    added = spark.read.schema(schemas.HEADER).option("basePath", store.headers_path).parquet(f"{store.headers_path}/{day}")
    headers = earlier.unionByName(added, allowMissingColumns=True).select(*schemas.HEADER.fieldNames())
    items = st.append_items(owned, headers)
    items.write.mode("overwrite").parquet(f"{store.items_path}/{day}")

    stored = spark.read.parquet(f"{store.items_path}/{day}").join(
        headers.select(F.col("id").alias("recommendation"), "integration"), "recommendation"
    )
    write_run_report(st.processing_results(picks, stored, date), store.reports_path, run_id, part)
    spark.createDataFrame([(int(batch_id), int(input_rows), int(recommendations))], BATCH_COUNTS).coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{store.counts_path}/{part}")


def run_incremental(
    spark: SparkSession,
    lake_path: str,
    integrations: DataFrame,
    subscribers: DataFrame,
    store_root: str,
    checkpoint: str,
    date: dt.date | str,
    run_id: str,
    timeout_seconds: float | None = 300.0,
    k: int = 5,
    max_files_per_trigger: int | None = None,
) -> RecommendationStore:
    """Process every unseen lake file, then stop; stop early when the time limit is reached.

    Without a limit the run always finishes. The returned store's ``finished`` is false if
    files are left, which a next run with the same checkpoint takes up.
    """
    store = RecommendationStore(store_root.rstrip("/"))
    stream = read_lake(spark, lake_path, streaming=True, max_files_per_trigger=max_files_per_trigger)
    started, stream_id = threading.Event(), []

    def process(batch: DataFrame, batch_id: int) -> None:
        started.wait()
        process_batch(batch, batch_id, stream_id[0], store, integrations, subscribers, date, run_id, k)

    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    stream_id.append(str(query.id))
    started.set()
    finished = query.awaitTermination(timeout_seconds) is not False
    if not finished:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return dataclasses.replace(store, finished=finished)

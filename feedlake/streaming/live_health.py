"""Live health of deployed services, checked as deploys and traffic samples arrive in any order.

Deploys and samples are read as one stream and joined as they come: a batch's deploys meet every
failing sample so far, and its failing samples meet every earlier deploy. So a deploy that lands
after its samples is checked like any other, however late it is. Passing samples decide nothing
and are not kept.

Both sides are kept in buckets of neighbouring rollout ids, and a batch reads the buckets of its own
rollouts only. Of a service's failures the earliest counts; it is stored when it is new or earlier
than the one known. A batch that is run again replaces its own output.

Layout below ``store``::

    checkpoint/             the stream's progress
    deploys/, failing/      both sides by rollout bucket, in segments
    failures/batch=N/       first failures that batch N found
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.operators import rollouts as ro
from feedlake.schemas import ROLLOUT_SERVICE, TRAFFIC_SAMPLE
from feedlake.streaming.segments import file_stream, fold, neighbour_bucket, read_batches, read_segments, run_batches, segments, write_segment

#: Neighbouring rollout ids that share a bucket.
BUCKET_ROLLOUTS = 1024

SAMPLE = T.StructType().add("ts", "timestamp").add("aspect_pos", "integer").add("message", "string")
FAILURE = T.StructType().add("rollout_id", "long").add("position", "integer").add("service_id", "string").add("first", SAMPLE)
SERVICE = ["rollout_id", "position"]
DEPLOY = T.StructType([ROLLOUT_SERVICE[c] for c in ("rollout_id", "position", "service_id", "deployed_at")])
FAILING = T.StructType([ROLLOUT_SERVICE["rollout_id"], ROLLOUT_SERVICE["service_id"], *SAMPLE.fields])
SIDES = {"deploys": DEPLOY, "failing": FAILING}


def _found(spark: SparkSession, store: str, batch_id: int, period: int) -> DataFrame:
    """First failures among the pairs of a deploy and a sample of which this batch brought at least one."""
    new = {side: read_segments(spark, f"{store}/{side}", schema, [(1, batch_id)]) for side, schema in SIDES.items()}
    touched = new["deploys"].select("bucket").union(new["failing"].select("bucket")).distinct()
    buckets = [row.bucket for row in touched.collect()]
    old = {side: rows.limit(0) for side, rows in new.items()}
    if batch_id > 0:
        parts = segments(batch_id - 1)
        old = {
            side: read_segments(spark, f"{store}/{side}", schema, parts).where(F.col("bucket").isin(buckets))
            for side, schema in SIDES.items()
        }
    failing = old["failing"].unionByName(new["failing"]).drop("bucket")
    late_deploys = ro.first_in_period(new["deploys"], failing, period)
    late_samples = ro.first_in_period(old["deploys"], new["failing"].drop("bucket"), period)
    return late_deploys.unionByName(late_samples).groupBy(*SERVICE, "service_id").agg(F.min("first").alias("first"))


def take_batch(spark: SparkSession, store: str, batch: DataFrame, batch_id: int, period: int) -> None:
    """Keep a batch's deploys and failing samples, and store the first failures that they add."""
    rows = {
        "deploys": batch.where("deploys is not null").select("deploys.*").select(*DEPLOY.names),
        "failing": ro.failing_samples(batch.where("samples is not null").select("samples.*")),
    }
    bucket = neighbour_bucket("rollout_id", BUCKET_ROLLOUTS)
    for side in SIDES:
        write_segment(rows[side].where("rollout_id is not null").withColumn("bucket", bucket), f"{store}/{side}", 1, batch_id)

    known = read_batches(spark, f"{store}/failures", FAILURE).where(F.col("batch") < batch_id)
    known = known.groupBy(*SERVICE).agg(F.min("first").alias("known"))
    news = _found(spark, store, batch_id, period).join(known, SERVICE, "left")
    news = news.where(F.col("known").isNull() | (F.col("first") < F.col("known")))
    news.select(*FAILURE.names).write.mode("overwrite").parquet(f"{store}/failures/batch={batch_id}")
    for side, schema in SIDES.items():
        fold(spark, f"{store}/{side}", schema, batch_id, lambda kept: kept.distinct())


def run_live_health(
    spark: SparkSession, deploys: str, samples: str, store: str,
    max_files_per_trigger: int | None = None, period: int = ro.MONITORING_SECONDS,
) -> None:
    """Check every unseen file of deploys and of traffic samples (folders or globs), then stop."""
    sources = {"deploys": (deploys, ROLLOUT_SERVICE), "samples": (samples, TRAFFIC_SAMPLE)}
    left, right = (
        file_stream(spark, source, schema, max_files_per_trigger).select(F.struct("*").alias(name))
        for name, (source, schema) in sources.items()
    )
    both = left.unionByName(right, allowMissingColumns=True)
    run_batches(both, store, lambda batch, batch_id: take_batch(spark, store, batch, batch_id, period))


def live_failures(spark: SparkSession, store: str) -> DataFrame:
    """The first failure of every failing service so far."""
    first = read_batches(spark, f"{store}/failures", FAILURE).groupBy(*SERVICE).agg(F.min(F.struct("first", "service_id")).alias("f"))
    return first.select(*SERVICE, "f.service_id", F.col("f.first.ts").alias("failed_at"), "f.first.message")

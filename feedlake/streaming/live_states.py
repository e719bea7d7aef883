"""Live order and application states, maintained over their event streams.

The store is a table of events and one of states, both kept by key bucket (a hash of the key). A
micro-batch adds its events, and then computes anew the states of its own keys and of those that
still wait for a deadline, from their events in their buckets, by the same operators as in the batch
jobs. A deadline lies at most ``longest_wait`` after an event of its key, so a key that has been
quiet for longer stays as it is. The keys that wait are a small table of their own: no batch looks
through all keys ever seen.

An event counts however late it arrives, and one that arrives again changes nothing. No key's
history has to fit into one task. A batch that is run again replaces its own output.

Layout below ``store``::

    checkpoint/                         the stream's progress
    keys/batch=N/                       keys that batch N computed anew, with their last event time
    events/size=S/start=N/bucket=B/     events of S batches from batch N on
    states/size=S/start=N/bucket=B/     states computed after them; the latest of each key counts
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import schemas
from feedlake.functions.columns import plus_seconds, ts_literal
from feedlake.operators import lifecycles as lc
from feedlake.streaming.segments import BATCH, BUCKET, file_stream, fold, read_batches, read_segments, run_batches, segments, write_segment



@dataclass(frozen=True)
class LiveLog:
    """An event log and how the states of its keys follow from it as of a time.

    A store keeps the number of ``buckets`` that it began with; one should hold far more keys than a batch.
    """

    key: str
    events: T.StructType
    states: Callable[[DataFrame, str], DataFrame]
    state: T.StructType
    longest_wait: int
    buckets: int = 16


ORDERS = LiveLog(
    key="order_id",
    events=schemas.ORDER_EVENT,
    states=lc.order_states,
    state=T.StructType()
    .add("order_id", "string")
    .add("status", "string")
    .add("final", "boolean")
    .add("seller", "string")
    .add("buyer", "string")
    .add("screenshot_url", "string")
    .add("amount", "decimal(38,18)")
    .add("currency", "string"),
    longest_wait=max(lc.ACCEPT_WAIT, lc.BUYER_WAIT, lc.SELLER_WAIT),
)

APPLICATIONS = LiveLog(
    key="application_id",
    events=schemas.APPLICATION_EVENT,
    states=lc.application_states,
    state=T.StructType()
    .add("application_id", "string")
    .add("step", "integer")
    .add("email", "string")
    .add("info", schemas.APPLICATION_EVENT["info"].dataType)
    .add("travel_history", T.ArrayType(schemas.APPLICATION_EVENT["record"].dataType))
    .add("documents", schemas.APPLICATION_EVENT["documents"].dataType)
    .add("paid", "boolean")
    .add("submission", schemas.APPLICATION_EVENT["submission"].dataType)
    .add("score", "integer")
    .add("approved", "boolean")
    .add("cancelled", "boolean")
    .add("cancel_reason", "string")
    .add("modified_at", "timestamp")
    .add("ended", "boolean"),
    longest_wait=max(lc.EMAIL_WAIT, lc.FORM_WAIT),
)


def latest_states(log: LiveLog, rows: DataFrame) -> DataFrame:
    """Of each key the state that the latest batch computed."""
    others = [c for c in rows.columns if c != log.key]
    return rows.groupBy(log.key).agg(F.max_by(F.struct(*others), "batch").alias("latest")).select(log.key, "latest.*")


def changed_keys(spark: SparkSession, log: LiveLog, store: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Keys of a batch and those that waited for a deadline before it: ``changed_key``, ``last_ts`` and ``bucket``."""
    schema = T.StructType([T.StructField("changed_key", T.StringType()), T.StructField("last_ts", T.TimestampType()), BUCKET])
    keys = batch.select(F.col(log.key).alias("changed_key"), F.col("ts").alias("last_ts"), "bucket")
    if batch_id > 0:
        before = spark.read.schema(schema).parquet(f"{store}/keys/batch={batch_id - 1}")
        now = before.agg(F.max("last_ts").cast("string")).first()[0]
        if now is not None:
            keys = keys.unionByName(before.where(plus_seconds("last_ts", log.longest_wait) > ts_literal(now)))
    path = f"{store}/keys/batch={batch_id}"
    keys.groupBy("changed_key", "bucket").agg(F.max("last_ts").alias("last_ts")).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def bucket_events(spark: SparkSession, log: LiveLog, store: str, keys: DataFrame, batch_id: int) -> DataFrame:
    """All events through a batch in the buckets of some keys."""
    buckets = [row.bucket for row in keys.select("bucket").distinct().collect()]
    parts = [*segments(batch_id - 1), (1, batch_id)]
    return read_segments(spark, f"{store}/events", log.events, parts).where(F.col("bucket").isin(buckets)).drop("bucket")


def update_states(spark: SparkSession, log: LiveLog, store: str, batch: DataFrame, batch_id: int) -> None:
    """Store a batch's events and the states that change with them."""
    bucket = F.pmod(F.xxhash64(log.key), F.lit(log.buckets)).cast("int")
    write_segment(batch.withColumn("bucket", bucket), f"{store}/events", 1, batch_id)
    keys = changed_keys(spark, log, store, read_segments(spark, f"{store}/events", log.events, [(1, batch_id)]), batch_id)
    # The key with the latest event always waits, so this is the latest time of all batches.
    now = keys.agg(F.max("last_ts").cast("string")).first()[0]
    if now is None:
        states = spark.createDataFrame([], log.state)
    else:
        same_key = F.col(log.key).eqNullSafe(F.col("changed_key"))
        states = log.states(bucket_events(spark, log, store, keys, batch_id).join(keys, same_key, "left_semi"), now)
    write_segment(states.withColumns({"batch": F.lit(batch_id).cast("long"), "bucket": bucket}), f"{store}/states", 1, batch_id)
    fold(spark, f"{store}/events", log.events, batch_id, lambda events: events)
    fold(spark, f"{store}/states", T.StructType([*log.state.fields, BATCH]), batch_id, lambda rows: latest_states(log, rows))


def run_live(spark: SparkSession, log: LiveLog, source: str, store: str, max_files_per_trigger: int | None = None) -> None:
    """Bring the store's states up to date with every unseen event file, then stop."""

    def process(batch: DataFrame, batch_id: int) -> None:
        update_states(spark, log, store, batch, batch_id)

    run_batches(file_stream(spark, source, log.events, max_files_per_trigger), store, process)


def live_states(spark: SparkSession, log: LiveLog, store: str) -> DataFrame:
    """The current state of every key, as of the latest event time seen."""
    batches = read_batches(spark, f"{store}/keys", T.StructType()).agg(F.max("batch")).first()[0]
    through = -1 if batches is None else batches
    if through < 0:
        return spark.createDataFrame([], log.state)
    rows = read_segments(spark, f"{store}/states", T.StructType([*log.state.fields, BATCH]), segments(through))
    return latest_states(log, rows).select(*log.state.fieldNames())

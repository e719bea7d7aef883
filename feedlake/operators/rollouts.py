"""Service rollouts: health verdicts of traffic samples, services and whole rollouts.

A rollout deploys its services in position order and watches each one for 30
seconds after its deploy. The first failing health sample of a service fails
the rollout: that service and every earlier one roll back, later ones are
never deployed.

Health rules (kept as the service manager applies them): the "error ratio"
check fails when fewer than 95 requests succeeded, whatever the total, and a
consumer check first fails on a lag above 1000 messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.columns import plus_seconds

MONITORING_SECONDS = 30
MAX_LAG = 1000
# The error rule fails when more than this many of 100 requests did not succeed.
ALLOWED_MISSING = 5

HTTP = "http"
CONSUMER = "kafka_consumer"
ERROR_RATIO = "Error ratio > 5%"
LAG_TOO_BIG = "Consumer lag too big"
# Names of the two checks as they appear in failure messages.
CHECK_NAMES = {HTTP: "HTTP traffic check", CONSUMER: "Kafka consumer traffic check"}


def error_rule_fails(total: Column, errors: Column, mode: str = "successes") -> Column:
    """The error check. ``successes`` (default) fails when ``100 - (total - errors) > 5``;
    ``ratio`` fails when more than 5% of the total are errors."""
    if mode == "ratio":
        return errors * 100 > total * ALLOWED_MISSING
    return (F.lit(100) - (total - errors)) > ALLOWED_MISSING


def sample_error(type_col: Column, total: Column, errors: Column, lag: Column, mode: str = "successes") -> Column:
    """The error a sample fails with, or null when it passes; other types never fail."""
    return (
        F.when((type_col == CONSUMER) & F.coalesce(lag > MAX_LAG, F.lit(False)), F.lit(LAG_TOO_BIG))
        .when(type_col.isin(HTTP, CONSUMER) & error_rule_fails(total, errors, mode), F.lit(ERROR_RATIO))
    )


def _health(samples: DataFrame, kind: str, mode: str) -> DataFrame:
    error = sample_error(F.col("type"), F.col("total"), F.col("errors"), F.col("lag"), mode)
    return samples.where(F.col("type") == kind).select(
        "rollout_id", "service_id", "aspect_pos", "ts", error.isNotNull().alias("failed"), error.alias("error")
    )


def http_health(samples: DataFrame, mode: str = "successes") -> DataFrame:
    """Verdict of every HTTP sample; repeated samples are kept."""
    return _health(samples, HTTP, mode)


def consumer_health(samples: DataFrame, mode: str = "successes") -> DataFrame:
    """Verdict of every consumer sample: lag first, then the error rule."""
    return _health(samples, CONSUMER, mode)


def failing_samples(samples: DataFrame, mode: str = "successes") -> DataFrame:
    """Only the samples that fail, with the message the rollout reports for them.

    Filtering before the join to services keeps the join input to the failures.
    """
    error = sample_error(F.col("type"), F.col("total"), F.col("errors"), F.col("lag"), mode)
    check = F.when(F.col("type") == HTTP, CHECK_NAMES[HTTP]).otherwise(CHECK_NAMES[CONSUMER])
    return (
        samples.withColumn("error", error)
        .where(F.col("error").isNotNull())
        .select(
            "rollout_id",
            "service_id",
            "ts",
            "aspect_pos",
            F.format_string("%s failed for service=%s reason=%s", check, F.col("service_id"), F.col("error")).alias("message"),
        )
    )


def first_in_period(services: DataFrame, failing: DataFrame, period: int = MONITORING_SECONDS) -> DataFrame:
    """``first``, the first of the failing samples (by time, then aspect) in its monitoring period, of every service that has one."""
    return (
        services.select("rollout_id", "position", "service_id", "deployed_at")
        .join(failing, ["rollout_id", "service_id"])
        .where((F.col("ts") >= F.col("deployed_at")) & (F.col("ts") <= plus_seconds(F.col("deployed_at"), period)))
        .groupBy("rollout_id", "position", "service_id")
        .agg(F.min(F.struct("ts", "aspect_pos", "message")).alias("first"))
    )


def service_verdicts(services: DataFrame, samples: DataFrame, mode: str = "successes", period: int = MONITORING_SECONDS) -> DataFrame:
    """Per deployed service, the first failing sample (by time, then aspect) in its monitoring period."""
    svc = services.select("rollout_id", "position", "service_id", "deployed_at")
    first = first_in_period(services, failing_samples(samples, mode), period).select("rollout_id", "position", F.col("first").alias("f"))
    return svc.join(first, ["rollout_id", "position"], "left").select(
        "rollout_id",
        "position",
        "service_id",
        F.col("f").isNotNull().alias("failed"),
        F.col("f.ts").alias("failed_at"),
        F.col("f.message").alias("message"),
        "deployed_at",
    )


def rollout_outcomes(verdicts: DataFrame) -> DataFrame:
    """Final status of every service and the rollout's result.

    The first failing position is a per-rollout ``min`` (partially aggregated,
    so a large rollout is no hot spot), joined back to its services.
    """
    first_failure = verdicts.where("failed").groupBy("rollout_id").agg(
        F.min(F.struct("position", "message", "failed_at")).alias("ff")
    )
    v = verdicts.join(first_failure, "rollout_id", "left")
    failed = F.col("ff").isNotNull()
    status = (
        F.when(~failed, "Completed").when(F.col("position") <= F.col("ff.position"), "RollingBack").otherwise("Planned")
    )
    return v.select(
        "rollout_id",
        "position",
        "service_id",
        status.alias("status"),
        F.when(failed, "Failed").otherwise("Completed").alias("result"),
        F.when(failed & (F.col("position") == F.col("ff.position")), F.col("ff.message")).alias("message"),
        F.col("ff.failed_at").alias("failed_at"),
        "deployed_at",
    )


def rollback_list(outcomes: DataFrame) -> DataFrame:
    """Services to roll back per failed rollout, newest deploy first, with time in production."""
    rolling = outcomes.where(F.col("status") == "RollingBack")
    order = F.row_number().over(Window.partitionBy("rollout_id").orderBy(F.col("position").desc()))
    micros = F.unix_micros(F.col("failed_at")) - F.unix_micros(F.col("deployed_at"))
    return rolling.select(
        "rollout_id",
        order.cast(T.IntegerType()).alias("rollback_order"),
        "position",
        "service_id",
        F.floor(micros / F.lit(1_000_000)).cast(T.LongType()).alias("seconds_in_prod"),
    )


def service_failure_rates(verdicts: DataFrame) -> DataFrame:
    """Deploys, failed deploys and their share per service id."""
    return verdicts.groupBy("service_id").agg(
        F.count(F.lit(1)).alias("deploys"),
        F.count(F.when(F.col("failed"), 1)).alias("failures"),
    ).withColumn("rate", F.col("failures").cast(T.DoubleType()) / F.col("deploys").cast(T.DoubleType()))

"""Rollout health jobs over a data folder holding ``rollout_service`` and ``traffic_sample``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators import rollouts as ro
from feedlake.sources.tables import read_table

# Verdict of each HTTP sample under the successes rule.
HTTP_VERDICTS_SQL = """
SELECT rollout_id, service_id, aspect_pos, ts,
       100 - (total - errors) > 5 AS failed,
       CASE WHEN 100 - (total - errors) > 5 THEN 'Error ratio > 5%' END AS error
FROM traffic_sample WHERE type = 'http'
"""

# Verdict of each consumer sample: lag first, then the successes rule.
CONSUMER_VERDICTS_SQL = """
SELECT rollout_id, service_id, aspect_pos, ts,
       coalesce(lag > 1000, false) OR 100 - (total - errors) > 5 AS failed,
       CASE WHEN lag > 1000 THEN 'Consumer lag too big'
            WHEN 100 - (total - errors) > 5 THEN 'Error ratio > 5%' END AS error
FROM traffic_sample WHERE type = 'kafka_consumer'
"""

# First failing sample of every deployed service within 30 s of its deploy.
SERVICE_VERDICTS_SQL = """
WITH checked AS (
  SELECT *, CASE WHEN type = 'kafka_consumer' AND lag > 1000 THEN 'Consumer lag too big'
                 WHEN type IN ('http', 'kafka_consumer') AND 100 - (total - errors) > 5 THEN 'Error ratio > 5%' END AS error
  FROM traffic_sample
), hits AS (
  SELECT s.rollout_id, s.position, j.ts, j.aspect_pos,
         CASE WHEN j.type = 'http' THEN 'HTTP traffic check' ELSE 'Kafka consumer traffic check' END
           || ' failed for service=' || j.service_id || ' reason=' || j.error AS message,
         row_number() OVER (PARTITION BY s.rollout_id, s.position ORDER BY j.ts, j.aspect_pos, message) AS n
  FROM rollout_service s JOIN checked j
    ON j.rollout_id = s.rollout_id AND j.service_id = s.service_id
   AND j.ts >= s.deployed_at AND j.ts <= s.deployed_at + INTERVAL 30 SECOND
  WHERE j.error IS NOT NULL
)
SELECT s.rollout_id, s.position, s.service_id, h.rollout_id IS NOT NULL AS failed, h.ts AS failed_at, h.message
FROM rollout_service s LEFT JOIN hits h ON h.rollout_id = s.rollout_id AND h.position = s.position AND h.n = 1
"""

ROLLOUT_OUTCOMES_SQL = f"""
WITH v AS ({SERVICE_VERDICTS_SQL}),
ff AS (SELECT rollout_id, min(position) AS fp FROM v WHERE failed GROUP BY rollout_id)
SELECT v.rollout_id, v.position, v.service_id,
       CASE WHEN ff.fp IS NULL THEN 'Completed' WHEN v.position <= ff.fp THEN 'RollingBack' ELSE 'Planned' END AS status,
       CASE WHEN ff.fp IS NULL THEN 'Completed' ELSE 'Failed' END AS result,
       CASE WHEN v.position = ff.fp THEN v.message END AS message
FROM v LEFT JOIN ff ON ff.rollout_id = v.rollout_id
"""

ROLLBACK_LIST_SQL = f"""
WITH v AS ({SERVICE_VERDICTS_SQL}),
ff AS (SELECT rollout_id, arg_min(failed_at, position) AS at, min(position) AS fp FROM v WHERE failed GROUP BY rollout_id)
SELECT s.rollout_id,
       CAST(row_number() OVER (PARTITION BY s.rollout_id ORDER BY s.position DESC) AS INTEGER) AS rollback_order,
       s.position, s.service_id,
       CAST(floor((epoch_us(ff.at) - epoch_us(s.deployed_at)) / 1000000) AS BIGINT) AS seconds_in_prod
FROM rollout_service s JOIN ff ON ff.rollout_id = s.rollout_id AND s.position <= ff.fp
"""

SERVICE_FAILURE_RATES_SQL = f"""
WITH v AS ({SERVICE_VERDICTS_SQL})
SELECT service_id, count(*) AS deploys, count(*) FILTER (WHERE failed) AS failures,
       CAST(count(*) FILTER (WHERE failed) AS DOUBLE) / count(*) AS rate
FROM v GROUP BY service_id
"""

# Failing services only, as the streaming job reports them.
FAILING_SERVICES_SQL = f"""
WITH v AS ({SERVICE_VERDICTS_SQL})
SELECT rollout_id, position, service_id, failed_at, message FROM v WHERE failed
"""


def _tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "rollout_service"), read_table(spark, base, "traffic_sample")


def http_health(spark: SparkSession, base: str) -> DataFrame:
    """Verdict of every HTTP traffic sample."""
    return ro.http_health(read_table(spark, base, "traffic_sample"))


def consumer_health(spark: SparkSession, base: str) -> DataFrame:
    """Verdict of every message-consumer sample."""
    return ro.consumer_health(read_table(spark, base, "traffic_sample"))


def service_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """First failing check of every deployed service, if any."""
    services, samples = _tables(spark, base)
    return ro.service_verdicts(services, samples).drop("deployed_at")


def rollout_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Result of every rollout and final status of each of its services."""
    services, samples = _tables(spark, base)
    out = ro.rollout_outcomes(ro.service_verdicts(services, samples))
    return out.select("rollout_id", "position", "service_id", "status", "result", "message")


def rollback_list(spark: SparkSession, base: str) -> DataFrame:
    """Services to roll back per failed rollout, newest first."""
    services, samples = _tables(spark, base)
    return ro.rollback_list(ro.rollout_outcomes(ro.service_verdicts(services, samples)))


def service_failure_rates(spark: SparkSession, base: str) -> DataFrame:
    """How often each service's deploys failed their health checks."""
    services, samples = _tables(spark, base)
    return ro.service_failure_rates(ro.service_verdicts(services, samples))

import datetime as dt
import tempfile

from pyspark.sql import types as T

from feedlake.operators.rollouts import HTTP, MONITORING_SECONDS
from feedlake.schemas import ROLLOUT_SERVICE, TRAFFIC_SAMPLE
from feedlake.streaming import live_health


def test_rollout_ids_of_any_size(spark):
    """Made-up deploys with very large rollout ids, each with a failing sample."""
    store, at = tempfile.mkdtemp(prefix="run-", dir="/tmp"), dt.datetime(2024, 1, 3)
    schema = T.StructType().add("deploys", ROLLOUT_SERVICE).add("samples", TRAFFIC_SAMPLE)
    rollouts = [7, 10**13, 2**62]
    rows = [((rollout, 0, "shop", at, None), None) for rollout in rollouts]
    rows += [(None, (rollout, "shop", 0, HTTP, at, 100, 100, None)) for rollout in rollouts]
    live_health.take_batch(spark, store, spark.createDataFrame(rows, schema), 0, MONITORING_SECONDS)
    assert sorted(r.rollout_id for r in live_health.live_failures(spark, store).collect()) == rollouts

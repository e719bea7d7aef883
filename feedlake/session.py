"""Spark session settings and the shared working folder used by jobs that write.

Every job that materializes an intermediate table (a lake append, a store of
recommendations, an outbox) writes below the cluster's shared checkpoint folder,
so that a lost executor never loses data that a later stage needs.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job expects: UTC wall clock, adaptive execution that splits
# a hot key's join partition even when that costs an extra shuffle, and no web server.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
}


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let the session's Python workers import this package.

    The text operators and the application replay run Python on executors. A cluster deployment ships the package with ``--py-files`` or
    installs it on the executors; a local session gets a zip of the package once.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    archive = shutil.make_archive(
        os.path.join(out, "feedlake"), "zip", root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir)
    )
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "feedlake") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for one step only."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name it. Only a local session without one gets a fresh
    scratch folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, never used folder below the shared working folder."""
    return f"{work_root(spark)}/feedlake/{name}-{uuid.uuid4().hex}"

"""The content lake: Parquet partitioned by pull date, then integration.

Reads always pass the fixed schema, so a folder named ``integration=7`` still
gives a 64-bit integer and ``pulled_date=2024-01-15`` a date.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.schemas import LAKE, LAKE_COLUMNS
from feedlake.sources.tables import append_to_folders, read_folders

PARTITION_COLUMNS = ["pulled_date", "integration"]


def _split_file(path: str) -> tuple[str, str | None]:
    """A path ending in ``.parquet`` names one file: stream its folder through a glob filter."""
    if path.rstrip("/").endswith(".parquet"):
        return posixpath.dirname(path.rstrip("/")), posixpath.basename(path.rstrip("/"))
    return path, None


def read_lake(spark: SparkSession, path: str, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Scan the lake (a partitioned folder, or one Parquet file) with its fixed schema, for readers of some dates or integrations."""
    if not streaming:
        return read_folders(spark, path, LAKE).select(*LAKE_COLUMNS)
    folder, only = _split_file(path)
    reader = spark.readStream.schema(LAKE)
    if only is not None:
        reader = reader.option("pathGlobFilter", only)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select(*LAKE_COLUMNS)


def read_whole_lake(spark: SparkSession, path: str) -> DataFrame:
    """The same rows as ``read_lake``, for readers of all folders: it takes time in proportion to their number."""
    return read_folders(spark, path, LAKE, whole_by=PARTITION_COLUMNS).select(*LAKE_COLUMNS)


def write_lake(items: DataFrame, path: str, max_records_per_file: int | None = None) -> None:
    """Append items under ``pulled_date=D/integration=N`` folders, never touching earlier files."""
    options = {"maxRecordsPerFile": max_records_per_file} if max_records_per_file else {}
    append_to_folders(items.select(*LAKE_COLUMNS), path, PARTITION_COLUMNS, **options)


def compact_lake(spark: SparkSession, source: str, target: str, max_records_per_file: int | None = None) -> DataFrame:
    """Rewrite the lake at ``source`` into fewer, larger files at a fresh ``target``.

    Rows and their multiplicities are unchanged; the source is only read.
    """
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("compaction must write to a fresh location")
    write_lake(read_whole_lake(spark, source), target, max_records_per_file)
    return read_whole_lake(spark, target)


def lake_partition_stats(spark: SparkSession, path: str, small_file_bytes: int = 32 * 1024 * 1024) -> DataFrame:
    """Rows, files and bytes of every lake partition, flagging partitions worth compacting.

    A partition is a compaction candidate when it has more than one file and
    its files average under ``small_file_bytes``. File sizes come from the
    scan's file metadata; counts are aggregated per file first, then per
    partition.
    """
    scan = read_folders(spark, path, LAKE).select(
        *PARTITION_COLUMNS, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")
    )
    files = scan.groupBy(*PARTITION_COLUMNS, "file").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("bytes"))
    stats = files.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes")
    )
    return stats.withColumn(
        "compact", (F.col("files") > 1) & (F.col("bytes") / F.col("files") < F.lit(small_file_bytes))
    )

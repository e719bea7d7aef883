"""Readers for the catalog and log tables, always with their fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from feedlake import schemas
from feedlake.session import fresh_dir, session_settings


#: On a local disk, no checksum file is written beside each file; that would double the number of files.
LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def table_stream_path(base: str, name: str) -> str:
    """A glob naming exactly the table's Parquet file (or folder), as a file stream needs a pattern or folder."""
    return f"{base.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Full scan of one table stored as ``<base>/<name>.parquet``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def read_folders(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", whole_by: list[str] | None = None, **options
) -> DataFrame:
    """Read a table that may lie in very many folders.

    They are listed in a few tasks for each core; by default nearly every folder gets a task of its own.
    ``whole_by`` names the folders' columns for readers of all rows. Their values then come from each
    file's path, as Spark's own discovery takes time by the square of the number of folders; but
    a filter on these columns no longer spares reading the other folders.
    """
    tasks = str(4 * spark.sparkContext.defaultParallelism)
    with session_settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": tasks}):
        if whole_by is None:
            return spark.read.format(fmt).schema(schema).options(**options).load(path)
        rows = spark.read.format(fmt).schema(schema).options(recursiveFileLookup="true", **options).load(path)
    folders = "/" + "/".join(f"{name}=([^/]*)" for name in whole_by) + "/[^/]*$"
    value = {name: F.regexp_extract("_metadata.file_path", folders, i) for i, name in enumerate(whole_by, 1)}
    return rows.withColumns({name: F.coalesce(name, value[name].try_cast(schema[name].dataType)) for name in whole_by})


def read_or_empty(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", **options) -> DataFrame:
    """Read a folder with a fixed schema; a folder that does not exist yet reads as no rows."""
    try:
        return read_folders(spark, path, schema, fmt, **options)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once below the shared working folder, so that later steps don't recompute them."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_to_folders(df: DataFrame, path: str, columns: list[str], **options) -> None:
    """Append rows under a folder for each value of some columns, never touching earlier files.

    The rebalance hint lets adaptive execution split a folder with very many rows over several
    writers. Small folders take time by their number, not by their bytes, so they are dealt over
    all cores instead of being packed into few tasks by size.
    """
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 3 * spark.sparkContext.defaultParallelism)
    dealt = df.hint("rebalance", tasks, *columns)
    with session_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        dealt.write.mode("append").partitionBy(*columns).options(**LOCAL_FILES, **options).parquet(path)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a new version of a table into a folder that nobody reads yet."""
    df.write.mode("errorifexists").parquet(path)

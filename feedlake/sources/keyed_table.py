"""A table of which a change rewrites only the parts that hold changed keys.

Rows lie in a fixed number of buckets by the hash of their key. A version of the table is a list
of one folder for each bucket; the next version names new folders for the buckets that a change
touches and the same ones for all others. Versions are written last, as a single file, so a change
that broke off has altered nothing, and readers of an older version keep what they read.

Layout below ``path``::

    data/<change>/bucket=B/     rows that a change wrote
    versions/version=N/         bucket, change: where each bucket's rows lie (null: it has none)

A table has one writer at a time. Choose so many buckets that one is a few files at most.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.sources.tables import read_or_empty

PLACE = T.StructType().add("bucket", "integer").add("change", "string")


@dataclasses.dataclass(frozen=True)
class KeyedTable:
    path: str
    schema: T.StructType
    key: str
    buckets: int = 256

    def latest(self, spark: SparkSession) -> int | None:
        """The number of the last version; None before the first."""
        versions = read_or_empty(spark, f"{self.path}/versions", T.StructType([*PLACE.fields, T.StructField("version", T.IntegerType())]))
        return versions.agg(F.max("version")).first()[0]

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """All rows of a version, by default the last."""
        version = self.latest(spark) if version is None else version
        return self._rows(spark, self._places(spark, version))

    def create(self, rows: DataFrame) -> int:
        """Write the first version, with every row; returns its number."""
        return self._write(rows, dict.fromkeys(range(self.buckets)), list(range(self.buckets)), 1)

    def change(self, keys: DataFrame, merge: Callable[[DataFrame], DataFrame], version: int | None = None) -> int:
        """Write the version after ``version`` (by default the last) and return its number.

        ``keys`` has a column named like the table's key, with every key that the change adds,
        alters or deletes. ``merge`` gets all rows of their buckets and returns what these are to
        hold: the rows of other keys as they were, and no row of a key elsewhere, which is an error.
        """
        spark = keys.sparkSession
        version = self.latest(spark) if version is None else version
        places = self._places(spark, version)
        touched = sorted(row.bucket for row in keys.select(self._bucket().alias("bucket")).distinct().collect())
        before = self._rows(spark, {bucket: places[bucket] for bucket in touched})
        return self._write(merge(before), places, touched, version + 1)

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(F.col(self.key).cast(self.schema[self.key].dataType)), F.lit(self.buckets)).cast("int")

    def _places(self, spark: SparkSession, version: int) -> dict[int, str | None]:
        """The change that wrote each bucket; one row per bucket."""
        return {row.bucket: row.change for row in spark.read.schema(PLACE).parquet(f"{self.path}/versions/version={version}").collect()}

    def _rows(self, spark: SparkSession, places: dict[int, str | None]) -> DataFrame:
        paths = [f"{self.path}/data/{change}/bucket={bucket}" for bucket, change in places.items() if change]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def _write(self, rows: DataFrame, places: dict[int, str | None], touched: list[int], version: int) -> int:
        spark, change = rows.sparkSession, uuid.uuid4().hex
        astray = F.raise_error(F.lit(f"a row's {self.key} is not among the changed keys"))
        bucket = F.when(self._bucket().isin(touched), self._bucket()).otherwise(astray.cast("int"))
        data = f"{self.path}/data/{change}"
        placed = rows.select(*self.schema.names, bucket.alias("bucket"))
        placed.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(data)
        filled = read_or_empty(spark, data, T.StructType([*self.schema.fields, PLACE["bucket"]])).select("bucket").distinct()
        held = {row.bucket for row in filled.collect()}
        places = places | {bucket: change if bucket in held else None for bucket in touched}
        listed = spark.createDataFrame(sorted(places.items()), PLACE).coalesce(1)
        listed.write.mode("overwrite").parquet(f"{self.path}/versions/version={version}")
        return version

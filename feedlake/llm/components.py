"""Connected components of a link table, and stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.session import fresh_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, stored below the shared working folder: later steps don't recompute them."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, name: str, rows: int = 2_000_000) -> DataFrame:
    """The same narrow rows, stored, and marked for a broadcast join if there are at most `rows` of them.

    Joined with whole texts, that saves shuffling the texts; more rows are joined by a shuffle.
    """
    df = written(df, name)
    return F.broadcast(df) if df.count() <= rows else df


def _is_star_forest(links: DataFrame) -> bool:
    """Whether every child has one parent and no parent is a child."""
    children = links.groupBy(F.col("child").alias("node")).agg(F.count("*").alias("parents"), F.lit(0).cast("long").alias("roots"))
    roots = links.groupBy(F.col("parent").alias("node")).agg(F.lit(0).cast("long").alias("parents"), F.lit(1).cast("long").alias("roots"))
    roles = children.unionByName(roots).groupBy("node").agg(F.sum("parents").alias("parents"), F.max("roots").alias("roots"))
    return roles.where("parents > 1 or (parents = 1 and roots = 1)").isEmpty()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest node that each linked node can reach: columns node, component.

    Nodes without a link to another node have no row. Each round first hangs the larger
    neighbours of every node below its smallest neighbour, then does the same for the smaller
    ones; the number of rounds grows with the logarithm of the longest chain. Minima are
    aggregated before the shuffle, and a node with very many links is split by the skew join.
    """
    a, b = F.col(left), F.col(right)
    forest = written(
        links.where(a != b).select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).distinct(), "links"
    )
    while not _is_star_forest(forest):
        both = forest.unionByName(forest.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
        lowest = both.groupBy("child").agg(F.least(F.min("parent"), F.first("child")).alias("low"))
        large = (
            both.join(lowest, "child")
            .where("parent > child")
            .select(F.col("parent").alias("child"), F.col("low").alias("parent"))
            .distinct()
        )
        lowest = large.groupBy("child").agg(F.min("parent").alias("low"))
        small = large.join(lowest, "child").where("parent != low").select(F.col("parent").alias("child"), F.col("low").alias("parent"))
        forest = written(small.unionByName(lowest.select("child", F.col("low").alias("parent"))).distinct(), "links")
    roots = forest.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return forest.select(F.col("child").alias("node"), F.col("parent").alias("component")).unionByName(roots)

"""Turns raw documents into packed training sequences, stage by stage.

Each stage reads the Parquet that the one before it wrote, so a stage that fails can be run
again by itself. All but the last return documents in their own columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.components import broadcast_if_small
from feedlake.llm.ngram_join import ngram_jaccard_groups
from feedlake.llm.packing import pack_documents
from feedlake.llm.quality_rules import apply_quality_rules
from feedlake.llm.queries import SOURCE_WEIGHTS, table, vocabulary_file
from feedlake.llm.secret_scan import redact_secrets
from feedlake.llm.source_mix import mix_sources
from feedlake.session import fresh_dir


def _rows(docs: DataFrame) -> DataFrame:
    """Each document as one value ``row``, beside a hash of it: ids may be null or repeated, and equal rows share decisions."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return docs.select(F.struct(*columns).alias("row"), F.xxhash64(*columns, *(c.isNull() for c in columns)).alias("row_key"))


def _by_key(rows: DataFrame, *columns: str) -> DataFrame:
    """Some columns of the documents for an operator, with the row's key as doc_id."""
    return rows.select(F.col("row_key").alias("doc_id"), *(f"row.{c}" for c in columns))


def _decided(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """Rows joined with the decisions on them, one for each row_key."""
    return rows.join(broadcast_if_small(decisions, "decisions"), "row_key")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, repeated rows as often as they come.

    Documents without text or with few words fail them.
    """
    rows = _rows(docs)
    judged = rows.select(F.col("row.doc_id").alias("doc_id"), "row_key")
    labels = table(spark, sf_dir, "labels").join(judged, "doc_id").drop("doc_id").withColumnRenamed("row_key", "doc_id")
    verdicts = apply_quality_rules(_by_key(rows, "text", "lang"), labels)
    kept = verdicts.where("kept").select(F.col("doc_id").alias("row_key")).distinct()
    return _decided(rows, kept).select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: five-word shingles, similarity of 0.8 or more.

    The one with the smallest id stays, rather than one without an id; of equal rows one stays.
    """
    rows = _rows(docs)
    groups = ngram_jaccard_groups(_by_key(rows, "text"), width=5, percent=80)
    members = groups.groupBy(F.col("doc_id").alias("row_key"), "component_id").agg(F.count("*").alias("times"))
    members = members.join(rows.select("row_key", F.col("row.doc_id").alias("doc_id")).distinct(), "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "times"))
    kept = _decided(rows, members.groupBy("component_id").agg(first.alias("first")).select("first.row_key", "first.times"))
    once, repeated = kept.where("times = 1"), kept.where("times > 1").dropDuplicates(["row_key"])
    return once.unionByName(repeated).select("row.*")


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark; null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; a null source is one of its own. Equal rows are taken alike."""
    rows = _rows(docs)
    copies = mix_sources(_by_key(rows, "text", "source"), SOURCE_WEIGHTS).select(F.col("doc_id").alias("row_key"), "copies").distinct()
    taken = _decided(rows, copies).where("copies > 0")
    return taken.select("row", F.explode(F.expr("sequence(1, copies)"))).select("row.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of equal length and nearly equal cost; a null text is an end mark alone."""
    return pack_documents(docs, vocabulary_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder and returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

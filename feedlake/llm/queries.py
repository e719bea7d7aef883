"""Jobs of (spark, data folder) -> DataFrame over the stored documents, pages and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.exact_fill import pack_whole_documents
from feedlake.llm.lattice_dedup import link_vectors
from feedlake.llm.license_scan import scan_licenses
from feedlake.llm.ngram_join import ngram_jaccard_groups
from feedlake.llm.packing import pack_documents
from feedlake.llm.quality_rules import apply_quality_rules
from feedlake.llm.secret_scan import KINDS, find_secrets, listed
from feedlake.llm.source_mix import mix_sources
from feedlake.llm.tokenizer_alignment import align_tokenizers
from feedlake.llm.url_filter import UrlRule, filter_urls
from feedlake.llm.warc import archive_pages
from feedlake.session import fresh_dir

#: Hosts and paths that the crawl must leave out or may always take.
CRAWL_RULES = [
    UrlRule("net", "/", allow=False),
    UrlRule("example.net", "/en/", allow=True),
    UrlRule("example.com", "/de/", allow=False),
    UrlRule("org", "/fr/", allow=True),
]
#: Weights of the sources in turn.
SOURCE_WEIGHTS = [1, 2, 3]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file() -> str:
    """Ranks of the byte-level vocabulary in the folder of tokenizers that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def ngram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by three-word shingle sets with a similarity of 0.9 or more."""
    return ngram_jaccard_groups(table(spark, folder, "documents"), width=3, percent=90)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of each document under rules certified on the labelled documents."""
    judged = apply_quality_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*columns, F.concat_ws(",", "broken_rules").alias("broken_rules"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    found = scan_licenses(table(spark, folder, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    places = F.col("phrases.place")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "matches.label")).alias("labels"),
        "score",
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """What WARC archives of all pages hold, each payload once, written below the shared folder."""
    records = archive_pages(table(spark, folder, "pages"), fresh_dir(spark, "archives"))
    return records.select(F.col("record_key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in each document, and a digest of those of known forms."""
    found = find_secrets(table(spark, folder, "documents"))
    count = lambda rank: F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")
    known = F.filter("spans", lambda s: s["rank"] < KINDS.index("random"))
    return found.select(
        F.col("row.doc_id").cast("long").alias("doc_id"),
        *(count(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS[:3])),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(table(spark, folder, "documents"), vocabulary_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages a crawl may take, by rule or else by the look of their URL."""
    judged = filter_urls(table(spark, folder, "pages"), CRAWL_RULES)
    return judged.select("page_id", "host", "path", "rule", F.when(F.col("allow"), "allow").otherwise("block").alias("verdict"), "score")


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings of the same label, with a cosine of 0.93 or more."""
    return link_vectors(table(spark, folder, "embeddings"), cosine=0.93)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes of each document."""
    mixed = mix_sources(table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut each document, and how usual its pairings of their tokens are."""
    piece_model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_tokenizers(table(spark, folder, "documents"), vocabulary_file(), piece_model).documents.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_lone"
    )


def whole_document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in as few sequences of 1024 tokens as can be, with a checksum of each piece's ids."""
    pieces = pack_whole_documents(table(spark, folder, "documents"), vocabulary_file())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")

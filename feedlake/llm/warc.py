"""Writes web pages as WARC archives, reads them back and resolves revisits.

Only one record of equal payloads needs the payload itself: the others become revisit records
that name it. Which is which is decided from headers alone: digest, size and key.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.components import broadcast_if_small
from feedlake.session import ship_package

CRLF = "\r\n"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records in one file. A file also never holds more than one task's input.
FILE_RECORDS = 1000
#: A reading task unpacks this many bytes of payloads at a time, or one record if that is larger.
READ_BYTES = 16 << 20
#: Repeated payloads whose headers (about 60 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_HEADERS = 500_000
#: RFC 4648 digits, and those of base 32 as Spark's conv() writes it.
BASE32, CONV32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in base 32: each five of its 40 hexadecimal digits are four of the 32 digits."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), CONV32, BASE32)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """records (record_key, payload, payload_digest, payload_bytes, ...) with record_type and refers_to.

    Of the records with equal payloads, the one with the largest key that holds the payload is
    the response and the others revisit it. Rows that repeat that key are responses too. A
    record without payload whose original is not there stays a revisit of the one it named.
    Only headers are grouped, after partial aggregation; of them, those of repeated payloads are
    joined with the records, by broadcast as long as they are few.
    """
    same = ["payload_digest", "payload_bytes"]
    held = F.max(F.when(F.col("payload").isNotNull(), F.col("record_key"))).alias("original")
    repeated = records.groupBy(*same).agg(held, F.count("*").alias("records")).where("records > 1").drop("records")
    repeated = broadcast_if_small(repeated, "repeated-payloads", BROADCAST_HEADERS)
    named = F.col("refers_to") if "refers_to" in records.columns else F.lit(None).cast("long")
    refers_to = F.when(F.col("original").isNotNull() & ~F.col("record_key").eqNullSafe(F.col("original")), F.col("original"))
    refers_to = F.coalesce(refers_to, F.when(F.col("payload").isNull(), named))
    revisit = refers_to.isNotNull() | F.col("payload").isNull()
    kept = [c for c in records.columns if c not in ("record_type", "refers_to")]
    return records.join(repeated, same, "left").select(*kept, F.when(revisit, "revisit").otherwise("response").alias("record_type"), refers_to.alias("refers_to"))


def record_uri(key: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(key.cast("string"), F.lit("none")), F.lit(">"))


def _one_line(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\r\n]+", " ")


def write_archives(records: DataFrame, path: str, date: str) -> None:
    """Writes records (record_key, uri, payload text, payload_digest, payload_bytes, record_type, refers_to) below path.

    Headers are made afresh. A file's records follow one another as the format asks: header
    lines, an empty line, the block, two line ends. Spark's text writer commits whole files, so
    a lost executor leaves no partial archive.
    """
    revisit = F.col("record_type") == "revisit"
    block = F.when(revisit, F.lit(HTTP_HEADER)).otherwise(F.concat(F.lit(HTTP_HEADER), F.col("payload")))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Record-ID: "), record_uri(F.col("record_key"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), _one_line(F.col("uri"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.concat(F.lit("X-Payload-Length: "), F.col("payload_bytes").cast("string")),
        F.when(revisit, F.lit(f"WARC-Profile: {IDENTICAL}")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_uri(F.col("refers_to")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    text = F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), block)
    records.select(text.alias("value")).write.option("lineSep", CRLF * 2).option("maxRecordsPerFile", FILE_RECORDS).option("compression", "gzip").text(path)


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of each record of an archive, one at a time, by the lengths that they state."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one must start: {version[:80]!r}")
        headers = {}
        while line := archive.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name.lower()] = value
        length = int(headers["content-length"])
        block = archive.read(length)
        if len(block) < length or archive.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off or longer than it states")
        yield headers, block


READ_SCHEMA = pa.schema(
    {"record_key": pa.int64(), "uri": pa.string(), "payload": pa.binary(), "payload_digest": pa.string(), "payload_bytes": pa.int64(), "record_type": pa.string(), "refers_to": pa.int64()}
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below path; payload is null for revisits."""
    ship_package(spark)
    key = lambda uri: int(uri[12:-1]) if uri and uri[12:-1] != "none" else None

    def row(headers: dict[str, str], block: bytes) -> dict:
        revisit = headers["warc-type"] == "revisit"
        return {
            "record_key": key(headers["warc-record-id"]),
            "uri": headers["warc-target-uri"],
            "payload": None if revisit else block[block.index(b"\r\n\r\n") + 4 :],
            "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:"),
            "payload_bytes": int(headers["x-payload-length"]),
            "record_type": headers["warc-type"],
            "refers_to": key(headers.get("warc-refers-to")),
        }

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch.column(0)):
            rows, held = [], 0
            with gzip.open(pa.BufferReader(content.as_buffer())) as archive:
                for headers, block in parse_records(archive):
                    rows.append(row(headers, block))
                    held += len(block)
                    if held >= READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=READ_SCHEMA)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=READ_SCHEMA)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInArrow(
        parse, "record_key long, uri string, payload binary, payload_digest string, payload_bytes long, record_type string, refers_to long"
    )


def archive_pages(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Writes a record for each page (page_id, url, html) below path and returns what the archives hold.

    Other columns are ignored. A null html is an empty payload. Every row gets a record; see
    resolve_revisits for ties and missing ids, read_archives for the columns.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    records = pages.select(F.col("page_id").cast("long").alias("record_key"), F.col("url").cast("string").alias("uri"), payload.alias("payload"))
    records = records.withColumn("payload_digest", sha1_base32(F.col("payload"))).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    write_archives(resolve_revisits(records), path, date)
    return read_archives(pages.sparkSession, path)


def deduplicate_archives(spark: SparkSession, source: str, target: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Rewrites all archives below source as one set below target in which every payload is held once.

    Revisit records of the source are joined to their original by payload digest, wherever it lies.
    """
    records = read_archives(spark, source).withColumn("payload", F.col("payload").cast("string"))
    write_archives(resolve_revisits(records), target, date)
    return read_archives(spark, target)

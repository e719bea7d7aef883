import base64
import hashlib
import io

import pytest

from feedlake.llm.warc import READ_BYTES, archive_pages, deduplicate_archives, parse_records, read_archives
from feedlake.session import fresh_dir

PAGES = [
    (1, "http://a/\r\nX: 1", "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc</p>"),
    (2, None, "same"), (3, "http://b/", "same"), (9, "http://é/", "same"), (9, "http://é/", "same"),
    (4, "http://c/", None), (5, "http://d/", ""), (6, "http://e/", "日本\n" * 20000), (None, "http://f/", "no id"), (None, "http://g/", "same"),
]


def expected() -> list[tuple]:
    rows = []
    for page_id, _, page in PAGES:
        payload = (page or "").encode()
        original = max((p[0] for p in PAGES if (p[2] or "") == (page or "") and p[0] is not None), default=None)
        revisit = original is not None and page_id != original
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append((page_id, None if revisit else payload, digest, len(payload), "revisit" if revisit else "response", original if revisit else None))
    return sorted(rows, key=str)


def held(records) -> list[tuple]:
    rows = records.select("record_key", "payload", "payload_digest", "payload_bytes", "record_type", "refers_to").collect()
    return sorted(((r[0], None if r[1] is None else bytes(r[1]), *r[2:]) for r in rows), key=str)


def test_archives_hold_each_payload_once(spark):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, payload string").repartition(3)
    path = fresh_dir(spark, "archives")
    assert held(archive_pages(pages, path)) == expected()
    assert held(read_archives(spark, path)) == expected()
    again = deduplicate_archives(spark, path, fresh_dir(spark, "archives"))
    assert held(again) == expected()
    assert archive_pages(pages.limit(0), fresh_dir(spark, "archives")).count() == 0


def test_pages_larger_than_one_reading_step(spark):
    pages = [(i, f"http://a/{i}", chr(65 + i) * (READ_BYTES // 2 + i)) for i in range(5)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    found = held(archive_pages(frame, fresh_dir(spark, "archives")))
    assert [(key, payload.decode()) for key, payload, *_ in found] == [(i, html) for i, _, html in pages]


def test_broken_archives_are_refused():
    whole = b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert list(parse_records(io.BytesIO(whole * 2))) == [({"content-length": "3"}, b"abc")] * 2
    for broken in (whole[:-6], whole[:-1], b"abc\r\n" + whole):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(broken)))

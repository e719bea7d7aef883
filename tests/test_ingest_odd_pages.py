"""Provider pages that the stored tables lack; all bodies are made up for the test."""

import datetime as dt
import json

from feedlake.operators import ingest as ing
from feedlake.schemas import LANDED_PAGE

AT = dt.datetime(2024, 1, 15, 12)


def landed(spark, rows):
    """Rows of (pull, kind, key, page, body)."""
    full = [(i, pull, 7, kind, key, page, AT, json.dumps(body)) for i, (pull, kind, key, page, body) in enumerate(rows)]
    return spark.createDataFrame(full, LANDED_PAGE)


def test_a_news_pull_without_topics_can_fail(spark):
    article = {"title": "t", "url": "u", "publishedAt": "2024-01-15T00:00:00Z"}
    ok, bad = {"status": "ok", "articles": [article]}, {"status": "error", "code": "apiKeyInvalid"}
    pages = landed(spark, [(1, "news", None, 1, ok), (1, "news", None, 2, bad), (2, "news", None, 1, ok)])
    assert {(r.pull_id, r.page, r.failed) for r in ing.cut_news_pages(pages).collect()} == {(1, 1, True), (2, 1, False)}
    assert {tuple(r) for r in ing.news_failures_from_flags(ing.latest_news_flags(pages)).collect()} == {(1, True), (2, False)}


def test_subscriptions_may_have_text_ids(spark):
    item = lambda n: {"id": f"sub-{n}", "snippet": {"title": "c", "resourceId": {"channelId": f"ch-{n}"}}, "contentDetails": {"totalItemCount": n}}
    pages = landed(spark, [
        (1, "subscriptions", None, 1, {"nextPageToken": "x", "items": [item(n) for n in range(4)]}),
        (1, "subscriptions", None, 2, {"items": [item(n) for n in range(4, 8)]}),
    ])
    assert [r.failed for r in ing.cut_token_pages(pages).collect()] == [False, False]
    assert {r.channel_id for r in ing.top_channels(pages).collect()} == {f"ch-{n}" for n in range(3, 8)}

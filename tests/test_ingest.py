import datetime as dt

import pytest

import ingest_model as model
from feedlake.plans import ingest as plan
from oracle import _plain


def _rows(sdf):
    return sorted((tuple(_plain(x) for x in r) for r in sdf.collect()), key=repr)


def _want(rows):
    return sorted((tuple(_plain(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def pages(sf_dir):
    return model.pages(sf_dir)


def test_cut_news_pages(spark, sf_dir, pages):
    assert _rows(plan.cut_news_pages(spark, sf_dir)) == _want(model.cut_news(pages))


def test_cut_token_pages(spark, sf_dir, pages):
    assert _rows(plan.cut_token_pages(spark, sf_dir)) == _want(model.cut_tokens(pages)[0])


def test_top_channels(spark, sf_dir, pages):
    assert _rows(plan.top_channels(spark, sf_dir)) == _want(model.top_channels(pages))


def test_channel_videos(spark, sf_dir, pages):
    assert _rows(plan.channel_videos(spark, sf_dir)) == _want(model.channel_videos(pages, sf_dir))


def test_ingest_news_pages(spark, sf_dir, pages):
    assert _rows(plan.ingest_news_pages(spark, sf_dir)) == _want(model.ingest_news(pages))


def test_ingest_video_pages(spark, sf_dir, pages):
    assert _rows(plan.ingest_video_pages(spark, sf_dir)) == _want(model.ingest_videos(pages, sf_dir))


def test_pull_totals(spark, sf_dir, pages):
    assert _rows(plan.pull_totals(spark, sf_dir)) == _want(model.pull_totals(pages, sf_dir))


def test_parse_counts(spark, sf_dir, pages):
    news = [p for p in pages if p["kind"] == "news"]
    expected = sum(max(1, len(p["json"].get("articles") or [])) if p["json"].get("status") == "ok" else 1 for p in news)
    assert plan.parse_news_pages(spark, sf_dir).count() == expected
    subs = sum(len(p["json"].get("items") or []) for p in pages if p["kind"] == "subscriptions" and "error" not in p["json"])
    assert plan.parse_subscription_pages(spark, sf_dir).count() == subs
    search = sum(len(p["json"].get("items") or []) if "error" not in p["json"] else 1 for p in pages if p["kind"] == "search")
    assert plan.parse_video_pages(spark, sf_dir).count() == search


def test_normalize_and_merge(spark, sf_dir, pages):
    arts = plan.normalize_articles(spark, sf_dir)
    vids = plan.normalize_videos(spark, sf_dir)
    n_arts = sum(
        1
        for p in pages
        if p["kind"] == "news" and p["json"].get("status") == "ok"
        for a in p["json"].get("articles") or []
        if a.get("title") is not None and model.local(a.get("publishedAt")) is not None
    )
    n_vids = sum(len(p["json"].get("items") or []) for p in pages if p["kind"] == "search" and "error" not in p["json"])
    assert arts.count() == n_arts and vids.count() == n_vids
    assert plan.merge_content_sources(spark, sf_dir).count() == n_arts + n_vids


def test_offsets(spark):
    from feedlake.operators import ingest as ing

    # Made-up landed page for the test.
    body = '{"status":"ok","articles":[{"title":null,"url":"a","publishedAt":"2024-01-01T10:00:00+02:00"},{"title":"","url":"b","publishedAt":"2024-01-01T10:00:00+02:00"}]}'
    pages = spark.createDataFrame(
        [(1, 1, 7, "news", "t", 1, dt.datetime(2024, 1, 2), body)],
        "landing_id long, pull_id long, integration long, kind string, key string, page int, fetched_at timestamp, body string",
    )
    rows = ing.normalize_articles(pages).collect()
    assert [(r.title, r.url, r.published_at) for r in rows] == [("", "b", dt.datetime(2024, 1, 1, 10))]

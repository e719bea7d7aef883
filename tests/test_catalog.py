import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlake.operators import catalog as cat


def _subs(spark, rows):
    return spark.createDataFrame(
        rows,
        "id string, registered_at timestamp, telegram_id long, telegram_chat_id long, timezone string, publish_at int, settings_modified_at timestamp",
    )


def test_publish_window_edges(spark):
    t = dt.datetime(2024, 1, 1)
    subs = _subs(spark, [("a", t, 1, 1, "UTC", 68400, t), ("b", t, 2, 2, "UTC", 86100, t), ("c", t, 3, 3, None, None, None)])
    due = lambda now: sorted(r.id for r in cat.due_subscribers(subs, now).collect())
    assert due(dt.datetime(2024, 1, 15, 19, 0)) == []
    assert due(dt.datetime(2024, 1, 15, 19, 15)) == ["a"]
    assert due(dt.datetime(2024, 1, 16, 0, 5)) == []
    assert sorted(r.id for r in cat.due_subscribers(subs, dt.datetime(2024, 1, 16, 0, 5), wrap_midnight=True).collect()) == ["b"]


def test_token_due_is_strict(spark):
    now = dt.datetime(2024, 1, 20, 12)
    doc = '{"type":"youtube","access_token":"a","refresh_token":"r","exchanged_at":"%s","expires_in_seconds":3600}'
    rows = [(1, "s", doc % (now - dt.timedelta(seconds=3300)).isoformat()), (2, "s", doc % (now - dt.timedelta(seconds=3301)).isoformat())]
    integ = spark.createDataFrame(rows, "id long, subscriber string, integration string")
    assert [r.integration for r in cat.tokens_due(integ, now).collect()] == [2]


def test_owned_by_none_and_empty(spark, sf_dir):
    topics = spark.read.parquet(f"{sf_dir}/feed_topic.parquet")
    subs = spark.read.parquet(f"{sf_dir}/subscriber.parquet")
    assert cat.owned_by(topics, None).count() == topics.count()
    assert cat.owned_by(topics, subs.limit(0)).count() == 0

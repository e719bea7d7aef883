import datetime as dt

import pytest

from feedlake.operators import digest


def test_message_text_is_exact(spark):
    day = dt.date(2024, 1, 15)
    feeds = spark.createDataFrame(
        [
            ("s1", day, [(7, "youtube", [(1, None, "A <b>", "", "https://x/1", "Video"), (2, None, "B", "d", "u2", "Video")]), (9, "news_api", [])]),
            ("s2", day, []),
        ],
        "subscriber string, for_date date, feeds array<struct<integration:long,type:string,items:array<struct<rank:int,topic:string,title:string,description:string,url:string,content_type:string>>>>",
    )
    out = {(r.subscriber, r.seq): r.message for r in digest.render_digests(feeds, ["subscriber"]).collect()}
    assert out[("s2", 0)] == "Nothing to show for 2024-01-15..."
    assert out[("s1", 0)] == "Here is your recommendations for 2024-01-15:"
    assert out[("s1", 1)] == (
        "<b>#7</b> - <b>Youtube ▶️</b>:\n"
        '\n<b>#1</b> A <b>.\n<a href="https://x/1">More</a>\n'
        "\n"
        '\n<b>#2</b> B.\n<a href="u2">More</a>\n'
    )
    assert out[("s1", 2)] == "<b>#9</b> - <b>NewsApi ℹ️</b>:\nData is not available yet..."
    assert len(out) == 4


def test_delivery_ticks_follow_the_publish_window(spark):
    # Made-up subscribers at the edges of their 15-minute windows.
    subs = spark.createDataFrame(
        [("a", 1, "UTC", 0), ("b", 2, "UTC", 899), ("c", 3, "UTC", 900), ("d", 4, "UTC", 85499), ("e", 5, "UTC", 85500), ("f", 6, "UTC", None)],
        "id string, telegram_chat_id long, timezone string, publish_at int",
    )
    ticks = {r.subscriber: r.tick for r in digest.delivery_ticks(subs, dt.date(2024, 1, 15)).collect()}
    day = dt.datetime(2024, 1, 15)
    assert ticks == {
        "a": day + dt.timedelta(minutes=15),
        "b": day + dt.timedelta(minutes=15),
        "c": day + dt.timedelta(minutes=30),
        "d": day + dt.timedelta(hours=23, minutes=45),
    }

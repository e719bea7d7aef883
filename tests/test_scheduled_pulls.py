import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

import ingest_model as model
from feedlake.operators import scheduled_pulls as sp
from feedlake.plans import ingest
from feedlake.session import fresh_dir
from feedlake.sources.tables import read_table
from oracle import spark_rows


def replay_pulls(sf_dir):
    """Lake rows per pull, one pull after the other, each video pull bounded by its integration's cursor."""
    pages = model.pages(sf_dir)
    failed = {r[0]: (r[2], r[4]) for r in model.pull_totals(pages, sf_dir)}
    starts, cursor, bounds = model.starts(pages), model.cursors(sf_dir), {}
    integration = {p["pull_id"]: p["integration"] for p in pages}
    for pull in sorted(starts, key=lambda p: (starts[p], p)):
        midnight = dt.datetime.combine(starts[pull].date() - dt.timedelta(days=1), dt.time())
        bounds[pull] = cursor.get(integration[pull], midnight)
        if not failed[pull][1]:
            cursor[integration[pull]] = starts[pull]
    rows = defaultdict(list)
    for pull in starts:
        own = [p for p in pages if p["pull_id"] == pull]
        if failed[pull][0] == "news":
            rows[pull] = model.ingest_news(own)
        elif not failed[pull][1]:
            rows[pull] = [
                (starts[pull].date(), v[1], None, v[4], v[5], "https://www.youtube.com/watch?v=" + v[3], v[6], "Video")
                for v in model.channel_videos(own, sf_dir, bounds)
            ]
    landed = {pull: max(p["fetched_at"] for p in pages if p["pull_id"] == pull) for pull in starts}
    return rows, landed, cursor


def plain(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def replayed(sf_dir):
    return replay_pulls(sf_dir)


def test_one_run_over_all_pulls(spark, sf_dir, replayed):
    want = [row for rows in replayed[0].values() for row in rows]
    assert plain(ingest.run_scheduled_pulls(spark, sf_dir).collect()) == plain(want)


def test_runs_divided_repeated_and_crashed(spark, sf_dir, replayed, monkeypatch):
    pages, first = read_table(spark, sf_dir, "landed_page"), read_table(spark, sf_dir, "puller_state")
    starts = pages.groupBy("pull_id").agg(F.min("fetched_at").alias("at")).orderBy("at", "pull_id").collect()
    early = spark.createDataFrame([(r.pull_id,) for r in starts[: len(starts) // 2]], "pull_id long")
    root = fresh_dir(spark, "pull-runs")
    some = pages.join(early, "pull_id", "left_semi")
    assert sp.run_pulls(spark, some, first, root)
    assert not sp.run_pulls(spark, some, first, root)

    def crash(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as broken:
        broken.setattr(sp, "upsert_cursors", crash)
        with pytest.raises(RuntimeError):
            sp.run_pulls(spark, pages, first, root)
    assert sp.run_pulls(spark, pages, first, root)

    rows, landed, cursor = replayed
    items = sp.stored_items(spark, root)
    assert plain(items.drop("pull_id").collect()) == plain(row for pull in rows.values() for row in pull)
    report = {r.pull_id: (r.stored, r.landed_at) for r in sp.pull_reports(spark, root).collect()}
    assert report == {pull: (len(rows[pull]), landed[pull]) for pull in landed}
    assert {r.integration: r.last_processed_at for r in sp.cursors(sp.current_cursors(spark, root, first)).collect()} == cursor


def test_later_runs_read_only_new_files(spark, sf_dir, replayed, monkeypatch):
    pages, first = read_table(spark, sf_dir, "landed_page"), read_table(spark, sf_dir, "puller_state")
    starts = pages.groupBy("pull_id").agg(F.min("fetched_at").alias("at")).orderBy("at", "pull_id").collect()
    order = [r.pull_id for r in starts]
    landed, root = fresh_dir(spark, "landed"), fresh_dir(spark, "pull-runs")
    read, run = [], sp.run_pulls

    def noted(spark, pages, *rest):
        read.append({r.pull_id for r in pages.select("pull_id").distinct().collect()})
        if len(read) == 2:
            raise RuntimeError("lost")
        return run(spark, pages, *rest)

    monkeypatch.setattr(sp, "run_pulls", noted)
    early, late = order[: len(order) // 2], order[len(order) // 2 :]
    for some in (early, late):
        pages.where(F.col("pull_id").isin(some)).write.mode("append").parquet(landed)
        if read:
            with pytest.raises(Exception, match="lost"):
                sp.run_new_files(spark, landed, first, root)
        sp.run_new_files(spark, landed, first, root)
    sp.run_new_files(spark, landed, first, root)
    assert read == [set(early), set(late), set(late)]
    items = sp.stored_items(spark, root).drop("pull_id").collect()
    assert plain(items) == plain(row for rows in replayed[0].values() for row in rows)

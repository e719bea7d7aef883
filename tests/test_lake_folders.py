"""Lakes of very many small folders are written and listed by all cores, in few tasks."""

import datetime as dt

from feedlake.operators.scheduled_pulls import run_pulls, stored_items
from feedlake.schemas import LAKE, LANDED_PAGE, PULLER_STATE
from feedlake.session import fresh_dir
from feedlake.sources.lake import read_lake, read_whole_lake, write_lake
from tests.oracle import spark_rows

DAY = dt.date(2024, 1, 5)


def test_small_folders_are_spread_over_writers_and_listed_in_few_tasks(spark):
    rows = [(DAY, n // 2, None, f"title {n}", None, f"https://example.org/{n}", dt.datetime(2024, 1, 4), "Article") for n in range(300)]
    items = spark.createDataFrame([dict(zip(["pulled_date", "integration", "topic", "title", "description", "url", "published_at", "content_type"], r)) for r in rows], LAKE)
    root = fresh_dir(spark, "many-folders")
    write_lake(items, root)

    sc = spark.sparkContext
    sc.setJobGroup("listing", "list the lake")
    lake = read_lake(spark, root)
    tracker = sc.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    sc.setJobGroup("reading", "read the lake")
    assert all(tracker.getStageInfo(s).numTasks <= 4 * sc.defaultParallelism for s in stages)
    assert spark_rows(lake) == spark_rows(items)
    files = [f.rsplit("/", 1)[1] for f in lake.inputFiles()]
    assert len(files) == 150  # one for each folder
    assert len({f[:10] for f in files}) >= sc.defaultParallelism
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"


def test_each_date_and_integration_of_the_pulled_lake_is_one_folder(spark):
    """Starting a folder takes longer than writing its few rows, so runs add no folders of their own."""
    at = dt.datetime(2024, 1, 5, 8)
    # Made-up landed pages for the test.
    body = '{"status":"ok","articles":[{"title":"t","url":"u","publishedAt":"2024-01-04T10:00:00Z"}]}'
    pages = [(n, n, n % 3, "news", "topic", 1, at, body) for n in range(6)]
    states = spark.createDataFrame([], PULLER_STATE)
    root = fresh_dir(spark, "pull-runs")
    for some in (pages[:3], pages[3:]):
        assert run_pulls(spark, spark.createDataFrame(some, LANDED_PAGE), states, root)
    items = stored_items(spark, root)
    assert sorted(r.pull_id for r in items.collect()) == list(range(6))
    folders = {f.split("/lake/")[1].rsplit("/", 1)[0] for f in items.inputFiles() if "/lake/" in f}
    assert folders == {f"pulled_date={DAY}/integration={n}" for n in range(3)}


def test_all_folders_are_read_without_a_search_for_partitions(spark):
    """The date and integration come from the files' paths, also where the integration is null."""
    rows = [(n, f"title {n}") for n in (None, 0, 7, 2**40)]
    items = spark.createDataFrame([{"pulled_date": DAY, "integration": n, "title": title} for n, title in rows], LAKE)
    root = fresh_dir(spark, "integration=5") + "/lake"
    write_lake(items, root)
    whole = read_whole_lake(spark, root)
    assert spark_rows(whole) == spark_rows(read_lake(spark, root)) == spark_rows(items)
    assert whole.schema == read_lake(spark, root).schema

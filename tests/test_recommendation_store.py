from feedlake.session import fresh_dir
from feedlake.sources.tables import read_table, table_path
from feedlake.streaming.recommend_job import run_incremental


def test_checkpoints_share_a_store_and_retries_add_nothing(spark, small_dir):
    root = fresh_dir(spark, "store-test")
    tables = [read_table(spark, small_dir, name) for name in ("feed_integration", "subscriber")]

    def run(date, checkpoint):
        return run_incremental(
            spark, table_path(small_dir, "content_item"), *tables, f"{root}/store", f"{root}/{checkpoint}", date, "run", timeout_seconds=None
        )

    first = run("2024-01-15", "a")
    picks = first.stored_items(spark).count()
    both = run("2024-01-14", "b")
    days = {r.for_date.day: r["count"] for r in both.stored_items(spark).groupBy("for_date").count().collect()}
    assert both.finished and days[15] == picks > 0 and days[14] > 0
    headers = both.headers(spark).count()
    again = run("2024-01-15", "a")
    assert again.stored_items(spark).count() == sum(days.values())
    third = run("2024-01-15", "c")
    assert third.headers(spark).count() == headers


def test_a_stopped_run_says_so(spark, small_dir):
    root = fresh_dir(spark, "store-test")
    tables = [read_table(spark, small_dir, name) for name in ("feed_integration", "subscriber")]
    store = run_incremental(
        spark, table_path(small_dir, "content_item"), *tables, f"{root}/store", f"{root}/checkpoint", "2024-01-15", "run", timeout_seconds=0.001
    )
    assert not store.finished

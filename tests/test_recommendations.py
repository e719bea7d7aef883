import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlake.operators import recommend as rec
from feedlake.plans import recommendations as plan
from oracle import assert_same


@pytest.mark.parametrize(
    "query, sql",
    [
        (plan.recommend_for_date, plan.FIVE_OLDEST_ITEMS_SQL),
        (plan.items_for_date, plan.ITEMS_PULLED_ON_DAY_SQL),
        (plan.dedupe_items, plan.DISTINCT_ITEMS_SQL),
        (plan.items_with_owner, plan.OWNED_PICKS_SQL),
        (plan.processing_results, plan.INSERTED_PER_INTEGRATION_SQL),
        (plan.run_report_roundtrip, plan.REPORTED_RESULTS_SQL),
        (plan.ensure_headers, plan.HEADER_KEYS_SQL),
        (plan.append_recommendation_items, plan.DOUBLE_APPEND_SQL),
        (plan.batch_counts, plan.BATCH_COUNTS_SQL),
        (plan.recommendation_backfill, plan.EVERY_DAY_PICKS_SQL),
        (plan.lake_scan, plan.WHOLE_LAKE_SQL),
        (plan.lake_append, plan.WHOLE_LAKE_SQL),
        (plan.lake_compaction, plan.WHOLE_LAKE_SQL),
        (plan.recommend_run, plan.STORED_BY_RUN_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_matches_sql(spark, sf_dir, query, sql):
    result = query(spark, sf_dir)
    if query is plan.ensure_headers:
        assert result.select("id").distinct().count() == result.count()
        result = result.select("owner", "integration", "for_date")
    assert_same(result, sf_dir, sql)


def _items(spark, rows):
    return spark.createDataFrame(rows, "pulled_date date, integration long, topic string, title string, description string, url string, published_at timestamp, content_type string")


def test_five_oldest_of_seven(spark):
    day = dt.date(2024, 1, 15)
    base = dt.datetime(2024, 1, 15, 10)
    rows = [(day, 1, "t", f"title {i}", None, f"u{i}", base - dt.timedelta(hours=i), "Text") for i in range(7)]
    picks = rec.recommend(_items(spark, rows), day).orderBy("rank").collect()
    assert [p.title for p in picks] == ["title 6", "title 5", "title 4", "title 3", "title 2"]
    assert all(p.description == "" for p in picks)


def test_null_and_empty_description_both_stay_and_repeats_collapse(spark):
    day = dt.date(2024, 1, 15)
    ts = dt.datetime(2024, 1, 15, 8)
    rows = [
        (day, 1, "t", "a", None, "u", ts, "Text"),
        (day, 1, "t", "a", "", "u", ts, "Text"),
        (day, 1, "t", "a", "", "u", ts, "Text"),
        (day, 1, "t2", "a", "", "u", ts, "Text"),
    ]
    picks = rec.recommend(_items(spark, rows), day).orderBy("rank").collect()
    assert [(p.rank, p.topic, p.description) for p in picks] == [(1, "t", ""), (2, "t", ""), (3, "t2", "")]


def test_repeats_of_a_hot_row_are_spread_and_collapse(spark):
    day = dt.date(2024, 1, 15)
    row = (day, 1, "t", "hot", None, "u", dt.datetime(2024, 1, 15, 8), "Text")
    items = _items(spark, [row]).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(20_000)))).repartition(16).drop("n")
    picks = rec.recommend(items, day)
    assert [(p.rank, p.title) for p in picks.collect()] == [(1, "hot")]
    text = picks._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("SPARK_PARTITION_ID") == 1 and text.count("Window [dense_rank") == 2


def _executed(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_backfill_shuffles_and_scans_whole_rows_once(spark, sf_dir):
    text = _executed(plan.recommendation_backfill(spark, sf_dir))
    assert text.count("Exchange hashpartitioning(pulled_date") == 1
    whole_scans = [line for line in text.splitlines() if "FileScan" in line and "description" in line.split("Batched")[0]]
    assert len(whole_scans) == 1


def test_backfill_collapses_frequent_repeats_and_keeps_odd_rows(spark):
    day, ts = dt.date(2024, 1, 15), dt.datetime(2024, 1, 15, 8)
    hot = [(day, 1, "t", "hot", None, "u", ts, "Text"), (None, None, None, None, None, None, None, None)]
    few = [
        (day, 1, "t", "hot", "", "u", ts, "Text"),
        (day, 1, None, "hot", None, "u", ts, "Text"),
        (day, 1, "t", "late", None, "v", ts + dt.timedelta(hours=1), "Text"),
        (day, None, "t", "no integration", None, "u", ts, "Text"),
    ]
    copies = F.explode(F.sequence(F.lit(1), F.lit(20_000)))
    items = _items(spark, hot).withColumn("n", copies).drop("n").unionByName(_items(spark, few + few)).repartition(8)
    collapsed = rec.collapse_frequent_repeats(items)
    assert collapsed.count() <= len(hot + few + few)
    assert set(map(tuple, collapsed.collect())) == set(hot + few)
    picks = {(p.for_date, p.integration, p.rank, p.topic, p.title, p.description) for p in rec.recommend_all_dates(items).collect()}
    assert picks == {
        (day, 1, 1, None, "hot", ""),
        (day, 1, 2, "t", "hot", ""),
        (day, 1, 3, "t", "hot", ""),
        (day, 1, 4, "t", "late", ""),
        (day, None, 1, "t", "no integration", ""),
        (None, None, 1, None, None, ""),
    }


def test_backfill_leaves_rare_repeats_to_the_pick(spark):
    row = (dt.date(2024, 1, 15), 1, "t", "twice", None, "u", dt.datetime(2024, 1, 15, 8), "Text")
    items = _items(spark, [row, row])
    assert rec.collapse_frequent_repeats(items).count() == 2
    assert rec.recommend_all_dates(items).count() == 1


def test_other_pull_dates_are_ignored(spark):
    day = dt.date(2024, 1, 15)
    rows = [(dt.date(2024, 1, 14), 1, None, "old", None, "u", dt.datetime(2024, 1, 1), "Video")]
    assert rec.recommend(_items(spark, rows), day).count() == 0


def test_plan_limits_before_the_shuffle(spark, sf_dir):
    plan_text = plan.recommend_for_date(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan_text.count("WindowGroupLimit") >= 2
    assert "PythonUDF" not in plan_text and "ArrowEvalPython" not in plan_text


def test_date_filter_reaches_the_scan(spark, sf_dir):
    text = plan.items_for_date(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(pulled_date), EqualTo(pulled_date" in text

"""Daily runs on lasting tables: merging by id, changed days, peaks, and a week of runs."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from skillscope.config import RunParams, new_workspace
from skillscope.operators.dedup import latest_per_key
from skillscope.plans import daily
from skillscope.plans.qa import QUESTION_COLUMNS, _newest_order, newest_versions
from skillscope.plans.warehouse import build_warehouse, stage_all
from skillscope.sources import sinks
from skillscope.sources.buckets import read_buckets, write_buckets
from skillscope.sources.day_tables import DayTable
from skillscope.sources.landed import Landed
from skillscope.sources.qa_pages import FETCHED_AT, PAGE_ID, collect_items

DAY = dt.date(2024, 5, 1)


def rows(df):
    return sorted(map(str, df.collect()))


def test_merging_by_id_equals_a_full_deduplication_and_shuffles_only_new_rows(spark, data_dir):
    items = collect_items(Landed(spark, f"{data_dir}/sf0.01").question_pages).where("question_id is not null")
    newest = lambda part: latest_per_key(items.where(part), "question_id", _newest_order(), [*QUESTION_COLUMNS, FETCHED_AT, PAGE_ID]).withColumn(daily.LANDED, F.lit(True))
    path = f"{new_workspace(spark, 'test')}/questions"
    write_buckets(daily.merge_versions(None, newest("_page_id % 2 = 0")), path, "question_id", 16)
    stored = read_buckets(spark, path, "question_id", 16)
    merged = daily.merge_versions(stored, newest("_page_id % 2 = 1"))
    write_buckets(merged, f"{path}_merged", "question_id", 16)
    after = read_buckets(spark, f"{path}_merged", "question_id", 16)
    assert rows(after.select("version.*").select(*QUESTION_COLUMNS)) == rows(newest_versions(items, "question_id", QUESTION_COLUMNS))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    stored_side = plan[plan.index("SortMergeJoin"):plan.index("Bucketed: true")]
    assert "SelectedBucketsCount: 16 out of 16" in plan and "Exchange" not in stored_side


def test_a_day_table_shows_the_newest_version_of_each_day(spark):
    table = DayTable(spark, f"{new_workspace(spark, 'test')}/days", "tag string, n bigint")
    made = lambda *values: spark.createDataFrame([(DAY + dt.timedelta(days=d), t, n) for d, t, n in values], "date date, tag string, n bigint")
    assert table.before(5).count() == 0
    table.write(0, made((0, "a", 1), (0, "b", 2), (1, "a", 3)), [DAY, DAY + dt.timedelta(days=1)])
    table.write(1, made((0, "a", 9), (3, "a", 9)), [DAY])  # the other day was not asked for
    assert {(r.date.day, r.tag, r.n) for r in table.before(2).collect()} == {(1, "a", 9), (2, "a", 3)}
    table.write(1, made(), [DAY])  # the run is repeated, and the day has no rows now
    assert {(r.date.day, r.n) for r in table.before(2).collect()} == {(2, 3)}
    assert table.before(1).count() == 3


def test_peaks_follow_changed_days(spark):
    values = lambda *v: spark.createDataFrame(list(v), "series string, tag string, value double")
    peaks = spark.createDataFrame([("qa", t, 5.0) for t in "abcd"], daily.PEAKS)
    found = daily.compared_peaks(peaks, values(("qa", "a", 5.0), ("qa", "b", 5.0), ("qa", "c", 1.0)),
                                 values(("qa", "a", 7.0), ("qa", "b", 4.0), ("qa", "c", 2.0), ("qa", "e", 1.0)))
    assert {r.tag: None if r.lost else r.peak for r in found.collect()} == {"a": 7.0, "b": None, "c": 5.0, "d": 5.0, "e": 1.0}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_runs_of_three_days_equal_one_full_run_and_write_only_changed_days(spark, data_dir, folder):
    landed, ws = Landed(spark, f"{data_dir}/{folder}"), new_workspace(spark, "test")
    p, tables = RunParams(), daily.DailyTables(spark, ws)
    for back in (2, 1):
        day = replace(p, as_of=p.as_of - dt.timedelta(days=back))
        tables.run(daily._landed_by(landed, day.run_ts + dt.timedelta(days=1)), day)
    last = tables.run(landed, p)
    vocabulary = sinks.read_table(spark, sinks.latest_version(spark, f"{ws}/top_technologies"))
    log = daily.snapshot_log(landed.job_postings, daily.ingest_feed(spark, landed.job_feed_files, f"{ws}/feed_ingest"))
    full = build_warehouse(spark, stage_all(spark, landed, f"{ws}/full", p, postings=log, vocabulary=vocabulary), f"{ws}/full", "key")
    assert last.count() == full.count() > 0
    assert daily.row_changes(full, last).isEmpty()
    again = tables.run(landed, p)
    assert rows(again) == rows(last)
    written = lambda run: spark.read.parquet(f"{ws}/filled").where(f"mark and run = {run}").count() if sinks.path_exists(spark, f"{ws}/filled/run={run}") else 0
    assert written(0) == (p.as_of - p.start).days - 2 and written(3) == 0


def test_row_changes_ignore_rounding(spark):
    row = lambda tag, value: (DAY, tag, value, 50.0, 3, 50.0, None, 2, 50.0, 50.0)
    made = lambda *v: spark.createDataFrame([row(*x) for x in v], daily.HISTORY)
    before = made(("same", 1.0), ("near", 1.0), ("other", 1.0), ("null", None), ("gone", 1.0))
    after = made(("same", 1.0), ("near", 1.0 + 1e-12), ("other", 1.1), ("null", 2.0), ("new", 1.0))
    assert {r.tag for r in daily.row_changes(before, after).collect()} == {"other", "null", "new"}

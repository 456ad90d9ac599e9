"""Redoing chosen days of the staged raw-tag table leaves the other days as they were."""

import datetime as dt
from types import SimpleNamespace

from skillscope.config import RunParams
from skillscope.plans.qa_staging import STAGED_TAG_COLUMNS, daily_raw_tag_counts, rebuild_days
from skillscope.sources import sinks

D = dt.date


def day(d):
    return int((dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
                - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds())


def test_only_chosen_days_change(spark, tmp_path):
    p = RunParams(start=D(2024, 3, 1), as_of=D(2024, 3, 6))
    terms = spark.createDataFrame([("python", 1), ("sql", 2)], "term string, rank int")
    # Made-up questions for the test.
    schema = "question_id long, tags array<string>, creation_date long"
    before = spark.createDataFrame([(i, ["python", "mysql"], day(D(2024, 3, 1 + i % 5)) + 60) for i in range(20)], schema)
    after = spark.createDataFrame([(i, ["sql"], day(D(2024, 3, 1 + i % 5)) + 60) for i in range(20)], schema)
    table = str(tmp_path / "staged_tags")
    sinks.replace(daily_raw_tag_counts(before, terms, p.start, p.end, 100), table, ["date_stackex"])
    old = {tuple(r) for r in sinks.read_table(spark, table).select(*STAGED_TAG_COLUMNS).collect()}
    refresh = SimpleNamespace(spark=spark, p=p, questions=lambda: after, terms=lambda: terms)
    out = rebuild_days(refresh, table, D(2024, 3, 2), D(2024, 3, 3))
    got = {tuple(r) for r in out.collect()}
    chosen = {D(2024, 3, 2), D(2024, 3, 3)}
    assert {r for r in got if r[2] not in chosen} == {r for r in old if r[2] not in chosen}
    redone = {tuple(r) for r in daily_raw_tag_counts(after, terms, D(2024, 3, 2), D(2024, 3, 3), 100).collect()}
    assert {r for r in got if r[2] in chosen} == redone
    assert {r[0] for r in got if r[2] in chosen} == {"sql"}


def test_a_chosen_day_left_without_questions_is_cleared(spark, tmp_path):
    p = RunParams(start=D(2024, 3, 1), as_of=D(2024, 3, 6))
    terms = spark.createDataFrame([("python", 1)], "term string, rank int")
    schema = "question_id long, tags array<string>, creation_date long"
    questions = spark.createDataFrame([(i, ["python"], day(D(2024, 3, 1 + i)) + 60) for i in range(5)], schema)
    table = str(tmp_path / "staged_tags")
    sinks.replace(daily_raw_tag_counts(questions, terms, p.start, p.end, 100), table, ["date_stackex"])
    left = questions.where("question_id <> 1")
    refresh = SimpleNamespace(spark=spark, p=p, questions=lambda: left, terms=lambda: terms)
    got = rebuild_days(refresh, table, D(2024, 3, 2), D(2024, 3, 3)).collect()
    assert sorted(r.date_stackex for r in got) == [D(2024, 3, d) for d in (1, 3, 4, 5)]

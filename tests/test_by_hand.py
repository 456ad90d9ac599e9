"""Joins, counts and reports against rows worked out by hand, from small tables made up for the tests."""

import datetime as dt

from skillscope import schemas
from skillscope.config import RunParams, day_epoch
from skillscope.plans import job_reports, qa, qa_reports, vocabulary

DAY = 86_400


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def archive(spark, *questions):
    """Catalogue rows of (question_id, last_activity_date, creation_date, tags, title), all else null."""
    names = ("question_id", "last_activity_date", "creation_date", "tags", "title")
    return spark.createDataFrame([{f.name: None for f in schemas.QUESTION_ARCHIVE} | dict(zip(names, q)) for q in questions],
                                 schemas.QUESTION_ARCHIVE)


def test_missing_parents_are_named_once(spark):
    questions = spark.createDataFrame([(1,), (1,), (None,)], "question_id long")
    answers = spark.createDataFrame([(10, 1), (11, 2), (12, 2), (13, None), (14, 3)], "answer_id long, question_id long")
    assert rows(qa.missing_parents(questions, answers)) == [(2,), (3,)]


def test_parents_come_in_their_newest_version(spark):
    catalogue = archive(spark, (2, None, 0, ["a"], "undated"), (2, 5, 0, ["a"], "new"), (2, 4, 0, ["a"], "old"),
                        (3, None, 0, None, "only"), (4, 9, 0, ["a"], "not asked for"))
    missing = spark.createDataFrame([(2,), (3,), (5,)], "question_id long")
    assert rows(qa.archive_parents(catalogue, missing).select("question_id", "title")) == [(2, "new"), (3, "only")]


def test_questions_come_once_for_each_tracked_tag(spark):
    p = RunParams(start=dt.date(2024, 3, 1), as_of=dt.date(2024, 3, 3))
    first, end = day_epoch(p.start), day_epoch(p.as_of)
    catalogue = archive(spark, (1, 0, first, ["java", "c#", "java", "other"], ""), (2, 0, end - 1, ["java-8"], ""), (3, 0, end, ["java"], ""),
                        (4, 0, first - 1, ["java"], ""), (5, 0, end - 1, ["c#", None], ""), (6, 0, first, None, ""), (7, 0, None, ["java"], ""))
    terms = spark.createDataFrame([("java",), ("c#",), ("java",)], "term string")
    got = qa.select_by_tracked_tag(catalogue, terms, p).select("request_tag", "question_id")
    assert rows(got) == [("c#", 1), ("c#", 5), ("java", 1)]


def test_pulls_are_audited_by_tag_and_day(spark):
    at = lambda day, hour: dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)
    kind = "request_tag string, fetched_at timestamp, page long, has_more boolean, quota_remaining long, items array<struct<question_id:long>>"
    pages = spark.createDataFrame([
        ("java", at(1, 5), 1, True, 90, [(1,), (2,)]), ("java", at(1, 6), 2, False, 89, [(2,), (None,)]),
        ("java", at(2, 5), 1, True, 80, [(1,)]), (None, at(1, 5), 1, False, 70, [])], kind)
    assert rows(qa.pull_audit(pages, "questions", "question_id")) == sorted([
        ("questions", "java", dt.date(2024, 3, 1), 2, 4, 2, 2, False, 89),
        ("questions", "java", dt.date(2024, 3, 2), 1, 1, 1, 0, True, 80),
        ("questions", None, dt.date(2024, 3, 1), 1, 0, 0, 0, False, 70)], key=repr)


def test_answers_take_the_tags_of_their_question(spark):
    questions = spark.createDataFrame([(1, ["a", "b"]), (2, None), (None, ["c"])], "question_id long, tags array<string>")
    answers = spark.createDataFrame([(10, 1), (11, 1), (12, 2), (13, 3), (14, None)], "answer_id long, question_id long")
    assert rows(qa_reports.answers_with_tags(answers, questions)) == [(10, 1, ["a", "b"]), (11, 1, ["a", "b"]), (12, 2, None)]


def test_activity_needs_both_kinds_on_a_day_after_the_cutoff(spark):
    made = lambda *at: spark.createDataFrame([(t,) for t in at], "creation_date long")
    questions = made(DAY, DAY + 1, 2 * DAY - 1, 2 * DAY, 3 * DAY, None)
    answers = made(DAY, DAY + 5, 3 * DAY, 3 * DAY, 4 * DAY)
    got = qa_reports.qa_activity(questions, answers, after_epoch=DAY)
    assert rows(got) == [(dt.date(1970, 1, 2), 2, 1), (dt.date(1970, 1, 4), 1, 2)]


def test_shares_count_answers_of_matching_questions(spark):
    questions = spark.createDataFrame([(1, ["java"]), (2, ["javascript"]), (3, ["c#"]), (4, None)], "question_id long, tags array<string>")
    answers = spark.createDataFrame([(1,), (1,), (2,), (4,), (9,), (None,)], "question_id long")
    terms = spark.createDataFrame([("java", 1), ("javascript", 2), ("go", 3)], "term string, rank int")
    for limit in (100, 1):  # few terms, and more than are compared with every question
        assert rows(qa_reports.technology_share(questions, answers, terms, limit)) == [("go", 3, 0, 0), ("java", 1, 2, 3), ("javascript", 2, 1, 1)]


def test_keyword_pairs_keep_the_stored_order(spark):
    early, late = (dt.datetime(2024, 2, d, tzinfo=dt.timezone.utc) for d in (1, 2))
    stored = spark.createDataFrame([("react", late, 9), ("React", early, 5), ("Java", early, 7), ("", early, 99), (None, early, 1)],
                                   schemas.TECH_VOCABULARY)
    assert rows(vocabulary.keyword_pairs(stored)) == [("Java", "React"), ("Java", "react"), ("React", "react")]


def test_fetches_are_counted_and_one_day_deleted(spark):
    at = lambda day, hour: dt.datetime(2024, 4, day, hour)
    log = spark.createDataFrame([("1", "Java", at(1, 23)), ("1", "Java", at(1, 23)), ("1", "", at(2, 0)), ("2", None, at(2, 0)),
                                 (None, "Go", at(2, 18)), ("3", "Go", at(3, 0))], "job_id string, technology string, request_date timestamp_ntz")
    assert rows(job_reports.snapshot_load_counts(log)) == [
        (at(1, 23), 2, 1, 1), (at(2, 0), 2, 2, 1), (at(2, 18), 1, 0, 1), (at(3, 0), 1, 1, 1)]
    kept = job_reports.without_fetch_day(log, dt.date(2024, 4, 2))
    assert rows(kept.select("job_id", "request_date")) == [("1", at(1, 23)), ("1", at(1, 23)), ("3", at(3, 0))]

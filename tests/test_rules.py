"""Semantics of single operators on small hand-built rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F
from skillscope.functions.dates import day_spine, epoch_day
from skillscope.operators.dedup import desc_nulls_lowest, latest_per_key
from skillscope.operators.matching import substring_matches, with_terms
from skillscope.plans.qa import off_topic, prune
from skillscope.plans.qa_staging import classify_raw_tags
from skillscope.plans.trends import days_to_load, rounded_mean_scores
from skillscope.plans.vocabulary import extend_vocabulary, ranked_terms, top_technologies
from skillscope import schemas

TS = dt.datetime(2024, 2, 26, 6, 0, tzinfo=dt.timezone.utc)


def vocab(spark, names):
    rows = [(n, TS, 100 - i) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, schemas.TECH_VOCABULARY)


def test_epoch_day_is_utc_in_any_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1650931199,), (1650931200,)], "s long")
        got = [r[0] for r in df.select(epoch_day(F.col("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.date(2022, 4, 25), dt.date(2022, 4, 26)]


def test_day_spine_reversed_is_empty(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 3), dt.date(2024, 1, 1)), (dt.date(2024, 1, 1), dt.date(2024, 1, 2))],
                               "a date, b date")
    got = [r[0] for r in df.select(day_spine(F.col("a"), F.col("b"))).collect()]
    assert got == [[], [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]]


def test_latest_per_key_nulls_lowest_and_ties(spark):
    rows = [(1, 5, 1, "a"), (1, None, 9, "b"), (1, 7, 0, "c"), (2, None, 1, "d"), (2, None, 3, "e"),
            (3, 4, 2, "f"), (3, 4, 2, "f")]
    df = spark.createDataFrame(rows, "id long, ts long, score long, v string")
    out = latest_per_key(df, "id", desc_nulls_lowest("ts") + desc_nulls_lowest("score"))
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, 7, 0, "c"), (2, None, 3, "e"), (3, 4, 2, "f")]
    again = latest_per_key(out, "id", desc_nulls_lowest("ts") + desc_nulls_lowest("score"))
    assert sorted(tuple(r) for r in again.collect()) == got


def test_pair_scores_round_half_to_even(spark):
    df = spark.createDataFrame([("d", "x", 2), ("d", "x", 3), ("d", "y", 3), ("d", "y", 4), ("d", "z", None)],
                               "date string, technology string, value long")
    got = sorted(tuple(r) for r in rounded_mean_scores(df).collect())
    assert got == [("d", "x", 2.0), ("d", "y", 4.0)]


def test_top_k_excludes_blank_and_breaks_ties_by_name(spark):
    rows = [("",)] * 5 + [("B",)] * 2 + [("A",)] * 2 + [("C",)]
    df = spark.createDataFrame(rows, "technology string")
    got = [tuple(r) for r in top_technologies(df, 2).orderBy("rank").collect()]
    assert got == [("A", 2, 1), ("B", 2, 2)]


def test_vocabulary_only_grows(spark):
    stored = vocab(spark, ["A"])
    run1 = spark.createDataFrame([("A", 9, 1)], "technology string, count long, rank int")
    run2 = spark.createDataFrame([("B", 3, 1)], "technology string, count long, rank int")
    v1 = extend_vocabulary(stored, run1, dt.datetime(2024, 5, 31, tzinfo=dt.timezone.utc))
    v2 = extend_vocabulary(v1, run2, dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc))
    got = sorted((r.technology, r["count"]) for r in v2.collect())
    assert got == [("A", 100), ("B", 3)]
    assert v1.count() == 1


def test_ranked_terms_merge_case_and_skip_blank(spark):
    v = spark.createDataFrame([("React", TS, 10), ("react", TS + dt.timedelta(days=1), 50), ("", TS, 99),
                               ("Java", TS, 20), (None, TS, 1)], schemas.TECH_VOCABULARY)
    got = sorted(tuple(r) for r in ranked_terms(v).collect())
    assert got == [("java", "Java", 1), ("react", "React", 2)]


def test_prune_by_literal_substring(spark):
    q = spark.createDataFrame([(1, ["django"]), (2, ["rust"]), (3, None), (4, []), (5, ["c%"])],
                              "question_id long, tags array<string>")
    terms = spark.createDataFrame([("go", 1), ("%", 2)], "term string, rank int")
    got = sorted(r[0] for r in off_topic(q, terms, 100).collect())
    assert got == [2, 4]
    none = spark.createDataFrame([], "term string, rank int")
    assert off_topic(q, none, 100).count() == 0
    a = spark.createDataFrame([(10, 2), (11, 99), (12, None), (13, 1)], "answer_id long, question_id long")
    kept_q, kept_a = prune(q, a, off_topic(q, terms, 100))
    assert sorted(r["answer_id"] for r in kept_a.collect()) == [11, 12, 13]
    assert sorted(r["question_id"] for r in kept_q.collect()) == [1, 3, 5]


def test_substring_matches_without_broadcast_equals_broadcast(spark):
    texts = spark.createDataFrame([("python,pandas",), ("java-8",), ("c++",), (None,), ("",)], "text string")
    terms = spark.createDataFrame([("java",), ("pan",), ("c++",), ("python,p",), ("",)], "term string")
    small = sorted(tuple(r) for r in substring_matches(texts, "text", terms, "term", 100).collect())
    large = sorted(tuple(r) for r in substring_matches(texts, "text", terms, "term", 1).collect())
    assert small == large == [("c++", "c++"), ("java-8", "java"), ("python,pandas", "pan"),
                              ("python,pandas", "python,p")]


def test_classify_raw_tags_rules(spark):
    terms = spark.createDataFrame([("sql", 1), ("mysql", 2)], "term string, rank int")
    raw = spark.createDataFrame([("mysql",), ("rx-java",), ("javascript-es6",), ("css",), ("Java",)], "raw_tag string")
    got = dict((r[0], r[1]) for r in classify_raw_tags(raw, terms, 100).collect())
    assert got == {"mysql": "sql", "rx-java": "java", "javascript-es6": "javascript",
                   "css": "not_in_top_10", "Java": "not_in_top_10"}


def test_days_to_load(spark):
    y = dt.date(2022, 4, 27)
    empty = spark.createDataFrame([], "day date")
    assert [r[0] for r in days_to_load(empty, y, 3).orderBy("day").collect()] == [
        dt.date(2022, 4, 24), dt.date(2022, 4, 25), dt.date(2022, 4, 26), y]
    has_y = spark.createDataFrame([(y,)], "day date")
    assert days_to_load(has_y, y, 3).count() == 0
    old = spark.createDataFrame([(dt.date(2022, 4, 20),)], "day date")
    assert [r[0] for r in days_to_load(old, y, 3).collect()] == [y]


def test_trend_matrix_keeps_case_variants_apart(spark):
    from skillscope.plans.trends import trend_matrix
    df = spark.createDataFrame([("m1", "React", 1.0), ("m1", "react", 3.0), ("m1", "Node.js", 2.0),
                                ("m1", "Node.js", 4.0), ("m2", "React", 5.0)],
                               "date string, technology string, value double")
    df = df.union(spark.createDataFrame([("m1", "react_2", 7.0)], df.schema))
    assert {r.date: r.scores for r in trend_matrix(df).collect()} == {
        "m1": {"React": 1.0, "react": 3.0, "react_2": 7.0, "Node.js": 3.0}, "m2": {"React": 5.0}}


def test_rank_all_is_a_total_numbering_across_partitions(spark, tmp_path):
    from skillscope.operators.topk import rank_all
    rows = [(f"t{i:05d}", (i * 7919) % 13) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, n long").repartition(7)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = rank_all(df, [F.desc("n"), F.asc("k")], str(tmp_path / "sorted"))
        got = sorted((r.rank, r.k) for r in out.collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    want = [(i + 1, k) for i, (k, n) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))]
    assert got == want


def test_parse_array_literal(spark):
    from skillscope.functions.tags import parse_array_literal
    df = spark.createDataFrame([("{python,pandas}",), ("{}",), ("{c#}",)], "t string")
    assert [r[0] for r in df.select(parse_array_literal(F.col("t"))).collect()] == [["python", "pandas"], [""], ["c#"]]


def test_very_many_terms_take_one_pass(spark):
    terms = spark.range(50_000).select(F.concat(F.lit("t"), "id", F.lit("x")).alias("term"))
    texts = spark.createDataFrame([(1, "t7x,at49999x-t7x"), (2, "t7"), (3, None), (4, "")], "id long, text string")
    got = {r.id: r.found_terms for r in with_terms(texts, "text", terms, "term", 100_000).collect()}
    assert got == {1: ["t49999x", "t7x"], 2: [], 3: [], 4: []}
    assert got == {r.id: r.found_terms for r in with_terms(texts, "text", terms, "term", 10).collect()}

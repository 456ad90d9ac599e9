"""Item fields that no schema declares, from landed files to the cleaned tables."""

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from skillscope.config import RunParams, new_workspace
from skillscope.plans import trends
from skillscope.plans.qa import QaRefresh, field_growth, land_all_fields
from skillscope.sources import sinks
from skillscope.sources.landed import Landed


def landed_with_new_fields(spark, data_dir, folder):
    """The smallest tables in three files: without new fields, with ``place`` as text, and as a number."""
    base = f"{data_dir}/sf0.001"
    pages = Landed(spark, base).question_pages
    new = {0: lambda i: i, 1: lambda i: i.withField("place", F.lit("Bern")).withField("owner.badges", F.array(F.lit("gold"))),
           2: lambda i: i.withField("place", F.lit(3001))}
    for third, change in new.items():
        pages.where(f"page_id % 3 = {third}").withColumn("items", F.transform("items", change)).coalesce(1) \
            .write.mode("append").parquet(f"{folder}/question_pages.parquet")
    for name in ("answer_pages", "question_archive", "tech_vocabulary"):
        getattr(Landed(spark, base), name).write.parquet(f"{folder}/{name}.parquet")
    return Landed(spark, str(folder))


def test_fields_of_two_types_reach_the_cleaned_table(spark, data_dir, tmp_path):
    landed, ws = landed_with_new_fields(spark, data_dir, tmp_path), new_workspace(spark, "test")
    refresh = QaRefresh(spark, landed, ws, RunParams())
    cleaned = refresh.pruned()[0]
    place = lambda kind: F.try_variant_get("place", "$", kind)
    kinds = cleaned.select(place("string").alias("text"), place("bigint").alias("number")).distinct().collect()
    assert {(r.text, r.number) for r in kinds} >= {("Bern", None), ("3001", 3001), (None, None)}
    assert cleaned.where(F.try_variant_get("owner_badges", "$[0]", "string") == "gold").count() > 0
    plain = QaRefresh(spark, Landed(spark, f"{data_dir}/sf0.001"), f"{ws}/plain", RunParams()).questions()
    assert refresh.questions().exceptAll(plain).isEmpty() and plain.exceptAll(refresh.questions()).isEmpty()


def test_pages_are_appended_once_and_growth_is_reported(spark, data_dir, tmp_path):
    landed, table = landed_with_new_fields(spark, data_dir, tmp_path), f"{new_workspace(spark, 'test')}/raw"
    once = land_all_fields(spark, landed.question_pages.where("page_id % 3 = 0"), table).count()
    whole = land_all_fields(spark, landed.question_pages, table)
    assert once < whole.count() == land_all_fields(spark, landed.question_pages, table).count()
    found = {r.field: r.rows for r in field_growth(whole, "questions").collect()}
    assert found["question_id"] == whole.count() and found["place"] == whole.count() - once


def test_backfilled_questions_are_in_the_stored_table(spark, data_dir):
    ws = new_workspace(spark, "test")
    returned = QaRefresh(spark, Landed(spark, f"{data_dir}/sf0.001"), ws, RunParams()).backfill()
    stored = sinks.read_table(spark, sinks.latest_version(spark, f"{ws}/questions"))
    steps = {r.step for r in spark.read.parquet(f"{ws}/audit").select("step").distinct().collect()}
    assert stored.count() == returned.count() and steps >= {"collect_questions", "dedup_questions", "dedup_answers", "backfill_parents"}


def test_a_day_is_loaded_once(spark, data_dir):
    later = replace(RunParams(), as_of=RunParams().as_of + dt.timedelta(days=1))  # its yesterday has not landed
    ws = new_workspace(spark, "test")
    assert [r.day for r in trends.load_day_once_job(spark, f"{data_dir}/sf0.001", later, ws).collect()] == [later.end]
    assert trends.load_day_once_job(spark, f"{data_dir}/sf0.001", later, ws).count() == 0
    assert sinks.read_loads(spark, f"{ws}/loaded_days", "day date").count() == 1

"""Landing of Q&A pages: pages land once, and later fields become new columns."""

import datetime as dt

from pyspark.sql import functions as F

from skillscope.plans.qa import land_pages
from skillscope.sources.landed import Landed
from skillscope.sources.qa_pages import collect_items


def test_pages_land_once(spark, data_dir, tmp_path):
    pages = Landed(spark, f"{data_dir}/odd").question_pages
    table = str(tmp_path / "raw_questions")
    first = land_pages(spark, pages, table).count()
    assert first == collect_items(pages).count()
    assert land_pages(spark, pages, table).count() == first
    more = land_pages(spark, pages.limit(0), table).count()
    assert more == first


def test_new_item_fields_become_columns(spark, tmp_path):
    """Made-up pages; the second day's items have a field that no schema declares."""
    from skillscope.plans.qa import field_growth, land_all_fields
    def pages(day, items, fields):
        kind = f"page_id long, fetched_at timestamp, items array<struct<question_id:long,{fields}>>"
        return spark.createDataFrame([(1, day, items)], kind)
    first, second = dt.datetime(2024, 5, 1, 12), dt.datetime(2024, 5, 2, 12)
    table = str(tmp_path / "raw")
    land_all_fields(spark, pages(first, [(1, [], None), (2, None, (7,))], "tags:array<string>,owner:struct<user_id:long>"), table)
    raw = land_all_fields(spark, pages(second, [(1, None, 5), (3, "x", None)], "badge:string,migrated_at:long"), table)
    assert sorted((r.question_id, r.badge) for r in raw.where("badge is not null or question_id = 2").collect()) == [(2, None), (3, "x")]
    found = sorted((r.field, r.added_on.day, r.rows) for r in field_growth(raw, "questions").collect())
    assert found == [("badge", 2, 1), ("owner_user_id", 1, 1), ("question_id", 1, 4), ("tags", 1, 1)]


def test_pages_from_json_round_trip(spark, data_dir):
    from skillscope import schemas
    from skillscope.sources.qa_pages import JSON_TIMESTAMP_FORMAT, pages_from_json
    from tests.oracle import spark_rows
    pages = Landed(spark, f"{data_dir}/odd").question_pages
    as_text = pages.select(F.to_json(F.struct(*pages.columns), {"timestampFormat": JSON_TIMESTAMP_FORMAT}).alias("body"))
    back = pages_from_json(as_text, "body", schemas.QUESTION_PAGES)
    assert back.columns == pages.columns
    assert spark_rows(back) == spark_rows(pages)


def test_vocabulary_refresh_creates_then_only_grows(spark, data_dir, tmp_path):
    from skillscope.config import RunParams
    from skillscope.plans.vocabulary import refresh_vocabulary
    landed = Landed(spark, f"{data_dir}/odd")
    p = RunParams()
    fresh = refresh_vocabulary(spark, landed.job_postings, str(tmp_path / "none"), p)
    assert fresh.count() == 10 and fresh.where("technology = ''").count() == 0
    table = str(tmp_path / "vocab")
    first = refresh_vocabulary(spark, landed.job_postings, table, p, seed=landed.tech_vocabulary)
    rows = sorted(tuple(r) for r in first.collect())
    stored = sorted(tuple(r) for r in landed.tech_vocabulary.collect())
    assert [r for r in rows if r in stored] == stored
    again = refresh_vocabulary(spark, landed.job_postings, table, p, seed=landed.tech_vocabulary)
    assert sorted(tuple(r) for r in again.collect()) == rows
    newest = max(r[1] for r in stored)
    assert all(r[1] > newest for r in rows if r not in stored)


def test_vocabulary_admits_a_newcomer_once(spark, data_dir, tmp_path):
    from skillscope.config import RunParams
    from skillscope.plans.vocabulary import refresh_vocabulary
    landed = Landed(spark, f"{data_dir}/odd")
    postings = landed.job_postings
    one = postings.first()
    busy = spark.range(50_000).select(*[F.lit(one[c]).cast(postings.schema[c].dataType).alias(c)
                                        for c in postings.columns]).withColumn("technology", F.lit("Zig"))
    log = postings.unionByName(busy)
    table = str(tmp_path / "vocab")
    first = refresh_vocabulary(spark, log, table, RunParams(), seed=landed.tech_vocabulary)
    zig = first.where("technology = 'Zig'").collect()
    assert len(zig) == 1 and zig[0]["count"] == 50_000
    assert zig[0]["import_ts"] > landed.tech_vocabulary.agg(F.max("import_ts")).first()[0]
    again = refresh_vocabulary(spark, log, table, RunParams(), seed=landed.tech_vocabulary)
    assert again.count() == first.count()

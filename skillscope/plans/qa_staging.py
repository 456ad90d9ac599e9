"""Daily Q&A activity per raw tag and per tracked tag."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..config import RunParams, day_epoch, new_workspace
from ..functions.dates import day_spine, epoch_day
from ..functions.tags import UNMATCHED_LABEL, java_override
from ..operators.indexing import index_to_peak
from ..operators.joins import broadcast_if_small, semi_join_in
from ..operators.matching import substring_matches
from ..sources import sinks
from ..sources.landed import Landed
from ..sources.qa_pages import collect_items
from .qa import QaRefresh
from .vocabulary import ranked_terms

QA_SOURCE = "stackexchange"
STAGED_TAG_COLUMNS = ["tags", "size", "date_stackex", "source", "tag_stackex"]


def best_terms(raw_tags: DataFrame, terms: DataFrame, limit: int) -> DataFrame:
    """Per distinct raw tag that some term occurs in: the best-ranked such term."""
    raw = raw_tags.select("raw_tag").where(F.col("raw_tag").isNotNull()).distinct()
    ranked = terms.select("term", "rank")
    matches = substring_matches(raw, "raw_tag", ranked, "term", limit)
    ranked_side, _ = broadcast_if_small(ranked, limit)
    return matches.join(ranked_side, "term").groupBy("raw_tag").agg(F.min_by("term", "rank").alias("_best"))


def main_tag(raw_tag: F.Column, best: F.Column) -> F.Column:
    """'javascript', then 'java', for raw tags containing them, tracked or not; else the
    best-ranked term occurring in the tag; else the label for untracked tags."""
    return F.coalesce(java_override(raw_tag), best, F.lit(UNMATCHED_LABEL))


def classify_raw_tags(raw_tags: DataFrame, terms: DataFrame, limit: int) -> DataFrame:
    """Main tag of each distinct raw tag; matching is by literal, case-sensitive substring."""
    raw = raw_tags.select("raw_tag").where(F.col("raw_tag").isNotNull()).distinct()
    best = best_terms(raw, terms, limit)
    return raw.join(best, "raw_tag", "left").select("raw_tag", main_tag(F.col("raw_tag"), F.col("_best")).alias("main_tag"))


def daily_raw_tag_counts(questions: DataFrame, terms: DataFrame, first: dt.date, last: dt.date,
                         limit: int) -> DataFrame:
    """Occurrences of each raw tag on questions created on each UTC day of [first, last].

    Counting happens before classification, so each distinct raw tag is
    classified once.
    """
    lo, hi = day_epoch(first), day_epoch(last + dt.timedelta(days=1))
    rows = questions.where((F.col("creation_date") >= lo) & (F.col("creation_date") < hi))
    occurrences = rows.select(epoch_day(F.col("creation_date")).alias("date_stackex"),
                              F.explode("tags").alias("tags")).where(F.col("tags").isNotNull())
    return with_main_tags(occurrences.groupBy("date_stackex", "tags").agg(F.count(F.lit(1)).alias("size")), terms, limit)


def with_main_tags(counts: DataFrame, terms: DataFrame, limit: int) -> DataFrame:
    """Daily counts of raw tags (date_stackex, tags, size) with the main tag of each."""
    # The raw tags come from the counts themselves (the size test keeps the
    # aggregate whole), so both branches can share one shuffle of the counts.
    raw = counts.where(F.col("size") > 0).select(F.col("tags").alias("raw_tag"))
    best = best_terms(raw, terms, limit).withColumnRenamed("raw_tag", "tags")
    out = counts.join(best, "tags", "left")
    return out.select("tags", "size", "date_stackex", F.lit(QA_SOURCE).alias("source"),
                      main_tag(F.col("tags"), F.col("_best")).alias("tag_stackex"))


def stage_qa_index(staged_tags: DataFrame, terms: DataFrame, limit: int) -> DataFrame:
    """Daily count (tag occurrences) and index per tracked main tag."""
    tracked = semi_join_in(staged_tags, terms, "tag_stackex", "term", limit)
    daily = tracked.groupBy("date_stackex", "tag_stackex").agg(
        F.sum("size").alias("count_stackex"), F.min("source").alias("source"))
    indexed = index_to_peak(daily, "count_stackex", "tag_stackex", "indexed_stackex")
    return indexed.select("date_stackex", "tag_stackex", "count_stackex", "indexed_stackex", "source")


def stage_qa(refresh: QaRefresh, ws: str, with_index: bool = True) -> tuple[DataFrame, DataFrame | None]:
    """Write the staged raw-tag table (partitioned by day) and, unless not wanted, the staged index table.

    The index is computed from the stored raw-tag table, so the questions
    are read once for both.
    """
    p = refresh.p
    tags_path, index_path = f"{ws}/stackex_staged_tags", f"{ws}/stackex_staged_index"
    staged = daily_raw_tag_counts(refresh.questions(), refresh.terms(), p.start, p.end, p.broadcast_rows)
    sinks.replace(staged.repartition("date_stackex"), tags_path, ["date_stackex"])
    staged = sinks.read_table(refresh.spark, tags_path, schema=staged.schema).select(*STAGED_TAG_COLUMNS)
    if not with_index:
        return staged, None
    sinks.replace(stage_qa_index(staged, refresh.terms(), p.broadcast_rows), index_path)
    return staged, sinks.read_table(refresh.spark, index_path)


def rebuild_days(refresh: QaRefresh, tags_path: str, first: dt.date, last: dt.date) -> DataFrame:
    """Recompute the staged raw-tag rows of days [first, last] and replace only those days.

    A chosen day that has no rows any more gets one row of size 0 in place of its old ones,
    which readers leave out.
    """
    redo = daily_raw_tag_counts(refresh.questions(), refresh.terms(), first, last, refresh.p.broadcast_rows)
    days = refresh.spark.range(1).select(F.explode(day_spine(F.lit(first), F.lit(last))).alias("date_stackex"))
    emptied = days.join(redo.select("date_stackex").distinct(), "date_stackex", "left_anti").withColumn("size", F.lit(0).cast("long"))
    sinks.overwrite_partitions(redo.unionByName(emptied, allowMissingColumns=True).repartition("date_stackex"), tags_path, ["date_stackex"])
    return sinks.read_table(refresh.spark, tags_path, schema=redo.schema).where("size > 0").select(*STAGED_TAG_COLUMNS)


# ----------------------------------------------------------------- jobs

def _refresh(spark, base, params, job):
    ws = new_workspace(spark, job)
    return QaRefresh(spark, Landed(spark, base), ws, params or RunParams()), ws


def classify_raw_tags_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    p = params or RunParams()
    landed = Landed(spark, base)
    items = collect_items(landed.question_pages, lineage=False)
    raw = items.select(F.explode("tags").alias("raw_tag"))
    return classify_raw_tags(raw, ranked_terms(landed.tech_vocabulary), p.broadcast_rows)


def stage_qa_tags_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    r, ws = _refresh(spark, base, params, "stage_qa_tags")
    return stage_qa(r, ws, with_index=False)[0]


def stage_qa_index_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    """The staged index table alone, folded straight from the daily raw-tag counts."""
    r, ws = _refresh(spark, base, params, "stage_qa_index")
    p = r.p
    counts = daily_raw_tag_counts(r.questions(), r.terms(), p.start, p.end, p.broadcast_rows)
    path = f"{ws}/stackex_staged_index"
    sinks.replace(stage_qa_index(counts, r.terms(), p.broadcast_rows), path)
    return sinks.read_table(spark, path)


REBUILD_DAYS = (dt.date(2024, 4, 1), dt.date(2024, 4, 3))


def rebuild_qa_days_job(spark: SparkSession, base: str, params: RunParams | None = None,
                        days: tuple[dt.date, dt.date] = REBUILD_DAYS) -> DataFrame:
    r, ws = _refresh(spark, base, params, "rebuild_qa_days")
    stage_qa(r, ws, with_index=False)
    return rebuild_days(r, f"{ws}/stackex_staged_tags", *days)

"""Q&A refresh: collect landed pages, keep the newest versions, backfill parents, prune.

Tables written under a workspace ``ws``:

- ``raw_questions``, ``raw_answers``: flat items, appended, with page lineage;
  a page already landed is not appended again, and fields that appear in
  later batches become new columns (older rows read NULL).
- ``questions``, ``answers``: versioned; each step writes a new version and
  never rewrites the one it reads.
- ``audit``: counts recorded by each step.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas
from ..config import RunParams, new_workspace
from ..functions.dates import utc_day
from ..functions.tags import tag_text
from ..operators.dedup import desc_nulls_lowest, latest_per_key
from ..operators.joins import broadcast_if_small
from ..operators.matching import with_terms
from ..sources import sinks
from ..sources.landed import Landed
from ..sources.qa_pages import FETCHED_AT, PAGE_ID, collect_items, flat_columns, flat_names
from .concurrent import run_concurrently
from .vocabulary import ranked_terms

QUESTION_COLUMNS = flat_names(schemas.QUESTION_ITEM)
ANSWER_COLUMNS = flat_names(schemas.ANSWER_ITEM)


# ------------------------------------------------------------ collection

def land_pages(spark: SparkSession, pages: DataFrame, raw_table: str) -> DataFrame:
    """Append the items of pages not landed before to ``raw_table``; returns the raw table."""
    items = collect_items(pages)
    existed = sinks.committed(spark, raw_table)
    if existed:
        landed_pages = sinks.read_table(spark, raw_table, merge_schema=True).select(PAGE_ID, FETCHED_AT).distinct()
        items = items.join(landed_pages, [PAGE_ID, FETCHED_AT], "left_anti")
    sinks.append(items, raw_table)
    # A table made by this one write has one schema; earlier appends may differ.
    return sinks.read_table(spark, raw_table, merge_schema=existed)


def _newest_order() -> list:
    return (desc_nulls_lowest("last_activity_date") + desc_nulls_lowest("score")
            + desc_nulls_lowest(FETCHED_AT) + desc_nulls_lowest(PAGE_ID))


def newest_versions(raw: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per id, the landed version with the latest activity (NULL lowest), then
    the greater score, the later page fetch and the greater page id."""
    return latest_per_key(raw, key, _newest_order(), columns)


def item_columns(raw: DataFrame, declared: list[str]) -> list[str]:
    """The declared columns of a raw table, then those of fields that came later."""
    return declared + [c for c in raw.columns if c not in (*declared, PAGE_ID, FETCHED_AT)]


def missing_parents(question_items: DataFrame, answer_items: DataFrame) -> DataFrame:
    """Distinct question ids that answers refer to and no landed question carries."""
    referenced = answer_items.select("question_id").where(F.col("question_id").isNotNull()).distinct()
    present = question_items.select("question_id").distinct()
    return referenced.join(present, "question_id", "left_anti")


def archive_parents(archive: DataFrame, missing: DataFrame) -> DataFrame:
    """Newest archive version of each missing id, flattened like landed questions."""
    rows = archive.join(missing, "question_id", "left_semi")
    flat = rows.select(*flat_columns(schemas.QUESTION_ARCHIVE))
    order = desc_nulls_lowest("last_activity_date") + desc_nulls_lowest("score")
    return latest_per_key(flat, "question_id", order, QUESTION_COLUMNS)


def off_topic(questions: DataFrame, terms: DataFrame, limit: int) -> DataFrame:
    """Ids of questions whose tag text contains none of the terms (literal substrings).

    NULL tags are never off-topic; an empty list always is; with no terms,
    nothing is.
    """
    if terms.where("term <> ''").isEmpty():
        return questions.select("question_id").limit(0)
    texts = questions.where(F.col("tags").isNotNull()).select("question_id", tag_text(F.col("tags")).alias("text"))
    return with_terms(texts, "text", terms, "term", limit).where(F.size("found_terms") == 0).select("question_id").distinct()


def prune(questions: DataFrame, answers: DataFrame, off: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop off-topic questions and the answers to them; other answers stay,
    including those whose question was never found."""
    return (questions.join(off, "question_id", "left_anti"),
            answers.join(off, "question_id", "left_anti"))


def select_by_tracked_tag(archive: DataFrame, terms: DataFrame, params: RunParams) -> DataFrame:
    """Archive questions created in the run's interval, once per tracked term equal to one of their tags."""
    rows = archive.where((F.col("creation_date") >= params.start_epoch)
                         & (F.col("creation_date") < params.end_epoch_exclusive))
    tags = rows.select("*", F.explode(F.array_distinct("tags")).alias("_tag"))
    t, _ = broadcast_if_small(terms.select(F.col("term").alias("_tag")).distinct(), params.broadcast_rows)
    pulled = tags.join(t, "_tag", "inner")
    return pulled.select(F.col("_tag").alias("request_tag"), *flat_columns(schemas.QUESTION_ARCHIVE))


def pull_audit(pages: DataFrame, object_type: str, id_field: str) -> DataFrame:
    """Per pull (object type, request tag, UTC fetch day): pages, items, distinct ids,
    repeats, whether the last page still had more, least quota left."""
    from ..functions.dates import utc_day
    keyed = pages.select(F.lit(object_type).alias("object_type"), "request_tag",
                         utc_day(F.col("fetched_at")).alias("pull_date"),
                         "page", "has_more", "quota_remaining", "items")
    keys = ["object_type", "request_tag", "pull_date"]
    per_page = keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.size("items")).cast("long").alias("items"),
        F.max_by("has_more", F.struct("page", "has_more")).alias("truncated"),
        F.min("quota_remaining").alias("min_quota"))
    ids = (keyed.select(*keys, F.explode(F.col("items")[id_field]).alias("_id"))
           .where(F.col("_id").isNotNull())
           .distinct()
           .groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct_ids")))
    cond = [per_page[k].eqNullSafe(ids[k]) for k in keys]
    out = per_page.join(ids, cond, "left").select(
        *[per_page[k] for k in keys], "pages", "items",
        F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids"), "truncated", "min_quota")
    return out.select(*keys, "pages", "items", "distinct_ids",
                      (F.col("items") - F.col("distinct_ids")).alias("duplicate_items"),
                      "truncated", "min_quota")


def ingest_audit(question_pages: DataFrame, answer_pages: DataFrame) -> DataFrame:
    return pull_audit(question_pages, "questions", "question_id").unionByName(
        pull_audit(answer_pages, "answers", "answer_id"))


# ------------------------------------------------------------ the refresh

class QaRefresh:
    """The Q&A refresh over one workspace, step by step.

    Each step writes its table and returns it read back, so later steps
    read stored data and lineage stays short.
    """

    def __init__(self, spark: SparkSession, landed: Landed, ws: str, params: RunParams,
                 vocabulary: DataFrame | Callable[[], DataFrame] | None = None):
        """``vocabulary`` may be a function giving it, when it is still being built as
        collection and de-duplication (which do not need it) start."""
        self.spark, self.landed, self.ws, self.p = spark, landed, ws, params
        self._vocabulary = vocabulary if vocabulary is not None else landed.tech_vocabulary
        self._cache: dict[str, DataFrame] = {}
        self._pending: list[tuple[str, str, int]] = []
        self._locks: dict[str, threading.Lock] = {}
        self._guard = threading.Lock()

    def _once(self, name, build):
        """Build a step once, also when independent steps run in parallel threads."""
        with self._guard:
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            if name not in self._cache:
                self._cache[name] = build()
        return self._cache[name]

    def _record(self, step: str, metrics: dict[str, int]) -> None:
        """Note a step's counts; :meth:`flush_audit` appends them to the audit table."""
        with self._guard:
            self._pending.extend((step, k, int(v)) for k, v in metrics.items())

    def flush_audit(self) -> None:
        """Append the noted step counts to the audit table in one small write."""
        with self._guard:
            rows, self._pending = self._pending, []
        if rows:
            sinks.append(self.spark.createDataFrame(rows, "step string, metric string, value bigint"),
                         f"{self.ws}/audit")

    def _store(self, df: DataFrame, table: str) -> DataFrame:
        """Write ``df`` as the newest version of a table and read it back."""
        path = sinks.write_version(df, f"{self.ws}/{table}")
        return sinks.read_table(self.spark, path, schema=df.schema)

    def terms(self) -> DataFrame:
        """Ranked terms of the run, cached: a small dimension read by most steps."""
        return self._once("terms", lambda: ranked_terms(self.vocabulary).cache())

    @property
    def vocabulary(self) -> DataFrame:
        v = self._vocabulary
        return v() if callable(v) else v

    def _land(self, step: str, pages: DataFrame, table: str) -> DataFrame:
        path = f"{self.ws}/{table}"
        before = sinks.read_table(self.spark, path).count() if sinks.committed(self.spark, path) else 0
        raw = land_pages(self.spark, pages, path)
        self._record(step, {"rows": raw.count() - before})
        return raw

    def raw_questions(self) -> DataFrame:
        return self._once("raw_q", lambda: self._land("collect_questions", self.landed.question_pages, "raw_questions"))

    def raw_answers(self) -> DataFrame:
        return self._once("raw_a", lambda: self._land("collect_answers", self.landed.answer_pages, "raw_answers"))

    def dedup_questions(self) -> DataFrame:
        def build():
            raw = self.raw_questions()
            questions = self._store(newest_versions(raw, "question_id", item_columns(raw, QUESTION_COLUMNS)), "questions")
            self._record("dedup_questions", {"questions": questions.count()})
            return questions
        return self._once("dedup_q", build)

    def dedup_answers(self) -> DataFrame:
        def build():
            raw = self.raw_answers()
            answers = self._store(newest_versions(raw, "answer_id", item_columns(raw, ANSWER_COLUMNS)), "answers")
            self._record("dedup_answers", {"answers": answers.count()})
            return answers
        return self._once("dedup_a", build)

    def missing_parents(self) -> DataFrame:
        return self._once("missing", lambda: self._store(
            missing_parents(self.raw_questions(), self.raw_answers()), "missing_parents"))

    def backfill(self) -> DataFrame:
        """The newest questions, with the missing parents that the archive has appended to their table."""
        def build():
            # Answers are not needed here, but their de-duplication can run meanwhile.
            run_concurrently(self.dedup_questions, self.dedup_answers)
            missing = self.missing_parents()
            fetched = self._store(archive_parents(self.landed.question_archive, missing), "backfilled_questions")
            table = sinks.latest_version(self.spark, f"{self.ws}/questions")
            sinks.append(fetched, table)
            questions = sinks.read_table(self.spark, table, schema=self.dedup_questions().schema)
            m, f = missing.count(), fetched.count()
            self._record("backfill_parents", {"missing_ids": m, "backfilled_ids": f, "still_missing": m - f,
                                              "questions": questions.count()})
            self.flush_audit()
            return questions
        return self._once("backfill", build)

    def off_topic(self) -> DataFrame:
        return self._once("off", lambda: self._store(
            off_topic(self.backfill(), self.terms(), self.p.broadcast_rows), "off_topic"))

    def pruned(self) -> tuple[DataFrame, DataFrame]:
        def build():
            all_q, all_a = self.backfill(), self.dedup_answers()
            q, a = prune(all_q, all_a, self.off_topic())
            q, a = run_concurrently(lambda: self._store(q, "questions"), lambda: self._store(a, "answers"))
            kept_q, kept_a = q.count(), a.count()
            self._record("cascade_prune", {"kept_questions": kept_q, "kept_answers": kept_a,
                                           "removed_questions": all_q.count() - kept_q,
                                           "removed_answers": all_a.count() - kept_a})
            self.flush_audit()
            return q, a
        return self._once("pruned", build)

    def questions(self) -> DataFrame:
        return self.pruned()[0].select(*QUESTION_COLUMNS)

    def answers(self) -> DataFrame:
        return self.pruned()[1].select(*ANSWER_COLUMNS)

    def run(self) -> DataFrame:
        """All steps in order; returns the refreshed questions.

        The per-pull audit of the landed pages is written beside the step counts.
        """
        audit = f"{self.ws}/ingest_audit"
        run_concurrently(lambda: sinks.replace(ingest_audit(self.landed.question_pages, self.landed.answer_pages), audit),
                         self.dedup_questions, self.dedup_answers)
        self.backfill()
        return self.questions()


def _refresh(spark, base, params, job) -> QaRefresh:
    p = params or RunParams()
    return QaRefresh(spark, Landed(spark, base), new_workspace(spark, job), p)


# ----------------------------------------------------------------- jobs

def collect_questions_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    r = _refresh(spark, base, params, "collect_questions")
    raw = r.raw_questions()
    r.flush_audit()
    return raw.select(*QUESTION_COLUMNS)


def collect_answers_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    r = _refresh(spark, base, params, "collect_answers")
    raw = r.raw_answers()
    r.flush_audit()
    return raw.select(*ANSWER_COLUMNS)


def dedup_questions_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    r = _refresh(spark, base, params, "dedup_questions")
    out = r.dedup_questions()
    r.flush_audit()
    return out.select(*QUESTION_COLUMNS)


def dedup_answers_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    r = _refresh(spark, base, params, "dedup_answers")
    out = r.dedup_answers()
    r.flush_audit()
    return out.select(*ANSWER_COLUMNS)


def missing_parents_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    landed = Landed(spark, base)
    return missing_parents(collect_items(landed.question_pages, lineage=False),
                           collect_items(landed.answer_pages, lineage=False))


def backfill_parents_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    return _refresh(spark, base, params, "backfill_parents").backfill().select(*QUESTION_COLUMNS)


def off_topic_questions_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    return _refresh(spark, base, params, "off_topic_questions").off_topic()


def cascade_prune_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    r = _refresh(spark, base, params, "cascade_prune")
    q, a = r.pruned()
    return (q.select(F.lit("question").alias("kind"), F.col("question_id").alias("id"), "question_id")
            .unionByName(a.select(F.lit("answer").alias("kind"), F.col("answer_id").alias("id"), "question_id")))


def refresh_qa_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    return _refresh(spark, base, params, "refresh_qa").run()


def ingest_audit_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    landed = Landed(spark, base)
    return ingest_audit(landed.question_pages, landed.answer_pages)


def select_by_tracked_tag_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    p = params or RunParams()
    landed = Landed(spark, base)
    pulled = select_by_tracked_tag(landed.question_archive, ranked_terms(landed.tech_vocabulary), p)
    raw = f"{new_workspace(spark, 'select_by_tracked_tag')}/raw_questions"
    sinks.append(pulled, raw)
    return sinks.read_table(spark, raw).select("request_tag", *QUESTION_COLUMNS)


# ------------------------------------------------------- schema evolution

PULL_DATE = "pull_date"


def land_all_fields(spark: SparkSession, pages: DataFrame, table: str) -> DataFrame:
    """Append the items of pages not landed before with all their fields; returns the whole table.

    A field that earlier loads did not have becomes a new column, NULL in their rows.
    """
    raw = land_pages(spark, pages, table)
    return raw.withColumn(PULL_DATE, utc_day(F.col(FETCHED_AT))).drop(PAGE_ID, FETCHED_AT)


def field_growth(raw: DataFrame, object_type: str) -> DataFrame:
    """One row per field with values: the first pull day that carried it, and how many rows have it."""
    def facts(name: str):
        value = F.col(f"`{name}`")
        return F.struct(F.lit(object_type).alias("object_type"), F.lit(name).alias("field"),
                        F.min(F.when(value.isNotNull(), F.col(PULL_DATE))).alias("added_on"), F.count(value).alias("rows"))

    found = raw.agg(F.array(*[facts(c) for c in raw.columns if c != PULL_DATE]).alias("facts"))
    return found.select(F.inline("facts")).where("rows > 0")


def _land_both(spark: SparkSession, base: str, job: str) -> dict[str, DataFrame]:
    ws = new_workspace(spark, job)
    landed = Landed(spark, base)
    return {kind: land_all_fields(spark, pages, f"{ws}/raw_{kind}")
            for kind, pages in (("questions", landed.question_pages), ("answers", landed.answer_pages))}


def new_item_fields_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    """When each column of the raw questions and answers came, and how filled it is."""
    raw = _land_both(spark, base, "new_item_fields")
    return field_growth(raw["questions"], "questions").unionByName(field_growth(raw["answers"], "answers"))


def schema_evolving_append_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    """All landed question and answer items with every field that either has."""
    questions, answers = (raw.withColumn("object_type", F.lit(kind)) for kind, raw in _land_both(spark, base, "schema_evolving_append").items())
    return questions.unionByName(answers, allowMissingColumns=True)

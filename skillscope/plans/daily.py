"""The daily run on lasting tables: it takes in what landed since the last one and restages changed days.

A full run reads all history. Here the newest version of every question, the counts of every day, the
peak of every series and the last known values of every tag are kept between runs, so a run reads and
writes only the days that its new rows touch and, where gaps are filled from them, the days behind.

Tables under a workspace, each versioned by the number of the run: ``questions`` (newest versions,
bucketed by id), ``taken_pages``, ``wanted_parents``, ``raw_tags``, ``jobs``, ``qa`` and ``trends`` by
day, ``peaks``, ``filled`` by day, and ``runs``, which completes a run. One that breaks off is repeated.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce
from types import SimpleNamespace

from pyspark.sql import DataFrame, Row, SparkSession, functions as F

from ..config import RunParams, new_workspace
from ..functions.dates import epoch_day
from ..operators.dedup import latest_per_key
from ..operators.fill import forward_fill
from ..sources import sinks
from ..sources.buckets import read_buckets, write_buckets
from ..sources.day_tables import DayTable
from ..sources.landed import Landed
from ..sources.qa_pages import FETCHED_AT, PAGE_ID, collect_items
from .concurrent import run_concurrently
from .job_feed import ingest_feed, snapshot_log
from .job_staging import stage_jobs
from .qa import QUESTION_COLUMNS, _newest_order, archive_parents, off_topic
from .qa_staging import stage_qa_index, with_main_tags
from .trends import stage_trends
from .vocabulary import ranked_terms, refresh_vocabulary
from .warehouse import WAREHOUSE_COLUMNS

# The series that are scaled to their peaks: staged table, its value, the index in the warehouse.
SERIES = (("trends", "gg_trend_value", "indexed_google_trends"), ("jobs", "count_swissdevjobs", "indexed_swissdevjobs"),
          ("qa", "count_stackex", "indexed_stackex"))
VALUES = "gg_trend_value double, count_swissdevjobs bigint, salary_avg double, count_stackex bigint"
FILLED = [column.split()[0] for column in VALUES.split(", ")]
PEAKS = "series string, tag string, peak double"
HISTORY = "date date, tag string, gg_trend_value double, indexed_google_trends double, count_swissdevjobs bigint, " \
    "indexed_swissdevjobs double, salary_avg double, count_stackex bigint, indexed_stackex double, avg_indexed double"
# Whether a question's version was landed on a page; one from the archive gives way to any that was.
LANDED = "_landed"
VERSION = [*QUESTION_COLUMNS, FETCHED_AT, PAGE_ID, LANDED]


def merge_versions(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """The newest version of every question, from one stored and one incoming version of each at most.

    ``changed`` marks those that the incoming version is new or newer of; ``was`` then holds the day
    and tags that the question had. Only ``incoming`` is shuffled when ``stored`` is bucketed by id.
    """
    new = incoming.select("question_id", F.struct(*VERSION).alias("new"))
    if stored is None:
        return new.select("question_id", F.col("new").alias("version"), F.lit(True).alias("changed"),
                          F.lit(None).cast("struct<creation_date:bigint,tags:array<string>>").alias("was"))
    order = lambda side: F.struct(*[F.struct(F.col(f"{side}.{c}").isNotNull(), F.col(f"{side}.{c}"))
                                    for c in (LANDED, "last_activity_date", "score", FETCHED_AT, PAGE_ID)], F.col(side))
    both = stored.select("question_id", F.col("version").alias("old")).join(new, "question_id", "full_outer")
    takes = F.col("old").isNull() | (F.col("new").isNotNull() & (order("new") > order("old")))
    return both.select("question_id", F.when(takes, F.col("new")).otherwise(F.col("old")).alias("version"), takes.alias("changed"),
                       F.when(takes & F.col("old").isNotNull(), F.struct("old.creation_date", "old.tags")).alias("was"))


def compared_peaks(peaks: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """The ``peak`` of every (series, tag), from the peaks so far and the rows of changed days.

    ``lost`` marks those that a changed day held and nothing on these days reaches now: another
    day has the peak.
    """
    keys = ["series", "tag"]
    top = lambda rows, name: rows.groupBy(*keys).agg(F.max("value").alias(name))
    rows = peaks.join(top(before, "was"), keys, "left").join(top(after, "now"), keys, "full_outer")
    lost = (F.col("was") >= F.col("peak")) & ~F.coalesce(F.col("now") >= F.col("peak"), F.lit(False))
    return rows.select(*keys, F.greatest("peak", "now").alias("peak"), F.coalesce(lost, F.lit(False)).alias("lost"))


class DailyTables:
    """The lasting tables of daily runs in one workspace."""

    def __init__(self, spark: SparkSession, ws: str):
        self.spark, self.ws = spark, ws
        self.days = {name: DayTable(spark, f"{ws}/{name}", columns) for name, columns in (
            ("raw_tags", "tags string, size bigint"), ("trends", "tag string, gg_trend_value double"),
            ("jobs", "tag string, count_swissdevjobs bigint, salary_avg double"), ("qa", "tag string, count_stackex bigint"),
            ("filled", f"tag string, {VALUES}, shown boolean"))}

    def _kept(self, name: str, schema: str, run: int) -> DataFrame:
        """The rows of an appended table that runs before ``run`` added."""
        return sinks.read_table(self.spark, f"{self.ws}/{name}", schema=f"{schema}, run int").where(F.col("run") < run).drop("run")

    def _add(self, name: str, rows: DataFrame, run: int) -> DataFrame:
        sinks.replace(rows, f"{self.ws}/{name}/run={run}")
        return sinks.read_table(self.spark, f"{self.ws}/{name}/run={run}", schema=rows.schema)

    def last_run(self) -> tuple[int, Row | None]:
        """The number of the next run, and what the last one noted."""
        done = sinks.versions(self.spark, f"{self.ws}/runs")
        return (done[-1] + 1, sinks.read_table(self.spark, f"{self.ws}/runs/v={done[-1]}").first()) if done else (0, None)

    def _untaken(self, kind: str, rows: DataFrame, key: str, run: int) -> DataFrame:
        """The ``rows`` whose ``key`` no run before took; notes their keys as taken by this one."""
        taken = self._kept(f"taken/{kind}", "taken string", run)
        new = rows.join(taken, F.col(key).cast("string") == F.col("taken"), "left_anti")
        self._add(f"taken/{kind}", new.select(F.col(key).cast("string").alias("taken")).distinct(), run)
        return new

    def _take_questions(self, landed, run: int, buckets: int) -> DataFrame:
        """Merge newly landed questions, and parents that new answers need, into the stored versions."""
        stored = read_buckets(self.spark, f"{self.ws}/questions/run={run - 1}", "question_id", buckets) if run else None
        items = collect_items(self._untaken("question_pages", landed.question_pages, "page_id", run))
        answers = collect_items(self._untaken("answer_pages", landed.answer_pages, "page_id", run), lineage=False)
        wanted = answers.select("question_id").where("question_id is not null").union(
            self._kept("wanted_parents", "question_id bigint", run).where(F.lit(run > 0))).distinct()
        missing = wanted.join(items.select("question_id"), "question_id", "left_anti")
        if stored is not None:
            missing = missing.join(stored.select("question_id"), "question_id", "left_anti")
        missing = self._add("missing_parents", missing, run)
        found = self._add("found_parents", archive_parents(landed.question_archive, missing), run)
        self._add("wanted_parents", missing.join(found, "question_id", "left_anti"), run)
        newest = latest_per_key(items, "question_id", _newest_order(), [*QUESTION_COLUMNS, FETCHED_AT, PAGE_ID]).withColumn(LANDED, F.lit(True))
        incoming = newest.unionByName(found.withColumn(LANDED, F.lit(False)), allowMissingColumns=True)
        path = f"{self.ws}/questions/run={run}"
        write_buckets(merge_versions(stored, incoming), path, "question_id", buckets)
        return read_buckets(self.spark, path, "question_id", buckets)

    def _count_tags(self, questions: DataFrame, terms: DataFrame, earlier_terms: DataFrame | None, p: RunParams, run: int) -> list[dt.date]:
        """Add to the daily raw-tag counts what changed questions bring and take; returns the days.

        ``earlier_terms`` are given when the vocabulary has grown: a question that no term matched
        may now count.
        """
        rows = questions if earlier_terms is not None else questions.where("changed")
        now = rows.select("question_id", "version.creation_date", "version.tags")
        was = rows.select("question_id", F.when(F.col("changed"), F.col("was")).otherwise(
            F.struct("version.creation_date", "version.tags")).alias("was")).where("was is not null").select("question_id", "was.*")

        def counted(side: DataFrame, by: DataFrame, sign: int) -> DataFrame:
            side = side.where(F.col("creation_date") >= p.start_epoch)
            topical = side.join(off_topic(side, by, p.broadcast_rows), "question_id", "left_anti")
            return topical.select(epoch_day(F.col("creation_date")).alias("date"), F.explode("tags").alias("tags"), F.lit(sign).alias("n"))

        both = counted(now, terms, 1).union(counted(was, terms if earlier_terms is None else earlier_terms, -1))
        change = both.where("tags is not null").groupBy("date", "tags").agg(F.sum("n").alias("size")).where("size != 0")
        change = self._add("tag_changes", change, run)
        days = self._days(change)
        table = self.days["raw_tags"]
        rows = table.before(run).where(F.col("date").isin(days)).unionByName(change)
        table.write(run, rows.groupBy("date", "tags").agg(F.sum("size").alias("size")).where("size > 0"), days)
        return days

    @staticmethod
    def _days(rows: DataFrame) -> list[dt.date]:
        """The distinct dates of rows: no more than the calendar has."""
        return [r.date for r in rows.select("date").distinct().collect()]

    def run(self, landed, p: RunParams) -> DataFrame:
        """One daily run; returns the warehouse.

        ``landed`` holds the tables with all that has landed by now, or only what is new. ``start``
        must stay the same from run to run, and ``as_of`` must not go back.
        """
        spark, (run, last) = self.spark, self.last_run()
        buckets = last.buckets if last else p.id_buckets
        built: dict[str, DataFrame] = {}

        def feed_and_vocabulary() -> list[dt.date]:
            ingested = ingest_feed(spark, landed.job_feed_files, f"{self.ws}/feed_ingest")
            built["log"] = snapshot_log(landed.job_postings, ingested)
            built["vocabulary"] = refresh_vocabulary(spark, built["log"], f"{self.ws}/top_technologies", p, seed=landed.tech_vocabulary)
            files = ingested.select("file_id", F.col("fetch_day").alias("date")).distinct()
            return self._days(self._untaken("job_feed_files", files, "file_id", run))

        responses = landed.trend_responses
        job_days, questions, trend_days = run_concurrently(
            feed_and_vocabulary, lambda: self._take_questions(landed, run, buckets),
            lambda: self._days(self._untaken("requests", responses.withColumn("date", F.to_date("date")), "request_id", run)))
        log, vocabulary = built["log"], built["vocabulary"]
        terms = ranked_terms(vocabulary)
        version = sinks.latest_version(spark, f"{self.ws}/top_technologies")
        grown = last is not None and version != last.vocabulary
        tag_days = self._count_tags(questions, terms, ranked_terms(sinks.read_table(spark, last.vocabulary)) if grown else None, p, run)

        every = [p.start + dt.timedelta(days=n) for n in range((p.as_of - p.start).days)]

        def touched(days: list[dt.date]) -> list[dt.date]:
            """Days to restage: those with new rows or not staged yet, and all when terms are new."""
            return [d for d in every if last is None or grown or d >= last.as_of or d in set(days)]

        def jobs(days: list[dt.date]) -> DataFrame:
            rows = stage_jobs(log.where(F.col("fetch_day").isin(days)), vocabulary, p)
            return rows.select(F.col("date_swissdevjobs").alias("date"), F.col("tag_swissdevjobs").alias("tag"), "count_swissdevjobs", "salary_avg")

        def qa(days: list[dt.date]) -> DataFrame:
            counts = self.days["raw_tags"].before(run + 1).where(F.col("date").isin(days)).withColumnRenamed("date", "date_stackex")
            rows = stage_qa_index(with_main_tags(counts, terms, p.broadcast_rows), terms, p.broadcast_rows)
            return rows.select(F.col("date_stackex").alias("date"), F.col("tag_stackex").alias("tag"), "count_stackex")

        def trends(days: list[dt.date]) -> DataFrame:
            return stage_trends(responses.where(F.to_date("date").isin(days)), terms, p).select("date", "tag", "gg_trend_value")

        changed = {"jobs": touched(job_days), "qa": touched(tag_days), "trends": touched(trend_days)}
        run_concurrently(*[lambda name=name, stage=stage: self.days[name].write(run, stage(changed[name]), changed[name])
                           for name, stage in (("jobs", jobs), ("qa", qa), ("trends", trends)) if changed[name]] or [lambda: None])
        self._keep_peaks(changed, run)
        self._fill({d for days in changed.values() for d in days}, every[-1], run)
        note = spark.createDataFrame([(p.as_of, version, buckets)], "as_of date, vocabulary string, buckets int")
        sinks.write_version(note, f"{self.ws}/runs", run)
        return self.warehouse(run)

    def _keep_peaks(self, changed: dict[str, list[dt.date]], run: int) -> None:
        """Update the peaks; a whole series is read only where a changed day had its peak and lost it."""
        def values(until: int, all_days: bool = False) -> DataFrame:
            none = self.spark.createDataFrame([], "series string, tag string, value double")
            return reduce(DataFrame.union, [
                self.days[name].before(until).where(F.lit(True) if all_days else F.col("date").isin(changed[name]))
                .select(F.lit(name), "tag", F.col(value).cast("double")) for name, value, _ in SERIES if until and (all_days or changed[name])], none)

        peaks = sinks.read_table(self.spark, f"{self.ws}/peaks/run={run - 1}", schema=PEAKS)
        found = self._add("compared_peaks", compared_peaks(peaks, values(run), values(run + 1)), run)
        peaks, lost = found.where("not lost").drop("lost"), found.where("lost").select("series", "tag")
        if not lost.isEmpty():
            again = values(run + 1, all_days=True).join(lost, ["series", "tag"], "left_semi")
            peaks = peaks.union(again.groupBy("series", "tag").agg(F.max("value")))
        self._add("peaks", peaks, run)

    def _fill(self, changed: set[dt.date], end: dt.date, run: int) -> None:
        """Carry each tag's last known values from the day before the first changed one to the ``end``."""
        if not changed:
            return
        first, table = min(changed), self.days["filled"]
        signals = [self.days[name].before(run + 1).where(F.col("date") >= first) for name in ("trends", "jobs", "qa")]
        rows = reduce(lambda a, b: a.join(b, ["date", "tag"], "left"), signals).withColumn("shown", F.lit(True))
        stored = table.before(run)
        carried = stored.where(F.col("date") == first - dt.timedelta(days=1))
        tags = carried.select("tag").union(rows.select("tag")).distinct()
        grid = tags.select("tag", F.explode(F.sequence(F.lit(first), F.lit(end))).alias("date")).join(rows, ["date", "tag"], "left")
        filled = forward_fill(grid.fillna(False, ["shown"]).unionByName(carried), FILLED, "tag", "date").where(F.col("date") >= first)
        filled = self._add("filled_days", filled.select("date", "tag", *FILLED, "shown"), run)
        old = stored.where(F.col("date") >= first).select(*filled.columns)
        both = filled.withColumn("n", F.lit(1)).union(old.withColumn("n", F.lit(-1)))
        table.write(run, filled, self._days(both.groupBy(*filled.columns).agg(F.sum("n").alias("n")).where("n != 0")))

    def warehouse(self, run: int) -> DataFrame:
        """The warehouse as a run left it: gaps filled, every series as a share of its peak, and their mean."""
        peaks = sinks.read_table(self.spark, f"{self.ws}/peaks/run={run}", schema=PEAKS)
        by_tag = peaks.groupBy("tag").agg(*[F.max(F.when(F.col("series") == name, F.col("peak"))).alias(f"{name}_peak") for name, _, _ in SERIES])
        rows = self.days["filled"].before(run + 1).where("shown").join(by_tag, "tag", "left")
        rows = rows.withColumns({index: F.try_divide(F.col(value), F.col(f"{name}_peak")) * 100 for name, value, index in SERIES})
        mean = sum((F.col(index) for _, _, index in SERIES), F.lit(0.0)) / 3
        return rows.withColumn("avg_indexed", mean).select(*WAREHOUSE_COLUMNS)


def row_changes(before: DataFrame, after: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """The rows of ``after`` that ``before`` lacks or has with other values, by (date, tag)."""
    def differs(name: str):
        a, b = F.col(f"a.{name}"), F.col(f"b.{name}")
        return ~F.coalesce(F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b)), a.isNull() & b.isNull())

    values = [c for c in WAREHOUSE_COLUMNS if c not in ("date", "tag")]
    same = ~reduce(lambda x, y: x | y, map(differs, values))
    keys = (F.col("a.date") == F.col("b.date")) & (F.col("a.tag") == F.col("b.tag"))
    return after.alias("a").join(before.alias("b"), keys & same, "left_anti")


# ----------------------------------------------------------------- jobs

def _landed_by(landed: Landed, until: dt.datetime | None) -> SimpleNamespace:
    """The landed tables as they were at a time: files and pages fetched before it."""
    pages = {n: getattr(landed, n) for n in ("job_feed_files", "question_pages", "answer_pages")}
    whole = {n: getattr(landed, n) for n in ("job_postings", "tech_vocabulary", "question_archive", "trend_responses")}
    return SimpleNamespace(**{n: rows if until is None else rows.where(F.col("fetched_at") < F.lit(until)) for n, rows in pages.items()}, **whole)


def next_day_run_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    """Two daily runs on the same tables: the second takes in only what landed on the run's own day."""
    p = params or RunParams()
    tables, landed = DailyTables(spark, new_workspace(spark, "next_day_run")), Landed(spark, base)
    tables.run(_landed_by(landed, p.run_ts), p)
    return tables.run(_landed_by(landed, None), p)


HISTORY_RUNS = 7


def warehouse_history_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    """Every version of each warehouse row over the daily runs of a week, the last one taking in all that landed."""
    p = params or RunParams()
    ws, landed = new_workspace(spark, "warehouse_history"), Landed(spark, base)
    tables, history = DailyTables(spark, ws), f"{ws}/history"
    for back in reversed(range(HISTORY_RUNS)):
        day = replace(p, as_of=p.as_of - dt.timedelta(days=back))
        now = tables.run(_landed_by(landed, day.run_ts + dt.timedelta(days=1) if back else None), day)
        run = tables.last_run()[0] - 1
        changes = row_changes(tables.warehouse(run - 1), now) if run else now
        sinks.write_once(changes, f"{history}/run_date={day.as_of}")
    return sinks.read_table(spark, history, schema=f"{HISTORY}, run_date date").select("run_date", *WAREHOUSE_COLUMNS)

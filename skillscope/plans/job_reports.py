"""Data-quality reports and maintenance of the job snapshot log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..config import RunParams, new_workspace
from ..sources import sinks
from ..sources.landed import Landed


def job_quality_report(postings: DataFrame) -> DataFrame:
    """One row: rows, blank technologies, distinct technologies, jobs, fetches, fetch days, NULL pub dates.

    Each distinct count is its own column-pruned aggregation (distinct,
    then count), so no row is replicated per distinct column; the seven
    metrics are gathered into one row by a pivot-style aggregate.
    """
    simple = postings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("technology") == "").alias("blank_technology_rows"),
        F.count_if(F.col("pub_date").isNull()).alias("null_pub_dates"),
    )
    metrics = simple.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
        for m in ("rows", "blank_technology_rows", "null_pub_dates")])))
    for name, expr in (("distinct_technologies", F.col("technology")),
                       ("distinct_jobs", F.col("job_id")),
                       ("fetches", F.col("request_date")),
                       ("fetch_days", F.to_date("request_date"))):
        n = postings.select(expr.alias("v")).where(F.col("v").isNotNull()).distinct().agg(F.count(F.lit(1)).alias("value"))
        metrics = metrics.unionByName(n.select(F.lit(name).alias("metric"), "value"))
    order = ("rows", "blank_technology_rows", "distinct_technologies", "distinct_jobs",
             "fetches", "fetch_days", "null_pub_dates")
    return metrics.agg(*[F.max(F.when(F.col("metric") == m, F.col("value"))).cast("long").alias(m) for m in order])


def blank_technology_jobs(postings: DataFrame) -> DataFrame:
    """Jobs with an empty technology item, per fetch day, with their row count."""
    return (postings.where(F.col("technology") == "")
            .groupBy("job_id", F.to_date("request_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows")))


def snapshot_load_counts(postings: DataFrame) -> DataFrame:
    """Rows, distinct jobs and distinct technologies per fetch.

    Each distinct count is its own aggregation on (fetch, value) that
    combines map-side; the three per-fetch results are small and joined
    on the fetch time.
    """
    rows = postings.groupBy("request_date").agg(F.count(F.lit(1)).alias("rows"))

    def distinct_per_fetch(col, name):
        return (postings.select("request_date", col).where(F.col(col).isNotNull()).distinct()
                .groupBy("request_date").agg(F.count(F.lit(1)).alias(name)))

    out = (rows.join(distinct_per_fetch("job_id", "jobs"), "request_date", "left")
           .join(distinct_per_fetch("technology", "technologies"), "request_date", "left"))
    return out.select("request_date", "rows", F.coalesce("jobs", F.lit(0)).alias("jobs"),
                      F.coalesce("technologies", F.lit(0)).alias("technologies"))


def without_fetch_day(postings: DataFrame, day: dt.date) -> DataFrame:
    """The log without one fetch day's rows; comparisons on the raw column reach the scan."""
    lo = F.lit(day).cast("timestamp_ntz")
    hi = F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")
    return postings.where(~((F.col("request_date") >= lo) & (F.col("request_date") < hi)))


def published_on(pub_date: str) -> Column:
    """Whether a log row's publication date is exactly this text (``dd.MM.yyyy``); never NULL."""
    return F.col("pub_date").eqNullSafe(F.lit(pub_date))


def job_salary_history(postings: DataFrame) -> DataFrame:
    """One row per job and period of unchanged salary bounds, with its first and last fetch.

    A job's technologies and fetches landed twice are one sighting. A job missing from some
    fetches stays in its period; a return to an earlier salary starts a new one.
    """
    bounds = ["salary_lower_bound", "salary_upper_bound"]
    sightings = postings.select("job_id", "request_date", *bounds).distinct()
    in_order = Window.partitionBy("job_id").orderBy("request_date", *bounds)
    salary = F.struct(*bounds)  # never NULL itself, so the first sighting differs from the NULL before it
    starts = (~salary.eqNullSafe(F.lag(salary).over(in_order))).cast("int")
    periods = sightings.withColumn("starts", starts).withColumn("period", F.sum("starts").over(in_order).cast("int"))
    return periods.groupBy("job_id", "period", *bounds).agg(
        F.min("request_date").alias("first_seen"), F.max("request_date").alias("last_seen"), F.count(F.lit(1)).alias("fetches"))


# ----------------------------------------------------------------- jobs

def job_quality_report_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    return job_quality_report(Landed(spark, base).job_postings)


def blank_technology_jobs_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    return blank_technology_jobs(Landed(spark, base).job_postings)


def snapshot_load_counts_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    return snapshot_load_counts(Landed(spark, base).job_postings)


MAINTENANCE_DAY = dt.date(2024, 4, 2)


def delete_fetch_day_job(spark: SparkSession, base: str, params: RunParams | None = None,
                         day: dt.date = MAINTENANCE_DAY) -> DataFrame:
    """Rewrite the snapshot log without one fetch day, as a new table version."""
    table = f"{new_workspace(spark, 'delete_fetch_day')}/job_snapshot_log"
    path = sinks.write_version(without_fetch_day(Landed(spark, base).job_postings, day), table)
    return sinks.read_table(spark, path)


PUBLICATION_DAY = "03.04.2024"


def delete_publication_day_job(spark: SparkSession, base: str, params: RunParams | None = None,
                               pub_date: str = PUBLICATION_DAY) -> DataFrame:
    """Rewrite the snapshot log without the jobs published on one day; the removed rows stay in a table of their own."""
    ws, log = new_workspace(spark, "delete_publication_day"), Landed(spark, base).job_postings
    sinks.append(log.where(published_on(pub_date)), f"{ws}/removed_snapshots")
    return sinks.read_table(spark, sinks.write_version(log.where(~published_on(pub_date)), f"{ws}/job_snapshot_log"))


def job_salary_history_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    return job_salary_history(Landed(spark, base).job_postings)

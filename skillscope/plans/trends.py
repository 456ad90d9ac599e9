"""Search-interest series: long form, daily staging, all-time side tables, hourly history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..config import RunParams, new_workspace
from ..functions.dates import day_spine
from ..operators.indexing import index_to_peak
from ..operators.joins import semi_join_in
from ..operators.reshape import unpivot_pairs
from ..sources import sinks
from ..sources.landed import Landed
from .vocabulary import ranked_terms

HOURLY, ALL_TIME = "hourly", "all"
# Stored columns of an hourly history, which is partitioned by day.
SCORES = "date timestamp_ntz, technology string, value double, day date"
RESPONSE_KEYS = ["request_id", "geo", "timeframe", "date"]


def unpivot_trends(responses: DataFrame) -> DataFrame:
    """One row per (response row, keyword): kw1 with value1, and kw2 with value2 when kw2 is set."""
    long = unpivot_pairs(responses, RESPONSE_KEYS + ["is_partial"],
                         [("kw1", "value1"), ("kw2", "value2")], "technology", "value")
    return long.select(*RESPONSE_KEYS, "technology", "value", "is_partial")


def _series(responses: DataFrame, timeframe: str, region: str) -> DataFrame:
    return responses.where((F.col("timeframe") == timeframe) & (F.col("geo") == region))


def stage_trends(responses: DataFrame, terms: DataFrame, params: RunParams) -> DataFrame:
    """Daily mean interest per tracked tag over the staging range, and its index to the tag's peak.

    Every landed hour counts, repeats included; NULL values are ignored.
    """
    lo = F.lit(params.start).cast("timestamp_ntz")
    hi = F.lit(params.as_of).cast("timestamp_ntz")
    rows = (_series(responses, HOURLY, params.region)
            .where((F.col("date") >= lo) & (F.col("date") < hi))
            .select(F.lower("kw1").alias("tag"), F.to_date("date").alias("date"), "value1"))
    rows = semi_join_in(rows, terms, "tag", "term", params.broadcast_rows)
    daily = rows.groupBy("date", "tag").agg(F.avg("value1").alias("gg_trend_value"))
    indexed = index_to_peak(daily, "gg_trend_value", "tag", "indexed_google_trends")
    return indexed.select("date", "gg_trend_value", "indexed_google_trends", "tag")


def rounded_mean_scores(long: DataFrame, by_time: str = "date") -> DataFrame:
    """Per (time point, keyword): mean of non-NULL values, rounded half to even."""
    return (long.where(F.col("value").isNotNull())
            .groupBy(by_time, "technology")
            .agg(F.bround(F.avg("value"), 0).alias("value")))


def trends_pairwise(responses: DataFrame, region: str) -> DataFrame:
    """All-time scores comparable across keywords: rounded mean over every pair response."""
    pairs = _series(responses, ALL_TIME, region).where(F.col("kw2").isNotNull())
    return rounded_mean_scores(unpivot_trends(pairs)).select("date", "technology", "value")


def trends_single(responses: DataFrame, vocabulary: DataFrame, region: str, limit: int) -> DataFrame:
    """Each stored technology's own all-time series, as landed (nothing averaged)."""
    singles = _series(responses, ALL_TIME, region).where(F.col("kw2").isNull())
    singles = semi_join_in(singles, vocabulary, "kw1", "technology", limit)
    return singles.select("date", F.col("kw1").alias("technology"), F.col("value1").cast("double").alias("value"))


def days_to_load(loaded_days: DataFrame, yesterday: dt.date, backlog: int) -> DataFrame:
    """Days to add to a daily history.

    No day loaded: yesterday and the ``backlog`` days before it. Yesterday
    loaded: nothing. Otherwise yesterday alone; older gaps stay.
    """
    y = F.lit(yesterday)
    state = loaded_days.agg(F.count(F.lit(1)).alias("n"), F.max((F.col("day") == y).cast("int")).alias("has_y"))
    chosen = (F.when(F.col("n") == 0, day_spine(F.date_sub(y, backlog), y))
              .when(F.col("has_y") == 1, F.array().cast("array<date>"))
              .otherwise(F.array(y)))
    return state.select(F.explode(chosen).alias("day"))


def hourly_scores(responses: DataFrame, terms: DataFrame, days: DataFrame, params: RunParams) -> DataFrame:
    """Hourly rounded mean score per tracked keyword for the given days, with a ``day`` column."""
    hourly = unpivot_trends(_series(responses, HOURLY, params.region))
    hourly = hourly.withColumn("day", F.to_date("date"))
    hourly = hourly.join(F.broadcast(days), "day", "left_semi")  # at most backlog + 1 days
    tracked = hourly.withColumn("term", F.lower("technology"))
    tracked = semi_join_in(tracked, terms, "term", "term", params.broadcast_rows)
    scores = rounded_mean_scores(tracked, "date")
    return scores.select("date", "technology", "value", F.to_date("date").alias("day"))


def extend_hourly_history(spark: SparkSession, responses: DataFrame, terms: DataFrame, table: str,
                          params: RunParams) -> DataFrame:
    """Append the chosen days' hourly scores to the history table at ``table``.

    The loaded days are the history's own, so a second run on the same
    day appends nothing.
    """
    loaded = sinks.read_loads(spark, table, SCORES).select("day").distinct()
    days = days_to_load(loaded, params.end, params.backlog_days)
    scores = hourly_scores(responses, terms, days, params)
    sinks.append_load(scores, table, ["day"])
    return sinks.read_loads(spark, table, SCORES).select("date", "technology", "value")


def extend_pairwise_history(spark: SparkSession, responses: DataFrame, table: str, region: str) -> DataFrame:
    """Append to the history at ``table`` the hourly scores of all days it lacks; returns the whole history.

    ``responses`` are hourly answers for keyword pairs. Of a day that several loader runs
    landed, only the first run counts. A keyword's score is the rounded mean over its pairs,
    so scores compare across keywords.
    """
    rows = responses.where(F.col("geo") == region).withColumn("day", F.to_date("date"))
    rows = rows.join(sinks.read_loads(spark, table, SCORES).select("day").distinct(), "day", "left_anti")
    first = rows.groupBy("day").agg(F.min("run_at").alias("run_at"))
    long = unpivot_pairs(rows.join(first, ["day", "run_at"], "left_semi"), ["date"], [("kw1", "value1"), ("kw2", "value2")], "technology", "value")
    scores = rounded_mean_scores(long).select("date", "technology", "value", F.to_date("date").alias("day"))
    sinks.append_load(scores, table, ["day"])
    return sinks.read_loads(spark, table, SCORES).select("date", "technology", "value")


def trend_matrix(series: DataFrame) -> DataFrame:
    """One row per date with all its scores: a map from technology to value, the mean of repeats.

    A map holds any number of technologies, and keeps names apart that differ only in case.
    """
    means = series.where("technology is not null").groupBy("date", "technology").agg(F.avg("value").alias("value"))
    return means.groupBy("date").agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("technology", "value")))).alias("scores"))


def recent_hourly_scores(responses: DataFrame, terms: DataFrame, params: RunParams, days: int) -> DataFrame:
    """Hourly rounded mean score per tracked term over the ``days`` days before ``as_of``."""
    hi = F.lit(params.as_of).cast("timestamp_ntz")
    lo = F.lit(params.as_of - dt.timedelta(days=days)).cast("timestamp_ntz")
    hourly = _series(responses, HOURLY, params.region).where((F.col("date") >= lo) & (F.col("date") < hi))
    long = unpivot_trends(hourly).withColumn("technology", F.lower("technology"))
    long = semi_join_in(long, terms, "technology", "term", params.broadcast_rows)
    return rounded_mean_scores(long, "date")


# ----------------------------------------------------------------- jobs

def unpivot_trends_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    return unpivot_trends(Landed(spark, base).trend_responses)


def stage_trends_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    p = params or RunParams()
    landed = Landed(spark, base)
    path = f"{new_workspace(spark, 'stage_trends')}/google_trends"
    sinks.replace(stage_trends(landed.trend_responses, ranked_terms(landed.tech_vocabulary), p), path)
    return sinks.read_table(spark, path)


def trends_pairwise_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    p = params or RunParams()
    path = f"{new_workspace(spark, 'trends_pairwise')}/gt_interest_over_time_combo"
    sinks.replace(trends_pairwise(Landed(spark, base).trend_responses, p.region), path)
    return sinks.read_table(spark, path)


def trends_single_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    p = params or RunParams()
    landed = Landed(spark, base)
    path = f"{new_workspace(spark, 'trends_single')}/gt_interest_over_time_single"
    sinks.replace(trends_single(landed.trend_responses, landed.tech_vocabulary, p.region, p.broadcast_rows), path)
    return sinks.read_table(spark, path)


def load_day_once_job(spark: SparkSession, base: str, params: RunParams | None = None, ws: str | None = None) -> DataFrame:
    """Days to load, decided against the landed hourly responses of the region.

    Their scores go to the history in ``ws``, by default a new one. A day that it has already is
    not appended again.
    """
    p = params or RunParams()
    landed = Landed(spark, base)
    loaded = _series(landed.trend_responses, HOURLY, p.region).select(F.to_date("date").alias("day")).distinct()
    days = days_to_load(loaded, p.end, p.backlog_days)
    ws = ws or new_workspace(spark, "load_day_once")
    new = days.join(sinks.read_loads(spark, f"{ws}/loaded_days", "day date"), "day", "left_anti")
    path = sinks.write_version(new, f"{ws}/chosen_days")
    chosen = sinks.read_table(spark, path, schema="day date")
    sinks.append_load(hourly_scores(landed.trend_responses, ranked_terms(landed.tech_vocabulary), chosen, p),
                      f"{ws}/gt_historical_interest", ["day"])
    sinks.append_load(chosen, f"{ws}/loaded_days")
    return chosen


def trends_hourly_history_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    p = params or RunParams()
    landed = Landed(spark, base)
    table = f"{new_workspace(spark, 'trends_hourly_history')}/gt_historical_interest"
    return extend_hourly_history(spark, landed.trend_responses, ranked_terms(landed.tech_vocabulary), table, p)


def trend_matrix_report_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    """All-time single-keyword interest of the stored technologies, all of a month in one row."""
    p = params or RunParams()
    landed = Landed(spark, base)
    return trend_matrix(trends_single(landed.trend_responses, landed.tech_vocabulary, p.region, p.broadcast_rows))


RECENT_DAYS = 5


def trend_recent_matrix_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    """Hourly interest in the region over the five days before ``as_of``, all terms of an hour in one row."""
    p = params or RunParams()
    landed = Landed(spark, base)
    return trend_matrix(recent_hourly_scores(landed.trend_responses, ranked_terms(landed.tech_vocabulary), p, RECENT_DAYS))


def pairwise_hourly_history_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    p = params or RunParams()
    table = f"{new_workspace(spark, 'pairwise_hourly_history')}/gt_pairwise_history"
    return extend_pairwise_history(spark, Landed(spark, base).trend_pair_responses, table, p.region)

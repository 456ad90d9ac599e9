"""The warehouse table: the three staged signals per day and tag, gaps carried forward."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..config import RunParams, new_workspace
from ..operators.fill import forward_fill, forward_fill_global
from ..sources import sinks
from ..sources.landed import Landed
from .concurrent import run_concurrently
from .job_staging import stage_jobs, tracked_postings
from .qa import QaRefresh
from .qa_staging import stage_qa
from .trends import extend_pairwise_history, stage_trends

WAREHOUSE_COLUMNS = ["date", "tag", "gg_trend_value", "indexed_google_trends", "count_swissdevjobs",
                     "indexed_swissdevjobs", "salary_avg", "count_stackex", "indexed_stackex", "avg_indexed"]
FILLED = WAREHOUSE_COLUMNS[2:-1]


def merge_signals(trends: DataFrame, jobs: DataFrame, qa: DataFrame, terms: DataFrame,
                  fill_scope: str = "key") -> DataFrame:
    """Left-join jobs and Q&A onto trends by (date, tag), fill gaps, average the three indices.

    ``fill_scope='key'`` carries values forward within a tag. ``'global'``
    carries them down the table ordered by the tag's rank, then date, so a
    tag's leading gaps take the previous tag's last values.
    """
    j = jobs.select(F.col("date_swissdevjobs").alias("date"), F.col("tag_swissdevjobs").alias("tag"),
                    "count_swissdevjobs", "indexed_swissdevjobs", "salary_avg")
    q = qa.select(F.col("date_stackex").alias("date"), F.col("tag_stackex").alias("tag"),
                  "count_stackex", "indexed_stackex")
    merged = (trends.select("date", "tag", "gg_trend_value", "indexed_google_trends")
              .join(j, ["date", "tag"], "left").join(q, ["date", "tag"], "left"))
    if fill_scope == "key":
        filled = forward_fill(merged, FILLED, "tag", "date")
    elif fill_scope == "global":
        ranks = terms.select(F.col("term").alias("tag"), "rank")
        filled = forward_fill_global(merged, FILLED, "tag", "date", ranks, "rank")
    else:
        raise ValueError(f"fill_scope must be 'key' or 'global', not {fill_scope!r}")
    avg = (F.col("indexed_google_trends") + F.col("indexed_swissdevjobs") + F.col("indexed_stackex")) / F.lit(3)
    return filled.withColumn("avg_indexed", avg).select(*WAREHOUSE_COLUMNS)


def stage_all(spark: SparkSession, landed: Landed, ws: str, params: RunParams,
              postings: DataFrame | None = None, vocabulary: DataFrame | None = None,
              refresh: QaRefresh | None = None) -> dict[str, DataFrame]:
    """Write the three staged tables and return them read back.

    The Q&A branch, the job staging and the trend staging share no output
    and run at the same time.
    """
    postings = postings if postings is not None else landed.job_postings
    vocabulary = vocabulary if vocabulary is not None else landed.tech_vocabulary
    refresh = refresh or QaRefresh(spark, landed, ws, params, vocabulary)
    terms = refresh.terms()
    jobs_path, trends_path = f"{ws}/swissdevjobs_staged", f"{ws}/google_trends"

    def qa_branch():
        refresh.run()
        return stage_qa(refresh, ws)[1]

    qa_index, _, _ = run_concurrently(
        qa_branch,
        lambda: sinks.replace(stage_jobs(postings, vocabulary, params), jobs_path),
        lambda: sinks.replace(stage_trends(landed.trend_responses, terms, params), trends_path))
    return {"jobs": sinks.read_table(spark, jobs_path), "qa": qa_index,
            "trends": sinks.read_table(spark, trends_path), "terms": terms}


def build_warehouse(spark: SparkSession, staged: dict[str, DataFrame], ws: str, fill_scope: str) -> DataFrame:
    path = f"{ws}/staged_dwh"
    sinks.replace(merge_signals(staged["trends"], staged["jobs"], staged["qa"], staged["terms"], fill_scope), path)
    return sinks.read_table(spark, path)


# ----------------------------------------------------------------- jobs

def merge_warehouse_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    p = params or RunParams()
    ws = new_workspace(spark, "merge_warehouse")
    staged = stage_all(spark, Landed(spark, base), ws, p)
    return build_warehouse(spark, staged, ws, "key")


def merge_warehouse_global_fill_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    p = params or RunParams()
    ws = new_workspace(spark, "merge_warehouse_global_fill")
    staged = stage_all(spark, Landed(spark, base), ws, p)
    return build_warehouse(spark, staged, ws, "global")


def popularity_index(spark: SparkSession, landed: Landed, ws: str, params: RunParams) -> DataFrame:
    """The daily run from raw inputs to the warehouse table.

    Ingest the feed into the snapshot log, extend the vocabulary from that
    log, refresh Q&A with the extended vocabulary, stage the three signals
    and merge them.
    """
    from .job_feed import ingest_feed, snapshot_log
    from .vocabulary import refresh_vocabulary

    built: dict[str, DataFrame] = {}

    def feed_and_vocabulary():
        ingested = ingest_feed(spark, landed.job_feed_files, f"{ws}/feed_ingest")
        built["log"] = snapshot_log(landed.job_postings, ingested)
        built["vocabulary"] = refresh_vocabulary(spark, built["log"], f"{ws}/top_technologies", params,
                                                 seed=landed.tech_vocabulary)

    # Q&A collection and de-duplication need no vocabulary, so they run while
    # the feed is ingested and the vocabulary extended.
    refresh = QaRefresh(spark, landed, ws, params, lambda: built["vocabulary"])
    run_concurrently(feed_and_vocabulary, refresh.dedup_questions, refresh.dedup_answers)
    staged = stage_all(spark, landed, ws, params, postings=built["log"], vocabulary=built["vocabulary"],
                       refresh=refresh)
    return build_warehouse(spark, staged, ws, params.fill_scope)


def popularity_index_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    p = params or RunParams()
    return popularity_index(spark, Landed(spark, base), new_workspace(spark, "popularity_index"), p)


def technology_ranking(terms: DataFrame, qa_index: DataFrame, postings: DataFrame, history: DataFrame) -> DataFrame:
    """Every tracked term with its Q&A count, distinct jobs, mean salary and mean search score, and its rank by each.

    ``postings`` are the tracked rows of the job log. A job counts once, and once per salary in
    the mean. Equal figures share a rank; a term without search score has no search rank.
    """
    qa = qa_index.groupBy(F.col("tag_stackex").alias("term")).agg(F.sum("count_stackex").alias("qa_count"))
    tracked = postings.withColumnRenamed("tag", "term")
    jobs = tracked.select("term", "job_id").distinct().groupBy("term").agg(F.count("job_id").alias("jobs"))
    salaries = tracked.select("term", "job_id", "salary_avg").distinct().groupBy("term").agg(F.avg("salary_avg").alias("salary_avg"))
    search = history.groupBy(F.lower("technology").alias("term")).agg(F.avg("value").alias("search_score"))
    rows = terms.select("term")
    for figures in (qa, jobs, salaries, search):
        rows = rows.join(figures, "term", "left")
    rows = rows.select("term", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("qa_count", "jobs")], "salary_avg", "search_score")
    rank = lambda c: F.rank().over(Window.orderBy(F.desc_nulls_last(c)))  # over one row a term
    return rows.select("*", rank("qa_count").alias("qa_rank"), rank("jobs").alias("demand_rank"),
                       F.when(F.col("search_score").isNotNull(), rank("search_score")).alias("search_rank"))


def technology_ranking_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    p = params or RunParams()
    ws, landed = new_workspace(spark, "technology_ranking"), Landed(spark, base)
    refresh = QaRefresh(spark, landed, ws, p)
    history = extend_pairwise_history(spark, landed.trend_pair_responses, f"{ws}/gt_pairwise_history", p.region)
    return technology_ranking(refresh.terms(), stage_qa(refresh, ws)[1],
                              tracked_postings(landed.job_postings, landed.tech_vocabulary, p), history)

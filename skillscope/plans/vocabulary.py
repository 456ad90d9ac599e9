"""The tracked-technology vocabulary: top-k from the job log, its growth and ranking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..config import RunParams, new_workspace
from ..operators.joins import broadcast_if_small
from ..operators.topk import rank_all, top_k
from ..sources import sinks
from ..sources.landed import Landed


def top_technologies(postings: DataFrame, k: int) -> DataFrame:
    """The ``k`` technologies with the most log rows; '' excluded, ties by name."""
    counts = (postings.where(F.col("technology") != "")
              .groupBy("technology").agg(F.count(F.lit(1)).alias("count")))
    ranked = top_k(counts, [F.desc("count"), F.asc("technology")], k)
    return ranked.select("technology", "count", F.col("rank").cast("int"))


def technology_frequency(postings: DataFrame, scratch: str) -> DataFrame:
    """Every technology text with its rows and distinct jobs, ranked by rows then text.

    Rows and distinct jobs come from one two-level aggregation (per
    technology and job, then per technology); the rank is a distributed
    sort, since the set of distinct texts grows with the log.
    """
    per_job = postings.groupBy("technology", "job_id").agg(F.count(F.lit(1)).alias("n"))
    freq = per_job.groupBy("technology").agg(F.sum("n").alias("rows"), F.count("job_id").alias("jobs"))
    ranked = rank_all(freq, [F.desc("rows"), F.asc_nulls_first("technology")], scratch)
    return ranked.select("technology", "rows", "jobs", F.col("rank").cast("int"))


def extend_vocabulary(stored: DataFrame | None, top: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Stored vocabulary plus the top technologies it lacks (exact match).

    New rows get ``import_ts`` = the run time, moved past every stored
    ``import_ts`` if needed. Stored rows are never changed.
    """
    top = top.select("technology", "count")
    if stored is None:
        return top.select("technology", F.lit(run_ts).alias("import_ts"), "count")
    stored = stored.select("technology", "import_ts", "count")
    latest = stored.select(F.max("import_ts")).scalar()  # a scalar subquery
    stamp = (F.when(latest.isNull() | (F.lit(run_ts) > latest), F.lit(run_ts))
             .otherwise(latest + F.expr("INTERVAL 1 MICROSECOND")))
    newcomers = (top.join(stored.select("technology"), "technology", "left_anti")
                 .select("technology", stamp.alias("import_ts"), "count"))
    return stored.unionByName(newcomers)


def ranked_terms(vocabulary: DataFrame) -> DataFrame:
    """Lower-cased terms with their rank; a term's spelling is its earliest entry.

    Entries are positioned by import_ts, then count descending, then name;
    NULL and '' are ignored. The vocabulary is a small dimension, so the
    final rank window runs over one row per term.
    """
    v = vocabulary.where(F.col("technology").isNotNull() & (F.col("technology") != ""))
    pos = F.struct(F.col("import_ts"), (-F.col("count")).alias("neg_count"), F.col("technology"))
    per_term = (v.groupBy(F.lower("technology").alias("term"))
                .agg(F.min(pos).alias("_pos")))
    ranked = per_term.withColumn("rank", F.row_number().over(Window.orderBy("_pos")))
    return ranked.select("term", F.col("_pos.technology").alias("technology"), F.col("rank").cast("int"))


def keyword_pairs(vocabulary: DataFrame, limit: int = 100_000) -> DataFrame:
    """All unordered pairs of stored entries (stored case), the earlier-positioned one first.

    The output is every pair by definition; one side is broadcast when the
    vocabulary is proven at most ``limit`` entries.
    """
    v = vocabulary.where(F.col("technology").isNotNull() & (F.col("technology") != ""))
    pos = F.struct(F.col("import_ts"), (-F.col("count")).alias("neg_count"), F.col("technology"))
    entries = v.select(F.col("technology").alias("kw"), pos.alias("pos"))
    b, _ = broadcast_if_small(entries.alias("b"), limit)
    a = entries.alias("a")
    return a.join(b, F.col("a.pos") < F.col("b.pos")).select(
        F.col("a.kw").alias("kw_a"), F.col("b.kw").alias("kw_b"))


# ----------------------------------------------------------------- jobs

def top_k_technologies_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    p = params or RunParams()
    return top_technologies(Landed(spark, base).job_postings, p.top_k)


def technology_frequency_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    scratch = f"{new_workspace(spark, 'technology_frequency')}/sorted"
    return technology_frequency(Landed(spark, base).job_postings, scratch)


def vocabulary_ranked_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    return ranked_terms(Landed(spark, base).tech_vocabulary)


def keyword_pairs_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    p = params or RunParams()
    return keyword_pairs(Landed(spark, base).tech_vocabulary, p.broadcast_rows)


def refresh_vocabulary(spark: SparkSession, postings: DataFrame, table: str, params: RunParams,
                       seed: DataFrame | None = None) -> DataFrame:
    """Create or extend the versioned vocabulary table at ``table``; returns the new version.

    When no version exists, ``seed`` (the vocabulary stored so far) is the
    starting point, or the top-k alone when there is none.
    """
    current = sinks.latest_version(spark, table)
    stored = sinks.read_table(spark, current) if current else seed
    top = top_technologies(postings, params.top_k)
    if current is None and stored is None:
        sinks.create_if_absent(extend_vocabulary(None, top, params.run_ts), f"{table}/v=0")
        return sinks.read_table(spark, f"{table}/v=0")
    extended = extend_vocabulary(stored, top, params.run_ts)
    # Only newcomers change the table; a run that adds nothing keeps the version.
    if current is not None and extended.join(stored, "technology", "left_anti").isEmpty():
        return stored
    return sinks.read_table(spark, sinks.write_version(extended, table))


def refresh_vocabulary_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    p = params or RunParams()
    landed = Landed(spark, base)
    table = f"{new_workspace(spark, 'refresh_vocabulary')}/top_technologies"
    return refresh_vocabulary(spark, landed.job_postings, table, p, seed=landed.tech_vocabulary)

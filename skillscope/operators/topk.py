"""Ranking and top-k by count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based ``rank``.

    The limit runs as a per-partition top-k before one small final merge;
    the rank window only ever sees ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def rank_all(df: DataFrame, order: Sequence[Column], scratch: str, rank: str = "rank") -> DataFrame:
    """1-based position of every row in ``order``, which must be a total order.

    A distributed sort, not a single-task window: rows are range-sorted,
    each gets its position inside its sorted partition, and the sorted
    rows are written to ``scratch`` (a new folder) so that the per-partition counts and
    the final numbering read the same partitioning. A window over one
    row per partition then gives each partition its offset.
    """
    spark = df.sparkSession
    sorted_rows = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("_pos"))
    sorted_rows.write.mode("errorifexists").parquet(scratch)
    stored = spark.read.parquet(scratch)
    sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    numbered = stored.join(F.broadcast(offsets), "_part")  # one row per partition
    return numbered.select(*df.columns, (F.col("_offset") + F.col("_pos") + 1).alias(rank))

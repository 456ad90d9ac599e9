"""Tables of daily rows of which a run writes only the days that it changes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from . import sinks


class DayTable:
    """Rows with a ``date``; each run adds a version of the days it changes and never rewrites one.

    A day has few rows, so those of a run share files. Runs are numbered. A run that broke off can be repeated under its number: it replaces what it
    left and reads only what the runs before it wrote.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.spark, self.path, self.columns = spark, path, columns

    def write(self, run: int, rows: DataFrame, days: Sequence[dt.date]) -> None:
        """Make ``rows`` the content of ``days``, which may be left without rows."""
        if days:
            # One row a day marks it as written, whether or not it has others.
            marks = self.spark.createDataFrame([(d, True) for d in days], "date date, mark boolean")
            marked = rows.where(F.col("date").isin(list(days))).withColumn("mark", F.lit(False)).unionByName(marks, allowMissingColumns=True)
            sinks.replace(marked.hint("rebalance", F.col("date")), f"{self.path}/run={run}")

    def before(self, run: int) -> DataFrame:
        """The rows of every day as the runs before ``run`` left them."""
        rows = sinks.read_table(self.spark, self.path, schema=f"date date, {self.columns}, mark boolean, run int").where(F.col("run") < run)
        newest = rows.where("mark").groupBy("date").agg(F.max("run").alias("run"))
        return rows.where("not mark").join(F.broadcast(newest), ["date", "run"]).drop("run", "mark")  # one row a day

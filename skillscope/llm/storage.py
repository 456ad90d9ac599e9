"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skillscope.config import new_workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table and read it back, so later steps don't repeat its work.

    The table lies in the shared folder of the session (``spark.checkpoint.dir``), so a
    lost executor costs only the tasks that ran on it.
    """
    path = f"{new_workspace(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

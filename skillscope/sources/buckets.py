"""Tables bucketed by a key, which joins on that key read without shuffling them."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def _name(path: str) -> str:
    """The catalog's name for the table at ``path``; Spark knows the buckets of catalog tables only."""
    return f"buckets_{hashlib.md5(path.encode()).hexdigest()}"


def write_buckets(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write ``df`` as the whole table at ``path``, in ``buckets`` by the hash of ``key``."""
    df.write.mode("overwrite").format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(_name(path))


def read_buckets(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """The table that :func:`write_buckets` wrote, also in a later session."""
    if not spark.catalog.tableExists(_name(path)):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema.fields)
        spark.sql(f"CREATE TABLE {_name(path)} ({columns}) USING parquet CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(_name(path))

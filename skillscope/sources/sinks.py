"""Writers of stored tables.

Tables live in folders under a workspace. A table that a job rewrites is
never overwritten in place: each rewrite goes to a new version folder,
and readers take the newest committed version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows, creating the table when absent."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as the whole content of ``path``; ``path`` must not be an input of ``df``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def create_if_absent(df: DataFrame, path: str) -> bool:
    """Materialise ``df`` only when no table exists at ``path``; True when written."""
    if committed(df.sparkSession, path):
        return False
    df.write.mode("ignore").parquet(path)
    return True


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions that ``df`` holds rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def versions(spark: SparkSession, table: str) -> list[int]:
    """Committed versions of a versioned table, oldest first."""
    fs, jpath = _hadoop_fs(spark, table)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest committed version of a versioned table."""
    found = versions(spark, table)
    return f"{table}/v={found[-1]}" if found else None


def write_version(df: DataFrame, table: str, version: int | None = None,
                  partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of ``table`` and return its folder.

    With an explicit ``version`` the write is idempotent: a version that is
    already committed is kept as it is (its rows are the same by
    construction), and only an unfinished attempt of it is replaced.
    """
    if version is None:
        existing = versions(df.sparkSession, table)
        version = (existing[-1] + 1) if existing else 0
    path = f"{table}/v={version}"
    write_once(df, path, partition_by)
    return path


def write_once(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> bool:
    """Write ``df`` to ``path`` unless a committed write is already there; True when written.

    Used for outputs keyed by a batch or version number, which a retry
    must not land twice.
    """
    if committed(df.sparkSession, path):
        return False
    replace(df, path, partition_by)
    return True


def append_load(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows as a load of its own, which readers see only once all of it is written.

    A load that broke off leaves nothing behind: the next one takes its place.
    """
    write_version(df, table, partition_by=partition_by)


def read_loads(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """The rows of all finished loads of a table; none before the first."""
    none = spark.createDataFrame([], schema)
    paths = [f"{table}/v={v}" for v in versions(spark, table)]
    if not paths:
        return none
    return spark.read.schema(none.schema).option("basePath", table).parquet(*paths).select(*none.columns)


def read_table(spark: SparkSession, path: str, merge_schema: bool = False, schema: StructType | None = None) -> DataFrame:
    """A stored table. With its declared ``schema`` a table that nothing was written to, or a
    partitioned one without rows, reads as an empty one: neither has a file to take a schema from."""
    reader = spark.read
    if schema is not None:
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        reader = reader.schema(schema)
    elif merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)

"""Scans of the landed input tables (one Parquet dataset per table)."""

from __future__ import annotations

import functools
import json

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from .. import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a landed table under its declared schema; no inference."""
    return spark.read.schema(schemas.LANDED[name]).parquet(table_path(base, name))


def _widened(declared: T.StructType, found: list[T.StructType]) -> T.StructType:
    """The declared fields, and as VARIANT those that only files have."""
    fields = [T.StructField(f.name, _widened(f.dataType, [s[f.name].dataType for s in found if f.name in s.names]))
              if isinstance(f.dataType, T.StructType) else f for f in declared.fields]
    more = dict.fromkeys(n for s in found for n in s.names if n not in declared.names)
    return T.StructType([*fields, *[T.StructField(n, T.VariantType()) for n in more]])


def _as_type(value: Column, found: T.DataType, wanted: T.DataType) -> Column:
    if isinstance(wanted, T.StructType):
        fields = [_as_type(value[f.name], found[f.name].dataType, f.dataType) if f.name in found.names else F.lit(None).cast(f.dataType)
                  for f in wanted.fields]
        return F.when(value.isNotNull(), F.struct(*[c.alias(f.name) for c, f in zip(fields, wanted.fields)]))
    if isinstance(wanted, T.VariantType) and isinstance(found, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_variant_object(value)
    return value if found == wanted else value.cast(wanted)


def _files_by_schema(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Files of a table by the schema they have; all together unless their types contradict each other."""
    try:
        return {spark.read.option("mergeSchema", "true").parquet(path).schema.json(): [path]}
    except Py4JJavaError as e:
        if "CANNOT_MERGE_SCHEMAS" not in str(e):
            raise
    found: dict[str, list[str]] = {}
    for file in spark.read.parquet(path).inputFiles():
        found.setdefault(spark.read.parquet(file).schema.json(), []).append(file)
    return found


def read_with_new_fields(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read landed pages with all fields of their items.

    Fields that no schema declares are VARIANT, so one may be a number in one file and text in
    another. ``try_variant_get`` reads them as either.
    """
    pages, item = schemas.LANDED[name], lambda s: s["items"].dataType.elementType
    groups = [(T.StructType.fromJson(json.loads(s)), files) for s, files in _files_by_schema(spark, table_path(base, name)).items()]
    wanted = _widened(item(pages), [item(s) for s, _ in groups])
    if wanted == item(pages):
        return read_landed(spark, base, name)

    def part(schema: T.StructType, files: list[str]) -> DataFrame:
        rows = spark.read.schema(schema).parquet(*files)
        return rows.withColumn("items", F.transform("items", lambda i: _as_type(i, item(schema), wanted))).select(*pages.names)

    return functools.reduce(DataFrame.union, [part(schema, files) for schema, files in groups])


class Landed:
    """The landed inputs of one lake folder, read lazily by name."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in ("question_pages", "answer_pages"):
            return read_with_new_fields(self.spark, self.base, name)
        if name in schemas.LANDED:
            return read_landed(self.spark, self.base, name)
        raise AttributeError(name)


def stream_landed(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a file stream under its declared schema.

    A table stored as a folder of Parquet files streams file by file; a
    table stored as a single file streams from its folder with a name filter.
    """
    jvm = spark._jvm
    path = table_path(base, name)
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schemas.LANDED[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base.rstrip("/"))

"""Newest version per key, as an aggregation.

``groupBy(key).agg(max_by(row, order))`` combines map-side before the
shuffle, so a key that holds a large share of the rows is reduced in
every input partition instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import VariantType


def desc_nulls_lowest(c: str | Column) -> list[Column]:
    """Ordering fields that rank NULL below every value."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNotNull(), col]


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    ``order`` is compared field by field, greater wins; fields come from
    :func:`desc_nulls_lowest` so that NULLs rank lowest. Ties on the whole
    tuple go to the greatest row, so the result is deterministic. VARIANT
    values have no order; they are compared as JSON text.
    """
    columns = list(columns or df.columns)
    row = F.struct(*[F.col(c) for c in columns])
    variants = {f.name for f in df.schema.fields if isinstance(f.dataType, VariantType)}.intersection(columns)
    if variants:
        comparable = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], *[F.to_json(c) if c in variants else F.col(c) for c in columns])
        return df.groupBy(key).agg(F.max_by(row, comparable).alias("_best")).select(*[F.col(f"_best.{c}").alias(c) for c in columns])
    ordering = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], row.alias("row"))
    best = df.groupBy(key).agg(F.max(ordering).alias("_best"))
    return best.select(*[F.col(f"_best.row.{c}").alias(c) for c in columns])

"""Long and wide forms of keyword series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def unpivot_pairs(df: DataFrame, keep: Sequence[str], pairs: Sequence[tuple[str, str]],
                  key: str, value: str) -> DataFrame:
    """One row per (key column, value column) pair whose key is not NULL."""
    items = F.array(*[F.struct(F.col(k).alias(key), F.col(v).alias(value)) for k, v in pairs])
    return (df.select(*keep, F.inline(F.filter(items, lambda s: s[key].isNotNull()))))

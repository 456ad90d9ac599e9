"""Join helpers with checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def row_count_at_most(df: DataFrame, limit: int) -> int | None:
    """Row count of ``df`` when it is at most ``limit``, else None (reads at most limit+1 rows)."""
    n = df.limit(limit + 1).count()
    return n if n <= limit else None


def broadcast_if_small(df: DataFrame, limit: int) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast only when its row count is proven at most ``limit``."""
    small = row_count_at_most(df, limit) is not None
    return (F.broadcast(df) if small else df), small


def semi_join_in(df: DataFrame, keys: DataFrame, on: str, key_col: str, limit: int) -> DataFrame:
    """Rows of ``df`` whose ``on`` equals some ``key_col`` of ``keys`` (exact)."""
    k = keys.select(F.col(key_col).alias(on)).distinct()
    k, _ = broadcast_if_small(k, limit)
    return df.join(k, on, "left_semi")

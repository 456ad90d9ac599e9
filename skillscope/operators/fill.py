"""Forward fill of gaps in daily series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from .joins import broadcast_if_small


def forward_fill(df: DataFrame, columns: Sequence[str], key: str, order: str) -> DataFrame:
    """Each NULL takes its key's latest earlier non-NULL value, in ``order``."""
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})


def forward_fill_global(df: DataFrame, columns: Sequence[str], key: str, order: str,
                        key_rank: DataFrame, rank: str, broadcast_rows: int = 100_000) -> DataFrame:
    """Fill down the whole table ordered by (key rank, order), crossing keys.

    The fill is done per key; then one row per key carries each column's
    last value, a window over that small per-key table hands them to the
    next keys, and a join (broadcast when the keys are proven at most
    ``broadcast_rows``) fills each key's leading gaps. No window ever sees
    all fact rows at once.
    ``key_rank`` holds one row per key with its ``rank``.
    """
    filled = forward_fill(df, columns, key, order)
    tail = filled.groupBy(key).agg(*[F.max_by(c, order).alias(c) for c in columns])
    tail = tail.join(key_rank.select(key, rank), key, "inner")
    prior = Window.orderBy(rank).rowsBetween(Window.unboundedPreceding, -1)
    carry = tail.select(key, *[F.last(c, ignorenulls=True).over(prior).alias(f"_carry_{c}") for c in columns])
    carry, _ = broadcast_if_small(carry, broadcast_rows)
    out = filled.join(carry, key, "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"_carry_{c}")) for c in columns}).drop(
        *[f"_carry_{c}" for c in columns])

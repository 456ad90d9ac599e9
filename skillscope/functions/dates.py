"""Zone-independent day arithmetic.

Days come from integer arithmetic on epoch values, so results do not
depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

SECONDS_PER_DAY = 86_400


def epoch_day(seconds: Column) -> Column:
    """UTC calendar day of an epoch-seconds column."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a zoned timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (SECONDS_PER_DAY * 1_000_000)).cast("int"))


def utc_wall_time(ts: Column) -> Column:
    """A zoned timestamp as naive UTC wall time (timestamp_ntz)."""
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=(F.unix_micros(ts) / F.lit(1_000_000)).cast("decimal(18,6)"))


def day_start(day: Column) -> Column:
    """Zoned timestamp of a day's UTC midnight."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def day_epoch(day: Column) -> Column:
    """Epoch seconds of a day's UTC midnight."""
    return F.unix_date(day).cast("long") * SECONDS_PER_DAY


def day_spine(start: Column, end: Column) -> Column:
    """Array of the days from ``start`` to ``end`` inclusive; empty when reversed."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))

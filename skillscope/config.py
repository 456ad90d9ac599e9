"""Run parameters and the location of the tables the jobs write."""

from __future__ import annotations

import datetime as dt
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Session setting that names the folder holding the tables the jobs write.
LAKE_DIR_CONF = "spark.skillscope.lake.dir"

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class RunParams:
    """Parameters of one daily run.

    ``start`` is the first staged day, ``as_of`` the day the run happens;
    staging covers ``start`` to ``end = as_of - 1 day`` inclusive.
    """

    start: dt.date = dt.date(2024, 3, 1)
    as_of: dt.date = dt.date(2024, 5, 31)
    top_k: int = 10
    region: str = "CH"
    fill_scope: str = "key"
    backlog_days: int = 3
    # Largest dimension (vocabulary) this run sends to every task; beyond it joins shuffle.
    broadcast_rows: int = 100_000
    # Buckets of the stored questions, which a lasting table keeps from its first run on.
    id_buckets: int = 16

    @property
    def end(self) -> dt.date:
        return self.as_of - dt.timedelta(days=1)

    @property
    def start_epoch(self) -> int:
        return day_epoch(self.start)

    @property
    def end_epoch_exclusive(self) -> int:
        """First second after ``end``: epoch ranges are ``[start_epoch, this)``."""
        return day_epoch(self.as_of)

    @property
    def run_ts(self) -> dt.datetime:
        """The run's timestamp: midnight UTC of ``as_of``."""
        return dt.datetime(self.as_of.year, self.as_of.month, self.as_of.day, tzinfo=dt.timezone.utc)


def day_epoch(day: dt.date) -> int:
    """Epoch seconds of a UTC midnight."""
    return int((dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) - EPOCH).total_seconds())


def lake_root(spark: SparkSession) -> str:
    """Shared folder for written tables.

    Taken from ``spark.skillscope.lake.dir``, else from the cluster's
    ``spark.checkpoint.dir``. Only a session on a single machine may have neither: it uses
    the catalog's warehouse folder.
    """
    for key in (LAKE_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    if value:
        return value.rstrip("/")
    if re.match(r"local(\[|$)", spark.sparkContext.master):
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    raise RuntimeError(
        f"No shared folder for written tables: set {LAKE_DIR_CONF} or spark.checkpoint.dir"
    )


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the lake root."""
    return f"{lake_root(spark)}/skillscope/{job}/{uuid.uuid4().hex}"

"""Q&A pages as streams: daily tag counts and the incremental newest-version tables.

A micro-batch writes only its own rows, or the days it touches. What a table holds as a whole is
put together when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas
from ..config import RunParams, new_workspace
from ..functions.dates import day_start, epoch_day
from ..operators.dedup import latest_per_key
from ..plans.qa import ANSWER_COLUMNS, QUESTION_COLUMNS, _newest_order
from ..sources import sinks
from ..sources.day_tables import DayTable
from ..sources.landed import stream_landed
from ..sources.qa_pages import collect_items

# Above the number of every batch.
LAST_BATCH = 2**31 - 1


def tag_bitmaps(pages: DataFrame) -> DataFrame:
    """The questions of each UTC day and tag as bitmaps.

    A bitmap has a bit for each id of its ``bucket``. So a question counts once however often it
    comes, and what two batches bring is joined by joining their bitmaps.
    """
    items = pages.select(F.inline("items"))
    keys = items.select(epoch_day(F.col("creation_date")).alias("date"), F.explode("tags").alias("tag"), "question_id")
    return (keys.where("tag is not null and date is not null and question_id is not null")
            .groupBy("date", "tag", F.bitmap_bucket_number("question_id").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("question_id")).alias("ids")))


def _bitmaps(spark: SparkSession, table: str) -> DayTable:
    return DayTable(spark, f"{table}/bitmaps", "tag string, bucket bigint, ids binary")


def run_tumbling_counts(pages: DataFrame, table: str, checkpoint: str) -> None:
    """Keep the questions of all days and tags at ``table``.

    Each batch joins its bitmaps with the stored ones of the days that it touches. So no state is
    held, a row counts however late it comes, and what a batch reads doesn't grow with the number
    of batches before it. A repeated batch gives the same bitmaps.
    """
    spark, stored = pages.sparkSession, _bitmaps(pages.sparkSession, table)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        own = tag_bitmaps(batch)
        own = sinks.read_table(spark, sinks.write_version(own, f"{table}/batches", batch_id), schema=own.schema)
        days = [r.date for r in own.select("date").distinct().collect()]  # no more than the calendar has
        rows = stored.before(batch_id).where(F.col("date").isin(days)).unionByName(own)
        stored.write(batch_id, rows.groupBy("date", "tag", "bucket").agg(F.bitmap_or_agg("ids").alias("ids")), days)

    query = (pages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def tumbling_counts(spark: SparkSession, table: str) -> DataFrame:
    """Distinct questions per raw tag in windows of one UTC day, from the bitmaps at ``table``."""
    counts = _bitmaps(spark, table).before(LAST_BATCH).groupBy("date", "tag").agg(F.sum(F.bitmap_count("ids")).alias("questions"))
    return counts.select(day_start(F.col("date")).alias("window_start"), day_start(F.date_add("date", 1)).alias("window_end"), "tag", "questions")


def tumbling_daily_counts_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    ws = new_workspace(spark, "tumbling_daily_counts")
    run_tumbling_counts(stream_landed(spark, base, "question_pages"), f"{ws}/daily_tags", f"{ws}/_checkpoints/daily_tags")
    return tumbling_counts(spark, f"{ws}/daily_tags")


def append_newest(items: DataFrame, table: str, key: str, columns: list[str], batch_id: int) -> None:
    """Store the newest row per key of one batch, once for each ``batch_id``."""
    keep = columns + [c for c in items.columns if c.startswith("_")]
    sinks.write_version(latest_per_key(items, key, _newest_order(), keep), f"{table}/batches", batch_id)


def _newest(spark: SparkSession, table: str, key: str) -> tuple[DataFrame, int]:
    """The newest row per key of all batches, and the last batch; -1 before the first one."""
    compacted, batches = (sinks.versions(spark, f"{table}/{part}") for part in ("compacted", "batches"))
    done = compacted[-1] if compacted else -1
    paths = [f"{table}/compacted/v={v}" for v in compacted[-1:]] + [f"{table}/batches/v={v}" for v in batches if v > done]
    pages = spark.createDataFrame([], schemas.QUESTION_PAGES if key == "question_id" else schemas.ANSWER_PAGES)
    rows = spark.read.parquet(*paths) if paths else collect_items(pages)
    return latest_per_key(rows, key, _newest_order()), max([done, *batches])


def compact(spark: SparkSession, table: str, key: str) -> None:
    """Merge all batches so far into one table, so that readers need not. Run it now and then,
    beside the stream or between its runs."""
    rows, last = _newest(spark, table, key)
    if last >= 0:
        sinks.write_version(rows, f"{table}/compacted", last)


def current(spark: SparkSession, table: str, key: str, columns: list[str]) -> DataFrame:
    """The newest version of every row, whatever batch brought it."""
    return _newest(spark, table, key)[0].select(*columns)


def run_incremental(pages: DataFrame, table: str, checkpoint: str, key: str, columns: list[str]) -> None:
    """Add the items of newly landed pages to ``table``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_newest(collect_items(batch), table, key, columns, batch_id)

    query = (pages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def incremental_ingest(spark: SparkSession, base: str, ws: str, max_files_per_trigger: int | None = None) -> DataFrame:
    for name, key, columns in (("question", "question_id", QUESTION_COLUMNS), ("answer", "answer_id", ANSWER_COLUMNS)):
        run_incremental(stream_landed(spark, base, f"{name}_pages", max_files_per_trigger), f"{ws}/{name}s",
                        f"{ws}/_checkpoints/{name}s", key, columns)
    return current(spark, f"{ws}/questions", "question_id", QUESTION_COLUMNS)


def incremental_ingest_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    return incremental_ingest(spark, base, new_workspace(spark, "incremental_ingest"))

"""Streaming loads equal their batch counterparts whatever the batches, and survive restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from skillscope.plans.qa import ANSWER_COLUMNS, QUESTION_COLUMNS, newest_versions
from skillscope.sources.landed import Landed, stream_landed
from skillscope.sources.qa_pages import collect_items
from skillscope.streaming import qa_stream
from tests.oracle import spark_rows


def land_in_pieces(src: str, dst_dir, name: str, pieces: int, order: str, descending=False) -> None:
    """Copy a landed table as a folder of ``pieces`` Parquet files, in a chosen arrival order."""
    table = pq.read_table(src).sort_by([(order, "descending" if descending else "ascending")])
    folder = dst_dir / f"{name}.parquet"
    folder.mkdir(parents=True)
    step = max(1, -(-table.num_rows // pieces))
    for i in range(0, table.num_rows, step):
        pq.write_table(table.slice(i, step), folder / f"part-{i // step:05d}.parquet")


def windowed_counts(pages):
    """Questions per day and tag by Spark's own time windows."""
    items = pages.select(F.inline("items")).select("question_id", "creation_date", F.explode("tags").alias("tag"))
    counts = (items.where("tag is not null and creation_date is not null").distinct()
              .groupBy(F.window(F.timestamp_seconds("creation_date"), "1 day").alias("w"), "tag")
              .agg(F.size(F.collect_set(F.coalesce(F.col("question_id"), F.lit(-1)))).cast("long").alias("questions")))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "questions")


@pytest.fixture
def landing(tmp_path, data_dir):
    base = f"{data_dir}/odd"
    land_in_pieces(f"{base}/job_feed_files.parquet", tmp_path, "job_feed_files", 5, "file_id")
    land_in_pieces(f"{base}/question_pages.parquet", tmp_path, "question_pages", 4, "fetched_at", descending=True)
    land_in_pieces(f"{base}/answer_pages.parquet", tmp_path, "answer_pages", 3, "fetched_at", descending=True)
    return tmp_path


def test_incremental_ingest_keeps_newest_across_batches(spark, landing, data_dir):
    ws = str(landing / "ws")
    got = qa_stream.incremental_ingest(spark, str(landing), ws, max_files_per_trigger=1)
    landed = Landed(spark, f"{data_dir}/odd")
    want_q = newest_versions(collect_items(landed.question_pages), "question_id", QUESTION_COLUMNS)
    want_a = newest_versions(collect_items(landed.answer_pages), "answer_id", ANSWER_COLUMNS)
    assert spark_rows(got) == spark_rows(want_q)
    assert spark_rows(qa_stream.current(spark, f"{ws}/answers", "answer_id", ANSWER_COLUMNS)) == spark_rows(want_a)
    again = qa_stream.incremental_ingest(spark, str(landing), ws, max_files_per_trigger=1)
    assert spark_rows(again) == spark_rows(got)


def test_tumbling_counts_do_not_depend_on_batches(spark, landing, data_dir):
    ws = str(landing / "ws")
    table = f"{ws}/daily_tag_questions"
    qa_stream.run_tumbling_counts(stream_landed(spark, str(landing), "question_pages", 1), table, f"{ws}/cp")
    got = qa_stream.tumbling_counts(spark, table)
    assert spark_rows(got) == spark_rows(windowed_counts(Landed(spark, f"{data_dir}/odd").question_pages))


def test_newest_rows_stay_across_batches_and_compaction(spark, tmp_path):
    # Made-up items for the test: the second batch carries an older version of id 1.
    schema = "question_id long, last_activity_date long, score long, title string, _page_id long, _fetched_at long"
    b0 = spark.createDataFrame([(1, 5, 0, "new", 1, 10), (2, None, 0, "only", 1, 10), (None, 1, 0, "x", 1, 10)], schema)
    b1 = spark.createDataFrame([(1, 3, 9, "old", 2, 20), (3, 1, 0, "three", 2, 20), (None, 2, 0, "y", 2, 20)], schema)
    b2 = spark.createDataFrame([(2, 1, 0, "newer", 3, 30)], schema)
    table = str(tmp_path / "questions")
    cols = ["question_id", "last_activity_date", "score", "title"]

    def titles():
        return sorted((r.question_id or 0, r.title) for r in qa_stream.current(spark, table, "question_id", cols).collect())

    qa_stream.append_newest(b0, table, "question_id", cols, 0)
    qa_stream.append_newest(b1, table, "question_id", cols, 1)
    qa_stream.append_newest(b1, table, "question_id", cols, 1)
    assert titles() == [(0, "y"), (1, "new"), (2, "only"), (3, "three")]
    qa_stream.compact(spark, table, "question_id")
    assert titles() == [(0, "y"), (1, "new"), (2, "only"), (3, "three")]
    qa_stream.append_newest(b2, table, "question_id", cols, 2)
    assert titles() == [(0, "y"), (1, "new"), (2, "newer"), (3, "three")]


def test_a_batch_writes_only_the_days_it_touches(spark, tmp_path):
    # Made-up pages for the test: one question a day, then another on the second day.
    folder, table = tmp_path / "pages", str(tmp_path / "counts")
    kind = "items array<struct<question_id:long,creation_date:long,tags:array<string>>>"

    def land(*items):
        spark.createDataFrame([(list(items),)], kind).write.mode("append").parquet(str(folder))
        qa_stream.run_tumbling_counts(spark.readStream.schema(kind).parquet(str(folder)), table, str(tmp_path / "cp"))
        rows = qa_stream.tumbling_counts(spark, table).selectExpr("unix_seconds(window_start) div 86400 day", "tag", "questions")
        return sorted(map(tuple, rows.collect()))

    assert land() == []
    assert land((1, 5, ["a", "b"]), (2, 86_400, ["a"]), (2, 86_400, None)) == [(0, "a", 1), (0, "b", 1), (1, "a", 1)]
    files = lambda: {p: p.stat().st_mtime_ns for p in (tmp_path / "counts/bitmaps").rglob("*.parquet")}
    before = files()
    assert land((2, 86_400, ["a"]), (3, 86_401, ["a", None])) == [(0, "a", 1), (0, "b", 1), (1, "a", 2)]
    assert before.items() <= files().items()
    written = spark.read.parquet(*map(str, files().keys() - before.keys())).select(F.unix_date("date")).distinct().collect()
    assert [r[0] for r in written] == [1]


def test_tumbling_counts_restart_with_late_pages(spark, tmp_path, data_dir):
    """Pages that land after a stop, however old their questions, still count after the restart."""
    base = f"{data_dir}/odd"
    table = pq.read_table(f"{base}/question_pages.parquet").sort_by([("fetched_at", "descending")])
    folder = tmp_path / "question_pages.parquet"
    folder.mkdir()
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), folder / "part-00000.parquet")
    ws = tmp_path / "ws"
    out, cp = str(ws / "daily"), str(ws / "cp")
    qa_stream.run_tumbling_counts(stream_landed(spark, str(tmp_path), "question_pages"), out, cp)
    pq.write_table(table.slice(half), folder / "part-00001.parquet")
    qa_stream.run_tumbling_counts(stream_landed(spark, str(tmp_path), "question_pages"), out, cp)
    got = qa_stream.tumbling_counts(spark, out)
    assert spark_rows(got) == spark_rows(windowed_counts(Landed(spark, base).question_pages))


def test_incremental_ingest_restart_with_older_versions_late(spark, tmp_path, data_dir):
    """Newer versions first, older ones after a restart: the newer versions stay."""
    base = f"{data_dir}/odd"
    for name in ("question_pages", "answer_pages"):
        table = pq.read_table(f"{base}/{name}.parquet").sort_by([("fetched_at", "descending")])
        folder = tmp_path / f"{name}.parquet"
        folder.mkdir()
        pq.write_table(table.slice(0, table.num_rows // 2), folder / "part-00000.parquet")
    ws = str(tmp_path / "ws")
    qa_stream.incremental_ingest(spark, str(tmp_path), ws)
    for name in ("question_pages", "answer_pages"):
        table = pq.read_table(f"{base}/{name}.parquet").sort_by([("fetched_at", "descending")])
        pq.write_table(table.slice(table.num_rows // 2), tmp_path / f"{name}.parquet" / "part-00001.parquet")
    got = qa_stream.incremental_ingest(spark, str(tmp_path), ws)
    landed = Landed(spark, base)
    assert spark_rows(got) == spark_rows(newest_versions(collect_items(landed.question_pages), "question_id",
                                                         QUESTION_COLUMNS))
    assert spark_rows(qa_stream.current(spark, f"{ws}/answers", "answer_id", ANSWER_COLUMNS)) == spark_rows(
        newest_versions(collect_items(landed.answer_pages), "answer_id", ANSWER_COLUMNS))

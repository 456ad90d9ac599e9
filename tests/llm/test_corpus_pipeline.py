"""Removal of near copies where ids repeat or are missing."""

import random

import pytest

import corpus_pipeline


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(1)
    a, b, c, d = (" ".join(f"word{rng.randrange(10_000)}" for _ in range(100)) for _ in range(4))
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b), (2, c), (2, a), (3, d), (4, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (None, b), (2, c), (3, d)], key=str)


SCHEMA = "doc_id long, source string, text string, n_chars long, doc string, row string, secrets string, size string"


def odd_documents():
    """Null, empty and repeated rows, and a made-up credential."""
    texts = [None, "", "plain words", "plain words", "token = abcdef123456 here", "é " * 3000]
    return [(i if i != 3 else None, "a" if i % 2 else None, t, None if t is None else len(t), "d", "r", "s", "z") for i, t in enumerate(texts)]


@pytest.mark.parametrize("name, stage", [s for s in corpus_pipeline.STAGES if s[0] != "token ids"])
def test_stages_keep_all_columns(spark, tmp_path, name, stage):
    spark.createDataFrame([(0, 0), (1, 0), (2, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    got = stage(spark, docs, str(tmp_path))
    assert got.schema.names == docs.columns
    rows = got.collect()
    assert rows and {tuple(r)[4:] for r in rows} == {("d", "r", "s", "z")}
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    if name == "secrets":
        assert {r.doc_id: r.text for r in rows} == {d[0]: d[2] for d in odd_documents()} | {4: "[SECRET] here"}
    assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []


def test_token_ids_of_odd_documents(spark):
    rows = corpus_pipeline.encoded(spark, spark.createDataFrame(odd_documents(), SCHEMA), "").collect()
    assert len(rows) == 6 and all(bool(r.ids) == (r.doc_id not in (0, 1)) for r in rows)

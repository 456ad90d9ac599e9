"""Exact search against scoring every pair."""

import math
import random

import pytest
from pyspark.sql import functions as F

from skillscope.llm import vector_search
from skillscope.llm.queries import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, every, k):
    vectors = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows
               if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q, a in vectors.items():
        if q % every == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors.items() if i != q and len(b) == len(a))
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best[:k], 1)}
    return out


def found(spark, rows, every=5, k=5):
    vectors = spark.createDataFrame(rows, SCHEMA).select("vec_id", vector_search.scaled(F.col("embedding")).alias("vector"), "score")
    return [tuple(r) for r in vector_search.top_k(vectors, F.col("vec_id") % every == 0, k).collect()]


def vectors(n, size, spread, seed):
    rng = random.Random(seed)
    return [(i, [float(int(rng.gauss(0, spread) * 64)) / 64 for _ in range(size)], "x") for i in range(n)]


@pytest.mark.parametrize("spread", [0.1, 3.0, 500.0])
def test_equals_scoring_every_pair(spark, spread):
    rows = vectors(300, 8, spread, 1)
    got = found(spark, rows)
    assert set(got) == brute_force(rows, 5, 5) and len(got) == 60 * 5


def test_blocks_do_not_change_the_result(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 40)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    rows = vectors(200, 6, 0.2, 2)
    assert set(found(spark, rows)) == brute_force(rows, 5, 5)


def test_ties_copies_and_unusable_vectors(spark):
    rows = vectors(40, 4, 0.3, 3)
    rows += [(100 + i, rows[3][1], None) for i in range(60)]  # one vector many times: ties
    rows += [(200, None, "x"), (205, [], "x"), (210, [1.0, None, 0.0, 0.0], "x"), (215, [float("nan")] * 4, "x"),
             (220, [float("inf"), 0.0, 0.0, 0.0], "x"), (225, [0.5, 0.5], "x"), (226, [0.25, 0.5], "x"), (None, [1.0] * 4, "x")]
    got = found(spark, rows + rows[:10])
    assert set(got) == brute_force(rows, 5, 5) and len(got) == len(set(got))


def test_empty_table(spark):
    assert found(spark, []) == []


def test_all_embeddings(spark, data_dir):
    rows = [(r.vec_id, r.embedding, "") for r in spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet").collect()]
    assert {tuple(r) for r in nearest_vectors(spark, f"{data_dir}/sf0.001").collect()} == brute_force(rows, 50, 5)

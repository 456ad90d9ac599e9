"""Exact top-k search by inner product with a vector-approximation file.

Every component is also held as a coarse cell of one byte. A query first scans the cells,
which bound each vector's score from both sides, then reads exact vectors, best bound
first, until no bound left can reach the kth score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

# Vectors and queries that meet in one task.
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 2_048
# Queries scored at once within a task, and exact vectors read in the first go.
SCAN_QUERIES = 128
FIRST_READ = 32


def scaled(embedding: Column, factor: int = 256) -> Column:
    """``floor(factor * x)`` for every component; null for a null vector or one that holds a
    null, infinite or undefined component."""
    usable = ~F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * factor)))


class ApproximationFile:
    """Vectors of whole numbers beside their cells.

    A vector's cell width is the smallest power of two, 4 at least, at which its cells fit a byte.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        reach = np.abs(vectors).max(axis=1, initial=0) / 127
        self.width = np.exp2(np.ceil(np.log2(np.maximum(reach, 4))))
        self.cells = np.floor(vectors / self.width[:, None]).astype(np.int8)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest score each vector can have with each query."""
        low = (queries @ self.cells.T.astype(np.float64)) * self.width
        spare = self.width - 1
        return (low + np.minimum(queries, 0).sum(1)[:, None] * spare,
                low + np.maximum(queries, 0).sum(1)[:, None] * spare)

    def best(self, query_id: int, query: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
        """Positions and scores of the k best vectors, the query's own row left out."""
        others = self.ids != query_id
        if others.sum() > k:
            certain = np.partition(low[others], -k)[-k]
            open_ = np.flatnonzero(others & (high >= certain))
        else:
            open_ = np.flatnonzero(others)
        open_ = open_[np.argsort(-high[open_], kind="stable")]
        rows, scores, at, size = open_[:0], np.empty(0, np.int64), 0, max(FIRST_READ, k)
        while at < len(open_) and (len(rows) < k or high[open_[at]] >= scores[k - 1]):
            read = open_[at:at + size]
            rows = np.concatenate([rows, read])
            scores = np.concatenate([scores, self.vectors[read] @ query])
            order = np.lexsort((self.ids[rows], -scores))[:k]
            rows, scores, at, size = rows[order], scores[order], at + size, 2 * size
        return rows, scores


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), width)


def _search_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    found: list[tuple[np.ndarray, ...]] = []
    if len(queries) and len(rows):
        width = len(queries["vector"][0])
        file = ApproximationFile(rows["vec_id"].to_numpy(), _matrix(rows["vector"], width))
        ids, vectors = queries["vec_id"].to_numpy(), _matrix(queries["vector"], width)
        for at in range(0, len(ids), SCAN_QUERIES):
            part = vectors[at:at + SCAN_QUERIES]
            for q, query, low, high in zip(ids[at:], part, *file.bounds(part.astype(np.float64))):
                best, scores = file.best(q, query, low, high, k)
                found.append((np.full(len(best), q), file.ids[best], scores))
    columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and ``vector array<bigint>``; ``is_query`` marks the rows that are
    also queries. Equal scores go to the smaller vec_id. Rows with a null id or vector take no
    part, repeated ids count once (with their largest vector), and vectors meet only others of
    their length. All queries are compared with all rows, block by block: each pair of blocks
    is one group, which returns ``k`` rows a query.
    """
    rows = (vectors.where("vec_id is not null and vector is not null").groupBy("vec_id")
            .agg(F.max("vector").alias("vector")).withColumn("width", F.size("vector")))
    queries = rows.where(is_query)
    n_rows, n_queries = rows.count(), queries.count()
    row_blocks, query_blocks = -(-n_rows // BLOCK_ROWS) or 1, -(-n_queries // BLOCK_QUERIES) or 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("query_block", block(query_blocks)).withColumn("row_block", every(row_blocks))
    right = rows.withColumn("row_block", block(row_blocks)).withColumn("query_block", every(query_blocks))
    keys = ("width", "query_block", "row_block")
    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInArrow(lambda q, r: _search_block(q, r, k), "query_id long, vec_id long, score long"))
    # Numbering an array of k rows a block needs no window over all rows of a query.
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("below"), "vec_id"))), 1, k).alias("best"))
    return (best.select("query_id", F.posexplode("best").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.below")).alias("score")))

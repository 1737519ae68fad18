"""Exact search for the vectors with the largest inner product.

Distances from every vector to a few pivot vectors bound its distance to a query
from below by the triangle inequality, and so its inner product from above.
Candidates are looked at from the highest bound down until no bound reaches the
worst score kept, which makes the search exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 48
#: Queries that go to the executors at a time; all rows are read once for each such block.
BLOCK = 32_768
CHUNK = 16_384


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    size = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy()
    if (size == width).all():
        return values.reshape(len(size), width)
    out = np.zeros((len(size), width), np.int64)
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(size) - size, size)] = values
    return out


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = a.astype(np.float64), b.astype(np.float64)
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


class Search:
    """The best ``k`` scores of each query so far; vectors come in chunks."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, pivot_ids: np.ndarray, pivots: np.ndarray, k: int):
        self.ids, self.queries, self.pivots, self.k = ids, queries, pivots, k
        self.to_pivots = distances(queries, pivots)
        self.norms = (queries.astype(np.float64) ** 2).sum(1)
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in ids]
        # The pivots are rows too, so a query's k-th best score is at least that among them.
        scores = np.where(pivot_ids == ids[:, None], np.iinfo(np.int64).min, queries @ pivots.T)
        enough = len(pivot_ids) > k
        self.floor = np.sort(scores, axis=1)[:, -k].astype(np.float64) if enough else np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        table = distances(vectors, self.pivots)
        norms = (vectors.astype(np.float64) ** 2).sum(1)
        for q, (query, own) in enumerate(zip(self.queries, self.ids)):
            apart = np.abs(table - self.to_pivots[q]).max(axis=1)
            bound = (norms + self.norms[q] - apart * apart) / 2
            bound += 1e-9 * (norms + self.norms[q]) + 1  # more than rounding can take away
            left = np.flatnonzero((bound >= self.floor[q]) & (ids != own))
            left = left[np.argsort(-bound[left])]
            score, found = self.best[q]
            for i in range(0, len(left), 256):
                part = left[i : i + 256]
                if bound[part[0]] < self.floor[q]:
                    break
                score = np.concatenate([score, vectors[part] @ query])
                found = np.concatenate([found, ids[part]])
                top = np.lexsort((found, -score))[: self.k]
                score, found = score[top], found[top]
                if len(top) == self.k:
                    self.floor[q] = max(self.floor[q], score[-1])
            self.best[q] = score, found

    def rows(self) -> pa.RecordBatch:
        size = [len(s) for s, _ in self.best]
        columns = [np.repeat(self.ids, size), *(np.concatenate([b[i] for b in self.best]) for i in (1, 0))]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["query_id", "id", "score"])


def most_similar(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", every: int = 50, k: int = 5, scale: int = 256,
) -> DataFrame:
    """query_id, rank (from 1), ``key`` and score: the ``k`` best rows for each query, ties to the smaller ``key``.

    Queries are the rows whose ``key`` is divisible by ``every``; each is compared
    with all rows but its own. Components become floor(``scale`` * x), and the score
    is the integer inner product, which must fit 64 bits. Vectors that are null or
    hold null or non-finite components take no part; missing components of shorter
    vectors count as zero. Of rows that share a ``key`` the smallest vector counts.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    table = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & usable).select(
        F.col(key).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("v"),
    ).groupBy("id").agg(F.min("v").alias("v"))
    queries = table.where(F.col("id") % every == 0)
    width, count = table.agg(F.coalesce(F.max(F.size("v")), F.lit(0)), F.count_if(F.col("id") % every == 0)).first()
    pivots = table.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toArrow()
    pivot_ids, pivot_rows = pivots["id"].to_numpy(), matrix(pivots["v"], width)

    def block(number: int, blocks: int) -> DataFrame:
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow()  # about BLOCK rows
        shared = vectors.sparkSession.sparkContext.broadcast((rows["id"].to_numpy(), matrix(rows["v"], width)))

        def run(batches):
            search = Search(*shared.value, pivot_ids, pivot_rows, k)
            for batch in batches:
                ids, v = batch.column(0).to_numpy(), matrix(batch.column(1), width)
                for i in range(0, len(ids), CHUNK):
                    search.add(ids[i : i + CHUNK], v[i : i + CHUNK])
            if len(search.ids):
                yield search.rows()

        return table.mapInArrow(run, "query_id long, id long, score long")

    blocks = max(1, -(-count // BLOCK))
    found = block(0, blocks)
    for number in range(1, blocks):
        found = found.unionByName(block(number, blocks))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")

"""Group vectors around centroids, with exact integer distances from bit counts.

Each vector has up to 64 whole-number components. Bit b of all its components
makes one 64-bit integer, a bit plane. The inner product of a vector and a centroid is then the sum
of ``popcount(plane & plane)`` over all pairs of planes, weighted by the powers of two
they stand for; the highest plane holds the signs and has a negative weight. A round
reads the packed vectors once and sends one row of sums per cluster and task over the network.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import written

#: Components of a vector, one for each bit of a plane.
SIZE = 64
#: Scaled components may have so many bits, which keeps all sums of squares within 64 bits.
MOST_BITS = 28
#: Vectors looked at together.
BLOCK = 1 << 13


@dataclass
class Clusters:
    """``members`` (key, cluster, distance) and, for each cluster, its centroid and the sum of its members' distances."""

    members: DataFrame
    centroids: list[list[int]]
    inertia: list[int]


def whole_numbers(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows whose vector has 64 finite components, and these as floor(scale * x)."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == SIZE)
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, SIZE)
    known = np.isfinite(values).all(axis=1)  # a null component is NaN here
    return rows[known], np.floor(scale * values[known])


def pack(values: np.ndarray, planes: int) -> np.ndarray:
    """The bit planes of whole numbers in two's complement, lowest first."""
    bits = (values[:, None, :] >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits.astype(bool), axis=2, bitorder="little").view("<u8")[:, :, 0]


def weights(planes: int) -> np.ndarray:
    """What a bit of each plane adds to its component."""
    value = 1 << np.arange(planes, dtype=np.int64)
    value[-1] *= -1
    return value


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of packed vectors ``a`` with one packed vector ``b``."""
    weight = weights(len(b))
    total = np.zeros(len(a), np.int64)
    for plane, value in zip(b, weight):
        total += value * (np.bitwise_count(a & plane).astype(np.int64) @ weight)
    return total


def distances(vectors: np.ndarray, squares: np.ndarray, centroids: list[list[int]]) -> np.ndarray:
    """Squared distances of packed vectors to each centroid."""
    packed = pack(np.array(centroids, np.int64), vectors.shape[1])
    return np.stack([squares + sum(x * x for x in c) - 2 * products(vectors, p) for c, p in zip(centroids, packed)], axis=1)


def blocks(batches, planes: int):
    """(keys, packed vectors, their squares) of some rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            vectors = np.frombuffer(b"".join(part.column(1).to_pylist()), "<u8").reshape(-1, planes)
            yield part.column(0), vectors, part.column(2).to_numpy()


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3,
                    key: str = "vec_id", column: str = "embedding") -> Clusters:
    """Group the vectors with 64 finite components, each taken as floor(``scale`` * x).

    The first centroids are the vectors with the smallest SHA-256 of ``seed:key``, those
    without a key last and of equal keys the smaller vector first. In each round every vector goes to
    its nearest centroid (of several the first), and each centroid moves to the rounded-down mean of its vectors; one without vectors stays.
    Fewer vectors than ``clusters`` give fewer centroids, none an empty result. Rounds
    end early once no centroid moves. Scaled components beyond 2**27 fail the job.
    """
    kind = vectors.schema[key].dataType.simpleString()
    source = vectors.select(F.col(key).alias("key"), F.col(column).alias("vector"))

    def spans(batches):
        for batch in batches:
            _, values = whole_numbers(batch.column(1), scale)
            if len(values):
                yield pa.RecordBatch.from_pydict({"low": [values.min()], "high": [values.max()]})

    low, high = source.mapInArrow(spans, "low double, high double").agg(F.min("low"), F.max("high")).first()
    if low is None:
        return Clusters(vectors.sparkSession.createDataFrame([], f"`{key}` {kind}, cluster int, distance long"), [], [])
    planes = max(int(low).bit_length(), int(high).bit_length()) + 1
    if planes > MOST_BITS:
        raise ValueError(f"components from {low} to {high} need over {MOST_BITS} bits; use a smaller scale")

    def prepare(batches):
        for batch in batches:
            rows, values = whole_numbers(batch.column(1), scale)
            values = values.astype(np.int64)
            parts = [pack(values[i : i + BLOCK], planes) for i in range(0, len(values), BLOCK)]
            packed = [row.tobytes() for part in parts for row in part]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(packed, pa.binary()), pa.array((values**2).sum(axis=1))],
                names=["key", "planes", "square"])

    packed = written(source.mapInArrow(prepare, f"key {kind}, planes binary, square long"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = packed.orderBy(order.asc_nulls_last(), "planes").limit(clusters).select("planes").collect()  # one row a cluster
    bits = lambda planes_: np.unpackbits(planes_.view(np.uint8).reshape(len(planes_), planes, 8), axis=2, bitorder="little")
    start = np.frombuffer(b"".join(r[0] for r in first), "<u8").reshape(-1, planes).copy()
    centroids = np.einsum("npc,p->nc", bits(start).astype(np.int64), weights(planes)).tolist()

    names = [f"s{c}" for c in range(SIZE)]

    def totals(centroids: list[list[int]]) -> dict[int, tuple]:
        """For each cluster with vectors: their number, the sum of distances and the sums of components."""

        def add(batches):
            total = np.zeros((len(centroids), 2 + SIZE), np.int64)
            for _, found, squares in blocks(batches, planes):
                apart = distances(found, squares, centroids)
                near = apart.argmin(axis=1)
                unpacked = bits(found)
                for c in range(len(centroids)):
                    mine = near == c
                    total[c, 0] += mine.sum()
                    total[c, 1] += apart[mine, c].sum()
                    total[c, 2:] += weights(planes) @ unpacked[mine].sum(axis=0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T.copy())], names=["cluster", "n", "apart", *names])

        schema = ", ".join(f"{c} long" for c in ["cluster", "n", "apart", *names])
        rows = packed.mapInArrow(add, schema).groupBy("cluster").agg(*[F.sum(c) for c in ["n", "apart", *names]])
        return {r[0]: tuple(r)[1:] for r in rows.collect() if r[1]}  # one row a cluster

    for _ in range(rounds):
        moved = list(centroids)
        for c, (count, _, *sums) in totals(centroids).items():
            moved[c] = [s // count for s in sums]
        if moved == centroids:
            break
        centroids = moved
    found = totals(centroids)

    def assign(batches):
        for keys, vectors_, squares in blocks(batches, planes):
            apart = distances(vectors_, squares, centroids)
            near = apart.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([keys, pa.array(near.astype(np.int32)), pa.array(apart.min(axis=1))], names=[key, "cluster", "distance"])

    members = packed.mapInArrow(assign, f"`{key}` {kind}, cluster int, distance long")
    return Clusters(members, centroids, [found[c][1] if c in found else 0 for c in range(len(centroids))])

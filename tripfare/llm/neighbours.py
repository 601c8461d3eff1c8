"""Exact nearest neighbours of many queries, from int8 product tiles with error bounds.

Queries and candidates are rounded to 8-bit numbers with one scale for each
vector.  A tile of their integer products gives every distance within a proven
error, so all but a few pairs are ruled out without touching the original
vectors.  The pairs that remain are measured again in double precision, and a
heap for each query keeps its nearest.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripfare.llm.lineage import durable
from tripfare.llm.vectors import matrix, usable

#: Components of the queries sent to every executor at once: 64 MB in double precision.
QUERY_COMPONENTS = 8_000_000
TILE_QUERIES = 512
TILE_ROWS = 4096


class Rounded:
    """Vectors as 8-bit codes, with their scale, length and rounding error."""

    def __init__(self, x: np.ndarray):
        self.x = x
        self.scale = np.abs(x).max(1) / 127
        codes = np.rint(x / self.scale[:, None])
        near = codes * self.scale[:, None]
        self.square = (x * x).sum(1)
        self.norm, self.near_norm = np.sqrt(self.square), np.sqrt((near * near).sum(1))
        self.error = np.sqrt(((x - near) ** 2).sum(1))
        # Whole numbers below 2**24 add up exactly in single precision, which multiplies fastest.
        self.codes = codes.astype(np.float32 if x.shape[1] * 127**2 < 2**24 else np.float64)


def squared_bounds(a: Rounded, b: Rounded) -> tuple[np.ndarray, np.ndarray]:
    """For every pair a lower and an upper bound of the squared distance."""
    product = (a.codes @ b.codes.T) * a.scale[:, None] * b.scale[None]
    slack = a.near_norm[:, None] * b.error[None] + a.error[:, None] * b.norm[None]
    sums = a.square[:, None] + b.square[None]
    slack = 2 * slack + 1e-12 * sums + 4e-7 * np.abs(product)
    middle = sums - 2 * product
    return middle - slack, middle + slack


def _search(ids: np.ndarray, queries: Rounded, k: int, batches):
    """Yield each query's k nearest among all rows of the batches."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in ids]
    limit = np.full(len(ids), np.inf)
    for batch in batches:
        for begin in range(0, batch.num_rows, TILE_ROWS):
            part = batch.slice(begin, TILE_ROWS)
            own, rows = part.column(0).to_numpy(), Rounded(matrix(part.column(1)))
            for at in range(0, len(ids), TILE_QUERIES):
                tile = slice(at, at + TILE_QUERIES)
                some = object.__new__(Rounded)
                some.__dict__ = {n: v[tile] for n, v in queries.__dict__.items()}
                low, high = squared_bounds(some, rows)
                same = ids[tile, None] == own[None]
                low[same] = high[same] = np.inf
                if high.shape[1] > k:
                    bound = np.partition(high, k - 1, axis=1)[:, k - 1]
                else:
                    bound = np.full(len(high), np.inf)
                near = (low <= np.minimum(bound, limit[tile])[:, None]) & ~same
                q, r = np.nonzero(near)
                for cut in range(0, len(q), 1 << 16):
                    i, j = q[cut : cut + (1 << 16)], r[cut : cut + (1 << 16)]
                    exact = np.sqrt(((some.x[i] - rows.x[j]) ** 2).sum(1))
                    edges = np.flatnonzero(np.diff(i, prepend=-1, append=-1))
                    for a, b in zip(edges[:-1], edges[1:]):
                        n = at + i[a]
                        found = zip(exact[a:b].tolist(), own[j[a:b]].tolist())
                        heaps[n] = heapq.nsmallest(k, [*heaps[n], *found])
                        if len(heaps[n]) == k:
                            limit[n] = heaps[n][-1][0] ** 2 * (1 + 1e-12)
    flat = [(q, d, v) for q, heap in zip(ids.tolist(), heaps) for d, v in heap]
    if flat:
        q, d, v = zip(*flat)
        yield pa.RecordBatch.from_arrays(
            [pa.array(q, pa.int64()), pa.array(v, pa.int64()), pa.array(d, pa.float64())], ["query_id", "vec_id", "score"]
        )


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` rows nearest to each query row by Euclidean distance, itself excluded.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id.  All candidates are returned if there are fewer than ``k``.
    Vectors that are null, zero or not finite take no part, and vectors of
    different lengths are not compared.  Queries go to the executors in parts of
    bounded size; each part takes one pass over the vectors.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("v"), is_query.alias("q"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable("v"))
    asked = rows.where("q").withColumn("d", F.size("v"))
    sizes = {r["d"]: r["n"] for r in asked.groupBy("d").agg(F.count("*").alias("n")).collect()}
    spark, found = vectors.sparkSession, []
    passes = [(d, i, -(-n * d // QUERY_COMPONENTS)) for d, n in sizes.items() for i in range(-(-n * d // QUERY_COMPONENTS))]
    for d, i, parts in passes:
        part = asked.where((F.col("d") == d) & (F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == i)).select("vec_id", "v").toArrow()
        shared = spark.sparkContext.broadcast((part.column(0).to_numpy(), matrix(part.column(1))))

        def search(batches, shared=shared):
            ids, x = shared.value
            return _search(ids, Rounded(x), k, batches)

        near = rows.where(F.size("v") == d).select("vec_id", "v").mapInArrow(search, "query_id long, vec_id long, score double")
        found.append(durable(near) if len(passes) > 1 else near)
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    merged = found[0]
    for more in found[1:]:
        merged = merged.union(more)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, among all embeddings."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)

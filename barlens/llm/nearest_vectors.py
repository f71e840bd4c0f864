"""Exact nearest neighbours by a block matrix join with int8 products.

Queries and candidates are cut into blocks, and every query block meets every candidate block in a
tile.  A tile multiplies the vectors as int8 values, which gives each cosine up to a known error.
Only pairs that can still be among a query's nearest are computed again from the original values,
and the tiles' short lists are merged per query.
"""

from __future__ import annotations

import heapq
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.functions.shipping import ship_by_value

QUERY_BLOCK, CANDIDATE_BLOCK, ROWS = 1024, 8192, 256


def quantize(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 values of the vectors at length 1, their scales, and the length of what rounding took."""
    unit = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    small = np.rint(unit / scale).astype(np.int8)
    return small, scale[:, 0], np.sqrt(((unit - small * scale) ** 2).sum(axis=1)) + 1e-6


def tile_nearest(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each query, the ``k`` nearest candidates of a tile: query ids, candidate ids, cosines."""
    exact = np.float32 if q.shape[1] * 127 ** 2 < 1 << 24 else np.float64
    (qs, q_scale, q_error), (cs, c_scale, c_error) = quantize(q), quantize(c)
    cs = cs.T.astype(exact)
    q_length, c_length = np.sqrt((q * q).sum(axis=1)), np.sqrt((c * c).sum(axis=1))
    found: list[list[np.ndarray]] = [[], [], []]
    for lo in range(0, len(q), ROWS):
        rows = slice(lo, lo + ROWS)
        near = (qs[rows].astype(exact) @ cs) * q_scale[rows, None] * c_scale
        slack = q_error[rows, None] + c_error + 3 * q_error[rows, None] * c_error
        near[q_ids[rows, None] == c_ids] = -np.inf
        least = np.partition(near - slack, -min(k, len(c)), axis=1)[:, -min(k, len(c))]
        i, j = np.nonzero((near + slack >= least[:, None]) & (near > -np.inf))
        for a in range(0, len(i), 100_000):
            at, to = i[a:a + 100_000] + lo, j[a:a + 100_000]
            found[0].append(at)
            found[1].append(to)
            found[2].append((q[at] * c[to]).sum(axis=1) / (q_length[at] * c_length[to]))
    if not found[0]:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    at, to, score = (np.concatenate(x) for x in found)
    order = np.lexsort((c_ids[to], -score, at))
    at, to, score = at[order], to[order], score[order]
    keep = np.arange(len(at)) - np.searchsorted(at, at) < k
    return q_ids[at[keep]], c_ids[to[keep]], score[keep]


def _matrix(table: pa.Table) -> np.ndarray:
    return np.array(table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False), np.float64).reshape(table.num_rows, -1)


def _tile_task(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            ids, to, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        else:
            ids, to, score = tile_nearest(queries["vec_id"].to_numpy(), _matrix(queries), candidates["vec_id"].to_numpy(), _matrix(candidates), k)
        return pa.table({"query_id": ids, "vec_id": to, "score": score})
    return run


def _merge_task(k: int):
    """Merge the short lists of each query; rows come sorted by query."""
    def run(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["query_id"].to_pylist(), (-s for s in table["score"].to_pylist()), table["vec_id"].to_pylist()))
        best = [(q, n + 1, v, -s) for q, own in groupby(rows, key=lambda r: r[0]) for n, (_, s, v) in enumerate(heapq.nsmallest(k, own))]
        q, n, v, s = zip(*best) if best else ((), (), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "rank": pa.array(n, pa.int32()), "vec_id": pa.array(v, pa.int64()), "score": pa.array(s, pa.float64())})
    return run


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the largest cosine to each query, except those with its own id.

    Both inputs have ``vec_id`` and ``vector``, an array of numbers; other columns are ignored.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties by smaller ``vec_id``.
    Vectors that are NULL, empty or all zero, or hold NULL or non-finite values, take no part.
    Vectors meet only those of their own length.  A query without candidates returns no row.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = F.col("vector")
        bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (df.select(F.col("vec_id").cast("long").alias("vec_id"), v.cast("array<double>").alias("vector")).where("vec_id is not null and size(vector) > 0")
                .where(~bad).where(F.exists(v, lambda x: x != 0)).withColumn("width", F.size("vector")))

    queries, candidates = usable(queries), usable(candidates)
    q_parts, c_parts = (max(1, -(-df.count() // size)) for df, size in ((queries, QUERY_BLOCK), (candidates, CANDIDATE_BLOCK)))

    def part(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.withColumn("row", part(q_parts)).withColumn("column", every(c_parts))
    right = candidates.withColumn("column", part(c_parts)).withColumn("row", every(q_parts))
    tile = ["width", "row", "column"]
    lists = left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInArrow(_tile_task(k), "query_id long, vec_id long, score double")
    return (lists.withColumn("group", F.pmod(F.hash("query_id"), F.lit(max(1, q_parts * 16)))).groupBy("group")
            .applyInArrow(_merge_task(k), "query_id long, rank int, vec_id long, score double"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors)


ship_by_value(__name__)

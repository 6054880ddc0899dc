"""Nearest neighbours by cosine, as a block matrix join.

Queries and candidates are cut into tiles. In each pair of tiles an int8 matrix product gives every cosine within a known
error; only candidates that the bounds leave in question are recomputed in double precision. Heaps merge the tiles. The
result is exact, whatever the data: the bounds never exclude a true neighbour.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import read_table, staged

QUERY_TILE, CANDIDATE_TILE = 1024, 8192
EVERY = 50  # one in so many vectors is a query
NEAREST = 5


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit rows as int8 codes, the scale of each row, and the length of what rounding lost."""
    scale = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scale[:, None]).astype(np.int8)
    lost = np.sqrt(((units - codes * scale[:, None]) ** 2).sum(axis=1))
    return codes, scale, lost + 1e-12


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest candidates of each query (query_id, vec_id, score); a query is no candidate of its own."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # Of equal vectors, only the first k + 1 ids can be among the nearest.
    _, same = np.unique(vectors, axis=0, return_inverse=True)
    groups = np.argsort(same.ravel(), kind="stable")
    first = np.r_[True, np.diff(same.ravel()[groups]) != 0]
    place = np.arange(len(groups)) - np.maximum.accumulate(np.where(first, np.arange(len(groups)), 0))
    kept = np.sort(groups[place <= k])
    ids, vectors = ids[kept], vectors[kept]

    lengths, query_lengths = np.sqrt((vectors**2).sum(axis=1)), np.sqrt((queries**2).sum(axis=1))
    codes, scale, lost = quantised(vectors / lengths[:, None])
    query_codes, query_scale, query_lost = quantised(queries / query_lengths[:, None])
    # Products of int8 codes are whole numbers, which floats of this width add exactly.
    exact = np.float32 if vectors.shape[1] <= 1024 else np.float64
    table = codes.astype(exact).T
    found = []
    for at in range(0, len(queries), 128):
        block = slice(at, at + 128)
        near = (query_codes[block].astype(exact) @ table) * query_scale[block, None] * scale
        error = query_lost[block, None] * (1 + lost) + lost
        sure = np.where(ids == query_ids[block, None], -np.inf, near - error)
        least = np.partition(sure, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(sure), -np.inf)
        for row, candidates in enumerate(near + error >= least[:, None]):
            i = at + row
            left = np.flatnonzero(candidates & (ids != query_ids[i]))
            scores = (vectors[left] * queries[i]).sum(axis=1) / (lengths[left] * query_lengths[i])
            best = heapq.nsmallest(k, zip((-scores).tolist(), ids[left].tolist(), strict=True))
            found += [(int(query_ids[i]), vec_id, -score) for score, vec_id in best]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest(queries: DataFrame, candidates: DataFrame, k: int = NEAREST, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest candidates by cosine, ties to the smaller id.

    Rows without an id take no part, nor do vectors that are null, empty, zero, or hold nulls or non-finite numbers.
    Vectors are compared with those of equal dimension. Of rows that repeat an id, the smallest vector counts.
    """

    def usable(rows: DataFrame) -> DataFrame:
        values = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).filter("id is not null and size(v) > 0")
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return values.filter(finite & F.exists("v", lambda x: x != 0)).groupBy("id").agg(F.min("v").alias("v"))

    asked, rows = staged(usable(queries), "query-vectors"), staged(usable(candidates), "vectors")
    across = max(1, math.ceil(asked.count() / QUERY_TILE))
    down = max(1, math.ceil(rows.count() / CANDIDATE_TILE))

    def tile(column: str, tiles: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(tiles)).cast("int")

    def every(tiles: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))

    left = asked.select(F.lit(True).alias("asks"), "id", "v", tile("id", across).alias("x"), every(down).alias("y"))
    right = rows.select(F.lit(False).alias("asks"), "id", "v", every(across).alias("x"), tile("id", down).alias("y"))

    def compare(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids = table["id"].to_numpy()
        vectors = table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        if asks.all() or not asks.any():
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return pa.Table.from_pandas(nearest_in_tile(ids[asks], vectors[asks], ids[~asks], vectors[~asks], k), preserve_index=False)

    def merge(table: pa.Table) -> pa.Table:
        best = heapq.nsmallest(k, ((-row["score"], row["vec_id"]) for row in table.to_pylist()))
        ids = pa.array([table["query_id"][0].as_py()] * len(best), pa.int64())
        ranks = pa.array(range(1, len(best) + 1), pa.int32())
        return pa.table({"query_id": ids, "rank": ranks, "vec_id": pa.array([i for _, i in best], pa.int64()), "score": pa.array([-s for s, _ in best], pa.float64())})

    tiles = left.union(right).groupBy("x", "y", F.size("v")).applyInArrow(compare, "query_id long, vec_id long, score double")
    return tiles.groupBy("query_id").applyInArrow(merge, "query_id long, rank int, vec_id long, score double")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every fiftieth embedding, searched among all of them."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors.filter(F.col("vec_id") % EVERY == 0), vectors)

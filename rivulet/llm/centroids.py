"""Clusters around centroids, found with an incremental distance matrix over whole-number vectors.

Every vector keeps its exact dot product with every centroid. A round changes few components of a centroid once clusters
settle, so the products are brought up to date from the changed components alone, and the nearest centroid is read off
them. All arithmetic is exact, so results don't depend on how the vectors are split.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import read_table
from rivulet.session import scratch_path

CLUSTERS, ROUNDS, DIMENSION = 40, 5, 64
STEPS = 256  # whole numbers per unit of a component
WIDEST = 1 << 27  # squared distances of 64 such components still fit 64 bits


@dataclass
class Clustering:
    """``members``: key, cluster, distance (squared) of every vector; ``centroids``: one row of components per cluster."""

    members: DataFrame
    centroids: np.ndarray


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _blocks(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Vectors packed in blocks: their keys, the components, and no products yet."""
    kind = vectors.schema[key].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column(1).flatten().to_numpy(zero_copy_only=False)
                if np.abs(values).max(initial=0) > WIDEST:
                    raise ValueError(f"components beyond {WIDEST} give squared distances that 64 bits can't hold")
                yield pa.RecordBatch.from_arrays([_one_list(batch.column(0)), pa.array([values.astype("<i4").tobytes()]), pa.array([b""])], ["keys", "components", "products"])

    return vectors.select(key, vector).mapInArrow(pack, f"keys array<{kind}>, components binary, products binary")


def _updated(blocks: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """Blocks with products, nearest centroid and squared distance for centroids that moved from ``before`` to ``after``."""
    clusters, dimension = after.shape
    lengths = (after**2).sum(axis=1)
    moved = [(number, np.flatnonzero(change), change[change != 0]) for number, change in enumerate(after - before) if change.any()]

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, components, products in zip(*map(batch.column, ("keys", "components", "products")), strict=True):
                x = np.frombuffer(components.as_py(), "<i4").reshape(-1, dimension).astype(np.int64)
                stored = np.frombuffer(products.as_py(), "<i8")
                dots = stored.reshape(clusters, -1).copy() if len(stored) else np.zeros((clusters, len(x)), np.int64)
                for number, at, change in moved:
                    dots[number] += x[:, at] @ change
                apart = lengths[:, None] - 2 * dots
                nearest = apart.argmin(axis=0)
                distance = apart[nearest, np.arange(len(x))] + (x**2).sum(axis=1)
                values = [_one_list(keys.values), pa.array([components.as_py()]), pa.array([dots.tobytes()]),
                          _one_list(pa.array(nearest.astype("<i4"))), _one_list(pa.array(distance))]
                yield pa.RecordBatch.from_arrays(values, ["keys", "components", "products", "clusters", "distances"])

    kind = blocks.schema["keys"].dataType.simpleString()
    return blocks.select("keys", "components", "products").mapInArrow(
        update, f"keys {kind}, components binary, products binary, clusters array<int>, distances array<long>")


def _means(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's componentwise mean, rounded down; a cluster without vectors keeps its centroid."""
    clusters, dimension = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((clusters, dimension + 1), np.int64)
        for batch in batches:
            for components, members in zip(batch.column(0), batch.column(1), strict=True):
                x = np.frombuffer(components.as_py(), "<i4").reshape(-1, dimension)
                member = members.values.to_numpy()
                for number in np.unique(member):
                    rows = x[member == number]
                    sums[number] += np.r_[rows.sum(axis=0, dtype=np.int64), len(rows)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])

    parts = blocks.select("components", "clusters").mapInArrow(add, "place long, total long")
    totals = np.zeros(clusters * (dimension + 1), np.int64)
    for place, total in parts.groupBy("place").agg(F.sum("total")).collect():  # one number per component of a centroid
        totals[place] = total
    totals = totals.reshape(clusters, -1)
    counts = totals[:, -1:]
    return np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centroids)


def cluster(vectors: DataFrame, seeds: np.ndarray, rounds: int = ROUNDS, key: str = "vec_id", vector: str = "vector") -> Clustering:
    """Assign whole-number vectors to the nearest of the moving centroids; ties go to the smaller cluster number.

    Each of ``rounds`` rounds assigns all vectors, then moves every centroid that has vectors to their mean, rounded down.
    A last assignment follows. Vectors have as many components as the seeds and no nulls. Rows that repeat a key count as
    vectors of their own. Rounds are written to the shared folder; a round's table goes once the next one is complete.
    """
    centroids, before = seeds.astype(np.int64), np.zeros(seeds.shape, np.int64)
    spark, blocks, last = vectors.sparkSession, _blocks(vectors, key, vector), None
    for done in range(rounds + 1):
        path = scratch_path(spark, "clusters")
        _updated(blocks, before, centroids).write.parquet(path)
        if last:
            folder = spark._jvm.org.apache.hadoop.fs.Path(last)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        last, blocks = path, spark.read.parquet(path)
        if done == rounds:
            break
        before, centroids = centroids, _means(blocks, centroids)
        if (before == centroids).all():
            break
    rows = blocks.select(F.explode(F.arrays_zip("keys", "clusters", "distances")).alias("row"))
    return Clustering(rows.select(F.col("row.keys").alias(key), F.col("row.clusters").alias("cluster"), F.col("row.distances").alias("distance")), centroids)


def whole_numbers(embeddings: DataFrame, dimension: int = DIMENSION, steps: int = STEPS) -> DataFrame:
    """(vec_id, vector): components times ``steps``, rounded down. Other dimensions, nulls and non-finite numbers are left out."""
    values = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).filter(F.size("v") == dimension)
    finite = values.filter(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)))
    return finite.select("vec_id", F.transform("v", lambda x: F.floor(x * steps)).alias("vector"))


def drawn_seeds(vectors: DataFrame, count: int, draw: int) -> np.ndarray:
    """``count`` vectors (all, if fewer) with the smallest SHA-256 of ``draw`` and their id, in that order."""
    place = F.sha2(F.concat(F.lit(f"{draw}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(place, "vector").limit(count).select("vector").collect()  # bounded by the number of clusters
    return np.array([row["vector"] for row in rows], np.int64)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its cluster, squared distance, the clusters' inertia and a checksum of its centroid."""
    return cluster_report(read_table(spark, data_dir, "embeddings"))


def cluster_report(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, draw: int = 2) -> DataFrame:
    """One row per usable embedding; an empty result where there is none."""
    vectors = whole_numbers(embeddings)
    seeds = drawn_seeds(vectors, clusters, draw)
    columns = ["vec_id", "cluster", "distance"]
    if not len(seeds):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), *[F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")],
                              F.lit("").alias("centroid_sha256"))
    found = cluster(vectors, seeds, rounds)
    sums = {row["cluster"]: row["total"] for row in found.members.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    inertia = F.array(*[F.lit(sums.get(number, 0)).cast("long") for number in range(len(seeds))])
    centroids = F.array(*[F.sha2(F.lit(",".join(map(str, centroid))), 256) for centroid in found.centroids.tolist()])
    return found.members.select(*columns, F.get(inertia, "cluster").alias("cluster_inertia"), F.lit(sum(sums.values())).cast("long").alias("inertia"),
                                F.get(centroids, "cluster").alias("centroid_sha256"))

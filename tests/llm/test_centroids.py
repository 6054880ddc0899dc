import hashlib

import numpy as np

from rivulet.llm.centroids import cluster, cluster_report


def by_hand(vectors, centroids, rounds):
    for left in range(rounds, -1, -1):
        apart = ((vectors[:, None] - centroids[None]) ** 2).sum(-1)
        nearest = apart.argmin(1)
        if left:
            groups = [vectors[nearest == k] for k in range(len(centroids))]
            centroids = np.array([g.sum(0) // len(g) if len(g) else c for g, c in zip(groups, centroids, strict=True)])
    return nearest, apart.min(1), centroids


def test_clusters_equal_a_full_recomputation(spark):
    random = np.random.default_rng(4)
    vectors = random.integers(-300, 300, (400, 6))
    vectors[50:150] = vectors[7]
    seeds = np.vstack([vectors[:5], [[9000] * 6], vectors[:1]])  # one centroid stays empty, one repeats
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>").repartition(5)
    for rounds in (0, 1, 6):
        found = cluster(rows, seeds, rounds)
        nearest, distance, centroids = by_hand(vectors, seeds, rounds)
        got = {row["vec_id"]: (row["cluster"], row["distance"]) for row in found.members.collect()}
        assert got == {i: (int(k), int(d)) for i, (k, d) in enumerate(zip(nearest, distance, strict=True))}
        assert (found.centroids == centroids).all()


def test_report_leaves_out_unusable_vectors_and_takes_clashing_columns(spark):
    one = [0.5] * 64
    rows = [(1, one, "x"), (1, one, "x"), (2, [-0.001] * 64, "x"), (3, None, "x"), (4, [1.0] * 63, "x"), (5, [float("nan")] * 64, "x"), (6, [None] + one[1:], "x"),
            (7, [float("inf")] * 64, "x"), (None, one, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string")
    got = cluster_report(table, clusters=3).collect()
    assert sorted((row["vec_id"] or 0, row["distance"]) for row in got) == [(0, 0), (1, 0), (1, 0), (2, 0)]
    low = next(row for row in got if row["vec_id"] == 2)
    assert low["centroid_sha256"] == hashlib.sha256(",".join(["-1"] * 64).encode()).hexdigest()
    assert cluster_report(table.limit(0)).count() == 0

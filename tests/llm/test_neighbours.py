"""Nearest neighbours against an exhaustive search."""

import numpy as np

from rivulet.llm.neighbours import nearest


def test_equals_exhaustive_search(spark):
    pick = np.random.default_rng(1)
    table = pick.normal(size=(600, 16)).astype(np.float32)
    table[100:300] = table[5]  # many equal vectors
    vectors = {i: [float(x) for x in v] for i, v in enumerate(table)}
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] + [1.0] * 15), (None, vectors[1]), (905, [1.0, 2.0])]
    rows = spark.createDataFrame([*vectors.items(), (7, vectors[7]), *odd], "vec_id long, embedding array<float>")
    found = nearest(rows.filter("vec_id % 50 = 0"), rows).collect()
    exact = table.astype(np.float64)
    lengths = np.sqrt((exact**2).sum(axis=1))
    assert {r.query_id for r in found} == set(range(0, 600, 50))
    for query in range(0, 600, 50):
        scores = (exact * exact[query]).sum(axis=1) / (lengths * lengths[query])
        best = sorted((-s, i) for i, s in enumerate(scores) if i != query)[:5]
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r.vec_id for r in mine] == [i for _, i in best]
        assert np.allclose([r.score for r in mine], [-s for s, _ in best], atol=1e-14)


def test_no_vectors(spark):
    nothing = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest(nothing, nothing).count() == 0

"""Orchard's search and the rounds against comparison with every centroid, and odd rows."""

import hashlib

import numpy as np

from spanlens.llm.centroid_clusters import OrchardSearch, cluster_vectors


def nearest_of_all(vectors, centroids):
    apart = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    return apart.argmin(axis=1), apart.min(axis=1)


def test_search_finds_the_nearest_with_ties():
    random = np.random.default_rng(3)
    for size in (1, 2, 5, 30):
        # Few different values, so that ties and equal centroids are common.
        centroids = random.integers(-3, 4, (size, 3))
        vectors = random.integers(-5, 6, (500, 3))
        got, distance = OrchardSearch(centroids).nearest(vectors)
        expected, least = nearest_of_all(vectors, centroids)
        assert (got == expected).all() and (distance == least).all()


def test_search_skips_far_centroids():
    centroids = np.array([[0, 0], [1000, 0], [1001, 0], [2000, 0]])
    search = OrchardSearch(centroids)
    search.centroids = np.array([[0, 0], [1000, 0], [7, 7], [7, 7]])  # would be nearer if looked at
    assert search.nearest(np.array([[7, 7]]))[0].tolist() == [0]


def test_rounds_and_odd_rows(spark):
    random = np.random.default_rng(5)
    usable = [(i, random.normal(size=4).tolist()) for i in range(200)] + [(7, [0.5, 0.5, 0.5, 0.5])] * 3
    usable.append((None, [0.25, -0.001, 0.0, 1.0]))
    odd = [(300, None), (301, []), (302, [1.0] * 3), (303, [1.0, None, 1.0, 1.0]),
           (304, [1.0, float("nan"), 1.0, 1.0]), (305, [float("inf")] * 4), (306, [1e30] * 4)]
    table = spark.createDataFrame([(*r, 1) for r in usable + odd], "vec_id long, embedding array<double>, cluster int")
    found, centroids = cluster_vectors(table, clusters=6, dimensions=4, rounds=3)

    vectors = np.floor(256 * np.array([v for _, v in usable])).astype(np.int64)
    order = sorted(range(len(usable)), key=lambda i: (hashlib.sha256(
        f"2:{'' if usable[i][0] is None else usable[i][0]}".encode()).hexdigest(), vectors[i].tolist()))
    expected = vectors[order[:6]]
    for _ in range(3):
        cluster, _ = nearest_of_all(vectors, expected)
        expected = np.array([vectors[cluster == k].sum(axis=0) // (cluster == k).sum() if (cluster == k).any()
                             else expected[k] for k in range(6)])
    assert (centroids == expected).all()
    cluster, distance = nearest_of_all(vectors, expected)
    assert sorted(map(str, found.collect())) == sorted(map(str, spark.createDataFrame(
        [(u[0], int(c), int(d)) for u, c, d in zip(usable, cluster, distance, strict=True)],
        "vec_id long, cluster int, distance long").collect()))


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], "vec_id long, embedding array<float>")
    found, centroids = cluster_vectors(table, dimensions=2)
    assert len(centroids) == 2 and {r.distance for r in found.collect()} == {0}
    found, centroids = cluster_vectors(table.limit(0), dimensions=2)
    assert found.count() == 0 and len(centroids) == 0

"""Clusters against plain k-means, and the bound that saves scans."""

import hashlib

import numpy as np
import pytest

from candela.llm import clustering


def plain(rows, clusters, rounds):
    """Cluster and squared distance of each (id, vector), all vectors scanned in every round."""
    x = np.array([v for _, v in rows])
    first = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in rows if i is not None)
    centroids = np.array([v for _, v in first[:clusters]])
    for turn in range(rounds + 1):
        squares = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        own = squares.argmin(axis=1)
        if turn < rounds:
            centroids = np.array([x[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centroids[c]
                                  for c in range(len(centroids))])
    return sorted((str(i), int(c), int(s.min())) for (i, _), c, s in zip(rows, own, squares))


def found(df):
    return sorted((str(r.vec_id), r.cluster, r.distance) for r in df.collect())


@pytest.mark.parametrize("spread", [2, 40])
def test_clusters_equal_plain_k_means(spark, spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-100, 100, (6, 5))
    rows = [(i, (centres[i % 6] + rng.integers(-spread, spread, 5)).tolist()) for i in range(400)]
    rows += [(400, rows[0][1]), (401, rows[0][1]), (7, rows[7][1]), (None, rows[1][1])]  # ties, a repeated id, no id
    df = spark.createDataFrame(rows, "vec_id long, x array<long>").repartition(5)
    out = clustering.cluster_vectors(df, clusters=7, rounds=4)
    assert found(out) == plain(rows, 7, 4)
    sums = {}
    for r in out.collect():
        sums[r.cluster] = sums.get(r.cluster, 0) + r.distance
        assert r.centroid_sha256 and len(r.centroid_sha256) == 64
    assert {(r.cluster, r.cluster_inertia, r.inertia) for r in out.collect()} == {
        (c, s, sum(sums.values())) for c, s in sums.items()}


def test_few_or_no_vectors(spark):
    schema = "vec_id long, x array<long>, cluster string"
    assert clustering.cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    assert clustering.cluster_vectors(spark.createDataFrame([(1, None, "a")], schema)).count() == 0
    three = spark.createDataFrame([(i, [i, -i], "a") for i in range(3)], schema)
    assert {r.distance for r in clustering.cluster_vectors(three).collect()} == {0}


def test_too_large_components_are_refused(spark):
    df = spark.createDataFrame([(1, [1 << 30]), (2, [0])], "vec_id long, x array<long>")
    with pytest.raises(Exception, match="stay below"):
        clustering.cluster_vectors(df).collect()


def test_no_point_of_a_sphere_sees_a_centroid_come_nearer_than_the_bound():
    rng = np.random.default_rng(3)
    saved = 0
    for _ in range(300):
        centre, old, new = rng.normal(0, 4, (3, 4))
        radius = rng.random() * 3
        way = rng.normal(size=(200, 4))
        points = centre + way / np.linalg.norm(way, axis=1, keepdims=True) * radius * rng.random((200, 1)) ** 0.25
        nearer = np.linalg.norm(points - old, axis=1) - np.linalg.norm(points - new, axis=1)
        bound, drift = clustering.approach(centre, radius, old, new), np.linalg.norm(new - old)
        assert nearer.max() <= bound + 1e-9 and bound <= drift + 1e-9
        saved += bound < 0.9 * drift
    assert saved > 100


def test_settled_vectors_are_not_scanned():
    rng = np.random.default_rng(4)
    old = np.array([[0, 0], [1000, 0], [0, 1000]])
    x = old[rng.integers(0, 3, 500)] + rng.integers(-20, 20, (500, 2))
    cluster, distance, others = clustering.nearest(x, old)
    new = old + [[2, 3], [-9, 4], [5, -7]]
    radii = np.sqrt([distance[cluster == c].max() for c in range(3)])
    shrink = clustering.loosening(old, new, radii)
    got, squares, _, scanned = clustering.reassigned(x, new, cluster, others - shrink[cluster])
    assert len(scanned) == 0
    assert (got == clustering.nearest(x, new)[0]).all() and (squares == clustering.nearest(x, new)[1]).all()

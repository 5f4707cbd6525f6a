"""K-means over integer vectors that scans only the vectors whose cluster may have changed.

Every vector keeps a lower bound on its distance to all centroids but its own.
When the centroids move, a cluster's vectors still lie in a sphere around its old
centroid. Seen in the plane through that centroid and a moved one, the sphere
spans an angle, which limits how much nearer the moved centroid can have come to
any of them: mostly far less than it has moved. Bounds are loosened by that much,
and a vector that is still nearer to its own centroid than its bound needs no scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.tables import scaled_vectors, stored

CLUSTERS = 16
ROUNDS = 3
#: Parts of a centroid's way over which its approach is bounded one by one.
PIECES = 8
#: Components must stay below this, so that squared distances fit into 64 bits.
LARGEST = 1 << 27
_ASSIGNED = "vec_id long, x array<int>, cluster int, distance long, others double"


def approach(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """How much nearer a centroid that moved from `old` to `new` can have come to a point of the sphere (below 0: it went away)."""
    way = new - old
    length = float(np.linalg.norm(way))
    if not length:
        return 0.0
    total = 0.0
    for piece in range(PIECES):
        seen = centre - (old + way * (piece / PIECES))
        away = float(np.linalg.norm(seen))
        if away <= radius:
            total += 1
            continue
        angle = np.arccos(np.clip(seen @ way / (away * length), -1, 1)) - np.arcsin(radius / away)
        total += np.cos(max(0.0, angle))
    return total * length / PIECES


def loosening(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each cluster, by how much its vectors' bounds on the other centroids shrink."""
    old, new = old.astype(float), new.astype(float)
    return np.array([max((approach(old[i], radii[i], old[j], new[j]) for j in range(len(old)) if j != i), default=0.0)
                     for i in range(len(old))])


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (ties to the smaller number), its squared distance and the distance of the next."""
    squares = (x * x).sum(axis=1)[:, None] - 2 * (x @ centroids.T) + (centroids * centroids).sum(axis=1)
    cluster = squares.argmin(axis=1)
    rows = np.arange(len(x))
    distance = squares[rows, cluster]
    others = squares.astype(float)
    others[rows, cluster] = np.inf
    return cluster, distance, np.sqrt(others.min(axis=1))


def reassigned(x: np.ndarray, centroids: np.ndarray, cluster: np.ndarray,
               others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cluster, squared distance and bound of each vector, and which ones had to be scanned."""
    distance = ((x - centroids[cluster]) ** 2).sum(axis=1)
    # The margin covers rounding; equal distances are always scanned.
    unclear = np.flatnonzero(~(np.sqrt(distance) < others * (1 - 1e-9) - 1e-6))
    cluster, others = cluster.copy(), others.copy()
    if len(unclear):
        cluster[unclear], distance[unclear], others[unclear] = nearest(x[unclear], centroids)
    return cluster, distance, others, unclear


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)
    if len(x) and max(x.max(), -x.min()) >= LARGEST:
        raise OverflowError(f"components must stay below {LARGEST}")
    return x


def _assign(centroids: np.ndarray, shrink: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], centroids.shape[1])
            before = batch["cluster"].to_numpy()
            cluster, distance, others, _ = reassigned(
                x, centroids, before, batch["others"].to_numpy() - shrink[before])
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["x"].cast(pa.list_(pa.int32())), pa.array(cluster, pa.int32()),
                 pa.array(distance, pa.int64()), pa.array(others)], ["vec_id", "x", "cluster", "distance", "others"])
    return run


def _sums(clusters: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, inertia, farthest = (np.zeros(clusters, np.int64) for _ in range(3))
        total = np.zeros((clusters, width), np.int64)
        for batch in batches:
            x, cluster, distance = _matrix(batch["x"], width), batch["cluster"].to_numpy(), batch["distance"].to_numpy()
            np.add.at(n, cluster, 1)
            np.add.at(inertia, cluster, distance)
            np.maximum.at(farthest, cluster, distance)
            np.add.at(total, cluster, x)
        found = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int32()), pa.array(n[found]), pa.array(inertia[found]), pa.array(farthest[found]),
             pa.array(total[found].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "inertia", "farthest", "total"])
    return run


def _totals(assigned: DataFrame, clusters: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Size, inertia, largest squared distance and component sums of each cluster: clusters * width numbers, whatever the table."""
    rows = (assigned.select("x", "cluster", "distance")
            .mapInArrow(_sums(clusters, width), "cluster int, n long, inertia long, farthest long, total array<long>")
            .select("cluster", "n", "inertia", "farthest", F.posexplode("total").alias("at", "part"))
            .groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum("inertia").alias("inertia"),
                                          F.max("farthest").alias("farthest"), F.sum("part").alias("total")).collect())
    n, inertia, farthest = (np.zeros(clusters, np.int64) for _ in range(3))
    total = np.zeros((clusters, width), np.int64)
    for r in rows:
        n[r.cluster], inertia[r.cluster], farthest[r.cluster] = r["n"], r.inertia, r.farthest
        total[r.cluster, r["at"]] = r.total
    return n, inertia, farthest, total


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every row (vec_id, x array of integers).

    All arrays must have one length; rows without an array take no part. The rows whose
    ids hash lowest with `seed` are the first centroids. Each round assigns every
    vector to its nearest centroid, ties to the smaller number, and moves each centroid to the floor of its
    vectors' mean; a centroid without vectors stays. A last assignment follows.
    distance is squared; the inertias sum it over the cluster and over all rows.
    With fewer rows than `clusters` every row starts a cluster. Rows that repeat an id count
    each; rows without an id start no cluster but belong to one. An empty table gives an empty one.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long"), "x").filter("x is not null")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.filter("vec_id is not null").orderBy(order, "x").limit(clusters).collect()
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], result)
    centroids = np.array([r.x for r in first], np.int64)
    k, width = centroids.shape
    # Without bounds every vector is scanned in the first assignment.
    assigned = vectors.withColumns({"cluster": F.lit(0), "others": F.lit(0.0)})
    shrink = np.zeros(k)
    for turn in range(rounds + 1):
        assigned = stored(assigned.select("vec_id", "x", "cluster", "others")
                          .mapInArrow(_assign(centroids, shrink), _ASSIGNED), "assigned")
        n, inertia, farthest, total = _totals(assigned, k, width)
        if turn < rounds:
            moved = np.where(n[:, None] > 0, total // np.maximum(n, 1)[:, None], centroids)
            shrink = loosening(centroids, moved, np.sqrt(farthest))
            centroids = moved
    about = spark.createDataFrame(
        [(i, int(inertia[i]), int(inertia.sum()), sha256(",".join(map(str, centroids[i].tolist())).encode()).hexdigest())
         for i in range(k)], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of all embeddings of 64 components, in 64ths."""
    vectors = scaled_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), 64).filter("size(x) = 64")
    return cluster_vectors(vectors)

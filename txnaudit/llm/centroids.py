"""Clusters of vectors around centroids, in whole numbers.

Each component x counts as floor(1024 * x), so sums and distances are exact and every run
gives the same clusters. The centroids are few and stand as literals in the expressions that
compare a vector with them; a round groups the vectors by their nearest centroid and
sums each component. Only one row for each centroid reaches the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnaudit.llm.storage import store

CLUSTERS, ROUNDS, LENGTH, SEED = 8, 10, 64, 3
SCALE = 1024
#: Components from this size on would let a squared distance leave the range of a long.
LARGEST = 2 ** 17


def whole_vectors(vectors: DataFrame, length: int) -> DataFrame:
    """(vec_id, v): vectors of the given length, in whole numbers, without those that hold null, non-finite or
    oversized components."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= LARGEST))
    kept = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        (F.size("embedding") == length) & ~odd)
    return kept.select("vec_id", F.transform("embedding", lambda x: F.floor(x * SCALE)).alias("v"))


def nearest_centroid(centroids: list[list[int]]) -> str:
    """SQL for (distance, cluster) of the centroid that is nearest to `v`; of equal ones, the first. Distances are squared."""
    each = (f"""struct(aggregate(zip_with(v, array({', '.join(f'{x}L' for x in centroid)}), (a, b) -> (a - b) * (a - b)),
                    0L, (total, x) -> total + x) AS distance, {number} AS cluster)""" for number, centroid in enumerate(centroids))
    return f"array_min(array({', '.join(each)}))"


def _first_centroids(points: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """Vectors in the order of a hash of their ids, which has nothing to do with the order of the table."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [r["v"] for r in points.where("vec_id is not null").orderBy(order, "v").limit(clusters).select("v").collect()]


def _moved(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The means, rounded down, of the vectors around each centroid; one without vectors stays."""
    sums = points.sparkSession.sql(f"""
        SELECT cluster, count(*) AS n, {', '.join(f'sum(v[{i}])' for i in range(len(centroids[0])))}
        FROM (SELECT {nearest_centroid(centroids)}.cluster AS cluster, v FROM {{points}}) GROUP BY cluster""", points=points)
    found = {r["cluster"]: [x // r["n"] for x in r[2:]] for r in sums.collect()}
    return [found.get(k, c) for k, c in enumerate(centroids)]


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """Assign every vector to the nearest of a few centroids that move for some rounds.

    vectors has vec_id and embedding. Returns for each vector of the given length its vec_id, cluster, distance (squared, of
    the components times 1024), cluster_inertia and inertia (distances summed over its cluster and over all) and centroid_sha256
    (of the final centroid's components, joined by commas).

    Vectors that are null, of another length or hold a null, non-finite or oversized (2**17 and more) component are left out.
    Repeated rows count each time; a vector without an id is assigned, but never a first centroid. Without any vector that has an id
    the result is empty. With fewer vectors than clusters, each begins one.
    """
    points = store(whole_vectors(vectors, length), "centroids-vectors")
    centroids = _first_centroids(points, clusters, seed)
    if not centroids:
        centroids, points = [[0] * length], points.limit(0)
    for _ in range(rounds):
        before, centroids = centroids, _moved(points, centroids)
        if centroids == before:
            break
    assigned = store(points.select("vec_id", F.expr(nearest_centroid(centroids)).alias("to")).select("vec_id", "to.cluster", "to.distance"), "centroids-assigned")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [(inertia.get(k, 0), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids)]
    of_cluster = lambda values: F.get(F.array(*map(F.lit, values)), F.col("cluster"))
    return assigned.select(
        "vec_id", "cluster", "distance", of_cluster([x for x, _ in facts]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), of_cluster([x for _, x in facts]).alias("centroid_sha256"))

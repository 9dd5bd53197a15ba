"""Centroid clustering of integer vectors with built-in SQL functions only.

Distances to all centroids are expressions: ``zip_with`` and ``aggregate`` compare a
vector with each centroid, given as a literal array, and ``array_min`` of
(distance, number) chooses the cluster. New centroids come from one sum per
component and cluster, pre-aggregated in every task, so only ``k`` rows per round
reach the driver and no cluster is gathered anywhere, however large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.session import scratch_dir

MAX_CENTROIDS = 1024  # centroids are part of the plan, so their number is bounded


def whole_vectors(vectors: DataFrame, size: int, scale: int, vec_id: str = "vec_id", values: str = "embedding") -> DataFrame:
    """(vec_id, x): vectors of exactly ``size`` finite components, each as floor(scale * component).

    Vectors that are null, of another length, or hold a null, NaN or infinite component are left out.
    """
    finite = F.forall(values, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    usable = vectors.where((F.size(values) == size) & finite)
    return usable.select(
        F.col(vec_id).alias("vec_id"), F.transform(values, lambda v: F.floor(F.lit(scale) * v.cast("double"))).alias("x"))


def inner_product(x: Column, y: Column) -> Column:
    return F.aggregate(F.zip_with(x, y, lambda a, b: a * b), F.lit(0).cast("long"), lambda total, v: total + v)


def nearest(x: Column, square: Column, centroids: list[list[int]]) -> Column:
    """Struct of the smallest squared distance and its cluster; ties go to the smaller number.

    ``square`` is the inner product of ``x`` with itself. It is the same for all centroids, so
    each distance needs a single product per component: ``x*x + c*c - 2*x*c``.
    """
    return F.array_min(F.array(*[
        F.struct(
            (square + F.lit(sum(v * v for v in c)) - 2 * inner_product(x, F.lit(c).cast("array<long>"))).alias("distance"),
            F.lit(number).alias("cluster"))
        for number, c in enumerate(centroids)
    ]))


def first_centroids(vectors: DataFrame, k: int) -> list[list[int]]:
    """The ``k`` vectors with the smallest hash of their id: spread at random, yet the same in every run."""
    if not 0 < k <= MAX_CENTROIDS:
        raise ValueError(f"k must lie between 1 and {MAX_CENTROIDS}")
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    return [list(r.x) for r in vectors.orderBy(order.asc_nulls_last(), "x").limit(k).collect()]


def moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Every centroid at the floored mean of its vectors; one without vectors stays."""
    sums = [F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(len(centroids[0]))]
    rows = vectors.groupBy(nearest(F.col("x"), F.col("square"), centroids)["cluster"].alias("cluster")).agg(F.count("*").alias("n"), *sums)
    moved = list(centroids)
    for row in rows.collect():
        moved[row.cluster] = [row[f"s{i}"] // row.n for i in range(len(sums))]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """Cluster ``vectors(vec_id, x)``; returns (vec_id, cluster, distance) and the final centroids.

    Starts from ``k`` vectors (all, if there are fewer), moves the centroids ``rounds``
    times and then assigns every vector once more. Repeated ids and equal
    vectors are clustered row by row; an empty table gives no rows and no
    centroids. All components must have the same length and squared distances must fit a long.
    """
    folder = scratch_dir(vectors.sparkSession, "centroids")
    vectors.withColumn("square", inner_product(F.col("x"), F.col("x"))).write.parquet(f"{folder}/vectors")
    vectors = vectors.sparkSession.read.parquet(f"{folder}/vectors")
    centroids = first_centroids(vectors, k)
    if not centroids:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    vectors.select("vec_id", nearest(F.col("x"), F.col("square"), centroids).alias("to")).select(
        "vec_id", "to.cluster", "to.distance").write.parquet(f"{folder}/clusters")
    return vectors.sparkSession.read.parquet(f"{folder}/clusters"), centroids


def with_inertia(clustered: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Add the distance summed over each vector's cluster and over all, and its centroid's fingerprint."""
    sums = {r.cluster: r.total for r in clustered.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    per_cluster = F.lit([sums.get(number, 0) for number in range(len(centroids))] or [0]).cast("array<long>")
    texts = F.lit([",".join(map(str, c)) for c in centroids] or [""])
    return clustered.select(
        "*",
        per_cluster[F.col("cluster")].alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"),
        F.transform(texts, lambda c: F.sha2(c, 256))[F.col("cluster")].alias("centroid_sha256"),
    )

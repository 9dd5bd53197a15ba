"""Run side-effecting Spark jobs exactly once and order conflicting requests.

A ``mapInArrow`` that moves files would run again on every action of the
DataFrame it returns. ``run_once`` therefore writes its rows to a table in the
shared scratch folder and hands back a scan of that table: the side effects
happen in one job, and later actions only read receipts.

``conflict_groups`` finds requests whose outcome depends on their order
(they touch the same path, or one's path lies inside another's) so that each
group runs in one task in request order while unrelated requests spread over
every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.paths import ancestors
from ferry.operators.components import connected_components
from ferry.session import require_no_speculation, scratch_dir, ship_package


def run_once(spark: SparkSession, effects: DataFrame, label: str) -> DataFrame:
    """Materialize ``effects`` once into a table and return a scan of it."""
    require_no_speculation(spark)
    ship_package(spark)
    out = scratch_dir(spark, label)
    effects.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def conflict_groups(spark: SparkSession, requests: DataFrame, id_col: str, path_cols: list[str]) -> DataFrame:
    """Return ``(id_col, group_id)``: requests linked through shared paths share a group.

    Two requests are linked when one of their paths is equal to, or an ancestor
    of, a path of the other. Each shared path links its requests to the one with
    the smallest id (a star, never all pairs), and everything reachable by links
    is one group. Unlinked requests form their own group.

    Paths are compared by their hashes. Two paths with equal hashes would only put
    unrelated requests into one group, which then run one after the other.
    """
    paths = requests.select(
        F.col(id_col).alias("rid"),
        F.explode(F.array(*[F.col(c) for c in path_cols])).alias("path"),
    ).where(F.col("path").isNotNull())
    exact = paths.select("rid", F.xxhash64("path").alias("key")).distinct()
    keys = exact.select("key").distinct()
    above = (
        paths.select("rid", F.explode(F.transform(ancestors("path"), lambda p: F.xxhash64(p))).alias("key"))
        .join(keys, "key", "left_semi")
    )
    touches = exact.unionByName(above).distinct()
    labels = components(touches)
    return (
        requests.select(F.col(id_col).alias("rid"))
        .distinct()
        .join(labels.withColumnRenamed("node", "rid"), "rid", "left")
        .select(F.col("rid").alias(id_col), F.coalesce("label", "rid").alias("group_id"))
    )


def components(touches: DataFrame) -> DataFrame:
    """Groups of ids that share a key: ``touches(rid, key)`` → ``(node, label)``.

    Ids sharing a key are linked to that key's smallest id (a star, never all
    pairs). Only ids with at least one link appear in the result.
    """
    shared = touches.groupBy("key").agg(F.min("rid").alias("root"), F.count("*").alias("n")).where("n > 1")
    edges = touches.join(shared, "key").select(F.col("rid").alias("a"), F.col("root").alias("b"))
    return connected_components(edges).toDF("node", "label")

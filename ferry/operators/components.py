"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.session import scratch_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every id that has a link to another; component is the smallest id reached.

    Alternates two steps until nothing changes: every id passes its smallest
    neighbour on to its larger neighbours, then to its smaller ones. Each step
    keeps at most as many links as there were, and the number of rounds grows with
    the logarithm of the graph's size, also for long chains. The smallest
    neighbour is found by aggregation, so an id with very many links isn't
    gathered in one task. Links are written once per round to the shared
    scratch folder, which also lets lost executors be replaced.
    """
    spark = links.sparkSession
    folder = scratch_dir(spark, "components")
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    before, turn = None, 0
    while True:
        edges.write.mode("overwrite").parquet(f"{folder}/round={turn}")
        edges = spark.read.parquet(f"{folder}/round={turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, turn = state, turn + 1
        edges = _to_smaller(_to_larger(edges))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )


def _to_larger(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of an id to the smallest id around it."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Link an id and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()

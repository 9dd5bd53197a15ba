"""Checks on transfer manifests before any file is touched.

``validate_requests`` gives every request the first rule it breaks, in a fixed
order, using only DataFrame operations: per-batch facts (repeated
destinations, chains) come from aggregations joined back by key, never from
pairing every request of a batch with every other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.catalog import table
from ferry.functions.paths import base_name, is_bare_root, is_blank, is_padded
from ferry.session import scratch_dir

NEEDS_DEST = ("move", "fetch", "deliver")
NEEDS_ENDPOINT = ("fetch", "deliver", "purge")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Repeated request rows are exact copies; keep one per ``request_id``."""
    return requests.dropDuplicates(["request_id"])


def _others_with(requests: DataFrame, col: str, alias: str) -> DataFrame:
    """Per (batch_id, value of ``col``): how many requests carry it, and the smallest and largest id."""
    return (
        requests.where(F.col(col).isNotNull())
        .groupBy("batch_id", F.col(col).alias(alias))
        .agg(F.count(F.lit(1)).alias(f"{alias}_n"), F.min("request_id").alias(f"{alias}_lo"),
             F.max("request_id").alias(f"{alias}_hi"))
    )


def _another(alias: str) -> F.Column:
    """True when some request other than this one carries the joined value."""
    n, lo, hi = F.col(f"{alias}_n"), F.col(f"{alias}_lo"), F.col(f"{alias}_hi")
    return F.coalesce((n > 1) | (lo != F.col("request_id")) | (hi != F.col("request_id")), F.lit(False))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Every distinct request with ``valid`` and the first failing rule as ``reason``."""
    reqs = distinct_requests(requests)
    dests = _others_with(reqs, "dest", "d")
    srcs = _others_with(reqs, "src", "s")
    src, dest, kind = F.col("src"), F.col("dest"), F.col("kind")
    joined = (
        reqs.join(dests.withColumnRenamed("d", "dest"), ["batch_id", "dest"], "left")
        .join(dests.withColumnRenamed("d", "src").withColumnsRenamed(
            {"d_n": "ds_n", "d_lo": "ds_lo", "d_hi": "ds_hi"}), ["batch_id", "src"], "left")
        .join(srcs.withColumnRenamed("s", "dest"), ["batch_id", "dest"], "left")
    )
    reason = (
        F.when(src.isNull(), "null_src")
        .when(is_blank(src), "blank_src")
        .when(is_padded(src) | F.coalesce(is_padded(dest), F.lit(False)), "padded_path")
        .when(is_bare_root(src) | F.coalesce(is_bare_root(dest), F.lit(False)), "root_path")
        .when(kind.isin(*NEEDS_DEST) & (dest.isNull() | (dest == "")), "missing_dest")
        .when(F.coalesce(src == dest, F.lit(False)), "same_path")
        .when(dest.isNotNull() & _another("d"), "repeated_dest")
        .when(_another("ds") | (dest.isNotNull() & _another("s")), "chained")
        .when(kind.isin(*NEEDS_ENDPOINT) & F.col("endpoint_id").isNull(), "missing_endpoint")
    )
    return joined.select(*reqs.columns, reason.alias("reason")).withColumn("valid", F.col("reason").isNull())


def quarantine(spark: SparkSession, validated: DataFrame, folder: str | None = None) -> str:
    """Write the invalid requests, with their reason, to a quarantine table; return its path."""
    out = folder or scratch_dir(spark, "quarantine")
    validated.where(~F.col("valid")).write.mode("overwrite").parquet(out)
    return out


def base_name_collisions(requests: DataFrame) -> DataFrame:
    """Batches where different sources share a file name and would collide when staged by name."""
    reqs = distinct_requests(requests).where(F.col("src").isNotNull() & ~is_blank("src"))
    return (
        reqs.groupBy("batch_id", base_name("src").alias("base"))
        .agg(F.countDistinct("src").alias("sources"), F.countDistinct("request_id").alias("requests"))
        .where("sources >= 2")
    )


def duplicate_requests(requests: DataFrame) -> DataFrame:
    """The same transfer (kind, endpoint, source, destination) requested under several ids."""
    reqs = distinct_requests(requests)
    return (
        reqs.groupBy("kind", "endpoint_id", "src", "dest")
        .agg(
            F.countDistinct("request_id").alias("requests"),
            F.countDistinct("batch_id").alias("batches"),
            F.min("submitted_at").alias("first_submitted"),
            F.max("submitted_at").alias("last_submitted"),
        )
        .where("requests >= 2")
    )


CHAIN_SCHEMA = "request_id bigint, batch_id bigint, chain_id bigint, run_order int, cycle boolean"


def _order_chain(pdf):
    """Topological order of one chain: B runs before A when A's dest is B's src."""
    import heapq

    import pandas as pd

    ids = [int(x) for x in pdf["request_id"]]
    src = dict(zip(ids, pdf["src"]))
    dest = dict(zip(ids, pdf["dest"]))
    by_src: dict = {}
    for i in ids:
        by_src.setdefault(src[i], []).append(i)
    after = {i: [] for i in ids}
    waiting = {i: 0 for i in ids}
    for a in ids:
        for b in by_src.get(dest[a], []):
            if b != a:
                after[b].append(a)
                waiting[a] += 1
    ready = [i for i in ids if waiting[i] == 0]
    heapq.heapify(ready)
    order = []
    while ready:
        i = heapq.heappop(ready)
        order.append(i)
        for a in after[i]:
            waiting[a] -= 1
            if waiting[a] == 0:
                heapq.heappush(ready, a)
    cycle = len(order) < len(ids)
    rank = {i: n + 1 for n, i in enumerate(order)}
    chain = min(ids)
    return pd.DataFrame({
        "request_id": ids,
        "batch_id": [int(b) for b in pdf["batch_id"]],
        "chain_id": [chain] * len(ids),
        "run_order": pd.array([None if cycle else rank[i] for i in ids], dtype="Int32"),
        "cycle": [cycle] * len(ids),
    })


def move_chains(spark: SparkSession, requests: DataFrame) -> DataFrame:
    """Chains of moves within a batch (one's dest is another's src), with a safe run order.

    Chains are connected components found with DataFrame joins; only the
    ordering inside each chain, a topological sort with ties broken by
    request id, runs per chain in ``applyInPandas``. A cycle leaves the whole
    chain without order and flags it.
    """
    from ferry.operators.runner import components

    moves = distinct_requests(requests).where(
        (F.col("kind") == "move") & F.col("src").isNotNull() & F.col("dest").isNotNull()
        & (F.col("src") != F.col("dest"))
    ).select("request_id", "batch_id", "src", "dest")
    def key(c):
        return F.concat_ws("\u0000", F.col("batch_id").cast("string"), F.col(c))

    touches = moves.select(F.col("request_id").alias("rid"), key("src").alias("key"), F.lit(1).alias("s"),
                           F.lit(0).alias("d")).unionByName(
        moves.select(F.col("request_id").alias("rid"), key("dest").alias("key"), F.lit(0).alias("s"),
                     F.lit(1).alias("d")))
    linking = touches.groupBy("key").agg(F.max("s").alias("s"), F.max("d").alias("d")).where("s = 1 AND d = 1")
    labels = components(touches.join(linking.select("key"), "key").select("rid", "key"))
    chained = moves.join(labels.select(F.col("node").alias("request_id"), F.col("label").alias("chain")), "request_id")
    return chained.groupBy("chain").applyInPandas(_order_chain, CHAIN_SCHEMA)


def manifest_validation_job(spark: SparkSession, tables: str) -> DataFrame:
    validated = validate_requests(table(spark, tables, "transfer_requests"))
    path = quarantine(spark, validated)
    spark.read.parquet(path)
    return validated.select("request_id", "batch_id", "kind", "valid", "reason")


def move_chain_order_job(spark, tables):
    """Chains of moves within a batch and a safe order to run them, or a cycle flag."""
    return move_chains(spark, table(spark, tables, "transfer_requests"))


def base_name_collisions_job(spark, tables):
    """Batches where different sources share a file name."""
    return base_name_collisions(table(spark, tables, "transfer_requests"))


def duplicate_requests_job(spark, tables):
    """The same transfer requested under several request ids."""
    return duplicate_requests(table(spark, tables, "transfer_requests"))

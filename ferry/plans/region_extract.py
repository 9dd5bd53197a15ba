"""Consistent extracts of customers, orders and line items per region, for partners.

Every row goes to exactly one region: a customer to that of its nation, an order to its
customer's, a line item to its order's. Rows that lead to none are delivered under ``none``.
A manifest with rows, totals and checksums follows last, so a partner who sees it
can prove that the extract is complete.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import fsio
from ferry.operators.export import LOSSLESS_CSV, export, export_by
from ferry.operators.files import settle, write_files
from ferry.operators.runner import run_once
from ferry.operators.sftp import sftp_deliver
from ferry.plans.common import bounded_broadcast
from ferry.session import scratch_dir, ship_package

TOTALS = {"customer": "c_acctbal", "orders": "o_totalprice", "lineitem": "l_extendedprice"}
NO_REGION = "none"


def with_regions(customer: DataFrame, orders: DataFrame, lineitem: DataFrame, nation: DataFrame,
                 region: DataFrame) -> dict[str, DataFrame]:
    """The three tables, each row once, with the key of its ``region`` as text or null.

    Where a key is repeated with different regions, the smallest region counts.
    """
    def regions(rows: DataFrame, key: str) -> DataFrame:
        return rows.where(F.col(key).isNotNull() & F.col("region").isNotNull()).groupBy(F.col(key).alias("key")).agg(
            F.min("region").alias("region"))

    known = nation.join(region.select(F.col("r_regionkey").alias("n_regionkey")).distinct(), "n_regionkey", "left_semi")
    nations = bounded_broadcast(regions(known.withColumn("region", F.col("n_regionkey")), "n_nationkey"))
    customers = customer.join(nations, F.col("c_nationkey") == nations["key"], "left").drop("key")
    by_customer = regions(customers, "c_custkey")
    ordered = orders.join(by_customer, F.col("o_custkey") == by_customer["key"], "left").drop("key")
    by_order = regions(ordered, "o_orderkey")
    items = lineitem.join(by_order, F.col("l_orderkey") == by_order["key"], "left").drop("key")
    tables = {"customer": customers, "orders": ordered, "lineitem": items}
    return {name: rows.withColumn("region", F.col("region").cast("string")) for name, rows in tables.items()}


def control_total(column: str) -> F.Column:
    """Sum of the values as cents; nulls and values that don't fit add nothing."""
    return F.coalesce(F.sum(F.col(column).try_cast("decimal(18,2)")), F.lit(0)).cast("decimal(38,2)")


def file_digests(spark: SparkSession, files: DataFrame) -> DataFrame:
    """``path, bytes, sha256`` of stored files, read in tasks."""
    ship_package(spark)

    def run(batches):
        for batch in batches:
            sizes, digests = [], []
            for path in batch.column("path").to_pylist():
                fs, inside = fsio.resolve(path)
                digest = hashlib.sha256()
                with fs.open_input_stream(inside, compression=None) as source:
                    sizes.append(fsio.copy_stream(source, None, digest=digest))
                digests.append(digest.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())], ["path", "bytes", "sha256"])

    return files.select("path").repartition(spark.sparkContext.defaultParallelism * 2, "path").mapInArrow(
        run, "path string, bytes bigint, sha256 string")


def deliver_extract(spark: SparkSession, tables: dict[str, DataFrame], region: DataFrame, endpoint, inbound: str,
                    on_error: str = "raise") -> DataFrame:
    """Write and deliver ``region_<key>/<table>.csv.gz`` for every region and for none, then each region's manifest.

    ``tables`` come from ``with_regions``. Every region gets all files, also without rows. A ``manifest.json``
    lists its region's files with rows, control total, bytes and SHA-256; it is delivered only after all of them.
    Local files go after their confirmed upload. Returns the saved receipts of all deliveries.
    """
    outbox, kept = scratch_dir(spark, "extract"), scratch_dir(spark, "extract-rows")
    keys = [str(r[0]) for r in region.where("r_regionkey IS NOT NULL").select("r_regionkey").distinct().collect()] + [NO_REGION]
    wanted = spark.createDataFrame([(k,) for k in keys], "region string")
    facts = []
    try:
        for name, rows in tables.items():
            rows.write.parquet(f"{kept}/{name}")
            rows = spark.read.parquet(f"{kept}/{name}")
            written = export_by(rows, "region", f"{outbox}/{name}_{{value}}.csv.gz", null_name=NO_REGION, keep_column=False, **LOSSLESS_CSV)
            have = {r[0] or NO_REGION for r in written.select("value").collect()}
            for key in (k for k in keys if k not in have):
                export(rows.drop("region").limit(0), f"{outbox}/{name}_{key}.csv.gz", **LOSSLESS_CSV)
            sums = rows.groupBy(F.coalesce("region", F.lit(NO_REGION)).alias("region")).agg(
                F.count(F.lit(1)).alias("rows"), control_total(TOTALS[name]).alias("control_total"))
            facts.append(wanted.join(sums, "region", "left").select(
                "region", F.lit(name).alias("name"), F.coalesce("rows", F.lit(0)).alias("rows"),
                F.coalesce("control_total", F.lit(0)).cast("decimal(38,2)").alias("control_total"),
                F.concat(F.lit(f"{outbox}/{name}_"), "region", F.lit(".csv.gz")).alias("path")))
        files = facts[0].union(facts[1]).union(facts[2])
        files = run_once(spark, files.join(file_digests(spark, files), "path"), "extract-files")
    finally:
        fs, inside = fsio.resolve(kept)
        fs.delete_dir(inside)

    folder = F.concat(F.lit(f"{inbound.rstrip('/')}/region_"), "region", F.lit("/"))
    number = F.monotonically_increasing_id().alias("request_id")

    def deliver(found: DataFrame, name: F.Column) -> DataFrame:
        requests = found.select(number, F.lit(endpoint.endpoint_id).alias("endpoint_id"), F.col("path").alias("src"),
                                F.concat(folder, name).alias("dest"))
        return sftp_deliver(spark, run_once(spark, requests, "extract-requests"), {endpoint.endpoint_id: endpoint}, on_error="record")

    sent = deliver(files, F.concat("name", F.lit(".csv.gz")))
    arrived = files.join(sent.where("status IN ('ok', 'already_done')").select(F.col("src").alias("path")), "path")
    entry = F.struct(F.concat("name", F.lit(".csv.gz")).alias("file"), "rows",
                     F.col("control_total").cast("string").alias("control_total"), "bytes", "sha256")
    manifests = arrived.groupBy("region").agg(F.array_sort(F.collect_list(entry)).alias("files")).where(
        F.size("files") == len(TOTALS)).select(
        "region", F.concat(F.lit(f"{outbox}/manifest_"), "region", F.lit(".json")).alias("path"),
        F.encode(F.to_json(F.struct("region", "files")), "UTF-8").alias("content"))
    manifests = run_once(spark, manifests, "extract-manifests")
    settle(write_files(spark, manifests.select("path", "content")).select(
        F.when(F.col("error").isNull(), "ok").otherwise("failed").alias("status")), "raise")
    return settle(run_once(spark, sent.union(deliver(manifests, F.lit("manifest.json"))), "extract-receipts"), on_error)

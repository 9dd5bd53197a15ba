"""Every object store's own file inventory, published into that store."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.export import LOSSLESS_CSV, export
from ferry.session import scratch_dir

ENTRY = "path string, size bigint, modified_time timestamp"
STORES_AT_ONCE = 4


def publish_inventories(spark: SparkSession, state: DataFrame, endpoints: DataFrame, stores: dict,
                        place: Callable[[str], str] = str) -> DataFrame:
    """Write the files of ``state`` to ``<root>/inventory/<endpoint_id>.csv.gz`` of each S3 and GCS endpoint.

    ``stores`` holds credentials by endpoint_id; each file is written with those of its own store. An endpoint
    without credentials is reported as ``skipped``, and one without files gets a file with only the header.
    ``place`` maps a target to where it is written. Returns ``endpoint_id, target, status``.
    """
    kept = f"{scratch_dir(spark, 'inventories')}/state"
    state.where("NOT is_dir").select("endpoint_id", "path", "size", "modified_time").write.partitionBy(
        "endpoint_id").parquet(kept)
    files = spark.read.schema(f"{ENTRY}, endpoint_id int").parquet(kept)
    wanted = endpoints.where(F.col("kind").isin("s3", "gcs")).select("endpoint_id", "root").orderBy("endpoint_id").collect()

    def publish(endpoint) -> tuple:
        target = f"{endpoint.root}/inventory/{endpoint.endpoint_id}.csv.gz"
        if endpoint.endpoint_id not in stores:
            return endpoint.endpoint_id, target, "skipped"
        rows = files.where(F.col("endpoint_id") == endpoint.endpoint_id).drop("endpoint_id")
        export(rows, place(target), store=stores[endpoint.endpoint_id], **LOSSLESS_CSV)
        return endpoint.endpoint_id, target, "ok"

    with ThreadPoolExecutor(STORES_AT_ONCE) as pool:
        return spark.createDataFrame(list(pool.map(publish, wanted)), "endpoint_id int, target string, status string")

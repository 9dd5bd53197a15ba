"""A mirror of SFTP hosts on storage that each run brings up to date.

Every run lists the hosts, compares the listing with a saved picture of what was
mirrored before, fetches new and changed files only, and saves the new picture.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import fsio
from ferry.operators.files import delete_files, settle
from ferry.operators.runner import run_once
from ferry.operators.sftp import sftp_fetch, sftp_list

PICTURE = "endpoint_id int, path string, size bigint, modified_time timestamp"


def list_remote_tree(spark: SparkSession, folders: DataFrame, endpoints: dict) -> DataFrame:
    """Everything below ``folders(endpoint_id, dir)``, listed level by level; columns as in ``sftp_list``."""
    listed = sftp_list(spark, folders, endpoints)
    level = listed
    while True:
        inner = level.where("is_dir").select("endpoint_id", F.col("path").alias("dir"))
        if inner.isEmpty():
            return listed
        level = sftp_list(spark, inner, endpoints)
        listed = listed.union(level)


def mirror_hosts(spark: SparkSession, folders: DataFrame, endpoints: dict, target: str, state: str, store=None,
                 on_error: str = "raise") -> DataFrame:
    """Bring ``<target>/<endpoint_id>/<path>`` in line with the files below ``folders(endpoint_id, dir)``.

    Returns one row per remote file: ``endpoint_id``, ``path`` (without leading or repeated '/'), ``action``
    (``new``, ``changed`` or ``unchanged``, by size and modification time), ``bytes`` of its copy, ``status``
    and ``error``. Copies of files that the hosts no longer have are removed. A file that could not be
    fetched is left out of the saved picture, so the next run tries it again; so does a run after
    a stop. ``state`` names a folder for the pictures, one per run; ``store`` gives the target's credentials.
    ``on_error`` works as in ``sftp_fetch``.
    """
    path = F.regexp_replace(F.regexp_replace("path", "/{2,}", "/"), "^/", "")
    seen = list_remote_tree(spark, folders, endpoints).where("NOT is_dir").select(
        "endpoint_id", path.alias("path"), "size", "modified_time", F.col("path").alias("src")).dropDuplicates(["endpoint_id", "path"])
    done = fsio.finished_tables(state)
    known = spark.read.schema(PICTURE).parquet(f"{state}/{done[-1]}") if done else spark.createDataFrame([], PICTURE)
    same = F.col("size").eqNullSafe(F.col("old_size")) & F.col("modified_time").eqNullSafe(F.col("old_time"))
    action = (
        F.when(F.col("src").isNull(), "gone").when(F.col("known").isNull(), "new").when(same, "unchanged").otherwise("changed"))
    known = known.select("endpoint_id", "path", F.col("size").alias("old_size"), F.col("modified_time").alias("old_time"),
                         F.lit(True).alias("known"))
    copy = F.concat(F.lit(f"{target.rstrip('/')}/"), F.col("endpoint_id").cast("string"), F.lit("/"), "path")
    plan = run_once(spark, seen.join(known, ["endpoint_id", "path"], "full").select(
        F.monotonically_increasing_id().alias("request_id"), "endpoint_id", "path", "size", "modified_time", "src",
        action.alias("action"), copy.alias("dest"), F.lit(None).cast("string").alias("reason")), "mirror-plan")

    gone = plan.where("action = 'gone'").select("request_id", F.col("dest").alias("src"), "reason")
    delete_files(spark, gone, on_error="record", sidecars=False, store=store)
    wanted = plan.where("action IN ('new', 'changed')").select("request_id", "endpoint_id", "src", "dest", "reason")
    receipts = sftp_fetch(spark, wanted, endpoints, on_error="record", store=store)

    result = plan.where("action != 'gone'").join(receipts.select("request_id", "status", "bytes", "error"), "request_id", "left")
    result = run_once(spark, result.select(
        "request_id", "endpoint_id", "path", "src", "dest", "action",
        F.when(F.col("action") == "unchanged", F.col("size")).otherwise(F.col("bytes")).alias("bytes"),
        F.when(F.col("action") == "unchanged", "already_done").otherwise(F.col("status")).alias("status"), "error",
        "size", "modified_time"), "mirrored")
    number = int(done[-1].split("-")[1]) + 1 if done else 1
    result.where("status IN ('ok', 'already_done')").select("endpoint_id", "path", "size", "modified_time").write.parquet(
        f"{state}/picture-{number:06d}-{uuid.uuid4().hex[:8]}")
    return settle(result, on_error).select("endpoint_id", "path", "action", "bytes", "status", "error")

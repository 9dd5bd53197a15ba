"""Session-side helpers shared by every job.

* ``scratch_dir`` hands out a fresh folder under the cluster's shared checkpoint
  folder (``spark.checkpoint.dir``). Jobs with side effects write their receipts
  there once, and iterative plans cut their lineage there.
* ``ship_package`` makes this package importable inside Python workers, which
  run ``mapInArrow`` functions.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no such setting a private folder is created and
    set as the checkpoint folder, so that tests and notebooks work; on a cluster the setting is
    required because executors must all see the same folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="ferry-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, empty, uniquely named folder under the checkpoint root."""
    from ferry.operators import fsio

    path = f"{checkpoint_root(spark)}/ferry/{label}-{uuid.uuid4().hex[:16]}"
    fs, local = fsio.resolve(path)
    fs.create_dir(local, recursive=True)
    return path


def ship_package(spark: SparkSession) -> None:
    """Add this package to the Python path of every worker, once per application."""
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="ferry-py-"), "ferry.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def require_no_speculation(spark: SparkSession) -> None:
    """Side-effecting jobs must not run two copies of a task at once."""
    value = spark.sparkContext.getConf().get("spark.speculation", "false")
    if str(value).lower() == "true":
        raise RuntimeError("file jobs need spark.speculation=false")

"""Moves inside many private stores at once, each reached with its own credentials."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.paths import is_blank, is_padded, path_problem
from ferry.operators import fsio
from ferry.operators.files import Mover, _carried_out, _invalid
from ferry.operators.journal import Outcome
from ferry.operators.runner import run_once
from ferry.session import ship_package


class StoreMover(Mover):
    """Moves each file with the login of the store that its row names."""

    def __init__(self, stores: dict):
        self.logins = {name: fsio.Opener(store) for name, store in stores.items()}

    def look(self, row: dict, begun: Outcome | None) -> Outcome:
        self.at = self.logins[row["store"]]
        return super().look(row, begun)

    def act(self, row: dict, expected: Outcome) -> Outcome:
        self.at = self.logins[row["store"]]
        return super().act(row, expected)


def _problem(col: str) -> F.Column:
    """Why a path can't be used. Stored names may begin or end with white space, unlike those that people type."""
    return F.when(is_blank(col) | ~is_padded(col) | F.col(col).isNull(), path_problem(col))


def _taken(stores: dict):
    """Task body: why a row's target can't be used, as its store stands now."""

    def run(batches):
        logins = {name: fsio.Opener(store) for name, store in stores.items()}
        files_above: dict[tuple, bool] = {}

        def below_file(store, fs: pafs.FileSystem, folder: str) -> bool:
            if folder.strip("/") == "":
                return False
            if (store, folder) not in files_above:
                kind = fs.get_file_info(folder).type
                files_above[store, folder] = kind == pafs.FileType.File or (
                    kind == pafs.FileType.NotFound and below_file(store, fs, fsio.parent(folder)))
            return files_above[store, folder]

        def problem(store, dest: str) -> str | None:
            if store not in logins:
                return f"no credentials for store {store}"
            try:
                fs, path = logins[store](dest)
                if below_file(store, fs, fsio.parent(path)):
                    return "the target lies below a file"
                return None if fs.get_file_info(path).type == pafs.FileType.NotFound else "the target exists"
            except Exception as exc:
                return f"{type(exc).__name__}: {exc}"

        for batch in batches:
            ids, names, targets = (batch.column(i).to_pylist() for i in range(3))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([problem(s, d) for s, d in zip(names, targets)], pa.string())], ["request_id", "taken"])

    return run


def move_in_stores(spark: SparkSession, manifest: DataFrame, stores: dict, on_error: str = "raise",
                   journal: str | None = None) -> DataFrame:
    """Move ``manifest(request_id, store, src, dest)`` within each store; one receipt per ``request_id``.

    ``stores`` maps the names in ``store`` to credentials. They travel with the tasks only: none is set for the
    session, and none shows in plans or receipts. All targets are looked at before anything moves. A request is ``failed``, and its
    file stays, if its target existed then or lay below a file, or if its store has no credentials. So no move can
    take a place that another one has just left. Retries, ``on_error`` and ``journal`` work as in ``move_files``.

    A run resumed with ``journal`` must not look again at targets that it has filled itself: the first look is kept there.
    """
    ship_package(spark)
    usable = manifest.where(_problem("src").isNull() & _problem("dest").isNull())
    seen = f"{journal}/targets" if journal else None
    if seen and fsio.finished_tables(journal) == ["targets"]:
        looked = spark.read.parquet(seen)
    else:
        spread = usable.select("request_id", "store", "dest").repartition(spark.sparkContext.defaultParallelism * 2, "store", "dest")
        looked = spread.mapInArrow(_taken(stores), "request_id bigint, taken string")
        if seen:
            looked.write.mode("overwrite").parquet(seen)
            looked = spark.read.parquet(seen)
        else:
            looked = run_once(spark, looked, "targets")
    reason = F.coalesce(_problem("src"), _problem("dest"), "taken")
    good, bad = _invalid(manifest.join(looked, "request_id", "left").withColumn("reason", reason), ["src", "dest"])
    good = good.select(
        "request_id", "store", "src", "dest", F.col("src").alias("__src"), F.col("dest").alias("__dest"),
        F.concat_ws("\u0000", "store", "src").alias("__from"), F.concat_ws("\u0000", "store", "dest").alias("__to"),
        F.lit(False).alias("__src_sidecar"), F.lit(False).alias("__dest_sidecar"))
    return _carried_out(spark, good, bad, ["__from", "__to"], lambda: StoreMover(stores), "store-moves",
                        f"{journal}/log" if journal else None, None, on_error)

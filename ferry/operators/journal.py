"""Jobs with side effects whose receipts survive failed tasks and stopped runs.

Every task keeps a log in shared storage. Before it touches anything, it
writes down which requests it begins and what they will report, together with the results so
far. A retried task reads the log of the attempt before it: finished
requests keep their receipts, and for begun ones the worker looks whether the
effect took place. So a move that was done by a lost executor is still reported
as ``ok``, not as found done or missing.

Requests that touch the same paths form a group and run one after the other.
Requests of different groups don't meet, so one log entry covers many of them.

A caller who names the journal's folder can run the same manifest again after a
stop. Requests finished by an earlier run are answered from the journal without
touching storage; what that run did is reported as ``already_done``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.operators import fsio
from ferry.session import scratch_dir

ENTRY = "request_id bigint, status string, bytes bigint, error string, mark string, finished boolean"
RECEIPTS = pa.schema([
    ("request_id", pa.int64()), ("src", pa.string()), ("dest", pa.string()),
    ("status", pa.string()), ("bytes", pa.int64()), ("error", pa.string()), ("mark", pa.string()),
])
RECEIPTS_SQL = "request_id bigint, src string, dest string, status string, bytes bigint, error string, mark string"
CHUNK = 500


@dataclass
class Outcome:
    """What a request reports. ``mark`` is a worker's own note, such as a checksum."""

    status: str
    bytes: int | None = None
    error: str | None = None
    mark: str | None = None


DONE_BEFORE = "done before"  # the effect of a begun request was found complete


class Worker:
    """One task's hands: ``look`` decides what a request will do, ``act`` does it.

    ``look`` changes nothing. It returns a final ``Outcome`` or, with status ``begin``, what
    ``act`` is expected to report. ``begun`` holds the entry of an earlier attempt that may have done the work.
    """

    def look(self, row: dict, begun: Outcome | None) -> Outcome:
        raise NotImplementedError

    def act(self, row: dict, expected: Outcome) -> Outcome:
        raise NotImplementedError

    def replayed(self, row: dict, outcome: Outcome) -> None:
        """Called for requests that an earlier attempt of this task has finished."""

    def close(self) -> None:
        pass


class TaskLog:
    """The log of one task; later attempts of the task read it."""

    def __init__(self, folder: str, part: int):
        self.fs, inside = fsio.resolve(f"{folder}/part={part}")
        self.folder = inside
        self.fs.create_dir(inside, recursive=True)
        self.known: dict[int, dict] = {}
        names = sorted(i.path for i in self.fs.get_file_info(pafs.FileSelector(inside)) if i.base_name.endswith(".json"))
        for name in names:
            for line in fsio.read_bytes(self.fs, name).splitlines():
                entry = json.loads(line)
                self.known[entry["request_id"]] = entry
        self.count = len(names)

    def write(self, entries: list[dict]) -> None:
        if not entries:
            return
        name = f"{self.folder}/{self.count:09d}-{uuid.uuid4().hex[:8]}.json"
        staged = fsio.staging_name(name)
        fsio.write_bytes(self.fs, staged, "".join(json.dumps(e) + "\n" for e in entries).encode())
        self.fs.move(staged, name)
        self.count += 1


def _entry(row: dict, outcome: Outcome, finished: bool) -> dict:
    return {"request_id": row["request_id"], **vars(outcome), "finished": finished}


def _outcome(entry: dict) -> Outcome:
    return Outcome(entry["status"], entry["bytes"], entry["error"], entry["mark"])


def _guarded(step: Callable[[], Outcome]) -> Outcome:
    try:
        return step()
    except Exception as exc:
        return Outcome("failed", error=f"{type(exc).__name__}: {exc}")


def carry_out(batches: Iterator[pa.RecordBatch], log: TaskLog, worker: Worker) -> Iterator[pa.RecordBatch]:
    """Task body: rows in order of ``step``; within a step no two rows touch the same path."""
    results: list[dict] = []  # finished since the last log entry
    try:
        for batch in batches:
            receipts = []
            for _, same_step in groupby(batch.to_pylist(), key=lambda row: row["step"]):
                rows = list(same_step)
                for at in range(0, len(rows), CHUNK):
                    done, begin = [], []
                    for row in rows[at : at + CHUNK]:
                        known = log.known.get(row["request_id"])
                        if known and known["finished"]:
                            done.append((row, _outcome(known)))
                            worker.replayed(row, done[-1][1])
                            continue
                        begun = _outcome(known) if known else Outcome("begin", row["begun_bytes"]) if row["begun"] else None
                        outcome = _guarded(lambda: worker.look(row, begun))
                        if outcome.status == DONE_BEFORE:
                            outcome.status = "already_done" if row["begun"] else "ok"
                        if outcome.status == "begin":
                            begin.append((row, outcome))
                        else:
                            done.append((row, outcome))
                            results.append(_entry(row, outcome, True))
                    log.write(results + [_entry(row, expected, False) for row, expected in begin])
                    results = []
                    for row, expected in begin:
                        outcome = _guarded(lambda: worker.act(row, expected))
                        done.append((row, outcome))
                        results.append(_entry(row, outcome, True))
                    receipts += [
                        {"request_id": row["request_id"], "src": row["src"], "dest": row["dest"], "status": o.status,
                         "bytes": o.bytes, "error": o.error, "mark": o.mark} for row, o in done]
            yield pa.RecordBatch.from_pylist(receipts, schema=RECEIPTS)
        log.write(results)
    finally:
        worker.close()


def entries(spark: SparkSession, journal: str) -> DataFrame:
    """One row per request that earlier runs with this journal have begun or finished."""
    fs, folder = fsio.resolve(journal)
    runs = fs.get_file_info(pafs.FileSelector(folder, allow_not_found=True))
    if not runs:
        return spark.createDataFrame([], ENTRY)
    rows = spark.read.schema(ENTRY).option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").json(journal)
    latest = F.max(F.struct("finished", "status", "bytes", "error", "mark")).alias("e")
    return rows.groupBy("request_id").agg(latest).select("request_id", "e.*")


def host_slots(requests: DataFrame, hosts: dict[int, str], limit: int) -> DataFrame:
    """Add ``slot``, so that tasks that each take whole slots never open more than ``limit`` connections to a host.

    Every host has a fixed number of slots, and a group of requests goes to one of them. Groups that need several
    hosts share slots of their own, for which every host keeps a part of its limit free. With a limit of 1 such groups leave
    only one slot for all.
    """
    names = requests.sparkSession.createDataFrame([(e, h) for e, h in hosts.items()], "endpoint_id int, host string")
    located = requests.join(F.broadcast(names), "endpoint_id", "left").withColumn(
        "host", F.coalesce("host", F.col("endpoint_id").cast("string")))
    groups = located.groupBy("group_id").agg(F.min("host").alias("first_host"), F.max("host").alias("last_host"))
    several = F.col("first_host") != F.col("last_host")
    shared = 0 if groups.where(several).isEmpty() else max(1, limit // 2)
    if shared == limit:
        return requests.withColumn("slot", F.lit("all"))

    def dealt(name: F.Column, slots: int) -> F.Column:
        return F.concat_ws("\u0000", name, F.pmod(F.xxhash64("group_id"), F.lit(max(slots, 1))).cast("string"))

    slot = F.when(several, dealt(F.lit("several"), shared)).otherwise(dealt(F.col("first_host"), limit - shared))
    return requests.join(groups.select("group_id", slot.alias("slot")), "group_id")


def journaled(spark: SparkSession, requests: DataFrame, make_worker: Callable[[], Worker], journal: str | None = None,
              partitions: int | None = None) -> DataFrame:
    """Carry out ``requests(request_id, group_id, src, dest, ...)``; a lazy table of receipts, for ``run_once``.

    Requests that an earlier run has begun must carry ``begun`` and ``begun_bytes``. With a column ``slot``, all
    requests of a slot run in one task.
    """
    folder = f"{journal or scratch_dir(spark, 'journal')}/run={uuid.uuid4().hex[:16]}"
    n = partitions or max(spark.sparkContext.defaultParallelism, 1) * 2
    if "begun" not in requests.columns:
        requests = requests.withColumns({"begun": F.lit(False), "begun_bytes": F.lit(None).cast("bigint")})
    in_order = Window.partitionBy("group_id").orderBy("request_id")
    if "slot" in requests.columns:
        ordered = requests.withColumn("step", F.row_number().over(in_order)).repartition(n, "slot")
    else:
        ordered = requests.repartition(n, "group_id").withColumn("step", F.row_number().over(in_order))
    # Rows of one endpoint stay together where they can, so that few logins change places.
    ordered = ordered.sortWithinPartitions("step", *[c for c in ("endpoint_id",) if c in requests.columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        return carry_out(batches, TaskLog(folder, TaskContext.get().partitionId()), make_worker())

    return ordered.mapInArrow(run, RECEIPTS_SQL)


def resumed(spark: SparkSession, requests: DataFrame, journal: str | None,
            target: str | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Split requests into those still to run and the receipts of those that earlier runs have finished.

    With ``target``, a column that several requests may fill from elsewhere, only work that still stands is
    ``already_done``: a request whose target a later one filled with something else stays ``ok``.
    Failures are tried again then, which is safe where requests don't take their sources from each other.
    """
    if journal is None:
        return requests, None
    known = entries(spark, journal)
    if target is not None:
        known = known.where("NOT finished OR status IN ('ok', 'already_done')")
    marked = requests.join(known, "request_id", "left")
    finished = marked.where("finished")
    stands = F.lit(True)
    if target is not None:
        last = finished.groupBy(target).agg(
            F.max(F.struct("request_id", "mark"))["mark"].alias("__last"))
        finished = finished.join(last, target, "left")
        stands = F.col("mark").eqNullSafe(F.col("__last"))
    status = F.when((F.col("status") == "ok") & stands, "already_done").otherwise(F.col("status"))
    receipts = finished.select("request_id", "src", "dest", status.alias("status"), "bytes", "error", "mark")
    left = marked.where("finished IS NULL OR NOT finished").select(
        *requests.columns, F.col("finished").isNotNull().alias("begun"), F.col("bytes").alias("begun_bytes"))
    return left, receipts

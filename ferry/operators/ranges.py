"""Very large SFTP files, fetched as byte ranges by many tasks.

Each range becomes a small file in a hidden folder next to the destination; its
name tells its number, the run that fetched it and its checksum. A run that
follows a stop lists these folders and fetches only what is missing. The folder's name
depends on the remote file's size and time, so a file that changed since is
fetched anew. When all ranges are there, one task per file joins them
under the final name and removes the folder.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import fsio
from ferry.operators.files import _attempt_tag, _partitions
from ferry.operators.runner import run_once
from ferry.operators.sftp import Connections
from ferry.session import ship_package

RANGE_BYTES = 64 << 20
PLAN = "endpoint_id int, src string, dest string, folder string, size bigint"
RANGES = "endpoint_id int, src string, dest string, range_no bigint, start_byte bigint, bytes bigint, sha256 string, run int"
RANGES_ARROW = pa.schema([
    ("endpoint_id", pa.int32()), ("src", pa.string()), ("dest", pa.string()), ("range_no", pa.int64()),
    ("start_byte", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string()), ("run", pa.int32()),
])
RANGE_NAME = re.compile(r"(\d{12})-(\d+)-(\d+)-([0-9a-f]{64})")  # number, run, bytes, checksum


def _prefix(dest: str) -> str:
    return f".ferry-ranges-{hashlib.sha1(fsio.base_name(dest).encode()).hexdigest()[:16]}-"


def plan_files(spark: SparkSession, files: DataFrame, endpoints: dict) -> DataFrame:
    """Size and range folder of every remote file of ``files(endpoint_id, src, dest)``. A missing file is an error."""
    ship_package(spark)
    schema = pa.schema([("endpoint_id", pa.int32()), ("src", pa.string()), ("dest", pa.string()), ("folder", pa.string()), ("size", pa.int64())])

    def run(batches):
        hosts = Connections(endpoints)
        try:
            for batch in batches:
                rows = batch.to_pylist()
                for row in rows:
                    found = hosts.get(row["endpoint_id"]).stat(row["src"])
                    if found is None or found.is_dir:
                        raise FileNotFoundError(f"remote file not found: {row['src']}")
                    state = hashlib.sha1(f"{found.size} {found.mtime}".encode()).hexdigest()[:16]
                    row["folder"] = f"{fsio.parent(row['dest'])}/{_prefix(row['dest'])}{state}"
                    row["size"] = found.size
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
        finally:
            hosts.close()

    wanted = files.select(F.col("endpoint_id").cast("int"), "src", "dest").repartition(_partitions(spark, None))
    return run_once(spark, wanted.mapInArrow(run, PLAN), "range-plan")


def finished_ranges(spark: SparkSession, plan: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Ranges of the planned files that earlier runs have fetched."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                fs, folder = fsio.resolve(row["folder"])
                found = []
                for item in fs.get_file_info(pafs.FileSelector(folder, allow_not_found=True)):
                    name = RANGE_NAME.fullmatch(item.base_name)
                    if name:
                        number, made_by, size = map(int, name.groups()[:3])
                        found.append({**row, "range_no": number, "start_byte": number * range_bytes, "bytes": size,
                                      "sha256": name[4], "run": made_by})
                yield pa.RecordBatch.from_pylist([{c: r[c] for c in RANGES_ARROW.names} for r in found], schema=RANGES_ARROW)

    return run_once(spark, plan.repartition(_partitions(spark, None)).mapInArrow(run, RANGES), "ranges-found")


def missing_ranges(plan: DataFrame, finished: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Ranges still to fetch; an empty file has one range of no bytes."""
    last = F.greatest(F.ceil(F.col("size") / range_bytes) - 1, F.lit(0))
    every = plan.withColumn("range_no", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    return every.join(finished, ["dest", "range_no"], "left_anti").withColumn("start_byte", F.col("range_no") * range_bytes)


def fetch_ranges(spark: SparkSession, ranges: DataFrame, endpoints: dict, run_number: int, range_bytes: int = RANGE_BYTES,
                 partitions: int | None = None) -> None:
    """Fetch ``ranges`` into their files' range folders; ranges of one file spread over all tasks."""

    def run(batches):
        hosts, tag = Connections(endpoints), _attempt_tag()
        try:
            for batch in batches:
                for row in batch.to_pylist():
                    fs, folder = fsio.resolve(row["folder"])
                    fs.create_dir(folder, recursive=True)
                    staged = f"{folder}/.part-{row['range_no']}-{tag}"
                    digest = hashlib.sha256()
                    want = min(range_bytes, row["size"] - row["start_byte"])
                    with hosts.get(row["endpoint_id"]).open_at(row["src"], row["start_byte"]) as source, \
                            fs.open_output_stream(staged, compression=None) as sink:
                        size = fsio.copy_stream(source, sink, limit=want, digest=digest)
                    if size != want:
                        raise OSError(f"{row['src']} became shorter while it was fetched")
                    fs.move(staged, f"{folder}/{row['range_no']:012d}-{run_number}-{size}-{digest.hexdigest()}")
                yield batch.select(["range_no"])
        finally:
            hosts.close()

    dealt = ranges.repartition(partitions or _partitions(spark, None), "dest", "range_no").sortWithinPartitions("endpoint_id")
    run_once(spark, dealt.mapInArrow(run, "range_no bigint"), "ranges")


def join_ranges(spark: SparkSession, plan: DataFrame) -> None:
    """Put every file's ranges together under its final name and remove the range folders of that file."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                fs, folder = fsio.resolve(row["folder"])
                _, dest = fsio.resolve(row["dest"])
                if fs.get_file_info(folder).type == pafs.FileType.NotFound and fs.get_file_info(dest).size == row["size"]:
                    continue  # joined by a lost attempt of this task
                parts = {item.base_name[:12]: item.path for item in fs.get_file_info(pafs.FileSelector(folder))
                         if RANGE_NAME.fullmatch(item.base_name)}
                staged = f"{folder}/.joined"
                if fsio.concatenate(fs, [parts[number] for number in sorted(parts)], staged) != row["size"]:
                    raise OSError(f"ranges of {row['src']} are missing")
                fsio.replace(fs, staged, dest)
                for item in fs.get_file_info(pafs.FileSelector(fsio.parent(dest))):
                    if item.base_name.startswith(_prefix(dest)):
                        fs.delete_dir(item.path)
            yield batch.select(["dest"])

    run_once(spark, plan.repartition(_partitions(spark, None), "dest").mapInArrow(run, "dest string"), "joined")


def fetch_large_files(spark: SparkSession, files: DataFrame, endpoints: dict, range_bytes: int = RANGE_BYTES,
                      partitions: int | None = None) -> DataFrame:
    """Fetch ``files(endpoint_id, src, dest)`` in ranges; returns one row per range with its checksum and run.

    Call it again with the same files after a stop: finished ranges are kept, and ``run`` tells which run fetched each.
    Destinations must differ, and ``range_bytes`` must stay the same between runs.
    """
    plan = plan_files(spark, files, endpoints)
    before = finished_ranges(spark, plan, range_bytes)
    run_number = (before.agg(F.max("run")).first()[0] or 0) + 1
    fetch_ranges(spark, missing_ranges(plan, before, range_bytes), endpoints, run_number, range_bytes, partitions)
    ranges = finished_ranges(spark, plan, range_bytes)
    join_ranges(spark, plan)
    return ranges

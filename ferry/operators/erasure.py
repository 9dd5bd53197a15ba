"""Erase members from landed partner files, as privacy requests demand.

The files are parsed like any landed file, so what a record is and whether it is good
never differs between reading and erasing. Records are matched with the list by joins, so
the list can have any length. Only line numbers then reach the tasks that
rewrite the files; neither plans, logs nor receipts name a member.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import fsio
from ferry.operators.files import _carried_out, _invalid
from ferry.operators.journal import DONE_BEFORE, Outcome, Worker
from ferry.operators.runner import run_once
from ferry.session import ship_package
from ferry.sources.landed import BOM, parse_landed, read_landed


def listed_records(records: DataFrame, members: DataFrame) -> DataFrame:
    """``file_id, first_line, end_line`` of good records of listed members and of bad ones whose text names one.

    ``members`` has the column ``member_ref``; null and empty references match nothing.
    """
    members = members.select("member_ref").where("member_ref != ''").distinct()
    lengths = sorted(r[0] for r in members.select(F.length("member_ref")).distinct().collect())
    # Every piece of a bad record's text that is as long as some reference.
    pieces = [F.regexp_extract_all("raw", F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in lengths]
    named = F.array_distinct(F.concat(*pieces)) if pieces else F.array().cast("array<string>")
    place = ["file_id", "first_line", "end_line"]
    names = records.select(*place, F.explode(F.when(F.col("good"), F.array("member_ref")).otherwise(named)).alias("member_ref"))
    return names.join(members, "member_ref", "left_semi").select(*place).distinct()


def unpack(path: str, stored: bytes) -> bytes:
    return gzip.decompress(stored) if path.endswith(".gz") and stored else stored


def without_lines(plain: bytes, spans: list) -> bytes:
    """``plain`` without the lines of ``spans(first_line, end_line)``; a leading byte-order mark stays."""
    mark = BOM if plain.startswith(BOM) else b""
    lines = plain[len(mark):].split(b"\n")
    lines = [line + b"\n" for line in lines[:-1]] + lines[-1:]
    gone = {n for span in spans for n in range(span["first_line"], span["end_line"])}
    return mark + b"".join(line for n, line in enumerate(lines) if n not in gone)


class Eraser(Worker):
    """Rewrites files; the log keeps the checksum of each new version, by which a retried task knows its own work."""

    def __init__(self, store=None):
        self.at = fsio.Opener(store)

    def plain(self, path: str) -> bytes:
        fs, inside = self.at(path)
        try:
            return unpack(path, fsio.read_bytes(fs, inside))
        except (EOFError, zlib.error, gzip.BadGzipFile) as exc:
            raise ValueError("the file can't be unpacked, so nothing was searched or erased") from exc

    def look(self, row: dict, begun: Outcome | None) -> Outcome:
        plain = self.plain(row["src"])
        found = hashlib.sha256(plain).hexdigest()
        if begun and begun.mark == found:
            return Outcome(DONE_BEFORE, len(plain), mark=found)
        if not row["spans"]:
            return Outcome("ok", len(plain), mark=found)
        left = without_lines(plain, row["spans"])
        return Outcome("begin", len(left), mark=hashlib.sha256(left).hexdigest())

    def act(self, row: dict, expected: Outcome) -> Outcome:
        fs, path = self.at(row["src"])
        left = without_lines(self.plain(row["src"]), row["spans"])
        staged = fsio.staging_name(path, "erasure")  # the same for every attempt, so none is left behind
        fsio.write_bytes(fs, staged, gzip.compress(left, mtime=0) if path.endswith(".gz") else left)
        fsio.replace(fs, staged, path)
        return Outcome("ok", len(left), mark=expected.mark)


def erase_members(spark: SparkSession, files: DataFrame, members: DataFrame, on_error: str = "raise", store=None) -> DataFrame:
    """Remove all records of ``members(member_ref)`` from the landed ``files(file_id, path)``.

    Good records go by their reference, bad ones if their text holds a listed reference anywhere. A
    record goes with its line end; all other content stays byte for byte, and gzip files stay gzip. Files without such
    records aren't written. A new version appears only when complete, and nothing of the old one is kept.

    Returns one saved receipt per file: ``file_id, path, status, erased, plain_bytes, sha256, error``, the last
    figures of the unpacked content. Files that can't be read or unpacked are ``failed``. Erasing again removes
    nothing. ``on_error`` and ``store`` work as in ``move_files``.
    """
    ship_package(spark)
    spans = listed_records(parse_landed(spark, read_landed(spark, files)), members).groupBy("file_id").agg(
        F.collect_list(F.struct("first_line", "end_line")).alias("spans"))
    plan = files.select("file_id", "path").join(spans, "file_id", "left").select(
        F.col("file_id").cast("bigint").alias("request_id"), F.col("path").alias("src"), F.lit(None).cast("string").alias("dest"), "spans")
    plan = run_once(spark, plan, "erasure-plan")
    good, bad = _invalid(plan, ["src"])
    receipts = _carried_out(spark, good, bad, ["src"], lambda: Eraser(store), "erasures", None, None, on_error, "sha256")
    count = F.when(F.col("status") == "ok", F.coalesce(F.size("spans"), F.lit(0))).cast("bigint")
    return receipts.join(plan.select("request_id", "spans"), "request_id").select(
        F.col("request_id").alias("file_id"), F.col("src").alias("path"), "status", count.alias("erased"),
        F.col("bytes").alias("plain_bytes"), "sha256", "error")


def plain_digests(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Length and SHA-256 of the unpacked content of every stored file ``(file_id, path)``; null if it can't be unpacked."""
    schema = pa.schema([("file_id", pa.int64()), ("plain_bytes", pa.int64()), ("sha256", pa.string())])

    def run(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                try:
                    plain = unpack(row["path"], row["content"])
                    rows.append({"file_id": row["file_id"], "plain_bytes": len(plain), "sha256": hashlib.sha256(plain).hexdigest()})
                except (EOFError, zlib.error, gzip.BadGzipFile):
                    rows.append({"file_id": row["file_id"], "plain_bytes": None, "sha256": None})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return read_landed(spark, files).mapInArrow(run, "file_id bigint, plain_bytes bigint, sha256 string")

"""Receipts and files after lost tasks, stopped runs and requests for checksum sidecars."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from ferry.functions.paths import ancestors
from ferry.operators import files
from ferry.operators.journal import TaskLog, carry_out
from ferry.operators.runner import conflict_groups

MOVES = "request_id BIGINT, src STRING, dest STRING"


def tree(folder: str) -> dict[str, str]:
    found = {}
    for here, _, names in os.walk(folder):
        for name in names:
            with open(f"{here}/{name}") as f:
                found[os.path.relpath(f"{here}/{name}", folder)] = f.read()
    return found


def fill(folder: str, names: list[str]) -> None:
    for name in names:
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w") as f:
            f.write(name)


class LostExecutor(BaseException):
    """Ends a task without letting it report anything."""


def after_one_effect(worker):
    """The worker, dying right after its first effect."""
    act = worker.act

    def once(row, expected):
        act(row, expected)
        raise LostExecutor

    worker.act = once
    return worker


def run_task(folder, rows, worker):
    batch = pa.RecordBatch.from_pylist([{"begun": False, "begun_bytes": None, "step": 1, **r} for r in rows])
    return {r["request_id"]: (r["status"], r["bytes"])
            for out in carry_out(iter([batch]), TaskLog(f"{folder}/journal", 0), worker) for r in out.to_pylist()}


def test_resumed_moves_report_what_one_run_would(spark, workdir):
    fill(workdir, ["a", "c", "x", "y"])
    at = f"{workdir}/".__add__
    # b is free at first, then filled from a; the rerun must not take the new b for the one that was missing.
    wanted = spark.createDataFrame([
        (1, at("b"), at("d")), (2, at("a"), at("b")), (3, at("c"), at("x")), (4, at("x"), at("z")), (5, at("y"), at("w")),
    ], MOVES)
    journal = f"{workdir}/journal"
    first = files.move_files(spark, wanted.where("request_id < 4"), on_error="record", journal=journal)
    assert {r.request_id: r.status for r in first.collect()} == {1: "missing", 2: "ok", 3: "failed"}
    second = files.move_files(spark, wanted, on_error="record", journal=journal)
    assert {r.request_id: (r.status, r.bytes) for r in second.collect()} == {
        1: ("missing", None), 2: ("already_done", 1), 3: ("failed", None), 4: ("ok", 1), 5: ("ok", 1)}
    left = {name: text for name, text in tree(workdir).items() if "journal" not in name}
    assert left == {"b": "a", "c": "c", "z": "x", "w": "y"}


def test_sidecars_with_a_request_of_their_own_are_kept(spark, workdir):
    names = ["a.csv", ".a.csv.crc", "b.csv", ".b.csv.crc"]
    fill(f"{workdir}/s", names)
    wanted = [(i, f"{workdir}/s/{name}", f"{workdir}/t/{name}") for i, name in enumerate(names[:3])]
    done = files.move_files(spark, spark.createDataFrame(wanted, MOVES))
    assert {r.status for r in done.collect()} == {"ok"}
    assert tree(workdir) == {f"t/{name}": name for name in names[:3]}


def test_requests_are_grouped_by_hashes_of_their_paths(spark):
    rows = [(1, "/a/b"), (2, "/a/b/c/d"), (3, "/a/x"), (4, "/a//x/y"), (5, "/q"), (6, None)]
    groups = conflict_groups(spark, spark.createDataFrame(rows, "request_id long, path string"), "request_id", ["path"])
    assert {r.request_id: r.group_id for r in groups.collect()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6}
    plan = spark.createDataFrame(rows, "id long, path string").select(ancestors("path"))._jdf.queryExecution().toString()
    assert "split(" not in plan  # splitting again for every ancestor takes most of the time on deep paths

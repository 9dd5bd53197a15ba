"""Moves inside several stores with their own logins; folders stand in for the stores."""

from __future__ import annotations

import os

from ferry.operators.store_moves import move_in_stores
from ferry.sources.stores import S3Credentials


def test_targets_count_as_they_stood_before_the_run(spark, workdir):
    for name in ("a/x", "a/archive/x", "b/archive", "b/y", "c/z ", "d/w"):
        os.makedirs(os.path.dirname(f"{workdir}/{name}"), exist_ok=True)
        with open(f"{workdir}/{name}", "w") as f:
            f.write(name)
    moves = [
        (1, 1, "a/archive/x", "a/archive/archive/x"),  # leaves the place that the next one asks for
        (2, 1, "a/x", "a/archive/x"),
        (3, 2, "b/archive", "b/old"),
        (4, 2, "b/y", "b/archive/y"),
        (5, 2, "c/z ", "c/archive/z "),  # the name ends with a space
        (6, 3, "d/w", "d/archive/w"),  # a store without credentials
        (7, 1, None, "d/archive/w"),
    ]
    manifest = spark.createDataFrame(
        [(i, s, src and f"{workdir}/{src}", f"{workdir}/{dest}") for i, s, src, dest in moves],
        "request_id long, store int, src string, dest string")
    # Made-up keys; local paths don't use them.
    stores = {1: S3Credentials("made-up", "made-up-secret-1"), 2: S3Credentials("made-up", "made-up-secret-2")}
    receipts = move_in_stores(spark, manifest, stores, on_error="record", journal=f"{workdir}/journal")
    done = {r.request_id: r for r in receipts.collect()}
    assert [done[i].status for i in range(1, 8)] == ["ok", "failed", "ok", "failed", "ok", "failed", "failed"]
    assert all((r.error is None) == (r.status == "ok") == (r.bytes is not None) for r in done.values())
    left = {n for n in ("a/x", "a/archive/archive/x", "b/old", "b/y", "c/archive/z ", "d/w") if os.path.isfile(f"{workdir}/{n}")}
    assert len(left) == 6 and not os.path.exists(f"{workdir}/c/z ")
    assert "made-up-secret" not in str([r.asDict() for r in done.values()])

    again = {r.request_id: r.status for r in move_in_stores(
        spark, manifest, stores, on_error="record", journal=f"{workdir}/journal").collect()}
    assert [again[i] for i in (1, 3, 5)] == ["already_done"] * 3 and again[2] == "failed"

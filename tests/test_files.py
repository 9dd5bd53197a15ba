"""File catalogue jobs on small trees built by the tests."""

from __future__ import annotations

import os

import pyarrow.fs as pafs
from pyspark.sql import functions as F

from ferry.operators import fsio
from ferry.operators.files import Copier, check_paths, delete_files, list_files, move_files, retention_delete, write_files


def make_tree(root: str, spec: dict) -> None:
    """``spec`` maps relative paths to bytes; a value of None makes a folder."""
    for rel, content in spec.items():
        full = os.path.join(root, rel)
        if content is None:
            os.makedirs(full, exist_ok=True)
        else:
            os.makedirs(os.path.dirname(full), exist_ok=True)
            with open(full, "wb") as f:
                f.write(content)


AWKWARD = {
    "a.csv": b"x\n", "zero.csv": b"", "_SUCCESS": b"", ".hid": b"h", "sp ace[1].csv": b"s",
    "sub/b.csv": b"bb", "emptydir": None,
}


def test_one_level_listing_returns_every_entry(spark, workdir):
    make_tree(workdir, AWKWARD)
    dirs = spark.createDataFrame([(workdir,), (workdir,), (f"{workdir}/no_such",)], "path string")
    rows = {r.name: r for r in list_files(spark, dirs).collect()}
    assert set(rows) == {"a.csv", "zero.csv", "_SUCCESS", ".hid", "sp ace[1].csv", "sub", "emptydir"}
    assert rows["zero.csv"].size == 0 and rows["sub"].size is None and rows["sub"].is_dir
    assert rows["a.csv"].path == f"{workdir}/a.csv"


def test_recursive_listing_goes_all_the_way_down(spark, workdir):
    make_tree(workdir, {"a/b/c/d/e.txt": b"e", "a/x.txt": b"xx", "f": None})
    listing = list_files(spark, spark.createDataFrame([(workdir,)], "path string"), recursive=True)
    got = {(os.path.relpath(r.path, workdir), r.depth, r.is_dir) for r in listing.collect()}
    assert got == {
        ("a", 1, True), ("f", 1, True), ("a/b", 2, True), ("a/x.txt", 2, False), ("a/b/c", 3, True),
        ("a/b/c/d", 4, True), ("a/b/c/d/e.txt", 5, False),
    }


def test_check_paths_tells_errors_from_absence(spark, workdir):
    make_tree(workdir, {"here.txt": b"1", "dir": None})
    paths = [f"{workdir}/here.txt", f"{workdir}/dir", f"{workdir}/gone.txt", " padded", "", "/", "s3a://bucket/", None]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = {r.p: (r.exists, r.error) for r in check_paths(spark, df, "p").collect()}
    assert got[f"{workdir}/here.txt"] == (True, None)
    assert got[f"{workdir}/dir"] == (True, None)
    assert got[f"{workdir}/gone.txt"] == (False, None)
    for bad in (" padded", "", "/", "s3a://bucket/"):
        assert got[bad][0] is None and got[bad][1]


def manifest(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, src string, dest string")


def test_moves_follow_request_order_where_paths_meet(spark, workdir):
    make_tree(workdir, {"x": b"xx", "y0": b"y", "taken": b"t"})
    w = workdir
    rows = [
        (1, f"{w}/x", f"{w}/mid"),          # moves x away
        (2, f"{w}/mid", f"{w}/deep/er/z"),  # then mid onward, creating folders
        (3, f"{w}/x", f"{w}/other"),        # x is gone by now
        (4, f"{w}/y0", f"{w}/taken"),       # destination exists
        (5, f"{w}/nothing", f"{w}/never"),  # source never existed
        (6, " bad", f"{w}/q"),              # refused untouched
    ]
    got = {r.request_id: r for r in move_files(spark, manifest(spark, rows), on_error="record").collect()}
    assert (got[1].status, got[1].bytes) == ("ok", 2)
    assert (got[2].status, got[2].bytes) == ("ok", 2)
    assert got[3].status == "missing" and got[3].error
    assert got[4].status == "failed" and got[4].bytes is None
    assert got[5].status == "missing"
    assert got[6].status == "failed" and got[6].error
    assert open(f"{w}/deep/er/z", "rb").read() == b"xx"
    assert not os.path.exists(f"{w}/x") and not os.path.exists(f"{w}/mid")


def test_rerun_reports_work_already_done(spark, workdir):
    make_tree(workdir, {"a": b"aaa", "b": b"b"})
    rows = [(1, f"{workdir}/a", f"{workdir}/moved/a"), (2, f"{workdir}/b", f"{workdir}/moved/b")]
    first = {r.request_id: r.status for r in move_files(spark, manifest(spark, rows[:1])).collect()}
    assert first == {1: "ok"}
    again = {r.request_id: (r.status, r.bytes, r.error) for r in move_files(spark, manifest(spark, rows)).collect()}
    assert again == {1: ("already_done", 3, None), 2: ("ok", 1, None)}


def test_move_removes_checksum_sidecars(spark, workdir):
    make_tree(workdir, {"f.bin": b"data", ".f.bin.crc": b"crc", "out/.g.bin.crc": b"stale"})
    move_files(spark, manifest(spark, [(1, f"{workdir}/f.bin", f"{workdir}/out/g.bin")])).collect()
    assert sorted(os.listdir(workdir)) == ["out"]
    assert sorted(os.listdir(f"{workdir}/out")) == ["g.bin"]


def test_delete_rules(spark, workdir):
    make_tree(workdir, {"f": b"1", ".f.crc": b"c", "full/x": b"x", "keep/y": b"y", "empty": None})
    w = workdir
    rows = [
        (1, f"{w}/f", True), (2, f"{w}/full", None), (3, f"{w}/keep", False), (4, f"{w}/empty", False),
        (5, f"{w}/nope", True), (6, "/", True), (7, "   ", True),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, src string, recursive boolean")
    got = {r.request_id: r.status for r in delete_files(spark, df, on_error="record").collect()}
    assert got == {1: "ok", 2: "ok", 3: "failed", 4: "ok", 5: "missing", 6: "failed", 7: "failed"}
    assert sorted(os.listdir(w)) == ["keep"]


def test_delete_leaves_a_sidecar_to_its_own_request(spark, workdir):
    make_tree(workdir, {"f": b"1", ".f.crc": b"c", "g": b"1", ".g.crc": b"c"})
    rows = [(1, f"{workdir}/f"), (2, f"{workdir}/.f.crc"), (3, f"{workdir}/g")]
    df = spark.createDataFrame(rows, "request_id bigint, src string")
    got = {r.request_id: r.status for r in delete_files(spark, df, on_error="record").collect()}
    assert got == {1: "ok", 2: "ok", 3: "ok"}
    assert os.listdir(workdir) == []


def test_delete_of_folder_then_file_inside_runs_in_order(spark, workdir):
    make_tree(workdir, {"d/x": b"x"})
    rows = [(1, f"{workdir}/d", True), (2, f"{workdir}/d/x", True)]
    df = spark.createDataFrame(rows, "request_id bigint, src string, recursive boolean")
    got = {r.request_id: r.status for r in delete_files(spark, df, on_error="record").collect()}
    assert got == {1: "ok", 2: "missing"}


def test_retention_deletes_only_expired_files(spark, workdir):
    from datetime import datetime, timezone

    make_tree(workdir, {"old.txt": b"old!", "new.txt": b"n", "unknown.txt": b"u", "old_dir": None, "trail ": b"sp",
                        ".old.txt.crc": b"c"})
    listing = list_files(spark, spark.createDataFrame([(workdir,)], "path string"), recursive=True)
    t = datetime(2025, 1, 1, tzinfo=timezone.utc)
    known = spark.createDataFrame(
        [(f"{workdir}/old.txt", t), (f"{workdir}/old.txt", None), (f"{workdir}/new.txt", datetime(2027, 1, 1, tzinfo=timezone.utc)),
         (f"{workdir}/old_dir", t), (f"{workdir}/trail ", t)],
        "path string, modified_time timestamp",
    )
    got = {os.path.basename(r.src): (r.status, r.bytes) for r in
           retention_delete(spark, listing, known, datetime(2026, 2, 1, tzinfo=timezone.utc)).collect()}
    assert got == {"old.txt": ("ok", 4), "trail ": ("ok", 2)}
    assert sorted(os.listdir(workdir)) == [".old.txt.crc", "new.txt", "old_dir", "unknown.txt"]


def test_write_files_lands_whole_files(spark, workdir):
    df = spark.createDataFrame([(f"{workdir}/p/q/{i}.bin", bytes([i]) * i) for i in range(5)], "path string, content binary")
    out = write_files(spark, df)
    assert out.where(F.col("error").isNotNull()).count() == 0
    assert sorted(os.listdir(f"{workdir}/p/q")) == [f"{i}.bin" for i in range(5)]
    assert open(f"{workdir}/p/q/3.bin", "rb").read() == b"\x03\x03\x03"


def test_bulk_jobs_raise_after_saving_receipts(spark, workdir):
    import pytest

    from ferry.operators.files import MissingSources

    make_tree(workdir, {"a": b"1"})
    rows = [(1, f"{workdir}/a", f"{workdir}/b"), (2, f"{workdir}/nope", f"{workdir}/c")]
    with pytest.raises(FileNotFoundError) as caught:
        move_files(spark, manifest(spark, rows))
    assert isinstance(caught.value, MissingSources)
    saved = {r.request_id: r.status for r in spark.read.parquet(caught.value.receipts_path).collect()}
    assert saved == {1: "ok", 2: "missing"}
    assert os.path.exists(f"{workdir}/b")


def test_recursive_listing_hands_unlisted_folders_to_the_next_pass(spark, workdir, monkeypatch):
    import ferry.operators.files as files_module

    make_tree(workdir, {f"t/{a}/{b}/f{c}.txt": b"x" * c for a in "pq" for b in "rs" for c in range(3)})
    dirs = spark.createDataFrame([(f"{workdir}/t",)], "path string")

    def walk():
        return {(r.path, r.depth, r.is_dir, r.size) for r in list_files(spark, dirs, recursive=True).collect()}

    whole = walk()
    monkeypatch.setattr(files_module, "WALK_BUDGET", 2)
    assert walk() == whole
    assert len(whole) == 2 + 4 + 12


def test_a_failed_check_is_not_reported_as_absence(spark, workdir):
    too_long = f"{workdir}/{'n' * 300}/x"
    df = spark.createDataFrame([(too_long,), (f"{workdir}/absent",)], "p string")
    got = {r.p: (r.exists, r.error) for r in check_paths(spark, df, "p").collect()}
    assert got[f"{workdir}/absent"] == (False, None)
    exists, error = got[too_long]
    assert exists is None and error


def test_each_task_writes_neighbouring_files(spark, workdir):
    rows = [(f"{workdir}/{i % 8}/{i}", b"x") for i in range(400)]
    written = write_files(spark, spark.createDataFrame(rows, "path string, content binary"), partitions=4)
    spans = written.groupBy(F.input_file_name()).agg(F.min("path").alias("first"), F.max("path").alias("last")).collect()
    spans = sorted((r["first"], r["last"]) for r in spans)
    assert len(spans) > 1 and all(before[1] < after[0] for before, after in zip(spans, spans[1:]))


def test_a_folder_is_made_once_for_all_its_copies(workdir):
    class Counting:
        """A local file system that notes which folders it is asked to make."""

        inner, made = pafs.LocalFileSystem(), []

        def create_dir(self, path, recursive):
            self.made.append(path)
            self.inner.create_dir(path, recursive=recursive)

        def __getattr__(self, name):
            return getattr(self.inner, name)

    folder = fsio.resolve(workdir)[1]
    fsio.write_bytes(pafs.LocalFileSystem(), f"{folder}/a", b"one")
    copier, fs = Copier({}), Counting()
    copier.at = lambda store, path: (fs, path)
    for name in ("b", "c"):
        row = {"src_store": 1, "dest_store": 2, "src": "a", "__src": f"{folder}/a", "__dest": f"{folder}/to/{name}"}
        assert copier.act(row, copier.look(row, None)).status == "ok"
    assert fs.made == [f"{folder}/to"]
    assert sorted(i.base_name for i in fs.get_file_info(pafs.FileSelector(f"{folder}/to"))) == ["b", "c"]

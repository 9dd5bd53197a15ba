"""Restartable loads, mirrors, checked copies between stores, and changes and overlaps of audience segments."""

from __future__ import annotations

import itertools
import os
import shutil
import sys
from dataclasses import dataclass

import pyarrow.fs as pafs
import pytest
from pyspark import cloudpickle
from ferry.operators.files import copy_between_stores

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def put(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


HEADER = "member_ref,segment_code,score,updated_at,note\n"


@dataclass(frozen=True)
class LockedFolder:
    """A store that shows only its own folder, so that another store's login can't reach the files."""

    folder: str

    def filesystem_for(self, path: str):
        return pafs.SubTreeFileSystem(self.folder, pafs.LocalFileSystem())


@dataclass(frozen=True)
class DamagingFolder(LockedFolder):
    """A store that hands back other bytes than it was given."""

    def filesystem_for(self, path: str):
        inner = super().filesystem_for(path)

        class Damaging:
            def __getattr__(self, name):
                return getattr(inner, name)

            def open_input_stream(self, name, compression=None):
                import io

                return io.BytesIO(b"damaged")

        return Damaging()


def test_copies_use_each_stores_own_login_and_are_checked(spark, workdir):
    for name in ("one", "two"):
        put(f"{workdir}/{name}/data/x", name)
        os.makedirs(f"{workdir}/target", exist_ok=True)
    os.makedirs(f"{workdir}/broken")
    stores = {1: LockedFolder(f"{workdir}/one"), 2: LockedFolder(f"{workdir}/two"), 9: LockedFolder(f"{workdir}/target"),
              8: DamagingFolder(f"{workdir}/broken")}
    rows = [(1, 1, "s3://a/x", 9, "s3://t/1"), (2, 2, "s3://b/x", 9, "s3://t/2"), (3, 3, "s3://c/x", 9, "s3://t/3"),
            (4, 1, "s3://a/x", 8, "s3://u/4")]
    manifest = spark.createDataFrame(rows, "request_id BIGINT, src_store INT, src STRING, dest_store INT, dest STRING")

    def locate(path):
        from pyspark.sql import functions as F

        return F.regexp_replace(F.regexp_replace(path, "^s3://[abc]/", "s3://data/"), "^s3://[tu]/", "s3://in/")

    got = {r.request_id: r for r in copy_between_stores(spark, manifest, stores, locate=locate, on_error="record").collect()}
    assert {i: r.status for i, r in got.items()} == {1: "ok", 2: "ok", 3: "failed", 4: "failed"}
    assert "no credentials" in got[3].error and "differs" in got[4].error
    assert open(f"{workdir}/target/in/1").read() == "one" and open(f"{workdir}/target/in/2").read() == "two"
    assert os.listdir(f"{workdir}/broken/in") == [] and got[1].sha256 != got[2].sha256

"""Single-file export: names, formats, bytes on disk, order and failure handling."""

from __future__ import annotations

import csv
import gzip
import io
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ferry import export
from ferry.operators.export import export_by

EDGE_SCHEMA = "id INT, s STRING"
# Made-up text values covering the awkward cases of CSV and JSON writing.
EDGE_ROWS = [
    (1, "plain"), (2, None), (3, ""), (4, "  pad  "), (5, "a,b"), (6, 'say "hi"'), (7, "l1\nl2"), (8, "東京"),
]


def edge(spark, partitions=3):
    return spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA).repartition(partitions).orderBy("id")


def files_in(folder):
    return sorted(os.listdir(folder))


def test_csv_default_dialect_bytes(spark, workdir):
    path = export(edge(spark), f"{workdir}/x.csv")
    assert files_in(workdir) == ["x.csv"]
    lines = open(path, encoding="utf-8").read()
    assert lines.startswith("1,plain\n2,\n3,\"\"\n4,pad\n5,\"a,b\"\n6,\"say \\\"hi\\\"\"\n")
    assert lines.endswith("8,東京\n")


def test_json_lines_bytes(spark, workdir):
    path = export(edge(spark), f"{workdir}/x.json")
    records = [json.loads(line) for line in open(path, encoding="utf-8")]
    assert records[1] == {"id": 2}
    assert records[6] == {"id": 7, "s": "l1\nl2"}
    assert [r["id"] for r in records] == list(range(1, 9))


@pytest.mark.parametrize("name", ["x.csv.gz", "x.json.gz"])
def test_gzip_text_joins_members(spark, workdir, name):
    df = spark.range(0, 1000, numPartitions=4).withColumn("s", F.col("id").cast("string"))
    path = export(df, f"{workdir}/{name}", header=True)
    raw = open(path, "rb").read()
    assert raw[:2] == b"\x1f\x8b"
    text = gzip.decompress(raw).decode()
    if name.endswith(".csv.gz"):
        lines = text.splitlines()
        assert lines[0] == "id,s" and len(lines) == 1001
        assert [int(x.split(",")[0]) for x in lines[1:]] == list(range(1000))
    else:
        assert [json.loads(x)["id"] for x in text.splitlines()] == list(range(1000))


def test_explicit_compression_wins_and_keeps_name(spark, workdir):
    with pytest.warns(UserWarning):
        path = export(spark.range(5), f"{workdir}/x.csv.gz", compression="none")
    assert path.endswith("x.csv.gz")
    assert open(path, "rb").read() == b"0\n1\n2\n3\n4\n"


def test_option_keys_ignore_case(spark, workdir):
    path = export(spark.range(3), f"{workdir}/x.csv.gz", Compression="none", HEADER="true")
    assert open(path, "rb").read() == b"id\n0\n1\n2\n"


@pytest.mark.parametrize("name", ["x.tsv", "x.CSV", "x.gz", "x.jsonl", ".csv", "folder/"])
def test_unknown_suffix_is_refused_before_writing(spark, workdir, name):
    with pytest.raises(ValueError):
        export(spark.range(1), f"{workdir}/{name}")
    assert files_in(workdir) == []


def test_overwrite_replaces_file_and_refuses_folder(spark, workdir):
    target = f"{workdir}/x.csv"
    export(spark.range(10), target)
    export(spark.range(3), target)
    assert open(target).read() == "0\n1\n2\n"
    os.makedirs(f"{workdir}/d.csv")
    with pytest.raises(IsADirectoryError):
        export(spark.range(3), f"{workdir}/d.csv")
    assert files_in(f"{workdir}/d.csv") == []
    assert files_in(workdir) == ["d.csv", "x.csv"]


def test_path_without_folder_lands_in_working_directory(spark, workdir, monkeypatch):
    monkeypatch.chdir(workdir)
    path = export(spark.range(2), "bare.json")
    assert path == os.path.join(workdir, "bare.json")
    assert os.path.isfile(os.path.join(workdir, "bare.json"))


def test_empty_table_still_yields_files(spark, workdir):
    empty = spark.range(10).where("id < 0")
    csv_path = export(empty, f"{workdir}/e.csv", header=True)
    json_path = export(empty, f"{workdir}/e.json")
    pq_path = export(empty, f"{workdir}/e.parquet")
    assert open(csv_path).read() == "id\n"
    assert os.path.getsize(json_path) == 0
    assert pq.read_table(pq_path).num_rows == 0 and pq.read_table(pq_path).schema.names == ["id"]


def test_caller_order_is_kept(spark, workdir):
    df = spark.range(0, 20000, numPartitions=7).withColumn("k", (F.col("id") * 7919) % 20000).orderBy("k")
    csv_path = export(df.select("k"), f"{workdir}/o.csv")
    assert [int(x) for x in open(csv_path)] == list(range(20000))
    pq_path = export(df.select("k"), f"{workdir}/o.parquet")
    assert pq.read_table(pq_path).column("k").to_pylist() == list(range(20000))


def test_failed_write_leaves_no_staging(spark, workdir):
    bad = spark.createDataFrame([(1, [1, 2])], "id INT, a ARRAY<INT>")
    with pytest.raises(Exception):
        export(bad, f"{workdir}/arr.csv")
    assert files_in(workdir) == []


def test_utf16_falls_back_to_single_writer(spark, workdir):
    path = export(spark.range(0, 50, numPartitions=4), f"{workdir}/u.csv", encoding="UTF-16")
    text = open(path, "rb").read().decode("utf-16")
    assert [int(x) for x in text.split()] == list(range(50))


def test_export_by_writes_one_file_per_value(spark, workdir):
    df = spark.createDataFrame([(i, ["a", "b", "c"][i % 3]) for i in range(30)], "id INT, v STRING")
    written = export_by(df, "v", f"{workdir}/part_{{value}}.csv.gz", header=True)
    assert sorted(r.value for r in written.collect()) == ["a", "b", "c"]
    assert files_in(workdir) == ["part_a.csv.gz", "part_b.csv.gz", "part_c.csv.gz"]
    for v in "abc":
        rows = list(csv.reader(io.StringIO(gzip.decompress(open(f"{workdir}/part_{v}.csv.gz", "rb").read()).decode())))
        assert rows[0] == ["id", "v"]
        assert sorted(int(r[0]) for r in rows[1:]) == [i for i in range(30) if "abc"[i % 3] == v]


def test_export_by_parquet_keeps_every_row_of_a_hot_value(spark, workdir):
    # Made-up rows: one value holds almost every row and is spread over eight tasks.
    df = spark.range(0, 40000, numPartitions=8).withColumn(
        "v", F.when(F.col("id") % 1000 == 0, F.lit("rare")).otherwise(F.lit("hot"))
    )
    written = {r.value: r.path for r in export_by(df, "v", f"{workdir}/part_{{value}}.parquet").collect()}
    assert sorted(written) == ["hot", "rare"] and sorted(files_in(workdir)) == ["part_hot.parquet", "part_rare.parquet"]
    hot = pq.read_table(written["hot"]).column("id").to_pylist()
    assert sorted(hot) == [i for i in range(40000) if i % 1000]
    assert sorted(pq.read_table(written["rare"]).column("id").to_pylist()) == list(range(0, 40000, 1000))


def test_gcs_private_key_line_breaks_and_option_names():
    from ferry.sources.stores import GcsServiceAccount

    # Made-up service account for the test.
    sa = GcsServiceAccount("svc@example.invalid", "proj-1", "-----BEGIN KEY-----\\nabc\\n-----END KEY-----", "kid-1")
    opts = sa.hadoop_options()
    assert opts["fs.gs.auth.service.account.private.key"] == "-----BEGIN KEY-----\nabc\n-----END KEY-----"
    assert opts["google.cloud.auth.service.account.enable"] == "true"
    assert set(opts) == {
        "google.cloud.auth.service.account.enable", "fs.gs.auth.service.account.email", "fs.gs.project.id",
        "fs.gs.auth.service.account.private.key", "fs.gs.auth.service.account.private.key.id",
    }
    assert "abc" not in repr(sa) and "kid-1" not in repr(sa)


@pytest.mark.parametrize("name,opts", [
    ("h.csv.gz", {"header": True}), ("h.json", {}), ("h.parquet", {}), ("h16.csv", {"encoding": "UTF-16"}),
])
def test_hadoop_publishing_writes_the_same_file(spark, workdir, name, opts):
    from ferry.functions.targets import parse_target
    from ferry.operators.export import _export_via_hadoop, normalize_options

    df = spark.range(0, 3000, numPartitions=5).withColumn("s", F.concat(F.lit("v"), F.col("id").cast("string")))
    os.makedirs(f"{workdir}/a")
    os.makedirs(f"{workdir}/b")
    export(df, f"{workdir}/a/{name}", **opts)
    target = parse_target(f"file://{workdir}/b/{name}")
    normal = normalize_options(opts)
    if name.endswith(".gz"):
        normal["compression"] = "gzip"
    _export_via_hadoop(df, target, normal, {})
    _export_via_hadoop(df, target, normal, {})  # replaces the first file
    assert files_in(f"{workdir}/b") == [name]
    if name.endswith(".parquet"):
        assert pq.read_table(f"{workdir}/b/{name}").equals(pq.read_table(f"{workdir}/a/{name}"))
    else:
        unpack = gzip.decompress if name.endswith(".gz") else bytes
        ours, plain = (unpack(open(f"{workdir}/{side}/{name}", "rb").read()) for side in "ba")
        assert ours == plain


def test_a_failed_publish_brings_the_old_file_back():
    from ferry.operators.export import _publish

    class Store:
        """Refuses to rename the new file."""

        files = {"final": "old", "new": "new"}

        def exists(self, path):
            return path in self.files

        def rename(self, src, dst):
            if src == "new":
                return False
            self.files[dst] = self.files.pop(src)
            return True

    store = Store()
    with pytest.raises(OSError):
        _publish(store, "new", "final", "aside")
    assert store.files == {"final": "old", "new": "new"}


def test_the_joining_task_opens_the_same_filesystem(spark, workdir):
    class OwnStore:
        """Serves only full addresses, as an object store does."""

        def hadoop_options(self):
            return {}

        def filesystem_for(self, path):
            from pyarrow import fs

            if not path.startswith("file:"):
                raise LookupError(f"no scheme: {path}")
            return fs.LocalFileSystem()

    for name in ("a.csv", "a.json", "a.csv.gz"):
        path = export(edge(spark), f"file://{workdir}/out/{name}", store=OwnStore())
        assert path.endswith(name) and os.path.getsize(f"{workdir}/out/{name}") > 0

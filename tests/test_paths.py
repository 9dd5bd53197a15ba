"""Path and target expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import re

import pytest

from ferry.functions.paths import (
    ancestors, base_name, canonical_path, escape_glob, folder_of, is_bare_root, is_padded, path_problem,
)
from ferry.functions.targets import parse_target, target_folder, target_format, target_gzip

# Made-up paths covering schemes, doubled slashes, trailing slashes, spaces and non-ASCII names.
PATHS = [
    "s3a://bucket//a/b/", "s3a://bucket", "s3a://bucket/", "gs://b/x//y", "file:/data//x/", "/mnt/a//b",
    "/", "", "   ", " lead", "trail ", "a", "dir/sub/", "s3a://b/配信//x.csv", "file:///tmp/x", "hdfs://nn:8020/p",
]


def canon(p):
    m = re.match(r"^([A-Za-z][A-Za-z0-9+.\-]*://)", p)
    prefix = m.group(1) if m else ""
    body = re.sub("/+", "/", p[len(prefix):])
    return prefix + (body[:-1] if body.endswith("/") else body)


def root(p):
    return p == "/" or re.fullmatch(r"[A-Za-z][A-Za-z0-9+.\-]*://[^/]+/?", p) is not None


def test_path_expressions_follow_their_rules(spark):
    df = spark.createDataFrame([(p,) for p in PATHS], "p string")
    got = df.select(
        "p", canonical_path("p").alias("c"), folder_of("p").alias("f"), base_name("p").alias("b"),
        is_bare_root("p").alias("r"), is_padded("p").alias("pad"), path_problem("p").alias("problem"),
        ancestors("p").alias("anc"),
    ).collect()
    for row in got:
        p = row.p
        assert row.c == canon(p), p
        assert row.f == (p.rsplit("/", 1)[0] if "/" in p else ""), p
        assert row.b == p.rsplit("/", 1)[-1], p
        assert row.r == root(p), p
        assert row.pad == (p != p.strip()), p
        expect_problem = (not p.strip()) or p != p.strip() or root(p)
        assert (row.problem is not None) == expect_problem, p
        parts = p.split("/")
        want = [x for x in ("/".join(parts[:i]) for i in range(1, len(parts)))
                if x and x != p and not x.endswith(":") and not x.endswith(":/")]
        assert row.anc == want, p


@pytest.mark.parametrize("target,fmt,gz", [
    ("d/x.csv", "csv", False), ("d/x.json.gz", "json", True), ("x.parquet.gz", "parquet", True),
    ("d/x.tsv", None, False), ("d/x.CSV", None, False), ("d/x.gz", None, True), ("d/.csv", None, False),
    ("d/", None, False), ("s3a://b/q r/a b.csv", "csv", False),
])
def test_target_rule_on_driver_and_in_columns(spark, target, fmt, gz):
    row = spark.createDataFrame([(target,)], "t string").select(
        target_format("t").alias("fmt"), target_gzip("t").alias("gz"), target_folder("t").alias("folder")
    ).first()
    assert (row.fmt, row.gz) == (fmt, gz)
    assert row.folder == (target.rsplit("/", 1)[0] if "/" in target else None)
    if fmt is None:
        with pytest.raises(ValueError):
            parse_target(target)
    else:
        parsed = parse_target(target)
        assert (parsed.format, parsed.gzip) == (fmt, gz)


def test_glob_characters_are_escaped():
    assert escape_glob("a/sp ace[1]{x}*?.csv") == "a/sp ace\\[1\\]\\{x\\}\\*\\?.csv"


def test_null_paths(spark):
    row = spark.createDataFrame([(None,)], "p string").select(
        canonical_path("p").alias("c"), path_problem("p").alias("problem"), target_format("p").alias("fmt")
    ).first()
    assert row.c is None and row.problem == "null path" and row.fmt is None

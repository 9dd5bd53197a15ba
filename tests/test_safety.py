"""Cases in which data could be lost or a wrong path touched without an error."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F
from ferry.functions.paths import path_problem
from ferry.operators import files
from ferry.operators.components import connected_components
from ferry.operators.runner import components


def test_long_chains_form_one_component(spark):
    chain = spark.range(150).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain.union(spark.createDataFrame([(900, 905), (905, 901)], "a long, b long"))).collect()
    assert {r["id"]: r["component"] for r in found} == {**dict.fromkeys(range(151), 0), 900: 900, 901: 900, 905: 900}
    touches = chain.select(F.col("a").alias("rid"), F.explode(F.array("a", "b")).alias("key"))
    assert {r["label"] for r in components(touches).collect()} == {0}


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_every_spelling_of_a_root_is_refused(spark):
    # Only the check runs here; none of these paths is touched.
    roots = ["/", "//", "///", "s3a://bucket", "s3a://bucket//", "file:///", "file:/", "/.", "/tmp/..", "/a/../b/../.."]
    fine = ["/tmp/x", "s3a://bucket/x", "/a/../b", "relative", "file:///x", "/..x"]
    df = spark.createDataFrame([(p,) for p in roots + fine], "p string").select("p", path_problem("p").alias("why"))
    found = {r["p"]: r["why"] for r in df.collect()}
    assert all(found[p] == "path is a filesystem root" for p in roots) and not any(found[p] for p in fine)


def test_a_folder_that_cannot_be_listed_is_an_error(monkeypatch, tmp_path):
    assert files._children(str(tmp_path / "missing")) == []

    def denied(path):
        raise PermissionError(path)

    monkeypatch.setattr(files.fsio, "resolve", denied)
    with pytest.raises(PermissionError):
        files._children(str(tmp_path))

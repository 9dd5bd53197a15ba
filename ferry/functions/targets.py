"""The single-file target rule, on the driver and as Column expressions.

A target's format is the suffix left after removing one ``.gz``: ``.csv``,
``.json`` or ``.parquet``, case-sensitive, with something before it. A
trailing ``.gz`` asks for gzip.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferry.functions.paths import _col

FORMATS = ("csv", "json", "parquet")


@dataclass(frozen=True)
class Target:
    path: str
    folder: str
    file_name: str
    format: str
    gzip: bool


def parse_target(path: str) -> Target:
    """Split a requested file path; raise ``ValueError`` for an unsupported suffix."""
    if path is None or path.endswith("/"):
        raise ValueError(f"unsupported target: {path!r}")
    if "/" not in path:
        path = os.path.join(os.getcwd(), path)
    folder, file_name = path.rsplit("/", 1)
    gz = file_name.endswith(".gz")
    base = file_name[: -len(".gz")] if gz else file_name
    for fmt in FORMATS:
        suffix = "." + fmt
        if base.endswith(suffix) and len(base) > len(suffix):
            return Target(path, folder, file_name, fmt, gz)
    raise ValueError(f"unsupported target suffix: {path!r}")


def target_file_name(target) -> Column:
    return F.substring_index(_col(target), "/", -1)


def target_folder(target) -> Column:
    t = _col(target)
    return F.when(F.instr(t, "/") > 0, F.regexp_extract(t, r"(?s)^(.*)/[^/]*$", 1))


def target_gzip(target) -> Column:
    return target_file_name(target).endswith(".gz")


def target_base(target) -> Column:
    return F.regexp_replace(target_file_name(target), r"\.gz$", "")


def target_format(target) -> Column:
    base = target_base(target)
    return (
        F.when(F.regexp_like(base, F.lit(r"(?s)^.+\.csv$")), F.lit("csv"))
        .when(F.regexp_like(base, F.lit(r"(?s)^.+\.json$")), F.lit("json"))
        .when(F.regexp_like(base, F.lit(r"(?s)^.+\.parquet$")), F.lit("parquet"))
    )

"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.compute as pc

TABLES = [
    "file_entries", "remote_entries", "transfer_requests", "transfer_log", "export_requests",
    "landed_files", "endpoints", "secrets", "known_hosts", "orders", "lineitem", "customer", "nation", "part",
    "documents", "events", "pages",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(table: pa.Table) -> pa.Table:
    cols = []
    for name in table.column_names:
        col = table.column(name)
        t = col.type
        if pa.types.is_timestamp(t):
            col = pc.cast(pc.cast(col, pa.timestamp("us", tz="UTC")), pa.int64())
        elif pa.types.is_decimal(t):
            col = pc.cast(col, pa.string())
        elif pa.types.is_integer(t):
            col = pc.cast(col, pa.int64())
        elif pa.types.is_large_string(t):
            col = pc.cast(col, pa.string())
        cols.append(col)
    return pa.table(cols, names=table.column_names)


def _key(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, bytes):
        return v.hex()
    if isinstance(v, list):
        return tuple(_key(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _key(x)) for k, x in v.items()))
    return v


def rows(table: pa.Table, columns: list[str]) -> Counter:
    t = _normal(table.select(columns))
    return Counter(tuple(_key(v) for v in r.values()) for r in t.to_pylist())


def compare(spark_df, sql: str, folder: str, columns: list[str] | None = None) -> tuple[Counter, Counter]:
    """Rows only in Spark's result and rows only in DuckDB's, as multisets."""
    got = spark_df.toArrow()
    cols = columns or got.column_names
    want = duck(folder).sql(sql).arrow()
    if hasattr(want, "read_all"):
        want = want.read_all()
    a, b = rows(got, cols), rows(want, cols)
    return a - b, b - a

"""Daily growth on a small made-up listing history, and exports in other encodings."""

from __future__ import annotations

from datetime import date, datetime, timezone

from ferry.operators.export import export
from ferry.plans.growth import daily_growth


def test_files_count_from_their_listing_until_one_without_them(spark):
    rows = [
        (1, "/a/x", 5, 1, False), (1, "/a/y", None, 1, False), (1, "/a/sub", None, 1, True),
        (2, "/a/x", 7, 3, False), (2, "/a/x", 7, 3, False), (2, "/a//x/", 7, 3, False),  # y is gone; rows are repeated
        (3, "/b/z", 1, 3, False),
        (4, "/a/sub", None, 5, True),
    ]
    entries = spark.createDataFrame(
        [(i, 9, p, s, datetime(2026, 1, day, 23, 30, tzinfo=timezone.utc), d) for i, p, s, day, d in rows],
        "listing_id long, endpoint_id int, path string, size long, listed_at timestamp, is_dir boolean")
    got = {r.day: (r.files, r.bytes) for r in daily_growth(entries).collect()}
    want = {1: (2, 5), 2: (2, 5), 3: (2, 8), 4: (2, 8), 5: (1, 1)}
    assert got == {date(2026, 1, day): v for day, v in want.items()}
    assert daily_growth(entries.limit(0)).count() == 0


def test_export_in_an_encoding_that_spark_does_not_list(spark, workdir):
    path = export(spark.createDataFrame([("日本",)], "a string"), f"{workdir}/x.csv", encoding="Shift_JIS", header=True)
    assert open(path, "rb").read() == "a\n日本\n".encode("shift_jis")

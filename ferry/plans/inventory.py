"""Storage inventory: from raw listing rows to the state of every stored path.

Listings arrive late, twice, and with paths spelled in several ways. Every
report here starts from ``latest_state``: one row per endpoint and canonical
path, taken from the newest listing (by ``listed_at``, then ``listing_id``).
It is one hash aggregation whose partial, map-side step already collapses
repeated listings, so a hot folder or endpoint never lands whole in one task.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.catalog import table
from ferry.functions.paths import base_name, canonical_path, folder_of, strip_trailing_slash
from ferry.plans.common import bounded_broadcast

STATE_COLUMNS = ["name", "size", "modified_time", "is_dir", "listed_at", "listing_id"]


def latest_state(file_entries: DataFrame) -> DataFrame:
    """One row per ``(endpoint_id, path)``, ``path`` canonical, from its newest listing.

    Ties on ``(listed_at, listing_id)`` (two spellings of a path in one listing)
    are broken by the remaining fields, so the result never depends on order.
    """
    newest = F.max(
        F.struct(
            "listed_at", "listing_id",
            strip_trailing_slash("name").alias("name"),
            "size", "modified_time", "is_dir",
        )
    ).alias("s")
    return (
        file_entries.groupBy("endpoint_id", canonical_path("path").alias("path"))
        .agg(newest)
        .select("endpoint_id", "path", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS])
    )


def usage_by_folder(state: DataFrame) -> DataFrame:
    """Files, bytes, zero-byte files and newest change per folder of stored files."""
    files = state.where(~F.col("is_dir")).withColumn("folder", folder_of("path"))
    return files.groupBy("endpoint_id", "folder").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count(F.when(F.col("size") == 0, 1)).alias("zero_files"),
        F.max("modified_time").alias("newest"),
    )


def top_folder(path: str, root: str) -> F.Column:
    """First path element below ``root``; null when ``path`` is not under it."""
    under = F.col(path).startswith(F.concat(F.col(root), F.lit("/")))
    rest = F.expr(f"substring({path}, length({root}) + 2)")
    return F.when(under, F.split(rest, "/").getItem(0))


def usage_rollup(state: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Bytes and files by kind, endpoint and top-level folder, with subtotals and total."""
    eps = bounded_broadcast(
        endpoints.select("endpoint_id", "kind", canonical_path("root").alias("__root"))
    )
    files = state.where(~F.col("is_dir")).join(eps, "endpoint_id")
    files = files.withColumn("top", top_folder("path", "__root"))
    out = files.rollup("kind", "endpoint_id", "top").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    return out.select(level.cast("int").alias("level"), "kind", "endpoint_id", "top", "files", "bytes")


def power_of_two(exponent) -> F.Column:
    """2^exponent as a long; exact, since powers of two are exact doubles."""
    return F.pow(F.lit(2.0), exponent).cast("long")


def size_bucket(size) -> F.Column:
    """floor(log2(size)) computed exactly with shifts; -1 for size 0."""
    s = F.col(size)
    guess = F.floor(F.log2(s)).cast("int")
    up = F.when(power_of_two(guess + 1) <= s, guess + 1)
    down = F.when(power_of_two(guess) > s, guess - 1)
    return F.when(s == 0, F.lit(-1)).otherwise(F.coalesce(up, down, guess))


def size_histogram(state: DataFrame) -> DataFrame:
    files = state.where(~F.col("is_dir") & F.col("size").isNotNull())
    return (
        files.groupBy(size_bucket("size").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("size").cast("bigint").alias("bytes"))
        .select(
            "bucket",
            F.when(F.col("bucket") < 0, F.lit(0)).otherwise(power_of_two(F.col("bucket"))).cast("bigint").alias("lower"),
            "files", "bytes",
        )
    )


def largest_files(state: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest files per endpoint (ties by path).

    The rank filter lets Spark keep only ``k`` rows per endpoint in every map
    task before the shuffle, so a large endpoint costs no more than a small one.
    """
    files = state.where(~F.col("is_dir") & F.col("size").isNotNull())
    w = Window.partitionBy("endpoint_id").orderBy(F.col("size").desc(), F.col("path").asc())
    return (
        files.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("endpoint_id", F.col("rank").cast("int"), "path", "size")
    )


def unscannable(state: DataFrame) -> DataFrame:
    """Entries whose names Spark's file readers skip or read as a glob pattern."""
    n = strip_trailing_slash("name")
    reason = (
        F.when(n.startswith("."), F.lit("hidden"))
        .when(n.startswith("_"), F.lit("underscore"))
        .when(F.regexp_like(n, F.lit(r"[*?\[\]{}\\]")), F.lit("pattern"))
        .when(F.regexp_like(n, F.lit(r"(?s)^ | $| \.[^.]*$")), F.lit("edge_space"))
    )
    return (
        state.select("endpoint_id", "path", n.alias("name"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def folder_tree(state: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Files and bytes below every folder level, from the endpoint root down.

    Each file emits one row per ancestor; partial aggregation folds them
    before the shuffle, so the exchange carries one row per folder and task.
    """
    eps = bounded_broadcast(endpoints.select("endpoint_id", canonical_path("root").alias("root")))
    files = state.where(~F.col("is_dir")).join(eps, "endpoint_id")
    files = files.where(F.col("path").startswith(F.concat("root", F.lit("/"))))
    rel = F.expr("substring(path, length(root) + 2)")
    parts = F.split(rel, "/")
    levels = F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda i: F.struct(
            i.alias("depth"),
            F.when(i == 0, F.col("root")).otherwise(
                F.concat(F.col("root"), F.lit("/"), F.array_join(F.slice(parts, 1, i), "/"))
            ).alias("folder"),
        ),
    )
    return (
        files.select("endpoint_id", "size", F.explode(levels).alias("lv"))
        .groupBy("endpoint_id", F.col("lv.folder").alias("folder"), F.col("lv.depth").alias("depth"))
        .agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"))
        .select("endpoint_id", "folder", F.col("depth").cast("int"), "files", "bytes")
    )


def stale(state: DataFrame, as_of: datetime, days: int = 90) -> DataFrame:
    cutoff = as_of - timedelta(days=days)
    files = state.where(~F.col("is_dir") & (F.col("modified_time") < F.lit(cutoff)))
    age = F.floor((F.unix_micros(F.lit(as_of)) - F.unix_micros("modified_time")) / F.lit(86_400_000_000))
    return files.select("endpoint_id", "path", "size", "modified_time", age.cast("int").alias("age_days"))


def orphan_sidecars(state: DataFrame) -> DataFrame:
    """Checksum sidecars ``.x.crc`` whose data file ``x`` is no longer stored."""
    files = state.where(~F.col("is_dir"))
    cars = files.where(F.regexp_like("name", F.lit(r"(?s)^\..+\.crc$"))).select(
        "endpoint_id", "path",
        F.concat(folder_of("path"), F.lit("/"), F.regexp_extract("name", r"(?s)^\.(.+)\.crc$", 1)).alias("data_path"),
    )
    data = files.select("endpoint_id", F.col("path").alias("data_path"))
    return cars.join(data, ["endpoint_id", "data_path"], "left_anti").select("endpoint_id", "path", "data_path")


def archive_manifest(state: DataFrame, before: datetime) -> DataFrame:
    """Move requests that put stale files into an ``archive`` folder beside them."""
    files = state.where(~F.col("is_dir") & (F.col("modified_time") < F.lit(before)))
    folder = folder_of("path")
    files = files.where(
        (base_name(folder) != "archive") & ~F.col("name").startswith("_") & ~F.col("name").startswith(".")
    )
    return files.select(
        "endpoint_id", F.col("path").alias("src"),
        F.concat(folder, F.lit("/archive/"), base_name("path")).alias("dest"), "size",
    )


def audit_sample(state: DataFrame, per_mille: int = 10) -> DataFrame:
    """A reproducible sample of files chosen by a hash of the canonical path.

    A file is picked when the first 32 bits of SHA-256 of its path fall below
    ``per_mille / 1000`` of 2^32, so the sample does not depend on partitioning.
    """
    threshold = (2**32 * per_mille + 999) // 1000
    head = F.conv(F.substring(F.sha2(F.col("path"), 256), 1, 8), 16, 10).cast("bigint")
    return (
        state.where(~F.col("is_dir") & (head < F.lit(threshold)))
        .select("endpoint_id", "path", "size", "modified_time")
    )


def distinct_paths_estimate(file_entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    return file_entries.groupBy("endpoint_id").agg(
        F.approx_count_distinct(canonical_path("path"), rsd).cast("bigint").alias("paths_est"),
        F.count(F.lit(1)).alias("rows"),
    )


def size_quantiles(state: DataFrame, endpoints: DataFrame, accuracy: int = 10_000) -> DataFrame:
    eps = bounded_broadcast(endpoints.select("endpoint_id", "kind"))
    files = state.where(~F.col("is_dir") & F.col("size").isNotNull()).join(eps, "endpoint_id")
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return files.groupBy("kind").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "kind", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def listing_entries(file_entries: DataFrame) -> DataFrame:
    """Distinct entries of each listing, keyed by canonical path, with the listing's folder."""
    c = canonical_path("path")
    rows = file_entries.select("listing_id", "endpoint_id", "listed_at", c.alias("path"), "size", "modified_time")
    rows = rows.groupBy("listing_id", "endpoint_id", "listed_at", "path").agg(
        F.max(F.struct("size", "modified_time")).alias("v")
    )
    return rows.select(
        "listing_id", "endpoint_id", "listed_at", "path", folder_of("path").alias("folder"),
        F.col("v.size").alias("size"), F.col("v.modified_time").alias("modified_time"),
    )


def listings(entries: DataFrame) -> DataFrame:
    """One row per listing with the listing that came before and after it in its folder."""
    heads = entries.groupBy("listing_id").agg(
        F.first("endpoint_id").alias("endpoint_id"),
        F.first("folder").alias("folder"),
        F.max("listed_at").alias("listed_at"),
    )
    w = Window.partitionBy("endpoint_id", "folder").orderBy("listed_at", "listing_id")
    return heads.select(
        "*",
        F.lag("listing_id").over(w).alias("prev_listing_id"),
        F.lead("listing_id").over(w).alias("next_listing_id"),
        F.lead("listed_at").over(w).alias("next_listed_at"),
    )


def listing_diff(file_entries: DataFrame) -> DataFrame:
    """Added, removed, changed and unchanged entries of each listing against its predecessor."""
    entries = listing_entries(file_entries)
    pairs = listings(entries).where(F.col("prev_listing_id").isNotNull()).select(
        "listing_id", "prev_listing_id", "endpoint_id", "folder"
    )
    now = entries.select("listing_id", "path", "size", "modified_time")
    before = entries.select(
        F.col("listing_id").alias("prev_listing_id"), "path",
        F.col("size").alias("b_size"), F.col("modified_time").alias("b_mtime"),
    ).join(pairs.select("listing_id", "prev_listing_id"), "prev_listing_id")
    same = F.col("size").eqNullSafe(F.col("b_size")) & F.col("modified_time").eqNullSafe(F.col("b_mtime"))
    marked = (
        now.withColumn("__n", F.lit(True))
        .join(before.drop("prev_listing_id").withColumn("__b", F.lit(True)), ["listing_id", "path"], "full_outer")
    )
    side = (
        F.when(F.col("__b").isNull(), "added")
        .when(F.col("__n").isNull(), "removed")
        .when(same, "unchanged")
        .otherwise("changed")
    )
    counts = marked.groupBy("listing_id").agg(
        *[F.count(F.when(side == s, 1)).alias(s) for s in ("added", "removed", "changed", "unchanged")]
    )
    return pairs.join(counts, "listing_id", "left").select(
        "listing_id", "prev_listing_id", "endpoint_id", "folder",
        *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in ("added", "removed", "changed", "unchanged")],
    )


# --- jobs over a folder of exchange tables ------------------------------------------------------

ARCHIVE_BEFORE = datetime(2026, 4, 1, tzinfo=timezone.utc)
STALE_AS_OF = datetime(2026, 7, 1, tzinfo=timezone.utc)


def _state(spark: SparkSession, tables: str) -> DataFrame:
    return latest_state(table(spark, tables, "file_entries"))


def latest_state_job(spark, tables):
    """Latest known state of every stored file and folder, one row per endpoint and canonical path."""
    return _state(spark, tables)


def usage_by_folder_job(spark, tables):
    """Files, bytes, zero-byte files and newest change per folder, from the latest state."""
    return usage_by_folder(_state(spark, tables))


def usage_rollup_job(spark, tables):
    """Stored files and bytes by store kind, endpoint and top-level folder, with subtotals and a total."""
    return usage_rollup(_state(spark, tables), table(spark, tables, "endpoints"))


def size_histogram_job(spark, tables):
    """Stored files and bytes in power-of-two size buckets."""
    return size_histogram(_state(spark, tables))


def largest_files_job(spark, tables):
    """The ten largest stored files of every endpoint."""
    return largest_files(_state(spark, tables))


def unscannable_job(spark, tables):
    """Stored entries whose names Spark's file readers would skip or read as a pattern."""
    return unscannable(_state(spark, tables))


def folder_tree_job(spark, tables):
    """Files and bytes below every folder level of every store, from the root down."""
    return folder_tree(_state(spark, tables), table(spark, tables, "endpoints"))


def stale_files_job(spark, tables):
    """Files unchanged for 90 days before the reporting date, as archive candidates."""
    return stale(_state(spark, tables), STALE_AS_OF)


def orphan_sidecars_job(spark, tables):
    """Checksum sidecars whose data file is gone."""
    return orphan_sidecars(_state(spark, tables))


def archive_manifest_job(spark, tables):
    """Move requests that put stale files into an archive folder beside them."""
    return archive_manifest(_state(spark, tables), ARCHIVE_BEFORE)


def audit_sample_job(spark, tables):
    """A reproducible one-percent sample of stored files for spot checks."""
    return audit_sample(_state(spark, tables))


def distinct_paths_job(spark, tables):
    """Estimated distinct paths and exact rows per endpoint over all listings."""
    return distinct_paths_estimate(table(spark, tables, "file_entries"))


def size_quantiles_job(spark, tables):
    """Median and tail file sizes per store kind, within one percent of rank."""
    return size_quantiles(_state(spark, tables), table(spark, tables, "endpoints"))


def listing_diff_job(spark, tables):
    """Added, removed, changed and unchanged entries of each listing against the previous one."""
    return listing_diff(table(spark, tables, "file_entries"))

"""A file catalogue maintained from listings: inserts, updates and deletions.

Applying listings in time order to a catalogue gives, for every entry, its
first and last sighting and the size at the last one; an entry is deleted
when a later listing of its folder no longer shows it, at the time of the
first such listing. Both facts can be kept as mergeable summaries:

* ``sightings``: per (endpoint, path) the least ``listed_at`` and the greatest
  ``(listed_at, listing_id, size)``;
* ``listings``: one row per listing with its folder and time.

Merging new listings into these two tables takes minima, maxima and distinct
rows, so re-applying a listing changes nothing and late listings land in
their right place. The catalogue is derived from them: a window over the
listings of each folder (not over entries) finds the listing that follows an
entry's last sighting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.catalog import table
from ferry.functions.paths import canonical_path, folder_of
from ferry.operators.tables import read_current, write_snapshot
from ferry.session import scratch_dir


def sightings(file_entries: DataFrame) -> DataFrame:
    rows = file_entries.select("endpoint_id", canonical_path("path").alias("path"), "listed_at", "listing_id", "size")
    return rows.groupBy("endpoint_id", "path").agg(
        F.min("listed_at").alias("first_seen"),
        F.max(F.struct("listed_at", "listing_id", "size")).alias("last"),
    )


def listing_index(file_entries: DataFrame) -> DataFrame:
    rows = file_entries.select(
        "listing_id", "endpoint_id", "listed_at", folder_of(canonical_path("path")).alias("folder")
    )
    return rows.groupBy("listing_id").agg(
        F.first("endpoint_id").alias("endpoint_id"), F.max("listed_at").alias("listed_at"),
        F.min("folder").alias("folder"),
    )


def _merge_sightings(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).groupBy("endpoint_id", "path").agg(
        F.min("first_seen").alias("first_seen"), F.max("last").alias("last")
    )


def _merge_listings(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).groupBy("listing_id").agg(
        F.first("endpoint_id").alias("endpoint_id"), F.max("listed_at").alias("listed_at"),
        F.min("folder").alias("folder"),
    )


def catalogue(seen: DataFrame, index: DataFrame) -> DataFrame:
    """The catalogue view: one row per entry with its deletion, if any."""
    w = Window.partitionBy("endpoint_id", "folder").orderBy("listed_at", "listing_id")
    nxt = index.select(
        "listing_id", F.lead("listing_id").over(w).alias("next_id"), F.lead("listed_at").over(w).alias("next_at")
    )
    entries = seen.select(
        "endpoint_id", "path", "first_seen",
        F.col("last.listed_at").alias("last_seen"), F.col("last.size").alias("size"),
        F.col("last.listing_id").alias("listing_id"),
    )
    out = entries.join(nxt, "listing_id", "left")
    return out.select(
        "endpoint_id", "path", "first_seen", "last_seen", "size",
        F.col("next_id").isNotNull().alias("deleted"), F.col("next_at").alias("deleted_at"),
    )


def merge_catalogue(spark: SparkSession, table_path: str, file_entries: DataFrame) -> DataFrame:
    """Merge listing rows into the catalogue kept under ``table_path``; returns the catalogue."""
    s_path, l_path = f"{table_path.rstrip('/')}/sightings", f"{table_path.rstrip('/')}/listings"
    new_s, new_l = sightings(file_entries), listing_index(file_entries)
    old_s, old_l = read_current(spark, s_path), read_current(spark, l_path)
    seen = write_snapshot(spark, s_path, new_s if old_s is None else _merge_sightings(old_s, new_s))
    index = write_snapshot(spark, l_path, new_l if old_l is None else _merge_listings(old_l, new_l))
    return catalogue(seen, index)


def catalogue_merge_job(spark: SparkSession, tables: str) -> DataFrame:
    return merge_catalogue(spark, scratch_dir(spark, "catalogue"), table(spark, tables, "file_entries"))

"""How many files and bytes every endpoint held at the end of each day.

A listing shows the whole content of one folder, which stands until the next
listing of that folder. So each listing is first summed up to one row, adds its
files and bytes on its own day and takes them away on the day of the next one.
Only these sums are ordered and added up over time, never single files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.catalog import table
from ferry.functions.paths import canonical_path, folder_of
from ferry.plans.inventory_sql import CANON, FOLDER

DAY_MICROS = 86_400_000_000


def _utc_day(ts: str) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / DAY_MICROS).cast("int"))


def daily_growth(file_entries: DataFrame) -> DataFrame:
    """``endpoint_id, day, files, bytes`` at the end of every UTC day, from an endpoint's first listing on.

    Days without listings are included, up to the last listing of any endpoint. Repeated
    listings count once; unknown sizes add no bytes; an endpoint with no files left gives zeros.
    """
    entries = file_entries.groupBy("listing_id", canonical_path("path").alias("path")).agg(
        F.first("endpoint_id").alias("endpoint_id"), F.max("listed_at").alias("listed_at"),
        F.max(F.struct("size", "is_dir")).alias("e"))
    held = F.when(~F.col("e.is_dir"), F.coalesce("e.size", F.lit(0)))
    listings = entries.groupBy("listing_id").agg(
        F.first("endpoint_id").alias("endpoint_id"), F.max("listed_at").alias("listed_at"),
        F.min(folder_of("path")).alias("folder"), F.count(held).alias("files"),
        F.coalesce(F.sum(held), F.lit(0)).alias("bytes"))
    in_time = Window.partitionBy("endpoint_id", "folder").orderBy("listed_at", "listing_id")
    listings = listings.withColumn("replaced_at", F.lead("listed_at").over(in_time))
    changes = listings.select("endpoint_id", F.explode(F.array(
        F.struct(_utc_day("listed_at").alias("day"), "files", "bytes"),
        F.struct(_utc_day("replaced_at").alias("day"), (-F.col("files")).alias("files"), (-F.col("bytes")).alias("bytes")),
    )).alias("c")).where("c.day IS NOT NULL")
    daily = changes.groupBy("endpoint_id", "c.day").agg(F.sum("c.files").alias("files"), F.sum("c.bytes").alias("bytes"))

    last_day = file_entries.agg(_utc_day(F.max("listed_at")).alias("day")).first().day
    so_far = Window.partitionBy("endpoint_id").orderBy("day")
    totals = daily.select(
        "endpoint_id", "day", F.sum("files").over(so_far).alias("files"), F.sum("bytes").over(so_far).alias("bytes"),
        F.coalesce(F.date_sub(F.lead("day").over(so_far), 1), F.lit(last_day).cast("date")).alias("until"))
    return totals.select("endpoint_id", F.explode(F.sequence("day", "until")).alias("day"), "files", "bytes")


# The content of a folder at the end of a day is that of its last listing before midnight.
DAILY_GROWTH_SQL = f"""
WITH e AS (SELECT endpoint_id, {CANON.format(p='path')} AS path, listing_id, max(listed_at) AS listed_at,
                  arg_max(is_dir, coalesce(size, -1)) AS is_dir, coalesce(max(size), 0) AS size
           FROM file_entries GROUP BY ALL),
l AS (SELECT listing_id, any_value(endpoint_id) AS endpoint_id, max(listed_at) AS listed_at,
             min({FOLDER.format(p='path')}) AS folder, count(*) FILTER (WHERE NOT is_dir) AS files,
             coalesce(sum(size) FILTER (WHERE NOT is_dir), 0) AS bytes FROM e GROUP BY listing_id),
d AS (SELECT endpoint_id, unnest(generate_series(min(listed_at)::DATE, (SELECT max(listed_at)::DATE FROM l),
                                                 INTERVAL 1 DAY))::DATE AS day FROM l GROUP BY endpoint_id),
f AS (SELECT d.endpoint_id, d.day, l.folder, arg_max(l.files, (l.listed_at, l.listing_id)) AS files,
             arg_max(l.bytes, (l.listed_at, l.listing_id)) AS bytes
      FROM d JOIN l ON l.endpoint_id = d.endpoint_id AND l.listed_at::DATE <= d.day GROUP BY ALL)
SELECT endpoint_id, day, sum(files)::BIGINT AS files, sum(bytes)::BIGINT AS bytes FROM f GROUP BY endpoint_id, day
"""


def daily_growth_job(spark: SparkSession, tables: str) -> DataFrame:
    """Files and bytes held per endpoint at the end of every day, for capacity planning."""
    return daily_growth(table(spark, tables, "file_entries"))

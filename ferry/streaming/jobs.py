"""Structured Streaming jobs that keep exchange tables current.

Every job reads a stream of rows (listing rows, attempt log rows or landed files). Spark's
streaming state holds the current row of every key, so late and repeated rows need no second look
at what came before. With each batch, the rows that changed are written whole to a
Parquet table, in a folder of the batch's number; ``current`` reads the newest row of every key.

A stopped job restarts from its checkpoint. A batch that runs again finds the same state
and writes the same folder again, so nothing counts twice. Large states belong on disk: set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.

``run`` starts a job with an ``availableNow`` trigger, waits for it to drain
what has arrived and returns; a long-running deployment passes a
``processingTime`` trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferry.operators import fsio
from ferry.operators.tables import latest_by_key
from ferry.plans.common import normalized_status
from ferry.plans.inventory import latest_state
from ferry.plans.remote import regular_files
from ferry.plans.segments import MEMBERSHIP_KEYS, MEMBERSHIP_ORDER, candidates
from ferry.plans.transfers import utc_hour
from ferry.sources.landed import bad_records, good_records, tokens, typed_records

PATH = ["endpoint_id", "path"]
HOUR = ["hour", "status"]


def run(stream: DataFrame, each_batch, checkpoint: str, output_mode: str = "append",
        trigger: dict | None = None) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode(output_mode).foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if not trigger:
        query.awaitTermination()
    return query


def write_batch(rows: DataFrame, folder: str, batch: int) -> None:
    rows.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={batch}")


def keep_current(rows: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the changed rows of a streaming aggregation to the table with every batch."""
    return run(rows, lambda changed, batch: write_batch(changed, table_path, batch), checkpoint, "update", trigger)


def current(spark: SparkSession, table_path: str, keys: list[str]) -> DataFrame:
    """The newest row of every key."""
    rows = spark.read.parquet(table_path)
    rest = [c for c in rows.columns if c not in (*keys, "batch")]
    newest = F.max_by(F.struct(*rest), "batch").alias("newest")
    return rows.groupBy(*keys).agg(newest).select(*keys, "newest.*")


def inventory_latest(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the latest state per (endpoint, canonical path) from a stream of listing rows; keys are ``PATH``."""
    return keep_current(latest_state(stream), table_path, checkpoint, trigger)


def remote_tracking(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep first and last sighting, current size and number of versions of every remote file; keys are ``PATH``."""
    files = regular_files(stream).groupBy(*PATH).agg(
        F.min("listed_at").alias("first_seen"),
        F.max(F.struct("listed_at", "listing_id", "size", "st_mtime")).alias("last"),
        F.size(F.collect_set(F.struct("size", "st_mtime"))).cast("bigint").alias("versions"),
    ).select(*PATH, "first_seen", F.col("last.listed_at").alias("last_seen"), "last.size", "last.st_mtime", "versions")
    return keep_current(files, table_path, checkpoint, trigger)


def status_counts(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep attempts and bytes per (UTC hour of start, normalized status); keys are ``HOUR``.

    Repeated log rows of an attempt count once, and rows count however late they arrive.
    """
    attempts = stream.dropDuplicates(["request_id", "attempt"]).select(
        utc_hour("started_at").alias("hour"), F.coalesce(normalized_status(), F.lit("interrupted")).alias("status"), "bytes")
    totals = attempts.groupBy(*HOUR).agg(
        F.count(F.lit(1)).alias("attempts"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"))
    return keep_current(totals, table_path, checkpoint, trigger)


def landed_ingest(stream: DataFrame, table_path: str, records_path: str, quarantine_path: str, checkpoint: str,
                  trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Parse landed files as they arrive and keep the latest good record per ``MEMBERSHIP_KEYS``.

    A first stream writes good records to ``records_path`` and bad ones to the quarantine, in a folder of the
    batch's number; a second one follows the good records and keeps the membership table. After a stop, records may be
    written again. The second stream takes the latest ones, so that changes nothing.
    """
    spark = stream.sparkSession
    fs, folder = fsio.resolve(records_path)
    fs.create_dir(folder, recursive=True)

    def parse(batch: DataFrame, number: int) -> None:
        records = typed_records(tokens(spark, batch)).persist()
        try:
            write_batch(bad_records(records), quarantine_path, number)
            # Never overwritten: the second stream may be about to read these files.
            candidates(good_records(records), batch).write.mode("append").parquet(records_path)
        finally:
            records.unpersist()

    parsing = run(stream, parse, f"{checkpoint}/parsing", trigger=trigger)
    no_files = spark.createDataFrame([], stream.schema)
    schema = candidates(good_records(typed_records(tokens(spark, no_files, 1))), no_files).schema
    records = spark.readStream.schema(schema).parquet(records_path)
    members = latest_by_key(records, MEMBERSHIP_KEYS, MEMBERSHIP_ORDER)
    return parsing, keep_current(members, table_path, f"{checkpoint}/members", trigger)


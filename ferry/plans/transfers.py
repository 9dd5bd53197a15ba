"""Transfer outcomes from the attempt log.

Workers log one row per attempt; rows repeat and arrive late. Everything here
starts from ``attempts`` (one row per request and attempt) and
``latest_status`` (one outcome per request). Per-request facts come from hash
aggregations with partial, map-side steps, so a request or worker with many
attempts never needs all of them in one place before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.catalog import table
from ferry.functions.paths import collapse_slashes
from ferry.plans.common import normalized_status
from ferry.plans.manifest import distinct_requests, validate_requests
from ferry.session import checkpoint_root

OUTCOMES = ("pending", "interrupted", "ok", "already_done", "missing", "failed")
HOUR_MICROS = 3_600_000_000


def attempts(transfer_log: DataFrame) -> DataFrame:
    """One row per ``(request_id, attempt)``; repeated rows are exact copies."""
    return transfer_log.dropDuplicates(["request_id", "attempt"]).withColumn("norm", normalized_status())


def utc_hour(ts: str) -> F.Column:
    """Truncate a timestamp to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / HOUR_MICROS) * HOUR_MICROS)


def seconds_between(start: str, end: str) -> F.Column:
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(1_000_000.0)


def latest_status(requests: DataFrame, transfer_log: DataFrame) -> DataFrame:
    """Current outcome of every request: pending, interrupted, or its last attempt's status."""
    last = (
        attempts(transfer_log)
        .groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max(F.struct("attempt", "norm", "bytes", "finished_at")).alias("last"),
        )
    )
    reqs = distinct_requests(requests)
    status = (
        F.when(F.col("n").isNull(), F.lit("pending"))
        .when(F.col("last.norm").isNull(), F.lit("interrupted"))
        .otherwise(F.col("last.norm"))
    )
    return reqs.join(last, "request_id", "left").select(
        "request_id", "kind",
        F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("attempts"),
        status.alias("status"),
        F.col("last.bytes").alias("bytes"),
        F.col("last.finished_at").alias("finished_at"),
        "batch_id", "endpoint_id", "src", "dest", "submitted_at",
    )


def batch_summary(status: DataFrame) -> DataFrame:
    counts = [F.count(F.when(F.col("status") == s, 1)).alias(s) for s in OUTCOMES]
    return status.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("requests"),
        *counts,
        F.coalesce(F.sum(F.when(F.col("status") == "ok", F.col("bytes"))), F.lit(0)).cast("bigint").alias("bytes_ok"),
        F.min("submitted_at").alias("submitted"),
        F.max("finished_at").alias("finished"),
    )


def retry_queue(requests: DataFrame, transfer_log: DataFrame) -> DataFrame:
    """Requests to run again: unfinished or failed, and still valid as written."""
    status = latest_status(requests, transfer_log).select("request_id", "status", "attempts")
    valid = validate_requests(requests).where("valid")
    return (
        valid.join(status, "request_id")
        .where(F.col("status").isin("pending", "interrupted", "failed"))
        .select("request_id", "batch_id", "kind", "endpoint_id", "src", "dest",
                (F.col("attempts") + 1).cast("int").alias("next_attempt"))
    )


def throughput_hourly(requests: DataFrame, transfer_log: DataFrame) -> DataFrame:
    reqs = distinct_requests(requests).select("request_id", "endpoint_id")
    rows = attempts(transfer_log).join(reqs, "request_id", "left")
    ok = F.col("norm") == "ok"
    return rows.groupBy("endpoint_id", utc_hour("started_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(ok, 1)).alias("ok_attempts"),
        F.coalesce(F.sum(F.when(ok, F.col("bytes"))), F.lit(0)).cast("bigint").alias("bytes"),
        F.sum(F.when(F.col("finished_at").isNotNull(), seconds_between("started_at", "finished_at"))).alias("busy_seconds"),
    )


# Causes of failed attempts: (class, lower-case fragments), first match wins.
ERROR_CLASSES = [
    ("not_found", ["filenotfound", "no such file"]),
    ("permission", ["permission denied"]),
    ("auth", ["authentication"]),
    ("network", ["connection reset", "socketexception"]),
    ("timeout", ["timeout"]),
    ("quota", ["quota"]),
    ("dest_exists", ["destination exists"]),
    ("invalid_request", ["invalid manifest"]),
]


def error_class(error: str = "error") -> F.Column:
    text = F.lower(F.col(error))
    expr = F.when(F.col(error).isNull(), F.lit("unknown"))
    for name, fragments in ERROR_CLASSES:
        cond = None
        for frag in fragments:
            hit = F.instr(text, frag) > 0
            cond = hit if cond is None else cond | hit
        expr = expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("other"))


def error_classes(requests: DataFrame, transfer_log: DataFrame) -> DataFrame:
    reqs = distinct_requests(requests).select("request_id", "kind")
    failed = attempts(transfer_log).where(F.col("norm").isin("failed", "missing"))
    return (
        failed.join(reqs, "request_id", "left")
        .groupBy("kind", error_class().alias("class"))
        .agg(F.count(F.lit(1)).alias("attempts"), F.countDistinct("request_id").alias("requests"))
    )


def duration_quantiles(requests: DataFrame, transfer_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    reqs = distinct_requests(requests).select("request_id", "kind", "endpoint_id")
    done = attempts(transfer_log).where((F.col("norm") == "ok") & F.col("finished_at").isNotNull())
    rows = done.join(reqs, "request_id", "left").withColumn("d", seconds_between("started_at", "finished_at"))
    q = F.percentile_approx("d", [0.5, 0.95, 0.99], accuracy)
    return rows.groupBy("kind", "endpoint_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "kind", "endpoint_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def worker_sessions(transfer_log: DataFrame, gap_minutes: int = 10, partitions: int | None = None) -> DataFrame:
    """Busy sessions per worker, split where the worker idled longer than ``gap_minutes``.

    A session starts when an attempt begins more than the gap after the latest
    end of all earlier attempts of that worker (ends overlap, so the running
    maximum matters, not the previous row).

    The scan is spread even when one worker holds most attempts: a range sort
    cuts every worker's attempts into chunks on many tasks; windows run per
    chunk, and two small per-chunk summaries carry the running maximum end and
    the session count across chunk boundaries. The chunked rows are
    checkpointed once, so both summaries see the same chunks.
    """
    rows = attempts(transfer_log).withColumn("end", F.coalesce("finished_at", "started_at"))
    order = ["started_at", "request_id", "attempt"]
    spark = transfer_log.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    chunked = rows.repartitionByRange(n, "worker", *order).withColumn("chunk", F.spark_partition_id())
    in_chunk = Window.partitionBy("worker", "chunk").orderBy(*order)
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    chunked = chunked.withColumn("local_prev_end", F.max("end").over(before))
    checkpoint_root(spark)
    chunked = chunked.checkpoint()

    # Latest end of all earlier chunks of the same worker.
    ends = chunked.groupBy("worker", "chunk").agg(F.max("end").alias("chunk_end"))
    by_chunk = Window.partitionBy("worker").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("carry_end", F.max("chunk_end").over(by_chunk)).drop("chunk_end")
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    flagged = chunked.join(ends, ["worker", "chunk"]).withColumn(
        "prev_end", F.greatest("local_prev_end", "carry_end")
    ).withColumn(
        "new", F.when(F.col("prev_end").isNull() | (F.col("started_at") > F.col("prev_end") + gap), 1).otherwise(0)
    )
    # Sessions started in earlier chunks of the same worker.
    starts = flagged.groupBy("worker", "chunk").agg(F.sum("new").alias("chunk_new"))
    starts = starts.withColumn("offset", F.coalesce(F.sum("chunk_new").over(by_chunk), F.lit(0))).drop("chunk_new")
    numbered = flagged.join(starts, ["worker", "chunk"]).withColumn(
        "session_no", F.col("offset") + F.sum("new").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("worker", F.col("session_no").cast("int").alias("session_no")).agg(
        F.min("started_at").alias("started"),
        F.max("end").alias("ended"),
        F.count(F.lit(1)).alias("attempts"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def _succeeded(status: DataFrame, kind: str) -> DataFrame:
    return status.where((F.col("kind") == kind) & F.col("status").isin("ok", "already_done"))


def nearest_listing(done: DataFrame, listed: DataFrame, keys: list[str], later: bool = False) -> DataFrame:
    """The last listing up to each request's ``finished_at``, or with ``later`` the first one from then on.

    Requests and listings of a path are merged in time order, so a path with many
    of both costs their sum, not their product. Returns request_id, listed_at and
    size; requests without such a listing are left out. Of listings at the same
    time, the one nearer by ``listing_id`` counts.
    """
    pick = F.min if later else F.max
    listings = listed.dropna(subset=[*keys, "listed_at"]).groupBy(*keys, "listed_at").agg(
        pick(F.struct("listing_id", "size")).alias("best")
    ).select(*keys, F.col("listed_at").alias("at"), F.struct("listed_at", "best.size").alias("listing"))
    ends = done.dropna(subset=[*keys, "finished_at"]).select(*keys, F.col("finished_at").alias("at"), "request_id")
    in_time = Window.partitionBy(*keys).orderBy(
        F.col("at").desc() if later else F.col("at"), F.col("listing").isNull()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = listings.unionByName(ends, allowMissingColumns=True)
    found = merged.withColumn("listing", F.last("listing", ignorenulls=True).over(in_time))
    return found.where("request_id IS NOT NULL AND listing IS NOT NULL").select("request_id", "listing.*")


def fetch_reconcile(requests: DataFrame, transfer_log: DataFrame, remote_entries: DataFrame,
                    landed_files: DataFrame) -> DataFrame:
    """Each finished download against the listing before it and the files that landed."""
    done = _succeeded(latest_status(requests, transfer_log), "fetch").select(
        "request_id", "endpoint_id", "src", "bytes", "finished_at"
    )
    listed = remote_entries.select("endpoint_id", F.col("path").alias("src"), "listed_at", "listing_id", "size")
    seen = nearest_listing(done, listed, ["endpoint_id", "src"]).select("request_id", F.col("size").alias("remote_size"))
    landed = landed_files.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("landed")
    )
    out = done.join(seen, "request_id", "left").join(landed, "request_id", "left")
    out = out.withColumn("landed", F.coalesce("landed", F.lit(0)).cast("bigint"))
    state = (
        F.when(F.col("remote_size").isNull(), "no_listing")
        .when(F.col("bytes").isNull() | (F.col("bytes") != F.col("remote_size")), "size_mismatch")
        .when(F.col("landed") == 0, "not_landed")
        .otherwise("confirmed")
    )
    return out.select("request_id", "endpoint_id", "src", "bytes", "remote_size", "landed", state.alias("state"))


def delivery_reconcile(requests: DataFrame, transfer_log: DataFrame, remote_entries: DataFrame) -> DataFrame:
    """Each finished upload against the first remote listing that saw it afterwards."""
    done = _succeeded(latest_status(requests, transfer_log), "deliver").select(
        "request_id", "endpoint_id", "dest", "bytes", "finished_at", collapse_slashes("dest").alias("key")
    )
    listed = remote_entries.select(
        "endpoint_id", collapse_slashes("path").alias("key"), "listed_at", "listing_id", "size"
    )
    seen = nearest_listing(done, listed, ["endpoint_id", "key"], later=True).select(
        "request_id", F.col("listed_at").alias("seen_at"), F.col("size").alias("remote_size")
    )
    out = done.join(seen, "request_id", "left")
    state = (
        F.when(F.col("seen_at").isNull(), "not_seen")
        .when(F.col("bytes").isNull() | (F.col("bytes") != F.col("remote_size")), "size_mismatch")
        .otherwise("confirmed")
    )
    return out.select("request_id", "endpoint_id", "dest", "bytes", "seen_at", "remote_size", state.alias("state"))


def endpoint_activity(endpoints: DataFrame, file_entries: DataFrame, remote_entries: DataFrame,
                      requests: DataFrame, transfer_log: DataFrame) -> DataFrame:
    from ferry.plans.inventory import latest_state

    store_listings = file_entries.groupBy("endpoint_id").agg(
        F.countDistinct("listing_id").alias("l1"), F.max("listed_at").alias("t1")
    )
    remote_listings = remote_entries.groupBy("endpoint_id").agg(
        F.countDistinct("listing_id").alias("l2"), F.max("listed_at").alias("t2")
    )
    store_files = latest_state(file_entries).where(~F.col("is_dir")).groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("e1")
    )
    remote_files = (
        remote_entries.where((F.col("st_mode").bitwiseAND(61440)) == 32768)
        .groupBy("endpoint_id").agg(F.countDistinct("path").alias("e2"))
    )
    status = latest_status(requests, transfer_log).where(F.col("endpoint_id").isNotNull())
    reqs = status.groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status").isin("ok", "already_done"), 1)).alias("ok"),
        F.count(F.when(F.col("status").isin("failed", "missing"), 1)).alias("failed"),
    )
    out = endpoints.select("endpoint_id", "kind")
    for part in (store_listings, remote_listings, store_files, remote_files, reqs):
        out = out.join(part, "endpoint_id", "left")
    zero = F.lit(0)
    return out.select(
        "endpoint_id", "kind",
        (F.coalesce("l1", zero) + F.coalesce("l2", zero)).cast("bigint").alias("listings"),
        F.greatest("t1", "t2").alias("last_listed"),
        (F.coalesce("e1", zero) + F.coalesce("e2", zero)).cast("bigint").alias("entries"),
        F.coalesce("requests", zero).cast("bigint").alias("requests"),
        F.coalesce("ok", zero).cast("bigint").alias("ok"),
        F.coalesce("failed", zero).cast("bigint").alias("failed"),
    )


def backlog(requests: DataFrame, transfer_log: DataFrame) -> DataFrame:
    """Requests still waiting (pending or interrupted) per kind and endpoint, with their age.

    Age is measured against the latest time the attempt log knows of, so the
    report reads the same whenever it is run on the same tables.
    """
    status = latest_status(requests, transfer_log)
    now = transfer_log.select(F.max("logged_at")).scalar()
    waiting = status.where(F.col("status").isin("pending", "interrupted"))
    return waiting.groupBy("kind", "endpoint_id").agg(
        F.count(F.lit(1)).alias("waiting"),
        F.count(F.when(F.col("status") == "interrupted", 1)).alias("interrupted"),
        F.min("submitted_at").alias("oldest_submitted"),
    ).withColumn(
        "oldest_age_hours",
        F.floor((F.unix_micros(now) - F.unix_micros("oldest_submitted")) / F.lit(HOUR_MICROS)).cast("bigint"),
    )


# --- jobs over a folder of exchange tables ------------------------------------------------------

def _rl(spark: SparkSession, tables: str):
    return table(spark, tables, "transfer_requests"), table(spark, tables, "transfer_log")


def latest_status_job(spark, tables):
    """Current outcome of every transfer request from its attempts."""
    return latest_status(*_rl(spark, tables)).select("request_id", "kind", "attempts", "status", "bytes", "finished_at")


def batch_summary_job(spark, tables):
    """Outcomes, bytes moved and time span of every submitted batch."""
    return batch_summary(latest_status(*_rl(spark, tables)))


def retry_queue_job(spark, tables):
    """Requests to run again (pending, interrupted or failed, still valid), written as a table."""
    from ferry.session import scratch_dir

    out = scratch_dir(spark, "retry-queue")
    retry_queue(*_rl(spark, tables)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def throughput_hourly_job(spark, tables):
    """Attempts, successes, bytes and busy time per endpoint and UTC hour."""
    return throughput_hourly(*_rl(spark, tables))


def error_classes_job(spark, tables):
    """Failed attempts classified by cause, per request kind."""
    return error_classes(*_rl(spark, tables))


def duration_quantiles_job(spark, tables):
    """Median, 95th and 99th percentile duration of successful transfers per kind and endpoint."""
    return duration_quantiles(*_rl(spark, tables))


def worker_sessions_job(spark, tables):
    """Busy sessions of every worker, split at idle gaps of more than ten minutes."""
    return worker_sessions(table(spark, tables, "transfer_log"))


def fetch_reconcile_job(spark, tables):
    """Each finished download checked against the listing before it and the files landed."""
    return fetch_reconcile(*_rl(spark, tables), table(spark, tables, "remote_entries"),
                           table(spark, tables, "landed_files").select("file_id", "request_id"))


def delivery_reconcile_job(spark, tables):
    """Each finished upload checked against the first remote listing after it."""
    return delivery_reconcile(*_rl(spark, tables), table(spark, tables, "remote_entries"))


def endpoint_activity_job(spark, tables):
    """Listings, stored entries and transfer outcomes per endpoint."""
    return endpoint_activity(
        table(spark, tables, "endpoints"), table(spark, tables, "file_entries"),
        table(spark, tables, "remote_entries"), *_rl(spark, tables),
    )


def backlog_job(spark, tables):
    """Waiting transfer requests per kind and endpoint, with the age of the oldest."""
    return backlog(*_rl(spark, tables))

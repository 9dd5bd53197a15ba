"""Move chains, catalogue merges, streams, redaction and the failure model."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ferry.plans import catalogue, manifest, secrets
from ferry.plans.inventory import latest_state


def requests(spark, rows):
    return spark.createDataFrame(
        [(rid, batch, "move", src, dest) for rid, batch, src, dest in rows],
        "request_id bigint, batch_id bigint, kind string, src string, dest string",
    )


def brute_chains(rows):
    """Reference ordering by exhaustive search over the small made-up manifests."""
    by_batch = {}
    for rid, batch, src, dest in rows:
        by_batch.setdefault(batch, []).append((rid, src, dest))
    out = {}
    for batch, reqs in by_batch.items():
        parent = {r[0]: r[0] for r in reqs}

        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a in reqs:
            for b in reqs:
                if a[0] != b[0] and a[2] == b[1]:
                    parent[find(a[0])] = find(b[0])
        groups = {}
        for r in reqs:
            groups.setdefault(find(r[0]), []).append(r)
        for members in groups.values():
            if len(members) < 2:
                continue
            chain = min(m[0] for m in members)
            left, order = list(members), []
            while left:
                ready = [m for m in left if not any(o[1] == m[2] and o[0] != m[0] for o in left)]
                if not ready:
                    break
                pick = min(ready)
                order.append(pick[0])
                left.remove(pick)
            cycle = bool(left)
            for m in members:
                out[m[0]] = (batch, chain, None if cycle else order.index(m[0]) + 1, cycle)
    return out


def test_move_chains_match_exhaustive_ordering(spark):
    # Made-up manifests: a chain, a fan-in, a cycle, an unrelated move and a cross-batch look-alike.
    rows = [
        (1, 1, "/a", "/b"), (2, 1, "/b", "/c"), (3, 1, "/c", "/d"),
        (4, 1, "/x", "/y"), (5, 1, "/y", "/x"),
        (6, 1, "/p", "/q"),
        (7, 2, "/b", "/z"), (8, 2, "/m", "/n"), (9, 2, "/n", "/o"), (10, 2, "/k", "/n2"), (11, 2, "/o", "/m2"),
    ]
    random.seed(7)
    for i in range(12, 60):
        a, b = random.randrange(8), random.randrange(8)
        if a != b:
            rows.append((i, 3, f"/r{a}", f"/r{b}"))
    got = {r.request_id: (r.batch_id, r.chain_id, r.run_order, r.cycle)
           for r in manifest.move_chains(spark, requests(spark, rows)).collect()}
    assert got == brute_chains(rows)


def test_catalogue_merge_in_parts_equals_once(spark, small, workdir):
    fe = spark.read.parquet(f"{small}/file_entries.parquet")
    once = catalogue.merge_catalogue(spark, f"{workdir}/once", fe).collect()
    late, early = fe.where(F.col("listing_id") % 2 == 0), fe.where(F.col("listing_id") % 2 == 1)
    catalogue.merge_catalogue(spark, f"{workdir}/parts", late)
    catalogue.merge_catalogue(spark, f"{workdir}/parts", early)
    again = catalogue.merge_catalogue(spark, f"{workdir}/parts", early).collect()
    assert sorted(once) == sorted(again)


def test_inventory_stream_restarts_without_change(spark, small, workdir):
    from ferry.streaming import jobs

    fe = spark.read.parquet(f"{small}/file_entries.parquet")
    src, out, cp = f"{workdir}/src", f"{workdir}/state", f"{workdir}/cp"
    halves = fe.randomSplit([0.5, 0.5], seed=3)
    halves[1].write.mode("append").parquet(src)
    stream = spark.readStream.schema(fe.schema).parquet(src)
    jobs.inventory_latest(stream, out, cp)
    halves[0].write.mode("append").parquet(src)
    jobs.inventory_latest(stream, out, cp)
    jobs.inventory_latest(stream, out, cp)
    assert sorted(jobs.current(spark, out, jobs.PATH).collect()) == sorted(latest_state(fe).collect())


def test_status_stream_counts_each_attempt_once(spark, small, workdir):
    from ferry.plans.common import normalized_status
    from ferry.plans.transfers import utc_hour
    from ferry.streaming import jobs

    log = spark.read.parquet(f"{small}/transfer_log.parquet")
    src, out, cp = f"{workdir}/src", f"{workdir}/counts", f"{workdir}/cp"
    log.write.mode("append").parquet(src)
    stream = spark.readStream.schema(log.schema).parquet(src)
    jobs.status_counts(stream, out, cp)
    log.limit(50).write.mode("append").parquet(src)
    jobs.status_counts(stream, out, cp)
    want = (
        log.dropDuplicates(["request_id", "attempt"])
        .groupBy(utc_hour("started_at").alias("hour"), F.coalesce(normalized_status(), F.lit("interrupted")).alias("status"))
        .agg(F.count(F.lit(1)).alias("attempts"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"))
    )
    assert sorted(jobs.current(spark, out, jobs.HOUR).collect()) == sorted(want.collect())


def test_redaction_removes_every_secret(spark, odd):
    log = spark.read.parquet(f"{odd}/transfer_log.parquet")
    sec = spark.read.parquet(f"{odd}/secrets.parquet")
    out = secrets.redact_log(spark, sec, log)
    values = [v for _s, _k, v in secrets.usable_secrets(spark, sec)]
    rows = out.collect()
    assert len(rows) == log.count()
    for r in rows:
        if r.error:
            assert not any(v in r.error for v in values)
    before = {(r.request_id, r.attempt, r.logged_at, r.error) for r in log.collect()}
    untouched = [r for r in rows if r.error is None or "[REDACTED]" not in r.error]
    assert all((r.request_id, r.attempt, r.logged_at, r.error) in before for r in untouched)


def test_failure_model_beats_chance_on_held_out_requests(spark, data_dir):
    from ferry.plans.failure_model import train

    tables = f"{data_dir}/sf0.01"
    _model, auc, _rows = train(spark.read.parquet(f"{tables}/transfer_requests.parquet"),
                               spark.read.parquet(f"{tables}/transfer_log.parquet"))
    assert auc > 0.55


def test_worker_sessions_split_a_hot_worker_over_many_chunks(spark):
    from datetime import datetime, timedelta, timezone

    from ferry.plans.transfers import worker_sessions

    random.seed(11)
    t0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows, rid = [], 0
    for worker, n in (("hot", 3000), ("w2", 40), ("w3", 5)):
        t = t0
        for _ in range(n):
            rid += 1
            t = t + timedelta(seconds=random.choice([5, 30, 200, 700, 1500]))
            dur = random.choice([None, 10, 400, 2000])
            end = None if dur is None else t + timedelta(seconds=dur)
            rows.append((rid, 1, worker, t, end, "ok", 10, None, t))
    log = spark.createDataFrame(
        rows, "request_id bigint, attempt int, worker string, started_at timestamp, finished_at timestamp, "
              "status string, bytes bigint, error string, logged_at timestamp")
    got = {(r.worker, r.session_no): (r.started, r.ended, r.attempts) for r in
           worker_sessions(log, partitions=16).collect()}

    want = {}
    for worker in ("hot", "w2", "w3"):
        mine = sorted((r for r in rows if r[2] == worker), key=lambda r: (r[3], r[0], r[1]))
        best_end, session = None, 0
        for r in mine:
            end = r[4] or r[3]
            if best_end is None or r[3] > best_end + timedelta(minutes=10):
                session += 1
                want[(worker, session)] = [r[3], end, 0]
            cur = want[(worker, session)]
            cur[1] = max(cur[1], end)
            cur[2] += 1
            best_end = end if best_end is None else max(best_end, end)
    naive = {k: (v[0].replace(tzinfo=None), v[1].replace(tzinfo=None), v[2]) for k, v in want.items()}
    assert len({k[1] for k in got if k[0] == "hot"}) > 100
    assert got == naive


def test_a_batch_written_again_counts_once(spark, workdir):
    from ferry.streaming import jobs

    first = spark.createDataFrame([("a", 1), ("b", 5)], "k string, n int")
    for rows, batch in ((first, 0), (first, 0), (first.where("k = 'a'").withColumn("n", F.lit(None).cast("int")), 10)):
        jobs.write_batch(rows, workdir, batch)
    assert sorted(tuple(r) for r in jobs.current(spark, workdir, ["k"]).collect()) == [("a", None), ("b", 5)]


def test_later_requests_are_scored_by_what_came_before(spark, data_dir, workdir):
    from datetime import datetime, timezone

    from ferry.plans.failure_model import score_later_requests
    from ferry.plans.transfers import latest_status

    cutoff = datetime(2026, 5, 1, tzinfo=timezone.utc)
    requests, log = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("transfer_requests", "transfer_log"))
    scored = score_later_requests(requests, log, cutoff, f"{workdir}/history")
    want = latest_status(requests, log).where("status NOT IN ('pending', 'interrupted')").where(F.col("submitted_at") >= F.lit(cutoff))
    assert {(r.request_id, r.failed) for r in scored.collect()} == {
        (r.request_id, r.status in ("failed", "missing")) for r in want.select("request_id", "status").collect()}
    assert scored.where("risk IS NULL OR risk < 0 OR risk > 1").count() == 0

    nothing = score_later_requests(requests.limit(50), log.limit(0), cutoff, f"{workdir}/history")
    assert nothing.count() == 0
    first, second = spark.read.parquet(f"{workdir}/history").orderBy("measured_at").collect()
    assert first.auc > 0.5 and first.held_out == scored.count() and second.auc is None

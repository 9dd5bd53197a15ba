"""Manifest checks, transfer outcomes and remote-listing reports stated as SQL
over the raw tables (DuckDB dialect), independently of the DataFrame code."""

REQS = "(SELECT DISTINCT ON (request_id) * FROM transfer_requests)"
ATTEMPTS = (
    "(SELECT *, lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS norm "
    "FROM (SELECT DISTINCT ON (request_id, attempt) * FROM transfer_log))"
)
ROOT = "({p} = '/' OR regexp_matches({p}, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/?$'))"
PADDED = "regexp_matches({p}, '^\\s|\\s$')"

VALIDATION_CTE = f"""
r AS {REQS},
v AS (
  SELECT r.*,
    CASE
      WHEN src IS NULL THEN 'null_src'
      WHEN regexp_matches(src, '^\\s*$') THEN 'blank_src'
      WHEN {PADDED.format(p='src')} OR coalesce({PADDED.format(p='dest')}, false) THEN 'padded_path'
      WHEN {ROOT.format(p='src')} OR coalesce({ROOT.format(p='dest')}, false) THEN 'root_path'
      WHEN kind IN ('move', 'fetch', 'deliver') AND (dest IS NULL OR dest = '') THEN 'missing_dest'
      WHEN src = dest THEN 'same_path'
      WHEN dest IS NOT NULL AND EXISTS (SELECT 1 FROM r o WHERE o.batch_id = r.batch_id AND o.dest = r.dest
                                        AND o.request_id <> r.request_id) THEN 'repeated_dest'
      WHEN EXISTS (SELECT 1 FROM r o WHERE o.batch_id = r.batch_id AND o.request_id <> r.request_id
                   AND (o.dest = r.src OR o.src = r.dest)) THEN 'chained'
      WHEN kind IN ('fetch', 'deliver', 'purge') AND endpoint_id IS NULL THEN 'missing_endpoint'
    END AS reason
  FROM r)"""

MANIFEST_VALIDATION_SQL = f"""
WITH {VALIDATION_CTE}
SELECT request_id, batch_id, kind, reason IS NULL AS valid, reason FROM v
"""

BASE_NAME_COLLISIONS_SQL = f"""
WITH r AS {REQS}
SELECT batch_id, regexp_extract(src, '([^/]*)$', 1) AS base, count(DISTINCT src) AS sources,
       count(DISTINCT request_id) AS requests
FROM r WHERE src IS NOT NULL AND NOT regexp_matches(src, '^\\s*$')
GROUP BY 1, 2 HAVING count(DISTINCT src) >= 2
"""

DUPLICATE_REQUESTS_SQL = f"""
WITH r AS {REQS}
SELECT kind, endpoint_id, src, dest, count(DISTINCT request_id) AS requests, count(DISTINCT batch_id) AS batches,
       min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted
FROM r GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT request_id) >= 2
"""

STATUS_CTE = f"""
a AS {ATTEMPTS},
last AS (SELECT request_id, count(*) AS n, arg_max(attempt, attempt) AS attempt FROM a GROUP BY 1),
la AS (SELECT l.request_id, l.n, a.norm, a.bytes, a.finished_at FROM last l JOIN a USING (request_id, attempt)),
st AS (SELECT r.request_id, r.kind, r.batch_id, r.endpoint_id, r.src, r.dest, r.submitted_at,
              coalesce(la.n, 0)::INT AS attempts,
              CASE WHEN la.n IS NULL THEN 'pending' WHEN la.norm IS NULL THEN 'interrupted' ELSE la.norm END AS status,
              la.bytes, la.finished_at
       FROM {REQS} r LEFT JOIN la USING (request_id))"""

LATEST_STATUS_SQL = f"""
WITH {STATUS_CTE}
SELECT request_id, kind, attempts, status, bytes, finished_at FROM st
"""

BATCH_SUMMARY_SQL = f"""
WITH {STATUS_CTE}
SELECT batch_id, count(*) AS requests,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'interrupted') AS interrupted,
       count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'already_done') AS already_done,
       count(*) FILTER (WHERE status = 'missing') AS missing,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       coalesce(sum(bytes) FILTER (WHERE status = 'ok'), 0)::BIGINT AS bytes_ok,
       min(submitted_at) AS submitted, max(finished_at) AS finished
FROM st GROUP BY batch_id
"""

RETRY_QUEUE_SQL = f"""
WITH {STATUS_CTE}, {VALIDATION_CTE}
SELECT v.request_id, v.batch_id, v.kind, v.endpoint_id, v.src, v.dest, (st.attempts + 1)::INT AS next_attempt
FROM v JOIN st USING (request_id)
WHERE v.reason IS NULL AND st.status IN ('pending', 'interrupted', 'failed')
"""

HOUR = "make_timestamptz((epoch_us({c}) // 3600000000) * 3600000000)"

THROUGHPUT_HOURLY_SQL = f"""
WITH a AS {ATTEMPTS}
SELECT r.endpoint_id, {HOUR.format(c='a.started_at')} AS hour, count(*) AS attempts,
       count(*) FILTER (WHERE norm = 'ok') AS ok_attempts,
       coalesce(sum(a.bytes) FILTER (WHERE norm = 'ok'), 0)::BIGINT AS bytes,
       sum((epoch_us(a.finished_at) - epoch_us(a.started_at)) / 1e6) FILTER (WHERE a.finished_at IS NOT NULL)::DOUBLE
         AS busy_seconds
FROM a LEFT JOIN {REQS} r USING (request_id)
GROUP BY 1, 2
"""

ERROR_CLASSES_SQL = f"""
WITH a AS {ATTEMPTS},
f AS (SELECT a.request_id, r.kind, lower(a.error) AS e, a.error IS NULL AS no_error
      FROM a LEFT JOIN {REQS} r USING (request_id) WHERE norm IN ('failed', 'missing')),
c AS (SELECT request_id, kind,
        CASE WHEN no_error THEN 'unknown'
             WHEN contains(e, 'filenotfound') OR contains(e, 'no such file') THEN 'not_found'
             WHEN contains(e, 'permission denied') THEN 'permission'
             WHEN contains(e, 'authentication') THEN 'auth'
             WHEN contains(e, 'connection reset') OR contains(e, 'socketexception') THEN 'network'
             WHEN contains(e, 'timeout') THEN 'timeout'
             WHEN contains(e, 'quota') THEN 'quota'
             WHEN contains(e, 'destination exists') THEN 'dest_exists'
             WHEN contains(e, 'invalid manifest') THEN 'invalid_request'
             ELSE 'other' END AS class
      FROM f)
SELECT kind, class, count(*) AS attempts, count(DISTINCT request_id) AS requests FROM c GROUP BY 1, 2
"""

WORKER_SESSIONS_SQL = f"""
WITH a AS (SELECT *, coalesce(finished_at, started_at) AS e FROM {ATTEMPTS}),
w AS (SELECT *, max(e) OVER (PARTITION BY worker ORDER BY started_at, request_id, attempt
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM a),
s AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR started_at > prev_end + INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY worker ORDER BY started_at, request_id, attempt
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM w)
SELECT worker, session_no::INT AS session_no, min(started_at) AS started, max(e) AS ended, count(*) AS attempts,
       coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM s GROUP BY 1, 2
"""

FETCH_RECONCILE_SQL = f"""
WITH {STATUS_CTE},
d AS (SELECT * FROM st WHERE kind = 'fetch' AND status IN ('ok', 'already_done')),
m AS (SELECT d.request_id, x.size, row_number() OVER (PARTITION BY d.request_id
                                                      ORDER BY x.listed_at DESC, x.listing_id DESC) AS rn
      FROM d JOIN remote_entries x ON x.endpoint_id = d.endpoint_id AND x.path = d.src
      WHERE x.listed_at <= d.finished_at),
l AS (SELECT request_id, count(*) AS landed FROM landed_files WHERE request_id IS NOT NULL GROUP BY 1)
SELECT d.request_id, d.endpoint_id, d.src, d.bytes, m.size AS remote_size, coalesce(l.landed, 0) AS landed,
       CASE WHEN m.size IS NULL THEN 'no_listing'
            WHEN d.bytes IS NULL OR d.bytes <> m.size THEN 'size_mismatch'
            WHEN coalesce(l.landed, 0) = 0 THEN 'not_landed' ELSE 'confirmed' END AS state
FROM d LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (request_id) LEFT JOIN l USING (request_id)
"""

DELIVERY_RECONCILE_SQL = f"""
WITH {STATUS_CTE},
d AS (SELECT * FROM st WHERE kind = 'deliver' AND status IN ('ok', 'already_done')),
m AS (SELECT d.request_id, x.listed_at, x.size,
             row_number() OVER (PARTITION BY d.request_id ORDER BY x.listed_at, x.listing_id) AS rn
      FROM d JOIN remote_entries x ON x.endpoint_id = d.endpoint_id
        AND regexp_replace(x.path, '/+', '/', 'g') = regexp_replace(d.dest, '/+', '/', 'g')
      WHERE x.listed_at >= d.finished_at)
SELECT d.request_id, d.endpoint_id, d.dest, d.bytes, m.listed_at AS seen_at, m.size AS remote_size,
       CASE WHEN m.listed_at IS NULL THEN 'not_seen'
            WHEN d.bytes IS NULL OR d.bytes <> m.size THEN 'size_mismatch' ELSE 'confirmed' END AS state
FROM d LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (request_id)
"""

STUCK_PARTIAL_SQL = """
WITH f AS (SELECT * FROM remote_entries WHERE (st_mode & 61440) = 32768
             AND (ends_with(name, '.filepart') OR ends_with(name, '.tmp'))),
c AS (SELECT *, row_number() OVER (PARTITION BY endpoint_id, path ORDER BY listed_at DESC, listing_id DESC) AS rn
      FROM f)
SELECT endpoint_id, path, size, st_mtime, listed_at AS last_listed,
       floor((epoch_us(listed_at) - st_mtime * 1000000) / 3600000000)::BIGINT AS idle_hours
FROM c WHERE rn = 1 AND epoch_us(listed_at) - st_mtime * 1000000 > 86400000000
"""

CLOCK_ANOMALIES_SQL = """
WITH d AS (SELECT DISTINCT ON (listing_id, path) * FROM remote_entries)
SELECT listing_id, path, endpoint_id, listed_at, st_mtime,
       CASE WHEN st_mtime = 0 THEN 'unset' ELSE 'future' END AS kind,
       CASE WHEN st_mtime = 0 THEN NULL
            ELSE floor((st_mtime * 1000000 - epoch_us(listed_at)) / 1000000)::BIGINT END AS ahead_seconds
FROM d WHERE st_mtime = 0 OR st_mtime * 1000000 > epoch_us(listed_at)
"""

NEW_REMOTE_FILES_SQL = f"""
WITH f AS (SELECT *, row_number() OVER (PARTITION BY endpoint_id, path ORDER BY listed_at DESC, listing_id DESC) AS rn
           FROM remote_entries WHERE (st_mode & 61440) = 32768),
cur AS (SELECT * FROM f WHERE rn = 1),
ok AS (SELECT r.endpoint_id, r.src AS path, max(l.finished_at) AS last_fetch
       FROM transfer_log l JOIN {REQS} r USING (request_id)
       WHERE r.kind = 'fetch' AND lower(regexp_replace(l.status, '^\\s+|\\s+$', '', 'g')) IN ('ok', 'already_done')
       GROUP BY 1, 2)
SELECT c.endpoint_id, c.path, c.size, c.st_mtime,
       CASE WHEN NOT EXISTS (SELECT 1 FROM ok WHERE ok.endpoint_id = c.endpoint_id AND ok.path = c.path) THEN 'new'
            ELSE 'changed' END AS reason
FROM cur c LEFT JOIN ok USING (endpoint_id, path)
WHERE ok.path IS NULL OR c.st_mtime * 1000000 > epoch_us(ok.last_fetch)
"""

ENDPOINT_ACTIVITY_SQL = f"""
WITH {STATUS_CTE},
latest AS (SELECT DISTINCT ON (endpoint_id, c) endpoint_id, c, is_dir FROM (
             SELECT *, (regexp_extract(path, '^([A-Za-z][A-Za-z0-9+.-]*://)', 1) ||
                        regexp_replace(regexp_replace(regexp_replace(path, '^([A-Za-z][A-Za-z0-9+.-]*://)', ''),
                                                      '/+', '/', 'g'), '/$', '')) AS c
             FROM file_entries)
           ORDER BY endpoint_id, c, listed_at DESC, listing_id DESC, regexp_replace(name, '/+$', '') DESC,
                    size DESC NULLS LAST, modified_time DESC NULLS LAST, is_dir DESC),
l1 AS (SELECT endpoint_id, count(DISTINCT listing_id) AS n, max(listed_at) AS t FROM file_entries GROUP BY 1),
l2 AS (SELECT endpoint_id, count(DISTINCT listing_id) AS n, max(listed_at) AS t FROM remote_entries GROUP BY 1),
e1 AS (SELECT endpoint_id, count(*) AS n FROM latest WHERE NOT is_dir GROUP BY 1),
e2 AS (SELECT endpoint_id, count(DISTINCT path) AS n FROM remote_entries WHERE (st_mode & 61440) = 32768 GROUP BY 1),
q AS (SELECT endpoint_id, count(*) AS requests,
             count(*) FILTER (WHERE status IN ('ok', 'already_done')) AS ok,
             count(*) FILTER (WHERE status IN ('failed', 'missing')) AS failed
      FROM st WHERE endpoint_id IS NOT NULL GROUP BY 1)
SELECT e.endpoint_id, e.kind, (coalesce(l1.n, 0) + coalesce(l2.n, 0))::BIGINT AS listings,
       CASE WHEN l1.t IS NULL THEN l2.t WHEN l2.t IS NULL THEN l1.t ELSE greatest(l1.t, l2.t) END AS last_listed,
       (coalesce(e1.n, 0) + coalesce(e2.n, 0))::BIGINT AS entries, coalesce(q.requests, 0)::BIGINT AS requests,
       coalesce(q.ok, 0)::BIGINT AS ok, coalesce(q.failed, 0)::BIGINT AS failed
FROM endpoints e LEFT JOIN l1 USING (endpoint_id) LEFT JOIN l2 USING (endpoint_id) LEFT JOIN e1 USING (endpoint_id)
  LEFT JOIN e2 USING (endpoint_id) LEFT JOIN q USING (endpoint_id)
"""

REMOTE_TRACKING_SQL = """
WITH f AS (SELECT * FROM remote_entries WHERE (st_mode & 61440) = 32768),
c AS (SELECT endpoint_id, path, size, st_mtime,
             row_number() OVER (PARTITION BY endpoint_id, path ORDER BY listed_at DESC, listing_id DESC,
                                size DESC NULLS LAST, st_mtime DESC NULLS LAST) AS rn FROM f),
a AS (SELECT endpoint_id, path, min(listed_at) AS first_seen, max(listed_at) AS last_seen,
             count(DISTINCT (size, st_mtime)) AS versions FROM f GROUP BY 1, 2)
SELECT a.endpoint_id, a.path, a.first_seen, a.last_seen, c.size, c.st_mtime, a.versions
FROM a JOIN c ON c.endpoint_id = a.endpoint_id AND c.path = a.path AND c.rn = 1
"""

STATUS_COUNTS_SQL = f"""
WITH a AS {ATTEMPTS}
SELECT {HOUR.format(c='started_at')} AS hour, coalesce(norm, 'interrupted') AS status, count(*) AS attempts,
       coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM a GROUP BY 1, 2
"""

BACKLOG_SQL = f"""
WITH {STATUS_CTE},
now AS (SELECT max(logged_at) AS now FROM transfer_log)
SELECT kind, endpoint_id, count(*) AS waiting, count(*) FILTER (WHERE status = 'interrupted') AS interrupted,
       min(submitted_at) AS oldest_submitted,
       floor((epoch_us(any_value(now)) - epoch_us(min(submitted_at))) / 3600000000)::BIGINT AS oldest_age_hours
FROM st, now WHERE status IN ('pending', 'interrupted')
GROUP BY 1, 2
"""

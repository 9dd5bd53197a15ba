"""The inventory reports stated as SQL over the raw tables (DuckDB dialect).

They state the same results as ``ferry.plans.inventory`` independently of the
DataFrame code and are used to check it.
"""

# Canonical path: keep a leading scheme://, single '/', one trailing '/' dropped.
CANON = (
    "(regexp_extract({p}, '^([A-Za-z][A-Za-z0-9+.-]*://)', 1) || "
    "regexp_replace(regexp_replace(regexp_replace({p}, '^([A-Za-z][A-Za-z0-9+.-]*://)', ''), '/+', '/', 'g'), '/$', ''))"
)
FOLDER = "regexp_extract({p}, '^(.*)/[^/]*$', 1)"

LATEST_STATE_CTE = f"""
latest AS (
  SELECT endpoint_id, path, name, size, modified_time, is_dir, listed_at, listing_id FROM (
    SELECT endpoint_id, {CANON.format(p='path')} AS path, regexp_replace(name, '/+$', '') AS name,
           size, modified_time, is_dir, listed_at, listing_id,
           row_number() OVER (PARTITION BY endpoint_id, {CANON.format(p='path')}
                              ORDER BY listed_at DESC, listing_id DESC, regexp_replace(name, '/+$', '') DESC,
                                       size DESC NULLS LAST, modified_time DESC NULLS LAST, is_dir DESC) AS rn
    FROM file_entries) WHERE rn = 1
)"""

LATEST_STATE_SQL = f"WITH {LATEST_STATE_CTE} SELECT * FROM latest"

USAGE_BY_FOLDER_SQL = f"""
WITH {LATEST_STATE_CTE}
SELECT endpoint_id, {FOLDER.format(p='path')} AS folder, count(*) AS files, coalesce(sum(size), 0)::BIGINT AS bytes,
       count(*) FILTER (WHERE size = 0) AS zero_files, max(modified_time) AS newest
FROM latest WHERE NOT is_dir GROUP BY 1, 2
"""

SIZE_HISTOGRAM_SQL = f"""
WITH {LATEST_STATE_CTE},
b AS (SELECT size, CASE WHEN size = 0 THEN -1 ELSE floor(log2(size))::INT END AS g FROM latest
      WHERE NOT is_dir AND size IS NOT NULL),
c AS (SELECT size, CASE WHEN g < 0 THEN -1
                        WHEN (1::BIGINT << (g + 1)) <= size THEN g + 1
                        WHEN (1::BIGINT << g) > size THEN g - 1 ELSE g END AS bucket FROM b)
SELECT bucket, CASE WHEN bucket < 0 THEN 0 ELSE (1::BIGINT << bucket) END AS lower, count(*) AS files,
       sum(size)::BIGINT AS bytes
FROM c GROUP BY bucket
"""

LARGEST_FILES_SQL = f"""
WITH {LATEST_STATE_CTE}
SELECT endpoint_id, rank, path, size FROM (
  SELECT endpoint_id, path, size,
         row_number() OVER (PARTITION BY endpoint_id ORDER BY size DESC, path ASC) AS rank
  FROM latest WHERE NOT is_dir AND size IS NOT NULL) WHERE rank <= 10
"""

UNSCANNABLE_SQL = f"""
WITH {LATEST_STATE_CTE},
r AS (SELECT endpoint_id, path, name,
        CASE WHEN starts_with(name, '.') THEN 'hidden'
             WHEN starts_with(name, '_') THEN 'underscore'
             WHEN regexp_matches(name, '[*?\\[\\]{{}}\\\\]') THEN 'pattern'
             WHEN regexp_matches(name, '^ | $| \\.[^.]*$') THEN 'edge_space' END AS reason
      FROM latest)
SELECT * FROM r WHERE reason IS NOT NULL
"""

STALE_FILES_SQL = f"""
WITH {LATEST_STATE_CTE}
SELECT endpoint_id, path, size, modified_time,
       floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(modified_time)) / 86400000000)::INT AS age_days
FROM latest
WHERE NOT is_dir AND modified_time < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 90 DAY
"""

ORPHAN_SIDECARS_SQL = f"""
WITH {LATEST_STATE_CTE},
f AS (SELECT * FROM latest WHERE NOT is_dir),
cars AS (SELECT endpoint_id, path,
                {FOLDER.format(p='path')} || '/' || regexp_extract(name, '^\\.(.+)\\.crc$', 1) AS data_path
         FROM f WHERE regexp_matches(name, '^\\..+\\.crc$'))
SELECT c.* FROM cars c
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.endpoint_id = c.endpoint_id AND f.path = c.data_path)
"""

ARCHIVE_MANIFEST_SQL = f"""
WITH {LATEST_STATE_CTE}
SELECT endpoint_id, path AS src,
       {FOLDER.format(p='path')} || '/archive/' || regexp_extract(path, '([^/]*)$', 1) AS dest, size
FROM latest
WHERE NOT is_dir AND modified_time < TIMESTAMPTZ '2026-04-01 00:00:00+00'
  AND regexp_extract({FOLDER.format(p='path')}, '([^/]*)$', 1) <> 'archive'
  AND NOT starts_with(name, '_') AND NOT starts_with(name, '.')
"""

AUDIT_SAMPLE_SQL = f"""
WITH {LATEST_STATE_CTE}
SELECT endpoint_id, path, size, modified_time FROM latest
WHERE NOT is_dir AND ('0x' || substr(sha256(path), 1, 8))::BIGINT < 42949673
"""

USAGE_ROLLUP_SQL = f"""
WITH {LATEST_STATE_CTE},
f AS (SELECT l.*, e.kind, {CANON.format(p='e.root')} AS root FROM latest l JOIN endpoints e USING (endpoint_id)
      WHERE NOT l.is_dir),
t AS (SELECT kind, endpoint_id, size,
             CASE WHEN starts_with(path, root || '/') THEN split_part(substr(path, length(root) + 2), '/', 1) END AS top
      FROM f)
SELECT CASE grouping(kind, endpoint_id, top) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS level,
       kind, endpoint_id, top, count(*) AS files, coalesce(sum(size), 0)::BIGINT AS bytes
FROM t GROUP BY ROLLUP (kind, endpoint_id, top)
"""

FOLDER_TREE_SQL = f"""
WITH {LATEST_STATE_CTE},
f AS (SELECT l.endpoint_id, l.path, l.size, {CANON.format(p='e.root')} AS root
      FROM latest l JOIN endpoints e USING (endpoint_id) WHERE NOT l.is_dir),
u AS (SELECT endpoint_id, size, root, string_split(substr(path, length(root) + 2), '/') AS parts
      FROM f WHERE starts_with(path, root || '/')),
lv AS (SELECT endpoint_id, size, root, parts, unnest(range(0, len(parts))) AS depth FROM u)
SELECT endpoint_id,
       CASE WHEN depth = 0 THEN root ELSE root || '/' || array_to_string(parts[1:depth], '/') END AS folder,
       depth::INT AS depth, count(*) AS files, coalesce(sum(size), 0)::BIGINT AS bytes
FROM lv GROUP BY 1, 2, 3
"""

LISTING_DIFF_SQL = f"""
WITH e AS (
  SELECT listing_id, endpoint_id, listed_at, {CANON.format(p='path')} AS path, size, modified_time FROM file_entries),
d AS (SELECT listing_id, path, endpoint_id, listed_at, size, modified_time FROM (
        SELECT *, row_number() OVER (PARTITION BY listing_id, path
                                     ORDER BY size DESC NULLS LAST, modified_time DESC NULLS LAST) AS rn
        FROM e) WHERE rn = 1),
l AS (SELECT listing_id, any_value(endpoint_id) AS endpoint_id, max(listed_at) AS listed_at,
             min({FOLDER.format(p='path')}) AS folder FROM d GROUP BY listing_id),
p AS (SELECT listing_id, endpoint_id, folder,
             lag(listing_id) OVER (PARTITION BY endpoint_id, folder ORDER BY listed_at, listing_id) AS prev_listing_id
      FROM l),
pairs AS (SELECT * FROM p WHERE prev_listing_id IS NOT NULL),
cur AS (SELECT pr.listing_id, d.path, d.size, d.modified_time FROM pairs pr JOIN d ON d.listing_id = pr.listing_id),
prv AS (SELECT pr.listing_id, d.path, d.size, d.modified_time FROM pairs pr JOIN d ON d.listing_id = pr.prev_listing_id),
k AS (SELECT coalesce(c.listing_id, b.listing_id) AS listing_id, c.path IS NOT NULL AS in_n, b.path IS NOT NULL AS in_b,
             (c.size IS NOT DISTINCT FROM b.size AND c.modified_time IS NOT DISTINCT FROM b.modified_time) AS same
      FROM cur c FULL OUTER JOIN prv b ON c.listing_id = b.listing_id AND c.path = b.path)
SELECT pr.listing_id, pr.prev_listing_id, pr.endpoint_id, pr.folder,
       count(*) FILTER (WHERE in_n AND NOT in_b) AS added,
       count(*) FILTER (WHERE in_b AND NOT in_n) AS removed,
       count(*) FILTER (WHERE in_n AND in_b AND NOT same) AS changed,
       count(*) FILTER (WHERE in_n AND in_b AND same) AS unchanged
FROM pairs pr JOIN k USING (listing_id)
GROUP BY 1, 2, 3, 4
"""

DISTINCT_PATHS_EXACT_SQL = f"""
SELECT endpoint_id, count(DISTINCT {CANON.format(p='path')}) AS paths_est, count(*) AS rows
FROM file_entries GROUP BY endpoint_id
"""

CATALOGUE_SQL = f"""
WITH e AS (SELECT endpoint_id, {CANON.format(p='path')} AS path, listing_id, listed_at, size FROM file_entries),
s AS (SELECT endpoint_id, path, first_seen, listed_at AS last_seen, listing_id AS last_id, size FROM (
        SELECT *, min(listed_at) OVER (PARTITION BY endpoint_id, path) AS first_seen,
               row_number() OVER (PARTITION BY endpoint_id, path
                                  ORDER BY listed_at DESC, listing_id DESC, size DESC NULLS LAST) AS rn
        FROM e) WHERE rn = 1),
l AS (SELECT listing_id, any_value(endpoint_id) AS endpoint_id, max(listed_at) AS listed_at,
             min({FOLDER.format(p='path')}) AS folder FROM e GROUP BY listing_id),
n AS (SELECT listing_id,
             lead(listing_id) OVER (PARTITION BY endpoint_id, folder ORDER BY listed_at, listing_id) AS next_id,
             lead(listed_at) OVER (PARTITION BY endpoint_id, folder ORDER BY listed_at, listing_id) AS next_at
      FROM l)
SELECT s.endpoint_id, s.path, s.first_seen, s.last_seen, s.size, n.next_id IS NOT NULL AS deleted,
       n.next_at AS deleted_at
FROM s LEFT JOIN n ON n.listing_id = s.last_id
"""

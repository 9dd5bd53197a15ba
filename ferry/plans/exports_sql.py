"""Export-request and secret reports stated as SQL over the raw tables (DuckDB
dialect), independently of the DataFrame code."""

EXPORTS = "(SELECT DISTINCT ON (export_id) * FROM export_requests)"
FILE_NAME = "regexp_extract(target, '([^/]*)$', 1)"
BASE = f"regexp_replace({FILE_NAME}, '\\.gz$', '')"
FORMAT = (
    f"CASE WHEN regexp_matches({BASE}, '^.+\\.csv$') THEN 'csv' "
    f"WHEN regexp_matches({BASE}, '^.+\\.json$') THEN 'json' "
    f"WHEN regexp_matches({BASE}, '^.+\\.parquet$') THEN 'parquet' END"
)

TARGET_VALIDATION_SQL = f"""
SELECT export_id, target,
       CASE WHEN contains(target, '/') THEN regexp_extract(target, '^(.*)/[^/]*$', 1) END AS folder,
       {FILE_NAME} AS file_name, ends_with({FILE_NAME}, '.gz') AS gzip, {FORMAT} AS format,
       coalesce(target IS NOT NULL AND {FORMAT} IS NOT NULL, false) AS valid
FROM {EXPORTS}
"""

OPTIONS_CTE = f"""
o AS (SELECT export_id, u.pos, lower(u.opt.key) AS key, u.opt.value AS value
      FROM (SELECT export_id, unnest(options) AS opt, unnest(range(len(options))) AS pos FROM {EXPORTS}) u)"""

OPTION_RESOLUTION_SQL = f"""
WITH {OPTIONS_CTE}
SELECT export_id, key, arg_max(value, pos) AS value, count(*)::INT AS given,
       count(DISTINCT coalesce(value, chr(0))) > 1 OR (count(value) > 0 AND count(value) < count(*)) AS conflict
FROM o GROUP BY 1, 2
"""

COMPRESSION_PLAN_SQL = f"""
WITH {OPTIONS_CTE},
x AS (SELECT export_id, lower(arg_max(value, pos)) AS explicit FROM o WHERE key = 'compression' GROUP BY 1),
v AS (SELECT export_id, {FORMAT} AS format, ends_with({FILE_NAME}, '.gz') AS gz FROM {EXPORTS}
      WHERE target IS NOT NULL AND {FORMAT} IS NOT NULL)
SELECT v.export_id, v.format, v.gz AS gzip_suffix, x.explicit,
       coalesce(x.explicit, CASE WHEN v.gz THEN 'gzip' END) AS compression,
       v.format IN ('csv', 'json') AND (
         (v.gz AND coalesce(coalesce(x.explicit, 'gzip') <> 'gzip', true))
         OR (NOT v.gz AND coalesce(x.explicit = 'gzip', false))) AS mismatch
FROM v LEFT JOIN x USING (export_id)
"""

TARGET_HISTORY_SQL = f"""
WITH v AS (SELECT * FROM {EXPORTS} WHERE target IS NOT NULL AND {FORMAT} IS NOT NULL),
c AS (SELECT *, row_number() OVER (PARTITION BY target ORDER BY requested_at DESC, export_id DESC) AS rn FROM v)
SELECT target, count(DISTINCT export_id) AS requests, min(requested_at) AS first_at, max(requested_at) AS last_at,
       max(export_id) FILTER (WHERE rn = 1) AS current_export_id, max(source_table) FILTER (WHERE rn = 1) AS current_source
FROM c GROUP BY target
"""

SECRETS = "(SELECT DISTINCT ON (scope, key) * FROM secrets)"

CREDENTIAL_OPTIONS_SQL = f"""
WITH opts(kind, option_key, ref, literal) AS (VALUES
  ('s3', 'fs.s3a.access.key', 'access_key_key', NULL),
  ('s3', 'fs.s3a.secret.key', 'secret_key_key', NULL),
  ('s3', 'fs.s3a.aws.credentials.provider', NULL, 'org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider'),
  ('gcs', 'google.cloud.auth.service.account.enable', NULL, 'true'),
  ('gcs', 'fs.gs.auth.service.account.email', 'client_email_key', NULL),
  ('gcs', 'fs.gs.project.id', 'project_id_key', NULL),
  ('gcs', 'fs.gs.auth.service.account.private.key', 'private_key_key', NULL),
  ('gcs', 'fs.gs.auth.service.account.private.key.id', 'private_key_id_key', NULL)),
e AS (SELECT e.endpoint_id, e.scope, o.option_key, o.literal,
             CASE o.ref WHEN 'access_key_key' THEN e.access_key_key WHEN 'secret_key_key' THEN e.secret_key_key
                        WHEN 'client_email_key' THEN e.client_email_key WHEN 'project_id_key' THEN e.project_id_key
                        WHEN 'private_key_key' THEN e.private_key_key WHEN 'private_key_id_key' THEN e.private_key_id_key
             END AS secret_key
      FROM endpoints e JOIN opts o ON o.kind = e.kind)
SELECT endpoint_id, option_key, literal, secret_key,
       literal IS NOT NULL OR EXISTS (SELECT 1 FROM {SECRETS} s WHERE s.scope = e.scope AND s.key = e.secret_key)
         AS resolved
FROM e
"""

REFERENCE_AUDIT_SQL = f"""
WITH refs AS (
  SELECT endpoint_id, scope, ref_column, key FROM endpoints
  UNPIVOT (key FOR ref_column IN (username_key, password_key, key_key, access_key_key, secret_key_key,
                                  client_email_key, project_id_key, private_key_key, private_key_id_key)))
SELECT r.endpoint_id, r.ref_column, r.scope, r.key, s.value IS NOT NULL AS resolved,
       CASE WHEN s.value IS NOT NULL THEN regexp_replace(s.value, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') <> s.value
       END AS padded
FROM refs r LEFT JOIN {SECRETS} s ON s.scope = r.scope AND s.key = r.key
WHERE r.key IS NOT NULL
"""

USABLE = (
    f"(SELECT scope, key, regexp_replace(value, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS v FROM {SECRETS})"
)

LEAK_SCAN_SQL = f"""
WITH s AS (SELECT * FROM {USABLE} WHERE length(v) >= 8)
SELECT DISTINCT 'transfer_log' AS source, l.request_id AS record_id, l.attempt, s.scope, s.key
FROM transfer_log l JOIN s ON contains(l.error, s.v)
UNION
SELECT DISTINCT 'export_requests', e.export_id, NULL::INT, s.scope, s.key
FROM (SELECT export_id, unnest(options).value AS value FROM export_requests) e JOIN s ON contains(e.value, s.v)
"""

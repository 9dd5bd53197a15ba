"""Landed-file facts that SQL can state (DuckDB dialect), independently of the DataFrame code."""

# Stored size and SHA-256 of every landed file.
CHECKSUM_SQL = """
SELECT file_id, octet_length(content)::BIGINT AS bytes, sha256(content) AS sha256 FROM landed_files
"""

# Files whose non-empty bytes equal another file's.
CONTENT_DUPLICATES_SQL = """
WITH f AS (SELECT file_id, landed_at, content FROM landed_files WHERE octet_length(content) > 0),
g AS (SELECT content, min(file_id) AS group_id, count(*) AS copies,
             arg_min(file_id, struct_pack(t := landed_at, i := file_id)) AS first_id
      FROM f GROUP BY content HAVING count(*) >= 2)
SELECT f.file_id, g.group_id, g.copies, f.file_id = g.first_id AS first FROM f JOIN g USING (content)
"""

"""Endpoint credentials: connector settings, reference audits, and keeping
secret values out of logs.

Secret values are never put into a query plan as literals (plans are logged
and shown in the UI). Leak scans and redaction ship the values to tasks as a
broadcast variable and search every text once with an Aho-Corasick automaton,
so the cost per row does not grow with the number of secrets.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.catalog import table
from ferry.plans.common import bounded_broadcast
from ferry.session import ship_package

REFERENCE_COLUMNS = [
    "username_key", "password_key", "key_key", "access_key_key", "secret_key_key",
    "client_email_key", "project_id_key", "private_key_key", "private_key_id_key",
]

# Connector settings per store kind: (Hadoop option, endpoint column holding the
# secret name, or None with a literal value).
STORE_OPTIONS = {
    "s3": [
        ("fs.s3a.access.key", "access_key_key", None),
        ("fs.s3a.secret.key", "secret_key_key", None),
        ("fs.s3a.aws.credentials.provider", None, "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider"),
    ],
    "gcs": [
        ("google.cloud.auth.service.account.enable", None, "true"),
        ("fs.gs.auth.service.account.email", "client_email_key", None),
        ("fs.gs.project.id", "project_id_key", None),
        ("fs.gs.auth.service.account.private.key", "private_key_key", None),
        ("fs.gs.auth.service.account.private.key.id", "private_key_id_key", None),
    ],
}

REDACTED = "[REDACTED]"
MIN_SECRET_LENGTH = 8
WS = r"^[ \t\r\n]+|[ \t\r\n]+$"


def distinct_secrets(secrets: DataFrame) -> DataFrame:
    return secrets.dropDuplicates(["scope", "key"])


def credential_options(endpoints: DataFrame, secrets: DataFrame) -> DataFrame:
    """The connector settings each S3 and GCS endpoint needs, by secret name only."""
    rows = []
    for kind, options in STORE_OPTIONS.items():
        for option_key, ref_col, literal in options:
            rows.append(
                endpoints.where(F.col("kind") == kind).select(
                    "endpoint_id", "scope",
                    F.lit(option_key).alias("option_key"),
                    F.lit(literal).cast("string").alias("literal"),
                    (F.col(ref_col) if ref_col else F.lit(None).cast("string")).alias("secret_key"),
                )
            )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    known = bounded_broadcast(distinct_secrets(secrets).select("scope", F.col("key").alias("secret_key"), F.lit(True).alias("found")))
    return out.join(known, ["scope", "secret_key"], "left").select(
        "endpoint_id", "option_key", "literal", "secret_key",
        F.when(F.col("literal").isNotNull(), F.lit(True)).otherwise(F.coalesce("found", F.lit(False))).alias("resolved"),
    )


def reference_audit(endpoints: DataFrame, secrets: DataFrame) -> DataFrame:
    """Every secret reference of every endpoint: does it resolve, is the value padded?"""
    stack = ", ".join(f"'{c}', {c}" for c in REFERENCE_COLUMNS)
    refs = endpoints.select(
        "endpoint_id", "scope", F.expr(f"stack({len(REFERENCE_COLUMNS)}, {stack}) AS (ref_column, key)")
    ).where(F.col("key").isNotNull())
    vals = bounded_broadcast(
        distinct_secrets(secrets).select(
            "scope", "key", (F.regexp_replace("value", WS, "") != F.col("value")).alias("padded")
        )
    )
    return refs.join(vals, ["scope", "key"], "left").select(
        "endpoint_id", "ref_column", "scope", "key",
        F.col("padded").isNotNull().alias("resolved"), "padded",
    )


def usable_secrets(spark: SparkSession, secrets: DataFrame, max_rows: int = 1_000_000) -> list[tuple]:
    """(scope, key, trimmed value) of secrets long enough to search for.

    The secret store is a small catalogue; its size is checked before it is
    brought to the driver for broadcasting.
    """
    vals = distinct_secrets(secrets).select(
        "scope", "key", F.regexp_replace("value", WS, "").alias("value")
    ).where(F.length("value") >= MIN_SECRET_LENGTH)
    rows = vals.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError("secret store too large to broadcast")
    return [(r.scope, r.key, r.value) for r in rows]


def _automaton(values: list[str]):
    try:
        import ahocorasick
    except ImportError:
        return None
    auto = ahocorasick.Automaton()
    for i, v in enumerate(values):
        if v in auto:
            auto.get(v).append(i)
        else:
            auto.add_word(v, [i])
    auto.make_automaton()
    return auto


class SecretMatcher:
    """Finds secret values inside texts; built once per Python worker."""

    _cache: dict = {}

    def __init__(self, entries):
        self.entries = entries
        self.values = [e[2] for e in entries]
        self.auto = _automaton(self.values)

    @classmethod
    def get(cls, bc):
        key = getattr(bc, "_path", None) or id(bc)
        if key not in cls._cache:
            cls._cache[key] = SecretMatcher(bc.value)
        return cls._cache[key]

    def hits(self, text: str) -> set[int]:
        if text is None:
            return set()
        if self.auto is None:
            return {i for i, v in enumerate(self.values) if v in text}
        found: set[int] = set()
        for _end, ids in self.auto.iter(text):
            found.update(ids)
        return found

    def redact(self, text: str) -> str:
        """Replace every occurrence, longer values first."""
        found = self.hits(text)
        if not found:
            return text
        for v in sorted({self.values[i] for i in found}, key=lambda s: (-len(s), s)):
            text = text.replace(v, REDACTED)
        return text


def leak_scan(spark: SparkSession, secrets: DataFrame, transfer_log: DataFrame,
              export_requests: DataFrame) -> DataFrame:
    """Log messages and export option values that contain a stored secret value."""
    ship_package(spark)
    entries = usable_secrets(spark, secrets)
    bc = spark.sparkContext.broadcast(entries)
    hit_type = T.ArrayType(T.StructType([T.StructField("scope", T.StringType()), T.StructField("key", T.StringType())]))

    @F.pandas_udf(hit_type)
    def find(texts: pd.Series) -> pd.Series:
        from ferry.plans.secrets import SecretMatcher

        m = SecretMatcher.get(bc)
        out = []
        for t in texts:
            ids = m.hits(t) if isinstance(t, str) else set()
            out.append([{"scope": m.entries[i][0], "key": m.entries[i][1]} for i in sorted(ids)])
        return pd.Series(out)

    logs = transfer_log.where(F.col("error").isNotNull()).select(
        F.lit("transfer_log").alias("source"), F.col("request_id").alias("record_id"), "attempt",
        F.explode(find("error")).alias("hit"),
    )
    opts = export_requests.select("export_id", F.explode("options").alias("opt")).where(
        F.col("opt.value").isNotNull()
    ).select(
        F.lit("export_requests").alias("source"), F.col("export_id").alias("record_id"),
        F.lit(None).cast("int").alias("attempt"), F.explode(find(F.col("opt.value"))).alias("hit"),
    )
    return logs.unionByName(opts).select(
        "source", "record_id", "attempt", F.col("hit.scope").alias("scope"), F.col("hit.key").alias("key")
    ).distinct()


def redact_log(spark: SparkSession, secrets: DataFrame, transfer_log: DataFrame) -> DataFrame:
    """The transfer log with every stored secret value in ``error`` replaced by ``[REDACTED]``."""
    ship_package(spark)
    bc = spark.sparkContext.broadcast(usable_secrets(spark, secrets))

    @F.pandas_udf(T.StringType())
    def redact(texts: pd.Series) -> pd.Series:
        from ferry.plans.secrets import SecretMatcher

        m = SecretMatcher.get(bc)
        return pd.Series([m.redact(t) if isinstance(t, str) else None for t in texts], dtype=object)

    return transfer_log.withColumn("error", redact("error")).select(*transfer_log.columns)


def credential_options_job(spark: SparkSession, tables: str) -> DataFrame:
    """Connector settings each S3 and GCS endpoint needs, by secret name only."""
    return credential_options(table(spark, tables, "endpoints"), table(spark, tables, "secrets"))


def reference_audit_job(spark, tables):
    """Whether every secret reference resolves and whether its value is padded."""
    return reference_audit(table(spark, tables, "endpoints"), table(spark, tables, "secrets"))


def leak_scan_job(spark, tables):
    """Log messages and export options that contain a stored secret value."""
    return leak_scan(spark, table(spark, tables, "secrets"), table(spark, tables, "transfer_log"),
                     table(spark, tables, "export_requests"))


def redact_log_job(spark, tables):
    """The transfer log with every stored secret value masked in error text."""
    return redact_log(spark, table(spark, tables, "secrets"), table(spark, tables, "transfer_log"))

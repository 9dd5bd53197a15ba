"""Object-store credentials applied per read or write, never session-wide.

A store object turns credentials into the Hadoop options of Spark's S3A or
GCS connector. ``export(..., store=s)`` and ``read_table(..., store=s)``
pass them as options of that one write or read, which Spark merges into the
Hadoop configuration of that job only, so two identities can be used side by
side. Secret values are kept out of ``repr``, and the option names are added
to Spark's redaction pattern so that plans and logs show them masked.

For byte-level steps on the driver (publishing the single file) the store
also provides a ``pyarrow`` filesystem for its scheme.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import fsio

S3_PROVIDER = "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider"
REDACT_OPTIONS = r"(?i)url|secret|password|token|access[.]?key|private[.]key"


def protect_options(spark: SparkSession) -> None:
    """Make Spark mask credential options (including GCS private keys) in plans."""
    current = spark.conf.get("spark.sql.redaction.options.regex", "(?i)url")
    if "private[.]key" not in current:
        spark.conf.set("spark.sql.redaction.options.regex", REDACT_OPTIONS)


@dataclass(frozen=True)
class S3Credentials:
    """A static S3 key pair, with the region and address of the store where they differ from the defaults."""

    access_key: str = field(repr=False)
    secret_key: str = field(repr=False)
    region: str | None = None
    endpoint: str | None = None  # such as https://objects.example.com

    def hadoop_options(self) -> dict:
        place = {"fs.s3a.endpoint.region": self.region, "fs.s3a.endpoint": self.endpoint,
                 "fs.s3a.path.style.access": "true" if self.endpoint else None}
        return {
            **{key: value for key, value in place.items() if value},
            "fs.s3a.access.key": self.access_key,
            "fs.s3a.secret.key": self.secret_key,
            "fs.s3a.aws.credentials.provider": S3_PROVIDER,
        }

    def filesystem_for(self, path: str):
        if path.startswith(("s3a://", "s3://")):
            place = {"region": self.region, "endpoint_override": self.endpoint}
            return pafs.S3FileSystem(
                access_key=self.access_key, secret_key=self.secret_key, **{k: v for k, v in place.items() if v})
        return fsio.resolve(path)[0]


@dataclass(frozen=True)
class GcsServiceAccount:
    """A GCS service account; a literal backslash-n in the stored key is a line break."""

    client_email: str
    project_id: str
    private_key: str = field(repr=False)
    private_key_id: str = field(repr=False)

    def hadoop_options(self) -> dict:
        return {
            "google.cloud.auth.service.account.enable": "true",
            "fs.gs.auth.service.account.email": self.client_email,
            "fs.gs.project.id": self.project_id,
            "fs.gs.auth.service.account.private.key": self.private_key.replace("\\n", "\n"),
            "fs.gs.auth.service.account.private.key.id": self.private_key_id,
        }

    def filesystem_for(self, path: str):
        """A pyarrow filesystem; ``gs://`` needs the google-auth package, which signs in as this account."""
        if not path.startswith("gs://"):
            return fsio.resolve(path)[0]
        try:
            from google.auth.transport.requests import Request
            from google.oauth2 import service_account
        except ImportError as exc:
            raise NotImplementedError("gs:// paths need the google-auth package on every executor") from exc
        login = service_account.Credentials.from_service_account_info({
            "type": "service_account", "client_email": self.client_email, "project_id": self.project_id,
            "private_key": self.private_key.replace("\\n", "\n"), "private_key_id": self.private_key_id,
            "token_uri": "https://oauth2.googleapis.com/token",
        }, scopes=["https://www.googleapis.com/auth/devstorage.read_write"])
        login.refresh(Request())
        return pafs.GcsFileSystem(access_token=login.token, credential_token_expiration=login.expiry)


REFERENCES = {
    "s3": ("access_key_key", "secret_key_key"),
    "gcs": ("client_email_key", "project_id_key", "private_key_key", "private_key_id_key"),
}


def resolvable_endpoints(endpoints: DataFrame, secrets: DataFrame, kind: str) -> DataFrame:
    """Endpoints of ``kind`` whose every secret reference resolves in their scope."""
    known = secrets.dropDuplicates(["scope", "key"]).select("scope", "key")
    out = endpoints.where(F.col("kind") == kind)
    for i, ref in enumerate(REFERENCES[kind]):
        hit = known.select(F.col("scope"), F.col("key").alias(ref))
        out = out.join(hit, ["scope", ref], "left_semi")
    return out


def all_stores(spark: SparkSession, endpoints: DataFrame, secrets: DataFrame, max_rows: int = 100_000) -> dict:
    """Credentials by endpoint_id of every S3 and GCS endpoint whose references all resolve.

    The catalogue is small by nature; its size is checked. Secret values reach jobs inside these objects only.
    """
    protect_options(spark)
    stores: dict = {}
    for kind, make in (("s3", S3Credentials), ("gcs", GcsServiceAccount)):
        found = resolvable_endpoints(endpoints, secrets, kind).limit(max_rows + 1).collect()
        if len(found) > max_rows:
            raise ValueError("endpoint catalogue too large")
        named = endpoints.where(F.col("kind") == kind).select(
            "scope", F.explode(F.array(*REFERENCES[kind])).alias("key")).distinct()
        values = {(r.scope, r.key): r.value for r in secrets.join(named, ["scope", "key"], "left_semi").collect()}
        stores |= {e.endpoint_id: make(*[values[e.scope, e[ref]] for ref in REFERENCES[kind]]) for e in found}
    return stores


def store_for(spark: SparkSession, endpoints: DataFrame, secrets: DataFrame, kind: str):
    """Credentials of the resolvable endpoint of ``kind`` with the smallest id, and that endpoint row."""
    protect_options(spark)
    ep = resolvable_endpoints(endpoints, secrets, kind).orderBy("endpoint_id").first()
    if ep is None:
        raise LookupError(f"no {kind} endpoint with resolvable credentials")
    refs = REFERENCES[kind]
    wanted = secrets.dropDuplicates(["scope", "key"]).where(
        (F.col("scope") == ep.scope) & F.col("key").isin(*[ep[r] for r in refs])
    )
    values = {r.key: r.value for r in wanted.collect()}
    args = [values[ep[r]] for r in refs]
    store = S3Credentials(*args) if kind == "s3" else GcsServiceAccount(*args)
    return store, ep

"""ferry: move tables and files between Spark and other systems.

* ``export`` writes any DataFrame as one exactly named CSV, JSON Lines or
  Parquet file, optionally gzipped, and ``read_table`` reads such a file back.
* File jobs (``list_files``, ``check_paths``, ``move_files``, ``delete_files``)
  and SFTP jobs (``sftp_list``, ``sftp_fetch``, ``sftp_deliver``,
  ``sftp_purge``) take a table of paths, do their I/O inside Spark tasks and
  return a table of results.
* ``ferry.plans`` holds the reports built on top: inventories, transfer logs,
  export requests, landed partner files and secrets; ``ferry.streaming`` keeps
  some of them current from streams.
"""

from ferry.operators.export import LOSSLESS_CSV, MICROS_JSON, export, export_by
from ferry.operators.files import check_paths, delete_files, list_files, move_files, retention_delete, write_files
from ferry.sources.stores import GcsServiceAccount, S3Credentials

__all__ = [
    "LOSSLESS_CSV", "MICROS_JSON", "export", "export_by",
    "list_files", "check_paths", "move_files", "delete_files", "retention_delete", "write_files",
    
     "S3Credentials", "GcsServiceAccount",
]

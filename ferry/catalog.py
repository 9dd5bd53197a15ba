"""Access to the exchange tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table of the folder; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

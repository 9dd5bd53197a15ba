"""Small helpers shared by the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables at or below this many rows are broadcast to every task.
BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    Above the bound the plain DataFrame is returned and Spark shuffles both
    sides instead. The check reads at most ``max_rows + 1`` rows.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def normalized_status(col: str = "status") -> F.Column:
    """Attempt status trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


# Bytes of payload each task should carry when payloads travel to Python workers.
TASK_BYTES = 64 << 20


def partitions_for_bytes(df: DataFrame, column: str, minimum: int, target: int = TASK_BYTES) -> int:
    """Enough partitions that each holds about ``target`` bytes of ``column`` (one aggregate job)."""
    total = df.select(F.sum(F.length(column))).first()[0] or 0
    return max(minimum, -(-int(total) // target))

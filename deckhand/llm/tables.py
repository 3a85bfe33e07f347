"""Helpers for tables that are usually, but not surely, small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow table for a broadcast join once its counted rows prove it small.

    A larger table is returned as it is and joins by a shuffle. Pass a table
    that is cheap to count, such as a checkpoint.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df

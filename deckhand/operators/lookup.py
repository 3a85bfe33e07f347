"""Joins of many rows with one row per key, where a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckhand.session import checkpoint

HOT_ROWS = 10_000
HOT_KEYS = 1_000


def look_up(rows: DataFrame, table: DataFrame, key: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Inner join of `rows` with `table`, which has each key once, without one task per hot key.

    The at most `HOT_KEYS` keys with the most rows, from `hot_rows` on, are
    looked up in a broadcast table of just these keys, so their rows stay where they are; the
    others are shuffled. Both sides are read more than once: pass checkpoints.
    """
    counts = rows.groupBy(key).count().filter(F.col("count") >= hot_rows)
    hot = checkpoint(counts.orderBy(F.desc("count")).limit(HOT_KEYS).select(key))
    if hot.isEmpty():
        return rows.join(table, key)
    few = F.broadcast(table.join(F.broadcast(hot), key, "left_semi"))
    rest = rows.join(F.broadcast(hot), key, "left_anti")
    return rest.join(table, key).unionByName(rows.join(few, key))

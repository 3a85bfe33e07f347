"""Heavy hitters per group from mergeable summaries of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, group: str, item: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Items with at least `support` of their group's rows, counted within `error` of the group size.

    Every item at or above `support` is reported and none below
    `support - 2 * error` is. Null items count as rows but are never reported.
    Spark's frequent-items summary keeps a fixed number of counters per group,
    so memory does not grow with the rows, the distinct items or the tasks.
    """
    # A summary of m counters is at most 3.5 / m of the rows off.
    counters = math.ceil(4 / error)
    most = math.ceil(1 / (support - 2 * error))
    top = F.call_function("approx_top_k", F.col(item), F.lit(most), F.lit(counters))
    found = df.groupBy(group).agg(F.count("*").alias("_rows"), top.alias("_top"))
    found = found.select(group, "_rows", F.explode("_top").alias("_t"))
    return found.filter(
        F.col("_t.item").isNotNull() & (F.col("_t.count") >= F.lit(support - error) * F.col("_rows"))
    ).select(group, F.col("_t.item").alias(item), F.col("_t.count").alias("requests"))

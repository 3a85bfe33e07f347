"""Reproducible stratified sampling without ranking a whole stratum in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hash buckets per stratum used to locate the sample boundary.
BUCKETS = 1 << 16


def stratified_sample(df: DataFrame, stratum: str, key: str, fraction: float, seed: int) -> DataFrame:
    """Exactly `ceil(fraction * n)` rows of every stratum of `n` rows, uniformly chosen.

    Every row gets a seeded pseudo-random rank `u = hash(seed, key)`; a stratum
    keeps its `k` smallest. Instead of sorting a stratum, rows are counted per
    `(stratum, bucket of u)` (at most `BUCKETS` counts per stratum), a running
    sum over those counts finds the bucket where the k-th row falls, every row
    below that bucket is taken as is, and only the rows of the boundary bucket
    (about `n / BUCKETS` of them) are ranked. The result is exact.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53))
    ranked = df.select("*", u.alias("_u"), F.floor(u / F.lit((1 << 53) // BUCKETS)).cast("int").alias("_b"))
    # The stratum value travels as `_s`; null-safe equality keeps a null stratum as its own.
    counts = ranked.groupBy(F.col(stratum).alias("_s"), "_b").agg(F.count("*").alias("_c"))
    w = Window.partitionBy("_s").orderBy("_b")
    running = counts.select(
        "_s", "_b", "_c",
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
        F.sum("_c").over(Window.partitionBy("_s")).alias("_n"),
    )
    k = F.ceil(F.col("_n") * F.lit(fraction)).cast("long")
    boundary = (
        running.filter((F.col("_upto") >= k) & (F.col("_upto") - F.col("_c") < k))
        .select("_s", F.col("_b").alias("_edge"), (k - (F.col("_upto") - F.col("_c"))).alias("_need"))
    )
    joined = ranked.join(boundary, ranked[stratum].eqNullSafe(boundary["_s"])).drop("_s")
    below = joined.filter(F.col("_b") < F.col("_edge"))
    edge = joined.filter(F.col("_b") == F.col("_edge"))
    wr = Window.partitionBy(stratum).orderBy("_u", key)
    edge_taken = edge.select("*", F.row_number().over(wr).alias("_r")).filter(F.col("_r") <= F.col("_need")).drop("_r")
    return below.unionByName(edge_taken).drop("_u", "_b", "_edge", "_need")

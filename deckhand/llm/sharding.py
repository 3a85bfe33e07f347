"""Assign records to weighted shards by rendezvous hashing.

Every shard draws a score from a record's key, and the highest score wins. The
draw is scaled so that a shard wins in proportion to its weight. Only the key
and the list of shards decide, so records can be placed on their own, without
a shuffle, and a further shard takes records into itself and moves no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckhand.session import checkpoint, read_table


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """Number of the shard, from 0, that wins a key; a null key is a key like others.

    A shard of weight 0 wins nothing; weights must not all be 0.
    """

    def draw(weight: Column, shard: Column) -> Column:
        # A uniform number between 0 and 1, never either, from the upper 53 bits of the hash.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 0.5) / float(1 << 53)
        return F.struct((-weight / F.ln(uniform)).alias("score"), shard.alias("shard"))

    return F.array_max(F.transform(F.array(*[F.lit(float(w)) for w in weights]), draw))["shard"]


def with_slots(rows: DataFrame, shard_col: str = "shard") -> DataFrame:
    """Number the rows of each shard without gaps from 0, as `slot`.

    Rows are numbered within the partition that holds them and begin after those
    of earlier partitions, so no task orders a whole shard. Numbers follow the
    materialised rows; pass narrow rows, which are written once.
    """
    parts = checkpoint(rows.withColumn("_part", F.spark_partition_id()))
    counts = parts.groupBy(shard_col, "_part").agg(F.count("*").alias("_rows"))
    earlier = F.sum("_rows").over(Window.partitionBy(shard_col).orderBy("_part")) - F.col("_rows")
    starts = counts.select(shard_col, "_part", earlier.alias("_start"))
    within = F.row_number().over(Window.partitionBy(shard_col, "_part").orderBy(*rows.columns)) - 1
    numbered = parts.withColumn("_within", within).join(starts, [shard_col, "_part"])
    return numbered.select(*rows.columns, (F.col("_start") + F.col("_within")).cast("long").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """The shard of every document, its slot there, and its shard if there were one more."""
    docs = read_table(spark, tables_dir, "documents")
    key = F.col("doc_id")
    placed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(key, [1.0] * shards).alias("shard"),
        rendezvous_shard(key, [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return with_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")

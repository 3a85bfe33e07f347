"""Keyed tables that are merged into: a folder per version and a pointer to the current one.

A merge reads the current version, writes the merged table to a new version
folder and then rewrites the small pointer file, so readers see either the
old or the new table, never a half-written one. The pointer also holds the
table's schema, since an empty partitioned version has no file to tell it.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from deckhand.session import read_small_file, write_small_file

POINTER = "CURRENT"


def current(spark: SparkSession, base: str) -> DataFrame | None:
    """The current version of the table under `base`, or None before the first merge."""
    pointer = read_small_file(spark, f"{base}/{POINTER}")
    if not pointer:
        return None
    name, _, schema = pointer.partition("\n")
    # Pointers written by earlier releases name the version only.
    reader = spark.read.schema(T.StructType.fromJson(json.loads(schema))) if schema.strip() else spark.read
    return reader.parquet(f"{base}/{name}")


def publish(df: DataFrame, base: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write `df` as the new current version and return it read back."""
    name = f"v={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{base}/{name}")
    write_small_file(df.sparkSession, f"{base}/{POINTER}", f"{name}\n{df.schema.json()}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{base}/{name}")

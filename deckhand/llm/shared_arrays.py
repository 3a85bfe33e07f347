"""Arrays that Spark tasks build and every executor maps into its memory.

Each part of a large structure is packed by the task that builds it and written
to a file in the shared folder. An executor fetches the files once, and all its
Python workers map them. No part passes through the driver's memory.
"""

from __future__ import annotations

import functools
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckhand.session import ensure_checkpoint_dir

PART_KEYS = 4_000_000


def pack(arrays: dict[str, np.ndarray]) -> bytes:
    """Some named arrays as one value of a binary column."""
    columns = {k: pa.LargeListArray.from_arrays(pa.array([0, len(v)], pa.int64()), pa.array(v)) for k, v in arrays.items()}
    batch = pa.RecordBatch.from_pydict(columns)
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Shuffle files go as soon as the query that made them ends."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored(df: DataFrame) -> DataFrame:
    """A table written to the shared folder and read back, which cuts its lineage and takes less disk than a checkpoint."""
    folder = f"{ensure_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    with _shuffles_dropped(df.sparkSession):
        df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def share(parts: DataFrame) -> tuple[str, ...]:
    """Send the packed arrays in the column `data` to all executors; `mapped_parts` finds them by the names returned."""
    spark = parts.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/arrays-{uuid.uuid4().hex}"
    # The text writer puts the bytes of a string into the file as they are: each file is one value and a line end.
    with _shuffles_dropped(spark):
        parts.select(F.col("data").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)
    files = spark.read.text(folder).inputFiles()
    for f in files:
        spark.sparkContext.addFile(f)
    return tuple(f.rsplit("/", 1)[-1] for f in files)


@functools.lru_cache(maxsize=16)
def mapped_parts(names: tuple[str, ...]) -> list[dict[str, np.ndarray]]:
    """The arrays of every part, in the order of their first array's first value."""
    parts = []
    for file in (pa.memory_map(SparkFiles.get(name)) for name in names):
        if file.size():  # a task without rows may leave an empty file
            batch = pa.ipc.open_stream(file).read_next_batch()
            parts.append({k: batch.column(k).values.to_numpy() for k in batch.schema.names})
    return sorted(parts, key=lambda p: next(iter(p.values()))[0])


def share_counts(counts: DataFrame) -> tuple[str, ...]:
    """Share a table `(key long, n long)` with distinct keys, for `find_counts`."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("key", pa.int64()), ("n", pa.int64())]))
        if len(table):
            data = pack({"key": table["key"].to_numpy(), "n": table["n"].to_numpy()})
            yield pa.record_batch({"data": pa.array([data], pa.binary())})

    parts = max(1, math.ceil(counts.count() / PART_KEYS))
    ordered = counts.select("key", "n").repartitionByRange(parts, "key").sortWithinPartitions("key")
    return share(ordered.mapInArrow(packed, "data binary"))


def find_counts(names: tuple[str, ...], keys: np.ndarray) -> np.ndarray:
    """The shared count of each key, 0 for a key without one."""
    keys, out = keys.view(np.int64), np.zeros(len(keys), np.int64)
    parts = mapped_parts(names)
    part_of = np.searchsorted([p["key"][0] for p in parts], keys, "right") - 1 if len(parts) > 1 else None
    for i, part in enumerate(parts):
        mine = slice(None) if part_of is None else np.flatnonzero(part_of == i)
        wanted = keys[mine]
        at = np.minimum(np.searchsorted(part["key"], wanted), len(part["key"]) - 1)
        out[mine] = np.where(part["key"][at] == wanted, part["n"][at], 0)
    return out

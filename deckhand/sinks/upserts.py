"""Keyed results that a stream updates: every micro-batch adds new versions, and compaction removes old ones.

    <path>/batch_id=N/         the keys that micro-batch N changed, overwritten if the batch is replayed
    <path>-compacted/<name>/   one version per key, from all batches up to some number
    <path>-compacted/CURRENT   the name and that number

Readers take the compacted versions and the batches after them, and of these the
newest version of every key. Compaction writes a new folder and then replaces the
small file, so readers see the same keys whether it has not begun, is at work, was
stopped halfway or is done.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckhand.session import delete_own_path, list_dirs, path_exists, read_small_file, write_small_file

# Folders that this process has written; only these are ever removed.
_WRITTEN: set[str] = set()


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Store the versions that a micro-batch made."""
    target = f"{path}/batch_id={batch_id}"
    batch.write.mode("overwrite").parquet(target)
    _WRITTEN.add(target)


def _state(spark: SparkSession, path: str) -> tuple[str | None, int]:
    """Folder of the compacted versions and the last batch in them."""
    name, _, last = (read_small_file(spark, f"{path}-compacted/CURRENT") or "").partition(" ")
    return (f"{path}-compacted/{name}", int(last)) if name else (None, -1)


def _batches(spark: SparkSession, path: str) -> dict[int, str]:
    found = (d.rstrip("/").rsplit("=", 1)[-1] for d in list_dirs(spark, path) if "/batch_id=" in d)
    return {int(n): f"{path}/batch_id={n}" for n in found if path_exists(spark, f"{path}/batch_id={n}/_SUCCESS")}


def stored_versions(spark: SparkSession, path: str) -> DataFrame:
    """All versions that readers take into account, with the `batch_id` that wrote each."""
    compacted, last = _state(spark, path)
    newer = [d for n, d in sorted(_batches(spark, path).items()) if n > last]
    parts = [spark.read.parquet(compacted)] if compacted else []
    parts += [spark.read.option("basePath", path).parquet(*newer).withColumn("batch_id", F.col("batch_id").cast("long"))] if newer else []
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def latest_versions(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest version of every key."""
    return _newest(stored_versions(spark, path), keys).drop("batch_id")


def _newest(versions: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in versions.columns if c not in keys]
    return versions.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v")).select(*keys, "_v.*")


def compact(spark: SparkSession, path: str, keys: list[str]) -> None:
    """Store one version per key in place of all batches so far. The stream may go on or restart afterwards."""
    last = max(_batches(spark, path), default=-1)
    if last <= _state(spark, path)[1]:
        return
    name = uuid.uuid4().hex
    target = f"{path}-compacted/{name}"
    _newest(stored_versions(spark, path), keys).write.parquet(target)
    _WRITTEN.add(target)
    write_small_file(spark, f"{path}-compacted/CURRENT", f"{name} {last}")


def drop_superseded(spark: SparkSession, path: str) -> None:
    """Remove the versions that compaction replaced, as far as this process wrote them.

    Call it when readers that began before the last compaction are done.
    """
    compacted, last = _state(spark, path)
    old = {d for n, d in _batches(spark, path).items() if n <= last}
    old |= {d for d in _WRITTEN if d.startswith(f"{path}-compacted/") and d != compacted}
    for folder in sorted(old & _WRITTEN):
        delete_own_path(spark, folder)
        _WRITTEN.discard(folder)

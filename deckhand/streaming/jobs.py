"""Structured Streaming versions of the landing, cleaning and monitoring jobs.

Every stream keeps its progress in a checkpoint folder, so a restart resumes
where the last committed micro-batch ended:

* append-only outputs (landed pages, curated rows, quarantine) use the file
  sink, whose commit log makes each micro-batch land exactly once;
* keyed results (card registry, fetch health, search counts) are streaming
  aggregations whose state lives in the checkpoint; every micro-batch writes
  the keys it changed to an upsert store (`sinks.upserts`), from which readers
  take the newest version of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deckhand.operators.cleaning import curated_exprs, has_value
from deckhand.sinks import upserts
from deckhand.sources import feed_log as fl


def _start(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", partition_by=None, once: bool = True) -> StreamingQuery:
    w = df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if once else w
    return w.start()


def _upsert_sink(df: DataFrame, path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Write the keys changed by each micro-batch to the upsert store under `path`."""
    write = lambda batch, batch_id: upserts.write_batch(batch, path, batch_id)
    w = df.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w
    return w.start()


# -------------------------------------------------------------- landing


def land_pages(stream: DataFrame, store: str, quarantine: str, checkpoint: str, once: bool = True) -> list[StreamingQuery]:
    """Land every usable fetched page into its run day's partition; quarantine the rest."""
    checked = fl.with_body_checks(stream)
    usable = checked.filter(F.col("ok")).select(
        "run_day", "url", "fetch_id", "fetched_at", "start_url",
        F.coalesce(F.col("n_elements"), F.lit(0)).cast("int").alias("n_elements"), "body",
    )
    rejected = checked.filter(~F.col("ok")).select("run_day", "url", "fetch_id", "fetched_at", "status", "reason", "body")
    return [
        _start(usable, store, checkpoint + "/landed", partition_by=["run_day"], once=once),
        _start(rejected, quarantine, checkpoint + "/quarantine", partition_by=["run_day"], once=once),
    ]


def landed_store(spark: SparkSession, store: str) -> DataFrame:
    """One row per `(run_day, url)`: its latest usable attempt (latest fetched_at, then fetch_id)."""
    pages = spark.read.parquet(store)
    best = pages.groupBy("run_day", "url").agg(
        F.max_by(F.struct("fetch_id", "n_elements"), F.struct("fetched_at", "fetch_id")).alias("p")
    )
    return best.select("run_day", "url", "p.fetch_id", "p.n_elements")


# ------------------------------------------------------------- cleaning


def clean_cards(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append the curated rows of arriving snapshot rows to their run day's partition."""
    curated = stream.filter(has_value(F.col("imageUrl"))).select("run_day", *curated_exprs())
    return _start(curated, out, checkpoint, partition_by=["run_day"], once=once)


# ------------------------------------------------------------- registry


def card_registry(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keyed card registry; the version of the latest run day wins whatever the arrival order."""
    cards = stream.filter(F.col("id").isNotNull())
    # The smallest is the first row of the latest day; rows in one place go by their content, null first.
    first = F.struct((-F.unix_date("run_day")).alias("d"), "page", "pos", "name", "imageUrl", "rarity")
    agg = cards.groupBy("id").agg(
        F.min(first).alias("v"),
        F.min("run_day").alias("first_seen"),
        F.max("run_day").alias("last_seen"),
        F.collect_set("run_day").alias("days"),
    )
    out_df = agg.select(
        "id", "v.name", "v.imageUrl", "v.rarity", "first_seen", "last_seen",
        F.size("days").cast("int").alias("days_listed"),
    )
    return _upsert_sink(out_df, out, checkpoint, once)


# ------------------------------------------------------------ monitoring


def fetch_health(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Attempts, failures and last status per run day and chain, repeated log lines once.

    Every fetch id seen is kept as state, so a line counts however late it comes.
    """
    unique = stream.dropDuplicates(["fetch_id"])
    failed = F.col("status").isNull() | (F.col("status") != 200)
    order = F.struct("fetched_at", "fetch_id")
    agg = unique.groupBy("run_day", "start_url").agg(
        F.count("*").alias("attempts"),
        F.count(F.when(failed, 1)).alias("failures"),
        F.max_by(F.struct("status", "fetched_at"), order).alias("last"),
    )
    out_df = agg.select(
        "run_day", "start_url", "attempts", "failures",
        F.col("last.status").alias("last_status"), F.col("last.fetched_at").alias("last_at"),
    )
    return _upsert_sink(out_df, out, checkpoint, once)


def search_counts(stream: DataFrame, out: str, checkpoint: str, once: bool = True, minutes: int = 10) -> StreamingQuery:
    """Requests and errors per tumbling window of request time, route and client; see `search_windows`.

    Repeated log lines count once. There is no watermark: every request id seen
    is kept as state, so a request logged days late still updates its window. Each
    client of a window has a state row of its own, so none grows with their number.
    """
    unique = stream.dropDuplicates(["request_id"])
    agg = unique.groupBy(F.window("requested_at", f"{minutes} minutes").alias("w"), "route", "client_id").agg(
        F.count("*").alias("requests"),
        F.count(F.when(F.col("status") == 500, 1)).alias("errors"),
    )
    out_df = agg.select(F.col("w.start").alias("window_start"), "route", "client_id", "requests", "errors")
    return _upsert_sink(out_df, out, checkpoint, once)


def search_windows(spark: SparkSession, path: str) -> DataFrame:
    """Requests, errors and clients per window and route, from what `search_counts` has written."""
    clients = upserts.latest_versions(spark, path, ["window_start", "route", "client_id"])
    return clients.groupBy("window_start", "route").agg(
        F.sum("requests").alias("requests"), F.sum("errors").alias("errors"), F.count("*").alias("clients")
    )

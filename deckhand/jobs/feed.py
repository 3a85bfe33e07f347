"""Jobs over the fetch log (`feed_pages`): validation, chains, landing and the daily run."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckhand.functions.keys import as_date, at_least_a_day_late, whole_hours_after
from deckhand.operators.chains import walk_chains
from deckhand.plans import daily
from deckhand.schemas import CARD_FIELDS
from deckhand.session import checkpoint, read_table, storage_root
from deckhand.sinks import keyed, storage
from deckhand.sources import feed_log as fl
from deckhand.sources.pages import parse_pages

# The first day of the recorded fetch log, the default day of the fetch jobs.
FETCH_DAY = _dt.date(2026, 10, 31)


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_pages")


def dedupe_fetch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetch log with one row per attempt."""
    return fl.dedupe_fetch_log(feed(spark, tables_dir)).select(*fl.FEED_LOG_COLUMNS)


def validate_page_bodies(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Classify every attempt's response; unusable ones go to a quarantine table with their body.

    Each call publishes a new version of that table, which `keyed.current` reads.
    """
    checked = fl.with_body_checks(fl.dedupe_fetch_log(feed(spark, tables_dir)))
    unusable = checked.filter(F.col("reason") != fl.REASON_OK).select(
        "fetch_id", "run_day", "start_url", "url", "status", "fetched_at", "reason", "body"
    )
    target = storage.zone(storage_root(spark, root), "quarantine/pages")
    keyed.publish(storage.spread_by_day(unusable, ["run_day"]), target, partition_by=("run_day",))
    return checked.select("fetch_id", "run_day", "url", "reason", "n_elements")


def _accepted_ok(log: DataFrame) -> DataFrame:
    acc = fl.accepted_attempts(log)
    return acc.filter(F.col("ok")).select("run_day", "url", "fetch_id")


def _accepted_bodies(log: DataFrame) -> DataFrame:
    """Bodies of usable accepted attempts, fetched by a join on fetch id."""
    return fl.bodies_of(log, _accepted_ok(log))


def explode_page_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per card element of every accepted usable page, with the nine known fields."""
    pages = _accepted_bodies(feed(spark, tables_dir))
    exploded = parse_pages(pages).select("run_day", "url", F.posexplode("cards").alias("element", "card"))
    return exploded.select(
        "run_day", "url", F.col("element").cast("int").alias("element"),
        *[F.col("card").getField(c).alias(c) for c in CARD_FIELDS],
    )


def card_field_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which top-level card fields the accepted pages carry, by JSON kind, per run day."""
    known = F.array(*[F.lit(c) for c in CARD_FIELDS])
    pages = _accepted_bodies(feed(spark, tables_dir))
    cards = pages.select("run_day", F.explode(fl.cards_array(fl.parsed_body(F.col("body")))).alias("card"))
    objects = cards.filter(F.col("card").isNotNull() & F.schema_of_variant("card").startswith("OBJECT"))
    members = objects.select(
        "run_day",
        F.explode(F.try_variant_get("card", "$", "map<string,variant>")).alias("field", "value"),
    )
    schema = F.schema_of_variant("value")
    kind = (
        F.when(F.col("value").isNull() | (schema == "VOID"), F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )
    g = members.groupBy("run_day", "field", kind.alias("kind")).agg(F.count("*").alias("cards"))
    return g.select("run_day", "field", "kind", "cards", F.array_contains(known, F.col("field")).alias("known"))


def fetch_attempt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, failures, retries and timing per chain and run day."""
    log = fl.dedupe_fetch_log(feed(spark, tables_dir))
    per_url = log.groupBy("run_day", "start_url", "url").agg(
        F.count("*").alias("n"),
        F.count(F.when(F.col("status") == 200, 1)).alias("ok"),
        F.count(F.when(F.col("status").isNotNull() & (F.col("status") != 200), 1)).alias("http_errors"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("timeouts"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        F.sum("elapsed_ms").alias("ms"),
    )
    return per_url.groupBy("run_day", "start_url").agg(
        F.sum("n").alias("attempts"),
        F.count("*").alias("urls"),
        F.sum("ok").alias("ok"),
        F.sum("http_errors").alias("http_errors"),
        F.sum("timeouts").alias("timeouts"),
        F.count(F.when(F.col("n") > 1, 1)).alias("retried_urls"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("ms").cast("long").alias("total_ms"),
    )


def late_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts that arrived a day or more after their run day."""
    log = fl.dedupe_fetch_log(feed(spark, tables_dir))
    late = log.filter(at_least_a_day_late(F.col("fetched_at"), F.col("run_day")))
    hours = whole_hours_after(F.col("fetched_at"), F.col("run_day"))
    return late.select("fetch_id", "run_day", "url", "fetched_at", hours.alias("hours_late"))


def fetch_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 95th percentile request time per run day (timeouts included)."""
    log = fl.dedupe_fetch_log(feed(spark, tables_dir))
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95], 10000)
    return log.groupBy("run_day").agg(q.alias("q")).select(
        "run_day", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p95")
    )


def _walk(spark: SparkSession, tables_dir: str, max_pages, revisit_ends: bool):
    log = feed(spark, tables_dir)
    accepted = checkpoint(fl.accepted_attempts(log))
    steps, chains = walk_chains(accepted, fl.chain_entries(log), max_pages, revisit_ends)
    return accepted, steps, chains


def chain_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every chain ended: complete, looped, failed or missing a page."""
    _, _, chains = _walk(spark, tables_dir, None, True)
    return chains


def page_chain_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chain's pages in link order, with the accepted attempt's status and usability."""
    accepted, steps, _ = _walk(spark, tables_dir, None, True)
    return steps.join(accepted.select("run_day", "url", "status", "ok"), ["run_day", "url"]).select(
        "run_day", "start_url", "position", "url", "status", "ok"
    )


def cap_pages(spark: SparkSession, tables_dir: str, max_pages: int = daily.DEFAULT_MAX_PAGES) -> DataFrame:
    """The first `max_pages` pages of every chain, loops repeating, as the daily fetch takes them."""
    _, steps, _ = _walk(spark, tables_dir, max_pages, max_pages is None)
    return steps


def land_raw_day(
    spark: SparkSession, tables_dir: str, day=FETCH_DAY, max_pages: int | None = daily.DEFAULT_MAX_PAGES,
    root: str | None = None,
) -> DataFrame:
    """Land one day's pages from the fetch log; returns the pages landed, read back."""
    landing = daily.land_raw_day(spark, feed(spark, tables_dir), storage_root(spark, root), as_date(day), max_pages)
    return landing.landed.select("run_day", "start_url", "page_no", "url", "n_elements")


def run_daily(
    spark: SparkSession, tables_dir: str, day=FETCH_DAY, max_pages: int | None = daily.DEFAULT_MAX_PAGES,
    root: str | None = None,
) -> DataFrame:
    """The whole daily flow for one day; returns the published serving table."""
    return daily.run_daily(spark, feed(spark, tables_dir), storage_root(spark, root), as_date(day), max_pages)


def resume_after_stop(
    spark: SparkSession, tables_dir: str, day=FETCH_DAY, stop_after: str = "curated", root: str | None = None
) -> DataFrame:
    """Stop a daily run after a stage, then resume it; returns the serving table after the restart."""
    r = storage_root(spark, root)
    log = feed(spark, tables_dir)
    try:
        daily.run_daily(spark, log, r, as_date(day), stop_after=stop_after, flow="resumable")
    except daily.StopRun:
        pass
    return daily.run_daily(spark, log, r, as_date(day), resume=True, flow="resumable")

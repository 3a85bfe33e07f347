"""Jobs over the API request log (`search_requests`): traffic, latency, clients and terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckhand.functions.keys import utc_date
from deckhand.functions.text import js_trim, normalize_term
from deckhand.operators.related import WIDE_FROM, related_items
from deckhand.schemas import ROUTE_SEARCH
from deckhand.session import read_table

SESSION_GAP_SECONDS = 30 * 60
# Hash slices of a day's terms ranked separately before the day's final top-k.
TOP_SLICES = 64


def requests(spark: SparkSession, tables_dir: str, route: str | None = None) -> DataFrame:
    """The request log, of one route if given, with one row per request id (repeated log lines are identical)."""
    log = read_table(spark, tables_dir, "search_requests")
    if route is not None:
        log = log.filter(F.col("route") == F.lit(route))
    return log.dropDuplicates(["request_id"])


def with_day(df: DataFrame) -> DataFrame:
    """Add the UTC date of the request."""
    return df.withColumn("day", utc_date(F.col("requested_at")))


def searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name searches with their normalized term (trimmed, lower-cased; '' when blank)."""
    reqs = requests(spark, tables_dir, ROUTE_SEARCH)
    return with_day(reqs).withColumn("nterm", F.coalesce(normalize_term(F.col("term")), F.lit("")))


def traffic_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors, clients and latency per day and route."""
    reqs = with_day(requests(spark, tables_dir))
    return reqs.groupBy("day", "route").agg(
        F.count("*").alias("requests"),
        F.count(F.when(F.col("status") == 500, 1)).alias("errors"),
        F.countDistinct("client_id").alias("clients"),
        F.max("latency_ms").alias("latency_max"),
        F.avg("latency_ms").cast("double").alias("latency_mean"),
    )


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile response time per day and route."""
    reqs = with_day(requests(spark, tables_dir))
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], 10000)
    return reqs.groupBy("day", "route").agg(q.alias("q")).select(
        "day", "route", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p95", "p99"))]
    )


def distinct_clients_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.008) -> DataFrame:
    """Estimated distinct clients per day (HyperLogLog++)."""
    reqs = with_day(read_table(spark, tables_dir, "search_requests"))
    return reqs.groupBy("day").agg(F.approx_count_distinct("client_id", rsd).alias("clients"))


def new_clients_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active, first-time and returning clients per day."""
    active = with_day(requests(spark, tables_dir)).select("client_id", "day").distinct()
    first = active.groupBy("client_id").agg(F.min("day").alias("first_day"))
    j = active.join(first, "client_id")
    g = j.groupBy("day").agg(
        F.count("*").alias("active"),
        F.count(F.when(F.col("day") == F.col("first_day"), 1)).alias("new"),
    )
    return g.select("day", "active", "new", (F.col("active") - F.col("new")).alias("returning"))


def session_requests(spark: SparkSession, tables_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Every request with the start of its client's session and its normalized search term, null when blank.

    Requests of a client separated by more than `gap_seconds` start a new session.

    Sessions are first cut within each client's hour (UTC), so one very
    active client is spread over many tasks; the per-hour pieces, at most 24
    per client and day, are then chained across hour boundaries per client,
    and every request is tagged with its session start.
    """
    hour = F.floor(F.unix_micros("requested_at") / F.lit(3_600_000_000))
    reqs = requests(spark, tables_dir).select(
        "request_id", "client_id", hour.alias("hour"), "requested_at", "route",
        F.when(F.col("route") == ROUTE_SEARCH, F.nullif(normalize_term(F.col("term")), F.lit(""))).alias("nterm"),
    )
    ts = F.unix_micros("requested_at")
    gap = F.lit(gap_seconds * 1_000_000)
    w = Window.partitionBy("client_id", "hour").orderBy("requested_at", "request_id")
    local = reqs.select(
        "*",
        F.sum((F.coalesce(ts - F.lag(ts).over(w), gap + 1) > gap).cast("int"))
        .over(w.rowsBetween(Window.unboundedPreceding, 0))
        .alias("piece"),
    )
    pieces = local.groupBy("client_id", "hour", "piece").agg(
        F.min("requested_at").alias("p_start"), F.max("requested_at").alias("p_end")
    )
    wp = Window.partitionBy("client_id").orderBy("p_start")
    pstart = F.unix_micros("p_start")
    prev_end = F.lag(F.unix_micros("p_end")).over(wp)
    chained = pieces.select(
        "client_id", "hour", "piece", "p_start",
        F.sum((F.coalesce(pstart - prev_end, gap + 1) > gap).cast("int"))
        .over(wp.rowsBetween(Window.unboundedPreceding, 0))
        .alias("session"),
    )
    starts = chained.groupBy("client_id", "session").agg(F.min("p_start").alias("session_start"))
    tags = chained.join(starts, ["client_id", "session"]).select("client_id", "hour", "piece", "session_start")
    return local.join(tags, ["client_id", "hour", "piece"])


def client_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Start, end, requests and distinct terms of every client session."""
    return session_requests(spark, tables_dir, gap_seconds).groupBy("client_id", "session_start").agg(
        F.max("requested_at").alias("session_end"),
        F.count("*").alias("requests"),
        F.count(F.when(F.col("route") == ROUTE_SEARCH, 1)).alias("searches"),
        F.countDistinct("nterm").alias("distinct_terms"),
    ).select("client_id", "session_start", "session_end", "requests", "searches", "distinct_terms")


def related_searches(spark: SparkSession, tables_dir: str, top: int = 5, wide_from: int = WIDE_FROM) -> DataFrame:
    """For each search term, the terms most often searched in the same client session."""
    tagged = session_requests(spark, tables_dir).filter(F.col("nterm").isNotNull())
    session = F.struct("client_id", "session_start").alias("group")
    found = related_items(tagged.select(session, F.col("nterm").alias("item")).distinct(), top, wide_from)
    return found.select(F.col("item").alias("term"), "rank", "related", F.col("shared").alias("sessions"))


def top_search_terms(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The most requested normalized terms of each day."""
    s = searches(spark, tables_dir).filter(F.col("nterm") != "")
    counts = s.groupBy("day", F.col("nterm").alias("term")).agg(
        F.count("*").alias("requests"), F.countDistinct("client_id").alias("clients")
    )
    # Two-level top-k: the best `top` of every (day, term-hash slice) first, so no day's
    # distinct terms are ranked in one task; the day's best are among those.
    order = [F.desc("requests"), F.asc("term")]
    salt = F.pmod(F.xxhash64("term"), F.lit(TOP_SLICES))
    local = Window.partitionBy("day", "_slice").orderBy(*order)
    short = (
        counts.select("*", salt.alias("_slice"))
        .select("*", F.row_number().over(local).alias("_r"))
        .filter(F.col("_r") <= top)
    )
    w = Window.partitionBy("day").orderBy(*order)
    ranked = short.select("*", F.row_number().over(w).cast("int").alias("rank")).filter(F.col("rank") <= top)
    return ranked.select("day", "rank", "term", "requests", "clients")


def search_term_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, clients, raw spellings, first and last use and errors per normalized term."""
    s = searches(spark, tables_dir)
    return s.groupBy(F.col("nterm").alias("term")).agg(
        F.count("*").alias("requests"),
        F.countDistinct("client_id").alias("clients"),
        F.countDistinct("term").alias("raw_variants"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        F.count(F.when(F.col("status") == 500, 1)).alias("errors"),
    )


def wildcard_term_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search requests whose trimmed term carries live pattern characters."""
    reqs = requests(spark, tables_dir, ROUTE_SEARCH)
    t = js_trim(F.col("term"))
    s = reqs.select("request_id", t.alias("term")).filter(F.col("term").isNotNull() & (F.col("term") != ""))
    has_pct = F.col("term").contains("%")
    has_us = F.col("term").contains("_")
    has_bs = F.col("term").contains("\\")
    return s.filter(has_pct | has_us | has_bs).select(
        "request_id", "term", has_pct.alias("has_percent"), has_us.alias("has_underscore"), has_bs.alias("has_backslash")
    )

"""The fetch log: one row per HTTP attempt of the daily page fetch.

The log is what the fetcher (live, see `sources.http_pages`) or a replay of
it produces: `fetch_id, run_day, start_url, page_no, url, status, fetched_at,
elapsed_ms, next_url, body`. The functions here classify responses, pick the
accepted attempt of every page and find where every chain starts. Bodies are
parsed once, in the scan stage, and only small link columns cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckhand.schemas import CARD_SCHEMA

FEED_LOG_COLUMNS = [
    "fetch_id", "run_day", "start_url", "page_no", "url",
    "status", "fetched_at", "elapsed_ms", "next_url", "body",
]

# Why an attempt's response cannot be landed; first match wins.
REASON_TIMEOUT = "timeout"
REASON_HTTP = "http_error"
REASON_NOT_JSON = "not_json"
REASON_NOT_OBJECT = "not_object"
REASON_NO_CARDS = "no_cards"
REASON_EMPTY = "empty"
REASON_OK = "ok"


def dedupe_fetch_log(log: DataFrame) -> DataFrame:
    """One row per fetch_id; repeated log lines are identical, so any copy is right."""
    return log.dropDuplicates(["fetch_id"])


# Stands after a body while it is parsed; only a body that is one whole document leaves it in second place.
_END = "end of the body"


def parsed_body(body: Column) -> Column:
    """The body as a VARIANT; null when it is not one complete JSON document.

    The parser stops after the first document and ignores what follows, so the
    body is parsed as the first of two elements, and the second must be in its
    place. An object may repeat a member name; the last one counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]')))
    second = F.try_variant_get(pair, "$[1]", "string") == _END
    return F.when(second & F.try_variant_get(pair, "$[2]", "variant").isNull(), F.try_variant_get(pair, "$[0]", "variant"))


def cards_array(v: Column, path: str = "$") -> Column:
    """The `cards` member as an array of VARIANT; null when absent, null or not an array."""
    return F.try_variant_get(v, f"{path}.cards", "array<variant>")


def page_cards(v: Column, path: str = "$") -> Column:
    """The `cards` member as an array of cards with the known fields.

    Each element is read on its own: one that is null or not an object becomes a card
    of nulls, a field of another type than declared is null, and the other cards
    keep what they have.
    """
    fields = lambda card: [F.try_variant_get(card, f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in CARD_SCHEMA]
    return F.transform(cards_array(v, path), lambda card: F.struct(*fields(card)))


def with_body_checks(log: DataFrame) -> DataFrame:
    """Add `reason`, `n_elements` and `ok` (status 200 with a JSON-object body)."""
    cols = log.columns
    parsed = log.select("*", parsed_body(F.col("body")).alias("_v"))
    v = F.col("_v")
    cards = cards_array(v)
    member = F.try_variant_get(v, "$.cards", "variant")
    reason = (
        F.when(F.col("status").isNull(), F.lit(REASON_TIMEOUT))
        .when(F.col("status") != 200, F.lit(REASON_HTTP))
        .when(v.isNull(), F.lit(REASON_NOT_JSON))
        .when(~F.schema_of_variant(v).startswith("OBJECT"), F.lit(REASON_NOT_OBJECT))
        .when(member.isNull() | F.is_variant_null(member), F.lit(REASON_NO_CARDS))
        .when(F.size(cards) == 0, F.lit(REASON_EMPTY))
        .otherwise(F.lit(REASON_OK))
    )
    staged = parsed.select(*cols, reason.alias("reason"), F.size(cards).alias("_n"))
    return staged.select(
        *cols,
        "reason",
        F.when(F.col("reason").isin(REASON_OK, REASON_EMPTY), F.col("_n")).cast("int").alias("n_elements"),
        F.col("reason").isin(REASON_OK, REASON_EMPTY, REASON_NO_CARDS).alias("ok"),
    )


def landed_elements(body: Column) -> Column:
    """Length of a usable body's cards array counting nulls; 0 when absent, null or empty."""
    return F.coalesce(F.size(cards_array(parsed_body(body))), F.lit(0)).cast("int")


def accepted_attempts(log: DataFrame) -> DataFrame:
    """The accepted attempt of every `(run_day, url)`: latest fetched_at, then larger fetch_id.

    Only link columns and the ok flag travel through the shuffle; the body
    check runs map-side. Repeated log lines collapse naturally since they are
    equal in every column.
    """
    small = with_body_checks(log).select(
        "run_day", "url", "fetch_id", "fetched_at", "status", "next_url", "ok", "start_url", "page_no"
    )
    order = F.struct("fetched_at", "fetch_id")
    picked = small.groupBy("run_day", "url").agg(
        F.max_by(F.struct("fetch_id", "fetched_at", "status", "next_url", "ok", "start_url", "page_no"), order).alias("a")
    )
    return picked.select("run_day", "url", "a.*")


def bodies_of(log: DataFrame, picked: DataFrame) -> DataFrame:
    """`picked` (with `fetch_id`) joined to the bodies of those attempts.

    The small side holds one row per picked attempt, so the join does not move
    the log's bodies (Spark broadcasts it when its measured size allows);
    repeated log lines are dropped after the join, among picked pages only.
    """
    joined = picked.join(log.select("fetch_id", "body"), "fetch_id")
    return joined.dropDuplicates(["fetch_id"])


def chain_entries(log: DataFrame) -> DataFrame:
    """First page of each `(run_day, start_url)` chain.

    The start URL is the entry when it was requested itself; otherwise the
    chain begins at the URL the run requested first (loop counter 1), taking
    the latest such attempt.
    """
    firsts = (
        log.filter(F.col("page_no") == 1)
        .groupBy("run_day", "start_url")
        .agg(F.max_by("url", F.struct("fetched_at", "fetch_id")).alias("first_url"))
    )
    requested = log.select("run_day", F.col("url").alias("start_url")).distinct().withColumn("_self", F.lit(True))
    chains = log.select("run_day", "start_url").distinct()
    return (
        chains.join(firsts, ["run_day", "start_url"], "left")
        .join(requested, ["run_day", "start_url"], "left")
        .select(
            "run_day",
            "start_url",
            F.when(F.col("_self"), F.col("start_url")).otherwise(F.coalesce("first_url", "start_url")).alias("url"),
        )
    )

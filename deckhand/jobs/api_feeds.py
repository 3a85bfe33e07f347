"""One snapshot of cards from all feeds of the card API, taken from a recording of its responses.

The recording (`api_responses`) has a row per URL that the API answers. Every
start URL begins a feed whose pages name the next one in their `Link` header.
A feed counts only as a whole: one page that is missing or unusable leaves it out
and puts it on the list of failed feeds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckhand.operators.chains import END, LOOP, MISSING, walk_chains
from deckhand.schemas import CARD_FIELDS
from deckhand.session import checkpoint, read_table, storage_root
from deckhand.sinks import keyed, storage
from deckhand.sources.feed_log import with_body_checks

# The day on which the recording was made.
RECORDED_DAY = dt.date(2026, 11, 2)
ZONE, FAILED_FEEDS = "api_feeds", "failed"
REASON_NO_RESPONSE = "no_response"

_NEXT = r'(?i)<([^>]*)>(?=[^<]*;\s*rel\s*=\s*(?:"(?:[^"]*\s)?next(?:\s[^"]*)?"|next\s*(?:[;,]|$)))'


def next_link(link: Column) -> Column:
    """The URL that a `Link` header marks as the next page, in whatever place; null if there is none."""
    return F.nullif(F.regexp_extract(link, _NEXT, 1), F.lit(""))


def follow_feeds(responses: DataFrame, day=RECORDED_DAY) -> tuple[DataFrame, DataFrame]:
    """`(pages, failed)` of every feed of a recording.

    Pages, of complete feeds only: `start_url, page_no, url, fetch_id, body`, each
    once per feed. Failed feeds: `start_url, url, reason`, the page that failed and why.
    Of several responses for a URL the one recorded last counts.
    """
    checked = with_body_checks(responses.select("response_id", "url", "status", next_link(F.col("link")).alias("next_url"), "body"))
    latest = F.max_by(F.struct("response_id", "next_url", "ok", "reason"), "response_id")
    answers = checked.groupBy("url").agg(latest.alias("a")).select(F.lit(day).alias("run_day"), "url", "a.*")
    answers = checkpoint(answers)
    starts = responses.filter("is_start").select(F.lit(day).alias("run_day"), F.col("url").alias("start_url"), "url").distinct()
    steps, feeds = walk_chains(answers, starts)
    complete = F.col("ended").isin(END, LOOP)

    pages = steps.join(feeds.filter(complete).select("start_url"), "start_url").join(answers.select("url", "response_id"), "url")
    pages = pages.join(responses.select("response_id", "url", "body"), ["response_id", "url"])
    pages = pages.select("start_url", F.col("position").alias("page_no"), "url", F.col("response_id").alias("fetch_id"), "body")

    missing = F.col("ended") == MISSING
    failed = feeds.filter(~complete).join(answers.select(F.col("url").alias("last_url"), "next_url", "reason"), "last_url", "left")
    failed = failed.select(
        "start_url",
        F.when(missing, F.col("next_url")).otherwise(F.col("last_url")).alias("url"),
        F.when(missing, F.lit(REASON_NO_RESPONSE)).otherwise(F.col("reason")).alias("reason"),
    )
    return pages, failed


def failed_feeds(spark: SparkSession, root: str | None = None) -> DataFrame | None:
    """The feeds that the last snapshot had to leave out: `start_url, url, reason`."""
    return keyed.current(spark, f"{storage.zone(storage_root(spark, root), ZONE)}/{FAILED_FEEDS}")


def snapshot_api_feeds(spark: SparkSession, tables_dir: str, day=RECORDED_DAY, root: str | None = None) -> DataFrame:
    """Land the pages of all complete feeds and return their cards, one row per element of a page's `cards`.

    Pages are landed as whole JSON documents, failed feeds as a table of their own (`failed_feeds`).
    """
    zone = storage.zone(storage_root(spark, root), ZONE)
    pages, failed = follow_feeds(read_table(spark, tables_dir, "api_responses"), day)
    keyed.publish(failed, f"{zone}/{FAILED_FEEDS}")
    storage.write_raw(pages, zone, day)
    cards = storage.read_raw(spark, zone, day).select("start_url", F.col("page_no").alias("page"), F.posexplode("page.cards").alias("pos", "card"))
    return cards.select("start_url", "page", "pos", *[F.col("card")[c].alias(c) for c in CARD_FIELDS])

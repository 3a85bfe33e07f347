"""Chain walking, landing, the daily run, re-runs and resumption on hand-built fetch logs."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from deckhand.operators.chains import walk_chains
from deckhand.sources import feed_log as fl

DAY = dt.date(2024, 11, 17)
SCHEMA = (
    "fetch_id long, run_day date, start_url string, page_no int, url string, status int, "
    "fetched_at timestamp, elapsed_ms int, next_url string, body string"
)


def page(i, n):
    return '{"cards":[{"id":"c%d","name":"Card %d","imageUrl":"u%d","subtypes":["S",null]}]}' % (i, i, i)


def chain_log(spark, n, start="s://a", failing=None, loop_to=None, missing_after=None):
    """A made-up fetch log of one chain of `n` pages."""
    rows = []
    t0 = dt.datetime(2024, 11, 17, 2, 0, 0)
    for i in range(1, n + 1):
        url = f"{start}?page={i}"
        nxt = f"{start}?page={i + 1}" if i < n else None
        if loop_to and i == n:
            nxt = f"{start}?page={loop_to}"
        if missing_after and i == missing_after:
            nxt = f"{start}?page=999"
        status, body = 200, page(i, n)
        if failing == i:
            status, body, nxt = 500, "<html>error</html>", None
        rows.append((i, DAY, start, i, url, status, t0 + dt.timedelta(seconds=i), 100, nxt, body))
        if missing_after and i == missing_after:
            break
    return spark.createDataFrame(rows, SCHEMA)


def walk(log, cap, revisit):
    acc = fl.accepted_attempts(log)
    steps, chains = walk_chains(acc, fl.chain_entries(log), cap, revisit)
    return [r.url.rsplit("=", 1)[1] for r in steps.orderBy("position").collect()], chains.first()


@pytest.mark.parametrize("n,expected", [(1, 1), (11, 11), (12, 11), (30, 11)])
def test_cap_of_eleven_pages(spark, n, expected):
    urls, chain = walk(chain_log(spark, n), 11, False)
    assert len(urls) == expected
    assert urls == [str(i) for i in range(1, expected + 1)]


def test_uncapped_walk_ends_at_end(spark):
    urls, chain = walk(chain_log(spark, 37), None, True)
    assert len(urls) == 37 and chain.ended == "end" and chain.pages == 37


def test_loop_is_detected_or_repeated(spark):
    log = chain_log(spark, 5, loop_to=2)
    urls, chain = walk(log, None, True)
    assert urls == ["1", "2", "3", "4", "5"] and chain.ended == "loop"
    urls, _ = walk(log, 11, False)
    assert urls == ["1", "2", "3", "4", "5", "2", "3", "4", "5", "2", "3"]


def test_failure_and_missing_page(spark):
    urls, chain = walk(chain_log(spark, 8, failing=4), None, True)
    assert urls == ["1", "2", "3", "4"] and chain.ended == "failed"
    urls, chain = walk(chain_log(spark, 8, missing_after=3), None, True)
    assert urls == ["1", "2", "3"] and chain.ended == "missing"


def test_retry_is_accepted(spark):
    log = chain_log(spark, 3, failing=2)
    retry = spark.createDataFrame(
        [(99, DAY, "s://a", 2, "s://a?page=2", 200, dt.datetime(2024, 11, 17, 3), 50, "s://a?page=3", page(2, 3))], SCHEMA
    )
    urls, chain = walk(log.unionByName(retry), None, True)
    assert urls == ["1", "2", "3"] and chain.ended == "end"


@pytest.fixture()
def root(scratch):
    return os.path.join(scratch, "daily-" + uuid.uuid4().hex[:8])


def test_cap_pages_operator(spark):
    from deckhand.operators.chains import cap_pages

    pages = spark.createDataFrame([(f"s://a?page={i}", i) for i in range(1, 21)], "url string, page_no int")
    assert cap_pages(pages).count() == 11
    assert cap_pages(pages, None).count() == 20


def test_walk_without_broadcast_gives_the_same_pages(spark, monkeypatch):
    from deckhand.operators import chains

    log = chain_log(spark, 9, loop_to=3)
    small = walk(log, None, True), walk(log, 11, False)
    monkeypatch.setattr(chains, "BROADCAST_PAGES", 0)
    large = walk(log, None, True), walk(log, 11, False)
    assert [s[0] for s in small] == [s[0] for s in large]
    assert small[0][1].ended == large[0][1].ended == "loop"

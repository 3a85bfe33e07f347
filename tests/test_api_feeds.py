"""Feeds of the card API and the search box's completions, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from deckhand.jobs import api_feeds
from deckhand.session import storage_root

SCHEMA = "response_id long, url string, is_start boolean, status int, link string, body string"


def write(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{folder}/api_responses.parquet")
    return folder


def test_next_link_in_any_place(spark):
    cases = {
        '<u?a=1>; rel="next"': "u?a=1", '<p>; rel="prev", <n>; rel="next", <l>; rel="last"': "n", "<n>; title=x; rel=next": "n", '<n>; REL="last next"': "n",
        '<p>; rel="prev"': None, '<p>; rel="nextish"': None, "": None, None: None, '<a>; rel="prev", <b>; rel="last"': None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "link string").select("link", api_feeds.next_link(F.col("link")).alias("next"))
    assert {r.link: r.next for r in rows.collect()} == cases


def test_only_whole_feeds_are_landed(spark, scratch):
    page = lambda *cards: '{"cards": [' + ", ".join(cards) + '], "more": 1}'
    card = lambda i: f'{{"id": "{i}", "subtypes": ["a", null], "set": "X"}}'
    to = lambda url: f'<x>; rel="prev", <{url}>; rel="next"'
    rows = [
        (1, "a1", True, 200, to("a2"), page(card(1), "null", "7")), (2, "a1", True, 200, to("a2"), page(card(1), "null", "8")), (3, "a2", False, 200, to("a3"), "{}"),
        (4, "a3", False, 200, to("a2"), page(card(3), card(3))),  # leads back
        (5, "b1", True, 200, to("b2"), page(card(4))), (6, "b2", False, 500, None, "oops"),
        (7, "c1", True, 200, to("nowhere"), page(card(5))), (8, "d1", True, 200, None, page(card(6)) + "]"), (9, "e1", True, None, None, None),
        (10, "f1", True, 200, to("a3"), page()), (11, "g1", False, 200, None, page(card(9))),
    ]
    root = f"{scratch}/feeds-root"
    for _ in range(2):
        found = api_feeds.snapshot_api_feeds(spark, write(spark, rows, f"{scratch}/feeds"), root=root).collect()
        expected = [("a1", 1, 0, "1"), ("a1", 1, 1, None), ("a1", 1, 2, None), ("a1", 3, 0, "3"), ("a1", 3, 1, "3")]
        # f1 goes on with a3, which leads to a2 and back to a3.
        expected += [("f1", 2, 0, "3"), ("f1", 2, 1, "3")]
        assert sorted((r.start_url, r.page, r.pos, r.id) for r in found) == sorted(expected, key=lambda r: r[:3])
        assert {tuple(r.subtypes) for r in found if r.id} == {("a", None)}
        failed = {tuple(r) for r in api_feeds.failed_feeds(spark, root).collect()}
        assert failed == {("b1", "b2", "http_error"), ("c1", "nowhere", "no_response"), ("d1", "d1", "not_json"), ("e1", "e1", "timeout")}
    lines = [r.value for r in spark.read.text(f"{storage_root(spark, root)}/api_feeds/raw").collect()]
    assert len(lines) == 6 and all('"more": 1' in line or '"page":{}' in line for line in lines)
    assert api_feeds.snapshot_api_feeds(spark, write(spark, [], f"{scratch}/no-feeds"), root=root).count() == 0

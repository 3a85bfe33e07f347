"""The page parser and the live page source's chain following."""

from __future__ import annotations

import json

import pytest

from deckhand.sources import http_pages
from deckhand.sources.pages import parse_pages


class FakeApi:
    """A made-up paginated API: pages 1..n, page k links to k+1; optional broken page."""

    pages = 13
    broken = None

    def get(self, url, timeout):
        k = int(url.rsplit("=", 1)[1])
        if k == self.broken:
            return 200, {}, '{"cards": [ {"id": '
        headers = {"Link": f'<fake://p?page={k + 1}>; rel="next"'} if k < self.pages else {}
        return 200, headers, json.dumps({"cards": [{"id": str(k)}], "extra": k})


def reader(**options):
    opts = {"start_urls": json.dumps(["fake://p?page=1"]), "run_day": "2024-11-17"}
    opts.update({k: str(v) for k, v in options.items()})
    return http_pages.CardPagesReader(opts)


def test_chain_is_followed_and_capped(monkeypatch):
    monkeypatch.setattr(http_pages, "load_transport", lambda spec, arg=None: FakeApi())
    r = reader(max_pages=11)
    rows = list(r.read(r.partitions()[0]))
    assert [row[3] for row in rows] == list(range(1, 12))
    r = reader(max_pages="none")
    assert len(list(r.read(r.partitions()[0]))) == 13


def test_broken_page_fails_or_is_recorded(monkeypatch):
    api = FakeApi()
    api.broken = 3
    monkeypatch.setattr(http_pages, "load_transport", lambda spec, arg=None: api)
    r = reader(max_pages="none")
    with pytest.raises(http_pages.FetchError):
        list(r.read(r.partitions()[0]))
    r = reader(max_pages="none", on_error="record")
    rows = list(r.read(r.partitions()[0]))
    assert len(rows) == 3 and rows[-1][8] is None


def test_next_link_parsing():
    assert http_pages.next_link({"Link": '<https://a/b?page=2>; rel="next", <https://a/b?page=9>; rel="last"'}, {}) == "https://a/b?page=2"
    assert http_pages.next_link({}, {"next": "https://a/n"}) == "https://a/n"
    assert http_pages.next_link({}, {}) is None


def test_parse_pages_with_and_without_schema(spark):
    pages = spark.createDataFrame(
        [(1, '{"cards":[{"id":"1","name":"A","extra":{"x":1}}]}'), (2, '{"cards":[]}')], "page int, body string"
    )
    typed = parse_pages(pages)
    assert typed.columns == ["page", "cards"] and typed.count() == 2
    inferred = parse_pages(pages, schema=None)
    assert "extra" in inferred.schema["cards"].dataType.elementType.names


def test_parse_pages_fails_on_broken_body(spark):
    pages = spark.createDataFrame([(1, '{"cards":[{"id":')], "page int, body string")
    with pytest.raises(Exception):
        parse_pages(pages).collect()

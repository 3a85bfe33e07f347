"""A Python data source that fetches a paginated API on executors.

`spark.read.format("card_pages").option("start_urls", "u1,u2").load()` gives one
input partition per start URL; each partition follows its chain's `next`
links (the `Link: <...>; rel="next"` header, or a `next` member of the body),
one GET at a time with a timeout and no retry, and returns one row per
attempt in the fetch-log shape that the daily flow consumes. A page with an
error status, a timeout or a body that is not a JSON object fails the read
(option `on_error=fail`, the default) or is recorded and ends its chain
(`on_error=record`). `max_pages` caps every chain.

The transport is replaceable: option `transport` names `module:callable`
returning an object with `get(url, timeout) -> (status, headers, body)`, so
a recorded feed can be replayed through the same code. Spark calls the reader
again on every action, so land the pages before reusing them.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import importlib
import json
import re
import time
import urllib.error
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (
    DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

FETCH_SCHEMA = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("run_day", DateType()),
        StructField("start_url", StringType()),
        StructField("page_no", IntegerType()),
        StructField("url", StringType()),
        StructField("status", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("elapsed_ms", IntegerType()),
        StructField("next_url", StringType()),
        StructField("body", StringType()),
    ]
)

_LINK_NEXT = re.compile(r'<([^>]*)>\s*;\s*rel="?next"?', re.I)


class FetchError(RuntimeError):
    """A page could not be used: timeout, error status or a body that is not a JSON object."""


class UrllibTransport:
    """HTTP GET with the standard library."""

    def get(self, url: str, timeout: float):
        req = urllib.request.Request(url, headers={"Accept": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, dict(resp.headers), resp.read().decode("utf-8")
        except urllib.error.HTTPError as exc:
            return exc.code, dict(exc.headers or {}), exc.read().decode("utf-8", "replace")
        except (TimeoutError, urllib.error.URLError):
            return None, {}, None


def next_link(headers: dict, body_obj) -> str | None:
    """The next page: the `Link` header's rel=next, else a `next` member of the body."""
    for k, v in (headers or {}).items():
        if k.lower() == "link" and v:
            m = _LINK_NEXT.search(v)
            if m:
                return m.group(1)
    if isinstance(body_obj, dict) and isinstance(body_obj.get("next"), str):
        return body_obj["next"]
    return None


def load_transport(spec: str | None, arg: str | None = None):
    if not spec:
        return UrllibTransport()
    module, _, name = spec.partition(":")
    factory = getattr(importlib.import_module(module), name)
    return factory(arg) if arg is not None else factory()


class ChainPartition(InputPartition):
    def __init__(self, start_url: str):
        super().__init__(start_url)
        self.start_url = start_url


class CardPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        raw = options.get("start_urls", "")
        self.start_urls = json.loads(raw) if raw.strip().startswith("[") else [u for u in raw.split(",") if u]
        cap = options.get("max_pages", "11")
        self.max_pages = None if cap in ("", "none", "None") else int(cap)
        self.timeout = float(options.get("timeout", "10"))
        self.on_error = options.get("on_error", "fail")
        self.run_day = _dt.date.fromisoformat(options["run_day"]) if options.get("run_day") else _dt.date.today()

    def partitions(self):
        return [ChainPartition(u) for u in self.start_urls]

    def read(self, partition):
        transport = load_transport(self.options.get("transport"), self.options.get("transport_arg"))
        url, page_no, seen = partition.start_url, 0, set()
        while url:
            page_no += 1
            t0 = time.monotonic()
            status, headers, body = transport.get(url, self.timeout)
            elapsed = int((time.monotonic() - t0) * 1000)
            obj, nxt = None, None
            try:
                obj = json.loads(body) if body is not None else None
            except ValueError:
                obj = None
            usable = status == 200 and isinstance(obj, dict)
            if usable:
                nxt = next_link(headers, obj)
            key = f"{self.run_day}|{partition.start_url}|{page_no}"
            fetch_id = int.from_bytes(hashlib.blake2b(key.encode(), digest_size=8).digest()) >> 1
            yield (fetch_id, self.run_day, partition.start_url, page_no, url, status,
                   _dt.datetime.now(_dt.timezone.utc), elapsed, nxt, body)
            if not usable:
                if self.on_error == "fail":
                    raise FetchError(f"unusable page {url}: status {status}")
                return
            seen.add(url)
            if self.max_pages is not None and page_no >= self.max_pages:
                return
            if self.max_pages is None and nxt in seen:
                return
            url = nxt


class CardPagesSource(DataSource):
    """`format("card_pages")`: follow paginated JSON feeds on executors."""

    @classmethod
    def name(cls):
        return "card_pages"

    def schema(self):
        return FETCH_SCHEMA

    def reader(self, schema):
        return CardPagesReader(self.options)


def register(spark) -> None:
    """Make `format("card_pages")` available in a session."""
    spark.dataSource.register(CardPagesSource)


def read_pages(spark, start_urls, run_day=None, max_pages: int | None = 11, timeout: float = 10,
               on_error: str = "fail", transport: str | None = None, transport_arg: str | None = None):
    """Fetch the chains of `start_urls`; one row per attempt in the fetch-log shape."""
    from deckhand.session import ship_deckhand

    ship_deckhand(spark)
    register(spark)
    r = (
        spark.read.format("card_pages")
        .option("start_urls", json.dumps(list(start_urls)))
        .option("max_pages", "none" if max_pages is None else str(max_pages))
        .option("timeout", str(timeout))
        .option("on_error", on_error)
    )
    if run_day is not None:
        r = r.option("run_day", str(run_day))
    if transport:
        r = r.option("transport", transport)
    if transport_arg is not None:
        r = r.option("transport_arg", transport_arg)
    return r.load()

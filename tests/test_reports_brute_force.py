"""Reports without an exact statement, checked against brute force over the same rows."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

from deckhand import testing
from deckhand.jobs import feed, search_log, snapshots
from deckhand.sinks import keyed


def _rank_ok(values, got, q, tol=0.01):
    """`got` is a value whose rank range comes within `tol * n` of the exact rank ceil(q n)."""
    s = sorted(values)
    n = len(s)
    target = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(1, tol * n)


def test_latency_percentiles_ranks(spark, sf01):
    got = search_log.latency_percentiles(spark, sf01).collect()
    rows = search_log.with_day(search_log.requests(spark, sf01)).select("day", "route", "latency_ms").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.day, r.route)].append(r.latency_ms)
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.day, r.route)]
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(vals, v, q)


def test_fetch_latency_percentiles_ranks(spark, sf01):
    got = feed.fetch_latency_percentiles(spark, sf01).collect()
    rows = feed.dedupe_fetch_log(spark, sf01).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.run_day].append(r.elapsed_ms)
    for r in got:
        assert _rank_ok(groups[r.run_day], r.p50, 0.5) and _rank_ok(groups[r.run_day], r.p95, 0.95)


def test_distinct_clients_within_two_percent(spark, sf01):
    got = {r.day: r.clients for r in search_log.distinct_clients_daily(spark, sf01).collect()}
    exact = defaultdict(set)
    for r in search_log.with_day(search_log.requests(spark, sf01)).select("day", "client_id").collect():
        exact[r.day].add(r.client_id)
    assert set(got) == set(exact)
    for d, ids in exact.items():
        assert abs(got[d] - len(ids)) <= 0.02 * len(ids)


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def test_card_field_census_against_python(spark, odd_dir):
    got = {(r.run_day, r.field, r.kind): (r.cards, r.known) for r in feed.card_field_census(spark, odd_dir).collect()}
    log = feed.dedupe_fetch_log(spark, odd_dir).collect()
    best = {}
    for r in log:
        key = (r.run_day, r.url)
        if key not in best or (r.fetched_at, r.fetch_id) > (best[key].fetched_at, best[key].fetch_id):
            best[key] = r
    want = Counter()
    for r in best.values():
        if r.status != 200 or r.body is None:
            continue
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("cards"), list):
            continue
        for card in doc["cards"]:
            if isinstance(card, dict):
                for k, v in card.items():
                    want[(r.run_day, k, _kind(v))] += 1
    assert {k: v[0] for k, v in got.items()} == dict(want)


def test_dedupe_snapshot_keys_and_copies(spark, odd_dir):
    got = snapshots.dedupe_snapshot(spark, odd_dir).select("run_day", "id", "page", "pos", "copies").collect()
    sql = """
        SELECT run_day, id, arg_min(page, page * 100000 + pos) AS page, arg_min(pos, page * 100000 + pos) AS pos,
               CAST(count(*) AS INTEGER) AS copies
        FROM card_snapshots WHERE id IS NOT NULL GROUP BY run_day, id
    """
    _, want = testing.duckdb_rows(sql, odd_dir)
    assert testing.same_rows(got, want), testing.diff(got, want)


def test_quarantine_tables_hold_the_dropped_rows(spark, odd_dir, scratch):
    import uuid

    root = f"{scratch}/quarantine-{uuid.uuid4().hex[:6]}"
    checked = feed.validate_page_bodies(spark, odd_dir, root=root).collect()
    bad = {r.fetch_id for r in checked if r.reason != "ok"}
    held = keyed.current(spark, f"{root}/quarantine/pages").collect()
    assert {r.fetch_id for r in held} == bad and all(r.reason != "ok" for r in held)
    assert {r.fetch_id: r.body for r in held} == {
        r.fetch_id: r.body for r in feed.dedupe_fetch_log(spark, odd_dir).collect() if r.fetch_id in bad
    }
    dropped = snapshots.imageless_cards(spark, odd_dir, root=root).count()
    raw = snapshots.snapshots(spark, odd_dir)
    assert dropped == raw.filter("imageUrl IS NULL OR imageUrl = ''").count()
    assert keyed.current(spark, f"{root}/quarantine/imageless").count() == dropped

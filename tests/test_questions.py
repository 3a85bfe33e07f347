"""Related searches, answers to logged questions and demand for hidden cards against brute force, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from deckhand.jobs import snapshots
from deckhand.operators.related import related_items


def plain_related(sessions, top):
    shared = defaultdict(Counter)
    for items in sessions:
        for a in items:
            shared[a].update(items - {a})
    best = {a: sorted(c.items(), key=lambda x: (-x[1], x[0]))[:top] for a, c in shared.items()}
    return sorted((a, i, b, n) for a, rows in best.items() for i, (b, n) in enumerate(rows, 1))


def test_related_items_with_wide_groups(spark):
    draw = random.Random(8)
    terms = [f"t{i:02d}" for i in range(40)] + ["é", "Z"]
    sessions = [set(draw.sample(terms, draw.choice([1, 2, 3, 5, 12, 30, 42]))) for _ in range(60)]
    rows = [(i, t) for i, s in enumerate(sessions) for t in s]
    members = spark.createDataFrame(rows, "group long, item string")
    for wide_from in (1, 4, 20, 100):
        found = related_items(members, 5, wide_from)
        assert sorted(map(tuple, found.collect())) == plain_related(sessions, 5), wide_from


def test_one_endless_session_of_thousands_of_terms(spark):
    terms = [f"term {i:05d}" for i in range(8000)]
    rows = [("endless", t) for t in terms] + [("short", terms[7000]), ("short", terms[7001])]
    found = {(r.item, r.rank): (r.related, r.shared) for r in related_items(spark.createDataFrame(rows, "group string, item string"), 5).collect()}
    assert len(found) == 5 * len(terms)
    assert found[terms[7000], 1] == (terms[7001], 2) and found[terms[7000], 2] == (terms[0], 1)
    assert found[terms[0], 5] == (terms[5], 1)

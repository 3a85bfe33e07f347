"""History merges agree with rebuilds; sketches keep their error bounds; samples are exact."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from deckhand.jobs import search_log, snapshots
from deckhand.operators import cards as card_ops
from deckhand.operators import history
from deckhand.operators.heavy_hitters import frequent_items
from deckhand.operators.sampling import stratified_sample
from deckhand.schemas import CONTENT_COLUMNS


def _key(rows, cols):
    return sorted(tuple(r[c] for c in cols) for r in rows)


def test_daily_merges_equal_rebuild(spark, sf001):
    rows = card_ops.card_rows(snapshots.snapshots(spark, sf001), CONTENT_COLUMNS)
    days = sorted(r[0] for r in rows.select("run_day").distinct().collect())[:6]
    part = rows.filter(F.col("run_day").isin(days))
    rebuilt = history.history_versions(part, days[-1])
    merged = history.history_versions(part.filter(F.col("run_day") == days[0]), days[0])
    for d in days[1:]:
        merged = history.merge_history_day(merged, part.filter(F.col("run_day") == d), d)
        merged = spark.createDataFrame(merged.collect(), merged.schema)
    cols = ["id", "valid_from", "valid_to", "name", "is_current"]
    assert _key(merged.collect(), cols) == _key(rebuilt.collect(), cols)


def test_registry_upsert_is_idempotent_and_equals_rebuild(spark, sf001):
    rows = card_ops.card_rows(snapshots.snapshots(spark, sf001), history.REGISTRY_COLUMNS)
    days = sorted(r[0] for r in rows.select("run_day").distinct().collect())[:5]
    part = rows.filter(F.col("run_day").isin(days))
    reg = history.registry(part.filter(F.col("run_day") == days[0]))
    for d in days[1:] + [days[-1], days[2]]:
        reg = history.upsert_registry_day(reg, part.filter(F.col("run_day") == d), d)
        reg = spark.createDataFrame(reg.collect(), reg.schema)
    cols = ["id", "name", "rarity", "first_seen", "last_seen", "days_listed", "listed"]
    got = history.registry_view(reg, days[-1]).collect()
    want = history.registry_view(history.registry(part), days[-1]).collect()
    assert _key(got, cols) == _key(want, cols)


def test_heavy_hitters_bounds(spark, sf01):
    s = search_log.searches(spark, sf01).filter(F.col("nterm") != "")
    # A skewed made-up stream: one term is a third of all rows of its day.
    hot = s.select("day", F.lit("meadow").alias("term"))
    data = s.select("day", F.col("nterm").alias("term")).unionByName(hot).repartition(7)
    got = {(r.day, r.term): r.requests for r in frequent_items(data, "day", "term", 0.01, 0.001).collect()}
    exact = Counter((r.day, r.term) for r in data.collect())
    n = Counter(r.day for r in data.collect())
    for (d, t), c in exact.items():
        if c >= 0.01 * n[d]:
            assert (d, t) in got
        if c < 0.005 * n[d]:
            assert (d, t) not in got
    for (d, t), est in got.items():
        assert abs(est - exact[(d, t)]) <= 0.001 * n[d]


def test_stratified_sample_sizes(spark, sf01):
    cards = card_ops.last_day_cards(snapshots.snapshots(spark, sf01), ["rarity", "name"])
    sizes = Counter(r.rarity for r in cards.collect())
    a = stratified_sample(cards, "rarity", "id", 0.01, 7).collect()
    b = stratified_sample(cards, "rarity", "id", 0.01, 7).collect()
    assert sorted(r.id for r in a) == sorted(r.id for r in b)
    got = Counter(r.rarity for r in a)
    assert len({r.id for r in a}) == len(a)
    for stratum, n in sizes.items():
        assert math.floor(0.01 * n) <= got[stratum] <= math.ceil(0.01 * n)
        assert got[stratum] >= 1


def test_approx_distinct_within_two_percent(spark, sf01):
    est = {r.run_day: r.names for r in snapshots.approx_distinct_names(spark, sf01).collect()}
    snap = snapshots.snapshots(spark, sf01)
    exact = snap.select("run_day", F.lower(F.trim("name")).alias("n")).filter("n is not null and n != ''").groupBy("run_day").agg(F.countDistinct("n").alias("c"))
    for r in exact.collect():
        assert abs(est[r.run_day] - r.c) <= 0.02 * r.c


def test_stratified_sample_is_the_k_smallest_hashes(spark):
    # Made-up strata: one holds most rows, one is null, one has a single row.
    rows = [(f"id{i}", "big" if i % 10 else None) for i in range(5000)] + [("solo", "one")]
    df = spark.createDataFrame(rows, "id string, rarity string")
    got = stratified_sample(df, "rarity", "id", 0.01, 7).collect()
    u = {r.id: r.u for r in df.select("id", F.pmod(F.xxhash64(F.lit(7), F.col("id")), F.lit(1 << 53)).alias("u")).collect()}
    by = {}
    for i, s in rows:
        by.setdefault(s, []).append(i)
    want = set()
    for s, ids in by.items():
        k = math.ceil(0.01 * len(ids))
        want |= set(sorted(ids, key=lambda i: (u[i], i))[:k])
    assert {r.id for r in got} == want and len(got) == len(want)


def test_bulk_merges_equal_rebuild(spark, sf001):
    rows = card_ops.card_rows(snapshots.snapshots(spark, sf001), CONTENT_COLUMNS)
    days = sorted(r[0] for r in rows.select("run_day").distinct().collect())
    cut = days[len(days) // 2]
    first = history.merge_history_days(None, rows.filter(F.col("run_day") <= cut))
    first = spark.createDataFrame(first.collect(), first.schema)
    merged = history.merge_history_days(first, rows)
    cols = ["id", "valid_from", "valid_to", "name", "rarity", "is_current"]
    assert _key(merged.collect(), cols) == _key(history.history_versions(rows).collect(), cols)
    reg_rows = card_ops.card_rows(snapshots.snapshots(spark, sf001), history.REGISTRY_COLUMNS)
    part = history.upsert_registry_days(None, reg_rows.filter(F.col("run_day") <= cut))
    part = spark.createDataFrame(part.collect(), part.schema)
    again = history.upsert_registry_days(part, reg_rows.filter(F.col("run_day") >= cut))
    rcols = ["id", "name", "imageUrl", "first_seen", "last_seen", "days_listed", "listed"]
    assert _key(history.registry_view(again).collect(), rcols) == _key(history.registry_view(history.registry(reg_rows)).collect(), rcols)


def test_keyed_jobs_are_stable_across_calls(spark, sf001, scratch):
    import uuid

    from deckhand.jobs import analytics

    root = f"{scratch}/keyed-{uuid.uuid4().hex[:6]}"
    for job in (analytics.card_history_versions, analytics.card_registry_upsert):
        a = sorted(tuple(r) for r in job(spark, sf001, root=root).collect())
        b = sorted(tuple(r) for r in job(spark, sf001, root=root).collect())
        assert a == b and a

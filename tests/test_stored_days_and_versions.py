"""Compaction of streamed results and repair of late days, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from deckhand.jobs import snapshots
from deckhand.sinks import storage, upserts
from deckhand.streaming import jobs

CARDS = "run_day date, page int, pos int, fetched_at timestamp, id string, name string, imageUrl string, rarity string"


def card(day, page, pos, card_id, name, image="http://x/1", late_hours=0):
    d = dt.date(2026, 10, day)
    return (d, page, pos, dt.datetime(2026, 10, day, 5) + dt.timedelta(hours=late_hours), card_id, name, image, "Common")


def registry(spark, store):
    return sorted(tuple(r) for r in upserts.latest_versions(spark, store, ["id"]).select("id", "name", "first_seen", "last_seen", "days_listed").collect())


def test_registry_stays_the_same_through_compactions(spark, scratch, monkeypatch):
    base = f"{scratch}/compaction"
    store = f"{base}/registry"
    chunks = [
        [card(3, 1, 0, "a", "A3"), card(3, 1, 1, "b", "B3"), card(3, 1, 1, None, "no id")],
        [card(4, 2, 0, "a", "second"), card(4, 1, 5, "a", "A4"), card(4, 1, 5, "a", None), card(4, 1, 5, "c", "C4")],
        [card(2, 1, 0, "b", "B2, late"), card(4, 1, 0, "b", "B4"), card(4, 1, 0, "d", "D4")],
    ]
    day = lambda n: dt.date(2026, 10, n)
    wanted = [
        [("a", "A3", day(3), day(3), 1), ("b", "B3", day(3), day(3), 1)],
        [("a", None, day(3), day(4), 2), ("b", "B3", day(3), day(3), 1), ("c", "C4", day(4), day(4), 1)],
        [("a", None, day(3), day(4), 2), ("b", "B4", day(2), day(4), 3), ("c", "C4", day(4), day(4), 1), ("d", "D4", day(4), day(4), 1)],
    ]
    for k, rows in enumerate(chunks):
        spark.createDataFrame(rows, CARDS).write.parquet(f"{base}/in/c{k}")
        stream = spark.readStream.schema(spark.createDataFrame([], CARDS).schema).parquet(f"{base}/in/*/")
        jobs.card_registry(stream, store, f"{base}/_ck").awaitTermination()
        assert registry(spark, store) == wanted[k]

        def stop(*_):
            raise RuntimeError("stopped before the new versions count")

        with monkeypatch.context() as m:
            m.setattr(upserts, "write_small_file", stop)
            with pytest.raises(RuntimeError):
                upserts.compact(spark, store, ["id"])
        assert registry(spark, store) == wanted[k]
        begun = upserts.latest_versions(spark, store, ["id"])
        upserts.compact(spark, store, ["id"])
        assert registry(spark, store) == wanted[k] and begun.count() == len(wanted[k])
        assert upserts.stored_versions(spark, store).count() == len(wanted[k])
        upserts.drop_superseded(spark, store)
        assert registry(spark, store) == wanted[k]
        assert not glob.glob(f"{store}/batch_id=*") and len(glob.glob(f"{store}-compacted/*/")) == 1


def test_repair_writes_late_days_only_and_only_once(spark, scratch):
    folder, root = f"{scratch}/late-pages", f"{scratch}/late-pages-root"
    # Its tables lie below another root than those of the other jobs, so they need a database of their own.
    spark = spark.newSession()
    spark.sql("CREATE DATABASE late_pages")
    spark.catalog.setCurrentDatabase("late_pages")
    rows = [
        card(1, 1, 0, "a", "A"), card(1, 2, 0, "b", "B", late_hours=30), card(1, 2, 1, "c", "C", None, late_hours=30),
        card(2, 1, 0, "a", "A"), card(2, 1, 1, "b", "B"),
        card(3, 1, 0, "a", "A", "", late_hours=19),
        card(4, 1, 0, "a", "A"), card(4, 1, 0, "a", "A"), card(4, 3, 0, "b", "B", late_hours=48),
    ]
    missing = [f"CAST(NULL AS {t}) AS {c}" for c, t in (("subtypes", "array<string>"), ("text", "string"), ("artist", "string"), ("type", "string"), ("manaCost", "string"))]
    table = spark.createDataFrame(rows, CARDS).selectExpr("*", *missing)
    table.write.parquet(f"{folder}/card_snapshots.parquet")
    snapshots.curate_days(spark, table.filter("fetched_at < run_day + INTERVAL 1 DAY OR imageUrl IS NULL OR imageUrl = ''"), root)

    files = lambda: {p: os.path.getmtime(p) for p in glob.glob(f"{root}/curated/**/part-*", recursive=True)}
    before = files()
    day = lambda n: dt.date(2026, 10, n)
    wanted = [(day(1), 1, 1, 2), (day(3), 1, 0, 0), (day(4), 1, 2, 3)]
    assert sorted(map(tuple, snapshots.repair_late_days(spark, folder, root).collect())) == wanted
    repaired = files()
    in_day = lambda found, n: {p: t for p, t in found.items() if f"partition_day={n}/" in p}
    assert in_day(repaired, 2) == in_day(before, 2) and in_day(repaired, 1) != in_day(before, 1)
    assert storage.read_serving(spark, root).count() == 3
    assert sorted(map(tuple, snapshots.repair_late_days(spark, folder, root).collect())) == wanted
    assert files() == repaired

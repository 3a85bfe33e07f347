"""Jobs that keep tables: a second run on changed input equals a first run on it."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from deckhand.jobs import analytics, feed, snapshots
from deckhand.sinks import keyed, storage
from deckhand.sources import feed_log, pages


def run_twice(spark, scratch, sf001, name, change, job):
    """The job's rows after a run on changed rows and one on all rows under one root, and on all rows under a fresh one."""
    folder = f"{scratch}/changed-{name}"
    rows = spark.read.parquet(f"{sf001}/card_snapshots.parquet")
    change(rows).write.mode("overwrite").parquet(f"{folder}/card_snapshots.parquet")
    job(spark, folder, root=f"{folder}/root").count()
    rows.write.mode("overwrite").parquet(f"{folder}/card_snapshots.parquet")
    spark.catalog.refreshByPath(f"{folder}/card_snapshots.parquet")
    return job(spark, folder, root=f"{folder}/root"), job(spark, folder, root=f"{folder}/fresh")


def assert_same(a, b):
    assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0 and a.count() > 0


def late(rows):
    """Without some rows of a past day, and with a card that is later withdrawn from it."""
    day = F.lit(dt.date(2026, 10, 12))
    held_back = (F.col("run_day") == day) & (F.pmod(F.xxhash64("id"), F.lit(3)) == 0)
    extra = rows.filter(F.col("run_day") == day).limit(1).withColumn("id", F.lit("withdrawn"))
    return rows.filter(~F.coalesce(held_back, F.lit(False))).unionByName(extra)


def test_late_rows_reach_the_card_history(spark, scratch, sf001):
    assert_same(*run_twice(spark, scratch, sf001, "history", late, analytics.card_history_versions))


def test_late_rows_reach_the_card_registry(spark, scratch, sf001):
    assert_same(*run_twice(spark, scratch, sf001, "registry", late, analytics.card_registry_upsert))


def test_corrected_images_leave_the_quarantine(spark, scratch, sf001):
    lost = lambda rows: rows.withColumn("imageUrl", F.when(F.col("run_day") != "2026-10-12", F.col("imageUrl")))
    assert_same(*run_twice(spark, scratch, sf001, "images", lost, snapshots.imageless_cards))


def test_corrected_pages_leave_the_quarantine(spark, scratch, sf001):
    folder, log = f"{scratch}/changed-pages", spark.read.parquet(f"{sf001}/feed_pages.parquet")
    good = log.limit(20).withColumn("body", F.lit('{"cards": [{"id": "a"}]}'))  # made up for the test
    for status in (500, 200):
        good.withColumn("status", F.lit(status).cast(log.schema["status"].dataType)).write.mode("overwrite").parquet(f"{folder}/feed_pages.parquet")
        spark.catalog.refreshByPath(f"{folder}/feed_pages.parquet")
        bad = feed.validate_page_bodies(spark, folder, root=f"{folder}/root").filter("reason != 'ok'").count()
        held = keyed.current(spark, f"{folder}/root/quarantine/pages")
        assert held.count() == bad and (bad > 0) == (status == 500)


def test_no_dropped_cards_give_an_empty_quarantine(spark, scratch, sf001):
    folder = f"{scratch}/all-images"
    rows = spark.read.parquet(f"{sf001}/card_snapshots.parquet")
    rows.withColumn("imageUrl", F.lit("http://images.example/1.png")).write.parquet(f"{folder}/card_snapshots.parquet")
    assert snapshots.imageless_cards(spark, folder, root=f"{folder}/root").count() == 0
    assert keyed.current(spark, f"{folder}/root/quarantine/imageless").count() == 0


def test_bodies_must_be_one_json_document(spark):
    # Made-up response bodies.
    cases = {
        '{"cards":[]} junk': "not_json", '{"cards":[]}{"cards":[]}': "not_json", '{"cards":[]},{}': "not_json", '1],[2': "not_json",
        "": "not_json", " ": "not_json", "[1]": "not_object", '{"cards":"x"}': "ok", '{"cards":null}': "no_cards", "{}": "no_cards",
        ' {"cards":[null]} ': "ok", '{"a":1,"a":2,"cards":[]}': "empty",
    }
    rows = spark.createDataFrame([(b, 200) for b in cases], "body string, status int")
    assert {r.body: r.reason for r in feed_log.with_body_checks(rows).collect()} == cases
    try:
        pages.parse_pages(rows.filter(F.col("body").endswith("junk"))).collect()
    except Exception as error:
        assert "not one JSON document" in str(error)
    else:
        raise AssertionError("trailing text was accepted")


def test_a_field_of_another_type_costs_no_other_field(spark, scratch):
    cards = [{"id": "1", "name": "A", "subtypes": "Drake"}, {"id": "2", "name": "B", "subtypes": ["Elf"]}]
    page = spark.createDataFrame([("s", 1, "u", 7, json.dumps({"cards": cards}))], "start_url string, page_no int, url string, fetch_id long, body string")
    day = dt.date(2026, 10, 31)
    storage.write_raw(page, f"{scratch}/types", day)
    row = storage.read_raw(spark, f"{scratch}/types", day).select(F.explode("page.cards").alias("c")).select("c.id", "c.name", "c.subtypes").collect()
    assert [tuple(r) for r in row] == [("1", "A", None), ("2", "B", ["Elf"])]


def test_requests_are_answered_from_the_newly_published_table(spark, scratch, sf001):
    folder = f"{scratch}/changed-requests"
    source = spark.read.parquet(f"{sf001}/card_snapshots.parquet")
    served = source.filter((F.col("run_day") == F.lit(snapshots.SERVING_DAY)) & (F.col("imageUrl") != ""))
    one = served.limit(1).withColumn("name", F.lit("Quiet Meadow"))
    for rows, returned in ((101, 101), (102, 102), (103, 102), (0, 0)):
        path = f"{folder}/{rows}"
        one.join(spark.range(rows).select(), how="cross").write.parquet(f"{path}/card_snapshots.parquet")
        assert snapshots.list_cards(spark, path, root=f"{folder}/root").count() == returned
        assert snapshots.search_cards(spark, path, " meadow ", root=f"{folder}/root").count() == returned
        assert storage.read_serving(spark, f"{folder}/root").count() == rows

"""Serving widths, atomic refresh, curated formats and the day-partitioned catalog."""

from __future__ import annotations

import os
import uuid

import pytest
from deckhand.schemas import CURATED_SCHEMA
from deckhand.sinks import storage

COLS = "name string, subtypes string, text string, artist string, rarity string, imageUrl string"


@pytest.fixture()
def root(scratch):
    return os.path.join(scratch, "zones-" + uuid.uuid4().hex[:8])


def rows(spark, data):
    return spark.createDataFrame(data, COLS)


# Values made up to stress text formats: quotes, separators, newlines, padding,
# backslashes, the CSV null marker and non-ASCII letters.
TRICKY = [
    ('He said "hi", then left', "A, B", "line1\nline2\r\nline3", "  padded  ", "", " "),
    ("\\N", "\\", "tab\there", "", "Mythic Rare", "https://x/★"),
    ("Æther Öl É", "", "", "", "", "u"),
]


@pytest.mark.parametrize("fmt", storage.FORMATS)
def test_curated_round_trip(spark, root, fmt):
    df = rows(spark, TRICKY)
    storage.write_curated(df, root, "2024-11-17", fmt)
    back = storage.read_curated(spark, root, "2024-11-17", fmt).collect()
    assert sorted(tuple(r) for r in back) == sorted(TRICKY)


def test_rewrite_of_a_day_leaves_other_days(spark, root):
    storage.write_curated(rows(spark, [("a", "", "", "", "", "u")]), root, "2024-11-17")
    storage.write_curated(rows(spark, [("b", "", "", "", "", "u")]), root, "2024-11-18")
    storage.write_curated(spark.createDataFrame([], CURATED_SCHEMA), root, "2024-11-17")
    assert storage.read_curated(spark, root, "2024-11-17").count() == 0
    assert [r.name for r in storage.read_curated(spark, root, "2024-11-18").collect()] == ["b"]


def test_catalog_range_read_prunes_partitions(spark, sf01):
    from deckhand.jobs import snapshots

    snapshots.backfill_history(spark, sf01)  # registers every day of the catalog
    assert len(spark.sql("SHOW PARTITIONS card_catalog").collect()) >= 30
    counts = snapshots.catalog_day_counts(spark, sf01)
    assert counts.count() == 10
    # Only the folders of the ten days in range are listed for the scan.
    days = {f.split("partition_day=")[1].split("/")[0] for f in counts.inputFiles()}
    assert days == {str(d) for d in range(10, 20)}


def test_empty_day_curates_to_an_empty_typed_snapshot(spark, sf01, root):
    from deckhand.jobs import snapshots

    out = snapshots.clean_day(spark, sf01, day="1999-01-01", root=root)
    assert out.count() == 0
    assert out.columns == ["name", "subtypes", "text", "artist", "rarity", "imageUrl"]
    assert all(f.dataType.simpleString() == "string" for f in out.schema.fields)


def test_catalog_table_refuses_another_root(spark, root):
    table = "cat_roots_" + uuid.uuid4().hex[:6]
    storage.create_catalog_table(spark, table, root + "/a")
    storage.create_catalog_table(spark, table, root + "/a")
    with pytest.raises(ValueError):
        storage.create_catalog_table(spark, table, root + "/b")

"""Catalog analytics that need more than a grouping: history, families, near copies,
a rarity model and a bounded heavy-hitter summary of search terms."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckhand.operators import cards as card_ops
from deckhand.operators import history
from deckhand.operators.families import connected_families
from deckhand.operators.heavy_hitters import frequent_items
from deckhand.operators.near_dups import near_duplicates
from deckhand.operators.rarity_model import predict_rarity
from deckhand.schemas import CONTENT_COLUMNS
from deckhand.session import checkpoint, storage_root
from deckhand.sinks import keyed
from deckhand.jobs.search_log import searches
from deckhand.jobs.snapshots import snapshots


def _store(spark: SparkSession, tables_dir: str, name: str, root: str | None) -> str:
    """Folder of a keyed table kept for one input table folder."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{storage_root(spark, root)}/keyed/{name}/{key}"


def card_history_versions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One version per card and stretch of consecutive listed days with unchanged content.

    The version table is kept under the storage root. Each call finds the run
    days whose rows are new or differ from those merged before, late rows
    included, rebuilds the cards listed on them, and publishes the result as a
    new version.
    """
    base = _store(spark, tables_dir, "card_history", root)
    snap = snapshots(spark, tables_dir)
    rows = card_ops.card_rows(snap, CONTENT_COLUMNS)
    last_day = snap.agg(F.max("run_day")).first()[0]
    marks = checkpoint(history.day_marks(rows))
    old = keyed.current(spark, base)
    if old is None:
        merged = history.history_versions(rows, last_day)
    else:
        days = history.changed_days(keyed.current(spark, f"{base}-days"), marks)
        listed = old.join(F.broadcast(days), F.col("run_day").between(F.col("valid_from"), F.col("valid_to")), "left_semi")
        touched = checkpoint(rows.join(days, "run_day", "left_semi").select("id").union(listed.select("id")).distinct())
        rebuilt = history.history_versions(rows.join(touched, "id", "left_semi"), last_day)
        kept = old.join(touched, "id", "left_anti").withColumn("is_current", F.col("valid_to") == F.lit(last_day))
        merged = kept.unionByName(rebuilt)
    v = keyed.publish(merged, base)
    keyed.publish(marks, f"{base}-days")
    return v.select("id", "valid_from", "valid_to", *history.VERSION_COLUMNS, "is_current")


def card_registry_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every card ever listed with the fields of its last listed day and its listing span.

    The keyed registry is kept under the storage root. Each call rebuilds the
    cards listed on run days whose rows are new or differ from those merged
    before, late rows included, and publishes the result as a new version.
    """
    base = _store(spark, tables_dir, "card_registry", root)
    snap = snapshots(spark, tables_dir)
    rows = card_ops.card_rows(snap, history.REGISTRY_COLUMNS)
    marks = checkpoint(history.day_marks(rows))
    merged = old = keyed.current(spark, base)
    if old is None:
        merged = history.registry(rows)
    else:
        days = history.changed_days(keyed.current(spark, f"{base}-days"), marks)
        listed = old.select("id", F.explode("seen_days").alias("run_day")).join(days, "run_day", "left_semi")
        touched = checkpoint(rows.join(days, "run_day", "left_semi").select("id").union(listed.select("id")).distinct())
        rebuilt = history.registry(rows.join(touched, "id", "left_semi"))
        merged = old.join(touched, "id", "left_anti").unionByName(rebuilt)
    published = keyed.publish(merged, base)
    keyed.publish(marks, f"{base}-days")
    return history.registry_view(published, snap.agg(F.max("run_day")).first()[0])


def card_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards linked through shared names or rules texts, grouped into connected families."""
    snap = snapshots(spark, tables_dir).filter(F.col("id").isNotNull())
    name_key = F.lower(F.trim(F.col("name")))
    keys = snap.select(
        "id",
        F.explode(
            F.array(
                F.when(F.col("name").isNotNull() & (name_key != ""), F.concat(F.lit("n:"), name_key)),
                F.when(F.col("text").isNotNull() & (F.col("text") != ""), F.concat(F.lit("t:"), F.col("text"))),
            )
        ).alias("key"),
    )
    members = keys.select("id", F.when(F.col("key").isNotNull(), F.col("key")).alias("key")).distinct()
    return connected_families(members, "id", "key")


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards of the last day whose rules text nearly duplicates another card's (Jaccard >= 0.8)."""
    cards = card_ops.last_day_cards(snapshots(spark, tables_dir), ["text"])
    return near_duplicates(cards, "id", "text", threshold=0.8)


def rarity_classifier(spark: SparkSession, tables_dir: str, seed: int = 11) -> DataFrame:
    """Predict rarity for every card of the last day from its text, type, cost and colours."""
    cards = card_ops.last_day_cards(
        snapshots(spark, tables_dir), ["rarity", "text", "type", "manaCost", "cmc", "colors", "subtypes"]
    )
    return predict_rarity(cards, seed=seed)


def frequent_terms_sketch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter search terms per day from mergeable bounded-size summaries."""
    s = searches(spark, tables_dir).filter(F.col("nterm") != "").select("day", F.col("nterm").alias("term"))
    return frequent_items(s, "day", "term", support=0.01, error=0.001)

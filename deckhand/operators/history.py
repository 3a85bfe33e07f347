"""Keyed card history: a slowly changing version table and an upserted registry.

Both come in two forms that give the same table:

* a rebuild from the whole snapshot history, one window or aggregation keyed
  by card id (a card's rows are bounded by the number of run days, so no key
  can grow beyond that), used for backfills;
* a merge of one new day into the existing table, used by the daily flow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckhand.schemas import CONTENT_COLUMNS

VERSION_COLUMNS = ["name", "subtypes", "text", "artist", "rarity", "imageUrl", "type", "manaCost"]
REGISTRY_COLUMNS = ["name", "text", "artist", "rarity", "imageUrl", "type", "manaCost"]


def _content():
    return F.struct(*CONTENT_COLUMNS)


# -------------------------------------------------------------- changed days


def day_marks(day_cards: DataFrame) -> DataFrame:
    """`(run_day, n, mark)`: the number of rows of each day, and the sum of their hashes."""
    content = F.xxhash64(*day_cards.columns).cast("decimal(20,0)")
    return day_cards.groupBy("run_day").agg(F.count("*").alias("n"), F.sum(content).alias("mark"))


def changed_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """`(run_day)` of days that are new, gone, or hold other rows than before."""
    same = old.intersect(new).select("run_day")
    return old.select("run_day").union(new.select("run_day")).distinct().join(same, "run_day", "left_anti")


# ------------------------------------------------------------------ versions


def history_versions(day_cards: DataFrame, last_day=None) -> DataFrame:
    """Versions from `(run_day, id, <content columns>)` rows, one per card and day.

    A version is a maximal run of consecutive calendar days with equal content
    (nulls equal); a missing day or a change opens a new one.
    """
    w = Window.partitionBy("id").orderBy("run_day")
    c = _content()
    marked = day_cards.select(
        "id", "run_day", c.alias("_c"),
        F.lag("run_day").over(w).alias("_pd"),
        F.lag(c).over(w).alias("_pc"),
    )
    opens = (
        F.col("_pd").isNull()
        | (F.datediff("run_day", "_pd") != 1)
        | ~F.col("_c").eqNullSafe(F.col("_pc"))
    )
    numbered = marked.select(
        "id", "run_day", "_c",
        F.sum(opens.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_v"),
    )
    versions = numbered.groupBy("id", "_v").agg(
        F.min("run_day").alias("valid_from"),
        F.max("run_day").alias("valid_to"),
        F.min_by("_c", "run_day").alias("_c"),
    )
    out = versions.select("id", "valid_from", "valid_to", *[F.col(f"_c.{k}").alias(k) for k in CONTENT_COLUMNS])
    if last_day is None:
        last_day = day_cards.agg(F.max("run_day")).first()[0]
    return out.select("*", (F.col("valid_to") == F.lit(last_day)).alias("is_current"))


def merge_history_day(history: DataFrame, day_cards: DataFrame, day) -> DataFrame:
    """Merge one new run day into the version table.

    A card listed on `day` with the content of its version ending the day
    before extends that version; otherwise it opens a new version. Versions of
    cards not listed stay closed. `is_current` marks versions ending on `day`.
    """
    d = F.lit(day).cast("date")
    today = day_cards.select("id", _content().alias("_c"))
    hist = history.select("*", _content().alias("_hc"))
    open_prev = hist.filter(F.col("valid_to") == F.date_sub(d, 1)).select("id", "valid_from", "_hc")
    j = today.join(open_prev, "id", "left")
    extend = F.col("_hc").isNotNull() & F.col("_c").eqNullSafe(F.col("_hc"))
    extended = j.filter(extend).select("id", "valid_from")
    new_versions = j.select(
        "id", F.when(extend, F.col("valid_from")).otherwise(d).alias("valid_from"), d.alias("valid_to"),
        *[F.col(f"_c.{k}").alias(k) for k in CONTENT_COLUMNS],
    )
    kept = hist.join(extended, ["id", "valid_from"], "left_anti").drop("_hc")
    merged = kept.drop("is_current").unionByName(new_versions)
    return merged.select("*", (F.col("valid_to") == d).alias("is_current"))


def merge_history_days(history: DataFrame | None, day_cards: DataFrame, last_day=None) -> DataFrame:
    """Merge any number of new run days into the version table in one pass.

    Versions ending before the last merged day are closed and kept as they
    are. Every version still open on the last merged day re-enters the window
    as one seed row (keeping its `valid_from`) ahead of the new days' rows, so
    one window per card id extends, closes or opens versions for all new days
    at once; a single new day gives the same table as `merge_history_day`.
    """
    if history is None:
        return history_versions(day_cards, last_day)
    merged_to = history.agg(F.max("valid_to")).first()[0]
    new = day_cards.filter(F.col("run_day") > F.lit(merged_to))
    closed = history.filter(F.col("valid_to") < F.lit(merged_to)).drop("is_current")
    seeds = history.filter(F.col("valid_to") == F.lit(merged_to)).select(
        "id", F.col("valid_to").alias("run_day"), "valid_from", *CONTENT_COLUMNS
    )
    rows = seeds.unionByName(new.select("id", "run_day", F.lit(None).cast("date").alias("valid_from"), *CONTENT_COLUMNS))
    w = Window.partitionBy("id").orderBy("run_day")
    c = _content()
    marked = rows.select(
        "id", "run_day", "valid_from", c.alias("_c"),
        F.lag("run_day").over(w).alias("_pd"),
        F.lag(c).over(w).alias("_pc"),
    )
    opens = F.col("_pd").isNull() | (F.datediff("run_day", "_pd") != 1) | ~F.col("_c").eqNullSafe(F.col("_pc"))
    numbered = marked.select(
        "id", "run_day", "valid_from", "_c",
        F.sum(opens.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_v"),
    )
    versions = numbered.groupBy("id", "_v").agg(
        F.coalesce(F.min("valid_from"), F.min("run_day")).alias("valid_from"),
        F.max("run_day").alias("valid_to"),
        F.min_by("_c", "run_day").alias("_c"),
    )
    reopened = versions.select("id", "valid_from", "valid_to", *[F.col(f"_c.{k}").alias(k) for k in CONTENT_COLUMNS])
    out = closed.unionByName(reopened)
    if last_day is None:
        last_day = out.agg(F.max("valid_to")).first()[0]
    return out.select("*", (F.col("valid_to") == F.lit(last_day)).alias("is_current"))


# ------------------------------------------------------------------ registry


def registry(day_cards: DataFrame, last_day=None) -> DataFrame:
    """Every card ever listed with its latest fields, its listed days and span."""
    fields = F.struct(*REGISTRY_COLUMNS)
    g = day_cards.groupBy("id").agg(
        F.max_by(fields, "run_day").alias("_f"),
        F.sort_array(F.collect_set("run_day")).alias("seen_days"),
    )
    return g.select("id", *[F.col(f"_f.{k}").alias(k) for k in REGISTRY_COLUMNS], "seen_days")


def registry_view(reg: DataFrame, last_day=None) -> DataFrame:
    """Published columns of the registry: span, listed-day count and whether listed last."""
    if last_day is None:
        last_day = reg.agg(F.max(F.array_max("seen_days"))).first()[0]
    return reg.select(
        "id", *REGISTRY_COLUMNS,
        F.array_min("seen_days").alias("first_seen"),
        F.array_max("seen_days").alias("last_seen"),
        F.size("seen_days").cast("int").alias("days_listed"),
        (F.array_max("seen_days") == F.lit(last_day)).alias("listed"),
    )


def upsert_registry_day(reg: DataFrame, day_cards: DataFrame, day) -> DataFrame:
    """Upsert one run day into the registry; merging the same day again changes nothing.

    New ids are inserted, listed ids take that day's fields when the day is
    not older than their last listed day, and ids not listed keep theirs.
    """
    d = F.lit(day).cast("date")
    today = day_cards.select("id", *[F.col(k).alias(f"_n_{k}") for k in REGISTRY_COLUMNS], d.alias("_d"))
    j = reg.join(today, "id", "full_outer")
    newer = F.col("_d").isNotNull() & (
        F.col("seen_days").isNull() | (F.col("_d") >= F.array_max("seen_days"))
    )
    cols = [F.when(newer, F.col(f"_n_{k}")).otherwise(F.col(k)).alias(k) for k in REGISTRY_COLUMNS]
    days = F.when(F.col("_d").isNull(), F.col("seen_days")).otherwise(
        F.sort_array(F.array_union(F.coalesce("seen_days", F.array().cast("array<date>")), F.array("_d")))
    )
    return j.select("id", *cols, days.alias("seen_days"))


def upsert_registry_days(reg: DataFrame | None, day_cards: DataFrame) -> DataFrame:
    """Upsert any number of run days into the registry in one join by id; idempotent."""
    fresh = registry(day_cards)
    if reg is None:
        return fresh
    n = fresh.select("id", *[F.col(k).alias(f"_n_{k}") for k in REGISTRY_COLUMNS], F.col("seen_days").alias("_n_days"))
    j = reg.join(n, "id", "full_outer")
    newer = F.col("_n_days").isNotNull() & (
        F.col("seen_days").isNull() | (F.array_max("_n_days") >= F.array_max("seen_days"))
    )
    cols = [F.when(newer, F.col(f"_n_{k}")).otherwise(F.col(k)).alias(k) for k in REGISTRY_COLUMNS]
    days = F.sort_array(
        F.array_union(
            F.coalesce("seen_days", F.array().cast("array<date>")),
            F.coalesce("_n_days", F.array().cast("array<date>")),
        )
    )
    return j.select("id", *cols, days.alias("seen_days"))

"""Jobs over the landed card snapshot history (`card_snapshots`).

Each job takes a SparkSession and the folder holding the input tables, and
returns a DataFrame. Jobs that publish something (catalog, curated snapshot,
serving table, quarantine) write under the session's storage root and return
what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckhand.functions.keys import as_date, at_least_a_day_late, partition_date, whole_hours_after, with_day_keys
from deckhand.functions.text import JS_WHITESPACE
from deckhand.operators import cards as ops
from deckhand.operators.cleaning import has_value
from deckhand.operators.serving import (
    list_cards as list_rows,
    match_name,
    search_cards as search_rows,
    serving_from_curated,
    to_json_rows,
    with_display_defaults,
)
from deckhand.plans import daily
from deckhand.schemas import CATALOG_COLUMNS, CURATED_COLUMNS, PARTITION_KEYS, STANDARD_RARITIES
from deckhand.session import checkpoint, read_table, storage_root
from deckhand.sinks import keyed, storage

# Days the demo catalog's jobs default to: the last day of the card history,
# a past day to replay and a ten-day window of the catalog.
SERVING_DAY = _dt.date(2026, 10, 30)
REPLAY_DAY = _dt.date(2026, 10, 15)
CATALOG_RANGE = (_dt.date(2026, 10, 10), _dt.date(2026, 10, 19))
DEFAULT_TERM = "meadow"


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_snapshots")


def _serving_rows(spark: SparkSession, tables_dir: str, day) -> DataFrame:
    return serving_from_curated(ops.curated_day(snapshots(spark, tables_dir), as_date(day)))


# ------------------------------------------------------------ daily flow


def clean_day(spark: SparkSession, tables_dir: str, day=SERVING_DAY, fmt: str = "json", root: str | None = None) -> DataFrame:
    """Curate one day of the snapshot and write it; returns the curated rows read back."""
    d = as_date(day)
    raw = snapshots(spark, tables_dir).filter(F.col("run_day") == F.lit(d))
    return daily.clean_day(spark, raw, storage_root(spark, root), d, fmt)


def register_catalog_day(spark: SparkSession, tables_dir: str, day=SERVING_DAY, root: str | None = None) -> DataFrame:
    """Publish one day's catalog rows into the partitioned catalog table and register the day."""
    d = as_date(day)
    raw = snapshots(spark, tables_dir).filter(F.col("run_day") == F.lit(d))
    return daily.register_catalog_day(spark, raw, storage_root(spark, root), d)


def refresh_serving(spark: SparkSession, tables_dir: str, day=SERVING_DAY, root: str | None = None) -> DataFrame:
    """Validate a day's curated rows against the serving widths and swap them in as a whole."""
    curated = ops.curated_day(snapshots(spark, tables_dir), as_date(day))
    return daily.refresh_serving(spark, curated, storage_root(spark, root))


def replay_day_from_raw(spark: SparkSession, tables_dir: str, day=REPLAY_DAY, root: str | None = None) -> DataFrame:
    """Re-run a past day from its landed snapshot: catalog, curated snapshot and serving table."""
    d = as_date(day)
    r = storage_root(spark, root)
    raw = snapshots(spark, tables_dir).filter(F.col("run_day") == F.lit(d))
    daily.register_catalog_day(spark, raw, r, d)
    curated = daily.clean_day(spark, raw, r, d)
    return daily.refresh_serving(spark, curated, r)


def curate_days(spark: SparkSession, snap: DataFrame, root: str, fmt: str = "json") -> list[_dt.date]:
    """Write the curated snapshot of every day in `snap` in one job; returns those days.

    One partitioned write with dynamic partition overwrite replaces exactly the
    days it produces rows for; days whose rows are all imageless get an empty
    folder of their own, so a stale snapshot cannot survive.
    """
    keyed = with_day_keys(snap).drop("day_path", "file_name")
    curated = ops.curated_rows(keyed, keep=PARTITION_KEYS)
    w = (
        storage.spread_by_day(curated.select(*CURATED_COLUMNS, *PARTITION_KEYS), PARTITION_KEYS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_KEYS)
        .format(fmt)
    )
    if fmt == "csv":
        w = w.options(**storage.CSV_WRITE_OPTIONS)
    w.save(storage.zone(root, storage.CURATED))
    served = F.coalesce(F.bool_or(has_value(F.col("imageUrl"))), F.lit(False))
    days = {row["run_day"]: row["served"] for row in snap.groupBy("run_day").agg(served.alias("served")).collect()}
    empty = spark.createDataFrame([], storage.CURATED_SCHEMA)
    for d in sorted(d for d, full in days.items() if not full):
        storage.write_curated(empty, root, d, fmt)
    return sorted(days)


def backfill_history(spark: SparkSession, tables_dir: str, fmt: str = "json", root: str | None = None) -> DataFrame:
    """Rebuild the curated snapshot (and catalog partition) of every landed day in one job."""
    r = storage_root(spark, root)
    snap = snapshots(spark, tables_dir)
    days = curate_days(spark, snap, r, fmt)
    publish_catalog_history(spark, snap, r)
    return _curated_days(spark, r, days, fmt)


def _curated_days(spark: SparkSession, root: str, days: list[_dt.date], fmt: str = "json") -> DataFrame:
    """The stored curated rows of some days, with their run day."""
    hist = storage.read_curated_history(spark, root, fmt)
    return hist.select(partition_date().alias("run_day"), *CURATED_COLUMNS).filter(F.col("run_day").isin(days))


def _day_digests(curated: DataFrame) -> DataFrame:
    """Rows per run day and a sum of their hashes, which tell two versions of a day apart whatever their order."""
    digest = F.sum(F.xxhash64(*CURATED_COLUMNS).cast("decimal(38)"))
    return curated.groupBy("run_day").agg(F.count("*").alias("rows"), digest.alias("digest"))


def repair_late_days(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Complete the curated snapshots of days with pages that arrived a day or more late.

    Only late days whose stored snapshot lacks rows are written again, with their
    catalog partitions; other folders are not touched, so a second repair writes
    nothing. The serving table is published anew if the last day was repaired.
    Returns each late day with its late pages and its curated rows before and after.
    """
    r = storage_root(spark, root)
    snap = snapshots(spark, tables_dir)
    late = at_least_a_day_late(F.col("fetched_at"), F.col("run_day"))
    on_time = has_value(F.col("imageUrl")) & ~late
    report = snap.groupBy("run_day").agg(
        F.countDistinct(F.when(late, F.col("page"))).alias("late_pages"), F.count_if(on_time).alias("rows_before"), F.bool_or(late).alias("late")
    )
    report = checkpoint(report)
    days = [row["run_day"] for row in report.filter("late").collect()]
    wanted = _day_digests(ops.curated_rows(snap.filter(F.col("run_day").isin(days)), keep=["run_day"]))
    stored = _day_digests(_curated_days(spark, r, days))
    differs = F.struct("w.rows", "w.digest").eqNullSafe(F.struct("s.rows", "s.digest"))
    stale = [row["run_day"] for row in wanted.alias("w").join(stored.alias("s"), "run_day", "full").filter(~differs).collect()]
    if stale:
        arrived = snap.filter(F.col("run_day").isin(stale))
        curate_days(spark, arrived, r)
        publish_catalog_history(spark, arrived, r)
        last = report.agg(F.max("run_day")).first()[0]
        if last in stale:
            daily.refresh_serving(spark, storage.read_curated(spark, r, last), r)
    after = _curated_days(spark, r, days).groupBy("run_day").agg(F.count("*").alias("rows_after"))
    repaired = report.filter("late").join(after, "run_day", "left").fillna(0, ["rows_after"])
    return repaired.select("run_day", "late_pages", "rows_before", "rows_after")


def publish_catalog_history(spark: SparkSession, snap: DataFrame, root: str, table: str = daily.CATALOG_TABLE) -> None:
    """Write every day's catalog rows in one partitioned job and register all partitions."""
    rows = with_day_keys(snap).select(*CATALOG_COLUMNS, *PARTITION_KEYS)
    storage.create_catalog_table(spark, table, root)
    (
        storage.spread_by_day(rows, PARTITION_KEYS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_KEYS)
        .json(storage.zone(root, storage.CATALOG))
    )
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)


def catalog_day_counts(
    spark: SparkSession, tables_dir: str, start=CATALOG_RANGE[0], end=CATALOG_RANGE[1], root: str | None = None
) -> DataFrame:
    """Count cards per catalog day partition in a date range, reading only those partitions."""
    r = storage_root(spark, root)
    lo, hi = F.lit(as_date(start)), F.lit(as_date(end))
    # Make sure the days of the range are published (a daily run normally has).
    in_snapshots = snapshots(spark, tables_dir).filter(F.col("run_day").between(lo, hi))
    publish_catalog_history(spark, in_snapshots, r)
    days = [row.run_day for row in in_snapshots.select("run_day").distinct().collect()]
    storage.drop_missing_days(spark, daily.CATALOG_TABLE, days, as_date(start), as_date(end))
    cat = spark.table(daily.CATALOG_TABLE)
    in_range = cat.filter(partition_date().between(lo, hi))
    return in_range.groupBy(*PARTITION_KEYS).agg(
        F.count("*").alias("rows"),
        F.countDistinct("id").alias("ids"),
        F.count(F.when(F.col("name").isNull(), 1)).alias("no_name"),
    )


# ----------------------------------------------------------- serving reads


def list_cards(spark: SparkSession, tables_dir: str, day=SERVING_DAY, root: str | None = None) -> DataFrame:
    """Publish a day's serving table and answer the list request from it: up to 102 rows."""
    return list_rows(refresh_serving(spark, tables_dir, day, root))


def search_cards(
    spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM, day=SERVING_DAY, root: str | None = None
) -> DataFrame:
    """Publish a day's serving table and answer a name search from it.

    The term is trimmed, its wildcards are live, and up to 102 rows return.
    """
    return search_rows(refresh_serving(spark, tables_dir, day, root), term)


def match_name_all(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM, day=SERVING_DAY) -> DataFrame:
    """Every serving row whose name matches the pattern, without the response limit."""
    return match_name(_serving_rows(spark, tables_dir, day), term)


def display_cards(spark: SparkSession, tables_dir: str, day=SERVING_DAY) -> DataFrame:
    """Serving rows with the list's display labels for missing values."""
    return with_display_defaults(_serving_rows(spark, tables_dir, day))


def cards_as_json(spark: SparkSession, tables_dir: str, day=SERVING_DAY) -> DataFrame:
    """Serving rows as the JSON objects the card API returns, nulls kept."""
    return to_json_rows(_serving_rows(spark, tables_dir, day))


def write_curated_formats(
    spark: SparkSession, tables_dir: str, day=SERVING_DAY, fmt: str = "csv", root: str | None = None
) -> DataFrame:
    """Write a day's curated snapshot in a format and read it back with the declared schema."""
    d = as_date(day)
    r = storage_root(spark, root) + f"/formats/{fmt}"
    curated = ops.curated_day(snapshots(spark, tables_dir), d)
    storage.write_curated(curated, r, d, fmt)
    return storage.read_curated(spark, r, d, fmt)


# --------------------------------------------------------- quality reports


def imageless_cards(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Quarantine the rows the cleaning drops for lack of an image, one partition per run day.

    Each call publishes a new version of the table, which `keyed.current` reads.
    """
    snap = snapshots(spark, tables_dir)
    img = F.col("imageUrl")
    dropped = snap.filter(img.isNull() | (img == "")).select(
        "run_day", "page", "pos", "id", "name",
        F.when(img.isNull(), F.lit("null")).otherwise(F.lit("empty")).alias("reason"),
    )
    # A new version replaces all days, those that no longer drop a row included.
    target = storage.zone(storage_root(spark, root), "quarantine/imageless")
    back = keyed.publish(storage.spread_by_day(dropped, ["run_day"]), target, partition_by=("run_day",))
    return back.select("run_day", "page", "pos", "id", "name", "reason")


def bad_image_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served rows whose image link is not an http(s) address or contains white space."""
    snap = snapshots(spark, tables_dir)
    img = F.col("imageUrl")
    web = img.startswith("http://") | img.startswith("https://")
    spaced = img.rlike(f"[{JS_WHITESPACE}]")
    return (
        snap.filter(has_value(img) & (~web | spaced))
        .select("run_day", "id", "imageUrl")
        .distinct()
    )


def overlong_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every curated value in the history that the serving widths would reject."""
    curated = ops.curated_rows(snapshots(spark, tables_dir), keep=["run_day"])
    return ops.overlong_values(curated, keep=["run_day"])


def daily_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run day: pages, raw rows, null ids, imageless, curated, over-long and publishable."""
    snap = snapshots(spark, tables_dir)
    served = has_value(F.col("imageUrl"))
    cur = ops.curated_rows(snap, keep=["run_day"])
    per_day = snap.groupBy("run_day").agg(
        F.countDistinct("page").alias("pages"),
        F.count("*").alias("raw_rows"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_ids"),
        F.count(F.when(~served, 1)).alias("imageless"),
        F.count(F.when(served, 1)).alias("curated"),
    )
    over = cur.groupBy("run_day").agg(F.count(F.when(ops.overlong_flag(), 1)).alias("overlong"))
    j = per_day.join(over, "run_day", "left").fillna(0, ["overlong"])
    return j.select(
        "run_day", "pages", "raw_rows", "null_ids", "imageless", "curated", "overlong",
        (F.col("overlong") == 0).alias("publishable"),
    )


def day_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition keys, path and file name of every run day in the snapshots."""
    return with_day_keys(snapshots(spark, tables_dir).select("run_day").distinct())


def dedupe_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per card per run day: the smallest (page, pos) row and its number of copies."""
    cols = ["name", "subtypes", "text", "artist", "rarity", "imageUrl", "type", "manaCost"]
    return ops.card_rows(snapshots(spark, tables_dir), cols).select(
        "run_day", "id", "page", "pos", *cols, "copies"
    )


def repeated_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows landed more than once, identical in every column."""
    snap = snapshots(spark, tables_dir)
    grouped = snap.groupBy(*snap.columns).agg(F.count("*").alias("copies"))
    return grouped.filter(F.col("copies") > 1).select(
        "run_day", "page", "pos", "id", F.col("copies").cast("int").alias("copies")
    )


def repeated_ids_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards listed more than once on one run day at different positions."""
    snap = snapshots(spark, tables_dir).filter(F.col("id").isNotNull())
    places = snap.select("run_day", "id", "page", "pos").distinct()
    g = places.groupBy("run_day", "id").agg(
        F.count("*").cast("int").alias("positions"),
        F.sort_array(F.collect_set("page")).alias("pages"),
    )
    return g.filter(F.col("positions") > 1)


def late_landed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot pages that arrived a day or more after their run day."""
    snap = snapshots(spark, tables_dir)
    pages = snap.groupBy("run_day", "page").agg(F.min("fetched_at").alias("arrived"), F.count("*").alias("rows"))
    late = pages.filter(at_least_a_day_late(F.col("arrived"), F.col("run_day")))
    hours = whole_hours_after(F.col("arrived"), F.col("run_day"))
    return late.select("run_day", "page", "arrived", hours.alias("hours_late"), "rows")


# --------------------------------------------------------- catalog analytics


def rarity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct cards per raw rarity value and run day."""
    return snapshots(spark, tables_dir).groupBy("run_day", "rarity").agg(
        F.count("*").alias("rows"), F.countDistinct("id").alias("cards")
    )


def rarity_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rarity spellings mapped to the standard names, with rows and distinct cards."""
    snap = snapshots(spark, tables_dir)
    g = snap.groupBy(F.col("rarity").alias("raw")).agg(F.count("*").alias("rows"), F.countDistinct("id").alias("cards"))
    folded = F.lower(F.trim(F.col("raw")))
    standard = F.lit(None).cast("string")
    for name in reversed(STANDARD_RARITIES):
        standard = F.when(folded == F.lit(name.lower()), F.lit(name)).otherwise(standard)
    return g.select("raw", standard.alias("standard"), "rows", "cards")


def reprint_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name on the last day: distinct printings, sets and artists."""
    cards = ops.last_day_cards(snapshots(spark, tables_dir), ["name", "set", "artist"])
    named = cards.filter(has_value(F.col("name")))
    return named.groupBy("name").agg(
        F.countDistinct("id").alias("printings"),
        F.countDistinct("set").alias("sets"),
        F.countDistinct(F.when(F.col("artist") != "", F.col("artist"))).alias("artists"),
    )


def top_artists(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The artists credited on the most distinct cards of the last day."""
    cards = ops.last_day_cards(snapshots(spark, tables_dir), ["artist"])
    names = cards.select("id", F.explode(F.split(F.col("artist"), " & ")).alias("a")).select(
        "id", F.trim(F.col("a")).alias("artist")
    )
    counts = names.filter(has_value(F.col("artist"))).groupBy("artist").agg(F.countDistinct("id").alias("cards"))
    best = counts.orderBy(F.desc("cards"), F.asc("artist")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("cards"), F.asc("artist")))
    return best.select(rank.cast("int").alias("rank"), "artist", "cards")


def subtype_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cards of the last day per subtype."""
    cards = ops.last_day_cards(snapshots(spark, tables_dir), ["subtypes"])
    subs = cards.select("id", F.explode(F.array_distinct(F.filter("subtypes", lambda s: s.isNotNull()))).alias("subtype"))
    return subs.groupBy("subtype").agg(F.countDistinct("id").alias("cards"))


def mana_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of converted mana cost by number of colours on the last day."""
    cards = ops.last_day_cards(snapshots(spark, tables_dir), ["cmc", "colors"])
    colours = F.when(
        F.col("colors").isNotNull(), F.size(F.array_distinct(F.filter("colors", lambda c: c.isNotNull())))
    ).cast("int")
    return cards.groupBy("cmc", colours.alias("colour_count")).agg(F.countDistinct("id").alias("cards"))


def approx_distinct_names(spark: SparkSession, tables_dir: str, rsd: float = 0.008) -> DataFrame:
    """Estimated distinct case-folded names per run day (HyperLogLog++)."""
    snap = snapshots(spark, tables_dir)
    folded = F.lower(F.trim(F.col("name")))
    named = snap.select("run_day", folded.alias("n")).filter(has_value(F.col("n")))
    return named.groupBy("run_day").agg(F.approx_count_distinct("n", rsd).alias("names"))


def name_case_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of the last day that differ only in case or surrounding spaces."""
    rows = ops.on_last_day(snapshots(spark, tables_dir)).filter(has_value(F.col("name")))
    folded = F.lower(F.trim(F.col("name")))
    g = rows.groupBy(folded.alias("folded")).agg(
        F.sort_array(F.collect_set("name")).alias("spellings"),
        F.countDistinct("id").alias("cards"),
    )
    return g.filter(F.size("spellings") >= 2)


def stratified_card_sample(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """A reproducible sample of about `fraction` of the last day's cards from every rarity."""
    from deckhand.operators.sampling import stratified_sample

    cards = ops.last_day_cards(snapshots(spark, tables_dir), ["rarity", "name"])
    return stratified_sample(cards, "rarity", "id", fraction, seed).select("id", "rarity", "name")


# ------------------------------------------------------------- card history


def daily_card_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards added, removed or changed between each run day and the previous one."""
    return ops.daily_card_changes(snapshots(spark, tables_dir))


def daily_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed, added, removed and changed cards, and all rows, per run day."""
    snap = snapshots(spark, tables_dir)
    changes = ops.daily_card_changes(snap).groupBy("run_day").agg(
        *[F.count(F.when(F.col("change") == c, 1)).alias(c) for c in ("added", "removed", "changed")]
    )
    per_day = snap.groupBy("run_day").agg(
        F.countDistinct("id").alias("listed"), F.count("*").alias("rows")
    )
    j = per_day.join(changes, "run_day", "left").fillna(0, ["added", "removed", "changed"])
    return j.select("run_day", "listed", "added", "removed", "changed", "rows")


def serving_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served rows and ids per run day, and ids entering or leaving against the previous day."""
    snap = snapshots(spark, tables_dir)
    served = snap.filter(has_value(F.col("imageUrl")))
    per_day = snap.select("run_day").distinct().join(
        served.groupBy("run_day").agg(F.count("*").alias("served_rows"), F.countDistinct("id").alias("served_ids")),
        "run_day",
        "left",
    ).fillna(0, ["served_rows", "served_ids"])
    ids = served.filter(F.col("id").isNotNull()).select("run_day", "id").distinct()
    days = ops.previous_days(snap)
    nxt = days.filter(F.col("prev_day").isNotNull()).select(F.col("prev_day").alias("run_day"), F.col("run_day").alias("next_day"))
    cur = ids.withColumn("_cur", F.lit(True))
    prev = ids.join(nxt, "run_day").select(F.col("next_day").alias("run_day"), "id", F.lit(True).alias("_prev"))
    j = cur.join(prev, ["run_day", "id"], "full_outer")
    moves = j.groupBy("run_day").agg(
        F.count(F.when(F.col("_cur") & F.col("_prev").isNull(), 1)).alias("entered"),
        F.count(F.when(F.col("_prev") & F.col("_cur").isNull(), 1)).alias("left"),
    )
    out = per_day.join(days, "run_day").join(moves, "run_day", "left").fillna(0, ["entered", "left"])
    first = F.col("prev_day").isNull()
    return out.select(
        "run_day", "served_rows", "served_ids",
        F.when(first, F.lit(0)).otherwise(F.col("entered")).cast("long").alias("entered"),
        F.when(first, F.lit(0)).otherwise(F.col("left")).cast("long").alias("left"),
    )


def serving_snapshot_diff(spark: SparkSession, tables_dir: str, day=SERVING_DAY) -> DataFrame:
    """Curated rows of a day against the previous run day, compared as multisets."""
    d = as_date(day)
    snap = snapshots(spark, tables_dir)
    prev = snap.filter(F.col("run_day") < F.lit(d)).agg(F.max("run_day")).first()[0]
    def counts(day_value, name):
        if day_value is None:
            return spark.createDataFrame([], ", ".join(f"{c} string" for c in CURATED_COLUMNS) + f", {name} bigint")
        return ops.curated_day(snap, day_value).groupBy(*CURATED_COLUMNS).agg(F.count("*").alias(name))
    j = counts(prev, "before").join(counts(d, "after"), CURATED_COLUMNS, "full_outer")
    j = j.fillna(0, ["before", "after"])
    return j.filter(F.col("before") != F.col("after")).select(*CURATED_COLUMNS, "before", "after")


def cards_gaining_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards whose image appears on a day after a listed day without one."""
    rows = ops.card_rows(snapshots(spark, tables_dir), ["imageUrl"])
    w = Window.partitionBy("id").orderBy("run_day")
    imaged = has_value(F.col("imageUrl"))
    flagged = rows.select("id", "run_day", "imageUrl", imaged.alias("imaged"), F.lag(imaged).over(w).alias("was"))
    return flagged.filter(F.col("imaged") & (F.col("was") == F.lit(False))).select(
        "id", "run_day", F.col("imageUrl").alias("image_url")
    )

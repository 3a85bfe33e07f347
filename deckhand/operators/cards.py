"""Card-level operators over the landed snapshot history.

The snapshot holds one row per card element per run day, with repeats: a page
landed twice repeats its rows, and a card may be listed again on the next
page. These operators pick one row per card and day, compare days and
summarise the history. Groupings are keyed by card id (a card's history is
bounded by the number of run days) or by run day with partial aggregation,
so no hot name or rarity ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckhand.operators.cleaning import curated_exprs, has_value
from deckhand.schemas import CONTENT_COLUMNS, SERVING_WIDTHS


def on_last_day(snapshots: DataFrame) -> DataFrame:
    """Rows of the table's last run_day; the day is looked up first, so the filter reaches the scan."""
    last = snapshots.agg(F.max("run_day")).first()[0]
    return snapshots.filter(F.col("run_day") == F.lit(last).cast("date"))


def card_rows(snapshots: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per `(run_day, id)`: the listed row with the smallest `(page, pos)`.

    Null ids are ignored. Computed as a min over a struct, which aggregates
    partially on the map side, so a card repeated many times costs no shuffle
    volume beyond one row per partition.
    """
    cols = cols or [c for c in snapshots.columns if c not in ("run_day", "id", "page", "pos")]
    best = F.min(F.struct("page", "pos", *cols)).alias("_r")
    out = snapshots.filter(F.col("id").isNotNull()).groupBy("run_day", "id").agg(best, F.count("*").alias("_copies"))
    return out.select("run_day", "id", "_r.*", F.col("_copies").cast("int").alias("copies"))


def last_day_cards(snapshots: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Cards of the last day: one row per non-null id, the smallest `(page, pos)` row."""
    return card_rows(on_last_day(snapshots), cols)


def curated_rows(snapshots: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Curated rows of every snapshot row with an image; repeats stay."""
    keep = keep or []
    return snapshots.filter(has_value(F.col("imageUrl"))).select(*keep, *curated_exprs())


def curated_day(snapshots: DataFrame, day) -> DataFrame:
    """Curated rows of one run day (the filter reaches the Parquet scan)."""
    return curated_rows(snapshots.filter(F.col("run_day") == F.lit(day)))


def content(cols: list[str] | None = None) -> Column:
    """The compared card content as one struct; struct equality treats nulls as equal."""
    return F.struct(*(cols or CONTENT_COLUMNS))


def previous_days(snapshots: DataFrame) -> DataFrame:
    """`(run_day, prev_day)` for every run day present; the first day has a null prev_day.

    The day list is tiny (one row per day), so its window runs on one partition.
    """
    days = snapshots.select("run_day").distinct()
    return days.select("run_day", F.lag("run_day").over(Window.orderBy("run_day")).alias("prev_day"))


def daily_card_changes(snapshots: DataFrame) -> DataFrame:
    """Per run day and id: added, removed or changed against the previous run day present."""
    cards = card_rows(snapshots, CONTENT_COLUMNS).select("run_day", "id", content().alias("c"))
    order = Window.orderBy("run_day")
    days = snapshots.select("run_day").distinct().select(
        "run_day", F.lag("run_day").over(order).alias("before"), F.lead("run_day").over(order).alias("after")
    )
    listed = Window.partitionBy("id").orderBy("run_day")
    seen = cards.join(F.broadcast(days), "run_day").select(  # one row a day
        "*",
        F.lag("run_day").over(listed).alias("last_seen"),
        F.lag("c").over(listed).alias("was"),
        F.lead("run_day").over(listed).alias("next_seen"),
    )
    change = F.when(
        F.col("before").isNotNull(),
        F.when(~F.col("last_seen").eqNullSafe(F.col("before")), F.lit("added")).when(
            ~F.col("c").eqNullSafe(F.col("was")), F.lit("changed")
        ),
    )
    removal = F.when(~F.col("next_seen").eqNullSafe(F.col("after")), F.lit("removed"))
    events = F.array(
        F.struct("run_day", change.alias("change")), F.struct(F.col("after").alias("run_day"), removal.alias("change"))
    )
    changes = seen.select("id", F.explode(events).alias("e")).filter("e.change is not null")
    return changes.select("e.run_day", "id", "e.change")


def overlong_values(curated: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per curated value too long for its serving column after cutting trailing spaces."""
    keep = keep or []
    checks = []
    for col, width in SERVING_WIDTHS.items():
        if width is None:
            continue
        src = "imageUrl" if col == "imageurl" else col
        checks.append(F.struct(F.lit(col).alias("column"), F.lit(width).alias("width"), F.col(src).alias("value")))
    exploded = curated.select(*keep, F.explode(F.array(*checks)).alias("v")).select(*keep, "v.*")
    return exploded.filter(F.char_length(F.rtrim("value")) > F.col("width")).select(
        *keep, "column", F.char_length("value").cast("int").alias("length"), "value"
    )


def overlong_flag(prefix: str = "") -> Column:
    """True when any curated value of the row would be rejected by the serving widths."""
    cond = F.lit(False)
    for col, width in SERVING_WIDTHS.items():
        if width is None:
            continue
        src = "imageUrl" if col == "imageurl" else col
        cond = cond | (F.char_length(F.rtrim(F.col(prefix + src))) > F.lit(width))
    return cond

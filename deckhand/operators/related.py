"""Items that share the most groups with each item, such as terms searched in the same session.

Items of a usual group are paired. A group with more than `wide_from` items, such as
an endless session, is never expanded into pairs: items that lie in the same wide
groups share just as many of them with any other item, so a few items, the first in
order, stand for all of them as candidates. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckhand.session import checkpoint

WIDE_FROM = 200


def _first(rows: DataFrame, keys: list[str], order: list, n: int) -> DataFrame:
    return rows.withColumn("_r", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("_r") <= n).drop("_r")


def related_items(members: DataFrame, top: int, wide_from: int = WIDE_FROM) -> DataFrame:
    """The `top` other items for each item: `(item, rank, related, shared)`.

    `members` has the columns `group` and `item`, without repeats. Items are ranked
    by the number of groups they share, ties in code point order.
    """
    members = checkpoint(members.select("group", "item"))
    wide = members.groupBy("group").count().filter(F.col("count") > wide_from).select("group")
    wide = checkpoint(wide.withColumn("wide", F.monotonically_increasing_id()))
    usual = members.join(wide, "group", "left_anti")
    pairs = usual.join(usual.withColumnRenamed("item", "related"), "group").filter("item != related")
    pairs = pairs.groupBy("item", "related").agg(F.count("*").alias("usual"))

    # The wide groups of each item, and the first items of all that have the same ones.
    kinds = checkpoint(members.join(wide, "group").groupBy("item").agg(F.sort_array(F.collect_list("wide")).alias("kind")))
    standing = _first(kinds, ["kind"], ["item"], top + 1).withColumnRenamed("item", "related")
    distinct = kinds.select("kind").distinct().withColumn("wide", F.explode("kind"))
    near = distinct.join(distinct.withColumnRenamed("kind", "other"), "wide").groupBy("kind", "other").agg(F.count("*").alias("n"))
    near = near.join(standing.withColumnRenamed("kind", "other"), "other").select("kind", "related", "n")
    best = _first(near, ["kind"], [F.desc("n"), "related"], top + 1)
    candidates = kinds.join(best, "kind").filter("item != related").select("item", "related", F.lit(0).cast("long").alias("usual"))

    both = pairs.unionByName(candidates).groupBy("item", "related").agg(F.sum("usual").alias("usual"))
    both = both.join(kinds, "item", "left").join(kinds.select(F.col("item").alias("related"), F.col("kind").alias("other")), "related", "left")
    shared = F.col("usual") + F.coalesce(F.size(F.array_intersect("kind", "other")), F.lit(0))
    ranked = both.select("item", "related", shared.cast("long").alias("shared"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("shared"), "related"))
    return ranked.withColumn("rank", rank).filter(F.col("rank") <= top).select("item", "rank", "related", "shared")

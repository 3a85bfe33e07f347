"""Near-duplicate texts by word-shingle Jaccard similarity, found exactly.

1. Each text becomes its set of 3-word shingles; texts with fewer words drop out.
2. Texts with the identical set are exact copies (similarity 1): grouped by the
   set, every id takes another id of its group as partner, without pairing
   the group's members with each other.
3. Two alike sets share most of their shingles, so they share one even among
   the few rarest of each: those that remain after the largest number that the
   other set may lack. Only these few are posted.
4. Each posted shingle first compares its texts with one of them. Texts that
   find no partner that way are then compared with all texts they share a
   posted shingle with. A large group of variants of one text is thus settled
   in the first pass, a comparison a text, and no partner is missed.
5. Common phrases bring many texts together that are not alike. A few bits per
   text tell most such pairs apart where they meet, so their sets are never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckhand.functions.text import shingles
from deckhand.session import checkpoint


BIT_WORDS = 4


def _bits(shingle: Column) -> list[Column]:
    """Aggregates `bits0` and so on, in which every shingle of a set flips one bit of all."""
    place = F.pmod(F.xxhash64(shingle), F.lit(64 * BIT_WORDS)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place % 64)
    return [F.coalesce(F.bit_xor(F.when(F.floor(place / 64) == i, bit)), F.lit(0)).alias(f"bits{i}") for i in range(BIT_WORDS)]


def _posted(reps: DataFrame, threshold: float) -> DataFrame:
    """`(shingle, rep, n, size, bits)`: the rarest shingles of every set, one of which each partner shares."""
    each = reps.select("rep", "n", F.size("sh").alias("size"), F.explode("sh").alias("shingle"))
    texts = each.groupBy("shingle").agg(F.count("*").alias("texts"))
    rarest = F.sort_array(F.collect_list(F.struct("texts", "shingle")))
    ordered = each.join(texts, "shingle").groupBy("rep", "n", "size").agg(rarest.alias("s"), *_bits(F.col("shingle")))
    # The small term keeps a product like 0.8 * 15 from rounding up past a whole number.
    shared = F.ceil(F.col("size") * F.lit(threshold) - F.lit(1e-9)).cast("int")
    first = F.slice("s", F.lit(1), F.col("size") - shared + 1)
    bits = F.array(*[f"bits{i}" for i in range(BIT_WORDS)]).alias("bits")
    return ordered.select("rep", "n", "size", bits, F.explode(first).alias("p")).filter("p.texts > 1").select(
        "p.shingle", "rep", "n", "size", "bits"
    )


def _may_be_alike(threshold: float) -> Column:
    """False only for pairs of sets that cannot reach `threshold`, by their sizes and bits.

    A shingle that only one of the sets has flips one bit, so at least as many shingles differ as bits do.
    """
    near_size = F.least("size", "size_b") >= F.greatest("size", "size_b") * F.lit(threshold) - F.lit(1e-9)
    differing = sum(F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(BIT_WORDS))
    return near_size & (differing <= (F.col("size") + F.col("size_b")) * F.lit((1 - threshold) / (1 + threshold)) + F.lit(1e-9))


def _partners(pairs: DataFrame, reps: DataFrame, threshold: float) -> DataFrame:
    """The pairs `(a, b)` whose sets reach `threshold`, with their similarity."""
    side = lambda s: reps.select(F.col("rep").alias(s), F.col("sh").alias(f"sh_{s}"))
    similarity = F.size(F.array_intersect("sh_a", "sh_b")) / F.size(F.array_union("sh_a", "sh_b"))
    scored = pairs.distinct().join(side("a"), "a").join(side("b"), "b").select("a", "b", similarity.alias("similarity"))
    return scored.filter(F.col("similarity") >= F.lit(threshold))


def near_duplicates(cards: DataFrame, id_col: str = "id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """`(id, partner, similarity)` for every id that has a partner at or above `threshold`."""
    # Materialised once: every branch below (exact groups, near partners) reads it.
    sets = checkpoint(
        cards.select(F.col(id_col).alias("id"), F.array_sort(shingles(F.col(text_col))).alias("sh")).filter(
            F.size("sh") > 0
        )
    )
    groups = checkpoint(sets.groupBy("sh").agg(F.min("id").alias("rep"), F.count("*").alias("n")))
    repeated = sets.join(groups.filter("n > 1"), "sh").select("id", "rep")
    second = repeated.filter("id != rep").groupBy("rep").agg(F.min("id").alias("second"))
    exact = repeated.join(second, "rep").select(
        "id",
        F.when(F.col("id") == F.col("rep"), F.col("second")).otherwise(F.col("rep")).alias("partner"),
        F.lit(1.0).alias("similarity"),
    )

    posted = checkpoint(_posted(groups, threshold))
    hubs = posted.groupBy("shingle").agg(F.min("rep").alias("b"))
    met = posted.join(hubs, "shingle").filter("rep != b").select(F.col("rep").alias("a"), "b")
    found = checkpoint(_partners(met, groups, threshold))
    found = found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b"), "similarity"))

    # Repeated texts have an exact partner already.
    alone = posted.filter("n = 1").join(found.select(F.col("a").alias("rep")), "rep", "left_anti")
    others = posted.select("shingle", F.col("rep").alias("b"), F.col("size").alias("size_b"), F.col("bits").alias("bits_b"))
    # Few bytes, but much work: spread over all shuffle partitions.
    alone = alone.repartition(int(alone.sparkSession.conf.get("spark.sql.shuffle.partitions")), "shingle")
    rest = alone.join(others, "shingle").filter((F.col("rep") != F.col("b")) & _may_be_alike(threshold))
    found = found.unionByName(_partners(rest.select(F.col("rep").alias("a"), "b"), groups, threshold))

    best = found.groupBy(F.col("a").alias("rep")).agg(
        F.max_by("b", "similarity").alias("partner"), F.max("similarity").alias("similarity")
    )
    near = best.join(groups.filter("n = 1").select("rep"), "rep", "left_semi")
    return exact.unionByName(near.withColumnRenamed("rep", "id"))

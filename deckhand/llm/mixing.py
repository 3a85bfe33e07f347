"""Mix sources to target weights, within a limit of repetitions.

Every source gets a share of a word budget by its weight. A source that would
have to repeat its documents more than `max_epochs` times is clamped there and
the excess goes to the others by weight, until no source is above its limit.
A source's documents are then all taken as many whole times as its target
allows, and the rest is filled with documents in the order of a seeded hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckhand.llm.tables import broadcast_if_small
from deckhand.session import checkpoint, read_table

HASH_BITS = 16  # of the hash that orders documents; the first ones number its bins
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add `target` to `(source, size, weight)`: the words that each source gives to the mix.

    Targets are in proportion to the weights, at most `max_epochs` times the
    source's size, and sum to the budget, or to all limits if that is less.
    """
    limit = F.col("size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        # Level: words per unit of weight. It only rises, so clamped sources stay clamped.
        full = limit <= F.col("weight") * F.lit(level)
        row = sources.agg(
            F.count_if(full).alias("clamped"), F.sum(F.when(full, limit)).alias("given"), F.sum(F.when(~full, F.col("weight"))).alias("open")
        ).first()
        if row["clamped"] == clamped or not row["open"]:
            break
        clamped, level = row["clamped"], (budget - (row["given"] or 0.0)) / row["open"]
    target = F.when(full, limit).otherwise(F.col("weight") * F.lit(level))
    return sources.withColumn("target", target.cast("double"))


def _source_key(source: Column) -> Column:
    """A join key under which a null source equals itself and no other."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _remainders(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's documents stop being taken once more: hash bin `last_bin`, and hash `last` within it.

    Sums over hash bins find the bin in which a source's remainder ends, and
    only the rows of this bin are put in order.
    """
    bins = rows.groupBy("key", "bin").agg(F.sum("words").alias("words"))
    before = F.sum("words").over(Window.partitionBy("key").orderBy("bin")) - F.col("words")
    bins = bins.withColumn("before", before).join(targets.select("key", "rest"), "key").filter("before < rest")
    ends = bins.groupBy("key").agg(F.max(F.struct("bin", "before", "rest")).alias("e")).select("key", "e.*")
    inside = rows.join(broadcast_if_small(checkpoint(ends)), ["key", "bin"])
    total = F.sum("words").over(Window.partitionBy("key").orderBy("place")) + F.col("before")
    # The document that crosses the target is taken if that brings the sum nearer to it.
    near = inside.withColumn("total", total).filter("total - rest <= rest - (total - words)")
    last = near.groupBy("key").agg(F.max("place").alias("last"))
    return ends.select("key", F.col("bin").alias("last_bin")).join(last, "key", "left")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: float,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add to each document how often the mix takes it: `mix_copies`, 0 for a document left out.

    `weights` holds `(source, weight)`, a row for each source, null included; a
    source without a row or with weight 0 gives nothing. The budget is
    `budget_share` times the words of all documents. `mix_source_size` and
    `mix_target` tell the words of the document's source and those wanted from
    it. The same documents and seed give the same mix. Rows that repeat both id
    and text are taken or left together. Documents without words are taken
    like others and change no sum. Columns of these names in `docs` are replaced.
    """
    place = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    docs = docs.drop("mix_source_size", "mix_target", "mix_copies")
    key = _source_key(F.col(source_col))
    rows = checkpoint(docs.select(key.alias("key"), word_count(F.col(text_col)).alias("words"), place.alias("place")))
    rows = rows.withColumn("bin", F.shiftright("place", 64 - HASH_BITS))
    weight = weights.select(_source_key(F.col("source")).alias("key"), F.col("weight").cast("double").alias("weight"))
    sizes = rows.groupBy("key").agg(F.sum("words").alias("size")).join(weight, "key", "left").fillna(0.0, ["weight"])
    sizes = checkpoint(sizes)
    budget = budget_share * (sizes.agg(F.sum("size")).first()[0] or 0)
    times = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0).cast("int")
    targets = water_fill(sizes, budget, max_epochs).withColumn("times", times)
    targets = targets.withColumn("rest", F.col("target") - F.col("times") * F.col("size"))
    plan = checkpoint(targets.join(_remainders(rows, targets), "key", "left"))
    plan = broadcast_if_small(plan.select([F.col(c).alias(f"_mix_{c}") for c in plan.columns]))
    bin_of = F.shiftright(place, 64 - HASH_BITS)
    again = (bin_of < F.col("_mix_last_bin")) | ((bin_of == F.col("_mix_last_bin")) & (place <= F.col("_mix_last")))
    return docs.join(plan, key == F.col("_mix_key")).select(
        *[docs[c] for c in docs.columns],
        F.col("_mix_size").alias("mix_source_size"),
        F.col("_mix_target").alias("mix_target"),
        (F.col("_mix_times") + F.coalesce(again, F.lit(False)).cast("int")).alias("mix_copies"),
    )


def repeated_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, without the columns that `mix_sources` added."""
    taken = mixed.withColumn("mix_copy", F.explode(F.array_repeat(F.lit(0), F.col("mix_copies"))))
    return taken.drop("mix_copy", "mix_copies", "mix_source_size", "mix_target")


def cyclic_weights(docs: DataFrame, cycle: list[float], source_col: str = "source") -> DataFrame:
    """Weights for the sources of `docs` in code point order, null last, repeating `cycle`."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")).alias("weight"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of half as much again takes, no document more than twice."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = mix_sources(docs, cyclic_weights(docs, [3.0, 1.0, 2.0]), budget_share=1.5, max_epochs=2.0)
    size = word_count(F.col("text"))
    return mixed.select(
        "doc_id",
        size.alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (size * F.col("mix_copies")).alias("taken"),
    )

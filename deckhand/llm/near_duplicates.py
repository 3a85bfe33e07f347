"""Near-duplicate documents: MinHash signatures joined on their coordinates.

Every document becomes the set of its distinct five-word shingles, and
documents whose sets are at least 75% alike (intersection over union) are
linked. Candidates come from an inverted join over MinHash signatures:

1. A signature has `COORDINATES` values, each tagged with its coordinate.
   Two sets agree on a coordinate with a probability equal to their
   similarity, so linked sets agree on at least `MATCHES` of them: at the
   threshold itself a pair is missed about once in 2,000, above it far less.
2. Equal sets share one node. Nodes are posted under their coordinate values;
   values held by one node only are dropped, and a node left with fewer than
   `MATCHES` values has no partner.
3. Of each node's values the `MATCHES - 1` with the longest lists are skipped.
   A pair that agrees on `MATCHES` values still meets in one of the others, so
   no pair is lost, while passages that many documents share are never merged.
4. Each remaining list links its nodes to its most central node, not to each
   other, so a large group of copies costs one comparison per copy.
5. A pair stays if its signatures agree on `MATCHES` values and the full
   shingle sets, compared exactly, are alike enough.
6. Lists whose nodes are still in different components may hide further links.
   For these nodes the same skipping is done on the shingles themselves, rarest
   first, where it is exact, and only pairs across components are compared.

Words and shingles are compared by 64-bit hashes, sets by 128-bit digests.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deckhand.llm.words import mix, word_blocks, word_shingles
from deckhand.operators.families import connected_labels
from deckhand.session import checkpoint, read_table, ship_deckhand

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
COORDINATES = 64
MATCHES = 36

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1001, COORDINATES + 1001, dtype=np.uint64))
_TAGS = np.arange(COORDINATES, dtype=np.uint64)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of `COORDINATES` hash functions, tagged with its coordinate."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[i : i + 1024, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return ((least >> np.uint64(7)) * np.uint64(COORDINATES) + _TAGS).astype(np.int64)


def _shingle_sets(texts: pa.Array):
    """The sorted distinct shingle hashes of each text, in row order."""
    for block in word_blocks(texts):
        hashes = block.hashes()
        for a, b in zip(block.first, block.first[1:]):
            yield np.unique(word_shingles(hashes[a:b], SHINGLE_WORDS))


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = np.concatenate(rows).view(np.int64) if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


_SKETCH = T.StructType().add("n_shingles", "long").add("node", "binary").add("signature", T.ArrayType(T.LongType()))
_FULL_SET = T.StructType().add("node", "binary").add("shingles", T.ArrayType(T.LongType()))


@F.arrow_udf(_SKETCH)
def _sketch(texts: pa.Array) -> pa.Array:
    sizes, nodes, signatures = [], [], []
    for s in _shingle_sets(texts):
        sizes.append(len(s))
        nodes.append(_digest(s) if len(s) else None)
        signatures.append(_signature(s) if len(s) else np.zeros(0, np.int64))
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), _lists(signatures)], ["n_shingles", "node", "signature"]
    )


@F.arrow_udf(_FULL_SET)
def _full_set(texts: pa.Array) -> pa.Array:
    sets = list(_shingle_sets(texts))
    return pa.StructArray.from_arrays([pa.array([_digest(s) for s in sets], pa.binary()), _lists(sets)], ["node", "shingles"])


@F.arrow_udf(T.BooleanType())
def _alike(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for x, y in zip(a, b):
        x, y = x.values.to_numpy(), y.values.to_numpy()
        common = len(np.intersect1d(x, y, assume_unique=True))
        out.append(100 * common >= SIMILARITY_PERCENT * (len(x) + len(y) - common))
    return pa.array(out, pa.bool_())


def _postings(nodes: DataFrame) -> DataFrame:
    """`(node, token, weight)`: the coordinate values under which a node can meet a partner."""
    tokens = nodes.select("node", F.explode("signature").alias("token"))
    lists = tokens.groupBy("token").agg(F.count("*").alias("length")).filter("length > 1")
    shared = (
        tokens.join(lists, "token")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("length", "token"))).alias("tokens"), F.sum("length").alias("weight"))
        .filter(F.size("tokens") >= MATCHES)
    )
    kept = F.slice("tokens", F.lit(1), F.size("tokens") - F.lit(MATCHES - 1))
    return shared.select("node", "weight", F.explode(kept).alias("t")).select("node", "weight", "t.token")


def _links(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """The pairs `(a, b)` whose signatures match often enough and whose full sets are alike."""
    side = lambda s: full.select(*[F.col(c).alias(f"{c}_{s}") for c in full.columns])
    return (
        pairs.join(side("b"), F.col("b") == F.col("node_b"))
        .join(side("a"), F.col("a") == F.col("node_a"))
        .filter(F.size(F.array_intersect("signature_a", "signature_b")) >= MATCHES)
        .filter(_alike("shingles_a", "shingles_b"))
        .select("a", "b")
    )


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """`labels` once `links` have joined some of their components."""
    side = lambda s: labels.select(F.col("v").alias(s), F.col("label").alias(f"label_{s}"))
    between = links.join(side("a"), "a").join(side("b"), "b")
    between = checkpoint(between.select(F.col("label_a").alias("a"), F.col("label_b").alias("b")).distinct())
    edges = _both_ways(between)
    merged = connected_labels(edges.select(F.col("a").alias("v")).distinct(), edges)
    renamed = merged.select(F.col("v").alias("label"), F.col("label").alias("new"))
    return labels.join(renamed, "label", "left").select("v", F.coalesce("new", "label").alias("label"))


def _open_lists(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Postings with their component, of those lists that still join several components."""
    labelled = postings.join(labels.withColumnRenamed("v", "node"), "node")
    spread = labelled.groupBy("token").agg(F.min("label").alias("x"), F.max("label").alias("y")).filter("x != y")
    return labelled.join(spread.select("token"), "token")


def _hub_pairs(lists: DataFrame) -> DataFrame:
    """Pairs of each list's most central node, whose own lists are longest, with its other nodes."""
    hubs = lists.groupBy("token").agg(F.max(F.struct("weight", "node")).alias("hub"))
    met = lists.join(hubs, "token").filter(F.col("node") != F.col("hub.node"))
    return met.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct()


def _remaining_pairs(lists: DataFrame, full: DataFrame) -> DataFrame:
    """All pairs of nodes in different components of `lists` that can still be alike enough.

    Alike sets of m and n shingles share at least `least(m, n)` of them. With the
    shingles of every set in one order, rarest first, such a pair meets at a
    shingle after which both sets have that many left, itself included.
    """
    least = lambda m, n: F.ceil((m + n) * SIMILARITY_PERCENT / (100 + SIMILARITY_PERCENT))
    nodes = lists.select("node", "label").distinct().join(full, "node")
    each = nodes.select("node", "label", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    # The component with most nodes of a shingle needs no comparison within itself.
    most = each.groupBy("shingle", "label").agg(F.count("*").alias("k")).groupBy("shingle")
    known = most.agg(F.sum("k").alias("length"), F.max_by("label", "k").alias("main"), F.count("*").alias("labels"))
    shared = each.join(known.filter("length > 1"), "shingle").groupBy("node", "label", "n")
    ordered = shared.agg(F.sort_array(F.collect_list(F.struct("length", "shingle", "main", "labels"))).alias("s"))
    placed = ordered.select("node", "label", "n", F.size("s").alias("shared"), F.posexplode("s").alias("at", "s"))
    # Shingles that no other set has come first.
    left = placed.select("node", "label", "n", (F.col("shared") - F.col("at")).alias("left"), "s.*")
    left = checkpoint(left.filter((F.col("labels") > 1) & (F.col("left") * 100 >= F.col("n") * SIMILARITY_PERCENT)))
    x, y = left.filter("label != main").alias("x"), left.alias("y")
    enough = F.least("x.left", "y.left") >= least(F.col("x.n"), F.col("y.n"))
    met = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.label") != F.col("y.label")) & enough)
    return met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near-duplicate documents: `(id, n_shingles, component_id, kept)`, a row per document.

    `component_id` is the smallest id that a document reaches over links, its
    own included; `kept` marks the document that has this id. A text with fewer
    than five words counts as one shingle. A null, empty or blank text has no
    shingles and links with nothing. Rows that repeat an id give a row each. A
    null id never names a group; a group of null ids only has a null name and
    keeps its rows. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_deckhand(spark)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = checkpoint(source.select("id", _sketch("text").alias("s")).select("id", "s.*"))
    nodes = sketches.filter("node is not null").groupBy("node").agg(
        F.min("id").alias("first_id"), F.first("signature").alias("signature")
    )
    postings = checkpoint(_postings(nodes))
    members = postings.select(F.col("node").alias("v")).distinct()

    wanted = nodes.join(members, F.col("node") == F.col("v"), "left_semi")
    texts = source.join(wanted.select(F.col("first_id").alias("id")).distinct(), "id", "left_semi")
    sets = texts.select(_full_set("text").alias("s")).select("s.*").groupBy("node").agg(F.first("shingles").alias("shingles"))
    full = checkpoint(wanted.select("node", "signature").join(sets, "node"))

    links = checkpoint(_links(_hub_pairs(postings), full))
    labels = connected_labels(members, _both_ways(links))
    lists = checkpoint(_open_lists(postings, labels))
    if not lists.isEmpty():
        labels = _joined(labels, checkpoint(_links(_remaining_pairs(lists, full), full)))

    named = nodes.select("node", "first_id").join(labels, F.col("node") == F.col("v"), "left")
    named = named.select("node", "first_id", F.coalesce("label", "node").alias("label"))
    names = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "label").select("node", "component_id")
    return sketches.join(named, "node", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each near-duplicate group: that with the smallest id.

    All columns of `docs` stay. Of rows that repeat both id and text one stays.
    Rows with a null id come after all others of their group.
    """
    # Ids need not be unique, so rows are told apart by id and text together.
    own_id = F.coalesce(F.lpad(F.col(id_col).cast("string"), 24, "0"), F.lit("~"))
    key = "_near_duplicate_key"
    keyed = docs.withColumn(key, F.concat(own_id, F.md5(F.coalesce(F.col(text_col), F.lit("")))))
    groups = near_duplicate_groups(keyed.select(key, text_col), key, text_col)
    return keyed.join(groups.filter("kept").select(key), key, "left_semi").dropDuplicates([key]).drop(key)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all `documents`."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))

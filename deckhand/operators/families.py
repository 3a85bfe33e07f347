"""Connected components of cards linked through shared keys (names, texts).

Links are never expanded into all pairs of a key: every key contributes a
star from its smallest member to the others, so a hot key with millions of
cards yields as many edges as members. Components are then found by
min-label propagation with pointer jumping, each round a few joins and one
reliable checkpoint, until no label changes. A component's smallest member has
an edge or a label from very many others; joins on it go through `look_up`, which
leaves those rows where they are, so no task holds a large family.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckhand.operators.lookup import HOT_ROWS, look_up
from deckhand.session import checkpoint


def star_edges(members: DataFrame, node: str, key: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Undirected edges `(a, b)`: each key's smallest member to every other member."""
    m = members.filter(F.col(key).isNotNull()).select(F.col(node).alias("v"), F.col(key).alias("k")).distinct()
    m = checkpoint(m)
    hub = checkpoint(m.groupBy("k").agg(F.min("v").alias("h")))
    e = look_up(m, hub, "k", hot_rows).filter(F.col("v") != F.col("h")).select(F.col("h").alias("a"), F.col("v").alias("b"))
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def connected_labels(nodes: DataFrame, edges: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """`(v, label)` where label is the smallest node of v's component."""
    labels = checkpoint(nodes.select("v", F.col("v").alias("label")))
    edges = checkpoint(edges)
    while True:
        # Hook: take the smallest label among a node and its neighbours.
        near = look_up(edges, labels.select(F.col("v").alias("b"), F.col("label").alias("nl")), "b", hot_rows)
        near = near.groupBy(F.col("a").alias("v")).agg(F.min("nl").alias("nl"))
        hooked = checkpoint(labels.join(near, "v", "left").select(
            "v", F.col("label").alias("old"), F.least("label", F.coalesce("nl", "label")).alias("label")
        ))
        # Jump: a node takes the label of its label, halving chains of labels.
        jump = hooked.select(F.col("v").alias("label"), F.col("label").alias("ll"))
        new = checkpoint(look_up(hooked, jump, "label", hot_rows).select("v", F.least("label", "ll").alias("label"), "old"))
        labels = new.select("v", "label")
        if new.filter("label != old").isEmpty():
            return labels


def connected_families(members: DataFrame, node: str = "id", key: str = "key", hot_rows: int = HOT_ROWS) -> DataFrame:
    """`(id, family, family_size)` for every node; family is the smallest id of its component."""
    nodes = members.select(F.col(node).alias("v")).distinct()
    labels = connected_labels(nodes, star_edges(members, node, key, hot_rows), hot_rows)
    sizes = labels.groupBy("label").agg(F.count("*").alias("family_size"))
    return look_up(labels, checkpoint(sizes), "label", hot_rows).select(
        F.col("v").alias(node), F.col("label").alias("family"), "family_size"
    )

"""A rarity model learned from card features with Spark ML.

Labels are the cards whose rarity is one of the four printed rarities. The
features never use identity columns (id, name, set, number, image): only the
rules text (length, lines, hashed words), the type line, the mana cost, the
converted cost, colours and subtypes. A random forest is trained on the
labelled cards and predicts a rarity for every card.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = ["Common", "Uncommon", "Rare", "Mythic Rare"]


def card_features(cards: DataFrame) -> DataFrame:
    """Numeric and token features of a card, null-safe."""
    text = F.coalesce(F.col("text"), F.lit(""))
    cost = F.coalesce(F.col("manaCost"), F.lit(""))
    type_line = F.lower(F.coalesce(F.col("type"), F.lit("")))
    symbols = F.regexp_extract_all(cost, F.lit(r"\{([^}]*)\}"), 1)
    generic = F.aggregate(
        F.transform(symbols, lambda s: F.coalesce(F.try_to_number(s, F.lit("9999")), F.lit(0)).cast("double")),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return cards.select(
        "*",
        F.coalesce(F.col("cmc"), F.lit(0.0)).cast("double").alias("f_cmc"),
        F.char_length(text).cast("double").alias("f_len"),
        F.size(F.split(text, "\n")).cast("double").alias("f_lines"),
        F.size(F.split(F.trim(text), r"\s+")).cast("double").alias("f_words"),
        F.coalesce(F.size(F.array_distinct(F.col("colors"))), F.lit(0)).cast("double").alias("f_colors"),
        F.size(symbols).cast("double").alias("f_symbols"),
        generic.alias("f_generic"),
        F.coalesce(F.size("subtypes"), F.lit(0)).cast("double").alias("f_subtypes"),
        F.col("text").isNull().cast("double").alias("f_no_text"),
        F.split(type_line, r"[^a-z]+").alias("type_words"),
        F.split(F.lower(text), r"[^a-z]+").alias("text_words"),
    )


def predict_rarity(cards: DataFrame, seed: int = 11) -> DataFrame:
    """`(id, labeled, predicted)` for every card; predictions are one of the four rarities."""
    feats = card_features(cards)
    labeled = feats.filter(F.col("rarity").isin(LABELS))
    indexer = StringIndexer(inputCol="rarity", outputCol="label", stringOrderType="frequencyDesc").fit(labeled)
    type_tf = HashingTF(inputCol="type_words", outputCol="type_vec", numFeatures=64)
    text_tf = HashingTF(inputCol="text_words", outputCol="text_vec", numFeatures=256)
    assembler = VectorAssembler(
        inputCols=["f_cmc", "f_len", "f_lines", "f_words", "f_colors", "f_symbols", "f_generic", "f_subtypes",
                   "f_no_text", "type_vec", "text_vec"],
        outputCol="features",
    )
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=60, maxDepth=10, seed=seed)
    model = Pipeline(stages=[type_tf, text_tf, assembler, forest]).fit(indexer.transform(labeled))
    scored = model.transform(feats)
    decode = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    labeled_flag = F.coalesce(F.col("rarity").isin(LABELS), F.lit(False))
    return decode.transform(scored).select("id", labeled_flag.alias("labeled"), "predicted")

"""From raw documents to sharded training text.

Each stage takes the documents that the one before it kept and returns a
DataFrame with the same columns; the last adds the shard. Between stages the
documents are written as Parquet and read again, so a lost executor never costs
more than one stage.

1. Language: documents without text in a known language go.
2. Near duplicates: one document of each group stays.
3. Decontamination: documents that hold a benchmark item go.
4. Mix: sources are taken in proportion to their weights, some documents twice.
5. Shards: every document gets its shard for training.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckhand.llm import decontamination, language_id, mixing, near_duplicates, sharding
from deckhand.session import ensure_checkpoint_dir, read_table

MIN_LANGUAGE_SCORE = 0.2
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
SHARDS = 40


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null and letterless texts, and texts mostly in scripts of no known language.

    The languages are those that `lang` names; the text alone decides. Where no
    document names a language, all documents stay.
    """
    model = language_id.train_language_model(docs.select("text", "lang"))
    if not model.languages:
        return docs
    found = language_id.detect_language(model, F.col("text"))
    return docs.filter((found["language"] != language_id.UNDETERMINED) & (found["score"] >= MIN_LANGUAGE_SCORE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the table `benchmark`."""
    items = decontamination.questions_and_answers(read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, items)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take half as many words again as there are, by source weight, no document more than twice.

    A document that is taken twice has two rows.
    """
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.repeated_documents(mixing.mix_sources(docs, weights, budget_share=1.5, max_epochs=2.0))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard`, from 0 to 39, which the document's id decides."""
    return docs.withColumn("shard", sharding.rendezvous_shard(F.col("doc_id"), [1.0] * SHARDS))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`, writing what each returns to the session's shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

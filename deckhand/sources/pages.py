"""Page documents: parsing fetched bodies into nested rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deckhand.schemas import PAGE_SCHEMA
from deckhand.sources.feed_log import page_cards, parsed_body


def parse_pages(pages: DataFrame, schema: StructType | None = PAGE_SCHEMA, body: str = "body") -> DataFrame:
    """One nested row per page document; a body that is not JSON fails the job.

    With the page schema every card is read on its own, so an odd one costs no
    other; another schema is applied to the whole body (`from_json`, FAILFAST).
    With `schema=None` Spark infers one schema across all pages, which keeps
    every field the feed sends (for landing whole documents).
    """
    if schema is not None:
        kept = [c for c in pages.columns if c != body]
        broken = F.raise_error(F.lit("a page body is not one JSON document"))
        read = pages.withColumn("_page", parsed_body(F.col(body)))
        if schema == PAGE_SCHEMA:
            return read.select(*kept, page_cards(F.coalesce("_page", broken.cast("variant"))).alias("cards"))
        whole = F.when(F.col("_page").isNotNull(), F.col(body)).otherwise(broken)
        return read.select(*kept, F.from_json(whole, schema, {"mode": "FAILFAST"}).alias("_page")).select(*kept, "_page.*")
    spark = pages.sparkSession
    return spark.read.option("mode", "FAILFAST").json(pages.select(body).rdd.map(lambda r: r[0]))

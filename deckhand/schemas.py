"""Declared schemas of the card feed, its landed zones and the serving table.

Every read in the library passes one of these schemas so that no job pays for an
inference pass and so that an empty or sparse day still yields a typed result.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine card fields the pipeline knows, in feed order.
CARD_FIELDS = ["id", "name", "subtypes", "text", "artist", "rarity", "imageUrl", "type", "manaCost"]

CARD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("subtypes", T.ArrayType(T.StringType())),
        T.StructField("text", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("rarity", T.StringType()),
        T.StructField("imageUrl", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("manaCost", T.StringType()),
    ]
)

# One API response: an object whose `cards` member lists card objects.
PAGE_SCHEMA = T.StructType([T.StructField("cards", T.ArrayType(CARD_SCHEMA))])

# One line of the landed raw snapshot: where the page came from plus the page itself.
RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("start_url", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("page", PAGE_SCHEMA),
    ]
)

# Curated snapshot: six display strings, never null.
CURATED_COLUMNS = ["name", "subtypes", "text", "artist", "rarity", "imageUrl"]
CURATED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CURATED_COLUMNS])

# Serving table: the curated columns with the lower-case names the API returns.
SERVING_COLUMNS = ["name", "subtypes", "text", "artist", "rarity", "imageurl"]
SERVING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SERVING_COLUMNS])

# Column widths of the serving table in characters; None means unlimited (TEXT).
SERVING_WIDTHS = {
    "name": 255,
    "subtypes": 255,
    "text": None,
    "artist": 255,
    "rarity": 50,
    "imageurl": 255,
}

# Catalog view of a card, one row per listed card and day.
CATALOG_COLUMNS = ["id", "name", "artist", "type", "manaCost", "rarity"]
PARTITION_KEYS = ["partition_year", "partition_month", "partition_day"]

# Rarity names the feed documents as standard.
STANDARD_RARITIES = ["Common", "Uncommon", "Rare", "Mythic Rare", "Special", "Basic Land"]

# Card content compared between days (history, diffs).
CONTENT_COLUMNS = [
    "name", "subtypes", "text", "artist", "rarity", "imageUrl",
    "type", "manaCost", "set", "number", "cmc", "colors",
]

# Route names of the card API request log.
ROUTE_LIST = "/cards"
ROUTE_SEARCH = "/cards/:name"

# Rows per API response.
RESPONSE_LIMIT = 102

"""Landed zones and tables: raw pages, curated snapshots, the catalog and the serving table.

Layout under a storage root (shared storage on a cluster):

    raw/partition_year=Y/partition_month=M/partition_day=D/      JSON lines, one page per line
    catalog/partition_year=Y/partition_month=M/partition_day=D/  JSON, catalog view of every card
    curated/partition_year=Y/partition_month=M/partition_day=D/  curated rows, format of choice
    serving/<table>/v=<version>/                                 Parquet, one folder per publish

Writing a day overwrites exactly that day's folder; other days are never read
or touched. Key=value folders let Spark prune a one-day read to one folder.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deckhand.functions.keys import day_dir, day_partition_spec
from deckhand.operators.serving import ServingWidthError, conform_serving
from deckhand.schemas import CATALOG_COLUMNS, CURATED_SCHEMA, PARTITION_KEYS, RAW_LINE_SCHEMA, SERVING_COLUMNS
from deckhand.session import delete_own_path, list_dirs, path_exists
from deckhand.sources.feed_log import page_cards, parsed_body

RAW, CATALOG, CURATED, SERVING = "raw", "catalog", "curated", "serving"
FORMATS = ("json", "parquet", "orc", "csv")

# CSV settings that round-trip any string: RFC quoting with doubled quotes,
# every value quoted, no white-space stripping, multi-line values, '' written
# as "" and a null marker (a lone NUL character) that no card text carries.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": "\u0000",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "lineSep": "\n",
}


def spread_by_day(df: DataFrame, keys: list[str]) -> DataFrame:
    """Bring each day's rows together for a partitioned write.

    Spark splits a large day over as many writers as its size asks for, and
    lets small days share one.
    """
    return df.hint("rebalance", *[F.col(k) for k in keys])


def zone(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


# ---------------------------------------------------------------- raw pages


def raw_lines(pages: DataFrame) -> DataFrame:
    """One JSON line per page: the landing envelope with the page document embedded whole.

    `pages` has `start_url, page_no, url, fetch_id, body`. The body is kept
    verbatim (all fields, including ones the pipeline does not know); raw line
    breaks, which can only be white space between JSON tokens, become spaces.
    """
    envelope = F.to_json(F.struct("start_url", "page_no", "url", "fetch_id"))
    head = F.expr("substring(_env, 1, length(_env) - 1)")
    body = F.regexp_replace(F.col("body"), "[\\r\\n]", " ")
    return (
        pages.select(envelope.alias("_env"), body.alias("_body"))
        .select(F.concat(head, F.lit(',"page":'), F.col("_body"), F.lit("}")).alias("value"))
    )


def write_raw(pages: DataFrame, root: str, day) -> str:
    """Replace one day's raw snapshot with the given pages."""
    target = day_dir(zone(root, RAW), day)
    raw_lines(pages).write.mode("overwrite").text(target)
    return target


def read_raw(spark: SparkSession, root: str, day) -> DataFrame:
    """One day's landed pages, with the declared fields of every card.

    A line that is not JSON fails the read. Cards are read one by one (see
    `page_cards`), so an element that is no card leaves the others as they are.
    """
    broken = F.raise_error(F.lit("a landed page is not JSON")).cast("variant")
    lines = spark.read.text(day_dir(zone(root, RAW), day)).select(F.coalesce(parsed_body(F.col("value")), broken).alias("v"))
    envelope = [f for f in RAW_LINE_SCHEMA if f.name != "page"]
    return lines.select(
        *[F.try_variant_get("v", f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in envelope],
        F.struct(page_cards(F.col("v"), "$.page").alias("cards")).alias("page"),
    )


# ---------------------------------------------------------- curated snapshots


def write_curated(df: DataFrame, root: str, day, fmt: str = "json") -> str:
    """Replace one day's curated snapshot, in json, parquet, orc or csv."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}")
    target = day_dir(zone(root, CURATED), day)
    w = df.select(*CURATED_SCHEMA.fieldNames()).write.mode("overwrite").format(fmt)
    if fmt == "csv":
        w = w.options(**CSV_WRITE_OPTIONS)
    w.save(target)
    return target


def read_curated(spark: SparkSession, root: str, day, fmt: str = "json") -> DataFrame:
    """One day's curated snapshot with the declared schema."""
    r = spark.read.schema(CURATED_SCHEMA).format(fmt)
    if fmt == "csv":
        r = r.options(**CSV_READ_OPTIONS)
    return r.load(day_dir(zone(root, CURATED), day))


def read_curated_history(spark: SparkSession, root: str, fmt: str = "json") -> DataFrame:
    """Every curated day, with the partition keys discovered from the folders."""
    base = zone(root, CURATED)
    schema = T.StructType(list(CURATED_SCHEMA.fields) + [T.StructField(k, T.IntegerType()) for k in PARTITION_KEYS])
    r = spark.read.schema(schema).format(fmt).option("basePath", base)
    if fmt == "csv":
        r = r.options(**CSV_READ_OPTIONS)
    return r.load(base)


# ------------------------------------------------------------------ catalog

CATALOG_DDL = """
CREATE TABLE IF NOT EXISTS {name} (
  id STRING, name STRING, artist STRING, type STRING, manaCost STRING, rarity STRING,
  partition_year INT, partition_month INT, partition_day INT)
USING json
PARTITIONED BY (partition_year, partition_month, partition_day)
COMMENT 'Catalog view of every listed card, one partition per run day'
LOCATION '{location}'
"""


def create_catalog_table(spark: SparkSession, name: str, root: str) -> None:
    """Declare the external, day-partitioned catalog table if it is absent."""
    location = zone(root, CATALOG)
    if spark.catalog.tableExists(name):
        current = _table_location(spark, name)
        if current is not None and current.rstrip("/").split(":", 1)[-1].lstrip("/") != location.rstrip("/").split(":", 1)[-1].lstrip("/"):
            raise ValueError(f"table {name} is registered at {current}, not at {location}")
        return
    existed = path_exists(spark, location)
    spark.sql(CATALOG_DDL.format(name=name, location=location))
    if existed:
        # Days landed by earlier sessions become visible again.
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def add_day_partition(spark: SparkSession, name: str, day, path: str) -> None:
    """Register one day at an explicit location; repeating it changes nothing."""
    spec = ", ".join(f"{k}={v}" for k, v in day_partition_spec(day).items())
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION '{path}'")


def drop_missing_days(spark: SparkSession, name: str, present: list, start, end) -> None:
    """Take the days from `start` to `end` out of the table that are not `present`; their files stay."""
    for r in spark.sql(f"SHOW PARTITIONS {name}").collect():
        keys = dict(part.split("=") for part in r[0].split("/"))
        day = dt.date(*(int(keys[k]) for k in PARTITION_KEYS))
        if start <= day <= end and day not in present:
            spec = ", ".join(f"{k}={v}" for k, v in keys.items())
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({spec})")


def write_catalog_day(spark: SparkSession, cards: DataFrame, name: str, root: str, day) -> str:
    """Write one day's catalog rows to that day's folder and register it."""
    create_catalog_table(spark, name, root)
    target = day_dir(zone(root, CATALOG), day)
    cards.select(*CATALOG_COLUMNS).write.mode("overwrite").json(target)
    add_day_partition(spark, name, day, target)
    spark.catalog.refreshTable(name)
    return target


# ------------------------------------------------------------ serving table


def _version_name() -> str:
    return f"v={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def _table_location(spark: SparkSession, table: str) -> str | None:
    loc = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter(F.col("col_name") == "Location").first()
    return loc["data_type"] if loc is not None else None


def current_serving_dir(spark: SparkSession, root: str, table: str) -> str | None:
    """Folder of the published serving version: the catalog's, else the newest complete one."""
    if spark.catalog.tableExists(table):
        loc = _table_location(spark, table)
        if loc is not None:
            return loc
    versions = sorted(
        d for d in list_dirs(spark, zone(zone(root, SERVING), table))
        if d.rstrip("/").rsplit("/", 1)[-1].startswith("v=") and path_exists(spark, d + "/_SUCCESS")
    )
    return versions[-1] if versions else None


def read_serving(spark: SparkSession, root: str, table: str = "cards") -> DataFrame:
    """All columns of the serving table."""
    if spark.catalog.tableExists(table):
        return spark.table(table)
    current = current_serving_dir(spark, root, table)
    if current is None:
        raise FileNotFoundError(f"serving table {table!r} has never been published")
    return spark.read.parquet(current)


def _width_failure(exc: BaseException) -> bool:
    text = str(exc)
    return "serving width exceeded" in text


def refresh_serving(spark: SparkSession, curated: DataFrame, root: str, table: str = "cards") -> str:
    """Replace the serving table with a day's curated rows, all or nothing.

    The rows are conformed to the serving widths while they are written to a
    new version folder; an over-long value fails that write, the folder is
    removed and the published table is untouched. Only a complete version is
    swapped in, by repointing the table in one catalog operation. An empty
    snapshot publishes an empty table.
    """
    target = zone(zone(root, SERVING), table) + "/" + _version_name()
    try:
        conform_serving(curated.select(*CURATED_SCHEMA.fieldNames())).write.mode("errorifexists").parquet(target)
    except Exception as exc:
        delete_own_path(spark, target)
        if _width_failure(exc):
            raise ServingWidthError(str(exc).splitlines()[0][:500]) from None
        raise
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}'")
        spark.catalog.refreshTable(table)
    else:
        cols = ", ".join(f"{c} STRING" for c in SERVING_COLUMNS)
        spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet LOCATION '{target}'")
    return target

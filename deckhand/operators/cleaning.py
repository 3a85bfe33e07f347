"""The cleaning chain that turns page documents into curated card rows.

Each step is a `DataFrame -> DataFrame` function, so the chain composes with
`df.transform(...)`. The whole chain is narrow: generate, project and filter
fuse into one code-generated stage without an exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckhand.schemas import CATALOG_COLUMNS, CURATED_COLUMNS


def explode_records(df: DataFrame, col: str = "cards", alias: str = "card", keep: list[str] | None = None) -> DataFrame:
    """One row per array element; null and empty arrays give no row."""
    keep = keep or []
    return df.select(*keep, F.explode(F.col(col)).alias(alias))


def flatten_struct(df: DataFrame, col: str = "card") -> DataFrame:
    """Promote the fields of a struct column to top-level columns, one level deep."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, f"{col}.*")


def fill_strings(df: DataFrame, value: str = "") -> DataFrame:
    """Replace nulls in top-level string columns only; arrays and numbers keep theirs."""
    return df.fillna(value)


def join_array(df: DataFrame, col: str = "subtypes", sep: str = ", ") -> DataFrame:
    """Join array elements in order, skipping nulls; null or empty arrays give ''."""
    return df.withColumn(col, join_array_expr(F.col(col), sep))


def join_array_expr(c: Column, sep: str = ", ") -> Column:
    return F.concat_ws(sep, c)


def project_cards(df: DataFrame) -> DataFrame:
    """Keep the six display columns in their curated order."""
    return df.select(*CURATED_COLUMNS)


def project_catalog(df: DataFrame) -> DataFrame:
    """The catalog's view of a card; nulls stay null and cards without an image stay."""
    return df.select(*CATALOG_COLUMNS)


def require_nonempty(df: DataFrame, col: str = "imageUrl") -> DataFrame:
    """Drop rows whose column is null or ''; white-space values stay."""
    return df.filter(has_value(F.col(col)))


def has_value(c: Column) -> Column:
    """True when a string is neither null nor ''."""
    return c.isNotNull() & (c != F.lit(""))


def curated_exprs(prefix: str = "") -> list[Column]:
    """Curated column expressions over flat card columns, null-safe.

    Equivalent to fill_strings + project_cards + join_array, written as one
    projection so callers can carry extra key columns alongside.
    """
    p = prefix
    cols = []
    for c in CURATED_COLUMNS:
        if c == "subtypes":
            cols.append(join_array_expr(F.col(f"{p}subtypes")).alias("subtypes"))
        else:
            cols.append(F.coalesce(F.col(f"{p}{c}"), F.lit("")).alias(c))
    return cols


def clean_cards(flat: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Curated rows from flat card rows: image filter first, then the display projection.

    Filtering before the projection lets the predicate reach a Parquet scan.
    `keep` names extra columns (such as `run_day`) to carry in front.
    """
    keep = keep or []
    return flat.filter(has_value(F.col("imageUrl"))).select(*keep, *curated_exprs())


def clean_pages(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The cleaning chain on page rows with a `cards` array column.

    explode_records, flatten_struct, fill_strings, project_cards, join_array,
    require_nonempty, in that order; `keep` names page columns to carry along.
    """
    keep = keep or []
    flat = flatten_struct(explode_records(pages, "cards", "card", keep), "card")
    filled = fill_strings(flat)
    projected = filled.select(*keep, *CURATED_COLUMNS)
    return require_nonempty(join_array(projected, "subtypes"), "imageUrl")


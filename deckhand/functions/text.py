"""Column expressions for search terms, name patterns and text shingles.

All of these are built from Spark SQL functions so that they run inside
whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a browser's String.trim() removes: ASCII white space, line and
# paragraph separators, the Unicode space separators, no-break space and the
# byte-order mark.
JS_WHITESPACE = (
    r"\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"
)
_TRIM_RE = rf"^[{JS_WHITESPACE}]+|[{JS_WHITESPACE}]+$"

# A backslash before a character that is not %, _ or a backslash matches that
# character itself; this rewrite drops such backslashes in one left-to-right pass.
_LONE_ESCAPE_RE = r"(?s)(\\[%_\\])|\\(.)"


def js_trim(c: Column) -> Column:
    """Trim leading and trailing white space the way a browser trims input."""
    return F.regexp_replace(c, _TRIM_RE, "")


def normalize_term(c: Column) -> Column:
    """Trimmed, Unicode lower-cased search term; '' when blank."""
    return F.lower(js_trim(c))


def contains_pattern(term: Column) -> Column:
    """LIKE pattern `%term%` with wildcards live and stray escapes resolved."""
    raw = F.concat(F.lit("%"), term, F.lit("%"))
    return F.regexp_replace(raw, _LONE_ESCAPE_RE, "$1$2")


def literal_pattern(term: Column) -> Column:
    """The search term that matches a text as it stands, with its wildcards and backslashes escaped."""
    return F.regexp_replace(term, r"([%_\\])", r"\\$1")


def matches_term(name: Column, term: Column) -> Column:
    """Case-insensitive `%term%` pattern match of a name, accents not folded.

    `term` may be a column, so one expression serves both a single search and
    a join of many logged searches against the catalog.
    """
    return F.like(F.lower(name), F.lower(contains_pattern(term)))


def shingles(c: Column, width: int = 3) -> Column:
    """Distinct sets of `width` consecutive lower-cased words of a text.

    Words are split on white space; a null text or one with fewer than
    `width` words gives an empty array. The text is normalised to single
    spaces once, and one regular expression with a lookahead then yields the
    overlapping word runs, all inside generated code.
    """
    t = F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), r"^\s+|\s+$", "")
    t = F.regexp_replace(t, r"\s+", " ")
    run = " ".join(["[^ ]+"] * width)
    return F.array_distinct(F.regexp_extract_all(t, F.lit(f"(?<![^ ])(?=({run}))"), 1))

"""Find texts that are a known licence, or a known licence notice.

Texts are brought into one canonical form: lower case, no title or copyright lines, one
spelling for words that licences write in several ways, and single spaces in
place of punctuation. The digest of that form is looked up among the digests of
known licences by a hash join. Whole texts are compared, so a text that merely
quotes part of a licence does not match; a document is looked up as a whole and
line by line, which finds notices set on a line of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckhand.llm.licence_texts import LICENCE_TEXTS, long_licence_texts
from deckhand.llm.tables import broadcast_if_small
from deckhand.session import checkpoint, read_table

# Words that count as the same: the spelling found, then the one it becomes.
EQUIVALENT_SPELLINGS = [
    ("licence", "license"), ("licenced", "licensed"), ("sub license", "sublicense"), ("acknowledgement", "acknowledgment"),
    ("copyright owner", "copyright holder"), ("copyright owners", "copyright holders"), ("favour", "favor"),
    ("fulfil", "fulfill"), ("merchantibility", "merchantability"), ("non commercial", "noncommercial"),
    ("non infringement", "noninfringement"), ("organisation", "organization"), ("per cent", "percent"), ("whilst", "while"),
    ("wilful", "willful"), ("ver", "version"), ("v2", "version 2"), ("v3", "version 3"), ("https", "http"),
]
# Words that make a line more than a statement of who holds the copyright.
_TERMS = (
    r"[^\n]*\b(?:is|are|be|may|must|shall|should|not|no|only|any|this|that|use[ds]?|using|commercial\w*|permi[ts]\w*|prohibit\w*|forbid\w*"
    r"|requir\w*|condition\w*|grant\w*|distribut\w*|redistribut\w*|cop(?:y|ies)|notice|provided|without|warrant\w*|licen[sc]\w*)\b"
)
COPYRIGHT_LINE = rf"(?m)^[^\p{{L}}\n]*+(?:copyright\b|\(c\)|©)(?!{_TERMS})[^\n]*(?:\d{{4}}|<year>|\[y\w+\]|\(c\)|©)[^\n]*$"
# Above the licence a year may be missing, and a statement may run on for some lines.
COPYRIGHT_HEAD = (
    rf"\A(?:[^\p{{L}}\p{{N}}(©]*+(?:copyright\b(?!\s+(?:holder|owner)s?\b)|\(c\)|©)(?!{_TERMS})[^\n]*+\n"
    rf"(?:(?=[^\n]*[\p{{L}}\p{{N}}])(?!{_TERMS})[^\n]++\n){{0,4}}){{1,20}}"
)
ADDRESS_LINE = r"\A\s*+[<(]?https?://[^\s]++[^\S\n]*+\n"
# A first line of nothing but a licence's name.
TITLE_LINE = (
    r"\A[^\p{L}\p{N}]*+(?=[^\n]*\blicen[sc]e\b)(?:(?:the|mit|expat|isc|0bsd|bsd|zero|clause|new|revised|simplified|modified|or"
    r"|apache|artistic|mozilla|gnu|lesser|library|general|public|free|documentation|version|licen[sc]e|v?\d[\d.]*)\b[^\p{L}\p{N}\n]*+)++\n"
)


def canonical_text(text: Column) -> Column:
    """The form in which licence texts are compared; null stays null."""
    bare = F.lower(text)
    for part in (COPYRIGHT_HEAD, TITLE_LINE, ADDRESS_LINE, COPYRIGHT_HEAD, COPYRIGHT_LINE):
        bare = F.regexp_replace(bare, part, " ")
    words = F.concat(F.lit(" "), F.regexp_replace(bare, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    # Stands after many copyright lines, or on a line of its own below them.
    words = F.replace(words, F.lit(" all rights reserved "), F.lit(" "))
    for found, one in EQUIVALENT_SPELLINGS:
        words = F.replace(words, F.lit(f" {found} "), F.lit(f" {one} "))
    return F.trim(words)


def licence_digest(text: Column) -> Column:
    """Digest of the canonical form; a null text counts as an empty one.

    It is never null, which spares the join a filter that would bring every
    text into canonical form a second time.
    """
    return F.coalesce(F.sha2(canonical_text(F.coalesce(text, F.lit(""))), 256), F.lit(""))


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in licences and notices as `(licence, text)`."""
    return spark.createDataFrame(LICENCE_TEXTS + long_licence_texts(), "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences found in documents: `(id, line, licence)`.

    `line` counts lines from 1; 0 means that the whole document is the licence.
    Null, empty and blank texts match nothing. Rows that repeat an id each give
    their own matches; two known licences with one canonical form both match.
    """
    named = known.filter(canonical_text(F.col("text")) != "")
    digests = named.select("licence", licence_digest(F.col("text")).alias("digest")).distinct()
    text = F.col(text_col)
    lines = docs.select(F.col(id_col), F.posexplode(F.split(text, "\n")).alias("line", "part"))
    lines = lines.select(id_col, (F.col("line") + 1).alias("line"), licence_digest(F.col("part")).alias("digest"))
    # A document of one line is its own first line.
    whole = docs.filter(F.contains(text, F.lit("\n"))).select(id_col, F.lit(0).alias("line"), licence_digest(text).alias("digest"))
    return lines.unionByName(whole).join(broadcast_if_small(checkpoint(digests)), "digest").select(id_col, "line", "licence")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences and licence notices in all documents."""
    return find_licences(read_table(spark, tables_dir, "documents"), known_licences(spark))

"""Main text of web pages, with the help of a style tree for each site.

Pages of a host share templates. Their element trees are merged into one style
tree, whose nodes are branches such as `body/div.content/p`, known by a digest.
For each node the tree keeps how its content and its presentation vary over the host's pages; the
entropy of either, between 0 and 1, is the node's importance. Template parts
say the same in the same form on every page and have an importance near 0.

A page then gives up its branches of low importance, those whose names mark
them as navigation, adverts and the like, and, where it has an article element,
all that stands outside it. A name alone never costs a page most of its text.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from deckhand.llm.tables import broadcast_if_small
from deckhand.llm.url_filter import url_host
from deckhand.session import checkpoint, read_table, ship_deckhand

MIN_PAGES = 8  # a branch on fewer pages of a host tells nothing about its template
MIN_IMPORTANCE = 0.3

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    # Quotes hold a value only after "=", as in browsers; a tag that never ends takes the rest of the page.
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)"
    r"|<[/!?][^>]*+(?:>|\Z)|[^<]++|<",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr input".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}
# Elements that are never part of the text.
BOILERPLATE_ELEMENTS = set("nav footer aside button dialog menu head".split())
# Names in class, id or role that mark an element as no part of the text, unless it holds most of a page.
BOILERPLATE_NAMES = set(
    "ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo promotion related"
    " share sharing sidebar social sponsor sponsored subscribe toolbar widget"
    " ad-banner ad-container cookie-banner cookie-consent cookie-notice comment-list comments-area nav-menu related-articles"
    " related-posts share-buttons sharing-buttons site-footer site-header social-links social-share".split()
)
# Names say nothing against these: `<body class="sidebar">` tells of a page with a sidebar.
NEVER_NAMED = {"html", "body", *ARTICLE, "h1", "h2", "h3", "h4", "h5", "h6"}

HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6", "th", "caption", "figcaption", "dt"})


class _Element:
    __slots__ = ("tag", "branch", "dropped", "article", "marked", "around", "length")

    def __init__(self, tag: str, attributes: str, parent: _Element | None):
        names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower().split() if "=" in attributes else []
        inside = parent is not None and parent.article
        self.tag = tag
        self.branch = xxh64_intdigest(".".join([tag, *names]), parent.branch if parent else 0) >> 1
        self.dropped = tag in BOILERPLATE_ELEMENTS or parent is not None and parent.dropped
        self.article = inside or tag in ARTICLE or "main" in names and "role" in attributes.lower()
        # A header inside an article holds its title.
        named = tag not in NEVER_NAMED and not BOILERPLATE_NAMES.isdisjoint(names)
        may_go = named or tag == "form" or tag == "header" and not inside
        self.around = parent.marked if parent else None  # the nearest element around this one that may be boilerplate
        self.marked = self if may_go else self.around
        self.length = 0  # of the text in a marked element


def _drop_marked(blocks: list[tuple[_Element, str]], marked: list[_Element]) -> None:
    """Drop marked elements, but for those around most of the text, which the style tree judges.

    `marked` lists outer elements before those they hold.
    """
    blocks = [(e, len(t)) for e, t in blocks if not e.dropped]
    for element, length in blocks:
        if element.marked:
            element.marked.length += length
    for element in reversed(marked):
        if element.around:
            element.around.length += element.length
    most = sum(length for _, length in blocks) / 2
    for element, _ in blocks:
        # The elements around this one hold no less text.
        element.dropped = element.marked is not None and element.marked.length <= most


def page_blocks(page: str) -> list[tuple[_Element, str]]:
    """The text blocks of a page in order, each with the element that holds it.

    Block elements part blocks, inline elements and line breaks do not.
    Character references are decoded and white space becomes one space.
    """
    root = _Element("html", "", None)
    stack, blocks, text, marked = [root], [], [], []
    open_tags = Counter()

    def close_block() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            blocks.append((stack[-1], joined))
        text.clear()

    for m in _TOKEN.finditer(page):
        tag = m["tag"]
        if tag is None:
            if m[0][0] != "<" or m[0] == "<":
                text.append(m[0])
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        close_block()
        if m["end"]:
            left = open_tags[tag] - 1
            while open_tags[tag] > left >= 0:
                open_tags[stack.pop().tag] -= 1
        elif tag not in EMPTY and tag != "html":
            # These end without an end tag where the next one begins, and a paragraph at any block.
            if stack[-1].tag == "p" or stack[-1].tag == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                open_tags[stack.pop().tag] -= 1
            stack.append(_Element(tag, m["attributes"], stack[-1]))
            open_tags[tag] += 1
            if stack[-1].marked is stack[-1]:
                marked.append(stack[-1])
    close_block()
    _drop_marked(blocks, marked)
    return blocks


_NODE = T.StructType().add("branch", "long").add("content", "long").add("style", "long")


@F.arrow_udf(T.ArrayType(_NODE))
def _style_nodes(pages: pa.Array) -> pa.Array:
    """Per page and branch, a digest of what it says and one of how it is laid out."""
    out = []
    for page in pages.to_pylist():
        branches: dict[int, list[str]] = {}
        for element, text in page_blocks(page or ""):
            if not element.dropped:
                branches.setdefault(element.branch, []).append(text)
        digest = lambda s: xxh64_intdigest(s) >> 1
        # Layout: how many blocks a branch holds, and about how long they are.
        style = lambda texts: " ".join(str(len(t).bit_length()) for t in texts)
        out.append([{"branch": b, "content": digest("\n".join(t)), "style": digest(style(t))} for b, t in branches.items()])
    return pa.array(out, pa.list_(pa.struct([("branch", pa.int64()), ("content", pa.int64()), ("style", pa.int64())])))


def _entropy(nodes: DataFrame, feature: str) -> DataFrame:
    """Entropy of a feature over the pages of each branch: 0 if all are the same, 1 if all differ."""
    counts = nodes.groupBy("host", "branch", feature).agg(F.count("*").alias("n"))
    total = F.sum("n")
    spread = (F.ln(total) - F.sum(F.col("n") * F.ln("n")) / total) / F.ln(total)
    return counts.groupBy("host", "branch").agg(total.alias("pages"), spread.alias(feature)).filter(F.col("pages") >= MIN_PAGES)


def template_branches(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """`(host, branches)`: the branches of low importance in each host's style tree.

    Pages that say the same count once, or a much copied text would pass for a template.
    """
    distinct = pages.select("host", _style_nodes(F.col(html_col)).alias("nodes")).distinct()
    nodes = distinct.select("host", F.explode("nodes").alias("n")).select("host", "n.*")
    both = _entropy(nodes, "content").join(_entropy(nodes, "style").drop("pages"), ["host", "branch"])
    low = both.filter(F.greatest("content", "style") < MIN_IMPORTANCE)
    return low.groupBy("host").agg(F.collect_list("branch").alias("branches"))


def _kept_blocks(blocks: list[tuple[_Element, str]], low: set[int]) -> list[tuple[_Element, str]]:
    """The blocks that are no template.

    A site's articles may share headings, such as "Ingredients"; one in an article stays if what follows it does.
    """
    kept, follows = [], False
    for element, text in reversed(blocks):
        follows = not element.dropped and (element.branch not in low or follows and element.article and element.tag in HEADINGS)
        if follows:
            kept.append((element, text))
    return kept[::-1]


@F.arrow_udf(T.StringType())
def _main_text(pages: pa.Array, templates: pa.Array) -> pa.Array:
    out = []
    for page, low in zip(pages.to_pylist(), templates.to_pylist()):
        blocks = page_blocks(page or "")
        kept = _kept_blocks(blocks, set(low or ()))
        has_article = any(e.article for e, _ in kept)
        out.append("\n\n".join(t for e, t in kept if e.article or not has_article))
    return pa.array(out, pa.string())


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Add `main_text` to pages: the blocks that are no template, in order, parted by empty lines.

    Where some of them stand in an article element, only those count.

    A null or empty page has an empty text. Pages without a host are merged like
    those of one host. Repeated rows give a text each.
    """
    ship_deckhand(pages.sparkSession)
    host = url_host(F.col(url_col))
    low = broadcast_if_small(checkpoint(template_branches(pages.select(host.alias("host"), html_col), html_col)))
    low = low.select(F.col("host").alias("_host"), F.col("branches").alias("_branches"))
    joined = pages.join(low, host == F.col("_host"), "left")
    return joined.withColumn("main_text", _main_text(F.col(html_col), F.col("_branches"))).drop("_host", "_branches")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = extract_main_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))

"""Training documents that contain benchmark items.

The items form a small BM25 index; every passage of every document is a query
against it. Postings are kept in blocks with the largest score of each term in
a block (block-max WAND): a passage whose bounds cannot reach the threshold is
skipped, then blocks are, and only what is left is scored. An item's scores are
scaled so that a passage with all its words gets 1. All items above the
threshold are retrieved, and a match is confirmed when the passage also shares
enough word trigrams with both the item's question and its answer; a part of
one or two words must occur whole. Items too short for scores to tell are looked
up as exact sequences of words.

Passages are twice as long as the longest item and overlap by half, so every
occurrence of an item lies whole in one of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from deckhand.llm.words import NOT_ALPHANUMERIC, word_blocks, word_shingles
from deckhand.session import read_table, ship_deckhand

SCORE_FROM = 0.6
OVERLAP_FROM = 0.5
MIN_ITEM_WORDS = 8  # shorter items must occur word for word
BLOCK_ITEMS = 16
GRAM_WORDS = 3
MAX_INDEX_WORDS = 2_000_000  # words of items per index; more items make more indexes
K1, B = 1.2, 0.75


class ItemIndex(NamedTuple):
    ids: list[Any]
    id_type: T.DataType
    terms: np.ndarray  # sorted word hashes
    term_max: np.ndarray  # the best score of each term
    blocks_of: np.ndarray  # term t has the block entries blocks_of[t]:blocks_of[t + 1]
    block: np.ndarray  # per block entry: its block of items,
    block_max: np.ndarray  # the term's best score in it,
    postings_of: np.ndarray  # and its postings, postings_of[e]:postings_of[e + 1]
    item: np.ndarray  # per posting
    score: np.ndarray
    longest: int  # item, in words
    questions: list[tuple[int, np.ndarray]]  # per item: the words in a shingle, 3 or all there are, and shingle hashes
    answers: list[tuple[int, np.ndarray]]


class PhraseIndex(NamedTuple):
    ids: list[Any]
    id_type: T.DataType
    phrases: dict[int, dict[int, list[int]]]  # number of words, then their hash: the items


def _hashes(texts: list[str | None]) -> list[np.ndarray]:
    out = []
    for block in word_blocks(pa.array(texts, pa.string()), NOT_ALPHANUMERIC):
        h = block.hashes()
        out += [h[a:b] for a, b in zip(block.first, block.first[1:])]
    return out


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the ranges first[i]:last[i], and the range of each."""
    n = last - first
    owner = np.repeat(np.arange(len(n)), n)
    return np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + first[owner], owner


class WordCounts(NamedTuple):
    """How many of the items long enough for an index hold each word."""

    terms: np.ndarray  # sorted word hashes
    holders: np.ndarray
    items: int
    words: int


def _long_items(rows: list) -> tuple[list[int], list[np.ndarray], list[np.ndarray]]:
    """Positions of the items that an index takes, and the words of their questions and answers."""
    questions, answers = _hashes([r[1] for r in rows]), _hashes([r[2] for r in rows])
    kept = [i for i in range(len(rows)) if len(questions[i]) + len(answers[i]) >= MIN_ITEM_WORDS]
    return kept, [questions[i] for i in kept], [answers[i] for i in kept]


def count_words(parts: Iterable[list]) -> WordCounts:
    """Word counts over all parts of `(id, question, answer)` rows."""
    terms, holders, items, words = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0, 0
    for rows in parts:
        _, questions, answers = _long_items(rows)
        held = [np.concatenate(pair) for pair in zip(questions, answers)]
        items, words = items + len(held), words + sum(map(len, held))
        seen = np.concatenate([terms, *map(np.unique, held)])
        weight = np.concatenate([holders, np.ones(len(seen) - len(terms), np.int64)])
        terms, place = np.unique(seen, return_inverse=True)
        holders = np.bincount(place, weight, len(terms)).astype(np.int64)
    return WordCounts(terms, holders, items, words)


def build_index(rows: list, id_type: T.DataType, counts: WordCounts) -> ItemIndex | None:
    """Index of `(id, question, answer)` rows; None when no item is long enough.

    `counts` covers all items, so that a score doesn't depend on which others share the index.
    """
    kept, questions, answers = _long_items(rows)
    if not kept:
        return None
    words = [np.concatenate(pair) for pair in zip(questions, answers)]
    counted = [np.unique(w, return_counts=True) for w in words]
    item = np.repeat(np.arange(len(kept)), [len(t) for t, _ in counted])
    terms, term = np.unique(np.concatenate([t for t, _ in counted]), return_inverse=True)
    count = np.concatenate([n for _, n in counted])
    length = np.array([len(w) for w in words])
    holders = counts.holders[np.searchsorted(counts.terms, terms)]
    rarity = np.log(1 + (counts.items - holders + 0.5) / (holders + 0.5))
    score = rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * length[item] * counts.items / counts.words))
    score /= np.bincount(item, score)[item]
    order = np.lexsort((item, term))
    item, term, score = item[order], term[order], score[order]
    block = item // BLOCK_ITEMS
    new = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (block[1:] != block[:-1])]))
    block_max = np.maximum.reduceat(score, new)
    blocks_of = np.searchsorted(term[new], np.arange(len(terms) + 1))
    grams = lambda h: (min(GRAM_WORDS, len(h)), np.unique(word_shingles(h, GRAM_WORDS)))
    return ItemIndex(
        [rows[i][0] for i in kept], id_type, terms, np.maximum.reduceat(block_max, blocks_of[:-1]), blocks_of, block[new],
        block_max, np.append(new, len(term)), item, score, int(length.max()),
        [grams(q) for q in questions], [grams(a) for a in answers],
    )


def build_phrases(rows: list, id_type: T.DataType) -> PhraseIndex | None:
    """Index of the `(id, question, answer)` rows too short for `build_index`; None when there are none."""
    ids, phrases = [], {}
    for (item, *_), question, answer in zip(rows, _hashes([r[1] for r in rows]), _hashes([r[2] for r in rows])):
        words = np.concatenate([question, answer])
        if 0 < len(words) < MIN_ITEM_WORDS:
            phrases.setdefault(len(words), {}).setdefault(int(word_shingles(words, len(words))[0]), []).append(len(ids))
            ids.append(item)
    return PhraseIndex(ids, id_type, phrases) if ids else None


def search(index: ItemIndex, query: np.ndarray, term: np.ndarray, queries: int) -> tuple[np.ndarray, ...]:
    """`(query, item, score)` of all items that reach `SCORE_FROM`.

    Takes the distinct terms of each query as pairs `(query, term)`.
    """
    bound = np.bincount(query, index.term_max[term], queries)
    alive = bound[query] >= SCORE_FROM
    query, term = query[alive], term[alive]
    entry, owner = _ranges(index.blocks_of[term], index.blocks_of[term + 1])
    blocks = -(-len(index.ids) // BLOCK_ITEMS)
    places, place = np.unique(query[owner] * blocks + index.block[entry], return_inverse=True)
    alive = np.bincount(place, index.block_max[entry], len(places))[place] >= SCORE_FROM
    entry, owner = entry[alive], owner[alive]
    posting, source = _ranges(index.postings_of[entry], index.postings_of[entry + 1])
    pairs, pair = np.unique(query[owner[source]] * len(index.ids) + index.item[posting], return_inverse=True)
    score = np.bincount(pair, index.score[posting], len(pairs))
    found = score >= SCORE_FROM
    return pairs[found] // len(index.ids), pairs[found] % len(index.ids), score[found]


def _overlaps(parts: list[tuple[int, np.ndarray]], passage: np.ndarray) -> list[float]:
    """The share of each part's shingles that a passage, given by its word hashes, holds; 1 for a part without words."""
    shingles = {width: word_shingles(passage, width) for width in {width for width, _ in parts} if width}
    return [float(np.isin(grams, shingles[width]).mean()) if width else 1.0 for width, grams in parts]


def _match_texts(texts: pa.Array, index: ItemIndex):
    """For each text, the confirmed items: item number to `(score, question overlap, answer overlap)`."""
    stride = index.longest
    for block in word_blocks(texts, NOT_ALPHANUMERIC):
        n = len(block.first) - 1
        found: list[dict[int, tuple]] = [{} for _ in range(n)]
        hashes = block.hashes()
        term = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
        at = np.flatnonzero(index.terms[term] == hashes)
        text_of = np.repeat(np.arange(n), np.diff(block.first))[at]
        # Passage k of a text holds its words k * stride up to (k + 2) * stride.
        passages = np.concatenate([[0], np.cumsum(np.diff(block.first) // stride + 1)])
        k = (at - block.first[text_of]) // stride
        passage = passages[text_of] + k
        key = np.concatenate([passage, passage[k > 0] - 1]) * len(index.terms) + np.concatenate([term[at], term[at][k > 0]])
        key = np.unique(key)
        for p, item, score in zip(*search(index, key // len(index.terms), key % len(index.terms), passages[-1])):
            i = int(np.searchsorted(passages, p, "right")) - 1
            begin = block.first[i] + (p - passages[i]) * stride
            words = hashes[begin : min(begin + 2 * stride, block.first[i + 1])]
            overlaps = _overlaps([index.questions[item], index.answers[item]], words)
            if min(overlaps) >= OVERLAP_FROM:
                found[i][item] = max(found[i].get(item, (0.0,)), (float(score), *overlaps))
        yield from found


def _match_phrases(texts: pa.Array, index: PhraseIndex):
    """Like `_match_texts`, for items that occur word for word."""
    keys = {words: np.array(list(found), np.uint64) for words, found in index.phrases.items()}
    for block in word_blocks(texts, NOT_ALPHANUMERIC):
        found: list[dict[int, tuple]] = [{} for _ in range(len(block.first) - 1)]
        hashes = block.hashes()
        text_of = np.repeat(np.arange(len(found)), np.diff(block.first))
        for words, wanted in keys.items():
            if len(hashes) < words:
                continue
            runs = word_shingles(hashes, words)
            at = np.flatnonzero(np.isin(runs, wanted) & (text_of[: len(runs)] == text_of[words - 1 :]))
            for i, run in set(zip(text_of[at].tolist(), runs[at].tolist())):
                found[i].update(dict.fromkeys(index.phrases[words][run], (1.0, 1.0, 1.0)))
        yield from found


def build_indexes(items: DataFrame, id_col: str = "item_id") -> list[ItemIndex | PhraseIndex]:
    """Indexes of items with the columns `id_col`, `question` and `answer`, of bounded size each.

    Items without words are left out.
    """
    ship_deckhand(items.sparkSession)
    rows = items.select(id_col, F.coalesce("question", F.lit("")).alias("q"), F.coalesce("answer", F.lit("")).alias("a"))
    words = rows.agg(F.sum(F.size(F.split(F.concat_ws(" ", "q", "a"), r"\s+")))).first()[0] or 0
    parts = math.ceil(words / MAX_INDEX_WORDS)
    part = F.pmod(F.xxhash64("q", "a"), F.lit(max(parts, 1)))
    built, id_type = [], items.schema[id_col].dataType
    chosen = lambda: (rows.filter(part == k).collect() for k in range(parts))
    counts = count_words(chosen())
    for some in chosen():
        built += [build_index(some, id_type, counts), build_phrases(some, id_type)]
    return [index for index in built if index]


def _finder(index: ItemIndex | PhraseIndex):
    row = T.StructType().add("item_id", index.id_type)
    for name in ("score", "question_overlap", "answer_overlap"):
        row = row.add(name, "double")
    names, kind = row.fieldNames(), to_arrow_type(T.ArrayType(row))

    @F.arrow_udf(T.ArrayType(row))
    def match(texts: pa.Array) -> pa.Array:
        found = (_match_phrases if isinstance(index, PhraseIndex) else _match_texts)(texts, index)
        return pa.array([[dict(zip(names, (index.ids[k], *v))) for k, v in sorted(x.items())] for x in found], kind)

    return match


def find_items(indexes: list[ItemIndex | PhraseIndex], text: Column) -> Column:
    """Array of the items found in a text: `item_id`, `score`, `question_overlap`, `answer_overlap`.

    The array is empty for clean, empty and null texts.
    """
    return F.concat(*[_finder(index)(text) for index in indexes]) if indexes else F.array()


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", id_col: str = "item_id") -> DataFrame:
    """The documents that hold none of the items, with their columns unchanged."""
    ship_deckhand(docs.sparkSession)
    return docs.filter(F.size(find_items(build_indexes(items, id_col), F.col(text_col))) == 0)


def questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Items of a benchmark that has one `text` each: the last quarter of its words is the answer."""
    words = F.split(F.trim("text"), r"\s+")
    asked = F.ceil(F.size("w") * 0.75).cast("int")
    return benchmark.withColumn("w", words).select(
        "item_id",
        F.array_join(F.slice("w", F.lit(1), asked), " ").alias("question"),
        F.array_join(F.slice("w", asked + 1, F.size("w")), " ").alias("answer"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark item found in a document: a row per document and item."""
    docs, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    ship_deckhand(spark)
    indexes = build_indexes(questions_and_answers(benchmark))
    if not indexes:
        nothing = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
        return spark.createDataFrame([], nothing)
    return docs.select("doc_id", F.explode(find_items(indexes, F.col("text"))).alias("m")).select("doc_id", "m.*")

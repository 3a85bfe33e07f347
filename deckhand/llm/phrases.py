"""Phrases whose words stand together more often than their parts would suggest.

Texts are cut into pieces at punctuation, and every word of a piece begins a
suffix of at most `max_words` words. These suffixes form a tree, with a phrase at
each node, that is built in parts: the prefixes that begin suffixes are grouped so
that the subtrees of a group fit in a memory budget, a prefix with too many
suffixes being extended by a word first, and each group is sorted and counted on
its own. A node's count is the sum over its leaves.

Most suffixes begin with words that are rare together. They cannot lie on a
path to a frequent phrase, so two passes that only count hashes of words and
of neighbouring words tell which suffixes to build and how long they must be.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckhand.llm.shared_arrays import find_counts, share_counts, stored
from deckhand.llm.words import mix, word_blocks
from deckhand.session import read_table, ship_deckhand

GROUP_SUFFIXES = 1 << 18  # that a group of subtrees holds at a time
MERGED_SUFFIXES = 1 << 20  # that a task merges before it sends them
SLICES = 64  # of each language's phrases, ranked apart before the best are ranked together

_PIECE_ENDS = np.zeros(256, bool)
_PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BREAKS = _PIECE_ENDS.copy()
_BREAKS[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NEXT = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of some neighbouring texts."""

    text: np.ndarray  # of each word
    key: np.ndarray  # hash of language and word
    joined: np.ndarray  # whether the next word stands in the same piece
    spelled: pa.Array


def _words(langs: pa.Array, texts: pa.Array) -> Iterator[Words]:
    seeds = langs.dictionary_encode()
    seed = np.array([xxhash.xxh64_intdigest(x) for x in seeds.dictionary.to_pylist()], np.uint64)[seeds.indices.to_numpy()]
    for block in word_blocks(texts, _BREAKS):
        text = np.repeat(np.arange(len(block.first) - 1), np.diff(block.first)) + block.row
        ends_before = np.concatenate([[0], np.cumsum(_PIECE_ENDS[block.data])])
        joined = np.zeros(len(text), bool)
        joined[:-1] = (ends_before[block.start[1:]] == ends_before[block.end[:-1]]) & (text[1:] == text[:-1])
        letters = _LOWER[block.data[~_BREAKS[block.data]]]
        offsets = np.concatenate([[0], np.cumsum(block.end - block.start)])
        spelled = pa.LargeStringArray.from_buffers(len(text), pa.py_buffer(offsets), pa.py_buffer(letters))
        yield Words(text, mix(block.hashes() ^ seed[text]), joined, spelled)


def _pair_keys(key: np.ndarray) -> np.ndarray:
    """Hash of each word with its next one; the last has none and gets 0."""
    return np.append(mix(key[:-1] * _NEXT + key[1:]), np.uint64(0)) if len(key) else key


def _frequent_pairs(words: Words, frequent: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Where two frequent words stand together, and the keys of all pairs."""
    known = find_counts(frequent, words.key) > 0
    both = words.joined.copy()
    both[:-1] &= known[:-1] & known[1:]
    return both, _pair_keys(words.key)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows `(lang, word, key, n)`, and one without word for the number of all words."""
    for batch in batches:
        langs = batch.column("lang")
        for words in _words(langs, batch.column("text")):
            _, at, n = np.unique(words.key, return_index=True, return_counts=True)
            spoken = langs.take(pa.array(words.text))
            rows = {"lang": spoken.take(pa.array(at)), "word": words.spelled.take(pa.array(at)).cast("string"), "key": words.key[at].view(np.int64), "n": n}
            yield pa.record_batch(rows)
            totals = spoken.value_counts()
            none = pa.nulls(len(totals))
            rows = {"lang": totals.field("values"), "word": none.cast("string"), "key": none.cast("int64"), "n": totals.field("counts")}
            yield pa.record_batch(rows)


def _pair_counter(frequent: tuple[str, ...]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _words(batch.column("lang"), batch.column("text")):
                both, pairs = _frequent_pairs(words, frequent)
                key, n = np.unique(pairs[both], return_counts=True)
                yield pa.record_batch({"key": key.view(np.int64), "n": n})

    return count


def _suffix_reader(frequent: tuple[str, ...], pairs_shared: tuple[str, ...], max_words: int, groups: int):
    """Rows `(part, lang, w1.., n)`: distinct suffixes whose neighbouring words are all frequent together."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang")
            for words in _words(langs, batch.column("text")):
                both, pairs = _frequent_pairs(words, frequent)
                count = np.zeros(len(pairs), np.int64)
                count[both] = find_counts(pairs_shared, pairs[both])
                begin = np.flatnonzero(count)
                length = np.ones(len(begin), np.int64)
                leaf = words.key[begin]
                prefix = leaf.copy()
                open_ = np.ones(len(begin), bool)
                heavy = find_counts(frequent, leaf) > GROUP_SUFFIXES
                for k in range(1, max_words):
                    at = np.minimum(begin + k, len(count) - 1)
                    open_ &= count[np.minimum(begin + k - 1, len(count) - 1)] > 0
                    leaf = np.where(open_, mix(leaf * _NEXT + words.key[at]), leaf)
                    length += open_
                    # A prefix with too many suffixes for a group is extended by a word, up to three words.
                    if k < min(max_words - 1, 3):
                        prefix = np.where(heavy & open_, leaf, prefix)
                        heavy &= count[begin] > GROUP_SUFFIXES
                _, first, n = np.unique(leaf, return_index=True, return_counts=True)
                begin, length = begin[first], length[first]
                rows = {"part": (prefix[first] % np.uint64(groups)).astype(np.int32), "lang": langs.take(pa.array(words.text[begin]))}
                for k in range(max_words):
                    at = pa.array(begin + k, mask=length <= k)
                    rows[f"w{k + 1}"] = words.spelled.take(at).cast("string")
                yield pa.table({**rows, "n": n, "pair": pairs[begin], "leaf": leaf[first]})

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The same suffix of many texts as one row; suffixes that begin alike lie together, which packs them well."""
        held: list[pa.Table] = []
        for rows in chain(read(batches), [None]):
            held += [rows] if rows else []
            if held and (rows is None or sum(map(len, held)) > MERGED_SUFFIXES):
                table = pa.concat_tables(held)
                held = []
                _, first, same = np.unique(table["leaf"].to_numpy(), return_index=True, return_inverse=True)
                n = np.bincount(same, table["n"].to_numpy(), len(first)).astype(np.int64)
                order = np.argsort(table["pair"].to_numpy()[first])
                table = table.drop_columns(["n", "pair", "leaf"]).take(pa.array(first[order]))
                yield from table.append_column("n", pa.array(n[order])).combine_chunks().to_batches()

    return merged


def _subtree_counter(max_words: int, min_count: int):
    """Rows `(lang, phrase, words, n)` for the nodes of a group of subtrees.

    Nodes of two words can lie above several groups, which each give a part of the count.
    """
    names = ["lang", *(f"w{k + 1}" for k in range(max_words))]

    def count(suffixes: pa.Table) -> pa.Table:
        suffixes = suffixes.combine_chunks()
        codes = [pc.fill_null(suffixes[c].combine_chunks().dictionary_encode().indices, -1).to_numpy() for c in names]
        order = np.lexsort(codes[::-1])
        leaves = suffixes["n"].to_numpy()[order]
        new = np.zeros(len(order), bool)
        new[0] = True
        found = []
        for depth, code in enumerate(codes):
            code = code[order]
            new[1:] |= code[1:] != code[:-1]
            if depth < 2:
                continue
            starts = np.flatnonzero(new)
            n = np.add.reduceat(leaves, starts)
            kept = (code[starts] >= 0) & ((n >= min_count) | (depth == 2))
            rows = suffixes.take(pa.array(order[starts[kept]]))
            phrase = pc.binary_join_element_wise(*(rows[c] for c in names[1 : depth + 1]), " ")
            found.append(pa.table({"lang": rows["lang"], "phrase": phrase, "words": pa.array(np.full(len(rows), depth, np.int32)), "n": n[kept]}))
        return pa.concat_tables(found)

    return count


def count_phrases(docs: DataFrame, min_count: int, max_words: int, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to `max_words` words with at least `min_count` occurrences, and the words of each language.

    Returns `(lang, phrase, words, f)` and `(lang, n)`. A null language is `und`.
    """
    spark = docs.sparkSession
    ship_deckhand(spark)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counted = texts.mapInArrow(_count_words, "lang string, word string, key long, n long")
    counted = counted.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))
    counted = stored(counted.filter(F.col("word").isNull() | (F.col("n") >= min_count)))
    totals = counted.filter(F.col("word").isNull()).select("lang", "n")
    words = counted.filter(F.col("word").isNotNull())
    frequent = share_counts(words.groupBy("key").agg(F.sum("n").alias("n")))

    pairs = texts.mapInArrow(_pair_counter(frequent), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    pairs = stored(pairs.filter(F.col("n") >= min_count))
    groups = math.ceil((pairs.agg(F.sum("n")).first()[0] or 1) / GROUP_SUFFIXES)
    columns = ", ".join(f"w{k + 1} string" for k in range(max_words))
    reader = _suffix_reader(frequent, share_counts(pairs), max_words, groups)
    suffixes = texts.mapInArrow(reader, f"part int, lang string, {columns}, n long")
    nodes = suffixes.groupBy("part").applyInArrow(_subtree_counter(max_words, min_count), "lang string, phrase string, words int, n long")
    nodes = nodes.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("f")).filter(F.col("f") >= min_count)
    single = words.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("words"), F.col("n").alias("f"))
    return stored(single.unionByName(nodes)), totals


def _spans(rows: DataFrame, name: str, spans: F.Column) -> DataFrame:
    """One row per span `(from, words)` of each phrase, with its text as `name`."""
    part = F.array_join(F.slice(F.split("phrase", " "), F.col("span.at"), F.col("span.words")), " ")
    return rows.withColumn("span", F.explode(spans)).withColumn(name, part)


def mine_phrases(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    covered_percent: int = 80,
    top: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The best `top` phrases of 2 to `max_words` words in each language.

    A phrase's score is 2,000,000 times its count over the summed counts of its
    two parts, rounded down, at the cut where that is lowest; `l` and `r` are the
    parts' counts there. Left out are phrases inside a longer one that has at
    least `covered_percent` of their count. Ties go to the more frequent phrase,
    then by code points. A-Z count as lower case.

    Null and empty texts have no words; a null language is `und`. Repeated rows
    count each time. Other columns are ignored. Returns `lang`, `rank`, `phrase`,
    `a` (its count), `l`, `r`, `n` (all words of the language) and `score`.
    """
    counts, totals = count_phrases(docs, min_count, max_words, text_col, lang_col)
    phrases = counts.filter("words > 1").withColumnRenamed("f", "a")

    # Each cut of a phrase, with the counts of both parts.
    cuts = _spans(phrases, "head", F.expr("transform(sequence(1, words - 1), k -> struct(1 AS at, k AS words))"))
    cuts = cuts.withColumn("tail", F.expr("substring(phrase, char_length(head) + 2)")).withColumn("k", F.col("span.words"))
    of = lambda part, name: counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(name))
    cuts = cuts.join(of("head", "l"), ["lang", "head"]).join(of("tail", "r"), ["lang", "tail"])
    score = F.expr("(CAST(a AS DECIMAL(20)) * 2000000) DIV (CAST(l AS DECIMAL(20)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # The most frequent longer phrase around each phrase.
    inner = "flatten(transform(sequence(2, words - 1), w -> transform(sequence(1, words - w + 1), i -> struct(i AS at, w AS words))))"
    around = _spans(phrases.filter("words > 2"), "inner", F.expr(inner)).groupBy("lang", F.col("inner").alias("phrase")).agg(F.max("a").alias("longer"))
    covered = F.expr(f"CAST(longer AS DECIMAL(20)) * 100 >= CAST(a AS DECIMAL(20)) * {int(covered_percent)}")
    kept = scored.join(around, ["lang", "phrase"], "left").filter(~F.coalesce(covered, F.lit(False)))

    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(SLICES)).alias("slice"))
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*best))).filter(F.col("rank") <= top)
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).filter(F.col("rank") <= top)
    return kept.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language of the documents."""
    found = mine_phrases(read_table(spark, tables_dir, "documents"))
    return found.withColumns({c: F.col(c).cast("long") for c in ("rank", "a", "l", "r", "n", "score")})

"""Log probabilities of texts under an n-gram model trained on the corpus itself.

The model is a trie. Its first level holds the hashes of all words in order, so a
word's number is its place. Every further level is a set of pairs, a node of the level
above and the number of a word that follows it; a pair's place is the number of its
own node. Hashes are Elias-Fano coded, pairs lie in short buckets, and probabilities
are quantised. A level is built in parts by Spark tasks, and every executor maps the
parts into memory.

Levels are trained one after another: the texts are read with the levels built so
far, which tell the node before each word. Counts are smoothed by absolute
discounting; what a node's followers leave over goes to the next shorter context, and
in the end to add-one estimates of single words. Pairs are counted in evenly filled
parts: tasks send each part many pairs in one row, as sorted numbers.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckhand.llm import number_set
from deckhand.llm.elias_fano import EliasFano, encode
from deckhand.llm.shared_arrays import mapped_parts, pack, share, stored
from deckhand.llm.words import mix, word_blocks
from deckhand.session import read_table, ship_deckhand

ORDER = 3
MIN_COUNT = 2  # of phrases in the trie; single words are all kept
DISCOUNT = 0.75
PART_NODES = 1_000_000
PART_PAIRS = 2_000_000  # that one group counts, repeats within a block of texts left out
STEPS = 4096  # of quantised probabilities in a power of ten
MANY = 255
END = mix(np.array([0x656E64], np.uint64))[0]  # the token that ends every text

_VALUES = 10.0 ** (-np.arange(1 << 16) / STEPS)


class NgramModel(NamedTuple):
    """The shared files of each level, and the number of tokens and of distinct ones in the training texts."""

    levels: tuple[tuple[str, ...], ...]
    tokens: int
    distinct: int


def _quantised(p: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-np.log10(p) * STEPS), 0, len(_VALUES) - 1).astype(np.uint16)


def _pairs(context: np.ndarray, word: np.ndarray, words: int) -> np.ndarray:
    """One number for a context and one of `words` words."""
    return context.astype(np.uint64) * np.uint64(words) + word.astype(np.uint64)


def _by_part(firsts: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The part that each value belongs to, with the places of its values."""
    if len(firsts) and len(values):
        part = np.searchsorted(firsts, values, "right") - 1
        # Small integers are sorted in linear time.
        order = np.argsort(part.astype(np.int16) if len(firsts) < 1 << 15 else part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(len(firsts) + 1))
        for i in np.flatnonzero(np.diff(edges)):
            yield int(i), order[edges[i] : edges[i + 1]]


class Level:
    """A level of the trie in memory; nodes are numbered through all its parts."""

    def __init__(self, names: tuple[str, ...]):
        self.parts = mapped_parts(names)
        self.firsts = np.array([p["first"][0] for p in self.parts])
        self.keys = [number_set.NumberSet(p) if "set_rest" in p else EliasFano(p, "keys") for p in self.parts]
        self.begin = np.cumsum([0, *(k.size for k in self.keys)])

    def counts(self, nodes: np.ndarray) -> np.ndarray:
        """How often each node occurs in the training texts; 0 for none (-1)."""
        out = np.zeros(len(nodes), np.int64)
        for i, at in _by_part(self.begin[:-1], nodes):
            part, place = self.parts[i], nodes[at] - self.begin[i]
            out[at] = part["n"][place]
            many = at[out[at] == MANY]
            out[many] = part["many_n"][np.searchsorted(part["many"], nodes[many] - self.begin[i])]
        return out

    def words(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words in the first level, -1 for unknown ones."""
        out = np.full(len(hashes), -1)
        for i, at in _by_part(self.firsts, hashes):
            keys, wanted = self.keys[i], hashes[at] - self.firsts[i]
            place = keys.find(wanted, np.zeros(len(at), np.int64), np.full(len(at), keys.size))
            out[at] = np.where(place >= 0, place + self.begin[i], -1)
        return out

    def follow(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """`(node, own, rest)` for words after nodes of the level above.

        `own` is the discounted probability of the word there, 0 without a node (-1), and
        `rest` the share that the context leaves to shorter ones, 1 for one without followers.
        """
        node, own, rest = np.full(len(word), -1), np.zeros(len(word)), np.ones(len(word))
        for i, at in _by_part(self.firsts, context):
            part, place = self.parts[i], context[at] - self.firsts[i]
            inside = (place >= 0) & (place < len(part["rest"]))
            at, place = at[inside], place[inside]
            rest[at] = _VALUES[part["rest"][place]]
            known = np.flatnonzero(word[at] >= 0)
            at = at[known]
            place = self.keys[i].find(_pairs(place[known], word[at], part["words"][0]))
            hit = np.flatnonzero(place >= 0)
            at, place = at[hit], place[hit]
            node[at] = place + self.begin[i]
            own[at] = _VALUES[part["p"][place]]
        return node, own, rest


@functools.lru_cache(maxsize=8)
def _level(names: tuple[str, ...]) -> Level:
    return Level(names)


class Tokens(NamedTuple):
    """Tokens of neighbouring texts; text i has those from `first[i]` to `first[i + 1]`, the last being its end."""

    hashes: np.ndarray
    first: np.ndarray


def _tokens(texts: pa.Array) -> Iterator[Tokens]:
    for block in word_blocks(texts):
        yield Tokens(np.insert(block.hashes(), block.first[1:], END), block.first + np.arange(len(block.first)))


def _trace(tokens: Tokens, levels: tuple[tuple[str, ...], ...]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each level, the node that ends at each token, with `own` and `rest` as in `follow`; none for words."""
    distinct, same = np.unique(tokens.hashes, return_inverse=True)
    word = _level(levels[0]).words(distinct)[same]
    node = word
    yield node, None, None
    for names in levels[1:]:
        context = _before(node, tokens.first)
        own, rest = np.zeros(len(word)), np.ones(len(word))
        at = np.flatnonzero(context >= 0)
        node = np.full(len(word), -1)
        node[at], own[at], rest[at] = _level(names).follow(context[at], word[at])
        yield node, own, rest


def _before(node: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The node that ends before each token; -1 at the start of a text."""
    context = np.concatenate([[-1], node[:-1]])
    context[first[:-1]] = -1
    return context


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tokens in _tokens(batch.column(0)):
            key, n = np.unique(tokens.hashes, return_counts=True)
            yield pa.record_batch({"key": key.view(np.int64), "n": n})


def _planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones and so on: sorted or small numbers compress well so."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    rows = [np.frombuffer(v.as_buffer(), np.uint8).reshape(size, -1).T for chunk in column.chunks for v in chunk]
    return np.concatenate(rows).reshape(-1).view(dtype)


def _follower_sender(levels: tuple[tuple[str, ...], ...], min_count: int, words: int, bits: int, parts: int):
    """Words after the nodes of the last level, as pairs with counts, dealt to the parts that count them.

    Left out is what cannot reach `min_count`, because a phrase without the first word does not.
    """
    edges = np.array([(i << bits) // parts for i in range(1, parts)], np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens in _tokens(batch.column(0)):
                traced = [node for node, _, _ in _trace(tokens, levels)]
                word, node = traced[0], traced[-1]
                if len(levels) == 1:
                    node = np.where(_level(levels[0]).counts(node) >= min_count, node, -1)
                context = _before(node, tokens.first)
                at = np.flatnonzero((context >= 0) & (node >= 0))
                pairs = np.sort(number_set.spread(_pairs(context[at], word[at], words), bits))
                new = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])[: len(pairs)])
                pairs, n = pairs[new], np.diff(new, append=len(pairs)).astype(np.uint32)
                cut = [0, *np.searchsorted(pairs, edges), len(pairs)]
                full = np.flatnonzero(np.diff(cut))
                columns = [pa.array([_planes(v[cut[i] : cut[i + 1]]) for i in full], pa.binary()) for v in (pairs, n)]
                yield pa.record_batch({"part": full, "pairs": columns[0], "n": columns[1]})

    return send


def _pair_counter(min_count: int, words: int, bits: int):
    def count(rows: pa.Table) -> pa.Table:
        pairs, n = _from_planes(rows["pairs"], np.uint64), _from_planes(rows["n"], np.uint32)
        order = np.argsort(pairs)
        pairs, n = pairs[order], n[order]
        new = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
        n = np.add.reduceat(n, new, dtype=np.int64)
        kept = n >= min_count
        context, word = np.divmod(number_set.unspread(pairs[new[kept]], bits), np.uint64(words))
        return pa.table({"context": context.view(np.int64), "word": word.view(np.int64), "n": n[kept]})

    return count


def _counts(n: np.ndarray) -> dict[str, np.ndarray]:
    """Counts in a byte each; those of `MANY` and more also stand in a list with their places."""
    many = np.flatnonzero(n >= MANY)
    return {"n": np.minimum(n, MANY).astype(np.uint8), "many": many, "many_n": n[many]}


def _packed(arrays: dict[str, np.ndarray]) -> pa.Table:
    return pa.table({"data": pa.array([pack(arrays)], pa.binary())})


def _build_words(rows: pa.Table) -> pa.Table:
    key = rows["key"].to_numpy().view(np.uint64)
    order = np.argsort(key)
    key = key[order]
    return _packed({"first": key[:1], **encode("keys", key - key[0]), **_counts(rows["n"].to_numpy()[order])})


def _follower_builder(above: tuple[str, ...], words: int, last_level: bool):
    def build(rows: pa.Table) -> pa.Table:
        context, word, n = (rows[c].to_numpy() for c in ("context", "word", "n"))
        first = context.min()
        own = (n - DISCOUNT) / _level(above).counts(context)
        rest = _quantised(1 - np.bincount(context - first, own))
        bits = max(1, (len(rest) * words - 1).bit_length())
        pairs, order = number_set.encode(_pairs(context - first, word, words), bits)
        arrays = {"first": np.array([first]), "words": np.array([words]), **pairs, "rest": rest, "p": _quantised(own[order])}
        return _packed({**arrays, **({} if last_level else _counts(n[order]))})

    return build


def train_ngrams(texts: DataFrame, order: int = ORDER, min_count: int = MIN_COUNT, text_col: str = "text") -> NgramModel:
    """Train a model of phrases of up to `order` words on all texts.

    Words are runs of other than ASCII white space, A-Z like a-z, and each text
    ends with one more token. Phrases of two or more words count from `min_count`
    occurrences on. The model grows with the texts; executors need local disk for it.
    """
    ship_deckhand(texts.sparkSession)
    texts = texts.select(F.col(text_col).cast("string").alias("text"))
    words = stored(texts.mapInArrow(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    distinct, tokens = words.agg(F.count("*"), F.sum("n")).first()
    nodes = distinct
    bits = max(0, math.ceil(math.log2(max(1, distinct) / PART_NODES)))
    part = F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0)
    levels = (share(words.groupBy(part.alias("part")).applyInArrow(_build_words, "data binary")),)
    for k in range(2, order + 1):
        bits, parts = max(1, (nodes * distinct - 1).bit_length()), math.ceil(max(1, tokens or 0) / PART_PAIRS)
        if bits > 64:
            raise ValueError(f"{nodes} phrases of {k - 1} words and {distinct} words make more pairs than 64 bits can number")
        sent = texts.mapInArrow(_follower_sender(levels, min_count, distinct, bits, parts), "part long, pairs binary, n binary")
        counted = sent.groupBy("part").applyInArrow(_pair_counter(min_count, distinct, bits), "context long, word long, n long")
        found = stored(counted)
        kept = found.count()
        # Neighbouring contexts go to the same part.
        width = math.ceil(max(1, nodes) / math.ceil(max(1, kept) / PART_NODES))
        part = F.floor(F.col("context") / width).alias("part")
        levels += (share(found.groupBy(part).applyInArrow(_follower_builder(levels[-1], distinct, k == order), "data binary")),)
        nodes = kept
    return NgramModel(levels, tokens or 0, distinct)


_SCORE = "n_tokens long, n_known long, base_score double, score double"


def with_scores(docs: DataFrame, model: NgramModel, text_col: str = "text") -> DataFrame:
    """Add `n_tokens`, `n_known`, `base_score` and `score` to each text.

    `score` is the log10 probability of the whole text, its end included, and
    `base_score` that under single words with add-one smoothing. `n_known` counts the
    tokens that occur in the training texts. A null text counts as empty and has
    only its end. Columns of these names in `docs` are replaced.
    """
    ship_deckhand(docs.sparkSession)

    @F.arrow_udf(_SCORE)
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for tokens in _tokens(texts):
            traced = _trace(tokens, model.levels)
            word = next(traced)[0]
            counts = _level(model.levels[0]).counts(word)
            base = (counts + 1) / (model.tokens + model.distinct + 1)
            p = base
            for _, own, rest in traced:
                p = own + rest * p
            total = lambda v: np.add.reduceat(v, tokens.first[:-1])
            columns = [np.diff(tokens.first), total((counts > 0).astype(np.int64)), total(np.log10(base)), total(np.log10(p))]
            out.append(pa.StructArray.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in _SCORE.split(", ")]))
        return pa.concat_arrays(out)

    names = [c.split()[0] for c in _SCORE.split(", ")]
    scored = docs.drop(*names).withColumn("_score", score(F.col(text_col)))
    return scored.select(*[c for c in scored.columns if c != "_score"], "_score.*")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is to a model trained on six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = train_ngrams(docs.filter(~held_out))
    scored = with_scores(docs, model).withColumns({"held_out": held_out, "train_tokens": F.lit(model.tokens).cast("long")})
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")

"""The n-gram trie against plain dictionaries of counts, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from deckhand.llm import ngram_scores as ng
from deckhand.llm import number_set
from deckhand.llm.elias_fano import EliasFano, encode


def test_elias_fano_gets_and_finds():
    draw = np.random.default_rng(1)
    for n, universe in [(1, 1), (1, 1 << 63), (5, 3), (300, 200), (2000, 1 << 20), (3000, 1 << 60), (500, 501)]:
        values = np.sort(draw.integers(0, universe, n, dtype=np.uint64))
        coded = EliasFano(encode("v", values), "v")
        assert np.array_equal(coded.get(np.arange(n)), values)
        strict = np.unique(values)
        coded = EliasFano(encode("v", strict), "v")
        wanted = np.concatenate([strict, strict + np.uint64(1), draw.integers(0, universe, 500, dtype=np.uint64), [np.uint64((1 << 64) - 1)]])
        begin = draw.integers(0, len(strict) + 1, len(wanted))
        end = np.minimum(begin + draw.integers(0, len(strict) + 1, len(wanted)), len(strict))
        place = np.clip(np.searchsorted(strict, wanted), begin, end)
        assert np.array_equal(coded.successor(wanted, begin, end), place)
        held = (place < end) & (strict[np.minimum(place, len(strict) - 1)] == wanted)
        assert np.array_equal(coded.find(wanted, begin, end), np.where(held, place, -1))


@pytest.mark.parametrize("n,bits", [(1, 1), (2, 1), (5, 3), (3000, 12), (3000, 41), (3000, 63), (3000, 64)])
def test_number_set_finds_its_numbers_only(n, bits):
    draw = np.random.default_rng(2)
    most = (1 << bits) - 1
    values = np.unique(np.append(draw.integers(0, most, n, dtype=np.uint64, endpoint=True), np.uint64(most)))
    assert np.array_equal(number_set.unspread(number_set.spread(values, bits), bits), values)
    arrays, order = number_set.encode(values, bits)
    held = number_set.NumberSet(arrays)
    assert np.array_equal(values[order][held.find(values)], values)
    others = np.setdiff1d(np.minimum(values, np.uint64(most - 1)) + np.uint64(1), values)
    assert (held.find(others) == -1).all()


def test_pairs_are_sent_many_in_a_row_and_counted_whole(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    words = ng.train_ngrams(docs, order=1)
    bits = (words.distinct**2 - 1).bit_length()
    send = ng._follower_sender(words.levels, 1, words.distinct, bits, 7)
    sent = docs.select("text").coalesce(1).mapInArrow(send, "part long, pairs binary, n binary").toArrow()
    assert len(sent) <= 7
    wanted = Counter(p for t in map(tokens_of, texts) for p in zip(t, t[1:]))
    counted = ng._pair_counter(1, words.distinct, bits)(sent)
    assert sorted(counted["n"].to_pylist()) == sorted(wanted.values())


def tokens_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def plain_scores(training, texts, order, min_count):
    """`(n_tokens, n_known, base_score, score)` of each text."""
    counts = Counter()
    for text in training:
        t = tokens_of(text)
        counts.update(tuple(t[i : i + k]) for k in range(1, order + 1) for i in range(len(t) - k + 1))
    words = {g: n for g, n in counts.items() if len(g) == 1}
    tokens, distinct = sum(words.values()), len(words)
    left = Counter()
    for gram, n in counts.items():
        if len(gram) > 1 and n >= min_count:
            left[gram[:-1]] += (n - ng.DISCOUNT) / counts[gram[:-1]]
    out = []
    for text in texts:
        t = tokens_of(text)
        base = score = 0.0
        for i, word in enumerate(t):
            p = (counts[(word,)] + 1) / (tokens + distinct + 1)
            base += math.log10(p)
            for k in range(1, min(order, i + 1)):
                context = tuple(t[i - k : i])
                if counts[context] and (len(context) == 1 or counts[context] >= min_count):
                    n = counts[context + (word,)]
                    p = (1 - left[context]) * p + ((n - ng.DISCOUNT) / counts[context] if n >= min_count else 0)
            score += math.log10(p)
        out.append((len(t), sum(counts[(w,)] > 0 for w in t), base, score))
    return out


def made_up_texts():
    draw = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["The", "É", "a,b"]
    texts = [" ".join(draw.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=draw.randint(0, 80))) for _ in range(200)]
    return texts + [None, "", "  \n\t ", "unseen words only", "the the the", "w1 w2 " * 4000, texts[5], texts[5]]


@pytest.mark.parametrize("order,min_count,part", [(3, 2, 4_000_000), (4, 1, 50), (1, 2, 10)])
def test_scores_equal_plain_counts(spark, monkeypatch, order, min_count, part):
    monkeypatch.setattr(ng, "PART_NODES", part)
    monkeypatch.setattr(ng, "PART_PAIRS", part)
    texts = made_up_texts()
    rows = [(i, t, 1.0, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, word string")
    model = ng.train_ngrams(docs.filter("doc_id % 3 > 0"), order, min_count)
    wanted = plain_scores([t for i, t in enumerate(texts) if i % 3 > 0], texts, order, min_count)
    for row in ng.with_scores(docs, model).collect():
        n_tokens, n_known, base, score = wanted[row.doc_id]
        assert (row.n_tokens, row.n_known, row.word) == (n_tokens, n_known, "x")
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert row.score == pytest.approx(score, abs=0.001 * n_tokens)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = ng.train_ngrams(docs)
    assert ng.with_scores(docs, model).count() == 0
    unseen = ng.with_scores(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (unseen.n_tokens, unseen.n_known, unseen.score) == (3, 0, 0.0)


def test_registered_query_learns_from_training_documents_only(spark, sf001):
    found = {r.doc_id: r for r in ng.document_scores(spark, sf001).collect()}
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    held = {r.doc_id: zlib.crc32(str(r.doc_id).encode()) % 7 == 2 for r in docs}
    assert {i: r.held_out for i, r in found.items()} == held
    wanted = plain_scores([r.text for r in docs if not held[r.doc_id]], [r.text for r in docs], ng.ORDER, ng.MIN_COUNT)
    for doc, (n_tokens, n_known, base, score) in zip(docs, wanted):
        row = found[doc.doc_id]
        assert (row.n_tokens, row.n_known) == (n_tokens, n_known)
        assert row.base_score == pytest.approx(base, rel=1e-9) and row.score == pytest.approx(score, abs=0.001 * n_tokens)

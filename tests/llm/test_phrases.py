"""Phrase mining against a plain count of all phrases, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from deckhand.llm import phrases

DOCS = "doc_id long, text string, lang string, n long, phrase string, part int"


def plain_phrases(rows, min_count, max_words, top):
    counts, words_of = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for k in range(1, max_words + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for p, a in frequent.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        best = []
        for p, a in frequent.items():
            if 100 * inside[p] < 80 * a:
                cuts = [(2000000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                best.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score))
    return sorted(out)


def made_up_rows():
    draw = random.Random(5)
    words = ["Alpha", "beta", "gamma", "DELTA", "é", "École", "x", "\x01y", "a-b"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", " ! "]
    rows = []
    for i in range(150):
        text = "".join(draw.choice(words[: 3 + i % 7]) + draw.choice(marks) for _ in range(draw.randint(0, 90)))
        rows.append((i, text, [None, "en", "fr", "und", ""][i % 5], 1, "p", 2))
    return rows + [(7, None, "en", 1, None, 2), (7, "", None, 1, None, 2), (8, ",.;", "de", 1, None, 2), (9, "beta gamma " * 3000, "en", 1, None, 2)]


@pytest.mark.parametrize("max_words,group", [(4, 1 << 18), (4, 40), (3, 10), (5, 25)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, max_words, group):
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", group)
    rows = made_up_rows()
    found = phrases.mine_phrases(spark.createDataFrame(rows, DOCS), min_count=6, max_words=max_words, top=40)
    wanted = plain_phrases(rows, 6, max_words, 40)
    assert wanted and sorted(map(tuple, found.collect())) == wanted


def test_no_documents_and_no_frequent_phrase(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], DOCS)).count() == 0
    assert phrases.mine_phrases(spark.createDataFrame([(1, "one two three", "en", 1, "", 1)], DOCS)).count() == 0


def test_registered_query_returns_whole_ranking(spark, sf001):
    found = phrases.document_phrases(spark, sf001)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {t for _, t in found.dtypes} == {"string", "bigint"}
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang").collect()
    assert sorted(map(tuple, found.collect())) == plain_phrases(docs, 30, 4, 2000)

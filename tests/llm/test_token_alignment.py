"""Token alignment against a plain version that encodes whole texts, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from deckhand.llm import token_alignment as ta

TEXTS = [
    None, "", " ", "  ", "a", "Hello world, it's   12345 tests!", "tab\tand\n  line\r\n\r\n end ", "<|endoftext|> <s> </s> <unk> <0x41>",
    "piece ▁ mark", "no break   wide　 space", "École à Paris – “déjà vu” …", "日本語のテキスト 中文", "🙂🙂 👩‍👩‍👧", "\x00\x01 control",
    "=" * 400 + " " * 70 + "-" * 33, "aaaa" * 5000, "word " * 3000, "Hello world, it's   12345 tests!", "x" + " " * 1000 + "y",
]
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plain_groups(text, byte_level, pieces):
    whole = (" " + (text or "")).encode()
    a = byte_level.model.encode(" " + (text or ""), add_special_tokens=False).ids
    b = pieces.model.encode(text or "")
    spelled = [(t, byte_level.spelled[t], 0) for t in a], [(t, pieces.spelled[t], 1) for t in b]
    if not text or any(b"".join(s for _, s, _ in side) != whole for side in spelled):
        return []
    ends = [np.cumsum([len(s) for _, s, _ in side]).tolist() for side in spelled]
    groups, last = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple([t for t, e in zip(ids, es) if last < e <= end] for ids, es in ((a, ends[0]), (b, ends[1]))))
        last = end
    return groups


def test_summary_equals_plain_version(spark, files, monkeypatch):
    monkeypatch.setattr(ta, "WIDE_GROUP", 6)
    tokenizers = ta.ByteLevelTokenizer(files[0]), ta.PieceTokenizer(files[1])
    groups = [plain_groups(t[:4000] if t else t, *tokenizers) for t in TEXTS]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    count = Counter(pair for pairs in links for pair in pairs)
    best = Counter()
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    rows = [(i, t[:4000] if t else t, "x", 5) for i, t in enumerate(TEXTS)]
    found = ta.alignment_summary(spark.createDataFrame(rows, "doc_id long, text string, pairs string, n_best int"), *files)
    assert found.columns == ["doc_id", "pairs", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    for row in found.collect():
        g, pairs = groups[row.doc_id], links[row.doc_id]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        assert [row[c] for c in COLUMNS] == [
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(pairs.values()),
            sum(n for p, n in pairs.items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in pairs.items()),
            hashlib.sha256(text.encode()).hexdigest() if g else "",
        ], TEXTS[row.doc_id]


def test_aligned_tokens_give_the_text_back(spark, files):
    tokenizers = ta.ByteLevelTokenizer(files[0]), ta.PieceTokenizer(files[1])
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    kept = 0
    for row in ta.align_tokens(spark.createDataFrame(rows, "doc_id long, text string"), *files).collect():
        t = row.tokens
        assert (sum(t.a_in_group), sum(t.b_in_group), len(t.a_in_group)) == (len(t.a), len(t.b), len(t.b_in_group))
        if t.a:
            kept += 1
            assert all(b"".join(k.spelled[i] for i in ids) == (" " + row.text).encode() for k, ids in zip(tokenizers, (t.a, t.b)))
    assert kept >= 13


def test_irregular_groups_equal_common_ends():
    draw = random.Random(3)
    for _ in range(300):
        size = draw.randint(1, 200)
        a, b = (np.array(sorted({*draw.sample(range(1, size + 1), draw.randint(0, size)), size})) for _ in range(2))
        odd, last_a, last_b = [], 0, 0
        for end in sorted(set(a.tolist()) & set(b.tolist())):
            end_a, end_b = int(np.searchsorted(a, end, "right")), int(np.searchsorted(b, end, "right"))
            if (end_a - last_a, end_b - last_b) != (1, 1):
                odd.append([last_a, end_a, last_b, end_b])
            last_a, last_b = end_a, end_b
        assert ta.irregular_groups(a, b).tolist() == odd


def test_no_documents(spark, files):
    assert ta.alignment_summary(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0

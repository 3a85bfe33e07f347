"""Pattern counts, spelling suggestions, families, near copies and the rarity model against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from deckhand.jobs import analytics, snapshots
from deckhand.operators import cards as card_ops
from deckhand.operators import near_dups
from deckhand.operators.families import connected_families
from deckhand.operators.near_dups import near_duplicates
from deckhand.operators.rarity_model import LABELS, predict_rarity


def like_contains(name: str, term: str) -> bool:
    """Brute-force matcher: `%term%` with %, _ and backslash escapes, as a regex."""
    pat = "%" + term + "%"
    out, i = [], 0
    while i < len(pat):
        c = pat[i]
        if c == "\\" and i + 1 < len(pat):
            out.append(re.escape(pat[i + 1]))
            i += 2
            continue
        out.append(".*" if c == "%" else "." if c == "_" else re.escape(c))
        i += 1
    return re.fullmatch("".join(out), name, re.S) is not None


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_families_against_union_find(spark, sf01):
    got = {r.id: (r.family, r.family_size) for r in analytics.card_families(spark, sf01).collect()}
    snap = snapshots.snapshots(spark, sf01).filter("id is not null").select("id", "name", "text").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in snap:
        find(r.id)
        keys = []
        if r.name is not None and r.name.strip(" ").lower():
            keys.append("n:" + r.name.strip(" ").lower())
        if r.text:
            keys.append("t:" + r.text)
        for k in keys:
            a, b = find(r.id), find(k)
            if a != b:
                parent[a] = b
    groups = {}
    for i in {r.id for r in snap}:
        groups.setdefault(find(i), []).append(i)
    want = {}
    for members in groups.values():
        for i in members:
            want[i] = (min(members), len(members))
    assert got == want


def test_near_duplicates_precision_and_recall(spark, sf01):
    got = analytics.near_duplicate_texts(spark, sf01).collect()
    cards = card_ops.last_day_cards(snapshots.snapshots(spark, sf01), ["text"]).collect()

    def sh(text):
        words = [w for w in re.split(r"\s+", (text or "").lower()) if w]
        return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}

    sets = {r.id: sh(r.text) for r in cards}
    sets = {k: v for k, v in sets.items() if v}
    ids = sorted(sets)
    has_partner = set()
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.8:
                has_partner.update((a, b))
    assert len({r.id for r in got}) == len(got)
    for r in got:
        j = len(sets[r.id] & sets[r.partner]) / len(sets[r.id] | sets[r.partner])
        assert r.id != r.partner and j >= 0.8 and abs(j - r.similarity) < 1e-9
    assert len({r.id for r in got} & has_partner) >= 0.95 * len(has_partner)


def test_near_duplicates_finds_every_partner_among_many_variants_of_one_text(spark):
    # Made-up texts: 300 variants of one text, each with its own words at the end, of which some come
    # in alike pairs, and texts that share much without being alike.
    rng = random.Random(9)
    base = [f"w{i}" for i in range(40)]
    texts = {}
    for i in range(300):
        own = [f"x{i // 2 if i % 3 else i}-{j}" for j in range(rng.choice([2, 4, 8, 12, 20]))]
        texts[f"t{i:03d}"] = " ".join(base + own)
    texts |= {"copy1": texts["t000"], "copy2": texts["t000"], "short": "a b", "none": None}
    rows = spark.createDataFrame(list(texts.items()), "id string, text string")
    got = {r.id: r for r in near_duplicates(rows).collect()}

    words = {k: (t or "").split() for k, t in texts.items()}
    sets = {k: {tuple(w[i : i + 3]) for i in range(len(w) - 2)} for k, w in words.items() if len(w) > 2}
    alike = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    assert set(got) == {a for a in sets if any(a != b and alike(a, b) >= 0.8 for b in sets)}
    assert 0 < len(got) < len(sets)
    for r in got.values():
        assert r.id != r.partner and r.similarity >= 0.8 and abs(alike(r.id, r.partner) - r.similarity) < 1e-9
    assert near_duplicates(rows.limit(0)).count() == 0


def test_texts_of_common_phrases_are_told_apart_before_their_sets_are_compared(spark):
    # Made-up texts of four out of twelve phrases, and variants with one more word.
    rng = random.Random(3)
    phrases = [" ".join(f"p{i}w{j}" for j in range(8)) for i in range(12)]
    texts = [" ".join(rng.sample(phrases, 4)) for _ in range(80)]
    texts += [f"{t} more" for t in texts[:20]]
    sets = [[" ".join(w[i : i + 3]) for i in range(len(w) - 2)] for w in map(str.split, texts)]
    reps = spark.createDataFrame([(f"t{i}", 1, s) for i, s in enumerate(sets)], "rep string, n long, sh array<string>")
    posted = near_dups._posted(reps, 0.8).select("rep", "size", "bits").distinct()
    other = posted.toDF("b", "size_b", "bits_b")
    passed = {(r.rep, r.b) for r in posted.join(other, F.col("rep") < F.col("b")).filter(near_dups._may_be_alike(0.8)).collect()}
    known = {r.rep for r in posted.collect()}
    alike = lambda a, b: len(set(a) & set(b)) / len(set(a) | set(b)) >= 0.8
    pairs = {(f"t{i}", f"t{j}"): alike(a, b) for i, a in enumerate(sets) for j, b in enumerate(sets)}
    wanted = {p for p, near in pairs.items() if near and p[0] < p[1] and known.issuperset(p)}
    assert len(wanted) >= 20 and wanted <= passed and len(passed) < 2 * len(wanted)


def test_rarity_model_beats_majority_on_held_out_cards(spark, sf01):
    cards = card_ops.last_day_cards(
        snapshots.snapshots(spark, sf01), ["rarity", "text", "type", "manaCost", "cmc", "colors", "subtypes"]
    )
    labeled = cards.filter(F.col("rarity").isin(LABELS))
    train, test = labeled.randomSplit([0.8, 0.2], seed=3)
    pred = predict_rarity(train.unionByName(test.withColumn("rarity", F.lit(None).cast("string"))))
    scored = pred.join(test.select("id", "rarity"), "id").collect()
    accuracy = sum(r.predicted == r.rarity for r in scored) / len(scored)
    majority = Counter(r.rarity for r in scored).most_common(1)[0][1] / len(scored)
    assert accuracy >= majority + 0.05
    assert {r.predicted for r in pred.collect()} <= set(LABELS)


def test_half_of_all_cards_in_one_family(spark):
    """Small limits make every large key hot; chains and one very common key are made up."""
    members = [(f"c{i:04d}", "common") for i in range(500)] + [(f"c{i:04d}", f"chain {i // 5}") for i in range(490, 700)]
    members += [(f"c{i + 4:04d}", f"chain {i // 5}") for i in range(600, 650, 5)] + [(f"d{i:03d}", None) for i in range(40)]
    members += [(f"e{i:03d}", f"pair {i // 2}") for i in range(200)] + [(f"e{i:03d}", f"next {(i + 1) // 2}") for i in range(100)]
    rows = spark.createDataFrame(members, "id string, key string")
    group = {}
    for i, _ in members:
        group[i] = {i}
    for key in {k for _, k in members if k}:
        merged = set().union(*(group[i] for i, k in members if k == key))
        group.update(dict.fromkeys(merged, merged))
    wanted = {i: (min(g), len(g)) for i, g in group.items()}
    for hot_rows in (20, 10_000):
        found = connected_families(rows, hot_rows=hot_rows).collect()
        assert len(found) == len(wanted) and {r.id: (r.family, r.family_size) for r in found} == wanted

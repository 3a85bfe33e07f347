"""Near duplicates, decontamination, mixing, sharding and licences on small rows made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from deckhand.llm import decontamination, licences, mixing, near_duplicates, sharding

DOCS = "doc_id long, text string, lang string, source string, n_chars long, label string, node string, key string"


def make(spark, rows):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x", "y", "z") for i, t, s in rows], DOCS)


def sentence(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=6)) for _ in range(words)]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_force_groups(rows):
    sets = [(i, shingles(t)) for i, t, _ in rows]
    group = {i: i for i, _ in sets}
    for a, x in sets:
        for b, y in sets:
            if a < b and x and y and 100 * len(x & y) >= 75 * len(x | y):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return group, {i: len(s) for i, s in sets}


def test_near_duplicates_equal_brute_force(spark):
    rows, base = [], sentence(1, 120)
    for i in range(60):  # copies with ever more changed words, so some only link through others
        changed = list(base)
        for k in random.Random(i).sample(range(120), i // 6):
            changed[k] = f"new{i}x{k}"
        rows.append((i + 10, " ".join(changed), "a"))
    rows += [(100 + i, " ".join(sentence(50, 60)) + " " + " ".join(sentence(200 + i, 90)), "b") for i in range(30)]
    rows += [(200, None, None), (201, "", "a"), (202, " \n\t ", "a"), (203, "one two", "a"), (204, "ONE  two", "a"), (205, "two one", "a")]
    rows += [(300, " ".join(sentence(7, 30_000)), "a"), (301, " ".join(sentence(7, 30_000)[:29_000]), "a")]
    expected, sizes = brute_force_groups(rows)
    found = near_duplicates.near_duplicate_groups(make(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.n_shingles for r in found} == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_document_of_each_group_stays(spark):
    text, other = " ".join(sentence(3, 40)), " ".join(sentence(4, 40))
    rows = [(5, text, "a"), (5, text, "a"), (5, other, "a"), (9, text, "b"), (None, text, "a"), (None, None, None), (7, "", "a")]
    docs = make(spark, rows)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text or "") for r in kept.collect()) == sorted([(5, text), (5, other), (-1, ""), (7, "")])
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_benchmark_items_are_found_whole_and_slightly_changed(spark):
    items = [(i, " ".join(sentence(1000 + i, 30)), " ".join(sentence(2000 + i, 6))) for i in range(40)] + [(98, None, None), (99, "a b", "c")]
    benchmark = spark.createDataFrame(items, "item_id int, question string, answer string")
    filler = " ".join(sentence(5, 400))
    changed = items[3][1].upper().replace(" ", ", ", 5) + "\n" + items[3][2]
    question_only = filler + " " + items[4][1]
    rows = [(1, f"{filler} {items[2][1]} {items[2][2]} {filler}", "a"), (2, changed, "a"), (3, question_only, "a"), (4, filler, "a")]
    rows += [(5, None, None), (6, "", "a"), (7, "a b c", "a"), (1, f"{filler} {items[2][1]} {items[2][2]} {filler}", "a")]
    docs = make(spark, rows)
    indexes = decontamination.build_indexes(benchmark)
    found = docs.select("doc_id", F.explode(decontamination.find_items(indexes, F.col("text"))).alias("m"))
    assert sorted((r.doc_id, r.m.item_id) for r in found.collect()) == [(1, 2), (1, 2), (2, 3), (7, 99)]
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6]
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert decontamination.drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_short_items_and_short_answers_are_found(spark):
    items = [(n, " ".join(sentence(3000 + n, n))) for n in range(1, 16)]
    texts = decontamination.questions_and_answers(spark.createDataFrame(items, "item_id int, text string"))
    asked = (50, "Which city is the capital of France and lies on the Seine", "Paris")
    benchmark = texts.unionByName(spark.createDataFrame([asked], texts.schema))
    filler = " ".join(sentence(6, 50))
    rows = [(n, f"{filler} {text.upper()}, {filler}", "a") for n, text in items] + [(50, f"{filler} {asked[1]}? {asked[2]}. {filler}", "a")]
    rows += [(60, f"{filler} {asked[1]}? Rome.", "a"), (61, items[4][1].rsplit(" ", 1)[0], "a"), (62, items[4][1].rsplit(" ", 1)[1], "a")]
    found = make(spark, rows).select("doc_id", F.explode(decontamination.find_items(decontamination.build_indexes(benchmark), F.col("text"))).alias("m"))
    assert sorted((r.doc_id, r.m.item_id) for r in found.collect()) == [(n, n) for n in [*range(1, 16), 50]]


def test_index_search_equals_scoring_every_item(spark):
    import numpy as np

    words = sentence(1, 60)
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices(words, k=20)), " ".join(draw.choices(words, k=4))) for i in range(70)]
    index = decontamination.build_index(rows, None, decontamination.count_words([rows]))
    queries = [np.unique([draw.randrange(len(index.terms)) for _ in range(draw.randrange(1, 60))]) for _ in range(50)]
    query = np.repeat(np.arange(50), [len(q) for q in queries])
    found = decontamination.search(index, query, np.concatenate(queries), 50)
    table = np.zeros((len(index.terms), 70))
    for t in range(len(index.terms)):
        for e in range(index.blocks_of[t], index.blocks_of[t + 1]):
            for p in range(index.postings_of[e], index.postings_of[e + 1]):
                table[t, index.item[p]] = index.score[p]
    scores = np.array([table[q].sum(axis=0) for q in queries])
    assert {(q, i) for q, i, _ in zip(*found)} == set(zip(*np.nonzero(scores >= decontamination.SCORE_FROM)))


def test_targets_are_clamped_and_reshared(spark):
    sources = spark.createDataFrame([("a", 100, 3.0), ("b", 1000, 1.0), ("c", 1000, 2.0), ("d", 50, 0.0), ("e", 0, 5.0)], "source string, size long, weight double")
    targets = {r.source: r.target for r in mixing.water_fill(sources, 1100.0, 2.0).collect()}
    assert targets == pytest.approx({"a": 200, "b": 300, "c": 600, "d": 0, "e": 0})
    assert {r.target for r in mixing.water_fill(sources, 1e9, 2.0).filter("weight > 0").collect()} == {200.0, 2000.0, 0.0}


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(i, " ".join(["w"] * (i % 40 + 1)), [None, "a", "a", "a", "b"][i % 5]) for i in range(2000)]
    docs = make(spark, [*rows, (3000, None, "a"), (3001, "", None), (None, "w w", "b")])
    weights = mixing.cyclic_weights(docs, [3.0, 1.0, 2.0])
    assert {r.source: r.weight for r in weights.collect()} == {"a": 3.0, "b": 1.0, None: 2.0}
    mixed = mixing.mix_sources(docs, weights, 1.5, 2.0)
    taken = mixed.withColumn("w", mixing.word_count(F.col("text"))).groupBy("source").agg(
        F.sum(F.col("w") * F.col("mix_copies")).alias("taken"), F.first("mix_target").alias("target"), F.max("mix_copies").alias("most")
    )
    for r in taken.collect():
        assert abs(r.taken - r.target) <= 40 and r.most <= 2
    again = mixing.mix_sources(docs.repartition(7), weights, 1.5, 2.0)
    assert mixed.exceptAll(again).count() == 0
    copies = mixing.repeated_documents(mixed)
    assert copies.columns == docs.columns and copies.count() == mixed.agg(F.sum("mix_copies")).first()[0]
    assert mixing.mix_sources(docs.limit(0), weights, 1.5, 2.0).count() == 0


def test_a_further_shard_only_takes_records(spark):
    weights = [1.0] * 10 + [3.0]
    keys = spark.range(20_000).select(
        sharding.rendezvous_shard(F.col("id"), weights).alias("old"), sharding.rendezvous_shard(F.col("id"), [*weights, 1.0]).alias("new")
    )
    moved = keys.filter("old != new")
    assert {r.new for r in moved.select("new").distinct().collect()} == {11} and 0.05 < moved.count() / 20_000 < 0.09
    heavy = keys.filter("old = 10").count() / 20_000
    assert abs(heavy - 3 / 13) < 0.02


def test_slots_have_no_gaps(spark):
    rows = spark.createDataFrame([(i if i % 3 else None, i % 4) for i in range(1000)] + [(1, 1)] * 50, "doc_id long, shard int").repartition(6)
    slots = {}
    for r in sharding.with_slots(rows).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == 1050
    assert sharding.with_slots(rows.limit(0)).count() == 0


def test_licences_match_whole_texts_in_other_spellings(spark):
    mit = next(t for name, t in licences.LICENCE_TEXTS if name == "MIT")
    other = mit.replace("MIT License", "The MIT Licence".removeprefix("The ")).replace("<year> <copyright holders>", "2024 Someone").upper()
    rows = [(1, other, "a"), (2, mit + " And more.", "a"), (3, "Some text.\nReleased under the MIT licence\nMore", "a")]
    rows += [(4, None, None), (5, "", "a"), (6, "...", "a"), (7, "licensed under cc by-nc 4.0", "a"), (7, "licensed under cc by-nc 4.0", "a")]
    docs = make(spark, rows)
    known = licences.known_licences(spark)
    found = sorted((r.doc_id, r.line, r.licence) for r in licences.find_licences(docs, known).collect())
    assert found == [(1, 0, "MIT"), (3, 2, "MIT"), (7, 1, "CC-BY-NC-4.0"), (7, 1, "CC-BY-NC-4.0")]
    assert licences.find_licences(docs.limit(0), known).count() == licences.find_licences(docs, known.limit(0)).count() == 0


def test_long_licences_and_other_titles_match(spark):
    names = "Apache-2.0 CC0-1.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 MPL-2.0".split()
    texts = dict(licences.long_licence_texts())
    rows = [(i, texts[name].replace("[yyyy] [name of copyright owner]", "2024 Someone"), "a") for i, name in enumerate(names)]
    title, body = next(t for name, t in licences.LICENCE_TEXTS if name == "MIT").split("\n", 1)
    rows += [(20, "The MIT License (MIT)\n\n" + body, "a"), (21, body, "a"), (22, "# " + title + "\n" + body, "a"), (23, "About a license\n" + body, "a")]
    found = licences.find_licences(make(spark, rows), licences.known_licences(spark)).filter("line = 0").collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [*enumerate(names), (20, "MIT"), (21, "MIT"), (22, "MIT")]


def test_reserved_rights_do_not_hide_a_licence(spark):
    title, body = next(t for name, t in licences.LICENCE_TEXTS if name == "MIT").split("\n", 1)
    notice = "Copyright (c) 2020 Jane Doe\nAll rights reserved.\n\n"  # made up
    texts = [notice + body, notice + body + "\nYou must also send a postcard."]
    found = licences.find_licences(make(spark, [(i, t, None) for i, t in enumerate(texts)]), licences.known_licences(spark))
    assert [(r.doc_id, r.licence) for r in found.filter("line = 0").collect()] == [(0, "MIT")]


def test_copyright_statements_of_any_form_do_not_hide_a_licence(spark):
    title, body = next(t for name, t in licences.LICENCE_TEXTS if name == "MIT").split("\n", 1)
    body = body.split("\n", 1)[1]
    # Made-up holders.
    same = [
        f"{title}\n\nCopyright (c) 2020 Jane Doe\n\n{body}", f"{title}\n\nCopyright Jane Doe\n\n{body}", f"Copyright Jane Doe\n{body}",
        f"{title}\nCopyright (c) 2020 The Society of Friends of Long Names and\n  its members in all countries\n\n{body}",
        f"The MIT License (MIT)\nhttps://opensource.org/licenses/MIT\n\nCopyright (c) 2020 Jane Doe\nCopyright (c) 2021 John Doe\n\n{body}",
        f"Copyright (c) 2020 Jane Doe\n\n{title}\n\n{body}",
    ]
    other = [
        f"{title}\n\nCopyright Jane Doe, not for commercial use\n\n{body}", f"{title}\n\nCopyright (c) 2020 Jane Doe. You must send a postcard.\n\n{body}",
        f"{title}\n\nCopyright (c) 2020 Jane Doe\nCommercial use is forbidden.\n\n{body}", f"Copyright notice\n{body}",
    ]
    rows = make(spark, [(i, t, None) for i, t in enumerate(same + other)])
    found = licences.find_licences(rows, licences.known_licences(spark)).filter("line = 0")
    assert sorted((r.doc_id, r.licence) for r in found.collect()) == [(i, "MIT") for i in range(len(same))]


def test_long_texts_below_a_copyright_statement(spark):
    rows = make(spark, [(1, "Copyright Jane Doe\n" * 200_000, None), (2, "Copyright (c) 2020 Jane\n" + "word\n" * 200_000, None)])
    assert licences.find_licences(rows, licences.known_licences(spark)).count() == 0


def test_item_scores_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    common = sentence(60, 6)
    items = [(i, " ".join(common[: i % 6] + sentence(3000 + i, 20)), " ".join(sentence(4000 + i, 5))) for i in range(60)]
    benchmark = spark.createDataFrame(items, "item_id int, question string, answer string")
    docs = make(spark, [(i, " ".join(q.split()[:-3]) + " " + a, "a") for i, q, a in items])

    def scores():
        indexes = decontamination.build_indexes(benchmark)
        found = docs.select("doc_id", F.explode(decontamination.find_items(indexes, F.col("text"))).alias("m"))
        return len(indexes), {(r.doc_id, r.m.item_id): round(r.m.score, 9) for r in found.collect()}

    one, whole = scores()
    monkeypatch.setattr(decontamination, "MAX_INDEX_WORDS", 400)
    many, parts = scores()
    assert one == 1 < many and whole == parts and len(whole) == 60

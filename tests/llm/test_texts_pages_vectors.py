"""Language, toxicity, pages, URLs and vectors: held-out accuracy, brute force, and odd rows made up for the tests."""

from __future__ import annotations

import math
import time

import numpy as np
from pyspark.sql import functions as F

from deckhand.llm import html_extraction, language_id, nearest_neighbours, toxicity, url_filter


def test_held_out_languages_are_right(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, sf01).filter("held_out").join(docs, "doc_id").filter("lang is not null")
    assert found.filter("lang = lang_pred").count() >= 0.98 * found.count()


def test_spans_follow_the_language_of_a_mixed_text(spark):
    english, russian = "the cat sat on the mat and looked at the dog", "кошка сидела на окне и смотрела на собаку"
    german = "die katze sitzt auf der matte und schaut nach dem hund"
    model = language_id.train_language_model(spark.createDataFrame([(english, "en"), (german, "de"), (russian, "ru"), (None, "en"), ("x", None)], "text string, lang string"))
    texts = [f"{english} {russian}", german, None, "", "12 34!", "漢字", "кошка " * 20_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = rows.select("i", language_id.detect_language(model, F.col("text"), with_spans=True).alias("f")).orderBy("i").collect()
    spans = [(texts[0][s.start : s.end], s.language) for s in found[0].f.spans]
    assert spans == [(english, "en"), (russian, "ru")]
    assert [r.f.language for r in found[1:5]] == ["de", "und", "und", "und"]
    assert found[5].f.language in ("en", "de", "ru") and found[5].f.score == 0
    assert found[6].f.language == "ru" and found[6].f.score == 1
    nothing = language_id.train_language_model(rows.select("text", F.lit(None).cast("string").alias("lang")))
    assert rows.select(language_id.detect_language(nothing, F.col("text"))["language"].alias("l")).distinct().collect()[0].l == "und"


def test_viterbi_equals_trying_every_path():
    import itertools

    draw = np.random.default_rng(3)
    lengths = [4, 0, 1, 6, 5]
    first = np.concatenate([[0], np.cumsum(lengths)])
    scores = draw.normal(0, 2, (first[-1], 3))
    labels = language_id.best_languages(scores, first, 1.5)
    for a, b in zip(first, first[1:]):
        value = lambda p: sum(scores[a + i, k] for i, k in enumerate(p)) - 1.5 * sum(x != y for x, y in zip(p, p[1:]))
        best = max(itertools.product(range(3), repeat=b - a), key=value)
        assert math.isclose(value(labels[a:b]), value(best))


def test_held_out_toxic_texts_score_higher(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic is not null").select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    toxic, clean = [np.array([r.score for r in rows if r.toxic == k]) for k in (1, 0)]
    assert (toxic[:, None] > clean).mean() > 0.93
    flagged = [r.toxic for r in rows if r.predicted]
    assert sum(flagged) >= 0.9 * len(flagged) and sum(flagged) >= 0.75 * len(toxic)


def test_toxicity_of_odd_texts(spark):
    # Made-up texts of the same plain words; an invented insult is all that marks the toxic ones.
    plain = "what a fine day for walk number seven along the river".split()
    draw = np.random.default_rng(1)
    rows = [(" ".join([*draw.choice(plain, 12), *["zorgle"] * (i % 5 == 0)]), int(i % 5 == 0)) for i in range(300)]
    model = toxicity.train_toxicity_model(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))
    texts = spark.createDataFrame([(0, "what a ZORGLE"), (1, "what a fine walk"), (2, ""), (3, None), (4, "fine " * 50_000)], "i int, text string")
    scores = [r.s for r in texts.select("i", toxicity.toxicity_score(model, F.col("text")).alias("s")).orderBy("i").collect()]
    assert scores[0] > 0.7 and all(0 <= s < 0.5 for s in scores[1:])
    one_class = toxicity.train_toxicity_model(spark.createDataFrame([], "text string, toxic int"))
    assert texts.select(toxicity.toxicity_score(one_class, F.col("text")).alias("s")).agg(F.max("s")).first()[0] < 0.01


def test_toxicity_does_not_depend_on_sampling(spark):
    # Made-up texts: an invented insult marks most toxic texts and stands in some clean ones.
    plain = "what a fine day for walk number seven along the river".split()
    draw = np.random.default_rng(5)
    rows = []
    for i in range(6000):
        toxic = int(i % 10 == 0)
        rows.append((" ".join([*draw.choice(plain, 12), *["zorgle"] * (draw.random() < (0.8 if toxic else 0.04))]), toxic))
    toxic, clean = [r for r in rows if r[1]], [r for r in rows if not r[1]]
    table = lambda r: spark.createDataFrame(r, "text string, toxic int")
    sizes = {0: len(clean), 1: len(toxic)}
    whole = toxicity.train_toxicity_model(table(rows))
    texts = spark.createDataFrame([("what a fine zorgle",), ("what a fine walk",), ("zorgle zorgle",), ("",)], "text string")
    scores = lambda model: np.array([r.s for r in texts.select(toxicity.toxicity_score(model, F.col("text")).alias("s")).collect()])
    sampled = toxicity.train_toxicity_model(table(toxic + clean[: len(toxic)]), class_sizes=sizes)
    again = toxicity.train_toxicity_model(table(rows), max_documents=len(toxic))
    assert np.abs(scores(whole) - scores(sampled)).max() < 0.1 and np.abs(scores(whole) - scores(again)).max() < 0.1


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="<p>no</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>hidden</p> --><div class="cookie-notice">We use cookies</div>
<{tag}><h1>Title &amp; {n}</h1><p>First <b>bold</b>
 text<br>here.<p>Second &#233;</p><form><p>Sign up</p></form></{tag}><div id="comments"><p>Nice!</p></div><aside>More</aside>
<div class="strap"><p>All rights reserved by the site</p></div><footer>&copy; Site</footer></body></html>"""


def test_main_text_of_articles_and_of_site_templates(spark):
    rows = [(i, "http://a.example/x", PAGE.format(tag="article", n=i)) for i in range(3)]
    rows += [(i, "http://b.example/x", PAGE.format(tag="div", n=i)) for i in range(10, 30)]
    rows += [(90, None, None), (91, "http://c.example", ""), (92, "x", "plain &lt;text&gt;"), (93, "http://d.example", "<p>" + "long " * 50_000), (0, rows[0][1], rows[0][2])]
    pages = spark.createDataFrame([(*r, "h", "b") for r in rows], "page_id long, url string, html string, host string, branches string")
    found = [(r.page_id, r.main_text) for r in html_extraction.extract_main_text(pages).collect()]
    expected = lambda i: f"Title & {i}\n\nFirst bold text here.\n\nSecond é"
    assert sorted(t for i, t in found if i == 0) == [expected(0)] * 2
    texts = dict(found)
    assert texts[1] == expected(1)
    # Without an article element the heading, which differs by page, tells content from the template around it.
    assert texts[12].startswith("Title & 12") and "rights reserved" not in texts[12] and "cookies" not in texts[12]
    assert texts[90] == texts[91] == "" and texts[92] == "plain <text>" and texts[93] == " ".join(["long"] * 50_000)
    assert html_extraction.extract_main_text(pages.limit(0)).count() == 0


def main_texts(spark, pages):
    rows = spark.createDataFrame([(i, "http://a.example/x", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return {r.page_id: r.main_text for r in html_extraction.extract_main_text(rows).collect()}


def test_template_text_inside_articles_goes(spark):
    page = "<body><article><h1>Title {0}</h1><p>Text {0}</p><div class='strap'>Read more on our site</div></article><p>Outside {0}</p></body>"
    assert main_texts(spark, [page.format(i) for i in range(20)]) == {i: f"Title {i}\n\nText {i}" for i in range(20)}


def test_names_do_not_cost_a_page_its_text(spark):
    text = "<h1>Title</h1><p>A long text about one thing.</p><h2 id='related-work'>Related</h2><h2 class='related'>Work</h2>"
    around = [
        "<body class='has-sidebar'>{}</body>", "<body class='sidebar'>{}</body>", "<article class='post category-social'>{}</article>",
        "<main class='widget'>{}</main>", "<body><form id='aspnetForm'><nav>Home</nav>{}<div class='ad'>Buy</div></form></body>",
        "<div class='widget'>{}<div class='share'>Share</div></div>", "<div>{}<form>Sign up</form><div class='big ad'>Buy</div></div>",
    ]
    expected = "Title\n\nA long text about one thing.\n\nRelated\n\nWork"
    assert main_texts(spark, [a.format(text) for a in around]) == dict.fromkeys(range(len(around)), expected)


def test_copies_of_a_page_are_no_template(spark):
    numbers = [0] * 160 + list(range(1, 41))
    for around in ("div", "article"):
        page = f"<{around}><p>Text {{0}}</p><div class='strap'>Read more on our site</div></{around}>"
        assert main_texts(spark, [page.format(n) for n in numbers]) == {i: f"Text {n}" for i, n in enumerate(numbers)}


def test_urls_get_the_longest_rule(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("x.org", "", "block"), (None, "/", "block")], "host string, path string, verdict string")
    cases = {
        "http://a.example.net/en/1": ("example.net/en/", "allow"), "https://EXAMPLE.net/fr?x=/en/": ("net/", "block"),
        "http://badexample.com/de/": (None, "allow"), "http://www.example.com/de/#a": ("example.com/de/", "block"),
        "http://example.net": (None, "allow"), "no url": (None, "allow"), "http://x.org": ("x.org", "block"), "": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in [*cases, "no url"]], "url string, rule string")
    found = url_filter.judge_urls(pages, rules).collect()
    assert len(found) == len(cases) + 1 and all((r.rule, r.verdict) == cases[r.url] for r in found)
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_equal_digests_are_told_apart(monkeypatch):
    rules = url_filter.MappedRules.__new__(url_filter.MappedRules)
    rules.digests, rules.ends = np.array([7, 7, 7], np.uint64), np.array([0, 1, 2, 3])
    rules.text = np.frombuffer(b"abc", np.uint8)
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda key: 7)
    assert rules.find([b"c", b"a", b"d"]).tolist() == [2, 0, -1]


def test_neighbours_equal_brute_force_for_nearly_all(spark, sf01):
    rows = [r for r in spark.read.parquet(f"{sf01}/embeddings.parquet").collect()]
    x, ids = np.array([r.embedding for r in rows], float), np.array([r.vec_id for r in rows])
    unit = x / np.sqrt((x * x).sum(axis=1))[:, None]
    found, hits = {}, 0
    for r in nearest_neighbours.embedding_neighbours(spark, sf01).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    queries = np.flatnonzero(ids % 50 == 0)
    for q in queries:
        score = unit @ unit[q]
        score[q] = -2
        best = ids[np.lexsort((ids, -score))[:5]]
        mine = [found[ids[q]][k] for k in range(1, 6)]
        hits += len(set(best) & {v for v, _ in mine})
        assert all(math.isclose(s, score[ids == v][0], abs_tol=1e-12) for v, s in mine)
    assert hits >= 0.95 * 5 * len(queries)


def test_odd_vectors_and_ties(spark):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(10)] + [(20, None), (21, [0.0] * 3), (22, [float("nan"), 1.0, 1.0]), (23, [None, 1.0, 1.0])]
    rows += [(24, [float("inf"), 1.0, 1.0]), (25, [1.0, 2.0]), (None, [1.0, 2.0, 3.0]), (26, [])]
    vectors = spark.createDataFrame([(*r, 1, "b") for r in rows], "vec_id long, embedding array<float>, rank int, bucket string")
    found = nearest_neighbours.nearest_neighbours(vectors, F.col("vec_id").isin(0, 9, 20, 25), neighbours=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.id) for r in found] == [(0, 1, 1), (0, 2, 2), (0, 3, 3), (9, 1, 0), (9, 2, 1), (9, 3, 2)]
    assert nearest_neighbours.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_few_vectors_give_all_neighbours(spark):
    rows = [(i, [float(i == k) - 0.3 * (i == k + 1) for k in range(6)]) for i in range(6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours.nearest_neighbours(vectors, F.lit(True)).collect()
    cosine = lambda a, b: float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))
    for i, v in rows:
        wanted = sorted(((-cosine(v, w), j) for j, w in rows if j != i), key=lambda x: (round(x[0], 12), x[1]))
        got = sorted((r for r in found if r.query_id == i), key=lambda r: r.rank)
        assert [r.rank for r in got] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in got], [-x for x, _ in wanted])


def test_headings_that_articles_share_stay(spark):
    page = "<article><h1>Soup {0}</h1><h2>Ingredients</h2><p>Water {0}</p><table><tr><th>Step</th></tr><tr><td>Boil {0}</td></tr></table><h3>More</h3><div class='strap'>Read on</div></article>"
    assert main_texts(spark, [page.format(i) for i in range(20)]) == {
        i: f"Soup {i}\n\nIngredients\n\nWater {i}\n\nStep\n\nBoil {i}" for i in range(20)
    }


def test_digits_and_marks_are_no_language(spark):
    learned = spark.createDataFrame([("the cat and the dog", "en"), ("\u0627\u0644\u0642\u0637\u0629 \u0648\u0627\u0644\u0643\u0644\u0628", "ar")], "text string, lang string")
    model = language_id.train_language_model(learned)
    rows = spark.createDataFrame([("\u0663\u0664\u0665",), ("\u0967\u0968\u0969",), ("\u060c\u061f",), ("12 .",), ("",), (None,)], "text string")
    assert {tuple(r) for r in rows.select(language_id.detect_language(model, F.col("text")).alias("f")).select("f.language", "f.score").collect()} == {("und", 0.0)}


def test_long_texts_are_labelled_in_pieces_like_whole_ones():
    draw = np.random.default_rng(4)
    first = np.concatenate([[0], np.cumsum([700, 0, 3, 41, 1, 256, 10])])
    # Coarse scores, so that many paths tie.
    for scores in (draw.normal(0, 3, (first[-1], 4)).astype(np.float32), draw.integers(-3, 1, (first[-1], 4)).astype(np.float32)):
        whole = language_id.best_languages(scores, first, 2.0, piece_words=10_000)
        for words in (1, 7, 32):
            assert (language_id.best_languages(scores, first, 2.0, piece_words=words) == whole).all()


def test_markup_of_broken_tags_is_no_text():
    texts = lambda page: [t for _, t in html_extraction.page_blocks(page)]
    assert texts("""<p>See <a title="5"" href="/">this</a> and <a title='x>y' id=a>that</a></p><p class="a>b">End""") == ["See this and that", "End"]
    assert texts("<p>1 < 2 & 3 > 2</p><p cla") == ["1 < 2 & 3 > 2"]
    assert texts("<div><p>a</div></section>b</div>c<ul><li>d<li>e</ul>") == ["a", "b", "c", "d", "e"]


def test_deep_and_broken_pages_take_linear_time():
    started = time.monotonic()
    deep = html_extraction.page_blocks("<div class='widget'>" * 100_000 + "text" + "</p>" * 100_000)
    assert [t for _, t in deep] == ["text"] and not deep[0][0].dropped
    for broken in ('<a title="', '<a title="x>', "<a ", "<!x ", "<p id='", "<script ", '"<b x="'):
        html_extraction.page_blocks(broken * (1_000_000 // len(broken)))
    assert time.monotonic() - started < 30

"""Operators that learn from labelled texts: held-out accuracy on small made-up texts, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm import language_model, resampling, toxicity, urls
from stratus.llm.extraction import main_text, with_main_text

ODD = [(9000, None), (9001, ""), (9002, " \n"), (9003, "one"), (9004, "one"), (9005, "word " * 50_000)]


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts: every fourth is shouted, every fifth has a made-up insult; ids over 400 have no label."""
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        words = [rng.choice(["the", "a", "of", "river", "stone", "walks", "green", "under"]) for _ in range(rng.randrange(8, 80))]
        if i % 5 == 0:
            words.insert(3, "blorgface")
        text = " ".join(words)
        rows.append((i, "!! ".join(text.upper().split()) if i % 4 == 0 else text, "own"))
        if i < 400:
            labels.append((i, int(i % 4 != 0), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows + [(*r, "own") for r in ODD], "doc_id long, text string, source string").repartition(3)
    return docs, spark.createDataFrame([*labels, (401, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")


def test_resampling_keeps_texts_like_the_target(texts):
    docs, labels = texts
    rows = resampling.resampled(docs, labels).collect()
    assert len(rows) == docs.count() and all(r.source == "own" for r in rows)
    unseen = [r for r in rows if 400 < r.doc_id < 9000]
    assert sum(r.drawn.kept == (r.doc_id % 4 != 0) for r in unseen) >= 0.97 * len(unseen)
    assert not any(r.drawn.kept for r in rows if r.doc_id in (9000, 9001, 9002))
    assert resampling.resampled(docs.limit(0), labels).count() == 0
    assert resampling.resampled(docs, labels.limit(0)).where("drawn.kept").count() == docs.count() - 3


def test_top_k_bound(spark):
    values = spark.createDataFrame([(float(x),) for x in [5, 1, 3, 3, 8, -2]], "v double")
    assert [values.where(F.col("v") >= resampling.largest(values, "v", k)).count() for k in (0, 1, 2, 5, 6)] == [0, 1, 2, 5, 6]


def test_chain_finds_toxic_texts_it_has_not_seen(texts):
    docs, labels = texts
    rows = toxicity.with_categories(docs, labels).collect()
    assert len(rows) == docs.count()
    assert all((r.categories.toxic >= 0.5) == (r.doc_id % 5 == 0) for r in rows if 400 < r.doc_id < 9000)
    assert not any(r.categories.toxic >= 0.5 for r in rows if r.doc_id >= 9000)
    assert toxicity.with_categories(docs.limit(0), labels.limit(0)).count() == 0


def test_language_model_counts_and_beats_them(texts):
    docs, _ = texts
    rows = {r.doc_id: r for r in language_model.scored(docs.where("doc_id != 9005"), F.col("doc_id") % 2 == 0).collect()}
    counts: dict[str, int] = {}
    own = {r.doc_id: [*(r.text or "").lower().encode().split(), b""] for r in docs.where("doc_id != 9005").collect()}
    for i, words in own.items():
        for w in words if i % 2 == 0 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    import math
    for i, words in own.items():
        base = sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words)
        assert rows[i].base_score == pytest.approx(base)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
    held_out = [r for i, r in rows.items() if i % 2]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert language_model.scored(docs, F.lit(False)).where("score is null or score > 0").count() == 0


def test_words_within_classes_have_contexts_of_their_own():
    """Made-up words 10 to 13 are of one class; 12 always follows 10, and 13 follows 11."""
    hashes = np.array([10, 11, 12, 13], np.uint64)
    class_n, kinds = np.zeros(256), np.zeros(256)
    class_n[5], kinds[5] = 4000, 5  # a fifth word has no vector
    model = language_model.fresh_model(np.array([1], np.uint64), np.array([2000]), class_n, kinds, hashes, np.full(4, 5), np.full(4, 900))
    text = np.tile(np.array([10, 12, 1, 11, 13, 1], np.uint64), 2000)
    symbols = model.symbols(text, np.where(text == 1, -1, 5))
    rows, bounds = model.rows(text, symbols), np.arange(0, len(text) + 1, 3)
    near, far = model.contexts(rows, bounds)
    for turn in range(30):
        model.train(near, far, symbols, 0.05, turn)
        inner = rows >= model.top
        model.train(near[inner], far[inner], rows[inner], 0.05, turn)
    after = [np.full(4, model.top + k) for k in (0, 1)]
    begin = np.full(4, model.top - 1)
    odds = [np.exp(model.log_scores(np.full(4, 1 + 5), model.top + np.arange(4), a, begin)) for a in after]
    assert odds[0][2] > 2 * odds[0][3] and odds[1][3] > 2 * odds[1][2]
    # With the other symbols and the rest of the class, all probabilities sum to one.
    others = np.delete(np.arange(model.top - 1), 1 + 5)
    one = np.full(len(others), model.top)
    rest = np.exp(model.log_scores(np.array([6]), np.array([6]), one[:1], begin[:1]))[0] * (1 - 4 * 901 / 4006)
    assert np.exp(model.log_scores(others, others, one, begin[:1].repeat(len(one)))).sum() + odds[0].sum() + rest == pytest.approx(1, abs=1e-4)


def test_a_large_class_is_searched_by_groups():
    """Made-up words of one class: probabilities still sum to one, and no word is weighed against the whole class."""
    n = 3000
    class_n, kinds = np.zeros(256), np.zeros(256)
    class_n[5], kinds[5] = 20 * n, n
    model = language_model.fresh_model(np.array([1], np.uint64), np.array([2000]), class_n, kinds,
                                       np.arange(10, 10 + n, dtype=np.uint64), np.full(n, 5), np.full(n, 20))
    near, far, symbols, rows = np.full(n, 3), np.full(n, 4), np.full(n, 6), model.top + np.arange(n)
    whole = model.log_scores(symbols, rows, near, far)
    model.group_words()
    assert np.bincount(model.group).max() <= language_model.GROUP and len(model.group_class) < 3 * n / language_model.GROUP
    grouped = model.log_scores(symbols, rows, near, far)
    assert np.exp(grouped).sum() == pytest.approx(np.exp(whole).sum(), rel=1e-4)
    assert np.abs(grouped - whole).max() < 0.05


def test_url_rules_decide_and_others_get_a_verdict(spark):
    made = [("https://a.example.org/en/1x?q", "example.org/en/1"), ("HTTP://EXAMPLE.ORG/es/", "example.org/es/"), ("x://b.org/y#z", "org/"),
            ("x://b.org", None), ("http://n.com/de/5", "com/de/"), ("http://n.com/fr/5", "com/fr/"), ("http://n.com/en/5", None),
            (None, None), ("", None), ("no scheme.org/", None), ("http://neworg/", None), ("http://x.net/é/" + "a" * 5000, None)]
    pages = spark.createDataFrame([(i, u, "s") for i, (u, _) in enumerate(made)], "page_id long, url string, score string")
    rows = urls.judged(pages).orderBy("page_id").collect()
    assert [r.rule for r in rows] == [rule for _, rule in made]
    assert [r.verdict for r in rows if r.rule] == ["block", "block", "allow", "block", "allow"]
    assert {r.verdict for r in rows} == {"allow", "block"} and (rows[0].host, rows[0].path) == ("a.example.org", "/en/1x")
    assert (rows[1].host, rows[7].host, rows[8].path) == ("example.org", "", "")
    assert urls.judged(pages.limit(0)).count() == 0


def test_query_and_fragment_count_for_urls_without_a_rule(spark):
    made = [f"http://{host}/a{i % 3}{mark}{word}={i}" for i in range(40) for mark in "?#"
            for host, word in (("x.org", "lesson"), ("n.com/de", "casino"))]
    asked = ["http://y.net/a?lesson=7", "http://y.net/a?casino=7", "http://y.net/a#lesson=7", "http://y.net/a#casino=7", "HTTP://Y.net/a?casino=7"]
    pages = spark.createDataFrame([(u,) for u in made + asked], "url string")
    rows = {r.url: r for r in urls.judged(pages).collect()}
    assert rows[asked[0]].score > rows[asked[1]].score and rows[asked[2]].score > rows[asked[3]].score
    assert rows[asked[1]].score == rows[asked[4]].score and {(rows[u].host, rows[u].path) for u in asked} == {("y.net", "/a")}


PAGE = """<html><head><title>t</title><script>if (a<b) "</p>"</script></head><body><header><a href=/>Site</a></header>
<nav><ul><li><a>one</a></li></ul></nav><article><h1>A &amp; B</h1><p>The first <b>bo</b>ld   words of the text are here.<p>Ok.</p>
<div class="ad">Buy the best of the best things for you and me</div></article><aside>More of the same and of other things</aside>
<section id="comments"><p>I think that this is the best of all.</p></section><footer>&copy; me</footer>"""


def test_main_text(spark):
    want = "A & B\nThe first bold words of the text are here.\nOk."
    pages = spark.createDataFrame([(1, PAGE, 1), (2, None, 1), (3, "", 1), (4, "<p>x", 1), (5, "<" * 9999, 1)], "page_id long, html string, text int")
    assert {r.page_id: r.text for r in with_main_text(pages).collect()} == {1: want, 2: "", 3: "", 4: "x", 5: "<" * 9999}
    assert main_text("<div><p>The rest of it is in the text below.</p><ul><li>one</li></ul></div>") == "The rest of it is in the text below.\none"


def test_wrappers_around_the_article_do_not_hide_it():
    story = "The river is long and the town is on it, as it was in the days of old. " * 3
    text = story.strip()
    notice = "<div class=cookie>We use cookies to make the site better for you.</div>"
    comments = f"<div id=comments><article><p>I was in the town. {story * 5}</p></article></div>"
    assert main_text(f'{notice}<div class="content with-sidebar"><article><p>{story}</article></div>{comments}') == text
    assert main_text('<div class="with-sidebar"><main><p>Short.</p></main></div><footer>me</footer>') == "Short."
    page = f"<nav><a>one</a></nav><h1>Title</h1><p>{story}</p>{notice}{comments}<footer>All of it is by the town.</footer>"
    assert main_text(f"<body><form id=aspnetForm>{page}</form>") == f"Title\n{text}"
    assert main_text(f'<div class="post comments-open"><p>{story}</p></div>') == text
    assert main_text("<form><nav><a>one</a></nav><p>" + "河流很长，小镇就在河边。" * 9 + "</p></form>").startswith("河流")
    assert main_text("<form><table><td>one<td>two</table></form>") == "one\ntwo"
    # Parts that only hold other articles, and hidden ones, stay out.
    assert main_text(f"<p>{story}</p><aside><article>The other story is in the town too.</article></aside>{comments}") == text
    assert main_text(f"<div hidden><article>{story}</article></div>") == ""

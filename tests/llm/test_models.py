"""Classifiers on held-out texts, page extraction and vector search on small made-up rows."""

import random

import numpy as np
import pyspark.sql.functions as F
import pytest

from pollumetry.llm import extract, language, topk, toxicity

SYLLABLES = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "eit", "ber"], "cc": ["eau", "oui", "tre", "que"]}


def made_up(lang, rng, words=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def test_languages_of_held_out_texts(documents):
    rng = random.Random(7)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(300)]
    docs = documents([made_up(lang, rng) for lang in langs], lang=langs)
    model = language.fit_languages(docs.where("doc_id < 200"))
    odd = documents([None, "", "12 !", "漢字仮名交じり文"], lang_pred=["x"] * 4)
    found = language.identify_languages(docs.where("doc_id >= 200"), model).collect()
    assert np.mean([row.lang_pred == row.lang for row in found]) > 0.98 and not any(row.rejected for row in found)
    rows = language.identify_languages(odd, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows[:3]] == ["und"] * 3 and [row.rejected for row in rows] == [False, False, False, True]
    nothing = language.fit_languages(documents([], lang=[]))
    assert language.identify_languages(docs.limit(1), nothing).first().lang_pred == "und"


def test_toxicity_of_held_out_texts(spark, documents):
    rng = random.Random(8)
    toxic = [i % 4 == 0 for i in range(600)]
    # The insults are made up for the test: one stem with changing endings.
    texts = [made_up("aa", rng, 40) + (" grumf" + rng.choice("aeiou") * 2 if bad else "") + " " + made_up("aa", rng, 20) for bad in toxic]
    docs = documents(texts, score=["x"] * len(texts))
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)] + [(9999, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels.where("doc_id < 400"))
    found = {row.doc_id: row for row in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([found[i].toxic == toxic[i] for i in range(400, 600)]) > 0.97
    empty = toxicity.score_toxicity(documents([None, ""]), toxicity.fit_toxicity(docs, labels.limit(0))).collect()
    assert [0 <= row.score < 0.3 for row in empty] == [True, True]


PAGE = """<html><head><title>Not this</title><style>p{}</style><script>var a="</p><p>no</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu entry</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A  title</h1><p>First &amp; long paragraph with enough words to make the text length surge over the limit of a window of lines.
<p><b>Second</b> one<br>goes on.</p><div class="ad">Buy now</div><p>Last &lt;b&gt;.</p></article>
<section id="comments"><p>A reader's comment that is long enough to pass for text, and then goes on to be even longer than that, on and on.</p></section>
<form>Name</form><footer>&copy; Someone</footer></body></html>"""


@pytest.mark.parametrize(
    "page, text",
    [
        (PAGE, "A title\nFirst & long paragraph with enough words to make the text length surge over the limit of a window of lines.\nSecond one goes on.\nLast <b>."),
        (None, ""), ("", ""), ("<nav>only a menu</nav>", ""), ("plain text", "plain text"), ("<nav>left open<article><p>Hi</p></article>", "Hi"), ("1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
    ],
)
def test_main_text(page, text):
    assert extract.main_text(page) == text


LONG = "A paragraph with enough words to make the text length surge over the limit of a window of lines, and with some more words after them."


@pytest.mark.parametrize("part", ["<aside>Note</aside>", "<form>Name</form>", '<div class="ad">Buy</div>' * 3, "<nav>Contents</nav>"])
def test_short_lines_beside_a_removed_part_stay(part):
    page = f"<body><div><h1>Title</h1>{part}<p>{LONG}</p>{part}<p>The end.</p></div><nav>Menu</nav><div>Elsewhere</div></body>"
    assert extract.main_text(page) == f"Title\n{LONG}\nThe end."


@pytest.mark.parametrize(
    "opening", ['<div class="content has-sidebar">', '<div id="page" class="no-sidebar">', '<div class="sidebar">', '<form id="search">', '<div class="ad"><div class="widget">']
)
def test_the_element_around_the_article_stays(opening):
    page = f'<body><div class="sidebar">Aside</div>{opening}<div class="post-header"><h1>Title</h1></div><p>{LONG}</p><div class="ad-slot">Buy</div></div></form></body>'
    assert extract.main_text(page) == f"Title\n{LONG}"


MENU = "".join(f'<div><a href="/{i}">Part {i}</a></div>' for i in range(5))


@pytest.mark.parametrize("menu", [MENU, f"<ul>{MENU}</ul>", '<div><a href="/">Home</a> | <a href="/n">News</a> | <a href="/c">Contact</a></div>'])
def test_menus_and_footers_without_telling_tags(menu):
    page = f'<body><div>{menu}</div><div><h1>Title</h1><p>{LONG}</p><p><a href="/s">The study</a></p><p>The end.</p></div><div>{menu}</div><div>© 2024 Example</div></body>'
    assert extract.main_text(page) == f"Title\n{LONG}\nThe study\nThe end."


def test_links_within_an_article_element_stay():
    page = f"<body>{MENU}<article><p>{LONG}</p>{MENU}<p>© signs stay.</p></article></body>"
    assert extract.main_text(page) == "\n".join([LONG, *(f"Part {i}" for i in range(5)), "© signs stay."])


def test_short_pages_keep_all_their_text():
    page = "<body><h1>Notice of closure</h1><nav><a>Home</a></nav><p>Closed today.</p></body>"
    assert extract.main_text(page) == "Notice of closure\nClosed today."


def test_page_texts_keep_other_columns(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, "<p>x", None)], "page_id long, html string, text string")
    assert [tuple(row) for row in extract.page_texts(pages).orderBy("page_id").collect()] == [(1, ""), (2, "x")]


def test_top_matches_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 7)
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 90)
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(400, 12)) * rng.choice([0.1, 1, 5], size=(400, 1))
    vectors[50:90] = vectors[40]
    odd = [(1000, None), (1100, [None] * 12), (1200, [float("nan")] * 12), (1300, [float("inf")] * 12), (1400, [1.0, 2.0]), (1500, [])]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + odd
    found = topk.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 10).collect()
    whole = np.floor(vectors * 1024).astype(np.int64)
    expected = []
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:10]
        expected += [(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
    assert topk.top_matches(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).collect() == []

"""Language, quality and main-text models on small rows made up for the tests."""

import time

import numpy as np
import pytest

from clickpulse.llm import html_text, language, quality
from clickpulse.llm.html_examples import labelled_pages

ENGLISH = "the weather was fine and we walked along the river until evening"
GERMAN = "das wetter war schön und wir gingen bis zum abend am fluss entlang"


def rows_of_languages(n=120):
    rows = []
    for i in range(n):
        lang, words = (("en", ENGLISH), ("de", GERMAN))[i % 2]
        words = words.split()
        rows.append((i, " ".join(words[(i + k) % len(words)] for k in range(8)), lang, "kept"))
    return rows


def test_language_held_out_and_odd_rows(spark):
    rows = rows_of_languages() + [(900, None, "en", "x"), (901, "", None, "x"), (902, "123 ...", "de", "x"), (None, "das wetter", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    found = language.predict_languages(docs.select("doc_id", "text"), language.language_model(docs)).toPandas()
    by_id = found.set_index("doc_id")
    for doc_id in (900, 901, 902):
        assert by_id.loc[doc_id, "lang_pred"] == "und" and by_id.loc[doc_id, "score"] == 0
    truth = {r[0]: r[2] for r in rows_of_languages()}
    right = [by_id.loc[i, "lang_pred"] == lang for i, lang in truth.items()]
    assert np.mean(right) > 0.97 and found["score"].between(0, 1).all() and len(found) == len(rows)
    # A column that is named like an added one stays as it was.
    kept = language.in_known_language(docs)
    assert kept.columns == docs.columns and kept.where("score = 'kept'").count() == 120 and kept.where("doc_id = 900").count() == 0


def test_language_without_labels_or_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.in_known_language(docs).count() == 0
    model = language.fit([], [])
    assert model.predict(["abc"])[0] == ["und"]


def test_quality_separates_and_handles_odd_rows(spark):
    good = [(i, f"{ENGLISH}.\nThen, {ENGLISH}.", 1) for i in range(60)]
    # Deliberately spoilt text.
    bad = [(100 + i, " ".join(w.upper() + "!!$$" for w in ENGLISH.split()) + "\n$$$ ###", 0) for i in range(60)]
    odd = [(500, None, None), (501, "", None), (502, "\n\n\n", None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in good + bad + odd], "doc_id long, text string, predicted string")
    labels = spark.createDataFrame([(i, q) for i, _, q in good + bad], "doc_id long, quality int")
    found = quality.score_quality(docs.select("doc_id", "text"), quality.quality_model(docs, labels)).toPandas().set_index("doc_id")
    assert (found.loc[[i for i, *_ in good], "predicted"] == 1).all() and (found.loc[[i for i, *_ in bad], "predicted"] == 0).all()
    assert found["score"].between(0, 1).all() and found.loc[500, "score"] == found.loc[501, "score"]
    kept = quality.of_good_quality(docs, labels)
    assert kept.columns == docs.columns and set(range(60)) <= {r.doc_id for r in kept.collect()}


def test_line_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    score, between = rng.normal(size=5), rng.normal(size=(2, 2))
    offsets = np.array([0, 4, 5])
    got, expected = quality.marginals(score, offsets, between)
    total, good, pairs = 0.0, np.zeros(4), np.zeros((2, 2))
    for number in range(16):
        state = [number >> i & 1 for i in range(4)]
        weight = np.exp(sum(s * x for s, x in zip(state, score[:4])) + sum(between[a, b] for a, b in zip(state, state[1:])))
        total += weight
        good += weight * np.array(state)
        for a, b in zip(state, state[1:]):
            pairs[a, b] += weight
    assert np.allclose(got[:4], good / total) and np.allclose(expected, pairs / total)
    assert np.isclose(got[4], 1 / (1 + np.exp(-score[4])))


def test_tree_beliefs_equal_enumeration():
    rng = np.random.default_rng(2)
    parent, own, pair = [-1, 0, 0, 1, 1], rng.normal(size=5), rng.normal(size=(2, 2))
    odds, _ = html_text.beliefs(parent, own.tolist(), pair.tolist())
    total, inside = 0.0, np.zeros(5)
    for number in range(32):
        state = np.array([number >> i & 1 for i in range(5)])
        weight = np.exp(state @ own + sum(pair[state[parent[i]], state[i]] for i in range(1, 5)))
        total += weight
        inside += weight * state
    assert np.allclose(1 / (1 + np.exp(-np.array(odds))), inside / total)


def test_main_text_of_unseen_pages():
    model = html_text.default_model()
    blocks = right = 0
    for page in labelled_pages(60, seed=41):
        tree = html_text.parse(page)
        kept = set(model.main_text(page).split("\n"))
        blocks += len(tree.blocks)
        right += sum((text in kept) == tree.main[at] for at, text in tree.blocks)
    assert right / blocks > 0.95


PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="ad">Buy now.</div>
<article><h1>A &amp; B</h1><p><b>One  two
three<br><p>Caf&eacute; &#8212; 5 &lt; 6.</p><script>x()</script></article>
<div class="comments"><p>Nice article, thanks.</p></div><footer>&copy; site</footer>"""


# Layouts that no training page has; the second of each pair is the article.
LAYOUTS = [
    (
        """<body><div id=page><div id=masthead><a href=/>The Gazette</a></div><div class="post hentry"><h2 class=entry-title>Bees return</h2>
        <div class=entry><p>Hives were full again this spring, said the keepers of the valley.</p><h3>Why now</h3>
        <p>Rain came early and the clover flowered for longer than it did last year.</p></div>
        <section class=comments><h4>Two replies</h4><p>What a lovely story, I saw them too.</p><p>So did I, by the mill.</p></section></div>
        <div id=sidebar><h3>Archive</h3><ul><li><a href=a>May</a></li><li><a href=b>June</a></li></ul></div></div>""",
        "Bees return\nHives were full again this spring, said the keepers of the valley.\nWhy now\n"
        "Rain came early and the clover flowered for longer than it did last year.",
    ),
    (
        """<body><header><nav><a href=/>Docs</a> <a href=/b>Blog</a></nav></header><div class=layout><nav class=toc><ol><li><a href=#a>Install</a></li></ol></nav>
        <main role=main><article class=markdown><h1>Install</h1><p>Unpack the archive and run the installer from a shell.</p>
        <pre>tar xf tool.tar</pre><ul><li>Needs a recent system.</li><li>Needs about a gigabyte of disk.</li></ul></article></main></div>
        <footer><p>Made by volunteers, with thanks to all who sent patches.</p></footer>""",
        "Install\nUnpack the archive and run the installer from a shell.\ntar xf tool.tar\nNeeds a recent system.\nNeeds about a gigabyte of disk.",
    ),
]


@pytest.mark.parametrize("html, text", LAYOUTS)
def test_main_text_of_other_layouts(html, text):
    assert html_text.default_model().main_text(html) == text


ARTICLE = "<article><h1>Tides</h1><p>The sea rises twice a day along the whole coast.</p>{}</article>"
TIDES = "Tides\nThe sea rises twice a day along the whole coast."


@pytest.mark.parametrize(
    "html, text",
    [
        (f"<head><title>T</title><meta charset=utf-8>{ARTICLE.format('')}", TIDES),
        (ARTICLE.format("<div><button>Share</div><p>Boats wait for it in the harbour.</p>"), f"{TIDES}\nBoats wait for it in the harbour."),
        (ARTICLE.format("<p>Its height is <math><mi>h</mi></math> metres at most.</p>"), f"{TIDES}\nIts height is h metres at most."),
        (ARTICLE.format("<section class=comments><p>I have seen it, it is true.</p></section>"), TIDES),
        (ARTICLE.format("<select><option>One<option>Two</select><p>It falls again.</p>"), f"{TIDES}\nIt falls again."),
    ],
)
def test_main_text_of_untidy_pages(html, text):
    assert html_text.default_model().main_text(html) == text


def test_deeply_nested_page_takes_linear_time():
    start = time.process_time()
    assert len(html_text.parse("<div>" * 20_000 + "x" + "</div>" * 20_000).parent) == 20_001
    assert time.process_time() - start < 2


@pytest.mark.parametrize("html, text", [(PAGE, "A & B\nOne two three\nCafé — 5 < 6."), (None, ""), ("", ""), ("<nav>a</nav>", "")])
def test_main_text_cases(spark, html, text):
    pages = spark.createDataFrame([(1, "u", html, "x")] * 2, "page_id long, url string, html string, text string")
    found = html_text.extract_main_text(pages).collect()
    assert [(r.page_id, r.url, r.text, r.n_chars) for r in found] == [(1, "u", text, len(text))] * 2

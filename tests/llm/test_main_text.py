"""Tests for main text extraction. The pages defined here, including names and reader comments, are synthetic."""

from __future__ import annotations

import html
import random
import re
import time
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.samples import SAMPLE_PROSE, index_by_id, read_fixture_rows, table
from tillguard.llm import main_text, queries
from tillguard.llm.crf import LabelledSequence, LinearChainCRF, NegativeLogLikelihood
from tillguard.llm.html_blocks import parse_page
from tillguard.llm.page_layouts import labelled_page

ARTICLE_HTML = f"""<h1>The last ferry</h1><p>{SAMPLE_PROSE}</p><h2>Winter timetable</h2><p>From November it runs
    <a href="/t">twice a day</a> &amp; not at all in fog.</p>
    <ul><li>Morning: 7</li><li>Evening: 5</li></ul><p>Go.</p>"""
ARTICLE_TEXT = "\n".join(
    ["The last ferry", " ".join(SAMPLE_PROSE.split()), "Winter timetable"]
    + [
        "From November it runs twice a day & not at all in fog.",
        "Morning: 7",
        "Evening: 5",
        "Go.",
    ]
)
NAV_LINKS = '<ul><li><a href="/">Home</a><li><a href="/news">Local news</a><li><a href="/sea">At sea</a></ul>'
COMMENT_TEXT = "I took this boat every summer as a child, and I can still remember the smell of the diesel and the apples."
SELF_LINK = r'\1<a href="#here">\2</a>'
LAYOUTS = {
    "semantic": f"""<header><h1>Bay Times</h1><nav>{NAV_LINKS}</nav></header><div id="cookie-banner"><p>{COMMENT_TEXT}</p></div>
        <main><article>{ARTICLE_HTML}</article><section id="comments"><h2>Readers</h2><article><p>{COMMENT_TEXT}</p></article>
        </section></main><aside><h3>About</h3><p>{COMMENT_TEXT}</p></aside><footer><p>Printed by the bay.</p></footer>""",
    "classes": f"""<div id="page" class="has-sidebar"><div class="topNav">{NAV_LINKS}</div><div class="post tag-cookies">
        {ARTICLE_HTML}<div class="share-tools">Tell your friends</div></div><div class="comment-list"><div class="content">
        <p>{COMMENT_TEXT * 4}</p></div></div><div class="site-footer">Printed by the bay.</div></div>""",
    "anonymous": f"""<div>{NAV_LINKS}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{NAV_LINKS}</div></div>
        <div>&copy; Bay Times</div>""",
    "table": f"""<table><tr><td colspan=2><a href="/">Home</a> | <a href="/n">News</a><tr><td>{NAV_LINKS}<td>{ARTICLE_HTML}
        <tr><td colspan=2>&copy; Bay Times</table>""",
    "insets": f"""<article>{ARTICLE_HTML.replace("<h2>", f'<div class="ad-slot">{COMMENT_TEXT}</div><h2>')}
        <form><p>Get our letter.</p><input></form><div class="comments"><p>{COMMENT_TEXT}</p></div></article>""",
    "form around all": f'<form id="form1"><nav>{NAV_LINKS}</nav><div>{ARTICLE_HTML}</div><footer>By the bay.</footer></form>',
    "teasers": f"""<div id="content">{ARTICLE_HTML}</div><div><article><h3><a href="/1">Bridge closed</a></h3>
        <p>Drivers face a long detour.</p></article></div>""",
    "linked headings": f"""<nav>{NAV_LINKS}</nav><div>{re.sub("(<h[12]>)([^<]*)", SELF_LINK, ARTICLE_HTML)}</div>""",
    "paragraphs in lists": f"<nav>{NAV_LINKS}</nav><main>{ARTICLE_HTML.replace('<li>', '<li><p>')}</main>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark, small_data) -> LinearChainCRF:
    return main_text.train_extractor(
        main_text.bootstrap_training_pages(
            queries.read_table(spark, small_data, "pages")
        )
    )


def extract_article_text(page: str) -> str:
    paragraphs = page[page.index("<article>") : page.index("</article>")].split("<p>")
    lines = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", paragraph)).split())
        for paragraph in paragraphs
    )
    return "\n".join(filter(None, lines))


def test_query_extracts_article_from_each_fixture_page(spark, medium_data):
    articles = {
        page["page_id"]: (page["url"], extract_article_text(page["html"]))
        for page in read_fixture_rows(medium_data, "pages")
    }
    actual = {
        page_id: tuple(row.values())[1:]
        for page_id, row in index_by_id(
            queries.extract_page_texts(spark, medium_data)
        ).items()
    }
    assert actual == {
        page_id: (url, text, len(text)) for page_id, (url, text) in articles.items()
    }


def test_extracts_articles_from_unseen_fixture_pages(model, data_root):
    pages = [
        page["html"] for page in read_fixture_rows(str(data_root / "sf0.1"), "pages")
    ]
    assert [
        page
        for page in pages
        if main_text.extract_page_text(page, model) != extract_article_text(page)
    ] == []


def test_precision_and_recall_on_unseen_synthetic_pages(model):
    n_correct = n_predicted = n_expected = 0
    for page, text in map(labelled_page, range(10_000, 10_400)):
        predicted = set(main_text.extract_page_text(page, model).split("\n"))
        expected = set(text.split("\n"))
        n_correct = n_correct + len(predicted & expected)
        n_predicted = n_predicted + len(predicted)
        n_expected = n_expected + len(expected)
    assert n_correct / n_predicted > 0.97 and n_correct / n_expected > 0.97


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_hand_written_layouts(model, layout):
    assert main_text.extract_page_text(LAYOUTS[layout], model) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<P>one<p>t<b>w</b>o<BR>three</P>four", ["one", "two three", "four"]),
        (
            "<title>x</title><script>a = '</p><p>no'</script><style>p{}</style><!-- <p>no --><p>yes",
            ["yes"],
        ),
        (
            "<p title='a > b'>1 < 2 &lt;b&gt; &#x1F9ED;&eacute;&nbsp; &bogus;",
            ["1 < 2 <b> \U0001f9edé &bogus;"],
        ),
        (
            "<div hidden><p>no</div><p style='display: none'>no<p>a<span hidden>no</span>b<svg/>c",
            ["abc"],
        ),
        (
            "<p>a<button>no</button><svg><text>no</text></svg><template><p>no</p></template></p></div></i>b",
            ["a", "b"],
        ),
        (
            "<b><p>one</b> two</p><ul><li>a<ul><li>b</ul><li>c</ul>",
            ["one two", "a", "b", "c"],
        ),
        ("<p>cut <a href='x", ["cut"]),
        ("<p>kept<script>never closed <p>no", ["kept"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=range(9),
)
def test_parser_handles_malformed_and_hidden_markup(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


@pytest.mark.parametrize(
    "unit", ["<div>x", "<b><i>x</p>", "<", "<a b='", "<li><span>x</u>", "&", "<!"]
)
def test_deeply_nested_or_malformed_pages_take_linear_time(model, unit):
    start_time = time.process_time()
    main_text.extract_page_text(unit * 20_000, model)
    assert time.process_time() - start_time < 10


def test_reloaded_model_handles_pages_with_and_without_main_text(
    spark, tmp_path, model
):
    main_text.save_extractor(spark, model, str(tmp_path))
    pages = table(
        spark,
        list(enumerate([None, "", f"<nav>{NAV_LINKS}</nav>", ARTICLE_HTML])),
        "page_id long, html string",
    )
    actual = index_by_id(
        main_text.extract_main_text(
            pages, main_text.load_extractor(spark, str(tmp_path))
        )
    )
    assert [row["text"] for _, row in sorted(actual.items())] == [
        "",
        "",
        "",
        ARTICLE_TEXT,
    ]


@pytest.mark.parametrize("seed", range(5))
def test_crf_decoding_likelihood_and_gradient_match_brute_force(seed):
    rng = random.Random(seed)
    sequence = LabelledSequence(
        [rng.sample("abcd", 2) for _ in range(7)],
        rng.choices([0, 1], k=7),
        rng.choices([0, 1], k=7),
    )
    nll = NegativeLogLikelihood([sequence], n_kinds=2)
    parameters = np.random.default_rng(seed).normal(size=nll.size)
    weights, transitions = nll.split(parameters)
    model = LinearChainCRF(dict(zip(nll.names, weights)), transitions.tolist())

    def score(labels) -> float:
        transition_score = sum(
            transitions[kind][pair]
            for kind, pair in zip(sequence.kinds[1:], pairwise(labels))
        )
        active_features = (
            name
            for names, label in zip(sequence.features, labels)
            if label
            for name in names
        )
        return transition_score + sum(map(model.weights.get, active_features))

    labellings = list(product([0, 1], repeat=7))
    loss, gradient = nll.loss(parameters)
    numerical_gradient = [
        (nll.loss(parameters + step)[0] - loss) / 1e-6
        for step in np.eye(nll.size) * 1e-6
    ]
    assert tuple(model.decode(sequence.features, sequence.kinds)) == max(
        labellings, key=score
    )
    assert loss == pytest.approx(
        np.logaddexp.reduce(list(map(score, labellings))) - score(sequence.labels)
    )
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)

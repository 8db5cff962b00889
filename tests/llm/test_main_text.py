"""Test main-text extraction. All pages defined here are synthetic."""

import re
from html import unescape
from itertools import combinations_with_replacement

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ordercast.llm import jobs
from ordercast.llm.main_text import Extractor, find_max_subarray
from ordercast.llm.tables import read_pages
from tests.llm.support import run_sql, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, collect_sorted_rows

ARTICLE_HTML = (
    "<h1>The  title</h1><p>One <b>bo</b>ld word, a <a href='/x?a>b'>link</a> &amp; more&#33; "
    "The story then goes on for a good while longer.<script>document.write('</p><p>no')</script>"
    '<div class="inline-ad"><p>Buy this</p><p>and that</p></div>'
    "<p>Second\n paragraph<br>with &lt;tags&gt; and 1 < 2<!-- <p>no</p> -->, and so it ends.<p>End."
)
EXPECTED_TEXT = (
    "The title One bold word, a link & more! The story then goes on for a good while longer. "
    "Second paragraph with <tags> and 1 < 2, and so it ends. End."
)
COMMENTS_HTML = "<p>" + "A reader has a great deal to say about all this. " * 20
MENU_HTML = "<ul>" + "<li><a href=/>Home page</a></li>" * 8 + "</ul>"
LAYOUTS = [
    f"<header>Site</header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{COMMENTS_HTML}</aside>",
    f"<div id=cookie-notice>{COMMENTS_HTML}</div>"
    f"<main>{ARTICLE_HTML}<section id=comments>{COMMENTS_HTML}</section></main>",
    f"<body class=has-sidebar><form><div>{MENU_HTML}</div><ARTICLE>{ARTICLE_HTML}</ARTICLE>Send us mail</form>",
    f"<main><article>{ARTICLE_HTML}</article>"
    f"<div class=comments><article>{COMMENTS_HTML}</article></div></main>",
    f"<title>Site</title><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>All rights</div>",
    f"<nav>{MENU_HTML}<article>{ARTICLE_HTML}<footer>Unclosed",
]


@pytest.fixture(scope="module")
def fitted(spark, sample_dir):
    return Extractor.fit(read_pages(spark, sample_dir))


@given(st.lists(st.integers(-5, 5)))
def test_max_subarray_matches_brute_force(scores):
    spans = combinations_with_replacement(range(len(scores) + 1), 2)
    assert sum(scores[find_max_subarray(scores)]) == max(
        sum(scores[start:stop]) for start, stop in spans
    )


@pytest.mark.parametrize("html", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_unseen_layouts(fitted, html):
    assert fitted.text_of(html) == EXPECTED_TEXT
    assert Extractor().text_of(html) == EXPECTED_TEXT


@pytest.mark.parametrize("element", ["main", "div"])
def test_teaser_in_article_tag_does_not_replace_main_text(spark, fitted, element):
    html = f"<{element}>{ARTICLE_HTML}</{element}>{MENU_HTML}<article class=card><p>Read this next</article>"
    fitted_on_teasers = Extractor.fit(make_df(spark, "html STRING", [(html,)] * 200))
    assert fitted.text_of(html) == Extractor().text_of(html) == EXPECTED_TEXT
    assert fitted_on_teasers.text_of(html) == EXPECTED_TEXT


@pytest.mark.parametrize("start", ["<article>", "<main>", "<main>\n<article>"])
def test_keeps_headline_immediately_before_article(fitted, start):
    html = f"<div>{MENU_HTML}</div><h1>Flood</h1>\n{start}{ARTICLE_HTML}"
    assert fitted.text_of(html) == Extractor().text_of(html) == f"Flood {EXPECTED_TEXT}"


def test_words_score_positive_and_tags_negative(fitted):
    assert all(
        (fitted.weight(feature) > 0) == ("word" in feature) for feature in fitted.counts
    )
    assert fitted.weight("<p>") > -0.1 > -3 > fitted.weight("furniture")


def test_fitting_on_labelled_pages_removes_boilerplate_from_unlabelled_pages(spark):
    body = "<p>" + "word " * 30
    promo = "<center>Visit our shop</center>"
    labelled_df = make_df(
        spark, "html STRING", [(f"<article>{body}</article>{promo}",)] * 200
    )
    assert Extractor().text_of(body + promo).endswith("shop")
    assert Extractor.fit(labelled_df).text_of(body + promo) == " ".join(["word"] * 30)


def test_custom_tags_keep_feature_cardinality_bounded(spark):
    tags = "".join(f"<x-{i}>" for i in range(20_000))
    counts = Extractor.fit(
        make_df(spark, "html STRING", [(f"<article>one{tags}two",)])
    ).counts
    assert counts["<custom>"] == (20_000, 20_000) and len(counts) < 10


def test_handles_edge_case_pages(spark, fitted):
    long_html = "<p>some words" * 100_000
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>Only a menu</nav>", ""),
        ("Just text", "Just text"),
        ("Just text", "Just text"),
        ("a<script>never closed", "a"),
        ("b<!-- never closed", "b"),
        ("<a x='" * 50_000, ""),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, "deep"),
        (f"<article>{long_html}", " ".join(["some words"] * 100_000)),
    ]
    pages = with_conflicting_columns(
        make_df(spark, "html STRING, wanted STRING", cases)
    )
    extracted_df = fitted.extract(pages.selectExpr("*", "0 AS text"))
    assert_rows_equal(
        extracted_df.select("text", "wanted"), [(text, text) for _, text in cases]
    )


def test_job_extracts_exact_article_text(spark, sample_dir, fitted):
    expected, untagged_matches = [], 0
    for page_id, url, html in collect_sorted_rows(run_sql(sample_dir, "FROM pages")):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
        untagged_matches += fitted.text_of(html.replace("article>", "div>")) == text
    assert_rows_equal(jobs.page_texts(spark, sample_dir), expected)
    assert untagged_matches == len(expected)

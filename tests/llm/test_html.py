"""Tests for HTML main-text extraction. All pages, user comments and broken markup are synthetic."""

import html
import itertools
import random
import re
from dataclasses import replace

import pytest

from farelake.llm.html.extraction import (
    PRIOR_WEIGHTS,
    ContentModel,
    default_model,
    extract_main_text,
)
from farelake.llm.html.min_cut import solve_min_cut
from farelake.llm.queries import page_texts
from tests.builders import make_dataframe
from tests.comparison import count_row_occurrences
from tests.llm.corpus import collect_by_id, prose, with_conflicting_columns

FIRST, SECOND, OTHER = (" ".join(prose(seed, 60).split()) for seed in range(3))
MENU = "<ul>" + "<li><a href='/x'>Home page</a>" * 5 + "</ul>"
BOILERPLATE = [
    f"<nav>{MENU}</nav>",
    f"<header><p>{OTHER}</p></header>",
    f"<footer><p>{OTHER}</p></footer>",
    f"<aside><article><p>{OTHER}</p></article></aside>",
    f'<div class="cookie-notice">{OTHER}</div>',
    f'<div id="rightSidebar"><p>{OTHER}</p></div>',
    f'<span class="ad">{OTHER}</span>',
    f'<section class="comments"><article class="comment-content"><p>{OTHER}</article></section>',
    f"<form><label>Your name</label><p>{OTHER}</p><textarea>x</textarea><button>Go</button></form>",
    f'<script>var end = "</p>{OTHER}";</script><style>p {{}}</style><!-- <p>{OTHER}</p> -->',
    f'<p hidden>{OTHER}</p><div style="display: none">{OTHER}</div>',
]


def test_min_cut_finds_minimum_cost_labelling():
    rng = random.Random(1)
    for _ in range(300):
        n_nodes = rng.randint(2, 8)
        unary_scores = [rng.randint(-6, 6) for _ in range(n_nodes)]
        edges = [
            (*rng.sample(range(n_nodes), 2), rng.randrange(5))
            for _ in range(n_nodes + 2)
        ]
        costs = {
            labels: sum(weight for a, b, weight in edges if labels[a] != labels[b])
            - sum(itertools.compress(unary_scores, labels))
            for labels in itertools.product([False, True], repeat=n_nodes)
        }
        assert tuple(solve_min_cut(unary_scores, edges)) == min(
            costs, key=lambda x: (costs[x], sum(x))
        )


@pytest.mark.parametrize("junk", BOILERPLATE, ids=lambda markup: markup[:20])
@pytest.mark.parametrize("wrapper", ["article", "main", "div class='post'", "div"])
def test_removes_boilerplate_before_inside_and_after_article(wrapper, junk):
    body = f"<h1>Title</h1><p>{FIRST}</p>{junk}<p>{SECOND}</p><p>Yes"
    page = (
        f"<title>Site</title><body>{junk}<{wrapper}>{body}</{wrapper.split()[0]}>{junk}"
    )
    assert default_model().main_text(page) == f"Title {FIRST} {SECOND} Yes"


def test_uses_link_density_and_length_without_semantic_markup():
    page = f"<div>{MENU}</div><div><div>{FIRST}</div><div>{SECOND}</div></div><div>© Site</div>"
    assert default_model().main_text(page) == f"{FIRST} {SECOND}"


def test_extracts_main_element_inside_boilerplate_wrappers():
    page = f'<form><div class="page sidebar-left">{MENU}<main><p>{FIRST}</main></div></form>'
    assert default_model().main_text(page) == FIRST


def test_keeps_lists_tables_and_link_text_inside_article():
    body = f"<p>{FIRST}<ul><li>one<li>two</ul><table><tr><td>1<td>2</table><p>See <a>this page</a>."
    assert (
        default_model().main_text(f"<article>{body}")
        == f"{FIRST} one two 1 2 See this page."
    )


def test_removes_long_text_outside_short_article():
    page = f"<article><p>Short.</article><div><p>{OTHER}.</p><p>{SECOND}.</p></div>"
    assert default_model().main_text(page) == "Short."


def test_prefers_article_when_only_sidebar_has_headline():
    page = f"<div class=sidebar><h1>Site</h1><p>{OTHER}<p>{SECOND}</div><article><p>{FIRST}"
    assert default_model().main_text(page) == FIRST


def test_keeps_only_headline_from_article_header():
    page = f"<header><h1>Site</h1></header><article><header><h1>Title</h1>By Kim</header>{FIRST}"
    assert default_model().main_text(page) == f"Title {FIRST}"


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=a><p>{other}</div><div class=b>{story}</div><div class=c><p>{other}</div>",
        "<table><tr><td><p>{other}<td>{story}</table>",
        "<main><div>{story}</div><div><b>kim</b><p>{other}</div></main>",
        "<div><h1>Site</h1></div><div>{story}</div>",
        "<article>{story}</article><article><p>{other} {other} {other}</article>",
        "<article>{story}<section><article><p>{other} {other} {other}</article></section></article>",
        "<div>{story}</div><div><article><h3>More</h3><p>{other}</article></div>",
        "<article>{story}<h3>12 Comments</h3><h4>kim</h4><p>{other}</article>",
        "{story}<div><h2>Kommentare (3)</h2><p>{other}<p>{other}<p>{other}</div>",
        "<div class='page sidebar-right'><div>{story}</div><div class=sidebar>{other}</div></div>",
        "<article class='post comments-open'>{story}<div class=comments>{other}</div></article>",
    ],
)
def test_detects_article_from_layout_when_names_are_missing_or_misleading(layout):
    page = layout.format(
        story=f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>", other=OTHER
    )
    assert default_model().main_text(page) == f"Title {FIRST} {SECOND}"


@pytest.mark.parametrize(
    "layout",
    [
        "<section><h1>Title</h1><p>{0}<p>{1}</section><section><p>{2}</section>",
        "<div class=part><h1>Title</h1><p>{0}<p>{1}</div><div class=part><p>{2}</div>",
        "<div><div class=a><h1>Title</h1><p>{0}</div><div class=b><p>{1}<p>{2}</div></div>",
        "<article><div><h1>Title</h1><p>{0}<p>{1}</div><div><p>{2}</div></article>",
        "<article><h1>Title</h1><p>{0}<h2>Related</h2><p>Other news<h2>{1}</h2><p>{2}</article>",
        "<article><h1>Title</h1><p>{0}<h4>Advertisement</h4><p>Buy now!<p>{1}<p>{2}</article>",
    ],
)
def test_keeps_all_sections_of_multipart_article(layout):
    page = layout.format(FIRST, SECOND, OTHER)
    assert default_model().main_text(page) == f"Title {FIRST} {SECOND} {OTHER}"


def test_pairwise_weights_keep_block_with_negative_unary_score():
    page = f"<div><p>{FIRST}</p><div>ok</div><p>{SECOND}</p></div>"
    pairwise_model = ContentModel(
        dict.fromkeys(PRIOR_WEIGHTS, 0) | {"bias": -1, "paragraph": 5}
    )
    unary_model = replace(pairwise_model, adjacent_tie=0, container_tie=0)
    assert unary_model.main_text(page) == f"{FIRST} {SECOND}"
    assert pairwise_model.main_text(page) == f"{FIRST} ok {SECOND}"


def test_normalises_entities_whitespace_and_inline_markup():
    page = "<article><p> a&amp;b\n\t&lt;i&gt; un<b>brok</b>en<br>caf&eacute;&#x1F695; <p><i>x</p>y"
    assert default_model().main_text(page) == "a&b <i> unbroken café🚕 x y"


def test_malformed_markup_does_not_raise():
    rng = random.Random(2)
    fragments = [
        *"<>/&;\"'= x",
        "<p",
        "</",
        "<![",
        "<!--",
        "&#",
        "<li>",
        "<a>",
        "</a>",
        "<table>",
    ]
    for _ in range(3000):
        default_model().main_text("".join(rng.choices(fragments, k=20)))
    assert default_model().main_text("<article>&#" + "9" * 5000) == "\ufffd"


def test_training_adapts_classifier_to_site(spark):
    def make_labelled_page(seed: int) -> tuple[str, str]:
        return f"<article><h2>Also read {seed}</h2><p>{FIRST}</p></article>", FIRST

    training_df = make_dataframe(
        spark,
        "html string, text string",
        [*map(make_labelled_page, range(30)), (None, None)],
    )
    assert default_model().main_text(make_labelled_page(99)[0]) != FIRST
    assert (
        default_model().fitted(training_df).main_text(make_labelled_page(99)[0])
        == FIRST
    )


def test_handles_edge_case_pages(spark):
    expected_by_page = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav>": "",
        FIRST: FIRST,
        "<div>" * 20_000 + FIRST: FIRST,
        "<article>" + f"<p>{FIRST}" * 5000: " ".join([FIRST] * 5000),
    }
    pages_df = with_conflicting_columns(
        make_dataframe(
            spark, "html string, text int", [(page, 1) for page in expected_by_page] * 2
        )
    )
    assert count_row_occurrences(
        extract_main_text(pages_df), "html", "text"
    ) == dict.fromkeys(expected_by_page.items(), 2)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_page_texts_returns_article_of_each_sample_page(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_by_id(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), "html", "page_id"
    )
    expected = {page_id: extract_article_text(page) for page_id, page in pages.items()}
    assert collect_by_id(page_texts(spark, sample_dir), "text", "page_id") == expected

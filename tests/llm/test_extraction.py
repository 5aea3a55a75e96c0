"""Test article extraction on synthetic HTML pages."""

import html
import re

import pytest

from tablewright.llm import jobs
from tablewright.llm.dom import parse
from tablewright.llm.extraction import (
    extract_main_text,
    label_by_markup,
    train_content_model,
)
from tablewright.llm.layouts import generate_example_pages
from tests.llm.corpus import prose, read_sample_table
from tests.llm.pages import ANNOTATED_PAGES, get_labelled_page
from tests.support import bag

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
FIRST = prose(40, 1)
SECOND = prose(25, 2)
CHATTER = prose(120, 3)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'
ARTICLE_HTML = f"<h1>The title</h1><p>{FIRST}<p>Short.</p>"
PAGE_LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">Site</a></h1><nav>{MENU_HTML}</nav></header><main><article>
        {ARTICLE_HTML}<aside><p>{CHATTER}</aside><p>{SECOND}</p><footer>Filed under news</footer></article>
        <section id="comments"><h2>Replies</h2><article><p>{CHATTER}</p></article></section></main>
        <footer><p>{CHATTER}</p></footer>""",
    "named": f"""<div id=cookieBanner><p>{CHATTER}</p><button>Accept</button></div>
        <div class="layout has-sidebar"><div class="entry-content">{ARTICLE_HTML}
        <div class="ad-slot">{SECOND} now</div><p>{SECOND}</p></div>
        <div class="sidebar"><p>{CHATTER}</p></div>
        <div class="comment-list"><div>{CHATTER}</div></div>
        </div><form><p>Get our letter</p><input></form>""",
    "nameless": f"""<div class=x1>{MENU_HTML}</div><div class=x2>{ARTICLE_HTML}<p>{SECOND}</p></div>
        <div class=x3>&copy; Somebody <a href="/terms">Terms</a></div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<p>{SECOND}<tr><td>Made by somebody</table>",
}


@pytest.fixture(scope="module")
def model(frame):
    return train_content_model(label_by_markup(frame(PAGES_SCHEMA, (1, None, None))))


@pytest.fixture(scope="module")
def corpus_model(spark, data_dir):
    return train_content_model(
        label_by_markup(jobs.read_corpus(spark, data_dir, "pages"))
    )


def extract_text_blocks(model, page):
    return [text for text, _ in model.extract([parse(page)])[0]]


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_extracts_article_from_unseen_layouts(model, layout):
    assert extract_text_blocks(model, PAGE_LAYOUTS[layout]) == [
        "The title",
        FIRST,
        "Short.",
        SECOND,
    ]


@pytest.mark.parametrize("name", ANNOTATED_PAGES)
def test_extracts_exact_article_from_hand_labelled_pages(model, corpus_model, name):
    page, expected = get_labelled_page(name)
    assert (
        " ".join(extract_text_blocks(model, page))
        == " ".join(extract_text_blocks(corpus_model, page))
        == expected
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (f'<section id="discussion"><p>{CHATTER}</p></section>', [CHATTER]),
        (
            f'<section id="related-work"><h2>Others</h2><p>{CHATTER}</section>',
            ["Others", CHATTER],
        ),
        ('<h2 id="cookie-dough">Cookie dough</h2>', ["Cookie dough"]),
        (f'<section id="comments"><h2>Comments</h2><p>{CHATTER}</p></section>', []),
        (f'<section id="related"><h2>Related</h2>{MENU_HTML}</section>', []),
        ('<p>One <span class="ad"><span>Buy</span> this</span> two</p>', ["One two"]),
        ('<p>One <ins class="ad"><div>Buy this</div></ins></p>', ["One"]),
        ("<p>At <relative-time>noon</relative-time>, then</p>", ["At noon, then"]),
        (
            '<p>un<b class="x">bro<i id="y">ken</p><p>Next one</p>',
            ["unbroken", "Next one"],
        ),
        ("<script src=/js/>code()</script>", []),
        ('<script src="a.js"/>', []),
    ],
)
def test_distinguishes_article_content_from_boilerplate(corpus_model, markup, blocks):
    page = f"<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}{markup}<p>{SECOND}</p></article>"
    assert extract_text_blocks(corpus_model, page) == [
        "The title",
        FIRST,
        "Short.",
        *blocks,
        SECOND,
    ]


def test_labels_by_tags_only_and_skips_ambiguous_pages(frame):
    ambiguous_html = f'<article>{ARTICLE_HTML}<div id="discussion">Whose text is this?</div></article>'
    unambiguous_html = (
        f"<article>{ARTICLE_HTML}<aside class=ad>Not this</aside></article>"
    )
    labelled_df = label_by_markup(
        frame(PAGES_SCHEMA, (1, None, ambiguous_html), (2, None, unambiguous_html))
    )
    assert labelled_df.collect() == [(unambiguous_html, ["The title", FIRST, "Short."])]


def test_block_overlap_on_held_out_pages_meets_threshold(model):
    pairs = [
        (set(extract_text_blocks(model, page)), set(blocks))
        for page, blocks in generate_example_pages(200, seed=1)
    ]
    assert sum(len(a & b) for a, b in pairs) >= 0.95 * sum(len(a | b) for a, b in pairs)


def test_learns_site_specific_class_names_from_labelled_pages_only(frame):
    def make_labelled_page(seed):
        parts = [
            f"<div class=zig><p>{prose(9, seed)}</div>",
            f"<div class=zag><p>{prose(9, 100 + seed)}</div>",
        ]
        return "".join(parts[:: (-1) ** seed]), [prose(9, seed)]

    labelled_df = frame(
        "html STRING, blocks ARRAY<STRING>",
        *map(make_labelled_page, range(1, 21)),
        (None, None),
    )
    site_model = train_content_model(labelled_df, example_layouts=0)
    assert all(
        extract_text_blocks(site_model, page) == blocks
        for page, blocks in map(make_labelled_page, (50, 51))
    )


def test_parser_tolerates_malformed_html():
    page = parse(
        """<TITLE>A &amp; B</TITLE><script>x = "<p>no</p>"</script><!-- <p>no</p> --><svg/>
        <p title="a > b">un<b>broken</b>&nbsp; 1 < 2<br>&#233;&lt;i&gt;</div><style>p {}"""
    )
    assert (page.title, [n.text for n in page.nodes if n.text]) == (
        "A & B",
        ["unbroken 1 < 2 é<i>"],
    )


def test_handles_edge_case_pages(frame, model):
    paragraphs = [prose(30, n) for n in range(5_000)]
    expected_by_html = {
        None: "",
        "": "",
        "<p <": "",
        "<article><p>" + "<p>".join(paragraphs): " ".join(paragraphs),
        "<div>" * 3_000 + f"<article>{ARTICLE_HTML}": f"The title {FIRST} Short.",
    }
    pages_df = frame(
        PAGES_SCHEMA, *((None, None, page) for page in [*expected_by_html, ""])
    )
    result_df = extract_main_text(
        pages_df.selectExpr("*", "1 text", "2 blocks"), model
    ).select("text")
    assert bag(result_df) == bag(zip([*expected_by_html.values(), ""]))
    assert extract_main_text(frame(PAGES_SCHEMA), model).isEmpty()


def test_job_extracts_article_from_each_sample_page(spark, data_dir):
    def build_expected_row(row):
        markup = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())
        return row["page_id"], row["url"], text, len(text)

    assert bag(jobs.page_articles(spark, data_dir)) == bag(
        map(build_expected_row, read_sample_table(data_dir, "pages"))
    )

"""Tests for article extraction. The pages, including malformed ones, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df, sorted_rows
from tests.llm.corpus import collect_ordered_by_id, prose, with_conflicting_columns
from yardledger.llm import queries
from yardledger.llm.html_tokens import tokenize
from yardledger.llm.main_text import (
    extract_article_text,
    find_best_region,
    extract,
    fit_weights,
)

LINKS = "".join(f'<li><a href="/{n}">Link {n}</a></li>' for n in range(8))
NOISE = prose(60, 99)

# Each layout has one placeholder for the heading and two for paragraphs.
LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{{}}</header>{{}}"
        f'<div class="inlineAd"><p>{NOISE}</p></div>{{}}<footer>Tags</footer>'
        f"<article><p>{NOISE}</p></article></article></main><div><p>{NOISE}</p></div>"
    ),
    "classes": (
        f'<div id="cookie-notice"><p>{NOISE}</p></div><div class="page has-sidebar"><div>{{}}{{}}'
        f'<form><p>{NOISE}</p></form>{{}}</div><div class="sidebar"><p>{NOISE}</p></div></div>'
        f'<section id="comments"><article><p>{NOISE * 9}</p></article></section>'
    ),
    "wrapped in a form": f"<form><ul>{LINKS}</ul><main>{{}}{{}}{{}}</main><p>Imprint</p></form>",
    "bare": (
        f"<div><a href=/>Home</a></div><div><ul>{LINKS}</ul></div><div>{{}}{{}}{{}}</div>"
        f"<div><ul>{LINKS}</ul></div><div>Made in 2024</div>"
    ),
    "unnamed comments": (
        f"<div><p>{prose(25, 1)}</p></div><div><div>{{}}<div>{{}}{{}}</div></div>"
        f"<div><div><b>Ann</b><p>{prose(40, 2)}</p></div><div><p>{prose(30, 3)}</p></div>"
    ),
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{{}}{{}}{{}}<tr><td><a href=/>Top</a></table>",
}


def page(layout, seed):
    """Return a page's HTML and its expected article text."""
    blocks = [prose(word_count, seed + word_count) for word_count in (3, 50, 40, 1)]
    title, *paragraphs = blocks
    first, *others = (f"<p>{paragraph}</p>\n" for paragraph in paragraphs)
    body = LAYOUTS[layout].format(f"<h1>{title}</h1>", first, "".join(others))
    return (
        f"<html><head><title>T</title></head><body>{body}</body></html>",
        "\n\n".join(blocks),
    )


@pytest.fixture(scope="module")
def weights(spark):
    rows = [page(layout, seed) for layout in LAYOUTS for seed in range(20)]
    return fit_weights(make_df(spark, "html string, unused string", rows))


@given(st.lists(st.integers(-5, 5)))
def test_best_region_is_maximum_subarray(scores):
    sums = [sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1)]
    assert sum(scores[i] for i in find_best_region(scores)) == max(sums)


def test_best_region_breaks_ties_by_earliest_position():
    assert find_best_region([0, 2, 0, -9, 2]) == range(1, 2)


def test_words_score_positive_and_tags_negative(weights):
    assert weights and all(
        (w < 0) == kind.startswith("<") for (_, kind), w in weights.items()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_from_held_out_pages(weights, layout):
    markup, article = page(layout, 500)
    assert extract_article_text(tokenize(markup), weights) == article
    assert extract_article_text(tokenize(markup), {}) == article


def test_supervised_training_learns_to_drop_unmarked_boilerplate(spark):
    def make_signed_page(seed):
        article = prose(40, seed)
        signature = prose(5, seed, "south")
        return f"<p>{article}</p><address>{signature}</address>", article

    labelled_df = make_df(
        spark, "html string, truth string", map(make_signed_page, range(1, 200))
    )
    markup, article = make_signed_page(300)
    assert extract_article_text(tokenize(markup), {}) != article
    assert (
        extract_article_text(
            tokenize(markup), fit_weights(labelled_df, article="truth")
        )
        == article
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<P>a&amp;b &lt;i&gt; &#x1F600;&nbsp;\n c</P>", "a&b <i> 😀 c"),
        (
            "<p>un<b>brok</b>en<br>line<br> <br>next<p>last",
            "unbroken line\n\nnext\n\nlast",
        ),
        ("<p title='a>b'>1 < 2</p><!-- <p>x</p> --><script>'</p>'</script>", "1 < 2"),
        (
            "<p>See <a href=x>this</a></p><p hidden>no</p><p style='display: none'>no",
            "See this",
        ),
        ("<p>cut off <a href='x", "cut off"),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
        ("<nav>menu</nav><footer>end</footer>", ""),
    ],
)
def test_decodes_entities_and_normalizes_whitespace(markup, text):
    assert extract_article_text(tokenize(markup), {}) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" &!-x", "<nav>", "</p>", "<article>", "<main>", "<p>"]
        )
    )
)
def test_handles_malformed_markup(parts):
    text = extract_article_text(tokenize("".join(parts)), {})
    assert text == text.strip()


def test_handles_edge_case_rows(spark, weights):
    long_text = prose(400_000)
    markups = [
        None,
        "",
        "plain",
        "plain",
        "<div>" * 50_000 + long_text,
        "<a x='" * 50_000,
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "id bigint, html string", enumerate(markups)), "text", "kind"
    )
    assert collect_ordered_by_id(extract(pages_df, weights), "text") == [
        "",
        "",
        "plain",
        "plain",
        long_text,
        "",
    ]
    assert fit_weights(pages_df) == fit_weights(pages_df.limit(0)) == {}
    assert extract(pages_df.limit(0), weights).isEmpty()


def test_full_table_articles_match_reference(spark, small_tables):
    def extract_with_regex(markup):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", " ", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in block_words if words)

    pages = sorted_rows(queries.read_table(spark, small_tables, "pages"))
    expected = [
        (n, url, extract_with_regex(markup), len(extract_with_regex(markup)))
        for n, url, markup in pages
    ]
    assert sorted_rows(queries.page_articles(spark, small_tables)) == expected

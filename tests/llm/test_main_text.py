"""Tests for HTML parsing, the tree model and main text extraction. All pages are synthetic."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from tests.llm.support import (
    extract_article_text,
    assert_passthrough_columns_preserved,
    generate_text,
    add_conflicting_columns,
)
from tests.support import make_df, count_shuffles, collect_rows, collect_tuples
from tremorlake.llm.corpus import read_table
from tremorlake.llm.html_blocks import FURNITURE_MARK, BlockTree
from tremorlake.llm.main_text import (
    extract_main_text,
    fit_content_model,
    label_by_markup,
)
from tremorlake.llm.tree_model import Forest, TreeModel

LABELLED_SCHEMA = "html string, main_text string"


def made_up_page(seed):
    """Generate an (HTML, article text) pair. Odd seeds wrap sections in plain divs without semantic tags or classes."""
    rng = random.Random(seed)

    def make_words(min_words, max_words):
        return " ".join(
            generate_text(
                rng.randrange(10**9), rng.randint(min_words, max_words)
            ).split()
        )

    def make_section(tag, css_class, inner_html, probability=0.7):
        start_tag = "div" if seed % 2 else f'{tag} class="{css_class}"'
        return (
            f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"
            if rng.random() < probability
            else ""
        )

    links = "".join(f'<li><a href="/">{make_words(1, 3)}</a>' for _ in range(5))
    headline, *lines = [
        make_words(2, 8),
        make_words(40, 80),
        *(make_words(1, 60) for _ in range(rng.randint(1, 6))),
    ]
    article = f"<h1>{headline}</h1>" + "".join(
        rng.choice(["<p>{}", "<ul><li>{}</ul>"]).format(line) for line in lines
    )
    html = (
        make_section("nav", "", f"<ul>{links}</ul>")
        + make_section("div", "cookie-notice", make_words(10, 30))
        + make_section("article", "", article, probability=1)
        + make_section(
            "div",
            "comments",
            "".join(f"<div><p>{make_words(5, 40)}</p></div>" for _ in range(4)),
        )
        + make_section("footer", "", f"<p>{make_words(5, 30)}</p>")
    )
    return html, "\n".join([headline, *lines])


@pytest.fixture(scope="module")
def model(spark):
    return fit_content_model(
        make_df(
            spark,
            [*map(made_up_page, range(100)), (None, "a"), ("<p>a", None)],
            LABELLED_SCHEMA,
        )
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <B>b</B>c\n\t d&nbsp;e<p>f<br>g", ["a bc d e", "f", "g"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F30B; &copy 1 < 2", ["<p> &amp; é🌋 © 1 < 2"]),
        (
            '<title>t</title><script>x="</p>"</SCRIPT ><style>p{}</style><!-- <p>no --><!-->a',
            ["a"],
        ),
        (
            """<p title="a>b" data-x='>'>a<svg><text>no</text></svg>b<svg/>c<button>d""",
            ["abcd"],
        ),
        (
            "</div></p>a<table><tr><td>b<td>c<tr><td>d</table>e<script>cut off",
            ["a", "b", "c", "d", "e"],
        ),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, ["deep"]),
        ("a&#" + "9" * 5000 + ";" + '<a href="' * 50_000, ["a\ufffd"]),
    ],
    ids=[
        "blocks",
        "references",
        "unseen",
        "attributes",
        "stray ends",
        "deep",
        "hostile",
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert BlockTree(html).texts == blocks


@pytest.mark.parametrize(
    ("start_tag", "is_furniture"),
    [
        ("<DIV CLASS=cookieNotice>", True),
        ("<div id='ad300x250'>", True),
        ('<p style="display: none">', True),
        ("<section hidden>", True),
        (
            '<div class="post tag-social has-sidebar download css-1ad3f" title="comments">',
            False,
        ),
        ('<h2 id="social-effects">', False),
    ],
)
def test_detects_boilerplate_from_attributes(start_tag, is_furniture):
    assert (BlockTree(start_tag).nodes[1][3] == FURNITURE_MARK) == is_furniture


def test_message_passing_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    parent = np.array([0, 0, 1, 1, 0, 4, 6, 7, 7])
    depth = np.array([0, 1, 2, 2, 1, 2, 0, 0, 1])
    model = TreeModel(rng.normal(size=(5, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(5, size=(2, 9))

    states = np.array(list(product(range(3), repeat=9)))
    children = np.flatnonzero(depth)
    scores = sum(
        model.weights[feature_ids, states].sum(axis=1) for feature_ids in features
    )
    potentials = np.exp(
        scores
        + model.transitions[states[:, parent[children]], states[:, children]].sum(
            axis=1
        )
    )
    probs = potentials / potentials.sum()
    one_hot = np.eye(3)[states]

    node_marginals, edge_marginals = model.marginals(Forest(parent, depth), features)
    assert node_marginals == pytest.approx(np.einsum("a,ans->ns", probs, one_hot))
    assert edge_marginals == pytest.approx(
        np.einsum(
            "a,anp,anc->pc", probs, one_hot[:, parent[children]], one_hot[:, children]
        )
    )


def test_extracts_held_out_pages_with_or_without_semantic_markup(spark, model):
    extracted_df = extract_main_text(
        make_df(spark, map(made_up_page, range(1000, 1200)), LABELLED_SCHEMA), model
    )
    assert (
        sum(
            text == article
            for text, article in collect_tuples(extracted_df, "text", "main_text")
        )
        >= 196
    )
    assert (
        model.transitions[1, 1] > model.transitions[1, 0]
        and model.transitions[0, 0] > model.transitions[0, 1]
    )


def test_separates_articles_from_boilerplate_in_deeply_nested_pages(spark, model):
    pages = [
        ("<div>" * 2000 + html, article)
        for html, article in map(made_up_page, range(0, 20, 2))
    ]
    rows = collect_tuples(
        extract_main_text(make_df(spark, pages, LABELLED_SCHEMA), model),
        "text",
        "main_text",
    )
    assert len(rows) == len(pages) and all(text == article for text, article in rows)


def test_deeply_nested_end_tags_do_not_close_article(spark):
    html = (
        "<div><article><p>first</p>"
        + "<div>" * 2000
        + "deep"
        + "</div>" * 2000
        + "<p>last</article></div>outside"
    )
    assert collect_tuples(
        label_by_markup(make_df(spark, [(html,)], "html string")), "main_text"
    ) == [("first\ndeep\nlast",)]


def test_model_fitted_on_markup_labels_extracts_held_out_corpus_pages(spark, corpus):
    pages_df = read_table(spark, corpus.folder, "pages")
    corpus_model = fit_content_model(label_by_markup(pages_df.filter("page_id < 100")))
    held_out = collect_tuples(
        extract_main_text(pages_df.filter("page_id >= 100"), corpus_model),
        "html",
        "text",
    )
    assert len(held_out) > 100 and all(
        text == extract_article_text(html) for html, text in held_out
    )


def test_handles_nulls_duplicates_long_pages_and_conflicting_columns(spark, model):
    lines = [f"line {i} of a very long article" for i in range(30_000)]
    long_page = '<nav><a href="/">Home</a></nav><article><p>' + "<p>".join(lines)
    blank_pages = [(None, ""), ("", ""), ("<br>", "")]
    pages_df = make_df(
        spark,
        [*blank_pages, made_up_page(0), made_up_page(0), (long_page, "\n".join(lines))],
        LABELLED_SCHEMA,
    )
    extracted_df = extract_main_text(
        add_conflicting_columns(pages_df, "text", "Confidence"), model
    )
    rows = collect_rows(extracted_df)
    assert [row["text"] for row in rows] == [
        row["main_text"] for row in rows
    ] and count_shuffles(extracted_df) == 0
    assert_passthrough_columns_preserved(rows)


def test_empty_tables(spark, model):
    pages_df = make_df(spark, [("<nav>a</nav><p>b", "")], LABELLED_SCHEMA)
    assert not collect_rows(extract_main_text(pages_df.limit(0), model))
    assert collect_tuples(
        extract_main_text(pages_df, fit_content_model(pages_df.limit(0))), "text"
    ) == [("a\nb",)]


@pytest.mark.parametrize(
    "unseen",
    [
        "<svg><svg><text>inner</text></svg><svg/><text>outer</text></svg>",
        "<template><template>inner</template>outer</template>",
        "<svg><svg>closed only once</svg>",
        "<span HIDDEN>one <span>inner</span> two</span>",
        "<sup style='color: red; DISPLAY: none'>note</sup>",
    ],
)
def test_excludes_nested_and_hidden_inline_elements_from_block_text(unseen):
    html = f"<p>Before {unseen} and <span class='hidden-gem' aria-hidden=false>after</span></p>"
    assert BlockTree(html).texts == ["Before and after"]


def test_preserves_text_after_unclosed_hidden_elements():
    assert BlockTree("<span hidden><svg>" * 50_000 + "Still here").texts == [
        "Still here"
    ]

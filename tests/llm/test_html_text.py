"""Tests for main-text extraction on hand-written page layouts, and for decoding against exhaustive search."""

import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import queries
from shelfcast.llm.dom import Forest, Page
from shelfcast.llm.html_text import (
    decode,
    extract_texts,
    fit_extractor,
    fit_on_pages,
    extract_main_text,
)
from shelfcast.llm.page_layouts import generate_synthetic_pages
from tests.llm.corpus import (
    make_df,
    generate_text,
    has_same_rows,
    read_table_rows,
    with_conflicting_columns,
)

# All pages here are synthetic.
ONE = generate_text(1, 70)
TWO = generate_text(2, 45)
REMARK = generate_text(3, 60)
BODY = f"<h1>Rain at last</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
TEXT = f"Rain at last\n\n{ONE}\n\nYes.\n\n{TWO}"
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>About</a></ul>"
LAYOUTS = {
    "landmarks": f"<header><h1>Daily</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>"
    f"<aside><p>{REMARK}</p></aside></main><footer><p>{REMARK}</p></footer>",
    "class names": f"<div id=masthead>Daily</div><div class='layout has-sidebar'><div class=postBody>{BODY}</div>"
    f"<div class=right_sidebar><h3>More</h3><p>{REMARK}</p></div></div><div class=cookie-bar><p>{REMARK}</p></div>",
    "comments longer than the article": f"<article>{BODY}</article><section id=comments><h2>Replies</h2>"
    + f"<article class=comment><p>{REMARK}</p><p>{REMARK}</p></article>" * 12,
    "clutter inside the article": f"<article><h1>Rain at last</h1><p>{ONE}</p><div class=ad>{REMARK}</div><p>Yes.</p>"
    f"<form><p>Get our letter</p><input></form><p>{TWO}</p><div class=comments><p>{REMARK}</p></div></article>",
    "roles": f"<div role=navigation>{LINKS}</div><div role=main>{BODY}</div><div role=contentinfo>Daily 2020</div>",
    "no names": f"<div>{LINKS}</div><div><div>{BODY}</div><div>{LINKS}</div></div><div>Daily 2020 {LINKS}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}</table>",
    "no wrapper": f"<body><nav>{LINKS}</nav>{BODY}<footer>Daily 2020</footer></body>",
    "whole page in a form": f"<form id=page><nav>{LINKS}</nav><main><article>{BODY}</article></main></form>",
    "fragment": BODY,
}


@pytest.fixture(scope="module")
def model():
    return fit_on_pages(generate_synthetic_pages(300))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(model, layout):
    assert extract_texts([LAYOUTS[layout]], model) == [TEXT]


def test_preserves_all_block_types_in_article(model):
    extra_blocks = "<h2>So</h2><ul><li>a<li>b</ul><blockquote>c</blockquote><table><tr><td>d<td>e</table><p><a href=/>f</a></p>"
    assert extract_texts(
        [f"<nav>{LINKS}</nav><article>{BODY}{extra_blocks}</article>"], model
    ) == ["\n\n".join([TEXT, "So", *"abcdef"])]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a &amp;amp; &lt;b&gt;\n\t&#233;&nbsp;c </p>", ["a &amp; <b> é c"]),
        (
            "<p>un<b>bro</b>ken<br>line<p>next<div>box</div>tail",
            ["unbroken line", "next", "box", "tail"],
        ),
        (
            '<title>t</title><script>s="</p>"</script><style>p{}</style><!-- <p>c -->x',
            ["x"],
        ),
        (
            "<div hidden><p>a</div><p style='display: none'>b<p>c<span hidden>d</span><svg><text>e</text></svg>",
            ["c"],
        ),
        ("<p>1 < 2 &amp<p>cut<a href='/un", ["1 < 2 &", "cut"]),
        (
            "</div></p><p>a<![endif]><![odd b]>c</p><p>&#" + "9" * 5000 + ";",
            ["ac", "�"],
        ),
    ],
)
def test_repairs_malformed_markup_and_decodes_entities(markup, blocks):
    assert [text for text in Page(markup).texts if text] == blocks


@pytest.mark.parametrize("seed", range(20))
def test_decode_finds_optimal_consistent_selection(seed):
    forest = Forest([Page("<div><p>a</p>b<div><p>c</p><p></p></div></div>d"), Page("")])
    log_odds = np.random.default_rng(seed).normal(size=len(forest.parents))
    nodes = range(len(forest.parents))

    def is_consistent(mask):
        required_parents = {
            forest.parents[node] for node in nodes if mask[node] and forest.depths[node]
        }
        return required_parents == {
            node for node in nodes if mask[node] and not forest.texts[node]
        }

    valid_masks = filter(is_consistent, product([False, True], repeat=len(nodes)))
    assert tuple(decode(forest, log_odds)) == max(
        valid_masks, key=lambda mask: log_odds @ mask
    )


def test_extracts_edge_case_pages_without_truncation(spark):
    nested_page = "<div>" * 3000 + f"<article>{BODY}"
    long_page = f"<article>{BODY * 2000}</article>"
    cases = [
        (None, ""),
        ("", ""),
        ("<div></div>", ""),
        (nested_page, TEXT),
        (nested_page, TEXT),
        (long_page, "\n\n".join([TEXT] * 2000)),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, [(markup,) for markup, _ in cases], html=pa.string())
    )
    text_col = extract_main_text("html", fit_extractor(pages_df.limit(0)))
    assert has_same_rows(pages_df.select("html", text_col).collect(), cases)
    assert pages_df.limit(0).select(text_col).collect() == []


def test_extracts_article_from_every_crawled_page(spark, medium_dir):
    def extract_article(markup):
        blocks = re.split(
            "<p>|<h1>", markup[markup.index("<article>") : markup.index("</article>")]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_table_rows(medium_dir, "pages")
    ]
    assert has_same_rows(
        queries.page_texts(spark, medium_dir).collect(),
        [(*row, len(row[2])) for row in expected],
    )

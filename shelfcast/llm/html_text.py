"""Extract the main text of web pages using gradient-boosted trees over DOM nodes and tree-structured decoding.

The model predicts the log odds that each node contains main text. Decoding then finds the most likely selection
in which every selected node's parent is selected and every selected element contains some selected text.

Edge cases: null, empty and textless pages yield an empty string. Malformed markup is repaired, never rejected,
and there is no size or depth limit. Every row is processed, including duplicates. Empty input yields empty output.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length, xxhash64

from shelfcast.llm.arrays import text_batch_slices
from shelfcast.llm.dom import BOILERPLATE_MASK, Forest, Page
from shelfcast.llm.page_layouts import MAIN_TEXT_ATTRIBUTE, generate_synthetic_pages
from shelfcast.llm.trees import BoostedTrees

_HTML_BATCH_BYTES = 1 << 20
_OVERSAMPLING = 5


def fit_extractor(
    pages: DataFrame,
    max_pages: int = 60,
    max_page_bytes: int = 1 << 18,
    num_synthetic_pages: int = 300,
) -> BoostedTrees:
    """Train the extractor on ``num_synthetic_pages`` synthetic pages and up to ``max_pages`` real pages.

    Real pages are labelled by their markup: an ``<article>`` element or manual ``data-main-text`` annotations.
    They are sampled by a hash of their ``html``, excluding pages larger than ``max_page_bytes``.
    """
    html = col("html")
    is_eligible = (html.contains("<article") | html.contains(MAIN_TEXT_ATTRIBUTE)) & (
        octet_length(html) <= max_page_bytes
    )
    # Downsample first; otherwise every task would send a full-size sample to the driver.
    is_sampled = (
        xxhash64(html) % (1 + pages.count() // (1 + _OVERSAMPLING * max_pages)) == 0
    )
    sample = (
        pages.select(html)
        .filter(is_sampled & is_eligible)
        .orderBy(xxhash64(html))
        .take(max_pages)
    )
    return fit_on_pages(
        [
            *generate_synthetic_pages(num_synthetic_pages),
            *dict.fromkeys(row[0] for row in sample),
        ]
    )


def fit_on_pages(htmls: Sequence[str]) -> BoostedTrees:
    pages = list(map(Page, htmls))
    forest = Forest(pages)
    in_boilerplate = np.split(
        forest.inherited(forest.hints, np.bitwise_or) & BOILERPLATE_MASK > 0,
        forest.bounds[1:-1],
    )
    is_main_text = np.concatenate(
        list(map(_label_main_text_nodes, pages, in_boilerplate))
    ) & (forest.own_chars > 0)
    labels = 1 * (forest.gathered(1 * is_main_text) > 0)
    return BoostedTrees.fit(forest.features(), labels, trees=40, depth=5, rate=0.35)


def extract_main_text(html: str | Column, model: BoostedTrees) -> Column:
    """Extract a page's main text blocks in document order, separated by blank lines.

    Character references are decoded. Whitespace within a block, including line breaks, collapses to one space.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for htmls in batches:
            for row_slice in text_batch_slices(htmls, _HTML_BATCH_BYTES):
                raw_pages = (
                    htmls[row_slice].cast(pa.large_binary()).fill_null(b"").to_pylist()
                )
                yield pa.array(
                    extract_texts(
                        [page.decode(errors="replace") for page in raw_pages], model
                    ),
                    pa.string(),
                )

    return extract(html)


def extract_texts(htmls: Sequence[str], model: BoostedTrees) -> list[str]:
    forest = Forest(list(map(Page, htmls)))
    blocks = np.flatnonzero(
        decode(forest, model.log_odds(forest.features())) & (forest.own_chars > 0)
    )
    blocks_by_page = np.split(blocks, np.searchsorted(blocks, forest.bounds[1:-1]))
    return [
        "\n\n".join(forest.texts[block] for block in page_blocks)
        for page_blocks in blocks_by_page
    ]


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the node selection mask that maximises the total log odds subject to the tree constraints."""
    parents, gain = forest.parents, log_odds.copy()
    positive_child_gain = np.zeros_like(gain)
    best_child_gain = np.where(forest.own_chars > 0, 0, -np.inf)
    for level in [*reversed(forest.levels), forest.bounds[:-1]]:
        # A selected element includes all children with positive gain, or its highest-gain child if there are none.
        gain[level] += positive_child_gain[level] + np.minimum(
            best_child_gain[level], 0
        )
        children = level[parents[level] != level]
        np.add.at(positive_child_gain, parents[children], np.maximum(gain[children], 0))
        np.maximum.at(best_child_gain, parents[children], gain[children])

    is_selected = gain > 0
    best_children = np.flatnonzero(
        (gain == best_child_gain[parents]) & (forest.depths > 0)
    )
    is_selected[
        best_children[np.unique(parents[best_children], return_index=True)[1]]
    ] = True
    return forest.inherited(is_selected, np.logical_and)


def _label_main_text_nodes(page: Page, in_boilerplate: np.ndarray) -> np.ndarray:
    """Label main-text nodes using the nearest annotation on the node or its ancestors.

    On unannotated pages, fall back to nodes inside an ``<article>`` and outside boilerplate.
    """
    is_annotated = any(
        MAIN_TEXT_ATTRIBUTE in attributes for attributes in page.attributes
    )
    in_main_text = [False]
    for parent, tag, attributes in zip(
        page.parents[1:], page.tags[1:], page.attributes[1:]
    ):
        if MAIN_TEXT_ATTRIBUTE in attributes:
            in_main_text.append(attributes[MAIN_TEXT_ATTRIBUTE] == "1")
        else:
            in_main_text.append(
                in_main_text[parent] or (tag == "article" and not is_annotated)
            )
    return np.array(in_main_text) & (is_annotated | ~in_boilerplate)

"""Parse HTML into a tree of block-level elements with text leaves, and compute per-node features."""

import re
from collections import Counter
from collections.abc import Sequence
from html.parser import HTMLParser
from itertools import chain

import numpy as np

from shelfcast.llm.arrays import sizes_to_offsets

# Maps each semantic hint to its block-level tags and its keywords in class, id and role attributes.
HINTS = {
    "main": ("article main", "article body content entry main post prose story text"),
    "navigation": (
        "nav menu",
        "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip tabs toc",
    ),
    "header": ("header", "header logo masthead topbar"),
    "footer": ("footer", "colophon contentinfo copyright foot footer legal"),
    "side": (
        "aside",
        "aside complementary popular rail recommended related side sidebar trending widget",
    ),
    "advert": (
        "",
        "ad ads advert advertisement advertising adverts banner promo sponsor sponsored",
    ),
    "notice": (
        "dialog",
        "alert consent cookie cookies dialog gdpr modal notice overlay popup share sharing social",
    ),
    "form": ("form fieldset", "form login newsletter search signup subscribe"),
    "comments": (
        "",
        "comment comments discussion disqus replies reply respond responses",
    ),
    "paragraph": ("p", ""),
    "title": ("h1", ""),
    "heading": ("h2 h3 h4 h5 h6", ""),
    "list": ("ul ol dl li dt dd", ""),
    "quote": ("blockquote pre figure figcaption", ""),
    "table": ("table thead tbody tfoot tr td th caption", ""),
}
HINT_BIT = {hint: 1 << i for i, hint in enumerate(HINTS)}
BOILERPLATE_MASK = sum(
    HINT_BIT[hint]
    for hint in ("navigation", "footer", "side", "advert", "notice", "form", "comments")
)

_BLOCK_TAGS = dict.fromkeys(
    "address center details div hgroup section summary".split(), 0
) | {tag: HINT_BIT[hint] for hint, (tags, _) in HINTS.items() for tag in tags.split()}
_WORD_HINTS = {
    word: HINT_BIT[hint] for hint, (_, words) in HINTS.items() for word in words.split()
}
_ATTRIBUTE_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS = re.compile(r"\b(?:has|no|with|without|category|tag)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKUP_START = re.compile("<[A-Za-z/!?]")
_UNPARSABLE = re.compile(r"<!\[(?!CDATA)|&#(?=[0-9]{100})[0-9]+;?")

_NON_CONTENT_TAGS = set(
    "audio button canvas iframe noscript object select svg template textarea title video".split()
)
_RAW_TAGS = {"script", "style"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CELLS, _TERMS = {"td", "th"}, {"dt", "dd"}
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": _CELLS | {"tr"},
}


class Page(HTMLParser):
    """A page's DOM nodes, stored as parallel lists in document order. Node 0 is the root; only leaves have text.

    Malformed markup is repaired roughly as in a browser. Non-visible content is excluded.
    """

    def __init__(self, html: str | None):
        super().__init__()
        self.parents = [-1]
        self.depths = [0]
        self.tags = ["html"]
        self.attributes = [{}]
        self.hints = [0]
        self.texts = [""]
        self.link_chars = [0]
        self.controls = [0]
        self._open, self._open_tags = [0], Counter()
        self._pieces = []
        self._linked_chars = 0
        self._in_link = False
        self._skipped_tag, self._skipped_depth = None, 0
        self.feed(
            _UNPARSABLE.sub(
                lambda match: "<!" if match[0] == "<![" else "\ufffd", html or ""
            )
        )
        # Avoid flushing a truncated tag or comment at the end of the page as text.
        if not _MARKUP_START.match(self.rawdata):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipped_tag:
            self._skipped_depth += tag == self._skipped_tag
        elif tag in _BLOCK_TAGS:
            self._end_block()
            implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
            while (
                (current_tag := self.tags[self._open[-1]]) == "p"
                or current_tag in _HEADINGS
                or current_tag in implied_end_tags
            ):
                self._close_innermost()
            self._open.append(self._add_node(tag, dict(attrs), ""))
            self._open_tags[tag] += 1
        elif (
            tag in _RAW_TAGS
            or tag in _NON_CONTENT_TAGS
            or (tag in ("a", "span") and attrs and _is_hidden(dict(attrs)))
        ):
            self._skipped_tag, self._skipped_depth = tag, 1
            self.controls[self._open[-1]] += tag in ("button", "select", "textarea")
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag == "input":
            self.controls[self._open[-1]] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._skipped_tag:
            self._skipped_depth -= tag == self._skipped_tag
            if not self._skipped_depth or tag in ("head", "form"):
                self._skipped_tag = None
        elif tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            self._end_block()
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._skipped_tag:
            self._pieces.append(data)
            self._linked_chars += len(data.strip()) if self._in_link else 0

    def _close_innermost(self) -> str:
        tag = self.tags[self._open.pop()]
        self._open_tags[tag] -= 1
        self._in_link &= tag not in ("li", "nav", "td")
        return tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        if text and "hidden" not in self.attributes[self._open[-1]]:
            self.link_chars[self._add_node("", {}, text)] = min(
                self._linked_chars, len(text)
            )
        self._pieces, self._linked_chars = [], 0

    def _add_node(self, tag: str, attributes: dict[str, str | None], text: str) -> int:
        if tag and (
            "hidden" in self.attributes[self._open[-1]]
            or attributes
            and _is_hidden(attributes)
        ):
            attributes["hidden"] = None
        self.parents.append(self._open[-1])
        self.depths.append(len(self._open))
        self.tags.append(tag)
        self.attributes.append(attributes)
        self.hints.append(
            _BLOCK_TAGS.get(tag, 0)
            | (_attribute_hints(attributes) if attributes else 0)
        )
        self.texts.append(text)
        self.link_chars.append(0)
        self.controls.append(0)
        return len(self.parents) - 1


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


def _attribute_hints(attributes: dict[str, str | None]) -> int:
    """Return the hint bitmask for an element's class, id and role attributes.

    Classes such as ``has-sidebar`` or ``tag-cookies`` are ignored because they do not describe the element itself.
    """
    attribute_text = _STATE_CLASS.sub(
        "", " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    )
    return sum(
        {
            _WORD_HINTS.get(word.lower(), 0)
            for word in _ATTRIBUTE_WORD.findall(attribute_text)
        }
    )


class Forest:
    """The DOM trees of multiple pages as flat arrays, so a traversal takes one vectorised NumPy step per level."""

    def __init__(self, pages: Sequence[Page]):
        node_counts = [len(page.parents) for page in pages]
        self.bounds = sizes_to_offsets(node_counts)
        self.texts = [text for page in pages for text in page.texts]
        self.roots = np.repeat(self.bounds[:-1], node_counts)
        parents, self.depths, self.hints, self._link_chars, self._controls = (
            np.fromiter(chain.from_iterable(getattr(page, name) for page in pages), int)
            for name in ("parents", "depths", "hints", "link_chars", "controls")
        )
        self.parents = self.roots + np.maximum(parents, 0)
        self.own_chars = np.fromiter(map(len, self.texts), int)
        nodes_by_depth = np.argsort(self.depths, kind="stable")
        self.levels = np.split(
            nodes_by_depth, np.cumsum(np.bincount(self.depths))[:-1]
        )[1:]

        # An element with the headline and most of the text is a page wrapper, even if marked as a form or "sidebar".
        chars = self.gathered(self.own_chars)
        has_title = self.gathered(self._hinted("title"), np.logical_or)
        self.hints[has_title & (2 * chars > chars[self.roots])] &= ~BOILERPLATE_MASK

    def gathered(self, values: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` bottom-up over each node's subtree."""
        totals = values.copy()
        for level in reversed(self.levels):
            ufunc.at(totals, self.parents[level], totals[level])
        return totals

    def inherited(self, values: np.ndarray, ufunc: np.ufunc) -> np.ndarray:
        """Aggregate ``values`` top-down over each node and its ancestors."""
        totals = values.copy()
        for level in self.levels:
            totals[level] = ufunc(totals[level], totals[self.parents[level]])
        return totals

    def features(self) -> np.ndarray:
        """Build the per-node feature matrix: own and inherited hints, subtree densities, depth and sibling stats."""
        is_leaf = self.own_chars > 0
        inherited_hints = self.inherited(self.hints, np.bitwise_or)
        chars, link_chars, block_counts = map(
            self.gathered, (self.own_chars, self._link_chars, 1 * is_leaf)
        )
        prose_chars = chars - link_chars
        is_paragraph = self._hinted("paragraph")
        is_title = self._hinted("title")
        char_offsets = np.cumsum(self.own_chars) - self.own_chars
        cumulative_titles = np.cumsum(is_title)
        subtree_features = {
            "link density": _rounded_fraction(link_chars, chars),
            "share of the page's prose": _rounded_fraction(
                prose_chars, prose_chars[self.roots]
            ),
            "characters per block": _log_size(chars / np.maximum(block_counts, 1)),
            "paragraphs as children": _log_size(
                self._of_children(1 * is_paragraph, np.add)
            ),
            "has controls": self.gathered(self._controls) > 0,
            "has a headline": self.gathered(is_title, np.logical_or),
            "depth": self.depths,
        }
        node_features = {
            "is text": is_leaf,
            "characters": _log_size(chars),
            "blocks": _log_size(block_counts),
            "characters per node": _log_size(
                chars / self.gathered(np.ones_like(chars))
            ),
            "place in the page": _rounded_fraction(
                char_offsets - char_offsets[self.roots], chars[self.roots]
            ),
            "follows a headline": cumulative_titles > cumulative_titles[self.roots],
            "siblings": _log_size(
                self._of_children(np.ones_like(chars), np.add)[self.parents]
            ),
            "share of the largest sibling": _rounded_fraction(
                prose_chars, self._of_children(prose_chars, np.maximum)[self.parents]
            ),
            **self._containers(
                prose_chars * is_paragraph,
                is_clear=inherited_hints & BOILERPLATE_MASK == 0,
            ),
        }
        # A node's context is its nearest ancestor that also contains other text.
        context_nodes = self.inherited(
            np.where(chars[self.parents] > chars, self.parents, self.roots), np.maximum
        )
        hint_features = [
            inherited_hints & mask > 0
            for mask in (BOILERPLATE_MASK, *HINT_BIT.values())
        ]
        context_features = [
            feature[context_nodes] for feature in subtree_features.values()
        ]
        return np.column_stack(
            [
                *hint_features,
                *node_features.values(),
                *subtree_features.values(),
                *context_features,
            ]
        )

    def _containers(
        self, paragraph_chars: np.ndarray, is_clear: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute features relating each node to the most likely article containers outside boilerplate."""
        is_main = self._hinted("main") & is_clear
        main_counts = self.gathered(1 * is_main)
        child_prose_chars = self._of_children(paragraph_chars * is_clear, np.add)
        has_most_prose = (
            child_prose_chars
            == self.gathered(child_prose_chars, np.maximum)[self.roots]
        )
        return {
            "the page has a main element": main_counts[self.roots] > 0,
            "holds a main element": main_counts > 0,
            "in an innermost main element": self.inherited(
                is_main & (main_counts == 1), np.logical_or
            ),
            "in the parent of most prose": self.inherited(
                has_most_prose & (child_prose_chars > 0), np.logical_or
            ),
        }

    def _hinted(self, hint: str) -> np.ndarray:
        return self.hints & HINT_BIT[hint] > 0

    def _of_children(self, values: np.ndarray, ufunc: np.ufunc) -> np.ndarray:
        totals = np.zeros_like(values)
        ufunc.at(totals, self.parents, values * (self.depths > 0))
        return totals


def _rounded_fraction(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.round(numerator / np.maximum(denominator, 1), 2)


def _log_size(size: np.ndarray) -> np.ndarray:
    return np.round(np.log2(size + 1), 1)

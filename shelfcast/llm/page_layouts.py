"""Synthetic training pages for the extractor: placeholder text in common layouts, with the main text labelled.

Crawled pages only provide training examples for layouts with HTML landmarks. These pages add sidebars, notices
and user comments, and randomly omit semantic tags and class names so that the model also works without them.
"""

from random import Random

# Attribute that labels an element and its contents as main text ("1") or boilerplate ("0").
MAIN_TEXT_ATTRIBUTE = "data-main-text"

# Semantic tag and common class names for each page section.
_PAGE_SECTIONS = {
    "article": (
        "article",
        ["post", "entry-content", "story-body", "content", "article-text"],
    ),
    "menu": ("nav", ["main-menu", "navbar", "breadcrumb", "pagination"]),
    "header": ("header", ["site-header", "masthead"]),
    "footer": ("footer", ["footer", "site-footer", "copyright"]),
    "sidebar": ("aside", ["sidebar", "related-posts", "widget"]),
    "advert": ("aside", ["ad", "advert", "sponsored-content", "promo"]),
    "notice": ("dialog", ["cookie-notice", "consent", "share", "alert"]),
    "form": ("form", ["newsletter", "search", "subscribe"]),
    "comments": ("section", ["comments", "comment-list", "discussion"]),
}


def generate_synthetic_pages(count: int, seed: int = 0) -> list[str]:
    generator = _PageGenerator(seed)
    return [generator.page() for _ in range(count)]


class _PageGenerator:
    def __init__(self, seed: int):
        self._dice = Random(seed)
        self._named = 1.0

    def page(self) -> str:
        rng = self._dice
        self._named = rng.choice([1, 1, 0.8, 0.5, 0])
        before = self._some(0.55, self._header, self._menu, self._notice, self._advert)
        after = self._some(
            0.45, self._sidebar, self._comments, self._advert, self._form
        )
        sidebar = self._some(0.25, self._sidebar)
        content = f"{sidebar}{self._article()}{after}"
        wrapper = (
            rng.choice(["main", 'div id="content"', 'div class="row"'])
            if self._named
            else "div"
        )
        if rng.random() < 0.5:
            content = f"<{wrapper}>{content}</{wrapper.split()[0]}>"
        return self._nested(
            f"{before}{content}{self._some(0.8, self._footer)}{self._some(0.15, self._notice)}"
        )

    def _article(self) -> str:
        rng = self._dice
        title_template = rng.choice(
            ["<h1>{}</h1>"] * 5 + ["<h2>{}</h2>", "<header><h1>{}</h1></header>", ""]
        )
        builders = [self._paragraph] * 14
        builders += [
            self._subheading,
            self._list,
            self._quote,
            self._table,
            self._source,
            self._intruder,
        ]
        body = self._paragraph() + "".join(
            rng.choice(builders)() for _ in range(rng.choice([0, 1, 2, 4, 8, 14]))
        )
        if self._named and rng.random() < 0.25:
            body = f'{self._some(0.5, self._paragraph)}<div class="body">{body}</div>'
        return self._part(
            "article",
            title_template.format(self._words(1, 12)) + self._nested(body),
            is_main=True,
        )

    def _paragraph(self) -> str:
        link = self._link() if self._dice.random() < 0.25 else ""
        return f"<p>{self._words(1, self._dice.choice([4, 30, 80, 80, 200]))}{link}</p>"

    def _source(self) -> str:
        return f"<p>{self._link()}</p>"

    def _subheading(self) -> str:
        return f"<h2>{self._words(1, 8)}</h2>"

    def _list(self) -> str:
        return f"<ul>{self._several(lambda: f'<li>{self._words(1, 15)}</li>')}</ul>"

    def _quote(self) -> str:
        template = self._dice.choice(
            [
                "<blockquote><p>{}</p></blockquote>",
                "<pre>{}</pre>",
                "<div>{}</div>",
                "{}",
            ]
        )
        return template.format(self._words(2, 90))

    def _table(self) -> str:
        return f"<table>{self._several(lambda: f'<tr><td>{self._words(1, 4)}<td>{self._words(1, 6)}')}</table>"

    def _intruder(self) -> str:
        """Clutter inside the article, which only a name can tell from it."""
        saved_probability, self._named = self._named, 1
        builders = [
            self._advert,
            self._notice,
            self._sidebar,
            self._form,
            self._comments,
            self._footer,
            self._menu,
        ]
        html = self._dice.choice(builders)()
        self._named = saved_probability
        return html

    def _header(self) -> str:
        site_name = self._dice.choice(
            ["<h1>{}</h1>", "<div>{}</div>", "<p>{}</p>", "{}"]
        ).format(self._words(1, 9))
        return self._part("header", site_name + self._some(0.5, self._menu, self._form))

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _footer(self) -> str:
        return self._part("footer", self._remark(40) + self._some(0.5, self._links))

    def _sidebar(self) -> str:
        return self._part(
            "sidebar", self._some(0.6, self._subheading, self._remark) + self._links()
        )

    def _advert(self) -> str:
        return self._part("advert", self._dice.choice([self._remark, self._link])())

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._remark() + self._dice.choice(["<button>OK</button>", self._link()]),
        )

    def _form(self) -> str:
        return self._part("form", f"{self._remark()}<input><button>Send</button>")

    def _comments(self) -> str:
        tag = (
            self._dice.choice(["div", "div", "li", "article"])
            if self._named == 1
            else "div"
        )
        posts = self._several(
            lambda: f"<{tag}><div>{self._link(2)}</div><p>{self._words(3, 70)}</p></{tag}>"
        )
        return self._part("comments", self._some(0.6, self._subheading) + posts)

    def _part(self, section: str, content: str, is_main: bool = False) -> str:
        semantic_tag, css_classes = _PAGE_SECTIONS[section]
        tag, css_class = "div", ""
        if self._dice.random() < self._named:
            css_class = self._dice.choice(css_classes)
            tag, css_class = self._dice.choice(
                [
                    ("div", css_class),
                    (semantic_tag, css_class if semantic_tag == "section" else ""),
                ]
            )
            if not is_main and self._dice.random() < 0.15:
                content += self._paragraph()
        return f'<{tag} class="{css_class}" {MAIN_TEXT_ATTRIBUTE}="{is_main:d}">{content}</{tag}>'

    def _nested(self, content: str) -> str:
        depth = self._dice.choice([0, 0, 1, 2])
        return "<div>" * depth + content + "</div>" * depth

    def _links(self) -> str:
        if self._dice.random() < 0.4:
            return self._several(self._link)
        return f"<ul>{self._several(lambda: f'<li>{self._link()}</li>')}</ul>"

    def _link(self, max_words: int = 5) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a> '

    def _remark(self, max_words: int = 25) -> str:
        return self._dice.choice(["{}", "<p>{}</p>"]).format(self._words(2, max_words))

    def _words(self, min_words: int, max_words: int) -> str:
        """Generate placeholder text. The features depend only on text length, not on content."""
        return "words " * self._dice.randint(min_words, max_words)

    def _several(self, builder) -> str:
        return "".join(builder() for _ in range(self._dice.randint(2, 5)))

    def _some(self, probability: float, *builders) -> str:
        return "".join(
            builder() for builder in builders if self._dice.random() < probability
        )

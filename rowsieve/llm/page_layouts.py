"""Synthetic labelled training pages: articles in common layouts with known main text.

They cover semantic tags, descriptive class names, opaque class names, tables and bare text.
The words are placeholders, since the extractor uses lengths and links but not vocabulary. You can
supplement or replace these pages with hand-labelled pages from your own crawl.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from rowsieve.sources.tables import literal_table

_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor".split()

# For each page section: its semantic tags, if HTML has any, and typical class names.
_MARKUP = {
    "article": (
        "article article main",
        "content post entry-content story main article-body",
    ),
    "header": ("header", "header masthead site-header topbar"),
    "menu": ("nav", "menu navbar breadcrumbs main-nav pagination"),
    "sidebar": ("aside", "sidebar related-posts widget"),
    "footer": ("footer", "footer site-footer legal"),
    "form": ("form", "newsletter search-box login"),
    "advert": ("", "ad advert ad-slot sponsored-content promo"),
    "notice": ("", "cookie-banner consent notice modal"),
    "comments": ("", "comments comment-list discussion"),
    "credits": ("", "byline share post-meta tags"),
}
_WRAPPERS = {
    "semantic": "<main>{}</main>",
    "named": '<div id="main">{}</div>',
    "opaque": "{}",
}
_COMMENT_BODIES = {
    "semantic": "<article>{}</article>",
    "named": '<div class="body">{}</div>',
    "opaque": "<ul><li>{}</li></ul>",
}
_STYLES = ("semantic", "semantic", "named", "named", "opaque")


def generate_training_pages(
    spark: SparkSession, n_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Generate labelled pages as ``html`` and ``main_text``. Deterministic for a given seed."""
    rng = random.Random(seed)
    pages = (_PageGenerator(rng).page() for _ in range(n_pages))
    return literal_table(spark, pages, "html string, main_text string")


class _PageGenerator:
    """Generates one random page and records its article's text blocks as the label."""

    def __init__(self, rng: random.Random) -> None:
        self._chance = rng
        self._style = rng.choice(_STYLES)
        self._paragraph_tag = rng.choice(["p", "p", "p", "p", "div"])
        self._box_tag = rng.choice(["div", "div", "div", "section", "td"])
        self._is_flat = self._maybe(0.12)
        self._is_in_article = False
        self._main: list[str] = []

    def page(self) -> dict[str, str]:
        if self._maybe(0.1):
            html = self._bare_text()
        else:
            above = self._some(
                0.55, self._notice, self._header, self._menu, self._advert
            )
            below = self._some(
                0.45, self._comments, self._sidebar, self._form, self._advert
            )
            article = self._article() if self._maybe(0.95) else ""
            middle = self._some(0.2, self._sidebar) + article + below
            wrappers = ["{}", "<div>{}</div>", _WRAPPERS[self._style]]
            middle = self._chance.choice(wrappers).format(middle)
            footer = self._some(0.85, self._footer) + self._some(0.2, self._notice)
            wrap_in_form = (
                self._style != "opaque" and not self._is_flat and self._maybe(0.08)
            )
            body = (
                f"<form>{above}{middle}{footer}</form>"
                if wrap_in_form
                else above + middle + footer
            )
            html = f"<html><body>{body}</body></html>"
        return {"html": html, "main_text": "\n".join(self._main)}

    def _bare_text(self) -> str:
        template = self._chance.choice(["{}<br><br>", "<p>{}</p>", "<div>{}</div>"])
        n_blocks = self._chance.randint(1, 3)
        text = "".join(
            template.format(self._noted(self._prose())) for _ in range(n_blocks)
        )
        return f"<html><body>{text}</body></html>" if self._maybe(0.5) else text

    def _article(self) -> str:
        self._is_in_article = True
        headline = self._chance.choice(["<h1>{}</h1>"] * 3 + ["<h2>{}</h2>"])
        header = (
            headline.format(self._noted(self._phrase(1, 14)))
            if self._maybe(0.8)
            else ""
        )
        if self._style != "opaque" and not self._is_flat and self._maybe(0.3):
            header = self._part("header", header + self._some(0.6, self._credits))
        blocks = [self._paragraph()]
        boilerplate_builders = self._advert, self._sidebar, self._form, self._notice
        for _ in range(self._chance.choice([0, 1, 2, 4, 6, 10])):
            if self._style != "opaque":
                blocks.append(self._some(0.04, *boilerplate_builders))
            blocks.append(self._paragraph() if self._maybe(0.7) else self._inset())
        body = self._chance.choice(
            ["{}", "{}", "<div>{}</div>", "<section>{}</section>"]
        )
        footer = ""
        if self._style != "opaque":
            footer = self._some(
                0.12, self._credits, self._footer, self._menu, self._comments
            )
        footer += self._some(0.1, lambda: self._links(1, 6))
        content = header + body.format("".join(blocks)) + footer
        self._is_in_article = False
        return content if self._is_flat else self._part("article", content)

    def _paragraph(self) -> str:
        words = self._noted(self._prose()).split()
        if self._maybe(0.25):
            n_linked = self._chance.randint(1, len(words))
            words[:n_linked] = [f'<a href="/">{" ".join(words[:n_linked])}</a>']
        if self._maybe(0.5 if self._box_tag == "td" else 0.05):
            return f"<br><br>{' '.join(words)}<br><br>"
        return f"<{self._paragraph_tag}>{' '.join(words)}</{self._paragraph_tag}>"

    def _inset(self) -> str:
        outer, inner, max_items = self._chance.choice(
            [
                ("{}", "<h2>{}</h2>", 1),
                ("{}", "<h3>{}</h3>", 1),
                ("{}", "<pre>{}</pre>", 1),
                ("{}", "<blockquote>{}</blockquote>", 1),
                ("<figure>{}</figure>", "<figcaption>{}</figcaption>", 1),
                ("<ul>{}</ul>", "<li>{}</li>", 5),
                ("<ol>{}</ol>", "<li>{}</li>", 5),
                ("<table><tr>{}</tr></table>", "<td>{}</td>", 4),
            ]
        )
        texts = [
            self._noted(self._phrase(1, 10))
            for _ in range(self._chance.randint(1, max_items))
        ]
        return outer.format("".join(map(inner.format, texts)))

    def _header(self) -> str:
        title = self._chance.choice(
            ['<a href="/">{}</a>', "<div>{}</div>", *["<h1>{}</h1>"] * 2]
        )
        if self._style == "opaque":
            title = '<a href="/">{}</a>'
        extras = self._some(0.4, self._blurb, self._menu)
        return self._part("header", title.format(self._phrase(1, 3)) + extras)

    def _menu(self) -> str:
        return self._part("menu", self._links(1, 2))

    def _sidebar(self) -> str:
        heading = f"<h3>{self._phrase(1, 3)}</h3>" if self._maybe(0.6) else ""
        content = (
            self._some(0.7, self._blurb, lambda: self._links(2, 9)) or self._blurb()
        )
        return self._part("sidebar", heading + content)

    def _footer(self) -> str:
        prefix = "&copy; " if self._maybe(0.6) else ""
        line = self._chance.choice(["{}", "<p>{}</p>"]).format(
            prefix + self._phrase(3, 25)
        )
        return self._part("footer", self._some(0.4, lambda: self._links(1, 2)) + line)

    def _form(self) -> str:
        return self._part(
            "form", f"{self._blurb()}<label>{self._phrase(1, 3)}</label><input>"
        )

    def _advert(self) -> str:
        return self._part(
            "advert", self._blurb() if self._maybe(0.8) else self._links(3, 9)
        )

    def _notice(self) -> str:
        return self._part("notice", self._blurb())

    def _credits(self) -> str:
        return self._part(
            "credits", self._phrase(2, 7) if self._maybe(0.5) else self._links(1, 1)
        )

    def _comments(self) -> str:
        def build_comment() -> str:
            template = self._chance.choice(
                ["<div>{}</div>", _COMMENT_BODIES[self._style]]
            )
            return template.format(f"<b>{self._phrase(1, 2)}</b><p>{self._prose()}</p>")

        heading = f"<h2>{self._phrase(1, 2)}</h2>" if self._maybe(0.6) else ""
        return self._part(
            "comments",
            heading + build_comment() + self._some(0.5, build_comment, build_comment),
        )

    def _blurb(self) -> str:
        text = self._phrase(3, 20) if self._style == "opaque" else self._phrase(3, 60)
        return self._chance.choice(["<div>{}</div>", "<p>{}</p>", "{}"]).format(text)

    def _links(self, min_words: int, max_words: int) -> str:
        n_links = self._chance.randint(2, 6)
        links = [
            f'<a href="/">{self._phrase(min_words, max_words)}</a>'
            for _ in range(n_links)
        ]
        if self._maybe(0.6):
            return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return f"<div>{self._chance.choice([' ', ' | ']).join(links)}</div>"

    def _part(self, section: str, content: str) -> str:
        tags, class_names = map(str.split, _MARKUP[section])
        # Even well-structured pages have non-article sections with no semantic tag or class name.
        if not (
            section == "article" or self._is_in_article or self._is_flat
        ) and self._maybe(0.2):
            return self._chance.choice(
                ["<div>{}</div>", "<section>{}</section>"]
            ).format(content)
        if self._style == "semantic" and tags:
            tag = self._chance.choice(tags)
            return f"<{tag}>{content}</{tag}>"
        class_name = (
            "x1" if self._style == "opaque" else self._chance.choice(class_names)
        )
        tag = self._box_tag
        if tag == "td":
            return f'<table><tr><td class="{class_name}">{content}</td></tr></table>'
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _prose(self) -> str:
        return self._phrase(1, self._chance.choice([3, 12, 40, 90, 90]), 0.85)

    def _phrase(
        self, min_words: int, max_words: int, period_probability: float = 0.35
    ) -> str:
        words = self._chance.choices(
            _FILLER_WORDS, k=self._chance.randint(min_words, max_words)
        )
        return " ".join(words) + "." * self._maybe(period_probability)

    def _noted(self, text: str) -> str:
        self._main.append(text)
        return text

    def _some(self, probability: float, *builders) -> str:
        return "".join(build() for build in builders if self._maybe(probability))

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability

"""Parse HTML into leaf text blocks: runs of visible text between block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

CONTENT = "content"

# HTML tag categories: structural, inline, void and non-text.
_STRUCTURAL_TAGS = frozenset(
    """article aside blockquote body div dl figcaption figure footer form h1 h2 h3 header html li
    main nav ol p pre section table td tr ul""".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark
    nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var
    wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)

# Open tags that each start tag implicitly closes. Any block-level tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "body": {"p", "head"},
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Keywords in the tag name, class, id or role that indicate a page region. If several regions
# match, the first takes precedence: "comment-body" is classified as comments.
_REGION_WORDS = {
    "comments": "comment comments commentlist discussion replies reply respond responses",
    "advert": "ad ads adslot advert adverts advertisement advertising promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "form": "form login newsletter search signup subscribe",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination toolbar",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser widget",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "banner header logo masthead topbar",
    "credits": "author byline meta share sharing social tags",
    CONTENT: "article body content entry main post prose story text",
}
_REGIONS = {
    region: frozenset(keywords.split()) for region, keywords in _REGION_WORDS.items()
}
_SEPARATORS = " \t\r\n\xa0|/,·•»›>-"
_NAMING_ATTRIBUTES = ("class", "id", "role")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integers with thousands of digits; such character references are invalid anyway.
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element and its inherited context. Spans block indices ``[first, stop)``."""

    tag: str
    parent: Element | None = None
    tags: frozenset[str] = frozenset()
    regions: frozenset[str] = frozenset()
    nearest_region: str | None = None
    is_hidden: bool = False
    first: int = 0
    stop: float = float("inf")


@dataclass(slots=True)
class Block:
    """A run of text with its enclosing element and link density."""

    text: str
    element: Element
    link_share: float


def extract_text_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in order, with entities decoded and whitespace collapsed.

    Scripts, styles, controls and hidden elements are skipped. A single ``<br>`` becomes a space,
    and two in a row end the block. Malformed markup is parsed on a best-effort basis.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()

    # A region that wraps the whole page, as some forms do, does not help distinguish its blocks.
    elements = {block.element for block in parser.blocks}
    wrapper_regions = set(_REGIONS).intersection(
        *(element.regions for element in elements)
    )
    for element in elements:
        element.regions -= wrapper_regions - {element.nearest_region}
    return parser.blocks


@lru_cache(maxsize=10_000)
def _classify_region(tag: str, names: str) -> str | None:
    if tag in ("html", "body"):
        return None
    words = {tag, *map(str.lower, _NAME_PART.findall(_STATE_CLASS.sub("", names)))}
    return next(
        (region for region, keywords in _REGIONS.items() if words & keywords), None
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._element = Element("")
        self._n_open: Counter[str] = Counter()
        self._link_parent: Element | None = None
        self._pieces: list[str] = []
        self._n_chars = self._n_link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attr_map = dict(attrs)
        style = attr_map.get("style") or ""
        is_hidden = (
            tag in _NON_TEXT_TAGS or "hidden" in attr_map or _HIDDEN_STYLE.search(style)
        )
        region = _classify_region(
            tag, " ".join(attr_map.get(name) or "" for name in _NAMING_ATTRIBUTES)
        )
        # Boilerplate can use an inline tag and still form its own block between paragraphs.
        is_standalone = region not in (None, CONTENT) and self._is_between_blocks()
        if tag == "br":
            self._break_line()
        elif tag == "hr":
            self._end_block()
        elif tag in _VOID_TAGS:
            return
        elif (
            is_hidden
            or tag not in _INLINE_TAGS
            or tag == self._element.tag
            or is_standalone
        ):
            self._open(tag, region, bool(is_hidden))
        elif tag == "a" and "href" in attr_map:
            self._link_parent = self._element

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_parent = None
        if self._n_open[tag]:
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._element.is_hidden:
            return
        self._pieces.append(data)
        self._after_break &= data.isspace()
        n_chars = len(data.strip(_SEPARATORS))
        self._n_chars += n_chars
        if self._link_parent:
            self._n_link_chars += n_chars

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do; some Python versions raise instead."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        # Discard the remaining input after an unterminated tag or comment, as browsers do.
        if self.rawdata.startswith("<") and self.rawdata != "<":
            self.rawdata = ""
        super().close()
        while self._element.parent:
            self._close()
        self._end_block()

    def _is_between_blocks(self) -> bool:
        return self._element.first < len(self.blocks) and not self._n_chars

    def _open(self, tag: str, region: str | None, is_hidden: bool) -> None:
        if tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            self._end_block()
            while self._element.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close()
        parent = self._element
        # Ancestors of <main> are only wrappers, whatever their names, so ignore their regions.
        inherited_regions = frozenset() if tag == "main" else parent.regions
        self._element = Element(
            tag,
            parent,
            parent.tags | {tag} if tag in _STRUCTURAL_TAGS else parent.tags,
            inherited_regions | {region} if region else inherited_regions,
            region or parent.nearest_region,
            is_hidden or parent.is_hidden,
            len(self.blocks),
        )
        self._n_open[tag] += 1

    def _close(self) -> str:
        self._end_block()
        closed, self._element = self._element, self._element.parent
        closed.stop = len(self.blocks)
        self._n_open[closed.tag] -= 1
        if closed is self._link_parent:
            self._link_parent = None
        return closed.tag

    def _break_line(self) -> None:
        if self._after_break:
            self._end_block()
        self.handle_data(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if not self._pieces or self._element.is_hidden:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_density = self._n_link_chars / max(self._n_chars, 1)
            self.blocks.append(Block(text, self._element, link_density))
        self._pieces, self._n_chars, self._n_link_chars = [], 0, 0

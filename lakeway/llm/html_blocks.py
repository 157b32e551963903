"""A streaming HTML parser that extracts lines of text along with their enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, which delimit lines of text.
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup html li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never rendered as body text.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and keywords in a class, id or role, that identify boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies search share sharing sidebar social sponsor sponsored subscribe
    widget""".split()
)
# A class that starts with one of these describes the state or the topic of an element, not its purpose.
_STATE_WORDS = frozenset("category has is no tag with without".split())
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Character references this long are not valid code points, and Python's int() fails on thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
_FEED_CHARS = 1 << 16


@dataclass
class Element:
    """An HTML element. ``parent`` is the index of its parent in document order."""

    tag: str
    classes: str
    parent: int
    furniture: bool
    unseen: bool


@dataclass
class Line:
    """The text between two block boundaries, with the number of tags seen since the previous line."""

    text: str
    link_chars: int
    tags: int
    element: int


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("", "", 0, False, False)]
        self.lines: list[Line] = []
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            self._close_implied(tag)
        elif tag in ("br", "hr"):
            self.handle_data(" ")
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        attributes = dict(attrs)
        self._in_link |= tag == "a" and "href" in attributes
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or tag not in ("html", "body", "main")
            and _has_boilerplate_name(attributes)
        )
        is_ignored = (
            tag in _IGNORED_TAGS
            or _is_hidden(attributes)
            or is_boilerplate
            and tag not in _BLOCK_TAGS
        )
        # Track an inline element only if it hides text, or if its end tag could be mistaken for a tracked element's.
        if tag in _BLOCK_TAGS or is_ignored or self._open_tags[tag]:
            parent = self._open[-1]
            self._open.append(len(self.elements))
            self._open_tags[tag] += 1
            is_ignored = is_ignored or self.elements[parent].unseen
            self.elements.append(
                Element(
                    tag,
                    attributes.get("class") or "",
                    parent,
                    is_boilerplate,
                    is_ignored,
                )
            )

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        self._in_link &= tag != "a"
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.elements[self._open[-1]].unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The base class fails on non-SGML keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _close_implied(self, tag: str) -> None:
        tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
        while self.elements[self._open[-1]].tag in tags_to_close:
            self._close_innermost()

    def _close_innermost(self) -> str:
        element = self.elements[self._open.pop()]
        self._open_tags[element.tag] -= 1
        # An unclosed link inside boilerplate, such as a menu, must not extend past that element.
        self._in_link &= not element.furniture
        return element.tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, min(self._link_chars, len(text)), self._tags, self._open[-1])
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    has_hidden_style = style is not None and _HIDDEN_STYLE.search(style) is not None
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _has_boilerplate_name(attributes: dict[str, str | None]) -> bool:
    for key in ("class", "id", "role"):
        for name in (attributes.get(key) or "").split():
            parts = [part.lower() for part in _NAME_PARTS.findall(name)]
            if _STATE_WORDS.isdisjoint(parts) and not _BOILERPLATE_KEYWORDS.isdisjoint(
                parts
            ):
                return True
    return False


def parse_html_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and its elements in document order. The first element is the document root.

    Character references are decoded and whitespace is collapsed. Missing and unmatched end tags are tolerated.
    """
    parser = _LineParser()
    html = _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html)
    for start in range(0, len(html), _FEED_CHARS):
        parser.feed(html[start : start + _FEED_CHARS])
    parser.close()
    return parser.lines, parser.elements

"""Parse HTML into text lines with tag counts, using the standard library's event-based parser.

A line is the text between two block-level tags, regardless of how the source is wrapped.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article div main section td".split())
_BLOCK_TAGS = (_CONTAINER_TAGS | HEADING_TAGS).union(
    "address aside blockquote body caption center dd details dialog dl dt fieldset figcaption figure footer "
    "form header hgroup hr html legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li p td th tr".split())

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Keywords indicating that a class or id describes the page rather than the element, as in `has-sidebar`.
_MODIFIER_KEYWORDS = frozenset("category has layout no tag with without".split())

_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Python limits the length of integer strings it converts. Eight digits already exceed every code point.
_LONG_NUMERIC_CHARREF = re.compile("&#([0-9]{9,})")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Container:
    """An element spanning lines `first` (inclusive) to `end` (exclusive). `kind` is its (tag, class) pair."""

    kind: tuple[str, str]
    parent: Container | None
    article: Container | None
    first: int
    end: int = 0


@dataclass(slots=True)
class Line:
    """A line of text. `tags` counts the tags since the previous line, and `block` is the enclosing block tag."""

    text: str
    tags: int
    link_chars: int
    block: str
    container: Container
    is_furniture: bool
    is_declared_main: bool


@dataclass(slots=True)
class _Element:
    """An open element and the state inherited by its descendants."""

    tag: str
    block: str
    container: Container
    is_unseen: bool = False
    is_link: bool = False
    is_furniture: bool = False
    is_article_header: bool = False
    is_declared_main: bool = False


def extract_lines(html: str) -> list[Line]:
    """Return the non-empty lines of a page in order. Unclosed and unmatched tags are tolerated."""
    parser = _LineParser()
    parser.feed(
        _LONG_NUMERIC_CHARREF.sub(
            lambda match: "&#" + (match[1].lstrip("0")[:8] or "0"), html
        )
    )
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._open = [_Element("", "body", Container(("body", ""), None, None, 0))]
        self._open_tags = Counter()
        self._parts = []
        self._tags = 0
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].block == tag:
            self._close(tag)
        if tag in _BLOCK_TAGS and not self._open[-1].is_unseen:
            self._end_line()
            if self._open_tags["p"]:
                self._close("p")
        elif tag == "br":
            self._end_line()
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_tags[tag]:
            self._close(tag)
        elif tag == "p":
            self._end_line()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._parts.append(data)
            if element.is_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip `<![...>` sections as browsers do. Some parser versions raise on unknown section types."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._open:
            element.container.end = len(self.lines)

    def _element(self, tag: str, attributes: dict) -> _Element:
        parent = self._open[-1]
        is_block = tag in _BLOCK_TAGS
        classes = attributes.get("class") or ""
        role = attributes.get("role")
        container = parent.container
        if tag in _CONTAINER_TAGS:
            container = Container(
                (tag, classes), container, container.article, len(self.lines)
            )
            if tag == "article":
                container.article = container

        markers = _get_boilerplate_markers(
            tag, role, classes, attributes.get("id") or ""
        )
        is_main = tag == "main" or role == "main"
        is_article_header = parent.is_declared_main and markers == {"header"}
        # In code blocks, a class such as `comment` is syntax highlighting rather than boilerplate.
        is_inline_boilerplate = bool(markers) and not is_block and parent.block != "pre"
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        return _Element(
            tag,
            tag if is_block else parent.block,
            container,
            is_unseen=parent.is_unseen
            or tag in _NON_TEXT_TAGS
            or is_hidden
            or is_inline_boilerplate,
            is_link=parent.is_link or (tag == "a" and "href" in attributes),
            is_furniture=(parent.is_furniture and not is_main)
            or (bool(markers) and is_block and not is_article_header),
            is_article_header=parent.is_article_header or is_article_header,
            is_declared_main=parent.is_declared_main or is_main or tag == "article",
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and any unclosed descendants."""
        while True:
            element = self._open[-1]
            if element.tag in _BLOCK_TAGS and not element.is_unseen:
                self._end_line()
            if element.tag in _CONTAINER_TAGS:
                element.container.end = len(self.lines)
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1]
            is_boilerplate = element.is_furniture or (
                element.is_article_header and element.block not in HEADING_TAGS
            )
            self.lines.append(
                Line(
                    text,
                    self._tags,
                    self._link_chars,
                    element.block,
                    element.container,
                    is_boilerplate,
                    element.is_declared_main,
                )
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0


@lru_cache(maxsize=4096)
def _get_boilerplate_markers(
    tag: str, role: str | None, classes: str, element_id: str
) -> frozenset[str]:
    """Return the tag, role and keywords that mark an element as boilerplate. Most elements have none."""
    markers = _BOILERPLATE_TAGS & {tag} | _BOILERPLATE_ROLES & {role}
    if tag in ("html", "body", "main") or tag in HEADING_TAGS:
        return markers
    for name in (*classes.split(), element_id):
        words = {word.lower() for word in _NAME_PART.findall(name)}
        if words.isdisjoint(_MODIFIER_KEYWORDS):
            markers |= _BOILERPLATE_KEYWORDS & words
    return markers

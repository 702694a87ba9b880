"""Parse an HTML page into lines of visible text, each annotated with markup metadata."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    """address article aside body br center details dialog div dl fieldset figure footer form header
    hr legend main menu nav ol section summary table tr ul""".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
# Keywords in classes, ids and ARIA roles that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu nav navbar
    navigation newsletter notice pagination popup promo related share sidebar social sponsor
    sponsored subscribe""".split()
)
# A name containing one of these describes the page layout or topic, not the element itself.
_QUALIFIERS = frozenset("category has no tag with without".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class Zone(IntEnum):
    """Page region inferred from the markup, from least to most likely to be article content."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class Line(NamedTuple):
    """The visible text of a block element.

    Attributes:
        section: the parent block's number for a paragraph, heading, list item or table cell, or 0
            if the parent is the body. None for text in other blocks.
        is_link: whether the line contains only link text.
    """

    text: str
    zone: Zone
    section: int | None
    is_link: bool


def visible_lines(html: str) -> list[Line]:
    """Return visible lines in document order, with entities decoded and whitespace collapsed."""
    parser = _LineParser()
    # Older versions of the parser reject marked sections that browsers treat as comments.
    parser.feed(html.replace("<![", "<!-["))
    # If the page is truncated inside a tag or comment, drop that fragment, as browsers do.
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_line()
    return parser.lines


class _Element(NamedTuple):
    tag: str
    zone: Zone
    is_unseen: bool
    block: str
    block_number: int
    section: int | None


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self._open = [_Element("", Zone.UNMARKED, False, "body", 0, None)]
        self._depths = Counter()
        self._blocks = 0
        self._writing = self._open[-1]
        self._pieces: list[str] = []
        self._has_plain_text = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            if tag != "br" and self._open[-1].block == "p":
                self._close("p")
            if (
                tag in _IMPLICITLY_CLOSED_TAGS
                and self._open[-1].block in _IMPLICITLY_CLOSED_TAGS
            ):
                self._close(self._open[-1].block)
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._open[-1], dict(attrs)
        zone = self._zone(tag, attributes)
        is_hidden = (
            parent.is_unseen
            or tag in _INVISIBLE_TAGS
            or (bool(attrs) and _is_hidden(attributes))
        )
        if tag in _BLOCK_TAGS:
            self._blocks += 1
            block_number = 0 if tag == "body" else self._blocks
            section = parent.block_number if tag in _PROSE_TAGS else None
            self._open.append(
                _Element(tag, zone, is_hidden, tag, block_number, section)
            )
        else:
            # Strip inline boilerplate, such as a button, from the surrounding line.
            is_hidden = is_hidden or zone == Zone.FURNITURE != parent.zone
            self._open.append(_Element(tag, zone, is_hidden, *parent[3:]))
        self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._writing = self._open[-1]
            self._pieces.append(data)
            self._has_plain_text |= not self._depths["a"] and any(
                map(str.isalnum, data)
            )

    def end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                zone = self._writing.zone
                section = self._writing.section
                self.lines.append(Line(text, zone, section, not self._has_plain_text))
            self._pieces, self._has_plain_text = [], False

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        closed_tag = None
        while self._depths[tag] and closed_tag != tag:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_line()
            closed_tag = self._open.pop().tag
            self._depths[closed_tag] -= 1

    def _zone(self, tag: str, attributes: dict[str, str | None]) -> Zone:
        parent_zone = self._open[-1].zone
        if tag == "main" or attributes.get("role") == "main":
            return max(parent_zone, Zone.MAIN)
        check_attributes = attributes and tag not in ("html", "body")
        boilerplate_markers = (
            _find_boilerplate_keywords(attributes) if check_attributes else set()
        )
        if tag in _BOILERPLATE_TAGS:
            boilerplate_markers.add(tag)
        if parent_zone == Zone.ARTICLE:
            # A header inside an article contains the headline, so it is not boilerplate.
            boilerplate_markers.discard("header")
        if boilerplate_markers:
            return Zone.FURNITURE
        # Some sites wrap the whole page in a form.
        if tag == "article" and (parent_zone != Zone.FURNITURE or self._depths["form"]):
            return Zone.ARTICLE
        return parent_zone


def _find_boilerplate_keywords(attributes: dict[str, str | None]) -> set[str]:
    matches = set()
    for key in ("class", "id", "role"):
        for name in (attributes.get(key) or "").split():
            tokens = [token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)]
            if _QUALIFIERS.isdisjoint(tokens):
                matches |= _BOILERPLATE_KEYWORDS.intersection(tokens)
    return matches


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _DISPLAY_NONE_PATTERN.search(attributes.get("style") or "")
    )

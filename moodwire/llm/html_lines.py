"""Extract visible text lines from HTML using the standard library's event-based parser, without building a DOM."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags grouped by category.
_HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
_CONTAINERS = _name_set(
    "article aside body center div footer form header html main nav section td"
)
_BLOCKS = (
    _HEADINGS
    | _CONTAINERS
    | _name_set(
        "address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup hr li menu ol p pre summary "
        "table tbody tfoot th thead tr ul"
    )
)
_VOID = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_INVISIBLE = _name_set(
    "audio button canvas iframe noembed noframes noscript object script select style svg template textarea title video"
)
_BOILERPLATE_TAGS = _name_set("aside dialog footer menu nav")
# Maps a start tag to the open elements it implicitly closes, since their end tags may be omitted.
_IMPLICITLY_CLOSED_BY = {
    **{
        tag: siblings
        for siblings in (
            _name_set("li"),
            _name_set("dd dt"),
            _name_set("td th"),
            _HEADINGS,
        )
        for tag in siblings
    },
    **dict.fromkeys(
        _name_set("tbody tfoot thead"), _name_set("caption tbody td tfoot th thead tr")
    ),
    "tr": _name_set("caption td th tr"),
}

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
_COMMENT_WORDS = _name_set("comment comments commentlist disqus replies reply respond")
_BOILERPLATE_WORDS = _name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies "
    "copyright disclaimer foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget"
)
# A class name that starts with one of these describes the element's state or topic, as in "has-sidebar" or "tag-ads".
_QUALIFIERS = _name_set("category has no tag with without")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{9,})")


class Landmark(IntEnum):
    """The semantic element enclosing a line, ordered by how strongly it indicates main content."""

    NONE = 0
    MAIN = 1
    ARTICLE = 2


class _BoilerplateStatus(IntEnum):
    """Boilerplate confidence. A form or class match may be a page wrapper, so a nested article overrides PRESUMED."""

    NO = 0
    PRESUMED = 1
    CERTAIN = 2


class Line(NamedTuple):
    """A text block with the tag count since the previous one. ``region`` is its article, or else its nearest container.

    A region's scope is its enclosing <main>, falling back to its parent container. ``shared_depth`` counts the elements
    still open from the previous line. Both lines are in the same scope if it is at least ``scope_depth``, which is 0
    for page-level scope.
    """

    text: str
    n_link_chars: int
    n_tags: int
    shared_depth: int
    scope_depth: int
    region: int
    landmark: Landmark
    is_furniture: bool
    is_heading: bool
    is_paragraph: bool


class _Element(NamedTuple):
    """An open element, including the state inherited from its ancestors."""

    tag: str = ""
    block: str = ""
    region: int = 0
    region_depth: int = 0
    scope_depth: int = 0
    landmark: Landmark = Landmark.NONE
    furniture: _BoilerplateStatus = _BoilerplateStatus.NO
    is_header: bool = False
    is_hidden: bool = False
    is_link: bool = False


def extract_lines(html: str) -> list[Line]:
    """Return visible, non-blank text blocks in order, with character references decoded and whitespace collapsed."""
    parser = _LineParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(_truncate_char_reference, html))
    parser.close()
    return parser.lines


def _truncate_char_reference(reference: re.Match) -> str:
    """Truncate to eight significant digits to avoid Python's int parsing limit. Eight already exceed Unicode's range."""
    return "&#" + (reference[1].lstrip("0")[:8] or "0")


def _name_words(attributes: dict) -> set[str]:
    keywords: set[str] = set()
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = [word.lower() for word in _NAME_WORDS.findall(name)]
        if _QUALIFIERS.isdisjoint(words[:-1]):
            keywords.update(words)
    return keywords


def _classify_boilerplate(
    tag: str, role: str | None, words: set[str]
) -> _BoilerplateStatus:
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or not _COMMENT_WORDS.isdisjoint(words)
    ):
        return _BoilerplateStatus.CERTAIN
    return (
        _BoilerplateStatus.NO
        if tag != "form" and _BOILERPLATE_WORDS.isdisjoint(words)
        else _BoilerplateStatus.PRESUMED
    )


def _is_hidden(attributes: dict) -> bool:
    is_hidden_by_style = _HIDING_STYLE.search(attributes.get("style") or "") is not None
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or is_hidden_by_style
    )


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._open = [_Element()]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._n_link_chars = self._n_tags = self._n_elements = self._shared_depth = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCKS:
            self._end_line()
            while (
                block := self._open[-1].block
            ) == "p" or block in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close(block)
        elif tag == "br":
            self.handle_data(" ")
        self._n_tags += 1
        if tag not in _VOID:
            self._open.append(self._enter(tag, dict(attrs)))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_line()
        elif tag == "br":
            self.handle_data(" ")
        self._n_tags += 1
        if self._n_open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_hidden:
            self._pieces.append(data)
            if element.is_link:
                self._n_link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do. The base implementation rejects unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Drop any unterminated tag or comment, as browsers do, and flush. The base class rescans it at every ``<``."""
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()

    def _enter(self, tag: str, attributes: dict) -> _Element:
        (
            _,
            block,
            region,
            region_depth,
            scope_depth,
            landmark,
            boilerplate,
            is_header,
            is_hidden,
            is_link,
        ) = self._open[-1]
        role = attributes.get("role")
        words = _name_words(attributes) if attributes else set()
        self._n_elements += 1
        depth = len(self._open) + 1
        if tag in _CONTAINERS and landmark < Landmark.ARTICLE:
            scope_depth = region_depth if landmark == Landmark.NONE else scope_depth
            region = self._n_elements
            region_depth = 0 if tag in ("html", "body") else depth

        if tag == "main" or role == "main":
            scope_depth = depth if landmark == Landmark.NONE else scope_depth
            landmark = max(landmark, Landmark.MAIN)
            boilerplate = _BoilerplateStatus.NO
        elif (tag == "article" or role == "article") and _COMMENT_WORDS.isdisjoint(
            words
        ):
            is_wrapped = (boilerplate, landmark) == (
                _BoilerplateStatus.PRESUMED,
                Landmark.NONE,
            )
            landmark, boilerplate = (
                (landmark, _BoilerplateStatus.NO)
                if is_wrapped
                else (Landmark.ARTICLE, boilerplate)
            )
        elif tag not in ("html", "body"):
            tag_status = _classify_boilerplate(tag, role, words)
            is_header |= tag == "header" or "header" in words
            boilerplate = (
                _BoilerplateStatus.CERTAIN
                if is_header and landmark == Landmark.NONE
                else max(boilerplate, tag_status)
            )
            is_hidden |= tag_status != _BoilerplateStatus.NO and tag not in _BLOCKS

        is_hidden |= tag in _INVISIBLE or (bool(attributes) and _is_hidden(attributes))
        is_link |= tag == "a" and "href" in attributes
        block = tag if tag in _BLOCKS else block
        location = region, region_depth, scope_depth, landmark
        return _Element(
            tag, block, *location, boilerplate, is_header, is_hidden, is_link
        )

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].tag in _BLOCKS:
                self._end_line()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            self._shared_depth = min(self._shared_depth, len(self._open))

    def _end_line(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        element = self._open[-1]
        if text:
            is_heading = element.block in _HEADINGS
            # In an article header, the title is content but the byline is boilerplate.
            is_boilerplate = element.furniture != _BoilerplateStatus.NO or (
                element.is_header and not is_heading
            )
            location = (
                self._shared_depth,
                element.scope_depth,
                element.region,
                element.landmark,
            )
            flags = is_boilerplate, is_heading, element.block == "p"
            self.lines.append(
                Line(
                    text,
                    min(self._n_link_chars, len(text)),
                    self._n_tags,
                    *location,
                    *flags,
                )
            )
            self._n_tags, self._shared_depth = 0, len(self._open)
        self._pieces, self._n_link_chars = [], 0

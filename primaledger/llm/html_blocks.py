"""Split a web page into text blocks, each tagged with the page region implied by its markup."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disclaimer foot footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_MAIN_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
_COMMENT_KEYWORDS = frozenset("comment comments replies reply".split())
# Modifier classes such as `has-sidebar` or `tag-cookies` do not identify an element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S+"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Character references with thousands of digits exceed Python's integer conversion limit.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")


class Region(IntEnum):
    """Page regions, ordered from least to most likely to contain the main text."""

    UNSEEN = 0
    FURNITURE = 1
    UNMARKED = 2
    MAIN = 3
    ARTICLE = 4


@dataclass(frozen=True)
class Block:
    text: str
    link_chars: int
    heading: str | None
    region: Region

    @property
    def is_title(self) -> bool:
        return self.heading == "h1"

    @property
    def is_furniture(self) -> bool:
        return self.region is Region.FURNITURE


class BoilerplateMarker(NamedTuple):
    """The markup that flags an element as boilerplate. Matching elements share a marker."""

    tag: str
    role: str | None
    names: frozenset[str]

    @property
    def names_comments(self) -> bool:
        return (
            bool(self.names & _COMMENT_KEYWORDS)
            and not self.names & _MAIN_CONTENT_KEYWORDS
        )


class Page(NamedTuple):
    """The text blocks of a parsed page.

    `groups` holds the block range of each element with multiple blocks, inner elements first.
    `marked` maps each marker to the block ranges of its outermost elements, in page order.
    """

    blocks: list[Block]
    groups: list[slice]
    marked: dict[BoilerplateMarker, list[slice]]


class _Element(NamedTuple):
    tag: str
    region: Region
    in_link: bool
    heading: str | None
    first_block: int
    mark: BoilerplateMarker | None = None


def parse_page(
    html: str, ignored_markers: frozenset[BoilerplateMarker] = frozenset()
) -> Page:
    """Parse HTML into its visible, non-empty text blocks, in page order.

    Character references are decoded and whitespace is collapsed. Markers in `ignored_markers` do
    not flag their elements as boilerplate.
    """
    parser = _BlockParser(ignored_markers)
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return Page(parser.blocks, parser.groups, parser.marked)


def _classify_element(
    tag: str,
    attributes: dict[str, str],
    parent_region: Region,
    ignored_markers: frozenset[BoilerplateMarker],
) -> tuple[Region, BoilerplateMarker | None]:
    if (
        parent_region is Region.UNSEEN
        or tag in _HIDDEN_TAGS
        or _is_hidden(tag, attributes)
    ):
        return Region.UNSEEN, None
    role = attributes.get("role")
    # A page has one main element, so its ancestors are layout wrappers regardless of their names.
    if "main" in (tag, role):
        return max(parent_region, Region.MAIN), None
    if tag in ("html", "body"):
        return parent_region, None
    names = _extract_name_tokens(attributes)
    is_page_header = (
        tag == "header" or "header" in names
    ) and parent_region <= Region.UNMARKED
    has_boilerplate_hint = role in _BOILERPLATE_ROLES or names & _BOILERPLATE_KEYWORDS
    if tag in _BOILERPLATE_TAGS or is_page_header or has_boilerplate_hint:
        marker = BoilerplateMarker(tag, role, frozenset(names))
        if marker not in ignored_markers:
            return Region.FURNITURE, marker
    if parent_region is Region.FURNITURE:
        return parent_region, None
    if "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
        return Region.ARTICLE, None
    return (
        max(parent_region, Region.MAIN)
        if tag in _BLOCK_TAGS and names & _MAIN_CONTENT_KEYWORDS
        else parent_region
    ), None


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    if not attributes or tag in ("html", "body"):
        return False
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _extract_name_tokens(attributes: dict[str, str]) -> set[str]:
    if "class" not in attributes and "id" not in attributes:
        return set()
    names = _MODIFIER_CLASS_PATTERN.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    return {word.lower() for word in _NAME_TOKEN_PATTERN.findall(names)}


class _BlockParser(HTMLParser):
    """HTML parser that tracks open elements and tolerates missing or unmatched end tags."""

    def __init__(self, ignored_markers: frozenset[BoilerplateMarker]) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.groups: list[slice] = []
        self.marked: dict[BoilerplateMarker, list[slice]] = defaultdict(list)
        self._ignored = ignored_markers
        self._open = [_Element("", Region.UNMARKED, False, None, 0)]
        self._open_tags: Counter[str] = Counter()
        self._open_marks: Counter[BoilerplateMarker] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._holder = self._open[0]
        self._interrupted: list[tuple[list[str], int, _Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self._close("a")
        elif tag in _BLOCK_TAGS:
            innermost = self._open[-1].tag
            if innermost == "p" or (innermost == tag and tag in _CLOSED_BY_SIBLING):
                self._close(innermost)
            self._end_block()
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        heading = tag if tag in _HEADING_TAGS else parent.heading
        region, marker = _classify_element(
            tag, attributes, parent.region, self._ignored
        )
        self._open.append(
            _Element(tag, region, in_link, heading, len(self.blocks), marker)
        )
        self._open_tags[tag] += 1
        if marker:
            self._begin_marked(marker)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.region is Region.UNSEEN:
            return
        self._pieces.append(data)
        if not data.isspace():
            self._holder = element
        if element.in_link:
            self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class raises on unknown ones."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Drop a truncated trailing tag or comment, which the base class would emit as text."""
        if _MARKUP_START_PATTERN.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()
        while len(self._open) > 1:
            self._close(self._open[-1].tag)
            self._end_block()

    def _begin_marked(self, marker: BoilerplateMarker) -> None:
        """Enter a boilerplate element. If inline, suspend the enclosing block until it closes."""
        self._open_marks[marker] += 1
        if marker.tag not in _BLOCK_TAGS:
            self._interrupted.append((self._pieces, self._link_chars, self._holder))
            self._pieces, self._link_chars = [], 0

    def _end_marked(self, marker: BoilerplateMarker, first_block: int) -> None:
        self._end_block()
        if marker.tag not in _BLOCK_TAGS:
            self._pieces, self._link_chars, self._holder = self._interrupted.pop()
        self._open_marks[marker] -= 1
        if not self._open_marks[marker] and first_block < len(self.blocks):
            self.marked[marker].append(slice(first_block, len(self.blocks)))

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._holder
            self.blocks.append(
                Block(text, self._link_chars, element.heading, element.region)
            )
        self._pieces.clear()
        self._link_chars = 0

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            element = self._open.pop()
            if element.mark:
                self._end_marked(element.mark, element.first_block)
            elif self._pieces and tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = element.tag
            span = slice(element.first_block, len(self.blocks))
            self._open_tags[closed_tag] -= 1
            if span.stop - span.start > 1 and closed_tag not in ("html", "body"):
                self.groups.append(span)

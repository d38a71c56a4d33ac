"""Split an HTML page into leaf blocks: runs of visible text between block-level tags.

Real pages contain unclosed tags and duplicate end tags. The parser recovers from the common cases as browsers do.
It runs in a single pass without recursion, so it can handle very large or deeply nested pages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is raw text rather than markup, and elements whose text is not visible page content.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Start tag -> (tags it implicitly closes, scope boundary tags). An intervening boundary tag prevents the close.
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([A-Za-z][^\s/>]*) ((?: [^>=]+ | =\s*(?:"[^"]*"|'[^']*')? )*) (?:>|\Z)
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]* (?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{64,};?")


@dataclass(eq=False)
class Element:
    """A block-level element. ``names`` holds its class, id, role and itemprop attribute values."""

    tag: str
    names: str
    parent: Element | None


@dataclass
class Block:
    """A text block with character references decoded and whitespace collapsed. ``link_share`` is its link density."""

    text: str
    link_share: float
    element: Element


@dataclass
class Page:
    """A parsed page: block-level elements (parents before children) and leaf blocks in document order."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse a full HTML page into leaf blocks. Line breaks are treated as whitespace."""
    parser, position = _PageParser(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        closing, name, attributes = markup.groups()
        tag = (name or "").lower()
        if closing:
            parser.end(tag)
        elif tag in RAW_TEXT_TAGS:
            position = (
                position
                if attributes.endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            )
        elif tag:
            parser.start(tag, attributes)
    parser.text(html[position:])
    parser.end_block()
    return parser.page


class _PageParser:
    def __init__(self) -> None:
        root = Element("html", "", None)
        self.page = Page([root], [])
        # Stack of open elements: (tag name, nearest block-level element including itself, hidden flag).
        self._open = [("", root, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._linked = 0

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self.end_block()
            self._end_implied(("p",), ("button", "object", "svg", "template"))
            if self._open[-1][0] in HEADINGS and (tag == "p" or tag in HEADINGS):
                self._close_from(len(self._open) - 1)
        if tag in IMPLIED_END_TAGS:
            self._end_implied(*IMPLIED_END_TAGS[tag])
        if tag == "br":
            self.text(" ")
        if tag in VOID_TAGS or (
            tag not in BLOCK_TAGS and tag != "a" and attribute_text.endswith("/")
        ):
            return

        _, element, hidden = self._open[-1]
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attribute_text)
        }
        hidden_by_style = _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
        hidden |= tag in IGNORED_TAGS or "hidden" in attributes or hidden_by_style
        if tag in BLOCK_TAGS:
            names = [
                attributes[name]
                for name in ("class", "id", "role", "itemprop")
                if name in attributes
            ]
            element = Element(tag, " ".join(names), element)
            self.page.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element, hidden))

    def end(self, tag: str) -> None:
        if tag == "p":
            self.end_block()
        elif tag == "br":
            self.text(" ")
        depth = self._innermost(HEADINGS if tag in HEADINGS else (tag,))
        _, element, hidden = self._open[depth]
        # A misnested inline formatting end tag does not close blocks opened after its start tag.
        if tag in BLOCK_TAGS or tag == "a" or hidden or element is self._open[-1][1]:
            self._close_from(depth)

    def text(self, raw: str) -> None:
        if not self._open[-1][2]:
            text = unescape(_OVERLONG_CHAR_REF.sub("�", raw)) if "&" in raw else raw
            self._pieces.append(text)
            if self._depths["a"]:
                self._linked += len(text.strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.page.blocks.append(
                    Block(text, min(1.0, self._linked / len(text)), self._open[-1][1])
                )
            self._pieces, self._linked = [], 0

    def _end_implied(
        self, tags: tuple[str, ...], boundary_tags: tuple[str, ...]
    ) -> None:
        if (depth := self._innermost(tags)) and depth > self._innermost(boundary_tags):
            self._close_from(depth)

    def _innermost(self, tags: frozenset[str] | tuple[str, ...]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            if self._open[-1][0] in BLOCK_TAGS:
                self.end_block()
            self._depths[self._open.pop()[0]].pop()

"""Parse a possibly malformed HTML page into its title, links and leaf blocks of visible text."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

# HTML elements grouped by how they affect text flow.
BLOCK_TAGS = (
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table "
    "td th tr ul"
).split()
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script select style svg template textarea title".split()
_SIBLINGS_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_SIBLINGS_CLOSED_BY["tr"] = ("td", "th", "tr")

_BLOCK_TAG_SET = frozenset(BLOCK_TAGS)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|!--.*?(?:-->|\Z)|[!?/][^>]*>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


class Element(NamedTuple):
    """A block-level element. ``parent`` is an index into ``Page.elements``, where index 0 is the document root."""

    tag: str
    raw_attributes: str
    parent: int
    depth: int


class Block(NamedTuple):
    """A run of text with no block boundary inside.

    ``shared_depth`` is the depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    element: int
    linked_share: float
    shared_depth: int


@dataclass
class Page:
    """A parsed page. ``references`` holds the tag and raw attributes of each anchor, image, link and meta element."""

    title: str = ""
    elements: list[Element] = field(default_factory=lambda: [Element("html", "", 0, 0)])
    blocks: list[Block] = field(default_factory=list)
    references: list[tuple[str, str]] = field(default_factory=list)


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Return attribute values keyed by lowercase name, keeping the first value for duplicate names."""
    return {
        name.lower(): _unescape("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
    }


def parse_page(markup: str) -> Page:
    """Parse HTML into a ``Page``, decoding character references and trimming and collapsing whitespace in blocks."""
    parser, pos = _PageParser(), 0
    while match := _MARKUP.search(markup, pos):
        if match.start() > pos:
            parser.text(markup[pos : match.start()])
        pos = match.end()
        closing_slash, tag, raw_attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag in _RAW_TEXT_ENDS and not raw_attributes.endswith("/"):
            end_match = _RAW_TEXT_ENDS[tag].search(markup, pos)
            if tag == "title" and not parser.page.title:
                parser.page.title = " ".join(
                    _unescape(markup[pos : end_match.start()]).split()
                )
            pos = end_match.end()
        else:
            parser.open(tag, raw_attributes)
    parser.text(markup[pos:])
    parser.end_block()
    return parser.page


def _unescape(text: str) -> str:
    """Decode HTML character references, truncating decimal ones to eight significant digits.

    Python rejects integer strings with thousands of digits, and eight digits already exceed the Unicode range.
    """
    return html.unescape(
        _OVERLONG_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
    )


class _PageParser:
    """Tracks the stack of open block elements and infers the end tags that are optional in HTML."""

    def __init__(self) -> None:
        self.page = Page()
        self._stack, self._open_tags = [0], Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._linked = 0
        self._shared_depth = 0

    def text(self, raw_text: str) -> None:
        self._pieces.append(_unescape(raw_text))
        if self._in_link:
            self._linked += len(self._pieces[-1].strip())

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAG_SET:
            self.end_block()
            tags_to_close = ("p", *_SIBLINGS_CLOSED_BY.get(tag, ()))
            while self.page.elements[self._stack[-1]].tag in tags_to_close:
                self._pop()
            self.page.elements.append(
                Element(tag, raw_attributes, self._stack[-1], len(self._stack))
            )
            self._stack.append(len(self.page.elements) - 1)
            self._open_tags[tag] += 1
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in ("a", "img", "link", "meta"):
            self.page.references.append((tag, raw_attributes))
            self._in_link |= tag == "a" and "href" in raw_attributes.lower()

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAG_SET:
            self.end_block()
            if self._open_tags[tag]:
                while self._pop() != tag:
                    pass
        elif tag == "a":
            self._in_link = False

    def _pop(self) -> str:
        tag = self.page.elements[self._stack.pop()].tag
        self._open_tags[tag] -= 1
        self._shared_depth = min(self._shared_depth, len(self._stack) - 1)
        return tag

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_density = min(self._linked / len(text), 1.0)
                self.page.blocks.append(
                    Block(text, self._stack[-1], link_density, self._shared_depth)
                )
                self._shared_depth = len(self._stack) - 1
            self._pieces, self._linked = [], 0

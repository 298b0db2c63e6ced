"""Parse HTML into *leaf blocks*: runs of visible text between block tags and line breaks.

Parsing follows browser behaviour where it affects text: end tags may be missing or unmatched,
scripts may contain tags, and a page may be truncated anywhere. Runtime is linear in page length.
"""

import html
import re
from collections import defaultdict
from dataclasses import dataclass

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
# A start tag implicitly closes these elements, unless one of the containers was opened after them.
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits; eight already exceed the Unicode range.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element. ``names`` holds its class, id and role; ``place`` is its document position."""

    tag: str
    names: str = ""
    parent: "Element | None" = None
    place: int = 0
    depth: int = 0
    is_link: bool = False
    is_unseen: bool = False
    is_open: bool = True


@dataclass(slots=True)
class Block:
    """A run of text and its enclosing block element.

    ``holder`` is the innermost element that contains all of the text. ``n_closed`` is the number of
    block elements closed since the previous block.
    """

    text: str
    element: Element
    holder: Element
    link_share: float
    n_closed: int


class Page:
    """A parsed HTML page, with its ``elements`` and ``blocks`` in document order."""

    def __init__(self, markup: str):
        root = Element("body")
        self.elements, self.blocks = [root], []
        self._stack = [root]
        self._open_blocks = [root]
        self._open_by_tag = defaultdict(list)
        self._parts = []
        self._holder = None
        self._n_linked = 0
        self._n_closed = 0
        offset = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            if match.start() > offset:
                self._add_text(markup[offset : match.start()])
            offset = match.end()
            _, is_end_tag, tag, attributes = match.groups()
            if tag and (tag := tag.lower()) not in _DOCUMENT_TAGS:
                self._end(tag) if is_end_tag else self._start(tag, attributes)
        self._add_text(markup[offset:])
        self._finish_block()

    def _add_text(self, text: str) -> None:
        current = self._stack[-1]
        if current.is_unseen:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
        self._parts.append(text)
        if text and not text.isspace():
            self._n_linked += len(text) * current.is_link
            self._holder = self._holder or current
            while not self._holder.is_open:
                self._holder = self._holder.parent

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_implied(tag)
        elif tag == "a":
            self._end(tag)
        if (tag in BLOCK_TAGS or tag == "br") and not self._stack[-1].is_unseen:
            self._finish_block()
        if tag in _VOID_TAGS or attributes.endswith("/") and tag in _NON_TEXT_TAGS:
            return
        parent = self._stack[-1]
        names, is_hidden = _parse_attributes(attributes) if attributes else ("", False)
        is_invisible = parent.is_unseen or is_hidden or tag in _NON_TEXT_TAGS
        is_link = parent.is_link or tag == "a"
        position = len(self.elements)
        depth = len(self._stack)
        element = Element(tag, names, parent, position, depth, is_link, is_invisible)
        self.elements.append(element)
        self._stack.append(element)
        self._open_by_tag[tag].append(element)
        if tag in BLOCK_TAGS:
            self._open_blocks.append(element)

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` element. An inline tag never closes a visible block."""
        if tag in HEADINGS and self._open_blocks[-1].tag in HEADINGS:
            tag = self._open_blocks[-1].tag
        if tag_stack := self._open_by_tag.get(tag):
            element = tag_stack[-1]
            block = self._open_blocks[-1]
            if tag in BLOCK_TAGS or element.is_unseen or element.depth > block.depth:
                self._close_from(element.depth)

    def _end_implied(self, tag: str) -> None:
        if self._open_blocks[-1].tag == "p":
            self._close_from(self._open_blocks[-1].depth)
        if tag in _IMPLICIT_CLOSE_RULES:
            sibling_depth, container_depth = map(
                self._deepest_open, _IMPLICIT_CLOSE_RULES[tag]
            )
            if sibling_depth > container_depth:
                self._close_from(sibling_depth)

    def _deepest_open(self, tags: tuple[str, ...]) -> int:
        depths = (
            tag_stack[-1].depth
            for tag_stack in map(self._open_by_tag.get, tags)
            if tag_stack
        )
        return max(depths, default=0)

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack.pop()
            if element is self._open_blocks[-1]:
                if not element.is_unseen:
                    self._finish_block()
                    self._n_closed += 1
                self._open_blocks.pop()
            self._open_by_tag[element.tag].pop()
            element.is_open = False

    def _finish_block(self) -> None:
        if self._holder:
            raw_text = "".join(self._parts)
            text = " ".join(raw_text.split())
            link_density = self._n_linked / len(raw_text)
            element = self._open_blocks[-1]
            self.blocks.append(
                Block(text, element, self._holder, link_density, self._n_closed)
            )
            self._holder, self._n_linked, self._n_closed = None, 0, 0
        self._parts.clear()


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's class, id and role as one string, and whether the element is hidden."""
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        [values[name] for name in ("class", "id", "role") if name in values]
    )
    return names, "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )

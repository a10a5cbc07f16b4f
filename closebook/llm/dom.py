"""Parse a web page into a tree of block elements, with the visible text as leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from html import unescape
from typing import NamedTuple

from closebook.llm.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_DEPTH = 100
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LAYOUT_TAGS = frozenset("article center div main section table td tr".split())
# Up to this many unnamed sibling layout elements are treated as page sections; more form a list.
MAX_PARTS = 12

_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table td th tr ul""".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements with optional end tags: start tag -> (tags it implicitly closes, scope boundary tags).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}

# Matches a comment, declaration or tag. Unclosed markup consumes the rest of the input, so no text
# is scanned twice.
_MARKUP = re.compile(
    r"""<!--.*?(?:--!?>|\Z) | <[!?][^>]*+>?
    | <(/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+" | '[^']*+')?+)*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node(NamedTuple):
    """An element, or a text block if ``tag`` is empty. Nodes are listed in document order.

    ``parent`` is the index of the enclosing element, and ``names`` holds the tokens of the class,
    id and role attributes. ``link_chars`` is the number of text characters inside links.
    """

    parent: int
    tag: str
    names: tuple[str, ...] = ()
    text: str = ""
    link_chars: int = 0


class Tree:
    """A page's nodes, addressed by index. The body is at index 0."""

    def __init__(self, nodes: list[Node]):
        self.entries = nodes
        self.blocks = [index for index, node in enumerate(nodes) if node.text]
        self.children = defaultdict(list)
        self._ends = list(range(1, len(nodes) + 1))
        for index, node in enumerate(nodes):
            self.children[node.parent].append(index)
        for index in range(len(nodes) - 1, 0, -1):
            parent = nodes[index].parent
            self._ends[parent] = max(self._ends[parent], self._ends[index])

    def tag(self, index: int) -> str:
        return self.entries[index].tag

    def span(self, index: int) -> range:
        """Return the index range of a node and its descendants."""
        return range(index, self._ends[index])

    def ancestors(self, index: int) -> Iterator[int]:
        while index > 0:
            index = self.entries[index].parent
            yield index

    def is_container(self, index: int) -> bool:
        """Return whether a node is a layout element that does not just wrap a single text block."""
        return self.tag(index) in LAYOUT_TAGS and (
            len(self.span(index)) != 2 or self.tag(index + 1) != ""
        )

    def holder(self, block_index: int) -> int:
        """Return the index of a block's nearest container ancestor, falling back to the body."""
        return next(filter(self.is_container, self.ancestors(block_index)), 0)


def parse(html: str) -> list[Node]:
    """Parse HTML into a list of nodes, without ever failing on malformed markup.

    Unmatched end tags are ignored, and text nested beyond ``MAX_DEPTH`` is attached to an ancestor.
    """
    builder = _TreeBuilder()
    pos = 1 if html.startswith("\ufeff") else 0
    while markup := _MARKUP.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        pos = markup.end()
        is_self_closing = attributes.endswith("/")
        if is_end_tag:
            builder.end_tag(tag)
        elif tag in _RAW_TEXT_ENDS and not is_self_closing:
            pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
        elif tag and not (is_self_closing and tag in _INVISIBLE_TAGS):
            attr_pairs = _ATTRIBUTE.findall(attributes)
            builder.start_tag(tag, {name.lower(): value for name, value in attr_pairs})
    builder.add_text(html[pos:])
    builder.end_block()
    return builder.entries


class _TreeBuilder:
    def __init__(self):
        self.entries = [Node(-1, "body")]
        self.open = [0]
        self.pieces: list[str] = []
        self.link_chars = 0
        self.in_link = False
        self.after_break = False
        self.unseen: list[str] = []

    def start_tag(self, tag: str, attrs: dict[str, str]) -> None:
        if self.unseen:
            if tag not in _VOID_TAGS and len(self.unseen) < MAX_DEPTH:
                self.unseen.append(tag)
        elif tag in _BLOCK_TAGS:
            self._open_block(tag, attrs)
        elif tag == "hr" or (tag == "br" and self.after_break):
            self.end_block()
        elif tag == "br":
            self.pieces.append(" ")
            self.after_break = True
        elif tag in _INVISIBLE_TAGS or (tag in ("span", "a") and _is_hidden(attrs)):
            self.unseen.append(tag)
        elif tag == "a":
            self.in_link = "href" in attrs

    def end_tag(self, tag: str) -> None:
        if tag in self.unseen:
            while self.unseen.pop() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._close(HEADINGS if tag in HEADINGS else {tag})
        elif tag == "a":
            self.in_link = False

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self.unseen:
            text = (
                unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self.pieces.append(text)
            self.link_chars += len(text.strip()) if self.in_link else 0
            self.after_break = self.after_break and text.isspace()

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.entries.append(
                Node(self.open[-1], "", (), text, min(self.link_chars, len(text)))
            )
        self.pieces, self.link_chars, self.after_break = [], 0, False

    def _open_block(self, tag: str, attrs: dict[str, str]) -> None:
        self.end_block()
        current_tag = self.entries[self.open[-1]].tag
        if current_tag == "p" or (current_tag in HEADINGS and tag != "div"):
            self.open.pop()
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if len(self.open) < MAX_DEPTH:
            self.entries.append(Node(self.open[-1], tag, _extract_name_tokens(attrs)))
            self.open.append(len(self.entries) - 1)

    def _close(
        self, tags: Collection[str], boundary_tags: Collection[str] = ()
    ) -> None:
        """Close the innermost open element matching ``tags``, along with its open descendants."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.entries[self.open[depth]].tag
            if tag in boundary_tags:
                return
            if tag in tags:
                self.end_block()
                self.in_link, self.unseen = False, []
                del self.open[depth:]
                return


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))


def _extract_name_tokens(attrs: dict[str, str]) -> tuple[str, ...]:
    if not attrs:
        return ()
    values = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    tokens = {token.lower() for token in _NAME_PART.findall(values)}
    return tuple(sorted(tokens | {"#hidden"} if _is_hidden(attrs) else tokens))

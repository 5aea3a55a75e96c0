"""A lenient HTML parser that builds a tree of block elements, selected inline elements and text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Sequence
from dataclasses import dataclass
from html import unescape

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup label legend li main menu nav ol p pre section
    summary table td th tr ul""".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b cite code del em font i ins kbd mark q s small span strong sub sup time u".split()
)
_BREAK_TAGS = frozenset("br hr".split())
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_IGNORED_TAGS = frozenset(
    """audio canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_RAW_TEXT_TAGS = ("script", "style")
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "p": tuple(HEADING_TAGS),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_RELEVANT_ATTR_PATTERN = re.compile(
    r"(?<![\w-])(?:class|id|role)\s*=|hidden|display\s*:", re.IGNORECASE
)
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """An element or text node. Sizes and flags are aggregated over its subtree."""

    tag: str
    parent: int
    depth: int
    attributes: str = ""
    text: str = ""
    size: int = 0
    link_size: int = 0
    has_control: bool = False
    last: int = 0
    """Index of the last descendant, or of this node if it is a leaf."""
    block: int = 0
    """Index of the nearest enclosing block element, which may be this node."""
    is_inline: bool = False
    """True if the node is not a block element and contains none."""
    joint: str | None = None
    """Separator (a space or empty) from the previous text node, if this one continues its block."""


@dataclass(frozen=True)
class Page:
    title: str
    nodes: list[Node]
    """Nodes in document order, starting with a root whose parent is -1."""

    def blocks(self) -> list[list[int]]:
        """Return the text node indices of each text block."""
        text_blocks: list[list[int]] = []
        for index, node in enumerate(self.nodes):
            if node.joint is not None:
                text_blocks[-1].append(index)
            elif node.text:
                text_blocks.append([index])
        return text_blocks

    def spell(self, node_indices: Sequence[int], excluded: Container[int] = ()) -> str:
        """Return the text of a block, omitting the ``excluded`` text nodes."""
        if len(node_indices) == 1:
            return (
                "" if node_indices[0] in excluded else self.nodes[node_indices[0]].text
            )
        nodes = ((self.nodes[index], index not in excluded) for index in node_indices)
        return " ".join(
            "".join(
                (node.joint or "") + node.text * is_included
                for node, is_included in nodes
            ).split()
        )


def _decode_text(text: str) -> str:
    if "&" in text:
        text = unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("�", text))
    return text


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("#page", -1, 0)]
        self.open = [0]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_size = 0
        self.in_link = False
        self.joint: str | None = None

    def add_text(self, text: str) -> None:
        self.pieces.append(_decode_text(text))
        self.link_size += self.in_link * len(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self.ended_by(tag)
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(open_tag)
            parent, depth = self.open[-1], len(self.open)
            self.open_element(
                Node(tag, parent, depth, attributes, block=len(self.nodes))
            )
        elif (
            "-" in tag
            or tag in _INLINE_TAGS
            and (self.open_tags[tag] or _RELEVANT_ATTR_PATTERN.search(attributes))
        ):
            self.end_run()
            self.open_element(self.inline(tag, attributes=attributes))
        elif tag in _BREAK_TAGS:
            self.pieces.append(" ")
        if tag == "a":
            self.in_link = "href" in attributes.lower()
        elif tag in _FORM_CONTROL_TAGS:
            self.nodes[self.open[-1]].has_control = True

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag in _BLOCK_TAGS or tag == "a":
            self.in_link = False
        if self.open_tags.get(tag):
            self.close(tag)

    def ended_by(self, tag: str) -> str:
        """Return the tag of the open element that a block start tag may implicitly close.

        Tags in ``_IMPLIED_END_TAGS``, such as list items and paragraphs, skip open inline elements.
        """
        current_node = self.nodes[self.open[-1]]
        return (
            self.nodes[current_node.block].tag
            if tag in _IMPLIED_END_TAGS
            else current_node.tag
        )

    def inline(self, tag: str, **fields: object) -> Node:
        parent, depth = self.open[-1], len(self.open)
        return Node(
            tag, parent, depth, block=self.nodes[parent].block, is_inline=True, **fields
        )

    def open_element(self, node: Node) -> None:
        self.open.append(len(self.nodes))
        self.nodes.append(node)
        self.open_tags[node.tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        self.end_run()
        while True:
            closed = self.nodes[self.open.pop()]
            self.open_tags[closed.tag] -= 1
            self.joint = self.joint if closed.is_inline else None
            if closed.tag == tag:
                return

    def end_block(self) -> None:
        self.end_run()
        self.joint = None

    def end_run(self) -> None:
        if not self.pieces:
            return
        raw_text = "".join(self.pieces)
        if self.joint is not None and raw_text[:1].isspace():
            self.joint = " "
        if text := " ".join(raw_text.split()):
            sizes = {"size": len(text), "link_size": min(self.link_size, len(text))}
            self.nodes.append(
                self.inline(TEXT_TAG, text=text, joint=self.joint, **sizes)
            )
            self.joint = " " if raw_text[-1].isspace() else ""
        self.pieces, self.link_size = [], 0

    def finish(self) -> list[Node]:
        self.end_run()
        for index in range(len(self.nodes) - 1, 0, -1):
            node = self.nodes[index]
            parent = self.nodes[node.parent]
            node.last = node.last or index
            parent.last = parent.last or node.last
            parent.size += node.size
            parent.link_size += node.link_size
            parent.has_control |= node.has_control
            parent.is_inline &= node.is_inline
        return self.nodes


def parse(html: str) -> Page:
    """Parse HTML into a :class:`Page`. Accepts any input; unclosed elements end with their parent.

    Character references are decoded and whitespace is collapsed within each text node. Comments,
    scripts, styles and embedded objects are dropped. An inline element becomes a node only if it is
    a custom element or has an identifying attribute such as ``class`` or ``id``, since it could
    then be an ad or other boilerplate in the middle of a paragraph.
    """
    builder, title, position = _TreeBuilder(), "", 0
    unclosed_tags: set[str] = set()
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        slash, name, attributes = match.groups("")
        tag = name.lower()
        if slash:
            builder.end(tag)
            continue
        builder.start(tag, attributes)
        is_self_closing = attributes.endswith("/") and tag not in _RAW_TEXT_TAGS
        if tag in _IGNORED_TAGS and tag not in unclosed_tags and not is_self_closing:
            end_tag_match = re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE).search(
                html, position
            )
            if end_tag_match:
                if tag == "title" and not title:
                    title = " ".join(
                        _decode_text(html[position : end_tag_match.start()]).split()
                    )
                position = end_tag_match.start()
            elif tag in _RAW_TEXT_TAGS and not attributes.endswith(('"/', "'/", " /")):
                position = len(html)
            else:
                unclosed_tags.add(tag)
    builder.add_text(html[position:])
    return Page(title, builder.finish())

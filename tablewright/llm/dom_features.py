"""Per-node DOM features for classifying a node independently of its parent's and children's labels."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from itertools import takewhile
from typing import NamedTuple

from tablewright.llm.dom import HEADING_TAGS, TEXT_TAG, Node, Page

# Keywords in class names, ids and ARIA roles, grouped by the page role they usually indicate.
ROLE_WORDS = {
    "article": "article content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs links menu nav navbar navigation pager pagination toc",
    "header": "banner brand header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar tags widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising promo sponsor sponsored",
    "share": "share sharing social toolbar",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment comments discussion disqus feedback replies reply responses",
}
# Role keywords that are just as likely to be the topic of a section whose id repeats its title.
AMBIGUOUS_ROLE_WORDS = frozenset(
    """advertising brand complementary consent copyright discussion feedback foot form legal links
    modal popular rail related responses search sharing side social tags""".split()
)
ROLE_TAGS = {
    "article": ["article", "main"],
    "menu": ["nav"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "form": ["form"],
}

_ROLE_BY_WORD = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}
_ROLE_BY_TAG = {tag: role for role, tags in ROLE_TAGS.items() for tag in tags}
_NAME_ATTR_PATTERN = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_ATTR_PATTERN = re.compile(
    r"""\shidden(?:\s*=|\s*$|\s+[\w-]+=)|aria-hidden=.?true|display\s*:\s*none"""
)
_PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote", "li", "ul", "ol"}
_SECTION_CONTENT_TAGS = _PROSE_TAGS | {"section", "figure", "table", "dl"}


class Names(NamedTuple):
    """Lowercase tokens from an element's naming attributes, and whether it is hidden."""

    classes: tuple[str, ...]
    """Tokens from the class, the ARIA role and, for a custom element, the tag name."""
    id: tuple[str, ...]
    is_hidden: bool

    @property
    def roles(self) -> set[str]:
        """The page roles the tokens suggest, plus ``hidden`` for a hidden element."""
        matched = {
            _ROLE_BY_WORD[word]
            for word in (*self.classes, *self.id)
            if word in _ROLE_BY_WORD
        }
        return matched | {"hidden"} if self.is_hidden else matched


@lru_cache(maxsize=1_024)
def names_of(tag: str, attributes: str) -> Names:
    """Parse the class, id and role tokens and the hidden flag from a start tag."""
    classes = tag.split("-") if "-" in tag else []
    ids = []
    for attribute, value in _NAME_ATTR_PATTERN.findall(attributes):
        words = map(str.lower, _NAME_WORD_PATTERN.findall(value))
        (ids if attribute.lower() == "id" else classes).extend(words)
    return Names(
        tuple(classes), tuple(ids), bool(_HIDDEN_ATTR_PATTERN.search(attributes))
    )


def get_semantic_role(node: Node) -> str | None:
    """Return the page role implied by an element's semantic HTML tag, if any."""
    return _ROLE_BY_TAG.get(node.tag)


def extract_node_features(page: Page) -> list[list[str]]:
    """Return each node's feature names, covering markup, text statistics and page position."""
    nodes = page.nodes
    headline = _find_headline(page)
    section = _find_headline_section(nodes, headline)
    densest = _find_densest_container(nodes)
    non_link_size = nodes[0].size - nodes[0].link_size + 1

    def get_position(index: int, reference: int | None) -> str:
        if reference is None:
            return "none"
        if index < reference:
            return "above" if nodes[index].last >= reference else "before"
        return (
            "at"
            if index == reference
            else "in" if index <= nodes[reference].last else "after"
        )

    features = []
    for index, node in enumerate(nodes):
        link_density = 4 * node.link_size // (node.size or 1)
        section_pos = get_position(index, section)
        densest_pos = get_position(index, densest)
        if node.tag == TEXT_TAG and nodes[node.parent].is_inline:
            node_features = ["text in inline"]
        elif node.tag == TEXT_TAG:
            parent_tag = nodes[node.parent].tag
            node_features = [
                f"text in {parent_tag}",
                f"text links {link_density}",
                f"text {section_pos} {densest_pos}",
            ]
        elif not node.size:
            node_features = ["empty"]
        elif node.is_inline:
            roles = sorted(names_of(node.tag, node.attributes).roles)
            node_features = ["inline", *(f"inline role {role}" for role in roles)]
        else:
            headline_pos = get_position(index, headline)
            node_features = [
                f"tag {node.tag}",
                f"tag {node.tag} links {link_density}",
                f"tag {node.tag} headline {headline_pos}",
                f"size {node.size.bit_length() // 2} links {link_density}",
                f"share {5 * (node.size - node.link_size) // non_link_size}",
                f"place {headline_pos} {section_pos} {densest_pos}",
                f"section {section_pos}",
                f"control {node.has_control} {headline_pos}",
            ]
            node_features += _extract_name_features(
                nodes, index, headline_pos, section_pos
            )
        features.append(node_features)
    return features


def _extract_name_features(
    nodes: list[Node], index: int, headline_pos: str, section_pos: str
) -> list[str]:
    """Return a block's name and role features. An id that may be a topic gets separate features."""
    node, features = nodes[index], []
    names = names_of(node.tag, node.attributes)
    if names.id and _is_topic_id(names.id, nodes, index):
        structure, names = _classify_structure(nodes, index), names._replace(id=())
        features += [
            f"subject {structure}",
            f"subject {structure} {section_pos}",
            f"subject {node.tag} {structure}",
        ]
    features += [f"name {word}" for word in (*names.classes, *names.id)]
    if roles := (names.roles | {get_semantic_role(node)}) - {None}:
        features += [f"role {role}" for role in sorted(roles)]
        features += [f"aside {headline_pos}"] if roles != {"article"} else []
    return features


def _is_topic_id(words: tuple[str, ...], nodes: list[Node], index: int) -> bool:
    """Check whether an id's role keywords are all ambiguous, or part of a longer heading it repeats."""
    role_words = {
        word for word in words if _ROLE_BY_WORD.get(word, "article") != "article"
    }
    if role_words <= AMBIGUOUS_ROLE_WORDS:
        return bool(role_words)
    heading = index if nodes[index].tag in HEADING_TAGS else index + 1
    if nodes[heading].tag not in HEADING_TAGS or all(
        word in _ROLE_BY_WORD for word in words
    ):
        return False
    descendants = range(heading + 1, nodes[heading].last + 1)
    inline_nodes = takewhile(
        lambda node: node.is_inline, map(nodes.__getitem__, descendants)
    )
    title = " ".join(node.text for node in inline_nodes).lower()
    return all(word in title for word in words)


def _classify_structure(nodes: list[Node], index: int) -> str:
    """Classify an element's structure to indicate whether it resembles part of an article."""
    child_tags, child = [], index + 1
    while child <= nodes[index].last:
        child_tags += [nodes[child].tag] if nodes[child].size else []
        child = nodes[child].last + 1
    if nodes[index].has_control or 2 * nodes[index].link_size > nodes[index].size:
        return "heading" if nodes[index].tag in HEADING_TAGS else "tool"
    if nodes[index].tag in _PROSE_TAGS:
        return "heading" if nodes[index].tag in HEADING_TAGS else "prose"
    if not _SECTION_CONTENT_TAGS.issuperset(child_tags):
        return "box"
    return "titled" if child_tags[0] in HEADING_TAGS else "prose"


def _find_headline(page: Page) -> int | None:
    """Find the last text node of the longest h1 or h2 in the title, else of the first link-free h1."""
    nodes, best = page.nodes, (0, False, 0)
    for runs in page.blocks():
        if (block_tag := nodes[nodes[runs[0]].block].tag) in ("h1", "h2"):
            text = page.spell(runs)
            has_link = any(nodes[run].link_size for run in runs)
            match_length = len(text) * (text in page.title)
            if match_length or (block_tag == "h1" and not has_link):
                best = max(
                    best, (match_length, block_tag == "h1" and not has_link, -runs[-1])
                )
    return -best[2] or None


def _find_headline_section(nodes: list[Node], headline: int | None) -> int | None:
    """Find the headline's nearest ancestor that extends past it and is not a header."""

    def is_heading(node: Node) -> bool:
        has_header_role = "header" in names_of(node.tag, node.attributes).roles
        return (
            has_header_role
            or node.is_inline
            or node.tag in ("h1", "h2", "header", "hgroup")
        )

    index = headline
    while index and (nodes[index].last <= headline or is_heading(nodes[index])):
        index = nodes[index].parent
    return index


def _find_densest_container(nodes: list[Node]) -> int | None:
    """Find the container with the most non-link text, excluding text in nested containers."""
    containers, text_sizes = [], Counter()
    for index, node in enumerate(nodes):
        is_container = (
            not node.is_inline and node.tag not in _PROSE_TAGS and node.last > index + 1
        )
        containers.append(
            index if is_container or not index else containers[node.parent]
        )
        if node.tag == TEXT_TAG:
            text_sizes[containers[index]] += node.size - node.link_size
    return max(text_sizes, key=text_sizes.get, default=None)

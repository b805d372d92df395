"""Parse an HTML page into a tree of container nodes holding text blocks.

Prose is attached to its enclosing container, so an article's paragraphs are scored together.
Parsing is single-pass and non-recursive, even for malformed or deeply nested HTML.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

from postmart.llm.pages.markup import (
    BLOCK_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    PROSE_TAGS,
    VOID_TAGS,
    ElementTraits,
    classify_element,
)

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?
      | [!?][^>]*>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_SELF_CLOSING = re.compile(r"""(?:^|["'\s])/$""")

# Start tags mapped to the open elements they implicitly close. Any block tag also closes a <p>.
_CELL_TAGS = ("td", "th")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
}
_IMPLIED_END_TAGS["tr"] = (*_CELL_TAGS, "tr")

# Without semantic markup, the article is the smallest element that contains the title and at
# least this fraction of the text.
_TITLED_TEXT_FRACTION = 1 / 3


@dataclass(eq=False)
class Node:
    """A container element. ``path`` hashes the host and the signatures from the root down."""

    path: int
    parent: "Node | None"
    look: ElementTraits
    in_content: bool = False
    children: Counter = field(default_factory=Counter)


class Block(NamedTuple):
    node: Node
    tag: str
    text: str
    link_chars: int


class Page(NamedTuple):
    """A parsed page: its nodes (parents first), all text blocks, the candidate article blocks,
    and a layout hash of the node paths and article block paths."""

    nodes: list[Node]
    blocks: list[Block]
    article: list[Block]
    layout: int


class _OpenElement(NamedTuple):
    """An unclosed element. ``block_at`` is the stack index of its nearest block, itself included."""

    tag: str
    node: Node
    block_at: int
    in_link: bool
    is_muted: bool


def digest(text: str) -> int:
    """Return a hash of ``text`` that fits a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def parse(markup: str, host: str) -> Page:
    parser, position = _PageParser(host), 0
    for match in _MARKUP.finditer(markup):
        parser.text(markup[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if tag and closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(markup[position:])
    parser.finish_block()
    article_blocks = _select_article_blocks(parser.nodes, parser.blocks)
    paths = [node.path for node in parser.nodes], sorted(
        {block.node.path for block in article_blocks}
    )
    return Page(parser.nodes, parser.blocks, article_blocks, digest(repr(paths)))


class _PageParser:
    def __init__(self, host: str):
        self.nodes = [Node(digest(host), None, classify_element("body", ""))]
        self.blocks = []
        self._stack = [_OpenElement("", self.nodes[0], 0, False, False)]
        self._places = {}
        self._pieces, self._link_chars = [], 0

    def text(self, text: str) -> None:
        if text and not self._stack[-1].is_muted:
            self._pieces.append(html.unescape(text))
            self._link_chars += len(text) * self._stack[-1].in_link

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self.finish_block()
            while self._block().tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close_from(self._stack[-1].block_at)
        if tag == "br":
            self.text(" ")
        is_self_closing = not is_block and _SELF_CLOSING.search(attributes)
        if tag in VOID_TAGS or tag in ("html", "head", "body") or is_self_closing:
            return
        parent = self._stack[-1]
        traits = classify_element(tag, attributes)
        is_prose = tag in PROSE_TAGS or (tag in LIST_TAGS and parent.node.in_content)
        is_container = is_block and (
            traits.names or traits.is_apart or traits.is_main or not is_prose
        )
        is_inline_boilerplate = traits.is_apart and not is_block and not self._in_code()
        element = _OpenElement(
            tag,
            self._child(parent.node, tag, traits) if is_container else parent.node,
            len(self._stack) if is_block else parent.block_at,
            parent.in_link or tag == "a",
            parent.is_muted or traits.is_hidden or is_inline_boilerplate,
        )
        self._places.setdefault(tag, []).append(len(self._stack))
        self._stack.append(element)

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.finish_block()
        stack_indices = self._places.get(tag)
        if stack_indices and (
            tag in BLOCK_TAGS or stack_indices[-1] > self._stack[-1].block_at
        ):
            self._close_from(stack_indices[-1])

    def finish_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = self._block()
            self.blocks.append(
                Block(block.node, block.tag, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def _block(self) -> _OpenElement:
        return self._stack[self._stack[-1].block_at]

    def _in_code(self) -> bool:
        """Check for an open <pre> or <code>, where class "comment" is just syntax highlighting."""
        return bool(self._places.get("pre") or self._places.get("code"))

    def _close_from(self, stack_idx: int) -> None:
        while len(self._stack) > stack_idx:
            self._places[self._stack.pop().tag].pop()

    def _child(self, parent: Node, tag: str, traits: ElementTraits) -> Node:
        signature = f"{tag} {traits.names}"
        parent.children[signature] += 1
        path = digest(f"{parent.path}/{signature}[{parent.children[signature]}]")
        in_content = parent.in_content or traits.is_main or traits.is_article
        self.nodes.append(Node(path, parent, traits, in_content))
        return self.nodes[-1]


def _select_article_blocks(nodes: list[Node], blocks: list[Block]) -> list[Block]:
    """Return the blocks that are inside the page's article and not marked up as boilerplate.

    Wrappers of the main element, or of the title and most of the text, never count as boilerplate.
    """
    text_sizes = _subtree_text_sizes(nodes, blocks)
    title_blocks = [block for block in blocks if block.tag == "h1"]
    title_sizes = _subtree_text_sizes(nodes, title_blocks)
    wrappers = set()
    for node in reversed(nodes):
        wraps_content = (
            title_sizes[node] and 2 * text_sizes[node] > text_sizes[nodes[0]]
        )
        if wraps_content or node.look.is_main or node in wrappers:
            wrappers |= {node, node.parent}
    boilerplate_roots = {node for node in nodes if node.look.is_apart}
    boilerplate_roots |= {
        node for node in nodes if node.look.is_header and not node.in_content
    }
    boilerplate_nodes = _subtree_nodes(nodes, boilerplate_roots - wrappers)
    blocks = [block for block in blocks if block.node not in boilerplate_nodes]
    article_nodes = _subtree_nodes(nodes, _find_article_roots(nodes, blocks))
    return [block for block in blocks if block.node in article_nodes]


def _find_article_roots(nodes: list[Node], blocks: list[Block]) -> set[Node]:
    """Return the article's root containers, using the most reliable signal available."""
    text_sizes = _subtree_text_sizes(
        nodes, [block for block in blocks if block.tag not in HEADING_TAGS]
    )
    title_sizes = _subtree_text_sizes(
        nodes, [block for block in blocks if block.tag == "h1"]
    )
    min_size = max(1, _TITLED_TEXT_FRACTION * text_sizes[nodes[0]])
    articles = [node for node in nodes if node.look.is_article and text_sizes[node]]
    title_containers = [
        node
        for node in reversed(nodes)
        if title_sizes[node] and text_sizes[node] >= min_size
    ]
    candidates = (
        [node for node in articles if title_sizes[node]],
        [node for node in nodes if node.look.is_main and text_sizes[node]],
        articles if sum(text_sizes[node] for node in articles) >= min_size else [],
        sorted(title_containers, key=text_sizes.get)[:1],
        nodes[:1],
    )
    return set(next(filter(None, candidates)))


def _subtree_text_sizes(nodes: list[Node], blocks: list[Block]) -> Counter:
    """Sum the size of ``blocks`` per subtree, counting one per block plus its non-link characters."""
    sizes = Counter()
    for block in blocks:
        sizes[block.node] += 1 + len(block.text) - block.link_chars
    for node in reversed(nodes[1:]):
        sizes[node.parent] += sizes[node]
    return sizes


def _subtree_nodes(nodes: list[Node], roots: set[Node]) -> set[Node]:
    """Return ``roots`` and all their descendants."""
    reachable = set(roots)
    for node in nodes:
        if node.parent in reachable:
            reachable.add(node)
    return reachable

"""A lenient, linear-time HTML parser that extracts a page's block elements and their text.

The standard library's parser is several times slower per tag and does not handle implied end tags.
"""

import re
from collections import Counter
from typing import NamedTuple

import xxhash

from starloom.operators.html_tables import parse_attributes, decode_references

# Element roles inferred from markup: article, boilerplate (FURNITURE), generic container, or a type of content.
ARTICLE = "article"
FURNITURE = "furniture"
CONTAINER = "container"
HEADLINE = "headline"
PROSE = "prose"
TABLE = "table"
# The role of a run of consecutive containers that serve as paragraphs.
PARAGRAPHS = "paragraphs"

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Matches a markup token and the text after it. An unterminated construct extends to the end of the page.
_MARKUP = re.compile(
    rf"""(?:<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*+>|\Z))
        |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
        |[!?/][^>]*+>?)
    |\A)((?:[^<]++|<(?![a-z!?/]))*+)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)

_PROSE_TAGS = {
    *"p h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd figure figcaption caption address summary".split()
}
_TABLE_TAGS = {*"table thead tbody tfoot tr td th".split()}
_BOILERPLATE_TAGS = {*"nav aside header footer form menu dialog".split()}
_IGNORED_TAGS = {*"button select svg template object video audio canvas".split()}
_CONTAINER_TAGS = {*"div section article main center details fieldset hgroup".split()}
_BLOCK_TAGS = _PROSE_TAGS | _TABLE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS | {"h1"}
_VOID_TAGS = {
    *"html head body area base col embed img input link meta source track wbr".split()
}
_ROLES = dict.fromkeys(_PROSE_TAGS, PROSE) | dict.fromkeys(_BOILERPLATE_TAGS, FURNITURE)
_ROLES |= {"article": ARTICLE, "h1": HEADLINE, "table": TABLE}
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Keywords in a class, id or ARIA role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = {
    *"""ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright footer masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe widget""".split()
}
# Classes such as "has-sidebar" or "tag-social" describe the page rather than the element.
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|is|no|with|tag|category)[-_]\S*")
# Containers without a class or id are identified by position. From this position on, consecutive siblings
# that each contain only one text block are treated as paragraphs and share a node.
_MIN_PARAGRAPHS = 8


class Element(NamedTuple):
    """A parsed start tag. ``style`` combines the tag name, class and id, without digits, which vary between pages."""

    style: str
    role: str
    positional: bool
    unread: bool


class Node(NamedTuple):
    """The elements that share a style and a parent. ``path`` is stable across all pages of the site that have them."""

    path: int
    parent: int
    style: str
    role: str


class Block(NamedTuple):
    """A span of text between block boundaries. ``node`` is the index of the node that contains it."""

    node: int
    text: str
    linked: int


class PageParser:
    """Parses a page into ``nodes`` (parents first, with the root at index 0) and ``blocks`` (in document order)."""

    def __init__(
        self, site: str, html: str, element_cache: dict[tuple[str, str], Element]
    ):
        self.nodes = [Node(signed_hash(site), -1, "", CONTAINER)]
        self.blocks = []
        self._numbers = {}
        self._known_tags = element_cache
        # Stack of open elements, each stored as (tag, node index, child count by style).
        self._open = [("", 0, {})]
        self._open_tags = Counter()
        # Keyed by depth: the open container that may be a paragraph, and the start and end position of the latest runs.
        self._undecided, self._runs = {}, {}
        self._parts = []
        self._linked = 0
        self._in_link = False
        self._unread_depth = 0

        for _, closing, tag, attributes, text in _MARKUP.findall(html):
            tag = tag.lower()
            if tag == "a":
                self._in_link = not closing and "href" in attributes.lower()
            elif tag in ("br", "hr"):
                self._end_block()
            elif closing:
                self._close(tag)
            elif tag and tag not in _VOID_TAGS:
                self._start(tag, attributes)
            if text and not self._unread_depth:
                text = decode_references(text)
                self._parts.append(text)
                self._linked += len(text) * self._in_link
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        element = self._known_tags.get((tag, attributes))
        if element is None:
            element = self._known_tags[tag, attributes] = _parse_element(
                tag, attributes
            )
        if tag in _BLOCK_TAGS:
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        elif attributes.endswith("/") or not (element.unread or self._open_tags[tag]):
            return

        _, node, sibling_counts = self._open[-1]
        if tag in _BLOCK_TAGS and not self._unread_depth:
            self._end_block()
            position = sibling_counts[element.style] = (
                sibling_counts.get(element.style, 0) + element.positional
            )
            if position >= _MIN_PARAGRAPHS:
                self._undecided[len(self._open)] = (
                    element,
                    position,
                    len(self.nodes),
                    len(self.blocks),
                )
            node = self._child(node, tag, element, position)
        self._open.append((tag, node, {}))
        self._open_tags[tag] += 1
        if element.unread and not self._unread_depth:
            self._unread_depth = len(self._open)

    def _child(self, parent: int, tag: str, element: Element, position: int) -> int:
        key = (parent, element.style, position)
        if key not in self._numbers:
            self._numbers[key] = len(self.nodes)
            # A <header> inside an <article> contains the headline, not the site banner.
            role = (
                PROSE
                if tag == "header" and self._open_tags["article"]
                else element.role
            )
            path = signed_hash(f"{self.nodes[parent].path}/{element.style}/{position}")
            self.nodes.append(Node(path, parent, element.style, role))
        return self._numbers[key]

    def _close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _pop(self) -> str:
        tag = self._open[-1][0]
        if self._unread_depth == len(self._open):
            self._unread_depth = 0
        elif not self._unread_depth:
            self._end_block()
            self._in_link = False
        _, _, child_counts = self._open.pop()
        self._open_tags[tag] -= 1
        self._runs.pop(len(self._open) + 1, None)
        if (
            candidate := self._undecided.pop(len(self._open), None)
        ) and not child_counts:
            self._join_run(tag, *candidate)
        return tag

    def _join_run(
        self,
        tag: str,
        element: Element,
        position: int,
        node_offset: int,
        block_offset: int,
    ) -> None:
        """Merge the leaf container that just closed into its run's node if it has at most one text block."""
        if len(self.blocks) > block_offset + 1:
            return
        parent = self._open[-1][1]
        runs = self._runs.setdefault(len(self._open), {})
        if len(self.nodes) > node_offset:
            del self.nodes[-1], self._numbers[parent, element.style, position]
        run_start, run_end = runs.get(element.style, (0, 0))
        run_start = run_start if run_end == position - 1 else position
        runs[element.style] = run_start, position
        # Negate the position so the run does not collide with a container at the same position on other pages.
        node = self._child(parent, tag, element._replace(role=PARAGRAPHS), -run_start)
        self.blocks[block_offset:] = [
            block._replace(node=node) for block in self.blocks[block_offset:]
        ]

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(self._open[-1][1], text, min(self._linked, len(text)))
                )
            self._parts, self._linked = [], 0


def signed_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)


def _parse_element(tag: str, attributes: str) -> Element:
    parsed_attrs = parse_attributes(attributes)
    names = _STATE_CLASS.sub(
        "", " ".join(parsed_attrs.get(name, "") for name in ("class", "id", "role"))
    )
    words = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names)]
    is_hidden = (
        "hidden" in parsed_attrs
        or re.search(r"display\s*:\s*none", parsed_attrs.get("style", "")) is not None
    )
    role = (
        FURNITURE
        if _BOILERPLATE_KEYWORDS.intersection(words)
        else _ROLES.get(tag, CONTAINER)
    )
    return Element(
        ".".join([tag, *words]),
        role,
        tag in ("div", "td") and not words,
        is_hidden or tag in _IGNORED_TAGS,
    )

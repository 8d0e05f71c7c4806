"""Blocks of text in an HTML page, and the tree of elements that hold them.

This is no browser: tags need not match, attributes may lack quotes, the page
may end anywhere.  Elements that readers do not see have no text.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*+)>|<[!?/][^>]*>|<[a-zA-Z/!?][^>]*\Z""", re.DOTALL
)
_ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role|hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?(?![\w-])""", re.IGNORECASE)
_NAMES = re.compile(r"[a-z]+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is no markup; it ends at their own end tag.
_RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby rb rp rt s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold a page's own text.
_BESIDE = frozenset(
    "head script style title noscript template textarea iframe noembed noframes xmp nav footer aside form button select datalist"
    " dialog menu svg canvas object audio video applet".split()
)
#: Words in classes, ids and roles that name such parts of a page.
_BESIDE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr"
    " notice notification alert popup modal overlay newsletter subscribe subscription signup login sidebar menu nav navbar"
    " navigation breadcrumb breadcrumbs footer contentinfo complementary masthead topbar toolbar comment comments disqus reply"
    " replies respond related recommended recommendations share sharing social widget widgets search pagination pager skip".split()
)
_HEADER_NAMES = frozenset(("header",))
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_MAIN = frozenset(("article", "main"))
#: An element that opens ends an open one of these kinds beside it, up to the elements that may hold both.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
#: Like ones of these beside each other are one kind; of others the first, second and so on are told apart.
_REPEATED = frozenset("p li h1 h2 h3 h4 h5 h6 tr dt dd blockquote pre figure article option".split())
#: Elements nested deeper count as part of the one at this depth.
DEEPEST = 40
#: A parent with more kinds of children has them told apart by tag alone.
MOST_KINDS = 30


def digest(text: str) -> int:
    """A 64-bit number for a text."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


class Node:
    """A kind of element: its tag and names, its children by kind, and a number for the way to it."""

    __slots__ = ("tag", "names", "path", "children")

    def __init__(self, tag: str = "", names: str = "", parent: int = 0):
        self.tag, self.names = tag, names
        self.path = digest(f"{parent} {tag} {names}")
        self.children: dict[tuple[str, str, int], Node] = {}

    def child(self, tag: str, names: str, nth: int = 0) -> Node:
        kind = (tag, names, nth)
        if kind not in self.children:
            if len(self.children) >= MOST_KINDS:
                kind = (tag, "", 0)
            if kind not in self.children:
                self.children[kind] = Node(tag, kind[1], digest(f"{self.path} {kind[2]}") if kind[2] else self.path)
        return self.children[kind]


class Block(NamedTuple):
    """Text between two borders of elements: its number, the kind of element, its text, characters in links."""

    at: int
    path: int
    text: str
    linked: int
    heading: bool
    beside: bool
    main: bool


class _Open(NamedTuple):
    tag: str
    node: Node
    beside: bool
    main: bool
    met: Counter


@lru_cache(4096)
def _described(tag: str, attributes: str, inside_main: bool) -> tuple[str, bool]:
    """An element's names without their numbers, and whether it stands beside the text."""
    names, beside = [], tag in _BESIDE or tag == "header" and not inside_main
    if attributes and not attributes.isspace():
        for key, value in _ATTRIBUTE.findall(attributes):
            key, value = key.lower(), value.strip("\"'").lower()
            if key == "hidden" or key == "style" and re.search(r"display\s*:\s*none", value):
                beside = True
            elif key in ("class", "id", "role"):
                for name in value.split():
                    words = _NAMES.findall(name)
                    names.append("-".join(words))
                    # "with-sidebar" and "no-comments" describe the page around them
                    if tag not in ("html", "body") and words and words[0] not in ("with", "has", "no", "without", "page"):
                        own = {words[0], words[-1]}
                        beside |= bool(own & _BESIDE_NAMES) or not inside_main and bool(own & _HEADER_NAMES)
    return " ".join(sorted(set(names))), beside


def read_page(page: str) -> tuple[Node, list[Block]]:
    """The tree of element kinds (like siblings are one node) and the blocks of text in page order."""
    root = Node()
    stack = [_Open("", root, False, False, Counter())]
    blocks: list[Block] = []
    held: list[str] = []
    linked, links, at = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            top = stack[-1]
            blocks.append(Block(len(blocks), top.node.path, text, min(linked, len(text)), top.tag in _HEADINGS, top.beside, top.main))
        held.clear()
        linked = 0

    while at < len(page):
        token = _TOKEN.search(page, at)
        text = page[at : token.start()] if token else page[at:]
        if text:
            held.append(text)
            linked += len(text) if links else 0
        if not token:
            break
        at = token.end()
        tag = token[2].lower() if token[2] else ""
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "br":
                held.append(" ")
            elif tag == "a":
                links = 0 if token[1] else 1
            continue
        end_block()
        if token[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
                links = 0
            continue
        if stack[-1].tag == "p":
            stack.pop()
        ended, holders = _ENDS.get(tag, ((), ()))
        for i in range(len(stack) - 1, 0, -1) if ended else ():
            if stack[i].tag in holders:
                break
            if stack[i].tag in ended:
                del stack[i:]
                break
        parent = stack[-1]
        names, beside = _described(tag, token[3], parent.main)
        main = parent.main or tag in _MAIN
        if tag in _RAW:
            end = re.compile(f"</{tag}\\b[^>]*>?", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        if tag in _VOID or tag in _RAW or token[3].endswith("/") and tag in ("svg", "path"):
            continue
        node = parent.node
        if len(stack) <= DEEPEST:
            node = node.child(tag, names, 0 if tag in _REPEATED else parent.met[tag, names])
            parent.met[tag, names] += 1
        beside |= parent.beside
        stack.append(_Open(tag, node, beside, main and not beside, Counter()))
    end_block()
    return root, blocks

"""The main text of web pages by tree scoring.

A page's tags form a tree of containers. Every paragraph gives points for its
length and commas to the container it stands in and half as many to the next
one; points shrink with the share of text inside links. The best container is
kept, with siblings that score near it. Navigation, forms, adverts, comments
and the like don't count, whether told by their tag, role or class. Class names
can mislead, as in "has-sidebar" on the whole page or "widget" on every part of
an article, so they don't exclude what holds most of the page's text.

A null or empty page has an empty text. Broken markup is read as it comes:
missing end tags close with their parent, and stray ones are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^<>\"'])*+)>"
    r"|<[/!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
#: Elements that hold blocks; all others are part of a line of text.
CONTAINERS = set(
    "html body main article section div header footer nav aside form p pre blockquote ul ol li dl dt dd table tbody thead"
    " tfoot tr td th caption figure figcaption h1 h2 h3 h4 h5 h6 address details summary fieldset center dialog menu select"
    " button".split()
)
NEVER_MAIN = set("nav aside form footer dialog menu select button head".split())
BREAKS = {"br", "hr"}
#: An opening tag ends an open element of these kinds, up to the element that holds them.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}
ENDS |= {"td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}), "tr": ({"tr"}, {"table"})}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar"
    " navigation footer masthead comment comments disqus respond replies cookie cookies consent gdpr notice alert popup modal overlay"
    " newsletter subscribe subscription related recommended share sharing social breadcrumb breadcrumbs pagination widget"
    " login search copyright toolbar".split()
)
#: Of these, what stands below the main text and may be longer.
BELOW_WORDS = set("comment comments disqus respond replies related recommended".split())
PARAGRAPH_CHARS = 80
ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
NEAR_BEST = 0.2


class Node:
    """A container: its points, text and link characters, and whether its text can't be main text.

    `words` are the class words that speak against it, and `titled` tells whether it holds the page's title or main element.
    """

    __slots__ = ("tag", "parent", "aside", "words", "titled", "points", "chars", "linked")

    def __init__(self, tag: str, parent: Node | None, aside: bool, words: frozenset[str] = frozenset()):
        self.tag, self.parent, self.aside, self.words, self.titled = tag, parent, aside, words, False
        self.points = self.chars = self.linked = 0.0

    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0

    def above(self) -> Iterator[Node]:
        node: Node | None = self
        while node:
            yield node
            node = node.parent


def set_aside(tag: str, attributes: str, parent: Node) -> bool:
    """Whether a container's tag, role or place tells that it holds something other than main text."""
    if parent.aside or tag in NEVER_MAIN:
        return True
    if tag == "header" and not any(n.tag in ("article", "main") for n in parent.above()):
        return True
    if attributes and tag not in ("html", "body"):
        for name, *values in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values)
            if name == "hidden" or (name == "aria-hidden" and value == "true"):
                return True
            if name == "role" and value.lower() in ASIDE_ROLES:
                return True
    return False


def aside_words(tag: str, attributes: str) -> frozenset[str]:
    """The words in a container's class and id that speak against main text."""
    if not attributes or tag in ("html", "body"):
        return frozenset()
    values = ("".join(values) for name, *values in ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id"))
    return frozenset(w.lower() for value in values for w in WORD.findall(value)) & ASIDE_WORDS


def read_blocks(page: str) -> list[tuple[Node, str, int]]:
    """The page's blocks of text in order, each with its container and its characters inside links."""
    top = here = Node("", None, False)
    blocks: list[tuple[Node, str, int]] = []
    pieces: list[str] = []
    link, linked, at = False, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split()) if pieces else ""
        pieces.clear()
        if text and not here.aside:
            blocks.append((here, text, min(linked, len(text))))
        linked = 0

    for m in MARKUP.finditer(page):
        if m.start() > at:
            pieces.append(page[at : m.start()])
            linked += link * (m.start() - at)
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            link = not m[2]
        elif tag in BREAKS:
            pieces.append(" ")
        elif tag in CONTAINERS:
            end_block()
            if m[2]:
                for node in here.above():
                    if node.tag == tag:
                        here = node.parent or top
                        break
                    if node.tag in ("article", "main", "td", "body") and tag == "p":
                        break
            else:
                if here.tag == "p":
                    here = here.parent or top
                kinds, holders = ENDS.get(tag, ((), ()))
                for node in here.above() if kinds else ():
                    if node.tag in holders:
                        break
                    if node.tag in kinds:
                        here = node.parent or top
                        break
                here = Node(tag, here, set_aside(tag, m[4] or "", here), aside_words(tag, m[4] or ""))
                if tag in ("h1", "main"):
                    for node in here.above():
                        node.titled = True
            link = False
    pieces.append(page[at:])
    end_block()
    return blocks


def told_aside(node: Node) -> Node | None:
    """The outermost container around a node, or itself, whose class speaks against it."""
    return next((n for n in reversed([*node.above()]) if n.words), None)


def trust_classes(blocks: list[tuple[Node, str, int]]) -> tuple[list[tuple[Node, str, int]], list[Node]]:
    """The blocks that no class excludes, and the containers that together hold a text dealt over them.

    A container that holds most of the text outside links is not excluded, nor are
    containers with the same words that do so together, unless they stand outside
    an article or main element that has text. What belongs below a main text may be
    the longer part; it stays excluded if a paragraph stands before it.
    """

    def held(some: list[tuple[Node, str, int]]) -> tuple[int, dict[Node, int]]:
        sizes: dict[Node, int] = defaultdict(int)
        for holder, text, linked in some:
            for node in holder.above():
                if node.words:
                    sizes[node] += len(text) - linked
        return sum(len(text) - linked for _, text, linked in some), sizes

    marked = {n for holder, _, _ in blocks if not told_aside(holder) for n in holder.above() if n.tag in ("article", "main")}

    def open_to_doubt(node: Node) -> bool:
        return not marked or any(n in marked for n in node.above())

    total, sizes = held(blocks)
    before: set[frozenset[Node]] = set()  # for each paragraph, the containers that might exclude it
    left = []
    for block in blocks:
        holder, text, linked = block
        told = [n for n in holder.above() if n.words]
        for node in reversed(told):
            if node.words & BELOW_WORDS and 2 * sizes[node] > total and open_to_doubt(node):
                if node.titled or not any(around <= {*node.above()} for around in before):
                    node.words = frozenset()
        told = [n for n in told if n.words]
        if not any(n.words & BELOW_WORDS for n in told):
            left.append(block)
            if holder.tag == "p" or len(text) - linked >= PARAGRAPH_CHARS:
                before.add(frozenset(told))

    total, sizes = held(left)
    for node, size in sizes.items():
        if 2 * size > total and open_to_doubt(node):
            node.words = frozenset()
    parts: list[Node] = []
    while True:
        together: dict[frozenset[str], list[Node]] = defaultdict(list)
        for node in dict.fromkeys(told_aside(holder) for holder, _, _ in left):
            if node and open_to_doubt(node):
                together[node.words].append(node)
        most = next((nodes for nodes in together.values() if 2 * sum(sizes[n] for n in nodes) > total), None)
        if not most:
            return [block for block in left if not told_aside(block[0])], parts
        parts = most
        for node in most:
            node.words = frozenset()


def main_text(page: str) -> str:
    """The blocks of the best container and its like siblings, joined by one space."""
    blocks, parts = trust_classes(read_blocks(page))
    for holder, text, linked in blocks:
        scored = holder.parent if holder.tag in ("p", "pre", "blockquote", "li") and holder.parent else holder
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        scored.points += points
        if scored.parent:
            scored.parent.points += points / 2
        for node in holder.above():
            node.chars += len(text)
            node.linked += linked
    nodes = {id(n): n for holder, _, _ in blocks for n in holder.above()}
    if not nodes:
        return ""
    best = max(nodes.values(), key=Node.score)
    for node in best.above():  # an article or main element around the best container is the whole text
        if node.tag in ("article", "main"):
            best = node
    least = NEAR_BEST * best.score()
    kept = {id(best)}
    if best.tag not in ("article", "main", "body"):
        kept |= {k for k, n in nodes.items() if n.parent is best.parent and (n.score() >= least > 0 or n.tag in ("p", "h1", "h2", "h3"))}
    if any(n in parts for n in best.above()):
        kept |= {id(n) for n in parts if 2 * n.linked < n.chars}
    return " ".join(text for holder, text, _ in blocks if any(id(n) in kept for n in holder.above()))


def extract_text(html: Column) -> Column:
    """The main text of each page."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(F.coalesce(html, F.lit("")))

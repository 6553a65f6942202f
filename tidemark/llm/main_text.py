"""The main text of web pages by scoring their element tree.

Every block of text has points for its length and its commas, less the share of it that is links. It passes them to the
elements around it: all to its parent, half to the next one out, then a third, and so on. The element with the most points
holds the article. Around it, level by level, neighbours that score well too, or read like prose, are kept with it, and so
is the first prose after the page's title. An `article` tag decides nothing; it only lets shorter neighbours stay.

Parts that never belong to an article (menus, forms, scripts, hidden parts) are left out beforehand by their tag. Classes,
ids and roles are weaker evidence. A name that only says "advert" or "sidebar" leaves an element out, unless it holds the
page's largest article, an article's title or most of the text: layout wrappers are often named after a part they contain.
A name with other words in it ("related-work") does so only if the element also scores like no prose. Reader comments are
also known by a heading that announces them, and by a row of like elements that each have a time or a link to reply.

A null, empty or blank page gives an empty text. Broken markup is read as far as it goes. Repeated pages are treated alike.
The time grows in proportion to the page, however deeply its elements are nested.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = set(
    "head nav footer aside form script style noscript template iframe object svg canvas button select textarea dialog menu".split()
)
BLOCKS = set(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main "
    "ol p pre section summary table tbody td tfoot th thead tr ul br".split()
)
#: Opening one of these ends an open element of the second group, unless one of the third stands between.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
CLOSES_P = BLOCKS - {"br", "body", "html", "td", "th", "tr", "tbody", "thead", "tfoot"}
#: Words in a class, id or role that mark parts outside the article.
OUTSIDE = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice notices "
    "newsletter subscribe subscription signup login share sharing social related recommended recommendations sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer header masthead comment comments disqus replies respond popup modal overlay widget "
    "pagination pager toolbar outbrain taboola copyright search contentinfo complementary alert paywall".split()
)
#: Those of them that articles also use for their own sections.
VAGUE = set("promotion share sharing social related recommended recommendations respond search alert".split())
#: Words that say nothing about an element's content.
NEUTRAL = set(
    "all area article bar blog body bottom box block column container content fixed group inner item items latest left link links list main new "
    "outer page post posts reader right row section site thread top user users wrap wrapper".split()
)
#: Parts that may be longer than the article itself.
REMARKS = set("comment comments disqus replies respond cookie cookies consent".split())
REMARKS_HEADING = re.compile(
    r"(\d+ )?(reader |user )?(comments?|replies|kommentare?|commentaires?|comentarios?)( \(?\d+\)?)?:?|leave a (comment|reply)", re.IGNORECASE
)
REPLY = re.compile(r"reply|antworten|répondre|responder", re.IGNORECASE)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
LEAST_POINTS_CHARS = 25
PROSE_CHARS = 60
#: A block's points reach this many elements outwards; what is left beyond is a small share of them.
REACH = 12


class Node:
    __slots__ = ("tag", "kind", "parent", "parts", "outside", "names", "hinted", "own", "points", "inner", "chars", "commas", "link_chars", "leaf")

    def __init__(self, tag: str, parent: Node | None, outside: bool = False, kind: str = ""):
        self.tag, self.parent, self.outside, self.kind = tag, parent, outside, kind
        self.parts: list[Node | str] = []
        self.names: set[str] = set()
        self.hinted = False
        self.own: tuple[int, int] | None = None

    def nodes(self) -> list[Node]:
        return [x for x in self.parts if isinstance(x, Node) and not x.outside]

    def density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    def value(self) -> float:
        return self.points * (1 - self.density())

    def prose(self) -> bool:
        """Whether the text within is long enough and has few links."""
        return self.chars >= PROSE_CHARS and self.inner >= 1.5 and self.density() < 0.25


class Tree(HTMLParser):
    """Builds the element tree and closes what the markup leaves open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.at = self.root = Node("html", None)
        self.open: Counter[str] = Counter()

    def _leave(self, node: Node) -> None:
        """Close an open element and all within it."""
        while self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def _close(self, tags: set[str], within: set[str]) -> None:
        if any(self.open[tag] for tag in tags):
            node = self.at
            while node.parent is not None and node.tag not in within:
                if node.tag in tags:
                    return self._leave(node)
                node = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSES_P:
            self._close({"p"}, {"button", "table", "td", "th", "article", "section", "div", "li", "blockquote"})
        if tag in IMPLIED_END:
            self._close(*IMPLIED_END[tag])
        named = {k: v or "" for k, v in attrs}
        node = Node(tag, self.at, self._outside(tag, named), f"{tag} {named.get('class', '')}")
        if tag not in ("html", "body", "main"):
            for name in " ".join(named.get(k, "") for k in ("class", "id", "role")).split():
                words = {w.lower() for w in NAME_PARTS.findall(name)}
                if words & OUTSIDE:
                    clear = words <= OUTSIDE | NEUTRAL and not words & OUTSIDE <= VAGUE
                    node.names |= words & OUTSIDE if clear else set()
                    node.hinted = True
        self.at.parts.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.open[tag]:
            node = self.at
            while node.tag != tag:
                node = node.parent
            self._leave(node)

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)

    def _outside(self, tag: str, named: dict[str, str]) -> bool:
        if tag in DROPPED or tag == "header" and not (self.open["article"] or self.open["main"]):
            return True
        return tag not in ("html", "body", "main") and ("hidden" in named or named.get("aria-hidden") == "true")


def _inside_out(root: Node) -> list[Node]:
    """Every element that is not left out, each after those within it, in page order."""
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        found.append(node)
        stack.extend(node.nodes())
    return found[::-1]


def _measure(root: Node) -> list[Node]:
    """Count characters and link characters, and hand out the points. Returns all elements, inner ones first."""
    nodes = _inside_out(root)
    for node in nodes:
        node.points = 0.0
    for node in nodes:
        if node.own is None:
            text = "".join([x for x in node.parts if isinstance(x, str)])
            node.own = len(" ".join(text.split())), text.count(",")
        node.chars, node.commas = node.own
        node.link_chars, node.inner, node.leaf = 0, 0.0, node.tag in BLOCKS
        for x in node.nodes():
            node.chars += x.chars
            node.commas += x.commas
            node.link_chars += x.link_chars
            node.inner += x.inner
            node.leaf &= x.tag not in BLOCKS or x.tag == "br"
        if node.tag == "a":
            node.link_chars = node.chars
        if node.tag in BLOCKS and (node.chars if node.leaf else node.own[0]) >= LEAST_POINTS_CHARS:
            commas = node.commas if node.leaf else node.own[1]
            points = (1 + commas + min(3.0, node.chars / 100)) * (1 - node.density())
            node.inner += points
            around = node.parent or node
            for depth in range(1, REACH + 1):
                around.points += points / depth
                around = around.parent
                if around is None:
                    break
    return nodes


def _holders(nodes: list[Node]) -> set[int]:
    """Elements around the largest article, and those between an article and its title."""
    articles = [n for n in nodes if n.tag in ("article", "main") and not n.names & REMARKS]
    top, holds = max(articles, key=lambda n: n.inner, default=None), set()
    while top is not None:
        holds.add(id(top))
        top = top.parent
    seen: set[int] = set()
    for title in (n for n in nodes if n.tag == "h1"):
        around = []
        while title is not None and title.tag not in ("article", "main") and id(title) not in seen:
            around.append(id(title))
            title = title.parent
        seen.update(around)
        if title is not None and (title.tag in ("article", "main") or id(title) in holds):
            holds.update(around)
    return holds


def _leave_out_named(nodes: list[Node]) -> None:
    """Mark elements outside the article by their names, as far as their content agrees."""
    holds, whole = _holders(nodes), nodes[-1].inner
    wraps = lambda n: not holds and not n.leaf and 2 * n.inner > whole
    for node in nodes:
        if not node.hinted or id(node) in holds:
            continue
        if node.names:
            node.outside = bool(node.names & REMARKS) or node.tag != "article" and not wraps(node)
        else:
            node.outside = node.tag in BLOCKS - HEADINGS and not node.prose()


def _leave_out_remarks(nodes: list[Node]) -> bool:
    """Mark reader comments that no name tells: those under their heading, and rows of elements with a time or a reply link."""
    is_reply = lambda n: n.tag == "a" and n.chars < 20 and REPLY.fullmatch(" ".join(blocks([n])))
    answered: set[int] = set()
    remarks: list[Node] = []
    for node in nodes:
        inner = node.nodes()
        if node.tag == "time" or is_reply(node):
            answered.add(id(node))
        elif answered and any(id(x) in answered for x in inner) and not any(x.tag in HEADINGS for x in inner):
            answered.add(id(node))
        for i, x in enumerate(inner):
            if x.tag in HEADINGS and x.tag != "h1" and x.chars < 40 and REMARKS_HEADING.fullmatch(" ".join(blocks([x]))):
                remarks += inner[i:]
                break
        if answered:
            rows = Counter(x.kind for x in inner if id(x) in answered and x.prose() and not x.leaf)
            row = [x for x in inner if rows[x.kind] > 1]
            remarks += row if sum(x.inner for x in row) < nodes[-1].inner - 1 else []
    for x in remarks:
        x.outside = True
    return bool(remarks)


def blocks(tops: list[Node]) -> list[str]:
    """The texts of blocks in page order, white space made one blank."""
    out, line = [], []
    for top in tops:
        stack: list[Node | str | None] = [None, top, None]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                line.append(item)
            elif item is None:
                out.append(" ".join("".join(line).split()))
                line = []
            elif not item.outside:
                edge = [None] if item.tag in BLOCKS else []
                stack.extend([*edge, *reversed(item.parts), *edge])
    return [x for x in out if x]


def _kept(best: Node, nodes: list[Node]) -> list[Node]:
    """The best element and what belongs to it among its neighbours and those of the elements around it, in page order."""
    title = next((i for i, n in enumerate(nodes) if n.tag == "h1"), len(nodes))
    lead = next((n for n in nodes[title + 1 :] if n.leaf and n.prose()), None)
    leading = set()
    while lead is not None:
        leading.add(id(lead))
        lead = lead.parent
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    articles = [i for i, n in enumerate(path) if n.tag in ("article", "main")]
    least = max(5.0, 0.2 * best.inner)
    before, after = [], []
    for level, (here, around) in enumerate(zip(path, path[1:])):
        side: list[Node] = []
        inside = bool(articles) and level < articles[-1]
        split = 0
        for near in around.nodes():
            if near is here:
                split = len(side)
            elif near.tag == "h1" or not near.leaf and near.inner * (1 - near.density()) >= least or id(near) in leading and id(here) not in leading:
                side.append(near)
            elif inside and (near.tag in HEADINGS or near.density() < 0.5):
                side.append(near)
            elif near.tag == "article" and near.prose() or level == 0 and near.tag in ("p", "h2") and near.density() < 0.25:
                side.append(near)
        before, after = side[:split] + before, after + side[split:]
    return [*before, best, *after]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by blanks."""
    if not html or not html.strip():
        return ""
    tree = Tree()
    tree.feed(html)
    tree.close()
    _leave_out_named(_measure(tree.root))
    nodes = _measure(tree.root)
    if _leave_out_remarks(nodes):
        nodes = _measure(tree.root)
    best = max((n for n in nodes if n.points), key=Node.value, default=None)
    if best is not None:
        return " ".join(blocks(_kept(best, nodes)))
    named = [n for n in nodes if n.tag in ("article", "main")]
    return " ".join(blocks(named[-1:] or [tree.root]))


def extract(html: Column) -> Column:
    """The main text of a column of pages."""

    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype=object)

    return of(html)

"""The main text of web pages, by composite text density.

Menus, adverts and the like have few characters for each tag, most of them in
links. Every element gets a density, its characters per tag lowered by the share
that links hold. The element whose children have the greatest sum of densities
holds the article. The lowest density on the path from the body to it is the
threshold: what lies beside that path counts as article text too if it is dense
enough. Elements that name themselves navigation, adverts, comments and so on
are left out beforehand, unless they are wrappers around the article, such as
``content has-sidebar`` or a form around the whole page.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm import tables

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup, up to their end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that hold no article text.
DROPPED = RAW | frozenset(
    "head nav header footer aside button select option datalist dialog menu noscript template object svg math canvas audio video map".split()
)
#: Elements that stand inside a line of text; all others begin a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr output progress q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Words in class, id or role that mark an element as no part of the article.
BOILERPLATE = frozenset(
    """ad ads adbox adslot advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer gdpr hidden masthead menu menubar modal nav navbar navigation newsletter notice
    notification pagination popup promo promoted recommended related replies respond search share sharing sidebar
    signup skip social sponsor sponsored subscribe toolbar widget complementary contentinfo alert alertdialog""".split()
)
#: Of these, words that name lists of links, but also chapters such as related work. They mark an
#: element only if links hold at least this share of its text.
LINK_LISTS, LEAST_LINKED = frozenset(("related", "recommended")), 0.1
#: An element so marked is kept if it has so many times the unlinked text that stands outside all marked ones.
MOST_TEXT = 4
#: Elements that such words never remove.
ALWAYS_KEPT = frozenset(("html", "body", "main", "article"))
#: What each start tag closes if it is still open, and the elements that stop the search.
CLOSES = (
    {t: frozenset(["p"]) for t in "address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()}
    | {"li": frozenset(["li", "p"]), "dt": frozenset(["dt", "dd", "p"]), "dd": frozenset(["dt", "dd", "p"])}
    | {"tr": frozenset(["tr", "td", "th", "p"]), "td": frozenset(["td", "th", "p"]), "th": frozenset(["td", "th", "p"]), "option": frozenset(["option"])}
)
SCOPE = frozenset("html body article section main div table ul ol dl td th blockquote button figure aside nav header footer form".split())

# As in browsers, a quote opens an attribute's value only straight after the equals sign.
TAG = re.compile(r"<(?:!--(?:>|->|.*?(?:--!?>|\Z))|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')|=)*+)(?:>|\Z))", re.DOTALL)
NAMED = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?=[\s/]|$)""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    __slots__ = ("tag", "parent", "children", "dropped", "marked", "if_linked", "chars", "link_chars", "tags", "link_tags", "density")

    def __init__(self, tag: str, parent: Node | None, dropped: bool, marked: bool = False, if_linked: bool = False):
        self.tag, self.parent, self.dropped, self.marked = tag, parent, dropped, marked
        self.if_linked = if_linked  #: whether only a name of LINK_LISTS marks it
        self.children: list[Node | str] = []  #: elements, and texts between them
        self.chars = self.link_chars = self.link_tags = 0
        self.tags, self.density = 1, 0.0


def is_boilerplate(tag: str, attributes: str) -> tuple[bool, bool, bool]:
    """Whether an element's tag or style says that it holds no article text, whether its class, id or
    role marks it so, and whether they do so only if it holds links."""
    if tag in DROPPED:
        return True, False, False
    marked, words = tag == "form", set()
    if not attributes:
        return False, marked, False
    for m in NAMED.finditer(attributes):
        name, value = m[1].lower(), m[2] or m[3] or m[4] or ""
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            return tag not in ALWAYS_KEPT, marked, False
        if name == "style":
            if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.IGNORECASE):
                return tag not in ALWAYS_KEPT, marked, False
        else:
            words |= BOILERPLATE.intersection(part.lower() for part in NAME_PARTS.findall(value))
    return False, marked or bool(words), not marked and bool(words) and words <= LINK_LISTS


def parse(page: str) -> Node:
    """The page's elements, with unclosed and stray tags mended as browsers do in the common cases."""
    root = node = Node("html", None, False)
    open_tags: Counter[str] = Counter()  # of the elements from node up; without one to close, no search climbs them

    def back_to(ancestor: Node) -> Node:
        left = node
        while left is not ancestor:
            open_tags[left.tag] -= 1
            left = left.parent
        return ancestor

    at, end = 0, len(page)
    while at < end:
        m = TAG.search(page, at)
        if m is None:
            node.children.append(page[at:])
            break
        if m.start() > at:
            node.children.append(page[at : m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag or tag == "html":
            continue
        if m[1]:
            up = node if open_tags[tag] else None
            while up is not None and up.tag != tag:
                up = None if up.tag in SCOPE and tag in INLINE | {"p"} else up.parent
            if up is not None and up.parent is not None:
                node = back_to(up.parent)
            continue
        if closes := CLOSES.get(tag):
            up = outside = node
            to_close = sum(open_tags[t] for t in closes)
            while to_close and up.parent is not None and up.tag not in SCOPE - closes:
                if up.tag in closes:
                    outside, to_close = up.parent, to_close - 1
                up = up.parent
            node = back_to(outside)
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(page, at)
            at = close.end() if close else end
            continue
        new = Node(tag, node, *is_boilerplate(tag, m[3]))
        node.children.append(new)
        if tag not in VOID:
            node = new
            open_tags[tag] += 1
    return root


def drop_marked(root: Node) -> None:
    """Drop the marked elements, except those around the page's article.

    Text belongs to the innermost marked element around it. Elements around a main
    element stay. If no article element stands outside the marked ones, those around
    the longest stay if they have more text than is outside. And so do those around
    most of the text.
    """
    text, links, marked, mains, articles = {root: 0}, Counter(), [], [], []
    waiting: list[tuple[Node, Node, bool]] = [(root, root, False)]
    while waiting:
        node, owner, linked = waiting.pop()
        if node.marked and node.tag not in ALWAYS_KEPT:
            owner = node
            marked.append(node)
            text[node] = 0
        elif node.tag == "main":
            mains.append(owner)
        elif node.tag == "article" and not node.marked:
            articles.append(owner)
        linked = linked or node.tag == "a"
        for child in node.children:
            if not isinstance(child, str):
                if not child.dropped:
                    waiting.append((child, owner, linked))
            elif linked:
                links[owner] += len("".join(child.split()))
            else:
                text[owner] += len("".join(child.split()))
    if not marked:
        return
    kept = mains
    if articles and root not in articles + mains and text[longest := max(articles, key=text.get)] > text[root]:
        kept.append(longest)
    if text[most := max(marked, key=text.get)] > MOST_TEXT * text[root]:
        kept.append(most)
    around = set()
    for node in kept:
        while node is not None and node not in around:
            around.add(node)
            node = node.parent
    for node in marked:
        prose = node.if_linked and links[node] < LEAST_LINKED * (text[node] + links[node])
        node.dropped = node not in around and not prose


def in_order(root: Node) -> list[Node]:
    """All elements that may hold article text, parents first."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        found.append(node)
        waiting += [c for c in reversed(node.children) if isinstance(c, Node) and not c.dropped]
    return found


def measure(nodes: list[Node]) -> None:
    """Set every element's density, from the leaves up."""
    for node in reversed(nodes):
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(child) - child.count(" ")
            elif not child.dropped:
                node.chars += child.chars
                node.tags += child.tags
                node.link_chars += child.link_chars
                node.link_tags += child.link_tags
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags
    body = nodes[0]
    linked = body.link_chars / max(body.chars, 1)
    for node in nodes:
        if node.chars:
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + linked * node.chars + math.e)
            richness = node.chars / max(node.link_chars, 1) * node.tags / max(node.link_tags, 1)
            node.density = node.chars / node.tags * math.log(max(richness, 1) + 1e-9) / base


def article(root: Node) -> set[int]:
    """Identities of the elements that hold the article, each with all below it."""
    nodes = in_order(root)
    measure(nodes)
    sums = {id(n): sum(c.density for c in n.children if isinstance(c, Node) and not c.dropped and c.tag not in INLINE) for n in nodes}
    own = {id(n): n.density if any(isinstance(c, str) and not c.isspace() for c in n.children) else 0.0 for n in nodes}
    best = max(nodes, key=lambda n: max(sums[id(n)], own[id(n)]))  # of equals, the outermost
    while best.parent is not None and (best.tag in INLINE or best.tag in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote")):
        best = best.parent
    holder = best
    while holder is not None and holder.tag not in ("article", "main"):
        holder = holder.parent
    best = holder or best
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    chosen = {id(best)}
    for outer, inner in zip(path[1:], path, strict=False):
        chosen |= {id(c) for c in outer.children if isinstance(c, Node) and c is not inner and not c.dropped and c.density >= threshold > 0}
    return chosen


def main_text(page: str | None) -> str:
    """The article's blocks of text, each on a line; empty if the page has none."""
    if not page:
        return ""
    root = parse(page)
    drop_marked(root)
    chosen = article(root)
    blocks: list[list[str]] = [[]]
    waiting: list[tuple[Node | str | None, bool]] = [(root, id(root) in chosen)]
    while waiting:
        node, kept = waiting.pop()
        if node is None:
            blocks.append([])
        elif isinstance(node, str):
            if kept:
                blocks[-1].append(node)
        elif node.tag == "br":
            blocks[-1].append(" ")
        elif not node.dropped:
            kept = kept or id(node) in chosen
            edge = [] if node.tag in INLINE else [(None, kept)]
            waiting += [*edge, *((c, kept) for c in reversed(node.children)), *edge]
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def extract(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(p) for p in pages.to_pylist()], pa.string())


def page_text(page: Column) -> Column:
    """The main text of a column of pages; null and empty pages give an empty text."""
    return F.arrow_udf(extract, "string")(page)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length."""
    pages = tables.read(spark, folder, "pages")
    return pages.select("page_id", "url", page_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))

"""Main text of web pages by composite text density.

A page becomes a tree of elements.  The density of an element is its characters per
tag, lowered where much of the text or many of the tags are links.  The subtree whose
children have the largest sum of densities holds the densest part of the main text.  The
sparsest element between that subtree and the body sets a threshold, and the choice is
widened until it holds the headline and all elements that are dense by it.
"""

from __future__ import annotations

import html
import math
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from stakegrid.llm.text import map_batches

# A quote opens a value only after an equals sign; elsewhere in a tag it is a character like others.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""", re.DOTALL)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)

RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
          "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "td", "th", "tr", "ul"}
ENDS_PARAGRAPH = BLOCKS - {"td", "th", "tr", "body", "html"}
# A new element of the key closes an open one of the values.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
LANDMARKS = {"article", "main"}
# An element belongs to the main text from this share of the threshold on.  The threshold is
# near the mean of the page, and parts with shorter paragraphs lie below it.
DENSE_SHARE = 0.5

# Elements, and whole names in class, id and role, that mark what is not the article.
SIDE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "menu", "svg", "canvas", "dialog", "object", "head"}
# Unlike the others of them, these can be wrapped around a whole page.
WRAPPERS = {"form", "dialog"}
COMMENT_NAMES = {"comment", "comments", "comment-list", "comments-area", "disqus", "replies"}
SIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs",
              "complementary", "consent", "contentinfo", "cookie", "cookies", "footer", "menu",
              "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promoted", "related",
              "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
              "cookie-banner", "cookie-notice", "main-navigation", "nav-menu",
              "page-footer", "related-posts", "share-buttons", "site-footer", "site-header", "social-links"}


@dataclass
class Node:
    tag: str
    parent: Node | None
    side: bool
    comment: bool = False
    parts: list[Node | str] = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def _names(attributes: str) -> set[str]:
    """The whole names in class, id and role."""
    if "=" not in attributes:
        return set()
    return {name for names in NAMES.findall(attributes) for name in names.strip("\"'").lower().split()}


def _is_side(tag: str, names: set[str], parent: Node) -> bool:
    if tag in SIDE_TAGS:
        return True
    if tag == "header":
        while parent and parent.tag not in LANDMARKS:
            parent = parent.parent
        return parent is None  # the head of the page, not of the article
    return tag not in LANDMARKS and tag != "body" and not names.isdisjoint(SIDE_NAMES)


def parse(page: str) -> tuple[Node, list[Node]]:
    """The root of a page's elements, and all elements with parents first; scripts and the like are left out."""
    root = current = Node("html", None, False)
    nodes, at = [root], 0
    while match := TOKEN.search(page, at):
        if match.start() > at:
            current.parts.append(page[at:match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            node = current
            while node and node.tag != tag:
                node = node.parent
            if node and node.parent:
                current = node.parent
            continue
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag == "html":
            continue
        if tag in ENDS_PARAGRAPH:
            node = current
            while node.parent and node.tag != "p" and node.tag not in BLOCKS:
                node = node.parent
            if node.tag == "p":
                current = node.parent
        if closed := CLOSES.get(tag):
            node = current
            while node.parent and node.tag not in closed and node.tag not in {"ul", "ol", "dl", "table", "select"}:
                node = node.parent
            if node.tag in closed:
                current = node.parent
        names = _names(match[3])
        # Readers' comments can be articles of their own, and what they hold is never the page's article.
        comment = current.comment or (tag != "body" and not names.isdisjoint(COMMENT_NAMES))
        node = Node(tag, current, comment or _is_side(tag, names, current), comment)
        current.parts.append(node)
        nodes.append(node)
        if tag not in EMPTY:
            current = node
    if at < len(page):
        current.parts.append(page[at:])
    return root, nodes


def show_wrappers(nodes: list[Node]) -> None:
    """Take the mark off elements that hold the article: a landmark or most of the text.

    They stay marked where a landmark elsewhere on the page holds the article.
    """
    wrappers = [node for node in nodes if node.side and not node.comment and node.tag not in SIDE_TAGS - WRAPPERS]
    landmarks = [node for node in nodes if node.tag in LANDMARKS and not node.comment]
    if not wrappers:
        return

    def line(node: Node | None) -> list[Node]:
        above = []
        while node:
            above.append(node)
            node = node.parent
        return above

    def article_elsewhere(wrapper: Node) -> bool:
        above = set(map(id, line(wrapper)))
        return any(id(node) not in above and not any(n.side for n in line(node)) for node in landmarks)

    text = {id(node): 0 for node in nodes}
    for node in reversed(nodes):
        if node.tag == "a" or node.tag in SIDE_TAGS - WRAPPERS:
            text[id(node)] = 0
            continue
        text[id(node)] += sum(len(part.strip()) for part in node.parts if isinstance(part, str))
        text[id(node)] += sum(text[id(part)] for part in node.parts if isinstance(part, Node))
    holders = {id(above) for node in landmarks for above in line(node)}
    for wrapper in sorted(wrappers, key=lambda node: -text[id(node)]):
        holds = id(wrapper) in holders or 2 * text[id(wrapper)] > text[id(nodes[0])]
        if holds and not article_elsewhere(wrapper):
            wrapper.side = False


def measure(nodes: list[Node]) -> None:
    """Fill in the counts, densities and sums; parts that are not the article count for nothing."""
    for node in reversed(nodes):
        if node.side:
            continue
        node.chars += sum(len(part.strip()) for part in node.parts if isinstance(part, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent:
            parent = node.parent
            parent.chars += node.chars
            parent.tags += node.tags + 1
            parent.link_chars += node.link_chars
            parent.link_tags += node.link_tags
    body = next((node for node in nodes if node.tag == "body"), nodes[0])
    link_share = body.link_chars / max(body.chars, 1)
    for node in reversed(nodes):
        if node.side or not node.chars:
            continue
        tags, links, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
        plain = max(node.chars - node.link_chars, 1)
        # The base of the logarithm grows with the links, here and on the page.
        base = math.log(node.chars / plain * node.link_chars + link_share * node.chars + math.e)
        ratio = max(node.chars / links * tags / link_tags, 1)
        node.density = node.chars / tags * math.log(ratio) / max(math.log(base), 1)
        if node.parent:
            node.parent.density_sum += node.density


def _widened(chosen: Node, body: Node, shown: list[Node]) -> Node:
    """The lowest element that holds ``chosen``, the headline and all dense elements.

    Lists of links beside them are hidden.
    """
    path = [chosen]
    while path[-1] is not body and path[-1].parent:
        path.append(path[-1].parent)
    threshold = DENSE_SHARE * min(node.density for node in path)
    heights, top = {id(node): i for i, node in enumerate(path)}, 0
    for node in shown:
        if (node.density >= threshold or node.tag == "h1") and id(node) not in heights:
            while node and id(node) not in heights:
                node = node.parent
            top = max(top, heights[id(node)] if node else 0)
    for node in path[1:top + 1]:
        for part in node.parts:
            if isinstance(part, Node) and id(part) not in heights and part.tag in BLOCKS:
                part.side |= part.link_tags > 1 and 2 * part.link_chars > part.chars
    return path[top]


def main_text(page: str | None) -> str:
    """The text of the main subtree: one line for each block, in page order, with single spaces."""
    if not page:
        return ""
    root, nodes = parse(page)
    show_wrappers(nodes)
    measure(nodes)
    body = next((node for node in nodes if node.tag == "body"), root)

    def hidden(node: Node) -> bool:
        while node:
            if node.side:
                return True
            node = node.parent
        return False

    shown = [node for node in nodes if node is not root and node is not body and node.density > 0 and not hidden(node)]
    densest = max(shown, key=lambda node: node.density_sum, default=body)
    if not densest.density_sum:
        densest = body
    # The article lies within a landmark, if one holds its densest part.
    limit, node = body, densest
    while node:
        if node.tag in LANDMARKS:
            limit = node
        node = node.parent
    return "\n".join(_blocks(_widened(densest, limit, shown)))


def _blocks(top: Node) -> list[str]:
    blocks, run = [], []

    def close() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            blocks.append(text)
        run.clear()

    stack: list[Node | str | None] = [top]
    while stack:
        part = stack.pop()
        if part is None:
            close()
        elif isinstance(part, str):
            run.append(part)
        elif part.tag == "br":
            run.append(" ")
        elif not part.side:
            if part.tag in BLOCKS:
                close()
                stack.append(None)
            stack.extend(reversed(part.parts))
    close()
    return blocks


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``.  A null or empty page, or one
    without text, gives an empty text; repeated rows each give a row.
    """

    def start():
        def convert(batch):
            texts = [main_text(page.as_py()) for page in batch["html"]]
            return {"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": list(map(len, texts))}
        return convert

    return map_batches(pages.select("page_id", "url", "html"), start,
                       "page_id long, url string, text string, n_chars long")

"""Main text of web pages by scoring the page's tree.

Paragraphs pass points for their length and commas to their parent and half of
them to the grandparent; a container loses what lies in links.  The best
container is kept with the siblings that score like it or read like its text,
less the parts that are never article text.  What only its name marks as such, a
menu or banner, is left out unless it holds the article: whole pages can be named
after their layout.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwright.llm.texts import map_texts

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEAD_PARTS = frozenset("title meta link base basefont bgsound script style noscript template".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
BETWEEN = frozenset("ul ol dl table blockquote pre figure".split())
HIDDEN = frozenset("title script style noscript template head nav footer aside button select textarea iframe svg canvas object dialog menu".split())
BLOCK = frozenset("""address article blockquote body caption dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6
header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
ASIDE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|nav\w*|"
                   r"newsletter|notice|popup|promo\w*|related|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I)
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|respond)(?:$|[\s_-])", re.I)
ROLES = frozenset("navigation banner complementary contentinfo search dialog alert menu".split())
CLOSES = {"p": BLOCK, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
          "option": {"option"}}
SENTENCE = re.compile("[.!?\u2026\u3002][\"'\u201d\u2019)\u00bb]*$")
SPACES = re.compile(r"\s+")


class Node:
    __slots__ = ("tag", "parent", "order", "hidden", "points", "chars", "linked", "header", "sentence", "last", "block", "aside", "weight")

    def __init__(self, tag, parent, order, hidden, header=False, aside=None):
        self.tag, self.parent, self.order, self.hidden, self.header, self.aside = tag, parent, order, hidden, header, aside
        self.points, self.chars, self.linked, self.sentence, self.last, self.weight = 0.0, 0, 0, False, -1, 0.0
        self.block = self if parent is None or tag in BLOCK else parent.block


class PageTree(HTMLParser):
    """Elements in page order and the text blocks between block-level tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.node = Node("#page", None, 0, False)
        self.nodes = [self.root]
        self.blocks: list[tuple[Node, str, int]] = []
        self.text: list[str] = []
        self.links = self.linked = 0
        self.open: Counter[str] = Counter()

    def parse_marked_section(self, i, report=1):
        """Browsers skip these sections, whatever they are named."""
        end = self.rawdata.find("]]>" if self.rawdata.startswith("<![CDATA[", i) else ">", i)
        return len(self.rawdata) if end < 0 else self.rawdata.index(">", end) + 1

    def flush(self):
        if self.text:
            words = SPACES.sub(" ", "".join(self.text)).strip()
            if words:
                self.blocks.append((self.node.block, words, min(self.linked, len(words))))
            self.text, self.linked = [], 0

    def leave_head(self):
        """Pages may leave out the end of the head: what cannot stand in it ends it."""
        if self.node.tag == "head":
            self.leave()

    def leave(self):
        self.open[self.node.tag] -= 1
        self.links -= self.node.tag == "a"
        self.node = self.node.parent

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD_PARTS:
            self.leave_head()
        if tag in BLOCK:
            self.flush()
            at = self.node.block
            if tag in CLOSES.get(at.tag, ()):
                while self.node is not at.parent:
                    self.leave()
        if tag in VOID:
            if tag == "br":
                self.text.append(" ")
            return
        values = dict(attrs)
        named = f"{values.get('class') or ''} {values.get('id') or ''}"
        within_article = self.node.header or tag == "article"
        free = tag in ("html", "body", "article", "main")
        aside = None if free or not ASIDE.search(named) and tag != "form" else named
        unseen = not free and (values.get("role") in ROLES or "hidden" in values or values.get("aria-hidden") == "true")
        hidden = (self.node.hidden or tag in HIDDEN or unseen or aside is not None and tag not in BLOCK
                  or tag == "header" and not within_article)
        self.node = Node(tag, self.node, len(self.nodes), hidden, within_article, aside)
        self.open[tag] += 1
        self.nodes.append(self.node)
        self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.open[tag] < 1:
            return
        if tag in BLOCK or tag in HIDDEN:
            self.flush()
        while self.node.tag != tag:
            self.leave()
        self.leave()

    def handle_data(self, data):
        if self.node.tag == "head" and data.strip():
            self.leave_head()
        if not self.node.hidden:
            self.text.append(data)
            self.linked += len(data) if self.links > 0 else 0


def kept_siblings(best: Node, nodes: list[Node], score) -> list[Node]:
    """The container's siblings that belong to its text.

    Beside an article only parts that score like it do.  Beside another container
    so do prose, headings of kept parts, and lists, tables and quotes between them.
    """
    around = [n for n in nodes if n.parent is best.parent and n.chars]
    plain = lambda n: n.linked < 0.25 * n.chars
    parts = ("article", "section", "div", "p")
    kept = [n is best or n.tag in parts and score(n) > max(10, 0.2 * score(best)) and plain(n) for n in around]
    if best.tag not in ("article", "main"):
        kept = [k or n.tag in parts and plain(n) and (n.chars >= 80 or n.sentence and not n.linked) for k, n in zip(kept, around)]
        first, last = kept.index(True), len(kept) - 1 - kept[::-1].index(True)
        for at in range(last, -1, -1):
            n = around[at]
            kept[at] |= plain(n) and (n.tag in BETWEEN and at > first or n.tag in HEADINGS and at < last and kept[at + 1])
    return [n for k, n in zip(kept, around) if k]


def article_blocks(page: PageTree) -> list[tuple[Node, str, int]]:
    """The page's blocks outside of parts that are named like a menu, banner or the like.

    A part stays, whatever its name, if it holds the first article or most of the
    page's text; one named after comments only if it holds nearly all.
    """
    for node, words, _ in page.blocks:
        node.weight += 1 + words.count(",") + min(len(words) / 100, 3)
    for n in reversed(page.nodes[1:]):
        n.parent.weight += n.weight
    holds = set()
    for tag in ("article", "main"):
        at = next((n for n in page.nodes if n.tag == tag and n.weight), None)
        while at:
            holds.add(id(at))
            at = at.parent
    gone = set()
    for n in page.nodes[1:]:
        share = 0.9 if n.aside and COMMENTS.search(n.aside) else 0.5
        if id(n.parent) in gone or n.aside is not None and id(n) not in holds and n.weight <= share * page.root.weight:
            gone.add(id(n))
    return [b for b in page.blocks if id(b[0]) not in gone]


def main_text(html: str) -> str:
    """The article's blocks, one per line; empty where no block is left."""
    page = PageTree()
    page.feed(html)
    page.close()
    page.flush()
    blocks = article_blocks(page)
    for place, (node, words, linked) in enumerate(blocks):
        parent = node.parent or node
        points = 1 + words.count(",") + min(len(words) / 100, 3)
        parent.points += points
        if parent.parent:
            parent.parent.points += points / 2
        node.chars += len(words)
        node.linked += linked
        node.last, node.sentence = place, node.tag == "p" and bool(SENTENCE.search(words))
    for n in reversed(page.nodes[1:]):
        n.parent.chars += n.chars
        n.parent.linked += n.linked
        if n.last > n.parent.last:
            n.parent.last, n.parent.sentence = n.last, n.sentence
    score = lambda n: n.points * (1 - n.linked / n.chars) if n.chars else 0.0
    best = max(page.nodes, key=lambda n: (score(n), -n.order))
    if best.tag in ("html", "body", "#page"):
        articles = [n for n in page.nodes if n.tag in ("article", "main") and n.chars]
        best = max(articles, key=lambda n: (score(n), -n.order)) if articles else best
    at = best
    while at:  # a part of an article stands for the whole of it
        best = at if at.tag in ("article", "main") else best
        at = at.parent
    kept = {id(best)} | {id(n) for n in (kept_siblings(best, page.nodes, score) if best.parent and best.chars else ())}
    inside: dict[int, bool] = {}
    for n in page.nodes:
        inside[id(n)] = id(n) in kept or bool(n.parent and inside[id(n.parent)])
    return "\n".join(words for node, words, _ in blocks if inside[id(node)])


def extract_main_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """(key, text, n_chars) for every page; NULL and empty pages give an empty text."""
    return map_texts(pages, key, html, lambda: lambda h: (lambda t: (t, len(t)))(main_text(h)), [("text", "string"), ("n_chars", "long")])


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    named = pages.withColumn("page_id", F.struct("page_id", "url"))
    return extract_main_text(named).select("page_id.page_id", "page_id.url", "text", "n_chars")

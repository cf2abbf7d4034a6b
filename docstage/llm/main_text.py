"""The main text of web pages, cut out of them as a minimum cut.

A page is read into blocks: runs of text between block-level tags. What is known of
a block (the elements around it, its links, its length) gives a cost for calling it
boilerplate or for calling it content. Two blocks that follow each other, or that
have the same parent element, cost something if they are called differently. The
cheapest labelling of all blocks is a minimum cut of a flow network: costs of labels
are capacities from the source or to the sink, costs of differences are capacities
between blocks. So a short paragraph between long ones stays with them. Blocks inside
elements that are never part of an article (menus, forms, comments, adverts) are left
out before, so that they don't pull their neighbours along.
"""

from __future__ import annotations

import html as _html
import re
from collections import Counter, deque

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstage.llm.columns import free_names, quoted, table_path

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z) | <[!?][^>]*(?:>|\Z) | <(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)> | <(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""",
                   re.S | re.X)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr br".split())
RAW = set("script style title textarea noscript template iframe object svg math canvas xmp noframes".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
# Elements and names (in class, id or role) that mark what is not an article.
NOT_TEXT = set("nav aside footer form select button dialog menu head".split())
SIDE_NAMES = set("nav navbar navigation menu breadcrumb breadcrumbs header masthead banner footer contentinfo sidebar aside complementary widget "
                 "notice alert alertdialog dialog modal popup overlay cookie cookies consent gdpr toolbar pagination pager search login signup "
                 "subscribe newsletter copyright legal skip".split())
# As above, but never the name of a frame around the whole page.
ADDED_NAMES = set("ad ads adsense advert advertisement adverts advertising sponsor sponsored promo promotion comment comments disqus respond "
                  "replies related recommended share sharing social".split())
ARTICLE_NAMES = set("article articlebody post entry story content main text body".split())


class Element:
    __slots__ = ("tag", "parent", "depth", "mark", "size", "titled")

    def __init__(self, tag: str, parent: Element | None, mark: str):
        self.tag, self.parent, self.mark = tag, parent, mark
        self.depth = parent.depth + 1 if parent else 0
        self.size, self.titled = 0, False  # characters outside links; whether it holds a title or article


def _mark(tag: str, attributes: str) -> str:
    """What an element says about its text: added, side, article or nothing."""
    names = set()
    for name, value in ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and re.search(r"display\s*:\s*none", value)):
            return "added"
        if name in ("class", "id", "role"):
            names.update(part.lower() for part in NAME_PART.findall(value))
    if names & ADDED_NAMES:
        return "added"
    if tag in NOT_TEXT:
        return "side" if tag == "form" else "added"
    if tag in ("article", "main"):
        return "article"
    if tag not in ("html", "body") and (tag == "header" or names & SIDE_NAMES):
        return "side"
    return "named" if names & ARTICLE_NAMES else ""


class Block:
    __slots__ = ("text", "linked", "inside")

    def __init__(self, text: str, linked: int, inside: Element):
        self.text, self.linked, self.inside = text, linked, inside


def read_blocks(page: str) -> list[Block]:
    """The blocks of a page in order. Tags may be unclosed or cut off."""
    root = Element("", None, "")
    here, open_tags, blocks = root, Counter(), []
    parts, linked, at = [], 0, 0

    def end_block():
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            inside = here
            while inside.tag in INLINE:
                inside = inside.parent
            blocks.append(Block(text, min(linked, len(text)), inside))
            inside.size += max(len(text) - linked, 0)
        parts.clear()
        linked = 0

    def close(tags):
        nonlocal here
        while True:
            tag, here = here.tag, here.parent
            open_tags[tag] -= 1
            if tag in tags:
                return

    def take(text):
        nonlocal linked
        if text:
            text = _html.unescape(text) if "&" in text else text
            parts.append(text)
            if open_tags["a"]:
                linked += len(text.strip())

    while found := TOKEN.search(page, at):
        take(page[at:found.start()])
        at = found.end()
        tag = found[2] or found[5]
        if tag is None:
            continue
        tag, ends = tag.lower(), found[1] or found[4]
        if tag not in INLINE:
            end_block()
        elif tag == "br":
            parts.append(" ")
        if ends:
            if open_tags[tag] > 0:
                close({tag})
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}[\s/>]", re.I).search(page, at)
            at = end.start() if end else len(page)
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:
            if open_tags["p"] > 0:
                close({"p"})
            while here.tag in INLINE or here.tag in CLOSES.get(tag, ()):
                open_tags[here.tag] -= 1
                here = here.parent
        here = Element(tag, here, _mark(tag, found[3] or found[6]))
        open_tags[tag] += 1
        if tag in ("h1", "article", "main"):
            above = here.parent
            while above and not above.titled:
                above.titled, above = True, above.parent
    take(page[at:])
    end_block()
    return blocks


def marks(blocks: list[Block]) -> list[str]:
    """The mark that counts for each block: that of the elements around it."""
    elements = {}
    for block in blocks:
        e = block.inside
        while e and e not in elements:
            elements[e] = ""
            e = e.parent
    deepest_first = sorted(elements, key=lambda e: -e.depth)
    for e in deepest_first:
        if e.parent:
            e.parent.size += e.size
    whole = sum(len(b.text) - b.linked for b in blocks)
    for e in reversed(deepest_first):
        above, own = elements[e.parent] if e.parent else "", e.mark
        if own == "side" and (above == "article" and e.tag == "header" or e.titled and 2 * e.size > whole):
            own = ""  # the head of an article, or a frame around the page
        elements[e] = above if above in ("added", "side") or not own or (own == "named" and above) else own
    return [elements[b.inside] for b in blocks]


def label_scores(blocks: list[Block], found: list[str]) -> list[int]:
    """What it costs to call each block boilerplate (above 0) or content (below 0)."""
    explicit = "article" in found
    scores = []
    for block, mark in zip(blocks, found):
        text = block.text
        score = {"article": 60, "named": 20}.get(mark, -40 if explicit else -2)
        words = text.count(" ") + 1
        score += min(words, 40) + (5 if text[-1] in ".!?…。؟।" else 0)
        score -= 70 * block.linked // len(text)
        if block.inside.tag in ("h1", "h2", "h3"):
            score += 20 if block.inside.tag == "h1" else 8
        if words < 40 and "©" in text:
            score -= 60
        elif words < 15 and any(sign in text for sign in "|·»•"):
            score -= 20
        scores.append(score)
    return scores


def neighbours(blocks: list[Block]) -> list[tuple[int, int, int]]:
    """(block, later block, cost of calling them differently)."""
    edges, last = [], {}
    for k, block in enumerate(blocks):
        inside = block.inside
        beside = inside.parent or inside
        if k:
            a, b, apart = blocks[k - 1].inside, inside, 0
            while a is not b and apart < 6:
                apart += 1
                if a.depth >= b.depth:
                    a = a.parent
                else:
                    b = b.parent
            edges.append((k - 1, k, max(14 - 2 * apart, 1)))
        if last.get(beside, k - 1) != k - 1:
            edges.append((last[beside], k, 6))
        last[beside] = k
    return edges


def source_side(scores: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the source. A node's score is its
    capacity from the source or, below 0, to the sink; edges hold both ways."""
    n = len(scores)
    room = [max(s, 0) for s in scores]  # left from the source
    want = [max(-s, 0) for s in scores]  # left to the sink
    arcs: list[list[int]] = [[] for _ in range(n)]
    to, left = [], []
    for a, b, cost in edges:
        arcs[a].append(len(to))
        arcs[b].append(len(to) + 1)
        to += [b, a]
        left += [cost, cost]
    while True:
        # Distances from the source, then as many shortest paths as there are.
        level = [0 if r > 0 else -1 for r in room]
        queue, reached = deque(k for k in range(n) if room[k] > 0), False
        while queue:
            k = queue.popleft()
            reached |= want[k] > 0
            for arc in arcs[k]:
                if left[arc] and level[to[arc]] < 0:
                    level[to[arc]] = level[k] + 1
                    queue.append(to[arc])
        if not reached:
            return [at >= 0 for at in level]
        tried = [0] * n
        for start in range(n):
            path, k = [], start
            while room[start] > 0 and level[start] == 0:
                if want[k] > 0:
                    flow = min(room[start], want[k], *(left[arc] for arc in path))
                    room[start] -= flow
                    want[k] -= flow
                    for arc in path:
                        left[arc] -= flow
                        left[arc ^ 1] += flow
                    path, k = [], start
                    continue
                while tried[k] < len(arcs[k]):
                    arc = arcs[k][tried[k]]
                    if left[arc] and level[to[arc]] == level[k] + 1:
                        break
                    tried[k] += 1
                else:
                    if not path:
                        break
                    k = to[path.pop() ^ 1]
                    tried[k] += 1
                    continue
                path.append(arc)
                k = to[arc]


def main_text(page: str | None) -> str:
    """The content blocks of a page, one a line."""
    blocks = read_blocks(page or "")
    open_ = [(b, mark) for b, mark in zip(blocks, marks(blocks)) if mark not in ("added", "side")]
    if not open_:
        return ""
    blocks, found = zip(*open_)
    kept = source_side(label_scores(blocks, found), neighbours(blocks))
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Replace the column ``html`` by the page's main text, in a column ``out``.

    Each row is read by itself, so repeated rows give repeated results. A NULL or
    empty page, and one without an article, gives an empty text. Other columns stay;
    an ``out`` they already use gets an underscore in front.
    """
    rest = pages.select(*[quoted(c) for c in pages.columns if c != html])
    name, = free_names(rest, out)
    shown = pages.select(*[quoted(c) for c in rest.columns], F.col(quoted(html)).cast("string").alias(name))

    def run(batches):
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(batch.num_columns - 1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=batch.schema.names)

    return shown.mapInArrow(run, shown.schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its main text and how many characters that has."""
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))

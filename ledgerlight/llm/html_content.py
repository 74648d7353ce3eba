"""Main text of web pages by a minimum cut between content and boilerplate."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlight.llm.words import bound_batches, text_slices

#: Elements whose text stays in the line around them.
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Elements without an end.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
SILENT = frozenset("script style noscript template title head svg iframe object select option textarea".split())
#: What a head may hold; anything else ends it, as its end tag may be missing.
IN_HEAD = frozenset("head title base link meta script style noscript template".split())
#: Copies of a formula in another notation, which pages don't show.
NOTES = frozenset(("annotation", "annotation-xml"))
#: Elements that hold something other than the article.
ASIDE = frozenset("nav footer header aside menu dialog".split())
#: Words in class, id or role of parts that are seldom the article's.
FOREIGN = re.compile(
    r"(?:^|[\s_-])(ad|ads|advert\w*|banner|breadcrumbs?|comments?|comment(?:list|form|area|section)|consent|cookies?|disqus|"
    r"newsletter|popup|promo\w*|replies|respond|share|sharing|social|sponsor\w*|subscribe)(?:$|[\s_-]|\d)", re.I)
#: Words that name such parts, but also wrappers and parts of the article.
DOUBTFUL = re.compile(
    r"(?:^|[\s_-])(footer|masthead|menu|modal|nav|navbar|navigation|notice|related|sidebar|widget|complementary|contentinfo|"
    r"dialog|search)(?:$|[\s_-]|\d)", re.I)
#: Classes of wrappers that only mention such a part.
MENTION = re.compile(r"(?<!\S)(?:has|with|without|no|elementor)[_-]\S+", re.I)
#: A heading's class; inside an article it is the article's own.
HEADING = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-]|\d)", re.I)
#: What a mark takes from the evidence for content, and what an article around a block adds to it.
FOREIGN_COST, DOUBTFUL_COST = 6.0, 4.25
IN_ARTICLE = 2.5
SAME_PARENT, NEXT_TO = 0.5, 0.25


@dataclass
class Block:
    """Text between two block boundaries, with what its ancestors say about it."""

    parent: int
    aside: bool
    article: bool
    mark: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    pressed: int = 0


@dataclass
class Mark:
    """An element marked as something other than the article, or (without cost) an article that begins in one."""

    outer: int
    cost: float
    plain: int = 0


def _mark_cost(tag: str, names: str, article: bool) -> float:
    if tag in ("html", "body", "article", "main"):
        return 0.0
    names = MENTION.sub("", names)
    if tag == "form" or FOREIGN.search(names):
        return FOREIGN_COST
    return DOUBTFUL_COST * bool(DOUBTFUL.search(names) or not article and HEADING.search(names))


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, bool, bool, int]] = [("", 0, False, False, False, 0)]
        self.marks = [Mark(0, 0.0)]
        self.blocks: list[Block] = []
        self.links = self.buttons = self.formula = self.notes = self.numbered = 0
        self.fresh = True

    def leave_head(self) -> None:
        """Close a head that is still open."""
        for k in range(1, len(self.open)):
            if self.open[k][0] == "head":
                del self.open[k:]
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.leave_head()
        if tag == "math" or self.formula:
            self.formula += tag == "math"
            self.notes += tag in NOTES
            return
        if tag == "button":
            self.buttons += 1
            return
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.handle_data(" ")
            return
        self.fresh = True
        if tag in VOID:
            return
        if tag in ("p", "li") and self.open[-1][0] == tag:
            self.open.pop()
        _, _, aside, article, silent, mark = self.open[-1]
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        begins = tag == "main" or tag == "article" and not (mark and FOREIGN.search(names))
        cost = _mark_cost(tag, names, article)
        if cost or begins and mark:
            self.marks.append(Mark(mark, cost))
            mark = len(self.marks) - 1
        self.numbered += 1
        self.open.append((tag, self.numbered, tag != "main" and (aside or tag in ASIDE and not (tag == "header" and article)),
                          article or begins, silent or tag in SILENT, mark))

    def handle_endtag(self, tag: str) -> None:
        if self.formula:
            self.formula -= tag == "math"
            self.notes = (self.notes - (tag in NOTES)) * bool(self.formula)
            return
        if tag == "button":
            self.buttons -= self.buttons > 0
            return
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        self.fresh = True
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and not data.isspace():
            self.leave_head()
        _, number, aside, article, silent, mark = self.open[-1]
        if silent or self.notes:
            return
        if self.fresh:
            if data.isspace():
                return
            parent = self.open[-2][1] if len(self.open) > 1 else number
            self.blocks.append(Block(parent, aside, article, mark))
            self.fresh = False
        if self.blocks:
            self.blocks[-1].parts.append(data)
            self.blocks[-1].linked += len(data) * (self.links > 0)
            self.blocks[-1].pressed += len("".join(data.split())) * (self.buttons > 0)


def mark_costs(marks: list[Mark], blocks: list[tuple[Block, str]]) -> list[float]:
    """What each mark, with those around it, takes from the evidence of the blocks inside.

    An element that holds most of the page's text outside links is a wrapper
    rather than an aside, so its mark counts less; a doubtful one soon counts nothing.
    An advert stays one, however long, if the page has an article elsewhere.
    """
    elsewhere = any(block.article and not block.mark for block, _ in blocks)
    for block, text in blocks:
        if not block.aside:
            marks[block.mark].plain += max(0, len(text) - block.linked)
    for mark in reversed(marks[1:]):
        marks[mark.outer].plain += mark.plain
    total, costs = max(1, marks[0].plain), [0.0]
    for mark in marks[1:]:
        trust = 1 - elsewhere if mark.cost == FOREIGN_COST else 2
        costs.append(mark.cost and costs[mark.outer] + mark.cost * max(0.0, 1 - trust * (mark.plain / total) ** 2))
    return costs


def content_cost(block: Block, length: int, marked: float) -> float:
    """Evidence that a block is content (positive) or boilerplate (negative).

    An article speaks for what it holds, but not for marked parts inside it.
    """
    if block.aside:
        return -4.0
    density = block.linked / max(1, length)
    return 0.5 + max(0.0, IN_ARTICLE - marked) * block.article + min(1.0, length / 200) - 2.0 * (density > 0.5) - marked


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the content side of the cheapest cut.

    A positive cost is the capacity from the source, a negative one that to the
    sink.  Each node with a positive cost sends flow to the nearest ones that take
    some.  When it finds no more, all that it still reaches is content, and later
    searches need not enter there.
    """
    near: list[dict[int, float]] = [{} for _ in costs]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    rest, content = list(costs), [False] * len(costs)
    for start in range(len(costs)):
        while rest[start] > 1e-9 and not content[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                at = queue.popleft()
                for other, room in near[at].items():
                    if room > 1e-9 and other not in came and not content[other]:
                        came[other] = at
                        if rest[other] < -1e-9:
                            end = other
                            break
                        queue.append(other)
            if end is None:
                for k in came:
                    content[k] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            flow = min(rest[start], -rest[end], *(near[b][a] for a, b in zip(path, path[1:])))
            rest[start] -= flow
            rest[end] += flow
            for a, b in zip(path, path[1:]):
                near[b][a] -= flow
                near[a][b] += flow
    return content


def main_text(html: str | None) -> str:
    """Text of the article in a page, one line per block."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    texts = [" ".join("".join(x.parts).split()) for x in parser.blocks]
    kept = [(block, text) for block, text in zip(parser.blocks, texts) if len(text.replace(" ", "")) > block.pressed]
    edges, last = [], {}
    for k, (block, _) in enumerate(kept):
        if k:
            edges.append((k - 1, k, NEXT_TO))
        if block.parent in last:
            edges.append((last[block.parent], k, SAME_PARENT))
        last[block.parent] = k
    marked = mark_costs(parser.marks, kept)
    content = minimum_cut([content_cost(block, len(text), marked[block.mark]) for block, text in kept], edges)
    return "\n".join(text for (_, text), wanted in zip(kept, content) if wanted)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars.

    Takes page_id, url and html.  A null or empty page has an empty text.  Blocks
    of menus, headers, footers, sidebars, notices, adverts, forms and comments
    cost much as content, unless their element wraps most of the page or an
    article begins inside; what lies next to content or in the same element tends
    to be content too.  Buttons and formulas inside a line stay, a line of buttons
    alone goes.
    """
    bound_batches(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [main_text(x) for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")

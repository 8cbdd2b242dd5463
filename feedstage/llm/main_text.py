"""Extract the main text of web pages by a minimum cut between content and boilerplate.

A page is read into blocks of text. What a classifier thinks of each block by
its surroundings and wording becomes the capacity of its link to the source
(content) or the sink (boilerplate). Neighbouring blocks, and blocks under the
same element, are linked too, the more firmly the closer they are in the
document tree. The cheapest cut through these links labels all blocks at once,
so that a short line inside an article stays with it.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?|<[!?][^>]*>?""",
    re.I | re.S,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = set("a abbr b bdi bdo cite code data dfn em font i ins del kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is not the page's, where they are closed.
WITHOUT_TEXT = set("noscript template select svg iframe button".split())
#: Elements, roles and parts of class names that surround boilerplate.
BOILERPLATE_TAGS = set("nav footer aside form menu dialog head".split())
BOILERPLATE_ROLES = set("navigation banner complementary contentinfo search dialog alert alertdialog menu menubar form".split())
BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion disqus "
    "footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices notification pagination pager popup promo "
    "recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription "
    "toolbar widget "
    "anzeige fusszeile hinweis kommentar kommentare kopfzeile seitenleiste werbung anuncio cabecera comentario comentarios pie publicidad "
    "commentaire commentaires entete pied publicite".split()
)
CONTENT_NAMES = set("article body content entry main post story text".split())
#: A name that only says what a page contains or which part of an article an element is.
HARMLESS = set("has with no without article entry post story".split())

AGAINST = 8.0  # what a boilerplate element says: more than a block's links and wording, less than strong signs of content inside it
NEAR, SIBLING = 1.0, 1.5


@dataclass
class _Element:
    tag: str
    number: int
    around: int  # the number of the element around it
    content: float = 0.0  # evidence for content
    boilerplate: bool = False


@dataclass
class Block:
    """A run of text between block-level tags."""

    text: str
    evidence: float  # for content if positive
    parent: int  # the number of the innermost block-level element
    around: int  # … of the innermost element
    depth: int


def _signs(tag: str, attributes: str, in_article: bool) -> tuple[float, bool]:
    """What an element says of the text in it: evidence for content, and whether it looks like boilerplate."""
    content = 4.0 if tag in ("article", "main") else 0.0
    boilerplate = tag in BOILERPLATE_TAGS or tag == "header" and not in_article
    for name, value in ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'")
        if name == "role" and value.lower() in BOILERPLATE_ROLES:
            boilerplate = True
        elif name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            boilerplate = True
        elif name in ("class", "id") and tag not in ("html", "body", "main"):
            for one in value.split():
                parts = {p.lower() for p in NAME_PART.findall(one)}
                found = parts & BOILERPLATE_NAMES
                if found and not (parts & HARMLESS and found <= {"header", "footer", "sidebar", "menu", "nav", "ads"}):
                    boilerplate = True
                elif parts & CONTENT_NAMES:
                    content += 2
    return content, boilerplate


def _wrappers(blocks: list[Block], elements: list[_Element]) -> set[int]:
    """Elements that look like boilerplate but hold the page's article, as on pages that lie whole in a form.

    Only where no sentence stands outside such elements is one of them taken for
    a wrapper: the one with most sentences of those with a title or an article
    in them. The same is asked again of what lies inside it.
    """
    region, inner, title = [0] * len(elements), {0: []}, {0: False}
    for e in elements[1:]:
        region[e.number] = e.number if e.boilerplate else region[e.around]
        if e.boilerplate:
            inner[region[e.around]].append(e.number)
            inner[e.number], title[e.number] = [], False
        title[region[e.number]] |= e.tag in ("article", "main", "h1")
    own = dict.fromkeys(inner, 0)
    for block in blocks:
        own[region[block.around]] += block.evidence > 0
    sentences = dict(own)
    for number in sorted(inner, reverse=True)[:-1]:
        outer = region[elements[number].around]
        sentences[outer] += sentences[number]
        title[outer] |= title[number]
    found, here = set(), 0
    while not own[here] and (titled := [n for n in inner[here] if title[n] or len(inner[here]) == 1 or elements[n].tag == "form"]):
        here = max(titled, key=lambda n: (sentences[n], -n))
        if not sentences[here]:
            break
        found.add(here)
    return found


def _weigh(blocks: list[Block], elements: list[_Element]) -> None:
    """Add to each block's evidence what the elements around it say; signs of content outside a boilerplate element don't count in it."""
    wrappers = _wrappers(blocks, elements)
    evidence = [0.0] * len(elements)
    for e in elements[1:]:
        against = e.boilerplate and e.number not in wrappers
        evidence[e.number] = e.content + (min(evidence[e.around], 0.0) - AGAINST if against else evidence[e.around])
    for block in blocks:
        block.evidence += evidence[block.around]


def _ends_without_text(markup: list[re.Match]) -> dict[int, int]:
    """Where closed elements of ``WITHOUT_TEXT`` end, by where they start."""
    ends: dict[int, int] = {}
    starts: dict[str, list[int]] = {tag: [] for tag in WITHOUT_TEXT}
    for found in markup:
        opened = starts.get((found[3] or "").lower())
        if opened is None:
            continue
        if not found[2]:
            if not found[4].endswith("/"):
                opened.append(found.start())
        elif opened:
            ends[opened.pop()] = found.end()
    return ends


def read_blocks(html: str) -> list[Block]:
    """The text blocks of a page in page order, without scripts, styles, forms' fields and markup; unclosed tags are tolerated."""
    blocks: list[Block] = []
    elements = [_Element("", 0, 0)]
    open_elements = elements[:]
    parts: list[str] = []
    linked = articles = 0
    is_open: Counter = Counter()  # open elements by tag

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            around = open_elements[-1]
            words, share = text.count(" ") + 1, min(1.0, linked / len(text))
            wording = min(3.0, words / 10) + (text[-1] in ".!?…:;\"'”") - 1.5 - 5 * share
            outer = next((e for e in reversed(open_elements) if e.tag not in INLINE), around)
            blocks.append(Block(text, wording, outer.number, around.number, len(open_elements)))
        parts.clear()
        linked = 0

    def leave(tag: str) -> None:
        nonlocal articles
        while is_open[tag]:
            gone = open_elements.pop().tag
            is_open[gone] -= 1
            articles -= gone in ("article", "main")
            if gone == tag:
                break

    at = 0
    markup = list(MARKUP.finditer(html))
    ends = _ends_without_text(markup)
    for found in markup:
        if found.start() < at:
            continue
        if found.start() > at:
            parts.append(html[at : found.start()])
            if any(e.tag == "a" for e in open_elements[-3:]):
                linked += found.start() - at
        at = ends.get(found.start(), found.end())
        tag = (found[3] or "").lower()
        if not tag or tag in WITHOUT_TEXT:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            close_block()
        if found[2]:
            leave(tag)
        elif tag not in EMPTY:
            if tag not in INLINE and open_elements[-1].tag != "" and any(e.tag == "p" for e in open_elements[-4:]):
                leave("p")  # a paragraph ends where the next block-level element begins
            elements.append(_Element(tag, len(elements), open_elements[-1].number, *_signs(tag, found[4], articles > 0)))
            open_elements.append(elements[-1])
            is_open[tag] += 1
            articles += tag in ("article", "main")
    parts.append(html[at:])
    close_block()
    _weigh(blocks, elements)
    return blocks


def _links(blocks: list[Block]) -> dict[tuple[int, int], float]:
    """How firmly pairs of blocks hold together: page neighbours by their distance in the tree, and the next block under the same element."""
    links: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            links[i - 1, i] = NEAR / (1 + abs(block.depth - blocks[i - 1].depth))
        if (before := last.get(block.parent)) is not None:
            links[before, i] = links.get((before, i), 0) + SIBLING
        last[block.parent] = i
    return links


def minimum_cut(evidence: list[float], links: dict[tuple[int, int], float]) -> list[bool]:
    """The labelling that goes against least evidence and fewest links: which nodes stay with the source.

    A node whose evidence outweighs its links keeps that label in every minimum
    cut; it is settled first, and its links become evidence for its
    neighbours. The maximum flow is then sought among the others only.
    """
    around: list[dict[int, float]] = [{} for _ in evidence]
    for (a, b), weight in links.items():
        around[a][b] = around[b][a] = weight
    evidence, label = list(evidence), [None] * len(evidence)
    waiting = deque(range(len(evidence)))
    while waiting:
        node = waiting.popleft()
        if label[node] is None and abs(evidence[node]) >= sum(around[node].values()):
            label[node] = evidence[node] > 0
            for other, weight in around[node].items():
                del around[other][node]
                evidence[other] += weight if label[node] else -weight
                waiting.append(other)
            around[node] = {}
    free = [n for n, known in enumerate(label) if known is None]
    sources = deque(n for n in free if evidence[n] > 0)
    while sources:  # send each source's flow along shortest paths until none is left or none gets through
        start, came = sources[0], {sources[0]: -1}
        queue, end = deque(came), None
        while queue and end is None:
            node = queue.popleft()
            for other, room in around[node].items():
                if room > 1e-12 and other not in came:
                    came[other] = node
                    queue.append(other)
                    if evidence[other] < 0:
                        end = other
                        break
        if end is None:
            sources.popleft()
            continue
        path = [end]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        flow = min(evidence[start], -evidence[end], *(around[a][b] for b, a in zip(path, path[1:])))
        for b, a in zip(path, path[1:]):
            around[a][b] -= flow
            around[b][a] += flow
        evidence[start] -= flow
        evidence[end] += flow
        if evidence[start] <= 1e-12:
            sources.popleft()
    reached = {n for n in free if evidence[n] > 1e-12}
    queue = deque(reached)
    while queue:
        for other, room in around[queue.popleft()].items():
            if room > 1e-12 and other not in reached:
                reached.add(other)
                queue.append(other)
    return [n in reached if known is None else known for n, known in enumerate(label)]


def main_text(html: str | None) -> str:
    """The blocks of a page that the cut leaves with the content, in page order, with an empty line between them."""
    blocks = read_blocks(html or "")
    keep = minimum_cut([b.evidence for b in blocks], _links(blocks))
    return "\n\n".join(b.text for b, kept in zip(blocks, keep) if kept)


def extract_main_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """(id, text): the main text of every page, an empty string where there is none.

    Character references are decoded and white space within a block becomes one
    space. A null page counts as empty; repeated rows and null ids are read like
    any other, and other columns are ignored.
    """
    schema = T.StructType([*pages.select(id_column).schema, T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([main_text(h.as_py()) for h in batch.column(1)], pa.string())], schema.names)

    return pages.select(id_column, F.col(html_column)).mapInArrow(extract, schema)

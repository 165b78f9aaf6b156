"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is cut into blocks at block-level markup. What speaks for a block being article text or
boilerplate becomes its capacity to one of two terminals. Smoothness edges tie each block to the next
one in the page and, more so, to the next one under the same parent, whatever stands between them. The
minimum cut between the terminals is the labelling with the least total cost, so short lines inside an
article stay with it and a stray long line in a menu doesn't.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict, deque
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.batches import per_value
from corvid.sources.tables import scan_table

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][\w:-]*)([^>]*)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
MAY_HIDE = re.compile(r"hidden|display", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is left out; in the first ones there is no markup but their closing tag.
RAW = frozenset("script style noscript textarea title iframe".split())
UNREAD = frozenset("template svg math object select option button canvas audio video".split())
#: Elements in drawings and formulas that may hold HTML again.
FOREIGN_HOLDERS = frozenset("foreignobject annotation-xml".split())
#: Blocks that can't stand in a drawing, formula or list of choices, and so end one that was left open.
ENDING = frozenset("""p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre article main section header footer nav aside form""".split())
SELF_CLOSED = re.compile(r"""(?:^|[\s"'])[^\s"'=]*/$""")
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small
span strike strong sub sup time tt u var wbr""".split())
#: Elements that are the parent of the text right in them; that of a paragraph or list item is the element around it.
HOLDERS = frozenset("div td section article main body".split())
#: Parts of a table and the open parts that they end.
CELLS = dict.fromkeys(("td", "th"), ("td", "th")) | {"tr": ("td", "th", "tr")}
CELLS |= dict.fromkeys(("thead", "tbody", "tfoot"), ("td", "th", "tr", "thead", "tbody", "tfoot", "caption"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset("article main".split())
#: Elements and class names around an article may mean nothing for it (a form or header that wraps the page) ...
TOPS = frozenset("header masthead banner top".split())
LOOSE = frozenset("form login signup search".split()) | TOPS
#: ... while articles inside these are teasers, comments or notices.
FIRM = frozenset("""nav menu menubar navbar navigation breadcrumb breadcrumbs footer aside sidebar complementary contentinfo dialog
ad ads adslot advert advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr notice alert popup modal
overlay newsletter subscribe subscription comment comments disqus reply replies respond discussion related recommended share sharing social
widget toolbar pagination pager copyright disclaimer""".split())
#: A name made of such words and these is a sure sign (comment-list); with other words it is a weak one ...
PLAIN = frozenset("""area article bar block body box button buttons card container content div entry footer group inner item items link links
list main outer page panel post posts section site slot story text title wrap wrapper
user users reader readers visitor visitors member members guest guests latest recent""".split()) | LOOSE
#: ... and with these it tells what else the page has (has-sidebar, comments-open). Page builders call any element a widget.
STATES = frozenset("has have no not with without open opened closed enabled disabled".split())
BUILDER = frozenset(["widget"])

NEIGHBOURS, SIBLINGS = 0.6, 1.2


class Block:
    """A run of text: the words in links, the parent element, where it stands, and the marks of boilerplate on it."""
    __slots__ = ("text", "linked", "parent", "tag", "article", "around", "marks", "firm", "loose", "weak")


class Element(NamedTuple):
    """An open element: whether it is in an article, the marks around that article and since, and the element that its text is left out for."""
    tag: str
    number: int = 0
    parent: int = 0
    article: bool = False
    around: frozenset = frozenset()
    marks: frozenset = frozenset()
    unread: str = ""


def read_attributes(attributes: str) -> dict[str, str]:
    """Values by lower-case name; the first one counts."""
    values: dict[str, str] = {}
    for name, *value in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value))
    return values


def is_hidden(attributes: str) -> bool:
    if not MAY_HIDE.search(attributes):
        return False
    values = read_attributes(attributes)
    return values.get("hidden", "false").lower() != "false" or bool(NOT_SHOWN.search(values.get("style", "")))


@lru_cache(maxsize=20_000)
def mark(name: str) -> tuple[str, str] | None:
    """The kind of boilerplate that a class name, id, role or tag stands for (firm, loose or weak), and the name's words."""
    parts = [part.lower() for part in NAME_PARTS.findall(name)]
    words = {part for part in parts if len(part) > 2 or part in FIRM or part in STATES}
    firm = words & FIRM
    if words & STATES:
        return None
    kind = "firm" if firm and words <= FIRM | PLAIN else "loose" if words & LOOSE else "weak" if firm - BUILDER else None
    return (kind, "-".join(parts)) if kind else None


def settle_marks(blocks: list[Block]) -> None:
    """Decide which marks count for each block.

    Elements of one name wrap the page if they hold most of its text, and of that in articles; text under
    a sure sign aside. Their name counts only if it is a sure sign itself and no article or main element
    stands between it and the text. Headings may stand in the header of an article, but not in a form.
    """
    held, articles = Counter(), Counter()
    for block in blocks:
        if any(kind == "firm" for kind, _ in block.marks):
            continue
        for m in (None, *(block.marks | block.around)):
            held[m] += len(block.text)
            articles[m] += len(block.text) * block.article
    wide = {m for m in held if 2 * held[m] > held[None] and 5 * articles[m] >= 4 * articles[None]}
    for block in blocks:
        marks = {m for m in block.marks if m[0] == "firm" or m not in wide} | {m for m in block.around if m[0] != "loose" and m not in wide}
        if block.tag in HEADINGS:
            marks = {(kind, name) for kind, name in marks if kind != "loose" or TOPS.isdisjoint(name.split("-"))}
        kinds = {kind for kind, _ in marks}
        block.firm, block.loose, block.weak = "firm" in kinds, "loose" in kinds, "weak" in kinds


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page, in order. Unclosed and misnested elements are taken as they come."""
    blocks: list[Block] = []
    stack = [Element("")]
    depths: dict[str, list[int]] = defaultdict(list)  # where in the stack elements of a tag are
    place = stack[0]
    text: list[str] = []
    linked = number = links = at = 0
    unclosed = set()

    def flush() -> None:
        nonlocal linked
        if text:
            words = " ".join(html.unescape("".join(text)).split())
            if words:
                block = Block()
                block.text, block.linked = words, min(1.0, linked / len(words))
                block.tag, _, block.parent, block.article, block.around, block.marks, _ = place
                blocks.append(block)
            text.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal links
        if stack[-1].unread and not stack[depth].unread:
            flush()
            links = 0
        for element in stack[depth:]:
            depths[element.tag].pop()
        del stack[depth:]

    def innermost(tags: tuple[str, ...]) -> int:
        return max(depths[t][-1] if depths[t] else 0 for t in tags)

    while at < len(page):
        found = MARKUP.search(page, at)
        piece = page[at:found.start()] if found else page[at:]
        unread = stack[-1].unread
        if piece and not unread:
            place = stack[-1]
            text.append(piece)
            linked += len(piece) if links else 0
        if not found:
            break
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        closing, attributes = found[1] or found[4], found[3] or found[6] or ""
        hides = not closing and attributes and tag not in VOID and tag not in ("html", "body") and is_hidden(attributes)
        if tag in INLINE and not unread and not hides:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                text.append(" ")
            continue
        if not unread and tag not in INLINE:
            flush()
        if not closing and (tag in UNREAD or unread in ("svg", "math")) and attributes.endswith("/") and SELF_CLOSED.search(attributes):
            continue
        if not closing and tag in RAW:
            end = None if tag in unclosed else re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            if end:
                at = end.end()
            elif tag in ("script", "style"):
                break
            else:
                unclosed.add(tag)
            continue
        hides = hides or not closing and tag in UNREAD
        if not unread and not hides:
            links = 0
        if tag in VOID:
            continue
        if closing:
            if depths[tag]:
                close(depths[tag][-1])
            continue
        if tag in ("option", "button"):
            while stack[-1].unread == tag:
                close(len(stack) - 1)
        elif tag in ENDING or tag == "div":
            while stack[-1].unread in ("svg", "math") or tag != "div" and stack[-1].unread in ("select", "option"):
                close(len(stack) - 1)
        if tag in CELLS:
            while (depth := innermost(CELLS[tag])) > innermost(("table",)):
                close(depth)
        elif tag in ("p", "li", "dt", "dd"):
            depth = len(stack) - 1
            while stack[depth].tag in INLINE:
                depth -= 1
            if stack[depth].tag == tag:
                close(depth)
        outer = stack[-1]
        if tag in UNREAD or outer.unread and tag in FOREIGN_HOLDERS:
            unread = tag
        else:
            unread = outer.unread or (tag if hides else "")
        article, around, marks = outer.article, outer.around, outer.marks
        names = [tag]
        if attributes and tag not in ("html", "body"):
            values = read_attributes(attributes)
            names += " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
        found_marks = {m for m in map(mark, names) if m and (m[0] != "weak" or tag not in ARTICLE)}
        if tag in ARTICLE or tag in ("div", "section") and any(part.lower() in ARTICLE for name in names for part in NAME_PARTS.findall(name)):
            article, around, marks = True, around | marks, frozenset()
        number += 1
        depths[tag].append(len(stack))
        stack.append(Element(tag, number, number if tag in HOLDERS else outer.number, article, around,
                             marks | found_marks if found_marks else marks, unread))
    flush()
    settle_marks(blocks)
    return blocks


def leaning(block: Block, elsewhere: bool) -> float:
    """How much speaks for article text (positive) or boilerplate (negative).

    Where no article element is to be found ``elsewhere`` in the page, short texts may be all there is.
    """
    words = block.text.count(" ") + 1
    score = min(words, 40) / 12 - 4 * block.linked - (1.2 if elsewhere else 0.0)
    score += 0.5 if block.text[-1] in ".!?:;\"'”»…" else 0.0
    if block.tag in HEADINGS:
        score += 2.0 if block.tag == "h1" else 1.0
    if block.article:
        score += 4.0
    if block.firm:
        score -= 12.0
    elif block.loose:
        score -= 8.0
    elif block.weak:
        score -= 5.0
    return score


def minimum_cut(leanings: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Label items so that the leanings overruled plus the ties cut cost least; true is the positive side.

    Maximum flow by shortest augmenting paths: from items with positive leaning left, over ties with
    capacity left, to items with negative leaning left. Where no path is left, none comes up later: what was
    reached is on the positive side and isn't searched again.
    """
    room: list[dict[int, float]] = [{} for _ in leanings]
    for a, b, weight in ties:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    left, kept = list(leanings), [False] * len(leanings)
    for source in range(len(left)):
        while left[source] > 1e-9 and not kept[source]:
            came, queue, end = {source: source}, deque([source]), -1
            while queue and end < 0:
                a = queue.popleft()
                for b, capacity in room[a].items():
                    if capacity > 1e-9 and b not in came and not kept[b]:
                        came[b] = a
                        if left[b] < -1e-9:
                            end = b
                            break
                        queue.append(b)
            if end < 0:
                for a in came:
                    kept[a] = True
                break
            path = [end]
            while path[-1] != source:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path))
            flow = min(left[source], -left[end], min(room[a][b] for a, b in steps))
            left[source] -= flow
            left[end] += flow
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
    return kept


def smoothness(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Ties between neighbours in the page and between neighbours under one parent."""
    ties, last = [], {}
    for i, block in enumerate(blocks):
        sibling = last.get((block.parent, block.firm))
        if sibling is not None:
            ties.append((sibling, i, SIBLINGS))
        if i and sibling != i - 1:
            ties.append((i - 1, i, NEIGHBOURS))
        last[block.parent, block.firm] = i
    return ties


def article_text(page: str | None) -> str:
    """The text of a page's article, one block a line."""
    blocks = page_blocks(page or "")
    elsewhere = any(b.article for b in blocks)
    kept = minimum_cut([leaning(b, elsewhere) for b in blocks], smoothness(blocks))
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def main_text(page: str | Column) -> Column:
    """The article of an HTML page: character references decoded, white space in a block made one space.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and styles are left out.
    A null or empty page, or one without an article, gives an empty text.
    """
    def start():
        return lambda pages: [{"text": article_text(page)} for page in pages]
    return per_value(page, {"text": ("string", pa.string())}, start)["text"]


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = scan_table(spark, data_dir, "pages").select("page_id", "url", main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))

"""Main text of web pages from a tree-structured graphical model of the DOM.

Every block element is a node whose hidden state is ``page`` (it only holds other blocks), ``content`` or
``boilerplate``.  What a node looks like depends on its state, and its state on its parent's.  Sum-product
messages run from the leaves up and from the root down, and each node's text is kept if its chance of being
content is at least a half.  Both tables of chances are counted from labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.llm.common import text_chunks
from txnscope.llm.labelled_pages import labelled_pages

STATES = ("page", "content", "boilerplate")
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|=)*)(>|\Z)""", re.S)
_HINT = re.compile(r"""\b(class|id|role|hidden|style|data-state|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
#: Elements whose content is never shown as text.
UNSHOWN = frozenset("head iframe noscript object script select style svg template textarea title".split())
_RAW = frozenset("iframe noscript script style textarea title".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: What a start tag closes first, within the nearest of the elements named after it.
_CLOSES = {
    "li": ("li", "ul ol menu"), "dd": ("dd dt", "dl"), "dt": ("dd dt", "dl"), "option": ("option", "select"),
    "td": ("td th", "tr table"), "th": ("td th", "tr table"), "tr": ("tr", "table"),
    "tbody": ("tbody thead tfoot", "table"), "thead": ("tbody thead tfoot", "table"), "tfoot": ("tbody thead tfoot", "table"),
}


@dataclass
class Page:
    """Block elements in page order, and the text blocks each directly holds."""

    parents: list[int] = field(default_factory=lambda: [-1])
    depths: list[int] = field(default_factory=lambda: [0])
    looks: list[list[str]] = field(default_factory=lambda: [["<root>"]])
    states: list[str] = field(default_factory=lambda: ["page"])
    blocks: list[tuple[int, str]] = field(default_factory=list)
    sizes: Counter = field(default_factory=Counter)
    linked: Counter = field(default_factory=Counter)


def parse_page(source: str) -> Page:
    """Read HTML as browsers do where it matters here: implied end tags, stray end tags, cut-off ends."""
    page, stack, text = Page(), [("", 0)], []
    places: dict[str, list[int]] = defaultdict(list)  # of the open elements of each name, in the stack
    at = links = unshown = 0

    def add(looks: list[str], state: str | None) -> int:
        parent = stack[-1][1]
        page.parents.append(parent)
        page.depths.append(page.depths[parent] + 1)
        page.looks.append(looks)
        page.states.append(state or page.states[parent])
        return len(page.parents) - 1

    def flush() -> None:
        block = " ".join("".join(text).split())
        text.clear()
        if block:
            bare = stack[-1][0] in ("", "html", "body")
            node = add(["<p>"], None) if bare else stack[-1][1]
            page.blocks.append((node, block))
            page.sizes[node] += len(block)

    def innermost(names: set[str]) -> int:
        return max((places[n][-1] for n in names if places[n]), default=0)

    def close(names: set[str], fence: set[str]) -> None:
        """Close the innermost element with one of the names, and all inside it, unless a fence lies between."""
        at = innermost(names)
        if at and at >= innermost(fence):
            flush()
            while len(stack) > at:
                places[stack.pop()[0]].pop()

    while at < len(source):
        tag = _TOKEN.search(source, at)
        raw = source[at : tag.start() if tag else len(source)]
        if raw and not unshown:
            text.append(html.unescape(raw))
            if links:
                page.linked[stack[-1][1]] += len(raw)
        if not tag:
            break
        at = tag.end()
        if not tag[2] or not tag[4]:
            continue
        name, ends = tag[2].lower(), bool(tag[1])
        if name in _RAW and not ends:
            end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif name in UNSHOWN:
            unshown = max(0, unshown + (-1 if ends else 1))
        elif name in ("body", "main", "article") and unshown and not ends:
            unshown = 0
        if name == "a":
            links = 0 if ends else 1
        elif name == "br":
            text.append(" ")
        if unshown or name not in BLOCKS:
            continue
        if ends:
            close({name}, set() if name in ("body", "html") else {"td", "th", "table"} - {name} if name not in ("tr", "tbody", "thead", "tfoot", "table") else {"table"} - {name})
            continue
        flush()
        if name != "hr":
            close({"p"}, {"td", "th", "table", "li"} if name != "li" else {"ul", "ol", "td", "th"})
            if name in _CLOSES:
                closed, fence = _CLOSES[name]
                close(set(closed.split()), set(fence.split()))
            looks, state = [f"<{name}>"], None
            for key, value in _HINT.findall(tag[3] or ""):
                value = value.strip("\"'")
                if key.lower() == "data-state":
                    state = value
                elif key.lower() in ("class", "id", "role"):
                    looks += {w.lower() for w in _WORD.findall(value)}
                elif key.lower() == "hidden" or value.lower() == "true" or re.search(r"display\s*:\s*none", value):
                    looks.append("<hidden>")
            places[name].append(len(stack))
            stack.append((name, add(looks, state)))
    flush()
    for node, looks in enumerate(page.looks):
        size = page.sizes[node]
        looks.append(f"<text {min(len(str(size)), 4) if size else 0}>")
        if size:
            looks.append(f"<links {2 * page.linked[node] > size}>")
    return page


class PageModel:
    """Chances of a node's state given its element and its parent's state, and of its other looks given its state."""

    def __init__(self, pages: Iterable[str]) -> None:
        """Count both from pages whose elements name their state in ``data-state`` or inherit it."""
        moves, looks, totals = {}, {}, np.zeros(3)
        for page in map(parse_page, pages):
            states = [STATES.index(s) for s in page.states]
            for node, state in enumerate(states):
                element, *rest = page.looks[node]
                if node:
                    moves.setdefault(element, np.zeros((3, 3)))[states[page.parents[node]], state] += 1
                totals[state] += 1
                for look in rest:
                    looks.setdefault(look, np.zeros(3))[state] += 1
        every = sum(moves.values()) + 0.5
        self.any = np.log(every / every.sum(1, keepdims=True))
        smooth = {e: n + 4 * np.exp(self.any) for e, n in moves.items()}
        self.moves = {e: np.log(n / n.sum(1, keepdims=True)) for e, n in smooth.items()}
        share = totals / totals.sum()
        self.looks = {look: np.log((n + 2 * share) / (totals + 2)) for look, n in looks.items()}

    def content(self, pages: list[Page]) -> list[np.ndarray]:
        """Chance that each node of each page is content, by messages up and down all trees at once."""
        starts = np.cumsum([0, *(len(p.parents) for p in pages)])
        parents = np.concatenate([np.array(p.parents) + s for p, s in zip(pages, starts, strict=False)])
        depths = np.concatenate([p.depths for p in pages])
        none = np.zeros(3)
        own = np.array([sum((self.looks.get(x, none) for x in looks[1:]), none) for p in pages for looks in p.looks])
        own[starts[:-1], 1:] = -1e9
        moves = np.array([self.moves.get(looks[0], self.any) for p in pages for looks in p.looks])
        order = np.argsort(depths, kind="stable")
        levels = np.split(order, np.searchsorted(depths[order], np.arange(1, depths.max() + 1)))
        up, sent = own.copy(), np.zeros_like(own)
        for level in reversed(levels[1:]):
            sent[level] = np.logaddexp.reduce(moves[level] + up[level][:, None, :], axis=2)
            np.add.at(up, parents[level], sent[level])
        belief = up.copy()
        for level in levels[1:]:
            above = belief[parents[level]] - sent[level]
            belief[level] = up[level] + np.logaddexp.reduce(moves[level] + above[:, :, None], axis=1)
            belief[level] -= np.logaddexp.reduce(belief[level], axis=1)[:, None]
        content = np.exp(belief[:, 1] - np.logaddexp.reduce(belief, axis=1))
        return np.split(content, starts[1:-1])

    def texts(self, sources: list[str]) -> list[str]:
        """Main text of each page: kept blocks in page order, parted by an empty line."""
        pages = [parse_page(s) for s in sources]
        chances = self.content(pages) if pages else []
        return ["\n\n".join(text for node, text in page.blocks if chance[node] >= 0.5) for page, chance in zip(pages, chances, strict=True)]


def extract_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", model: PageModel | None = None) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row, from its whole HTML.

    A null or empty page, and one without an article, has an empty text.  Text directly in the body counts
    as a paragraph.  Other columns are ignored; ids may repeat or be null.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or PageModel(labelled_pages()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_chunks(batch.column(2)):
                raw = data.tobytes()
                texts = shared.value.texts([raw[a:b].decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
                yield pa.record_batch([batch.column(0).slice(lo, hi - lo), batch.column(1).slice(lo, hi - lo), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string")

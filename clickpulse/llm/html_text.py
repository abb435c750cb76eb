"""Main text of web pages from a tree-structured graphical model.

The block elements of a page form a tree, and each is either part of the
article or not. What speaks for either are an element's name, class words,
length and links, and the state of its parent. Sums of products, passed as
messages from the leaves up and from the root down, give every element's exact
probability of belonging to the article. The potentials are fitted to labelled
pages by maximum likelihood.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickpulse.llm.columns import bounded_slices
from clickpulse.llm.html_examples import labelled_pages

BLOCKS = frozenset(
    "html body address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table tbody "
    "td tfoot th thead tr ul".split()
)
UNSEEN = frozenset(
    "head script style noscript template title textarea select button option svg annotation iframe object canvas audio video".split()
)
# What a head may hold; anything else begins the body. Elements of the second kind have no content.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript object script style template title".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element of the first kind ends an open one of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDERS = frozenset("html body table ul ol dl menu td th".split())


@dataclass
class Page:
    """Block elements in page order, each after its parent, and the page's blocks of text."""

    parent: list[int] = field(default_factory=list)
    features: list[set[str]] = field(default_factory=list)
    letters: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    main: list[bool] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)


class _TreeBuilder(HTMLParser):
    """Builds a ``Page``; unclosed and wrongly nested elements are taken as browsers do in the usual cases."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page, self.open, self.text = Page(), [], []
        self.depths: dict[str, list[int]] = {}
        self.hidden, self.links = [], 0
        self._enter("html", [])

    def _enter(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        page, parent = self.page, self.open[-1][1] if self.open else -1
        found = {f"tag={tag}", f"in={self.open[-1][0] if self.open else ''}"}
        for name, value in attributes:
            if name in ("class", "id", "role") and value:
                for word in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower()):
                    found |= {f"word={word}", f"begins={word[:5]}"}
        self.depths.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, len(page.parent)))
        page.parent.append(parent)
        page.features.append(found)
        page.letters.append(0)
        page.linked.append(0)
        page.main.append(any(name == "data-main" for name, _ in attributes))

    def _flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.page.blocks.append((self.open[-1][1], text))

    def _close(self, tags: set[str] | frozenset[str], within: frozenset[str]) -> None:
        """End the innermost open element of ``tags`` and all in it, unless one of ``within`` is in between."""
        innermost = lambda names: max((self.depths[t][-1] for t in names if self.depths.get(t)), default=0)
        depth = innermost(tags)
        if depth > innermost(within - tags):
            self._flush()
            while len(self.open) > depth:
                self.depths[self.open.pop()[0]].pop()

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self.hidden == ["head"] and tag not in IN_HEAD):
            self.hidden = []
        if self.hidden or tag in UNSEEN:
            if tag not in EMPTY:
                self.hidden.append(tag)
            return
        if tag == "html":
            return
        if tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.links += 1
        elif tag in BLOCKS:
            self._flush()
            self._close({"p"}, HOLDERS)
            if tag in ENDS:
                self._close(ENDS[tag], HOLDERS - ENDS[tag])
            self.links = 0
            if tag != "hr":
                self._enter(tag, attributes)

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in UNSEEN and (not self.hidden or self.hidden == ["head"]):
            self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            for depth in range(len(self.hidden) - 1, -1, -1):
                if self.hidden[depth] == tag:
                    del self.hidden[depth:]
                    return
            if not self.depths.get(tag) or tag == "html":
                return
            # The end of an element around what is hidden ends that, too.
            self.hidden = []
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BLOCKS and tag not in ("html", "body"):
            self._close({tag}, frozenset(("td", "th")) - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else frozenset())

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and not data.isspace():
            self.hidden = []
        if self.hidden:
            return
        self.text.append(data)
        at, size = self.open[-1][1], len(data) - data.count(" ")
        self.page.letters[at] += size
        if self.links:
            self.page.linked[at] += size


def parse(html: str) -> Page:
    """The page's tree. Lengths and shares of links become features of each element and all in it."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    builder._flush()
    page = builder.page
    letters, linked = list(page.letters), list(page.linked)
    for i in range(len(page.parent) - 1, 0, -1):
        letters[page.parent[i]] += letters[i]
        linked[page.parent[i]] += linked[i]
    for i, found in enumerate(page.features):
        found.add(f"length={min(6, int(math.log2(1 + letters[i]) / 2))}")
        found.add(f"links={round(4 * linked[i] / letters[i]) if letters[i] else 'none'}")
        found.add("all")
    return page


def _log_sum(a: float, b: float) -> float:
    high = a if a > b else b
    return high + math.log1p(math.exp(-abs(a - b)))


def beliefs(parent: list[int], own: list[float], pair: list[list[float]]) -> tuple[list[float], np.ndarray]:
    """Log-odds of each element being in the article, and expected counts of (parent's state, own state).

    ``own`` are the elements' log potentials for being in it, ``pair`` those of
    two states. Parents come before their children, so one pass from the last
    element to the first carries all messages up, and one back carries them down.
    """
    (p00, p01), (p10, p11) = pair
    below, up = list(own), [0.0] * len(own)
    for i in range(len(own) - 1, 0, -1):
        b = below[i]
        up[i] = _log_sum(p10, p11 + b) - _log_sum(p00, p01 + b)
        below[parent[i]] += up[i]
    total, expected = list(below), np.zeros((2, 2))
    for i in range(1, len(own)):
        above, b = total[parent[i]] - up[i], below[i]
        total[i] = b + _log_sum(p01, above + p11) - _log_sum(p00, above + p10)
        joint = np.array([[p00, p01 + b], [above + p10, above + p11 + b]]) if expected is not None else None
        joint = np.exp(joint - joint.max())
        expected += joint / joint.sum()
    return total, expected


@dataclass
class TreeModel:
    """Log potentials of features and of pairs of states."""

    weights: dict[str, float]
    pair: list[list[float]]

    def main_text(self, html: str) -> str:
        """The page's blocks that belong to its article, a line for each."""
        page = parse(html)
        if not page.blocks:
            return ""
        get = self.weights.get
        own = [sum(get(f, 0.0) for f in found) for found in page.features]
        odds, _ = beliefs(page.parent, own, self.pair)
        return "\n".join(text for at, text in page.blocks if odds[at] > 0)


def fit(pages: list[str], rounds: int = 80, penalty: float = 2e-3) -> TreeModel:
    """Maximise the likelihood of the labels (attribute ``data-main``) by adaptive gradient steps."""
    trees = [parse(p) for p in pages]
    names = {f: i for i, f in enumerate(sorted({f for t in trees for found in t.features for f in found}))}
    # All pages hang below one element more, whose pairs are not counted as evidence.
    parent, rows, label = [], [], []
    for tree in trees:
        base = len(parent)
        parent += [base + p if p >= 0 else -1 for p in tree.parent]
        rows += [[names[f] for f in found] for found in tree.features]
        label += tree.main
    sizes = np.array([len(r) for r in rows])
    flat, owner, truth = np.concatenate(rows).astype(int), np.repeat(np.arange(len(rows)), sizes), np.array(label, dtype=float)
    starts = [i for i, p in enumerate(parent) if p < 0] + [len(parent)]
    seen = np.zeros((2, 2))
    for i, p in enumerate(parent):
        if p >= 0:
            seen[int(label[p]), int(label[i])] += 1
    values = [np.zeros(len(names)), np.zeros((2, 2))]
    squares = [np.full(len(names), 1e-8), np.full((2, 2), 1e-8)]
    for _ in range(rounds):
        own = np.bincount(owner, weights=values[0][flat], minlength=len(rows)).tolist()
        chance, expected = np.empty(len(rows)), np.zeros((2, 2))
        for a, b in zip(starts, starts[1:], strict=False):
            odds, counts = beliefs([p - a for p in parent[a:b]], own[a:b], values[1].tolist())
            chance[a:b] = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
            expected += counts
        slopes = [np.bincount(flat, weights=(truth - chance)[owner], minlength=len(names)), seen - expected]
        for value, square, slope in zip(values, squares, slopes, strict=True):
            slope = slope / len(trees) - penalty * value
            square += slope**2
            value += 0.5 * slope / np.sqrt(square)
    return TreeModel({f: float(values[0][i]) for f, i in names.items()}, values[1].tolist())


@functools.lru_cache(maxsize=1)
def default_model() -> TreeModel:
    """The model learnt from the built-in labelled pages."""
    return fit(labelled_pages())


def extract_main_text(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """The main text of every whole page.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).
    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line breaks in page order. Null and empty
    pages, and pages without an article, have an empty text. Repeated rows give
    repeated rows; other columns are not read.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or default_model())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "html"):
                texts = [shared.value.main_text(h) if h else "" for h in part.column("html").to_pylist()]
                columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))

"""Main text of web pages by a tree-structured graphical model.

The block elements of a page form a tree; each is content or not.  Its tag,
class names and own text speak for or against it, and a potential between
parent and child makes neighbours agree.  Messages passed from the leaves to
the root and back (sum-product) give the exact marginal of every block.  The
model is learned from pages whose markup names its parts.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that stand within a line of text; all others are blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr br".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup and no text of the page.
RAW = frozenset("script style title textarea noscript template iframe".split())
# Elements with markup inside that is no text of the page; without an end tag only the tag itself is left out.
CONTROLS = frozenset("svg select button".split())
# An element that begins while one of these is open ends it, unless a container lies between.
ENDS = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
CONTAINERS = frozenset("ul ol dl table td th div article section main body html nav aside header footer form".split())

# Markup that names parts of a page, for the labels from which the model learns.
MAIN = frozenset("article main articlebody".split())
ASIDE = frozenset(
    "nav header footer aside form menu navbar sidebar ad ads advert advertisement sponsored promo banner cookie "
    "cookies consent notice newsletter subscribe share social related comment comments disqus breadcrumb breadcrumbs "
    "head widget popup modal login".split()
)

TAG = r"<(/?)([a-zA-Z][^\s/>]*)"
OTHER = r"<!--.*?(?:-->|\Z)|<[!?/][^>]*>"
MARKUP = re.compile(rf"{TAG}((?>\"[^\"]*\"|'[^']*'|[^>\"'])*)>|{OTHER}", re.S)
SIMPLE_MARKUP = re.compile(rf"{TAG}([^>]*)>|{OTHER}", re.S)  # a tag ends at the next ">", quoted or not
NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@dataclass
class Block:
    """A block element: its parent's number, its names (tag first), and its own words and linked words."""

    parent: int
    names: tuple[str, ...]
    words: int = 0
    linked: int = 0


class Markup:
    """Finds the tags of a page in time that grows with its length.

    From the first tag on whose quotes never end, quotes are not regarded.
    """

    def __init__(self, source: str):
        self.source, self.pattern = source, MARKUP
        self.last = source.rfind(">")

    def search(self, at: int) -> re.Match[str] | None:
        while (at := self.source.find("<", at)) >= 0:
            if at > self.last and not self.source.startswith("<!--", at):
                return None
            found = self.pattern.match(self.source, at)
            if found is None and self.pattern is MARKUP and (found := SIMPLE_MARKUP.match(self.source, at)):
                self.pattern = SIMPLE_MARKUP
            if found:
                return found
            at += 1
        return None


def raw_end(source: str, tag: str, at: int) -> int:
    """Where an element of ``RAW`` ends whose start tag ends at ``at``: after its end tag, or with the page."""
    end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(source, at)
    return end.end() if end else len(source)


def control_ends(source: str) -> dict[int, int]:
    """Where each element of ``CONTROLS`` that has an end tag ends, by where its start tag ends."""
    ends: dict[int, int] = {}
    begun: dict[str, list[int]] = {tag: [] for tag in CONTROLS}
    at, markup = 0, Markup(source)
    while found := markup.search(at):
        at = found.end()
        tag = (found[2] or "").lower()
        if tag in CONTROLS and found[1]:
            if begun[tag]:
                ends[begun[tag].pop()] = at
        elif tag in CONTROLS:
            if tag != "svg" or not found[3].endswith("/"):
                begun[tag].append(at)
        elif tag in RAW and not found[1] and not (begun["svg"] and found[3].endswith("/")):
            at = raw_end(source, tag, at)
    return ends


def read_page(source: str) -> tuple[list[Block], list[tuple[int, str]]]:
    """Blocks of a page, parents first, and its texts in page order with the number of their block."""
    blocks, texts = [Block(-1, ("page",))], []
    open_blocks: list[int] = [0]
    n_open: Counter[str] = Counter()
    run: list[str] = []
    link = False
    ends: dict[int, int] | None = None

    def end_text() -> None:
        text = " ".join("".join(run).split())
        run.clear()
        if text:
            texts.append((open_blocks[-1], text))

    def add(text: str) -> None:
        if text:
            text = html.unescape(text)
            run.append(text)
            n = len(text.split())
            blocks[open_blocks[-1]].words += n
            blocks[open_blocks[-1]].linked += n * link

    def close(tags: tuple[str, ...], across: frozenset[str]) -> None:
        if not any(n_open[tag] for tag in tags):
            return
        for i in range(len(open_blocks) - 1, 0, -1):
            tag = blocks[open_blocks[i]].names[0]
            if tag in tags:
                n_open.subtract(blocks[j].names[0] for j in open_blocks[i:])
                del open_blocks[i:]
                return
            if tag in across:
                return

    at, markup = 0, Markup(source)
    while found := markup.search(at):
        add(source[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                link = not found[1]
            elif tag == "br":
                run.append(" ")
            continue
        end_text()
        link = False
        if found[1]:
            close((tag,), frozenset())
            continue
        if tag in RAW:
            at = raw_end(source, tag, at)
            continue
        if tag in CONTROLS:
            if ends is None:
                ends = control_ends(source)
            at = ends.get(at, at)
            continue
        close(ENDS.get(tag, ("p",)), CONTAINERS)
        if tag in VOID:
            continue
        names = [x for m in NAMES.finditer(found[3]) for x in re.split(r"[\s_-]+", (m[1] or m[2] or m[3] or "").lower()) if x]
        blocks.append(Block(open_blocks[-1], (tag, *names)))
        open_blocks.append(len(blocks) - 1)
        n_open[tag] += 1
    add(source[at:])
    end_text()
    return blocks, texts


def named_content(blocks: list[Block]) -> list[bool]:
    """Whether each block is content by the names in the markup.

    Content lies in an element named as the main part, or anywhere if the page
    has none, and in no element named as something else.  Blocks without own
    words that contain it count as content, so that below other blocks there
    is only more of the same.
    """
    has_main = any(not MAIN.isdisjoint(b.names) for b in blocks)
    main, aside = [not has_main], [False]
    for b in blocks[1:]:
        main.append(main[b.parent] or not MAIN.isdisjoint(b.names))
        aside.append(aside[b.parent] or not ASIDE.isdisjoint(b.names))
    content = [m and not a for m, a in zip(main, aside, strict=True)]
    for i in range(len(blocks) - 1, 0, -1):
        parent = blocks[i].parent
        content[parent] |= content[i] and not blocks[parent].words and not aside[parent]
    return content


def features(block: Block) -> tuple[str, ...]:
    """What speaks for or against a block being content."""
    share = 4 * block.linked // block.words if block.words else -1
    return *("is " + name for name in dict.fromkeys(block.names)), f"words {min(8, block.words.bit_length())}", f"linked {share}"


@dataclass(frozen=True)
class PageModel:
    """Weight of each feature, and log-potentials of parent and child (0: other, 1: content)."""

    weights: dict[str, float]
    pair: tuple[tuple[float, float], tuple[float, float]]

    def marginals(self, blocks: list[Block]) -> np.ndarray:
        """Probability that each block is content, by sum-product messages on the tree."""
        weight = self.weights.get
        (p00, p01), (p10, p11) = np.exp(self.pair)
        n = len(blocks)
        own = [np.exp(np.clip(sum(weight(f, 0.0) for f in features(b)), -30, 30)) for b in blocks]
        # Odds of content for a block with all below it; a message is a pair (other, content), scaled.
        below = list(own)
        up: list[float] = [1.0] * n
        for i in range(n - 1, 0, -1):
            up[i] = (p10 + p11 * below[i]) / (p00 + p01 * below[i])
            below[blocks[i].parent] = min(max(below[blocks[i].parent] * up[i], 1e-100), 1e100)
        odds = list(below)
        for i in range(1, n):
            rest = odds[blocks[i].parent] / up[i]  # the parent without this child
            odds[i] = min(max(below[i] * (p01 + p11 * rest) / (p00 + p10 * rest), 1e-100), 1e100)
        odds = np.array(odds)
        return odds / (1 + odds)


def fit_weights(rows: list[tuple[tuple[str, ...], int, int]], penalty: float = 1.0) -> dict[str, float]:
    """Logistic regression on (features, number of content blocks, number of others)."""
    names = sorted({f for found, _, _ in rows for f in found})
    place = {name: i for i, name in enumerate(names)}
    x = np.zeros((len(rows), len(names)))
    for i, (found, _, _) in enumerate(rows):
        x[i, [place[f] for f in found]] = 1
    yes, no = (np.array([r[k] for r in rows], float) for k in (1, 2))
    w = np.zeros(len(names))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        total = yes + no
        slope = x.T @ (yes - total * p) - penalty * w
        curve = (x * (total * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(names))
        step = np.linalg.solve(curve, slope)
        w += np.clip(step, -2, 2)
        if np.abs(step).max(initial=0) < 1e-6:
            break
    return dict(zip(names, w.tolist(), strict=True))


def learn_pages(pages: DataFrame, most_pages: int = 2000, most_features: int = 3000) -> PageModel:
    """Learn from the markup of about ``most_pages`` of ``pages`` (html), chosen by a hash of the page.

    Of names in the markup the most frequent ``most_features`` combinations count.
    """
    pages = pages.select("html").dropna()
    share = min(1.0, most_pages / max(1, pages.count()))
    chosen = pages.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(share * 1_000_000))

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column("html"):
                blocks, _ = read_page(source.as_py())
                label = named_content(blocks)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([list(features(b)) for b in blocks], pa.list_(pa.string())),
                        pa.array(label),
                        pa.array([None if b.parent < 0 else label[b.parent] for b in blocks], pa.bool_()),
                    ],
                    ["features", "content", "parent"],
                )

    seen = chosen.mapInArrow(labelled, "features array<string>, content boolean, parent boolean")
    yes = F.col("content").cast("long")
    counts = (
        seen.groupBy("features", "parent")
        .agg(F.sum(yes).alias("yes"), F.sum(1 - yes).alias("no"))
        .orderBy(F.desc(F.col("yes") + F.col("no")), "features", "parent")
        .limit(most_features)
        .collect()
    )
    pair = np.ones((2, 2))
    for r in counts:
        if r.parent is not None:
            pair[int(r.parent)] += r.no, r.yes
    weights = fit_weights([(tuple(r.features), r.yes, r.no) for r in counts])
    # How much more often the two go together than apart from each other.
    pair = np.log(pair * pair.sum() / (pair.sum(axis=1, keepdims=True) * pair.sum(axis=0, keepdims=True)))
    return PageModel(weights, tuple(map(tuple, pair.tolist())))


def extract_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """Main text of every page of ``pages`` (page_id, url, html): page_id, url and text.

    Texts of content blocks in page order, white space and joins as one space;
    empty if there is none, or if html is null.  Broken markup is read as
    browsers do in the common cases, and never fails; the time for a page grows
    with its length.  Repeated rows each give a row, an empty table none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                found = []
                for source in batch.column("html"):
                    blocks, texts = read_page(source.as_py() or "")
                    content = model.marginals(blocks) > 0.5
                    found.append(" ".join(text for i, text in texts if content[i]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())], ["page_id", "url", "text"]
                )

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")

"""The main text of web pages, as the best-scoring stretch of the page.

A page is read as a sequence of words and tags. A word scores by the elements
it stands in, mostly positive; a tag costs a little. The weights are learned
from labelled pages. One scan finds the contiguous stretch with the highest
sum; words within it that score below zero (an advert or a form inside the
article) are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.llm.labelled_pages import LAYOUTS
from basketflow.llm.saved import table

_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""
#: Elements whose content is never text of the page.
_HIDDEN = "script|style|noscript|template|svg|textarea|title|select|iframe|object|button"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/>]){_ATTRIBUTES}(?<=/)>|<({_HIDDEN})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
#: A name that begins so tells of the page's state, not of what the element holds.
_STATE = frozenset("no not has with without is hide show".split())
#: Elements whose kind says something about their text. All others, such as ``div``, are neutral.
_TELLING = frozenset("article main header footer nav aside form dialog menu".split())
#: Elements that flow within a block; every other tag begins a new one.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold others.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that may lack an end tag: what opening one closes, and the elements beyond which nothing is closed.
_CLOSES = {name: (frozenset(closed.split()), frozenset(within.split())) for names, closed, within in (
    ("li", "li", "ul ol menu"), ("dt dd", "dt dd", "dl"), ("td th", "td th", "tr table"), ("tr", "tr", "table"),
    ("option", "option", "datalist")) for name in names.split()}


@dataclass
class Run:
    """Text between two tags: the elements it stands in, and whether it opens a new block."""

    text: str
    inside: frozenset[str]
    new_block: bool
    tags: int


def _features(name: str, attributes: str) -> frozenset[str]:
    """What an element tells of its text: its kind, and the words of its class, id and role."""
    found = {name} & _TELLING
    if attributes and name not in ("html", "body"):  # their names are about the whole page
        for m in _NAMES.finditer(attributes):
            for word in map(_WORD.findall, (m[1] or m[2] or m[3] or "").lower().split()):
                if word and word[0] not in _STATE:
                    found.update(f".{w}" for w in word)
    return frozenset(found)


def _close(stack: list, names: frozenset[str] | set[str], within: frozenset[str]) -> None:
    """Close the innermost open element of ``names``, and all in it, unless one of ``within`` lies between."""
    for k in range(len(stack) - 1, 0, -1):
        if stack[k][0] in names:
            del stack[k:]
            return
        if stack[k][0] in within:
            return


def runs(html: str) -> Iterator[Run]:
    """The text runs of a page, with character references decoded."""
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    at, new_block, tags = 0, True, 0
    for found in _MARKUP.finditer(html):
        if found.start() > at:
            yield Run(unescape(html[at:found.start()]), stack[-1][1], new_block, tags)
            new_block, tags = False, 0
        at = found.end()
        closing, name, attributes = found[2], (found[3] or "").lower(), found[4]
        if not name:
            continue
        tags += 1
        if name == "br":
            yield Run(" ", stack[-1][1], new_block, 0)
        if name in _INLINE:
            if closing:  # only within its block
                if stack[-1][0] in _INLINE:
                    _close(stack, {name}, frozenset(n for n, _ in stack if n not in _INLINE))
            elif name not in _VOID:
                stack.append((name, stack[-1][1] | _features(name, attributes)))
            continue
        new_block = True
        if closing:
            _close(stack, {name}, frozenset())
        elif name not in _VOID:
            _close(stack, {"p"}, frozenset(n for n, _ in stack if n != "p" and n not in _INLINE))  # a block ends the paragraph before it
            if name in _CLOSES:
                _close(stack, *_CLOSES[name])
            if not attributes.endswith("/"):
                stack.append((name, stack[-1][1] | _features(name, attributes)))
    if at < len(html):
        yield Run(unescape(html[at:]), stack[-1][1], new_block, tags)


@dataclass
class Weights:
    """``word``: score of a word by element and class name around it; ``bias`` for any word; ``tag`` for any tag."""

    word: dict[str, float]
    bias: float
    tag: float

    def of(self, inside: frozenset[str]) -> float:
        # little below zero, so that a long notice inside an article does not cut the article in two
        return max(-0.05, min(1.0, self.bias + sum(self.word.get(f, 0.0) for f in inside)))


def learn(pages: list[tuple[str, str, str]], rounds: int = 400) -> Weights:
    """Fit weights by logistic regression on pages with the marker words ``main`` and ``other`` for their text."""
    rows = [(run.inside, run.text.strip() == main, run.tags) for html, main, other in pages
            for run in runs(html) if run.text.strip() in (main, other)]
    names = sorted({f for inside, _, _ in rows for f in inside})
    place = {f: i for i, f in enumerate(names)}
    x, y = np.zeros((len(rows), len(names) + 1)), np.array([m for _, m, _ in rows], float)
    for i, (inside, _, _) in enumerate(rows):
        x[i, [place[f] for f in inside]] = 1
    x[:, -1] = 1
    w = np.zeros(len(names) + 1)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ w))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 0.02 * np.eye(len(w))
        step = np.linalg.solve(curvature, x.T @ (y - p) - 0.02 * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    # A tag costs its surplus outside the main text, shared out so that a one-word paragraph still pays.
    tags = np.array([t for _, _, t in rows], float)
    cost = tags[y == 0].mean() / max(1e-9, tags[y == 0].mean() + tags[y == 1].mean()) / 16
    return Weights({f: float(w[i]) for f, i in place.items()}, float(w[-1]), -float(cost))


@lru_cache(1)
def learned() -> Weights:
    """Weights from the library's labelled pages."""
    return learn([(layout.format(main="alpha", other="omega", name=name), "alpha", "omega")
                  for layout, names in LAYOUTS for name in names])


def main_text(html: str | None, weights: Weights | None = None) -> str:
    """The main text of a page: one line per block, white space within a block made one space.

    Null, empty and textless pages give an empty string."""
    weights = weights or learned()
    found = list(runs(html or ""))
    known: dict[frozenset[str], float] = {}
    best, best_span, total, start = 0.0, (0, 0), 0.0, 0
    scores = []
    for i, run in enumerate(found):
        if run.inside not in known:
            known[run.inside] = weights.of(run.inside)
        scores.append(known[run.inside])
        total += run.tags * weights.tag
        if total <= 0:
            total, start = 0.0, i
        total += len(run.text.split()) * scores[-1]
        if total > best:
            best, best_span = total, (start, i + 1)
    blocks: list[list[str]] = [[]]
    for i in range(*best_span):
        if found[i].new_block:
            blocks.append([])
        if scores[i] > 0:
            blocks[-1].append(found[i].text)
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 500):
            part = batch.slice(k, 500)
            texts = [main_text(html.as_py()) for html in part.column("html")]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every row of ``pages``."""
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract(table(spark, root, "pages"))

"""Finding benchmark items that leaked into training documents.

Benchmark items are cut into short segments and held in an inverted index with
BM25 impacts, scaled so that a segment scores 1 against itself. Every passage
of every document is a query. As in block-max WAND, a passage only looks at
blocks of segments, and then at single segments, whose best possible score
reaches the threshold; very common words are left out until a candidate is
scored in full. What is retrieved must then hold the item's own wording. Items of a few words
have no context to score; they are searched by their exact words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.llm.saved import table
from basketflow.llm.words import groups, mix, shingles, word_hashes

#: Words in a segment. A passage is two neighbouring stretches of this length, so that one holds any segment whole.
SEGMENT = 48
#: Segments in a block of the index.
BLOCK = 8
#: Least words of an item that is scored; shorter ones must occur word for word.
LEAST_WORDS = 5
#: Characters of scripts without spaces between words (Thai to Khmer, kana, Han), each a word of its own.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff])")
K1, B = 1.2, 0.75


def spaced(text: str | None) -> str:
    """The text with spaces around every character that is a word of its own."""
    return text if not text or text.isascii() else _UNSPACED.sub(r" \1 ", text)


def runs(hashes: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and the text of each."""
    owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    found = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n):
        found = mix(found + hashes[k:k + len(found)])
    inside = owner[:len(found)] == owner[n - 1:]
    return found[inside], owner[:len(found)][inside]


class Postings:
    """For each term the targets it occurs in and its impact there."""

    def __init__(self, terms: np.ndarray, targets: np.ndarray, impacts: np.ndarray, n_terms: int):
        order = np.lexsort((targets, terms))
        self.targets, self.impacts = targets[order], impacts[order]
        self.cuts = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def reached(self, place: np.ndarray, terms: np.ndarray, n_targets: int, needed: np.ndarray) -> np.ndarray:
        """Keys ``passage * n_targets + target`` whose impacts sum to at least ``needed[target]``.

        ``place`` is the stretch of each term; passage p holds the stretches p and p + 1."""
        counts = np.diff(self.cuts)[terms]
        at = np.repeat(self.cuts[terms] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
        keys, where = np.unique(np.repeat(place, counts) * n_targets + self.targets[at], return_inverse=True)
        sums = np.bincount(where, self.impacts[at], len(keys))
        before = keys - n_targets  # the passage that began one stretch earlier
        both, where = np.unique(np.concatenate((keys, before[before >= 0])), return_inverse=True)
        total = np.bincount(where, np.concatenate((sums, sums[before >= 0])), len(both))
        return both[total >= needed[both % n_targets] - 1e-9]


class LeakIndex:
    """An inverted index of benchmark items, searched with ``find``."""

    def __init__(self, ids: list[int], texts: list[str], threshold: float = 0.5, overlap: float = 0.8):
        self.threshold, self.overlap = threshold, overlap
        texts = [spaced(t) for t in texts]
        hashes, firsts = word_hashes(texts)
        self.short: dict[int, dict[int, list[int]]] = {}  # by number of words: the items of each run
        for i in np.flatnonzero((np.diff(firsts) > 0) & (np.diff(firsts) < LEAST_WORDS)).tolist():
            words = hashes[firsts[i]:firsts[i + 1]]
            run = int(runs(words, np.array([0, len(words)]), len(words))[0][0])
            self.short.setdefault(len(words), {}).setdefault(run, []).append(ids[i])
        long = [i for i in range(len(texts)) if firsts[i + 1] - firsts[i] >= LEAST_WORDS]
        self.items = [(ids[i], np.unique(shingles(hashes[firsts[i]:firsts[i + 1]], np.array([0, firsts[i + 1] - firsts[i]]))[0]),
                       self._answer(texts[i])) for i in long]
        parts, self.owner = [], []
        for k, i in enumerate(long):
            words = hashes[firsts[i]:firsts[i + 1]]
            for at in range(0, len(words), SEGMENT):
                if at == 0 or len(words) - at >= LEAST_WORDS:
                    parts.append(words[at:at + SEGMENT])
                    self.owner.append(k)
        self.size = len(parts)
        if not self.size:
            return
        self.vocabulary, terms = np.unique(np.concatenate(parts), return_inverse=True)
        segment = np.repeat(np.arange(self.size), [len(p) for p in parts])
        keys, counts = np.unique(segment * len(self.vocabulary) + terms, return_counts=True)
        segment, terms = keys // len(self.vocabulary), keys % len(self.vocabulary)
        frequency = np.bincount(terms, minlength=len(self.vocabulary))
        idf = np.log1p((self.size - frequency + 0.5) / (frequency + 0.5))
        lengths = np.bincount(segment, counts)
        impact = idf[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[segment] / lengths.mean()))
        impact /= np.bincount(segment, impact)[segment]
        self.full = [dict(zip(terms[a:b].tolist(), impact[a:b].tolist(), strict=True))
                     for a, b in zip(*[np.searchsorted(segment, np.arange(self.size) + k) for k in (0, 1)], strict=True)]
        # The most common terms are skipped as long as they give no segment half the threshold.
        rank = np.argsort(np.argsort(-frequency, kind="stable"))
        order = np.lexsort((rank[terms], segment))
        running = np.cumsum(impact[order])
        running -= np.repeat(np.concatenate(([0], running))[np.searchsorted(segment, np.arange(self.size))], np.bincount(segment))
        over = order[running >= threshold / 2]
        rare = rank[terms] >= rank[terms[over]].min()
        common = np.bincount(segment[~rare], impact[~rare], self.size)
        self.rare = np.zeros(len(self.vocabulary), bool)
        self.rare[terms[rare]] = True
        self.segments = Postings(terms[rare], segment[rare], impact[rare], len(self.vocabulary))
        self.needed = threshold - common
        self.n_blocks = -(-self.size // BLOCK)
        keys, where = np.unique(terms[rare] * self.n_blocks + segment[rare] // BLOCK, return_inverse=True)
        top = np.zeros(len(keys))
        np.maximum.at(top, where, impact[rare])
        self.blocks = Postings(keys // self.n_blocks, keys % self.n_blocks, top, len(self.vocabulary))
        self.block_needed = np.minimum.reduceat(self.needed, np.arange(0, self.size, BLOCK))

    @staticmethod
    def _answer(text: str) -> np.ndarray:
        """The words of the last line, which holds the answer where an item has several lines."""
        return np.unique(word_hashes([text.strip().rpartition("\n")[2]])[0])

    def find(self, texts: list[str | None]) -> list[tuple[int, int, float, float]]:
        """Text index, item id, best passage score and shingle overlap of every leaked item."""
        hashes, firsts = word_hashes([spaced(t) for t in texts])
        return self._whole(hashes, firsts) + (self._scored(hashes, firsts) if self.size else [])

    def _whole(self, hashes: np.ndarray, firsts: np.ndarray) -> list[tuple[int, int, float, float]]:
        """The short items that occur word for word."""
        found = set()
        for n, items in self.short.items():
            seen, owner = runs(hashes, firsts, n)
            there = np.isin(seen, np.fromiter(items, np.uint64, len(items)))
            found |= {(i, item) for i, run in zip(owner[there].tolist(), seen[there].tolist(), strict=True) for item in items[run]}
        return [(i, item, 1.0, 1.0) for i, item in sorted(found)]

    def _scored(self, hashes: np.ndarray, firsts: np.ndarray) -> list[tuple[int, int, float, float]]:
        # Stretches are numbered through, with a free number after each text.
        stretches = np.concatenate(([0], np.cumsum(-(-np.diff(firsts) // SEGMENT) + 1)))
        owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        place = stretches[owner] + (np.arange(len(hashes)) - firsts[owner]) // SEGMENT
        terms = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[terms] == hashes
        seen = np.unique(place[known] * len(self.vocabulary) + terms[known])
        place, terms = seen // len(self.vocabulary), seen % len(self.vocabulary)
        rare = self.rare[terms]
        blocks = self.blocks.reached(place[rare], terms[rare], self.n_blocks, self.block_needed)
        open_ = np.zeros(stretches[-1] + 2, bool)
        open_[blocks // self.n_blocks] = open_[blocks // self.n_blocks + 1] = True
        rare &= open_[place]
        found = self.segments.reached(place[rare], terms[rare], self.size, self.needed)
        best: dict[tuple[int, int], float] = {}
        for key in found.tolist():
            passage, segment = divmod(key, self.size)
            a, b = np.searchsorted(place, [passage, passage + 2])
            score = sum(self.full[segment].get(t, 0.0) for t in set(terms[a:b].tolist()))
            if score >= self.threshold:
                pair = int(np.searchsorted(stretches, passage, "right")) - 1, self.owner[segment]
                best[pair] = max(score, best.get(pair, 0.0))
        return [(i, self.items[k][0], score, share) for (i, k), score in sorted(best.items())
                if (share := self._shared(hashes[firsts[i]:firsts[i + 1]], k)) >= self.overlap]

    def _shared(self, words: np.ndarray, item: int) -> float:
        """The share of the item's shingles in a text, or of its answer's words if that is less."""
        _, wanted, answer = self.items[item]
        there = shingles(words, np.array([0, len(words)]))[0]
        shares = [np.isin(wanted, there).mean()] + ([np.isin(answer, words).mean()] if len(answer) else [])
        return float(min(shares))


def _searching(index: LeakIndex) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch.column("text").to_pylist(), batch.column("doc_id").to_pylist()
            for a, b in groups(texts, 1 << 20):
                if rows := index.find(texts[a:b]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids[a + r[0]] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                         pa.array([r[2] for r in rows]), pa.array([r[3] for r in rows])],
                        names=["doc_id", "item_id", "score", "overlap"])
    return run


def leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.8,
          index_chars: int = 32 << 20) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and ``overlap`` for every benchmark item found in a document.

    An item counts as leaked when a passage reaches ``threshold`` of the item's
    own BM25 score and the document holds at least ``overlap`` of its five-word
    shingles and of the words of its last line. An item of under five words
    counts where its words occur in sequence, with a score of 1; leave out items
    that are everyday phrases. In scripts without spaces every character is a
    word. Null items and items without words are not searched; null or empty
    documents have no leaks.
    Large benchmarks are searched in parts of about ``index_chars`` characters,
    each small enough for every task to hold."""
    spark = docs.sparkSession
    items = items.where("text is not null and item_id is not null").select("item_id", "text").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-total // index_chars))
    found = spark.createDataFrame([], "doc_id long, item_id long, score double, overlap double")
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        index = LeakIndex([r["item_id"] for r in rows], [r["text"] for r in rows], threshold, overlap)
        part_found = docs.select("doc_id", "text").mapInArrow(
            _searching(index), "doc_id long, item_id long, score double, overlap double")
        found = part_found if parts == 1 else found.union(part_found)
    return found


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))

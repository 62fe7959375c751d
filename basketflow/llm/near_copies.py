"""Near-duplicate documents by weighted MinHash signatures of word shingles.

A document is the multiset of its five-word shingles. Its signature comes from
Poisson processes over discretised weights (BagMinHash): the unit weights of a
shingle are covered by intervals of doubling length, each interval carries a
process of seeded random points in time, and a signature component keeps the
earliest point that lies under the shingle's weight. Two signatures agree in a
component with a probability equal to the weighted Jaccard similarity. Bands
of equal components propose pairs, and the multisets themselves decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.llm.components import components
from basketflow.llm.saved import saved, table
from basketflow.llm.sieve import among
from basketflow.llm.words import mix, shingles, slices, word_hashes

#: Bands and components per band: of pairs at similarity 0.8, one in 3,000 shares no band.
BANDS, ROWS = 20, 5
#: A group of so many candidates or fewer is compared pair by pair; a larger one against a central member first.
SMALL_GROUP = 8
_U = np.uint64


def bags(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, shingle hash and multiplicity, sorted by text and hash."""
    hashes, owner = shingles(*word_hashes(texts))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(hashes)), bool),
                                           (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))))
    return owner[first], hashes[first], np.diff(np.append(first, len(hashes)))


def signatures(owner: np.ndarray, items: np.ndarray, weights: np.ndarray, n: int, size: int = BANDS * ROWS) -> np.ndarray:
    """The signature (``size`` 64-bit values) of each of ``n`` bags; an empty bag's is all zero."""
    totals = np.bincount(owner, weights, n)
    best, out = np.full(n * size, np.inf), np.zeros(n * size, np.uint64)
    # By this time every component has met a point, but for a chance of e^-6; if not, look on for longer.
    until = size * (np.log(size) + 6) / np.maximum(totals, 1)
    todo = totals > 0
    while todo.any():
        mine = todo[owner]
        _points(owner[mine], items[mine], weights[mine], until, size, best, out)
        todo &= np.isinf(best.reshape(n, size)).any(1)
        until = until * 4
    return out.reshape(n, size)


def _points(owner, items, weights, until, size, best, out) -> None:
    """Walk the processes of all weight intervals up to each bag's time limit."""
    level = 0
    while len(owner):
        low, rate = (1 << level) - 1, float(1 << level)
        owner, items, weights = (x[weights > low] for x in (owner, items, weights))
        seed = mix(items + _U(level * 0x2545F4914F6CDD1D & (1 << 64) - 1))
        who, under, time, step = owner, (weights - low) / rate, np.zeros(len(owner)), 0
        while len(who):
            step += 1
            draw = mix(seed + _U(step * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
            time = time - np.log(((draw >> _U(11)).astype(np.float64) + 1) * 2.0 ** -53) / rate
            on = time <= until[who]
            who, seed, under, time, draw = who[on], seed[on], under[on], time[on], draw[on]
            more = mix(draw)
            hit = (more >> _U(11)).astype(np.float64) * 2.0 ** -53 < under
            slot = who[hit] * size + (mix(more[hit]) % _U(size)).astype(np.int64)
            at, value = time[hit], more[hit]
            order = np.lexsort((value, at))[::-1]  # the earliest is written last
            slot, at, value = slot[order], at[order], value[order]
            better = at < best[slot]
            best[slot[better]], out[slot[better]] = at[better], value[better]
        level += 1


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different for every band."""
    parts = signature.reshape(len(signature), BANDS, ROWS)
    keys = np.zeros(parts.shape[:2], np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        keys = mix(keys + parts[:, :, k])
    return keys.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        n = batch.num_rows
        owner, items, weights = bags(batch.column("text").to_pylist())
        keys = band_keys(signatures(owner, items, weights, n))
        filled = np.bincount(owner, minlength=n) > 0
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("digest"), pa.array([k if f else [] for k, f in zip(keys, filled, strict=True)], pa.list_(pa.int64()))],
            names=["doc_id", "digest", "bands"])


def _bag_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        hashes, owner = shingles(*word_hashes(batch.column("text").to_pylist()))
        hashes = hashes[np.lexsort((hashes, owner))]
        cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([hashes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], names=["doc_id", "bag"])


def _numbered(bag: np.ndarray) -> np.ndarray:
    """A sorted multiset as a set: the k-th copy of a value is an element of its own."""
    return mix(bag + _U(1)) + (np.arange(len(bag)) - np.searchsorted(bag, bag)).astype(np.uint64)


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _bag_rows(batches):
        for doc_id, bag in zip(batch.column("doc_id").to_pylist(), batch.column("bag"), strict=True):
            found = _numbered(np.frombuffer(bag.as_buffer(), np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), doc_id)), pa.array(found.view(np.int64))], names=["doc_id", "element"])


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted multisets of hashes."""
    both = np.concatenate((a, b))
    if not len(both):
        return 0.0
    common = len(np.intersect1d(_numbered(a), _numbered(b), assume_unique=True))
    return common / (len(both) - common)


def _verify(least: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("bag_a"), batch.column("bag_b"), strict=True)
            good = [overlap(*(np.frombuffer(x.as_py(), np.uint64) for x in pair)) >= least for pair in pairs]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(good, pa.bool_())],
                                             names=["a", "b", "linked"])
    return run


def near_copies(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``class_id`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    A class joins documents that are linked, directly or over others, by equal
    texts or by a weighted Jaccard similarity of at least ``similarity``; its id
    is its smallest ``doc_id``, the one document kept. A null text equals an
    empty one; texts without words are linked only to equal texts. Rows with a
    null id are classes of their own and kept; a repeated id gives a row each
    time, each kept with its class's first."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = saved(texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), "text").mapInArrow(
        _sign, "doc_id long, digest binary, bands array<long>"), "near_copies")
    # One document stands for all with the same text.
    firsts = signed.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    alone = saved(signed.join(firsts.withColumnRenamed("first", "doc_id"), ["doc_id", "digest"], "left_semi")
                  .dropDuplicates(["doc_id"]).select("doc_id", "bands"), "near_copies")
    near = _near_centres(texts, alone, similarity)
    links = near.union(_between_classes(texts, alone, near, similarity))
    roots = components(links)
    classes = firsts.join(roots, F.col("first") == F.col("node"), "left").select(
        "digest", F.coalesce("root", "first").alias("class_id"))
    named = signed.select("doc_id", "digest").join(classes, "digest", "left")
    return named.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"),
                        (F.col("doc_id").isNull() | (F.col("doc_id") == F.col("class_id"))).alias("kept"))


def _spokes(members: DataFrame) -> DataFrame:
    """Each member of a band (``doc_id``, ``band``, ``n`` in it) with the band's centre: the one with most company in all bands."""
    company = members.groupBy("doc_id").agg(F.sum("n").alias("company"))
    centres = (members.join(company, "doc_id").groupBy("band")
               .agg(F.max(F.struct("company", (-F.col("doc_id")).alias("minus"))).alias("top"))
               .select("band", F.col("top.company").alias("company"), (-F.col("top.minus")).alias("centre")))
    return members.join(centres, "band").where("doc_id <> centre")


def _near_centres(texts: DataFrame, alone: DataFrame, similarity: float) -> DataFrame:
    """Links of documents to one central document each, found by the first few bands: large groups fall into place here."""
    members = alone.select("doc_id", F.explode(F.slice("bands", 1, 4)).alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    best = _spokes(saved(members.join(sizes, "band"), "near_copies")).groupBy("doc_id").agg(
        F.max(F.struct("company", "centre")).alias("best"))
    pairs = best.select(F.least("doc_id", "best.centre").alias("a"), F.greatest("doc_id", "best.centre").alias("b")).distinct()
    return saved(_verified(texts, pairs, similarity).where("linked").select("a", "b"), "near_copies")


def _between_classes(texts: DataFrame, alone: DataFrame, near: DataFrame, similarity: float) -> DataFrame:
    """Links between documents that share any band and are not in one class by the links ``near``.

    A quick pass joins most classes: each sends its first and last member of a
    band, and these are compared pair by pair in a small group, with its centre
    in a large one. In bands that still hold several classes, all members are then
    compared exactly, whether sent or linked before or not: all pairs of a small group,
    and of large ones those whose rare shingles show that they can be similar enough."""
    sent = _undecided(_with_root(alone, near)).groupBy("band", "root").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    sent = saved(sent.select("band", "root", F.explode(F.array_distinct(F.array("low", "high"))).alias("doc_id")), "near_copies")
    sizes = sent.groupBy("band").agg(F.count("*").alias("n"))
    shared = saved(sent.join(sizes, "band"), "near_copies")
    spokes = _spokes(shared.where(F.col("n") > SMALL_GROUP)).select(
        F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))
    tried = saved(_verified(texts, _pairs(shared).union(spokes).distinct(), similarity), "near_copies")
    links = tried.where("linked").select("a", "b")

    left = saved(_undecided(_with_root(alone, near.union(links))), "near_copies")
    crowded = saved(left.where(F.col("n") > SMALL_GROUP).select("doc_id", "root").distinct(), "near_copies")
    pairs = _pairs(left).union(_by_rare_shingles(texts, crowded, similarity)).distinct().join(tried, ["a", "b"], "left_anti")
    return links.union(_verified(texts, pairs, similarity).where("linked").select("a", "b"))


def _undecided(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``root`` and ``band`` of all members of bands that hold several classes, with the number ``n`` of members."""
    members = docs.select("doc_id", "root", F.explode("bands").alias("band"))
    several = members.groupBy("band").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return members.join(several.select("band", "n"), "band")


def _pairs(members: DataFrame) -> DataFrame:
    """All pairs of different classes in the small groups among ``members``."""
    one, other = (members.where(F.col("n") <= SMALL_GROUP).select("band", F.col("doc_id").alias(side), F.col("root").alias(f"root_{side}"))
                  for side in "ab")
    return one.join(other, "band").where("a < b and root_a <> root_b").select("a", "b")


def _with_root(docs: DataFrame, links: DataFrame) -> DataFrame:
    """``docs`` with the ``root`` of each one's class by ``links``."""
    roots = components(links)
    return docs.join(roots, F.col("doc_id") == F.col("node"), "left").select(*docs.columns, F.coalesce("root", "doc_id").alias("root"))


def _by_rare_shingles(texts: DataFrame, left: DataFrame, similarity: float) -> DataFrame:
    """All pairs of documents in ``left`` (``doc_id``, ``root``) of different roots that can reach ``similarity``, as ``a`` and ``b``.

    Two multisets of similarity s share one of the rarest n - ceil(s n) + 1
    elements of each, so text that all have in common proposes nothing. Behind the
    first element they share, both must have enough left to reach it."""
    bags_ = saved(among(texts, "doc_id", left.select("doc_id")).join(left, "doc_id", "left_semi").mapInArrow(
        _elements, "doc_id long, element long"), "near_copies")
    counts = bags_.groupBy("element").agg(F.count("*").alias("n"))
    sorted_ = bags_.join(counts, "element").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "element"))).alias("all"))
    size = F.size("all")
    first = F.slice("all", F.lit(1), (size - F.ceil(size * similarity - 1e-9) + 1).cast("int"))
    rare = saved(sorted_.select("doc_id", size.alias("size"), F.posexplode(first).alias("at", "found")).where("found.n > 1")
                 .join(left, "doc_id").select("doc_id", "root", "found.element", "size", (F.col("size") - F.col("at")).alias("rest")), "near_copies")
    # what only one class holds proposes nothing
    mixed = rare.groupBy("element").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("element")
    rare = saved(rare.join(mixed, "element"), "near_copies")
    one, other = (rare.select("element", *(F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "root", "size", "rest"))) for side in "ab")
    enough = F.least("rest_a", "rest_b") * (1 + similarity) >= (F.col("size_a") + F.col("size_b")) * similarity - 1e-6
    return one.join(other, "element").where("doc_id_a < doc_id_b and root_a <> root_b").where(enough).select(
        F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()


def _verified(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """``a``, ``b`` and whether their multisets overlap enough."""
    pairs = saved(pairs, "near_copies")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    found = saved(among(texts, "doc_id", wanted).mapInArrow(_bag_rows, "doc_id long, bag binary")
                  .groupBy("doc_id").agg(F.first("bag").alias("bag")), "near_copies")
    both = (pairs.join(found.select(F.col("doc_id").alias("a"), F.col("bag").alias("bag_a")), "a")
            .join(found.select(F.col("doc_id").alias("b"), F.col("bag").alias("bag_b")), "b"))
    return both.mapInArrow(_verify(similarity), "a long, b long, linked boolean")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-copy class of every document."""
    return near_copies(table(spark, root, "documents"))

"""Scoring texts with a log-bilinear language model over an open vocabulary.

A word's probability is that of its class after the two classes before it,
times its share of the class. The most frequent words are classes of their
own; all others are classed by how they end. The class model is log-bilinear
and trained with noise-contrastive estimation; as there are few classes, one
batch of matrix products normalises it for every context. Shares within a class
come from counts over all training documents, with one place for unseen words.

Words are runs of characters other than ASCII white space, with A-Z in lower
case. A text is its words and one end.
"""

from __future__ import annotations

import itertools
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from basketflow.llm.saved import saved, table
from basketflow.llm.words import groups

#: Classes 0 to 126 are single words, ``END`` is the end of a text, the others hold words by their last two bytes.
END, ENDINGS = 127, 128
CLASSES = END + 1 + ENDINGS
SIZE = 24
#: So many frequent words are looked up in every task; the counts of all others are joined.
HEAD = 100_000
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()


def ending_class(word: bytes) -> int:
    return END + 1 + zlib.crc32(word[-2:]) % ENDINGS


def _ending_class(word: Column) -> Column:
    return END + 1 + F.pmod(F.crc32(F.substring(word, -2, 2)), F.lit(ENDINGS))


def triples(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (two before, one before, class) of a class sequence as one number each, and how often each occurs.

    ``classes`` joins texts, each closed by ``END``."""
    one, two = _contexts(classes)
    return np.unique((two * CLASSES + one) * CLASSES + classes, return_counts=True)


def train_classes(codes: np.ndarray, counts: np.ndarray, epochs: int = 20, noise: int = 64, rate: float = 0.1,
                  seed: int = 5) -> tuple[np.ndarray, ...]:
    """Weights for ``normalised``, learned from the distinct triples of all texts and their counts.

    A context counts as often as it occurs, and noise enters by its expected
    number, not by draws. So the time taken does not grow with the texts."""
    rng = np.random.default_rng(seed)
    seen = np.zeros((CLASSES * CLASSES, CLASSES), np.float32)
    seen.reshape(-1)[codes] = counts
    mass, totals = seen.sum(1, dtype=float), seen.sum(0, dtype=float)
    share = (totals + 0.5) / (totals.sum() + 0.5 * CLASSES)
    near, far, out = (rng.normal(0, 0.1, (CLASSES, SIZE)) for _ in range(3))
    bias, chance = np.log(share), np.log(noise * share)
    squares = [np.full(x.shape, 1e-6) for x in (near, far, out, bias)]
    eye, contexts = np.eye(CLASSES), np.flatnonzero(mass)
    parts = max(1, min(64, len(contexts)))
    for _ in range(epochs):
        for at in np.array_split(rng.permutation(contexts), parts):
            two, one = np.divmod(at, CLASSES)
            context, true = near[one] + far[two], seen[at]
            # told from noise: the true classes should look like data, the expected others like noise
            data = 1 / (1 + np.exp(-np.clip(context @ out.T + bias - chance, -30, 30)))
            miss = (data * (true + noise * mass[at, None] * share) - true) * (parts / max(1, totals.sum()))
            back = miss @ out
            steps = eye[one].T @ back, eye[two].T @ back, miss.T @ context, miss.sum(0)
            for value, square, step in zip((near, far, out, bias), squares, steps, strict=True):
                square += step ** 2
                value -= rate * step / np.sqrt(square)
    return near, far, out, bias


def normalised(near: np.ndarray, far: np.ndarray, out: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Log10 probabilities ``[two before, one before, class]`` of every class in every context."""
    result = np.empty((CLASSES, CLASSES, CLASSES), np.float32)
    for k in range(CLASSES):
        scores = (near + far[k]) @ out.T + bias
        top = scores.max(1, keepdims=True)
        result[k] = (scores - top - np.log(np.exp(scores - top).sum(1, keepdims=True))) / np.log(10)
    return result


def _contexts(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class one and two places before each, ``END`` before a text's beginning."""
    one = np.concatenate(([END], classes[:-1]))[: len(classes)]
    two = np.concatenate(([END], one[:-1]))[: len(classes)]
    return one, np.where(one == END, END, two)


@dataclass
class WordModel:
    """``head``: number of each frequent word (None: the end), with its class and training count at that number;
    ``class_size``: log10 of the training words, distinct words and one in each class; ``weights`` as from ``train_classes``."""

    head: dict[bytes | None, int]
    head_class: np.ndarray
    head_count: np.ndarray
    class_size: np.ndarray
    weights: tuple[np.ndarray, ...] = ()

    @cached_property
    def table(self) -> np.ndarray:
        return normalised(*self.weights)

    def classes(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[list[bytes | None]]]:
        """Head number (-1: none) and class of every token, and the tokens of each text."""
        tokens = [[*words(t), None] for t in texts]
        flat = list(itertools.chain.from_iterable(tokens))
        numbers = np.fromiter(map(self.head.get, flat, itertools.repeat(-1)), np.int32, len(flat))
        found = self.head_class[numbers]
        rare = np.flatnonzero(numbers < 0)
        found[rare] = [ending_class(flat[i]) for i in rare.tolist()]
        return numbers, found, tokens

    def score(self, texts: list[str | None]) -> Iterator[tuple[int, int, float, float, list[tuple[bytes, int]]]]:
        """For each text: tokens, known frequent ones, sum of log10(count + 1) over frequent ones, log10 probability
        but for the counts of other words, and those words with their number."""
        numbers, classes, tokens = self.classes(texts)
        one, two = _contexts(classes)
        inner = classes > END
        count = np.log10(self.head_count[numbers] + 1.0) * (numbers >= 0)
        score = self.table[two, one, classes] + inner * (count - self.class_size[classes])
        known = (numbers >= 0) & (self.head_count[numbers] > 0)
        starts = np.cumsum([0, *map(len, tokens[:-1])]) if tokens else []
        sums = [np.add.reduceat(x, starts) for x in (known.astype(np.int64), count, score)]
        for i, text in enumerate(tokens):
            mine = numbers[starts[i]:starts[i] + len(text)]
            others = Counter(text[k] for k in np.flatnonzero(mine < 0).tolist())
            yield len(text), int(sums[0][i]), float(sums[1][i]), float(sums[2][i]), list(others.items())


def _counting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for a, b in groups(texts, 1 << 22):
            found = Counter(itertools.chain.from_iterable(map(words, texts[a:b])))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"])


def _class_triples(model: WordModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in groups(texts, 1 << 22):
                codes, counts = triples(model.classes(texts[a:b])[1])
                yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int32()), pa.array(counts, pa.int64())], names=["code", "n"])
    return run


def fit(docs: DataFrame) -> tuple[WordModel, DataFrame, int, int]:
    """A model of ``docs`` (``doc_id``, ``text``), its word counts, and the numbers of all and of distinct tokens.

    Word counts and the class model both cover all documents. At most
    ``CLASSES`` ** 3 counts of class triples reach the driver."""
    counts = saved(docs.select("text").mapInArrow(_counting, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word_model")
    ends = docs.count()
    head = counts.orderBy(F.desc("n"), "word").limit(HEAD).toArrow()
    frequent = head["word"].to_pylist()
    numbers = {None: 0} | {w: i + 1 for i, w in enumerate(frequent)}
    head_class = np.array([END, *(i if i < END else ending_class(w) for i, w in enumerate(frequent))])
    head_count = np.array([ends, *head["n"].to_pylist()], np.int64)
    totals = counts.agg(F.sum("n"), F.count("*")).first()
    class_size = np.ones(CLASSES)
    for row in counts.groupBy(_ending_class(F.col("word")).alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        class_size[row["class"]] += row["n"] + row["v"]
    single = frequent[:END]
    for w, n in zip(single, head["n"].to_pylist(), strict=False):
        class_size[ending_class(w)] -= n + 1
    model = WordModel(numbers, head_class, head_count, np.log10(class_size))
    found = docs.select("text").mapInArrow(_class_triples(model), "code int, n long").groupBy("code").agg(
        F.sum("n").cast("float").alias("n")).toArrow()
    model.weights = train_classes(found["code"].to_numpy(), found["n"].to_numpy())
    return model, counts, int(totals[0] or 0) + ends, totals[1] + (ends > 0)


def _scoring(model: WordModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in groups(texts, 1 << 20):
                tokens, known, count, score, others = zip(*model.score(texts[a:b]), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], batch.column("held_out")[a:b], pa.array(tokens, pa.int64()), pa.array(known, pa.int64()),
                     pa.array(count), pa.array(score), pa.array([[{"word": w, "n": n} for w, n in x] for x in others], kind)],
                    names=["doc_id", "held_out", "n_tokens", "known", "count_log", "score", "others"])
    return run


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text of ``docs`` (``doc_id``, ``text``), learned from the rows where ``held_out`` is false.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (with the end), ``n_known``
    (seen in training), ``train_tokens``, ``base_score`` (from word counts alone,
    add-one smoothed) and ``score``. A null text is an empty one."""
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model, counts, total, distinct = fit(rows.where("not held_out"))
    schema = ("doc_id long, held_out boolean, n_tokens long, known long, count_log double, score double, "
              "others array<struct<word: binary, n: long>>")
    scored = saved(rows.mapInArrow(_scoring(model), schema).withColumn("row", F.monotonically_increasing_id()), "word_model")
    others = scored.select("row", F.inline("others")).join(counts.withColumnRenamed("n", "c"), "word").groupBy("row").agg(
        F.sum("n").alias("more_known"), F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("more_log"))
    more = lambda name: F.coalesce(name, F.lit(0))
    return scored.drop("others").join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + more("more_known")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("count_log") + more("more_log") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("score") + more("more_log")).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """The language-model score of every document, learned from six sevenths of them."""
    return score(table(spark, root, "documents"), F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2)

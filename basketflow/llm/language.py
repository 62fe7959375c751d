"""Language identification by averaged subword embeddings.

A text's features are its byte 2-, 3- and 4-grams over letters, hashed to
buckets. The model embeds every bucket, averages over the text and applies a
linear softmax; both layers are trained by stochastic gradient descent. For
prediction the two layers fold into one score per bucket and language, so a
whole text costs one table lookup per gram.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.llm.saved import table
from basketflow.llm.words import groups, slices

UNKNOWN = "und"
BUCKETS = 1 << 16
SIZE = 16
#: Grams are taken of letters only: ASCII letters and all bytes beyond ASCII; the rest is a gap.
_LETTER = np.full(256, 32, np.uint8)
_LETTER[[*range(97, 123), *range(128, 256)]] = [*range(97, 123), *range(128, 256)]
#: A very long text is scored in pieces of so many characters, whose sums add up.
_PIECE = 1 << 18


def _grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each gram length: hashed buckets of all grams, and the text of each."""
    parts = [f" {t.lower()} ".encode("utf-8", "surrogatepass") for t in texts]
    data = _LETTER[np.frombuffer(b"".join(parts), np.uint8)]
    owner = np.repeat(np.arange(len(parts), dtype=np.int32), [len(p) for p in parts])
    keep = np.concatenate(([True], (data[1:] != 32) | (data[:-1] != 32) | (owner[1:] != owner[:-1])))
    data, owner = data[keep].astype(np.uint32), owner[keep]
    code = data * np.uint32(0x01000193)
    for n in (2, 3, 4):
        code = (code[:-1] ^ data[n - 1:]) * np.uint32(0x9E3779B1)
        same = owner[: len(code)] == owner[n - 1:]
        yield (code[same] ^ np.uint32(n * 0x1BD1E995)) >> np.uint32(16), owner[: len(code)][same]


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """``table``: a score per bucket and language; ``temperature`` calibrates the
    softmax; a best probability under ``reject_below`` counts as no known language."""

    languages: list[str]
    table: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS, 0), np.float32))
    bias: np.ndarray = field(default_factory=lambda: np.zeros(0))
    temperature: float = 1.0
    reject_below: float = 0.0

    def logits(self, texts: list[str]) -> np.ndarray:
        pieces = [(i, t[k:k + _PIECE]) for i, t in enumerate(texts) for k in range(0, max(1, len(t)), _PIECE)]
        sums, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for a, b in groups([p for _, p in pieces], _PIECE):
            owners = np.array([i for i, _ in pieces[a:b]])
            for buckets, owner in _grams([p for _, p in pieces[a:b]]):
                count = np.bincount(owner, minlength=b - a)
                np.add.at(counts, owners, count)
                for k in range(len(self.languages)):
                    np.add.at(sums[:, k], owners, np.bincount(owner, self.table[:, k][buckets], b - a))
        return sums / np.maximum(counts, 1)[:, None] + self.bias

    def probabilities(self, texts: list[str]) -> np.ndarray:
        return _softmax(self.logits(texts) / self.temperature)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, its probability and whether the text is rejected. A text
        that is null or has no letter is ``und`` with probability 0, and rejected."""
        known = [i for i, t in enumerate(texts) if self.languages and has_letter(t)]
        names, best = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if known:
            p = self.probabilities([texts[i] for i in known])
            for i, k in zip(known, p.argmax(1), strict=True):
                names[i] = self.languages[k]
            best[known] = p.max(1)
        return names, best, (best < self.reject_below) | (best == 0)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _spans(texts: list[str], rng: np.random.Generator) -> list[str]:
    """A random short run of words from each text, so that short texts are learned too."""
    out = []
    for text in texts:
        words = text.split()
        n = int(rng.integers(1, 12))
        at = int(rng.integers(0, max(1, len(words) - n)))
        out.append(" ".join(words[at:at + n]))
    return out


def train(texts: list[str], languages: list[str], epochs: int = 4, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Fit on labelled texts; a fifth is held back to calibrate probabilities and rejection."""
    kept = [i for i, t in enumerate(texts) if has_letter(t) and languages[i] is not None]
    names = sorted({languages[i] for i in kept})
    if not names:
        return LanguageModel([])
    rng = np.random.default_rng(seed)
    order = [kept[i] for i in rng.permutation(len(kept))]
    held, fit = order[: len(order) // 5], order[len(order) // 5:]
    whole = [texts[i] for i in fit]
    examples, labels = whole + _spans(whole, rng), [names.index(languages[i]) for i in fit] * 2
    features = _features(examples)
    embed = rng.normal(0, 0.1, (BUCKETS, SIZE))
    out, bias = rng.normal(0, 0.1, (SIZE, len(names))), np.zeros(len(names))
    steps, done = epochs * len(examples), 0
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            buckets, shares = features[i]
            done += 1
            if not len(buckets):
                continue
            lr = rate * (1 - done / (steps + 1))
            hidden = shares @ embed[buckets]
            error = _softmax(hidden @ out + bias)
            error[labels[i]] -= 1
            back = out @ error
            out -= lr * np.outer(hidden, error)
            bias -= 0.1 * lr * error
            # scaled by the shares' norm, so that long texts move the embeddings as far as short ones
            embed[buckets] -= lr * np.outer(shares / (shares @ shares), back)
    model = LanguageModel(names, (embed @ out).astype(np.float32), bias)
    if held:
        _calibrate(model, [texts[i] for i in held], np.array([names.index(languages[i]) for i in held]), rng)
    return model


def _features(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct buckets of each text with their share of its grams."""
    out = []
    for a, b in groups(texts, _PIECE):
        found = list(_grams(texts[a:b]))
        keys = np.concatenate([o.astype(np.int64) * BUCKETS + k for k, o in found])
        keys, counts = np.unique(keys, return_counts=True)
        cuts = np.searchsorted(keys, np.arange(b - a + 1) * BUCKETS)
        for i in range(b - a):
            n = counts[cuts[i]:cuts[i + 1]]
            out.append(((keys[cuts[i]:cuts[i + 1]] % BUCKETS).astype(np.uint16), (n / max(1, n.sum())).astype(np.float32)))
    return out


def _calibrate(model: LanguageModel, texts: list[str], truth: np.ndarray, rng: np.random.Generator) -> None:
    """Choose the temperature with the best likelihood on held-back texts and spans of them, and
    the rejection threshold that would drop at most one in ten thousand rightly named texts."""
    logits, twice = model.logits(texts + _spans(texts, rng)), np.concatenate((truth, truth))
    cost = {t: -np.log(np.maximum(_softmax(logits / t)[np.arange(len(twice)), twice], 1e-12)).mean()
            for t in np.geomspace(0.05, 20, 60)}
    model.temperature = float(min(cost, key=cost.get))
    p = _softmax(logits[: len(truth)] / model.temperature)
    right = p.max(1)[p.argmax(1) == truth]
    model.reject_below = float(min(0.4, np.quantile(right, 0.0001))) if len(right) else 0.0


def fit(docs: DataFrame, per_language: int = 1000, longest: int = 20_000) -> LanguageModel:
    """Train on a sample of labelled rows (``text``, ``lang``, ``doc_id``): about
    ``per_language`` texts of each language, each of at most ``longest`` characters.
    Rows without text or language teach nothing."""
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().orderBy(F.desc("count")).limit(1000).collect()}
    if not counts:
        return LanguageModel([])
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 24)) / float(1 << 24)
    sample = (rows.where(draw < share[F.col("lang")]).where(F.length("text") <= longest)
              .select("text", "lang").toPandas())
    order = sample.sort_values(["lang", "text"])
    return train(order["text"].tolist(), order["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to the columns ``keep`` of ``docs``, from ``text`` alone.

    Null, empty and letterless texts are ``und`` with score 0 and rejected."""
    names = ["lang_pred", "score", "rejected"]
    rows = docs.select(*[F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)], *([] if "text" in keep else ["text"]))
    schema = ", ".join([*[f"kept_{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(keep)],
                        "lang_pred string, score double, rejected boolean"])
    found = rows.mapInArrow(_predicting(model, f"kept_{keep.index('text')}" if "text" in keep else "text"), schema)
    return found.select(*[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)], *names)


def _predicting(model: LanguageModel, text: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            names, best, rejected = model.predict(batch.column(text).to_pylist())
            kept = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(names, pa.string()), pa.array(best), pa.array(rejected)],
                names=[*kept, "lang_pred", "score", "rejected"])
    return run


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled rows.

    ``held_out`` marks the quarter that taught nothing."""
    docs = table(spark, root, "documents").withColumn(
        "held_out", F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2)
    model = fit(docs.where(~F.col("held_out")))
    return identify(docs, model, ["doc_id", "held_out"])

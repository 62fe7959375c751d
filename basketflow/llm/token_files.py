"""Token ids in binary files, compressed by a grammar and readable at random.

Documents are encoded in ascending ``doc_id`` order and packed into blocks of
about 260,000 ids. Within a block the most frequent pairs of neighbouring
ids are replaced by new symbols, again and again (Re-Pair). A block stores its
rules with the length each expands to, so a stretch of a document is decoded
without the rest.

A file is a row of blocks, each followed by a line feed. A block, all numbers
little-endian:

- ``RPB1``, then documents, rules, symbols and the bytes of a symbol as uint32
- int64 document ids (the smallest int64 stands for null), uint32 end of each document in symbols
- uint32 left and right symbol of each rule, uint32 length of each rule's expansion
- the symbols; rule r has the symbol ``FIRST_RULE + r``, all below are token ids
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from basketflow.llm.saved import read_binary, saved, table, write_binary
from basketflow.session import fresh_state_dir

FIRST_RULE = 1 << 20
END = 2
BLOCK_IDS = 1 << 18
_NULL = -(1 << 63)
_HEAD = struct.Struct("<4sIIII")
#: A space between two characters that are not white space always starts a token.
_CUT = re.compile(r"(?<=\S) (?=\S)")


class Encoder:
    """A tokenizer that remembers the ids of words it has met.

    A text is cut at single spaces between other characters, where the byte-level
    tokenizer's own pattern always cuts too, so the pieces' ids joined are the text's."""

    MOST = 500_000

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.words: dict[str, bytes] = {}
        known = self.tokenizer.get_vocab()
        #: whether a token starts with a space
        self.opens = np.zeros(max(known.values(), default=0) + 1, bool)
        self.opens[[i for token, i in known.items() if token.startswith("\u0120")]] = True

    def _raw(self, texts: list[str]) -> list[bytes]:
        # in small batches, as the tokenizer's results are far larger than the ids
        return [array("I", e.ids).tobytes() for k in range(0, len(texts), 2000)
                for e in self.tokenizer.encode_batch(texts[k:k + 2000], add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        for k in range(0, len(words), 5000):
            some = words[k:k + 5000]
            ids = np.array(self.tokenizer.encode(" " + " ".join(some), add_special_tokens=False).ids, "<u4")
            starts = np.flatnonzero(self.opens[ids])
            if len(starts) == len(some):  # or a word holds one of the tokenizer's special tokens
                data, cuts = ids.tobytes(), [*(starts * 4).tolist(), ids.nbytes]
                found = [data[a:b] for a, b in pairwise(cuts)]
            else:
                found = self._raw([" " + w for w in some])
            self.words.update(zip(some, found, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian uint32."""
        if len(self.words) > self.MOST:
            self.words.clear()
        cut = [text.split(" ") for text in texts]
        firsts = [pieces.pop(0) for pieces in cut]
        # A piece that is empty or has white space at an edge is not a cut of the tokenizer's: never remembered.
        self._learn([w for w in set().union(*cut).difference(self.words) if w and not w[0].isspace() and not w[-1].isspace()])
        out = []
        for text, first, ids, pieces in zip(texts, firsts, self._raw(firsts), cut, strict=True):
            if not pieces or first and not first[-1].isspace() and self.words.keys() >= set(pieces):
                out.append(ids + b"".join(map(self.words.__getitem__, pieces)))
                continue
            first, *pieces = _CUT.split(text)
            last = [" " + pieces.pop()] if pieces else []
            self._learn(list(set(pieces).difference(self.words)))
            ids, *end = self._raw([first, *last])
            out.append(b"".join([ids, *map(self.words.__getitem__, pieces), *end]))
        return out


@lru_cache(1)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _frequent(pairs: np.ndarray, inside: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent pairs, sorted, and the places that may hold one.

    Pairs are counted by a hash first, so that only those in full buckets are sorted."""
    bucket = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int64)
    rough = np.bincount(bucket)[bucket]
    rough[~inside] = 0
    limit = rough.max(initial=0)
    while limit >= least:
        limit = max(least, limit // 4)
        places = np.flatnonzero(rough >= limit)
        found, counts = np.unique(pairs[places], return_counts=True)
        if (counts >= limit).any():
            return found[counts >= limit], places
        if limit == least:
            break
    return pairs[:0], np.zeros(0, np.int64)


def compress(ids: np.ndarray, ends: np.ndarray, least: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, each document's end in them, and the rules (left, right).

    Each round replaces all pairs at least about a quarter as frequent as the top one,
    and ends when no pair occurs ``least`` times. Pairs do not cross documents."""
    symbols = ids.astype(np.uint64)
    owner = np.repeat(np.arange(len(ends), dtype=np.int32), np.diff(ends, prepend=0))
    rules: list[np.ndarray] = []
    n_rules = 0
    while len(symbols) > 1:
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        chosen, places = _frequent(pairs, owner[:-1] == owner[1:], least)
        if not len(chosen):
            break
        rule = np.minimum(np.searchsorted(chosen, pairs[places]), len(chosen) - 1)
        hit = chosen[rule] == pairs[places]
        rule, places = rule[hit], places[hit]
        # of overlapping pairs every second one is taken, from the left
        order = np.arange(len(places))
        starts = np.diff(places, prepend=-2) != 1
        taken = (order - np.maximum.accumulate(np.where(starts, order, 0))) % 2 == 0
        symbols[places[taken]] = (rule[taken] + FIRST_RULE + n_rules).astype(np.uint64)
        keep = np.ones(len(symbols), bool)
        keep[places[taken] + 1] = False
        symbols, owner = symbols[keep], owner[keep]
        rules.append(chosen)
        n_rules += len(chosen)
    made = np.concatenate(rules) if rules else np.zeros(0, np.uint64)
    return (symbols.astype(np.uint32), np.searchsorted(owner, np.arange(len(ends)), "right"),
            np.stack((made >> np.uint64(32), made & np.uint64(0xFFFFFFFF)), 1).astype(np.uint32))


def _lengths(rules: np.ndarray) -> np.ndarray:
    out = np.ones(len(rules), np.int64)
    size = lambda s: 1 if s < FIRST_RULE else int(out[s - FIRST_RULE])
    for i, (left, right) in enumerate(rules.tolist()):
        out[i] = size(left) + size(right)
    return out


def pack(doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    """A block of documents."""
    ends = np.cumsum([len(x) // 4 for x in ids])
    symbols, symbol_ends, rules = compress(np.frombuffer(b"".join(ids), "<u4"), ends)
    width = 2 if symbols.max(initial=0) < 1 << 16 else 3 if symbols.max() < 1 << 24 else 4
    return b"".join([
        _HEAD.pack(b"RPB1", len(ids), len(rules), len(symbols), width),
        np.array([_NULL if d is None else d for d in doc_ids], "<i8").tobytes(), symbol_ends.astype("<u4").tobytes(),
        rules.astype("<u4").tobytes(), _lengths(rules).astype("<u4").tobytes(),
        symbols.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width].tobytes()])


class Block:
    """A packed block, decoded by document or by stretch of a document."""

    def __init__(self, data: memoryview):
        magic, docs, rules, symbols, width = _HEAD.unpack_from(data)
        if magic != b"RPB1":
            raise ValueError("not a block of token ids")
        at = _HEAD.size

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(data, kind, n, at)
            at += out.nbytes
            return out

        self.doc_ids, self.ends = take("<i8", docs), take("<u4", docs).astype(np.int64)
        self.rules, self.lengths = take("<u4", 2 * rules).reshape(-1, 2), take("<u4", rules)
        self.symbols = np.zeros((symbols, 4), np.uint8)
        self.symbols[:, :width] = take("u1", symbols * width).reshape(-1, width)
        self.symbols = self.symbols.view("<u4")[:, 0]
        self.size = at

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        while (rule := symbols >= FIRST_RULE).any():
            place = np.arange(len(symbols)) + np.cumsum(rule) - rule
            out = np.empty(len(symbols) + rule.sum(), np.uint32)
            out[place[~rule]] = symbols[~rule]
            parts = self.rules[symbols[rule] - FIRST_RULE]
            out[place[rule]], out[place[rule] + 1] = parts[:, 0], parts[:, 1]
            symbols = out
        return symbols

    def _sizes(self, symbols: np.ndarray) -> np.ndarray:
        known = np.append(self.lengths, 1).astype(np.int64)
        return known[np.where(symbols >= FIRST_RULE, symbols.astype(np.int64) - FIRST_RULE, len(self.lengths))]

    def documents(self) -> list[np.ndarray]:
        """The ids of every document."""
        ends = np.concatenate(([0], np.cumsum(self._sizes(self.symbols))))[self.ends]
        return np.split(self._expand(self.symbols), ends[:-1])

    def ids(self, doc: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the block's document number ``doc``."""
        symbols = self.symbols[self.ends[doc - 1] if doc else 0:self.ends[doc]]
        if start == 0 and stop is None:
            return self._expand(symbols)
        ends = np.cumsum(self._sizes(symbols))
        stop = int(ends[-1]) if stop is None else stop
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        before = int(ends[a - 1]) if a else 0
        return self._expand(symbols[a:b])[start - before:stop - before]


def blocks(content: bytes) -> Iterator[Block]:
    """The blocks of a file."""
    view, at = memoryview(content), 0
    while at < len(view):
        block = Block(view[at:])
        yield block
        at += block.size + 1


def _packing(definition: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, doc_ids, ids, size = _encoder(definition), [], [], 0
        for batch in batches:
            texts, names = batch.column("text"), batch.column("doc_id").to_pylist()
            for k in range(0, len(names), 50):
                for name, found in zip(names[k:k + 50], encoder.encode([t or "" for t in texts[k:k + 50].to_pylist()]), strict=True):
                    if size and size + len(found) // 4 > BLOCK_IDS:
                        yield pa.RecordBatch.from_pydict({"content": [pack(doc_ids, ids)]})
                        doc_ids, ids, size = [], [], 0
                    doc_ids.append(name)
                    ids.append(found + END.to_bytes(4, "little"))
                    size += len(ids[-1]) // 4
        if ids:
            yield pa.RecordBatch.from_pydict({"content": [pack(doc_ids, ids)]})
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) into files under ``path``, in ascending ``doc_id`` order.

    A null text is an empty one. Every document ends with the id ``END``. Null
    ids come first and repeated ids stand together. A file holds up to 64 blocks."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    packed = (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
              .mapInArrow(_packing(definition), "content binary"))
    spark = docs.sparkSession
    before = spark.conf.get("spark.sql.files.maxRecordsPerFile")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 64)
    try:
        write_binary(packed, path, "\n")
    finally:
        spark.conf.set("spark.sql.files.maxRecordsPerFile", before)


def _listing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            start = 0
            for block in blocks(content.as_buffer()):
                found = block.documents()
                sizes = np.array([len(x) for x in found], np.int64)
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                yield pa.RecordBatch.from_pydict({
                    "path": [path] * len(found), "doc_id": pa.array([None if d == _NULL else d for d in block.doc_ids.tolist()], pa.int64()),
                    "start": starts, "n_tokens": sizes, "ids_crc32": pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in found], pa.int64())})


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the files, all ids decoded."""
    try:
        files = read_binary(spark, path)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error):
            raise FileNotFoundError(path) from error
        raise
    found = saved(files.mapInArrow(_listing, "path string, doc_id long, start long, n_tokens long, ids_crc32 long"), "token_files")
    # one row a file
    sizes = found.groupBy("path").agg(F.sum("n_tokens").alias("size"), F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    order = Window.orderBy(F.asc_nulls_first("least"), F.asc_nulls_first("most"), "path").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("path", F.coalesce(F.sum("size").over(order), F.lit(0)).alias("before"))
    return found.join(before, "path").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def tokenized(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the ids of ``docs`` to a new folder of token files and list them as read back."""
    spark = docs.sparkSession
    path = fresh_state_dir(spark, "token_files")
    write_tokens(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, path)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's ids lie in the token files, how many there are and their checksum."""
    return tokenized(table(spark, root, "documents"))

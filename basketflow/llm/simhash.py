"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

Of two such fingerprints, one 32-bit half differs in one bit at most. So every
half is indexed 32 times, each time with another bit left out, and fingerprints
that share an entry are compared in full. Only different fingerprints are
compared, however many documents have them.

Where very many different fingerprints have the same half, comparing them all
would grow with the square of their number. These are joined over the points
between them instead: two fingerprints that differ in at most two bits are both
within one bit of some third, and all that are within one bit of a point may be
linked without a further look.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from basketflow.llm.components import components
from basketflow.llm.saved import saved, table

#: Words per shingle, and the seed of the shingles' hash.
SHINGLE, SEED = 3, 42
#: Bits in which linked fingerprints may differ.
DISTANCE = 2
#: More different fingerprints with one half than this are not compared pair by pair.
CROWD = 16
_CHUNK = 1 << 16


def fingerprint(text: bytes) -> int:
    """Each bit is set if it is in over half the hashes of the text's word shingles; no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(SHINGLE, len(words))
    cuts = map(slice, starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes, counts, n = map(xxh64_intdigest, map(joined.__getitem__, cuts), repeat(SEED)), np.zeros(64, np.int64), len(words) - width + 1
    for at in range(0, n, _CHUNK):
        part = np.fromiter(hashes, ">u8", min(_CHUNK, n - at))
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint(t.as_buffer().to_pybytes()) for t in texts.cast(pa.binary())], pa.int64())


def _bit(i: int) -> int:
    """A 64-bit integer with one bit set, as Spark writes it."""
    return 1 << i if i < 63 else -1 << 63


def _halves(prints: DataFrame) -> DataFrame:
    """Both halves of every ``print``, with the bits (``closed``) without which it isn't indexed because too many would meet there."""
    low, high = F.col("print").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("print", 32)
    halves = prints.select("print", F.posexplode(F.array(low, high)).alias("half", "value"))
    common = halves.groupBy("half", "value").agg(F.count("*").alias("n")).where(F.col("n") > CROWD)
    # a common value fills its own entries, and one entry of each value a bit away
    entries = [(F.col("value"), 0xFFFFFFFF), *((F.col("value").bitwiseXOR(_bit(i)), _bit(i)) for i in range(32))]
    near = F.array(*(F.struct(v.alias("value"), F.lit(bits).cast("long").alias("bits")) for v, bits in entries))
    closed = common.select("half", F.inline(near)).groupBy("half", "value").agg(F.bit_or("bits").alias("closed"))
    return halves.join(closed, ["half", "value"], "left").withColumn("closed", F.coalesce("closed", F.lit(0).cast("long")))


def links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints ``print`` (each given once) within two bits of each other, directly or over others."""
    halves = saved(_halves(prints), "simhash")
    entries = [F.when(F.col("closed").bitwiseAND(_bit(i)) == 0,
                      F.col("value").bitwiseOR(_bit(i)) + F.lit(i << 32) + F.shiftleft(F.col("half").cast("long"), 37)) for i in range(32)]
    variants = halves.select(F.explode(F.array_compact(F.array(*entries))).alias("entry"), "print")
    # a merge join: Spark takes the entries, 32 to a half, for as small as the halves and would send them all to every task
    one, other = (variants.select("entry", F.col("print").alias(side)).hint("merge") for side in "ab")
    near = one.join(other, "entry").where("a < b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE)
    crowded = halves.where("closed <> 0").select("print").distinct()
    points = crowded.select("print", F.explode(F.array(F.col("print"), *(F.col("print").bitwiseXOR(_bit(i)) for i in range(64)))).alias("point"))
    # at most 65 fingerprints are within one bit of a point
    met = points.groupBy("point").agg(F.sort_array(F.collect_list("print")).alias("all")).where(F.size("all") > 1)
    return near.select("a", "b").union(met.select(F.col("all")[0].alias("a"), F.explode(F.slice("all", 2, 65)).alias("b")))


def _looked_up(rows: DataFrame, classes: DataFrame, key: str) -> DataFrame:
    """``rows`` joined to ``classes`` (one row a key, ``n`` rows each). Keys with over a thousandth of all rows, a thousand at most, go to every task."""
    total = classes.agg(F.sum("n")).first()[0] or 0
    common = F.col("n") > total / 1000
    found = rows.join(F.broadcast(classes.where(common)), key)
    rest = rows.join(F.broadcast(classes.where(common).select(key)), key, "left_anti")
    return found.union(rest.join(classes.where(~common), key))


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    A component holds all documents that can be reached over fingerprints within
    two bits of each other; its id is its smallest ``doc_id``. Texts are compared
    without regard to ASCII capitals and white space; a text under three words counts
    as one shingle, and texts without words, null included, have the fingerprint zero.
    Rows with a null id belong to components but never name them. Repeated ids give a row each."""
    signed = saved(docs.select("doc_id", F.arrow_udf(_fingerprints, "long")(F.coalesce("text", F.lit(""))).alias("print")), "simhash")
    prints = saved(signed.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "simhash")
    roots = components(links(prints.select("print")))
    named = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = saved(named, "simhash")
    firsts = named.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("n"))
    classes = saved(_looked_up(named.drop("n"), firsts, "root").drop("n").join(prints.select("print", "n"), "print"), "simhash")
    return _looked_up(signed, classes, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and its component of near copies."""
    return near_copies(table(spark, root, "documents"))

"""Leaving out most unwanted rows before a shuffle, with a filter of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

#: Bits of a hash that say its place in the marks, and those that say which task counts it.
PLACE, SHARE = 26, 10
#: Hashes that a task sorts at a time.
MOST = 1 << 21
_U = np.uint64


def among(rows: DataFrame, value: str, wanted: DataFrame) -> DataFrame:
    """The rows whose column ``value`` is among those of ``wanted``, and by chance some others.

    The wanted values set bits in a bitmap of at most 8 MB, which goes to every
    task. With very many of them most rows pass; the result stays complete."""
    place = _place(value)
    found = rows.join(F.broadcast(_bitmap(wanted, value)), F.bitmap_bucket_number(place) == F.col("sieve_part"))
    return found.where(_bit(F.col("sieve_bits"), F.bitmap_bit_position(place))).select(rows.columns)


def _place(value: str) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(1 << 26))


def _bitmap(wanted: DataFrame, value: str) -> DataFrame:
    return wanted.select(_place(value).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("sieve_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("sieve_bits"))


def _bit(bits: Column, at: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.bit_get(byte, (at % 8).cast("int")) == 1


def dealt(hashes: Iterable[np.ndarray], times: int = 1) -> Iterator[pa.RecordBatch]:
    """Evenly spread 64-bit hashes, packed by their first bits as ``share`` and ``hashes``.

    Many make one row, and of equal ones only ``times`` are sent."""
    held, size = [], 0
    for some in hashes:
        held.append(some)
        size += len(some)
        if size >= MOST:
            yield _packed(held, times)
            held, size = [], 0
    if size:
        yield _packed(held, times)


def _packed(held: list[np.ndarray], times: int) -> pa.RecordBatch:
    found = np.sort(np.concatenate(held))
    found = found[np.append(np.ones(min(times, len(found)), bool), found[times:] != found[:-times])]
    cuts = np.searchsorted(found, np.arange(1 << SHARE, dtype=np.uint64) << _U(64 - SHARE)).tolist() + [len(found)]
    rows = [(k, found[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.int32()), pa.array([x for _, x in rows], pa.binary())],
                                      names=["share", "hashes"])


def _marking(times: int) -> Callable:
    def run(rows: pa.Table) -> pa.Table:
        found = np.sort(np.frombuffer(b"".join(rows.column("hashes").to_pylist()), np.uint64))
        found = found[times - 1:][found[times - 1:] == found[:len(found) - times + 1]]
        bits = np.zeros(1 << PLACE - SHARE, bool)
        bits[(found >> _U(64 - PLACE)).astype(np.int64) & len(bits) - 1] = True
        return pa.table({"share": rows.column("share")[:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})
    return run


def marks(packed: DataFrame, times: int = 1) -> Broadcast:
    """A bitmap of 8 MB for every task, with the places of all ``dealt`` hashes that occur ``times`` times or more (1 or 2)."""
    bits = np.zeros((1 << SHARE, 1 << PLACE - SHARE - 3), np.uint8)
    for row in packed.groupBy("share").applyInArrow(_marking(times), "share int, bits binary").toLocalIterator():
        bits[row.share] = np.frombuffer(row.bits, np.uint8)
    return packed.sparkSession.sparkContext.broadcast(bits.tobytes())


def marked(found: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Which ``hashes`` are among those of ``marks``; by chance, some others are true as well."""
    place = hashes >> _U(64 - PLACE)
    return np.frombuffer(found.value, np.uint8)[place >> _U(3)] >> (place & _U(7)).astype(np.uint8) & 1 > 0

"""Documents rearranged for training a model to fill in the middle.

A document is cut at two line ends into prefix, middle and suffix, and written
with a mark before each part, the middle last. Where the cuts lie, and which of
two orders is used, follows from the document's id alone, so a repeated run
gives the same output.

The k-th line end of a text is found by a tree of counts over blocks of fixed
size, so only the blocks that hold a cut are searched.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from basketflow.llm.saved import table

#: Bytes per block of the line index.
BLOCK = 4096
#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
_RESULT = "struct<n:long,form:string,prefix_chars:long,middle_chars:long,output:string>"


class LineIndex:
    """Line ends and code points of a UTF-8 text, summed in Fenwick trees over its blocks."""

    def __init__(self, text: bytes, block: int = BLOCK):
        self.bytes, self.block = np.frombuffer(text, np.uint8), block
        starts = np.arange(0, len(text), block)
        ends, points = self.bytes == 10, (self.bytes & 0xC0) != 0x80  # code points begin at all but continuation bytes
        self.ends, self.points = (_fenwick(np.add.reduceat(x, starts, dtype=np.int64) if len(text) else starts) for x in (ends, points))
        self.lines = text.count(b"\n") + (len(text) > 0 and text[-1] != 10)

    def end_of(self, line: int) -> tuple[int, int]:
        """The bytes and code points up to the end of the first ``line`` lines."""
        at = points = 0
        if not line:
            return at, points
        step = 1 << len(self.ends).bit_length()
        while step:
            if at + step < len(self.ends) and self.ends[at + step] < line:
                at += step
                line -= self.ends[at]
                points += self.points[at]
            step >>= 1
        inside = self.bytes[at * self.block:(at + 1) * self.block]
        if not len(inside):  # the last line, which no line feed ends
            return len(self.bytes), points
        stop = int(np.flatnonzero(inside == 10)[line - 1]) + 1
        return at * self.block + stop, points + int(((inside[:stop] & 0xC0) != 0x80).sum())


def _fenwick(counts: np.ndarray) -> list[int]:
    """Entry i holds the sum of as many counts up to the i-th as the lowest set bit of i says."""
    sums, at = np.concatenate(([0], np.cumsum(counts))), np.arange(len(counts) + 1)
    return (sums - sums[at - (at & -at)]).tolist()


def rearranged(text: bytes, draws: list[int], marks: tuple[str, str, str], share: int, suffix_first: int) -> tuple:
    """Number of lines, form, code points of prefix and middle, and the output for one text."""
    index = LineIndex(text)
    before, after, middle = (m.encode() for m in marks)
    if not text or draws[2] % 100 >= share or any(m in text for m in (before, after, middle)):
        return index.lines, "plain", None, None, text
    (a, a_points), (b, b_points) = (index.end_of(k) for k in sorted(d % (index.lines + 1) for d in draws[:2]))
    if draws[3] % 100 < suffix_first:
        form, parts = "spm", (after, text[b:], before, text[:a], middle, text[a:b])
    else:
        form, parts = "psm", (before, text[:a], after, text[b:], middle, text[a:b])
    return index.lines, form, a_points, b_points - a_points, b"".join(parts)


def _rearranging(marks: tuple[str, str, str], share: int, suffix_first: int) -> Callable:
    def run(texts: pa.Array, draws: pa.Array) -> pa.Array:
        found = [rearranged(text.as_buffer().to_pybytes(), d, marks, share, suffix_first)
                 for text, d in zip(texts.cast(pa.binary()), draws.to_pylist(), strict=True)]
        columns = zip(*found) if found else [[]] * 5
        types = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()}
        return pa.StructArray.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types.values(), strict=True)], names=list(types))
    return run


def fill_in_middle(docs: DataFrame, marks: tuple[str, str, str] = MARKS, share: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """Each row's ``doc_id``, number of lines ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``share`` percent of the texts are rearranged, ``suffix_first`` percent of those
    with the suffix in front (form ``spm``, else ``psm``). Empty and null texts and
    those that hold a mark stay ``plain``. The marks may not overlap: each must begin
    with a character found nowhere else in them. Rows with one id are cut by the same draws."""
    if any(m[:1] == "" or m[0] in n[1:] for m in marks for n in marks) or len(set(marks)) < 3:
        raise ValueError(f"marks can overlap: {marks}")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)))
    # one result for all columns below
    cut = F.arrow_udf(_rearranging(marks, share, suffix_first), _RESULT)(F.coalesce("text", F.lit("")), draws)
    return docs.select("doc_id", F.inline(F.array(cut)))


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that a rearranged ``output`` was made from."""
    parts = F.split(output, "|".join(f"\\Q{m}\\E" for m in marks), -1)
    ordered = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
    return F.coalesce(ordered, output)


def document_cuts(spark: SparkSession, root: str) -> DataFrame:
    """How every document is rearranged, with checksums of the output and of the text restored from it."""
    found = fill_in_middle(table(spark, root, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))

"""Web archives compressed record by record with a shared dictionary.

An archive file begins with a skippable Zstandard frame that holds a
dictionary trained on some of the records; each WARC record then is a frame of
its own, compressed with it. Small pages compress nearly as well as in one
stream, and a reader can start at any record. Equal payloads are stored once:
one page is the ``response``, the others are ``revisit`` records that name it.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.llm.saved import read_binary, saved, table, write_binary
from basketflow.session import fresh_state_dir

_DICTIONARY_FRAME = 0x184D2A5D
#: An empty skippable frame, which readers pass over; it stands after every record.
_EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"
#: Shorter payloads are stored again rather than referred to.
LEAST_REVISIT = 1000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def train(samples: list[bytes], size: int = 64 << 10) -> bytes:
    """A Zstandard dictionary for records like the samples; empty if they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, level=3).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def record_id(page_id: int | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'page {page_id}').urn}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A WARC record of a page; with ``refers_to`` a revisit of that page's record."""
    digest = hashlib.sha1(payload).digest()
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_id(page_id)),
            ("WARC-Date", date), ("WARC-Target-URI", re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")),
            ("WARC-Payload-Digest", f"sha1:{base64.b32encode(digest).decode()}")]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if page_id is not None:
        head.append(("Page-ID", str(page_id)))
    if refers_to is not None:
        head += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", record_id(refers_to)), ("Refers-To-Page-ID", str(refers_to))]
    block = http + (payload if refers_to is None else b"")
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + block + b"\r\n\r\n"


def records(content: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC fields, HTTP fields and payload of every record of an archive file."""
    if not content:
        return
    magic, size = struct.unpack_from("<II", content)
    known = magic == _DICTIONARY_FRAME and size
    start = 8 + size if magic == _DICTIONARY_FRAME else 0
    reader = zstandard.ZstdDecompressor(**{"dict_data": zstandard.ZstdCompressionDict(content[8:start])} if known else {})
    with io.BufferedReader(reader.stream_reader(io.BytesIO(memoryview(content)[start:]), read_across_frames=True), 1 << 20) as stream:
        while stream.readline():
            fields = _fields(stream)
            block = io.BytesIO(stream.read(int(fields["Content-Length"])))
            stream.read(4)
            block.readline()
            yield fields, _fields(block), block.read()


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(": ")
        found[name] = value
    return found


def _writing(dictionary: bytes, date: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        writer = zstandard.ZstdCompressor(level=3, **options)
        first = [struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary]
        for batch in batches:
            for k in range(0, batch.num_rows, 200):
                frames = [writer.compress(record(r["page_id"], r["url"], r["html"].encode("utf-8", "surrogatepass"), r["refers_to"], date))
                          for r in batch.slice(k, 200).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(first + frames, pa.binary())], names=["content"])
                first = []
    return run


def _sample(rows: DataFrame, samples: int, longest: int) -> list[bytes]:
    """Some pages of at most ``longest`` characters: ids are chosen first, then only their pages are read."""
    short = rows.where(F.length("html").between(1, longest))
    ids = short.select("page_id").where("page_id is not null").orderBy(F.xxhash64("page_id", F.lit("sample")), "page_id").limit(samples)
    chosen = short.join(F.broadcast(ids.distinct()), "page_id").groupBy("page_id").agg(F.min("html").alias("html"))
    return [r["html"].encode("utf-8", "surrogatepass") for r in chosen.orderBy("page_id").collect()]


def write_archives(pages: DataFrame, path: str, samples: int = 1000, longest: int = 100_000) -> None:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``html``) in files under ``path``.

    A null page is an empty one. Of equal payloads of ``LEAST_REVISIT`` bytes or
    more, the one with the largest ``page_id`` is stored, the others refer to
    it. The dictionary is trained on ``samples`` pages of at most ``longest``
    characters, chosen by a hash of their id."""
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = rows.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("n"))
    repeated = saved(digests.where(F.col("n") >= LEAST_REVISIT).groupBy("digest").agg(
        F.count("*").alias("copies"), F.max("page_id").alias("stored")).where("copies > 1").drop("copies"), "warc")
    dictionary = train(_sample(rows, samples, longest))
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    named = rows.withColumn("digest", F.sha1("html")).join(repeated, "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")).alias("refers_to"))
    write_binary(named.mapInArrow(_writing(dictionary, date), "content binary"), path, _EMPTY_FRAME)


def _listing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for fields, http, payload in records(content.as_py()):
                revisit = fields["WARC-Type"] == "revisit"
                digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")) if revisit else hashlib.sha1(payload).digest()
                number = lambda name: int(fields[name]) if name in fields else None
                rows.append({"page_id": number("Page-ID"), "payload_bytes": int(http["Content-Length"]) if revisit else len(payload),
                             "payload_digest": digest.hex(), "record_type": fields["WARC-Type"], "refers_to": number("Refers-To-Page-ID")})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                ("record_type", pa.string()), ("refers_to", pa.int64())]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` of every archived record.

    Digests of stored payloads are computed from what was read."""
    return read_binary(spark, path).mapInArrow(
        _listing, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in a new folder and list the records as read back."""
    path = fresh_state_dir(spark, "warc")
    write_archives(table(spark, root, "pages"), path)
    return read_archives(spark, path)

"""WARC archives of page captures, compressed record by record with a shared dictionary.

An archive starts with a Zstandard dictionary in a skippable frame, made from its first
records; then each record is a frame of its own, so that any one can be read alone.  Spark's
text writer puts the frames in files: its separator is an empty skippable frame, which every
Zstandard reader passes over, and its commit keeps only the files of tasks that ended well.
Each task writes one archive.

Of equal payloads the capture with the smallest page_id is a ``response`` record and the
others are ``revisit`` records that refer to it; repeated rows of that page are responses too.
A null payload is an empty one.  Null urls leave their header out; control characters in urls
are percent-encoded.  An empty table gives no records.  Other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import stored

DICTIONARY_MAGIC = 0x184D2A5D
#: An empty skippable frame, all of whose bytes are ASCII.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
LEVEL = 6
_UNSAFE = re.compile(r"[\x00-\x20\x7f-\x9f]")
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def digest_of(sha1_hex: str) -> str:
    """The digest in base32, as WARC headers carry it."""
    return base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def record(page_id: int | None, url: str | None, payload: bytes, sha1: str,
           refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record with its HTTP header; a revisit leaves the payload out."""
    block = _HTTP.format(len(payload)).encode() + (b"" if revisit else payload)
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {url} {sha1}")
    head = {"WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": f"<urn:uuid:{name}>", "WARC-Date": "1970-01-01T00:00:00Z",
            "WARC-Target-URI": url and _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url),
            "WARC-Page-ID": page_id, "WARC-Payload-Digest": f"sha1:{digest_of(sha1)}",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            if revisit else None,
            "WARC-Refers-To-Page-ID": refers_to if revisit else None,
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples themselves if they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def frames(records: Iterator[bytes], dictionary_bytes: int, sample_bytes: int) -> Iterator[bytes]:
    """The frames of an archive; the dictionary is made from the first ``sample_bytes``."""
    first, size = [], 0
    for r in records:
        first.append(r)
        size += len(r)
        if size >= sample_bytes:
            break
    if not first:
        return
    content = dictionary([r[:131072] for r in first], dictionary_bytes)
    yield struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content
    compressor = zstandard.ZstdCompressor(
        level=LEVEL, write_checksum=True, dict_data=zstandard.ZstdCompressionDict(content))
    yield from map(compressor.compress, chain(first, records))


def records(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, in order."""
    view, at, reader = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_MAGIC and not at:
                reader = zstandard.ZstdDecompressor(
                    dict_data=zstandard.ZstdCompressionDict(bytes(view[8:8 + size])))
            at += 8 + size
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            part = view[at:at + 65536]
            if not part:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(part))
            at += len(part)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def write_archives(pages: DataFrame, path: str, dictionary_bytes: int = 65536,
                   sample_bytes: int = 4_000_000) -> None:
    """Writes a record for each row (page_id, url, html) to new archives in folder ``path``."""
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    named = pages.select("page_id", "url", "html", F.sha1(payload).alias("sha1"))
    first = stored(named.groupBy("sha1").agg(F.min("page_id").alias("first_id")), "warc-digests")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (record(r["page_id"], r["url"], (r["html"] or "").encode("utf-8", "replace"),
                       r["sha1"], r["first_id"], r["page_id"] != r["first_id"])
                for batch in batches for r in batch.to_pylist())
        for frame in frames(rows, dictionary_bytes, sample_bytes):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])

    (named.join(first, "sha1").mapInArrow(archive, "frame binary")
     .select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path))


_HEADER = re.compile(rb"^([\w-]+): (.*?)\r$", re.M)


def _fields(rec: bytes) -> tuple:
    head, _, block = rec.partition(b"\r\n\r\n")
    http, _, payload = block.partition(b"\r\n\r\n")
    h = {k.decode(): v.decode() for k, v in _HEADER.findall(head + b"\r\n")}
    number = {k: int(h[k]) if k in h else None for k in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")}
    return (number["WARC-Page-ID"], int(_HEADER.findall(http + b"\r\n")[-1][1]),
            h["WARC-Payload-Digest"].removeprefix("sha1:"), h["WARC-Type"],
            number["WARC-Refers-To-Page-ID"], h.get("WARC-Target-URI"),
            None if h["WARC-Type"] == "revisit" else payload[:-4])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records in the archives of a folder: page_id, payload_bytes, payload_digest,
    record_type, refers_to, url and payload (null for revisits)."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url",
             "payload"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                held, size = [], 0
                for rec in records(content.as_py()):
                    held.append(_fields(rec))
                    size += len(rec)
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*held), types)], names)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, url string, payload binary")

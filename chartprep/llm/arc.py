"""Converting legacy ARC web archives to WARC, and reading WARC back.

An ARC file begins with a version block; its first number says whether record headers have the five
fields of version 1 or the ten of version 2.  The last field is the declared length of what follows.
Each record becomes a WARC record with a synthesised identifier, timestamp, type and digests.  Of
captures with equal payloads only the latest keeps it; the others become revisits that refer to it.

Files are decoded one at a time on the executors; a file's size bounds what a task holds.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.config import stored

FIELDS = {b"1": 5, b"2": 10}
RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


class Capture(NamedTuple):
    url: str
    address: str
    date: str
    mime: str
    head: bytes
    payload: bytes

    @property
    def record_id(self) -> str:
        name = hashlib.sha256("\n".join((self.url, self.date, self.mime)).encode() + b"\n" + self.head + b"\n" + self.payload)
        return f"urn:uuid:{uuid.UUID(bytes=name.digest()[:16], version=5)}"


def opened(content: bytes) -> io.BufferedIOBase:
    return gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def arc_captures(content: bytes) -> Iterator[Capture]:
    """The captures of an ARC file, plain or gzipped; the version block is no capture.

    Raises ValueError where a header or a declared length does not fit the file.
    """
    file, fields = opened(content), 5
    while line := file.readline():
        if not line.strip():
            continue
        parts = line.rstrip(b"\r\n").rsplit(b" ", fields - 1)
        if len(parts) < fields or not parts[-1].isdigit():
            raise ValueError(f"not an ARC record header: {line[:200]!r}")
        body = file.read(int(parts[-1]))
        if len(body) != int(parts[-1]):
            raise ValueError(f"the ARC record ends early: {line[:200]!r}")
        if line.startswith(b"filedesc:"):
            fields = FIELDS[body.split(None, 1)[0]]
            continue
        head, gap, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
        url, address, date, mime = (p.decode("utf-8", "replace") for p in parts[:4])
        yield Capture(url, address, date, mime, head + gap, payload)


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(capture: Capture, refers_to: str | None) -> bytes:
    """The WARC record of a capture, without the blank lines that end it."""
    block = capture.head if refers_to else capture.head + capture.payload
    digits = capture.date.ljust(14, "0")
    http = capture.head.startswith(b"HTTP/")
    fields = {
        "WARC-Type": "revisit" if refers_to else "response" if http else "resource",
        "WARC-Record-ID": f"<{capture.record_id}>",
        "WARC-Date": f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z",
        "WARC-Target-URI": capture.url,
        "WARC-IP-Address": capture.address,
        "WARC-Payload-Digest": sha1(capture.payload),
        "WARC-Block-Digest": sha1(block),
        "Content-Type": "application/http;msgtype=response" if http else capture.mime,
        "Content-Length": str(len(block)),
    }
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": PROFILE}
    return ("WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + block


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields (names in lower case) and block of every record of a WARC file."""
    file = opened(content)
    while line := file.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, file.read(int(fields["content-length"]))


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")


def _decoded(files: DataFrame, rows, schema: str) -> DataFrame:
    """``rows`` (a file's values -> dicts) applied to every file, sent on in small batches."""
    types = files.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(types)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                held, size = [], 0
                for row in rows(*(column[i].as_py() for column in batch.columns)):
                    held.append(row)
                    size += sum(len(v) for v in row.values() if isinstance(v, bytes))
                    if size > 4 << 20 or len(held) >= 10_000:
                        yield pa.RecordBatch.from_pylist(held, arrow)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, arrow)

    return files.mapInArrow(work, types)


def convert_arcs(spark: SparkSession, arcs: str, warcs: str, least: int = 1000) -> None:
    """Write the captures of the ARC files in folder ``arcs`` as gzipped WARC files to ``warcs``.

    Captures share a payload if it has at least ``least`` bytes and an equal digest; the latest date
    (then the greatest record identifier) keeps it.  Captures equal in all parts are one record
    written as often as it occurs.  Empty files have no captures; damaged files raise.
    """
    listed = stored(_decoded(
        _files(spark, arcs),
        lambda path, content: ({"path": path, "date": c.date, "id": c.record_id, "digest": hashlib.sha1(c.payload).digest(), "size": len(c.payload)} for c in arc_captures(content)),
        "path string, date string, id string, digest binary, size long",
    ))
    kept = listed.where(F.col("size") >= least).groupBy("digest").agg(F.max(F.struct("date", "id"))["id"].alias("kept"), F.count("*").alias("n")).where("n > 1")
    revisits = listed.where(F.col("size") >= least).join(kept, "digest").where("id <> kept")
    # A file bounds the number of its revisits.
    per_file = stored(revisits.groupBy("path").agg(F.map_from_entries(F.collect_set(F.struct("id", "kept"))).alias("kept")))
    files = _files(spark, arcs).join(per_file, "path", "left").select("content", "kept")

    def converted(content: bytes, kept: list[tuple[str, str]] | None) -> Iterator[dict[str, bytes]]:
        refers = dict(kept or ())
        for capture in arc_captures(content):
            yield {"value": warc_record(capture, refers.get(capture.record_id))}

    records = _decoded(files, converted, "value binary")
    # Text files write the bytes as they are; their line separator is the end of a WARC record.
    records.select(F.col("value").cast("string")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(warcs)


def read_warcs(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files: type, id, refers_to, url, date, payload_digest (hex), head, payload.

    ``head`` is the HTTP header; revisits have no payload.
    """

    def rows(content: bytes) -> Iterator[dict[str, object]]:
        for fields, block in warc_records(content):
            head, gap, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
            kind = fields["warc-type"]
            yield {
                "type": kind, "id": fields["warc-record-id"].strip("<>"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
                "url": fields.get("warc-target-uri"), "date": fields["warc-date"],
                "payload_digest": base64.b32decode(fields["warc-payload-digest"].partition(":")[2]).hex(),
                "head": head + gap, "payload": None if kind == "revisit" else payload,
            }

    schema = "type string, id string, refers_to string, url string, date string, payload_digest string, head binary, payload binary"
    return _decoded(_files(spark, path).select("content"), rows, schema)

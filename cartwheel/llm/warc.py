"""Write web pages as WARC archives and read them back in parallel byte ranges.

Every record is a gzip member of its own.  A reading task scans its byte range for the gzip
magic, decodes the headers of each candidate to tell members from chance matches, and reads
the records that start inside its range, also past the range's end.
"""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import checkpoint_dir

MAGIC = b"\x1f\x8b\x08"
EMPTY_MEMBER = zlib.compress(b"", 9, 31)
CHUNK = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def base32_digest(payload: bytes) -> str:
    return base64.b32encode(payload).decode()


def member(page_id, url, payload: bytes, digest: str, first_id, date: str) -> bytes:
    """One record as gzip bytes that end in a zero byte, without that byte.

    The last four bytes of a member are its length modulo 2**32, so they end in zero below
    16 MiB; after a longer record comes an empty member.
    """
    revisit = first_id is not None and first_id != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20%]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{first_id}>", f"WARC-Profile: {PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    out = packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()
    return (out if not out[-1] else out + EMPTY_MEMBER)[:-1]


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a WARC record for each page (page_id, url, html) to a new folder.

    Of pages with equal html the one with the smallest page_id is a response that holds it, the
    others are revisits that refer to it; repeated rows of that page are responses too, and so
    are pages without an id.  Null html is an empty payload.  Spark's own writer commits the
    files, so any of its file systems will do and a repeated task leaves nothing behind.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit("")).cast("binary")
    full = pages.select(F.col("page_id").cast("long"), "url", html.alias("payload"), F.unhex(F.sha1(html)).alias("digest"))
    first = full.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    full = full.join(first.drop("n"), "digest", "left")

    def work(batches):
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "first_id")))
            out = [member(i, url, payload, base32_digest(d), None if i is None else f, date) for i, url, payload, d, f in rows]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])

    # The separator that the text writer puts after each row is the record's own last byte.
    records = full.mapInArrow(work, "value binary").select(F.col("value").cast("string"))
    records.write.option("lineSep", "\0").text(path)


class Window:
    """Bytes of a file from a position on, read as needed."""

    def __init__(self, file, size: int, start: int):
        self.file, self.size, self.start, self.data = file, size, start, b""

    def more(self) -> bool:
        at = self.start + len(self.data)
        if at >= self.size:
            return False
        self.file.seek(at)
        self.data += self.file.read(min(CHUNK, self.size - at))
        return True

    def drop(self, n: int) -> None:
        self.data, self.start = self.data[n:], self.start + n


def records_in_range(file, size: int, start: int, end: int) -> Iterator[bytes]:
    """The decoded records whose gzip member starts in [start, end)."""
    window = Window(file, size, start)
    while window.start < end:
        at = window.data.find(MAGIC)
        if at < 0:
            window.drop(max(0, len(window.data) - len(MAGIC) + 1))
            if not window.more():
                return
            continue
        window.drop(at)
        if window.start >= end:
            return
        found = decoded(window)
        if found is None:
            window.drop(1)
        else:
            record, used = found
            window.drop(used)
            if record:
                yield record


def decoded(window: Window) -> tuple[bytes, int] | None:
    """The member at the window's start and its length; None if no record starts there."""
    reader, parts, fed, checked = zlib.decompressobj(31), [], 0, False
    try:
        while not reader.eof:
            if fed == len(window.data) and not window.more():
                return None
            parts.append(reader.decompress(window.data[fed:]))
            fed = len(window.data)
            if not checked and sum(map(len, parts)) >= 5:
                if not b"".join(parts).startswith(b"WARC/"):
                    return None
                checked = True
    except zlib.error:
        return None
    return b"".join(parts), fed - len(reader.unused_data)


def parsed(record: bytes) -> tuple:
    """The columns of RECORDS."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(m[1]) if (m := re.match(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    url = fields.get("WARC-Target-URI")
    url = None if url is None else re.sub(r"%([012][0-9A-F])", lambda m: chr(int(m[1], 16)), url)
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    return page("WARC-Record-ID"), url, kind, page("WARC-Refers-To"), length, digest, payload if kind == "response" else None


def read_archives(spark: SparkSession, path: str, range_bytes: int = 32 << 20) -> DataFrame:
    """The records of all archives in a folder, each file dealt out in ranges of bytes.

    One row per record: page_id, url, record_type, refers_to, the full payload's length and
    digest, and the payload of responses (null for revisits).  Files may lie on any file system
    that pyarrow opens by its address.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))
    ranges = files.select("path", "length", F.explode(starts).alias("start"))
    ranges = ranges.repartition(max(1, ranges.count()))  # one task for each range

    def work(batches):
        for batch in batches:
            for name, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                system, inner = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", name))
                held, rows = 0, []
                with system.open_input_file(inner) as file:
                    for record in records_in_range(file, size, start, start + range_bytes):
                        rows.append(parsed(record))
                        held += len(record)
                        if held > 8 * CHUNK:
                            yield as_batch(rows)
                            held, rows = 0, []
                if rows:
                    yield as_batch(rows)

    return ranges.mapInArrow(work, RECORDS)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in RECORDS.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(list(c), kinds[t]) for c, t in zip(zip(*rows), types)], names=names)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"

"""Web archives: a writer that stores equal payloads once, and a splittable reader.

Every record is a gzip member of its own. Reading tasks take byte ranges of the
files: each looks for the first bytes of a member in its range, checks that a
WARC header unpacks there, and owns every record that starts inside, also where
it ends in the next range.
"""

from __future__ import annotations

import base64
import gzip
import re
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.session import checkpointed, scratch_folder

c = F.col

# Bytes of a file that one reading task searches, and that it unpacks at a time.
SPLIT, BLOCK = 32 << 20, 1 << 16
MEMBER = b"\x1f\x8b\x08"
RECORD_SCHEMA = ("record_id string, page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
                 "refers_to long, payload binary")


def record_id(page_id: int | None) -> str:
    """Record id of a page: its number as a UUID, all ones for a page without a number."""
    return f"<urn:uuid:{uuid.UUID(int=(1 << 128) - 1 if page_id is None else page_id % (1 << 64))}>"


def page_of(record: str | None) -> int | None:
    """Page number of a record id that ``record_id`` made."""
    number = uuid.UUID(record.strip("<>").removeprefix("urn:uuid:")).int if record else 1 << 64
    if number >> 64:
        return None
    return number - (1 << 64) if number >> 63 else number


def write_record(page_id: int, url: str | None, html: str | None, first_page: int) -> bytes:
    """One gzip member with a page's record; a payload stored with ``first_page`` is only referred to."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if page_id != first_page else http + payload
    head = {"WARC-Type": "response" if page_id == first_page else "revisit", "WARC-Record-ID": record_id(page_id),
            "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": None if url is None else re.sub(r"[\r\n]", "", url),
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(sha1(payload).digest()).decode(),
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    if page_id != first_page:
        head |= {"WARC-Refers-To": record_id(first_page), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n", compresslevel=6, mtime=0)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) below a shared ``folder``.

    Of rows with equal payloads, a NULL page being empty, the one with the
    smallest ``page_id`` keeps it. Returns ``path`` and ``size`` of the files. A
    task that is run again writes under a new name; only the names that come
    back count, so a lost executor leaves no record twice.
    """
    pages = pages.select("page_id", "url", "html")
    digests = pages.select("page_id", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first_page"))
    copies = digests.join(first, "digest").where(c("page_id") != c("first_page")).select("page_id", "first_page").distinct()
    rows = pages.join(copies, "page_id", "left").select("page_id", "url", "html", F.coalesce("first_page", "page_id").alias("first_page"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else FileSystem.from_uri(f"file://{folder}")
        files.create_dir(top, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        size = 0
        with files.open_output_stream(f"{top}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(x.to_pylist() for x in batch.columns)):
                    size += out.write(write_record(*row))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size]})

    return checkpointed(rows.mapInArrow(write, "path string, size long").where(c("size") > 0))


def read_archives(archives: DataFrame, split: int = SPLIT) -> DataFrame:
    """Records of gzipped archives (``path``, ``size``), each file read by as many tasks as it has ranges of ``split`` bytes.

    Returns ids, url, type, digest and payload of each record; a revisit has the
    payload's length and digest but a NULL payload. Bytes that look like a
    member but hold no WARC header are passed over.
    """
    ranges = archives.select("path", "size", F.explode(F.sequence(F.lit(0), c("size") - 1, F.lit(split))).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(x.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[x.split()[1]])
                            for x in RECORD_SCHEMA.split(", ")])
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                files, name = FileSystem.from_uri(path if ":" in path.split("/")[0] else f"file://{path}")
                rows, held = [], 0
                with files.open_input_file(name) as source:
                    for record in records_from(source, start, start + split):
                        rows.append(record)
                        held += len(record["payload"] or b"") + 500
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    parts = archives.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return ranges.repartition(int(parts), "path", "start").mapInArrow(read, RECORD_SCHEMA)


def records_from(source: pa.NativeFile, start: int, end: int) -> Iterator[dict]:
    """Records whose member starts at ``start`` or later and before ``end``."""
    at = start
    while (at := _next_member(source, at, end)) is not None:
        unpacked = _unpack(source, at)
        if unpacked is None:
            at += 1
        else:
            data, at = unpacked
            yield _parse(data)


def _next_member(source: pa.NativeFile, at: int, end: int) -> int | None:
    """Place of the next bytes that look like a member's start, or None if there is none before ``end``."""
    while at < end:
        source.seek(at)
        block = source.read(BLOCK)
        found = block.find(MEMBER)
        if found >= 0:
            return at + found if at + found < end else None
        if len(block) < BLOCK:
            return None
        at += len(block) - len(MEMBER) + 1
    return None


def _unpack(source: pa.NativeFile, at: int) -> tuple[bytes, int] | None:
    """Content and end of the member at ``at``; None if it does not unpack to a WARC record."""
    source.seek(at)
    member, parts, seen = zlib.decompressobj(wbits=31), [], 0
    try:
        while not member.eof:
            block = source.read(BLOCK)
            if not block:
                return None
            parts.append(member.decompress(block))
            at += len(block)
            if not seen and (seen := len(parts[0])) and not parts[0].startswith(b"WARC/"[:seen]):
                return None
    except zlib.error:
        return None
    return b"".join(parts), at - len(member.unused_data)


def _parse(data: bytes) -> dict:
    """Fields of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, _, v in (x.partition(": ") for x in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    stated = re.search(rb"\r\ncontent-length: *(\d+)", http, re.I)
    revisit = fields["warc-type"] == "revisit"
    return {"record_id": fields["warc-record-id"], "page_id": page_of(fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
            "record_type": fields["warc-type"], "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
            "payload_bytes": int(stated[1]) if revisit and stated else len(payload), "refers_to": page_of(fields.get("warc-refers-to")),
            "payload": None if revisit else payload}


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all web pages and report what the archives hold."""
    archives = write_archives(spark.read.parquet(f"{root}/pages.parquet"), scratch_folder(spark, "archives"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

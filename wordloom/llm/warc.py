"""Write web pages to WARC archives and read them back record by record.

Every record is a gzip member of its own.  The reader walks an archive once, from front
to back: it inflates a piece at a time, frames the block by its Content-Length and checks
both digests while the bytes pass, so its memory does not depend on the archive's size.
"""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.session import materialize, work_folder

LEAST_REVISITED = 100  # bytes; shorter payloads are always stored
SEGMENT_BYTES = 256_000_000
READ_BYTES = 1 << 18
BROADCAST_DIGESTS = 200_000  # about 20 MB
IDENTIFIER = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "path string, page_id long, record_type string, refers_to long, target_uri string, payload_bytes long, payload_digest string"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None) -> bytes:
    """A gzip member with a response record, or a revisit of `original` without the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if original is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: <{IDENTIFIER}{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        f"Content-Length: {len(block)}",
    ]
    if original is not None:
        head += [f"WARC-Refers-To: <{IDENTIFIER}{original}>", f"WARC-Profile: {PROFILE}"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    whole = "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return packer.compress(whole) + packer.flush()


@dataclass
class Record:
    """The headers of a record and what its reader found in the block."""

    headers: dict[str, str]
    payload_bytes: int
    payload_digest: str


def _inflated(stream: BinaryIO) -> Iterator[bytes | None]:
    """Pieces of each gzip member, with None after its end."""
    left = b""
    while left or (left := stream.read(READ_BYTES)):
        member = zlib.decompressobj(31)
        while not member.eof:
            if not left and not (left := stream.read(READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            yield member.decompress(left, READ_BYTES)
            left = member.unused_data if member.eof else member.unconsumed_tail
        yield None


def _headers(raw: bytes) -> dict[str, str]:
    lines = raw.decode().split("\r\n")
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def read_records(stream: BinaryIO, payload: Callable[[bytes], None] | None = None) -> Iterator[Record]:
    """Read and verify all records of an archive; `payload` receives the payload bytes as they pass."""
    pieces = _inflated(stream)
    for piece in pieces:
        head = piece or b""
        while b"\r\n\r\n" not in head:
            if (piece := next(pieces)) is None:
                raise ValueError("a record without a complete header")
            head += piece
        raw, _, rest = head.partition(b"\r\n\r\n")
        headers = _headers(raw)
        length = int(headers["content-length"])
        block, body, http, seen, size = hashlib.sha256(), hashlib.sha256(), b"", 0, 0
        in_body = False
        while True:
            part = rest[: length - seen]
            tail = rest[len(part) :]
            seen += len(part)
            block.update(part)
            if not in_body:
                http += part
                if b"\r\n\r\n" in http:
                    http, _, part = http.partition(b"\r\n\r\n")
                    in_body = True
            if in_body:
                body.update(part)
                size += len(part)
                if payload:
                    payload(part)
            if (piece := next(pieces)) is None:
                break
            rest = tail + piece if seen == length else piece
        if seen != length or tail != b"\r\n\r\n":
            raise ValueError(f"{headers['warc-record-id']}: the block does not fill its Content-Length")
        digest = headers["warc-payload-digest"].removeprefix("sha256:")
        stored = headers["warc-type"] != "revisit"
        if headers["warc-block-digest"] != f"sha256:{block.hexdigest()}" or (stored and digest != body.hexdigest()):
            raise ValueError(f"{headers['warc-record-id']}: the content does not match its digest")
        yield Record(headers, size if stored else int(_headers(http)["content-length"]), digest)


def _number(identifier: str | None) -> int | None:
    digits = (identifier or "").strip("<>").removeprefix(IDENTIFIER)
    return int(digits) if digits else None


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record for each row of `pages` (`page_id`, `url`, `html`) below `folder`.

    Of pages with equal payloads of at least 100 bytes the one with the least id is
    stored and the others revisit it.  A null html is an empty payload; a row without an
    id is stored in full.  Returns the `path` of each archive.  A task that runs again
    writes archives of new names, and only those of the successful run are listed.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    repeated = (
        pages.where(f"octet_length(payload) >= {LEAST_REVISITED} and page_id is not null")
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    repeated = materialize(repeated, "repeated-payloads")
    side = F.broadcast(repeated) if repeated.count() <= BROADCAST_DIGESTS else repeated
    original = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    pages = pages.join(side, "digest", "left").select("page_id", "url", "payload", "digest", original.alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        out, paths = None, []
        for batch in batches:
            for row in range(batch.num_rows):
                if out is None:
                    paths.append(f"{root}/{uuid.uuid4().hex}.warc.gz")
                    out = system.open_output_stream(paths[-1], compression=None)
                out.write(record(*(column[row].as_py() for column in batch.columns)))
                if out.tell() >= SEGMENT_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["path"])

    return materialize(pages.mapInArrow(write, "path string"), "archive-list")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read the archives listed in `path`, each from front to back in one task; see `RECORDS`."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with system.open_input_stream(path, compression=None) as stream:
                    for found in read_records(stream):
                        of = found.headers.get
                        rows.append((path, _number(of("warc-record-id")), of("warc-type"), _number(of("warc-refers-to")), of("warc-target-uri"), found.payload_bytes, found.payload_digest))
                        if len(rows) == 5000:
                            yield _batch(rows)
                            rows = []
                yield _batch(rows)

    files = max(archives.count(), 1)
    return archives.repartition(files).mapInArrow(read, RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()]
    names = [field.split()[0] for field in RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared work folder and report every record read back."""
    pages = spark.read.parquet(os.path.join(folder, "pages.parquet"))
    target = work_folder(spark, "archives")
    records = read_archives(write_archives(pages, target), target)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri")

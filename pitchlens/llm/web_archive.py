"""WARC records in ZIP packages on shared storage: written by tasks, read back by byte range.

A package is a ZIP file with two stored (uncompressed) members: `archive/data.warc.gz`, one gzip
member per record, and `indexes/index.jsonl` with each record's place in it. The reader finds the
members through the ZIP's central directory, ZIP64 fields included, and reads records straight
from the package by offset. Nothing is extracted.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.llm.storage import read_table, shared_folder, staged

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
REVISIT_BYTES = 1000
#: Up to so many repeated payloads are broadcast as (digest, page_id), about 60 bytes each.
BROADCAST_DIGESTS = 500_000
#: Beyond that, pages with one digest are dealt to so many tasks.
DIGEST_PARTS = 32
PACKAGE_BYTES = 64 << 20
READ_BYTES = 4 << 20


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder. Spark's names for S3 storage work too; access keys come from the environment."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def record_id(page_id: int | None, digest: str) -> str:
    """The record id of a page with this payload, by which revisits refer to it."""
    return f"<urn:uuid:{uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One record. A revisit has the HTTP header of the full payload, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = (url or "urn:page:unknown").encode("ascii", "backslashreplace").decode().replace("\r", "%0D").replace("\n", "%0A")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id, digest)}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if page_id is not None:
        head.append(f"X-Page-ID: {page_id}")
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {record_id(refers_to, digest)}",
                 f"X-Refers-To-Page-ID: {refers_to}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header and payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, _fields(http), payload


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def package_writer(folder: str) -> Callable:
    """Writes records of pages (page_id, url, body, digest, refers_to, revisit) into packages under `folder`.

    Every attempt at a task writes files of its own names. Only those of the attempt that succeeds
    are in the returned list, so lost executors and repeated tasks do no harm.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        pages = (row for batch in batches for row in _page_rows(batch))
        page = next(pages, None)
        while page is not None:
            path, index, at = f"{root}/{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while page is not None and at < PACKAGE_BYTES:
                        packer = zlib.compressobj(1, wbits=31)
                        packed = packer.compress(warc_record(*page)) + packer.flush()
                        archive.write(packed)
                        index.append(json.dumps({"offset": at, "length": len(packed)}))
                        at += len(packed)
                        page = next(pages, None)
                package.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [len(index)]})

    return write


def _page_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    for page_id, url, body, digest, refers_to, revisit in zip(*batch.columns):
        yield page_id.as_py(), url.as_py(), body.as_py(), digest.as_py(), refers_to.as_py(), revisit.as_py()


class ZipPackage:
    """Places of the stored members of a ZIP file, from its central directory."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source, size = source, source.size()
        tail_at = max(0, size - 65_557 - 20)
        tail = self.read(tail_at, size - tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("not a ZIP file: it has no end of central directory")
        entries, length, start = struct.unpack_from("<HII", tail, end + 10)
        if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
            (record,) = struct.unpack_from("<Q", tail, end - 12)
            entries, length, start = struct.unpack("<QQQ", self.read(record + 32, 24))
        self.members: dict[str, tuple[int, int]] = {}
        directory, at = self.read(start, length), 0
        for _ in range(entries):
            method, = struct.unpack_from("<H", directory, at + 10)
            packed, full = struct.unpack_from("<II", directory, at + 20)
            name_length, extra_length, comment_length = struct.unpack_from("<HHH", directory, at + 28)
            header, = struct.unpack_from("<I", directory, at + 42)
            name = directory[at + 46:at + 46 + name_length].decode()
            extra = directory[at + 46 + name_length:at + 46 + name_length + extra_length]
            if method == 0:
                self.members[name] = self._wide(extra, full, packed, header)[1:]
            at += 46 + name_length + extra_length + comment_length

    @staticmethod
    def _wide(extra: bytes, *values: int) -> list[int]:
        """Full size, packed size and header offset, with 64-bit values where the short fields are full."""
        at, wide = 0, []
        while at + 4 <= len(extra):
            kind, length = struct.unpack_from("<HH", extra, at)
            if kind == 1:
                wide = list(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            at += 4 + length
        return [wide.pop(0) if v == 0xFFFFFFFF and wide else v for v in values]

    def read(self, at: int, length: int) -> bytes:
        self.source.seek(at)
        return self.source.read(length)

    def member(self, name: str) -> tuple[int, int]:
        """First byte and length of a stored member's data."""
        length, header = self.members[name]
        name_length, extra_length = struct.unpack("<HH", self.read(header + 26, 4))
        return header + 30 + name_length + extra_length, length

    def records(self) -> Iterator[bytes]:
        """The records that the index lists; neighbours share a read of about READ_BYTES."""
        first, _ = self.member(ARCHIVE)
        places = [json.loads(line) for line in self.read(*self.member(INDEX)).splitlines()]
        at = 0
        while at < len(places):
            start, end = places[at]["offset"], at + 1
            while end < len(places) and places[end]["offset"] + places[end]["length"] - start <= READ_BYTES:
                end += 1
            data = self.read(first + start, places[end - 1]["offset"] + places[end - 1]["length"] - start)
            for p in places[at:end]:
                yield zlib.decompress(data[p["offset"] - start:p["offset"] - start + p["length"]], wbits=31)
            at = end


RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def package_reader(folder: str, payloads: bool) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_file(path) as source:
                    rows, size = [], 0
                    for record in ZipPackage(source).records():
                        warc, http, payload = parse_record(record)
                        revisit, page = warc["WARC-Type"] == "revisit", warc.get("X-Page-ID")
                        rows.append((page and int(page), int(http["Content-Length"]) if revisit else len(payload),
                                     warc["WARC-Payload-Digest"][5:] if revisit else hashlib.sha1(payload).hexdigest(), warc["WARC-Type"],
                                     int(warc["X-Refers-To-Page-ID"]) if revisit else None, warc["WARC-Target-URI"], payload if payloads else None))
                        size += len(payload) * payloads + 200
                        if size > READ_BYTES:
                            yield _records(rows)
                            rows, size = [], 0
                    if rows:
                        yield _records(rows)

    return read


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[f.split()[0] for f in RECORD.split(", ")])


def join_originals(pages: DataFrame, originals: DataFrame) -> DataFrame:
    """`pages` with the original of their digest, if any. No task gets all pages of a digest."""
    if originals.count() <= BROADCAST_DIGESTS:
        return pages.join(F.broadcast(originals), "digest", "left")
    parts = originals.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(DIGEST_PARTS - 1))))
    return pages.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(DIGEST_PARTS)).cast("int")).join(parts, ["digest", "part"], "left")


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write `pages` (page_id, url, html) as packages in `folder`; returns (path, records) of each.

    Null html is an empty payload. Of equal payloads of at least REVISIT_BYTES bytes, the one with
    the largest page_id is a response and the others revisit it. Smaller payloads and those
    without a page_id among their copies are responses, and so are repeated rows of that largest id.
    An empty table gives no package.
    """
    store, root = open_store(folder)
    store.create_dir(root, recursive=True)
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", body.alias("body")).withColumn("digest", F.sha1("body"))
    large = F.octet_length("body") >= REVISIT_BYTES
    originals = staged(pages.where(large).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
                       .where("copies > 1 and original is not null").select("digest", "original"), "originals")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    rows = join_originals(pages, originals).select(
        "page_id", "url", "body", "digest", F.when(revisit, F.col("original")).alias("refers_to"), revisit.alias("revisit"))
    return staged(rows.mapInArrow(package_writer(folder), "path string, records long"), "packages")


def read_packages(packages: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the listed packages (path), with their payloads if asked for."""
    spread = packages.repartition(max(1, packages.count()))
    return spread.select("path").mapInArrow(package_reader(folder, payloads), RECORD)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every row of `pages`, read the archives back and describe each record."""
    folder = shared_folder(spark, "archives")
    packages = write_packages(read_table(spark, tables_dir, "pages"), folder)
    return read_packages(packages, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

"""Web archives (WARC) in seekable Zstandard bundles.

Records are grouped into independent Zstandard frames of about a megabyte.  A
bundle is a file of such frames, closed by a seek table: a skippable frame that
lists the packed and plain size of every frame, so that ordinary Zstandard
tools read the bundle too.  An index table maps the identifier of each record
to its bundle, its frame and its offset within the frame; one record is read
by unpacking one frame.

Pages with equal payloads are stored once: the others become revisit records
that refer to it.

An archive is a folder with ``index`` (Parquet) and ``bundles``.  Tasks write
their own bundles under fresh names, and the index names only those of tasks
that succeeded, so a task that is lost and run again leaves no wrong records.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The seekable format: magic numbers of the skippable frame and of the table's footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FOOTER = "<IBI"  # number of frames, flags, magic number

IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, bundle string, frame int, offset long, length long"
RECORD = "page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, payload binary"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a folder that Spark names, local or remote."""
    return fs.FileSystem.from_uri(path)


class BundleWriter:
    """Writes records to one bundle; holds one frame at a time."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int):
        self.stream, self.frame_bytes = stream, frame_bytes
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.waiting: list[bytes] = []
        self.offset = self.written = 0
        self.sizes: list[tuple[int, int]] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Store a record and return its frame and its offset there."""
        place = len(self.sizes), self.offset
        self.waiting.append(record)
        self.offset += len(record)
        if self.offset >= self.frame_bytes:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        packed = self.packer.compress(b"".join(self.waiting))
        self.stream.write(packed)
        self.sizes.append((len(packed), self.offset))
        self.written += len(packed)
        self.waiting, self.offset = [], 0

    def close(self) -> None:
        if self.waiting:
            self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        table += struct.pack(FOOTER, len(self.sizes), 0, SEEKABLE)
        self.stream.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.stream.close()


def read_seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Where each frame of a bundle starts, and its packed size."""
    end = file.size() - struct.calcsize(FOOTER)
    frames, _, magic = struct.unpack(FOOTER, file.read_at(struct.calcsize(FOOTER), end))
    if magic != SEEKABLE:
        raise ValueError("a bundle has no seek table")
    table = file.read_at(8 * frames, end - 8 * frames)
    found, start = [], 0
    for packed, _ in struct.iter_unpack("<II", table):
        found.append((start, packed))
        start += packed
    return found


def record_bytes(page_id: int, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the response's headers alone."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    kind, more = "response", ""
    if refers_to is not None:
        kind, more = "revisit", f"WARC-Refers-To: <urn:page:{refers_to}>\r\nWARC-Profile: {IDENTICAL}\r\n"
    else:
        block += payload or b""
    if url is not None:  # control characters and spaces would break the header
        more += f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda c: quote(c[0]), url)}\r\n"
    head = (
        f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{page_id}>\r\nWARC-Date: {date}\r\n{more}"
        f"WARC-Payload-Digest: sha1:{digest}\r\nContent-Type: application/http; msgtype=response\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return head.encode() + block + b"\r\n\r\n"


def _headers(data: bytes) -> dict[str, str]:
    lines = data.decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines)


def parse_record(data: bytes, offset: int) -> tuple[tuple, int]:
    """The record at an offset of a frame as a row of ``RECORD``, and where the next one starts."""
    body = data.index(b"\r\n\r\n", offset) + 4
    head = _headers(data[offset : body - 4])
    end = body + int(head["Content-Length"])
    start = data.index(b"\r\n\r\n", body) + 4
    size = int(_headers(data[body : start - 4])["Content-Length"])
    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
    page, refers_to = (
        int(head[name][len("<urn:page:") : -1]) if name in head else None for name in ("WARC-Record-ID", "WARC-Refers-To")
    )
    payload = None
    if head["WARC-Type"] == "response":
        payload = data[start:end]
        if len(payload) != size or payload_digest(payload) != digest:
            raise ValueError(f"the payload of page {page} is damaged")
    return (page, head["WARC-Type"], refers_to, head.get("WARC-Target-URI"), size, digest, payload), end + 4


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def with_first_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``refers_to``: the largest page_id with the same html, where that is another page.

    Copies are counted before any page is moved.  Spark splits the rows of a
    large group of copies over several tasks of the join.
    """
    keyed = pages.withColumn("same", F.unhex(F.sha2("html", 256)))
    copies = (
        keyed.where(F.octet_length("html") >= least_bytes)
        .groupBy("same").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    )
    return keyed.join(copies, "same", "left").select(
        "page_id", "url", "html", F.when(F.col("kept") != F.col("page_id"), F.col("kept")).alias("refers_to")
    )


def write_archive(
    pages: DataFrame, path: str, least_bytes: int = 0, frame_bytes: int = 1 << 20, bundle_bytes: int = 1 << 28
) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to a new archive at ``path``.

    The payload is the html in UTF-8; null counts as empty.  Of pages with
    equal payloads of ``least_bytes`` or more, the one with the largest page_id
    is the response and the others are revisits.  Repeated rows each get a
    record; those of the largest page_id are all responses.  Rows without a
    page_id can't be named in an archive and are left out.  An empty table
    gives an archive without records.  A page of any length is one record, in
    a frame of its own if it is longer than ``frame_bytes``.
    """
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    ).where("page_id is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
        store, root = open_folder(path)
        store.create_dir(f"{root}/bundles", recursive=True)
        bundle = None
        for batch in batches:
            places = []
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to")), strict=True):
                page_id, url, _, refers_to = (x.as_py() if i != 2 else None for i, x in enumerate(row))
                payload = row[2].as_buffer().to_pybytes()
                record = record_bytes(page_id, url, payload, len(payload), payload_digest(payload), refers_to, date)
                if bundle is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    bundle = BundleWriter(store.open_output_stream(f"{root}/bundles/{name}", compression=None), frame_bytes)
                places.append((page_id, name, *bundle.add(record), len(record)))
                if bundle.written >= bundle_bytes:
                    bundle.close()
                    bundle = None
            if places:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*places, strict=True), kinds, strict=True)],
                    ["page_id", "bundle", "frame", "offset", "length"],
                )
        if bundle is not None:
            bundle.close()

    with_first_copies(rows, least_bytes).mapInArrow(run, INDEX).write.parquet(f"{path}/index")


def _batches(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    names = [part.split()[0] for part in RECORD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read every record of an archive by the seek tables of its bundles, frame by frame.

    Returns page_id, record_type, refers_to (page_id of the response that a
    revisit repeats), url (control characters and spaces percent-encoded),
    payload_bytes and payload_digest (base32 SHA-1), both of the full payload,
    and payload (null for revisits).  A payload that doesn't match its digest
    is an error.
    """

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(path)
        for batch in batches:
            for name in batch.column("bundle").to_pylist():
                with store.open_input_file(f"{root}/bundles/{name}") as file:
                    starts, sizes = zip(*read_seek_table(file), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(starts)), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())],
                    ["bundle", "start", "size"],
                )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(path)
        reader = zstandard.ZstdDecompressor()
        for batch in batches:
            for name, start, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_input_file(f"{root}/bundles/{name}") as file:
                    frame = reader.decompress(file.read_at(size, start))
                found, at = [], 0
                while at < len(frame):
                    row, at = parse_record(frame, at)
                    found.append(row)
                yield _batches(found)

    bundles = spark.read.parquet(f"{path}/index").select("bundle").distinct()
    return (
        bundles.mapInArrow(frames, "bundle string, start long, size long")
        .repartition("bundle", "start")
        .mapInArrow(records, RECORD)
    )


def find_records(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """The records of the pages in ``wanted`` (page_id), with the columns of ``read_archive``.

    Only frames that hold a wanted record are read, each once.  Pages that are
    not in the archive give no row.
    """

    def records(table: pa.Table) -> pa.Table:
        store, root = open_folder(path)
        first = table.slice(0, 1).to_pylist()[0]
        with store.open_input_file(f"{root}/bundles/{first['bundle']}") as file:
            start, size = read_seek_table(file)[first["frame"]]
            frame = zstandard.ZstdDecompressor().decompress(file.read_at(size, start))
        return pa.Table.from_batches([_batches([parse_record(frame, at)[0] for at in table.column("offset").to_pylist()])])

    index = spark.read.parquet(f"{path}/index")
    places = index.join(wanted.select(F.col("page_id").cast("long").alias("page_id")).distinct(), "page_id", "left_semi")
    return places.groupBy("bundle", "frame").applyInArrow(records, RECORD)

"""Web archives as seekable Zstandard bundles.

WARC records are grouped into independent Zstandard frames, and a bundle ends with a
seek table that lists its frames, so standard tools read it from front to back and
a reader can jump to any frame. An index maps each record to its bundle, frame and
place in the frame. A payload that another record holds already is written as a
revisit that refers to it.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Uncompressed size from which a frame is closed, and compressed size from which a bundle is.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 29
#: Smallest payload for which a repeat is written as a revisit.
REVISIT_BYTES = 1000
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "record string, bundle string, frame long, frame_offset long, offset long, length long"
RECORD = "record string, type string, uri string, digest string, refers_to string, payload_bytes long, payload binary"


def _record(name: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}"]
    if uri:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in uri))
    if refers_to:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <{refers_to}>"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """Writes records into frames of one bundle and keeps where each went."""

    def __init__(self, files: fs.FileSystem, path: str, name: str):
        self.file, self.name = files.open_output_stream(path, compression=None), name
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.open: list[bytes] = []
        self.size = self.at = 0
        self.index: list[tuple] = []

    def add(self, record: str, data: bytes) -> None:
        self.index.append((record, self.name, len(self.frames), self.at, self.size, len(data)))
        self.open.append(data)
        self.size += len(data)
        if self.size >= FRAME_BYTES:
            self._close_frame()

    def _close_frame(self) -> None:
        if self.open:
            frame = self.compressor.compress(b"".join(self.open))
            self.file.write(frame)
            self.frames.append((len(frame), self.size))
            self.at += len(frame)
            self.open, self.size = [], 0

    def close(self) -> None:
        self._close_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.file.close()


def seek_table(file: pa.NativeFile) -> list[tuple[int, int, int]]:
    """(place, compressed size, uncompressed size) of every frame, from the end of a bundle."""
    size = file.size()
    count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != _SEEKABLE:
        raise ValueError("not a seekable bundle")
    frames, at = [], 0
    for packed, whole in struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count)):
        frames.append((at, packed, whole))
        at += packed
    return frames


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of one frame, as rows of ``RECORD``; a revisit has no payload of its own."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        body = end + 4
        at = body + int(head["Content-Length"])
        payload = data.index(b"\r\n\r\n", body) + 4
        size = int(data[body:payload].rsplit(b"Content-Length: ", 1)[1])
        response = head["WARC-Type"] == "response"
        refers_to = head.get("WARC-Refers-To", "").strip("<>") or None
        yield head["WARC-Record-ID"].strip("<>"), head["WARC-Type"], head.get("WARC-Target-URI"), head["WARC-Payload-Digest"].removeprefix("sha1:"), refers_to, size, data[payload:at] if response else None
        at += 4


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [x.split() for x in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[kind]) for i, (_, kind) in enumerate(fields)], [name for name, _ in fields])


def write_bundles(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records`` into bundles under ``folder`` when the returned index is stored.

    ``records`` has ``record`` (its identifier, a URI), ``uri``, ``payload`` (binary),
    ``digest`` (SHA-1 in hex) and ``refers_to`` (null unless the payload is held by that
    record). ``folder`` is a path or URI that all executors can write to. The index has
    one row per record: its bundle, the frame's number and place, and the record's place
    and length in the frame. Each attempt of a task writes files of its own, so only
    bundles named in the stored index count. No records give no bundles.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        writer = None
        for batch in batches:
            for i in range(batch.num_rows):
                record, uri, payload, digest, refers_to = (batch.column(c)[i].as_py() for c in range(5))
                if writer is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    writer = BundleWriter(files, f"{root}/{name}", name)
                writer.add(record, _record(record, uri, payload, digest, refers_to, date))
                if writer.at >= BUNDLE_BYTES:
                    writer.close()
                    yield _batch(writer.index, INDEX)
                    writer = None
        if writer:
            writer.close()
            yield _batch(writer.index, INDEX)

    return records.select("record", "uri", "payload", "digest", "refers_to").mapInArrow(write, INDEX)


def read_bundles(index: DataFrame, folder: str) -> DataFrame:
    """All records of the bundles that ``index`` names, read frame by frame through the seek tables."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("bundle").to_pylist():
                with files.open_input_file(f"{root}/{name}") as file:
                    for at, packed, whole in seek_table(file):
                        yield _batch(list(parse_records(zstandard.ZstdDecompressor().decompress(file.read_at(packed, at), whole))), RECORD)

    return index.select("bundle").distinct().mapInArrow(read, RECORD)


def find_records(index: DataFrame, folder: str, wanted: DataFrame) -> DataFrame:
    """The records whose identifiers ``wanted`` (column ``record``) lists; only their frames are read."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_file(f"{root}/{row['bundle']}") as file:
                    at, packed, whole = seek_table(file)[row["frame"]]
                    data = zstandard.ZstdDecompressor().decompress(file.read_at(packed, at), whole)
                yield _batch(list(parse_records(data[row["offset"] : row["offset"] + row["length"]])), RECORD)

    return index.join(wanted.select("record").distinct(), "record", "left_semi").select("bundle", "frame", "offset", "length").mapInArrow(read, RECORD)


def archive_records(pages: DataFrame, id: str = "page_id", text: str = "html", uri: str = "url") -> DataFrame:
    """The records of a table of pages, for ``write_bundles``.

    Of payloads that are equal and have at least ``REVISIT_BYTES`` bytes, the page with
    the largest id holds the payload and the others refer to it. A null text is an empty
    payload. Rows that repeat the holder's id hold the payload too. A row without an id
    gets a random identifier and refers to a page with an id if there is one.
    """
    payload = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id).cast("long").alias("id"), F.col(uri).cast("string").alias("uri"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    large = F.length("payload") >= REVISIT_BYTES
    repeated = rows.where(large).groupBy("digest").agg(F.max("id").alias("holder"), F.count("*").alias("pages")).where(F.col("pages") > 1).select("digest", "holder")
    joined = rows.join(repeated, "digest", "left")
    name = lambda page: F.concat(F.lit("urn:page:"), page.cast("string"))
    refers_to = F.when(large & F.col("holder").isNotNull() & ~F.col("id").eqNullSafe(F.col("holder")), name(F.col("holder")))
    return joined.select(F.coalesce(name(F.col("id")), F.concat(F.lit("urn:uuid:"), F.uuid())).alias("record"), "uri", "payload", "digest", refers_to.alias("refers_to"))

"""Web archives as seekable Zstandard bundles.

A bundle is one ``.warc.zst`` file: its records are grouped into independent
Zstandard frames, and a skippable last frame, the seek table, lists the size
of each. Any Zstandard tool reads the whole file; a reader that wants one
record takes the seek table from the end, one frame, and the record's place in
it. Pages whose payload was stored before become revisit records.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.llm.common import staged

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
#: Records that one task reads, uncompressed.
TASK_BYTES = 32 << 20
LEAST_SHARED = 100
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "key bigint, bundle string, frame int, start int, length int"
RECORD = "key bigint, record_type string, url string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def _record(key: int | None, url: str | None, date: str, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if key is None else key}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {size}", f"Content-Length: {len(payload)}"]
    if url is not None:  # a line end in an address would end the header
        lines.append("WARC-Target-URI: " + url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*lines, "", ""]).encode() + payload + b"\r\n\r\n"


def _parsed(data: bytes) -> dict:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    def page(name: str) -> int | None:
        number = fields.get(name, "<urn:page:>")[len("<urn:page:"):-1]
        return int(number) if number else None

    url = fields.get("WARC-Target-URI")
    return {"key": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "url": url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
            "payload_bytes": int(fields["X-Payload-Length"]), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload": rest[:int(fields["Content-Length"])]}


class BundleWriter:
    """Writes one bundle; ``add`` returns a record's frame, start and length."""

    def __init__(self, sink) -> None:
        self.sink, self.frame, self.sizes, self.total = sink, bytearray(), [], 0
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, record: bytes) -> tuple[int, int, int]:
        if self.frame and len(self.frame) + len(record) > FRAME_BYTES:
            self._end_frame()
        at = len(self.frame)
        self.frame += record
        return len(self.sizes), at, len(record)

    def _end_frame(self) -> None:
        packed = self.packer.compress(bytes(self.frame))
        self.sink.write(packed)
        self.sizes.append((len(packed), len(self.frame)))
        self.total += len(packed)
        self.frame.clear()

    def close(self) -> None:
        if self.frame:
            self._end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        self.sink.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.sink.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, source) -> None:
        self.source = source
        size = source.size()
        frames, _, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError("the file has no seek table")
        table = source.read_at(8 * frames, size - 9 - 8 * frames)
        self.sizes, self.starts, at = list(struct.iter_unpack("<II", table)), [], 0
        for packed, _ in self.sizes:
            self.starts.append(at)
            at += packed

    def frame(self, number: int) -> bytes:
        packed, size = self.sizes[number]
        return zstandard.ZstdDecompressor().decompress(self.source.read_at(packed, self.starts[number]), max_output_size=size)


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The store and path of a folder that Spark names; Hadoop writes S3 as ``s3a`` or ``s3n``."""
    scheme, colon, rest = folder.partition("://")
    return fs.FileSystem.from_uri(("s3" if scheme in ("s3a", "s3n") else scheme) + colon + rest)


def with_revisits(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Pages as records: ``key, url, payload, payload_bytes, payload_digest, refers_to``.

    Of equal payloads of at least 100 bytes, the one with the smallest key is
    stored, and the others refer to it. A null page is an empty payload. Rows
    that repeat the smallest key are stored again.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"),
                        F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8").alias("payload"))
    rows = (rows.withColumn("payload_bytes", F.octet_length("payload").cast("bigint"))
            .withColumn("payload_digest", F.sha2("payload", 256)))
    stored = (rows.where(F.col("payload_bytes") >= LEAST_SHARED).groupBy("payload_digest")
              .agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    other = F.col("first").isNotNull() & ~F.col("key").eqNullSafe(F.col("first"))
    return rows.join(stored, "payload_digest", "left").withColumn("refers_to", F.when(other, F.col("first"))).drop("first")


def write_bundles(records: DataFrame, folder: str, date: dt.datetime | None = None) -> DataFrame:
    """Write the records of ``with_revisits`` as bundles under ``folder``.

    ``folder`` is a URI that all executors reach. Returns the index: ``key``,
    ``bundle`` (file), ``frame``, and the record's ``start`` and ``length`` in
    the frame. Each task writes files of its own with new names and reports
    them when they are complete, so a repeated task leaves none half-written
    in the index.
    """
    when = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    columns = ["key", "url", "payload", "payload_digest", "payload_bytes", "refers_to"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_system(folder)
        writer, name, index = None, "", []
        for batch in batches:
            for key, url, payload, digest, size, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if writer is None:
                    store.create_dir(base, recursive=True)
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    writer = BundleWriter(store.open_output_stream(f"{base}/{name}", compression=None))
                place = writer.add(_record(key, url, when, payload if refers_to is None else b"", digest, size, refers_to))
                index.append((key, name, *place))
                if writer.total >= BUNDLE_BYTES:
                    writer.close()
                    yield _rows(index)
                    writer, index = None, []
        if writer is not None:
            writer.close()
            yield _rows(index)

    return staged(records.select(*columns).mapInArrow(run, INDEX), "warc_index")


def _rows(index: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*index), kinds)], names=["key", "bundle", "frame", "start", "length"])


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, read from their bundles frame by frame.

    Returns ``RECORD``'s columns. A stored payload is checked against its
    digest; a damaged one stops the job.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_system(folder)
        opened, reader, at, data = None, None, None, b""
        for batch in batches:
            found, held = [], 0
            for bundle, frame, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if bundle != opened:
                    opened, reader, at = bundle, BundleReader(store.open_input_file(f"{base}/{bundle}")), None
                if frame != at:
                    at, data = frame, reader.frame(frame)
                record = _parsed(data[start:start + length])
                if record["record_type"] == "response" and hashlib.sha256(record["payload"]).hexdigest() != record["payload_digest"]:
                    raise ValueError(f"damaged record {record['key']} in {bundle}")
                found.append(record)
                held += length
                if held > 16 << 20:
                    yield _records(found)
                    found, held = [], 0
            if found:
                yield _records(found)

    # The index is small beside what it points to: tasks are measured by the latter.
    size = index.agg(F.sum(F.col("length").cast("bigint"))).first()[0] or 0
    ordered = index.repartition(1 + size // TASK_BYTES, "bundle", "frame").sortWithinPartitions("bundle", "frame", "start")
    return ordered.select("bundle", "frame", "start", "length").mapInArrow(run, RECORD)


def _records(found: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(found, pa.schema([
        ("key", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]))

"""Web archives (WARC 1.1, one gzip member for each record) as a Spark data source.

Writing: ``mark_revisits`` finds pages with equal payloads.  The one with the largest
page_id carries the payload, the others become revisit records that refer to it.

Reading: archives are cut into byte ranges, whatever records they hold.  A task looks
for the two-byte gzip mark and deflate flag from its range's first byte on.  The three
bytes can also stand inside compressed data, so a place counts as a record only if what
follows unpacks to a WARC header.  A task owns the records that start inside its range
and reads the last of them beyond the range's end.

    spark.dataSource.register(WarcSource)
    mark_revisits(pages).write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder)

The folder may lie on any file system that Arrow opens by its address.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.types import StructType

from tastegrid.operators.joins import has_at_most

SUFFIX = ".warc.gz"
GZIP_MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SPLIT_BYTES = 64 << 20
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 18
BATCH_BYTES = 4 << 20
BROADCAST_PAYLOADS = 200_000
SALTS = 16
PAGE_ID = "urn:page:"
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, "
                 "payload_digest string, payload binary")


class Record(NamedTuple):
    """One record: its type, WARC headers with lower-case names, and content block."""

    headers: dict[str, str]
    block: bytes


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header_lines(lines: dict[str, str | None]) -> bytes:
    """Header lines; missing values are left out, and control characters and spaces in addresses are percent-encoded."""
    safe = {name: re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", value) for name, value in lines.items() if value is not None}
    return "".join(f"{name}: {value}\r\n" for name, value in safe.items()).encode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One page as a gzip member: a response with its payload, or a revisit with the response's HTTP header alone."""
    revisit = refers_to is not None
    http = _header_lines({"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))})
    block = b"HTTP/1.1 200 OK\r\n" + http + b"\r\n" + (b"" if revisit else payload)
    head = _header_lines({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE_ID}{page_id}>" if page_id is not None else f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": f"<{PAGE_ID}{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    })
    return gzip.compress(b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def parse_record(data: bytes) -> Record:
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    headers = {name.strip().lower(): value.strip() for name, _, value in lines}
    return Record(headers, rest[:int(headers.get("content-length", len(rest)))])


def read_member(file: BinaryIO, start: int) -> tuple[bytes, int] | None:
    """The record whose gzip member starts at byte ``start`` and where it ends, or None if none starts there."""
    file.seek(start)
    unpack, parts, checked, read = zlib.decompressobj(31), [], False, 0
    while not unpack.eof:
        chunk = file.read(READ_BYTES)
        read += len(chunk)
        try:
            parts.append(unpack.decompress(chunk))
        except zlib.error as damage:
            if not checked:
                return None
            raise ValueError(f"damaged record at byte {start}") from damage
        if not checked and (unpack.eof or not chunk or sum(map(len, parts)) >= 5):
            if not b"".join(parts).startswith(b"WARC/"):
                return None
            checked = True
        if not chunk:
            raise ValueError(f"the record at byte {start} has no end")
    return b"".join(parts), start + read - len(unpack.unused_data)


def owned_records(file: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """The records that start in bytes [start, end) of an archive."""
    while start < end:
        file.seek(start)
        window = file.read(min(READ_BYTES, end - start) + len(GZIP_MAGIC) - 1)
        at = window.find(GZIP_MAGIC)
        if at < 0:
            start += max(1, len(window) - len(GZIP_MAGIC) + 1)
            continue
        found = read_member(file, start + at)
        if found is None:
            start += at + 1
        else:
            yield parse_record(found[0])
            start = found[1]


def record_fields(record: Record) -> dict:
    """A record's columns.  Size and digest are those of the whole payload, also where a revisit leaves it out."""
    headers, payload = record.headers, record.block
    size = None
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = record.block.partition(b"\r\n\r\n")
        size = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    revisit = headers.get("warc-type") == "revisit"
    stated = headers.get("warc-payload-digest", "").rpartition(":")[2].upper() or None
    return {
        "record_id": headers.get("warc-record-id", "").strip("<>") or None,
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
        "payload_bytes": (int(size[1]) if size else None) if revisit else len(payload),
        "payload_digest": stated if revisit else sha1_base32(payload),
        "payload": None if revisit else payload,
    }


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


@dataclass
class ByteRange(InputPartition):
    """A part of one archive."""

    path: str
    start: int
    end: int


@dataclass
class Archives(WriterCommitMessage):
    """The files that one task has finished, under their unfinished names."""

    names: list[str]


class WarcSource(DataSource):
    """Format ``warc``.  Options: ``path``; ``split_bytes``, size of a range; ``archive_bytes``, when a new file begins.

    A schema given to the reader may leave out columns, such as the payload.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema.names, int(self.options.get("split_bytes", SPLIT_BYTES)))

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; use mode('append')")
        return WarcWriter(self.options["path"], int(self.options.get("archive_bytes", ARCHIVE_BYTES)))


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str], split_bytes: int):
        self.path, self.columns, self.split_bytes = path, columns, split_bytes

    def partitions(self) -> list[ByteRange]:
        files, folder = _open_folder(self.path)
        found = files.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        return [ByteRange(f.path, at, min(at + self.split_bytes, f.size)) for f in sorted(found, key=lambda f: f.path)
                if f.base_name.endswith(SUFFIX) for at in range(0, f.size, self.split_bytes)]

    def read(self, partition: ByteRange) -> Iterator[pa.RecordBatch]:
        types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(name, types.get(name, pa.string())) for name in self.columns])
        rows, size = [], 0
        if partition is not None and partition.end:
            with _open_folder(self.path)[0].open_input_file(partition.path) as file:
                for record in owned_records(file, partition.start, partition.end):
                    fields = record_fields(record)
                    rows.append({name: fields[name] for name in self.columns})
                    size += 200 + ("payload" in self.columns) * len(record.block)
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


class WarcWriter(DataSourceArrowWriter):
    """Writes (page_id, url, payload, refers_to).

    A task writes under names of its own, which readers overlook, and the files of the tasks that
    count get their final names at the end.  A lost task's files so never mix with its repetition's.
    """

    def __init__(self, path: str, archive_bytes: int):
        self.path, self.archive_bytes = path, archive_bytes
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Archives:
        files, folder = _open_folder(self.path)
        files.create_dir(folder, recursive=True)
        names, file = [], None
        for batch in iterator:
            for row in range(batch.num_rows):
                if file is None:
                    names.append(f"{uuid.uuid4().hex}{SUFFIX}.part")
                    file = files.open_output_stream(f"{folder}/{names[-1]}", compression=None)
                page_id, url, payload, refers_to = (batch.column(name)[row].as_py() for name in ("page_id", "url", "payload", "refers_to"))
                file.write(record_bytes(page_id, url, payload, refers_to, self.date))
                if file.tell() >= self.archive_bytes:
                    file.close()
                    file = None
        if file is not None:
            file.close()
        return Archives(names)

    def commit(self, messages: list[Archives | None]) -> None:
        files, folder = _open_folder(self.path)
        for name in (name for message in messages if message for name in message.names):
            files.move(f"{folder}/{name}", f"{folder}/{name.removesuffix('.part')}")

    def abort(self, messages: list[Archives | None]) -> None:
        files, folder = _open_folder(self.path)
        for name in (name for message in messages if message for name in message.names):
            files.delete_file(f"{folder}/{name}")


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, url, payload, refers_to) of every page (page_id, url, html), ready to be written.

    Among equal payloads of at least ``min_bytes`` bytes the largest page_id is the response;
    ``refers_to`` names it on the others.  Payloads are the html in UTF-8; a null counts as empty.
    A row without a page_id refers to the response like all others, unless no page with
    its payload has an id; repeats of the response's own row are responses too.  Other columns are ignored.

    Only payloads that occur more than once are joined to the pages: broadcast if they are few,
    else spread over salted keys, so that a payload shared by a third of all pages fills no single task.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    long_enough = F.octet_length("payload") >= min_bytes
    keyed = pages.withColumn("key", F.when(long_enough, F.sha2("payload", 256)))
    shared = (keyed.where("key is not null").groupBy("key")
              .agg(F.count("*").alias("n"), F.max("page_id").alias("response")).where("n > 1").drop("n"))
    if has_at_most(shared, BROADCAST_PAYLOADS):
        joined = keyed.join(F.broadcast(shared), "key", "left")
    else:
        salted = shared.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = keyed.withColumn("salt", F.pmod(F.hash("page_id", "url"), F.lit(SALTS))).join(salted, ["key", "salt"], "left")
    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("response")), F.col("response"))
    return joined.select("page_id", "url", "payload", refers.alias("refers_to"))


def archived_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive the pages in ``folder`` and list, from the archives alone, what each record says.

    One row for each page: page_id, size and digest of its whole payload, record type, and for a
    revisit the page_id that it refers to.
    """
    spark = pages.sparkSession
    spark.dataSource.register(WarcSource)
    mark_revisits(pages).write.format("warc").mode("append").save(folder)
    listed = spark.read.format("warc").schema(
        "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string").load(folder)

    def page(column: str):
        return F.when(F.startswith(column, F.lit(PAGE_ID)), F.substring(column, len(PAGE_ID) + 1, 20).cast("long"))

    return listed.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                         page("refers_to").alias("refers_to"))

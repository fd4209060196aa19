"""Web archives (WARC 1.1) as a Spark data source.

``spark.read.format("warc")`` plans one partition per archive file. Of each
record the headers are parsed first; a record that the query's filters rule
out is skipped without decompressing its payload. That works
because every record is a gzip member of its own that states its compressed
length in an extra field; members without it, and plain ``.warc`` files, are
read too.

Writing gives one or more files per task. They become visible when the whole
job is done, so failed and repeated tasks leave no records behind.
"""

from __future__ import annotations

import base64
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)

from kassa.llm.common import stored

COLUMNS = ("record_id string, record_type string, uri string, refers_to string, payload_digest string, "
           "payload_bytes bigint, payload binary")
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To"}
SCHEMA = pa.schema([(c.split()[0], {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[c.split()[1]])
                    for c in COLUMNS.split(", ")])
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"
PEEK = 2048
FILE_BYTES = 128 << 20
BATCH_BYTES = 8 << 20


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or absolute path."""
    return fs.FileSystem.from_uri(path)


def member(data: bytes) -> bytes:
    """A gzip member with its own compressed length and the data's length in the extra field ``sl``."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    total = 10 + 2 + 12 + len(body) + 8
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, total, len(data))
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def stated_length(start: bytes) -> int | None:
    """The length of a gzip member as its extra field states it."""
    if start[:4] == b"\x1f\x8b\x08\x04" and start[12:16] == b"sl\x08\0":
        return struct.unpack("<I", start[16:20])[0]
    return None


def record(row: dict, date: str) -> bytes:
    """One record: WARC headers, HTTP headers and, for a response, the payload."""
    payload = row["payload"] or b""
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http + payload if row["record_type"] == "response" else http
    uri = "".join(c for c in row["uri"] or "" if c.isprintable() and not c.isspace())
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{row['record_id']}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    lines += [f"WARC-Target-URI: {uri}"] if uri else []
    lines += [f"WARC-Refers-To: <{row['refers_to']}>", f"WARC-Profile: {REVISIT}"] if row["refers_to"] else []
    return "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode() + END + block + END


def header_fields(data: bytes) -> dict[str, str]:
    """Header names in lower case and their values, without the first line."""
    pairs = (line.partition(":") for line in data.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def records(file, size: int, wanted: Callable[[dict[str, str]], bool]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of the wanted records of an open archive file."""
    at = 0
    while at < size:
        file.seek(at)
        start = file.read(PEEK)
        if start[:2] == b"\x1f\x8b":
            unpack = zlib.decompressobj(31)
            data = unpack.decompress(start)
            while END not in data and not unpack.eof and (more := file.read(PEEK)):
                data += unpack.decompress(more)
            head, _, block = data.partition(END)
            headers, length = header_fields(head), stated_length(start)
            if wanted(headers) or length is None:
                parts = [block]
                while not unpack.eof and (more := file.read(1 << 16)):
                    parts.append(unpack.decompress(more))
                if wanted(headers):
                    yield headers, b"".join(parts)[:int(headers.get("content-length", 0))]
            at += length or file.tell() - at - len(unpack.unused_data)
        else:
            while END not in start and (more := file.read(PEEK)):
                start += more
            head = start.partition(END)[0]
            headers, begin = header_fields(head), at + len(head) + len(END)
            length = int(headers.get("content-length", 0))
            if wanted(headers):
                file.seek(begin)
                yield headers, file.read(length)
            at = begin + length + len(END)


@dataclass
class ArchiveFile(InputPartition):
    path: str
    size: int


class WarcReader(DataSourceReader):
    """Option ``payload``: "false" leaves payloads null and never decompresses them."""

    def __init__(self, options: dict[str, str]):
        self.path, self.payload = options["path"], options.get("payload", "true").lower() != "false"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if values is None or len(f.attribute) != 1 or f.attribute[0] not in HEADERS:
                yield f
            else:
                name = f.attribute[0]
                self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> list[ArchiveFile]:
        system, path = located(self.path)
        found = system.get_file_info(fs.FileSelector(path, recursive=False, allow_not_found=False))
        return [ArchiveFile(f.path, f.size) for f in sorted(found, key=lambda f: f.path)
                if f.is_file and f.base_name.endswith((".warc", ".warc.gz"))] or [ArchiveFile("", 0)]

    def _keeps(self, headers: dict[str, str]) -> bool:
        return all(headers.get(HEADERS[name].lower(), "").strip("<>") in values for name, values in self.wanted.items())

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not partition.size:
            return
        rows, held = [], 0
        with located(self.path)[0].open_input_file(partition.path) as file:
            for headers, block in self._records(file, partition.size):
                rows.append(self._row(headers, block))
                held += len(block) + 500
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    def _records(self, file, size: int):
        if self.payload:
            yield from records(file, size, self._keeps)
            return
        seen = []

        def note(headers: dict[str, str]) -> bool:
            if self._keeps(headers):
                seen.append(headers)
            return False  # the headers are all that is needed

        for _ in records(file, size, note):
            pass
        yield from ((headers, b"") for headers in seen)

    def _row(self, headers: dict[str, str], block: bytes) -> dict:
        row = {name: headers.get(header.lower(), "").strip("<>") or None for name, header in HEADERS.items()}
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        row["payload_digest"] = base64.b32decode(digest).hex() if len(digest) == 32 else None
        if block.startswith(b"HTTP/"):
            http, _, payload = block.partition(END)
            length = header_fields(http).get("content-length", "")
            row["payload_bytes"] = int(length) if length.isdigit() else len(payload)
            row["payload"] = payload if row["record_type"] == "response" else None
        elif self.payload and row["record_type"] != "revisit":
            row["payload"], row["payload_bytes"] = block, len(block)
        return row


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Option ``date``: the capture date of all records."""

    def __init__(self, options: dict[str, str]):
        self.path, self.date = options["path"], options.get("date", "1970-01-01T00:00:00Z")
        self.pending = f".pending-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, path = located(self.path)
        system.create_dir(f"{path}/{self.pending}", recursive=True)
        files, file, held = [], None, 0
        for batch in iterator:
            for i in range(batch.num_rows):
                if file is None:
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    file, held = system.open_output_stream(f"{path}/{self.pending}/{files[-1]}", compression=None), 0
                data = member(record({name: batch[name][i].as_py() for name in SCHEMA.names}, self.date))
                file.write(data)
                held += len(data)
                if held >= FILE_BYTES:
                    file.close()
                    file = None
        if file is not None:
            file.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        system, path = located(self.path)
        system.create_dir(path, recursive=True)
        for name in (name for message in messages if message for name in message.files):
            system.move(f"{path}/{self.pending}/{name}", f"{path}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        """Pending files are never read; they stay for inspection."""


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended to")
        return WarcWriter(dict(self.options))


def register(spark: SparkSession) -> None:
    """Make the format known to a session, with the setting that lets it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def write_pages(spark: SparkSession, pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url",
                html: str = "html", least_bytes: int = 1000) -> None:
    """Write pages as archives: equal payloads of at least ``least_bytes`` once, others as revisits of that record.

    The page with the largest id holds the payload. A null html is an empty
    payload. Pages without an id get records of their own without a number.
    Rows that repeat the largest id are all responses.
    """
    data = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("page"), F.col(url).alias("uri"), data.alias("payload"),
                        F.sha1(data).alias("payload_digest"), F.octet_length(data).cast("bigint").alias("payload_bytes"))
    # Only payloads that repeat; stored, so that Spark knows whether they can be broadcast and can split a frequent one.
    repeated = stored(spark, rows.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
                      .agg(F.max("page").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
                      "repeated-payloads")
    name = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")))
    revisit = (F.col("payload_bytes") >= least_bytes) & F.col("holder").isNotNull() & ~F.col("page").eqNullSafe(F.col("holder"))
    register(spark)
    (rows.join(repeated, "payload_digest", "left")
     .select(name(F.col("page")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"), "uri",
             F.when(revisit, name(F.col("holder"))).alias("refers_to"), "payload_digest", "payload_bytes",
             F.when(~revisit, F.col("payload")).alias("payload"))
     .write.format("warc").mode("append").save(path))


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of the archive files in the folder ``path``, with or without their payloads.

    Filters on record type, id, URI and referred record (``=`` and ``IN``)
    are applied while headers are read.
    """
    register(spark)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)

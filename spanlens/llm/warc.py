"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and its writer."""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

from spanlens.session import scratch_path, stored

PUSHDOWN_CONF = "spark.sql.python.filterPushdown.enabled"
MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 64 << 20
HEAD_BYTES = 64 << 10

# Output columns and the WARC header fields that they come from.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "WARC-Payload-Length",
}
SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")

#: Of a gzip member's extra field: two letters, the value's size, and the member's length.
LENGTH_FIELD = struct.Struct("<2sHQ")
GZIP_HEAD = struct.Struct("<4sIBBH")


def gzip_member(data: bytes) -> bytes:
    """``data`` as one gzip member whose extra field tells its length, so readers can skip it."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    size = GZIP_HEAD.size + LENGTH_FIELD.size + len(body) + 8
    return (GZIP_HEAD.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, LENGTH_FIELD.size)
            + LENGTH_FIELD.pack(b"ML", 8, size) + body
            + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


def warc_record(record_type: str, record_id: str, target_uri: str | None, refers_to: str | None,
                digest: str | None, payload: bytes, date: str) -> bytes:
    """One record; a revisit holds the HTTP head alone."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if record_type == "revisit" else http + payload
    fields = {
        "WARC-Type": record_type, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": target_uri, "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        if record_type == "revisit" else None,
        "WARC-Payload-Digest": f"sha256:{digest or hashlib.sha256(payload).hexdigest()}",
        "WARC-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = [f"{name}: {' '.join(value.split())}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode("utf-8", "replace") + block + b"\r\n\r\n"


def parse_head(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if colon:
            fields[name.strip().lower()] = value.strip()
    return fields


@dataclass
class FileRange(InputPartition):
    """Whole files for one task."""

    paths: tuple[str, ...]


@dataclass
class WrittenFile(WriterCommitMessage):
    path: str | None
    records: int


class WarcReader(DataSourceReader):
    """Reads record heads first; payloads only of records that pass, and only if selected."""

    def __init__(self, options: dict, schema: StructType):
        self.uri = options["path"]
        self.columns = schema.names
        self.split_bytes = int(options.get("splitbytes", SPLIT_BYTES))
        self.allowed: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for item in filters:
            column = item.attribute[0] if isinstance(item, EqualTo | In) else None
            if column in FIELDS:
                values = {item.value} if isinstance(item, EqualTo) else set(item.value)
                self.allowed[column] = self.allowed.get(column, values) & values
            else:
                yield item

    def partitions(self) -> Sequence[InputPartition]:
        """Files in groups of about ``splitBytes``; a larger file stands alone."""
        system, base = fs.FileSystem.from_uri(self.uri)
        found = system.get_file_info(fs.FileSelector(base, recursive=True, allow_not_found=True))
        groups: list[list[str]] = []
        room = 0
        for info in sorted(found, key=lambda i: i.path):
            name = info.base_name
            if info.type == fs.FileType.File and (name.endswith((".warc", ".warc.gz"))) and name[0] not in "_.":
                if not groups or room < info.size:
                    groups.append([])
                    room = self.split_bytes
                groups[-1].append(info.path)
                room -= info.size
        return [FileRange(tuple(group)) for group in groups] or [FileRange(())]

    def read(self, partition: FileRange) -> Iterator[tuple]:
        system, _ = fs.FileSystem.from_uri(self.uri)
        for path in partition.paths:
            with system.open_input_file(path) as file:
                walk = self._members if path.endswith(".gz") else self._plain
                yield from walk(file)

    def _row(self, fields: dict[str, str]) -> dict | None:
        """The head's values, or nothing where a pushed filter fails."""
        row = {column: fields.get(name.lower()) for column, name in FIELDS.items()}
        for column in ("record_id", "refers_to"):
            row[column] = row[column] and row[column].strip("<>")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].rpartition(":")[2]
        row["payload_bytes"] = int(row["payload_bytes"]) if row["payload_bytes"] else None
        return row if all(row[c] in values for c, values in self.allowed.items()) else None

    def _finish(self, row: dict, block: bytes | None) -> tuple:
        if block is not None:
            row["payload"] = block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block
        return tuple(row.get(column) for column in self.columns)

    def _plain(self, file: pa.NativeFile) -> Iterator[tuple]:
        at, size = 0, file.size()
        while at < size:
            file.seek(at)
            head = b""
            while b"\r\n\r\n" not in head:
                more = file.read(HEAD_BYTES)
                if not more:
                    return
                head += more
            head, _, _ = head.partition(b"\r\n\r\n")
            fields = parse_head(head)
            start, length = at + len(head) + 4, int(fields["content-length"])
            at = start + length + 4
            row = self._row(fields)
            if row is not None:
                wanted = "payload" in self.columns
                file.seek(start)
                yield self._finish(row, file.read(length) if wanted else None)

    def _members(self, file: pa.NativeFile) -> Iterator[tuple]:
        at, size = 0, file.size()
        while at < size:
            file.seek(at)
            data = file.read(HEAD_BYTES)
            length = self._member_length(data)
            unpack = zlib.decompressobj(31)
            text = unpack.decompress(data, 4096)

            def more(limit: int = 0, unpack=unpack) -> bytes:
                found = unpack.decompress(unpack.unconsumed_tail or file.read(HEAD_BYTES), limit)
                if not found and not unpack.eof and not unpack.unconsumed_tail and file.tell() >= size:
                    raise ValueError("the archive ends within a record")
                return found

            while b"\r\n\r\n" not in text and not unpack.eof:
                text += more(4096)
            head, _, block = text.partition(b"\r\n\r\n")
            fields = parse_head(head)
            row = self._row(fields)
            wanted = row is not None and "payload" in self.columns
            if wanted or length is None:
                parts = [block]
                while not unpack.eof:
                    found = more()
                    if wanted:
                        parts.append(found)
                block = b"".join(parts)[:int(fields["content-length"])]
            if row is not None:
                yield self._finish(row, block if wanted else None)
            at = at + length if length is not None else file.tell() - len(unpack.unused_data)

    @staticmethod
    def _member_length(data: bytes) -> int | None:
        if len(data) >= GZIP_HEAD.size + LENGTH_FIELD.size and data[3] & 4:
            name, _, length = LENGTH_FIELD.unpack_from(data, GZIP_HEAD.size)
            return length if name == b"ML" else None
        return None


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one file of gzip members under a new name; a failed task's is not kept.

    Files get their final name in ``commit``, so a task that ran twice leaves no double.
    """

    def __init__(self, options: dict):
        self.uri = options["path"]
        self.date = options.get("date", "1970-01-01T00:00:00Z")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, base = fs.FileSystem.from_uri(self.uri)
        system.create_dir(base)
        path, sink, records = f"{base}/_{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in iterator:
            if batch.num_rows and sink is None:
                sink = system.open_output_stream(path, compression=None)
            for row in batch.to_pylist():
                sink.write(gzip_member(warc_record(
                    row["record_type"], row["record_id"], row["target_uri"], row["refers_to"],
                    row["payload_digest"], row["payload"] or b"", self.date)))
                records += 1
        if sink is not None:
            sink.close()
        return WrittenFile(path if sink is not None else None, records)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, _ = fs.FileSystem.from_uri(self.uri)
        for message in messages:
            if message is not None and message.path:
                folder, _, name = message.path.rpartition("/")
                system.move(message.path, f"{folder}/{name[1:]}")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        system, _ = fs.FileSystem.from_uri(self.uri)
        for message in messages:
            if message is not None and message.path:
                system.delete_file(message.path)


class WarcSource(DataSource):
    """Options: ``path`` (a folder's URI), ``splitBytes`` for reading, ``date`` for writing.

    A schema with fewer columns may be given; without ``payload`` no payload is decoded.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return WarcWriter(self.options)


def register_warc(spark: SparkSession) -> None:
    """Make the format known to the session, with filters handed to the source."""
    spark.conf.set(PUSHDOWN_CONF, "true")
    spark.dataSource.register(WarcSource)


def write_pages(pages: DataFrame, uri: str, id_column: str = "page_id", url_column: str = "url",
                payload_column: str = "html", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Archive pages; a payload seen before becomes a revisit of the page with the smallest id.

    Payloads under ``min_revisit_bytes`` are always written out.  A null payload counts as
    empty, a null address leaves its field out.  Record ids are ``urn:page:`` and the id.
    """
    rows = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("target_uri"),
        F.coalesce(F.encode(F.col(payload_column), "UTF-8"), F.lit(b"")).alias("payload")).withColumn(
            "payload_digest", F.sha2("payload", 256))
    copied = stored(
        rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("payload_digest").agg(
            F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc-copied")
    again = F.coalesce(F.col("first") != F.col("id"), F.lit(False))
    page = F.lit("urn:page:")
    rows.join(copied, "payload_digest", "left").select(
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.concat(page, F.coalesce(F.col("id").cast("string"), F.lit(""))).alias("record_id"), "target_uri",
        F.when(again, F.concat(page, F.col("first").cast("string"))).alias("refers_to"),
        "payload_digest", "payload").write.format("warc").option("path", uri).mode("append").save()


def page_archive_round_trip(spark, root: str) -> DataFrame:
    """Write ``pages`` to WARC archives and describe every record read back from them."""
    register_warc(spark)
    folder = scratch_path(spark, "warc")
    uri = folder if folder.startswith("file:") or "://" in folder else f"file://{folder}"
    write_pages(spark.read.parquet(f"{root}/pages.parquet"), uri)
    records = spark.read.format("warc").option("path", uri).load()
    revisit = F.col("record_type") == "revisit"

    def page(column: str):
        return F.replace(F.col(column), F.lit("urn:page:"), F.lit("")).cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        F.when(revisit, F.col("payload_bytes")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.col("payload_digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))

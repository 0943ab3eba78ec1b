"""WARC archives as a Spark data source, and web pages written to them.

``register(spark)`` adds the format ``warc``. Writing takes the columns of ``SCHEMA``:
every task writes compressed files of about ``FILE_BYTES``, one gzip member for each
record, and a member tells its own length, so a reader can pass over it. A file gets
its final name when the job commits; what a lost task leaves behind is never read.

Reading plans one partition for each file. A record's headers are unpacked first;
filters on header columns are applied to them, and the payload is only unpacked for a
record that passes and a schema that asks for it.
"""

from __future__ import annotations

import base64
import re
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

FILE_BYTES = 128 << 20
CHUNK = 16 << 10

#: Column -> WARC header.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_length long, payload binary"
_BRACKETED = ("record_id", "refers_to")


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    local = re.match(r"(?:file:/*(?=/))?(/.*)", path)
    return (fs.LocalFileSystem(), local[1]) if local else fs.FileSystem.from_uri(path)


def record_bytes(record: dict) -> bytes:
    """One record as a gzip member. A response holds its HTTP headers and payload, a
    revisit the same headers alone."""
    payload = record.get("payload") or b""
    length = record.get("payload_length")
    http = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
        f"Content-Length: {len(payload) if length is None else length}\r\n\r\n"
    ).encode()
    block = http if record["record_type"] == "revisit" else http + payload
    lines = ["WARC/1.1"]
    for name, header in HEADERS.items():
        value = record.get(name)
        if value is not None:
            value = re.sub(r"[\r\n]+", " ", value)
            value = f"<{value}>" if name in _BRACKETED else f"sha1:{value}" if name == "payload_digest" else value
            lines.append(f"{header}: {value}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    plain = "\r\n".join(lines).encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, -15)
    packed = packer.compress(plain) + packer.flush()
    # A gzip header with the extra field "sl": the member's packed and unpacked lengths.
    extra = struct.pack("<2sHII", b"sl", 8, len(packed) + 32, len(plain) % 2**32)
    head = b"\x1f\x8b\x08\x04" + bytes(6) + struct.pack("<H", len(extra)) + extra
    return head + packed + struct.pack("<II", zlib.crc32(plain), len(plain) % 2**32)


@dataclass
class Files(WriterCommitMessage):
    names: list[str] = field(default_factory=list)


class WarcWriter(DataSourceWriter):
    def __init__(self, path: str, overwrite: bool):
        self.path = path
        system, folder = _file_system(path)
        if system.get_file_info(folder).type != fs.FileType.NotFound:
            raise ValueError(f"{path} exists; archives are written to a new folder")
        system.create_dir(folder)

    def write(self, iterator: Iterator) -> Files:
        system, folder = _file_system(self.path)
        names, out = [], None
        for row in iterator:
            if out is None:
                names.append(f"part-{uuid.uuid4().hex}.warc.gz")
                out = system.open_output_stream(f"{folder}/_{names[-1]}", compression=None)
            out.write(record_bytes(row.asDict()))
            if out.tell() >= FILE_BYTES:
                out.close()
                out = None
        if out is not None:
            out.close()
        return Files(names)

    def commit(self, messages: list) -> None:
        system, folder = _file_system(self.path)
        for name in (name for message in messages if message for name in message.names):
            system.move(f"{folder}/_{name}", f"{folder}/{name}")

    def abort(self, messages: list) -> None:
        """Unfinished files keep their leading underscore, which readers pass over."""


class _Unpacked:
    """The record that starts at ``start`` of a file, unpacked as far as asked."""

    def __init__(self, file, start: int):
        file.seek(start)
        first = file.read(CHUNK)
        self.file, self.start, self.data = file, start, b""
        self.packer = zlib.decompressobj(31) if first[:2] == b"\x1f\x8b" else None
        skips = self.packer and first[3] & 4 and first[12:14] == b"sl"
        self.length = struct.unpack("<I", first[16:20])[0] if skips else None
        self.done = not first
        self._take(first)

    def _take(self, chunk: bytes) -> None:
        self.data += self.packer.decompress(chunk) if self.packer else chunk
        self.done = not chunk or bool(self.packer and self.packer.eof)

    def until(self, mark: bytes, begin: int) -> int:
        """Where ``mark`` ends, at or after ``begin``; -1 if it never comes."""
        while (at := self.data.find(mark, begin)) < 0 and not self.done:
            self._take(self.file.read(CHUNK))
        return at + len(mark) if at >= 0 else -1

    def part(self, begin: int, end: int) -> bytes:
        parts, size = [self.data], len(self.data)
        while size < end and not self.done:
            self.data = b""
            self._take(self.file.read(max(CHUNK, 1 << 20)))
            parts.append(self.data)
            size += len(self.data)
        self.data = b"".join(parts)
        return self.data[begin:end]

    def next_start(self, end: int) -> int:
        """Where the next record starts; ``end`` is this one's unpacked length."""
        if not self.packer:
            return self.start + end
        if self.length:
            return self.start + self.length
        while not self.done:
            self.data = b""
            self._take(self.file.read(1 << 20))
        return self.file.tell() - len(self.packer.unused_data)


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, colon, v in (line.partition(":") for line in lines) if colon}


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: Sequence[str]):
        self.path, self.columns, self.filters = path, list(columns), []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            if isinstance(one, (EqualTo, In, IsNotNull, StringStartsWith)) and one.attribute[0] in HEADERS:
                self.filters.append(one)
            else:
                yield one

    def partitions(self) -> list[InputPartition]:
        system, path = _file_system(self.path)
        if system.get_file_info(path).type == fs.FileType.File:
            return [InputPartition(path)]
        files = [f for f in system.get_file_info(fs.FileSelector(path)) if re.search(r"(?:^|/)[^_./][^/]*\.warc(\.gz)?$", f.path)]
        return [InputPartition(f.path) for f in sorted(files, key=lambda f: -f.size)] or [InputPartition(None)]

    def _passes(self, record: dict) -> bool:
        for one in self.filters:
            value = record[one.attribute[0]]
            if value is None or not (
                isinstance(one, IsNotNull)
                or isinstance(one, EqualTo) and value == one.value
                or isinstance(one, In) and value in one.value
                or isinstance(one, StringStartsWith) and value.startswith(one.value)
            ):
                return False
        return True

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition.value is None:
            return
        system = _file_system(self.path)[0]
        with system.open_input_file(partition.value) as file:
            start, size = 0, file.size()
            while start < size:
                raw = _Unpacked(file, start)
                begin = raw.until(b"\r\n\r\n", 0)
                if begin < 0:
                    raise ValueError(f"{partition.value}: no WARC record at byte {start}")
                headers = _headers(raw.data[:begin])
                end = begin + int(headers.get("content-length", 0))
                record = {name: headers.get(header.lower()) for name, header in HEADERS.items()}
                record |= {name: record[name] and record[name].strip("<>") for name in _BRACKETED}
                record["payload_digest"] = record["payload_digest"] and record["payload_digest"].removeprefix("sha1:")
                if self._passes(record):
                    record["payload_length"] = end - begin
                    if headers.get("content-type", "").startswith("application/http"):
                        begin = raw.until(b"\r\n\r\n", begin)
                        http = _headers(raw.data[: begin][raw.data.find(b"HTTP/") :])
                        record["payload_length"] = int(http.get("content-length", end - begin))
                    if "payload" in self.columns:
                        record["payload"] = None if record["record_type"] == "revisit" else raw.part(begin, end)
                    yield tuple(record[name] for name in self.columns)
                start = raw.next_start(end + 4)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], overwrite)


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session, filters included."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_pages(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", revisit_from: int = 0
) -> None:
    """Write one record per row of ``pages`` to new archives in the folder ``path``.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one with the
    largest id is a response and the others are revisits of it, without the payload.
    Null html is an empty payload. A row without an id is always a response, and so is
    one that repeats the response's id."""

    @F.pandas_udf("string")
    def base32(digests: pd.Series) -> pd.Series:
        return digests.map(lambda d: base64.b32encode(d).decode())

    register(pages.sparkSession)
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    source = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("target_uri"), payload.alias("payload"))
    described = source.select("id", F.sha1("payload").alias("sha1"), F.length("payload").alias("length"))
    responses = (
        described.where(F.col("length") >= revisit_from)
        .groupBy("sha1").agg(F.max("id").alias("response"), F.count("*").alias("n")).where("n > 1")
    )
    revisits = described.join(responses, "sha1").where("id <> response").select("id", "sha1", "response").distinct()
    # Joined by page, not by payload: a payload that very many pages share stays spread out.
    records = source.withColumn("sha1", F.sha1("payload")).join(revisits, ["id", "sha1"], "left")
    urn = F.lit("urn:page:")
    is_revisit = F.col("response").isNotNull()
    records.select(
        F.concat(urn, F.coalesce(F.col("id").cast("string"), F.lit("none"))).alias("record_id"),
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.concat(urn, F.col("response").cast("string")).alias("refers_to"),
        base32(F.unhex("sha1")).alias("payload_digest"),
        F.length("payload").cast("long").alias("payload_length"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)

"""Web archives (WARC) as a Spark data source, for reading and writing.

Every record is a gzip member of its own. The member's header carries its compressed length
(the ``sl`` extra field), so a reader can leap to the next record. It unpacks the record's
headers first; a payload is only unpacked if the record's type and headers pass the filters
that Spark pushes down. Archives of other writers, packed or plain, are read too.

Pages with equal content are stored once: the others become ``revisit`` records that name
the record which holds the content.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull,
                                    WriterCommitMessage)

from pickrank.llm.frames import column, saved
from pickrank.session import fresh_dir, ship_package

SCHEMA = ("record_id string, record_type string, target_uri string, date string, payload_digest string, refers_to string, "
          "payload_length long, payload binary")
_HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "date": "warc-date",
            "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
PARTITION_BYTES = 64 << 20
FILE_BYTES = 256 << 20
_CHUNK = 1 << 16


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def pack(record: bytes, level: int = 1) -> bytes:
    """One gzip member with its own length in the header."""
    deflate = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    size = 12 + 12 + len(body) + 8
    header = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", 12) + b"sl" + struct.pack("<HII", 8, size & 0xFFFFFFFF, len(record) & 0xFFFFFFFF)
    return header + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _line(name: str, value: str | None) -> bytes:
    """A header line; white space in a value becomes %20 and the like, so it cannot start another line."""
    if value is None:
        return b""
    return f"{name}: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', value)}\r\n".encode("utf-8", "surrogateescape")


def render(r: dict) -> bytes:
    """A record as it stands in an archive. A revisit has the headers of its answer, but not the content."""
    payload = b"" if r["record_type"] == "revisit" else r["payload"] or b""
    length = len(payload) if r["payload_length"] is None else r["payload_length"]
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if r["record_type"] == "revisit" else None
    return b"".join((
        b"WARC/1.1\r\n", _line("WARC-Type", r["record_type"]), _line("WARC-Record-ID", r["record_id"]), _line("WARC-Date", r["date"]),
        _line("WARC-Target-URI", r["target_uri"]), _line("WARC-Payload-Digest", r["payload_digest"]), _line("WARC-Refers-To", r["refers_to"]),
        _line("WARC-Profile", profile), b"Content-Type: application/http;msgtype=response\r\n",
        f"Content-Length: {len(answer) + len(payload)}\r\n\r\n".encode(), answer, payload, b"\r\n\r\n"))


def _fields(block: bytes) -> dict[str, str]:
    lines = re.sub(rb"\r?\n[ \t]+", b" ", block).splitlines()[1:]
    pairs = (x.decode("utf-8", "surrogateescape").partition(":") for x in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


class _Stream:
    """Bytes of a packed or plain archive, of which only as many are unpacked as are asked for."""

    def __init__(self, file):
        self.file, self.raw, self.data, self.zip, self.start, self.size = file, b"", b"", None, 0, None
        self.packed = self._fill(2) and self.raw[:2] == b"\x1f\x8b"

    def _fill(self, n: int) -> bool:
        while len(self.raw) < n and (more := self.file.read(max(_CHUNK, n - len(self.raw)))):
            self.raw += more
        return len(self.raw) >= n

    def more(self, n: int) -> bool:
        """Unpack ``n`` more bytes or fewer; false at the end of the archive."""
        if not self.packed:
            self._fill(n)
            self.data, self.raw = self.data + self.raw[:n], self.raw[n:]
            return bool(self.data)
        while True:
            if self.zip is None:
                if not self._fill(18):
                    return False
                self.start, self.size = self.file.tell() - len(self.raw), None
                if self.raw[3] & 4 and self._fill(24) and self.raw[12:16] == b"sl\x08\0":
                    self.size = struct.unpack("<I", self.raw[16:20])[0]
                self.zip = zlib.decompressobj(31)
            if not self.raw and not self._fill(1):
                return False
            got = self.zip.decompress(self.raw, n)
            self.raw = self.zip.unconsumed_tail or self.zip.unused_data
            if self.zip.eof:
                self.zip = None
            if got:
                self.data += got
                return True

    def take(self, n: int) -> bytes:
        parts = []
        while n > len(self.data):
            parts.append(self.data)
            n -= len(self.data)
            self.data = b""
            if not self.more(max(n, _CHUNK)):
                raise EOFError("the archive ends within a record")
        out, self.data = self.data[:n], self.data[n:]
        return b"".join((*parts, out))

    def head(self) -> bytes | None:
        """Headers up to the blank line, or None at the end."""
        while True:
            self.data = self.data.lstrip(b"\r\n")
            if (m := re.search(rb"\r?\n\r?\n", self.data)) is not None:
                out, self.data = self.data[:m.start()], self.data[m.end():]
                return out
            if not self.more(1024):
                return None

    def skip(self, n: int) -> None:
        """Leave out the rest of a record of which ``n`` bytes are left, without unpacking it if possible."""
        if self.packed and self.zip is not None and self.size:
            self.file.seek(self.start + self.size)
            self.raw, self.data, self.zip = b"", b"", None
        elif not self.packed and n > len(self.data) + len(self.raw):
            self.file.seek(n - len(self.data) - len(self.raw), 1)
            self.raw = self.data = b""
        else:
            while n > 0:
                n -= len(self.take(min(n, _CHUNK)))


def parse(file, wanted=lambda fields: True) -> Iterator[dict]:
    """The records of an open archive whose headers are ``wanted``."""
    stream = _Stream(file)
    while (head := stream.head()) is not None:
        fields = _fields(head)
        length = int(fields.get("content-length", 0))
        if not wanted(fields):
            stream.skip(length)
            continue
        body = stream.take(length)
        n = length
        if "http" in fields.get("content-type", ""):
            answer, _, body = body.partition(b"\r\n\r\n")
            n = int(_fields(answer).get("content-length", len(body)))
        yield {name: fields.get(header) for name, header in _HEADERS.items()} | {
            "payload_length": n, "payload": None if fields.get("warc-type") == "revisit" else body}


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options, self.filters = options, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over comparisons of header columns with values; Spark applies the rest."""
        for f in filters:
            name = getattr(f, "attribute", ("",))[0]
            if name in _HEADERS and isinstance(f, (EqualTo, In, IsNotNull)):
                allowed = None if isinstance(f, IsNotNull) else [f.value] if isinstance(f, EqualTo) else list(f.value)
                self.filters.append((_HEADERS[name], allowed))
            else:
                yield f

    def partitions(self) -> list[Files]:
        """Archives together up to about 64 MB; hidden files are unfinished ones."""
        system, path = open_path(self.options["path"])
        info = system.get_file_info(path)
        found = [info] if info.is_file else system.get_file_info(fs.FileSelector(path, recursive=True))
        out, size = [], 0
        for f in sorted((f for f in found if f.is_file and not f.base_name.startswith((".", "_"))), key=lambda f: f.path):
            if not out or size + f.size > PARTITION_BYTES:
                out.append(Files([]))
                size = 0
            out[-1].paths.append(f.path)
            size += f.size
        return out or [Files([])]

    def wanted(self, fields: dict[str, str]) -> bool:
        return all(name in fields if allowed is None else fields.get(name) in allowed for name, allowed in self.filters)

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([(x.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[x.split()[1]]) for x in SCHEMA.split(", ")])
        system, _ = open_path(self.options["path"])
        rows, size = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as file:
                for r in parse(file, self.wanted):
                    rows.append(r)
                    size += len(r["payload"] or b"") + 500
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, kind)


@dataclass
class Written(WriterCommitMessage):
    paths: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Tasks write hidden files; only those of successful tasks get their final names."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        system, root = open_path(self.path)
        system.create_dir(root, recursive=True)
        paths, out, size = [], None, 0
        for batch in batches:
            for r in (r for part in range(0, batch.num_rows, 256) for r in batch.slice(part, 256).to_pylist()):
                if out is None:
                    paths.append(f"{root}/.{uuid.uuid4().hex}.warc.gz")
                    out, size = system.open_output_stream(paths[-1], compression=None), 0
                record = pack(render(r))
                out.write(record)
                size += len(record)
                if size > FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return Written(paths)

    def commit(self, messages: list[Written | None]) -> None:
        system, _ = open_path(self.path)
        for path in (p for m in messages if m for p in m.paths):
            folder, _, name = path.rpartition("/")
            system.move(path, f"{folder}/{name[1:]}")

    def abort(self, messages: list[Written | None]) -> None:
        system, _ = open_path(self.path)
        for path in (p for m in messages if m for p in m.paths):
            system.delete_file(path)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").mode("append").save(folder)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; use mode('append')")
        return WarcWriter(dict(self.options))


def register_warc(spark: SparkSession) -> None:
    """Make the ``warc`` format known to the session, with filters pushed down."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, date: str = "2000-01-01T00:00:00Z", least: int = 1000) -> DataFrame:
    """Pages ``(page_id, url, html)`` as records. Of equal contents of ``least`` bytes or more, that of the largest id is stored.

    NULL html is an empty payload; a page without url has no target. Pages without id are
    always stored in full.
    """
    payload = F.coalesce(F.encode(column(pages, "html").cast("string"), "UTF-8"), F.lit(b""))
    rows = pages.select(column(pages, "page_id").cast("string").alias("page_id"), column(pages, "page_id").cast("long").alias("number"),
                        column(pages, "url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("length", F.octet_length("payload").cast("long"))
    kept = (rows.where(F.col("length") >= least).groupBy("digest").agg(F.max("number").alias("kept"), F.min("number").alias("other"))
            .where("other < kept").select(F.col("digest").alias("of"), "kept"))
    rows = rows.join(saved(kept, "kept-pages"), (F.col("digest") == F.col("of")) & (F.col("length") >= least), "left")
    again = F.coalesce(F.col("number") < F.col("kept"), F.lit(False))
    urn = lambda number: F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))
    return rows.select(urn(F.col("number")).alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
                       F.col("url").alias("target_uri"), F.lit(date).alias("date"), F.concat(F.lit("sha1:"), F.col("digest")).alias("payload_digest"),
                       F.when(again, urn(F.col("kept"))).alias("refers_to"), F.col("length").alias("payload_length"),
                       F.when(~again, F.col("payload")).alias("payload"))


def archive_pages(pages: DataFrame, folder: str | None = None, **settings) -> DataFrame:
    """Write the pages to archives in ``folder`` (a new one under the checkpoint folder by default) and return their records, read back."""
    spark = pages.sparkSession
    register_warc(spark)
    folder = folder or fresh_dir(spark, "archives")
    page_records(pages, **settings).write.format("warc").mode("append").save(folder)
    return spark.read.format("warc").load(folder)


def archived_pages(pages: DataFrame, **settings) -> DataFrame:
    """Archive the pages and say what the archives hold for each.

    ``page_id, payload_bytes, payload_digest`` (bare hexadecimal SHA-1), ``record_type,
    refers_to`` (the page that holds the content of a revisit). Length and digest of a
    response are those of the bytes read back; a revisit states those of the full content.
    """
    number = lambda urn: F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    response = F.col("record_type") == "response"
    return archive_pages(pages, **settings).select(
        number(F.col("record_id")).alias("page_id"),
        F.when(response, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(response, F.sha1("payload")).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", number(F.col("refers_to")).alias("refers_to"), "target_uri")

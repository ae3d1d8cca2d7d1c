"""Web archives (WARC 1.1) as a Spark data source that reads and writes.

Every file is a partition. Each record is a gzip member of its own whose header
states its length, so a reader that doesn't want a record skips its payload
unread. Predicates on header columns are pushed down to that decision.

    spark.dataSource.register(WarcSource)
    rows.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder).where("record_type = 'response'")

Reading needs ``spark.sql.python.filterPushdown.enabled``. SHA-1 digests are
columns of lower-case hex digits, whatever their form in the file.
Paths can be in any store that Arrow knows: shared folders, HDFS, S3 and others.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)

from regforge.sources.tables import scratch_root, table_path

SCHEMA = "record_id string, record_type string, target_uri string, date string, refers_to string, payload_digest string, payload_bytes long, payload binary"
#: Header fields and the columns that they fill.
FIELDS = {"WARC-Record-ID": "record_id", "WARC-Type": "record_type", "WARC-Target-URI": "target_uri", "WARC-Date": "date", "WARC-Refers-To": "refers_to", "WARC-Payload-Digest": "payload_digest"}
_TYPES = [("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("date", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
_CHUNK = 1 << 16
_BATCH_BYTES = 1 << 23
#: Magic number, deflate, with an extra field; no time; then the extra field "sl" with the lengths of the member and of the record.
_MEMBER = struct.Struct("<4sIBBH2sHII")
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def folder(path: str) -> tuple[fs.FileSystem, str]:
    """The store that a path is in, and the path there. Hadoop writes file:/x for file:///x."""
    return fs.FileSystem.from_uri(re.sub(r"^(\w+):/(?!/)", r"\1:///", path))


def member(record: bytes) -> bytes:
    """A record as a gzip member that states its own length."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = packer.compress(record) + packer.flush()
    head = _MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, _MEMBER.size + len(packed) + 8, len(record) & 0xFFFFFFFF)
    return head + packed + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def record(row: dict, payload: bytes) -> bytes:
    """A response, or a revisit, which has the response's headers but not its payload."""
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    values = row | {"payload_digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()}
    lines = [f"{field}: {re.sub(r'[\r\n]+', ' ', values[column])}" for field, column in FIELDS.items() if values.get(column) is not None]
    lines += [f"WARC-Profile: {_SAME}"] * revisit
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return b"WARC/1.1\r\n" + "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes a file under a hidden name; the files of the tasks that count get their names in the end."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = folder(self.path)
        store.create_dir(root, recursive=True)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for i in range(batch.num_rows):
                row = {k: batch[k][i].as_py() for k in batch.schema.names}
                out = out or store.open_output_stream(f"{root}/.{name}", compression=None)
                out.write(member(record(row, row["payload"] or b"")))
        if out:
            out.close()
        return Written([name] if out else [])

    def commit(self, messages: list[Written | None]) -> None:
        store, root = folder(self.path)
        for name in (n for m in messages if m for n in m.names):
            store.move(f"{root}/.{name}", f"{root}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        store, root = folder(self.path)
        for name in (n for m in messages if m for n in m.names):
            store.delete_file(f"{root}/.{name}")


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.wanted: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)) and f.attribute[0] in FIELDS.values():
                self.wanted.append(f)
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, root = folder(self.path)
        files = store.get_file_info(fs.FileSelector(root, recursive=True))
        return [InputPartition(f.path) for f in files if f.is_file and re.fullmatch(r"[^._].*\.warc(\.gz)?", f.base_name)]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            # A folder without archives has no partitions, and Spark asks once all the same.
            return
        store, _ = folder(self.path)
        rows, size = [], 0
        with store.open_input_file(partition.value) as file:
            for row in records(file, self.wants, self.payload):
                rows.append(row)
                size += len(row["payload"] or b"") + 500
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(_TYPES))
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(_TYPES))

    def wants(self, row: dict) -> bool:
        return all(_holds(f, row[f.attribute[0]]) for f in self.wanted)


def _holds(f: Filter, value: str | None) -> bool:
    if value is None or isinstance(f, IsNotNull):
        return value is not None
    if isinstance(f, StringStartsWith):
        return value.startswith(f.value)
    return value in f.value if isinstance(f, In) else value == f.value


class Content:
    """Bytes of a file, of one gzip member at a time if it is compressed."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.start, self.packed = file, 0, file.read(2) == b"\x1f\x8b"
        self.next_record(0)

    def next_record(self, used: int) -> None:
        """Go to the record after the present one, of which ``used`` bytes were read if the file isn't compressed."""
        if self.packed and self.start is None:
            while not self.unpack.eof and self._more():
                self.data = b""
            self.start = self.file.tell() - len(self.unpack.unused_data)
        elif not self.packed:
            self.start += used
        self.file.seek(self.start)
        self.data, self.unpack = b"", zlib.decompressobj(31) if self.packed else None
        if self.packed:
            head = self.file.read(_MEMBER.size)
            self.file.seek(self.start)
            known = len(head) == _MEMBER.size and head[3] == 4 and head[12:14] == b"sl"
            self.start = self.start + _MEMBER.unpack(head)[7] if known else None

    def _more(self) -> bool:
        chunk = self.file.read(_CHUNK)
        self.data += self.unpack.decompress(chunk) if self.packed else chunk
        return bool(chunk)

    def until(self, mark: bytes) -> bytes:
        """Up to and with ``mark``; empty at the end of the file."""
        while mark not in self.data:
            if self.packed and self.unpack.eof or not self._more():
                return b""
        head, _, self.data = self.data.partition(mark)
        return head + mark

    def take(self, n: int) -> bytes:
        parts, have = [self.data], len(self.data)
        while have < n and not (self.packed and self.unpack.eof):
            self.data = b""
            if not self._more():
                break
            parts.append(self.data)
            have += len(self.data)
        whole = b"".join(parts)
        self.data = whole[n:]
        return whole[:n]


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines if name.strip()}


def records(file: pa.NativeFile, wants, payload: bool = True) -> Iterator[dict]:
    """The wanted records of a file. Of the others only the header is decoded."""
    content = Content(file)
    while head := content.until(b"\r\n\r\n"):
        fields = _fields(head)
        length = int(fields.get("content-length", 0))
        row = {column: fields.get(field.lower()) for field, column in FIELDS.items()} | {"payload_bytes": None, "payload": None}
        if (row["payload_digest"] or "").startswith("sha1:"):
            row["payload_digest"] = base64.b32decode(row["payload_digest"][5:]).hex()
        if wants(row):
            http = fields.get("content-type", "").startswith("application/http")
            inner = content.until(b"\r\n\r\n") if http else b""
            size = length - len(inner)
            row["payload_bytes"] = int(_fields(inner).get("content-length", size)) if http else size
            if payload and row["record_type"] != "revisit":
                row["payload"] = content.take(size)
            yield row
        content.next_record(len(head) + length + 4)


class WarcSource(DataSource):
    """Data source ``warc``. With the option ``payload`` set to false only headers are read."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; use mode append")
        return WarcWriter(self.options["path"])


def with_revisits(pages: DataFrame, min_bytes: int = 1000, id_col: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Records for pages: of equal payloads the one with the largest id is a response, and the others revisit it.

    Payloads of fewer than ``min_bytes`` bytes are responses, null ones are
    empty. Rows with the same id and payload are of the same type. A page
    without an id is a response, or revisits one.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url).alias("url"), payload.alias("payload"))
    digests = rows.select("id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("n")).where(F.col("n") >= min_bytes)
    latest = digests.groupBy("digest").agg(F.max("id").alias("latest"), F.count(F.lit(1)).alias("rows")).where("rows > 1 and latest is not null")
    revisits = digests.join(latest, "digest").where("not id <=> latest").select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), "latest").distinct()
    # By id and digest, not by digest, so that thousands of copies don't meet in one task.
    found = rows.join(revisits, F.col("id").eqNullSafe(F.col("_id")) & (F.sha1("payload") == F.col("_digest")), "left")
    return found.select(
        F.coalesce(_urn("id"), F.lit("<urn:page:>")).alias("record_id"),
        F.when(F.col("latest").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        _urn("latest").alias("refers_to"),
        "payload",
    )


def _urn(page: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(">"))


def _page(urn: str) -> Column:
    return F.regexp_extract(urn, "<urn:page:(.*)>", 1).try_cast("long")


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload)).load(path)


def write_archives(rows: DataFrame, path: str) -> None:
    """Add records to the archives in a folder."""
    rows.sparkSession.dataSource.register(WarcSource)
    rows.write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives in the shared folder, and read them back."""
    path = f"{scratch_root(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(with_revisits(spark.read.parquet(table_path(sf_dir, "pages"))), path)
    return read_archives(spark, path).select(
        _page("record_id").alias("page_id"),
        "payload_bytes",
        F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        _page("refers_to").alias("refers_to"),
    )

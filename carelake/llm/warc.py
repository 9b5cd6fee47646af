"""Web archives (WARC) as a Spark data source, and pages written as archives.

    read_warc(spark, path).where("record_type = 'response'").select("target_uri", "payload")

Each task reads whole files, so archives should be written in files of moderate
size.  Headers are parsed first; conditions on header columns are tested before a
record's block is read, and blocks that nobody needs are skipped without decoding.
Paths may be local or in any store that pyarrow knows (s3, gs, hdfs).
"""

from __future__ import annotations

import base64
import datetime
import gzip
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.llm.columns import col

TASK_BYTES = 128 << 20
FILE_BYTES = 1 << 30
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Columns that a record's header answers, and the fields they stand for.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADER_COLUMNS) + ", headers map<string,string>, payload_length long, payload binary"


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    # Hadoop's names for S3 stores are s3 elsewhere.
    return pafs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Header fields by lower-cased name; lines that begin with white space go on with the one before."""
    out: dict[str, str] = {}
    name = ""
    for line in lines:
        text = line.decode("utf-8", "replace")
        if text[:1] in (" ", "\t") and name:
            out[name] += " " + text.strip()
        elif ":" in text:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            out[name] = value.strip()
    return out


class _Block:
    """The rest of one record: read in parts, or skipped."""

    def __init__(self, stream, length: int):
        self.stream, self.left = stream, length

    def read(self, size: int | None = None) -> bytes:
        size = self.left if size is None else min(size, self.left)
        data = self.stream.read(size)
        if len(data) < size:
            raise EOFError("the archive ends within a record")
        self.left -= size
        return data

    def skip(self) -> None:
        self.stream.seek(self.left, io.SEEK_CUR)
        self.left = 0

    def http_head(self) -> tuple[dict[str, str], bytes]:
        """The fields of a stored HTTP message, and what was read beyond them."""
        head = b""
        while b"\r\n\r\n" not in head and self.left:
            head += self.read(4096)
        head, _, rest = head.partition(b"\r\n\r\n")
        return _fields(head.split(b"\r\n")[1:]), rest


def read_records(stream, wanted: Callable[[dict[str, str]], bool] = lambda fields: True) -> Iterator[tuple[dict[str, str], _Block]]:
    """Header fields and block of each record that is wanted by its header."""
    while True:
        line = stream.readline()
        if not line:
            return
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line.rstrip(b"\r\n"))
        fields = _fields(lines)
        block = _Block(stream, int(fields.get("content-length", 0)))
        if wanted(fields):
            yield fields, block
        block.skip()


@dataclass
class _Files(ds.InputPartition):
    paths: list[str]


# Conditions that a header can answer, as tests of a value.
_TESTS: dict[type, Callable] = {
    ds.EqualTo: lambda v, f: v is not None and v == f.value,
    ds.In: lambda v, f: v is not None and v in f.value,
    ds.IsNotNull: lambda v, f: v is not None,
    ds.IsNull: lambda v, f: v is None,
    ds.StringStartsWith: lambda v, f: v is not None and v.startswith(f.value),
    ds.StringEndsWith: lambda v, f: v is not None and v.endswith(f.value),
    ds.StringContains: lambda v, f: v is not None and f.value in v,
}


class WarcReader(ds.DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema, self.filters = path, schema, []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        for f in filters:
            if type(f) in _TESTS and len(f.attribute) == 1 and f.attribute[0] in HEADER_COLUMNS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[_Files]:
        """Files of up to TASK_BYTES together, larger ones alone."""
        fs, root = _open(self.path)
        info = fs.get_file_info(root)
        found = [info] if info.type == pafs.FileType.File else fs.get_file_info(pafs.FileSelector(root, recursive=True))
        files = sorted((f.path, f.size) for f in found if f.type == pafs.FileType.File and re.search(r"\.warc(\.gz)?$", f.path)
                       and not re.search("/[_.]", f.path[len(root):]))
        groups, size = [_Files([])], 0
        for path, length in files:
            if groups[-1].paths and size + length > TASK_BYTES:
                groups.append(_Files([]))
                size = 0
            groups[-1].paths.append(path)
            size += length
        return groups

    def _wanted(self, fields: dict[str, str]) -> bool:
        return all(_TESTS[type(f)](fields.get(HEADER_COLUMNS[f.attribute[0]]), f) for f in self.filters)

    def read(self, partition: _Files) -> Iterator[tuple]:
        names = self.schema.names
        fs, _ = _open(self.path)
        for path in partition.paths:
            with fs.open_input_file(path) as raw:
                stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw)
                for fields, block in read_records(stream, self._wanted):
                    row = {c: fields.get(f) for c, f in HEADER_COLUMNS.items()} | {"headers": fields}
                    if "payload" in names or "payload_length" in names:
                        http, start = block.http_head() if "application/http" in fields.get("content-type", "") else ({}, b"")
                        if fields.get("warc-type") == "revisit":
                            length = http.get("content-length", "")
                            row["payload_length"] = int(length) if length.isdigit() else None
                        else:
                            row["payload_length"] = len(start) + block.left
                            row["payload"] = start + block.read() if "payload" in names else None
                    yield tuple(row.get(n) for n in names)


@dataclass
class _Written(ds.WriterCommitMessage):
    paths: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes records into a folder of this run; a finished job moves them into place."""

    def __init__(self, path: str, compress: bool, file_bytes: int):
        self.path, self.compress, self.file_bytes = path.rstrip("/"), compress, file_bytes
        self.run = f"_unfinished-{uuid.uuid4().hex}"
        self.date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        fs, root = _open(self.path)
        fs.create_dir(f"{root}/{self.run}")
        paths, out, size = [], None, 0
        try:
            for batch in iterator:
                for i in range(batch.num_rows):
                    if out is None or size >= self.file_bytes:
                        if out is not None:
                            out.close()
                        paths.append(f"part-{uuid.uuid4().hex}.warc" + ".gz" * self.compress)
                        out, size = fs.open_output_stream(f"{root}/{self.run}/{paths[-1]}", compression=None), 0
                    record = _record({c: batch[c][i].as_py() for c in batch.schema.names}, self.date)
                    if self.compress:
                        packer = zlib.compressobj(wbits=31)
                        record = packer.compress(record) + packer.flush()
                    out.write(record)
                    size += len(record)
        finally:
            if out is not None:
                out.close()
        return _Written(paths)

    def commit(self, messages: list[_Written | None]) -> None:
        fs, root = _open(self.path)
        for message in messages:
            for name in message.paths if message else []:
                fs.move(f"{root}/{self.run}/{name}", f"{root}/{name}")
        self.abort(messages)

    def abort(self, messages: list[_Written | None]) -> None:
        fs, root = _open(self.path)
        if fs.get_file_info(f"{root}/{self.run}").type == pafs.FileType.Directory:
            fs.delete_dir(f"{root}/{self.run}")


def _record(row: dict, date: str) -> bytes:
    """One record in its written form; a revisit has the HTTP header only."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_length']}\r\n\r\n").encode()
    block = http + (row["payload"] or b"")
    fields = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"] or f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
        "WARC-Target-URI": row["target_uri"], "WARC-Refers-To": row["refers_to"],
        "WARC-Profile": _PROFILE if row["record_type"] == "revisit" else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["payload_sha1"])).decode(),
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    # Line breaks would end a field early.
    lines = [f"{k}: {re.sub(r'[\x00-\x1f]', lambda c: quote(c[0]), v)}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


class WarcSource(ds.DataSource):
    """The format `warc`: reads SCHEMA or any columns of it, and appends records."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; choose a new folder or mode('append')")
        return WarcWriter(self.options["path"], self.options.get("compress", "true") == "true",
                          int(self.options.get("file_bytes", FILE_BYTES)))


def read_warc(spark: SparkSession, path: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The records of all archives under `path`, one row each.

    Payloads are the bytes after the HTTP header, as stored; a revisit has none but
    states the length.  Without `payload` among the `columns`, blocks are skipped.
    Turns on Spark's filter pushdown for Python sources in this session.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    schema = StructType.fromDDL(SCHEMA)
    wanted = StructType([schema[c] for c in columns]) if columns else schema
    return spark.read.format("warc").schema(wanted).load(path)


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
               min_revisit_bytes: int = 0, compress: bool = True, file_bytes: int = FILE_BYTES) -> None:
    """Adds one record per page to the archives under `path`.

    Of pages with equal payloads of at least `min_revisit_bytes` bytes, the one with
    the smallest id is stored in full; the others refer to it.  Pages without an id
    are always stored in full, a null payload is an empty one, and a null address is
    left out.  Text is written as UTF-8.  Ids are kept in the record id, see `page_id`.
    An empty table writes no record.
    """
    spark = pages.sparkSession
    spark.dataSource.register(WarcSource)
    payload = F.coalesce(col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(col(id_col).alias("id"), col(url_col).cast("string").alias("target_uri"), payload.alias("payload"))
    rows = rows.select("*", F.sha1("payload").alias("payload_sha1"), F.octet_length("payload").cast("long").alias("payload_length"))
    shared = (rows.where((F.col("payload_length") >= min_revisit_bytes) & F.col("id").isNotNull())
              .groupBy(F.col("payload_sha1").alias("sha1")).agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
              .where(F.col("n") > 1).drop("n"))
    revisit = F.coalesce(F.col("id") != F.col("first_id"), F.lit(False))
    rows = rows.join(shared, F.col("payload_sha1") == F.col("sha1"), "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), _urn(F.col("id")).alias("record_id"),
        F.when(revisit, _urn(F.col("first_id"))).alias("refers_to"), "target_uri",
        F.when(~revisit, F.col("payload")).alias("payload"), "payload_sha1", "payload_length")
    (rows.write.format("warc").mode("append").option("compress", str(compress).lower()).option("file_bytes", file_bytes).save(path))


def _urn(id: F.Column) -> F.Column:
    return F.concat(F.lit("<urn:page:"), F.url_encode(id.cast("string")), F.lit(">"))


def page_id(record: F.Column) -> F.Column:
    """The id that `write_warc` put into a record id, as text; null for any other record."""
    return F.url_decode(F.nullif(F.regexp_extract(record, "^<urn:page:(.*)>$", 1), F.lit("")))

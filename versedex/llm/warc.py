"""Web archives in which a payload is stored once and later copies refer to it.

``write`` saves pages as WARC 1.1 files, one gzip member per record, and an
index with a line per record.  ``deduplicate`` brings together the index lines
of equal payloads, makes the first record of each payload the response and all
others revisits, and writes new archives with fresh headers.  Payloads never
move between tasks: each task copies whole archives.  A payload found in a
large share of all records is looked up in a small table sent to every task, so
its lines are not gathered in one.  ``read`` reads archives back by themselves,
without the index.

Every attempt of a task writes archives of its own, and only those named in the
index belong to the folder, so repeated attempts do no harm.

Defined results: a null payload is empty; a null address is written as
``about:blank``; a record without an id stays without one and is a response
only if no other has the payload; of repeated rows, one is the response; an
empty table gives no archives; other columns are ignored.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from versedex.llm.tables import keep

#: Payloads with more than this share of all records are at most ``1 / FREQUENT`` many.
FREQUENT = 1 / 1000
_GZIP = 31  # window bits that make zlib read and write gzip members
_CHUNK = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:record:"
INDEX = "archive string, at long, size long, record_id {id}, uri string, payload_bytes long, payload_digest string"
RECORDS = ("record_id string, uri string, record_type string, refers_to string, payload_bytes long, "
           "payload_digest string, payload binary")


def _name(record_id: object) -> str:
    """A record's id as a URI; one of its own where it has none."""
    return f"<urn:uuid:{uuid.uuid4()}>" if record_id is None else f"<{_ID}{quote(str(record_id), safe='')}>"


def _id(name: str | None) -> str | None:
    return unquote(name[len(_ID) + 1:-1]) if name and name.startswith(f"<{_ID}") else None


def _head(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items()), "", ""]).encode()


def _member(kind: str, line: dict, payload: bytes, date: str, refers: dict | None = None) -> bytes:
    """One compressed record.  A revisit keeps the response's own head, which tells the payload's size."""
    block = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": line["payload_bytes"]})
    if kind == "response":
        block += payload
    fields = {"WARC-Type": kind, "WARC-Record-ID": _name(line["record_id"]), "WARC-Date": date, "WARC-Target-URI": line["uri"],
              "WARC-Payload-Digest": f"sha256:{line['payload_digest']}"}
    if refers:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _name(refers["record_id"]),
                   "WARC-Refers-To-Target-URI": refers["uri"]}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    squeeze = zlib.compressobj(6, wbits=_GZIP)
    return squeeze.compress(_head("WARC/1.1", fields) + block + b"\r\n\r\n") + squeeze.flush()


def _parse(record: bytes) -> tuple[dict[str, str], bytes]:
    """The fields of an uncompressed record and its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    fields |= {f"HTTP {k}": v for k, v in (line.split(": ", 1) for line in http.decode().split("\r\n")[1:])}
    return fields, payload


def _members(source: pa.NativeFile) -> Iterator[bytes]:
    """The uncompressed records of an archive, one after another."""
    unpack, parts = zlib.decompressobj(_GZIP), []
    while chunk := source.read(_CHUNK):
        while chunk:
            parts.append(unpack.decompress(chunk))
            chunk = unpack.unused_data
            if unpack.eof:
                yield b"".join(parts)
                unpack, parts = zlib.decompressobj(_GZIP), []
    if any(parts):
        raise ValueError("the archive ends within a record")


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


class _Archive:
    """An archive being written, with the index lines of its records."""

    def __init__(self, folder: str, schema: pa.Schema):
        self._store, path = fs.FileSystem.from_uri(folder)
        self.name, self._path, self._schema = f"{uuid.uuid4().hex}.warc.gz", path, schema
        self._out, self._at, self._lines = None, 0, []

    def add(self, line: dict, member: bytes) -> None:
        self._out = self._out or self._store.open_output_stream(
            f"{self._path}/{self.name}", compression=None)
        self._out.write(member)
        self._lines.append(line | {"archive": self.name, "at": self._at, "size": len(member)})
        self._at += len(member)

    def lines(self) -> pa.RecordBatch:
        """The lines since the last call."""
        lines, self._lines = self._lines, []
        return pa.RecordBatch.from_pylist(lines, self._schema)

    def close(self) -> None:
        if self._out:
            self._out.close()


def write(pages: DataFrame, folder: str, record_id: str = "page_id", uri: str = "url", payload: str = "html") -> DataFrame:
    """Save every page as a response and return the index."""
    kind, date = pages.schema[record_id].dataType.simpleString(), _now()
    schema = T.StructType.fromDDL(INDEX.format(id=kind))
    arrow = to_arrow_schema(schema)
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)

    def save(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = _Archive(folder, arrow)
        for batch in batches:
            for row_id, address, content in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                content = (content or "").encode()
                line = {"record_id": row_id, "uri": quote(address, safe=":/?#[]@!$&'()*+,;=%~") if address else "about:blank",
                        "payload_bytes": len(content), "payload_digest": hashlib.sha256(content).hexdigest()}
                archive.add(line, _member("response", line, content, date))
            yield archive.lines()
        archive.close()

    rows = pages.select(F.col(record_id), F.col(uri).cast("string"), F.col(payload).cast("string"))
    rows.mapInArrow(save, schema).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def originals(index: DataFrame, min_bytes: int) -> DataFrame:
    """Every index line with ``first``, the record that its payload is kept in, if that is another."""
    place = F.struct(F.col("record_id").isNull().alias("unnamed"), "record_id", "archive", "at", "uri")
    long = index.where(F.col("payload_bytes") >= min_bytes)
    firsts = keep(long.groupBy("payload_digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"),
                  "first_records")
    many = F.col("n") > F.lit(index.count() * FREQUENT)
    often, rest = F.broadcast(firsts.where(many)), firsts.where(~many)
    short = index.where(F.col("payload_bytes") < min_bytes)
    single = long.join(often.select("payload_digest"), "payload_digest", "left_anti")
    found = long.join(often, "payload_digest").unionByName(single.join(rest, "payload_digest", "left")).unionByName(
        short, allowMissingColumns=True)
    own = (F.col("first.archive") == F.col("archive")) & (F.col("first.at") == F.col("at"))
    return found.withColumn("first", F.when(~own, F.col("first"))).select(*index.columns, "first")


def deduplicate(spark: SparkSession, source: str, folder: str, min_bytes: int = 100) -> DataFrame:
    """Copy the archives of ``source`` to ``folder``, each payload of at least
    ``min_bytes`` stored once, in the record with the smallest id, and return the new index."""
    index = spark.read.parquet(f"{source}/index")
    date, arrow = _now(), to_arrow_schema(index.schema)
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)

    def copy(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(source)
        archive, name, old = _Archive(folder, arrow), None, None
        for batch in batches:
            for line in batch.to_pylist():
                if line["archive"] != name:
                    name, old = line["archive"], store.open_input_file(f"{path}/{line['archive']}")
                first = line.pop("first")
                if first:
                    archive.add(line, _member("revisit", line, b"", date, first))
                else:
                    _, payload = _parse(zlib.decompress(old.read_at(line["size"], line["at"]), _GZIP))
                    archive.add(line, _member("response", line, payload, date))
            yield archive.lines()
        archive.close()

    count = max(1, index.select("archive").distinct().count())
    sorted_lines = originals(index, min_bytes).repartition(count, "archive").sortWithinPartitions("archive", "at")
    sorted_lines.mapInArrow(copy, index.schema).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a folder.  The payload of a revisit is null; its size and digest are those of the full one."""
    archives = spark.read.parquet(f"{folder}/index").select("archive").distinct()
    arrow = to_arrow_schema(T.StructType.fromDDL(RECORDS))

    def load(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as source:
                    for record in _members(source):
                        fields, payload = _parse(record)
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        response = fields["WARC-Type"] == "response"
                        if response and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"a payload in {name} does not have its digest")
                        rows.append({
                            "record_id": _id(fields["WARC-Record-ID"]), "uri": fields["WARC-Target-URI"],
                            "record_type": fields["WARC-Type"], "refers_to": _id(fields.get("WARC-Refers-To")),
                            "payload_bytes": len(payload) if response else int(fields["HTTP Content-Length"]),
                            "payload_digest": digest, "payload": payload if response else None})
                        held += len(payload)
                        if held > 32 * _CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    count = max(1, archives.count())
    return archives.repartition(count).mapInArrow(load, RECORDS)

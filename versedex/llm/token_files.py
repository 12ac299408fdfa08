"""Token ids of a corpus in compressed binary files with random access.

A folder holds one dictionary and any number of ``.tok`` files.  Documents are
in ascending order of ``doc_id`` across the files.  All numbers are
little-endian.  A file consists of

- one zstandard frame per document, made with the shared dictionary, of its
  ids as unsigned 32-bit integers;
- the index: ``doc_id`` (int64), place of the frame (uint64) and number of ids
  (uint64) of every document;
- the trailer: number of documents (uint64), XXH64 of the dictionary (uint64)
  and ``TOKFILE1``.

One short document is read by fetching the index and a single frame.  The
dictionary makes up for what short texts lose by being compressed apart.

Each attempt of a task writes a file of its own, and only files named in the
manifest belong to the corpus, so lost or repeated attempts do no harm.
Folders are addressed through Arrow, which reaches local, HDFS and object stores.

Defined results: a null text holds the end id alone; a null ``doc_id`` comes
first and is stored as the smallest integer; repeated rows are stored each; an
empty table gives no files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versedex.llm.encoding import encoder

MAGIC = b"TOKFILE1"
_TRAILER = 24
_NO_ID = -2**63
_INDEX = np.dtype([("doc_id", "<i8"), ("at", "<u8"), ("n_tokens", "<u8")])
#: Bounds of the sample that the dictionary is trained on.
SAMPLED_DOCS, SAMPLED_BYTES, DICTIONARY_BYTES = 500, 32_768, 32_768


def _reach(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A dictionary fitted to the ids of about ``SAMPLED_DOCS`` documents from all over the table."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [encoder(tokenizer).ids(t.as_py())[:SAMPLED_BYTES] for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], names=["ids"])

    share = min(1.0, SAMPLED_DOCS / max(1, docs.count()))
    rows = docs.select("text").sample(share, seed=7).mapInArrow(encode, "ids binary").limit(2 * SAMPLED_DOCS).collect()
    samples = [bytes(r["ids"]) for r in rows if r["ids"]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: use them as they are
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2,
          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, write the files and return their manifest."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    dictionary = train_dictionary(docs, tokenizer)
    store, path = _reach(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/dictionary") as out:
        out.write(dictionary)
    mark = xxhash.xxh64_intdigest(dictionary).to_bytes(8, "little")
    end = end_id.to_bytes(4, "little")

    def save(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _reach(folder)
        encode = encoder(tokenizer).ids
        shared = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(level=3, dict_data=shared).compress
        name, index, at, out = f"{uuid.uuid4().hex}.tok", [], 0, None
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                out = out or store.open_output_stream(f"{path}/{name}")
                ids = encode(value.as_py()) + end
                frame = compress(ids)
                index.append((_NO_ID if doc is None else doc, at, len(ids) // 4))
                out.write(frame)
                at += len(frame)
        if out:
            table = np.array(index, _INDEX)
            out.write(table.tobytes() + len(index).to_bytes(8, "little") + mark + MAGIC)
            out.close()
            yield pa.RecordBatch.from_pylist([{
                "part": TaskContext.get().partitionId(), "file": name, "n_docs": len(index),
                "n_tokens": int(table["n_tokens"].sum())}])

    files = (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
             .mapInArrow(save, "part long, file string, n_docs long, n_tokens long"))
    files.write.mode("error").parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, folder: str, name: str):
        store, path = _reach(folder)
        self._file = store.open_input_file(f"{path}/{name}")
        size = self._file.size()
        trailer = self._file.read_at(_TRAILER, size - _TRAILER)
        with store.open_input_file(f"{path}/dictionary") as source:
            dictionary = source.read()
        if trailer[16:] != MAGIC or int.from_bytes(trailer[8:16], "little") != xxhash.xxh64_intdigest(dictionary):
            raise ValueError(f"{name} is not a token file of this folder's dictionary")
        length = int.from_bytes(trailer[:8], "little") * _INDEX.itemsize
        self._frames_end = size - _TRAILER - length
        self.index = np.frombuffer(self._file.read_at(length, self._frames_end), _INDEX)
        self._decompress = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress

    def ids(self, row: int) -> bytes:
        """The ids of the document in a row of the index."""
        at = int(self.index["at"][row])
        end = int(self.index["at"][row + 1]) if row + 1 < len(self.index) else self._frames_end
        return self._decompress(self._file.read_at(end - at, at))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids``."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = spark.read.parquet(f"{folder}/manifest").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def load(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                source = TokenFile(folder, file["file"])
                sizes = source.index["n_tokens"].astype(np.int64)
                starts = file["start"] + np.cumsum(sizes) - sizes
                ends = np.searchsorted(np.cumsum(sizes), np.arange(1, sizes.sum() // 1_000_000 + 1) * 1_000_000)
                for rows in np.split(np.arange(len(sizes)), np.unique(ends)):
                    doc = source.index["doc_id"][rows]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc, mask=doc == _NO_ID), pa.array(starts[rows]), pa.array(sizes[rows]),
                        pa.array([source.ids(r) for r in rows], pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])

    count = max(1, spark.read.parquet(f"{folder}/manifest").count())
    return files.select("file", "start").repartition(count).mapInArrow(
        load, "doc_id long, start long, n_tokens long, ids binary")

"""Packing tokenized documents into training sequences of a fixed length.

Each task keeps a fixed number of open sequences.  A document goes whole into
the open sequence where it leaves the least room.  When none has room for it,
the fullest one is topped up with the document's head and emitted, and the rest
of the document is placed again.  What is still open when a task ends is
merged, first within the task, then across tasks.  Only the last sequence of
each merged group is left partly filled, to be padded by the reader.

Defined results: a null or blank text is a document with the end id alone;
repeated rows are packed each; an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versedex.llm.encoding import encoder
from versedex.llm.tables import keep

PIECES = ("sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, "
          "ids binary, task long")
#: Tasks whose leftovers are merged together.
_MERGED = 64
_ID = 4
#: A piece of a document: doc_id, start, tokens of the document, ids as bytes.
Piece = tuple[int, int, int, bytes]


def _cut(piece: Piece, tokens: int) -> tuple[Piece, Piece]:
    doc, start, total, ids = piece
    return (doc, start, total, ids[:tokens * _ID]), (doc, start + tokens, total, ids[tokens * _ID:])


def place(pieces: Iterable[Piece], window: int, open_windows: int) -> Iterator[tuple[bool, list[Piece]]]:
    """Sequences of pieces, each with True if it is full; those left open come last."""
    rooms: list[tuple[int, int]] = []  # free tokens and key of every open sequence, least room first
    held: dict[int, list[Piece]] = {}
    opened = 0
    for piece in pieces:
        while size := len(piece[3]) // _ID:
            at = bisect_left(rooms, (size, -1))
            if size >= window or at == len(rooms) and len(rooms) < open_windows:
                rooms.append((window, opened))
                held[opened], at = [], len(rooms) - 1
                opened += 1
            elif at == len(rooms):
                at = 0
            room, key = rooms.pop(at)
            head, piece = _cut(piece, min(size, room))
            held[key].append(head)
            if size >= room:
                yield True, held.pop(key)
            else:
                insort(rooms, (room - size, key))
    for _, key in rooms:
        yield False, held[key]


def merge(leftovers: Iterable[list[Piece]], window: int) -> Iterator[tuple[bool, list[Piece]]]:
    """Join open sequences end to end, cutting at every full window."""
    return place((piece for pieces in leftovers for piece in pieces), window, 1)


def _rows(sequences: Iterator[tuple[bool, list[Piece]]], first_id: int, step: int, task: int) -> Iterator[tuple]:
    """One row per piece; ``task`` is set on rows of sequences that are still open."""
    for k, (full, pieces) in enumerate(sequences):
        offset = 0
        for doc, start, total, ids in pieces:
            length = len(ids) // _ID
            yield first_id + k * step, offset, doc, start, length, total, ids, None if full else task
            offset += length


def pack(docs: DataFrame, tokenizer: str, window: int = 4096, open_windows: int = 64, end_id: int = 2,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents with their sequence and place in it.

    ``ids`` holds the piece's ids as little-endian unsigned 32-bit integers,
    ``start`` the document's ids before it, ``doc_tokens`` all ids of the
    document with its ``end_id``, and ``offset`` the place in the sequence."""
    schema = pa.schema([(c.split()[0], pa.binary() if "binary" in c else pa.int64()) for c in PIECES.split(", ")])
    end = end_id.to_bytes(_ID, "little")

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encode = encoder(tokenizer).ids
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(value.as_py()) + end
                yield doc, 0, len(ids) // _ID, ids

    def by_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        left: list[list[Piece]] = []

        def sequences() -> Iterator[tuple[bool, list[Piece]]]:
            for full, pieces in place(documents(batches), window, open_windows):
                if full:
                    yield True, pieces
                else:
                    left.append(pieces)
            yield from merge(left, window)

        rows: list[tuple] = []
        held = 0
        for row in _rows(sequences(), task << 32, 1, task):
            rows.append(row)
            held += row[4]
            if held > 1_000_000:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    def across(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["sequence_id", "offset"])
        pieces = zip(rows["doc_id"].astype(object).where(rows["doc_id"].notna(), None), rows["start"],
                     rows["doc_tokens"], rows["ids"], strict=True)
        first = -1 - (int(rows["task"].iloc[0]) // _MERGED << 32)  # negative: apart from the tasks' own ids
        merged = _rows(merge([list(pieces)], window), first, -1, 0)
        return pd.DataFrame(list(merged), columns=[c.split()[0] for c in PIECES.split(", ")])

    packed = keep(docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(by_task, PIECES), "packed")
    merged = packed.filter("task is not null").groupBy(F.expr(f"task div {_MERGED}")).applyInPandas(across, PIECES)
    return packed.filter("task is null").unionByName(merged).drop("task")

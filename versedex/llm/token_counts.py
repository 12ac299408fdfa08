"""Token counts of the sections of each document.

A document is encoded once, whole.  Each token covers a span of characters,
and the spans are joined with the sections' intervals.  A token that crosses a
boundary counts for the section that holds most of its characters, the earlier
one if several hold as many.  Counts of sections therefore add up to the
document's own count; encoding sections apart would not ensure that.

Defined results: a null text has one empty section; tokens outside all
sections are counted under a null section; repeated rows are counted each; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versedex.llm.encoding import encoder

COUNTS = "doc_id long, section long, start long, end long, n_tokens long"


def lines(text: str) -> np.ndarray:
    """First character and end of every line, line ends excluded."""
    lengths = np.array([len(line) for line in text.split("\n")])
    ends = np.cumsum(lengths + 1) - 1
    return np.stack([ends - lengths, ends], 1)


def owners(spans: np.ndarray, sections: np.ndarray) -> np.ndarray:
    """The section of every token, -1 outside all; sections are in order and don't overlap."""
    starts, ends = sections.T
    first = np.searchsorted(ends, spans[:, 0], side="right")
    last = np.searchsorted(starts, spans[:, 1], side="left")  # exclusive
    owner = np.where(last > first, first, -1)
    for token in np.flatnonzero(last - first > 1):
        near = np.arange(first[token], last[token])
        shared = np.minimum(ends[near], spans[token, 1]) - np.maximum(starts[near], spans[token, 0])
        owner[token] = near[np.argmax(shared)]
    return owner


def section_tokens(docs: DataFrame, tokenizer: str, sections: Callable[[str], np.ndarray] = lines,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and section: its characters and its tokens."""
    names = [c.split()[0] for c in COUNTS.split(", ")]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_of = encoder(tokenizer).spans
        for batch in batches:
            for part in range(0, len(batch), 1000):
                found: list[list] = [[], [], [], [], []]
                rows = batch.slice(part, 1000)
                for doc, value in zip(rows.column(0).to_pylist(), rows.column(1), strict=True):
                    whole = value.as_py() or ""
                    places = sections(whole)
                    counts = np.bincount(owners(spans_of(whole), places) + 1, minlength=len(places) + 1)
                    values = [list(range(len(places))), *places.T.tolist(), counts[1:].tolist()]
                    if counts[0]:
                        values = [v + [x] for v, x in zip(values, (None, None, None, int(counts[0])), strict=True)]
                    for column, more in zip(found, [[doc] * len(values[0]), *values], strict=True):
                        column += more
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=names)

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(count, COUNTS)

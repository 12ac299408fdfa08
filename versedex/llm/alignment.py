"""How the tokens of two tokenizers correspond, counted over a whole corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at one place,
a group of tokens ends; within a group, every token of the first is linked to
every token of the second.  How many documents link two ids tells how well they
translate: a model can then be taught by one that has another vocabulary.

Documents are worked on as Arrow columns, a block of texts at a time: token
lists are flattened with their parent indices, running sums give where each
token ends, an Acero join on these ends finds the shared ones, and
``Table.group_by`` counts id pairs.  Spark merges these partial counts.

Counts reach the documents in two ways, so that no table of unknown size is
sent around.  Pairs with at least ``FREQUENT`` of all links between ids and
documents are at most ``1 / FREQUENT`` many and go to every task.  The others
meet their counts in a join on the pair, where none has more than that share.

Defined results: a document without usable tokens (null or empty text, or text
that a tokenizer alters) has zeros and an empty listing; repeated rows count as
documents of their own; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from versedex.llm.tables import keep

#: Share of all links from which on a pair's count is sent to every task.
FREQUENT = 1 / 200_000
#: Bytes of text, and links between tokens, that are held at once.
BLOCK_BYTES, BLOCK_LINKS = 500_000, 500_000
#: Pieces of text remembered with their tokens, and the characters they may hold together.
MEMORY, MEMORY_CHARS = 800_000, 20_000_000

# White space besides the blank and the line feed, and controls that some libraries take for it.
_ODD = "\t\v\f\r\x1c-\x1f\x85\xa0  -     　"
# A word with the blanks before it: neither kind of tokenizer joins characters across its start.
_PIECE = re.compile(rf"[ \n]*[^ \n]+(?:(?<=[{_ODD}])[ \n]+[^ \n]*)*|[ \n]+")


class _ByteTokenizer:
    """A byte-level tokenizer of the tokenizers library."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their strings are ordinary text
        # Entries write visible Latin-1 characters as themselves and the other bytes from U+0100 on.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in visible]
        written = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
        self.tokens = [b""] * self._tokenizer.get_vocab_size()
        for entry, number in json.loads(self._tokenizer.to_str())["model"]["vocab"].items():
            self.tokens[number] = bytes(written[c] for c in entry)

    def encode(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]


class _PieceTokenizer:
    """A tokenizer of the sentencepiece library with byte fallback."""

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)
        names = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.tokens = [bytes([int(name[3:-1], 16)]) if self._model.is_byte(i) else name.replace("▁", " ").encode()
                       for i, name in enumerate(names)]

    def encode(self, pieces: list[str]) -> list[list[int]]:
        # The library puts a blank before each text; a line feed keeps it apart from the piece.
        return [ids[2:] for ids in self._model.encode(["\n" + p for p in pieces], num_threads=1)]


class _Numbers(dict):
    """Numbers pieces in order of appearance and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.new = []

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        number = self[piece] = len(self)
        return number


class _Pair:
    """Both tokenizers, with a memory of the pieces that texts are made of."""

    def __init__(self, first: str, second: str):
        self.sides = [(_ByteTokenizer if p.endswith(".json") else _PieceTokenizer)(p) for p in (first, second)]
        self.bytes = [pa.array(side.tokens, pa.binary()) for side in self.sides]
        self.lengths = [pc.binary_length(tokens).cast(pa.int64()) for tokens in self.bytes]
        self.names = [pa.array([str(i) for i in range(len(tokens))]) for tokens in self.bytes]
        self.width = len(self.bytes[1])
        self._forget()

    def _forget(self) -> None:
        self._known, self._chars = _Numbers(), 0
        self._tokens = [pa.array([], pa.list_(pa.int32())) for _ in self.sides]
        self._spelled = np.zeros(0, bool)  # whether the tokens of a piece give back its bytes

    def encode(self, texts: list[str | None]) -> list[pa.ListArray]:
        """Token ids of every text under each tokenizer; none where one of them alters the text."""
        if len(self._known) > MEMORY or self._chars > MEMORY_CHARS:
            self._forget()
        split = [_PIECE.findall(" " + t) if t else [] for t in texts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        codes = np.fromiter(map(self._known.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
        self._learn()
        owner = np.repeat(np.arange(len(texts)), counts)
        counts[owner[~self._spelled[codes]]] = 0
        codes = pa.array(codes[counts[owner] > 0])
        ends = np.concatenate([[0], np.cumsum(counts)])
        encoded = []
        for tokens in self._tokens:
            pieces = tokens.take(codes)
            places = pieces.offsets.to_numpy()[ends]
            encoded.append(pa.ListArray.from_arrays(pa.array(places, pa.int32()), pieces.values))
        return encoded

    def _learn(self) -> None:
        """Encode the pieces seen for the first time."""
        new, self._known.new = self._known.new, []
        if not new:
            return
        written = pa.array(new).cast(pa.binary())
        spelled = np.ones(len(new), bool)
        for k, side in enumerate(self.sides):
            ids = pa.array(side.encode(new), pa.list_(pa.int32()))
            joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.bytes[k].take(ids.values)), b"")
            spelled &= pc.equal(joined, written).to_numpy(zero_copy_only=False)
            self._tokens[k] = pa.concat_arrays([self._tokens[k], ids])
        self._spelled = np.concatenate([self._spelled, spelled])
        self._chars += sum(map(len, new))


@lru_cache(maxsize=1)
def _pair(first: str, second: str) -> _Pair:
    return _Pair(first, second)


def _groups(pair: _Pair, tokens: list[pa.ListArray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The group of every token of each side, and the document of every group.

    Ends are running sums that go on from one document to the next, so one
    number names both a document and a place in it."""
    ends = [pc.cumulative_sum(lengths.take(t.values)) for lengths, t in zip(pair.lengths, tokens, strict=True)]
    first = pa.table({"end": ends[0], "doc": pc.list_parent_indices(tokens[0])})
    shared = first.join(pa.table({"end": ends[1]}), "end", join_type="inner", use_threads=False).sort_by("end")
    places = shared["end"].to_numpy()
    return [np.searchsorted(places, e.to_numpy()) for e in ends], shared["doc"].to_numpy()


def _links(pair: _Pair, tokens: list[pa.ListArray], groups: list[np.ndarray], docs: np.ndarray) -> pa.Table:
    """How often each document links each pair of ids: ``doc``, ``pair``, ``times``."""
    ids = [t.values.to_numpy().astype(np.int64) for t in tokens]
    size = np.bincount(groups[1], minlength=len(docs))
    first = np.cumsum(size) - size
    partners = size[groups[0]]
    before = np.concatenate([[0], np.cumsum(partners)])
    cuts = np.unique(np.searchsorted(before, np.arange(0, before[-1] + BLOCK_LINKS, BLOCK_LINKS)).clip(0, len(partners)))
    parts = []
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        n = partners[low:high]
        own = np.repeat(np.arange(low, high), n)
        other = first[groups[0][own]] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        found = pa.table({"doc": docs[groups[0][own]], "pair": ids[0][own] * pair.width + ids[1][other]})
        parts.append(found.group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")]))
    if not parts:
        return pa.table({"doc": pa.array([], pa.int64()), "pair": pa.array([], pa.int64()), "times": pa.array([], pa.int64())})
    counted = pa.concat_tables(parts)
    if len(parts) > 1:
        counted = counted.group_by(["doc", "pair"], use_threads=False).aggregate([("count_all", "sum")])
    return counted.rename_columns(["doc", "pair", "times"]).sort_by([("doc", "ascending"), ("pair", "ascending")])


def _listing(pair: _Pair, tokens: list[pa.ListArray], groups: list[np.ndarray], docs: np.ndarray, n: int) -> list[str]:
    """SHA-256 of every document's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    joined = []
    for names, side, group in zip(pair.names, tokens, groups, strict=True):
        offsets = np.searchsorted(group, np.arange(len(docs) + 1)).astype(np.int32)
        joined.append(pc.binary_join(pa.ListArray.from_arrays(offsets, names.take(side.values)), ","))
    offsets = np.searchsorted(docs, np.arange(n + 1)).astype(np.int32)
    lines = pc.binary_join(pa.ListArray.from_arrays(offsets, pc.binary_join_element_wise(*joined, "|")), ";")
    return [hashlib.sha256(line.as_buffer()).hexdigest() if len(line.as_buffer()) else ""
            for line in lines.cast(pa.large_binary())]


def _lists(of: np.ndarray, values: pa.ChunkedArray, n: int, kind: pa.DataType) -> pa.ListArray:
    offsets = np.searchsorted(of, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values.combine_chunks().cast(kind))


def _blocks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most ``BLOCK_BYTES`` of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > BLOCK_BYTES:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)


def align(docs: DataFrame, first: str, second: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group every document's tokens: ``row``, the id, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``groups_sha256``, and its linked id ``pairs`` with how many ``times`` each occurs.

    ``first`` and ``second`` are tokenizer files.  The result is written once."""
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = (f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, "
              "groups_sha256 string, pairs array<long>, times array<int>")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, row = _pair(first, second), TaskContext.get().partitionId() << 33
        for batch in batches:
            for block in _blocks(batch, "text"):
                n = len(block)
                tokens = pair.encode(block["text"].to_pylist())
                groups, owners = _groups(pair, tokens)
                links = _links(pair, tokens, groups, owners)
                of, times = links["doc"].to_numpy(), links["times"].to_numpy()
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + n)), block["doc_id"],
                    *(pc.list_value_length(t).cast(pa.int64()) for t in tokens),
                    pa.array(np.bincount(owners, minlength=n)),
                    pa.array(np.bincount(of, times, n).astype(np.int64)),
                    pa.array(_listing(pair, tokens, groups, owners, n)),
                    _lists(of, links["pair"], n, pa.int64()), _lists(of, links["times"], n, pa.int32())],
                    names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
                row += n

    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return keep(plain.mapInArrow(encode, schema), "aligned")


def pair_counts(aligned: DataFrame, width: int) -> DataFrame:
    """In how many documents each id pair is linked: ``pair``, ``docs``, and whether
    this is the ``best`` count of its first id.  A pair is the first id times ``width`` plus the second."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.table({"pair": batch["pairs"].flatten()})
            counts = found.group_by("pair", use_threads=False).aggregate([([], "count_all")])
            yield from counts.rename_columns(["pair", "docs"]).to_batches(max_chunksize=100_000)

    partial = aligned.select("pairs").mapInArrow(count, "pair long, docs long")
    counts = keep(partial.groupBy("pair").agg(F.sum("docs").alias("docs")), "pair_counts")
    first = F.floor(F.col("pair") / width)
    highest = counts.groupBy(first.alias("a")).agg(F.max("docs").alias("top"))  # one row per id of the vocabulary
    return counts.withColumn("a", first).join(F.broadcast(highest), "a").select(
        "pair", "docs", (F.col("docs") == F.col("top")).alias("best"))


def link_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best``, its links whose count is the highest of their first id,
    and ``count_sum``, the counts of all its links added up."""
    spark = aligned.sparkSession
    total = counts.agg(F.coalesce(F.sum("docs"), F.lit(0))).first()[0]
    frequent = F.col("docs") > total * FREQUENT
    known = counts.where(frequent).toArrow().combine_chunks().sort_by("pair")
    sent = spark.sparkContext.broadcast([known[c].to_numpy() for c in ("pair", "docs", "best")])

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, docs, best = sent.value
        for batch in batches:
            n, found = len(batch), batch["pairs"].flatten().to_numpy()
            times = batch["times"].flatten().to_numpy()
            of = pc.list_parent_indices(batch["pairs"]).to_numpy()
            at = np.searchsorted(pairs, found).clip(0, max(0, len(pairs) - 1))
            hit = pairs[at] == found if len(pairs) else np.zeros(len(found), bool)
            sums = [np.bincount(of[hit], (times[hit] * w[at[hit]]).astype(float), n).astype(np.int64) for w in (best, docs)]
            rest = pa.table({"pair": found[~hit], "times": times[~hit]})
            yield pa.RecordBatch.from_arrays(
                [batch["row"], *map(pa.array, sums), _lists(of[~hit], rest["pair"], n, pa.int64()),
                 _lists(of[~hit], rest["times"], n, pa.int32())], names=["row", "n_best", "count_sum", "pairs", "times"])

    looked = keep(aligned.select("row", "pairs", "times").mapInArrow(
        look_up, "row long, n_best long, count_sum long, pairs array<long>, times array<int>"), "looked_up")
    rare = looked.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*")
    met = rare.join(counts.where(~frequent), F.col("pairs") == F.col("pair")).select(
        "row", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("docs")).alias("count_sum"))
    sums = looked.select("row", "n_best", "count_sum").unionByName(met).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(sums, "row")


def token_correspondence(docs: DataFrame, first: str, second: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All of the above for every document."""
    aligned = align(docs, first, second, doc_id, text)
    return link_counts(aligned, pair_counts(aligned, _pair(first, second).width))

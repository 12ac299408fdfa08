"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has 64 bits; bit k is set when it is set in more than half of
the hashes of a text's word shingles.  Texts whose fingerprints differ in at
most ``max_bits`` bits are linked, and linked texts form groups.

Links are found by joining the binary trie of all distinct fingerprints with
itself.  Node pairs are walked together from the top bit down; every bit in
which the two sides differ uses up some of the budget, and a pair whose budget
is exceeded is dropped with everything below it.  The trie is cut into
subtrees of bounded size, and each task walks one pair of subtrees.  A crowd of
similar fingerprints therefore only makes the trie deeper where they lie.

Defined results: null and blank texts have fingerprint zero, linked like any
other; copies share a group; rows without an id get a group only through copies
that have one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versedex.llm.components import smallest_reachable
from versedex.llm.tables import keep

#: Trie levels added each time a subtree is cut.
_STEP = 4
#: Node pairs, and candidates compared directly, that are in memory at once.
_PAIRS = 200_000
_CLOSE = 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """The fingerprint of one text as an unsigned integer.

    A-Z are lower-cased and words are split at ASCII white space.  A text
    shorter than one shingle is hashed whole."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    width = min(words, len(parts))
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(width)), strict=False))
    count = len(parts) - width + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8", count)
    ones = np.zeros(64, np.int64)
    for block in np.array_split(hashes, count // 65536 + 1):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long with the 64 bits) of every row."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(doc_id).alias("doc_id"), of(F.col(text)).alias("fingerprint"))


def near_duplicate_groups(prints: DataFrame, max_bits: int = 2, subtree: int = 200_000) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` reachable over links, to ``fingerprints``.

    ``subtree`` bounds the fingerprints in one subtree of the trie, unless
    there are so many that 4,096 subtrees would not hold them."""
    prints = keep(prints, "fingerprints")
    distinct = keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc")), "distinct")
    links = _links(distinct.filter(F.col("doc").isNotNull()), max_bits, subtree)
    groups = smallest_reachable(links)
    named = (distinct.join(groups, distinct["doc"] == groups["node"], "left")
             .select("fingerprint", F.coalesce("smallest", "doc").alias("component_id")))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def _subtrees(distinct: DataFrame, size: int) -> np.ndarray:
    """First fingerprint and depth of every subtree, in order of fingerprints."""
    size = max(size, distinct.count() // 4096)
    done, large, depth = [], None, 0
    while depth < 64 and (large is None or large):
        depth += _STEP
        rows = distinct
        if large is not None:
            parents = distinct.sparkSession.createDataFrame([(p,) for p in large], "parent long")
            rows = distinct.join(parents, F.shiftrightunsigned("fingerprint", 64 - depth + _STEP) == F.col("parent"),
                                 "left_semi")
        prefix = F.shiftrightunsigned("fingerprint", 64 - depth) if depth < 64 else F.col("fingerprint")
        counts = rows.groupBy(prefix.alias("prefix")).count().collect()
        large = [r["prefix"] for r in counts if r["count"] > size and depth < 64]
        split = set(large)
        done += [((r["prefix"] % 2**64) << (64 - depth), depth) for r in counts if r["prefix"] not in split]
    return np.array(sorted(done), np.uint64).reshape(-1, 2)


def _near_subtrees(trees: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of subtrees whose common prefix bits differ in at most ``max_bits`` places."""
    first, second = [], []
    for i, (start, depth) in enumerate(trees):
        common = np.minimum(depth, trees[i:, 1])
        differ = np.bitwise_count((start ^ trees[i:, 0]) >> (np.uint64(64) - common))
        near = np.flatnonzero(differ <= max_bits) + i
        first.append(np.full(len(near), i))
        second.append(near)
    return np.concatenate(first), np.concatenate(second)


def _links(distinct: DataFrame, max_bits: int, size: int) -> DataFrame:
    """Links between documents that connect every group of near fingerprints."""
    trees = _subtrees(distinct, size)
    if not len(trees):
        return distinct.select(F.col("doc").alias("a"), F.col("doc").alias("b"))
    first, second = _near_subtrees(trees, max_bits)
    pairs = np.arange(len(first))
    crossing = first != second
    owner = np.concatenate([first, second[crossing]])
    order = np.argsort(owner, kind="stable")
    dealt = np.concatenate([pairs, pairs[crossing]])[order]
    ends = np.searchsorted(owner[order], np.arange(len(trees) + 1))
    starts = trees[:, 0]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            tree = np.searchsorted(starts, rows["fingerprint"].to_numpy().view(np.uint64), side="right") - 1
            times = ends[tree + 1] - ends[tree]
            source = np.repeat(np.arange(len(rows)), times)
            within = np.arange(len(source)) - np.repeat(np.cumsum(times) - times, times)
            yield rows.iloc[source].assign(
                pair=dealt[ends[tree][source] + within], side=tree[source]).reset_index(drop=True)

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(bits=rows["fingerprint"].to_numpy().view(np.uint64)).sort_values(["side", "bits"])
        bits, doc, side = (rows[c].to_numpy() for c in ("bits", "doc", "side"))
        cut = int(np.searchsorted(side, side[0], side="right")) if len(side) else 0
        inner = bool(first[rows["pair"].iloc[0]] == second[rows["pair"].iloc[0]])
        root = np.arange(len(bits))
        if inner or cut < len(bits):
            for i, j in near_pairs(bits, cut, inner, max_bits):
                _unite(root, i, j)
        linked = np.flatnonzero(root != np.arange(len(bits)))
        return pd.DataFrame({"a": doc[linked], "b": doc[root[linked]]})

    return (distinct.mapInPandas(deal, "fingerprint long, doc long, pair long, side long")
            .groupBy("pair").applyInPandas(join, "a long, b long"))


def near_pairs(bits: np.ndarray, cut: int, inner: bool, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints that differ in at most ``max_bits`` bits.

    ``bits`` holds two sorted runs, divided at ``cut``; the runs are joined with
    each other, or the first with itself if ``inner``."""
    other = (0, cut) if inner else (cut, len(bits))
    # A row of a node pair: the two index ranges, and the bits that differ so far.
    waiting = [(63, np.array([[0, cut, *other, 0]]))]
    while waiting:
        level, nodes = waiting.pop()
        small = (nodes[:, 1] - nodes[:, 0]) * (nodes[:, 3] - nodes[:, 2]) <= _CLOSE
        if level < 0:
            small[:] = True
        if small.any():
            yield _compare(bits, nodes[small], max_bits)
            nodes = nodes[~small]
        if not len(nodes):
            continue
        ones = np.concatenate([[0], np.cumsum((bits >> np.uint64(level)) & np.uint64(1), dtype=np.int64)])
        a, b, c, d, used = nodes.T
        p, q = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])
        same = (a == c) & (b == d)
        children = np.concatenate([
            np.stack([a, p, c, q, used], 1), np.stack([p, b, q, d, used], 1),
            np.stack([a, p, q, d, used + 1], 1), np.stack([p, b, c, q, used + 1], 1)[~same]])
        children = children[(children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3])
                            & (children[:, 4] <= max_bits)]
        waiting += [(level - 1, part) for part in np.array_split(children, len(children) // _PAIRS + 1)]


def _compare(bits: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare the few fingerprints of each node pair directly."""
    a, b, c, d, _ = nodes.T
    width = d - c
    times = (b - a) * width
    at = np.repeat(np.arange(len(nodes)), times)
    within = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
    i, j = a[at] + within // width[at], c[at] + within % width[at]
    near = (i != j) & (np.bitwise_count(bits[i] ^ bits[j]) <= max_bits)
    return i[near], j[near]


def _unite(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the sets of every pair; ``root`` names each element's set by its smallest index."""
    while len(i):
        low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
        apart = low < high
        i, j = i[apart], j[apart]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, up := root[root]):
            root[:] = up

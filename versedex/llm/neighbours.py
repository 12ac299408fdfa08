"""Nearest vectors by inner product, through pruned neighbour graphs.

The vectors are dealt into shards.  Each shard gets a directed graph: a greedy
search from a fixed entry proposes neighbours for every vector, and pruning
drops a neighbour when a closer one already leads there.  The pruning is
relaxed, so that some long edges stay and searches cross the shard in few steps.
Nodes that pruning cut off from the entry get a link from their nearest neighbour.
A query walks every shard's graph with a beam, and the best of all shards are
ranked by the exact inner product in double precision.

Equal vectors are indexed once, with their smallest ids, so a crowd of copies
neither fills the beams nor meets in one task.  Graphs compare distances; an
extra coordinate makes all vectors equally long, which gives distances the
order of inner products.

Defined results: vectors that are null, zero, of another length than most or not
finite take no part, nor do queries of another length; ties go to the smaller id; with fewer than ``k``
candidates all are returned; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versedex.llm.tables import keep

#: Vectors of a shard, edges of a vector, nodes in a beam (more when many neighbours are wanted), and the
#: pruning's relaxation.
SHARD, DEGREE, BEAM, RELAX = 8192, 32, 96, 1.2
#: Queries searched at once, and those that share one build of a shard's graph.
_TOGETHER, _BLOCK = 512, 50_000


class Graph:
    """A robust-pruned graph over the rows of ``points``."""

    def __init__(self, points: np.ndarray, seed: int = 1):
        norms = np.einsum("ij,ij->i", points, points)
        self.length = float(norms.max())
        extra = np.sqrt(np.maximum(self.length - norms, 0))
        self.points = np.hstack([points, extra[:, None]]).astype(np.float32)
        count = len(points)
        self.edges = np.full((count, DEGREE), -1, np.int32)
        order = np.random.default_rng(seed).permutation(count)
        done, size = 0, 16
        while done < count:  # each block searches the graph of all blocks before it
            block = order[done:done + size]
            if done:
                self._connect(block, self.search(self.points[block], BEAM))
            else:
                self.entry = self._central(block)
                self._connect(block, np.tile(block.astype(np.int32), (len(block), 1)))
            done += len(block)
            size = min(_TOGETHER, done)
        self._reach()

    def _reach(self) -> None:
        """Link every node that no path from the entry meets behind the nearest node that one does."""
        reached = np.zeros(len(self.points), bool)
        front = np.array([self.entry])
        while len(front):
            reached[front] = True
            near = np.unique(self.edges[front])
            front = near[(near >= 0) & ~reached[near]]
        lost = np.flatnonzero(~reached)
        links = np.full((len(self.points), 1), -1, np.int32)
        ends: dict[int, int] = {}  # each chain's last node, by its first
        for part in range(0, len(lost), _TOGETHER):
            some = lost[part:part + _TOGETHER]
            for node, first in zip(some, self.search(self.points[some], BEAM)[:, 0], strict=True):
                links[ends.get(first, first), 0] = node
                ends[first] = node
        self.edges = np.hstack([self.edges, links])

    def _central(self, block: np.ndarray) -> int:
        """The node of a block nearest to the middle of all points."""
        return int(block[np.argmax(self.points[block] @ self.points.mean(0))])

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """The nodes nearest to each query that a beam search meets, nearest first; -1 for none."""
        count = len(queries)
        rows = np.arange(count)[:, None]
        nodes = np.full((count, beam), -1, np.int32)
        far = np.full((count, beam), np.inf, np.float32)
        opened = np.ones((count, beam), bool)
        nodes[:, 0], opened[:, 0] = self.entry, False
        far[:, 0] = -(queries @ self.points[self.entry])
        seen = np.zeros((count, len(self.points)), bool)
        seen[:, self.entry] = True
        live = np.arange(count)
        while len(live):
            # Open the four nearest unopened nodes of every query at once.
            pick = np.argsort(opened[live], axis=1, kind="stable")[:, :4]
            at = live[:, None]
            fresh = np.where(opened[at, pick], -1, nodes[at, pick])
            opened[at, pick] = True
            near = np.where(fresh[..., None] >= 0, self.edges[fresh], -1).reshape(len(live), -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[at, near] & (near >= 0)] = -1
            q, c = np.nonzero(near >= 0)
            seen[live[q], near[q, c]] = True
            gap = np.full(near.shape, np.inf, np.float32)
            gap[q, c] = -np.einsum("ij,ij->i", self.points[near[q, c]], queries[live[q]])
            far_all = np.hstack([far[live], gap])
            best = np.argsort(far_all, axis=1, kind="stable")[:, :beam]
            within = np.arange(len(live))[:, None]
            far[live] = far_all[within, best]
            nodes[live] = np.hstack([nodes[live], near])[within, best]
            opened[live] = np.hstack([opened[live], near < 0])[within, best]
            live = live[~opened[live].all(1)]
        return nodes

    def _connect(self, block: np.ndarray, near: np.ndarray) -> None:
        """Give each node of a block its pruned edges, and add the edges back."""
        near = np.where(near == block[:, None], -1, near)
        self.edges[block] = self._prune(block, near)
        source = np.repeat(block, DEGREE)
        target = self.edges[block].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, starts, counts = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(nodes), counts.max(initial=0)), -1, np.int32)
        back[np.repeat(np.arange(len(nodes)), counts), np.arange(len(target)) - np.repeat(starts, counts)] = source
        for part in np.array_split(np.arange(len(nodes)), len(nodes) // _TOGETHER + 1):
            if len(part):
                width = counts[part].max()
                self.edges[nodes[part]] = self._prune(
                    nodes[part], np.hstack([self.edges[nodes[part]], back[part, :width]]))

    def _prune(self, block: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Keep the nearest candidate, drop those it leads to, and go on with the rest."""
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        rows = np.arange(len(block))
        around = self.points[near]
        # All points are equally long, so inner products give their distances.
        gap = 2 * (self.length - np.einsum("ijk,ik->ij", around, self.points[block]))
        between = 2 * (self.length - around @ around.transpose(0, 2, 1))
        gap[near < 0] = np.inf
        kept = np.full((len(block), DEGREE), -1, np.int32)
        for k in range(DEGREE):
            first = np.argmin(gap, axis=1)
            alive = np.isfinite(gap[rows, first])
            if not alive.any():
                break
            kept[alive, k] = near[rows, first][alive]
            gap[RELAX ** 2 * between[rows, first] <= gap] = np.inf
            gap[rows, first] = np.inf
        return kept


def _search(vectors: pd.DataFrame, asked: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of one shard for every query."""
    found: list[tuple[int, int, float]] = []
    if len(vectors) and len(asked):
        points = np.stack(vectors["vector"].to_numpy())
        ids = [list(x) for x in vectors["ids"]]
        graph = Graph(points)
        beam = max(BEAM, 2 * k)
        for part in range(0, len(asked), _TOGETHER):
            rows = asked.iloc[part:part + _TOGETHER]
            wanted = np.stack(rows["vector"].to_numpy())
            nodes = graph.search(np.pad(wanted, ((0, 0), (0, 1))).astype(np.float32), beam)
            scores = np.einsum("ijk,ik->ij", points[nodes], wanted)
            scores[nodes < 0] = -np.inf
            for own, near, score in zip(rows["vec_id"], nodes, scores, strict=True):
                best: list[tuple[float, int]] = []
                for at in np.argsort(-score, kind="stable"):
                    if near[at] < 0 or len(best) >= k and -score[at] > best[-1][0]:
                        break
                    best += [(-score[at], i) for i in ids[near[at]] if i != own]
                found += [(own, i, -s) for s, i in sorted(best)[:k]]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def _usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """Ids and vectors without missing, infinite or only zero components."""
    numbers = F.col(f"`{embedding}`").cast("array<double>")
    return vectors.select(F.col(f"`{vec_id}`").alias("vec_id"), numbers.alias("vector")).filter(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
        & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists("vector", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id",
            embedding: str = "embedding", shard: int = SHARD) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` nearest other vectors of each query.

    ``queries`` are rows like ``vectors``.  They are sent to all shards in blocks."""
    usable = _usable(vectors, vec_id, embedding)
    usual = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    comparable = F.size("vector") == (usual["length"] if usual else 0)
    usable = usable.filter(comparable)
    # The k + 1 smallest ids of every distinct vector: one may be the query itself.
    salted = usable.groupBy("vector", F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("salt")).agg(
        F.slice(F.sort_array(F.collect_list("vec_id")), 1, k + 1).alias("ids"))
    distinct = keep(salted.groupBy("vector").agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids")), "vectors")
    asked = keep(_usable(queries, vec_id, embedding).filter(comparable), "queries")
    shards, blocks = (max(1, -(-n // size)) for n, size in ((distinct.count(), shard), (asked.count(), _BLOCK)))

    def spread(rows: DataFrame, own: str, by: str, count: int, other: str, others: int) -> DataFrame:
        """Give rows their shard or block, and a copy for each of the other side."""
        return rows.withColumns({own: F.pmod(F.xxhash64(by), F.lit(count)).cast("long"),
                                 other: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))})

    points = spread(distinct, "shard", "vector", shards, "block", blocks)
    wanted = spread(asked, "block", "vec_id", blocks, "shard", shards)

    def search(points: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        return _search(points, wanted, k)

    # A fixed and generous number of partitions keeps small but costly shards from meeting in one task.
    points, wanted = (rows.repartition(8 * shards * blocks, "shard", "block") for rows in (points, wanted))
    found = points.groupBy("shard", "block").cogroup(wanted.groupBy("shard", "block")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

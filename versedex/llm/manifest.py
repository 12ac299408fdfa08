"""A content-addressed manifest of a dataset, with a proof for every row.

Every row becomes a leaf: the SHA-256 of its columns.  The leaves of a group
are put in order of their key, and every eight consecutive nodes become the
digest of their joined digests, until one is left: the group's subroot.  The
subroots, in order of their groups, become the root in the same way.  Whoever
holds the root can check a row with the digests beside its path alone.

The tree is stored as records from a digest to its children.  Proofs are found
by going down from the root: the digits of a leaf's place, in base eight, say
which child to open next, and the others are the siblings.  Requests that share
a beginning go down together, so a level is opened once however many rows are
asked for, and no task starts at the root for every row.

Defined results: null columns are written as ``-``; rows without a group come
first; rows without a key come first in their group; repeated rows are leaves
of their own, next to each other; a single row is its own root, with an empty
proof; an empty table has no root and gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versedex.llm.tables import keep

#: Bits of a place that choose a child: every node has up to eight.
BITS = 3


def leaf_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of values, each written as its length in bytes, a colon and itself, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


@dataclass
class Manifest:
    """A tree over the rows of a table.  All but the root is stored in the shared folder."""

    leaves: DataFrame  # grp, rank (place in the group), size (of the group), digest, item (the row)
    groups: DataFrame  # the same for the subroots; item: grp and height of the tree below
    records: DataFrame  # digest, children
    heights: tuple[int, int]  # levels above the leaves, and above the subroots
    root: str | None


def _up(column: str) -> Column:
    """A place, or the last one, one level further up."""
    return F.shiftright(column, BITS)


def _ranked(nodes: DataFrame) -> DataFrame:
    """Put ``nodes`` (grp, key, digest, item) in order: ``rank`` in the group, from 0, and the ``last`` rank.

    The nodes are sorted over all tasks.  Where a task's part of a group starts
    follows from the counts of the tasks before it, one row per task and group."""
    order = ["grp", "key", "digest"]
    # The last column lets equal rows, which may stand in any order, go to several tasks.
    dealt = nodes.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order, "copy")
    placed = keep(dealt.sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
                  .withColumn("task", F.shiftright("at", 33)).drop("copy", "key"), "manifest_order")
    group = Window.partitionBy("grp")
    parts = placed.groupBy("grp", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "grp", "task", (F.sum("n").over(group.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"),
        (F.sum("n").over(group) - 1).alias("last"))
    return placed.join(parts, ["grp", "task"]).select("grp", (F.col("at") + F.col("shift")).alias("rank"), "last", "digest", "item")


def _grow(leaves: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """The records above ``leaves``, the top node of every group with its ``height``, and the greatest height."""
    last, height = leaves.agg(F.max("last")).first()[0] or 0, 0
    level = leaves.select("grp", "rank", "last", "digest", F.lit(None).cast("array<string>").alias("children"))
    levels = level.where("last = 0").withColumn("height", F.lit(0))
    while last > 0:
        last, height = last >> BITS, height + 1
        runs = level.where("last > 0").groupBy("grp", _up("rank").alias("rank"), _up("last").alias("last")).agg(
            F.sort_array(F.collect_list(F.struct("rank", "digest"))).getField("digest").alias("children"))
        level = keep(runs.select("grp", "rank", "last", F.sha2(F.array_join("children", ""), 256).alias("digest"),
                                 "children"), "manifest_level")
        levels = levels.unionByName(level.withColumn("height", F.lit(height)))
    records = levels.where("children is not null").select("digest", "children")
    return records, levels.where("last = 0").select("grp", "digest", "height"), height


def build(rows: DataFrame, leaf: Column, key: str = "doc_id", group: str = "lang") -> Manifest:
    """The manifest of a table whose rows have the digests ``leaf``."""
    grp = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))  # no group sorts first
    item = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    leaves = _ranked(keep(rows.select(grp.alias("grp"), F.col(f"`{key}`").alias("key"), leaf.alias("digest"),
                                      item.alias("item")), "manifest_leaves"))
    records, tops, height = _grow(leaves)
    groups = _ranked(tops.select(F.lit("").alias("grp"), F.col("grp").alias("key"), "digest",
                                 F.struct("grp", "height").alias("item")))
    upper, top, upper_height = _grow(groups)
    root = top.first()
    return Manifest(leaves, groups, records.unionByName(upper).dropDuplicates(["digest"]), (height, upper_height),
                    root["digest"] if root else None)


def _descend(records: DataFrame, tops: DataFrame, wanted: DataFrame, height: int) -> DataFrame:
    """``wanted`` leaves (grp, rank, ...) with the ``path`` to each: the siblings at every level, root first.

    ``tops`` are the trees (grp, digest, height) with the path to each."""
    requests = [wanted]
    for _ in range(height):
        requests.append(requests[-1].select("grp", _up("rank").alias("rank")).distinct())
    nodes = None
    for h in range(height, -1, -1):
        entered = tops.where(F.col("height") == h).select(
            "grp", F.lit(0).cast("long").alias("rank"), F.col("digest").alias("node"), "path")
        found = requests[h].join(entered, ["grp", "rank"])
        if nodes is not None:
            # Eight requests share a parent, so its path travels once and is extended where they meet.
            opened = nodes.join(records, nodes["node"] == records["digest"]).select(
                "grp", F.col("rank").alias("parent"), F.col("path").alias("above"), "children")
            digit = F.col("rank").bitwiseAND((1 << BITS) - 1).cast("int")
            siblings = F.struct(F.array_join(F.slice("children", 1, digit), "").alias("left"),
                                F.array_join(F.slice("children", digit + 2, 1 << BITS), "").alias("right"))
            below = requests[h].withColumn("parent", _up("rank")).join(opened, ["grp", "parent"])
            found = found.unionByName(below.select(
                *requests[h].columns, F.get("children", digit).alias("node"),
                F.concat("above", F.array(siblings)).alias("path")))
        nodes = found
    return nodes


def prove(manifest: Manifest, wanted: DataFrame | None = None) -> DataFrame:
    """Leaves (all, or some rows of ``manifest.leaves``) with ``subroot`` and ``path``,
    the siblings to the left and right at every level, from the leaf up to the root."""
    path = F.array().cast("array<struct<left:string,right:string>>")
    groups, top = manifest.groups, manifest.groups.sparkSession.createDataFrame(
        [("", manifest.root, manifest.heights[1])], "grp string, digest string, height int").withColumn("path", path)
    subroots = _descend(manifest.records, top, groups, manifest.heights[1])
    tops = keep(subroots.select("item.grp", "digest", "item.height", "path"), "manifest_subroots")
    leaves = _descend(manifest.records, tops, manifest.leaves if wanted is None else wanted, manifest.heights[0])
    return leaves.join(tops.select("grp", F.col("digest").alias("subroot")), "grp").withColumn("path", F.reverse("path"))


def siblings(path: str) -> Column:
    """All digests that prove a leaf, joined from its own level up."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), "")


def fold(leaf: Column, path: str) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))

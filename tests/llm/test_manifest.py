"""The dataset manifest compared with a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from versedex.llm import manifest

SCHEMA = "doc_id long, lang string, text string, digest string, path int"  # two columns are named like inner ones


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def plain(rows):
    """``doc_id``, leaf, subroot, root and joined siblings of every row."""
    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = [sorted(((r[0] is not None, r[0] or 0, leaf(r[:3])) for r in rows if r[1] == lang)) for lang in langs]
    trees = [tree([g[2] for g in group]) for group in groups]
    top = tree([t[-1][0] for t in trees])
    for g, (group, levels) in enumerate(zip(groups, trees)):
        for i, (named, doc, own) in enumerate(group):
            siblings = ""
            for nodes, at in ((levels, i), (top, g)):
                for level in nodes[:-1]:
                    run = level[at // 8 * 8:at // 8 * 8 + 8]
                    siblings += "".join(run[:at % 8] + run[at % 8 + 1:])
                    at //= 8
            yield doc if named else None, own, levels[-1][0], top[-1][0], siblings


def build(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    return manifest.build(docs, manifest.leaf_digest([F.col("doc_id"), F.col("lang"), F.col("text")]))


ODD = [(None, "en", "no id", "d", 1), (3, None, None, None, None), (3, None, None, None, None), (4, "", "", "d", 1),
       (5, "=", "é" * 30_000, "d", 1)]


@pytest.mark.parametrize("rows", [
    [(1, "en", "alone", "d", 1)],
    [(1, "en", "two", "d", 1), (2, "en", "of one language", "d", 1)],
    ODD + [(i, f"l{i % 11}", f"text {i}", "d", 1) for i in range(600)] + [(i, "en", "more", "d", 1) for i in range(513)],
], ids=["one", "two", "many"])
def test_proofs_equal_plain_version(spark, rows):
    tree = build(spark, rows)
    proved = manifest.prove(tree)
    got = proved.select("item.doc_id", "digest", "subroot", F.lit(tree.root), manifest.siblings("path")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain(rows), key=repr)
    assert proved.where(manifest.fold(F.col("digest"), "path") != tree.root).count() == 0
    assert proved.where(manifest.fold(F.sha2("digest", 256), "path") == tree.root).count() == 0


def test_single_rows_can_be_asked_for(spark):
    rows = [(i, f"l{i % 3}", f"text {i}", "d", 1) for i in range(100)]
    tree = build(spark, rows)
    some = manifest.prove(tree, tree.leaves.where("item.doc_id in (5, 77)"))
    got = some.select("item.doc_id", manifest.siblings("path")).collect()
    assert sorted(map(tuple, got)) == sorted((r[0], r[4]) for r in plain(rows) if r[0] in (5, 77))


def test_an_empty_table_has_no_root(spark):
    tree = build(spark, [])
    assert tree.root is None and manifest.prove(tree).count() == 0

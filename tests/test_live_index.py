"""Counts, ids and folders that change over time."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from versedex.operators.registry import new_ids, path_number, register
from versedex.session import job_dir

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
FILES = "doc_id long, collection_id long, doc_name string, doc_path string, raw_text string, size_bytes long, modified_at timestamp"
CHANGES = ("change_id long, doc_path string, collection_id long, op string, raw_text string, size_bytes long, "
           "modified_at timestamp, received_at timestamp")


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def words():
    return " ".join(random.choices(["river", "moon", "road", "the", "sun", "rain"], k=random.randint(0, 9))) or None


@pytest.fixture(scope="module")
def corpus(spark):
    """Thirty files and a feed with late, repeated and contradicting changes."""
    random.seed(8)
    files = [(i, 1, f"{i}.txt", f"/s/{i}.txt", words(), 5, at(random.randint(0, 9))) for i in range(30)]
    feed = []
    for i in range(90):
        path, op = f"/s/{random.randint(0, 44)}.txt", random.choice(["create", "modify", "modify", "delete"])
        feed.append((i, path, 1, op, None if op == "delete" else words(), 5, at(random.randint(0, 20)), at(24 * (i // 30))))
    feed[50], feed[80] = feed[10], feed[40]
    return spark.createDataFrame(files, FILES), [spark.createDataFrame(feed[i:i + 30], CHANGES) for i in (0, 30, 60)]


def weights(index):
    return sorted((r["doc_path"], r["doc_name"], r["token"], round(r["tf_idf"], 9)) for r in index.collect())


def test_clashing_ids_are_resolved(spark):
    paths = spark.range(40).select(F.concat(F.lit("/n/"), "id").alias("doc_path"))
    taken = spark.range(30).select(F.col("id").alias("doc_id"))
    narrow = new_ids(paths, taken, lambda path, attempt: F.pmod(path_number(path, attempt), F.lit(100)))  # 70 numbers are free
    ids = {r["doc_path"]: r["doc_id"] for r in narrow.collect()}
    assert len(ids) == 40 == len(set(ids.values())) and min(ids.values()) >= 30


def test_registry_keeps_ids_over_runs(spark, corpus):
    files, pieces = corpus
    daily, once = job_dir(spark, "registry"), job_dir(spark, "registry")
    for piece in (*pieces, pieces[1]):
        last = {r["doc_path"]: tuple(r) for r in register(spark, daily, files, piece).collect()}
    feed = pieces[0].unionByName(pieces[1]).unionByName(pieces[2])
    assert last == {r["doc_path"]: tuple(r) for r in register(spark, once, files, feed).collect()}
    assert len({r[1] for r in last.values()}) == len(last)
    first = {}
    for r in sorted(feed.collect(), key=lambda r: r["received_at"]):
        if r["op"] != "delete":
            first.setdefault(r["doc_path"], r["received_at"].date())
    known = {r["doc_path"]: r["doc_id"] for r in files.collect()}
    assert set(last) == set(first) | set(known)
    for path, doc_id, day in last.values():
        assert (doc_id, day) == (known[path], None) if path in known else day == first[path]

"""Single and batch search on the small tokenized corpus."""

import pytest
from pyspark.sql import functions as F

from versedex.functions.keywords import extract_keywords
from versedex.operators.search import query_keywords, search_batch, search_documents
from versedex.operators.weighting import tf_idf

DOCS = [
    (0, ["one", "flesh", "one", "bone", "one", "true", "religion"]),
    (1, ["all", "flesh", "is", "grass"]),
    (2, ["one", "is", "all", "all", "is", "one"]),
]


@pytest.fixture(scope="module")
def index(spark):
    docs = spark.createDataFrame(DOCS, "k long, document array<string>")
    out = tf_idf(docs, key_col="k").select(
        "doc_id", F.concat(F.lit("d"), F.col("doc_id")).alias("doc_name"),
        F.concat(F.lit("/c/d"), F.col("doc_id")).alias("doc_path"), "token", "tf_idf")
    return out.persist()


def ranked(spark, index, q, k=5):
    return [(r["doc_id"], round(r["doc_rank"], 6)) for r in
            search_documents(index, query_keywords(spark, q), k).orderBy("rank").collect()]


@pytest.mark.parametrize("q,expected", [
    ("one", [(0, 0.863046), (2, 0.575364)]),
    ("one one", [(0, 0.863046), (2, 0.575364)]),
    ("flesh grass", [(1, 0.980829), (0, 0.287682)]),
    ("all is", [(2, 1.150728), (1, 0.575364)]),
    ("One", []), ("one,", []), ("missing", []), ("", []), (None, []),
])
def test_single_search(spark, index, q, expected):
    assert ranked(spark, index, q) == expected


def test_tie_break_by_id(spark, index):
    assert ranked(spark, index, "flesh", 1) == [(0, 0.287682)]


def test_zero_k_gives_nothing(spark, index):
    assert ranked(spark, index, "one", 0) == []


def test_batch_equals_single(spark, index):
    lines = ["one", "flesh grass", "all is", "", None, "flesh", "one one", "grass", "bone one"]
    ks = [5, 5, 1, 5, 5, 1, 2, 0, 3]
    queries = spark.createDataFrame(list(zip(range(len(lines)), lines, ks)), "log_id long, q string, k int")
    batch = search_batch(index, queries.select("log_id", extract_keywords("q").alias("keywords"), "k"))
    got = {}
    for r in batch.collect():
        got.setdefault(r["log_id"], []).append((r["rank"], r["doc_id"], round(r["doc_rank"], 9)))
    for i, (q, k) in enumerate(zip(lines, ks)):
        single = [(r["rank"], r["doc_id"], round(r["doc_rank"], 9)) for r in
                  search_documents(index, query_keywords(spark, q), k).collect()] if k > 0 else []
        assert sorted(got.get(i, [])) == sorted(single), q

"""Posting lists read step by step give the answers of full scoring."""

import random

import pytest
from pyspark.sql import functions as F

from versedex.operators import search
from versedex.operators.topk import rank_in_groups
from versedex.session import store


@pytest.fixture(scope="module")
def index(spark):
    """A few very common tokens, many ties, and weights of zero."""
    random.seed(5)
    rows = [(doc, f"n{doc}", f"/n{doc}", f"t{t}", random.choice([0.0, 0.5, 0.5, random.random(), 9 * random.random() ** 9]))
            for doc in range(1500) for t in {min(int(random.expovariate(0.4)), 40) for _ in range(8)}]
    return store(spark.createDataFrame(rows, "doc_id long, doc_name string, doc_path string, token string, tf_idf double"), "index")


@pytest.fixture(scope="module")
def asks(spark):
    random.seed(6)
    rows = [(i, [f"t{min(int(random.expovariate(0.3)), 45)}" for _ in range(random.randint(0, 5))], random.choice([0, 1, 3, 20]))
            for i in range(120)]
    return spark.createDataFrame(rows, "log_id long, keywords array<string>, k int").withColumn("keywords", F.array_distinct("keywords"))


@pytest.mark.parametrize("growth, full", [(8, 8), (2, 1)], ids=["usual", "many steps"])
@pytest.mark.parametrize("decimals", [None, 1])
def test_blocks_answer_like_full_scoring(monkeypatch, index, asks, growth, full, decimals):
    monkeypatch.setattr(search, "GROWTH", growth)
    monkeypatch.setattr(search, "FULL_SCORING", full)
    by_blocks = search.search_batch(index, asks, decimals=decimals)
    scored = search.search_batch(index, asks, decimals=decimals, by_blocks=False)
    assert sorted(map(tuple, by_blocks.collect())) == sorted(map(tuple, scored.collect()))
    assert by_blocks.count() > 300


@pytest.mark.parametrize("tie_col, decimals", [("doc_id", None), ("doc_id", 1), ("doc_name", None)])
def test_shares_of_the_documents_answer_like_full_scoring(monkeypatch, index, asks, tie_col, decimals):
    """The index is dealt over many tasks, and what the heaviest documents score rules out others."""
    monkeypatch.setattr(search, "SHARE", 1000)
    monkeypatch.setattr(search, "GROUP", 20)
    monkeypatch.delattr(search, "_score_all")  # the matches themselves are never moved
    by_shares = search.search_batch(index, asks, tie_col=tie_col, decimals=decimals).collect()
    monkeypatch.undo()
    scored = search.search_batch(index, asks, tie_col=tie_col, decimals=decimals, by_blocks=False)
    assert sorted(map(tuple, by_shares)) == sorted(map(tuple, scored.collect()))


def test_blocks_hold_every_posting_once(index):
    blocks = search.posting_blocks(index.select("token", "doc_id", "tf_idf"))
    places = blocks.groupBy("token").agg(F.count("*").alias("n"), F.max("place").alias("last"), F.countDistinct("place").alias("places"))
    assert blocks.count() == index.count() and places.where("n <> last or n <> places").count() == 0
    order = [(r["tf_idf"], -r["doc_id"]) for r in blocks.where("token = 't1'").orderBy("place").collect()]
    assert order == sorted(order, reverse=True)
    bounds = [tuple(r) for r in blocks.groupBy("block").agg(F.min("place"), F.max("place")).orderBy("block").collect()]
    assert bounds[:3] == [(0, 1, 8), (1, 9, 64), (2, 65, 512)]


def test_a_group_of_equal_rows_is_ranked_whole(spark):
    rows = spark.range(5000).select(F.lit("g").alias("g"), (F.col("id") % 7).alias("w"), "id").repartition(6)
    ranked = rank_in_groups(rows, "g", [F.desc("w"), F.col("id")])
    assert [r["rank"] for r in ranked.orderBy(F.desc("w"), "id").collect()] == list(range(1, 5001))

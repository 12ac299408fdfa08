"""TF-IDF weighting: golden values, the N rule, null tokens and identity."""

import math

import pytest
from pyspark.sql import functions as F

from versedex.operators.index import build_index
from versedex.operators.weighting import term_frequency, tf_idf, weigh

DOCS = [
    (["one", "flesh", "one", "bone", "one", "true", "religion"], 10),
    (["all", "flesh", "is", "grass"], 10),
    (["one", "is", "all", "all", "is", "one"], 10),
]
SCHEMA = "document array<string>, another_column int"


def by_doc(rows):
    out = {}
    for r in rows:
        out.setdefault(tuple(r["document"]), {})[r["token"]] = r
    return out


def test_golden_weights(spark):
    out = tf_idf(spark.createDataFrame(DOCS, SCHEMA))
    assert out.columns[:6] == ["doc_id", "token", "tf", "df", "idf", "tf_idf"]
    assert set(out.columns) >= {"document", "another_column"}
    rows = out.collect()
    assert len(rows) == 12
    d = by_doc(rows)
    d0, d1, d2 = (d[tuple(x[0])] for x in DOCS)
    assert len(d0) == 5 and len(d1) == 4 and len(d2) == 3
    assert d0["one"]["tf_idf"] == 0.8630462173553426
    assert d0["flesh"]["tf_idf"] == 0.28768207245178085
    assert d1["flesh"]["tf_idf"] == 0.28768207245178085
    assert d1["grass"]["tf_idf"] == 0.6931471805599453
    assert d2["one"]["tf_idf"] == 0.5753641449035617
    assert d2["all"]["tf_idf"] == 0.5753641449035617
    assert all(r["another_column"] == 10 for r in rows)


def test_token_in_every_document_weighs_zero(spark):
    out = tf_idf(spark.createDataFrame([(["a"],), (["a"],)], "document array<string>")).collect()
    assert len(out) == 2 and all(r["tf_idf"] == 0.0 for r in out)
    assert len({r["doc_id"] for r in out}) == 2  # identical texts, separate documents


def test_empty_and_null_arrays_count_in_n(spark):
    df = spark.createDataFrame([(["a"],), ([],), (None,)], "document array<string>")
    out = tf_idf(df).collect()
    assert len(out) == 1
    assert out[0]["tf_idf"] == pytest.approx(math.log(2))


def test_null_token_has_no_document_frequency(spark):
    df = spark.createDataFrame([(["a", None],), (["b"],)], "document array<string>")
    rows = {r["token"]: r for r in tf_idf(df).collect()}
    assert rows[None]["tf"] == 1
    assert rows[None]["df"] is None and rows[None]["idf"] is None and rows[None]["tf_idf"] is None


def test_case_is_kept(spark):
    df = spark.createDataFrame([(["A", "a"],), (["b"],)], "document array<string>")
    assert {r["token"] for r in tf_idf(df).collect()} == {"A", "a", "b"}


def test_no_rows_keeps_schema(spark):
    out = tf_idf(spark.createDataFrame([], SCHEMA))
    assert out.count() == 0
    assert "tf_idf" in out.columns and "another_column" in out.columns


def test_caller_key_is_used_and_clash_rejected(spark):
    df = spark.createDataFrame([(7, ["x", "y"]), (9, ["x"])], "key long, document array<string>")
    ids = {r["doc_id"] for r in tf_idf(df, key_col="key").collect()}
    assert ids == {7, 9}
    bad = spark.createDataFrame([(["x"], "t")], "document array<string>, token string")
    with pytest.raises(ValueError):
        tf_idf(bad)


def test_results_survive_repartitioning(spark):
    df = spark.createDataFrame([(i, DOCS[i % 3][0]) for i in range(30)], "k long, document array<string>")
    a = sorted((r["doc_id"], r["token"], r["tf_idf"]) for r in tf_idf(df, key_col="k").collect())
    b = sorted((r["doc_id"], r["token"], r["tf_idf"]) for r in tf_idf(df.repartition(7), key_col="k").collect())
    assert a == b
    tf_total = tf_idf(df, key_col="k").agg(F.sum("tf")).first()[0]
    assert tf_total == sum(len(DOCS[i % 3][0]) for i in range(30))


def test_documents_move_once_and_rare_tokens_are_weighed(spark):
    """Words are counted where a document lies; widespread and rare tokens get the same weights."""
    n = 2500
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.array(
        F.lit("all"), F.lit("all"), F.concat(F.lit("only"), F.col("id").cast("string"))).alias("words"))
    exchanges = [line for line in term_frequency(docs)._jdf.queryExecution().executedPlan().toString().splitlines()
                 if "Exchange" in line]
    assert len(exchanges) == 1 and "token" not in exchanges[0]
    rows = weigh(docs).groupBy(F.substring("token", 1, 4).alias("t"), "tf", "df", "idf", "tf_idf").count().collect()
    rare = math.log((n + 1) / 2)
    assert sorted((r.t, r.tf, r.df, round(r.idf, 9), round(r.tf_idf, 9), r["count"]) for r in rows) == [
        ("all", 2, n, 0.0, 0.0, n), ("only", 1, 1, round(rare, 9), round(rare, 9), n)]


def test_rows_with_ids_of_their_own_are_counted_without_moving(spark):
    """Counting inside each row gives what counting over all rows gives, also for nulls, empty tokens and lists."""
    rows = [(1, ["b", "a", "b", None, "", None]), (2, []), (3, None), (4, ["a"]), (5, ["", "é", "e", "é", "E"])]
    docs = spark.createDataFrame(rows, "doc_id long, words array<string>")
    own = term_frequency(docs, unique=True)
    assert "Exchange" not in own._jdf.queryExecution().executedPlan().toString()
    assert own.dtypes == term_frequency(docs).dtypes
    assert sorted(own.collect(), key=str) == sorted(term_frequency(docs).collect(), key=str)


def test_an_index_adds_up_rows_that_share_an_id(spark):
    files = spark.createDataFrame([(1, "n", "p", "moon moon sea"), (1, "n", "p", "moon"), (2, "m", "q", "sea")],
                                  "doc_id long, doc_name string, doc_path string, raw_text string")
    assert {(r.doc_id, r.token, r.tf) for r in build_index(files).postings.collect()} == {
        (1, "moon", 3), (1, "sea", 1), (2, "sea", 1)}

"""Reports on shown answers, against plain Python versions."""

import math

import pytest
from versedex.functions.stopwords import default_stop_words, spark_stop_words
from versedex.operators.prompt import suggest_spellings
from versedex.operators.search import IndexColumns, search_batch, search_documents
from versedex.plans import corpus


def ranked(postings, keywords, tie):
    """Five best (tie value) by the sum of weights rounded to six decimals."""
    scores = {}
    for word in set(keywords):
        for doc, weight in postings.get(word, []):
            scores[doc] = scores.get(doc, 0.0) + weight
    return [d for d, _ in sorted(scores.items(), key=lambda s: (-round(s[1], 6), s[0]))[:5]]


def posted(index, doc, weight="tf_idf"):
    out = {}
    for r in index.select("token", doc, weight).collect():
        out.setdefault(r[0], []).append((r[1], r[2]))
    return out


def test_search_reads_any_column_names(spark):
    rows = [(3, "c", "/c", "sea", 1.0), (1, "a", "/a", "sea", 1.00000001), (2, "b", "/b", "sky", 0.0)]
    index = spark.createDataFrame(rows, "song long, title string, place string, term string, w double")
    names = IndexColumns("song", "title", "place", "term", "w")
    one = search_documents(index, ["sea", "sky"], 2, names)
    assert one.columns == ["rank", "song", "title", "place", "doc_rank"]
    assert [r["song"] for r in one.orderBy("rank").collect()] == [1, 3]
    asks = spark.createDataFrame([(7, ["sea", "sky"], 3), (8, ["Sea"], 3)], "log_id long, keywords array<string>, k int")
    for by_blocks in (False, True):
        many = search_batch(index, asks, columns=names, decimals=6, by_blocks=by_blocks)
        assert [(r["log_id"], r["song"]) for r in many.orderBy("log_id", "rank").collect()] == [(7, 1), (7, 3), (7, 2)]
    with pytest.raises(ValueError, match="no column weight"):
        search_documents(index, ["sea"], 2, IndexColumns("song", "title", "place", "term", "weight"))


def test_each_language_loses_its_own_stop_words(spark, tmp_path):
    docs = spark.createDataFrame(
        [(1, "the die night", "de", "x"), (2, "the die night", "en", None), (3, "the die night", None, "x"),
         (4, None, "fr", "x"), (5, "die", "de", "x")],
        "page long, body string, tongue string, origin string")
    out = corpus.index_texts(docs, str(tmp_path / "index"), "page", "body", "tongue", ["origin"],
                             {"de": spark_stop_words("german")})
    got = {}
    for r in out.collect():
        got.setdefault(r["page"], set()).add(r["token"])
    assert got == {1: {"the", "night"}, 2: {"die", "night"}, 3: {"die", "night"}}
    weight = {r["token"]: r["tf_idf"] for r in out.where("page = 2").collect()}
    assert weight["die"] == pytest.approx(math.log(5 / 3))  # 4 documents kept, 2 with the word
    assert "the" in default_stop_words()


def test_every_single_edit_is_suggested(spark):
    words = spark.createDataFrame([("lvoe", 2), ("nigt", 1), ("seaa", 1), ("é", 1)], "word string, queries long")
    tokens = spark.createDataFrame(
        [("love", 5), ("night", 4), ("sea", 3), ("seam", 9), ("a", 1), ("lov", 7), ("éa", 2)], "token string, df long")
    got = {(r["word"], r["rank"], r["suggestion"]) for r in suggest_spellings(words, tokens).collect()}
    assert got == {("lvoe", 1, "love"), ("nigt", 1, "night"), ("seaa", 1, "seam"), ("seaa", 2, "sea"),
                   ("é", 1, "éa"), ("é", 2, "a")}
